"""Independent DuckDB SQL for the reports in ``footfall.plans.queries``.

Each constant states, in plain SQL over the tables ``probe_log``,
``visit_log``, ``upload_lines``, ``flow_log`` and ``probe_sites`` (views under those names),
what the report of the same name returns. The tests run both and compare
rows. The SQL is deliberately naive (global windows, exact distincts); it
is a statement of the result, not a plan for large data.
"""

# A text value as a 64-bit whole number, else NULL.
_WHOLE = "TRY_CAST(regexp_extract({x}, '^\\s*(-?[0-9]+)\\s*$', 1) AS {t})"


def _whole(x: str, t: str = "BIGINT") -> str:
    return _WHOLE.format(x=x, t=t)


# Cleaned probes: non-empty mac and whole-number time, repeats kept.
_PROBES = f"""
probes AS (
  SELECT tanzhen_id, mac, {_whole('"time"')} AS "time",
         {_whole('rssi', 'INTEGER')} AS rssi, {_whole('"range"', 'INTEGER')} AS "range"
  FROM probe_log
  WHERE mac IS NOT NULL AND mac <> '' AND {_whole('"time"')} IS NOT NULL
)"""

# Visits from distinct ping seconds: a gap of more than 300 s starts a visit.
_PROBE_VISITS = f"""{_PROBES},
secs AS (SELECT DISTINCT mac, "time" FROM probes),
marks AS (
  SELECT mac, "time",
         CASE WHEN "time" - lag("time") OVER (PARTITION BY mac ORDER BY "time") <= 300 THEN 0 ELSE 1 END AS brk
  FROM secs
),
runs AS (
  SELECT mac, "time", sum(brk) OVER (PARTITION BY mac ORDER BY "time" ROWS UNBOUNDED PRECEDING) AS sid
  FROM marks
),
visits AS (
  SELECT mac, min("time") AS in_time, max("time") AS out_time, max("time") - min("time") AS stay_time
  FROM runs GROUP BY mac, sid
)"""

# Visits from the stored visit table: parsed, bad rows dropped, copies once.
_LOG_VISITS = f"""
parsed AS (
  SELECT DISTINCT mac, {_whole('in_time')} AS in_time, {_whole('out_time')} AS out_time,
         {_whole('stay_time')} AS stay_time
  FROM visit_log
),
visits AS (
  SELECT * FROM parsed WHERE in_time IS NOT NULL AND out_time IS NOT NULL AND stay_time IS NOT NULL
)"""


def _bucket(x: str, w: int, o: str = "o") -> str:
    return f"({x} - ((({x} - {o}) % {w}) + {w}) % {w})"


def _edge(x: str, w: int, o: str = "o") -> str:
    return f"({x} > {o} AND ((({x} - {o}) % {w}) + {w}) % {w} = 0)"


def _rate(n: str, d: str) -> str:
    return f"CAST((200 * {n} + {d}) // NULLIF(2 * {d}, 0) AS DOUBLE) / 100"


def _bucketed(w: int, on: str = "in_time", closed: str = "left", origin: str | None = None) -> str:
    """CTE ``b``: visits with ``time``, the bucket(s) of ``on``."""
    o_sql = f"SELECT min({on}) AS o FROM visits" if origin is None else f"SELECT CAST({origin} AS BIGINT) AS o"
    if closed == "left":
        return f"""
origin AS ({o_sql}),
b AS (SELECT v.*, {_bucket('v.' + on, w)} AS "time" FROM visits v, origin)"""
    return f"""
origin AS ({o_sql}),
b0 AS (SELECT v.*, {_bucket('v.' + on, w)} AS "time", {_edge('v.' + on, w)} AS edge FROM visits v, origin),
b AS (
  SELECT mac, in_time, out_time, stay_time, "time" FROM b0
  UNION ALL
  SELECT mac, in_time, out_time, stay_time, "time" - {w} FROM b0 WHERE edge
)"""


def _daily_summary(closed: str, origin: str | None = None) -> str:
    return f"""{_bucketed(86400, closed=closed, origin=origin)},
per_day AS (
  SELECT "time", count(*) AS n,
         CAST(count_if(stay_time <= 180) AS BIGINT) AS j,
         CAST(count_if(stay_time >= 1200) AS BIGINT) AS d,
         CAST(sum(stay_time) AS BIGINT) AS s
  FROM b GROUP BY "time"
),
ent AS (SELECT DISTINCT "time", mac FROM b WHERE stay_time > 0),
ent_n AS (SELECT "time", count(*) AS devices FROM ent GROUP BY "time"),
first_day AS (SELECT mac, min("time") AS "time" FROM ent GROUP BY mac),
new_n AS (SELECT "time", count(*) AS new_num FROM first_day GROUP BY "time"),
spine AS (
  SELECT unnest(generate_series(min("time"), max("time"), 86400)) AS "time" FROM per_day
)
SELECT s."time",
       {_rate('p.j', 'p.n')} AS jump_out_rate,
       {_rate('p.d', 'p.n')} AS deep_in_rate,
       CAST(p.s // p.n AS BIGINT) AS avg_stay_time,
       CAST(coalesce(nn.new_num, 0) AS BIGINT) AS new_num,
       CAST(coalesce(e.devices, 0) - coalesce(nn.new_num, 0) AS BIGINT) AS old_num,
       CAST(coalesce(p.n, 0) AS BIGINT) AS customer_num
FROM spine s
LEFT JOIN per_day p ON p."time" = s."time"
LEFT JOIN ent_n e ON e."time" = s."time"
LEFT JOIN new_n nn ON nn."time" = s."time"
"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts)


# ------------------------------------------------------------------ probe log

CLEAN_PROBES_SQL = _with(_PROBES) + "\nSELECT * FROM probes"

PROBE_QUARANTINE_SQL = f"""
SELECT tanzhen_id, mac, "time", rssi, "range", received_at,
       CASE WHEN mac IS NULL OR mac = '' THEN 'no_mac' ELSE 'bad_time' END AS reason
FROM probe_log
WHERE mac IS NULL OR mac = '' OR {_whole('"time"')} IS NULL
"""

DISTINCT_PINGS_SQL = _with(_PROBES) + '\nSELECT mac, "time", count(*) AS pings FROM probes GROUP BY mac, "time"'

DISTINCT_DEVICES_SQL = _with(_PROBES) + "\nSELECT DISTINCT mac FROM probes"

DEVICE_TIMELINE_SQL = _with(_PROBES) + """
SELECT "time" FROM probes WHERE mac = '0e:7c:51:a3:09:d2' ORDER BY "time"
"""

PING_GAPS_SQL = _with(_PROBES) + """
SELECT mac, "time",
       "time" - lag("time") OVER (PARTITION BY mac ORDER BY "time") AS gap
FROM probes
"""

VISIT_EXTRACTION_SQL = _with(_PROBE_VISITS) + "\nSELECT * FROM visits"

VISITS_MIN_PINGS2_SQL = _with(_PROBE_VISITS) + """
SELECT v.* FROM visits v
WHERE v.mac IN (SELECT mac FROM probes GROUP BY mac HAVING count(*) >= 2)
"""

# Chained boundaries: a row opens a visit if it is the device's first, or
# if it is not the device's last row and follows a gap of more than 300 s.
_CHAINED = f"""{_PROBES},
ordered AS (
  SELECT mac, "time",
         row_number() OVER (PARTITION BY mac ORDER BY "time") AS rn,
         count(*) OVER (PARTITION BY mac) AS n,
         lag("time") OVER (PARTITION BY mac ORDER BY "time") AS prev,
         max("time") OVER (PARTITION BY mac) AS last_time
  FROM probes
),
opens AS (
  SELECT mac, "time" AS in_time, last_time FROM ordered
  WHERE n >= 2 AND (rn = 1 OR (rn < n AND "time" - prev > 300))
),
visits AS (
  SELECT mac, in_time,
         coalesce(lead(in_time) OVER (PARTITION BY mac ORDER BY in_time), last_time) AS out_time
  FROM opens
)"""

VISITS_CHAINED_SQL = _with(_CHAINED) + "\nSELECT mac, in_time, out_time, out_time - in_time AS stay_time FROM visits"

_PEOPLE_FLOW = f"""
origin AS (SELECT min("time") AS o FROM probes),
flow AS (
  SELECT {_bucket('p."time"', 60)} AS "time", count(DISTINCT p.mac) AS num
  FROM probes p, origin GROUP BY 1
)"""

PEOPLE_FLOW_SQL = _with(_PROBES, _PEOPLE_FLOW) + "\nSELECT * FROM flow"

ENTRY_RATE_SQL = _with(_PROBE_VISITS, _PEOPLE_FLOW) + f"""
, ent AS (
  SELECT {_bucket('v.in_time', 60)} AS "time", count(*) AS num
  FROM visits v, origin WHERE v.stay_time > 0 GROUP BY 1
)
SELECT e."time", e.num, {_rate('e.num', 'f.num')} AS in_rate
FROM ent e LEFT JOIN flow f ON f."time" = e."time"
"""

_CUSTOMER_ACTIVITY = """
SELECT mac, CAST(floor((a.as_of - max(in_time)) / 86400) AS BIGINT) AS idle_days,
       CASE WHEN floor((a.as_of - max(in_time)) / 86400) <= 1 THEN 'high'
            WHEN floor((a.as_of - max(in_time)) / 86400) <= 7 THEN 'medium'
            WHEN floor((a.as_of - max(in_time)) / 86400) <= 14 THEN 'low'
            ELSE 'dormant' END AS tier
FROM visits, (SELECT max(in_time) AS as_of FROM visits) a
WHERE stay_time > 0
GROUP BY mac, a.as_of
"""

_VISIT_CYCLE = """
SELECT mac, count(*) AS visit_num,
       CAST(max(in_time) - min(in_time) AS DOUBLE) / NULLIF(count(*) - 1, 0) AS cycle_seconds
FROM visits WHERE stay_time > 0 GROUP BY mac
"""

CUSTOMER_ACTIVITY_FROM_PROBES_SQL = _with(_PROBE_VISITS) + _CUSTOMER_ACTIVITY

VISIT_CYCLE_FROM_PROBES_SQL = _with(_PROBE_VISITS) + _VISIT_CYCLE

CHAINED_CLOSED_DAILY_SUMMARY_SQL = _with(
    _CHAINED.replace("\nvisits AS (", "\nchain AS ("),
    "visits AS (SELECT mac, in_time, out_time, out_time - in_time AS stay_time FROM chain)",
) + "," + _daily_summary("both").lstrip("\n")

ALL_REPORTS_RUN_SQL = _with(_PROBE_VISITS) + "," + _daily_summary("left").lstrip("\n")

# ------------------------------------------------------------------ visit log

SCAN_VISITS_SQL = f"""
SELECT mac, {_whole('in_time')} AS in_time, {_whole('out_time')} AS out_time, {_whole('stay_time')} AS stay_time
FROM visit_log
"""

VISIT_LOG_QUARANTINE_SQL = f"""
SELECT mac, in_time, out_time, stay_time FROM visit_log
WHERE {_whole('in_time')} IS NULL OR {_whole('out_time')} IS NULL OR {_whole('stay_time')} IS NULL
"""

VISITS_BETWEEN_SQL = _with(_LOG_VISITS) + """
SELECT * FROM visits WHERE in_time BETWEEN 1741968000 AND 1742572799
"""

VISIT_FLAGS_SQL = _with(_LOG_VISITS) + """
SELECT *, stay_time > 0 AS entered, stay_time <= 180 AS bounced, stay_time >= 1200 AS deep FROM visits
"""

BUCKET_TUMBLING_SQL = _with(_LOG_VISITS, _bucketed(300)) + "\nSELECT mac, in_time, out_time, stay_time, \"time\" FROM b"

BUCKET_CLOSED_SQL = _with(_LOG_VISITS, _bucketed(300, closed="both")) + "\nSELECT * FROM b"

TIME_BOUNDS_SQL = _with(_LOG_VISITS) + "\nSELECT min(in_time) AS min_time, max(in_time) AS max_time FROM visits"

_ENTRIES = 'SELECT "time", count(*) AS num FROM b WHERE stay_time > 0 GROUP BY "time"'

ENTRIES_PER_MINUTE_SQL = _with(_LOG_VISITS, _bucketed(60)) + "\n" + _ENTRIES

ENTRIES_CLOSED_BOTH_SQL = _with(_LOG_VISITS, _bucketed(60, closed="both")) + "\n" + _ENTRIES

ESTIMATED_FLOW_SQL = _with(_LOG_VISITS, _bucketed(60)) + """
SELECT "time", count(*) * 7 AS num FROM b WHERE stay_time > 0 GROUP BY "time"
"""

_BOUNCE = f"""
SELECT "time", {_rate('j', 'n')} AS jump_rate, j AS jump_num, n AS visit_num
FROM (SELECT "time", CAST(count_if(stay_time <= 180) AS BIGINT) AS j, count(*) AS n FROM b GROUP BY "time")
"""

BOUNCE_RATE_SQL = _with(_LOG_VISITS, _bucketed(300)) + _BOUNCE

BOUNCE_CLOSED_BOTH_SQL = _with(_LOG_VISITS, _bucketed(300, closed="both")) + _BOUNCE

DAILY_BOUNCE_SQL = _with(_LOG_VISITS, _bucketed(86400)) + _BOUNCE

_DEPARTURES = 'SELECT "time", count(*) AS num FROM b GROUP BY "time"'

DEPARTURES_SQL = _with(_LOG_VISITS, _bucketed(300, on="out_time")) + "\n" + _DEPARTURES

DEPARTURES_CLOSED_BOTH_SQL = _with(_LOG_VISITS, _bucketed(300, on="out_time", closed="both")) + "\n" + _DEPARTURES

DAILY_UNIQUE_VISITORS_SQL = _with(_LOG_VISITS, _bucketed(86400)) + """
SELECT "time", count(DISTINCT mac) AS num FROM b WHERE stay_time > 0 GROUP BY "time"
"""

DAILY_DWELL_SQL = _with(_LOG_VISITS, _bucketed(86400)) + """
SELECT "time", count(*) AS visit_num, CAST(sum(stay_time) // count(*) AS BIGINT) AS avg_stay_time
FROM b GROUP BY "time"
"""

DAILY_DEEP_VISITS_SQL = _with(_LOG_VISITS, _bucketed(86400)) + f"""
SELECT "time", {_rate('d', 'n')} AS deep_in_rate, d AS deep_in_num, n AS visit_num
FROM (SELECT "time", CAST(count_if(stay_time >= 1200) AS BIGINT) AS d, count(*) AS n FROM b GROUP BY "time")
"""

DENSE_DAILY_VISITS_SQL = _with(_LOG_VISITS, _bucketed(86400)) + """
, per_day AS (SELECT "time", count(*) AS n FROM b GROUP BY "time"),
spine AS (SELECT unnest(generate_series(min("time"), max("time"), 86400)) AS "time" FROM per_day)
SELECT s."time", coalesce(p.n, 0) AS num FROM spine s LEFT JOIN per_day p ON p."time" = s."time"
"""

CUMULATIVE_VISITORS_SQL = _with(_LOG_VISITS, _bucketed(86400)) + """
, spine AS (SELECT unnest(generate_series(min("time"), max("time"), 86400)) AS "time" FROM b)
SELECT s."time",
       (SELECT count(DISTINCT mac) FROM b WHERE stay_time > 0 AND b."time" <= s."time") AS num
FROM spine s
"""

NEW_VS_RETURNING_SQL = _with(_LOG_VISITS, _bucketed(86400)) + """
, ent AS (SELECT DISTINCT "time", mac FROM b WHERE stay_time > 0),
first_day AS (SELECT mac, min("time") AS fd FROM ent GROUP BY mac)
SELECT e."time",
       CAST(count_if(e."time" = f.fd) AS BIGINT) AS new_num,
       CAST(count_if(e."time" <> f.fd) AS BIGINT) AS old_num
FROM ent e JOIN first_day f ON f.mac = e.mac
GROUP BY e."time"
"""

DAILY_SUMMARY_SQL = _with(_LOG_VISITS) + "," + _daily_summary("left").lstrip("\n")

DAILY_SUMMARY_CLOSED_BOTH_SQL = _with(_LOG_VISITS) + "," + _daily_summary("both").lstrip("\n")

VISIT_CYCLE_SQL = _with(_LOG_VISITS) + _VISIT_CYCLE

CUSTOMER_ACTIVITY_SQL = _with(_LOG_VISITS) + _CUSTOMER_ACTIVITY

VISIT_JSON_RECORDS_SQL = _with(_LOG_VISITS) + """
SELECT '{"mac":' || to_json(mac) || ',"in_time":' || in_time || ',"out_time":' || out_time
       || ',"stay_time":' || stay_time || '}' AS value
FROM visits
"""

# ------------------------------------------------------------------ visits over time, stored flow

PEAK_OCCUPANCY_SQL = _with(_LOG_VISITS) + """,
origin AS (SELECT min(in_time) AS o FROM visits),
present AS (SELECT in_time, out_time FROM visits WHERE stay_time > 0 AND out_time >= in_time),
days AS (SELECT DISTINCT o + 86400 * CAST(floor((in_time - o) / 86400) AS BIGINT) AS d FROM present, origin),
moments AS (
  SELECT d, d AS t FROM days
  UNION SELECT d, in_time FROM days JOIN present ON in_time >= d AND in_time < d + 86400
),
occupied AS (
  SELECT d, t, count(*) AS n FROM moments JOIN present ON t BETWEEN in_time AND out_time GROUP BY d, t
)
SELECT d AS "time", max(n) AS peak_num, arg_max(t, (n, -t)) AS peak_time FROM occupied GROUP BY d
"""

VISITOR_RETENTION_SQL = _with(_LOG_VISITS, _bucketed(604800)) + """,
weeks AS (SELECT DISTINCT mac, "time" AS w FROM b WHERE stay_time > 0),
cohorts AS (SELECT mac, min(w) AS cohort FROM weeks GROUP BY mac),
sizes AS (SELECT cohort, count(*) AS size FROM cohorts GROUP BY cohort)
SELECT cohort, (w - cohort) // 604800 AS week, count(*) AS num,
       floor((200 * count(*) + any_value(size)) / (2 * any_value(size))) / 100.0 AS return_rate
FROM weeks JOIN cohorts ON weeks.mac IS NOT DISTINCT FROM cohorts.mac JOIN sizes USING (cohort)
GROUP BY cohort, w
"""

STORED_ENTRY_RATE_SQL = _with(_LOG_VISITS, _bucketed(60)) + f""",
flow AS (
  SELECT {_bucket('t', 60)} AS "time", sum(n) AS f
  FROM (SELECT {_whole('"time"')} AS t, {_whole('num')} AS n FROM flow_log), origin
  WHERE t IS NOT NULL AND n IS NOT NULL GROUP BY 1
),
entered AS ({_ENTRIES})
SELECT e."time", e.num, CASE WHEN f > 0 THEN floor((200 * e.num + f) / (2 * f)) / 100.0 END AS in_rate
FROM entered e LEFT JOIN flow USING ("time")
"""

# ------------------------------------------------------------------ visits by zone, updated visits


def _sessions(pings: str, name: str) -> str:
    """CTE ``name``: the visits of the relation ``pings`` (``mac, time``)."""
    return f"""
{name}_marks AS (
  SELECT mac, "time",
         CASE WHEN "time" - lag("time") OVER (PARTITION BY mac ORDER BY "time") <= 300 THEN 0 ELSE 1 END AS brk
  FROM (SELECT DISTINCT mac, "time" FROM {pings})
),
{name}_runs AS (
  SELECT mac, "time", sum(brk) OVER (PARTITION BY mac ORDER BY "time" ROWS UNBOUNDED PRECEDING) AS sid
  FROM {name}_marks
),
{name} AS (
  SELECT mac, min("time") AS in_time, max("time") AS out_time, max("time") - min("time") AS stay_time
  FROM {name}_runs GROUP BY mac, sid
)"""


_SHOP_VISITS = """
heard AS (SELECT tanzhen_id, lower(mac) AS mac, "time" FROM probes),
inside AS (SELECT mac, "time" FROM heard WHERE tanzhen_id IN (SELECT tanzhen_id FROM probe_sites WHERE zone = 'shop'))"""

VISIT_FUNNEL_SQL = _with(_PROBES, _SHOP_VISITS, _sessions("inside", "stays")) + f""",
days AS (SELECT DISTINCT {_bucket('"time"', 86400, '-28800')} AS d, mac FROM heard),
entered AS (
  SELECT {_bucket('in_time', 86400, '-28800')} AS d, mac, max(stay_time) AS stay FROM stays GROUP BY 1, 2
)
SELECT d AS "time", count(*) AS heard_num, CAST(count_if(stay > 0) AS BIGINT) AS enter_num,
       CAST(count_if(stay >= 1200) AS BIGINT) AS deep_num
FROM days LEFT JOIN entered USING (d, mac) GROUP BY d
"""

PROBE_COVERAGE_SQL = _with(_PROBES, _SHOP_VISITS, _sessions("inside", "stays")) + """,
met AS (
  SELECT tanzhen_id, count(DISTINCT (s.mac, s.in_time)) AS n
  FROM stays s JOIN heard h ON h.mac = s.mac AND h."time" BETWEEN s.in_time AND s.out_time
  GROUP BY tanzhen_id
),
every AS (SELECT count(*) AS c FROM stays)
SELECT tanzhen_id, coalesce(n, 0) AS visit_num,
       CASE WHEN c > 0 THEN floor((200 * coalesce(n, 0) + c) / (2 * c)) / 100.0 END AS coverage
FROM (SELECT DISTINCT tanzhen_id FROM probe_sites) LEFT JOIN met USING (tanzhen_id), every
"""

VISIT_UPDATE_SQL = _with(
    f"""
pings AS (
  SELECT mac, {_whole('"time"')} AS "time", received_at FROM probe_log
  WHERE mac <> '' AND {_whole('"time"')} IS NOT NULL
),
known AS (SELECT mac, "time" FROM pings WHERE received_at < TIMESTAMP '2025-03-31 16:00:00')""",
    _sessions("known", "stored"),
    _sessions("pings", "updated"),
) + """
SELECT u.*, (SELECT count(*) FROM stored s
             WHERE s.mac = u.mac AND s.in_time >= u.in_time AND s.out_time <= u.out_time) AS replaced_num
FROM updated u
WHERE NOT EXISTS (
  SELECT 1 FROM stored s WHERE s.mac = u.mac AND s.in_time = u.in_time AND s.out_time = u.out_time
)
"""

# ------------------------------------------------------------------ uploads

_UPLOADS = f"""
src AS (
  SELECT line_id, file, line, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
  FROM (SELECT *, trim(line, ' \t\r\n') AS body FROM upload_lines)
),
objs AS (
  SELECT line_id, file, line,
         CASE WHEN is_object THEN json_extract_string(body, '$.tanzhen_id') END AS tanzhen_id,
         CASE WHEN is_object THEN json_extract_string(body, '$.mac') END AS mac,
         CASE WHEN is_object THEN json_extract_string(body, '$.time') END AS "time",
         CASE WHEN is_object THEN json_extract_string(body, '$.rssi') END AS rssi,
         CASE WHEN is_object THEN json_extract_string(body, '$.range') END AS "range"
  FROM src
  WHERE is_object
),
usable AS (
  SELECT line_id, tanzhen_id, mac, {_whole('"time"')} AS "time",
         {_whole('rssi', 'INTEGER')} AS rssi, {_whole('"range"', 'INTEGER')} AS "range"
  FROM objs
  WHERE mac IS NOT NULL AND mac <> '' AND {_whole('"time"')} IS NOT NULL
)"""

SCAN_PROBES_SQL = _with(_UPLOADS) + '\nSELECT line_id, tanzhen_id, mac, "time", rssi, "range" FROM objs'

UPLOAD_INGEST_SQL = _with(_UPLOADS) + "\nSELECT * FROM usable"

UPLOAD_QUARANTINE_SQL = _with(_UPLOADS) + """
SELECT line_id, file, line FROM upload_lines WHERE line_id NOT IN (SELECT line_id FROM usable)
"""

VISITS_FROM_UPLOADS_SQL = (
    _with(
        _UPLOADS,
        _PROBE_VISITS.replace(_PROBES, "\nprobes AS (SELECT mac, \"time\" FROM usable)"),
    )
    + "\nSELECT * FROM visits"
)

ADHOC_DEVICE_PROFILE_SQL = _with(_PROBES, _LOG_VISITS, _PEOPLE_FLOW) + """
, heard AS (SELECT mac, count(*) AS pings FROM probes GROUP BY mac),
stays AS (SELECT mac, count(*) AS visits, CAST(sum(stay_time) AS BIGINT) AS total_stay FROM visits GROUP BY mac)
SELECT coalesce(h.mac, s.mac) AS mac, coalesce(h.pings, 0) AS pings, coalesce(s.visits, 0) AS visits,
       CAST(coalesce(s.total_stay, 0) AS BIGINT) AS total_stay, (SELECT max(num) FROM flow) AS peak_flow
FROM heard h FULL OUTER JOIN stays s ON h.mac = s.mac
"""

# ------------------------------------------------------------------ operations

PROBE_HEALTH_SQL = f"""
WITH r AS (
  SELECT tanzhen_id, mac, {_whole('"time"')} AS t, epoch(received_at) AS arrived,
         (mac IS NOT NULL AND mac <> '') AS has_mac
  FROM probe_log
), p AS (
  SELECT *, has_mac AND t IS NOT NULL AS ping,
         has_mac AND t IS NOT NULL AND arrived - t > 2592000 AS fault
  FROM r
)
SELECT tanzhen_id,
       count(*) AS "rows",
       CAST(count_if(ping) AS BIGINT) AS pings,
       CAST(count_if(NOT coalesce(has_mac, false)) AS BIGINT) AS no_mac,
       CAST(count_if(coalesce(has_mac, false) AND t IS NULL) AS BIGINT) AS bad_time,
       CAST(count_if(fault) AS BIGINT) AS clock_faults,
       CAST(count_if(ping AND NOT fault AND arrived - t > 3600) AS BIGINT) AS backlogged,
       CAST(count_if(ping AND mac <> lower(mac)) AS BIGINT) AS upper_case,
       count(DISTINCT CASE WHEN ping THEN mac END) AS devices
FROM p GROUP BY tanzhen_id
"""

HOURLY_TRAFFIC_PROFILE_SQL = f"""
WITH sound AS (
  SELECT mac, t AS "time" FROM (SELECT *, {_whole('"time"')} AS t FROM probe_log)
  WHERE mac <> '' AND t IS NOT NULL
    AND (received_at IS NULL OR CAST(floor(epoch(received_at)) AS BIGINT) - t <= 30 * 86400)
), flow AS (
  SELECT {_bucket('"time"', 60, '-28800')} AS "time", count(DISTINCT mac) AS num FROM sound GROUP BY 1
), hours AS (
  SELECT CAST((((("time" + 28800) % 86400) + 86400) % 86400) // 3600 AS INTEGER) AS hour, num FROM flow
)
SELECT hour, count(*) AS minutes, {_rate('CAST(sum(num) AS BIGINT)', 'count(*)')} AS avg_devices,
       max(num) AS max_devices
FROM hours GROUP BY hour
"""

STAY_TIME_BANDS_SQL = _with(_LOG_VISITS, _bucketed(86400, origin="-28800")) + """
SELECT "time",
       CASE WHEN stay_time >= 3600 THEN '3600+' WHEN stay_time >= 1200 THEN '1200-3599'
            WHEN stay_time >= 181 THEN '181-1199' WHEN stay_time >= 1 THEN '1-180' ELSE '0' END AS stay_band,
       count(*) AS visit_num
FROM b WHERE stay_time >= 0 GROUP BY 1, 2
"""

DAILY_SUMMARY_LOCAL_DAYS_SQL = _with(_LOG_VISITS) + "," + _daily_summary("left", origin="-28800").lstrip("\n")

# ------------------------------------------------------------------ zones, companions, returning customers

FLOW_ROLLUP_SQL = _with(_PROBES) + f""",
placed AS (
  SELECT lower(mac) AS mac, "time", 'all' AS zone FROM probes
  UNION ALL SELECT lower(mac), "time", zone FROM probes JOIN probe_sites USING (tanzhen_id) WHERE zone IS NOT NULL
),
spans AS (
  SELECT 'minute' AS level, {_bucket('"time"', 60, '0')} AS "time", zone, mac FROM placed
  UNION ALL SELECT 'hour', {_bucket('"time"', 3600, '0')}, zone, mac FROM placed
  UNION ALL SELECT 'day', {_bucket('"time"', 86400, '-28800')}, zone, mac FROM placed
)
SELECT level, "time", zone, count(DISTINCT mac) AS num FROM spans GROUP BY ALL
"""

ZONE_HANDOVER_SQL = _with(
    _PROBES,
    _SHOP_VISITS,
    """
outside AS (
  SELECT mac, "time" FROM heard WHERE tanzhen_id IN (SELECT tanzhen_id FROM probe_sites WHERE zone = 'entrance')
)""",
    _sessions("outside", "passings"),
) + f""",
waits AS (
  SELECT p.in_time, min(i."time") - p.in_time AS wait
  FROM passings p LEFT JOIN inside i ON i.mac = p.mac AND i."time" BETWEEN p.in_time AND p.out_time + 300
  GROUP BY p.mac, p.in_time
)
SELECT {_bucket('in_time', 3600, '0')} AS "time", count(*) AS pass_num, count(wait) AS enter_num,
       {_rate('count(wait)', 'count(*)')} AS enter_rate,
       CAST(floor(sum(wait) / nullif(count(wait), 0)) AS BIGINT) AS avg_wait
FROM waits GROUP BY 1
"""

COMPANION_DEVICES_SQL = _with(_PROBES) + f""",
slots AS (SELECT DISTINCT lower(mac) AS mac, {_bucket('"time"', 300, '0')} AS slot FROM probes),
sizes AS (SELECT mac, count(*) AS n FROM slots GROUP BY mac),
shared AS (
  SELECT a.mac AS mac_a, b.mac AS mac_b, count(*) AS slot_num, count(DISTINCT {_bucket('slot', 86400, '-28800')}) AS days
  FROM slots a JOIN slots b USING (slot) WHERE a.mac < b.mac GROUP BY 1, 2
)
SELECT mac_a, mac_b, slot_num, {_rate('slot_num', '(a.n + b.n - slot_num)')} AS similarity
FROM shared JOIN sizes a ON a.mac = mac_a JOIN sizes b ON b.mac = mac_b
WHERE 2 * slot_num >= a.n + b.n - slot_num AND days >= 2
"""

RETURN_SURVIVAL_SQL = _with(_LOG_VISITS) + """,
firsts AS (SELECT mac, min(in_time) AS first FROM visits WHERE stay_time > 0 GROUP BY mac),
seconds AS (
  SELECT f.mac, f.first, min(v.in_time) AS second
  FROM firsts f LEFT JOIN visits v ON v.mac = f.mac AND v.stay_time > 0 AND v.in_time > f.first GROUP BY ALL
),
waits AS (
  SELECT second IS NOT NULL AS returned,
         (coalesce(second, (SELECT max(in_time) FROM visits)) - first) // 86400 AS wait
  FROM seconds
),
days AS (
  SELECT day, (SELECT count(*) FROM waits WHERE wait >= day) AS open_num,
         (SELECT count(*) FROM waits WHERE wait = day AND returned) AS return_num
  FROM (SELECT unnest(range(0, max(wait) + 1)) AS day FROM waits)
)
SELECT a.day, a.open_num, a.return_num, 1 - product(1 - b.return_num / b.open_num) AS return_chance
FROM days a JOIN days b ON b.day <= a.day GROUP BY ALL
"""

VISITOR_OVERLAP_SQL = _with(_LOG_VISITS, _bucketed(86400)) + """,
entered AS (SELECT DISTINCT mac, "time" FROM b WHERE stay_time > 0),
days AS (SELECT DISTINCT "time" FROM entered),
returned AS (
  SELECT a."time", b."time" AS later_time, count(*) AS num
  FROM entered a JOIN entered b ON a.mac = b.mac AND a."time" < b."time" GROUP BY ALL
)
SELECT a."time", b."time" AS later_time, coalesce(num, 0) AS num
FROM days a JOIN days b ON a."time" < b."time" LEFT JOIN returned c ON c."time" = a."time" AND c.later_time = b."time"
"""

# ------------------------------------------------------------------ the log as tables for later jobs

PROBE_ARCHIVE_SQL = _with(_PROBES) + f""",
days AS (SELECT {_bucket('"time"', 86400, '-28800')} AS d, count(*) AS n FROM probes GROUP BY 1),
stored AS (SELECT {_bucket('"time"', 86400, '-28800')} AS d, count(*) AS n FROM (SELECT DISTINCT * FROM probes) GROUP BY 1)
SELECT d AS "time", stored.n AS sighting_num, days.n - stored.n AS repeat_num FROM days JOIN stored USING (d)
"""

DEVICE_REGISTER_SQL = f"""
WITH sound AS (
  SELECT lower(mac) AS mac, t AS "time" FROM (SELECT *, {_whole('"time"')} AS t FROM probe_log)
  WHERE mac <> '' AND t IS NOT NULL
    AND (received_at IS NULL OR CAST(floor(epoch(received_at)) AS BIGINT) - t <= 30 * 86400)
),
days AS (
  SELECT mac, {_bucket('"time"', 86400, '-28800')} AS d, count(DISTINCT {_bucket('"time"', 3600, '0')}) AS hours,
         min("time") AS lo, max("time") AS hi
  FROM sound GROUP BY 1, 2
)
SELECT mac, min(lo) AS first_time, max(hi) AS last_time, count(*) AS day_num,
       CAST(count_if(hours >= 8) AS BIGINT) AS long_day_num, count_if(hours >= 8) >= 5 AS resident
FROM days GROUP BY mac
"""
