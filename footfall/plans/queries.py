"""Named reports over a table folder.

A table folder holds the collection server's tables as Parquet:
``probe_log.parquet`` (stored probe sightings), ``upload_lines.parquet``
(raw uploaded JSON lines) and ``visit_log.parquet`` (visit records of an
earlier extraction run). Each function here takes ``(spark, folder)``,
runs one report over the whole tables and returns its DataFrame. Jobs that
write output write under a fresh folder in the session's work folder and
return the rows they wrote.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import buckets as bk
from footfall.operators import customers, daily, metrics, probes, summaries, visits
from footfall.plans import jobs
from footfall.plans.session import materialize, new_folder
from footfall.plans.views import views
from footfall.functions.rates import json_records
from footfall.sources.readers import read_probe_log, read_probe_sites, read_upload_lines, read_visit_log, typed_visits

# Address of the always-on device whose timeline ``device_timeline`` reports.
TIMELINE_MAC = "0e:7c:51:a3:09:d2"
# One local week (UTC+8) of arrivals, both ends included.
WEEK_START, WEEK_END = 1741968000, 1742572799
# The shop's clock: UTC+8. A local midnight, as epoch seconds, anchors
# calendar-day grids.
UTC_OFFSET = 8 * 3600
LOCAL_MIDNIGHT = -UTC_OFFSET
# Entries are taken to be one in so many passers-by where only visits are known.
FLOW_FACTOR = 7
# Pings received from this instant on (2025-03-31 16:00 UTC) update the visits of the others.
UPDATE_CUTOFF = 1743436800


def probe_log_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/probe_log.parquet"


def visit_log_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/visit_log.parquet"


def flow_log_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/flow_log.parquet"


def probe_sites_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/probe_sites.parquet"


def upload_lines_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/upload_lines.parquet"


def _pings(spark, folder) -> DataFrame:
    return probes.clean_probes(read_probe_log(spark, probe_log_path(folder)))


def _probe_visits(spark, folder, **kw) -> DataFrame:
    return visits.build_visits(_pings(spark, folder).select("mac", "time"), **kw)


def _visits(spark, folder) -> DataFrame:
    return visits.visits_from_log(read_visit_log(spark, visit_log_path(folder)))


# ------------------------------------------------------------------ probe log


def scan_visits(spark: SparkSession, folder: str) -> DataFrame:
    return typed_visits(read_visit_log(spark, visit_log_path(folder)))


def clean_probes(spark: SparkSession, folder: str) -> DataFrame:
    return _pings(spark, folder)


def probe_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return probes.probe_quarantine(read_probe_log(spark, probe_log_path(folder)))


def distinct_pings(spark: SparkSession, folder: str) -> DataFrame:
    return probes.distinct_pings(_pings(spark, folder))


def distinct_devices(spark: SparkSession, folder: str) -> DataFrame:
    return probes.devices(_pings(spark, folder))


def device_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return probes.device_timeline(_pings(spark, folder), TIMELINE_MAC)


def ping_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return probes.ping_gaps(_pings(spark, folder))


def visits_chained(spark: SparkSession, folder: str) -> DataFrame:
    return _probe_visits(spark, folder, boundaries="chained")


def visits_min_pings2(spark: SparkSession, folder: str) -> DataFrame:
    return _probe_visits(spark, folder, min_device_pings=2)


def customer_activity_from_probes(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_activity(_probe_visits(spark, folder))


def visit_cycle_from_probes(spark: SparkSession, folder: str) -> DataFrame:
    return customers.visit_cycle(_probe_visits(spark, folder))


def chained_closed_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report over chained visits, with days closed at both ends."""
    chained = materialize(_probe_visits(spark, folder, boundaries="chained"), "visits")  # read for origin and report
    return daily.daily_summary(chained, closed="both")


def people_flow_approx(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.people_flow_approx(_pings(spark, folder))


# ------------------------------------------------------------------ visit log


def visit_log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return visits.visit_log_quarantine(read_visit_log(spark, visit_log_path(folder)))


def visits_between(spark: SparkSession, folder: str) -> DataFrame:
    return visits.visits_between(_visits(spark, folder), WEEK_START, WEEK_END)


def visit_flags(spark: SparkSession, folder: str) -> DataFrame:
    return visits.flag_visits(_visits(spark, folder))


def bucket_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    return bk.bucket(_visits(spark, folder), "in_time", 300)


def bucket_closed(spark: SparkSession, folder: str) -> DataFrame:
    return bk.bucket(_visits(spark, folder), "in_time", 300, closed="both")


def time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return visits.time_bounds(_visits(spark, folder))


def entries_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.entries(_visits(spark, folder))


def entries_closed_both(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.entries(_visits(spark, folder), closed="both")


def estimated_flow(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.estimated_flow(metrics.entries(_visits(spark, folder)), FLOW_FACTOR)


def bounce_closed_both(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.bounce_rate(_visits(spark, folder), closed="both")


def departures_closed_both(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.departures(_visits(spark, folder), closed="both")


def daily_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return daily.unique_visitors(_visits(spark, folder))


def daily_unique_visitors_approx(spark: SparkSession, folder: str) -> DataFrame:
    return daily.unique_visitors_approx(_visits(spark, folder))


def daily_dwell(spark: SparkSession, folder: str) -> DataFrame:
    return daily.dwell(_visits(spark, folder))


def daily_bounce(spark: SparkSession, folder: str) -> DataFrame:
    return daily.bounce_rate(_visits(spark, folder))


def daily_deep_visits(spark: SparkSession, folder: str) -> DataFrame:
    return daily.deep_visit_rate(_visits(spark, folder))


def dense_daily_visits(spark: SparkSession, folder: str) -> DataFrame:
    return daily.dense_visits(_visits(spark, folder))


def cumulative_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return daily.cumulative_visitors(_visits(spark, folder))


def new_vs_returning(spark: SparkSession, folder: str) -> DataFrame:
    return daily.new_vs_returning(_visits(spark, folder))


def daily_summary_closed_both(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_summary(_visits(spark, folder), closed="both")


def visit_cycle(spark: SparkSession, folder: str) -> DataFrame:
    return customers.visit_cycle(_visits(spark, folder))


def customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_activity(_visits(spark, folder))


def peak_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return daily.peak_occupancy(_visits(spark, folder))


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.visitor_retention(_visits(spark, folder))


def visit_json_records(spark: SparkSession, folder: str) -> DataFrame:
    return json_records(_visits(spark, folder))


# ------------------------------------------------------------------ uploads


# ------------------------------------------------------------------ jobs


def visit_extraction_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.visit_extraction_job(spark, probe_log_path(folder), new_folder(spark, "visits"), fmt="parquet")


def people_flow_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.people_flow_job(spark, probe_log_path(folder), new_folder(spark, "people-flow"), fmt="parquet")


def entry_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.entry_rate_job(spark, probe_log_path(folder), new_folder(spark, "entry-rate"), fmt="parquet")


def bounce_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.bounce_rate_job(spark, visit_log_path(folder), new_folder(spark, "bounce"), fmt="parquet")


def departures_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.departures_job(spark, visit_log_path(folder), new_folder(spark, "departures"), fmt="parquet")


def daily_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.daily_summary_job(spark, visit_log_path(folder), new_folder(spark, "daily"), fmt="parquet")


def estimated_flow_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_folder(spark, "estimated-flow")
    return jobs.estimated_flow_job(spark, visit_log_path(folder), out, FLOW_FACTOR, fmt="parquet")


def stored_entry_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_folder(spark, "stored-entry-rate")
    return jobs.stored_entry_rate_job(spark, visit_log_path(folder), flow_log_path(folder), out, fmt="parquet")


def visit_update_job(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of the pings received before the cutoff, updated with the pings received since."""
    pings = probes.clean_probes(read_probe_log(spark, probe_log_path(folder)), keep=("received_at",))
    known = F.coalesce(F.col("received_at") < F.timestamp_seconds(F.lit(UPDATE_CUTOFF)), F.lit(False))
    stored, updated = new_folder(spark, "stored-visits"), new_folder(spark, "updated-visits")
    visits.build_visits(pings.where(known).select("mac", "time")).write.parquet(stored)
    return jobs.visit_update_job(spark, stored, pings.where(~known), updated)


def all_reports_run(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.run_pipeline(spark, probe_log_path(folder), new_folder(spark, "reports"), fmt="parquet")


def adhoc_sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """A device profile in SQL over the ``data``, ``visit`` and ``people_flow`` views.

    Per device: ping rows heard in the probe log, visits in the visit file
    and their total stay, next to the log's peak per-minute foot traffic.
    """
    pings = _pings(spark, folder).select("mac", "time")  # all that the statement and the flow read
    visit = _visits(spark, folder)
    flow = metrics.people_flow(pings)
    with views(spark, data=pings, visit=visit, people_flow=flow):
        # Materialized inside the block, while the views are cached; the
        # result (one row per device) outlives the released caches.
        profile = spark.sql(
            """
            WITH heard AS (
              SELECT mac, count(*) AS pings FROM data GROUP BY mac
            ), stays AS (
              SELECT mac, count(*) AS visits, sum(stay_time) AS total_stay
              FROM visit GROUP BY mac
            )
            SELECT coalesce(h.mac, s.mac) AS mac,
                   coalesce(h.pings, 0) AS pings,
                   coalesce(s.visits, 0) AS visits,
                   coalesce(s.total_stay, 0) AS total_stay,
                   (SELECT max(num) FROM people_flow) AS peak_flow
            FROM heard h FULL OUTER JOIN stays s ON h.mac = s.mac
            """
        )
        return materialize(profile, "device-profile")


# ------------------------------------------------------------------ operations


def stay_time_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per local calendar day and stay-time band, from the visit file."""
    return daily.stay_histogram(_visits(spark, folder), origin=LOCAL_MIDNIGHT)


def daily_summary_local_days(spark: SparkSession, folder: str) -> DataFrame:
    """The seven-column daily report on local calendar days, from the visit file."""
    return daily.daily_summary(_visits(spark, folder), origin=LOCAL_MIDNIGHT)


# ------------------------------------------------------------------ customers over time


def return_survival(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that a new customer comes back within so many days, from the visit file."""
    return customers.return_survival(_visits(spark, folder))


def dwell_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile stay over the last seven days, from a written summary per day."""
    return summaries.dwell_quantiles(materialize(summaries.daily_stays(_visits(spark, folder)), "daily-stays"))


def visitor_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For any two days, the devices that entered on both, from a written summary per day."""
    return summaries.visitor_overlap(materialize(summaries.daily_visitors(_visits(spark, folder)), "daily-visitors"))


# ------------------------------------------------------------------ the log as tables for later jobs


def probe_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the probe log by local day, each sighting once."""
    return jobs.probe_archive_job(spark, probe_log_path(folder), new_folder(spark, "archive"), "parquet", LOCAL_MIDNIGHT)


def device_register_job(spark: SparkSession, folder: str) -> DataFrame:
    """All devices heard, and which of them belong to the shop or its staff."""
    return jobs.device_register_job(spark, probe_log_path(folder), new_folder(spark, "devices"), "parquet", origin=LOCAL_MIDNIGHT)


def pseudonymised_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """A copy of the probe log with pseudonyms, made with a new secret that nobody keeps."""
    return jobs.pseudonymised_log_job(spark, probe_log_path(folder), new_folder(spark, "pseudonymised"), secrets.token_hex(), "parquet")
