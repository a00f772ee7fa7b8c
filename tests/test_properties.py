"""Properties checked on generated pings against brute-force Python."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from footfall import operators as ops

GAP = 300

# Made-up devices and second offsets; small ranges so gaps near 300 s,
# repeated seconds and day boundaries are all common.
pings_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "B", "c"]), st.integers(min_value=-700, max_value=180000)),
    min_size=1,
    max_size=60,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def brute_visits(rows):
    by_mac = defaultdict(list)
    for mac, t in rows:
        by_mac[mac].append(t)
    out = []
    for mac, ts in by_mac.items():
        ts = sorted(set(ts))
        start = prev = ts[0]
        for t in ts[1:]:
            if t - prev > GAP:
                out.append((mac, start, prev, prev - start))
                start = t
            prev = t
        out.append((mac, start, prev, prev - start))
    return sorted(out)


def brute_chained(rows):
    by_mac = defaultdict(list)
    for mac, t in rows:
        by_mac[mac].append(t)
    out = []
    for mac, ts in by_mac.items():
        ts = sorted(ts)
        if len(ts) < 2:
            continue
        opens = [ts[0]]
        for i in range(1, len(ts)):
            if i < len(ts) - 1 and ts[i] - ts[i - 1] > GAP:
                opens.append(ts[i])
        for j, start in enumerate(opens):
            end = opens[j + 1] if j + 1 < len(opens) else ts[-1]
            out.append((mac, start, end, end - start))
    return sorted(out)


def brute_gaps(rows):
    by_mac = defaultdict(list)
    for mac, t in rows:
        by_mac[mac].append(t)
    out = []
    for mac, ts in by_mac.items():
        ts = sorted(ts)
        for i, t in enumerate(ts):
            out.append((mac, t, None if i == 0 else t - ts[i - 1]))
    return sorted(out, key=lambda r: (r[0], r[1], r[2] is None, r[2] or 0))


def frame(spark, rows, partitions=3):
    return spark.createDataFrame(rows, "mac string, time bigint").repartition(partitions)


@SETTINGS
@given(rows=pings_strategy)
def test_visits_match_brute_force(spark, rows):
    got = sorted(tuple(r) for r in ops.build_visits(frame(spark, rows)).collect())
    assert got == brute_visits(rows)


@SETTINGS
@given(rows=pings_strategy)
def test_visits_ignore_order_partitioning_and_repeats(spark, rows):
    a = sorted(tuple(r) for r in ops.build_visits(frame(spark, rows, 1)).collect())
    b = sorted(tuple(r) for r in ops.build_visits(frame(spark, list(reversed(rows)) * 2, 5)).collect())
    assert a == b
    by_mac = defaultdict(list)
    for mac, i, o, s in a:
        assert s == o - i >= 0
        by_mac[mac].append((i, o))
    for spans in by_mac.values():
        spans.sort()
        for (_, o1), (i2, _) in zip(spans, spans[1:]):
            assert i2 - o1 > GAP


@SETTINGS
@given(rows=pings_strategy)
def test_chained_matches_brute_force(spark, rows):
    got = sorted(tuple(r) for r in ops.build_visits(frame(spark, rows), boundaries="chained").collect())
    assert got == brute_chained(rows)


@SETTINGS
@given(rows=pings_strategy)
def test_ping_gaps_match_brute_force(spark, rows):
    got = sorted(
        (tuple(r) for r in ops.ping_gaps(frame(spark, rows), block=3600).collect()),
        key=lambda r: (r[0], r[1], r[2] is None, r[2] or 0),
    )
    assert got == brute_gaps(rows)


@SETTINGS
@given(rows=pings_strategy)
def test_daily_laws(spark, rows):
    visits = ops.build_visits(frame(spark, rows)).cache()
    n_visits = visits.count()
    entered_macs = visits.filter("stay_time > 0").select("mac").distinct().count()
    daily = ops.daily_summary(visits).collect()
    assert sum(r.customer_num for r in daily) == n_visits
    assert sum(r.new_num for r in daily) == entered_macs
    uniq = {r.time: r.num for r in ops.unique_visitors(visits).collect()}
    for r in daily:
        assert r.new_num + r.old_num == uniq.get(r.time, 0)
    assert sum(r.visit_num for r in ops.bounce_rate(visits).collect()) == n_visits
    assert sum(r.num for r in ops.departures(visits).collect()) == n_visits
    cum = [r.num for r in ops.cumulative_visitors(visits).orderBy("time").collect()]
    assert cum == sorted(cum) and (cum[-1] if cum else 0) == entered_macs
    visits.unpersist()


@SETTINGS
@given(rows=pings_strategy)
def test_measured_entry_rate_at_most_one(spark, rows):
    pings = frame(spark, rows)
    rates = [r.in_rate for r in ops.entry_rate_from(ops.build_visits(pings), pings).collect()]
    assert all(x is not None and x <= 1.0 for x in rates)


visits_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c"]),
        st.integers(min_value=-400, max_value=2000),
        st.sampled_from([0, 1, 180, 181, 1199, 1200]),
    ),
    min_size=1,
    max_size=40,
)


def brute_closed_both(rows, width):
    origin = min(t for _, t, _ in rows)
    visits = defaultdict(int)
    jumps = defaultdict(int)
    for _, t, stay in set(rows):
        b = origin + width * ((t - origin) // width)
        buckets = [b] + ([b - width] if t > origin and (t - origin) % width == 0 else [])
        for x in buckets:
            visits[x] += 1
            jumps[x] += stay <= 180
    return sorted((x, jumps[x], visits[x]) for x in visits)


@SETTINGS
@given(rows=visits_strategy)
def test_closed_both_bounce_matches_brute_force(spark, rows):
    df = spark.createDataFrame(
        [(m, t, t + s, s) for m, t, s in rows], "mac string, in_time bigint, out_time bigint, stay_time bigint"
    ).dropDuplicates()
    got = sorted((r.time, r.jump_num, r.visit_num) for r in ops.bounce_rate(df, width=60, closed="both").collect())
    assert got == brute_closed_both(rows, 60)
