"""Hand-checked cases of the reports on occupancy, retention, zones, stored flow, updates and operations."""

from __future__ import annotations

from footfall import operators as ops
from footfall.plans import jobs

DAY, WEEK = 86400, 7 * 86400
VISITS = "mac string, in_time bigint, out_time bigint, stay_time bigint"


def visits_of(spark, rows):
    return spark.createDataFrame([(m, a, b, b - a) for m, a, b in rows], VISITS)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_peak_counts_both_ends_and_earlier_days(spark):
    visits = visits_of(
        spark,
        [
            ("a", 0, 100),
            ("b", 100, 200),  # meets a at second 100
            ("c", 150, 150),  # never present
            ("d", DAY - 10, DAY + 500),  # still there on the next day
            ("e", DAY + 500, DAY + 600),
            ("f", DAY + 501, DAY + 502),
            ("g", 3 * DAY - 1, 4 * DAY + 5),
            ("h", 4 * DAY + 6, 4 * DAY + 9),  # the peak is the day's first second
        ],
    )
    assert rows_of(ops.peak_occupancy(visits)) == [
        (0, 2, 100),
        (DAY, 2, DAY + 500),
        (2 * DAY, 1, 3 * DAY - 1),
        (4 * DAY, 1, 4 * DAY),
    ]


def test_retention_by_first_week(spark):
    visits = visits_of(
        spark,
        [
            ("a", 0, 0),  # opens the first week but does not enter
            ("a", WEEK, WEEK + 9),
            ("b", 5, 9),
            ("c", 6, 9),
            ("c", 2 * WEEK, 2 * WEEK + 1),
            ("c", 2 * WEEK + 5, 2 * WEEK + 6),
        ],
    )
    assert rows_of(ops.visitor_retention(visits)) == [(0, 0, 2, 1.0), (0, 2, 1, 0.5), (WEEK, 0, 1, 1.0)]


def test_entry_rate_from_stored_flow(spark):
    visits = visits_of(spark, [("z", 100, 100), ("a", 130, 140), ("b", 159, 170), ("c", 160, 170), ("d", 220, 230)])
    flow = spark.createDataFrame(
        [(100, 2), (159, 1), (160, 0), (None, 5), (220, None), (40, 9)], "time bigint, num bigint"
    )
    assert {tuple(r) for r in ops.entry_rate_from_flow(visits, flow).collect()} == {
        (100, 2, 0.67),
        (160, 1, None),
        (220, 1, None),
    }


def test_estimated_flow_feeds_the_stored_entry_rate(spark, tmp_path):
    visit_file, flow_file = str(tmp_path / "visits"), str(tmp_path / "flow")
    visits_of(spark, [("a", 0, 5), ("b", 10, 20), ("c", 70, 90), ("d", 75, 75)]).write.json(visit_file)
    flow = jobs.estimated_flow_job(spark, visit_file, flow_file, factor=4)
    assert rows_of(flow) == [(0, 8), (60, 4)]
    rates = jobs.stored_entry_rate_job(spark, visit_file, flow_file, str(tmp_path / "rates"))
    assert rows_of(rates) == [(0, 2, 0.25), (60, 1, 0.25)]


SITES = [("in", "shop"), ("in", "shop"), ("door", "entrance"), ("new", None)]


def zoned(spark):
    sites = spark.createDataFrame(SITES, "tanzhen_id string, zone string")
    heard = [
        ("in", "AA", 0),
        ("in", "aa", 300),  # one device, one visit of 300 s
        ("door", "aa", 150),
        ("door", "aa", 301),  # after the visit
        ("in", "bb", 5000),
        ("in", "bb", 5000),
        ("door", "cc", DAY - 1),
        ("other", "dd", DAY),
        *[("in", "ee", DAY + t) for t in range(0, 1201, 300)],
    ]
    return spark.createDataFrame(heard, "tanzhen_id string, mac string, time bigint"), sites


def test_update_equals_a_rebuild(spark):
    old = [("a", t) for t in (0, 100, 600, 5000)] + [("b", 0), ("b", 300)]
    new = [("a", 350), ("a", 5000), ("b", 200), ("c", 7), ("a", 9000)]
    frames = [spark.createDataFrame(rows, "mac string, time bigint") for rows in (old, new, old + new)]
    updated = ops.update_visits(ops.build_visits(frames[0]), frames[1])
    assert rows_of(updated.drop("replaced_num")) == rows_of(ops.build_visits(frames[2]))
    changed = updated.where("replaced_num is not null")
    # The late ping at 350 joins two visits; b's lies inside its visit.
    assert rows_of(changed) == [("a", 0, 600, 600, 2), ("a", 9000, 9000, 0, 0), ("c", 7, 7, 0, 0)]
    assert ops.update_visits(updated, frames[1]).where("replaced_num is not null").count() == 0


def test_local_days_and_stay_bands_split_at_local_midnight(spark):
    midnight = 1741017600  # 2025-03-04 00:00 in UTC+8
    visits = visits_of(
        spark, [("a", midnight - 1, midnight + 179), ("a", midnight, midnight + 1200), ("b", midnight + 5, midnight + 5)]
    )
    days = ops.daily_summary(visits, origin=-8 * 3600)
    assert rows_of(days) == [(midnight - DAY, 1.0, 0.0, 180, 1, 0, 1), (midnight, 0.5, 0.5, 600, 0, 1, 2)]
    assert rows_of(ops.stay_histogram(visits, origin=-8 * 3600)) == [
        (midnight - DAY, "1-180", 1),
        (midnight, "0", 1),
        (midnight, "1200-3599", 1),
    ]


def test_empty_days_between_far_apart_visits(spark):
    far = 5000 * DAY
    visits = visits_of(spark, [("a", 0, 9), ("b", far, far + 9)])
    days = ops.daily_summary(visits)
    assert days.count() == 5001 == days.select("time").distinct().count()
    assert rows_of(days.where(f"time = {far - DAY}").fillna(-1)) == [(far - DAY, -1.0, -1.0, -1, 0, 0, 0)]
    assert {r.num for r in ops.cumulative_visitors(visits).where(f"time < {far}").collect()} == {1}


def test_traffic_by_local_hour(spark):
    ten = 1741017600 + 10 * 3600
    pings = [("a", ten), ("b", ten + 59), ("a", ten + 60), ("a", ten + DAY), ("a", ten - 1)]
    profile = ops.traffic_profile(spark.createDataFrame(pings, "mac string, time bigint"))
    assert rows_of(profile) == [(9, 1, 1.0, 1), (10, 3, 1.33, 2)]
