"""Hand-checked cases around every threshold: gaps of 300 and 301 s, stays of
180/181 and 1199/1200 s, a duplicate ping, a one-ping device, bucket
boundaries and an empty day."""

from __future__ import annotations

import pytest
from footfall import operators as ops
from footfall.plans.jobs import load_visit_file

T0 = 1492913100
PINGS = {
    "A": [0, 60, 180, 481, 781, 86400, 86460],
    "B": [60, 360, 660, 960, 1260],
    "C": [300],
    "D": [30, 30, 211, 259300],
    "E": [90000, 90300, 90600, 90900, 91199],
}


@pytest.fixture(scope="module")
def pings(spark):
    rows = [(m, T0 + t) for m, ts in PINGS.items() for t in ts]
    return spark.createDataFrame(rows, "mac string, time bigint")


@pytest.fixture(scope="module")
def visits(pings):
    return ops.build_visits(pings).cache()


def rel(df, *cols, shift=("time",)):
    """Rows with times relative to T0, sorted."""
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple((v - T0) if (c in shift and v is not None) else v for c, v in zip(cols, r)))
    return sorted(out, key=lambda r: tuple((x is None, x) for x in r))


def test_visits(visits):
    assert rel(visits, "mac", "in_time", "out_time", "stay_time", shift=("in_time", "out_time")) == [
        ("A", 0, 180, 180),
        ("A", 481, 781, 300),
        ("A", 86400, 86460, 60),
        ("B", 60, 1260, 1200),
        ("C", 300, 300, 0),
        ("D", 30, 211, 181),
        ("D", 259300, 259300, 0),
        ("E", 90000, 91199, 1199),
    ]


def test_entries(visits):
    assert rel(ops.entries(visits), "time", "num") == [(0, 2), (60, 1), (480, 1), (86400, 1), (90000, 1)]


def test_people_flow(pings):
    got = dict(rel(ops.people_flow(pings), "time", "num"))
    two = {0, 60, 180}
    one = {300, 360, 480, 660, 780, 960, 1260, 86400, 86460, 90000, 90300, 90600, 90900, 91140, 259260}
    assert got == {**{t: 2 for t in two}, **{t: 1 for t in one}}


def test_entry_rate(visits, pings):
    got = rel(ops.entry_rate_from(visits, pings), "time", "num", "in_rate")
    assert got == [(0, 2, 1.0), (60, 1, 0.5), (480, 1, 1.0), (86400, 1, 1.0), (90000, 1, 1.0)]


def test_bounce(visits):
    got = rel(ops.bounce_rate(visits), "time", "jump_rate", "jump_num", "visit_num")
    assert got == [(0, 0.33, 1, 3), (300, 0.5, 1, 2), (86400, 1.0, 1, 1), (90000, 0.0, 0, 1), (259200, 1.0, 1, 1)]


def test_departures(visits):
    got = rel(ops.departures(visits), "time", "num")
    assert got == [(180, 3), (780, 1), (1080, 1), (86280, 1), (91080, 1), (259080, 1)]


def test_cumulative(visits):
    got = rel(ops.cumulative_visitors(visits), "time", "num")
    assert got == [(0, 3), (86400, 4), (172800, 4), (259200, 4)]


def test_visit_cycle(visits):
    got = sorted(tuple(r) for r in ops.visit_cycle(visits).collect())
    assert got == [("A", 3, 43200.0), ("B", 1, None), ("D", 1, None), ("E", 1, None)]


def test_customer_activity(visits):
    got = sorted(tuple(r) for r in ops.customer_activity(visits).collect())
    assert got == [("A", 2, "medium"), ("B", 3, "medium"), ("D", 3, "medium"), ("E", 1, "high")]


def test_daily_summary_with_empty_day(visits):
    got = rel(ops.daily_summary(visits), *[c for c in ops.daily_summary(visits).columns])
    assert got == [
        (0, 0.4, 0.2, 372, 3, 0, 5),
        (86400, 0.5, 0.0, 629, 1, 1, 2),
        (172800, None, None, None, 0, 0, 0),
        (259200, 1.0, 0.0, 0, 0, 0, 1),
    ]


def test_chained_boundaries(pings):
    got = rel(
        ops.build_visits(pings, boundaries="chained"), "mac", "in_time", "out_time", shift=("in_time", "out_time")
    )
    assert got == [
        ("A", 0, 481),
        ("A", 481, 86400),
        ("A", 86400, 86460),
        ("B", 60, 1260),
        ("D", 30, 259300),
        ("E", 90000, 91199),
    ]


def test_chained_duplicate_last_second_opens(spark):
    # Two rows at the last second after a long gap: the first of them is not
    # the device's last row, so it opens a zero-length visit.
    df = spark.createDataFrame([("X", 0), ("X", 1000), ("X", 1000), ("Y", 5), ("Y", 5)], "mac string, time bigint")
    got = sorted(tuple(r) for r in ops.build_visits(df, boundaries="chained").collect())
    assert got == [("X", 0, 1000, 1000), ("X", 1000, 1000, 0), ("Y", 5, 5, 0)]


def test_min_device_pings(pings, visits):
    got = ops.build_visits(pings, min_device_pings=2)
    assert sorted(got.collect()) == sorted(r for r in visits.collect() if r.mac != "C")


def test_closed_both_entries(visits):
    got = rel(ops.entries(visits, closed="both"), "time", "num")
    assert got == [(0, 3), (60, 1), (480, 1), (86340, 1), (86400, 1), (89940, 1), (90000, 1)]


def test_closed_both_bounce(visits):
    got = rel(ops.bounce_rate(visits, closed="both"), "time", "jump_rate", "jump_num", "visit_num")
    assert got == [
        (0, 0.5, 2, 4),
        (300, 0.5, 1, 2),
        (86100, 1.0, 1, 1),
        (86400, 1.0, 1, 1),
        (89700, 0.0, 0, 1),
        (90000, 0.0, 0, 1),
        (259200, 1.0, 1, 1),
    ]


def test_closed_both_daily(visits):
    df = ops.daily_summary(visits, closed="both")
    got = rel(df, *df.columns)
    assert got[0] == (0, 0.5, 0.17, 320, 3, 0, 6)
    assert got[1:] == rel(ops.daily_summary(visits), *df.columns)[1:]


def test_dirty_json_probes(spark, tmp_path):
    # Made-up dirty log lines: only the first two are usable pings.
    p = tmp_path / "log.json"
    p.write_text('{"mac":"a","time":"1"}\n{"mac":"a","time":2}\n{"mac":"a","time":"x"}\n{"time":"3"}\nnot json\n')
    from footfall.sources import read_probes

    got = sorted(tuple(r) for r in ops.clean_probes(read_probes(spark, str(p))).select("mac", "time").collect())
    assert got == [("a", 1), ("a", 2)]


def test_visit_file_quoted_or_bare(spark, tmp_path):
    p = tmp_path / "visits.json"
    p.write_text(
        '{"mac":"m","in_time":"10","out_time":"20","stay_time":"10"}\n'
        '{"mac":"m","in_time":10,"out_time":20,"stay_time":10}\n'
        '{"mac":"m","in_time":"xxxxxx","out_time":"20","stay_time":"10"}\n'
    )
    got = load_visit_file(spark, str(p)).collect()
    assert [tuple(r) for r in got] == [("m", 10, 20, 10)]


def test_rate_rounds_half_up(spark):
    df = spark.createDataFrame([(29, 200), (1, 3), (2, 3), (1, 8), (0, 0), (5, None)], "n long, d long")
    from footfall.functions import rate

    assert [r[0] for r in df.select(rate("n", "d")).collect()] == [0.15, 0.33, 0.67, 0.13, None, None]


def test_whole_number_parsing(spark):
    from footfall.functions import int32, whole_number

    vals = [" 12", "12 ", "-7", "+5", "1.0", "NaN", "17410O3200", "", None, "99999999999999999999", "\t3\r"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(whole_number("v")).collect()]
    assert got == [12, 12, -7, None, None, None, None, None, None, None, 3]
    big = spark.createDataFrame([("3000000000",), ("-5",)], "v string")
    assert [r[0] for r in big.select(int32("v")).collect()] == [None, -5]


def test_bucket_before_origin(spark):
    df = spark.createDataFrame([(-1,), (0,), (59,), (60,)], "t long")
    got = [r[0] for r in ops.bucket(df, "t", 60, origin=0).select("time").collect()]
    assert got == [-60, 0, 0, 60]


def test_spine_over_many_chunks(spark):
    # 10,001 buckets span three generation chunks; every bucket appears once.
    bounds = spark.createDataFrame([(-3600, -3600 + 60 * 10000)], "lo long, hi long")
    times = sorted(r.time for r in ops.bucket_spine(bounds, 60).collect())
    assert times == list(range(-3600, -3600 + 60 * 10001, 60))


def test_fill_buckets_counts_and_nulls(spark):
    series = spark.createDataFrame([(0, 2, 0.5), (180, 1, None)], "time long, num long, rate double")
    got = sorted(tuple(r) for r in ops.fill_buckets(series, 60, counts=("num",)).collect())
    assert got == [(0, 2, 0.5), (60, 0, None), (120, 0, None), (180, 1, None)]


def test_activity_tier_boundaries(spark):
    day = 86400
    # One entered visit per made-up device, ending the given whole days before the latest arrival.
    idle = {"d0": 0, "d1": 1, "d2": 2, "d7": 7, "d8": 8, "d14": 14, "d15": 15}
    rows = [(m, 100 * day - d * day - (1 if d else 0), 100 * day - d * day + 10, 10 + (1 if d else 0)) for m, d in idle.items()]
    rows.append(("latest", 100 * day, 100 * day, 0))
    visits = spark.createDataFrame(rows, "mac string, in_time bigint, out_time bigint, stay_time bigint")
    got = {r.mac: (r.idle_days, r.tier) for r in ops.customer_activity(visits).collect()}
    assert "latest" not in got
    assert got == {
        "d0": (0, "high"),
        "d1": (1, "high"),
        "d2": (2, "medium"),
        "d7": (7, "medium"),
        "d8": (8, "low"),
        "d14": (14, "low"),
        "d15": (15, "dormant"),
    }
