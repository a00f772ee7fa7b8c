"""Hand-checked and brute-force cases of zone, companion, clock and summary reports, and of late pings."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pytest
from pyspark.sql import Row

from footfall.operators import clocks, customers, summaries
from footfall.streaming import mark_late, run_probe_sessions

DAY = 86400
PINGS = "tanzhen_id string, mac string, time bigint"
SITES = "tanzhen_id string, zone string"
VISITS = "mac string, in_time bigint, out_time bigint, stay_time bigint"


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def sites(spark):
    return spark.createDataFrame([("e", "entrance"), ("s", "shop"), ("both", "entrance"), ("both", "shop"), ("o", None)], SITES)


def greedy(sets: dict[tuple, int], percent: int) -> list[tuple]:
    total, chosen, found = sum(sets.values()), set(), []
    while 100 * sum(n for s, n in sets.items() if chosen & set(s)) < percent * total:
        added = {p: sum(n for s, n in sets.items() if p in s and not chosen & set(s)) for p in {p for s in sets for p in s} - chosen}
        best = min(added, key=lambda p: (-added[p], p))
        chosen.add(best)
        covered = sum(n for s, n in sets.items() if chosen & set(s))
        found.append((len(found) + 1, best, added[best], math.floor(100 * covered / total + 0.5) / 100))
    return found


def test_clock_fit_ignores_a_wrong_pair():
    true = {"a": -4.0, "b": 1.0, "c": 0.0, "d": 3.0}
    peaks = [Row(probe_a=p, probe_b=q, seconds=true[q] - true[p], weight=9.0) for p, q in combinations(true, 2)]
    peaks[2] = Row(probe_a="a", probe_b="d", seconds=-50, weight=3.0)
    fitted = clocks.fit_offsets(list(true), peaks)
    assert all(abs(fitted[p] - true[p]) < 0.2 for p in true)
    assert clocks.fit_offsets(["a"], []) == {"a": 0.0} and clocks.fit_offsets([], []) == {}


def test_return_chance_leaves_out_those_who_may_still_come(spark):
    def visit(mac, day, stay=60):
        return (mac, day * DAY, day * DAY + stay, stay)

    rows = [visit("a", 0), visit("a", 1), visit("b", 0), visit("b", 3), visit("c", 3), visit("d", 1, 0), visit("e", 4, 0), visit("a", 2)]
    found = rows_of(customers.return_survival(spark.createDataFrame(rows, VISITS)))
    # c is new on day 3 and the log ends on day 4: it stays open for one day.
    assert [r[:3] for r in found] == [(0, 3, 0), (1, 3, 1), (2, 1, 0), (3, 1, 1)]
    assert [round(r[3], 9) for r in found] == [0, round(1 / 3, 9), round(1 / 3, 9), 1]
    assert rows_of(customers.return_survival(spark.createDataFrame([], VISITS))) == []


def test_quantiles_of_any_seven_days_within_their_error(spark):
    draw = random.Random(4)
    visits = [(f"m{i}", (t := 7 + draw.choice((0, 1, 2, 3, 14, 15)) * DAY + draw.randrange(DAY - 7)), t + s, s)
              for i in range(30_000) for s in [int(draw.expovariate(1 / 900))]]
    visits.append(("first", 7, 7, 0))
    found = {r["time"]: r for r in summaries.dwell_quantiles(summaries.daily_stays(spark.createDataFrame(visits, VISITS))).collect()}
    assert sorted(found) == [7 + d * DAY for d in range(16)]
    for day, row in found.items():
        stays = [s for _, t, _, s in visits if day - 6 * DAY <= t < day + DAY]
        assert row["visit_num"] == len(stays)
        for q, value in ((0.5, row["median_stay"]), (0.9, row["p90_stay"])):
            if not stays:
                assert value is None
                continue
            assert sum(s < value for s in stays) <= (q + 0.02) * len(stays)
            assert sum(s <= value for s in stays) >= (q - 0.02) * len(stays)
    assert found[7 + 10 * DAY]["visit_num"] == 0


def test_overlap_of_many_visitors_within_its_error(spark):
    days = {0: range(40_000), 1: range(30_000, 60_000), 2: range(100_000, 100_010)}
    visits = [(f"m{i}", d * DAY, d * DAY + 9, 9) for d, macs in days.items() for i in macs]
    found = {(r[0] // DAY, r[1] // DAY): r[2] for r in summaries.visitor_overlap(summaries.daily_visitors(spark.createDataFrame(visits, VISITS))).collect()}
    assert abs(found[(0, 1)] - 10_000) <= 0.08 * math.sqrt(60_000 * 10_000)
    assert found[(0, 2)] == found[(1, 2)] == 0


def test_late_pings_equal_a_plain_scan(spark):
    draw = random.Random(9)
    start = datetime(2025, 3, 3, tzinfo=timezone.utc)
    # Arrivals over two months, many in one second or at one instant, some unknown.
    arrivals = [start + timedelta(hours=draw.randrange(1500), seconds=draw.randrange(3), microseconds=draw.randrange(3)) for _ in range(400)]
    times = [int(at.timestamp()) - draw.choice((0, 0, 500, 700, 9000)) for at in arrivals]
    rows = [(i, at, time) for i, (at, time) in enumerate(zip(arrivals, times))]
    rows += [(400 + i, None, int(start.timestamp()) + 200 * i - 900) for i in range(5)]
    carried = int(start.timestamp()) - 100
    expected = set()
    for i, at, time in rows:
        before = [t for _, other, t in rows if at is not None and (other is None or other < at)]
        if time < max([carried, *before]) - 600:
            expected.add(i)
    assert 20 < len(expected) < 380 and len({*range(400, 405)} - expected) == 4
    marked = mark_late(spark.createDataFrame(rows, "id int, received_at timestamp, time bigint"), carried, 600).collect()
    assert len(marked) == len(rows)
    assert {r["id"] for r in marked if r["late"]} == expected


def test_occupancy_falls_without_further_pings(spark, sites, tmp_path):
    source, out, register = (str(tmp_path / n) for n in ("in", "out", "sites"))
    sites.write.parquet(register)
    schema = "tanzhen_id string, mac string, time string, rssi string, `range` string, received_at timestamp"

    def run(pings):
        rows = [(p, m, str(t), None, None, None if t == 61 else datetime.fromtimestamp(t, timezone.utc)) for p, m, t in pings]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(source)
        query, job = run_probe_sessions(spark, source, out, str(tmp_path / "ckpt"), outputs=("occupancy",), sites=register)
        query.awaitTermination()
        return job

    job = run([("s", "A", 60), ("s", "b", 61), ("e", "c", 60)])
    assert rows_of(job.read(spark, "occupancy")) == []
    # A second run goes on from the first one's state; its ping settles all minutes before 2,400 s.
    job = run([("s", "a", 400), ("e", "d", 3000)])
    settled = [(60, 1), *[(60 * m, 2) for m in range(2, 7)], *[(60 * m, 1) for m in range(7, 12)]]
    assert rows_of(job.read(spark, "occupancy")) == settled
    job.finish(spark)
    assert rows_of(job.read(spark, "occupancy")) == settled
    with pytest.raises(ValueError):
        run_probe_sessions(spark, source, out, str(tmp_path / "other"), outputs=("occupancy",))
