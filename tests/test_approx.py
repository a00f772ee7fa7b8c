"""Approximate distinct counts: exact for small counts, within a few percent above."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from footfall import operators as ops
from footfall.plans import queries as q
from tests.conftest import data_root


def _pings_with_k_devices(spark, kmax: int, step: int):
    # Made-up device addresses: minute k holds exactly k distinct devices,
    # each heard twice (two probes), so repeats must not count.
    ks = spark.range(1, kmax + 1, step).select(F.col("id").alias("k"))
    rows = ks.select("k", F.explode(F.sequence(F.lit(1), F.col("k").cast("int"))).alias("i"))
    once = rows.select(
        F.format_string("aa:%06x:%04x", F.col("k"), F.col("i")).alias("mac"),
        (F.col("k") * 60 + F.col("i") % 60).alias("time"),
    )
    return once.unionAll(once)


def _check(approx, exact):
    joined = approx.alias("a").join(exact.alias("e"), "time")
    rows = joined.select("time", F.col("a.num").alias("est"), F.col("e.num").alias("exact")).collect()
    assert len(rows) == exact.count() == approx.count()
    errs = []
    for r in rows:
        if r.exact <= 100:
            assert r.est == r.exact, r
        errs.append(abs(r.est - r.exact) / r.exact)
    assert max(errs) <= 0.10
    assert sorted(errs)[int(0.95 * (len(errs) - 1))] <= 0.05


def test_people_flow_approx_bounds(spark):
    pings = _pings_with_k_devices(spark, 3000, 7)
    _check(ops.people_flow_approx(pings, origin=0), ops.people_flow(pings, origin=0))


def test_unique_visitors_approx_bounds(spark):
    pings = _pings_with_k_devices(spark, 3000, 11)
    visits = pings.select("mac", F.col("time").alias("in_time")).distinct()
    visits = visits.select("mac", "in_time", (F.col("in_time") + 5).alias("out_time"), F.lit(5).cast("long").alias("stay_time"))
    _check(ops.unique_visitors_approx(visits, width=60, origin=0), ops.unique_visitors(visits, width=60, origin=0))


def test_reports_on_tables(spark):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_root(), folder)
        _check(q.people_flow_approx(spark, path), q.people_flow_job(spark, path))
        _check(q.daily_unique_visitors_approx(spark, path), q.daily_unique_visitors(spark, path))
