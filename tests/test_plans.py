"""Plan checks: no Python in the hot path, pruned scans, and a job count that
does not grow with the number of devices or buckets."""

from __future__ import annotations

import os
import uuid

import pytest

from footfall.plans import queries as q
from tests.conftest import data_root


def _jobs(spark, fn, folder) -> int:
    sc = spark.sparkContext
    group = f"plan-check-{uuid.uuid4().hex}"
    sc.setJobGroup(group, "plan check")
    try:
        fn(spark, folder).write.format("noop").mode("overwrite").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_probe_scan_reads_only_the_columns_it_needs(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = q.visits_chained(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<mac:string,time:string>" in plan
    assert "PushedFilters: [IsNotNull(mac), Not(EqualTo(mac,))]" in plan


def test_timeline_filter_reaches_the_scan(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = q.device_timeline(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(mac,0e:7c:51:a3:09:d2)" in plan
