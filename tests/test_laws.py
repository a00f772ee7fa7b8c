"""Accounting laws on the sample tables: every input row lands in exactly one
of a report and its quarantine."""

from __future__ import annotations

import os

import pytest

from footfall.plans import queries as q
from footfall.sources.readers import read_probe_log, read_visit_log, typed_visits
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_probe_rows_are_clean_or_quarantined(spark, folder):
    total = read_probe_log(spark, q.probe_log_path(folder)).count()
    assert q.clean_probes(spark, folder).count() + q.probe_quarantine(spark, folder).count() == total


def test_visit_rows_are_parsed_or_quarantined(spark, folder):
    raw = read_visit_log(spark, q.visit_log_path(folder))
    parsed = typed_visits(raw).dropna(subset=["in_time", "out_time", "stay_time"]).count()
    assert parsed + q.visit_log_quarantine(spark, folder).count() == raw.count()


def test_distinct_pings_sum_to_pings(spark, folder):
    total = q.distinct_pings(spark, folder).groupBy().sum("pings").first()[0]
    assert total == q.clean_probes(spark, folder).count()


def test_visit_counts_sum_to_visits(spark, folder):
    n = q.bounce_rate_job(spark, folder).groupBy().sum("visit_num").first()[0]
    assert n == q.departures_job(spark, folder).groupBy().sum("num").first()[0]
    assert n == q.daily_summary_job(spark, folder).groupBy().sum("customer_num").first()[0]
