"""How many rows the reports on the probe log send from task to task."""

from __future__ import annotations

from footfall.operators import clocks
from footfall.plans import jobs
from footfall.streaming import mark_late

PINGS = "tanzhen_id string, mac string, time bigint"
SITES = [("p0", "entrance"), ("p1", "shop"), ("p2", "shop")]


def shuffled_rows(df) -> int:
    """Rows that all shuffles of ``df`` write when it runs."""
    df.collect()

    def count(plan) -> int:
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return count(plan.executedPlan())
        if kind.endswith("QueryStageExec"):
            return count(plan.plan())
        if kind == "ReusedExchangeExec":
            return 0
        own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
        return own + sum(count(plan.children().apply(i)) for i in range(plan.children().size()))

    return count(df._jdf.queryExecution().executedPlan())


def heard(spark, devices: int = 40, seconds: int = 1200):
    """Every device, heard by three probes every fourth second."""
    rows = [(f"p{p}", f"m{d}", t) for d in range(devices) for t in range(d % 4, seconds, 4) for p in range(3)]
    return spark.createDataFrame(rows, PINGS).coalesce(2).localCheckpoint(), len(rows)


def test_clock_differences_send_each_ping_once(spark):
    pings, number = heard(spark)
    # Pings of the first minute are also in the hour before; 726 differences of three pairs at most are added up.
    assert shuffled_rows(clocks.clock_differences(pings)) < 1.2 * number


def test_most_pings_are_found_late_or_not_where_they_are(spark):
    rows = [(i, 4 * i - (9000 if i % 50 == 0 else 0)) for i in range(5000)]
    pings = spark.createDataFrame(rows, "id int, time bigint").selectExpr("id", "time", "timestamp_seconds(4 * (id div 10) * 10) AS received_at")
    pings = pings.coalesce(2).localCheckpoint()
    marked = mark_late(pings, None, 600)
    # Ten pings arrive together; only instants, seconds and minutes are sent.
    assert shuffled_rows(marked) < len(rows)
    assert {r["id"] for r in marked.collect() if r["late"]} == {i for i in range(200, 5000, 50)} | {50, 100, 150}


def test_archive_sends_each_ping_once(spark, tmp_path):
    pings, number = heard(spark)
    pings = pings.selectExpr("*", "CAST(null AS INT) AS rssi", "1 AS `range`")
    archive = str(tmp_path / "archive")
    assert shuffled_rows(jobs.new_sightings(pings, archive)) == number
    jobs.archive_sightings(pings.where("time < 600"), archive)
    again = jobs.new_sightings(pings, archive)
    assert again.count() == number / 2
    assert shuffled_rows(again) == 1.5 * number
