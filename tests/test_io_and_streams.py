"""Sources and sinks round trips, SQL views, and the streams on hand-built files."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from footfall import operators as ops
from footfall import schemas
from footfall.plans.views import views
from footfall.sources import read_flow, read_jsonl, read_probes, read_visits, write_jsonl
from footfall.streaming import run_probe_ingest, run_probe_sessions

T0 = 1492913100
PINGS = {
    "A": [0, 60, 180, 481, 781, 86400, 86460],
    "B": [60, 360, 660, 960, 1260],
    "C": [300],
    "D": [30, 30, 211, 259300],
    "E": [90000, 90300, 90600, 90900, 91199],
}


def _write_lines(path, records, mtime):
    with open(path, "w") as fh:
        for r in records:
            fh.write(json.dumps(r) + "\n")
    os.utime(path, (mtime, mtime))


def test_jsonl_round_trip_keeps_nulls(spark, tmp_path):
    df = spark.createDataFrame(
        [(2, None, 0.5, None, 1, 0, 3), (1, 0.25, None, 10, 0, 1, 2)], schemas.DAILY_SUMMARY
    )
    out = str(tmp_path / "daily")
    write_jsonl(df, out, single_file=True, sort_by="time")
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    lines = open(os.path.join(out, files[0])).read().splitlines()
    assert [json.loads(x)["time"] for x in lines] == [1, 2]
    assert '"jump_out_rate":null' in lines[1]
    back = read_jsonl(spark, out, schemas.DAILY_SUMMARY)
    assert sorted(back.collect()) == sorted(df.collect())
    # Writing again replaces the earlier output.
    write_jsonl(df.limit(1), out, single_file=True)
    assert read_jsonl(spark, out, schemas.DAILY_SUMMARY).count() == 1


def test_read_flow_and_visits_quoted_or_bare(spark, tmp_path):
    flow = tmp_path / "flow.json"
    flow.write_text('{"time":"60","num":"3"}\n{"time":120,"num":4}\n')
    assert sorted(tuple(r) for r in read_flow(spark, str(flow)).collect()) == [(60, 3), (120, 4)]
    vis = tmp_path / "visits.json"
    vis.write_text('{"mac":"m","in_time":" 10","out_time":20,"stay_time":"10"}\n{"mac":"n","in_time":"x"}\n')
    got = sorted(tuple(r) for r in read_visits(spark, str(vis)).collect())
    assert got == [("m", 10, 20, 10), ("n", None, None, None)]


def test_views_are_released(spark):
    df = spark.createDataFrame([("a", 1)], "mac string, time bigint")
    with views(spark, data=df) as s:
        assert s.sql("SELECT count(*) FROM data").first()[0] == 1
        assert spark.catalog.tableExists("data")
    assert not spark.catalog.tableExists("data")


def test_ordered_series(spark):
    df = spark.createDataFrame([(3, 1), (1, 2), (2, 3)], "time long, num long").repartition(3)
    assert [r.time for r in ops.ordered_series(df).collect()] == [1, 2, 3]


@pytest.fixture()
def golden_files(tmp_path):
    """The hand-checked pings as two JSON-lines files, arriving in order."""
    src = tmp_path / "incoming"
    src.mkdir()
    rows = [{"tanzhen_id": "p1", "mac": m, "time": str(T0 + t), "rssi": "-50", "range": "3"} for m, ts in PINGS.items() for t in ts]
    first = [r for r in rows if int(r["time"]) - T0 <= 481]
    rest = [r for r in rows if int(r["time"]) - T0 > 481]
    return src, first, rest


def test_probe_sessions_equal_batch_across_a_restart(spark, tmp_path, golden_files):
    src, first, rest = golden_files
    out, ckpt = str(tmp_path / "live"), str(tmp_path / "ckpt")
    _write_lines(src / "a.json", first, 1_700_000_000)
    query, job = run_probe_sessions(spark, str(src), out, ckpt, fmt="json", max_files_per_trigger=1)
    query.awaitTermination()
    # A visit of A is still open: nothing later has arrived to close it.
    early = {tuple(r) for r in job.read(spark, "visits").collect()}
    assert ("A", T0 + 481, T0 + 481, 0) not in early
    _write_lines(src / "b.json", rest, 1_700_000_100)
    query, job = run_probe_sessions(spark, str(src), out, ckpt, fmt="json", max_files_per_trigger=1)
    query.awaitTermination()
    job.finish(spark)
    batch = spark.createDataFrame([(m, T0 + t) for m, ts in PINGS.items() for t in ts], "mac string, time bigint")
    assert sorted(job.read(spark, "visits").collect()) == sorted(ops.build_visits(batch).collect())
    assert sorted(job.read(spark, "flow").collect()) == sorted(ops.people_flow(batch, origin=0).collect())
    assert job.read(spark, "late").count() == 0


def test_resuming_a_finished_stream_repeats_nothing(spark, tmp_path):
    src, out, ckpt = tmp_path / "incoming", str(tmp_path / "live"), str(tmp_path / "ckpt")
    src.mkdir()

    def run(name, pings, at):
        _write_lines(src / name, [{"tanzhen_id": "p", "mac": m, "time": str(T0 + t)} for m, t in pings], at)
        query, job = run_probe_sessions(spark, str(src), out, ckpt, fmt="json")
        query.awaitTermination()
        return job

    def found(job, name):
        return sorted(tuple(r) for r in job.read(spark, name).collect())

    minute = T0 - T0 % 60
    job = run("a.json", [("A", 0), ("A", 60), ("B", 10)], 1_700_000_000)
    assert found(job, "visits") == found(job, "flow") == []
    for _ in range(2):
        job.finish(spark)
        assert found(job, "visits") == [("A", T0, T0 + 60, 60), ("B", T0 + 10, T0 + 10, 0)]
        assert found(job, "flow") == [(minute, 2), (minute + 60, 1)]
    # A stays on, B leaves and an hour later C closes everything before it.
    job = run("b.json", [("A", 120)], 1_700_000_100)
    assert found(job, "visits") == found(job, "flow") == []
    job = run("c.json", [("C", 3600)], 1_700_000_200)
    job = run("d.json", [("C", 7200)], 1_700_000_300)
    before = found(job, "visits")
    assert before == [("A", T0, T0 + 120, 120), ("B", T0 + 10, T0 + 10, 0), ("C", T0 + 3600, T0 + 3600, 0)]
    assert found(job, "flow") == [(minute + t, n) for t, n in ((0, 2), (60, 1), (120, 1), (3600, 1))]
    assert found(job, "flow_approx") == found(job, "flow")
    job.finish(spark)
    assert found(job, "visits") == [*before, ("C", T0 + 7200, T0 + 7200, 0)]


def test_old_stream_state_is_deleted(spark, tmp_path, golden_files):
    src, first, rest = golden_files
    for i, rows in enumerate((first, rest[:5], rest[5:8], rest[8:])):
        _write_lines(src / f"{i}.json", rows, 1_700_000_000 + 100 * i)
    out = tmp_path / "live"
    query, _ = run_probe_sessions(spark, str(src), str(out), str(tmp_path / "ckpt"), fmt="json", max_files_per_trigger=1)
    query.awaitTermination()
    kept = {p.parent.name for p in (out / "visits").glob("batch=*/closed=false")}
    assert "batch=3" in kept and not kept & {"batch=0", "batch=1"}


def test_part_files_in_name_order_are_in_ascending_time(spark, tmp_path):
    out = tmp_path / "series"
    # Separate partitions, as large series have them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_jsonl(spark.range(1000).selectExpr("(id * 7919) % 1000 AS time", "id AS num"), str(out), sort_by="time")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    assert len(parts) > 1
    assert [json.loads(x)["time"] for p in parts for x in open(out / p)] == list(range(1000))


def test_late_pings_go_to_the_side_output(spark, tmp_path, golden_files):
    src, first, rest = golden_files
    out, ckpt = str(tmp_path / "live"), str(tmp_path / "ckpt")
    _write_lines(src / "a.json", first + rest, 1_700_000_000)
    # Made-up stragglers: 601 s and 600 s below the largest time received before them.
    top = max(int(r["time"]) for r in first + rest)
    stragglers = [
        {"tanzhen_id": "p2", "mac": "Z", "time": str(top - 601)},
        {"tanzhen_id": "p2", "mac": "Y", "time": str(top - 600)},
    ]
    _write_lines(src / "b.json", stragglers, 1_700_000_100)
    query, job = run_probe_sessions(spark, str(src), out, ckpt, fmt="json", max_files_per_trigger=1)
    query.awaitTermination()
    job.finish(spark)
    late = [(r.mac, r.time) for r in job.read(spark, "late").collect()]
    assert late == [("Z", top - 601)]
    assert ("Y", top - 600, top - 600, 0) in {tuple(r) for r in job.read(spark, "visits").collect()}


def test_probe_ingest_restart_without_loss_or_duplicates(spark, tmp_path, golden_files):
    src, first, rest = golden_files
    out, ckpt = str(tmp_path / "pings"), str(tmp_path / "ckpt")
    _write_lines(src / "a.json", first, 1_700_000_000)
    run_probe_ingest(spark, str(src), out, ckpt, fmt="json").awaitTermination()
    _write_lines(src / "b.json", rest, 1_700_000_100)
    run_probe_ingest(spark, str(src), out, ckpt, fmt="json").awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == len(first) + len(rest)
    assert got.filter(F.col("event_time") != F.timestamp_seconds("time")).count() == 0
    expected = ops.clean_probes(read_probes(spark, str(src)))
    assert sorted(got.drop("event_time").collect()) == sorted(expected.collect())


def test_command_line_daily_report(spark, tmp_path):
    from footfall.__main__ import main

    # Made-up visit file with a quoted, a bare and a broken record.
    vis = tmp_path / "visits.json"
    vis.write_text(
        '{"mac":"m","in_time":"100","out_time":"400","stay_time":"300"}\n'
        '{"mac":"n","in_time":200,"out_time":200,"stay_time":0}\n'
        '{"mac":"o","in_time":"xxxxxx","out_time":"5","stay_time":"5"}\n'
    )
    out = tmp_path / "daily"
    main(["daily", str(vis), str(out)])
    rows = [json.loads(x) for f in sorted(os.listdir(out)) if f.startswith("part-") for x in open(out / f)]
    assert rows == [
        {
            "time": 100,
            "jump_out_rate": 0.5,
            "deep_in_rate": 0.0,
            "avg_stay_time": 150,
            "new_num": 1,
            "old_num": 0,
            "customer_num": 2,
        }
    ]


def test_pipeline_writes_six_reports(spark, tmp_path, golden_files):
    from footfall.plans.jobs import REPORTS, run_pipeline

    src, first, rest = golden_files
    _write_lines(src / "log.json", first + rest, 1_700_000_000)
    out = tmp_path / "reports"
    daily = run_pipeline(spark, str(src), str(out), fmt="json")
    assert sorted(os.listdir(out)) == sorted(REPORTS)
    batch = spark.createDataFrame([(m, T0 + t) for m, ts in PINGS.items() for t in ts], "mac string, time bigint")
    visits = ops.build_visits(batch)
    expected = {
        "visits": (visits, schemas.VISITS),
        "people_flow": (ops.people_flow(batch), schemas.SERIES),
        "entry_rate": (ops.entry_rate_from(visits, batch), schemas.ENTRY_RATE),
        "bounce_rate": (ops.bounce_rate(visits), schemas.BOUNCE),
        "departures": (ops.departures(visits), schemas.SERIES),
        "daily_summary": (ops.daily_summary(visits), schemas.DAILY_SUMMARY),
    }
    for name, (df, schema) in expected.items():
        got = read_jsonl(spark, str(out / name), schema)
        assert sorted(got.collect()) == sorted(df.collect()), name
        if name != "visits":
            parts = [f for f in os.listdir(out / name) if f.startswith("part-")]
            times = [json.loads(x)["time"] for x in open(out / name / parts[0])]
            assert len(parts) == 1 and times == sorted(times), name
    assert sorted(daily.collect()) == sorted(expected["daily_summary"][0].collect())
