"""Uploaded lines that only look like records, on made-up lines."""

from __future__ import annotations
from footfall.sources import read_probes
from footfall.streaming.ingest import UploadIngest

GOOD = [
    '{"mac":"a","time":"1"}',
    ' {"time": 2, "mac": "b", "dbg": {"mac": 5}}\r',
    '{"mac":"c","time":" 3 ","rssi":-40}',
]
BAD = [
    '{"mac":"a","time":"1"} {"mac":"b","time":"2"}',
    '{"mac":"a","time":"1"},{"mac":"b","time":"2"}',
    '{"mac":"a","time":"1"}] [{"mac":"b","time":"2"}',
    '{"mac":"a","time":"1"}} {"record":{}',
    '{"mac":"a","time":"1"} x}',
    '{"mac":123,"time":"1"}',
    '{"mac":true,"time":"1"}',
    '{"mac":{"a":1},"time":"1"}',
    '{"mac":"","time":"1"}',
    '{"mac":null,"time":"1"}',
    '[{"mac":"a","time":"1"}]',
    '{"mac":"a","time":"1"',
    "",
]


def lines(spark):
    rows = [(i, "f", line) for i, line in enumerate(GOOD + BAD)]
    return spark.createDataFrame(rows, "line_id bigint, file string, line string")


def test_stream_batches_follow_the_same_rule(spark, tmp_path):
    UploadIngest(str(tmp_path / "pings"), str(tmp_path / "quarantine"))(lines(spark), 0)
    assert spark.read.parquet(str(tmp_path / "pings")).count() == len(GOOD)
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == len(BAD)


def test_files_with_two_records_on_a_line(spark, tmp_path):
    (tmp_path / "log.json").write_text("\n".join([GOOD[0], BAD[0], "", GOOD[2]]))
    assert sorted(str(r["mac"]) for r in read_probes(spark, str(tmp_path / "log.json")).collect()) == ["None", "a", "c"]
