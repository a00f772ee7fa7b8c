"""The probe log as an archive, a register of devices and a pseudonymised copy."""

from __future__ import annotations

import os

import pytest

from footfall.operators import clean_probes
from footfall.plans import jobs

DAY = 86400
LOG = "tanzhen_id string, mac string, time string, rssi string, `range` string, received_at timestamp"


def log_of(spark, path, rows):
    """A stored probe log of ``(tanzhen_id, mac, time, rssi)``."""
    spark.createDataFrame([(p, m, str(t), r, None, None) for p, m, t, r in rows], LOG).write.parquet(path)
    return path


def test_archive_takes_each_sighting_once(spark, tmp_path):
    first = [("p", "a", 5, "-1"), ("p", "a", 5, "-1"), ("p", "a", 5, None), ("p", "A", 5, "-1"), ("q", "b", DAY, "-1"), ("q", None, 7, "-1")]
    late = [("q", "b", DAY, "-1"), ("p", "c", 9, "x"), ("p", "a", 5, None), ("p", "d", -1, "1")]
    archive = str(tmp_path / "archive")
    log = log_of(spark, str(tmp_path / "first"), first)
    assert sorted(map(tuple, jobs.probe_archive_job(spark, log, archive, "parquet").collect())) == [(0, 3, 1), (DAY, 1, 0)]

    def stored():
        return sorted(map(str, spark.read.parquet(archive).collect()))

    before = stored()
    jobs.probe_archive_job(spark, log, archive, "parquet")
    assert stored() == before
    # A made-up crash: of the second log, only one day's sightings had been added.
    more = log_of(spark, str(tmp_path / "late"), late)
    jobs.archive_sightings(clean_probes(spark.read.parquet(more)).where("time < 0"), archive)
    found = jobs.probe_archive_job(spark, more, archive, "parquet").collect()
    assert sorted(map(tuple, found)) == [(-DAY, 1, 0), (0, 4, 0), (DAY, 1, 0)]
    assert len(stored()) == len(before) + 2
    assert {d for d in os.listdir(archive) if d.startswith("day=")} == {f"day={d}" for d in (-DAY, 0, DAY)}


def test_register_marks_residents_and_replaces_the_earlier_one(spark, tmp_path):
    hours = [(d, h) for d in range(5) for h in range(8)]
    rows = [("p", "Till", d * DAY + h * 3600, None) for d, h in hours] + [("p", "till", 3, None)]
    rows += [("p", "guest", d * DAY + h * 3600, None) for d, h in hours[:-1]]
    out = str(tmp_path / "register")
    for hours_needed, resident in ((8, {"till"}), (7, {"till", "guest"}), (9, set())):
        log = log_of(spark, str(tmp_path / f"log{hours_needed}"), rows)
        found = jobs.device_register_job(spark, log, out, "parquet", hours=hours_needed).collect()
        assert {r["mac"] for r in found if r["resident"]} == resident and len(found) == 2
    assert {r["mac"]: r["day_num"] for r in found} == {"till": 5, "guest": 5}
