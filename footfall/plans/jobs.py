"""End-to-end batch jobs: probe log or visit file in, JSON-lines reports out.

Each job reads with a fixed schema, builds one DataFrame plan per output,
writes it with Spark's JSON writer (replacing earlier output, null fields
written out, series in ascending time) and returns the rows it wrote, read
back from the written folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.functions.buckets import bucket_start
from footfall.operators.daily import daily_summary
from footfall.operators.metrics import (
    bounce_rate,
    departures,
    entries,
    entry_rate,
    entry_rate_from_flow,
    estimated_flow,
    people_flow,
)
from footfall.operators.buckets import origin_of
from footfall.operators.probes import clean_probes, distinct_pings
from footfall.operators.quality import without_clock_faults
from footfall.operators.register import device_register, pseudonym
from footfall.operators.visits import build_visits, update_visits, visits_from_log
from footfall.plans.session import discard, new_folder
from footfall.sources.readers import (
    JSON_READ_OPTIONS,
    read_flow,
    read_probe_log,
    read_probes,
    read_visit_log,
)
from footfall.sources.sinks import read_jsonl, write_jsonl

# Output folder names of ``run_pipeline``.
REPORTS = ("visits", "people_flow", "entry_rate", "bounce_rate", "departures", "daily_summary")


def load_probes(spark: SparkSession, path, fmt: str = "json") -> DataFrame:
    """Raw probe records from JSON lines (``fmt="json"``) or the stored log (``"parquet"``)."""
    if fmt == "json":
        return read_probes(spark, path)
    if fmt == "parquet":
        return read_probe_log(spark, path)
    raise ValueError(f"unsupported probe format: {fmt}")


def load_visit_file(spark: SparkSession, path, fmt: str = "json") -> DataFrame:
    """Visits from a visit file of strings: parsed, bad rows dropped, copies counted once."""
    if fmt == "json":
        raw = spark.read.schema(schemas.RAW_VISITS).options(**JSON_READ_OPTIONS).json(path)
    elif fmt == "parquet":
        raw = read_visit_log(spark, path)
    else:
        raise ValueError(f"unsupported visit format: {fmt}")
    return visits_from_log(raw)


def collapsed_pings(spark: SparkSession, probe_path, fmt: str = "json", path: str | None = None) -> DataFrame:
    """Distinct ``(mac, time)`` pings with repeat counts, written once to ``path``.

    Visits and flow both derive from this table, so the raw log is parsed
    once; the written copy also cuts the lineage back to the raw scan.
    ``path`` defaults to a new folder under the work folder.
    """
    dp = distinct_pings(clean_probes(load_probes(spark, probe_path, fmt)))
    path = path or new_folder(spark, "pings")
    dp.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _write_series(df: DataFrame, out_dir: str, schema) -> DataFrame:
    write_jsonl(df, out_dir, sort_by="time")
    return read_jsonl(df.sparkSession, out_dir, schema)


def _write_visits(visits: DataFrame, out_dir: str) -> DataFrame:
    write_jsonl(visits, out_dir)
    return read_jsonl(visits.sparkSession, out_dir, schemas.VISITS)


def visit_extraction_job(spark: SparkSession, probe_path, out_dir: str, fmt: str = "json", gap: int = 300):
    """Probe log to visit records, written as JSON lines under ``out_dir``."""
    pings = clean_probes(load_probes(spark, probe_path, fmt)).select("mac", "time")
    return _write_visits(build_visits(pings, gap), out_dir)


def people_flow_job(spark: SparkSession, probe_path, out_dir: str, fmt: str = "json", width: int = 60):
    """Distinct devices heard per minute, from the earliest ping, as JSON lines."""
    pings = clean_probes(load_probes(spark, probe_path, fmt))
    return _write_series(people_flow(pings, width), out_dir, schemas.SERIES)


def _entry_rate_of(visits: DataFrame, pings: DataFrame, width: int) -> DataFrame:
    # Every ping opens or extends a visit, so the earliest arrival is the
    # earliest ping: taking it from the (written) pings avoids building the
    # visits a second time just for their minimum.
    origin = origin_of(pings, "time")
    return entry_rate(entries(visits, width, origin), people_flow(pings, width, origin))


def entry_rate_job(spark: SparkSession, probe_path, out_dir: str, fmt: str = "json", width: int = 60):
    """Entries per minute and their share of measured flow, on one origin, as JSON lines."""
    scratch = new_folder(spark, "pings")
    try:
        pings = collapsed_pings(spark, probe_path, fmt, scratch)
        return _write_series(_entry_rate_of(build_visits(pings), pings, width), out_dir, schemas.ENTRY_RATE)
    finally:
        discard(spark, scratch)


def estimated_flow_job(spark: SparkSession, visit_path, out_dir: str, factor: int, fmt: str = "json", width: int = 60):
    """Flow per minute estimated as ``factor`` times the entries, as JSON lines.

    ``stored_entry_rate_job`` takes the written folder as its flow file.
    """
    visits = load_visit_file(spark, visit_path, fmt)
    return _write_series(estimated_flow(entries(visits, width), factor), out_dir, schemas.SERIES)


def stored_entry_rate_job(
    spark: SparkSession, visit_path, flow_path, out_dir: str, fmt: str = "json", width: int = 60
) -> DataFrame:
    """Entries per minute and their share of flow, from a visit file and a flow file, as JSON lines."""
    visits, flow = load_visit_file(spark, visit_path, fmt), read_flow(spark, flow_path, fmt)
    return _write_series(entry_rate_from_flow(visits, flow, width), out_dir, schemas.ENTRY_RATE)


def visit_update_job(spark: SparkSession, stored_path: str, pings: DataFrame, out_dir: str, gap: int = 300) -> DataFrame:
    """Bring a stored visit table up to date with new pings; returns the visits that are new or changed.

    Reads the visits at ``stored_path`` (Parquet) and writes the updated
    table to ``out_dir``, another folder, which the next update reads. The
    old pings are not needed, the result equals a rebuild from all pings, and
    applying the same pings again changes nothing.
    """
    stored = spark.read.schema(schemas.VISITS).parquet(stored_path)
    update_visits(stored, pings, gap).write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(schemas.UPDATED_VISITS).parquet(out_dir).where(F.col("replaced_num").isNotNull())


SIGHTING = ("tanzhen_id", "mac", "time", "rssi", "range")


def new_sightings(pings: DataFrame, archive: str, origin: int = 0, width: int = 86400, parts: int = 16) -> DataFrame:
    """The sightings of ``pings`` that the archive lacks, each once, with the ``day`` it happened.

    They are shuffled once, with those known of their days, by day and
    ``parts`` parts of it. Equal ones meet there, and each day's sightings
    lie in at most so many tasks.
    """
    rows = pings.select(*SIGHTING, bucket_start("time", width, origin).alias("day"))
    both = rows.withColumn("_known", F.lit(False))
    try:
        known = pings.sparkSession.read.schema(rows.schema).parquet(archive)
    except AnalysisException:
        pass  # the first run makes the archive
    else:
        # One row per day.
        days = [r["day"] for r in rows.select("day").distinct().collect()]
        both = both.union(known.where(F.col("day").isin(days)).withColumn("_known", F.lit(True)))
    both = both.withColumn("_part", F.pmod(F.xxhash64(*SIGHTING), F.lit(parts))).repartition("day", "_part")
    sightings = both.groupBy(*rows.columns, "_part").agg(F.bool_or("_known").alias("_known"))
    return sightings.where(~F.col("_known")).select(*rows.columns)


def archive_sightings(pings: DataFrame, archive: str, origin: int = 0, width: int = 86400) -> None:
    """Add the sightings of ``pings`` to the archive (Parquet), each once, under the day it happened.

    The archive has a folder per day, named ``day`` with the day's start, so a
    reader that asks for certain days opens no others; adding late sightings
    reads only the days they belong to. Sightings that are there already are
    left out, so a run that was cut short is made good by running it again.
    """
    new_sightings(pings, archive, origin, width).write.mode("append").partitionBy("day").parquet(archive)


def probe_archive_job(spark: SparkSession, probe_path, archive: str, fmt: str = "json", origin: int = 0) -> DataFrame:
    """Archive a probe log; returns the stored sightings and the repeated rows of each of its days.

    ``time, sighting_num, repeat_num``: the archive's sightings of the day, and
    the rows by which the log exceeds them.
    """
    pings = clean_probes(load_probes(spark, probe_path, fmt))
    archive_sightings(pings, archive, origin)
    stored = spark.read.parquet(archive).groupBy(F.col("day").cast("bigint").alias("time")).agg(F.count(F.lit(1)).alias("sighting_num"))
    given = pings.groupBy(bucket_start("time", 86400, origin).alias("time")).agg(F.count(F.lit(1)).alias("_rows"))
    repeats = F.greatest(F.col("_rows") - F.col("sighting_num"), F.lit(0).cast("long"))
    return given.join(stored, "time").select("time", "sighting_num", repeats.alias("repeat_num"))


def device_register_job(
    spark: SparkSession, probe_path, out_dir: str, fmt: str = "json", hours: int = 8, days: int = 5, origin: int = 0
) -> DataFrame:
    """Write the register of all devices heard to ``out_dir`` (Parquet), replacing the earlier one.

    Pings with clock faults are left out where the log has arrival times.
    """
    raw = load_probes(spark, probe_path, fmt)
    arrival = [c for c in raw.columns if c == "received_at"]
    pings = clean_probes(raw, keep=arrival)
    sound = without_clock_faults(pings) if arrival else pings
    device_register(sound, hours, days, origin).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def pseudonymised_log_job(spark: SparkSession, probe_path, out_dir: str, secret: str, fmt: str = "json") -> DataFrame:
    """Copy the probe log to ``out_dir`` (Parquet) with pseudonyms for addresses, replacing earlier output.

    One secret gives a device one pseudonym in every copy; only who knows it
    can tell which device that is. Neither secret nor addresses are written.
    """
    pings = clean_probes(load_probes(spark, probe_path, fmt))
    device = pseudonym(F.col("mac"), secret).alias("device")
    pings.select("tanzhen_id", device, "time", "rssi", "range").write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def bounce_rate_job(spark: SparkSession, visit_path, out_dir: str, fmt: str = "json", width: int = 300):
    """Visits, bounces and bounce rate per five minutes of arrival, as JSON lines."""
    visits = load_visit_file(spark, visit_path, fmt)
    return _write_series(bounce_rate(visits, width), out_dir, schemas.BOUNCE)


def departures_job(spark: SparkSession, visit_path, out_dir: str, fmt: str = "json", width: int = 300):
    """Visits leaving per five minutes of ``out_time``, as JSON lines."""
    visits = load_visit_file(spark, visit_path, fmt)
    return _write_series(departures(visits, width), out_dir, schemas.SERIES)


def daily_summary_job(spark: SparkSession, visit_path, out_dir: str, fmt: str = "json"):
    """The seven-column daily report, as JSON lines with null fields written out."""
    visits = load_visit_file(spark, visit_path, fmt)
    return _write_series(daily_summary(visits), out_dir, schemas.DAILY_SUMMARY)


def run_pipeline(spark: SparkSession, probe_path, out_dir: str, fmt: str = "json") -> DataFrame:
    """Probe log in, six report folders out under ``out_dir``; returns the daily summary.

    The log is parsed once into collapsed pings, and visits are built once
    and kept as Parquet in the work folder; the visit report and the four
    visit-based reports read that copy, so each stage restarts from a
    durable table rather than from the raw log. Entry rate joins the
    written foot-traffic series, which lies on the same grid (the earliest
    ping is the earliest arrival). The intermediates are deleted once every
    report is written.
    """
    root = out_dir.rstrip("/")
    scratch = new_folder(spark, "pipeline")
    try:
        return _write_reports(spark, probe_path, out_dir.rstrip("/"), fmt, scratch)
    finally:
        discard(spark, scratch)


def _write_reports(spark: SparkSession, probe_path, root: str, fmt: str, scratch: str) -> DataFrame:
    pings = collapsed_pings(spark, probe_path, fmt, f"{scratch}/pings")
    kept = f"{scratch}/visits"
    build_visits(pings).write.mode("overwrite").parquet(kept)
    visits = spark.read.schema(schemas.VISITS).parquet(kept)
    # The reports are independent Spark jobs over the same two tables;
    # submitted together, their small stages share the executors instead of
    # waiting on one another.
    with ThreadPoolExecutor(max_workers=4) as pool:
        written = [
            pool.submit(_write_visits, visits, f"{root}/visits"),
            pool.submit(_write_series, people_flow(pings), f"{root}/people_flow", schemas.SERIES),
            pool.submit(_write_series, bounce_rate(visits), f"{root}/bounce_rate", schemas.BOUNCE),
            pool.submit(_write_series, departures(visits), f"{root}/departures", schemas.SERIES),
            pool.submit(_write_series, daily_summary(visits), f"{root}/daily_summary", schemas.DAILY_SUMMARY),
        ]
        results = [w.result() for w in written]
    flow, daily = results[1], results[4]
    rates = entry_rate(entries(visits, 60, origin_of(visits, "in_time")), flow)
    _write_series(rates, f"{root}/entry_rate", schemas.ENTRY_RATE)
    return daily
