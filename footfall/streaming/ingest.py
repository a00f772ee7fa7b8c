"""Streaming ingestion of probe logs and uploaded lines.

Both jobs are restartable from their checkpoint without loss or duplicates:
the probe ingest uses Spark's file sink (exactly-once through its metadata
log); the upload ingest writes two tables per micro-batch from
``foreachBatch`` and replaces a batch's folders if the batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall import schemas
from footfall.operators.probes import clean_probes
from footfall.operators.uploads import upload_pings, upload_quarantine
from footfall.sources.readers import JSON_READ_OPTIONS


def stream_probes(spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None):
    """Raw probe records arriving as files under ``path``, with an arrival time.

    ``fmt="parquet"`` reads the collection server's stored log, whose
    ``received_at`` is the arrival time; ``fmt="json"`` reads the probes'
    own JSON lines and takes each file's modification time as arrival.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fmt == "parquet":
        return reader.schema(schemas.PROBE_LOG).parquet(path)
    if fmt == "json":
        raw = reader.schema(schemas.RAW_PROBES).options(**JSON_READ_OPTIONS).json(path)
        return raw.withColumn("received_at", F.col("_metadata.file_modification_time"))
    raise ValueError(f"unsupported probe format: {fmt}")


# Largest magnitude of epoch seconds a Spark timestamp (microseconds in 64
# bits) can hold.
MAX_TIMESTAMP_SECONDS = 9_223_372_036_854


def with_event_time(pings: DataFrame) -> DataFrame:
    """Add ``event_time``, the ping's epoch seconds as a UTC timestamp.

    Times beyond the timestamp range (a corrupt clock) get a null event
    time instead of failing the stream.
    """
    t = F.col("time")
    in_range = t.between(F.lit(-MAX_TIMESTAMP_SECONDS), F.lit(MAX_TIMESTAMP_SECONDS))
    return pings.withColumn("event_time", F.when(in_range, F.timestamp_seconds(t)))


def clean_probe_stream(raw: DataFrame) -> DataFrame:
    """Cleaned pings with event time; nothing is dropped for lateness."""
    return with_event_time(clean_probes(raw))


def run_probe_ingest(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append cleaned pings from files arriving under ``source`` to a Parquet table."""
    stream = clean_probe_stream(stream_probes(spark, source, fmt, max_files_per_trigger))
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_dir)


def stream_upload_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Uploaded lines (``line_id, file, line``) arriving as Parquet files under ``path``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.schema(schemas.UPLOAD_LINES).parquet(path)


def write_batch(df: DataFrame, table: str, batch_id) -> None:
    """Write one micro-batch's rows as the folder ``batch=<id>`` of ``table``.

    A replayed batch replaces its own folder, so each batch lands once.
    """
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={batch_id}")


class UploadIngest:
    """``foreachBatch`` body: typed pings and the quarantine from each batch of lines."""

    def __init__(self, pings_dir: str, quarantine_dir: str):
        self.pings_dir = pings_dir
        self.quarantine_dir = quarantine_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(upload_pings(batch), self.pings_dir, batch_id)
        write_batch(upload_quarantine(batch), self.quarantine_dir, batch_id)


def run_upload_ingest(
    spark: SparkSession,
    source: str,
    pings_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse uploaded lines as they arrive into typed pings plus a quarantine."""
    lines = stream_upload_lines(spark, source, max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(UploadIngest(pings_dir, quarantine_dir)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


UPLOAD_PINGS = "line_id BIGINT, tanzhen_id STRING, mac STRING, `time` BIGINT, rssi INT, `range` INT"
UPLOAD_QUARANTINE = "line_id BIGINT, file STRING, line STRING"


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows written by ``write_batch`` under ``table``, without the batch column."""
    cols = [c.strip().split(" ")[0].strip("`") for c in schema.split(",")]
    return spark.read.schema(schema).parquet(table).select(*cols)
