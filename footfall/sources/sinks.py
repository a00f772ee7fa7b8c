"""JSON-lines output, written by the executors in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.sources.readers import JSON_READ_OPTIONS


def write_jsonl(df: DataFrame, path: str, single_file: bool = False, sort_by: str | None = None) -> None:
    """Write ``df`` as JSON lines under ``path``, replacing earlier output.

    Null fields are written out as ``null``. ``sort_by`` range-partitions and
    sorts the output so that the part files, read in name order, are in
    ascending order of that column. ``single_file`` merges everything into
    one part file; use it only for series whose size is bounded (one row per
    bucket), never for per-visit or per-ping tables.
    """
    out = df
    if single_file:
        # One shuffle into one task, sorted there: no sampling pass, and the
        # upstream stages keep their parallelism.
        out = out.repartition(1)
        if sort_by is not None:
            out = out.sortWithinPartitions(sort_by)
    elif sort_by is not None:
        out = out.orderBy(sort_by)
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_jsonl(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON lines written by ``write_jsonl`` back with a fixed schema."""
    return spark.read.schema(schema).options(**JSON_READ_OPTIONS).json(path)
