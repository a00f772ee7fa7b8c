"""Assigning rows to fixed-width time buckets and filling empty buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.buckets import bucket_start, on_closed_edge


def origin_of(df: DataFrame, on: str) -> DataFrame:
    """The earliest value of ``on`` as a one-row, one-column DataFrame.

    Pass it as ``origin`` to put several series on one grid.
    """
    return df.agg(F.min(on).alias("_origin"))


def with_origin(df: DataFrame, on: str, origin, name: str = "_origin") -> DataFrame:
    """``df`` with a column ``name`` holding the bucket origin.

    ``origin`` may be None (the earliest ``on`` in ``df``), a number, a
    Column, or a one-row DataFrame such as ``origin_of(other, col)`` when
    several series must share one grid. A DataFrame origin becomes a scalar
    subquery: Spark runs the one-row aggregate first, with a narrow scan of
    its own, and projects the value once per row.
    """
    if origin is None:
        origin = origin_of(df, on)
    if isinstance(origin, DataFrame):
        origin = origin.select(F.col(origin.columns[0]).cast("long")).scalar()
    if isinstance(origin, Column):
        return df.withColumn(name, origin.cast("long"))
    return df.withColumn(name, F.lit(int(origin)).cast("long"))


def bucket(
    df: DataFrame,
    on: str,
    width: int,
    origin=None,
    closed: str = "left",
    out: str = "time",
) -> DataFrame:
    """Add ``out``, the start of the bucket ``[b, b + width)`` holding ``on``.

    The grid runs through ``origin``, by default the earliest ``on`` in
    ``df`` (so bucket first, then filter). ``closed="both"`` makes buckets
    closed at both ends: a row exactly on a boundary after the origin also
    appears once more, in the bucket before.
    """
    if closed not in ("left", "both"):
        raise ValueError(f"unknown closed: {closed}")
    o = F.col("_origin")
    b = bucket_start(on, width, o)
    x = with_origin(df, on, origin)
    if closed == "left":
        return x.withColumn(out, b).drop("_origin")
    both = F.when(on_closed_edge(on, width, o), F.array(b, b - F.lit(int(width)))).otherwise(F.array(b))
    return x.withColumn(out, F.explode(both)).drop("_origin")


# Buckets per spine chunk: each chunk is generated by one task.
_SPINE_CHUNK = 4096


def bucket_spine(bounds: DataFrame, width: int, lo: str = "lo", hi: str = "hi", out: str = "time") -> DataFrame:
    """Every bucket start from ``lo`` to ``hi`` in steps of ``width``.

    ``bounds`` holds one row. Buckets are generated in chunks so a long span
    (decades of days, or minutes over months) spreads over many tasks
    instead of one array in one row.
    """
    step = F.lit(int(width) * _SPINE_CHUNK)
    chunks = bounds.filter(F.col(lo).isNotNull()).select(
        F.col(lo).alias("_lo"),
        F.col(hi).alias("_hi"),
        F.explode(F.sequence(F.col(lo), F.col(hi), step)).alias("_chunk"),
    )
    chunks = chunks.repartition("_chunk")
    last = F.least(F.col("_chunk") + step - F.lit(int(width)), F.col("_hi"))
    return chunks.select(F.explode(F.sequence(F.col("_chunk"), last, F.lit(int(width)))).alias(out))


def fill_buckets(series: DataFrame, width: int, counts=(), on: str = "time") -> DataFrame:
    """Emit every bucket from the first to the last of ``series``.

    Buckets missing from ``series`` get 0 in the ``counts`` columns; their
    other columns (rates and means) stay null.
    """
    bounds = series.agg(F.min(on).alias("lo"), F.max(on).alias("hi"))
    spine = bucket_spine(bounds, width, out=on)
    filled = spine.join(series, on, "left")
    cols = []
    for c in series.columns:
        if c == on:
            cols.append(F.col(on))
        elif c in counts:
            cols.append(F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c))
        else:
            cols.append(F.col(c))
    return filled.select(*cols)


def ordered_series(series: DataFrame, on: str = "time") -> DataFrame:
    """The series in ascending ``on``, as reports are delivered.

    Sort once, right before a sink; every operator upstream is order-free.
    """
    return series.orderBy(on)
