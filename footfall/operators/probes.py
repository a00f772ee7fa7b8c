"""Probe-log cleaning and per-device views of the pings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.buckets import bucket_start
from footfall.functions.parse import int32, whole_number


def _has_mac(col="mac"):
    c = F.col(col)
    return c.isNotNull() & (c != F.lit(""))


def clean_probes(raw: DataFrame, keep=()) -> DataFrame:
    """Project and type raw probe records.

    Keeps rows with a non-empty ``mac`` and a whole-number ``time``; ``rssi``
    and ``range`` become null when they do not parse or fit 32 bits.
    Repeated rows are kept. ``tanzhen_id`` and ``mac`` are as given;
    columns named in ``keep`` (such as the arrival time) are carried along.
    """
    with_mac = raw.filter(_has_mac())
    # The time is parsed once per row: a one-element explode keeps the
    # "parsed time is not null" filter above the parse instead of letting
    # the optimizer repeat the parse below it. The mac test stays a plain
    # filter, so it still reaches the Parquet scan.
    timed = with_mac.select(
        "tanzhen_id", "mac", "rssi", "range", *keep, F.explode(F.array(whole_number("time"))).alias("time")
    )
    return timed.filter(F.col("time").isNotNull()).select(
        F.col("tanzhen_id"),
        F.col("mac"),
        F.col("time"),
        int32("rssi").alias("rssi"),
        int32("range").alias("range"),
        *[F.col(c) for c in keep],
    )


def probe_quarantine(raw: DataFrame) -> DataFrame:
    """The raw rows ``clean_probes`` drops, unchanged, with a ``reason``.

    ``no_mac`` when mac is null or empty, otherwise ``bad_time``. Together
    with ``clean_probes`` this accounts for every input row exactly once.
    """
    bad_time = whole_number("time").isNull()
    reason = F.when(~F.coalesce(_has_mac(), F.lit(False)), F.lit("no_mac")).when(bad_time, F.lit("bad_time"))
    return raw.select("*", reason.alias("reason")).filter(F.col("reason").isNotNull())


def distinct_pings(probes: DataFrame) -> DataFrame:
    """One row per distinct ``(mac, time)`` with ``pings``, the rows it had.

    Collapsing repeats first bounds every device, however chatty, to one
    row per second; the aggregation combines map-side before the shuffle.
    """
    return probes.groupBy("mac", "time").agg(F.count(F.lit(1)).alias("pings"))


def devices(probes: DataFrame) -> DataFrame:
    """The set of device addresses seen, compared exactly."""
    return probes.select("mac").distinct()


def device_timeline(probes: DataFrame, mac: str) -> DataFrame:
    """One device's ping times in ascending order, duplicates kept."""
    return probes.filter(F.col("mac") == F.lit(mac)).select("time").orderBy("time")


def ping_gaps(probes: DataFrame, block: int = 86400) -> DataFrame:
    """Seconds since the same device's previous ping, one row per ping.

    Among pings at the same second, one carries the gap from the earlier
    second and the rest get 0; a device's first ping has a null gap.

    The ordering work is split so no device lands whole in one task: repeats
    are collapsed to distinct seconds, each device's seconds are ordered
    within fixed time blocks, and the first second of a block takes its
    predecessor from the previous non-empty block of that device.
    """
    dp = distinct_pings(probes).withColumn("_block", bucket_start("time", block, 0))
    in_block = Window.partitionBy("mac", "_block").orderBy("time")
    dp = dp.select(
        "*",
        F.lag("time").over(in_block).alias("_prev"),
        F.lead("pings").over(in_block).alias("_next_pings"),
    )
    # The last second of each (device, block): the row with no successor.
    # Both branches read the same shuffle of the distinct pings.
    last_of_block = dp.filter(F.col("_next_pings").isNull()).select(
        "mac", "_block", F.col("time").alias("_block_last")
    )
    prev_block = last_of_block.select(
        "mac",
        "_block",
        F.lag("_block_last").over(Window.partitionBy("mac").orderBy("_block")).alias("_prev_block_last"),
    )
    joined = dp.join(prev_block, ["mac", "_block"], "left")
    gap = F.col("time") - F.coalesce(F.col("_prev"), F.col("_prev_block_last"))
    rows = joined.select(
        "mac",
        "time",
        gap.alias("_gap"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("pings"))).alias("_k"),
    )
    return rows.select(
        "mac",
        "time",
        F.when(F.col("_k") == 1, F.col("_gap")).otherwise(F.lit(0).cast("long")).alias("gap"),
    )
