"""Minute and five-minute series: foot traffic, entries, entry rate,
bounce rate and departures.

All are hash aggregates by bucket (partial aggregation before the shuffle,
so a busy bucket costs one row per task, not one row per visit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.rates import rate
from footfall.operators.buckets import bucket, origin_of

# Spark's HLL sketches hold exact coupon lists for small counts; 2^14
# registers give a relative standard error of about 0.8% for large ones.
HLL_LG_K = 14


def entries(visits: DataFrame, width: int = 60, origin=None, closed: str = "left") -> DataFrame:
    """Entered visits (stay > 0) per arrival bucket: ``time, num``.

    The origin is taken over all visits, zero-length ones included.
    """
    b = bucket(visits, "in_time", width, origin, closed)
    return b.filter(F.col("stay_time") > 0).groupBy("time").agg(F.count(F.lit(1)).alias("num"))


def bounce_rate(
    visits: DataFrame, width: int = 300, bounce_max: int = 180, origin=None, closed: str = "left"
) -> DataFrame:
    """Visits and bounces (stay <= bounce_max, zero included) per arrival bucket.

    Columns ``time, jump_rate, jump_num, visit_num``; the rate is rounded
    half up to two decimals.
    """
    b = bucket(visits, "in_time", width, origin, closed)
    agg = b.groupBy("time").agg(
        F.count(F.lit(1)).alias("visit_num"),
        F.count_if(F.col("stay_time") <= F.lit(bounce_max)).alias("jump_num"),
    )
    return agg.select("time", rate("jump_num", "visit_num").alias("jump_rate"), "jump_num", "visit_num")


def departures(visits: DataFrame, width: int = 300, origin=None, closed: str = "left") -> DataFrame:
    """Visits per ``out_time`` bucket, zero-length ones included: ``time, num``.

    The default origin is the earliest ``out_time``.
    """
    b = bucket(visits, "out_time", width, origin, closed)
    return b.groupBy("time").agg(F.count(F.lit(1)).alias("num"))


def people_flow(pings: DataFrame, width: int = 60, origin=None) -> DataFrame:
    """Measured foot traffic: distinct devices heard per bucket, ``time, num``.

    The default origin is the earliest ping. Repeats and several probes
    hearing one device count once.
    """
    b = bucket(pings.select("mac", "time"), "time", width, origin)
    return b.groupBy("time").agg(F.count_distinct("mac").alias("num"))


def people_flow_approx(pings: DataFrame, width: int = 60, origin=None, lg_k: int = HLL_LG_K) -> DataFrame:
    """As ``people_flow`` with a mergeable HLL sketch per bucket instead of an exact set.

    Memory per bucket is bounded by the sketch size however busy the
    minute; small counts are exact.
    """
    b = bucket(pings.select("mac", "time"), "time", width, origin)
    return b.groupBy("time").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("mac", lg_k)).alias("num")
    )


def estimated_flow(entries_series: DataFrame, factor=7) -> DataFrame:
    """Flow estimated from entries: ``num`` times a factor (a number or a Column)."""
    f = factor if not isinstance(factor, (int, float)) else F.lit(factor)
    return entries_series.select("time", (F.col("num") * f).cast("long").alias("num"))


def entry_rate(entries_series: DataFrame, flow: DataFrame) -> DataFrame:
    """Entries and their share of flow in the same bucket: ``time, num, in_rate``.

    ``flow`` must hold one row per ``time``; buckets without flow get a null
    rate. Both series must be bucketed on one origin.
    """
    f = flow.select("time", F.col("num").alias("_flow"))
    joined = entries_series.join(f, "time", "left")
    return joined.select("time", "num", rate("num", "_flow").alias("in_rate"))


def entry_rate_from(visits: DataFrame, pings: DataFrame, width: int = 60, origin=None) -> DataFrame:
    """Entry rate with measured flow, both series on the visits' origin."""
    o = origin_of(visits, "in_time") if origin is None else origin
    return entry_rate(entries(visits, width, o), people_flow(pings, width, o))


def entry_rate_from_flow(visits: DataFrame, flow: DataFrame, width: int = 60) -> DataFrame:
    """Entry rate with a stored flow series (``time, num``), both on the visits' origin.

    Several flow rows in one bucket add up. The rate is null where a bucket
    has no flow or a total that is not above 0.
    """
    o = origin_of(visits, "in_time")
    usable = flow.where(F.col("time").isNotNull() & F.col("num").isNotNull()).withColumnRenamed("time", "_at")
    per_bucket = bucket(usable, "_at", width, o).groupBy("time").agg(F.sum("num").alias("num"))
    return entry_rate(entries(visits, width, o), per_bucket.where(F.col("num") > 0))


def traffic_profile(pings: DataFrame, utc_offset: int = 8 * 3600, width: int = 60) -> DataFrame:
    """Foot traffic by local hour of day: ``hour, minutes, avg_devices, max_devices``.

    Minutes are aligned to local clock minutes; for each hour of the local
    day, ``minutes`` counts the minutes with a ping over the whole log,
    ``avg_devices`` is their mean number of distinct devices (rounded to two
    decimals) and ``max_devices`` the busiest. Built on ``people_flow``, so
    the per-minute distinct counts are spread over tasks before the 24-row
    roll-up.
    """
    flow = people_flow(pings, width, origin=-int(utc_offset))
    local = F.pmod(F.col("time") + F.lit(int(utc_offset)), F.lit(86400))
    hour = ((local - F.pmod(local, F.lit(3600))) / F.lit(3600)).cast("int")
    return (
        flow.groupBy(hour.alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("minutes"),
            F.sum("num").alias("_devices"),
            F.max("num").alias("max_devices"),
        )
        .select("hour", "minutes", rate("_devices", "minutes").alias("avg_devices"), "max_devices")
    )
