"""Daily summaries of visits that answer questions about any range of days.

A summary is one row per day with a sketch: of the stays, which gives their
quantiles, or of the devices that entered, which tells how many two periods
share. Sketches of several days merge into one, so a report over a new range
reads a row per day and not the visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.buckets import bucket, fill_buckets

DAY = 86400
# Rank error of about 0.4 % with 99 % confidence.
STAY_SKETCH_SIZE = 800
# Exact up to 2 ** 13 devices, beyond that an error of about 1.1 %.
VISITOR_SKETCH_LG_SIZE = 13


def daily_stays(visits: DataFrame, size: int = STAY_SKETCH_SIZE) -> DataFrame:
    """``time, visit_num, stays``: for each day with visits their number and a sketch of their stays."""
    days = bucket(visits, "in_time", DAY).groupBy("time")
    return days.agg(F.count(F.lit(1)).alias("visit_num"), F.kll_sketch_agg_bigint("stay_time", F.lit(size)).alias("stays"))


def dwell_quantiles(stays: DataFrame, days: int = 7) -> DataFrame:
    """Stays in the ``days`` days up to each day: ``time, visit_num, median_stay, p90_stay``.

    ``stays`` comes from ``daily_stays``. Every day from the first to the last
    has a row; without visits in its range the quantiles are null.
    """
    # Each day counts in its own range and in those of the days after it.
    until = F.explode(F.sequence(F.col("time"), F.col("time") + (days - 1) * DAY, F.lit(DAY).cast("bigint")))
    ranges = stays.select(until.alias("time"), "visit_num", "stays").where(F.col("time") <= stays.agg(F.max("time")).scalar())
    merged = ranges.groupBy("time").agg(F.sum("visit_num").alias("visit_num"), F.kll_merge_agg_bigint("stays").alias("stays"))
    quantiles = [F.kll_sketch_get_quantile_bigint("stays", F.lit(q)).alias(name) for q, name in ((0.5, "median_stay"), (0.9, "p90_stay"))]
    return fill_buckets(merged.select("time", "visit_num", *quantiles), DAY, counts=("visit_num",))


def daily_visitors(visits: DataFrame, lg_size: int = VISITOR_SKETCH_LG_SIZE) -> DataFrame:
    """``time, visitors``: for each day on which a device enters a sketch of those that do."""
    entered = bucket(visits, "in_time", DAY).where(F.col("stay_time") > 0)
    return entered.groupBy("time").agg(F.theta_sketch_agg("mac", lg_size).alias("visitors"))


def visitor_overlap(visitors: DataFrame) -> DataFrame:
    """Devices that entered on both of two days, for all pairs of days: ``time, later_time, num``.

    ``visitors`` comes from ``daily_visitors``; merge rows of it first to
    compare longer periods.
    """
    later = visitors.toDF("later_time", "later_visitors")
    both = F.theta_sketch_estimate(F.theta_intersection("visitors", "later_visitors"))
    pairs = visitors.join(later, F.col("time") < F.col("later_time"))
    return pairs.select("time", "later_time", both.cast("bigint").alias("num"))
