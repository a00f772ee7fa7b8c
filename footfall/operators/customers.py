"""Measures of customers over time: visit cycle, activity and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.rates import rate
from footfall.operators.buckets import bucket

DAY = 86400
WEEK = 7 * DAY


def visit_cycle(visits: DataFrame) -> DataFrame:
    """Per device with an entered visit: ``mac, visit_num, cycle_seconds``.

    ``cycle_seconds`` is the mean time between its entered arrivals,
    ``(last - first) / (visit_num - 1)``, null for a single visit.
    Zero-length visits are ignored.
    """
    per = (
        visits.filter(F.col("stay_time") > 0)
        .groupBy("mac")
        .agg(
            F.count(F.lit(1)).alias("visit_num"),
            F.min("in_time").alias("_first"),
            F.max("in_time").alias("_last"),
        )
    )
    span = (F.col("_last") - F.col("_first")).cast("double")
    cycle = F.try_divide(span, F.nullif(F.col("visit_num") - F.lit(1), F.lit(0)))
    return per.select("mac", "visit_num", cycle.cast("double").alias("cycle_seconds"))


def customer_activity(visits: DataFrame, as_of=None, tiers=(1, 7, 14)) -> DataFrame:
    """Per device with an entered visit: ``mac, idle_days, tier``.

    ``idle_days`` is whole days from its last entered arrival to ``as_of``
    (by default the latest arrival of any visit); the tier is ``high``,
    ``medium``, ``low`` or ``dormant`` by the ``tiers`` limits, inclusive.
    """
    last = visits.filter(F.col("stay_time") > 0).groupBy("mac").agg(F.max("in_time").alias("_last"))
    if as_of is None:
        last = last.withColumn("_as_of", visits.agg(F.max("in_time")).scalar())
    else:
        last = last.withColumn("_as_of", F.lit(int(as_of)).cast("long"))
    idle = F.col("_as_of") - F.col("_last")
    days = ((idle - F.pmod(idle, F.lit(DAY))) / F.lit(DAY)).cast("long")
    high, medium, low = tiers
    d = F.col("idle_days")
    tier = (
        F.when(d <= high, F.lit("high"))
        .when(d <= medium, F.lit("medium"))
        .when(d <= low, F.lit("low"))
        .otherwise(F.lit("dormant"))
    )
    return last.select("mac", days.alias("idle_days")).select("mac", "idle_days", tier.alias("tier"))


def visitor_retention(visits: DataFrame, width: int = WEEK, origin=None) -> DataFrame:
    """How many of the devices that first entered in a week come back: ``cohort, week, num, return_rate``.

    ``cohort`` is the start of the week of a device's first entered visit,
    ``week`` counts the weeks since then, ``num`` the cohort's devices that
    enter in that week and ``return_rate`` their share of the cohort. Weeks
    in which none of a cohort enters are left out.
    """
    entered = bucket(visits, "in_time", width, origin).where(F.col("stay_time") > 0)
    weeks = entered.select("mac", "time").distinct()
    first = F.min("time").over(Window.partitionBy("mac"))
    counts = weeks.withColumn("cohort", first).groupBy("cohort", "time").agg(F.count(F.lit(1)).alias("num"))
    # Every device of a cohort enters in its first week.
    size = F.max(F.when(F.col("time") == F.col("cohort"), F.col("num"))).over(Window.partitionBy("cohort"))
    week = F.expr(f"(time - cohort) div {int(width)}")
    return counts.withColumn("_size", size).select("cohort", week.alias("week"), "num", rate("num", "_size").alias("return_rate"))


def return_survival(visits: DataFrame) -> DataFrame:
    """The chance that a new customer is back after so many days: ``day, open_num, return_num, return_chance``.

    A device's wait runs in whole days from its first entered visit to its
    next one, or to the latest arrival of all if it has not come back: until
    then it counts among those who still may (``open_num``), and after that no
    longer. ``return_num`` are those who come back on that day.
    """
    first = F.min("in_time").over(Window.partitionBy("mac"))
    entered = visits.where(F.col("stay_time") > 0).select("mac", "in_time", first.alias("first"))
    again = F.min(F.when(F.col("in_time") > F.col("first"), F.col("in_time")))
    waits = entered.groupBy("mac").agg(F.min("first").alias("first"), again.alias("second"))
    until = F.coalesce("second", visits.agg(F.max("in_time")).scalar())
    day = F.floor((until - F.col("first")) / DAY)
    counts = waits.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("ended"), F.count("second").alias("return_num"))
    # One row per day from here on.
    days = counts.agg(F.max("day").alias("last")).where("last is not null").select(F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("day"))
    none = F.lit(0).cast("long")
    days = days.join(counts, "day", "left").select("day", F.coalesce("ended", none).alias("ended"), F.coalesce("return_num", none).alias("return_num"))
    days = days.withColumn("open_num", F.sum("ended").over(Window.orderBy(F.desc("day"))))
    stays_away = 1 - F.col("return_num") / F.col("open_num")
    factor = F.when(stays_away > 0, F.log(stays_away)).otherwise(float("-inf"))
    return days.select("day", "open_num", "return_num", (1 - F.exp(F.sum(factor).over(Window.orderBy("day")))).alias("return_chance"))
