"""Daily report: unique visitors, dwell, bounce and deep-visit rates, new and
returning customers, cumulative visitors and the seven-column summary.

Each measure is one aggregate over all days, however many days there are:
conditional counts by device and day, and a first-seen day per device (so
cumulative distinct counts are a running sum, not a recount from the start
for every day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.buckets import bucket_start
from footfall.functions.rates import rate
from footfall.operators.buckets import bucket, fill_buckets, with_origin
from footfall.operators.metrics import HLL_LG_K
from footfall.operators.metrics import bounce_rate as _bounce_rate

DAY = 86400


def _entered():
    return F.col("stay_time") > F.lit(0)


def unique_visitors(visits: DataFrame, width: int = DAY, origin=None, closed: str = "left") -> DataFrame:
    """Distinct devices with an entered visit, per day with one: ``time, num``."""
    b = bucket(visits, "in_time", width, origin, closed)
    return b.filter(_entered()).groupBy("time").agg(F.count_distinct("mac").alias("num"))


def unique_visitors_approx(
    visits: DataFrame, width: int = DAY, origin=None, closed: str = "left", lg_k: int = HLL_LG_K
) -> DataFrame:
    """As ``unique_visitors`` with an HLL sketch per day instead of an exact set.

    Sketches skip empty strings, so addresses are prefixed to count an empty one.
    """
    b = bucket(visits, "in_time", width, origin, closed)
    return b.filter(_entered()).groupBy("time").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("m"), "mac"), lg_k)).alias("num")
    )


def dwell(visits: DataFrame, width: int = DAY, origin=None, closed: str = "left") -> DataFrame:
    """Visits and their mean stay, truncated, per day: ``time, visit_num, avg_stay_time``."""
    b = bucket(visits, "in_time", width, origin, closed)
    agg = b.groupBy("time").agg(F.count(F.lit(1)).alias("visit_num"), F.sum("stay_time").alias("_stay"))
    return agg.select("time", "visit_num", F.expr("_stay div visit_num").alias("avg_stay_time"))


def bounce_rate(visits: DataFrame, width: int = DAY, bounce_max: int = 180, origin=None, closed: str = "left"):
    """Daily bounces and their share of visits (the bounce table, by day)."""
    return _bounce_rate(visits, width, bounce_max, origin, closed)


def deep_visit_rate(
    visits: DataFrame, width: int = DAY, deep_min: int = 1200, origin=None, closed: str = "left"
) -> DataFrame:
    """Daily deep visits (stay >= deep_min): ``time, deep_in_rate, deep_in_num, visit_num``."""
    b = bucket(visits, "in_time", width, origin, closed)
    agg = b.groupBy("time").agg(
        F.count(F.lit(1)).alias("visit_num"),
        F.count_if(F.col("stay_time") >= F.lit(deep_min)).alias("deep_in_num"),
    )
    return agg.select("time", rate("deep_in_num", "visit_num").alias("deep_in_rate"), "deep_in_num", "visit_num")


def dense_visits(visits: DataFrame, width: int = DAY, origin=None, closed: str = "left") -> DataFrame:
    """Visits per day for every day from the first to the last, 0 when none: ``time, num``."""
    b = bucket(visits, "in_time", width, origin, closed)
    counts = b.groupBy("time").agg(F.count(F.lit(1)).alias("num"))
    return fill_buckets(counts, width, counts=("num",))


def _device_days(bucketed: DataFrame, *measures: Column) -> DataFrame:
    """One row per ``(time, mac)`` with ``_entered``, ``_new`` and ``measures``.

    ``_entered`` tells whether the device entered that day, ``_new`` whether
    it is the first day it did. Rows are combined before the shuffle, so the
    window over a device sees one row per day, however busy the device.
    """
    entered = F.max(_entered()).alias("_entered")
    days = bucketed.groupBy("time", "mac").agg(entered, *measures)
    first = F.min(F.when(F.col("_entered"), F.col("time"))).over(Window.partitionBy("mac"))
    return days.withColumn("_new", F.col("_entered") & (F.col("time") == first))


# Empty days generated at a time; keeps arrays small if a clock fault leaves decades between two days.
_DAYS_PER_STEP = 4096


def _with_empty_days(days: DataFrame, width: int) -> DataFrame:
    """Fill the gaps of ``days``, which has one row per ``time``.

    Each row is repeated for the empty days after it, with their ``time`` and
    ``_empty`` set, so the days need not be computed a second time to find
    the first and the last.
    """
    one = F.lit(int(width))
    step = F.lit(int(width) * _DAYS_PER_STEP)
    following = F.coalesce(F.lead("time").over(Window.orderBy("time")), F.col("time") + one)
    reach = days.withColumn("_last", following - one)
    steps = reach.withColumn("_from", F.explode(F.sequence("time", "_last", step)))
    until = F.least(F.col("_from") + step - one, F.col("_last"))
    every = steps.withColumn("_day", F.explode(F.sequence("_from", until, one)))
    filled = every.withColumn("_empty", F.col("_day") != F.col("time"))
    return filled.withColumn("time", F.col("_day")).drop("_last", "_from", "_day")


def new_vs_returning(visits: DataFrame, width: int = DAY, origin=None, closed: str = "left") -> DataFrame:
    """Per day with an entered visit: ``time, new_num, old_num``.

    ``new_num`` counts devices whose earliest entered visit is that day;
    ``old_num`` the other devices that entered that day. "New" is relative
    to the input, so a truncated history overstates it.
    """
    entered = _device_days(bucket(visits, "in_time", width, origin, closed)).where("_entered")
    return entered.groupBy("time").agg(
        F.count_if(F.col("_new")).alias("new_num"), F.count_if(~F.col("_new")).alias("old_num")
    )


def cumulative_visitors(visits: DataFrame, width: int = DAY, origin=None, closed: str = "left") -> DataFrame:
    """Distinct entered devices from the start to the end of each day: ``time, num``.

    Every day from the first to the last day holding any visit is present.
    Computed as a running sum of first-seen counts; the running window is
    over one row per day.
    """
    devices = _device_days(bucket(visits, "in_time", width, origin, closed))
    new = devices.groupBy("time").agg(F.count_if(F.col("_new")).alias("_n"))
    running = Window.orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _with_empty_days(new.select("time", F.sum("_n").over(running).alias("num")), width).drop("_empty")


def daily_summary(
    visits: DataFrame,
    width: int = DAY,
    origin=None,
    closed: str = "left",
    bounce_max: int = 180,
    deep_min: int = 1200,
) -> DataFrame:
    """The seven-column daily report, one row per day from the first to the last.

    ``customer_num`` is the number of visits. Rates are rounded half up to
    two decimals and, like the mean stay, null on empty days; counts are 0
    there. New and returning customers follow ``new_vs_returning``. All
    columns come from one aggregate by device and day, rolled up by day.
    """
    stay = F.col("stay_time")
    devices = _device_days(
        bucket(visits, "in_time", width, origin, closed),
        F.count(F.lit(1)).alias("_visits"),
        F.count_if(stay <= F.lit(bounce_max)).alias("_jump"),
        F.count_if(stay >= F.lit(deep_min)).alias("_deep"),
        F.sum(stay).alias("_stay"),
    )
    totals = [F.sum(c).alias(c) for c in ("_visits", "_jump", "_deep", "_stay")]
    per_day = devices.groupBy("time").agg(
        *totals,
        F.count_if(F.col("_new")).alias("_new"),
        F.count_if(F.col("_entered") & ~F.col("_new")).alias("_old"),
    )
    days = _with_empty_days(per_day, width)
    empty = F.col("_empty")
    return days.select(
        "time",
        F.when(~empty, rate("_jump", "_visits")).alias("jump_out_rate"),
        F.when(~empty, rate("_deep", "_visits")).alias("deep_in_rate"),
        F.when(~empty, F.expr("_stay div _visits")).alias("avg_stay_time"),
        *[
            F.when(empty, F.lit(0).cast("long")).otherwise(F.col(c)).alias(name)
            for c, name in (("_new", "new_num"), ("_old", "old_num"), ("_visits", "customer_num"))
        ],
    )


def peak_occupancy(visits: DataFrame, width: int = DAY, origin=None) -> DataFrame:
    """The most visits present at one second of each day: ``time, peak_num, peak_time``.

    A visit with a positive stay is present from ``in_time`` to ``out_time``,
    both included. Days on which such a visit arrives are returned, with the
    earliest second of the peak; visits that began on earlier days count.

    Arrivals and departures are netted per second and summed up within each
    day, on top of what the days before left behind. A window thus orders at
    most one row per second of a day, or one row per day.
    """
    anchored = with_origin(visits, "in_time", origin)
    present = anchored.where(_entered() & (F.col("out_time") >= F.col("in_time")))
    day = bucket_start("in_time", width, F.col("_origin"))

    def change(second: Column, by: int, arrives: int) -> Column:
        return F.struct(second.alias("second"), F.lit(by).alias("by"), F.lit(arrives).alias("arrives"))

    # The first second of a day counts too if nobody comes or goes then.
    changes = F.array(change(F.col("in_time"), 1, 1), change(F.col("out_time") + 1, -1, 0), change(day, 0, 0))
    events = present.select("_origin", F.explode(changes).alias("e")).select("_origin", "e.*")
    seconds = (
        events.withColumn("time", bucket_start("second", width, F.col("_origin")))
        .groupBy("time", "second")
        .agg(F.sum("by").alias("_by"), F.max("arrives").alias("_arrives"))
    )
    so_far = Window.partitionBy("time").orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = seconds.withColumn("_inside", F.sum("_by").over(so_far))
    peak = F.max(F.struct(F.col("_inside").alias("num"), (-F.col("second")).alias("before")))
    days = inside.groupBy("time").agg(peak.alias("_peak"), F.sum("_by").alias("_net"), F.max("_arrives").alias("_arrives"))
    earlier = Window.orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    left = F.coalesce(F.sum("_net").over(earlier), F.lit(0))
    carried = days.withColumn("_left", left).where(F.col("_arrives") == 1)
    return carried.select(
        "time", (F.col("_peak.num") + F.col("_left")).alias("peak_num"), (-F.col("_peak.before")).alias("peak_time")
    )


# Stay-time bands: lower bounds in seconds and their labels. 0 is a single
# sighting, up to 180 a bounce, from 1200 a deep visit.
STAY_BANDS = ((0, "0"), (1, "1-180"), (181, "181-1199"), (1200, "1200-3599"), (3600, "3600+"))


def stay_histogram(visits: DataFrame, width: int = DAY, origin=None, bands=STAY_BANDS) -> DataFrame:
    """Visits per day and stay-time band: ``time, stay_band, visit_num``.

    Only (day, band) pairs holding a visit are returned; bands are
    half-open ``[lower, next lower)``, the last unbounded.
    """
    stay = F.col("stay_time")
    label = F.lit(None).cast("string")
    for lower, name in bands:
        label = F.when(stay >= F.lit(lower), F.lit(name)).otherwise(label)
    b = bucket(visits, "in_time", width, origin)
    return (
        b.withColumn("stay_band", label)
        .filter(F.col("stay_band").isNotNull())
        .groupBy("time", "stay_band")
        .agg(F.count(F.lit(1)).alias("visit_num"))
    )
