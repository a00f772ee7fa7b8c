"""Sessionization of pings into visits, and the visit-table operators.

A visit is a run of one device's pings in which consecutive pings are at
most ``gap`` seconds apart: ``in_time`` is its first ping, ``out_time`` its
last and ``stay_time`` the difference.

Sessionizing a device's raw pings in one window partition would put an
always-on device, which may hold a large share of the log, into one task.
Instead the pings are first reduced per device to cells of ``gap`` seconds
(``min``/``max`` per cell, combined map-side before any shuffle). Pings in
one cell are less than ``gap`` apart, so a cell never splits, and cells that
are not adjacent are always more than ``gap`` apart; only neighbouring cells
need comparing. The window then runs over at most one row per device per
``gap`` seconds of time span, whatever the number of pings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.buckets import bucket_start
from footfall.functions.parse import whole_number
from footfall.operators.probes import distinct_pings
from footfall.schemas import VISIT_COLUMNS

_RUNNING = Window.unboundedPreceding, Window.currentRow


def _cells(pings: DataFrame, gap: int, with_last_count: bool) -> DataFrame:
    # Pings may be raw rows or already collapsed by ``distinct_pings``
    # (one row per device and second, with a ``pings`` count).
    collapsed = "pings" in pings.columns
    cell = bucket_start("time", gap, 0).alias("_cell")
    if not with_last_count:
        rows = F.sum("pings") if collapsed else F.count(F.lit(1))
        return pings.groupBy("mac", cell).agg(
            F.min("time").alias("_lo"),
            F.max("time").alias("_hi"),
            rows.alias("_rows"),
        )
    # The chained boundaries also need how many rows share a cell's last second.
    dp = pings if collapsed else distinct_pings(pings)
    return dp.groupBy("mac", cell).agg(
        F.min("time").alias("_lo"),
        F.max("time").alias("_hi"),
        F.sum("pings").alias("_rows"),
        F.max_by("pings", "time").alias("_hi_rows"),
    )


def _session_ids(cells: DataFrame, gap: int) -> DataFrame:
    by_cell = Window.partitionBy("mac").orderBy("_cell")
    prev_hi = F.lag("_hi").over(by_cell)
    opens = F.when(prev_hi.isNull() | ((F.col("_lo") - prev_hi) > F.lit(gap)), 1).otherwise(0)
    return cells.withColumn("_open", opens).withColumn(
        "_sid", F.sum("_open").over(by_cell.rowsBetween(*_RUNNING))
    )


def build_visits(
    pings: DataFrame,
    gap: int = 300,
    min_device_pings: int = 1,
    boundaries: str = "split",
) -> DataFrame:
    """Turn cleaned pings (``mac``, ``time``) into visits.

    ``pings`` may also be the output of ``distinct_pings``; its ``pings``
    column then stands for the repeated rows.

    ``boundaries="split"`` (the default) closes a visit at its last ping
    before a gap of more than ``gap`` seconds; a gap of exactly ``gap`` does
    not split and a lone ping gives a zero-length visit.

    ``boundaries="chained"`` chains visits instead: a visit ends at the
    next visit's first ping, a device's last ping never opens a visit, and
    a device with one ping row yields nothing.

    ``min_device_pings`` drops devices with fewer ping rows (repeats and all
    probes counted).
    """
    if boundaries not in ("split", "chained"):
        raise ValueError(f"unknown boundaries: {boundaries}")
    chained = boundaries == "chained"
    keep = ["mac", "time"] + (["pings"] if "pings" in pings.columns else [])
    cells = _session_ids(_cells(pings.select(*keep), gap, chained), gap)
    if min_device_pings > 1:
        device_rows = F.sum("_rows").over(Window.partitionBy("mac"))
        cells = cells.withColumn("_device_rows", device_rows).filter(F.col("_device_rows") >= F.lit(min_device_pings))
    aggs = [F.min("_lo").alias("in_time"), F.max("_hi").alias("out_time"), F.sum("_rows").alias("_rows")]
    if chained:
        aggs.append(F.max_by("_hi_rows", "_hi").alias("_last_rows"))
    sessions = cells.groupBy("mac", "_sid").agg(*aggs)
    if not chained:
        return sessions.select("mac", "in_time", "out_time", (F.col("out_time") - F.col("in_time")).alias("stay_time"))
    return _chain(sessions)


def _chain(sessions: DataFrame) -> DataFrame:
    by_device = Window.partitionBy("mac")
    ordered = by_device.orderBy("in_time")
    s = sessions.select(
        "*",
        F.sum("_rows").over(by_device).alias("_device_rows"),
        F.max("out_time").over(by_device).alias("_device_last"),
        F.max("_sid").over(by_device).alias("_last_sid"),
    )
    # The final session never opens when it is one ping row at the device's
    # last second; the device's only row never opens anything either.
    lone_last = (
        (F.col("_sid") == F.col("_last_sid"))
        & (F.col("in_time") == F.col("out_time"))
        & (F.col("_last_rows") == 1)
    )
    opened = s.filter((F.col("_device_rows") >= 2) & ~lone_last)
    out = F.coalesce(F.lead("in_time").over(ordered), F.col("_device_last"))
    return opened.select("mac", "in_time", out.alias("out_time")).withColumn(
        "stay_time", F.col("out_time") - F.col("in_time")
    )


def merge_intervals(intervals: DataFrame, gap: int, *measures) -> DataFrame:
    """Join each device's intervals (``mac, lo, hi``) that are at most ``gap`` apart.

    Returns ``mac, in_time, out_time`` and ``measures``, aggregates over the
    intervals of a visit. Merging visits of some pings with those of others
    gives the visits of all the pings.
    """
    ordered = Window.partitionBy("mac").orderBy("lo", "hi")
    before = F.max("hi").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(before.isNull() | ((F.col("lo") - before) > F.lit(gap)), 1).otherwise(0)
    marked = intervals.withColumn("_open", opens)
    runs = marked.withColumn("_sid", F.sum("_open").over(ordered.rowsBetween(*_RUNNING)))
    visits = runs.groupBy("mac", "_sid").agg(F.min("lo").alias("in_time"), F.max("hi").alias("out_time"), *measures)
    return visits.drop("_sid")


def update_visits(stored: DataFrame, pings: DataFrame, gap: int = 300) -> DataFrame:
    """Stored visits brought up to date with further pings, late ones included.

    Returns ``mac, in_time, out_time, stay_time, replaced_num``, the visits
    of all pings old and new. ``replaced_num`` is null where a stored visit
    stays as it was; elsewhere it counts the stored visits that the row takes
    the place of, 0 for a new visit. Pings that are in the visits already
    change nothing. Both must have been built with the same ``gap``.
    """
    sides = [
        df.select("mac", F.col("in_time").alias("lo"), F.col("out_time").alias("hi"), F.lit(n).cast("long").alias("_stored"))
        for df, n in ((stored, 1), (build_visits(pings, gap), 0))
    ]
    was = F.col("_stored") == 1
    merged = merge_intervals(
        sides[0].union(sides[1]),
        gap,
        F.sum("_stored").alias("_stored"),
        F.min(F.when(was, F.col("lo"))).alias("_lo"),
        F.max(F.when(was, F.col("hi"))).alias("_hi"),
    )
    same = (F.col("_stored") == 1) & (F.col("_lo") == F.col("in_time")) & (F.col("_hi") == F.col("out_time"))
    return merged.select(
        "mac",
        "in_time",
        "out_time",
        (F.col("out_time") - F.col("in_time")).alias("stay_time"),
        F.when(~F.coalesce(same, F.lit(False)), F.col("_stored")).alias("replaced_num"),
    )


# ---------------------------------------------------------------- visit tables


def _numbers_parse():
    return (
        F.col("in_time").isNotNull() & F.col("out_time").isNotNull() & F.col("stay_time").isNotNull()
    )


def visits_from_log(raw: DataFrame) -> DataFrame:
    """Visits from a stored visit table of strings.

    Keeps rows whose three numbers parse as whole numbers and counts rows
    that are identical after parsing once (a re-run may have appended
    copies). The de-duplication hashes on all four columns, so no single
    device or day concentrates in one task.
    """
    typed = raw.select(
        F.col("mac"),
        whole_number("in_time").alias("in_time"),
        whole_number("out_time").alias("out_time"),
        whole_number("stay_time").alias("stay_time"),
    )
    return typed.filter(_numbers_parse()).dropDuplicates(VISIT_COLUMNS)


def visit_log_quarantine(raw: DataFrame) -> DataFrame:
    """Stored visit rows that the metric jobs drop, unchanged, repeats kept."""
    bad = (
        whole_number("in_time").isNull()
        | whole_number("out_time").isNull()
        | whole_number("stay_time").isNull()
    )
    return raw.select(*VISIT_COLUMNS).filter(bad)


def visits_between(visits: DataFrame, start, end, on: str = "in_time") -> DataFrame:
    """Visits with ``start <= on <= end``, both ends included."""
    return visits.filter(F.col(on).between(F.lit(start), F.lit(end)))


def flag_visits(visits: DataFrame, bounce_max: int = 180, deep_min: int = 1200) -> DataFrame:
    """Add ``entered`` (stay > 0), ``bounced`` (stay <= bounce_max) and ``deep`` (stay >= deep_min)."""
    stay = F.col("stay_time")
    return visits.withColumns(
        {
            "entered": stay > F.lit(0),
            "bounced": stay <= F.lit(bounce_max),
            "deep": stay >= F.lit(deep_min),
        }
    )


def time_bounds(visits: DataFrame, on: str = "in_time") -> DataFrame:
    """Earliest and latest ``on`` as one row: ``min_time, max_time``."""
    return visits.agg(F.min(on).alias("min_time"), F.max(on).alias("max_time"))
