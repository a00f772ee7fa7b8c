"""Live visits and foot traffic from the probe stream, with a late-ping side output.

Lateness rule: a ping is late when its time is more than ``lateness``
seconds below the largest ping time among pings received strictly earlier
(rows with equal arrival time arrive together). Late pings go to a side
table; the others feed the visits and the per-minute foot traffic.

Spark's watermark cannot express this rule: it advances once per
micro-batch and filters stateful operators on window ends, and it offers no
side output for what it drops. The stream therefore runs through
``foreachBatch``, and each micro-batch is a set of ordinary distributed
DataFrame operations:

* the running maximum before each ping is a prefix maximum over distinct
  arrival instants (windows within each arrival second, over the seconds of
  each hour and over the hours of the batch), seeded with the maximum carried from earlier batches. The maxima
  around its arrival minute decide most pings; only the others are joined with their instant;
* open visits and open minutes are the state. Each batch merges its pings
  into them, emits what can no longer change and writes the rest as the
  state of that batch id.

A visit can no longer change once ``out_time + gap`` is below the current
maximum minus ``lateness``: every later non-late ping is at least that
recent. A minute ``[b, b + 60)`` is final once ``b + 60`` is at or below
that bound. Every table is written per batch id and replaced if the batch
is replayed, so a restart from the checkpoint loses and duplicates
nothing. ``finish`` closes what is still open when the stream has ended; if
the stream is resumed after all, those rows no longer count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from footfall.functions.buckets import bucket_start, marked_spans, span_mark
from footfall.operators.metrics import HLL_LG_K
from footfall.operators.probes import clean_probes
from footfall.operators.visits import merge_intervals
from footfall.operators.zones import SHOP, heard_in
from footfall.plans.session import discard
from footfall.sources.readers import read_probe_sites
from footfall.streaming.ingest import stream_probes, write_batch

# Tables written per batch id. ``closed`` separates rows that are final
# (emitted) from rows carried to the next batch as state; it is a folder
# level, so that old state can be deleted.
_PINGS = "tanzhen_id STRING, mac STRING, `time` BIGINT, received_at TIMESTAMP, late BOOLEAN"
_VISIT_ROWS = "mac STRING, in_time BIGINT, out_time BIGINT, closed BOOLEAN"
_PAIR_ROWS = "`time` BIGINT, mac STRING, closed BOOLEAN"
# The full minutes of a block at which a device is present, as marks.
_PRESENT_ROWS = "`time` BIGINT, mac STRING, marks BIGINT, closed BOOLEAN"
_BLOCK = 60
_SKETCH_ROWS = "`time` BIGINT, sketch BINARY, closed BOOLEAN"
_FLOW_ROWS = "`time` BIGINT, num BIGINT"
_PROGRESS = "max_time BIGINT"


def mark_late(pings: DataFrame, carried_max, lateness: int, arrival: str = "received_at") -> DataFrame:
    """Add ``late``: the ping is more than ``lateness`` s below the largest
    ping time received strictly before it (including ``carried_max``, the
    largest time of earlier batches, or null).

    A ping without an arrival time counts as received before all others of
    the batch.

    The prefix maximum runs over distinct arrival instants, not over rows:
    pings are first reduced to the largest time per instant (map-side). The
    instants are ordered within each arrival second, the seconds within each
    hour, and the hours across the batch, so a backlog of a year takes one
    task no more than 9,000 rows.

    The maxima before and after its arrival minute, one row for each minute,
    tell of nearly every ping whether it is late. Only pings between the two
    are shuffled and joined with their instant.
    """
    first = F.lit(-(1 << 62))
    p = pings.withColumn("_us", F.coalesce(F.unix_micros(F.col(arrival)), first))
    per_us = p.groupBy("_us").agg(F.max("time").alias("_max"))
    per_us = per_us.withColumn("_sec", F.floor(F.col("_us") / 1_000_000)).withColumn("_hour", F.floor(F.col("_sec") / 3600))
    per_sec = per_us.groupBy("_hour", "_sec").agg(F.max("_max").alias("_max"))
    minute = F.floor(F.floor(F.col("_us") / 1_000_000) / 60).alias("_min")
    per_min = p.groupBy(minute).agg(F.max("time").alias("_max")).withColumn("_hour", F.floor(F.col("_min") / 60))
    per_hour = per_min.groupBy("_hour").agg(F.max("_max").alias("_max"))

    def before(rows: DataFrame, place: str, within: str | None) -> DataFrame:
        """The largest time of the rows before each ``place``, in the same ``within``."""
        order = (Window.partitionBy(within) if within else Window).orderBy(place)
        earlier = F.max("_max").over(order.rowsBetween(Window.unboundedPreceding, -1))
        return rows.select(*rows.columns, earlier.alias(f"_before{place}"))

    def is_late(largest: Column) -> Column:
        return F.coalesce(F.col("time") < largest - F.lit(lateness), F.lit(False))

    carried, hours = F.lit(carried_max).cast("long"), before(per_hour, "_hour", None).drop("_max")
    minutes = before(per_min, "_min", "_hour").join(hours, "_hour")
    low = F.greatest(carried, "_before_hour", "_before_min")
    minutes = minutes.select("_min", low.alias("_low"), F.greatest(low, "_max").alias("_high"))
    p = p.select("*", minute).join(F.broadcast(minutes), "_min")
    late, unclear = is_late(F.col("_low")), is_late(F.col("_high")) & ~is_late(F.col("_low"))
    settled = p.where(~unclear).select(*pings.columns, late.alias("late"))

    seconds = before(per_sec, "_sec", "_hour").drop("_max").join(hours, "_hour").drop("_hour")
    instants = before(per_us.drop("_hour"), "_us", "_sec").join(seconds, "_sec")
    known = F.greatest(carried, "_before_hour", "_before_sec", "_before_us")
    rest = p.where(unclear).join(instants.select("_us", known.alias("_before")), "_us")
    return settled.unionByName(rest.select(*pings.columns, is_late(F.col("_before")).alias("late")))


class ProbeSessions:
    """``foreachBatch`` body for live visits, foot traffic and late pings.

    Under ``out_dir``, per batch id: ``pings`` (the batch's pings with their
    ``late`` flag), ``visits``, ``pairs`` (distinct devices per minute) and
    ``sketches`` (one HLL sketch per minute), each with a ``closed`` flag,
    ``flow`` (one row for each minute that closed) and ``progress`` (the
    running maximum ping time, written last). Rows with ``closed = false``
    are the state the next batch starts from; a run deletes the state that it
    wrote once the batch after it is complete. ``outputs`` selects which of
    ``visits``, ``flow``, ``flow_approx``, ``occupancy`` are kept; late pings
    are always recorded. ``occupancy`` counts the devices in the shop at each
    full minute: those that a probe in the shop heard in the ``gap`` seconds
    before. It needs ``sites``, the path of the table that says where each
    probe hangs, and keeps its state in ``inside``: a row per device and hour.

    ``finish`` writes what the last batch left open to tables of their own
    (``visits-ended`` and so on) under that batch's id. ``read`` takes them
    in only while no later batch is complete.

    Nothing is cached across a shuffle: each table is written once, so the
    batch restarts from written rows if an executor is lost, and every
    stage keeps Spark's adaptive partitioning.
    """

    OUTPUTS = ("visits", "flow", "flow_approx", "late", "occupancy")

    def __init__(
        self,
        out_dir: str,
        gap: int = 300,
        lateness: int = 600,
        width: int = 60,
        lg_k: int = HLL_LG_K,
        outputs=("visits", "flow", "flow_approx", "late"),
        sites: str | None = None,
    ):
        unknown = set(outputs) - set(self.OUTPUTS)
        if unknown:
            raise ValueError(f"unknown outputs: {sorted(unknown)}")
        if "occupancy" in outputs and not sites:
            raise ValueError("occupancy needs the sites of the probes")
        self.sites = sites
        self.outputs = set(outputs)
        self.root = out_dir.rstrip("/")
        self.gap = int(gap)
        self.lateness = int(lateness)
        self.width = int(width)
        self.lg_k = int(lg_k)
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _batch(self, spark: SparkSession, name: str, schema: str, batch_id) -> DataFrame:
        return spark.read.schema(schema).parquet(self.path(f"{name}/batch={batch_id}"))

    def _carried_max(self, spark: SparkSession, batch_id: int):
        if batch_id == 0:
            return None
        row = self._batch(spark, "progress", _PROGRESS, batch_id - 1).first()
        return None if row is None else row["max_time"]

    def _open(self, spark: SparkSession, name: str, schema: str, batch_id: int) -> DataFrame:
        """Rows still open after the previous batch."""
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        return self._batch(spark, name, schema, batch_id - 1).filter(~F.col("closed"))

    def _write_state(self, df: DataFrame, name: str, batch_id: int) -> None:
        path = self.path(f"{name}/batch={batch_id}")
        # Replace the whole batch, whichever of the two folders it had.
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("closed").parquet(path)
        self._written.add(f"{path}/closed=false")

    def _drop_state(self, spark: SparkSession, name: str, batch_id: int) -> None:
        """Delete the open rows of a batch if this run wrote them."""
        path = self.path(f"{name}/batch={batch_id}/closed=false")
        if path in self._written:
            self._written.remove(path)
            discard(spark, path)

    # -------------------------------------------------------------- batches

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried = self._carried_max(spark, batch_id)
        tagged = mark_late(clean_probes(batch, keep=("received_at",)), carried, self.lateness)
        write_batch(tagged.select("tanzhen_id", "mac", "time", "received_at", "late"), self.path("pings"), batch_id)
        pings = self._batch(spark, "pings", _PINGS, batch_id)
        batch_max = pings.agg(F.max("time")).first()[0]
        new_max = max([v for v in (carried, batch_max) if v is not None], default=None)
        ok = pings.filter(~F.col("late")).select("tanzhen_id", "mac", "time")
        if "visits" in self.outputs:
            self._visits(spark, ok, new_max, batch_id)
        if "flow" in self.outputs:
            self._flow(spark, ok, new_max, batch_id)
        if "flow_approx" in self.outputs:
            self._flow_approx(spark, ok, new_max, batch_id)
        if "occupancy" in self.outputs:
            self._occupancy(spark, ok, new_max, batch_id)
        write_batch(spark.createDataFrame([(new_max,)], _PROGRESS), self.path("progress"), batch_id)
        # A replay of this batch needs the state of the one before, but nothing older.
        for name in ("visits", "pairs", "sketches", "inside"):
            self._drop_state(spark, name, batch_id - 2)

    def _bound(self, new_max):
        return None if new_max is None else new_max - self.lateness

    def _visits(self, spark, ok: DataFrame, new_max, batch_id) -> None:
        cells = ok.groupBy("mac", bucket_start("time", self.gap, 0).alias("_cell")).agg(
            F.min("time").alias("lo"), F.max("time").alias("hi")
        )
        prior = self._open(spark, "visits", _VISIT_ROWS, batch_id).select(
            "mac", F.col("in_time").alias("lo"), F.col("out_time").alias("hi")
        )
        merged = merge_intervals(cells.select("mac", "lo", "hi").unionByName(prior), self.gap)
        bound = self._bound(new_max)
        closed = (F.col("out_time") + F.lit(self.gap)) < F.lit(bound) if bound is not None else F.lit(False)
        self._write_state(merged.withColumn("closed", closed), "visits", batch_id)

    def _minute_closed(self, new_max):
        bound = self._bound(new_max)
        return (F.col("time") + F.lit(self.width)) <= F.lit(bound) if bound is not None else F.lit(False)

    def _flow(self, spark, ok: DataFrame, new_max, batch_id) -> None:
        minute = bucket_start("time", self.width, 0).alias("time")
        pairs = ok.select(minute, "mac").unionByName(self._open(spark, "pairs", _PAIR_ROWS, batch_id).select("time", "mac")).distinct()
        self._write_state(pairs.withColumn("closed", self._minute_closed(new_max)), "pairs", batch_id)
        final = self._batch(spark, "pairs", _PAIR_ROWS, batch_id).filter("closed")
        write_batch(self._per_minute(final), self.path("flow"), batch_id)

    def _occupancy(self, spark, ok: DataFrame, new_max, batch_id) -> None:
        inside = heard_in(ok, read_probe_sites(spark, self.sites), SHOP)
        # A device leaves ``gap`` seconds after a ping, whether or not it is heard again.
        full = F.sequence(
            bucket_start(F.col("time") + self.width - 1, self.width, 0),
            bucket_start(F.col("time") + self.gap, self.width, 0),
            F.lit(self.width).cast("long"),
        )
        block = _BLOCK * self.width
        present = inside.select(F.explode(full).alias("time"), "mac")
        present = present.select(bucket_start("time", block, 0).alias("time"), "mac", span_mark("time", self.width, block).alias("marks"))
        present = present.unionByName(self._open(spark, "inside", _PRESENT_ROWS, batch_id).select("time", "mac", "marks"))
        present = present.groupBy("time", "mac").agg(F.bit_or("marks").alias("marks"))
        # Minutes before the bound are settled, those of the same block from there on stay open.
        bound = self._bound(new_max)
        number = F.lit(0) if bound is None else F.ceil((F.lit(bound) - F.col("time")) / self.width)
        number = F.greatest(F.lit(0), F.least(F.lit(_BLOCK), number)).cast("int")
        settled = F.call_function("shiftleft", F.lit(1).cast("long"), number) - 1
        marks = F.col("marks")
        parts = F.array(
            F.struct(marks.bitwiseAND(settled).alias("marks"), F.lit(True).alias("closed")),
            F.struct(marks.bitwiseAND(F.bitwise_not(settled)).alias("marks"), F.lit(False).alias("closed")),
        )
        rows = present.select("time", "mac", F.explode(parts).alias("part")).select("time", "mac", "part.*").where("marks != 0")
        self._write_state(rows, "inside", batch_id)
        final = self._batch(spark, "inside", _PRESENT_ROWS, batch_id).filter("closed")
        write_batch(self._per_marked_minute(final), self.path("occupancy"), batch_id)

    def _per_marked_minute(self, present: DataFrame) -> DataFrame:
        minutes = marked_spans("marks", "time", self.width, _BLOCK * self.width)
        return self._per_minute(present.select(F.explode(minutes).alias("time")))

    @staticmethod
    def _per_minute(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("time").agg(F.count(F.lit(1)).alias("num"))

    def _flow_approx(self, spark, ok: DataFrame, new_max, batch_id) -> None:
        minute = bucket_start("time", self.width, 0).alias("time")
        sketches = ok.groupBy(minute).agg(F.hll_sketch_agg("mac", self.lg_k).alias("sketch"))
        prior = self._open(spark, "sketches", _SKETCH_ROWS, batch_id).select("time", "sketch")
        merged = sketches.unionByName(prior).groupBy("time").agg(F.hll_union_agg("sketch").alias("sketch"))
        self._write_state(merged.withColumn("closed", self._minute_closed(new_max)), "sketches", batch_id)

    # -------------------------------------------------------------- end of stream

    def _last_batch(self, spark: SparkSession) -> int | None:
        """The last complete batch, or None."""
        try:
            return spark.read.parquet(self.path("progress")).agg(F.max("batch")).first()[0]
        except AnalysisException:
            return None

    def finish(self, spark: SparkSession) -> None:
        """Close every open visit and minute after the stream has ended."""
        last = self._last_batch(spark)
        if last is None:
            return
        if "visits" in self.outputs:
            still_open = self._batch(spark, "visits", _VISIT_ROWS, last).filter("not closed")
            write_batch(still_open.drop("closed"), self.path("visits-ended"), last)
        if "flow" in self.outputs:
            still_open = self._batch(spark, "pairs", _PAIR_ROWS, last).filter("not closed")
            write_batch(self._per_minute(still_open), self.path("flow-ended"), last)
        if "occupancy" in self.outputs:
            still_open = self._batch(spark, "inside", _PRESENT_ROWS, last).filter("not closed")
            write_batch(self._per_marked_minute(still_open), self.path("occupancy-ended"), last)
        if "flow_approx" in self.outputs:
            still_open = self._batch(spark, "sketches", _SKETCH_ROWS, last).filter("not closed")
            write_batch(still_open.drop("closed"), self.path("sketches-ended"), last)

    def _final(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """Final rows of the complete batches, and those that ``finish`` closed after the last one."""
        last = self._last_batch(spark)
        rows = spark.read.schema(f"{schema}, batch BIGINT").parquet(self.path(name))
        rows = rows.filter(F.col("batch") <= F.lit(last))
        if "closed" in rows.columns:
            rows = rows.filter("closed").drop("closed")
        rows = rows.drop("batch")
        try:
            ended = spark.read.schema(rows.schema).parquet(self.path(f"{name}-ended/batch={last}"))
        except AnalysisException:
            return rows
        return rows.unionByName(ended)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Rows of one output: ``visits``, ``flow``, ``flow_approx``, ``late`` or ``occupancy``."""
        if name == "late":
            late = spark.read.schema(_PINGS).parquet(self.path("pings")).filter(F.col("late"))
            return late.select("tanzhen_id", "mac", "time", "received_at")
        if name == "visits":
            v = self._final(spark, "visits", _VISIT_ROWS)
            return v.select("mac", "in_time", "out_time", (F.col("out_time") - F.col("in_time")).alias("stay_time"))
        if name in ("flow", "occupancy"):
            return self._final(spark, name, _FLOW_ROWS)
        if name == "flow_approx":
            sk = self._final(spark, "sketches", _SKETCH_ROWS)
            return sk.select("time", F.hll_sketch_estimate("sketch").alias("num"))
        raise ValueError(f"unknown output: {name}")


def run_probe_sessions(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    **options,
) -> tuple[StreamingQuery, ProbeSessions]:
    """Start the live visits / foot traffic stream over files arriving under ``source``."""
    job = ProbeSessions(out_dir, **options)
    raw = stream_probes(spark, source, fmt, max_files_per_trigger)
    writer = raw.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), job
