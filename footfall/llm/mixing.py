"""Mixing sources to target weights by weighted fair queueing.

The documents of each source queue up in a shuffled order, and each copy of
a document gets a virtual finish time: the source's words up to its end,
divided by the source's target. All sources that keep to their targets
finish their share at time 1, which is when the whole budget is spent; so
the mix is what finishes by then, in order of finish time. A document that
would overrun its source's target is passed over, and smaller ones behind
it fill what is left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.storage import Scratch

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"
# Leading bits of a row's place that name its part of the source's queue.
QUEUE_BITS = 8


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(
    sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES
) -> dict[str | None, float]:
    """Share the total of ``sizes`` among sources by weight.

    Sources in code-point order, null last, take the weights in turn. No
    target exceeds ``max_copies`` times its source's size; what that leaves
    over is shared among the others by weight, until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, free = float(sum(sizes.values())), set(order)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit > max_copies * sizes[s]}
        if not full:
            return targets | {s: weight[s] * unit for s in free}
        targets |= {s: float(max_copies * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        free -= full
    return targets


def mix(
    docs: DataFrame,
    space: Scratch,
    weights: Sequence[float] = WEIGHTS,
    max_copies: int = MAX_COPIES,
    seed: int = 1,
) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    ``docs`` has ``doc_id, text, source``. Returns ``doc_id, size,
    source_size, target, copies, finish`` for every row: ``size`` in words,
    ``copies`` from 0 to ``max_copies``, ``finish`` the virtual time at which
    its first copy ends. A source's number of copies times size comes close
    to its target from below. Reruns give the same mix. Null and empty texts
    have size 0; rows with a null source form one source; repeated rows
    queue one by one; an empty table gives an empty result. The sources are
    the named parts of the mix, so their totals are gathered on the driver.
    """
    spark = docs.sparkSession
    sizes = space.keep(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    totals = {r["source"]: r["n"] for r in sizes.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    targets = source_targets(totals, weights, max_copies)
    sources = spark.createDataFrame(
        [(i, s, totals[s], targets[s]) for i, s in enumerate(targets)],
        "source_no int, source string, source_size bigint, target double",
    )
    place = F.xxhash64(F.lit(seed), "doc_id")
    queued = (
        sizes.join(F.broadcast(sources), sizes["source"].eqNullSafe(sources["source"]))
        .select("doc_id", "size", "source_no", "source_size", "target", place.alias("place"))
        .withColumn("part", F.shiftrightunsigned("place", 64 - QUEUE_BITS))
    )
    done = running_total(queued, F.col("size"))
    # Copy k of a document ends after k - 1 whole rounds of its source.
    room = F.floor((F.col("target") - F.col("total")) / F.col("source_size")) + 1
    state = done.select(
        *queued.columns,
        F.when(F.col("source_size") == 0, 0)
        .otherwise(F.greatest(F.lit(0), F.least(F.lit(max_copies), room)))
        .cast("int")
        .alias("copies"),
        F.when(F.col("target") > 0, F.col("total") / F.col("target")).alias("finish"),
    )
    state = space.keep(state, "mix")
    # What is open shrinks by a factor each time, as the queue is shuffled.
    while (filled := _fill(state, max_copies)) is not None:
        state = space.keep(filled, "mix")
    space.drop("sizes")
    return state.select("doc_id", "size", "source_size", "target", "copies", "finish")


def running_total(queued: DataFrame, value: Column) -> DataFrame:
    """Add ``total``: the sum of ``value`` over a source's queue up to and including each row.

    Every source's queue is cut into parts by the leading bits of ``place``;
    parts are summed first and then joined with the sum of the parts before,
    so a source with most of the rows is spread over many tasks.
    """
    queued = queued.withColumn("value", value)
    part = Window.partitionBy("source_no").orderBy("part")
    before = (
        queued.groupBy("source_no", "part")
        .agg(F.sum("value").alias("part_total"))
        .withColumn("before", F.sum("part_total").over(part) - F.col("part_total"))
        .drop("part_total")
    )
    # Rows of one part share the leading bits, so signed order is queue order.
    within = Window.partitionBy("source_no", "part").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    joined = queued.join(before, ["source_no", "part"])
    return joined.withColumn("total", F.col("before") + F.sum("value").over(within)).drop("value", "before")


def _fill(state: DataFrame, max_copies: int) -> DataFrame | None:
    """Give one more copy to queued documents that still fit into their source's target; None if none does.

    Of the documents that fit, those with the fewest copies have their turn.
    """
    taken = state.groupBy("source_no").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap"))
    fits = (F.col("size") > 0) & (F.col("copies") < max_copies) & (F.col("size") <= F.col("gap"))
    fitting = state.join(F.broadcast(taken), "source_no").where(fits)
    turns = fitting.groupBy("source_no", "gap").agg(F.min("copies").alias("turn")).collect()
    if not turns:
        return None
    # One row per source, as in the list of targets: joined where the rows lie.
    turns = state.sparkSession.createDataFrame(turns, "source_no int, gap double, turn int")
    open_ = state.join(F.broadcast(turns), "source_no", "left")
    due = F.coalesce(fits & (F.col("copies") == F.col("turn")), F.lit(False))
    done = running_total(open_, F.when(due, F.col("size")).otherwise(0))
    more = due & (F.col("total") <= F.col("gap"))
    return done.select(
        *[c for c in state.columns if c != "copies"], (F.col("copies") + more.cast("int")).alias("copies")
    )


def mixed_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as ``plan`` takes it.

    ``plan`` comes from ``mix`` over the same rows. Returns the columns of
    ``docs``. Rows that share a ``doc_id`` are each taken as often as the
    most frequent of them.
    """
    taken = plan.where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    joined = docs.select(F.struct(*docs.columns).alias("doc")).join(taken, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")))
    return joined.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
