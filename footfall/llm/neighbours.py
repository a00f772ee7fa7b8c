"""Nearest vectors by inner product, with balanced posting lists.

A bounded sample of vectors is halved again and again, so that every part
holds as many; the means of the parts are the centroids, each with a posting
list. Every vector is listed with its nearest centroid and with others
nearly as near, so that a neighbour just across a border is not missed. A
graph that links each centroid to those around it finds the centroids near a
vector. A query reads the lists whose distance is within some ratio of its
nearest one's, so one that lies between many lists reads more than one that
lies in the middle of its own. Which ratio finds nearly all true neighbours
differs from table to table, so it is measured on some of the queries, which
are compared with every vector.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.storage import Scratch

NEIGHBOURS = 20
# Vectors that the centroids are fitted on, at most about as many.
SAMPLE = 50_000
LIST_TARGET = 256
# Stored vectors, and queries, of one list that one task compares at a time.
LIST_LIMIT = 20_000
# How much farther than the nearest centroid another may be for a vector to be
# listed there too, and how many lists may hold it. In many dimensions
# distances differ little: at 1.2, nearly all lists are near.
STORE_RATIO, MAX_COPIES = 1.05, 8
# Share of their true neighbours that queries find on average, and the number
# of queries, at most, on which the ratio needed for that is measured.
RECALL, JUDGED = 0.99, 500
# Of the judged queries, at most this share may find less than ``POOR`` of theirs.
POOR, POOR_SHARE = 0.9, 0.002
# Centroids that each one is linked to, and the nearest ones of which a search looks at all links.
LINKS, BEAM = 16, 16


@dataclass
class CentroidGraph:
    """Centroids, and for each the numbers of those it is linked to."""

    centres: np.ndarray
    links: np.ndarray

    def near(self, points: np.ndarray, ratio: float, most: int | None = None, least: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """For each point, the centroids within ``ratio`` of its nearest one's distance, at most ``most``.

        A nearest distance under ``least`` counts as that. Returns row numbers and, beside them, centroids. The search starts
        from centroids spread over all parts and follows the links of those
        in reach: the ``BEAM`` nearest so far, and all that the ratio names.
        """
        count, size = len(self.centres), (self.centres**2).sum(1)
        own = (points**2).sum(1)
        distance = np.full((len(points), count), np.inf)
        opened = np.zeros(distance.shape, bool)
        beam = min(BEAM, count)
        row = np.repeat(np.arange(len(points)), beam)
        centre = np.tile(np.linspace(0, count - 1, beam).astype(int), len(points))
        while len(row):
            inner = np.einsum("nd,nd->n", points[row], self.centres[centre])
            distance[row, centre] = np.sqrt(np.maximum(own[row] + size[centre] - 2 * inner, 0))
            reach = np.partition(distance, beam - 1, axis=1)[:, beam - 1]
            if most is None:
                reach = np.maximum(reach, ratio * np.maximum(distance.min(1), least) + 1e-9)
            row, centre = np.nonzero(~opened & (distance <= reach[:, None]))
            opened[row, centre] = True
            ahead = np.unique((row[:, None] * count + self.links[centre]).ravel())
            row, centre = np.divmod(ahead, count)
            new = np.isinf(distance[row, centre])
            row, centre = row[new], centre[new]
        within = distance <= ratio * np.maximum(distance.min(1, keepdims=True), least) + 1e-9
        if most is not None and most < count:
            order = np.argpartition(distance, most - 1, axis=1)[:, :most]
            chosen = np.zeros(distance.shape, bool)
            np.put_along_axis(chosen, order, True, axis=1)
            within &= chosen
        return np.nonzero(within)


def balanced_centres(points: np.ndarray, parts: int) -> np.ndarray:
    """Means of ``parts`` groups of nearly equal size.

    Points are halved along the direction of most spread, then along the line
    between the means of the halves until these settle.
    """
    if parts <= 1 or len(points) < 2:
        return points.mean(0, keepdims=True)
    centred = points - points.mean(0)
    direction = centred[np.abs(centred).sum(1).argmax()]
    for _ in range(8):
        direction = centred.T @ (centred @ direction)
        direction /= np.linalg.norm(direction) or 1
    left = parts // 2
    order = np.argsort(centred @ direction, kind="stable")
    cut = len(points) * left // parts
    for _ in range(10):
        direction = centred[order[cut:]].mean(0) - centred[order[:cut]].mean(0)
        earlier, order = order, np.argsort(centred @ direction, kind="stable")
        if np.array_equal(order, earlier):
            break
    return np.vstack([balanced_centres(points[order[:cut]], left), balanced_centres(points[order[cut:]], parts - left)])


def link_centres(centres: np.ndarray, links: int = LINKS) -> CentroidGraph:
    """Link each centroid to the nearest ones, and to a few far ones that keep the graph connected."""
    count = len(centres)
    size, near = (centres**2).sum(1), []
    for i in range(0, count, 1000):
        gap = size - 2 * centres[i : i + 1000] @ centres.T
        near.append(np.argsort(gap, axis=1, kind="stable")[:, 1 : links + 1])
    far = (np.arange(count)[:, None] + np.array([1, count // 7 + 1, count // 3 + 1])) % count
    return CentroidGraph(centres, np.hstack([np.concatenate(near), far]))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of rows whose vector can be compared.

    Left out are null and empty vectors, vectors with a null or non-finite
    component, zero vectors, and rows without ``vec_id``.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(vectors: DataFrame, is_query: Column, space: Scratch, count: int = NEIGHBOURS) -> DataFrame:
    """Find the ``count`` vectors with the largest inner product for each query.

    ``vectors`` has ``vec_id, embedding``; ``is_query`` picks the queries from
    it. Every other row is a candidate. Returns ``query_id, rank, vec_id,
    score``, nearest first, ties to the smaller ``vec_id``; ``score`` is the
    inner product in double precision. Rows that ``usable`` leaves out, and
    vectors whose length is not the most common one, take no part. With no
    usable rows the result is empty.
    """
    result = "query_id bigint, rank int, vec_id bigint, score double"
    spark = vectors.sparkSession
    rows = usable(vectors)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    sizes = rows.groupBy(F.size("embedding").alias("d")).agg(F.count("*").alias("n"), F.max(norm).alias("longest"))
    most = sizes.orderBy(F.desc("n"), "d").first()
    if most is None:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("embedding") == most["d"])
    longest = most["longest"]
    # Of equal vectors only those with the smallest ids can be in a result: as
    # many as it has places, and the query itself. Tasks drop the others before the shuffle.
    copy = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    candidates = rows.withColumn("copy", copy).where(F.col("copy") <= count + 1).drop("copy")
    candidates = space.keep(candidates, "candidates")
    number = candidates.count()
    share = min(1.0, SAMPLE / number)
    # The limit only matters if ids repeat.
    sample = candidates.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share * (1 << 20)).limit(2 * SAMPLE)
    points = np.stack(sample.toPandas().sort_values("vec_id")["embedding"].to_list())

    def stretched(x: np.ndarray) -> np.ndarray:
        """One more component gives all vectors one length, so nearest means largest inner product."""
        return np.column_stack([x, np.sqrt(np.maximum(longest**2 - (x**2).sum(1), 0))])

    lists = max(1, min(number // LIST_TARGET, len(points) // 8))
    graph = link_centres(balanced_centres(stretched(points), lists))

    def facing(x: np.ndarray) -> np.ndarray:
        """Queries among the stretched vectors; their length does not change what is nearest."""
        return np.column_stack([x * (longest / np.linalg.norm(x, axis=1, keepdims=True)), np.zeros(len(x))])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 500):
            yield _listed(batch, *graph.near(stretched(_matrix(batch.column("embedding"))), STORE_RATIO, MAX_COPIES))

    posted = space.keep(candidates.mapInArrow(post, "list int, vec_id bigint, embedding array<double>"), "postings")
    queries = rows.where(is_query)
    judged = queries.orderBy(F.xxhash64(F.lit(1), "vec_id")).limit(JUDGED).toPandas().drop_duplicates("vec_id")
    if judged.empty:
        return spark.createDataFrame([], result)
    asked = facing(np.stack(judged["embedding"].to_list()))
    distance = np.sqrt(np.maximum((asked**2).sum(1)[:, None] + (graph.centres**2).sum(1) - 2 * asked @ graph.centres.T, 0))
    # A query right on a centroid, as among many near copies, reads as far around it as most do.
    usual = float(np.median(distance.min(1))) or 1.0
    ratio = ratio_needed(judged, distance / np.maximum(distance.min(1, keepdims=True), usual), candidates, posted, count)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 500):
            row, near = graph.near(facing(_matrix(batch.column("embedding"))), ratio, least=usual)
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
            read = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(near, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("embedding"), read], names=["vec_id", "embedding", "lists"])

    asking = space.keep(queries.mapInArrow(ask, "vec_id bigint, embedding array<double>, lists array<int>"), "queries")
    asking = asking.select(F.explode("lists").alias("list"), "vec_id", "embedding")
    pairs = (
        _in_blocks(asking, "row", "column", posted)
        .groupBy("list", "row", "column")
        .cogroup(_in_blocks(posted, "column", "row", asking).groupBy("list", "row", "column"))
        .applyInArrow(lambda left, right: best_pairs(left, right, count), "query_id bigint, vec_id bigint, score double")
    )
    return _ranked(pairs, count).select("query_id", "rank", "vec_id", "score")


def _in_blocks(rows: DataFrame, own: str, other: str, others: DataFrame) -> DataFrame:
    """Cut the ``rows`` of a long list into blocks, and repeat each for every block of the ``others``.

    ``own`` and ``other`` name the columns with the numbers of the blocks.
    """
    for side, name in ((rows, own), (others, other)):
        # At most one row per centroid.
        long = side.groupBy("list").count().where(F.col("count") > LIST_LIMIT)
        blocks = long.select("list", F.ceil(F.col("count") / LIST_LIMIT).cast("int").alias(f"{name}s"))
        rows = rows.join(F.broadcast(blocks), "list", "left").fillna(1, [f"{name}s"])
    mine = F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")).cast("int").alias(own)
    return rows.select("list", "vec_id", "embedding", mine, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other))


def _ranked(pairs: DataFrame, count: int) -> DataFrame:
    """The ``count`` best of each query's pairs, with their ``rank``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def ratio_needed(judged: pd.DataFrame, ratios: np.ndarray, candidates: DataFrame, posted: DataFrame, count: int) -> float:
    """Within which ratio of the nearest list's distance a query has to read to find ``RECALL`` of its neighbours.

    ``judged`` are queries that stand for all, ``ratios`` the distance of
    each list from each of them, divided by the least. They are compared with
    all ``candidates``, and ``posted`` tells which lists hold their true
    neighbours. The mean recall has to exceed the target by two standard
    errors, as other queries may do worse, and few may find less than ``POOR``.
    """
    queries = pa.table({"vec_id": judged["vec_id"].to_numpy(), "embedding": pa.array(judged["embedding"].to_list())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, found = None, None
        for batch in batches:
            seen = pa.Table.from_batches([batch])
            best = pa.concat_tables([best, seen]) if best else seen
            found = best_pairs(queries, best, count)
            best = best.filter(pc.is_in(best["vec_id"], value_set=found["vec_id"].combine_chunks()))
        if found:
            yield from found.to_batches()

    true = _ranked(candidates.mapInArrow(compare, "query_id bigint, vec_id bigint, score double"), count)
    held = posted.join(F.broadcast(true.select("query_id", "vec_id")), "vec_id").select("query_id", "vec_id", "list").toPandas()
    held["row"] = pd.Index(judged["vec_id"]).get_indexer(held["query_id"])
    held["ratio"] = ratios[held["row"], held["list"]]
    least = held.groupby(["row", "vec_id"])["ratio"].min()
    if least.empty:
        return 1.0

    def enough(ratio: float) -> bool:
        recall = (least <= ratio).groupby("row").mean()
        return recall.mean() - 2 * recall.std(ddof=0) / np.sqrt(len(recall)) >= RECALL and (recall < POOR).mean() <= POOR_SHARE

    steps = np.unique(least)
    return float(steps[bisect_left(steps, True, key=enough)])


def _slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


def _listed(batch: pa.RecordBatch, row: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    taken = pa.array(row)
    return pa.RecordBatch.from_arrays(
        [pa.array(place, pa.int32())] + [batch.column(c).take(taken) for c in ("vec_id", "embedding")],
        names=["list", "vec_id", "embedding"],
    )


def best_pairs(queries: pa.Table, stored: pa.Table, count: int) -> pa.Table:
    """For each query, the ``count`` stored vectors with the largest inner product, but not itself."""
    found = {"query_id": [np.empty(0, int)], "vec_id": [np.empty(0, int)], "score": [np.empty(0)]}
    if queries.num_rows and stored.num_rows:
        ids, x = stored.column("vec_id").to_numpy(), _matrix(stored.column("embedding").combine_chunks())
        asked, q = queries.column("vec_id").to_numpy(), _matrix(queries.column("embedding").combine_chunks())
        for i in range(0, len(asked), 200):
            rough = q[i : i + 200] @ x.T
            rough[asked[i : i + 200, None] == ids] = -np.inf
            kth = np.partition(rough, -min(count, len(ids)), axis=1)[:, -min(count, len(ids))]
            slack = 1e-9 * np.abs(np.where(np.isinf(kth), 0, kth)) + 1e-12
            row, column = np.nonzero((rough >= (kth - slack)[:, None]) & ~np.isinf(rough))
            # Summed pair by pair, equal vectors get equal scores.
            score = np.einsum("nd,nd->n", q[i + row], x[column])
            order = np.lexsort((ids[column], -score, row))
            row, column, score = row[order], column[order], score[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            top = place < count
            found["query_id"].append(asked[i + row[top]])
            found["vec_id"].append(ids[column[top]])
            found["score"].append(score[top])
    return pa.table({k: np.concatenate(v) for k, v in found.items()})
