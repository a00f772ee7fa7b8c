"""Ranked lexical search that reads score lists from the top and looks nothing up (NRA).

Each term of an item has a list of documents with what the term adds to their
score, largest first. All lists are read in step. What has been read gives
each document a lower bound of its score; the next unread entries say what
the lists it has not been met in can still add, which gives an upper bound.
Reading goes on until every document that could be among the best has equal
bounds, so membership, order and scores are exact, ties included.

Spark cuts the documents into blocks, each with lists of its own, and ranks
the best of all blocks. Weights come from counts over all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.arrow import text_slices
from footfall.llm.storage import Scratch

BEST = 10
# Bytes of item texts that are searched at once; more items take further passes.
ITEM_BYTES = 4 << 20
# Entries of each list that are read first; each step then doubles what is read.
FIRST_READ = 64

RESULT = "item_no int, item_id bigint, doc_id bigint, score bigint"


def _seen() -> bytes:
    """Each byte as terms see it: capitals A-Z lower-cased, ASCII other than letters and digits as a space."""
    kept = {b for b in range(256) if b >= 0x80 or chr(b).isalnum()}
    return bytes(b + 32 if 65 <= b <= 90 else b if b in kept else 32 for b in range(256))


SEEN = _seen()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters, digits and any characters beyond ASCII."""
    return (text or "").encode().translate(SEEN).split()


def term_counts(docs: DataFrame, codes: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts`` of every row: all its terms, and how often it holds each coded one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            sizes, found, often = [], [], []
            for text in texts.to_pylist():
                held = Counter(terms(text))
                wanted = held.keys() & codes.keys()
                sizes.append(held.total())
                found.append(np.array([codes[t] for t in wanted], np.int32))
                often.append(np.array([held[t] for t in wanted], np.int32))
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, kind), pa.array(often, kind)],
                names=["doc_id", "n", "terms", "counts"],
            )

    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, count: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents with the ``count`` highest sums over ``lists``, ties included, and their sums.

    Each list has document numbers below ``size``, each once, and positive
    scores, largest first. Sums below ``floor`` or 1 are of no interest.
    """
    read = FIRST_READ
    lower, done = np.zeros(size, np.int64), 0
    while True:
        ahead, met = 0, np.zeros(size, np.int64)
        for doc, score in lists:
            lower[doc[done:read]] += score[done:read]
            if read < len(score):
                ahead += int(score[read])
                met[doc[:read]] += score[read]
        least = max(floor, 1)
        if size > count:
            least = max(least, int(np.partition(lower, size - count)[size - count]))
        could = np.flatnonzero(lower + ahead - met >= least)
        if (met[could] == ahead).all():
            return could, lower[could]
        done, read = read, 2 * read


def _lists(batch: pa.RecordBatch, weights: np.ndarray, documents: int, tokens: int) -> tuple[np.ndarray, ...]:
    """Scores of a block's documents by term, largest first, and where each term's list starts."""
    held = batch.column("terms")
    sizes = np.diff(held.offsets.to_numpy())
    doc = np.repeat(np.arange(batch.num_rows), sizes)
    term, often = held.flatten().to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)
    length = 10 + 90 * batch.column("n").to_numpy() * documents // tokens
    score = weights[term] * (1_000_000_000 * often // (1000 * often + 8 * length[doc]))
    order = np.lexsort((-score, term))
    order = order[score[order] > 0]
    doc, term, score = doc[order], term[order], score[order]
    return doc, score, np.searchsorted(term, np.arange(len(weights) + 1))


def search(docs: DataFrame, items: DataFrame, space: Scratch, count: int = BEST) -> DataFrame:
    """Rank the documents that fit each item best.

    ``docs`` has ``doc_id, text`` and ``items`` ``item_id, text``; other
    columns are ignored. A term weighs more the fewer documents hold it, and
    adds more the more often it occurs, with less effect each time and in
    long documents. Returns ``item_id, rank, doc_id, score`` for the ``count``
    best documents of each item with a score above 0, ties by smaller
    ``doc_id``, null ids last. Null and empty texts have no terms and never
    match; repeated rows, of documents or items, each count by themselves.
    Empty tables give an empty result.
    """
    bytes_each = F.coalesce(F.octet_length("text"), F.lit(0)) + 64
    passes = (items.agg(F.sum(bytes_each)).first()[0] or 0) // ITEM_BYTES + 1
    asked = items.select(F.col("item_id").cast("bigint"), "text")
    share = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = [_search(docs, asked.where(share == i), space, count, f"terms-{i}") for i in range(passes)]
    return reduce(DataFrame.union, found)


def _search(docs: DataFrame, items: DataFrame, space: Scratch, count: int, name: str) -> DataFrame:
    """``search`` for items that fit into one pass over the documents."""
    asked = [(r["item_id"], set(terms(r["text"]))) for r in items.orderBy("item_id", "text").collect()]
    codes = {t: i for i, t in enumerate(sorted(set().union(*(t for _, t in asked))))}
    counted = space.keep(term_counts(docs, codes), name)
    sums = counted.where("n > 0").agg(F.count("*").alias("documents"), F.sum("n").alias("tokens")).first()
    documents, tokens = sums["documents"], sums["tokens"] or 1
    weights = np.zeros(len(codes), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["count"] + 1)))
    wanted = [(item_id, np.array(sorted(codes[t] for t in held), np.int64)) for item_id, held in asked]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in wanted]
        for batch in batches:
            doc, score, starts = _lists(batch, weights, documents, tokens)
            ids = batch.column("doc_id").to_pylist()
            for i, (_, held) in enumerate(wanted):
                lists = [(doc[a:b], score[a:b]) for a, b in zip(starts[held], starts[held + 1]) if b > a]
                floor = -best[i][-1][0] if len(best[i]) == count else 0
                if lists:
                    at, sums = best_documents(lists, len(ids), count, floor)
                    new = [(-s, ids[d] is None, ids[d]) for d, s in zip(at.tolist(), sums.tolist())]
                    best[i] = sorted(best[i] + new)[:count]
        rows = [(i, wanted[i][0], doc_id, -score) for i, found in enumerate(best) for score, _, doc_id in found]
        columns = zip(*rows) if rows else [[]] * 4
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=["item_no", "item_id", "doc_id", "score"]
        )

    order = Window.partitionBy("item_no").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = counted.where("n > 0").mapInArrow(rank, RESULT).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")
