"""Language identification by the nearest of several centroids per language.

A text is a vector of its three-byte sequences, weighted by how rare each
sequence is among the labelled documents (TF-IDF) and scaled to length 1.
The labelled vectors of each language are clustered, so that a language
whose texts differ in kind gets a centroid for each kind, and a text takes
the language of the centroid with the largest cosine. A text is rejected if
that cosine is hardly above chance: the longer a text, the more sequences it
shares with any centroid, in whatever language it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrow import spread, text_bytes, text_slices

BUCKETS = 4096
CENTROIDS = 4
# Labelled documents per language, at most about as many, whose vectors are
# clustered. The document frequencies behind the weights cover all of them.
SAMPLE_PER_LANGUAGE = 400
# How far above chance the cosine with the nearest centroid must be for a text
# to be accepted. Documents in a known language are above that even if they have
# one line only; random letters and other scripts are near 0, and safely below
# from about 150 words on.
MIN_MARGIN = 0.04
UNDETERMINED = "und"

# Texts that are counted at a time, at most: each takes a row of all buckets.
SLICE_BYTES, SLICE_ROWS = 1 << 18, 128


@dataclass
class Centroids:
    """A fitted model: a language for each row of ``centres``, and a weight for each bucket."""

    languages: list[str]
    centres: np.ndarray
    weights: np.ndarray


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(text, F.lit("")).rlike(r"\p{L}")


def _letters() -> np.ndarray:
    """Each byte as the vectors see it: ASCII lower-cased, all but letters as a space."""
    seen = np.full(256, 0x20, np.uint8)
    seen[0x80:] = np.arange(0x80, 0x100)
    for byte in range(ord("a"), ord("z") + 1):
        seen[byte] = seen[byte - 32] = byte
    return seen


LETTERS = _letters()


def sequence_counts(texts: pa.Array, buckets: int = BUCKETS) -> np.ndarray:
    """Count the hashed three-byte sequences of each text, one row per text.

    Each text is read with a space before and after; runs of characters
    other than letters count as spaces.
    """
    raw, offsets = text_bytes(texts)
    starts = offsets[:-1] + 2 * np.arange(len(texts))
    data = np.full(len(raw) + 2 * len(texts), 0x20, np.uint8)
    lengths = np.diff(offsets)
    data[spread(starts + 1, lengths)] = LETTERS[raw]
    data = data.astype(np.uint32)
    code = data[:-2] | data[1:-1] << 8 | data[2:] << 16
    inner = (data[:-2] != 0x20) | (data[1:-1] != 0x20)
    code = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - (buckets - 1).bit_length())
    row = np.repeat(np.arange(len(texts)), lengths + 2)[: len(code)]
    # Sequences across two texts start at the last byte or the space after it.
    ends = np.cumsum(lengths + 2)
    across = np.concatenate([ends - 2, ends - 1])
    inner[across[across < len(code)]] = False
    at = row[inner] * buckets + code[inner]
    return np.bincount(at, minlength=len(texts) * buckets).reshape(len(texts), buckets)


def vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Damped counts times weights, each row scaled to length 1 (or all zero)."""
    out = np.log1p(counts).astype(np.float32) * weights.astype(np.float32)
    norms = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, norms, out=out, where=norms > 0)


def fit(
    labelled: DataFrame,
    buckets: int = BUCKETS,
    centroids: int = CENTROIDS,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> Centroids | None:
    """Fit centroids to ``labelled`` (``doc_id, text, lang``); None if no row has a label and a letter.

    Rows with a null language or a text without letters are left out.
    Sequence weights come from all rows. The vectors that are clustered are
    a sample of about ``sample_per_language`` rows per language, chosen by a
    hash of ``doc_id``, so repeated runs fit the same model.
    """
    usable = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text"))).select("doc_id", "text", "lang")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(buckets, np.int64), {}
        for batch, texts in text_slices(batches, max_bytes=SLICE_BYTES, max_rows=SLICE_ROWS):
            found += (sequence_counts(texts, buckets) > 0).sum(0)
            for lang, n in _value_counts(batch.column("lang")):
                rows[lang] = rows.get(lang, 0) + n
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([None] * buckets + list(rows), pa.string()),
                pa.array([*range(buckets), *[-1] * len(rows)], pa.int32()),
                pa.array([*found.tolist(), *rows.values()], pa.int64()),
            ],
            names=["lang", "bucket", "n"],
        )

    counted = (
        usable.mapInArrow(frequencies, "lang string, bucket int, n bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    per_language = counted[counted["bucket"] < 0].set_index("lang")["n"]
    if per_language.empty:
        return None
    found = counted[counted["bucket"] >= 0].set_index("bucket")["n"].reindex(range(buckets), fill_value=0)
    weights = np.log((1 + per_language.sum()) / (1 + found.to_numpy())) + 1

    share = F.lit(0.0)
    for lang, n in per_language.items():
        share = F.when(F.col("lang") == lang, min(1.0, sample_per_language / n)).otherwise(share)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, max_bytes=SLICE_BYTES, max_rows=SLICE_ROWS):
            rows = vectors(sequence_counts(texts, buckets), weights)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([r.tobytes() for r in rows], pa.binary())], names=["lang", "vector"]
            )

    sample = chosen.mapInArrow(embed, "lang string, vector binary").toPandas()
    languages, centres = [], []
    for lang, group in sample.groupby("lang", sort=True):
        points = np.stack([np.frombuffer(v, np.float32) for v in group["vector"].sort_values()])
        for centre in cluster(points, centroids):
            languages.append(lang)
            centres.append(centre)
    return Centroids(languages, np.stack(centres), weights) if centres else None


def _value_counts(column: pa.Array) -> list[tuple[str, int]]:
    return [(x["values"], x["counts"]) for x in column.value_counts().to_pylist()]


def cluster(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Centres of at most ``count`` groups of unit vectors by cosine, each scaled to length 1.

    The first centre is the mean; each further start is the point farthest
    from the centres so far.
    """
    centres = points.mean(0, keepdims=True)
    for _ in range(min(count, len(points)) - 1):
        centres = np.vstack([centres, points[(points @ centres.T).max(1).argmin()]])
    for _ in range(rounds):
        nearest = (points @ centres.T).argmax(1)
        sums = np.stack([points[nearest == i].sum(0) for i in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = (sums / np.where(norms > 0, norms, 1))[norms[:, 0] > 0]
    return centres


def identify(docs: DataFrame, model: Centroids | None, min_margin: float = MIN_MARGIN) -> DataFrame:
    """Predict the language of every row of ``docs`` from its text alone.

    Adds ``lang_pred``, ``score`` (cosine with the nearest centroid, 0 to 1)
    and ``rejected`` (no letter, or a score less than ``min_margin`` above what
    sequences spread at random over the buckets would get). Null texts
    and texts without letters get ``und`` and score 0, and so does every text
    if there is no model. Other columns are kept; earlier columns of the
    three names are replaced.
    """
    if model is None:
        return docs.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "rejected": F.lit(True)}
        )
    languages, centres, weights = np.array(model.languages), model.centres, model.weights
    level = centres.mean(1)

    @F.arrow_udf("lang_pred string, score double, margin double")
    def nearest(texts: pa.Array) -> pa.Array:
        names, scores, margins = [np.empty(0, "U1")], [np.empty(0)], [np.empty(0)]
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        for _, part in text_slices(iter([batch]), max_bytes=SLICE_BYTES, max_rows=SLICE_ROWS):
            rows = vectors(sequence_counts(part, len(weights)), weights)
            cosines = rows @ centres.T
            best = cosines.argmax(1)
            names.append(languages[best])
            scores.append(cosines.max(1).clip(0, 1))
            margins.append(cosines.max(1) - rows.sum(1) * level[best])
        columns = [pa.array(np.concatenate(names), pa.string())]
        columns += [pa.array(np.concatenate(c).astype(np.float64)) for c in (scores, margins)]
        return pa.StructArray.from_arrays(columns, names=["lang_pred", "score", "margin"])

    letter = has_letter(F.col("text"))
    found = docs.withColumn("_nearest", nearest("text"))
    score = F.when(letter, F.col("_nearest.score")).otherwise(0.0)
    return found.withColumns(
        {
            "lang_pred": F.when(letter, F.col("_nearest.lang_pred")).otherwise(UNDETERMINED),
            "score": score,
            "rejected": ~letter | (F.col("_nearest.margin") < min_margin),
        }
    ).drop("_nearest")
