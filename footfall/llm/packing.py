"""Packing by power-of-two decomposition.

Each document's token ids are cut into pieces whose lengths are powers of
two: as many of the full length as fit, then one for each binary digit of
the rest, longest first. Every piece is a training sequence of its own, so
no sequence crosses documents and none needs padding; a trainer draws each
batch from the sequences of one length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.arrow import text_slices
from footfall.llm.tokens import word_tokenizer

MAX_LENGTH = 2048
END_ID = 1

# Text that is tokenized at a time, and pieces that are handed on at a time.
SLICE_BYTES, SLICE_PIECES = 1 << 20, 1000

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


def cut_points(tokens: int, max_length: int = MAX_LENGTH) -> list[tuple[int, int]]:
    """Start and length of each piece of a document of ``tokens`` ids."""
    whole, rest = divmod(tokens, max_length)
    pieces = [(i * max_length, max_length) for i in range(whole)]
    start = whole * max_length
    for bit in reversed(range(max_length.bit_length())):
        if rest >> bit & 1:
            pieces.append((start, 1 << bit))
            start += 1 << bit
    return pieces


def binary_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int = MAX_LENGTH, end_id: int = END_ID
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id, text``) and cut them into power-of-two pieces.

    Returns ``doc_id, start, length, doc_tokens, ids``; ``ids`` holds
    little-endian unsigned 32-bit token ids. ``end_id`` closes every
    document, so a null or empty text gives one piece of length 1. Rows with
    a repeated or null ``doc_id`` are cut one by one; other columns are
    ignored. ``max_length`` must be a power of two.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch, texts in text_slices(batches, max_bytes=SLICE_BYTES):
            ids, counts = tokenizer.texts(texts, end_id)
            buffer = memoryview(ids.astype("<u4")).cast("B")
            rows, first = [], 0
            for doc_id, count in zip(batch.column("doc_id").to_pylist(), counts.tolist()):
                for start, length in cut_points(count, max_length):
                    at = first + start
                    rows.append((doc_id, start, length, count, buffer[4 * at : 4 * (at + length)]))
                first += count
            for i in range(0, len(rows), SLICE_PIECES):
                doc, start, length, count, piece = zip(*rows[i : i + SLICE_PIECES])
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in (doc, start, length, count)), pa.array(piece, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECES_SCHEMA)


def as_sequences(pieces: DataFrame) -> DataFrame:
    """Number the pieces as sequences, those of one length next to each other.

    Adds ``sequence_id``, unique within the result, and ``offset``, which is
    0 as every sequence is one piece. Rows are ordered by length within each
    partition, so a written file keeps its sequences of one length together;
    nothing is shuffled.
    """
    ordered = pieces.sortWithinPartitions("length", "doc_id", "start")
    return ordered.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint")})


def write_by_length(sequences: DataFrame, path: str) -> None:
    """Write sequences to a new folder ``path``, those of each length to a folder of their own.

    Each task adds at most one file to each length.
    """
    sequences.sortWithinPartitions("length", "sequence_id").write.partitionBy("length").parquet(path)


def of_length(spark: SparkSession, path: str, length: int) -> DataFrame:
    """The sequences of one length that ``write_by_length`` wrote; files of other lengths are not read."""
    return spark.read.parquet(path).where(F.col("length") == length)
