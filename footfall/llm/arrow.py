"""Arrow helpers for operators that read whole texts in Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 3 << 20


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES, max_rows: int = 1 << 30
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches into slices of at most ``max_bytes`` of text and ``max_rows``, and yield each with its texts.

    A longer text forms a slice of its own, so memory follows the longest
    text and not the batch. Null texts become empty ones.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            stop = min(stop, start + max_rows)
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop
    # The worker lives on, next to the memory that later stages need.
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts back to back, and each text's start with a final end."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    first, last = int(offsets[0]), int(offsets[-1])
    raw = np.frombuffer(data, np.uint8)[first:last] if last > first else np.empty(0, np.uint8)
    return raw, offsets - first


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + lengths[i]`` of all runs, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``values`` that are among ``wanted``, and where each stands there.

    Both hold unsigned 64-bit integers; ``wanted`` is sorted and unique. A
    small table of hashes rules most values out before the exact search.
    """
    if not len(wanted):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    mix, shift = np.uint64(0x9E3779B97F4A7C15), np.uint64(42)
    seen = np.zeros(1 << 22, bool)
    seen[(wanted * mix) >> shift] = True
    at = np.flatnonzero(seen[(values * mix) >> shift])
    slot = np.searchsorted(wanted, values[at])
    slot[slot == len(wanted)] = 0
    hit = wanted[slot] == values[at]
    return at[hit], slot[hit]


def repeated_values(values: np.ndarray) -> np.ndarray:
    """The values that occur twice or more, sorted, each once."""
    ordered = np.sort(values)
    return np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
