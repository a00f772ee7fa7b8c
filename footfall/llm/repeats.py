"""Exact removal of long repeated strings, by a radix sort that stops at the threshold depth.

Every position of a text starts a suffix, and only its first ``depth`` bytes
matter. The first pass deals suffixes out by a digit that their first
``depth`` bytes determine: the least hash of the short strings in them.
Neighbouring suffixes mostly share it, so they travel together as one span
of text. Spans that occur again as a whole are settled at once, first within
each slice of documents, so that a part gets a common passage once from each
slice, and then within the part. The suffixes of the others are put in order
four bytes at a time, most significant first, dropping those that are alone
with their prefix. The
groups left after ``depth`` bytes are exactly the repeated strings, and all
but the earliest member of each is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrow import find, repeated_values, spread, text_bytes, text_slices

DEPTH = 100
# Length of the short strings whose least hash is the first digit.
SHORT = 16
MIX = np.uint64(0x9E3779B97F4A7C15)
# Bytes of text behind each part of the first pass.
PART_BYTES = 6 << 20
# A short string behind more than this share of all spans is crowded: it
# names a part only if a suffix has no other.
CROWDED_SHARE = 1e-4
NO_ID = (1 << 63) - 1
CODEC = pa.Codec("zstd", compression_level=3)
# Suffixes that are hashed at a time.
BLOCK = 1 << 20

# A row holds many spans of one part, or ranges that are settled and have no text.
SPANS = "part int, docs binary, starts binary, sizes binary, data binary, spans bigint, bytes bigint"


def short_hashes(raw: np.ndarray) -> np.ndarray:
    """A 63-bit hash of the ``SHORT`` bytes from each position on."""
    eight = np.lib.stride_tricks.sliding_window_view(raw, 8).copy().view(np.uint64).ravel()
    mixed = eight[:-8] * MIX ^ eight[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ mixed >> np.uint64(32)) >> np.uint64(1)


def least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    have = 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[: len(values) - (width - have)], values[width - have :]) if width > have else values


def cut_spans(
    raw: np.ndarray, offsets: np.ndarray, crowded: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group the suffixes of all texts into runs with one first digit.

    Returns each run's text, first position (in ``raw``), number of suffixes
    and digit. Suffixes shorter than ``depth`` have no part in it.
    """
    none = np.empty(0, np.int64)
    if len(raw) < depth:
        return none, none, none, np.empty(0, np.uint64)
    hashes = short_hashes(raw)
    at, _ = find(hashes, crowded)
    hashes[at] |= np.uint64(1 << 63)
    digit = least_ahead(hashes, depth - SHORT + 1)
    counts = np.maximum(np.diff(offsets) - depth + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    position = spread(offsets[:-1], counts)
    digit = digit[position]
    if not len(digit):
        return none, none, none, digit
    first = np.flatnonzero(np.append(True, (digit[1:] != digit[:-1]) | (text[1:] != text[:-1])))
    return text[first], position[first], np.diff(first, append=len(digit)), digit[first]


def crowded_digits(docs: DataFrame, size: int, depth: int = DEPTH) -> np.ndarray:
    """First digits behind more than ``CROWDED_SHARE`` of the spans of ``size`` bytes of text.

    There are at most its inverse of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            digit = cut_spans(*text_bytes(texts), np.empty(0, np.uint64), depth)[3]
            values, counts = np.unique(digit, return_counts=True)
            # What is crowded overall is crowded in some slice as well.
            often = counts > max(1, CROWDED_SHARE * len(digit))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[often].view(np.int64)), pa.array(counts[often])], names=["digit", "n"]
            )

    # A span starts after half a depth or so.
    limit = CROWDED_SHARE * size / (depth / 2)
    found = docs.select("text").mapInArrow(count, "digit bigint, n bigint").groupBy("digit").agg(F.sum("n").alias("n"))
    crowded = found.where(F.col("n") > max(limit, 2)).select("digit").toPandas()
    return np.sort(crowded["digit"].to_numpy(np.int64).view(np.uint64))


def _pack(values: np.ndarray) -> bytes:
    return CODEC.compress(np.ascontiguousarray(values).tobytes(), asbytes=True) if len(values) else b""


def _unpack(data: bytes, count: int, kind: type) -> np.ndarray:
    size = count * np.dtype(kind).itemsize
    return np.frombuffer(CODEC.decompress(data, size, asbytes=True) if size else b"", kind)


def removals(docs: DataFrame, parts: int, crowded: np.ndarray, depth: int = DEPTH) -> DataFrame:
    """``doc_id, start, end`` of byte ranges covered by a string that starts earlier too; they may overlap."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            ids = batch.column("doc_id").to_numpy()
            raw, offsets = text_bytes(texts)
            text, position, size, digit = cut_spans(raw, offsets, crowded, depth)
            if not len(text):
                continue
            part = (digit * MIX >> np.uint64(33)) % np.uint64(parts)
            doc, start = ids[text], position - offsets[text]
            order = np.lexsort((start, doc, part))
            doc, start, size, part, position = (c[order] for c in (doc, start, size, part, position))
            data = raw.tobytes()
            # Equal spans are in one part, where the earliest comes first.
            seen: dict[bytes, int] = {}
            pieces = (data[a:b] for a, b in zip(position.tolist(), (position + size + depth - 1).tolist()))
            first = np.fromiter((seen.setdefault(p, i) for i, p in enumerate(pieces)), np.int64, len(position))
            # Two rows with the same id and start are one string, not a repeat.
            again = (doc != doc[first]) | (start != start[first])
            settled = joined_ranges(doc[again], start[again], start[again] + size[again] + depth - 1)
            kept = np.unique(first)
            doc, start, size, part, pieces = doc[kept], start[kept], size[kept], part[kept], list(seen)
            cuts = np.append(np.flatnonzero(np.diff(part, prepend=part[0] + np.uint64(1))), len(part))
            rows = []
            for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
                own = b"".join(pieces[a:b])
                packed = (_pack(doc[a:b]), _pack(start[a:b]), _pack(size[a:b].astype(np.int32)), _pack(np.frombuffer(own, np.uint8)))
                rows.append((int(part[a]), *packed, b - a, len(own)))
            if len(settled[0]):
                # Any part will do, but not the same one for all slices.
                anywhere = int((ids[:1].astype(np.uint64) * MIX >> np.uint64(33))[0]) % parts
                packed = (_pack(settled[0]), _pack(settled[1]), _pack((settled[2] - settled[1]).astype(np.int32)), b"")
                rows.append((anywhere, *packed, len(settled[0]), 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 4, *[pa.int64()] * 2])],
                names=["part", "docs", "starts", "sizes", "data", "spans", "bytes"],
            )

    def settle(table: pa.Table) -> pa.Table:
        codes: dict[bytes, int] = {}
        spans, settled = [], []
        for row in table.to_batches(max_chunksize=1):
            r = {name: row.column(name)[0].as_py() for name in row.schema.names}
            docs, starts = _unpack(r["docs"], r["spans"], np.int64), _unpack(r["starts"], r["spans"], np.int64)
            sizes = _unpack(r["sizes"], r["spans"], np.int32).astype(np.int64)
            if not r["bytes"]:
                settled.append((docs, starts, starts + sizes))
                continue
            data = _unpack(r["data"], r["bytes"], np.uint8).tobytes()
            ends = np.cumsum(sizes + depth - 1)
            own = [codes.setdefault(data[a:b], len(codes)) for a, b in zip([0, *ends.tolist()], ends.tolist())]
            spans.append((docs, starts, sizes, np.array(own, np.int64)))
        if spans:
            settled.append(later_ranges(*(np.concatenate(c) for c in zip(*spans)), list(codes), depth))
        return pa.table({n: np.concatenate(c) for n, c in zip(("doc_id", "start", "end"), zip(*settled))})

    named = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), "text")
    dealt = named.mapInArrow(deal, SPANS)
    return dealt.groupBy("part").applyInArrow(settle, "doc_id bigint, start bigint, end bigint")


def joined_ranges(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same bytes of each document in as few ranges as possible."""
    order = np.lexsort((starts, docs))
    docs, starts, ends = docs[order], starts[order], ends[order]
    # One scale for all documents, so that the farthest end so far is a running maximum.
    ahead = np.cumsum(np.diff(docs, prepend=docs[:1]) != 0) << 40
    reached = np.maximum.accumulate(ends + ahead)
    new = np.append(True, starts[1:] + ahead[1:] > reached[:-1])[: len(docs)]
    last = np.append(new[1:], True)[: len(docs)]
    return docs[new], starts[new], reached[last] - ahead[last]


def later_ranges(
    docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray, code: np.ndarray, pieces: list[bytes], depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of all strings of one part that start earlier too.

    Span ``i`` holds ``sizes[i]`` suffixes from ``starts[i]`` of ``docs[i]``
    on, and its text is ``pieces[code[i]]``.
    """
    order = np.lexsort((starts, docs))
    docs, starts, sizes, code = docs[order], starts[order], sizes[order], code[order]
    first = np.full(len(pieces), len(code))
    np.minimum.at(first, code, np.arange(len(code)))
    # Two rows with the same id and start are one string, not a repeat.
    source = first[code]
    again = (docs != docs[source]) | (starts != starts[source])
    ranges = [(docs[again], starts[again], starts[again] + sizes[again] + depth - 1)]

    # The other spans one after another, in order, with the suffixes in them.
    kept = np.sort(first)
    text = np.frombuffer(b"".join([pieces[c] for c in code[kept].tolist()]), np.uint8)
    lengths = sizes[kept] + depth - 1
    at = spread(np.cumsum(lengths) - lengths, sizes[kept])
    hashes = np.empty(len(at), np.uint64)
    for i in range(0, len(text), BLOCK):
        a, b = np.searchsorted(at, (i, i + BLOCK))
        if b > a:
            hashes[a:b] = suffix_hashes(text[i : i + BLOCK + depth - 1], depth)[at[a:b] - i]
    chosen = np.sort(find(hashes, repeated_values(hashes))[0])
    del hashes
    # From here on only the suffixes that seem to occur again.
    at = at[chosen]
    before = np.cumsum(sizes[kept]) - sizes[kept]
    place = np.searchsorted(before, chosen, side="right") - 1
    span, start = kept[place], starts[kept[place]] + chosen - before[place]
    group, member = equal_suffixes(text, at, depth)
    if len(member):
        lead = np.full(group.max() + 1, len(at))
        np.minimum.at(lead, group, member)
        later = np.sort(member[member != lead[group]])
        # Suffixes in a row give one range.
        new = np.append(True, (np.diff(start[later]) != 1) | (np.diff(span[later]) != 0))[: len(later)]
        a, b = later[new], later[np.append(new[1:], True)[: len(later)]]
        ranges.append((docs[span[a]], start[a], start[b] + depth))
    return tuple(np.concatenate(c) for c in zip(*ranges))


def suffix_hashes(text: np.ndarray, depth: int) -> np.ndarray:
    """A 64-bit hash of the ``depth`` bytes from each position on, to rule out suffixes that are alone."""
    values = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64)[text]
    factor = np.uint64(0x5851F42D4C957F2D)
    have, power, hashes = 1, factor, values
    out, taken = None, 0
    # Strings of 1, 2, 4, ... bytes are joined to the depth's binary digits.
    while True:
        if depth & have:
            out = hashes if out is None else out[: len(hashes) - taken] * power + hashes[taken:]
            taken += have
        if 2 * have > depth:
            return out
        hashes = hashes[:-have] * power + hashes[have:]
        with np.errstate(over="ignore"):
            power = power * power
        have *= 2


def equal_suffixes(text: np.ndarray, at: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Group the suffixes ``at`` by their first ``depth`` bytes; those alone are left out.

    Returns group numbers and, beside them, positions in ``at``. Each pass
    refines the groups by the next four bytes.
    """
    member, group = np.arange(len(at)), np.zeros(len(at), np.uint64)
    for digit in [*range(0, depth - 4, 4), depth - 4]:
        next_four = np.zeros(len(member), np.uint64)
        for byte in range(4):
            next_four = next_four << np.uint64(8) | text[at[member] + digit + byte]
        _, group, counts = np.unique(group << np.uint64(32) | next_four, return_inverse=True, return_counts=True)
        together = counts[group] > 1
        member, group = member[together], group[together].astype(np.uint64)
        if not len(member):
            break
    return group.astype(np.int64), member


def without_repeats(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Remove every byte covered by a ``depth``-byte string that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before it in
    the same one; matches never cross documents, and are judged on the texts
    as given. ``docs`` has ``doc_id, text``; the result has ``doc_id, n_bytes,
    n_removed, n_spans, kept`` for each row, ``kept`` being the UTF-8 bytes
    that remain. Null and empty texts have no bytes. ``doc_id`` should be
    unique: rows that share one count as one document, and null ids as one
    behind all others. ``depth`` must be at least 20.
    """
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = removals(docs, int(size // PART_BYTES) + 1, crowded_digits(docs, size, depth), depth)
    listed = ranges.groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    ).withColumnRenamed("doc_id", "_id")
    joined = docs.join(listed, F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)) == F.col("_id"), "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            rows = []
            for text, starts, ends in zip(
                texts.to_pylist(), batch.column("starts").to_pylist(), batch.column("ends").to_pylist()
            ):
                data, kept, done, spans = text.encode(), [], 0, 0
                for start, end in sorted(zip(starts or (), ends or ())):
                    if start > done or not spans:
                        kept.append(data[done:start])
                        spans += 1
                    done = max(done, end)
                kept = b"".join([*kept, data[done:]])
                rows.append((len(data), len(data) - len(kept), spans, kept))
            n_bytes, removed, spans, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (n_bytes, removed, spans)), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return joined.select(F.col("doc_id").cast("bigint"), "text", "starts", "ends").mapInArrow(
        remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
