"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints within ``2 * r`` bits of each other have a value between
them that is within ``r`` bits of both. So every fingerprint emits all
variants within half the distance, and fingerprints that meet on a variant
are linked. The variants are dealt out by their leading bits: a fingerprint
is sent once for each variant of those bits, and the receiving task flips
the rest, so the shuffle carries tens of rows per fingerprint and not
thousands. All fingerprints that meet on one variant are linked to one of
them, never pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrow import find, repeated_values, text_slices
from footfall.llm.components import connected_components
from footfall.llm.groups import join_groups
from footfall.llm.storage import Scratch

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Fingerprints with the same leading bits that one task handles at a time.
GROUP_TARGET = 1000
GROUP_LIMIT = 4000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats counted; 0 without words.

    ASCII capitals are lower-cased and words are split at ASCII white space.
    A bit is 1 if more than half of the shingle hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_digest
    if len(words) <= shingle_words:
        return int.from_bytes(digest(joined, HASH_SEED))
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    hashes = b"".join([digest(joined[s : e - 1], HASH_SEED) for s, e in zip(starts, ends[shingle_words - 1 :])])
    bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 8 << 16):
        block = np.frombuffer(hashes, np.uint8, min(8 << 16, len(hashes) - i), i)
        bits += np.unpackbits(block).reshape(-1, 64).sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * bits > len(hashes) // 8).tobytes())


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed 64-bit integer) of every row; null texts count as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            prints = np.array(
                [fingerprint(t.encode(), shingle_words) for t in texts.to_pylist()], np.uint64
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(compute, "doc_id bigint, fingerprint bigint")


def flips(bits: int, most: int) -> list[tuple[int, int]]:
    """All masks of at most ``most`` of the lowest ``bits`` bits, with the number of bits set."""
    return [(sum(1 << b for b in c), n) for n in range(most + 1) for c in combinations(range(bits), n)]


def close_links(prints: DataFrame, count: int, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links between different fingerprints, enough to connect all within ``max_distance`` bits.

    ``prints`` has one column of ``count`` distinct signed 64-bit integers.
    Returns ``a, b``: each pair is linked directly or through others, each of
    them within the distance of the next. ``max_distance`` must be even.
    """
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be even")
    half = max_distance // 2
    lead = min(24, max(2, (count // GROUP_TARGET).bit_length()))
    prints = prints.toDF("print")
    own = F.shiftrightunsigned("print", 64 - lead)
    # Leading bits shared by very many fingerprints are handled in several
    # parts, each of which looks at its own share of the variants.
    crowded = (
        prints.groupBy(own.alias("lead"))
        .count()
        .where(F.col("count") > GROUP_LIMIT)
        .select("lead", F.ceil(F.col("count") / GROUP_LIMIT).alias("parts"))
    )
    masks = F.array(*[F.struct(F.lit(m).cast("bigint").alias("mask"), F.lit(half - n).alias("left")) for m, n in flips(lead, half)])
    sent = prints.select("print", F.explode(masks).alias("m")).select(
        "print", own.bitwiseXOR(F.col("m.mask")).alias("lead"), F.col("m.left").alias("left")
    )
    parts = F.coalesce("parts", F.lit(1).cast("bigint"))
    dealt = sent.join(crowded, "lead", "left").select(
        "lead", "print", "left", parts.alias("parts"), F.explode(F.sequence(F.lit(1).cast("bigint"), parts)).alias("part")
    )

    def link(table: pa.Table) -> pa.Table:
        a, b = meet(
            table.column("print").to_numpy().view(np.uint64),
            table.column("left").to_numpy(),
            64 - lead,
            table.column("parts")[0].as_py(),
            table.column("part")[0].as_py(),
        )
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.groupBy("lead", "part").applyInArrow(link, "a bigint, b bigint")


def meet(prints: np.ndarray, left: np.ndarray, bits: int, parts: int = 1, part: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Link fingerprints that share a variant of their lowest ``bits`` bits.

    ``left`` says how many bits of each fingerprint may still be flipped.
    Only variants of this ``part`` are looked at. Returns each linked
    fingerprint with one of its group.
    """
    low = np.uint64((1 << bits) - 1)
    mix = np.uint64(0x9E3779B97F4A7C15)
    blocks = []
    for most in np.unique(left):
        members = np.flatnonzero(left == most)
        masks = np.array([m for m, _ in flips(bits, int(most))], np.uint64)
        for i in range(0, len(members), 512):
            block = members[i : i + 512]
            variants = (prints[block, None] & low) ^ masks
            if parts > 1:
                mine = ((variants * mix) >> np.uint64(40)) % np.uint64(parts) == np.uint64(part - 1)
                row, column = np.nonzero(mine)
                blocks.append((variants[row, column], block[row]))
            else:
                blocks.append((variants.ravel(), (block, len(masks))))
    shared = repeated_values(np.concatenate([v for v, _ in blocks]))
    if not len(shared):
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    slots, owners = [], []
    for variants, owner in blocks:
        at, slot = find(variants, shared)
        slots.append(slot)
        owners.append(owner[at] if isinstance(owner, np.ndarray) else owner[0][at // owner[1]])
    slot, owner = np.concatenate(slots), np.concatenate(owners)
    first = np.full(len(shared), len(prints))
    np.minimum.at(first, slot, owner)
    root = smallest_reachable(owner, first[slot], len(prints))
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return prints[linked], prints[root[linked]]


def smallest_reachable(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """For each of ``nodes`` numbered nodes, the smallest one it reaches over the links ``a, b``."""
    root = np.arange(nodes)
    while True:
        x, y = root[a], root[b]
        if (x == y).all():
            return root
        low = np.minimum(x, y)
        np.minimum.at(root, x, low)
        np.minimum.at(root, y, low)
        while (root[root] != root).any():
            root = root[root]


def near_duplicates(
    docs: DataFrame, space: Scratch, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Group documents whose fingerprints are linked within ``max_distance`` bits.

    Returns ``doc_id, fingerprint, component_id`` for every row of ``docs``
    (``doc_id, text``); ``component_id`` is the smallest ``doc_id`` that a
    document reaches, itself included. Null, empty and blank texts have
    fingerprint 0 and are linked like any others. An empty table gives an
    empty result; other columns are ignored.
    """
    prints = space.keep(fingerprints(docs, shingle_words), "fingerprints")
    counts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("members"))
    distinct = space.keep(counts, "distinct-fingerprints")
    size = distinct.agg(F.count("*").alias("prints"), F.sum("members").alias("rows")).first()
    links = close_links(distinct.select("fingerprint"), size["prints"], max_distance)
    roots = connected_components(links, space, "fingerprint-groups").toDF("fingerprint", "root")
    rooted = space.keep(
        distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "rooted"
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("members"))
    smallest = space.keep(smallest, "smallest")
    named = join_groups(rooted.withColumnRenamed("members", "rows"), smallest, "root", size["prints"])
    groups = space.keep(named.select("fingerprint", "component_id", F.col("rows").alias("members")), "groups")
    space.drop("distinct-fingerprints", "fingerprint-groups", "rooted", "smallest")
    return join_groups(prints, groups, "fingerprint", size["rows"] or 0).select("doc_id", "fingerprint", "component_id")
