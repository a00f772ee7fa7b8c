"""Personal data in texts: fixed patterns, and what stands in the same contexts.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form. They are the seeds of a graph that links each identifier with the
contexts it occurs in, the words before and after it. A context in which
nearly all identifiers are of one kind is a pattern of that kind, and an
identifier of any form that such patterns hold counts as that kind as well,
which in turn makes further contexts trustworthy. The rounds run over the
identifiers and contexts of all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrow import text_slices
from footfall.llm.storage import Scratch

KINDS = ("email", "ip", "card", "phone")
# A context is a pattern of a kind if at least this share of its different
# identifiers, and at least so many of them, are known to be of that kind.
MIN_CONFIDENCE = 0.8
MIN_KNOWN = 5
ROUNDS = 4
# Characters around an identifier that are searched for the words next to it.
CONTEXT = 64
# Other identifiers are runs of these characters with a digit, of this length at least.
MIN_OTHER = 6

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*")
NUMBER = re.compile(r"[0-9]+")
DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3,}+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
OTHER_START = re.compile(r"[A-Za-z0-9@._%+/-]*")
OTHER = re.compile(r"[0-9][A-Za-z0-9@._%+/-]*")


def _run_start(run: re.Pattern, text: str, end: int, first: int) -> int:
    """Where the run of characters up to ``end`` starts, ``first`` at the earliest."""
    size = CONTEXT
    while True:
        cut = max(first, end - size)
        length = run.match(text[cut:end][::-1]).end()
        if length < end - cut or cut == first:
            return end - length
        size *= 4


def emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for domain in DOMAIN.finditer(text):
        start = _run_start(LOCAL_PART, text, domain.start(), done)
        if start < domain.start():
            done = domain.end()
            yield start, done


def ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Four numbers up to 255 with dots between them; of a longer chain, each four in turn."""
    for chain in DOTTED.finditer(text):
        numbers = list(NUMBER.finditer(text, chain.start(), chain.end()))
        for four in (numbers[i : i + 4] for i in range(0, len(numbers) - 3, 4)):
            if all(len(n[0].lstrip("0")) <= 3 and int(n[0].lstrip("0") or 0) <= 255 for n in four):
                yield four[0].start(), four[3].end()


def card_numbers(text: str) -> Iterator[tuple[int, int]]:
    for run in CARD.finditer(text):
        digits = [int(c) for c in run[0] if c not in " -"] if run.end() - run.start() < 40 else []
        if 12 <= len(digits) <= 19 and _luhn_sum(digits) % 10 == 0:
            yield run.span()


def _luhn_sum(digits: list[int]) -> int:
    return sum(digits[::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])


def phone_numbers(text: str) -> Iterator[tuple[int, int]]:
    for run in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in run[0]) <= 15:
            yield run.span()


def others(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Further identifiers: runs with a digit that touch none of the spans ``taken``, which are in order."""
    done = at = 0
    for run in OTHER.finditer(text):
        if run.start() < done:
            continue
        start, done = _run_start(OTHER_START, text, run.start(), done), run.end()
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if done - start >= MIN_OTHER and (at == len(taken) or taken[at][0] >= done):
            yield start, done


def contexts(text: str, start: int, end: int) -> list[str]:
    """The two words before a span, and the words on both sides of it, as far as there are any."""
    before = text[max(0, start - CONTEXT) : start].lower().split()[-2:]
    after = text[end : end + CONTEXT].lower().split()[:1]
    left = [f"{before[0]} {before[1]} _"] if len(before) == 2 else []
    return left + ([f"{before[-1]} _ {after[0]}"] if before and after else [])


MENTION = "struct<kind:int,start:int,end:int,identifier:bigint,contexts:array<string>>"
FINDERS = (emails, ip_addresses, card_numbers, phone_numbers)


def mentions(docs: DataFrame) -> DataFrame:
    """``row, doc_id, mentions``: all identifiers of each row of ``docs`` (``doc_id, text``) and their contexts.

    ``kind`` is a place in ``KINDS``, or null for an identifier of another
    form; ``identifier`` is a hash, so no personal data is written.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("kind", "start", "end", "identifier", "contexts")
        kinds = (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.string()))
        for batch, texts in text_slices(batches):
            rows = []
            for text in texts.to_pylist():
                spans = [(s, e, kind) for kind, finder in enumerate(FINDERS) for s, e in finder(text)]
                spans += [(s, e, None) for s, e in others(text, sorted(span[:2] for span in spans))]
                rows.append(
                    [
                        dict(zip(columns, (k, s, e, xxhash.xxh64_intdigest(text[s:e].lower()) - (1 << 63), contexts(text, s, e))))
                        for s, e, k in spans
                    ]
                )
            kind = pa.list_(pa.struct(list(zip(columns, kinds))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(rows, kind)], names=["row", "doc_id", "mentions"]
            )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(find, f"row bigint, doc_id bigint, mentions array<{MENTION}>")


def discovered(found: DataFrame, space: Scratch, min_confidence: float = MIN_CONFIDENCE, min_known: int = MIN_KNOWN) -> DataFrame:
    """``identifier, kind`` of identifiers of other forms that stand in patterns of one kind.

    ``found`` has ``kind, identifier, contexts``. Patterns are scored by the
    share of their identifiers that are known, each weighed by its own score;
    an identifier scores higher the more patterns hold it.
    """
    links = found.select(F.explode("contexts").alias("context"), "identifier", "kind")
    links = space.keep(links.groupBy("context", "identifier").agg(F.max("kind").alias("seed")), "links")
    none = found.sparkSession.createDataFrame([], "identifier bigint, kind int, score double")
    new, size = none, 0
    for _ in range(ROUNDS):
        known = links.join(new, "identifier", "left").select(
            "context", F.coalesce("seed", "kind").alias("kind"), F.when(F.col("seed").isNotNull(), 1.0).otherwise(F.col("score")).alias("score")
        )
        sums = [F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(f"known_{k}") for k in range(len(KINDS))]
        best = F.greatest(*[F.struct(F.col(f"known_{k}").alias("known"), F.lit(-k).alias("minus_kind")) for k in range(len(KINDS))])
        scored = known.groupBy("context").agg(F.count("*").alias("all"), *sums).select("context", "all", best.alias("best"))
        confidence = F.col("best.known") / F.col("all")
        patterns = scored.where((confidence >= min_confidence) & (F.col("best.known") >= min_known)).select(
            "context", (-F.col("best.minus_kind")).alias("kind"), confidence.alias("confidence")
        )
        held = links.where("seed is null").join(patterns, "context").groupBy("identifier", "kind")
        # The chance that not all of its patterns are wrong about an identifier.
        score = 1 - F.exp(F.sum(F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-3)))))
        ranked = held.agg(score.alias("score")).groupBy("identifier").agg(F.max(F.struct("score", (-F.col("kind")).alias("minus_kind"))).alias("best"))
        new = space.keep(ranked.select("identifier", (-F.col("best.minus_kind")).alias("kind"), F.col("best.score").alias("score")), "new")
        before, size = size, new.count()
        if size == before:
            break
    space.drop("links")
    return new.select("identifier", "kind")


def scan(docs: DataFrame, space: Scratch) -> DataFrame:
    """Find personal data in every row of ``docs`` (``doc_id, text``).

    Returns ``doc_id, spans`` for each row: an array of ``start, order, end,
    kind``, in characters with the end exclusive, by start and then by kind.
    Kinds are those of ``KINDS``, and ``likely_`` with one of them for
    identifiers that only their context gives away. Spans of one kind don't
    overlap. Null and empty texts have none; repeated rows are searched one by
    one, and other columns are ignored.
    """
    rows = space.keep(mentions(docs), "mentions")
    each = rows.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    new = discovered(each, space).withColumnRenamed("kind", "likely")
    likely = each.where("kind is null").join(new, "identifier").groupBy("row").agg(F.collect_list(F.struct("start", "end", "likely")).alias("likely"))

    def named(kind: Column, start: Column, end: Column, first: int, prefix: str) -> Column:
        name = F.concat(F.lit(prefix), F.element_at(F.array(*map(F.lit, KINDS)), kind + 1))
        return F.struct(start.alias("start"), (kind + first).alias("order"), end.alias("end"), name.alias("kind"))

    seeds = F.filter("mentions", lambda m: m["kind"].isNotNull())
    spans = F.concat(
        F.transform(seeds, lambda m: named(m["kind"], m["start"], m["end"], 0, "")),
        F.transform(
            F.coalesce("likely", F.array().cast("array<struct<start:int,end:int,likely:int>>")),
            lambda m: named(m["likely"], m["start"], m["end"], len(KINDS), "likely_"),
        ),
    )
    return rows.join(likely, "row", "left").select("doc_id", F.array_sort(spans).alias("spans"))
