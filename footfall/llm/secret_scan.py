"""Secret scan by a trigram index over the rules' own trigrams.

From each rule's pattern follows a Boolean query of trigrams that any match
must contain. An inverted index lists the documents that hold each trigram
of these queries; intersecting its lists gives each rule's candidates, and
only those are searched with the pattern. Rules whose pattern forces no
trigram are searched in every document. Everything runs as Spark SQL
expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

# Parse trees of patterns; the trigram queries are read off them.
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern``, if group ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
REPLACEMENT = "[removed]"


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams, one of which any match contains whole.

    An empty list means that the pattern forces no trigram.
    """
    alternatives = [frozenset(t for run in runs for t in _trigrams(run)) for runs in _runs(parser.parse(pattern))]
    if not all(alternatives):
        return []
    return sorted({a for a in alternatives if not any(b < a for b in alternatives)}, key=sorted)


def _trigrams(run: str) -> set[str]:
    """Trigrams that cover a run; those between them would rule out little more."""
    return {run[i : i + 3].lower() for i in (*range(0, len(run) - 2, 3), len(run) - 3) if i >= 0}


def _runs(tree) -> list[list[str]]:
    """For each way through alternations, the runs of literal characters that must occur."""
    ways: list[list[str]] = [[""]]
    for kind, value in tree:
        if kind is op.LITERAL:
            ways = [[*way[:-1], way[-1] + chr(value)] for way in ways]
            continue
        if kind is op.SUBPATTERN:
            inner = _runs(value[3])
        elif kind is op.BRANCH:
            inner = [way for branch in value[1] for way in _runs(branch)]
        elif kind is op.MAX_REPEAT and value[0] > 0:
            # One round is certain; what follows it is not next to it.
            inner = [[*way, ""] for way in _runs(value[2])]
            ways = [[*way, ""] for way in ways]
        else:
            inner = [["", ""]]
        ways = [[*a[:-1], a[-1] + b[0], *b[1:]] for a in ways for b in inner]
    return ways


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """``trigram, doc_id``: the documents that hold each of ``trigrams``, in any case."""
    lower = docs.select("doc_id", F.lower("text").alias("lower"))
    held = F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams])
    return lower.select(F.explode(held).alias("trigram"), "doc_id").where("trigram is not null")


def candidates(index: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``doc_id, kinds``: the rules whose trigram query each document of the index meets."""
    lists = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    kinds = []
    for rule in rules:
        met = F.lit(False)
        for alternative in trigram_query(rule.pattern):
            wanted = F.array(*[F.lit(t) for t in sorted(alternative)])
            met = met | (F.size(F.array_intersect("held", wanted)) == len(alternative))
        kinds.append(F.when(met, F.lit(rule.kind)))
    return lists.select("doc_id", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def running_sums(values: Column) -> Column:
    """The sums of an array's values up to each place.

    Each round adds the sums from twice as far back, so long arrays take few.
    """
    rounds = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))

    def add(sums: Column, i: Column) -> Column:
        ahead = F.array_repeat(F.lit(0), F.call_function("shiftleft", F.lit(1), i))
        return F.zip_with(sums, F.slice(F.concat(ahead, sums), F.lit(1), F.size(sums)), lambda a, b: a + b)

    return F.aggregate(rounds, values, add)


def matches(text: Column, rule: Rule, order: int) -> Column:
    """All matches of a rule, left to right: ``start, order, end, kind``, in characters, end exclusive.

    The lengths of the matches and of the text between them add up to positions.
    """
    pattern = F.lit(rule.pattern)

    def lengths(group: int) -> Column:
        return F.transform(F.regexp_extract_all(text, pattern, F.lit(group)), F.char_length)

    gaps = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    # The text after the last match has a gap of its own and no match.
    parts = F.arrays_zip(gaps.alias("gap"), lengths(0).alias("length"), lengths(rule.group).alias("checked"))

    def place(parts: Column) -> Column:
        ends = running_sums(F.transform(parts, lambda m: m["gap"] + F.coalesce(m["length"], F.lit(0))))
        spans = F.zip_with(
            parts,
            ends,
            lambda m, end: F.when(
                m["checked"] >= rule.least,
                F.struct((end - m["length"]).alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind")),
            ),
        )
        return F.filter(spans, lambda s: s.isNotNull())

    # A one-element array gives the parts a name, so that they are found once.
    return F.element_at(F.transform(F.array(parts), place), 1)


def scan(docs: DataFrame, rules: Sequence[Rule] = RULES, name: str = "secrets") -> DataFrame:
    """Add ``name`` to every row of ``docs`` (``doc_id, text`` and any others).

    It is an array of ``start, order, end, kind``, in characters
    with the end exclusive, by start and then by the order of ``rules``.
    Matches of one rule don't overlap; those of different rules may. Null and
    empty texts have none. Rows that share a ``doc_id`` are searched for what
    any of them may hold. An earlier column ``name`` is replaced; no other
    name gets in the way.
    """
    docs = docs.drop(name)
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for query in queries.values() for alternative in query for t in alternative})
    searched = docs.select(F.struct(*docs.columns).alias("doc"))
    if trigrams:
        found = candidates(trigram_index(docs, trigrams), rules)
        searched = searched.join(found, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")), "left")
    text = F.col("doc.text")
    spans = []
    for i, rule in enumerate(rules):
        found = matches(text, rule, i)
        if queries[rule.kind]:
            found = F.when(F.array_contains("kinds", rule.kind), found)
        else:
            found = F.when(text.rlike(rule.pattern), found)
        spans.append(F.coalesce(found, F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")))
    return searched.select("doc.*", F.sort_array(F.concat(*spans)).alias(name))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by a marker."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(done: Column, s: Column) -> Column:
        fresh = s["start"] >= done["at"]
        before = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(fresh, F.concat(done["out"], before, F.lit(REPLACEMENT))).otherwise(done["out"]).alias("out"),
        )

    whole = F.aggregate(spans, start, cut, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
