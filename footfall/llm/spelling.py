"""Spelling variants: words one letter apart, found by walking a trie.

The trie of all words is a table of edges: a node is a prefix, and each edge
leads on by one letter. A walk is a row that says which word is looked up,
the node it has reached, the letters still to come and whether it has used
its one edit. All walks take a step together, as a join with the edges of
that level, and those that arrive have found a neighbour.

Two words one letter apart agree in their first or their last half. So there
is a trie of the words and one of the words reversed, and walks may only edit
in the second half of each; they start there, and the crowded top levels are
never searched. Words of different length are in tries of their own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrow import text_slices
from footfall.llm.storage import Scratch

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 5
MIN_COUNT = 3
# Words are walked up to this length. Longer runs of letters are rare, and few
# of them share half of their letters, so they are compared directly.
MAX_WALK = 32
# Distinct words that a task counts before it hands them on.
COUNTED = 200_000
# What a walk may still do, or has to: the one edit between two words.
DONE, REPLACE, LEAVE_OUT = range(3)


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``word, n``: how often each run of at least ``min_length`` Latin letters occurs in ``docs`` (``text``).

    Only A-Z are lower-cased.
    """
    run = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for _, texts in text_slices(batches):
            for text in texts.to_pylist():
                # Bytes are lower-cased as ASCII.
                seen.update(run.findall(text.encode().lower().decode()))
            if len(seen) > COUNTED:
                yield _counted(seen)
                seen.clear()
        yield _counted(seen)

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(seen: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(seen, pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])


def neighbours(words: DataFrame, space: Scratch) -> DataFrame:
    """``word, near``: all pairs of ``words`` (distinct, one column) with one letter inserted, deleted or replaced.

    Every pair is there in both orders. The walks are written after each step.
    """
    words = words.toDF("word").withColumn("length", F.char_length("word"))
    short = words.where(F.col("length") <= MAX_WALK)
    found = walk(short, space).union(compare_long(words.where(F.col("length") >= MAX_WALK)))
    both = F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"))))
    return found.select(both.alias("pair")).select("pair.*").distinct()


def _sides(words: DataFrame) -> DataFrame:
    """Every word as it is and reversed (``back``), with ``start``: the letters before its second half."""
    half = F.floor(F.col("length") / 2).cast("int")
    return words.select("*", F.lit(False).alias("back"), half.alias("start")).union(
        words.withColumn("spelt", F.reverse("spelt")).select("*", F.lit(True), F.col("length") - half)
    )


def walk(words: DataFrame, space: Scratch) -> DataFrame:
    """Pairs of words (``word, length``) of up to ``MAX_WALK`` letters, each in one order or both."""
    words = words.select(F.col("word").alias("spelt"), "length")
    stored = _sides(words)
    # Every word is looked up among words of its own length, where one letter is
    # replaced, and among those one shorter, where one of its own is left out.
    entering = _sides(words.withColumn("edits", F.lit(REPLACE))).union(
        _sides(words.select("spelt", (F.col("length") - 1).alias("length"), F.lit(LEAVE_OUT)))
    )
    longest = words.agg(F.max("length")).first()[0] or 1
    walks = None
    for left in range((longest + 1) // 2, 0, -1):
        node = F.left("spelt", F.col("length") - left).alias("node")
        new = entering.where(F.col("length") - F.col("start") == left).select(
            "back", node, F.substr("spelt", F.col("start") + 1).alias("rest"), "spelt", "edits"
        )
        walks = space.keep(_step(new if walks is None else walks.union(new), _edges(stored, left)), "walks")
    # A word may still have its last letter to leave out; one that could replace a letter is itself.
    arrived = walks.where(F.col("edits") != REPLACE)
    turned = [F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c)).alias(n) for c, n in (("spelt", "word"), ("node", "near"))]
    return arrived.select(*turned)


def _edges(stored: DataFrame, left: int) -> DataFrame:
    """Edges ``back, node, letter`` from nodes that ``left`` letters of a word follow.

    As a node is a prefix, ``left`` tells words of different length apart.
    ``next`` has a bit for each letter, modulo 64, that can follow the edge.
    """
    at = F.col("length") - left
    edges = stored.where(at >= F.col("start")).select(
        "back", F.left("spelt", at).alias("node"), _letter("spelt", at + 1).alias("letter"), _bit(_letter("spelt", at + 2)).alias("next")
    )
    return edges.groupBy("back", "node", "letter").agg(F.bit_or("next").alias("next"))


def _letter(text: str, place: Column | int) -> Column:
    return F.substr(text, F.lit(place), F.lit(1))


def _bit(letter: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.ascii(letter) % 64)


def _step(walks: DataFrame, edges: DataFrame) -> DataFrame:
    """Take all ``walks`` one letter further."""
    first, second, third = (_letter("rest", i) for i in (1, 2, 3))
    same = F.col("letter") == first
    # Of two words that differ in a letter, the one with the smaller letter finds the other.
    replaces = (F.col("edits") == REPLACE) & (F.col("letter") > first) & (F.col("next").bitwiseAND(_bit(second)) != 0)
    # Of equal letters in a row, the last one is left out.
    leaves_out = (F.col("edits") == LEAVE_OUT) & ~same & (F.col("letter") == second) & (F.col("next").bitwiseAND(_bit(third)) != 0)
    return walks.join(edges, ["back", "node"]).where(same | replaces | leaves_out).select(
        "back",
        F.concat("node", "letter").alias("node"),
        F.substr("rest", F.when(leaves_out, 3).otherwise(2)).alias("rest"),
        "spelt",
        F.when(same, F.col("edits")).otherwise(DONE).alias("edits"),
    )


def compare_long(words: DataFrame) -> DataFrame:
    """Pairs among words (``word, length``) of which one is longer than ``MAX_WALK``, each in one order or both.

    Words that agree in a half and fit in length are compared in full.
    """

    def halves(asked: DataFrame) -> DataFrame:
        sides = _sides(asked.select("word", F.col("word").alias("spelt"), "length"))
        return sides.select("word", "length", "back", F.xxhash64(F.left("spelt", "start")).alias("half"))

    asking = halves(words).union(halves(words.withColumn("length", F.col("length") - 1)))
    pairs = asking.join(halves(words).withColumnRenamed("word", "near"), ["length", "back", "half"])
    return pairs.where((F.char_length("word") > MAX_WALK) & (F.levenshtein("word", "near", 1) == 1)).select("word", "near")


def variants(counts: DataFrame, space: Scratch, min_count: int = MIN_COUNT) -> DataFrame:
    """Group the words of ``counts`` (``word, n``, each word once) around their usual spelling.

    A word's ``form`` is its most frequent neighbour, if that occurs at least
    twice as often, ties to the first in code-point order; ``root`` is where
    forms lead, or the word itself. Returns ``word, form, root, n, n_near,
    form_n`` for words that occur ``min_count`` times or more; null words are
    left out, and an empty table gives an empty result.
    """
    words = space.keep(counts.where(F.col("word").isNotNull() & (F.col("n") >= min_count)), "words")
    near = neighbours(words.select("word"), space).join(words.toDF("near", "near_n"), "near")
    # Compared from the left: the largest count, then the smallest word.
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    usual = near.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    taken = -F.col("best.minus_n") >= 2 * F.col("n")
    found = words.join(usual, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(taken, F.col("best.near")).alias("form"),
        F.when(taken, -F.col("best.minus_n")).alias("form_n"),
    )
    found = space.keep(found, "forms")
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")), space)
    named = found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    space.drop("words", "walks")
    return named.select("word", "form", "root", "n", "n_near", "form_n")


def _roots(forms: DataFrame, space: Scratch) -> DataFrame:
    """Follow ``word, root`` links to their ends, twice as far each time.

    Every link at least doubles the count, so there are few steps.
    """
    forms = space.keep(forms, "roots")
    while True:
        ahead = forms.toDF("root", "further")
        moved = F.col("further").isNotNull().alias("moved")
        further = forms.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), moved)
        further = space.keep(further, "further")
        if not further.where("moved").limit(1).count():
            space.drop("further")
            return forms
        forms = space.keep(further.drop("moved"), "roots")
