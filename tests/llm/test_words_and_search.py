"""Spelling variants and ranked search against plain versions of their rules."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from footfall.llm import ranked_search, spelling
from footfall.llm.storage import scratch


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    found = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        usual = near[0] if near and -near[0][0] >= 2 * n else (None, None)
        found[word] = (usual[1], n, len(near), usual[0] and -usual[0])
    roots = {}
    for word in found:
        root = word
        while found[root][0]:
            root = found[root][0]
        roots[word] = root
    return {w: (form, roots[w], n, near, form_n) for w, (form, n, near, form_n) in found.items()}


def variants_of(spark, counts: dict[str, int]) -> dict[str, tuple]:
    with scratch(spark) as space:
        rows = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n bigint"), space, 1).collect()
    assert len(rows) == len(counts)
    return {r["word"]: tuple(r)[1:] for r in rows}


def test_variants_equal_comparison_of_all_words(spark):
    draw = random.Random(3)
    words = {"".join(draw.choices("abé", k=draw.randint(5, 9))) for _ in range(700)}
    words |= {"a" * 5, "a" * 6, "a" * 7, "aabbaa", "abbaa", "aabba"}
    # Around and beyond the length up to which words are walked.
    base = "".join(draw.choices("abcdef", k=33))
    words |= {base, base[1:], base[:-1], base[:10] + "x" + base[11:], base + "y", "x" + base, base[:20] + "zz" + base[20:]}
    words |= {"q" * 5000, "q" * 4000 + "r" + "q" * 999, "q" * 4999}
    counts = {w: draw.choice((1, 2, 2, 3, 9, 40, 400)) for w in words}
    assert variants_of(spark, counts) == plain_variants(counts)


def test_variants_of_odd_counts(spark):
    assert variants_of(spark, {}) == {}
    with scratch(spark) as space:
        counts = spark.createDataFrame([(None, 5), ("alone", 4), ("rares", 2)], "word string, n bigint")
        assert [tuple(r) for r in spelling.variants(counts, space).collect()] == [("alone", None, "alone", 4, 0, None)]


def test_words_are_whole_runs_of_latin_letters(spark):
    texts = ["École école, Straße9straße HELLO-hello", None, "", "abcd ÀÉÎÕÜ", "×÷×÷× 漢字漢字漢字 hello"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    assert {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()} == {
        "École": 1, "école": 1, "straße": 2, "hello": 3, "ÀÉÎÕÜ": 1, "×÷×÷×": 1,
    }


def plain_ranking(docs: list[tuple], items: list[tuple], count: int) -> list[tuple]:
    held = [(i, Counter(ranked_search.terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    total = sum(c.total() for _, c in held)
    frequency = Counter(t for _, c in held for t in c)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, c in held:
            m = 100 - 90 + 90 * c.total() * len(held) // total
            score = 0
            for t in set(ranked_search.terms(text)) & c.keys():
                w = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * frequency[t] + 1)))
                score += w * (1000000000 * c[t] // (1000 * c[t] + 8 * m))
            scores.append((-score, doc_id is None, doc_id))
        best = [s for s in sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0)) if s[0] < 0][:count]
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best, 1)]
    return found


def in_order(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, x or 0) for x in r))


@pytest.mark.parametrize("blocks", [1, 7])
def test_search_equals_scoring_every_document(spark, blocks, monkeypatch):
    monkeypatch.setattr(ranked_search, "FIRST_READ", 4)
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 2000)
    draw = random.Random(blocks)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "x"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(most: int) -> str:
        return draw.choice((" ", "-", "\n")).join(draw.choices(vocabulary, weights, k=draw.randint(0, most)))

    docs = [(i, text(80)) for i in range(600)]
    docs += [(i + 600, t) for i, t in docs[:40]] + [(None, "w7 w8 w9"), (2000, None), (2001, "w50 " * 30_000), (5, docs[5][1])]
    items = [(i, text(25)) for i in range(60)] + [(60, None), (61, ""), (62, "unseen"), (None, "w9"), (62, "w5 w9")]
    with scratch(spark) as space:
        df = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(blocks)
        found = ranked_search.search(df, spark.createDataFrame(items, "item_id bigint, text string"), space).collect()
    assert in_order(found) == in_order(plain_ranking(docs, items, 10))


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    with scratch(spark) as space:
        assert ranked_search.search(docs.limit(0), items, space).collect() == []
        assert ranked_search.search(docs, items.limit(0), space).collect() == []
