"""The line labeller: decoding against all label paths, and documents that are half boilerplate."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from footfall.llm import line_quality
from footfall.llm.line_quality import FEATURES, LineLabeller


def test_decoding_equals_a_search_over_all_paths():
    draw = np.random.default_rng(1)
    for _ in range(60):
        labeller = LineLabeller(draw.normal(size=len(FEATURES)), draw.normal(size=(2, 2)))
        lines = draw.normal(size=(draw.integers(1, 9), len(FEATURES)))

        def score(path: tuple) -> float:
            own = sum(line @ labeller.weights for line, label in zip(lines, path) if label)
            return own + sum(labeller.transitions[a, b] for a, b in zip(path, path[1:]))

        best = max(product((0, 1), repeat=len(lines)), key=score)
        assert labeller.decode(lines).tolist() == list(map(bool, best))


@pytest.fixture(scope="module")
def labeller(spark):
    docs = [(i, prose(i) if i % 2 else menu(i)) for i in range(200)]
    labels = [(i, i % 2) for i in range(200)]
    return line_quality.train(
        spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(labels, "doc_id int, quality int")
    )


def prose(seed: int) -> str:
    """Made-up sentences, a few to a line."""
    draw = random.Random(seed)
    return "\n".join(" ".join(draw.choices(("ships", "sail", "over", "calm", "water", "today"), k=draw.randint(8, 20))) + "." for _ in range(draw.randint(2, 14)))


def menu(seed: int) -> str:
    """Made-up menus of a web page."""
    draw = random.Random(seed)
    return "\n".join(" | ".join(draw.choices(("Home", "Shop", "Login", "FAQ"), k=draw.randint(2, 5))) for _ in range(draw.randint(2, 14)))


def test_boilerplate_is_found_within_a_document(spark, labeller):
    texts = {1: prose(301), 2: menu(302), 3: f"{prose(303)}\n{menu(304)}", 4: f"{menu(305)}\n{prose(306)}\n{menu(307)}"}
    found = {r["doc_id"]: r for r in line_quality.judge(spark.createDataFrame(list(texts.items()), "doc_id int, text string"), labeller).collect()}
    assert found[1]["content_share"] == 1 and found[2]["content_share"] == 0
    for doc_id, text in texts.items():
        lines = text.split("\n")
        content = sum(len(x.split()) for x in lines if x.endswith(".")) / sum(len(x.split()) for x in lines)
        assert abs(found[doc_id]["content_share"] - content) < 0.02
    assert found[3]["n_symbols"] == texts[3].count("|")
