"""The stages of the corpus pipeline, and the named queries, on a small folder of odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest
import xxhash

import corpus_pipeline
from footfall.llm import queries, secret_scan

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, _id int, score string, secrets string, copies int, lang_pred int"


def document(draw: random.Random, lang: str) -> str:
    syllables = {"en": ("the", "ing", "and", "tion", "er"), "fr": ("eau", "oi", "ment", "que", "é")}[lang]
    words = ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(draw.randint(60, 200))]
    return ". ".join(" ".join(words[i : i + 12]) for i in range(0, len(words), 12))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents with nulls, empty and repeated rows, copies, a secret, and columns named like internal ones."""
    draw = random.Random(2)
    rows = [(i, document(draw, lang := draw.choice(("en", "fr"))), lang, f"src{i % 5}") for i in range(160)]
    rows[3] = (3, rows[3][1] + ' password = "made-up-1234"', "en", "src3")
    rows += [(200 + i, rows[i][1], "en", "src1") for i in range(20)]
    rows += [(300, None, None, None), (301, "", "en", "src1"), (302, "漢字 " * 200, None, None), (5, *rows[5][1:]), (303, "a" * 100_000, "en", "src2")]
    path = str(tmp_path_factory.mktemp("tables"))
    full = [(*r, None if r[1] is None else len(r[1]), 1, "own", "own", 7, 8) for r in rows]
    spark.createDataFrame(full, SCHEMA).write.parquet(f"{path}/documents.parquet")
    items = [(0, rows[7][1][:300]), (1, None)]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def texts_of(spark, folder) -> list[tuple]:
    return [(r["doc_id"], r["text"] or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def test_stages_keep_columns_and_take_effect(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        if name != "packing":
            assert out.columns == columns
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = docs.collect()
    for name in ("language_id", "near_duplicates", "secrets", "source_mix"):
        assert {(r["_id"], r["score"], r["secrets"], r["copies"], r["lang_pred"]) for r in kept[name]} == {(1, "own", "own", 7, 8)}
    ids = {name: {r["doc_id"] for r in rows} for name, rows in kept.items()}
    assert not ids["language_id"] & {300, 301, 302} and set(range(160)) <= ids["language_id"]
    assert not ids["near_duplicates"] & set(range(200, 220)) and set(range(160)) <= ids["near_duplicates"]
    assert [r["text"].endswith("[removed]\"") or "made-up-1234" not in r["text"] for r in kept["secrets"] if r["doc_id"] == 3] == [True]
    assert len(kept["packing"]) > 100


def test_queries_equal_plain_versions(spark, folder):
    texts = texts_of(spark, folder)
    held_out = {r["doc_id"]: r["held_out"] for r in queries.predicted_languages(spark, folder).collect()}
    assert held_out == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i, _ in texts}

    prints = {r["doc_id"]: r["fingerprint"] for r in queries.near_duplicate_groups(spark, folder).collect()}
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert prints[doc_id] == f"{bits:016x}"

    rule = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = {r["doc_id"]: r for r in queries.secret_spans(spark, folder).collect()}
    for doc_id, text in texts:
        spans = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(rule, text) if len(m[2]) >= 6]
        spans += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]{24,}", text)]
        written = ",".join(s[2] for s in sorted(spans))
        assert found[doc_id]["base_sha256"] == hashlib.sha256(written.encode()).hexdigest()
    assert found[303]["n_hex"] == found[3]["n_assign"] == 1
    assert {r["doc_id"] for r in queries.personal_data_spans(spark, folder).collect()} == {i for i, _ in texts}
    best = queries.ranked_documents(spark, folder).where("rank = 1").collect()
    assert [(r["item_id"], r["doc_id"]) for r in best] == [(0, 7)]


def test_many_matches_take_little_more_than_linear_time(spark):
    # Made-up checksums, as in a list of files.
    line = "0123456789abcdef0123456789abcdef é\n"
    docs = spark.createDataFrame([(1, line * 100_000), (2, line * 3)], "doc_id int, text string")
    found = {r["doc_id"]: r["secrets"] for r in secret_scan.scan(docs).collect()}
    assert [(s["start"], s["end"]) for s in found[2]] == [(0, 32), (35, 67), (70, 102)]
    assert len(found[1]) == 100_000 and found[1][-1]["end"] == 99_999 * 35 + 32
