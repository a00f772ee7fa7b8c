"""Operators over documents, on small made-up rows, against plain versions of the same rules."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from footfall.llm import language, line_quality, mixing, packing, repeats, secret_scan, simhash, token_totals
from footfall.llm.components import connected_components
from footfall.llm.groups import join_groups
from footfall.llm.storage import scratch

SCHEMA = "doc_id bigint, text string, lang string, source string, secrets int, size string"
WORDS = "the of and to in is that for on with as was by which market river stone apple table light".split()


def words(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice("aeiou") * draw.randint(0, 2) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, nulls, empty, blank and long texts, and clashing columns."""
    long = words(1, 6000)
    texts = {
        1: words(2, 120),
        2: None,
        3: "",
        4: " \n\t ",
        5: words(2, 120),
        6: words(2, 119) + " end",
        7: long,
        8: "x " + long,
        9: "!!! ... 123",
        10: "a" * 500,
        11: "Ünïcödé İstanbul ΑΣ 東京 l'été's don't <|endoftext|>  x   ½ " + words(3, 30),
        12: words(4, 15) + "\n" + words(5, 15) + "\n" + words(4, 15),
        13: "ok",
    }
    return [(i, t, None if i % 5 == 0 else "en", None if i == 7 else f"s{i % 3}", i, "x") for i, t in texts.items()]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokenizers_ids(docs, rows, tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    found: dict[int, list] = {}
    for r in packing.as_sequences(packing.binary_pieces(docs, tokenizer, 256)).collect():
        assert r["length"] & (r["length"] - 1) == 0 and r["length"] <= 256 and r["offset"] == 0
        found.setdefault(r["doc_id"], []).append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
    for doc_id, text, *_ in rows:
        ids = [i for _, piece in sorted(found[doc_id]) for i in piece]
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]


def test_sequences_of_one_length_are_read_alone(spark, docs, tokenizer, tmp_path):
    path = str(tmp_path / "sequences")
    sequences = packing.as_sequences(packing.binary_pieces(docs, tokenizer, 256)).cache()
    packing.write_by_length(sequences, path)
    for length in (1, 32, 256):
        found = packing.of_length(spark, path, length)
        assert all(f"length={length}/" in name for name in (r[0] for r in found.select(F.input_file_name()).collect()))
        expected = sequences.where(F.col("length") == length)
        assert sorted(found.select(*sequences.columns).collect()) == sorted(expected.collect()) != []


def test_cut_points_cover_every_length():
    for n in range(1, 600):
        at = 0
        for start, length in packing.cut_points(n, 64):
            assert start == at
            at += length
        assert at == n


def test_fingerprints_and_groups_match_all_pairs(spark, docs, rows):
    expected = {}
    for doc_id, text, *_ in rows:
        w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
        w = [bytes(c + 32 if 65 <= c <= 90 else c for c in x) for x in w]
        shingles = [b" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    with scratch(spark) as space:
        got = {r["doc_id"]: r for r in simhash.near_duplicates(docs, space).collect()}
    group = {i: i for i in expected}
    for _ in expected:
        for a in expected:
            for b in expected:
                if (expected[a] ^ expected[b]).bit_count() <= 4:
                    group[a] = min(group[a], group[b])
    assert {i: r["fingerprint"] % (1 << 64) for i, r in got.items()} == expected
    assert {i: r["component_id"] for i, r in got.items()} == group


@pytest.mark.parametrize("parts", [1, 3])
def test_close_fingerprints_meet(parts):
    draw = np.random.default_rng(3)
    prints = np.unique(draw.integers(0, 1 << 20, 400, np.uint64))
    group = np.arange(len(prints))
    for part in range(1, parts + 1):
        a, b = simhash.meet(prints, np.full(len(prints), 1), 64, parts, part)
        assert (np.bitwise_count(a ^ b) <= 64).all()
        group = simhash.smallest_reachable(
            np.concatenate([np.arange(len(prints)), np.searchsorted(prints, a)]),
            np.concatenate([group, np.searchsorted(prints, b)]),
            len(prints),
        )
    x, y = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 2)
    assert (group == simhash.smallest_reachable(x, y, len(prints))).all()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (7, 6), (None, 3)]
    with scratch(spark) as space:
        got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint"), space).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_repeated_strings_are_removed_exactly(docs, rows):
    seen, expected = set(), {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            window = data[i : i + 100]
            if window in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(window)
        expected[doc_id] = bytes(c for c, g in zip(data, gone) if not g)
    got = {r["doc_id"]: r for r in repeats.without_repeats(docs).collect()}
    assert {i: bytes(r["kept"]) for i, r in got.items()} == expected
    assert all(r["n_bytes"] == len(r["kept"]) + r["n_removed"] for r in got.values())
    assert len(expected[10]) < 500 and got[10]["n_spans"] == 1


def test_quality_counts(docs, rows):
    got = {r["doc_id"]: r for r in line_quality.judge(docs, None).collect()}
    for doc_id, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        repeated = {i + k for i in range(len(w) - 4) if windows[tuple(w[i : i + 5])] > 1 for k in range(5)}
        r = got[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(repeated))
        assert r["kept"] == (not r["base_failed"]) == (len(w) >= 10 and 100 * len(repeated) <= 20 * len(w))
    assert got[12]["n_dup_lines"] == 1


def test_labeller_tells_boilerplate_from_prose(spark):
    # Made-up texts: prose lines are good, lines full of symbols are bad.
    good = [(i, "\n".join(words(10 * i + k, 12) + "." for k in range(5))) for i in range(30)]
    bad = [(i, "\n".join("*** ".join(words(10 * i + k, 12).split()) for k in range(5))) for i in range(30, 60)]
    docs = spark.createDataFrame(good + bad, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 30)) for i in range(0, 60, 2)] + [(1, None)], "doc_id bigint, quality int")
    labeller = line_quality.train(docs, labels)
    got = {r["doc_id"]: r["kept"] for r in line_quality.judge(docs, labeller).collect()}
    assert got == {i: i < 30 for i in range(60)}
    assert line_quality.train(docs, labels.where("quality = 1")) is None


def test_secrets_are_found_and_removed(spark):
    # Made-up credentials.
    texts = [
        "my Password: hunter22 and token = 'abc' then API_KEY=\"q1w2e3r4\"",
        "é😀 AKIA" + "A1B2" * 4 + " " + "0123456789abcdef" * 2 + "g",
        "secret: token: abcdefgh",
        "password=" + "ab" * 20,
        None,
        "",
    ]
    docs = spark.createDataFrame([(None if i == 2 else i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, secrets string")
    found = secret_scan.scan(docs).withColumn("left", secret_scan.redacted(F.col("text"), F.col("secrets")))
    got = {r["text"]: r for r in found.withColumn("all", secret_scan.written(F.col("secrets"))).collect()}
    assert got[texts[0]]["all"] == "assign:3:21,assign:45:62"
    assert got[texts[1]]["all"] == "access:3:23,hex:24:56"
    assert got[texts[2]]["all"] == ""  # the value "token" is too short, and the match uses it up
    assert got[texts[3]]["all"] == "assign:0:49,hex:9:49" and got[texts[3]]["left"] == "[removed]"
    assert got[texts[0]]["left"] == "my [removed] and token = 'abc' then [removed]\""
    assert got[None]["all"] == got[""]["all"] == "" and got[None]["left"] is None


def test_trigram_queries():
    assert secret_scan.trigram_query("(abcd|xyz?w)+[0-9]") == []
    assert secret_scan.trigram_query("a?bcde") == [frozenset({"bcd", "cde"})]
    assert secret_scan.trigram_query("(abc|[0-9]+)") == []


def test_mix_keeps_to_targets(spark):
    rows = [(i, words(i, 5 + i % 7), None if i % 10 == 9 else f"s{i % 3}") for i in range(600)] + [(600, None, "s0")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    with scratch(spark) as space:
        plan = mixing.mix(docs, space)
        got = plan.collect()
        assert mixing.mixed_documents(docs, plan).count() == sum(r["copies"] for r in got)
    source = {i: s for i, _, s in rows}
    taken, targets = Counter(), {}
    for r in got:
        assert 0 <= r["copies"] <= 3
        taken[source[r["doc_id"]]] += r["size"] * r["copies"]
        targets[source[r["doc_id"]]] = r["target"]
    assert len(got) == 601
    for s, target in targets.items():
        assert target - 12 <= taken[s] <= target


def test_mix_fills_around_a_dominant_document(spark):
    sizes = [("a", 90), ("a", 10)] + [("b", 5)] * 20
    rows = [(i, "word " * n, s) for i, (s, n) in enumerate(sizes)]
    with scratch(spark) as space:
        got = mixing.mix(spark.createDataFrame(rows, "doc_id int, text string, source string"), space, weights=(2, 3)).collect()
    copies = {r["doc_id"]: r["copies"] for r in got}
    assert copies[0] == 0 and copies[1] == 3
    assert sum(5 * copies[i] for i in range(2, 22)) == 120


def test_targets_stop_at_three_times_the_source():
    targets = mixing.source_targets({"a": 10, "b": 1000, None: 500})
    assert targets["a"] == 30 and sum(targets.values()) == pytest.approx(1510)
    assert targets["b"] / targets[None] == pytest.approx(2)
    assert mixing.source_targets({}) == {} and mixing.source_targets({"a": 0}) == {"a": 0}


def test_languages_of_held_out_texts(spark):
    # Made-up languages that share letters but not sequences.
    def text(lang: str, seed: int) -> str:
        draw = random.Random(f"{lang}{seed}")
        parts = {"aa": ["ban", "nab", "lor"], "bb": ["sti", "itz", "kro"], "cc": ["oue", "eau", "xil"]}[lang]
        return " ".join("".join(draw.choices(parts, k=3)) for _ in range(12))

    rows = [(i, text(lang, i), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    model = language.fit(spark.createDataFrame(rows[:90] + [(900, None, "aa"), (901, "xx", None)], "doc_id int, text string, lang string"))
    odd = [(1000, None, None), (1001, "123 !!", "aa"), (1002, "", "aa")]
    got = language.identify(spark.createDataFrame(rows[90:] + odd, "doc_id int, text string, score string"), model).collect()
    assert all(r["lang_pred"] == rows[r["doc_id"]][2] for r in got if r["doc_id"] < 1000)
    assert all(r["lang_pred"] == "und" and r["rejected"] and r["score"] == 0 for r in got if r["doc_id"] >= 1000)
    assert language.fit(spark.createDataFrame([(1, "", "aa")], "doc_id int, text string, lang string")) is None


def test_unknown_languages_are_rejected(spark):
    # Made-up texts: two known languages, then random letters and another script, short and long.
    draw = random.Random(8)

    def letters(alphabet: str, count: int) -> str:
        return " ".join("".join(draw.choices(alphabet, k=draw.randint(2, 9))) for _ in range(count))

    def known(i: int) -> str:
        return words(i, 60) if i % 2 else " ".join(draw.choice("der und nicht werden schon gegen zwischen markt fluss stein".split()) for _ in range(60))

    docs = [(i, known(i), "en" if i % 2 else "de") for i in range(120)]
    model = language.fit(spark.createDataFrame(docs[:100], "doc_id int, text string, lang string"))
    strange = [(1000 + n, letters("abcdefghijklmnopqrstuvwxyz", n), None) for n in (100, 400, 1500)]
    strange += [(5000 + n, letters("αβγδεζηθικλμνξοπρστυφχψω", n), None) for n in (100, 400, 1500)]
    got = language.identify(spark.createDataFrame(docs[100:] + strange, "doc_id int, text string, lang string"), model).collect()
    assert {r["doc_id"] for r in got if r["rejected"]} == {i for i, _, _ in strange}


def test_totals_follow_changes_once(spark, docs, tokenizer, tmp_path):
    table = str(tmp_path / "totals")
    counted = token_totals.counted(docs, tokenizer).cache()
    token_totals.commit(table, "load", token_totals.changes(added=counted))
    revised = counted.where("doc_id = 1").withColumn("tokens", F.col("tokens") + 5)
    token_totals.commit(table, "revise", token_totals.changes(revised, counted.where("doc_id = 1")))
    for _ in range(2):
        token_totals.commit(table, "drop", token_totals.changes(withdrawn=counted.where("doc_id = 13")))
    got = token_totals.totals(spark, table).agg(F.sum("documents"), F.sum("tokens")).first()
    rows = {r["doc_id"]: r["tokens"] for r in counted.collect()}
    assert tuple(got) == (12, sum(rows.values()) + 5 - rows[13])
    with scratch(spark) as space:
        assert {r["doc_id"] for r in token_totals.later_copies(counted, space).collect()} == {3, 5}


def test_broken_commits_do_not_count(spark, docs, rows, tokenizer, tmp_path, monkeypatch):
    table = str(tmp_path / "totals")
    counted = token_totals.counted(docs, tokenizer).cache()
    added = token_totals.changes(added=counted)

    def breaks_off(*_):
        raise OSError

    with monkeypatch.context() as broken:
        broken.setattr(token_totals, "confirm", breaks_off)
        with pytest.raises(OSError):
            token_totals.commit(table, "load", added)
    assert token_totals.totals(spark, table).isEmpty()
    for _ in range(2):
        token_totals.commit(table, "load", added)
    tokens = {r["doc_id"]: r["tokens"] for r in counted.collect()}
    expected = Counter((source, lang) for _, _, lang, source, *_ in rows)
    for r in token_totals.totals(spark, table).collect():
        group = (r["source"], r["lang"])
        assert r["documents"] == expected.pop(group)
        assert r["tokens"] == sum(tokens[i] for i, _, lang, source, *_ in rows if (source, lang) == group)
    assert not expected


def test_common_passages_in_many_slices(spark, monkeypatch):
    # One passage in all documents, in slices of a few documents each, and an id that occurs twice.
    monkeypatch.setattr(repeats, "PART_BYTES", 5000)
    passage = words(50, 60)
    texts = [(i, f"{words(i, i % 40)} {passage} {words(i + 500, 30)}") for i in range(200, 0, -1)]
    texts += [texts[-1], (300, passage), (301, words(1, 5) + passage[:150] + "." + passage[100:])]
    seen, expected = {}, {}
    for doc_id, text in sorted(set(texts)):
        gone = bytearray(len(text))
        for i in range(len(text) - 99):
            if seen.setdefault(text[i : i + 100], (doc_id, i)) != (doc_id, i):
                gone[i : i + 100] = b"\1" * 100
        expected[doc_id] = "".join(c for c, g in zip(text, gone) if not g)
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(7)
    got = repeats.without_repeats(docs).collect()
    assert len(got) == len(texts) and all(bytes(r["kept"]).decode() == expected[r["doc_id"]] for r in got)


def test_ranges_are_joined():
    given = [(1, 0, 500), (1, 100, 200), (1, 400, 600), (1, 601, 700), (2, 50, 150), (2, 150, 250), (3, 0, 100), (3, 0, 100)]
    joined = repeats.joined_ranges(*np.array(given[::-1]).T)
    assert np.transpose(joined).tolist() == [[1, 0, 600], [1, 601, 700], [2, 50, 250], [3, 0, 100]]
    assert [len(c) for c in repeats.joined_ranges(*np.empty((3, 0), int))] == [0, 0, 0]


def test_large_and_small_groups_join_alike(spark):
    keys = [0] * 3000 + list(range(1, 2001))
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id int, key int")
    groups = rows.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("members"))
    got = {(r["id"], r["key"], r["first"]) for r in join_groups(rows, groups, "key", len(keys)).collect()}
    assert got == {(i, k, keys.index(k)) for i, k in enumerate(keys)}


def test_empty_tables(spark, tokenizer):
    none = spark.createDataFrame([], SCHEMA)
    with scratch(spark) as space:
        assert simhash.near_duplicates(none, space).isEmpty()
        assert mixing.mix(none, space).isEmpty()
    assert packing.binary_pieces(none, tokenizer).isEmpty()
    assert repeats.without_repeats(none).isEmpty()
    assert secret_scan.scan(none).isEmpty()
    assert line_quality.judge(none, None).isEmpty()
    assert language.fit(none) is None and language.identify(none, None).isEmpty()
