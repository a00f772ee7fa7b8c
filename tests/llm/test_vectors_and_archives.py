"""Vector search against brute force, and the archive audit on made-up damage."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from footfall.llm import fixity, neighbours
from footfall.llm.storage import scratch

VECTORS = "vec_id bigint, embedding array<float>, label int"


def test_search_finds_the_nearest(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(30, 16))
    x = (centres[draw.integers(0, 30, 3000)] + 0.3 * draw.normal(size=(3000, 16))).astype(np.float32)
    x[500:900] = x[500]  # one very common vector
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [(5000, None, 1), (5020, [0.0] * 16, 1), (5040, [float("nan")] * 16, 1), (5060, [None] * 16, 1), (5080, [1.0], 1)]
    with scratch(spark) as space:
        got = neighbours.nearest(spark.createDataFrame(rows + odd, VECTORS), F.col("vec_id") % 20 == 0, space).toPandas()
    x = x.astype(float)
    hits = 0
    for query, found in got.sort_values("rank").groupby("query_id"):
        score = x @ x[query]
        score[query] = -np.inf
        best = np.lexsort((np.arange(3000), -score))[:20]
        hits += len(set(best) & set(found["vec_id"]))
        assert found["rank"].tolist() == list(range(1, 21)) and query not in set(found["vec_id"])
        np.testing.assert_allclose(found["score"], score[found["vec_id"]], rtol=1e-12)
    assert got["query_id"].nunique() == 150 and hits >= 0.9 * 20 * 150


def test_search_in_small_tables(spark):
    with scratch(spark) as space:
        few = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [0.0, 2.0], 0)], VECTORS)
        got = neighbours.nearest(few, F.col("vec_id") == 0, space).orderBy("rank").collect()
        assert [(r["vec_id"], r["score"]) for r in got] == [(1, 1.0), (2, 0.0)]
        assert neighbours.nearest(few.limit(0), F.col("vec_id") == 0, space).isEmpty()


def test_search_widens_with_the_number_of_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_TARGET", 16)
    x = np.random.default_rng(6).normal(size=(6000, 32))
    with scratch(spark) as space:
        vectors = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>, label int")
        got = neighbours.nearest(vectors, F.col("vec_id") % 10 == 0, space).toPandas()
    hits = 0
    for query, found in got.groupby("query_id"):
        score = x @ x[query]
        score[query] = -np.inf
        hits += len(set(np.argsort(-score)[:20]) & set(found["vec_id"]))
    assert hits >= 0.985 * 20 * 600


def test_graph_finds_the_centroids_in_reach():
    draw = np.random.default_rng(7)
    centres, points = draw.normal(size=(900, 8)), draw.normal(size=(200, 8))
    graph = neighbours.link_centres(centres)
    distance = np.linalg.norm(points[:, None] - centres, axis=2)
    for ratio, least in ((1.0, 0.0), (1.4, 0.0), (1.2, 1.5)):
        found = set(zip(*graph.near(points, ratio, least=least)))
        true = set(zip(*np.nonzero(distance <= ratio * np.maximum(distance.min(1, keepdims=True), least) + 1e-9)))
        # A search that starts elsewhere and follows links may miss one.
        assert len(found & true) >= 0.97 * max(len(found), len(true))
    row, _ = graph.near(points, 2.0, most=3)
    assert (np.bincount(row, minlength=200) <= 3).all()


def test_search_among_many_equal_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_LIMIT", 100)
    x = np.random.default_rng(8).normal(size=(3000, 8))
    x[1000:2000] = 3 * x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1500, x[1500].tolist())] * 30
    with scratch(spark) as space:
        vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
        got = neighbours.nearest(vectors, F.col("vec_id") % 2 == 0, space).toPandas()
    found = got.sort_values("rank").groupby("query_id")["vec_id"].agg(list)
    assert len(found) == 1500
    # The copies are nearest to each other, and ties go to the smaller ids.
    assert found[1000] == list(range(1001, 1021)) and found[1500] == list(range(1000, 1020))
    assert found[1010] == [i for i in range(1000, 1021) if i != 1010]


def test_audit_locates_damage(spark):
    pages = [(i, None if i == 3 else f"http://a.example/{i}", None if i == 4 else "é" * (i * 7 % 300)) for i in range(400)]
    records = fixity.warc_records(spark.createDataFrame(pages, "page_id bigint, url string, html string"), "2025-01-01T00:00:00Z", 20_000)
    rows = sorted((r["archive"], r["offset"], bytes(r["record"])) for r in records.collect())
    for a, b in zip(rows, rows[1:]):
        assert b[1] == (a[1] + len(a[2]) if a[0] == b[0] else 0)
    # Made-up damage: a changed record, a lost one and one too many.
    damaged = [list(r) for r in rows]
    damaged[10][2] = damaged[10][2][:-5] + b"x\r\n\r\n"
    lost = damaged.pop(200)
    damaged.append([77, 0, b"new"])
    schema = "archive int, offset bigint, record binary"
    with scratch(spark) as space:
        one, two = (spark.createDataFrame([(a, o, bytearray(r)) for a, o, r in x], schema) for x in (rows, damaged))
        found = {tuple(r) for r in fixity.audit(one, two, space, range_bytes=500, fanout=4).collect()}
        assert found == {(*rows[10][:2], "changed"), (*lost[:2], "missing"), (77, 0, "added")}
        assert fixity.audit(one, one, space).isEmpty() and fixity.audit(one.limit(0), two.limit(0), space).isEmpty()
