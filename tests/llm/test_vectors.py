import numpy as np
import pytest
from pyspark.sql import functions as F
from shopwindow.llm import vectors
from shopwindow.llm.permutation_index import nearest_by_permutation
from shopwindow.llm.segment_search import nearest_by_segments

SCHEMA = "vec_id bigint, embedding array<float>, label int"
ODD = [(9001, None, 0), (9002, [], 0), (9003, [None] + [1.0] * 15, 0), (9004, [float("nan")] * 16, 0),
       (9005, [float("inf")] * 16, 0), (None, [1.0] * 16, 0), (9050, [0.0] * 16, 0)]


@pytest.fixture(scope="module")
def made(spark):
    """Clustered vectors made up for the test, with repeated ones and unusable rows."""
    random = np.random.default_rng(4)
    centres = random.normal(size=(6, 16))
    rows = (centres[random.integers(0, 6, 1500)] + 0.5 * random.normal(size=(1500, 16))).astype(np.float32)
    rows[700:720] = rows[0]
    data = [(i, list(map(float, x)), 0) for i, x in enumerate(rows)]
    return rows, spark.createDataFrame(data + data[:30] + ODD, SCHEMA).repartition(3)


def ranked(scores, own, k):
    ids = np.delete(np.arange(len(scores)), own)
    order = np.lexsort((ids, -scores[ids]))[:k]
    return [(int(i), scores[i]) for i in ids[order]]


def test_highest_products_are_exact(made, monkeypatch):
    rows, table = made
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 400)
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", 20)
    whole = np.floor(rows.astype(float) * 1024).astype(np.int64)
    found = {}
    for r in nearest_by_segments(table, F.col("vec_id") % 25 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert len(found.pop(9050)) == 10
    whole = np.vstack([whole, np.zeros((1, 16), np.int64)])  # the zero vector takes part
    for query in range(0, 1500, 25):
        expected = [(i if i < 1500 else 9050, s) for i, s in ranked(whole @ whole[query], query, 10)]
        assert found[query] == expected


def test_permutation_index_finds_nearest(made, monkeypatch):
    rows, table = made
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 800)
    units = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    found = nearest_by_permutation(table, F.col("vec_id") % 50 == 0, pivots=64, places=32).collect()
    assert len(found) == 30 * 5
    right = 0
    for query in range(0, 1500, 50):
        true = {i for i, _ in ranked(units @ units[query], query, 5)}
        own = [r for r in found if r["query_id"] == query]
        right += len(true & {r["vec_id"] for r in own})
        assert all(abs(r["score"] - units[query] @ units[r["vec_id"]]) < 1e-12 for r in own)
    assert right >= 0.9 * 150


def test_few_and_no_vectors(spark):
    for search in (nearest_by_permutation, nearest_by_segments):
        assert search(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
        few = spark.createDataFrame([(0, [1.0, 2.0], 1), (1, [2.0, 1.0], 1), (2, [1.0, 2.0, 3.0], 1)], SCHEMA)
        found = search(few, F.col("vec_id") % 2 == 0).collect()
        assert [(r["query_id"], r["rank"], r["vec_id"]) for r in found] == [(0, 1, 1)]
