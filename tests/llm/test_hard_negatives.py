import numpy as np
import pytest
from pyspark.sql import functions as F
from shopwindow.llm import hard_negatives as module
from shopwindow.llm.hard_negatives import hard_negatives, packed_products

SCHEMA = "vec_id bigint, embedding array<double>, label int, whole string, length int"


def expected(rows, step):
    rows = sorted((i, np.floor(256 * np.array(x)).astype(int), label) for i, x, label in rows)
    found = []
    for anchor, vector, label in rows:
        if anchor % step:
            continue
        scored = sorted((-int(vector @ x), i, other) for i, x, other in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score]
            found += [(anchor, positive, rank, s[1], -score, -s[0]) for rank, s in enumerate(near[:5], 1)]
    return sorted(found)


def test_packed_products_are_exact():
    rng = np.random.default_rng(1)
    for most in (1, 300, 70_000, 2 ** 29):  # several fields, one, and integers wider than a double holds
        a, b = rng.integers(-most, most + 1, (7, 6)), rng.integers(-most, most + 1, (11, 6))
        assert (packed_products(a, b) == a @ b.T).all()
    assert packed_products(np.full((1, 3), -4), np.full((2, 3), 4)).tolist() == [[-48, -48]]


@pytest.mark.parametrize("hot", [False, True])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, hot):
    monkeypatch.setattr(module, "BLOCK_ROWS", 150)
    monkeypatch.setattr(module, "BLOCK_ANCHORS", 20)
    rng = np.random.default_rng(2)  # clustered vectors made up for the test, some repeated under other ids
    centres = rng.normal(size=(5, 8))
    label = lambda i: 0 if hot and i % 3 else int(rng.integers(0, 5))
    rows = [(i, (centres[i % 5] + 0.4 * rng.normal(size=8)).tolist(), label(i)) for i in range(700)]
    rows += [(i + 700, rows[i % 3][1], i % 4) for i in range(40)] + [(740, [0.0] * 8, 1)]
    odd = [(800, None, 1), (810, [1.0] * 8, None), (820, [None] + [1.0] * 7, 1), (830, [float("nan")] * 8, 1),
           (840, [float("inf")] * 8, 1), (None, [1.0] * 8, 1), (850, [], 1), (860, [1e200] * 8, 1), (870, [1.0] * 3, 1)]
    docs = spark.createDataFrame([(*r, "", 0) for r in rows + rows[:20] + odd], SCHEMA).repartition(3)
    found = hard_negatives(docs, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == expected(rows, 10)


def test_few_and_no_vectors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    rows = [(0, [1.0, 0.0], 1, "", 0), (1, [1.0, 0.0], 1, "", 0), (2, [0.9, 0.0], 2, "", 0), (3, [0.5, 0.0], 2, "", 0)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 58880)]
