"""Exact search for the highest inner products, pruned by segment statistics.

Vectors are cut into segments, few at first, then more. The means and deviations
of the segments bound the inner product of two vectors from above (their distance
from below); only vectors whose bound reaches the results found so far go on to
the next finer level, and the last survivors are computed exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.llm.vectors import best_of, nearest, usable_vectors

LEVELS = (1, 4, 16)
SCALE = 1024


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations by segment, scaled so that their inner product bounds that of the vectors."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = [p.mean(1) * np.sqrt(p.shape[1]) for p in parts]
    deviations = [np.sqrt(((p - p.mean(1, keepdims=True)) ** 2).sum(1)) for p in parts]
    return np.stack([*means, *deviations], 1)


def highest_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest inner products of each query, its own id left out."""
    levels = [(segment_statistics(queries, n), segment_statistics(vectors, n)) for n in LEVELS]
    slack = 1e-9 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    found = [], [], []
    for i, query in enumerate(queries):
        left, least = np.flatnonzero(ids != query_ids[i]), -np.inf
        for asked, there in levels:
            if len(left) <= k:
                break
            bounds = there[left] @ asked[i]
            first = left[np.argpartition(-bounds, k - 1)[:k]]
            least = max(least, (vectors[first] @ query).min())
            left = left[bounds >= least - slack[i]]
        scores = vectors[left] @ query
        best = best_of(ids[left], scores, k)
        for column, values in zip(found, (np.full(len(best), query_ids[i]), ids[left][best], scores[best])):
            column.append(values)
    return tuple(map(np.concatenate, found))


def nearest_by_segments(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of every vector that ``is_query`` names, in whole numbers.

    ``vectors`` has ``vec_id`` and ``embedding``; each component ``x`` counts as
    ``floor(1024 * x)``. Sums up to 2**53 are exact. A vector is never compared
    with itself. Vectors that are null or not finite take no part; an empty
    table gives no rows.
    """
    whole = F.transform("embedding", lambda x: F.floor(x * SCALE).cast("double"))
    vectors = usable_vectors(vectors, zero=True).withColumn("embedding", whole)
    found = nearest(vectors, is_query, k, lambda *block: highest_products(*block, k))
    return found.withColumn("score", F.col("score").cast("bigint"))


def embedding_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 highest integer inner products of every 100th embedding with all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_by_segments(vectors, F.col("vec_id") % 100 == 0)
