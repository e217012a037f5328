"""Approximate nearest neighbours by a permutation index.

A vector is represented by the order of its nearest pivots. Each pivot has an
inverted file of the vectors that count it among their nearest, with its place
there. The files of a query's pivots give the footrule distance between its
order and all others; the vectors nearest by footrule are ranked by cosine.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.llm.vectors import best_of, nearest, usable_vectors

PIVOTS = 256
PLACES = 64
CANDIDATES = 0.1
LEAST_CANDIDATES = 400


def pivot_order(vectors: np.ndarray, pivots: np.ndarray, places: int) -> np.ndarray:
    """The nearest pivots of each vector by cosine, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :places]


class InvertedFiles:
    """Postings of vectors by pivot, with the pivot's place in the vector's order."""

    def __init__(self, orders: np.ndarray, pivots: int):
        self.size, self.places = orders.shape
        by_pivot = np.argsort(orders.ravel(), kind="stable")
        self.edges = np.searchsorted(orders.ravel()[by_pivot], np.arange(pivots + 1))
        self.rows, self.place = np.divmod(by_pivot, self.places)

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Distance of every vector's order from ``order``; a missing pivot counts as just behind the last."""
        distance = np.full(self.size, self.places * (self.places + 1), np.int64)
        for place, pivot in enumerate(order):
            file = slice(self.edges[pivot], self.edges[pivot + 1])
            there = self.place[file]
            distance[self.rows[file]] += np.abs(there - place) - (self.places - place) - (self.places - there)
        return distance


def nearest_by_permutation(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = PIVOTS,
                           places: int = PLACES, candidates: float = CANDIDATES) -> DataFrame:
    """About the ``k`` nearest vectors by cosine of every vector that ``is_query`` names.

    ``vectors`` has ``vec_id`` and ``embedding``. The pivots are a sample of
    ``pivots`` vectors, chosen by a hash of their ids. Of every block of vectors
    the share ``candidates`` nearest by footrule, and 400 at least, is ranked by
    cosine in double precision. A vector is never its own neighbour. Vectors
    that are null, zero or not finite take no part; an empty table gives no rows.
    """
    vectors = usable_vectors(vectors, zero=False)
    chosen = vectors.orderBy(F.xxhash64(F.lit(3), "vec_id"), "vec_id").limit(pivots).collect()
    shared = vectors.sparkSession.sparkContext.broadcast([np.array(r["embedding"]) for r in chosen])

    def search(query_ids, queries, ids, there):
        unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
        sample = [p for p in shared.value if len(p) == there.shape[1]] or [there[0]]
        sample = unit(np.array(sample))
        units, asked = unit(there), unit(queries)
        files = InvertedFiles(pivot_order(units, sample, places), len(sample))
        most = max(LEAST_CANDIDATES, int(candidates * len(ids)))
        found = [], [], []
        for query_id, query, order in zip(query_ids, asked, pivot_order(asked, sample, places)):
            distance = files.footrule(order)
            near = np.argpartition(distance, most)[:most + 1] if most < len(ids) - 1 else np.arange(len(ids))
            near = near[ids[near] != query_id]
            scores = np.einsum("ij,j->i", units[near], query)
            best = best_of(ids[near], scores, k)
            for column, values in zip(found, (np.full(len(best), query_id), ids[near][best], scores[best])):
                column.append(values)
        return tuple(map(np.concatenate, found))

    return nearest(vectors, is_query, k, search)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 nearest neighbours of every 50th embedding among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_by_permutation(vectors, F.col("vec_id") % 50 == 0)
