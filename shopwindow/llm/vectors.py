"""Search a stated set of query vectors against all vectors, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwindow.llm.common import stored

BLOCK_ROWS = 16_384
BLOCK_QUERIES = 4_096
FOUND = "query_id bigint, vec_id bigint, score double"
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(vectors: DataFrame, zero: bool) -> DataFrame:
    """One row for each ``vec_id`` with an ``embedding`` of finite numbers, stored as doubles.

    Vectors that are null, empty or hold null, NaN or infinity are left out, and
    those of zeros only unless ``zero``. Of rows that share an id the smallest
    vector counts.
    """
    infinity = float("inf")
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < infinity, F.lit(False)))
    if not zero:
        usable &= F.exists("embedding", lambda x: x != 0)
    return stored(vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
                  .where("vec_id is not null and size(embedding) > 0").where(usable)
                  .groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "usable-vectors")


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = rows.column("embedding").combine_chunks().flatten().to_numpy()
    return rows.column("vec_id").to_numpy(), values.reshape(len(rows), -1)


def nearest(vectors: DataFrame, is_query: Column, k: int, search: Search) -> DataFrame:
    """The ``k`` best vectors of every query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``search(query ids, queries, ids, vectors)`` returns the best of one block as
    arrays of query ids, ids and scores, at least ``k`` for each query if there
    are so many. Vectors meet queries of their own length only. Ties go to the
    smaller ``vec_id``. The work is the product of both sides, cut into equal blocks.
    """
    sized = vectors.withColumn("length", F.size("embedding")).withColumn("asks", is_query)
    rows, queries = sized.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    across, down = -(-rows // BLOCK_ROWS) or 1, -(-queries // BLOCK_QUERIES) or 1
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    all_rows = sized.withColumn("x", own(across)).withColumn("y", numbers(down))
    asking = sized.where("asks").withColumn("y", own(down)).withColumn("x", numbers(across))

    def block(asked: pa.Table, there: pa.Table) -> pa.Table:
        found = ([], [], [])
        if len(asked) and len(there):
            found = search(*_matrix(asked), *_matrix(there))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found)))).cast(
            pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    keys = ["length", "x", "y"]
    found = asking.groupBy(*keys).cogroup(all_rows.groupBy(*keys)).applyInArrow(block, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]
