"""Find hard negatives: vectors of another label that score almost as high as an anchor's positives.

Scores are exact integer inner products. Several candidates share one wide
integer: their components, made positive by a bias, lie in fields of it that are
wide enough for any sum. One product with an anchor's component then serves all
of them, and the sums are read from the fields at the end. Integers of up to 53
bits are held as doubles, whose products are exact and fast; wider ones, for
components too large for that, are Python's.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwindow.llm.common import stored

SCALE = 256
POSITIVES, NEGATIVES = 5, 5
LEAST_PERCENT = 80
BLOCK_ROWS, BLOCK_ANCHORS, ANCHORS_AT_ONCE = 16_384, 4_096, 256
EXACT_BITS = 53
LONGEST = float(2 ** 62)


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of two integer matrices, several candidates to one wide integer."""
    bias = max(int(abs(x).max(initial=0)) for x in (anchors, candidates)) + 1
    length = anchors.shape[1]
    bits = int(length * (2 * bias) ** 2).bit_length()
    fields = max(1, EXACT_BITS // bits)
    kind = np.float64 if bits <= EXACT_BITS else object
    biased = candidates.astype(object if kind is object else np.int64) + bias
    biased = np.concatenate([biased, np.zeros((-len(biased) % fields, length), biased.dtype)])
    wide = sum(biased[i::fields] * (1 << bits * i) for i in range(fields))
    sums = (anchors.astype(kind) + bias) @ wide.astype(kind).T
    if kind is not object:
        sums = sums.astype(np.int64)
    unpacked = np.stack([sums >> bits * i & (1 << bits) - 1 for i in range(fields)], 2).reshape(len(anchors), -1)
    unpacked = unpacked[:, :len(candidates)]
    own = anchors.astype(unpacked.dtype).sum(1, keepdims=True) * bias
    other = candidates.astype(unpacked.dtype).sum(1) * bias
    return (unpacked - own - other - length * bias * bias).astype(np.int64)


def _matrix(rows: pa.Table) -> np.ndarray:
    return rows.column("whole").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    near = np.arange(len(scores))
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def _positives(count: int) -> Callable:
    """The ``count`` highest rows of a block for each anchor of the same label."""

    def search(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray):
        same = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
        best = same[_best(ids[same], scores[same], count)]
        yield 0, 0, ids[best], scores[best]

    return search


def _negatives(count: int, percent: int) -> Callable:
    """The ``count`` highest rows of a block for each anchor and positive, of another label and within reach."""

    def search(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray):
        pairs = [(p["positive_id"], p["positive_score"]) for p in anchor["positives"]]
        lowest = [-(-percent * score // 100) for _, score in pairs]
        other = np.flatnonzero((labels != anchor["label"]) & (scores >= min(lowest)) & (scores <= max(s for _, s in pairs)))
        other = other[np.lexsort((ids[other], -scores[other]))]
        falling = -scores[other]
        for (positive, score), low in zip(pairs, lowest):
            first, end = np.searchsorted(falling, -score), np.searchsorted(falling, -low, "right")
            best = other[first:min(end, first + count)]
            yield positive, score, ids[best], scores[best]

    return search


def _searched(anchors: DataFrame, rows: DataFrame, keys: list[str], search: Callable) -> DataFrame:
    """What ``search`` finds for every anchor in every block of ``rows`` with equal ``keys``.

    Both sides are cut into blocks of a set size by a hash of the id, so that a
    label with most rows is spread like any other.
    """
    across = -(-rows.count() // BLOCK_ROWS) or 1
    down = -(-anchors.count() // BLOCK_ANCHORS) or 1
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.select(*[F.col(c).alias(c) for c in rows.columns])  # columns apart from those of the anchors
    asking = anchors.withColumn("_y", own(down)).withColumn("_x", every(across))
    there = rows.withColumn("_x", own(across)).withColumn("_y", every(down))

    def block(asked: pa.Table, found: pa.Table) -> pa.Table:
        results = []
        if len(asked) and len(found):
            ids, labels, candidates = found.column("vec_id").to_numpy(), found.column("label").to_numpy(), _matrix(found)
            about = asked.drop_columns(["whole"]).to_pylist()
            vectors = _matrix(asked)
            for start in range(0, len(about), ANCHORS_AT_ONCE):
                scores = packed_products(vectors[start:start + ANCHORS_AT_ONCE], candidates)
                for anchor, row in zip(about[start:], scores):
                    for positive, score, best, values in search(anchor, ids, labels, row):
                        results.append((np.full(len(best), anchor["vec_id"]), np.full(len(best), positive),
                                        np.full(len(best), score), best, values))
        columns = [np.concatenate(c) for c in zip(*results)] if results else [[]] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in FOUND.split(", ")])

    keys = [*keys, "length", "_x", "_y"]
    return asking.groupBy(*keys).cogroup(there.groupBy(*keys)).applyInArrow(block, FOUND)


FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, found_id bigint, score bigint"


def _first(found: DataFrame, group: list[str], count: int) -> DataFrame:
    best = Window.partitionBy(*group).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label``, ``whole`` (each component as ``floor(scale * x)``) and ``length``, stored.

    Rows with a null id, label or vector, an empty vector, or a component that is
    null or not finite are left out; so are vectors so long that a score might
    not fit a long. Of rows that share an id, the one with the smallest vector,
    then label, counts.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.abs(x.cast("double")) * scale + 1, F.lit(2.0)))
    return stored(vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "embedding")
                  .where("vec_id is not null and label is not null and size(embedding) > 0").where(finite)
                  .where(squares < LONGEST).groupBy("vec_id")
                  .agg(F.min(F.struct(whole.alias("whole"), "label")).alias("row"))
                  .select("vec_id", "row.label", "row.whole", F.size("row.whole").alias("length")), "whole-vectors")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT) -> DataFrame:
    """For every anchor and each of its positives, the highest rows of other labels that score nearly as high.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``whole_vectors``
    says which rows take part and how components are rounded. Only vectors of
    equal length meet. An anchor's positives are its ``positives`` highest other
    rows of the same label. A negative scores at most as high as the positive and
    at least ``least_percent`` of it. Ties go to the smaller ``vec_id``. Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive without such rows, and
    an empty table, give none.
    """
    rows = whole_vectors(vectors)
    anchors = rows.where(is_anchor)
    near = _first(_searched(anchors, rows, ["label"], _positives(positives)), ["anchor_id"], positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))).alias("positives"))
    anchors = stored(anchors.join(near, "vec_id"), "anchors-with-positives")
    found = _searched(anchors, rows, [], _negatives(negatives, least_percent))
    return _first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every 100th embedding, every seventh of which is first given the next label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").withColumn("label", label)
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)
