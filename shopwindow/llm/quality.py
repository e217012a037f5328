"""Choose texts that resemble a target by importance resampling.

Two generative models, of hashed words and word pairs, are counted over the target
texts and over all texts. A text's weight is the ratio of its likelihoods; adding
Gumbel noise to its logarithm and taking the top is sampling by weight without
replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwindow.llm.common import packed_bytes, row_blocks, stored
from shopwindow.llm.shingles import word_hashes

BUCKETS = 1 << 16
BLOCK = 1 << 20
TARGET_TEXTS = 50_000  # labelled texts that the target model learns from, at most


def _features(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and neighbouring pairs, and their texts."""
    words, text = word_hashes(data, starts)
    pairs = (words[1:] * np.uint64(3) + words[:-1])[text[1:] == text[:-1]]
    return (np.concatenate([words, pairs]) >> np.uint64(48),
            np.concatenate([text, text[1:][text[1:] == text[:-1]]]))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        data, starts = packed_bytes(batch.column(0))
        target = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for a, b in row_blocks(starts, BLOCK):
            bucket, text = _features(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
            counts[0] += np.bincount(bucket.astype(np.int64), minlength=BUCKETS)
            counts[1] += np.bincount(bucket[target[a:b][text]].astype(np.int64), minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array([c.tobytes() for c in counts], pa.binary())],
                                     ["model", "counts"])


def _sum(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(c, np.int64) for c in rows["counts"])
    return pd.DataFrame({"model": rows["model"][:1], "counts": [total.tobytes()]})


def log_ratios(docs: DataFrame) -> np.ndarray:
    """The logarithm of target over raw probability for each bucket, from all texts."""
    rows = docs.select("text", "is_target").mapInArrow(_count, "model int, counts binary").groupBy(
        "model").applyInPandas(_sum, "model int, counts binary").collect()
    counts = np.ones((2, BUCKETS))
    for r in rows:
        counts[r["model"]] += np.frombuffer(r["counts"], np.int64)
    raw, target = counts / counts.sum(1, keepdims=True)
    return np.log(target / raw)


def highest(docs: DataFrame, key: str, k: int, tie: str) -> DataFrame:
    """``docs`` with ``selected``, true for the ``k`` rows with the highest ``key``.

    Quantiles enclose the place of the cut; only rows between them are sorted.
    """
    rows = docs.count()
    if not 0 < k < rows:
        return docs.withColumn("selected", F.lit(k > 0))
    share, error = 1 - k / rows, 0.002
    low, high = docs.approxQuantile(key, [max(0.0, share - 2 * error), min(1.0, share + 2 * error)], error / 2)
    above = docs.where(F.col(key) > high).count()
    between = docs.where(F.col(key).between(low, high)).withColumn(
        "selected", F.row_number().over(Window.orderBy(F.desc(key), tie)) <= k - above)
    return docs.where(~F.col(key).between(low, high)).withColumn("selected", F.col(key) > high).union(between)


def resampled(docs: DataFrame, share: float, seed: int = 7) -> DataFrame:
    """Sample ``share`` of the texts by their likeness to the target, without replacement.

    ``docs`` has ``doc_id``, ``text`` and ``is_target`` (null: no). Returns
    ``doc_id``, ``log_weight``, ``sample_key`` (with Gumbel noise that depends on
    seed and id alone) and ``selected``. Null and empty texts weigh 1, that is 0 as
    a logarithm. Without target texts all weigh about the same.
    """
    docs = docs.select("doc_id", "text", F.coalesce("is_target", F.lit(False)).alias("is_target"))
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs))

    def weigh(texts: pd.Series) -> pd.Series:
        data, starts = packed_bytes(pa.array(texts, pa.string()))
        weights = np.zeros(len(texts))
        for a, b in row_blocks(starts, BLOCK):
            bucket, text = _features(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
            weights[a:b] = np.bincount(text, ratios.value[bucket.astype(np.int64)], b - a)
        return pd.Series(weights)

    even = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = stored(docs.select("doc_id", F.pandas_udf(weigh, "double")("text").alias("log_weight")).withColumn(
        "sample_key", F.col("log_weight") - F.log(-F.log(even))), "text-weights")
    return highest(weighed, "sample_key", round(share * weighed.count()), "doc_id")


def quality_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample from all documents as large a share as is good and not toxic among the labelled.

    The model of all texts counts every document. That of the target learns from
    at most ``TARGET_TEXTS`` good ones, chosen by a hash of their ids: so few ids
    reach the documents by a broadcast, and no text is shuffled to its label.
    Without labels every document is selected.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("is_target")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality is not null").select("doc_id", good)
    labels = labels.groupBy("doc_id").agg(F.min("is_target").alias("is_target"))
    share = labels.agg(F.avg(F.col("is_target").cast("int"))).first()[0]
    target = labels.where("is_target").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_TEXTS)
    return resampled(docs.join(F.broadcast(target), "doc_id", "left"), 1.0 if share is None else share)
