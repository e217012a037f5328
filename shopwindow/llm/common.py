"""Helpers shared by the operators: stored intermediates, packed text and ranks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwindow.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffle_files_freed(spark: SparkSession):
    """Queries that end inside the block delete their shuffle files at once."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps start from the files, so a lost executor costs the tasks it ran
    and not the steps before them.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    with shuffle_files_freed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def likely_among(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``column`` is among ``keys``, and a few others.

    A join with few keys then shuffles few rows of ``df``, even where the keys are
    too many to broadcast: they are sent as one bit each in a table of at most 32 MB.
    ``keys`` has one column of the same type and is read twice.
    """
    size = 1 << min(28, max(15, (64 * keys.count()).bit_length()))
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(size))
    found = keys.select(place(keys.columns[0]).alias("place")).groupBy(F.expr("place div 32768").alias("part")).agg(
        F.bitmap_construct_agg(F.col("place") % 32768).alias("bits")).collect()
    table = np.zeros((size >> 15, 4096), np.uint8)
    for row in found:
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    table = df.sparkSession.sparkContext.broadcast(table.ravel())

    @F.pandas_udf("boolean")
    def among(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series(table.value[at >> 3] >> (at & 7) & 1 == 1)

    return df.where(among(place(column)))


def packed_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a text or binary column as one byte array, and where each starts.

    The second array has one entry more than the column; null counts as empty.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def row_blocks(starts: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``limit`` bytes each, one row at least."""
    row, rows = 0, len(starts) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + limit, "right")) - 1)
        yield row, end
        row = end


def packed_column(data: bytes | np.ndarray, starts: np.ndarray) -> pa.Array:
    """A binary column from one byte array and the starts of its values."""
    return pa.Array.from_buffers(
        pa.binary(), len(starts) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(starts, dtype=np.int32)), pa.py_buffer(data)])


def ranked_in_group(df: DataFrame, group: list[str], order: Column, ties: list[str],
                    rank: str = "rank", bins: int = 256) -> DataFrame:
    """Number the rows of every group from 0 along ``order`` (a long) without sorting a group in one task.

    Rows are dealt to ``bins`` by the leading bits of ``order``; each bin is
    numbered by itself, and the counts of the earlier bins are added. ``ties``
    name the columns that settle equal values of ``order``.
    """
    step = 2 ** 64 // bins
    df = df.withColumn("_order", order).withColumn(
        "_bin", F.floor(F.col("_order") / F.lit(float(step))).cast("int"))
    counts = df.groupBy(*group, "_bin").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)],
                           F.col("_bin").alias("_b"),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*group, "_bin").orderBy("_order", *ties)
    numbered = df.withColumn("_at", F.row_number().over(within) - 1)
    same = F.col("_bin") == F.col("_b")
    for i, c in enumerate(group):
        same &= F.col(c).eqNullSafe(F.col(f"_g{i}"))
    return (numbered.join(counts, same).withColumn(rank, F.col("_before") + F.col("_at"))
            .drop("_order", "_bin", "_b", "_n", "_before", "_at", *[f"_g{i}" for i in range(len(group))]))
