"""The hourly view-count snapshot table.

The table holds one row per (window_start, product_id) with the columns the
dashboard reads, all stored as text: window bounds as 'yyyy-MM-dd HH:mm:ss'
UTC, the count, and ``updated_at``, one ISO-8601 UTC stamp per write.

Writes go through ``SnapshotStore.replace`` (atomic whole-table replacement on a
``VersionedTable``). Reads accept either a store root or a plain Parquet table
with the same five columns, such as one exported from another store.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwindow import schemas
from shopwindow.functions import utc_iso_stamp, utc_text
from shopwindow.operators.enrich import typed_snapshot
from shopwindow.sinks.versioned import Commit, VersionedTable
from shopwindow.sources.tables import empty_stored_snapshot, is_missing_path, read_stored_snapshot

DATE_COLUMN = "window_date"  # folder column of a date-partitioned snapshot


def batch_stamp(at=None) -> Column:
    """The write stamp shared by every row of one write.

    ``at`` (a datetime, a column, or 'yyyy-MM-dd HH:mm:ss[.ffffff]' UTC text) is injectable for tests and
    replays; by default it is the query's ``current_timestamp()``, which Spark
    evaluates once per query, so all rows and tasks agree.
    """
    if at is None:
        ts = F.current_timestamp()
    elif isinstance(at, Column):
        ts = at
    elif isinstance(at, str):
        ts = F.lit(at.strip() + "Z")  # text is read as UTC, whatever the session zone
    else:
        ts = F.lit(at)
    return utc_iso_stamp(ts.cast("timestamp"))


def to_stored_rows(counts: DataFrame, stamp: Column) -> DataFrame:
    """Typed hourly counts to the stored text layout, stamped."""
    return counts.select(
        utc_text("window_start").alias("window_start"),
        utc_text("window_end").alias("window_end"),
        F.col("product_id").cast("string").alias("product_id"),
        F.col("view_count").cast("string").alias("view_count"),
        stamp.alias("updated_at"))


class SnapshotStore:
    """A snapshot table that is replaced atomically and can be read at any time."""

    def __init__(self, spark: SparkSession, root: str, keep_versions: int | None = None,
                 partition_by_date: bool = False, readable_seconds: float = 3600):
        """``keep_versions`` and ``readable_seconds`` say how long outdated versions
        stay (see ``VersionedTable``). ``partition_by_date`` stores each version in one folder per UTC window
        date, so ``read_stored(first_day, last_day)`` reads only those days."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by_date = partition_by_date
        schema = (T.StructType(list(schemas.STORED_SNAPSHOT.fields)
                               + [T.StructField(DATE_COLUMN, T.DateType())])
                  if partition_by_date else schemas.STORED_SNAPSHOT)
        self.table = VersionedTable(
            spark, self.root, schema, keep_versions,
            partition_by=[DATE_COLUMN] if partition_by_date else None,
            cluster_by=["window_start", "product_id"] if partition_by_date else None,
            readable_seconds=readable_seconds)
        self.last_metrics: dict[str, int] = {}

    def init(self) -> bool:
        """Create an empty table if none exists; return True when one was created.

        An existing store or a plain Parquet snapshot at the root is left as it is.
        """
        if self.table.exists() or self._plain_table_exists():
            return False
        empty = empty_stored_snapshot(self.spark)
        if self.partition_by_date:
            empty = empty.withColumn(DATE_COLUMN, F.lit(None).cast("date"))
        self.table.replace(empty, writer="init", batch_id=-1)
        return True

    def _plain_table_exists(self) -> bool:
        try:
            self.spark.read.schema(schemas.STORED_SNAPSHOT).parquet(self.root)
        except AnalysisException as err:
            if is_missing_path(err):
                return False
            raise
        return True

    def replace(self, counts: DataFrame, writer: str | None = None, batch_id: int | None = None,
                stamp_at=None) -> Commit:
        """Replace the whole table with ``counts`` (typed hourly rows).

        Rows with a null product id cannot be stored; they are left out, and
        their number and views are recorded in ``last_metrics`` together with
        the number of rows written. An empty ``counts`` empties the table.
        """
        done = self.table.replayed(writer, batch_id)
        if done is not None:
            self.last_metrics = {"rows_written": int(done.row_count or 0), "replayed": 1}
            return done
        watch = Observation(f"snapshot_write_{uuid.uuid4().hex[:8]}")
        null_id = F.col("product_id").isNull()
        observed = counts.observe(
            watch,
            F.count_if(~null_id).alias("rows_written"),
            F.coalesce(F.sum(F.when(null_id, F.col("view_count"))), F.lit(0)).alias("null_id_views"),
            F.count_if(null_id).alias("null_id_rows"),
            F.coalesce(F.sum(F.when(~null_id, F.col("view_count"))), F.lit(0)).alias("views_written"))
        stored = to_stored_rows(observed.where(~null_id), batch_stamp(stamp_at))
        if self.partition_by_date:
            stored = stored.withColumn(DATE_COLUMN, F.substring("window_start", 1, 10).cast("date"))
        commit = self.table.replace(stored, writer=writer, batch_id=batch_id)
        try:
            self.last_metrics = {k: int(v or 0) for k, v in watch.get.items()}
        except Exception:
            # No task ran, so the input was empty.
            self.last_metrics = {"rows_written": 0, "null_id_views": 0, "null_id_rows": 0,
                                 "views_written": 0}
        return commit

    def upsert(self, updates: DataFrame, stamp_at=None, writer: str | None = None,
               batch_id: int | None = None) -> tuple[DataFrame, Commit]:
        """Merge typed hourly ``updates`` by (window_start, product_id) and commit.

        Returns the merged rows (with a ``source`` column) and the commit.
        """
        from shopwindow.operators.upsert import upsert_by_key

        current = self.read().select("window_start", "window_end", "product_id", "view_count")
        fresh = updates.where(F.col("product_id").isNotNull()).select(*current.columns)
        merged = upsert_by_key(current, fresh, ["window_start", "product_id"], source_col="source")
        commit = self.replace(merged.drop("source"), writer=writer, batch_id=batch_id,
                              stamp_at=stamp_at)
        return merged, commit

    def read_stored(self, first_day=None, last_day=None) -> DataFrame:
        """The current rows as stored (all text); empty when there is no table.

        ``first_day`` and ``last_day`` ('yyyy-MM-dd', inclusive) keep the windows
        of those UTC days; with ``partition_by_date`` only their folders are read.
        """
        latest = self.table.read()
        if latest is None:
            latest = read_stored_snapshot(self.spark, self.root)
        if DATE_COLUMN in latest.columns:
            day = F.col(DATE_COLUMN)
        else:
            day = F.substring("window_start", 1, 10).cast("date")
        if first_day is not None:
            latest = latest.where(day >= F.lit(str(first_day)).cast("date"))
        if last_day is not None:
            latest = latest.where(day <= F.lit(str(last_day)).cast("date"))
        return latest.select(*[f.name for f in schemas.STORED_SNAPSHOT.fields])

    def read(self, first_day=None, last_day=None) -> DataFrame:
        """The current rows, typed: timestamps and lenient counts."""
        return typed_snapshot(self.read_stored(first_day, last_day))


def init_snapshot_table(spark: SparkSession, path: str) -> bool:
    """Create the snapshot table at ``path`` if absent; do nothing if it exists."""
    return SnapshotStore(spark, path).init()


def read_snapshot_table(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot at ``path`` as stored text, from a store root or a plain table."""
    return SnapshotStore(spark, path).read_stored()
