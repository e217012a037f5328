"""A table whose every write replaces its content atomically.

Plain Parquet or JDBC overwrites are not atomic: a reader can see a half-
deleted or half-written table. A ``VersionedTable`` never overwrites. Each
write goes to a fresh folder ``<root>/v-<uuid>``; only after that write has
ended does it take the next version number ``n`` and append one small record
under ``<root>/_commits/b=<n div 1000>``. Readers take the newest committed
version, so they see either the old content or the new one, never a mix, and of
several writers the last to finish wins, however long each took. A write that dies half way leaves an
uncommitted folder that no reader looks at.

Each commit names its writer (for a stream, its checkpoint location) and batch
id, so a micro-batch replayed after a restart is recognised and skipped.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwindow.session import job_description
from shopwindow.sinks.files import remove_folder
from shopwindow.sources.tables import is_missing_path

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("writer", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


@dataclass
class Commit:
    version: int
    path: str
    writer: str | None
    batch_id: int | None
    row_count: int | None


class VersionedTable:
    """Atomic whole-table replacement on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 keep_versions: int | None = None, commits_per_bucket: int = 1000,
                 partition_by: list[str] | None = None, cluster_by: list[str] | None = None,
                 readable_seconds: float = 3600):
        """``keep_versions`` bounds the storage a long-running writer uses: once
        more than that many versions written by this object exist, its oldest
        ones are deleted, but none before it has been out of date for
        ``readable_seconds``, so that readers who began with it can finish.
        Versions written by other runs are never touched. None keeps everything.

        ``partition_by`` writes each version in folders per value of those
        columns, so readers filtering on them skip whole folders. Rows are
        first range-partitioned on ``partition_by + cluster_by``: tasks stay
        balanced even when one folder holds most rows, and each task writes
        into one or two folders instead of all of them."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.commit_path = f"{self.root}/_commits"
        self.keep_versions = keep_versions
        self.commits_per_bucket = commits_per_bucket
        self.partition_by = list(partition_by or [])
        self.cluster_by = list(cluster_by or [])
        self.readable_seconds = readable_seconds
        self._written: list[tuple[str, float]] = []  # own versions and when each was committed
        self._last: Commit | None = None  # the last commit this object made

    # -- commit log -------------------------------------------------------------
    # Commit records are grouped in bucket folders of ``COMMITS_PER_BUCKET``
    # versions, so a reader lists only the bucket names and reads the newest
    # bucket instead of every record a long-running writer ever made.

    def _bucket_path(self, version: int) -> str:
        return f"{self.commit_path}/b={version // self.commits_per_bucket:09d}"

    def _buckets(self) -> list[str] | None:
        """Bucket folders, oldest first; None when the file system cannot be listed."""
        try:
            jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.commit_path)
            fs = jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
            if not fs.exists(jvm_path):
                return []
            names = [st.getPath().getName() for st in fs.listStatus(jvm_path)]
        except Exception:
            return None
        return sorted(f"{self.commit_path}/{n}" for n in names if n.startswith("b="))

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(path)
        except AnalysisException as err:
            if is_missing_path(err):
                return None
            raise

    def _recent_logs(self):
        """Commit records, newest bucket first (all records at once when unlistable)."""
        buckets = self._buckets()
        if buckets is None:
            log = self._read(self.commit_path)
            if log is not None:
                yield log
            return
        for path in reversed(buckets):
            log = self._read(path)
            if log is not None:
                yield log

    @staticmethod
    def _first(rows) -> Commit | None:
        if not rows:
            return None
        r = rows[0]
        return Commit(r["version"], r["path"], r["writer"], r["batch_id"], r["row_count"])

    def latest_commit(self) -> Commit | None:
        """The newest committed version."""
        for log in self._recent_logs():
            found = self._first(log.orderBy(F.desc("version")).limit(1).collect())
            if found is not None:
                return found
        return None

    def last_commit_of(self, writer: str) -> Commit | None:
        """The newest commit made by ``writer`` (a stream's checkpoint location)."""
        for log in self._recent_logs():
            rows = (log.where(F.col("writer") == writer).orderBy(F.desc("version"))
                    .limit(1).collect())
            found = self._first(rows)
            if found is not None:
                return found
        return None

    def replayed(self, writer: str | None, batch_id: int | None) -> Commit | None:
        """The existing commit when (writer, batch_id) was already written, else None.

        A stream commits its batches in order, so a batch id at or below the
        writer's newest committed one has been written already.
        """
        if writer is None or batch_id is None:
            return None
        mine = self._last
        if not (mine is not None and mine.writer == writer and mine.batch_id is not None):
            mine = self.last_commit_of(writer)
        if mine is None or mine.batch_id is None or batch_id > mine.batch_id:
            return None
        return mine

    def exists(self) -> bool:
        return self.latest_commit() is not None

    # -- writing ----------------------------------------------------------------
    def replace(self, df: DataFrame, writer: str | None = None,
                batch_id: int | None = None) -> Commit:
        """Write ``df`` as the table's whole new content and commit it.

        A (writer, batch_id) pair that is already committed is not written
        again; its existing commit is returned. The version number is taken when
        the rows are written, so it follows every write that ended before.
        """
        done = self.replayed(writer, batch_id)
        if done is not None:
            return done
        path = f"{self.root}/v-{uuid.uuid4().hex}"
        counter = Observation(f"rows_{uuid.uuid4().hex[:12]}")
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        observed = rows.observe(counter, F.count(F.lit(1)).alias("n"))
        with job_description(self.spark, f"shopwindow: write a version of {self.root}"):
            if self.partition_by:
                ranged = observed.repartitionByRange(*self.partition_by, *self.cluster_by)
                ranged.write.partitionBy(*self.partition_by).parquet(path)
            else:
                observed.write.parquet(path)
        try:
            row_count = int(counter.get.get("n", 0) or 0)
        except Exception:
            # No task ran (empty input), so no metrics were produced; count what was written.
            row_count = self.spark.read.schema(self.schema).parquet(path).count()
        version = self._next_version()
        commit = self.spark.createDataFrame(
            [(version, path, writer, batch_id, row_count)],
            "version long, path string, writer string, batch_id long, row_count long")
        with job_description(self.spark, f"shopwindow: commit version {version} of {self.root}"):
            (commit.withColumn("committed_at", F.current_timestamp())
             .coalesce(1).write.mode("append").parquet(self._bucket_path(version)))
        self._written.append((path, time.monotonic()))
        self._drop_superseded()
        self._last = Commit(version, path, writer, batch_id, row_count)
        return self._last

    def _next_version(self) -> int:
        """Take the number after the newest committed version; no other writer gets the same."""
        latest = self.latest_commit()
        version = latest.version + 1 if latest else 0
        while not self._claim(version):
            version += 1
        return version

    def _claim(self, version: int) -> bool:
        """Create the marker of a version number; False if it exists."""
        jvm = getattr(self.spark, "_jvm", None)
        if jvm is None:  # Spark Connect
            return True
        marker = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_claims/{version}")
        fs = marker.getFileSystem(self.spark._jsc.hadoopConfiguration())
        try:
            return fs.createNewFile(marker)
        except Exception:
            if fs.exists(marker):  # another writer was faster
                return False
            raise

    def _drop_superseded(self) -> None:
        """Delete this writer's own versions beyond ``keep_versions`` that no reader should need any more."""
        while self.keep_versions and len(self._written) > self.keep_versions:
            outdated = time.monotonic() - self._written[1][1]  # since its successor came
            if outdated < self.readable_seconds:
                return
            remove_folder(self.spark, self._written.pop(0)[0])

    # -- reading ----------------------------------------------------------------
    def read(self) -> DataFrame | None:
        """The newest committed content, or None when nothing was ever committed."""
        latest = self.latest_commit()
        if latest is None:
            return None
        return self.spark.read.schema(self.schema).parquet(latest.path)

    def read_or_empty(self) -> DataFrame:
        """The newest committed content; no rows when nothing was ever committed."""
        found = self.read()
        return self.spark.createDataFrame([], self.schema) if found is None else found
