"""A keyed Parquet table on a shared file system, with an upsert that survives retries.

The table lives in one folder, partitioned by year and by a hash bucket of
the instrument, so that an upsert rewrites only the (year, bucket) partitions
its batch touches: a batch for a few instruments rewrites a few small
partitions, not whole years.  An upsert merges the batch with the
affected partitions, writes the result to a staging folder (which also cuts
the lineage, so a lost executor never replays the read of the table being
replaced), then overwrites just those partitions from the staging copy.  The
overwrite of several partitions is not atomic and assumes a single writer; if
it fails, the staging copy stays beside the table to repeat it from.

The number of buckets is stored in the table's folder when it is created, so
every later writer places a key where the earlier ones did.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkbars.operators.upsert import FEATURE_KEY, require_unique_keys, merge_rows
from sparkbars.sources.tables import FEATURE_SCHEMA

PARTITION = "year"
BUCKET = "bucket"
BUCKETS = 16
LAYOUT = "_layout"
# Adaptive execution splits a large (year, bucket) partition over several
# tasks; each file has at most this many rows.
MAX_RECORDS_PER_FILE = 5_000_000


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging copies only)."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


class KeyedTable:
    """A Parquet table with a unique, non-NULL key, kept by upserts."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType = FEATURE_SCHEMA,
                 keys: tuple[str, ...] = FEATURE_KEY, date_col: str = "date", bucket_col: str = "ticker",
                 buckets: int = BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.date_col = date_col
        self.bucket_col = bucket_col
        self.buckets = buckets

    def _with_partitions(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PARTITION, F.year(self.date_col).cast("int")).withColumn(
            BUCKET, F.pmod(F.xxhash64(self.bucket_col), F.lit(self.buckets)).cast("int")
        )

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def ensure(self) -> "KeyedTable":
        """Create the empty table when it is absent."""
        if not self.exists():
            empty = self.spark.createDataFrame([], self.schema)
            self._write(self._with_partitions(empty), self.path, "errorifexists")
            layout = self.spark.createDataFrame([(self.buckets,)], "buckets int")
            layout.write.parquet(f"{self.path}/{LAYOUT}")
        elif path_exists(self.spark, f"{self.path}/{LAYOUT}"):
            self.buckets = self.spark.read.parquet(f"{self.path}/{LAYOUT}").first()["buckets"]
        return self

    def _stored(self, path: str | None = None) -> DataFrame:
        """The folder's rows with the partition column; the schema is given, so an
        empty table (no data files yet) reads as empty."""
        stored = T.StructType(
            self.schema.fields + [T.StructField(PARTITION, T.IntegerType()), T.StructField(BUCKET, T.IntegerType())]
        )
        return self.spark.read.schema(stored).parquet(path or self.path)

    def read(self) -> DataFrame:
        return self._stored().select(*self.schema.fieldNames())

    @staticmethod
    def _laid_out(df: DataFrame) -> DataFrame:
        """The rows of a partition together; those read from a folder that was written so need no exchange."""
        return df.hint("rebalance", F.col(PARTITION), F.col(BUCKET))

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        (
            df.sortWithinPartitions(PARTITION, BUCKET, *self.keys)
            .write.mode(mode)
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION, BUCKET)
            .parquet(path)
        )

    def fill(self, rows: DataFrame) -> "KeyedTable":
        """Create the table with its first rows, which are written once.

        A NULL or repeated key raises ``KeyViolation`` and leaves no table.
        """
        if self.exists():
            raise FileExistsError(self.path)
        self.ensure()
        try:
            first = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
            self._write(self._laid_out(self._with_partitions(first)), self.path, "append")
            require_unique_keys(self._stored(), self.keys)
        except BaseException:
            remove_own_path(self.spark, self.path)
            raise
        return self

    def upsert(self, batch: DataFrame) -> DataFrame:
        """Merge the batch into the table and return the table as read afterwards.

        The batch is computed once: it is staged, its keys are checked on the
        staged copy (a NULL or repeated key raises ``KeyViolation`` and nothing
        is written), the touched partitions are merged with it into a second
        staging folder, and only those partitions are then overwritten.
        """
        self.ensure()
        batch = batch.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        staging = f"{self.path}_staging_{uuid.uuid4().hex}"
        try:
            self._write(self._laid_out(self._with_partitions(batch)), f"{staging}/batch", "errorifexists")
            staged = self._stored(f"{staging}/batch")
            require_unique_keys(staged, self.keys)
            parts = staged.select(PARTITION, BUCKET).distinct()
            # As literals, the touched years and buckets prune the scan's folders.
            years, buckets = parts.agg(F.collect_set(PARTITION), F.collect_set(BUCKET)).first()
            near = self._stored().where(F.col(PARTITION).isin(years) & F.col(BUCKET).isin(buckets))
            touched = near.join(parts, [PARTITION, BUCKET], "left_semi")
            merged = merge_rows(touched, staged, self.keys + (PARTITION, BUCKET))
            self._write(self._laid_out(merged), f"{staging}/merged", "errorifexists")
        except BaseException:
            remove_own_path(self.spark, staging)
            raise
        self._write(self._stored(f"{staging}/merged"), self.path, "overwrite")
        remove_own_path(self.spark, staging)
        return self.read()
