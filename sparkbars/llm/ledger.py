"""A stored table of results per content digest, filled only with what it lacks.

Work that depends on a text alone (counting its tokens, scanning it) is done
once per distinct text and version of the method, however many rows, paths or
runs carry that text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class ContentLedger:
    """Results keyed by (version, digest) in a Parquet folder; one writer at a time.

    ``result`` is the DDL of the result columns.  The folder is created when it
    does not exist.  Digests are SHA-256, so two texts never share a key.
    """

    def __init__(self, spark: SparkSession, path: str, result: str):
        self.spark, self.path = spark, path
        self.schema = f"version string, digest string, {result}"
        spark.createDataFrame([], self.schema).write.mode("ignore").parquet(path)

    def rows(self, version: str) -> DataFrame:
        """Stored results of one version: digest and the result columns."""
        stored = self.spark.read.schema(self.schema).parquet(self.path)
        return stored.where(F.col("version") == version).drop("version")

    def fill(self, texts: DataFrame, version: str, compute: Callable[[Column], dict[str, Column]]) -> DataFrame:
        """Compute and append the results that ``texts`` (digest, text) lacks; return ``rows(version)``.

        Copies are dropped before the shuffle as well as after it, so a text
        that a third of all rows carry reaches no task more than once per
        input partition.
        """
        missing = texts.join(self.rows(version), "digest", "left_anti").dropDuplicates(["digest"])
        results = missing.select(F.lit(version).alias("version"), "digest",
                                 *(column.alias(name) for name, column in compute(F.col("text")).items()))
        results.write.mode("append").parquet(self.path)
        return self.rows(version)
