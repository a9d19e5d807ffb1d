"""A store of landed snapshot lines, appended micro-batch by micro-batch.

Three Parquet folders under one root:
  lines/       typed lines with file_name, landed_at and line_no; a line with a
               cell that fails the typed load also has the cell and its column,
               and drops out of every view
  quarantine/  the failing lines alone
  versions/    one row per landed file version: file_name, landed_at and the
               symbols on its valid lines
Each is partitioned by ``batch_id``; line files are sorted by symbol, so a
read for a few symbols skips most row groups by their statistics.  The current version of a file is its
latest landing, read from the small ``versions`` folder; the lines of a
superseded version stay stored but drop out of every current view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkbars.functions.cells import first_failing_column, typed_cells
from sparkbars.sources.snapshots import CELLS
from sparkbars.sources.store import path_exists
from sparkbars.sources.tables import RAW_PRICE_SCHEMA

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        *[T.StructField(c, T.StringType()) for c in CELLS],
    ]
)

FAILURE = ("column", "cell")
STORED_SCHEMA = T.StructType([*LINE_SCHEMA.fields[:3], *RAW_PRICE_SCHEMA.fields, *(T.StructField(c, T.StringType()) for c in FAILURE),
                              T.StructField("batch_id", T.LongType())])


def write_batch_partition(df: DataFrame, path: str, batch_id: int, sort_by: tuple[str, ...] = ()) -> None:
    """Write (or rewrite, on replay) the partition of one micro-batch.

    Its folder is named here, as dealing the rows by ``batch_id`` would sort all of them once more.
    """
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


class LineStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lines_path = f"{self.root}/lines"
        self.quarantine_path = f"{self.root}/quarantine"
        self.versions_path = f"{self.root}/versions"

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Type and store one micro-batch of raw lines.

        The batch is read and checked once, and never held: what a large batch fills beyond memory would be
        written and read once more.  Its failing lines and its versions come from what was stored.
        """
        place = ["file_name", "landed_at", "line_no"]
        checked = batch.select(*LINE_SCHEMA.fieldNames()).withColumn("_bad", first_failing_column())
        cell = F.coalesce(*[F.when(F.col("_bad") == name, F.col(name)) for name in CELLS])
        typed = checked.select(*place, *typed_cells(), F.col("_bad").alias("column"), cell.alias("cell"))
        write_batch_partition(typed, self.lines_path, batch_id, ("symbol", "date"))

        stored = self._stored().where(F.col("batch_id") == batch_id)
        write_batch_partition(stored.where(F.col("column").isNotNull()).select(*place, *FAILURE), self.quarantine_path, batch_id)
        symbol = F.when(F.col("column").isNull(), F.upper("symbol"))
        versions = stored.groupBy("file_name", "landed_at").agg(F.array_sort(F.collect_set(symbol)).alias("symbols"))
        write_batch_partition(versions, self.versions_path, batch_id)

    def exists(self) -> bool:
        return path_exists(self.spark, self.versions_path)

    def current_versions(self) -> DataFrame:
        versions = self.spark.read.parquet(self.versions_path)
        return versions.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))

    def _stored(self) -> DataFrame:
        # The schema is given, so a store without any line yet reads as empty.
        return self.spark.read.schema(STORED_SCHEMA).parquet(self.lines_path)

    def lines(self) -> DataFrame:
        """Valid typed lines of all file versions, with the batch that stored them."""
        return self._stored().where(F.col("column").isNull()).drop(*FAILURE)

    def lines_of_batch(self, batch_id: int) -> DataFrame:
        """Typed valid lines that one micro-batch stored (its own partition)."""
        return self.lines().where(F.col("batch_id") == batch_id)

    def current_lines(self) -> DataFrame:
        """Typed valid lines of current file versions."""
        return self.lines().drop("batch_id").join(self.current_versions(), ["file_name", "landed_at"], "left_semi")

    def raw_table(self) -> DataFrame:
        """The raw price table: file_name, line_no and the typed cells of current lines."""
        return self.current_lines().select("file_name", "line_no", "date", "open", "high", "low", "close", "volume", "symbol")
