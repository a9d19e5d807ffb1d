"""Each ticker's latest bar, kept current as snapshot files land.

A micro-batch is merged with the stored bars: the newest of its lines takes a symbol's place if it
ranks above the stored one, so a batch reads its own lines and one stored row per symbol.

A file that lands again replaces its earlier version, whose lines no longer count.  If a stored
bar came from that version and the new one has nothing as recent, the bar is lost, and
only then is the stored history read again, for the symbols concerned.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkbars.sources.snapshots import run_date
from sparkbars.sources.store import path_exists
from sparkbars.streaming.lines import LineStore, write_batch_partition

LATEST_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)
# Of two lines of a symbol, the one that is greater in these columns, in order, holds its latest bar.
RANK_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)
RANK = RANK_SCHEMA.fieldNames()
STATE = [*RANK, *[c for c in LATEST_SCHEMA.fieldNames() if c not in ("symbol", "date")]]
# The schema is given on reading: a batch without changes writes no file.
UPDATE_SCHEMA = T.StructType([*LATEST_SCHEMA.fields, *RANK_SCHEMA.fields[1:], T.StructField("batch_id", T.LongType())])
# Every so many batches the whole table is written, so that no batch reads more updates than that.
BATCHES_PER_FULL_COPY = 50


def newest_lines(lines: DataFrame) -> DataFrame:
    """Per symbol the line that holds its latest bar, with the columns that rank it.

    It has the greatest date; of a date's lines it comes from the file with the latest run date, then
    the later landing, the greater file name and the greater line.
    """
    rows = lines.where(F.col("date").isNotNull() & F.col("symbol").isNotNull())
    ranked = rows.withColumn("run_date", run_date(F.col("file_name")))
    return ranked.groupBy("symbol").agg(F.max(F.struct(*STATE)).alias("v")).select("symbol", "v.*")


def latest_bar_per_symbol(lines: DataFrame) -> DataFrame:
    """From typed current lines: per symbol its greatest date and that day's chosen bar."""
    return newest_lines(lines).select(*LATEST_SCHEMA.fieldNames())


class LatestBars:
    """The per-symbol latest-bar table, kept as an append-only log of updates.

    Each micro-batch writes, into its own ``batch_id`` partition, one row per symbol whose latest
    bar it changes, or a row with NULL date when the symbol no longer has a current line.  The
    table is the newest update per symbol.  Nothing is ever overwritten outside the batch's own
    partition, so a replayed batch is harmless and a crash never loses other symbols.
    """

    def __init__(self, spark: SparkSession, root: str, batches_per_full_copy: int = BATCHES_PER_FULL_COPY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = LineStore(spark, f"{self.root}/store")
        self.updates_path = f"{self.root}/latest_updates"
        self.batches_per_full_copy = batches_per_full_copy

    def _newest_updates(self, first: int = 0, before: int | None = None) -> DataFrame:
        """The newest update per symbol from the batches ``first`` up to ``before``."""
        if not path_exists(self.spark, self.updates_path):
            return self.spark.createDataFrame([], UPDATE_SCHEMA).drop("batch_id")
        updates = self.spark.read.schema(UPDATE_SCHEMA).parquet(self.updates_path).where(F.col("batch_id") >= first)
        if before is not None:
            updates = updates.where(F.col("batch_id") < before)
        newest = updates.groupBy("symbol").agg(F.max_by(F.struct(*STATE), "batch_id").alias("v"))
        return newest.select("symbol", "v.*")

    def table(self) -> DataFrame:
        return self._newest_updates().where(F.col("date").isNotNull()).select(*LATEST_SCHEMA.fieldNames())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.store.append(batch, batch_id)
        versions = self.store.current_versions()
        version = ["file_name", "landed_at"]
        arrived = newest_lines(self.store.lines_of_batch(batch_id).join(versions, version, "left_semi"))
        every = self.batches_per_full_copy
        stored = self._newest_updates(max(0, batch_id - 1) // every * every, batch_id)

        known = stored.join(versions.withColumn("current", F.lit(True)), version, "left").select(
            "symbol", F.struct(*STATE).alias("old"), F.coalesce("current", F.col("date").isNull()).alias("holds"))
        both = known.join(arrived.select("symbol", F.struct(*STATE).alias("new")), "symbol", "full")
        rank_old, rank_new = (F.struct(*[F.col(f"{side}.{c}") for c in RANK]) for side in ("old", "new"))
        wins = F.col("new").isNotNull() & (F.col("old").isNull() | (rank_new >= rank_old))
        # At most one row per symbol; kept, as the writes below read it more than once.
        merged = both.select("symbol", "old", "new", wins.alias("wins"), (~wins & ~F.col("holds")).alias("lost")).persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            update = merged.where("wins").select("symbol", "new.*")
            if batch_id % every == 0:
                update = update.unionByName(merged.where("not wins and not lost").select("symbol", "old.*"))
            lost = merged.where("lost").select("symbol")
            if not lost.isEmpty():
                history = self.store.current_lines().join(lost, "symbol", "left_semi")
                update = update.unionByName(lost.join(newest_lines(history), "symbol", "left"))
            write_batch_partition(update, self.updates_path, batch_id)
        finally:
            merged.unpersist()

    def start(self, source: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()
