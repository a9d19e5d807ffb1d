"""Keeping the feature table current as price rows arrive.

Each micro-batch of price rows is stored in its own ``batch_id`` partition.  The series it touches
are then computed over all of their stored rows, and the features from each series' earliest
arrived date on are upserted into the keyed feature table.  A batch of new days thus rewrites only the
newest partitions of its instruments, while a late row also updates the later rows whose windows
include it.  The final table equals a full build over all rows, whatever the arrival order.
Replaying a batch rewrites the same partition and upserts the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkbars.plans.features import computed_features
from sparkbars.sources.store import KeyedTable, path_exists
from sparkbars.sources.tables import FEATURE_SCHEMA
from sparkbars.streaming.lines import write_batch_partition

PRICE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("symbol", T.StringType()),
    ]
)


STORED_SCHEMA = T.StructType(PRICE_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])


def price_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(PRICE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


class FeatureStreamUpsert:
    def __init__(self, spark: SparkSession, price_store: str, table: KeyedTable):
        self.spark = spark
        self.price_store = price_store.rstrip("/")
        self.table = table

    def prices(self) -> DataFrame:
        """Every stored price row, with the batch that brought it."""
        return self.spark.read.schema(STORED_SCHEMA).parquet(self.price_store)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*PRICE_SCHEMA.fieldNames())
        write_batch_partition(batch, self.price_store, batch_id, ("symbol", "date"))
        if not path_exists(self.spark, self.price_store):
            return
        # Read back from the batch's own stored partition, not the landed files again.
        arrived = self.prices().where(
            (F.col("batch_id") == batch_id) & F.col("symbol").isNotNull() & F.col("date").isNotNull())
        touched = arrived.groupBy("symbol").agg(F.min("date").alias("since"))
        if touched.isEmpty():
            return
        series = self.prices().drop("batch_id").join(touched, "symbol", "left_semi")
        # A row never changes the features of earlier dates, so those stay as they are stored.
        changed = computed_features(series).join(touched.withColumnRenamed("symbol", "ticker"), "ticker").where(
            F.col("date") >= F.col("since"))
        self.table.upsert(changed.select(*FEATURE_SCHEMA.fieldNames()))

    def start(self, source: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        self.table.ensure()
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()
