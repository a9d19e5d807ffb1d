"""Incremental snapshot loading as files land.

Landed line files are read as a stream in arrival order; each micro-batch is
validated, typed into the line store and quarantined where a cell fails.  A
later landing of the same file name replaces the earlier version in the raw
table view, even when the earlier one arrived first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sparkbars.streaming.lines import LINE_SCHEMA, LineStore


def line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Landed line files (Parquet) as a stream, oldest files first."""
    return spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def start_snapshot_ingest(
    source: DataFrame, store: LineStore, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the loader; progress lives in ``checkpoint`` so a restart resumes."""
    writer = source.writeStream.foreachBatch(store.append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_snapshot_ingest(spark: SparkSession, landing: str, store_root: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Process everything landed so far and return the raw price table."""
    store = LineStore(spark, store_root)
    query = start_snapshot_ingest(line_stream(spark, landing, files_per_batch), store, checkpoint)
    query.awaitTermination()
    return store.raw_table()
