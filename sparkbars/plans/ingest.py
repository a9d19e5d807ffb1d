"""Daily ingest: each loader run's vendor frames to a headed CSV snapshot.

For every run the accepted pulls are normalised to seven-column bars inside
the 120-day window ending on the run date.  The landing folder holds

* ``bars``, ``rejects`` and ``runs``: the accepted bars, the rejected pulls with their reasons and the
  runs taken in, appended by each ingest in a folder of its own.  Of a run that is
  ingested again the latest ingest counts, and readers of earlier ones go on undisturbed;
* ``snapshots``: one CSV file per loader and run date.  Of several runs for one date, the one with
  the greatest ``run_id`` among those with bars owns the file, in whatever order they are ingested.  A run
  with no accepted feed writes none.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkbars.sources.snapshots import read_snapshot_csv, write_snapshot_csv
from sparkbars.sources.vendor import INGEST_COLUMNS, accepted_bars, daily_ingest, feed_rejects

# Order of the bars of one symbol and date in a snapshot: the later line is the newer bar.
LINE_ORDER = ("pull_id", "bar_ts")


@dataclass
class IngestResult:
    bars: DataFrame
    rejects: DataFrame


def ingest_runs(runs: DataFrame, pulls: DataFrame, rows: DataFrame, landing_dir: str | None = None) -> IngestResult:
    """Normalise every run's frames; with ``landing_dir`` also write the bars, the snapshots and the rejects."""
    pulls = pulls.join(runs.select("run_id"), "run_id", "left_semi")
    if not landing_dir:
        return IngestResult(bars=daily_ingest(runs, pulls, rows), rejects=feed_rejects(pulls, rows))
    spark, base = runs.sparkSession, landing_dir.rstrip("/")
    ingest = f"ingest={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    bars, rejects = accepted_bars(runs, pulls, rows), feed_rejects(pulls, rows)
    bars.write.parquet(f"{base}/bars/{ingest}")
    rejects.write.parquet(f"{base}/rejects/{ingest}")
    runs.select("run_id").write.parquet(f"{base}/runs/{ingest}")

    dates = runs.select("loader", "as_of").distinct()
    snapshots = current_bars(spark, base, bars.schema).join(dates, ["loader", "as_of"], "left_semi")
    owned = snapshots.join(snapshot_owners(snapshots), ["loader", "as_of", "run_id"], "left_semi")
    write_snapshot_csv(
        owned.select("loader", F.date_format("as_of", "yyyyMMdd").alias("run_date"), *INGEST_COLUMNS[2:], *LINE_ORDER),
        f"{base}/snapshots", ["loader", "run_date"], LINE_ORDER)
    return IngestResult(
        bars=spark.read.schema(bars.schema).parquet(f"{base}/bars/{ingest}").select(*INGEST_COLUMNS),
        rejects=spark.read.schema(rejects.schema).parquet(f"{base}/rejects/{ingest}"))


def current_bars(spark: SparkSession, landing_dir: str, schema: T.StructType) -> DataFrame:
    """Each run's accepted bars from its latest ingest."""
    ingest = T.StructField("ingest", T.StringType())
    latest = (spark.read.schema(T.StructType([T.StructField("run_id", schema["run_id"].dataType), ingest]))
              .parquet(f"{landing_dir}/runs").groupBy("run_id").agg(F.max("ingest").alias("ingest")))
    stored = spark.read.schema(T.StructType([*schema.fields, ingest])).parquet(f"{landing_dir}/bars")
    return stored.join(latest, ["run_id", "ingest"], "left_semi")


def snapshot_owners(bars: DataFrame) -> DataFrame:
    """The run that owns the snapshot of each loader and run date: loader, as_of, run_id."""
    return bars.groupBy("loader", "as_of").agg(F.max("run_id").alias("run_id"))


def landed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The lines of all written snapshots, each with the run that owns its file."""
    base = landing_dir.rstrip("/")
    lines = read_snapshot_csv(spark, f"{base}/snapshots", ("loader", "run_date"))
    schema = T.StructType().add("run_id", "long").add("loader", "string").add("as_of", "date")
    owners = snapshot_owners(current_bars(spark, base, schema)).select(
        "loader", F.date_format("as_of", "yyyyMMdd").alias("run_date"), "run_id")
    return lines.join(owners, ["loader", "run_date"], "left").drop("loader", "run_date")
