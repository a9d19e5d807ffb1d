"""Session helpers shared by jobs and tests.

Jobs never create their own session on a cluster; they take the caller's.
``ensure_checkpoint_dir`` reads ``spark.checkpoint.dir`` from the session and
only sets one when the cluster names none (as in local tests).
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# splits skewed shuffle partitions at run time; timestamps are read in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Rows of a table that one task sorts; larger tables are dealt into more parts.
ROWS_PER_PART = 500_000


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "sparkbars") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    On a cluster the folder must be named by ``spark.checkpoint.dir`` (shared
    storage every executor can read).  Only a local-mode session without one
    gets a fresh local folder, as in tests.
    """
    existing = checkpoint_dir(spark)
    if existing:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(existing)
        return existing
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; jobs cut lineage there")
    local = tempfile.mkdtemp(prefix="sparkbars-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_folder(spark: SparkSession, name: str) -> str:
    """A new path, unique to this call, in the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt by ``keys`` so that a task's share stays the same however large it is.

    Small tables keep the session's number of shuffle partitions.
    """
    parts = math.ceil(rows / ROWS_PER_PART)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *keys) if parts > usual else df.repartition(*keys)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return the written table."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
