"""Intermediate tables in the session's shared checkpoint folder.

A table written here cuts the lineage: a lost executor costs only the tasks
that read it, never the stages before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sparkbars.session import ensure_checkpoint_dir
from sparkbars.sources.store import remove_own_path


# Texts are long, so no more rows than this go to a Python worker at once.  That bounds the memory of the
# worker and of the buffers on the way, which would otherwise hold thousands of texts for every task.
TEXTS_AT_ONCE = 500
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path, unique to this call, in the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the written table."""
    return _saved(df, scratch_path(df.sparkSession, name))


@contextmanager
def passing(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """``saved`` for tables that nothing reads after the block; they are removed at its end."""
    paths = []

    def save(df: DataFrame, name: str) -> DataFrame:
        paths.append(scratch_path(spark, name))
        return _saved(df, paths[-1])

    try:
        yield save
    finally:
        for path in paths:
            remove_own_path(spark, path)


def _saved(df: DataFrame, path: str) -> DataFrame:
    conf = df.sparkSession.conf
    usual = conf.get(_BATCH_SETTING)
    # Zero or less stands for no bound.
    conf.set(_BATCH_SETTING, str(min(int(usual), TEXTS_AT_ONCE) if int(usual) > 0 else TEXTS_AT_ONCE))
    try:
        df.write.parquet(path)
    finally:
        conf.set(_BATCH_SETTING, usual)
    return df.sparkSession.read.schema(df.schema).parquet(path)
