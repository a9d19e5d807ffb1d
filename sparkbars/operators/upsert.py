"""Keyed upsert of feature rows: update matched keys, insert new ones, delete nothing.

Parquet tables have no MERGE, so the merge is a left-anti join of the target
against the batch keys plus a union with the batch.  A matched key takes all
of the batch's values, NULLs included.  Applying the same batch twice gives
the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_KEY = ("date", "ticker")


class KeyViolation(ValueError):
    """A batch holds a NULL or repeated key and must not be written."""


def key_violations(batch: DataFrame, keys: tuple[str, ...] = FEATURE_KEY) -> DataFrame:
    """Keys of the batch that are NULL in any part or occur more than once."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counts = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(any_null | (F.col("n") > 1))


def require_unique_keys(batch: DataFrame, keys: tuple[str, ...] = FEATURE_KEY) -> None:
    """Raise ``KeyViolation`` when a key is NULL or repeated (reads one offending row at most)."""
    bad = key_violations(batch, keys).head(1)
    if bad:
        raise KeyViolation(f"batch key {tuple(bad[0][k] for k in keys)} is NULL or repeated")


def merge_rows(target: DataFrame, batch: DataFrame, keys: tuple[str, ...] = FEATURE_KEY) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row."""
    columns = target.columns
    kept = target.join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(batch.select(*columns))


def upsert(target: DataFrame, batch: DataFrame, keys: tuple[str, ...] = FEATURE_KEY, check: bool = True) -> DataFrame:
    """Check the batch keys, then merge the batch into the target."""
    if check:
        require_unique_keys(batch, keys)
    return merge_rows(target, batch, keys)
