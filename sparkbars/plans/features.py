"""Feature jobs: full build, incremental build and reconciliation.

Features are computed from the price table with one row kept per (symbol,
date) key, then upserted into the keyed feature table: a computed row
replaces all three values of a matching key, new keys are inserted and stored
rows without a computed match stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.operators.features import features_daily
from sparkbars.operators.series import clean_close
from sparkbars.operators.serving import FEATURE_COLUMNS, features_recent
from sparkbars.operators.upsert import merge_rows
from sparkbars.plans.dashboard import DashboardViews, publish_dashboard, refresh_dashboard
from sparkbars.session import written
from sparkbars.sources.store import KeyedTable
from sparkbars.sources.tables import canonical_prices

CHANGE_TOLERANCE = 1e-6


def usable_rows(prices: DataFrame, key: str = "symbol") -> DataFrame:
    """Price rows that can carry a feature key: non-NULL date and instrument."""
    return prices.where(F.col("date").isNotNull() & F.col(key).isNotNull())


def computed_features(prices: DataFrame, key: str | None = None) -> DataFrame:
    """Features over one row per (instrument, date) of any price table.

    The table is first projected to ``date, ticker, close[, ret_1d]``: the
    instrument is the first of ``ticker, symbol, Ticker, SYMBOL`` (one series
    called UNKNOWN when there is none), the close is ``close`` or ``Close``,
    and a stored return is used for volatility when the table has one.  Of
    repeated rows the one with the smallest close survives, a deterministic
    choice, so a re-executed task keeps the same row.
    """
    canon = canonical_prices(prices)
    canon = canon.where(F.col("date").isNotNull() & F.col("ticker").isNotNull())
    ret_col = "ret_1d" if "ret_1d" in canon.columns else None
    return features_daily(canon, "ticker", ret_col=ret_col, dedupe=True)


def feature_build(prices: DataFrame, stored: DataFrame) -> DataFrame:
    """The feature table after upserting freshly computed features (no write)."""
    batch = computed_features(prices)
    return merge_rows(stored.select(*batch.columns), batch)


def run_feature_build(prices: DataFrame, table: KeyedTable) -> tuple[DataFrame, DataFrame]:
    """Compute, upsert into the stored table, and report the ten newest rows."""
    batch = computed_features(prices)
    result = table.upsert(batch)
    return result, features_recent(result, 10)


def features_incremental(prices: DataFrame, stored: DataFrame, key: str = "symbol", dedupe: bool = False) -> DataFrame:
    """Features only for price dates after the stored table's last date.

    The windows still run over each series' full history; the date filter is
    applied after them (Catalyst keeps a filter on a non-partition column
    above the window).
    """
    d0 = F.coalesce(stored.agg(F.max("date")).scalar(), F.lit("0001-01-01").cast("date"))
    feats = features_daily(prices.where(F.col("date").isNotNull()), key, dedupe=dedupe)
    return feats.where(F.col("date") > d0)


def run_features_incremental(prices: DataFrame, table: KeyedTable, rows_path: str, key: str = "symbol") -> DataFrame:
    """Compute the rows after the stored table's last date, write them to the new
    folder ``rows_path`` and upsert them; returns the written rows.

    Rows without a key are only written; of repeated keys one row is upserted.
    """
    table.ensure()
    d0 = table.read().agg(F.max("date")).first()[0]
    since = prices.sparkSession.createDataFrame([(d0,)], "date date")
    new_rows = written(features_incremental(prices, since, key), rows_path)
    table.upsert(usable_rows(new_rows, "ticker").dropDuplicates(["date", "ticker"]))
    return new_rows


def keyed_copy(stored: DataFrame, path: str) -> KeyedTable:
    """The stored features as a keyed table in a new folder.

    A refresh works on this copy, so readers of the stored table see it whole
    until they are pointed to the refreshed one.
    """
    return KeyedTable(stored.sparkSession, path).fill(stored)


def refresh_from_facts(facts: DataFrame, table: KeyedTable, views_dir: str) -> DashboardViews:
    """Upsert features computed from the fact table's stored returns, then publish the serving views."""
    result, _ = run_feature_build(facts, table)
    return publish_dashboard(refresh_dashboard(facts, result), views_dir)


def index_features(prices: DataFrame) -> DataFrame:
    """Features of the mean close of each date, an index without a ticker, as one series named UNKNOWN.

    The mean is taken before the series is formed, so that one series has no
    more rows than there are dates.
    """
    index = prices.groupBy("date").agg(F.avg(clean_close(F.col("close"))).alias("close"))
    return features_daily(canonical_prices(index), "ticker")


def _differs(a: F.Column, b: F.Column) -> F.Column:
    a, b = clean_close(a), clean_close(b)
    both = a.isNotNull() & b.isNotNull()
    one = a.isNull() != b.isNull()
    scale = F.greatest(F.abs(a), F.abs(b))
    return one | (both & (F.abs(a - b) > F.lit(CHANGE_TOLERANCE) * scale))


def feature_reconcile(prices: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys in both the stored and a fresh computation, with both values and a change flag."""
    new = computed_features(prices)
    s = stored.select("date", "ticker", *[F.col(c).alias(f"stored_{c}") for c in FEATURE_COLUMNS])
    n = new.select("date", "ticker", *[F.col(c).alias(f"new_{c}") for c in FEATURE_COLUMNS])
    joined = s.join(n, ["date", "ticker"])
    changed = F.lit(False)
    for c in FEATURE_COLUMNS:
        changed = changed | _differs(F.col(f"stored_{c}"), F.col(f"new_{c}"))
    cols = []
    for c in FEATURE_COLUMNS:
        cols += [f"stored_{c}", f"new_{c}"]
    return joined.select("date", "ticker", *cols, changed.alias("changed"))


def feature_history_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per ticker and month: feature rows common to two versions of the table, those changed, added and removed.

    (date, ticker) is unique in each version.  A value changed when it is
    missing on one side only, or differs by more than the tolerance of
    ``feature_reconcile``.  Exchanging the versions exchanges added and removed.
    """
    old = before.select("date", "ticker", F.struct(*FEATURE_COLUMNS).alias("old"))
    new = after.select("date", "ticker", F.struct(*FEATURE_COLUMNS).alias("new"))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    changed = F.lit(False)
    for c in FEATURE_COLUMNS:
        changed = changed | _differs(F.col(f"old.{c}"), F.col(f"new.{c}"))
    return old.join(new, ["date", "ticker"], "full").groupBy(
        "ticker", F.trunc("date", "month").alias("month")
    ).agg(
        F.count_if(both).alias("common_rows"),
        F.count_if(both & changed).alias("changed_rows"),
        F.count_if(F.col("old").isNull()).alias("added_rows"),
        F.count_if(F.col("new").isNull()).alias("removed_rows"),
    )
