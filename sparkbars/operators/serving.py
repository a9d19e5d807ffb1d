"""Serving views a dashboard reads: latest snapshots, history and pickers.

Returns are always derived over each series' full history before any filter,
so a latest-date filter never changes a return.  "Latest" means the table-wide
greatest date; ``market_snapshot`` uses each instrument's own latest row so
that an instrument that missed the last day does not drop out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.operators.returns import with_returns
from sparkbars.operators.series import TIEBREAK, clean_close, ratio_change, series_window, simple_return

FEATURE_COLUMNS = ("rsi_14", "momentum_10d", "vol_21d")


def latest_date(prices: DataFrame) -> DataFrame:
    """max_date: the greatest non-NULL date, weekend rows included."""
    return prices.agg(F.max("date").alias("max_date"))


def _on_latest_date(df: DataFrame, source: DataFrame) -> DataFrame:
    """Rows of df dated on source's greatest date (an uncorrelated scalar subquery)."""
    return df.where(F.col("date") == source.agg(F.max("date")).scalar())


def _series_order(df: DataFrame) -> F.Column:
    """A struct that sorts rows like the series window (date, then values, NULLs last)."""
    parts = [F.col("date")]
    for c in TIEBREAK:
        if c in df.columns:
            parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def latest_prices(prices: DataFrame, key: str = "symbol") -> DataFrame:
    """date, ticker, close, ret_1d on the table-wide latest date; a stored return is kept.

    A return needs only the row before it, so the window runs over the latest
    day's rows plus each instrument's last earlier row (found with a
    map-side-combined ``max_by``), not over the whole history.  The result is
    the same as deriving returns over the full history and then filtering.
    """
    df = prices.withColumn("close", clean_close(F.col("close")))
    latest = prices.agg(F.max("date")).scalar()
    if "ret_1d" in df.columns:
        return df.where(F.col("date") == latest).select(
            "date", F.col(key).alias("ticker"), "close", clean_close(F.col("ret_1d")).alias("ret_1d"))
    cols = [c for c in df.columns]
    today = df.where(F.col("date") == latest)
    earlier = (
        df.where(F.col("date") < latest)
        .groupBy(key)
        .agg(F.max_by(F.struct(*[c for c in cols if c != key]), _series_order(df)).alias("_last"))
        .select(key, "_last.*")
        .select(*cols)
    )
    small = today.withColumn("_today", F.lit(True)).unionByName(earlier.withColumn("_today", F.lit(False)))
    w = series_window(small, key)
    out = small.withColumn("ret_1d", simple_return(F.col("close"), w)).where(F.col("_today"))
    return out.select("date", F.col(key).alias("ticker"), "close", "ret_1d")


def latest_features(features: DataFrame) -> DataFrame:
    """Feature rows on the feature table's own latest date."""
    out = features.select("date", "ticker", *FEATURE_COLUMNS)
    return _on_latest_date(out, features)


def price_history(prices: DataFrame, features: DataFrame, key: str = "symbol") -> DataFrame:
    """Every price row with its return, stored or derived, and the same day's stored features (left join)."""
    if "ret_1d" in prices.columns:
        known = prices.withColumns({c: clean_close(F.col(c)) for c in ("close", "ret_1d")})
    else:
        known = with_returns(prices, key)
    df = known.select("date", F.col(key).alias("ticker"), "close", "ret_1d")
    feats = features.select("date", "ticker", *FEATURE_COLUMNS)
    return df.join(feats, ["date", "ticker"], "left").select("date", "ticker", "close", "ret_1d", *FEATURE_COLUMNS)


def ticker_series(prices: DataFrame, features: DataFrame, ticker: str | Column, key: str = "symbol") -> DataFrame:
    """One instrument's dated close, return and features, ordered by date.

    ``ticker`` is a name, or a column that holds one for the whole table.  Both tables are cut to it
    first, so that no step counts, sorts or shuffles the rows of other instruments.
    """
    name = ticker if isinstance(ticker, Column) else F.lit(ticker)
    hist = price_history(prices.where(F.col(key) == name), features.where(F.col("ticker") == name), key)
    return hist.select("date", "close", "ret_1d", *FEATURE_COLUMNS).orderBy(F.col("date").asc_nulls_last())


def ticker_list(prices: DataFrame, key: str = "symbol") -> DataFrame:
    """Distinct non-NULL instruments, sorted."""
    return prices.where(F.col(key).isNotNull()).select(F.col(key).alias("ticker")).distinct().orderBy("ticker")


def market_snapshot(prices: DataFrame, features: DataFrame, key: str = "symbol") -> DataFrame:
    """One row per instrument: its own latest price and return, and its latest features.

    A return needs two rows, so each task keeps the last two of an instrument, and only those are
    shuffled.  Features are reduced by a map-side-combined ``max_by``, so the join is
    instrument-to-instrument.
    """
    dated = prices.where(F.col(key).isNotNull() & F.col("date").isNotNull()).withColumn("close", clean_close(F.col("close")))
    ties = [F.col(c).desc_nulls_first() for c in TIEBREAK if c in dated.columns]
    newest_first = Window.partitionBy(key).orderBy(F.desc("date"), *ties)
    two = dated.withColumn("_place", F.row_number().over(newest_first)).where("_place <= 2")
    derived = ratio_change(F.max_by("close", -F.col("_place")), F.max(F.when(F.col("_place") == 2, F.col("close"))))
    stored = F.max_by(clean_close(F.col("ret_1d")), -F.col("_place")) if "ret_1d" in dated.columns else derived
    last_price = two.groupBy(F.col(key).alias("ticker")).agg(
        F.struct(F.max("date").alias("date"), F.max_by("close", -F.col("_place")).alias("close"), stored.alias("ret_1d")).alias("p"))
    last_feat = (
        features.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
        .groupBy("ticker")
        .agg(F.max_by(F.struct("date", *FEATURE_COLUMNS), F.col("date")).alias("f"))
    )
    return last_price.join(last_feat, "ticker", "left").select(
        "ticker",
        F.col("p.date").alias("price_date"),
        F.col("p.close").alias("close"),
        F.col("p.ret_1d").alias("ret_1d"),
        F.col("f.date").alias("feature_date"),
        *[F.col(f"f.{c}").alias(c) for c in FEATURE_COLUMNS],
    )


def features_recent(features: DataFrame, k: int = 10) -> DataFrame:
    """The k newest feature rows, date descending then ticker."""
    return features.select("date", "ticker", *FEATURE_COLUMNS).orderBy(F.desc("date"), F.asc("ticker")).limit(k)


def prices_preview(facts: DataFrame, k: int = 5) -> DataFrame:
    """The first k fact rows by symbol then date (NULLs last)."""
    return facts.orderBy(F.col("symbol").asc_nulls_last(), F.col("date").asc_nulls_last()).limit(k)


def first_returns(prices: DataFrame, k: int = 5) -> DataFrame:
    """The first k rows of a price table by symbol then date, with their returns.

    The row before each of them in its series is among them as well, so returns are derived after the
    cut and the table is neither shuffled nor sorted as a whole.
    """
    known = prices.withColumn("close", clean_close(F.col("close")))
    order = [F.col(c).asc_nulls_last() for c in ("symbol", "date", *TIEBREAK) if c in known.columns]
    first = known.orderBy(*order).limit(k)
    return first.withColumn("ret_1d", simple_return(F.col("close"), series_window(first))).select(
        "symbol", "date", "close", "volume", "ret_1d").orderBy(*order[:3])
