"""Data-quality checks over the price and feature tables.

Hard checks fail the run: a NULL date, ticker or close, a NULL return after a
series' first row, a repeated (date, ticker) key, and data more than three
business days old.  Gap estimates and feature NULLs only inform.  Each check
is one aggregation; only its one-row (or top-k) result reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkbars.functions.calendar import is_weekday, weekday_ordinal, weekdays_between, weekdays_inclusive
from sparkbars.operators.features import frames_of
from sparkbars.operators.panel import DEFAULT_POLICY, SplitPolicy, union_all
from sparkbars.operators.series import clean_close, simple_return

FRESHNESS_LIMIT = 3
TOP_GAPS = 10
FEATURE_NULL_COLUMNS = (("rsi_14", "null_rsi"), ("momentum_10d", "null_mom"), ("vol_21d", "null_vol"))
HARD_CHECKS = ("null_date", "null_ticker", "null_close", "null_ret_1d_excl_first", "n_dupes", "business_days_since_max_date")


def _count_if(cond) -> F.Column:
    """Rows where cond holds; NULL on empty input, like SUM."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def dq_nulls(prices: DataFrame, key: str = "symbol", policy: SplitPolicy = DEFAULT_POLICY) -> DataFrame:
    """null_date, null_ticker, null_close, null_ret_1d_excl_first, null_ret_1d_first_rows.

    A stored ``ret_1d`` is used when present, else the one-day return is derived.
    Without a close column ``null_close`` is NULL.
    """
    stored, has_close = "ret_1d" in prices.columns, "close" in prices.columns
    if not has_close:
        prices = prices.withColumn("close", F.lit(None).cast("double"))
    parts = []
    for frame in frames_of(prices, key, policy):
        ret = clean_close(F.col("ret_1d")) if stored else simple_return(F.col("close"), frame.w)
        df = frame.rows.withColumn("_ret", ret).withColumn("_rn", frame.rn)
        df = df.where(frame.keep) if frame.chunked else df
        parts.append(df.select("date", F.col(key).alias("_key"), F.col("close").alias("_close_ok"), "_ret", "_rn"))
    df = union_all(parts)
    return df.agg(
        _count_if(F.col("date").isNull()).alias("null_date"),
        _count_if(F.col("_key").isNull()).alias("null_ticker"),
        (_count_if(F.col("_close_ok").isNull()) if has_close else F.lit(None).cast("long")).alias("null_close"),
        _count_if((F.col("_rn") > 1) & F.col("_ret").isNull()).alias("null_ret_1d_excl_first"),
        _count_if((F.col("_rn") == 1) & F.col("_ret").isNull()).alias("null_ret_1d_first_rows"),
    )


def dq_nulls_unkeyed(prices: DataFrame) -> DataFrame:
    """NULL counts for a price table with no instrument column."""
    aggs = [_count_if(F.col("date").isNull()).alias("null_date")]
    if "close" in prices.columns:
        aggs.append(_count_if(clean_close(F.col("close")).isNull()).alias("null_close"))
    return prices.agg(*aggs)


def key_counts(prices: DataFrame, key: str = "symbol") -> DataFrame:
    """Rows per (date, key), NULLs alike: the shared input of the key and calendar checks.

    The count is combined map-side, so a hot key costs one partial row per
    task rather than a shuffle of all its rows.
    """
    return prices.groupBy("date", F.col(key).alias("ticker")).agg(F.count(F.lit(1)).alias("n"))


def duplicate_keys_from(counts: DataFrame) -> DataFrame:
    return counts.agg(_count_if(F.col("n") > 1).alias("n_dupes")).select(
        F.coalesce(F.col("n_dupes"), F.lit(0).cast("long")).alias("n_dupes")
    )


def dq_duplicate_keys(prices: DataFrame, key: str = "symbol") -> DataFrame:
    """n_dupes: number of (date, key) pairs, NULLs alike, on more than one row."""
    return duplicate_keys_from(key_counts(prices, key))


def ticker_span(prices: DataFrame, key: str = "symbol") -> DataFrame:
    """ticker, min_d, max_d per instrument (NULL instrument is one group)."""
    return prices.groupBy(F.col(key).alias("ticker")).agg(
        F.min("date").alias("min_d"), F.max("date").alias("max_d")
    )


def weekday_calendar(spark: SparkSession, prices: DataFrame) -> DataFrame:
    """Every Monday-Friday date from the earliest to the latest price date.

    The output size is set by the calendar span, not by the data volume.
    """
    bounds = prices.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("d")
    )
    return days.where(is_weekday(F.col("d")))


def weekday_coverage(prices: DataFrame, key: str = "symbol") -> DataFrame:
    """ticker, have_days: distinct Monday-Friday dates present per instrument."""
    return gaps_from(key_counts(prices, key)).select("ticker", "have_days")


def expected_weekdays(prices: DataFrame, key: str = "symbol") -> DataFrame:
    """ticker, min_d, max_d, expected_days: Monday-Friday days inside each
    instrument's span, both ends included, weekend rows widening the span.

    The count is a closed formula on the span ends, so no calendar is joined:
    the range join of a calendar against every span would grow with the
    number of instruments times their history.
    """
    pairs = key_counts(prices, key).where(F.col("date").isNotNull() & F.col("ticker").isNotNull())
    spans = pairs.groupBy("ticker").agg(F.min("date").alias("min_d"), F.max("date").alias("max_d"))
    return spans.select(
        "ticker", "min_d", "max_d", weekdays_inclusive(F.col("min_d"), F.col("max_d")).alias("expected_days")
    )


def dq_date_gaps(prices: DataFrame, key: str = "symbol") -> DataFrame:
    """ticker, min_d, max_d, have_days, missing_weekdays_estimate per instrument.

    Gaps lie inside each instrument's own span; holidays count as gaps.
    Instruments with only weekend rows, and the NULL instrument, are absent.
    Distinct (key, date) pairs are formed first (combined map-side), so
    repeated rows neither inflate the counts nor the shuffle.
    """
    return gaps_from(key_counts(prices, key))


def gaps_from(counts: DataFrame) -> DataFrame:
    """The per-instrument gap estimate from (date, ticker) pair counts."""
    pairs = counts.where(F.col("date").isNotNull() & F.col("ticker").isNotNull())
    spans = pairs.groupBy("ticker").agg(
        F.min("date").alias("min_d"),
        F.max("date").alias("max_d"),
        _count_if(is_weekday(F.col("date"))).alias("have_days"),
    )
    return spans.where(F.col("have_days") > 0).select(
        "ticker",
        "min_d",
        "max_d",
        "have_days",
        (weekdays_inclusive(F.col("min_d"), F.col("max_d")) - F.col("have_days")).alias("missing_weekdays_estimate"),
    )


def ticker_gap_days(prices: DataFrame, key: str = "symbol") -> DataFrame:
    """ticker, missing_date: every Monday-Friday date inside an instrument's own
    span on which it has no row, for instruments with a weekday row.

    Per instrument the dates listed number exactly its gap estimate, so a
    holiday calendar can be subtracted from them downstream.  Each span is
    expanded into its weekdays and anti-joined with the (ticker, date) pairs
    present; both sides are keyed on (ticker, date) with one row per key, so
    no key is hot, and the output is bounded by the calendar per instrument.
    """
    pairs = (
        key_counts(prices, key)
        .where(F.col("date").isNotNull() & F.col("ticker").isNotNull())
        .select("ticker", "date")
    )
    spans = (
        pairs.groupBy("ticker")
        .agg(F.min("date").alias("min_d"), F.max("date").alias("max_d"), _count_if(is_weekday(F.col("date"))).alias("have"))
        .where(F.col("have") > 0)
    )
    days = spans.select("ticker", F.explode(F.sequence("min_d", "max_d")).alias("date")).where(is_weekday(F.col("date")))
    return days.join(pairs, ["ticker", "date"], "left_anti").select("ticker", F.col("date").alias("missing_date"))


def dq_date_gaps_global(prices: DataFrame) -> DataFrame:
    """The gap estimate for the whole table taken as one series (ticker NULL)."""
    dates = prices.where(F.col("date").isNotNull()).select("date").distinct()
    agg = dates.agg(
        F.min("date").alias("min_d"),
        F.max("date").alias("max_d"),
        _count_if(is_weekday(F.col("date"))).alias("have_days"),
    )
    return agg.select(
        F.lit(None).cast("string").alias("ticker"),
        "min_d",
        "max_d",
        F.coalesce(F.col("have_days"), F.lit(0).cast("long")).alias("have_days"),
        (weekdays_inclusive(F.col("min_d"), F.col("max_d")) - F.coalesce(F.col("have_days"), F.lit(0))).cast("long").alias(
            "missing_weekdays_estimate"
        ),
    )


def dq_worst_gaps(prices: DataFrame, key: str = "symbol", k: int = TOP_GAPS) -> DataFrame:
    """The k instruments with the most missing weekdays, ties by ticker."""
    return dq_date_gaps(prices, key).orderBy(F.desc("missing_weekdays_estimate"), F.asc("ticker")).limit(k)


def dq_feature_nulls(features: DataFrame) -> DataFrame:
    """NULL count of each feature column present, warm-up rows included."""
    aggs = [_count_if(F.col(c).isNull()).alias(out) for c, out in FEATURE_NULL_COLUMNS if c in features.columns]
    if not aggs:
        return features.sparkSession.createDataFrame([], T.StructType([]))
    return features.agg(*aggs)


def dq_freshness(prices: DataFrame, as_of: str) -> DataFrame:
    """max_date, business_days_since_max_date, passed (at most three weekdays)."""
    return freshness_from(prices, as_of)


def freshness_from(prices_or_counts: DataFrame, as_of: str) -> DataFrame:
    latest = prices_or_counts.agg(F.max("date").alias("max_date"))
    days = weekdays_between(F.col("max_date"), F.lit(as_of).cast("date"))
    return latest.select(
        "max_date",
        days.alias("business_days_since_max_date"),
        F.coalesce(days <= FRESHNESS_LIMIT, F.lit(False)).alias("passed"),
    )


def ticker_freshness(prices: DataFrame, as_of: str, key: str = "symbol") -> DataFrame:
    """Per instrument: its own latest date and how many weekdays it is stale."""
    per = prices.where(F.col(key).isNotNull() & F.col("date").isNotNull()).groupBy(F.col(key).alias("ticker")).agg(
        F.max("date").alias("max_date")
    )
    days = weekdays_between(F.col("max_date"), F.lit(as_of).cast("date"))
    return per.select("ticker", "max_date", days.alias("business_days_stale"), (days > FRESHNESS_LIMIT).alias("stale"))


def as_check_rows(one_row: DataFrame) -> DataFrame:
    """Turn a one-row table of counts into (check, value) rows."""
    cols = one_row.columns
    return one_row.select(*[F.col(c).cast("long").alias(c) for c in cols]).unpivot(
        [], cols, "check", "value"
    )


def hard_check_rows(prices: DataFrame, as_of: str, key: str = "symbol") -> DataFrame:
    """(check, value) for every hard check: NULL counts, repeated keys and staleness."""
    counts = key_counts(prices, key)
    nulls = dq_nulls(prices, key).drop("null_ret_1d_first_rows")
    dupes = duplicate_keys_from(counts)
    fresh = freshness_from(counts, as_of).select("business_days_since_max_date")
    return as_check_rows(nulls).unionByName(as_check_rows(dupes)).unionByName(as_check_rows(fresh))


def check_passes(check: F.Column, value: F.Column) -> F.Column:
    """A hard check passes at 0 (staleness: at most three); a NULL value fails."""
    limit = F.when(check == "business_days_since_max_date", F.lit(FRESHNESS_LIMIT)).otherwise(F.lit(0))
    return F.coalesce(value <= limit, F.lit(False))


def dq_verdict(prices: DataFrame, as_of: str, key: str = "symbol") -> DataFrame:
    """passed and the comma-joined names of the failing hard checks, in check order."""
    rows = hard_check_rows(prices, as_of, key).withColumn("ok", check_passes(F.col("check"), F.col("value")))
    order = F.array_position(F.array(*[F.lit(c) for c in HARD_CHECKS]), F.col("check"))
    failing = F.sort_array(F.collect_list(F.when(~F.col("ok"), F.struct(order.alias("i"), F.col("check").alias("c")))))
    return rows.agg(failing.alias("f")).select(
        (F.size("f") == 0).alias("passed"), F.array_join(F.col("f.c"), ",").alias("failed_checks")
    )


def feature_freshness(prices: DataFrame, features: DataFrame, key: str = "symbol", limit: int = FRESHNESS_LIMIT) -> DataFrame:
    """Per priced instrument: its latest price date, its latest feature date and how many
    weekdays the features trail the prices; stale beyond ``limit`` or without features.

    Both sides shrink to one row per instrument (combined map-side) before the join.
    """
    priced = prices.where(F.col(key).isNotNull() & F.col("date").isNotNull()).groupBy(
        F.col(key).alias("ticker")
    ).agg(F.max("date").alias("price_date"))
    featured = features.where(F.col("ticker").isNotNull() & F.col("date").isNotNull()).groupBy("ticker").agg(
        F.max("date").alias("feature_date")
    )
    joined = priced.join(featured, "ticker", "left")
    trailing = weekday_ordinal(F.col("price_date")) - weekday_ordinal(F.col("feature_date"))
    behind = F.when(F.col("feature_date").isNotNull(), F.greatest(trailing, F.lit(0).cast("long")))
    return joined.select(
        "ticker",
        "price_date",
        "feature_date",
        behind.alias("weekdays_behind"),
        F.coalesce(behind > limit, F.lit(True)).alias("stale"),
    )
