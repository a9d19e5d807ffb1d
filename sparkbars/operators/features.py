"""Per-instrument indicators: RSI, momentum and rolling volatility.

Definitions (rows are counted within a series, see ``series``):
  gain, loss     the row-to-row close change split into its non-negative parts
  mean_gain_14   mean gain of the last 14 rows, only when all 14 are known
  ewm_gain_14    recursive exponential mean of gain, alpha = 1/14, starting at
                 the first known gain and reported once 14 gains were seen
  rsi_14         100 - 100 / (1 + G / L) with G the 14-row mean gain, or the
                 exponential mean where the simple one is missing, and L the
                 same for loss; NULL when L is 0, so a series that never falls
                 has no RSI
  momentum_10d   close / close 10 rows earlier - 1
  vol_21d        sample standard deviation of the last 21 returns, all known;
                 returns carry the last known close forward

All of them are native window expressions over one shared window, so the whole
feature set costs one shuffle and one sort.  Without a missing gain inside the last
14 rows the simple mean always exists and the exponential one is never consulted, so only
series with a missing close compute it (``ewm``).  Hot series are evaluated
in chunks (``panel``) with the same expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.operators.ewm import with_ewm
from sparkbars.operators.panel import DEFAULT_POLICY, SeriesFrame, SplitPolicy, split_frames, union_all
from sparkbars.operators.series import clean_close, full_rows_mean, full_rows_stddev, ratio_change

RSI_PERIOD = 14
MOMENTUM_LOOKBACK = 10
VOL_WINDOW = 21
ALPHA = 1.0 / RSI_PERIOD


def frames_of(bars: DataFrame, key: str, policy: SplitPolicy = DEFAULT_POLICY, dedupe: bool = False,
              heat: DataFrame | None = None) -> list[SeriesFrame]:
    return split_frames(bars.withColumn("close", clean_close(F.col("close"))), key, policy, dedupe, heat)


def gains(frame: SeriesFrame) -> tuple[Column, Column, Column]:
    delta = F.col("close") - F.lag("close", 1).over(frame.w)
    gain = F.when(delta.isNotNull(), F.greatest(delta, F.lit(0.0)))
    loss = F.when(delta.isNotNull(), F.greatest(-delta, F.lit(0.0)))
    return delta, gain, loss


def carried_close(frame: SeriesFrame) -> Column:
    """The row's close, or the last known close before it (carried across chunks)."""
    running = frame.w.rowsBetween(Window.unboundedPreceding, 0)
    return F.coalesce(F.last("close", ignorenulls=True).over(running), frame.carry_close)


def carried_return(frame: SeriesFrame, df: DataFrame) -> tuple[DataFrame, Column]:
    df = df.withColumn("_cf", carried_close(frame))
    return df, ratio_change(F.col("_cf"), F.lag("_cf", 1).over(frame.w))


def _own(frame: SeriesFrame, df: DataFrame) -> DataFrame:
    return df.where(frame.keep) if frame.chunked else df


def _indicator_rows(frame: SeriesFrame, lookback: int, vol_window: int, ret_col: str | None) -> DataFrame:
    """Own rows of one frame with every column that a window of fixed length gives."""
    w = frame.w
    _, gain, loss = gains(frame)
    df = frame.rows.withColumn("gain", gain).withColumn("loss", loss)
    if ret_col is None:
        df, ret = carried_return(frame, df)
        df = df.withColumn("_ret", ret)
    else:
        df = df.withColumn("_ret", F.col(ret_col))
    df = (
        df.withColumn("rn", frame.rn)
        .withColumn("mean_gain", full_rows_mean(F.col("gain"), w, RSI_PERIOD))
        .withColumn("mean_loss", full_rows_mean(F.col("loss"), w, RSI_PERIOD))
        .withColumn("momentum", ratio_change(F.col("close"), F.lag("close", lookback).over(w)))
        .withColumn("vol", full_rows_stddev(F.col("_ret"), w, vol_window))
    )
    return _own(frame, df).select(
        F.col(frame.key).alias("key"), "date", "rn", "gain", "loss", "mean_gain", "mean_loss", "momentum", "vol")


def _rsi_value(g: Column, l: Column) -> Column:
    return F.when(g.isNotNull() & l.isNotNull() & (l != 0), F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / l))


def _with_rsi(frame: SeriesFrame, rows: DataFrame, holes_possible: bool = True) -> DataFrame:
    """key, date, rsi, momentum, vol; where a missing close leaves no simple mean, the exponential one is used."""
    gain, loss = F.col("mean_gain"), F.col("mean_loss")
    if holes_possible:
        rows = with_ewm(rows, ["gain", "loss"], ALPHA, RSI_PERIOD, frame.long_series)
        gain, loss = F.coalesce(gain, "ewm_gain"), F.coalesce(loss, "ewm_loss")
    return rows.select("key", "date", _rsi_value(gain, loss).alias("rsi"), "momentum", "vol")


def _split_by_missing_close(frame: SeriesFrame) -> tuple[SeriesFrame, SeriesFrame]:
    """Whole-series frames for series without and with a missing close.

    Only a series with a missing close can have a hole in its 14-row means, so
    the others never need the exponential fallback.  The flag is an unbounded
    frame over the series window itself, so it shares that window's exchange
    and sort, and each row then goes through the indicator windows once.
    """
    everything = frame.w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    flagged = frame.rows.withColumn("_gappy", F.max(F.col("close").isNull()).over(everything))
    clean = flagged.where(~F.col("_gappy")).drop("_gappy")
    gappy = flagged.where(F.col("_gappy")).drop("_gappy")
    return (
        SeriesFrame(clean, frame.key, frame.w, frame.rn, frame.keep, frame.carry_close, False, frame.long_series),
        SeriesFrame(gappy, frame.key, frame.w, frame.rn, frame.keep, frame.carry_close, False, frame.long_series),
    )


def rolling_mean(bars: DataFrame, key: str = "symbol", n: int = RSI_PERIOD, policy: SplitPolicy = DEFAULT_POLICY) -> DataFrame:
    """symbol, date, mean_gain_<n>: mean gain of the last n rows when all are known."""
    parts = []
    for frame in frames_of(bars, key, policy.covering(n)):
        _, gain, _ = gains(frame)
        df = frame.rows.withColumn("gain", gain)
        df = df.withColumn("_m", full_rows_mean(F.col("gain"), frame.w, n))
        parts.append(_own(frame, df).select(F.col(key).alias("symbol"), "date", F.col("_m").alias(f"mean_gain_{n}")))
    return union_all(parts)


def momentum(bars: DataFrame, key: str = "symbol", lookback: int = MOMENTUM_LOOKBACK, policy: SplitPolicy = DEFAULT_POLICY) -> DataFrame:
    """symbol, date, momentum_<n>d = close / close n rows earlier - 1."""
    parts = []
    for frame in frames_of(bars, key, policy.covering(lookback)):
        value = ratio_change(F.col("close"), F.lag("close", lookback).over(frame.w))
        df = frame.rows.withColumn("_v", value)
        parts.append(_own(frame, df).select(F.col(key).alias("symbol"), "date", F.col("_v").alias(f"momentum_{lookback}d")))
    return union_all(parts)


def volatility(bars: DataFrame, key: str = "symbol", n: int = VOL_WINDOW, policy: SplitPolicy = DEFAULT_POLICY) -> DataFrame:
    """symbol, date, vol_21d: sample stddev of the last n carried-forward returns."""
    parts = []
    for frame in frames_of(bars, key, policy.covering(n)):
        df, ret = carried_return(frame, frame.rows)
        df = df.withColumn("_ret", ret).withColumn("_v", full_rows_stddev(F.col("_ret"), frame.w, n))
        parts.append(_own(frame, df).select(F.col(key).alias("symbol"), "date", F.col("_v").alias("vol_21d")))
    return union_all(parts)


def ewm_mean(bars: DataFrame, key: str = "symbol", period: int = RSI_PERIOD, policy: SplitPolicy = DEFAULT_POLICY) -> DataFrame:
    """symbol, date, ewm_gain_<n>: the exponential mean of gain behind the RSI fallback."""
    parts = []
    for frame in frames_of(bars, key, policy):
        _, gain, _ = gains(frame)
        df = _own(frame, frame.rows.withColumn("gain", gain).withColumn("rn", frame.rn))
        out = with_ewm(df.select(F.col(key).alias("key"), "date", "rn", "gain"), ["gain"], 1.0 / period, period, frame.long_series)
        parts.append(out.select(F.col("key").alias("symbol"), "date", F.col("ewm_gain").alias(f"ewm_gain_{period}")))
    return union_all(parts)


def _features(bars: DataFrame, key: str, lookback: int, vol_window: int, ret_col: str | None,
              policy: SplitPolicy, dedupe: bool) -> DataFrame:
    parts = []
    for frame in frames_of(bars, key, policy.covering(max(lookback, vol_window)), dedupe):
        if frame.chunked:
            parts.append(_with_rsi(frame, _indicator_rows(frame, lookback, vol_window, ret_col)))
            continue
        clean, gappy = _split_by_missing_close(frame)
        parts.append(_with_rsi(clean, _indicator_rows(clean, lookback, vol_window, ret_col), holes_possible=False))
        parts.append(_with_rsi(gappy, _indicator_rows(gappy, lookback, vol_window, ret_col)))
    return union_all(parts)


def rsi(bars: DataFrame, key: str = "symbol", policy: SplitPolicy = DEFAULT_POLICY) -> DataFrame:
    """symbol, date, rsi_14."""
    out = _features(bars, key, MOMENTUM_LOOKBACK, VOL_WINDOW, None, policy, False)
    return out.select(F.col("key").alias("symbol"), "date", F.col("rsi").alias("rsi_14"))


def features_daily(
    prices: DataFrame,
    key: str = "symbol",
    momentum_lookback: int = MOMENTUM_LOOKBACK,
    vol_window: int = VOL_WINDOW,
    ret_col: str | None = None,
    policy: SplitPolicy = DEFAULT_POLICY,
    dedupe: bool = False,
) -> DataFrame:
    """date, ticker, rsi_14, momentum_<n>d, vol_21d: one row per price row, warm-up kept.

    ``ret_col`` names a stored return to use for volatility; without one the
    carried-forward return is derived.  With ``dedupe`` only the first row of
    each (ticker, date) in value order is used.  Later rows never change
    earlier values and series never affect each other.
    """
    out = _features(prices, key, momentum_lookback, vol_window, ret_col, policy, dedupe)
    return out.select(
        "date",
        F.col("key").alias("ticker"),
        F.col("rsi").alias("rsi_14"),
        F.col("momentum").alias(f"momentum_{momentum_lookback}d"),
        F.col("vol").alias("vol_21d"),
    )


def newest_features(bars: DataFrame, *series: str) -> DataFrame:
    """The last row of every short series with its rsi_14, momentum_10d and vol_21d; all other columns stay.

    ``series`` names the columns that identify one.  Meant for series that fit in a window each,
    with one row per date and no missing close, where the exponential mean is never needed.
    """
    w = Window.partitionBy(*series).orderBy("date")
    change = F.col("close") - F.lag("close").over(w)
    steps = bars.withColumns({
        "_gain": F.greatest(change, F.lit(0.0)), "_loss": F.greatest(-change, F.lit(0.0)),
        "_ret": ratio_change(F.col("close"), F.lag("close").over(w)), "_last": F.lead("date").over(w).isNull()})
    # ``greatest`` skips NULL, so the first row's missing change is put back.
    known = F.col("_ret").isNotNull()
    gain, loss = (full_rows_mean(F.when(known, F.col(c)), w, RSI_PERIOD) for c in ("_gain", "_loss"))
    return steps.withColumns({
        "rsi_14": _rsi_value(gain, loss),
        "momentum_10d": ratio_change(F.col("close"), F.lag("close", MOMENTUM_LOOKBACK).over(w)),
        "vol_21d": full_rows_stddev(F.col("_ret"), w, VOL_WINDOW),
    }).where("_last").drop("_gain", "_loss", "_ret", "_last")
