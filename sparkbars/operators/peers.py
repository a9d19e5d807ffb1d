"""Each ticker's closest peers by the correlation of stored returns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_COMMON_DATES = 250
PEERS = 10
# Tickers in a block; a task holds two blocks, each as a matrix of at most one column per calendar date.
BLOCK_TICKERS = 512
# Below this share of the sum of squares, a variance taken from sums is computed again from the returns.
LEAST_VARIANCE_SHARE = 1e-8


def _correlations(x: np.ndarray, y: np.ndarray, least_dates: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation and number of common dates of every row of ``x`` with every row of ``y``.

    NaN marks a missing return and, in the result, a pair without a correlation.
    """
    has_x, has_y = (~np.isnan(x)).astype(float), (~np.isnan(y)).astype(float)
    # A shift near the mean keeps the sums of squares well conditioned.
    fx = np.nan_to_num(x - np.nanmean(x, axis=1, keepdims=True))
    fy = np.nan_to_num(y - np.nanmean(y, axis=1, keepdims=True))
    n = has_x @ has_y.T
    count = np.maximum(n, 1)
    sum_x, sum_y = fx @ has_y.T, has_x @ fy.T
    square_x, square_y = (fx * fx) @ has_y.T, has_x @ (fy * fy).T
    var_x, var_y = square_x - sum_x**2 / count, square_y - sum_y**2 / count
    enough = n >= least_dates
    doubtful = enough & ((var_x <= LEAST_VARIANCE_SHARE * square_x) | (var_y <= LEAST_VARIANCE_SHARE * square_y))
    with np.errstate(invalid="ignore", divide="ignore"):
        r = (fx @ fy.T - sum_x * sum_y / count) / np.sqrt(var_x * var_y)
    r[~enough | doubtful] = np.nan
    for i, j in zip(*np.nonzero(doubtful)):
        both = ~np.isnan(x[i]) & ~np.isnan(y[j])
        a, b = x[i, both], y[j, both]
        if a.min() < a.max() and b.min() < b.max():
            r[i, j] = np.corrcoef(a, b)[0, 1]
    return r, n.astype(int)


def _closest(tickers: np.ndarray, others: np.ndarray, r: np.ndarray, n: np.ndarray, peers: int) -> tuple[np.ndarray, ...]:
    """The best ``peers`` of each ticker; ``others`` are in ascending order, which settles ties."""
    best = np.argsort(np.where(np.isnan(r), np.inf, -r), axis=1, kind="stable")[:, :peers]
    rows = np.repeat(np.arange(len(tickers)), best.shape[1])
    columns = best.ravel()
    known = ~np.isnan(r[rows, columns])
    rows, columns = rows[known], columns[known]
    return tickers[rows], others[columns], n[rows, columns], r[rows, columns]


def ticker_peers(facts: DataFrame, peers: int = PEERS, least_dates: int = LEAST_COMMON_DATES,
                 block_tickers: int = BLOCK_TICKERS) -> DataFrame:
    """ticker, rank, peer, common_dates, correlation: the tickers whose stored returns move most alike.

    A pair is correlated over the dates on which both returns are known; NaN and infinite ones
    count as missing.  It needs ``least_dates`` of them, and neither return may be constant there.

    Tickers are dealt into blocks and every two blocks meet in one task, which correlates them by
    matrix products and passes on only the best of each ticker, so the pairs are never rows.
    """
    ret = F.col("ret_1d")
    known = facts.where(
        F.col("symbol").isNotNull() & F.col("date").isNotNull() & ~F.isnan(ret) & (F.abs(ret) < float("inf")))
    # A ticker with too few returns, or only equal ones, has no correlation with any other.
    series = known.groupBy("symbol").agg(
        F.collect_list(F.unix_date("date")).alias("days"), F.collect_list("ret_1d").alias("returns"),
        F.min("ret_1d").alias("least"), F.max("ret_1d").alias("most"),
    ).where((F.size("days") >= least_dates) & (F.col("least") < F.col("most")))
    blocks = max(1, -(-known.select("symbol").distinct().count() // block_tickers))
    dealt = series.select("symbol", "days", "returns", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int").alias("block"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "symbol", "days", "returns", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))

    def correlate(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("symbol", ignore_index=True)
        calendar, place = np.unique(np.concatenate(rows["days"].to_list()), return_inverse=True)
        table = np.full((len(rows), len(calendar)), np.nan)
        table[np.repeat(np.arange(len(rows)), rows["days"].str.len()), place] = np.concatenate(rows["returns"].to_list())
        names = rows["symbol"].to_numpy(dtype=object)
        first = (rows["block"] == key[0]).to_numpy()
        second = (rows["block"] == key[1]).to_numpy()
        r, n = _correlations(table[first], table[second], least_dates)
        r = np.round(np.clip(r, -1, 1), 6) + 0.0
        if key[0] == key[1]:
            np.fill_diagonal(r, np.nan)
        found = [_closest(names[first], names[second], r, n, peers)]
        if key[0] != key[1]:
            found.append(_closest(names[second], names[first], r.T, n.T, peers))
        columns = ("ticker", "peer", "common_dates", "correlation")
        return pd.DataFrame({c: np.concatenate(parts) for c, parts in zip(columns, zip(*found))})

    best = met.groupBy("a", "b").applyInPandas(correlate, "ticker string, peer string, common_dates long, correlation double")
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer"))
    return best.withColumn("rank", rank).where(F.col("rank") <= peers).select(
        "ticker", "rank", "peer", "common_dates", "correlation")
