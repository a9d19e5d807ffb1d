"""Hot series are split into chunks; the split path must give the whole-series answers.

A tiny policy makes every series hot and cuts it into chunks of a few dozen
rows (duplicate dates salted into sub-groups of two), so every chunk boundary,
halo and carry-in is exercised on ordinary tables.
"""

import math

import pytest
from pyspark.sql import functions as F

from sparkbars.operators import features, quality
from sparkbars.operators.panel import SplitPolicy, index_rows
from sparkbars.sources.tables import read_table
from tests.conftest import data_dir
from tests.frames import bars, day

# Chunked, with value order kept inside repeated dates, so results equal the
# whole-series path exactly even where keys repeat.
TINY = [SplitPolicy(hot_rows=0, chunk_rows=40, halo_rows=32, split_key_rows=1_000),
        SplitPolicy(hot_rows=0, chunk_rows=97, halo_rows=32, split_key_rows=1_000)]
# Repeated dates salted into sub-groups of two: the order among a key's rows
# changes, so only tables without repeated keys are compared.
SALTED = SplitPolicy(hot_rows=0, chunk_rows=40, halo_rows=32, split_key_rows=2)


def canon(df, ndigits=6):
    out = []
    for r in df.collect():
        out.append(tuple(
            None if v is None or (isinstance(v, float) and math.isnan(v)) else (round(v, ndigits) if isinstance(v, float) else v)
            for v in r
        ))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def unique_key_rows(df):
    """Rows whose (symbol, date) is unique: values of repeated keys depend on an open order."""
    keys = df.groupBy("symbol", "date").count().where("count = 1").drop("count")
    return df.join(keys, ["symbol", "date"], "left_semi")


def test_dedupe_on_split_path(spark):
    df = read_table(spark, data_dir("odd"), "equity_bars").where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
    whole = features.features_daily(df, dedupe=True)
    for policy in TINY:
        assert canon(features.features_daily(df, policy=policy, dedupe=True)) == canon(whole)


def test_null_counts_on_split_path(spark):
    df = read_table(spark, data_dir("odd"), "equity_bars")
    whole = quality.dq_nulls(df).first()
    for policy in TINY:
        assert quality.dq_nulls(df, policy=policy).first() == whole


def test_index_numbers_rows_densely_with_salted_copies(spark):
    rows = [("AAA", day(2), 1.0)] * 7 + [("AAA", day(1), 2.0)] * 3 + [("AAA", None, 3.0)] * 2 + [(None, day(1), 4.0)] * 5
    df = bars(spark, rows)
    policy = SplitPolicy(hot_rows=0, chunk_rows=4, halo_rows=2, split_key_rows=2)
    got = index_rows(df, "symbol", policy).select("symbol", "date", "_rn").collect()
    by_symbol = {}
    for r in got:
        by_symbol.setdefault(r["symbol"], []).append((r["_rn"], r["date"]))
    aaa = sorted(by_symbol["AAA"])
    assert [rn for rn, _ in aaa] == list(range(1, 13))
    assert [d for _, d in aaa] == [day(1)] * 3 + [day(2)] * 7 + [None] * 2
    assert sorted(rn for rn, _ in by_symbol[None]) == [1, 2, 3, 4, 5]


def _mixed(spark):
    """One long series, two short ones and rows without a symbol."""
    rows = [("HOT", i) for i in range(200)] + [("A", i) for i in range(30)] + [("B", i) for i in range(9)] + [(None, i) for i in range(7)]
    return spark.createDataFrame(rows, "symbol string, i int").selectExpr(
        "date_add(date'2020-01-01', i) date", "100d + i + (i % 7) * 3 close", "symbol", "cast(i as bigint) volume")


def test_windows_longer_than_the_halo_are_whole(spark):
    df, policy = _mixed(spark), SplitPolicy(hot_rows=100, chunk_rows=40, halo_rows=32)
    assert canon(features.momentum(df, lookback=60, policy=policy)) == canon(features.momentum(df, lookback=60))
    assert canon(features.volatility(df, n=60, policy=policy)) == canon(features.volatility(df, n=60))
    assert canon(features.rolling_mean(df, n=60, policy=policy)) == canon(features.rolling_mean(df, n=60))
