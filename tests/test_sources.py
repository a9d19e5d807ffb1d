"""Adaptive readers: instrument and close columns under other names, or missing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkbars.operators.quality import weekday_coverage
from sparkbars.plans.features import computed_features
from sparkbars.plans.quality import quality_report
from sparkbars.sources.tables import canonical_prices
from sparkbars.sources.vendor import listed_tickers
from tests.frames import day, series


def test_instrument_and_close_column_variants(spark):
    base = series(spark, [1.0, 2.0]).select("date", "symbol", "close")
    assert canonical_prices(base.withColumnRenamed("symbol", "Ticker")).first()["ticker"] == "AAA"
    assert canonical_prices(base.withColumnRenamed("symbol", "SYMBOL")).first()["ticker"] == "AAA"
    assert canonical_prices(base.withColumnRenamed("close", "Close")).orderBy("date").first()["close"] == 1.0
    assert canonical_prices(base.drop("close")).first()["close"] is None
    assert canonical_prices(base.drop("symbol")).first()["ticker"] == "UNKNOWN"
    with pytest.raises(ValueError):
        canonical_prices(base.drop("date"))


def test_both_ticker_and_symbol_prefer_ticker(spark):
    base = series(spark, [1.0]).select("date", "symbol", "close").withColumn("ticker", F.lit("TTT"))
    assert canonical_prices(base).first()["ticker"] == "TTT"


def test_table_without_instrument_is_one_series(spark):
    df = series(spark, [100.0 + i for i in range(15)]).drop("symbol")
    out = computed_features(df).collect()
    assert {r["ticker"] for r in out} == {"UNKNOWN"} and len(out) == 15


def test_quality_without_instrument_column(spark):
    df = series(spark, [1.0, None, 3.0]).drop("symbol")
    report = {r["check"]: (r["value"], r["passed"]) for r in quality_report(df, None, "2024-01-03").collect()}
    assert "n_dupes" not in report and "null_ticker" not in report
    assert report["null_close"] == (1, False) and report["verdict"] == (1, False)


def test_listed_tickers_keep_every_entry(spark):
    runs = spark.createDataFrame(
        [(1, "ember", dt.date(2024, 1, 2), " aaa,BBB , aaa,", dt.datetime(2024, 1, 2))],
        "run_id long, loader string, as_of date, tickers string, started_at timestamp",
    )
    got = [(r["position"], r["requested"], r["symbol"]) for r in listed_tickers(runs).orderBy("position").collect()]
    assert got == [(1, " aaa", "AAA"), (2, "BBB ", "BBB"), (3, " aaa", "AAA"), (4, "", "")]


def test_weekday_coverage(spark):
    from tests.frames import bars

    df = bars(spark, [("AAA", day(d), 1.0) for d in (1, 1, 2, 6, 7)])
    assert [tuple(r) for r in weekday_coverage(df).collect()] == [("AAA", 2)]


def test_universe_bars_from_a_typed_list(spark):
    from sparkbars.sources.tables import parse_tickers, universe_bars
    from tests.frames import bars

    assert parse_tickers(" spy,AAPL , msft,") == ["SPY", "AAPL", "MSFT"]
    df = bars(spark, [("SPY", day(1), 1.0), ("SPY", day(20), 1.0), ("AAPL", day(10), 1.0), ("IBM", day(10), 1.0)])
    got = sorted((r["symbol"], r["date"]) for r in universe_bars(df, " spy, aapl", "2024-01-15", days=10).collect())
    assert got == [("AAPL", day(10))]
