"""Serving views on small tables."""

from pyspark.sql import functions as F

from sparkbars.operators import serving
from sparkbars.sources.tables import FEATURE_SCHEMA
from tests.frames import bars, day


def tables(spark):
    prices = bars(spark, [("AAA", day(d), 10.0 + d) for d in (1, 2, 5, 8)] + [("BBB", day(d), 20.0 + d) for d in (1, 2, 5)])
    feats = spark.createDataFrame(
        [(day(d), t, 50.0, 0.1, 0.02) for t in ("AAA", "BBB") for d in (1, 2, 5)], FEATURE_SCHEMA
    )
    return prices, feats


def test_latest_prices_use_table_wide_date(spark):
    prices, _ = tables(spark)
    rows = serving.latest_prices(prices).collect()
    assert [(r["ticker"], r["date"]) for r in rows] == [("AAA", day(8))]
    assert round(rows[0]["ret_1d"], 6) == round(18.0 / 15.0 - 1, 6)


def test_latest_features_use_their_own_date(spark):
    _, feats = tables(spark)
    rows = serving.latest_features(feats).collect()
    assert sorted((r["ticker"], r["date"]) for r in rows) == [("AAA", day(5)), ("BBB", day(5))]


def test_latest_features_empty_when_table_is_empty(spark):
    empty = spark.createDataFrame([], FEATURE_SCHEMA)
    assert serving.latest_features(empty).count() == 0


def test_history_keeps_every_price_row(spark):
    prices, feats = tables(spark)
    hist = serving.price_history(prices, feats)
    assert hist.count() == prices.count()
    row = hist.where((F.col("ticker") == "AAA") & (F.col("date") == day(8))).first()
    assert row["rsi_14"] is None and row["close"] == 18.0


def test_ticker_series_and_list(spark):
    prices, feats = tables(spark)
    got = serving.ticker_series(prices, feats, "BBB").collect()
    assert [r["date"] for r in got] == [day(1), day(2), day(5)]
    assert serving.ticker_series(prices, feats, "ZZZ").count() == 0
    assert [r["ticker"] for r in serving.ticker_list(prices).collect()] == ["AAA", "BBB"]


def test_market_snapshot_keeps_every_ticker(spark):
    prices, feats = tables(spark)
    got = {r["ticker"]: r for r in serving.market_snapshot(prices, feats).collect()}
    assert got["BBB"]["price_date"] == day(5) and got["AAA"]["price_date"] == day(8)
    assert got["AAA"]["feature_date"] == day(5)


def test_features_recent_order(spark):
    _, feats = tables(spark)
    got = [(r["date"], r["ticker"]) for r in serving.features_recent(feats, 3).collect()]
    assert got == [(day(5), "AAA"), (day(5), "BBB"), (day(2), "AAA")]


def test_latest_prices_with_repeated_latest_rows_and_gaps(spark):
    prices = bars(spark, [("AAA", day(1), 10.0), ("AAA", day(2), 12.0), ("AAA", day(8), 14.0), ("AAA", day(8), 13.0),
                          ("BBB", day(8), 5.0), ("CCC", day(2), 1.0), (None, day(8), 2.0), (None, day(3), 4.0),
                          ("AAA", None, 99.0)])
    got = sorted((r["ticker"] or "", r["close"], None if r["ret_1d"] is None else round(r["ret_1d"], 9))
                 for r in serving.latest_prices(prices).collect())
    assert got == [("", 2.0, round(2.0 / 4.0 - 1, 9)), ("AAA", 13.0, round(13.0 / 12.0 - 1, 9)),
                   ("AAA", 14.0, round(14.0 / 13.0 - 1, 9)), ("BBB", 5.0, None)]
