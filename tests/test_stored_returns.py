"""Price tables that store returns or lack a close, tables behind URIs, and tickers without features."""

import datetime

from sparkbars.operators.quality import dq_nulls, feature_freshness
from sparkbars.operators.serving import latest_prices, price_history
from sparkbars.sources.tables import table_exists, table_path

FEATURES = "date date, ticker string, rsi_14 double, momentum_10d double, vol_21d double"


def day(n):
    return datetime.date(2024, 1, n)


def test_views_keep_stored_returns(spark):
    prices = spark.createDataFrame([(day(2), "A", 10.0, 0.5), (day(3), "A", 20.0, -0.25)], "date date, symbol string, close double, ret_1d double")
    assert latest_prices(prices).collect() == [(day(3), "A", 20.0, -0.25)]
    history = price_history(prices, spark.createDataFrame([], FEATURES)).orderBy("date").collect()
    assert [row["ret_1d"] for row in history] == [0.5, -0.25]


def test_null_counts_without_a_close(spark):
    prices = spark.createDataFrame([(day(2), "A", None), (day(3), "A", 0.1), (None, None, 0.2)], "date date, symbol string, ret_1d double")
    assert dq_nulls(prices).first() == (1, 1, None, 0, 1)


def test_a_ticker_without_features_is_stale(spark):
    prices = spark.createDataFrame([(day(9), "A"), (day(9), "B"), (day(9), "C")], "date date, symbol string")
    features = spark.createDataFrame([(day(8), "A", 1.0, 1.0, 1.0), (day(2), "B", 1.0, 1.0, 1.0)], FEATURES)
    found = {row["ticker"]: (row["weekdays_behind"], row["stale"]) for row in feature_freshness(prices, features).collect()}
    assert found == {"A": (1, False), "B": (5, True), "C": (None, True)}


def test_tables_behind_a_uri(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "plain"))
    base = tmp_path.as_uri()
    assert table_exists(base, "plain") and not table_exists(base, "missing")
    assert table_path(base, "plain") == f"{base}/plain"
