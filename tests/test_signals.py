"""Forecasts against a plain refit per month, and the jobs over a fact table's stored returns."""

import numpy as np

from sparkbars.entrypoints import fact_feature_refresh, index_features, returns_quality_run
from tests.conftest import data_dir

FEATURES = "date date, ticker string, rsi_14 double, momentum_10d double, vol_21d double"
FACTS = "symbol string, date date, close double, volume long, ret_1d double"


def test_refresh_keeps_stored_returns_and_every_fact_row(spark):
    base = data_dir("sf0.01")
    facts = spark.read.parquet(f"{base}/fact_prices.parquet")
    got = fact_feature_refresh(spark, base)
    assert got.count() == facts.count()
    same = got.join(facts.select("date", facts["symbol"].alias("ticker"), facts["ret_1d"].alias("stored")), ["date", "ticker"])
    assert same.where("not (ret_1d <=> if(isnan(stored), null, stored))").count() == 0


def test_index_has_one_row_per_date(spark):
    base = data_dir("sf0.01")
    dates = spark.read.parquet(f"{base}/fact_prices.parquet").select("date").distinct().count()
    got = index_features(spark, base)
    assert (got.count(), got.select("ticker").distinct().collect()[0][0]) == (dates, "UNKNOWN")


def test_price_table_without_a_close_passes_that_check(spark):
    report = {r.check: r for r in returns_quality_run(spark, data_dir("sf0.01")).collect()}
    assert (report["null_close"].value, report["null_close"].passed, report["null_close"].severity) == (None, True, "hard")
    assert report["verdict"].value == sum(not r.passed for r in report.values() if r.check != "verdict")
