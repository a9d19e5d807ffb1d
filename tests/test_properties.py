"""Laws the indicators obey, checked on the tables and on generated series."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkbars.operators import features
from sparkbars.sources.tables import read_table
from tests.conftest import data_dir
from tests.frames import series
from tests.test_features import expected_features, rows_without_nan


def rows_of(df):
    out = []
    for r in df.collect():
        out.append(tuple(None if v is None or (isinstance(v, float) and math.isnan(v)) else
                         (round(v, 9) if isinstance(v, float) else v) for v in r))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_rsi_stays_between_0_and_100(spark):
    for scale in ("odd", "sf0.01"):
        f = features.features_daily(read_table(spark, data_dir(scale), "equity_bars"))
        lo, hi = f.agg(F.min("rsi_14"), F.max("rsi_14")).first()
        assert 0.0 <= lo <= hi <= 100.0


def test_row_order_and_partitioning_change_nothing(spark):
    df = read_table(spark, data_dir("odd"), "equity_bars")
    shuffled = df.repartition(7).orderBy(F.rand(seed=3))
    assert rows_of(features.features_daily(shuffled)) == rows_of(features.features_daily(df))


def test_series_do_not_affect_each_other(spark):
    df = read_table(spark, data_dir("sf0.01"), "equity_bars")
    one = df.select(F.min("symbol")).first()[0]
    alone = features.features_daily(df.where(F.col("symbol") == one))
    together = features.features_daily(df).where(F.col("ticker") == one)
    assert rows_of(alone) == rows_of(together)


def test_later_rows_never_change_earlier_values(spark):
    df = read_table(spark, data_dir("odd"), "equity_bars").where(F.col("date").isNotNull())
    cutoff = "2020-06-30"
    early = features.features_daily(df.where(F.col("date") <= cutoff))
    full = features.features_daily(df).where(F.col("date") <= cutoff)
    assert rows_of(early) == rows_of(full)


closes = st.lists(
    st.one_of(st.none(), st.just(0.0), st.floats(min_value=1.0, max_value=200.0, allow_nan=False)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=closes)
def test_generated_series_match_the_formulas(spark, values):
    df = series(spark, values)
    got = sorted(features.features_daily(df).collect(), key=lambda row: row["date"])
    for expected, row in zip(expected_features(rows_without_nan(df)), got, strict=True):
        for a, b in zip(expected[2:], row[2:], strict=True):
            assert (a is None) == (b is None), values
            assert a is None or abs(a - b) <= 1e-6 * max(1.0, abs(a)), values
