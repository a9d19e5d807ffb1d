"""Indicator semantics on small series with known answers."""

import datetime
import math
import statistics

import pandas as pd
import pytest

from sparkbars.operators import ewm, features
from sparkbars.operators.quality import dq_nulls
from sparkbars.sources.tables import read_table
from tests.conftest import data_dir
from tests.frames import column, series, zigzag


def r6(values):
    return [None if v is None else round(v, 6) for v in values]


def test_rising_series_has_no_rsi(spark):
    df = series(spark, [100.0 + i for i in range(40)])
    f = features.features_daily(df)
    assert column(f, "rsi_14") == [None] * 40
    mom = r6(column(f, "momentum_10d"))
    assert mom[:10] == [None] * 10 and mom[10] == 0.1
    vol = column(f, "vol_21d")
    assert vol[:21] == [None] * 21 and all(v is not None for v in vol[21:])


def test_falling_series_rsi_is_zero_after_warmup(spark):
    f = features.rsi(series(spark, [100.0 - i for i in range(40)]))
    values = column(f, "rsi_14")
    assert values[:14] == [None] * 14 and values[14:] == [0.0] * 26


def test_flat_series(spark):
    f = features.features_daily(series(spark, [100.0] * 40))
    assert column(f, "rsi_14") == [None] * 40
    assert column(f, "momentum_10d")[10:] == [0.0] * 30
    vol = column(f, "vol_21d")
    assert vol[:21] == [None] * 21 and vol[21:] == [0.0] * 19


def test_zigzag_rsi_uses_simple_means(spark):
    f = features.rsi(series(spark, zigzag()))
    values = r6(column(f, "rsi_14"))
    assert values[:14] == [None] * 14
    assert values[14:] == [66.666667] * 26


def test_exponential_mean_recurrence(spark):
    rows = spark.createDataFrame([("A", 1, 1.0), ("A", 2, None), ("A", 3, 3.0)], "key string, rn long, x double")
    for long_series in (False, True):
        out = ewm.with_ewm(rows, ["x"], 0.25, 1, long_series)
        assert r6(column(out, "ewm_x", "rn")) == [1.0, 1.0, 1.615385]


@pytest.mark.parametrize("block_rows", [3, 7, 50, 4096])
def test_exponential_mean_over_blocks(spark, monkeypatch, block_rows):
    """Gaps longer than a block, series that start late or hold nothing, and one without a name."""
    values = {"A": [None] * 9 + [1.0 + (7 * i) % 5 for i in range(40)] + [None] * 20 + [0.0] * 30 + [2.0],
              "B": [None] * 12, None: [3.0, None, 5.0] * 9}
    expected = {}
    for key, xs in values.items():
        frame = pd.Series(xs, dtype="float64").ewm(alpha=1 / 14, adjust=False, ignore_na=False, min_periods=14).mean()
        expected |= {(key, rn): None if x != x else x for rn, x in enumerate(frame, 1)}
    monkeypatch.setattr(ewm, "BLOCK_ROWS", block_rows)
    rows = [(key, rn, x) for key, xs in values.items() for rn, x in enumerate(xs, 1)]
    out = ewm.with_ewm(spark.createDataFrame(rows, "key string, rn long, x double"), ["x"], 1 / 14, 14).collect()
    assert len(out) == len(rows)
    for row in out:
        mean = expected[row["key"], row["rn"]]
        assert row["ewm_x"] == (mean if mean is None else pytest.approx(mean, rel=1e-9))


def _average(moves, at):
    """Mean of the last 14 moves if all are known, else the recursive mean once 14 moves were known."""
    last = moves[max(0, at - 13):at + 1]
    if len(last) == 14 and None not in last:
        return sum(last) / 14
    mean, known, unseen = None, 0, 1.0
    for move in moves[:at + 1]:
        unseen *= 13 / 14
        if move is not None:
            # A move weighs 1/14; what came before has faded once for every row since.
            mean = move if mean is None else (unseen * mean + move / 14) / (unseen + 1 / 14)
            known, unseen = known + 1, 1.0
    return mean if known >= 14 else None


def _change(now, before):
    return None if now is None or not before else now / before - 1


def expected_features(rows):
    """(date, ticker, rsi, momentum, volatility) of price rows, by the stated formulas, one row after another."""
    series = {}
    for row in rows:
        series.setdefault(row["symbol"], []).append(row)
    out = []
    for ticker, own in series.items():
        own.sort(key=lambda r: [(r[c] is None, r[c] or 0) if c != "date" else (r[c] is None, r[c] or datetime.date.min)
                                for c in ("date", "close", "open", "high", "low", "volume")])
        closes = [row["close"] for row in own]
        ups, downs, returns_, carried = [], [], [], None
        for at, close in enumerate(closes):
            before = closes[at - 1] if at else None
            move = None if close is None or before is None else close - before
            ups.append(None if move is None else max(move, 0.0))
            downs.append(None if move is None else max(-move, 0.0))
            held = carried if close is None else close
            returns_.append(_change(held, carried))
            carried = held
            up, down = _average(ups, at), _average(downs, at)
            strength = None if up is None or not down else 100 - 100 / (1 + up / down)
            month = returns_[max(0, at - 20):]
            spread = statistics.stdev(month) if len(month) == 21 and None not in month else None
            out.append((own[at]["date"], ticker, strength, _change(close, closes[at - 10] if at >= 10 else None), spread))
    return out


def rows_without_nan(df):
    return [{k: None if isinstance(v, float) and math.isnan(v) else v for k, v in r.asDict().items()} for r in df.collect()]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_features_match_the_formulas(spark, scale):
    df = read_table(spark, data_dir(scale), "equity_bars")

    def canon(rows):
        rounded = [tuple(round(v, 6) + 0.0 if isinstance(v, float) else v for v in row) for row in rows]
        return sorted(rounded, key=lambda row: [(v is None, str(v)) for v in row])

    expected = canon(expected_features(rows_without_nan(df)))
    got = canon(features.features_daily(df).collect())
    assert len(expected) == len(got)
    mismatches = [(x, y) for x, y in zip(expected, got) if x != y and not all(
        a == b or (isinstance(a, float) and isinstance(b, float) and abs(a - b) < 2e-6) for a, b in zip(x, y))]
    assert not mismatches, mismatches[:3]
