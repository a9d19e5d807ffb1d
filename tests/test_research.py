"""Backtests, peers, backfill plans and recovered adjustments against plain loops over small tables."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np

from sparkbars.operators.backfill import backfill_plan
from sparkbars.operators.peers import ticker_peers
from sparkbars.sources.snapshots import adjustment_events, point_in_time_features
from tests.frames import bars, day, weekdays
from tests.test_signals import FACTS
from tests.test_snapshots import T0, line, lines

ROWS = "date date, ticker string, next_ret_1d double, rsi_14 double, momentum_10d double, vol_21d double, forecast double"


def plain_backtest(rows, place):
    held = defaultdict(dict)
    for row in rows:
        if row[place] is not None:
            held[row[0]][row[1]] = (row[place], row[2] or 0.0)
    out, before, wealth = [], {}, 1.0
    for date in sorted(held):
        values = [v for v, _ in held[date].values()]
        mean = sum(values) / len(values)
        gross = sum(abs(v - mean) for v in values)
        weights = {t: (v - mean) / gross if min(values) < max(values) else 0.0 for t, (v, _) in held[date].items()}
        ret = sum(weights[t] * r for t, (_, r) in held[date].items())
        turnover = sum(abs(weights.get(t, 0) - before.get(t, 0)) for t in {*weights, *before})
        wealth *= 1 + ret
        out.append((date, len(values), ret, turnover, wealth))
        before = weights
    return out


def test_peers_do_not_depend_on_the_blocks(spark):
    rng = np.random.default_rng(7)
    days = [dt.date(2020, 1, 1) + dt.timedelta(i) for i in range(40)]
    market = rng.normal(0, 0.01, len(days))
    returns = {f"T{i:02}": market * rng.uniform(-1, 2) + rng.normal(0, 0.01, len(days)) for i in range(14)}
    returns["copy"] = returns["T03"].copy()
    returns["flat"] = np.full(len(days), 0.01)
    returns["late"] = np.where(np.arange(len(days)) < 25, np.nan, market)
    returns["still"] = np.where(np.arange(len(days)) < 30, 0.02, np.nan)
    returns["still"][35] = 0.05
    returns["even"] = np.where(np.arange(len(days)) == 35, np.nan, market)
    facts = [(t, d, 1.0, 1, None if i % 13 == 5 and t == "T05" else float(r[i]))
             for t, r in returns.items() for i, d in enumerate(days)]
    expected = []
    for a in returns:
        found = []
        for b in returns:
            pairs = [(x[4], y[4]) for x, y in zip([f for f in facts if f[0] == a], [f for f in facts if f[0] == b])
                     if None not in (x[4], y[4]) and not math.isnan(x[4] + y[4])]
            x, y = zip(*pairs) if pairs else ((0,), (0,))
            if a != b and len(pairs) >= 20 and min(x) < max(x) and min(y) < max(y):
                found.append((-round(float(np.corrcoef(x, y)[0, 1]), 6), b, len(pairs)))
        expected += [(a, rank, b, n, -r) for rank, (r, b, n) in enumerate(sorted(found)[:4], 1)]
    table = spark.createDataFrame(facts, FACTS)
    for block in (3, 100):
        got = sorted(tuple(r) for r in ticker_peers(table, peers=4, least_dates=20, block_tickers=block).collect())
        assert [r[:4] for r in got] == [r[:4] for r in sorted(expected)]
        assert np.allclose([r[4] for r in got], [r[4] for r in sorted(expected)], atol=2e-6)
    assert ticker_peers(table.limit(0)).collect() == []


def test_backfill_skips_holidays_and_stops_at_the_last_date(spark):
    days = weekdays(200)
    rows = [("A", d, 1.0) for d in days] + [("B", d, 1.0) for d in days if d != days[50]]
    rows += [("C", d, None if i in (3, 4, 120) else 1.0) for i, d in enumerate(days) if i not in (50, 190)]
    rows = [r for r in rows if r[1] != days[60]]  # nobody trades
    got = sorted(tuple(r) for r in backfill_plan(bars(spark, rows + rows[:30]), 120).collect())
    late = dt.timedelta(120)
    # Day 50 is a holiday, as only one of three symbols has it.
    assert got == [("C", days[3] + late, days[3], 2), ("C", days[199], days[120], 2)]
    assert backfill_plan(bars(spark, [])).collect() == []


def test_split_between_two_runs(spark):
    def run(name, scale, dates, volume):
        return [line(f"landing/{name}.csv", T0, i + 1, f"2024-01-{d:02}", close=str(100.0 * scale + d * scale), volume=str(volume), symbol=s)
                for i, (d, s) in enumerate((d, s) for s in ("aaa", "BBB") for d in dates)]

    landed = run("a/equity_prices_20240105", 1.0, (2, 3, 4), 100) + run("a/equity_prices_20240108", 0.5, (3, 4, 8), 200)
    landed += run("a/equity_prices_20240110", 0.5, (9, 10), 200)
    got = sorted(tuple(r) for r in adjustment_events(lines(spark, landed)).collect())
    assert got == [(s, day(5), day(8), 2, 0.5, 2.0) for s in ("AAA", "BBB")]


def test_later_files_change_only_the_target(spark):
    closes = [100 + (i % 5) - 0.3 * i for i in range(30)]
    dates = weekdays(30)

    def file(run, upto, scale=1.0):
        return [line(f"landing/a/equity_prices_{run}.csv", T0, i + 1, str(d), close=str(closes[i] * scale), symbol="AAA")
                for i, d in enumerate(dates[:upto])]

    alone = point_in_time_features(lines(spark, file("20240205", 25))).collect()
    both = point_in_time_features(lines(spark, file("20240205", 25) + file("20240212", 30, 0.5))).orderBy("file_name").collect()
    assert alone[0][:8] == both[0][:8] and None not in alone[0][:8]
    assert alone[0].next_ret_1d is None and both[1].next_ret_1d is None
    assert abs(both[0].next_ret_1d - (closes[25] / closes[24] - 1)) < 1e-9
