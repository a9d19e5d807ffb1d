"""Ingests that repeat, overlap and replace each other, and the cycle that builds on them."""

import datetime as dt
import glob
import os
import tempfile

import pytest

from sparkbars.plans.cycle import run_daily_cycle
from sparkbars.plans.ingest import current_bars, ingest_runs, landed_lines
from sparkbars.plans.warehouse import rebuild_warehouse
from sparkbars.sources.snapshots import adjusted_history
from sparkbars.sources.tables import price_source
from tests.frames import day
from tests.test_snapshots import T0, line, lines
from tests.test_vendor import PULLS, ROWS

RUNS = "run_id long, loader string, as_of date, tickers string, started_at timestamp"


def frames(spark, closes, days=(2,), empty=()):
    """Made-up loader runs (run_id, loader, day, close) of one ticker each, and downloads without rows."""
    runs = [(run, loader, day(at), "AAA", T0) for run, loader, at, _ in closes] + [(run, "c", day(9), "AAA", T0) for run in empty]
    pulls = [(run * 10, run, " aaa ", "Date", T0) for run, *_ in runs]
    rows = [(run * 10, dt.datetime(2024, 1, d), [(f, None, close) for f in ("Open", "High", "Low", "Close", "Volume")])
            for run, _, _, close in closes for d in days]
    return spark.createDataFrame(runs, RUNS), spark.createDataFrame(pulls, PULLS), spark.createDataFrame(rows, ROWS)


def snapshot_closes(spark, out):
    found = {}
    for row in landed_lines(spark, out).collect():
        found.setdefault("/".join(row["file_name"].split("/")[-3:-1]), []).append((row["run_id"], row["close"]))
    return found


def new_dir():
    return tempfile.mkdtemp(prefix="sparkbars-cycle-")


def test_a_rerun_owns_the_snapshot_in_any_order(spark):
    out = new_dir()
    expected = {"loader=a/run_date=20240110": [(2, "2.0")], "loader=b/run_date=20240110": [(3, "3.0")]}
    closes = [(1, "a", 10, 1.0), (2, "a", 10, 2.0), (3, "b", 10, 3.0)]
    result = ingest_runs(*frames(spark, closes, empty=[4]), out)
    assert result.bars.count() == 3
    assert [(r["run_id"], r["reason"]) for r in result.rejects.collect()] == [(4, "empty")]
    assert snapshot_closes(spark, out) == expected

    first = ingest_runs(*frames(spark, closes[:1]), out)
    assert first.bars.count() == 1 and result.bars.count() == 3
    assert snapshot_closes(spark, out) == expected
    schema = "run_id long, loader string, as_of date, close double"
    bars = current_bars(spark, out, spark.createDataFrame([], schema).schema)
    assert sorted((r["run_id"], r["close"]) for r in bars.collect()) == [(1, 1.0), (2, 2.0), (3, 3.0)]

    ingest_runs(*frames(spark, [(2, "a", 10, float("nan"))]), out)
    assert snapshot_closes(spark, out) == expected | {"loader=a/run_date=20240110": [(2, None)]}


def test_one_snapshot_is_one_file_in_order(spark):
    out = new_dir()
    runs, pulls, rows = frames(spark, [(1, "a", 31, 1.5)], days=range(1, 31))
    ingest_runs(runs, pulls, rows.repartition(8), out)
    assert len(glob.glob(f"{out}/snapshots/*/*/*.csv")) == 1
    found = landed_lines(spark, out).collect()
    assert [(r["line_no"], r["date"]) for r in sorted(found, key=lambda r: r["line_no"])] == [(d, f"2024-01-{d:02}") for d in range(1, 31)]


def test_cycle_keeps_the_newest_bar_and_leaves_every_table(spark):
    base = new_dir()
    runs = [(5, "a", 9, 50.0), (2, "a", 10, 2.0), (3, "b", 10, 3.0), (1, "a", 10, 1.0)]
    result = run_daily_cycle(*frames(spark, runs, days=(2, 3), empty=[7]), base, "2024-01-04")
    history = [(r["date"], r["ticker"], r["close"], r["ret_1d"]) for r in result.views.price_history.orderBy("date").collect()]
    assert history == [(day(2), "AAA", 3.0, None), (day(3), "AAA", 3.0, 0.0)]
    assert price_source(spark, f"{base}/warehouse").columns == ["symbol", "date", "close", "volume", "ret_1d"]
    assert spark.read.parquet(f"{base}/warehouse/report/summary").first()["total_rows"] == 2
    assert spark.read.parquet(f"{base}/quality").where("check = 'verdict'").first()["passed"]
    assert result.rejects.count() == 1
    assert {"landing", "warehouse", "features", "quality", "views"} <= set(os.listdir(base))
    # The next day's run joins the landed ones.
    again = run_daily_cycle(*frames(spark, [(8, "a", 11, 4.5)], days=(3, 4)), base, "2024-01-04")
    assert [r["close"] for r in again.views.price_history.orderBy("date").collect()] == [3.0, 4.5, 4.5]


def test_rebuild_takes_written_snapshots(spark):
    out = new_dir()
    ingest_runs(*frames(spark, [(1, "a", 9, 1.0), (2, "b", 9, 2.0)]), f"{out}/landing")
    report = rebuild_warehouse(spark, landed_lines(spark, f"{out}/landing"), f"{out}/warehouse")
    assert report.facts.count() == 2 and report.summary.first()["symbols"] == 1


def test_adjusted_history_joins_files_without_jumps(spark):
    """Three files; the second halves all prices, and no file holds both the tenth and the eighteenth."""
    files = {"20240110": {8: "10", 9: "11"}, "20240111": {9: "5.5", 10: "6"}, "20240120": {18: "7"}}
    rows = [line(f"landing/a/equity_prices_{name}.csv", T0, no, f"2024-01-{d:02}", close)
            for name, closes in files.items() for no, (d, close) in enumerate(closes.items(), 1)]
    rows += [line("landing/a/equity_prices_20240120.csv", T0, 2, "2024-01-19", "0.0"),
             line("landing/a/equity_prices_20240110.csv", T0, 0, "2024-01-09", "99"),
             line("landing/a/equity_prices_20240120.csv", T0 - dt.timedelta(hours=1), 1, "2024-01-18", "70")]
    found = adjusted_history(lines(spark, rows)).orderBy("date").collect()
    assert [(r["symbol"], r["date"], r["close"]) for r in found] == [
        ("AAA", day(8), 10.0), ("AAA", day(9), 5.5), ("AAA", day(10), 6.0), ("AAA", day(18), 7.0)]
    assert found[0]["ret_1d"] is None
    assert [r["ret_1d"] for r in found[1:]] == pytest.approx([0.1, 6 / 5.5 - 1, 7 / 6 - 1])
    assert [r["adj_close"] for r in found] == pytest.approx([5.0, 5.5, 6.0, 7.0])
    assert adjusted_history(lines(spark, [])).count() == 0
