"""Writing jobs end to end, and the shape of the main physical plans."""

import datetime as dt
import glob
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from sparkbars import entrypoints
from sparkbars.operators import features
from sparkbars.plans.ingest import ingest_runs
from sparkbars.plans.quality import QualityFailure, run_quality
from sparkbars.plans.warehouse import rebuild_warehouse
from sparkbars.sources import snapshots as snap
from sparkbars.sources.tables import read_table
from tests.conftest import data_dir
from tests.frames import bars, day


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_native_features_share_one_exchange(spark):
    df = read_table(spark, data_dir("sf0.01"), "equity_bars")
    plan = plan_text(features.momentum(df))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_ticker_filter_reaches_the_scan(spark):
    base = data_dir("sf0.01")
    plan = plan_text(entrypoints.serving.ticker_series(
        read_table(spark, base, "equity_bars"), read_table(spark, base, "feat_daily"), "NTLGH"))
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,NTLGH)]" in plan


def test_a_preview_sorts_no_more_than_its_rows(spark):
    plan = plan_text(entrypoints.prices_preview(spark, data_dir("sf0.01")))
    assert plan.index("Window") < plan.index("TakeOrderedAndProject(limit=5") and "rangepartitioning" not in plan


def test_a_chart_reads_only_its_ticker(spark):
    plan = plan_text(entrypoints.ticker_series(spark, data_dir("sf0.01"), "NTLGH"))
    assert "EqualTo(symbol,NTLGH)" in plan and "EqualTo(ticker,NTLGH)" in plan


def test_market_snapshot_shuffles_the_last_rows_only(spark):
    plan = plan_text(entrypoints.market_snapshot(spark, data_dir("sf0.01")))
    assert re.search(r"Exchange hashpartitioning\(symbol[^\n]*\n[^\n]*WindowGroupLimit \[symbol[^\n]*2, Partial", plan)


def test_snapshot_scan_reads_only_needed_columns(spark):
    lines = read_table(spark, data_dir("sf0.01"), "snapshot_lines")
    plan = plan_text(snap.current_lines(lines).select("file_name"))
    assert "ReadSchema: struct<file_name:string,landed_at:timestamp>" in plan


def test_warehouse_rebuild_writes_tables(spark):
    out = tempfile.mkdtemp(prefix="sparkbars-wh-")
    lines = read_table(spark, data_dir("odd"), "snapshot_lines")
    report = rebuild_warehouse(spark, lines, out)
    facts = report.facts
    assert facts.columns == ["symbol", "date", "close", "volume", "ret_1d"]
    expected = entrypoints.warehouse_rebuild(spark, data_dir("odd"))
    n_facts = facts.count()
    assert n_facts == expected.count()
    assert report.summary.first()["total_rows"] == n_facts
    assert report.preview.count() == 5
    raw = spark.read.parquet(report.raw_path)
    assert raw.columns == ["date", "open", "high", "low", "close", "volume", "symbol"]
    assert spark.read.parquet(report.quarantine_path).count() == snap.snapshot_validate(lines).count()
    again = rebuild_warehouse(spark, lines, out)
    assert again.facts.count() == n_facts


def test_warehouse_rebuild_fails_without_lines(spark):
    empty = read_table(spark, data_dir("odd"), "snapshot_lines").limit(0)
    with pytest.raises(FileNotFoundError):
        rebuild_warehouse(spark, empty, tempfile.mkdtemp(prefix="sparkbars-wh-"))


def test_daily_ingest_writes_one_snapshot_per_loader_and_run_date(spark):
    base = data_dir("sf0.01")
    runs, pulls, rows = (read_table(spark, base, n) for n in ("loader_runs", "vendor_pulls", "vendor_rows"))
    out = tempfile.mkdtemp(prefix="sparkbars-ingest-")
    result = ingest_runs(runs, pulls, rows, out)
    folders = sorted(glob.glob(f"{out}/snapshots/loader=*/run_date=*"))
    expected = {(r["loader"], r["as_of"].strftime("%Y%m%d")) for r in
                result.bars.join(runs.select("run_id", "loader"), "run_id").select("loader", "as_of").distinct().collect()}
    assert {(f.split("loader=")[1].split("/")[0], f.split("run_date=")[1]) for f in folders} == expected
    written = snap.read_snapshot_csv(spark, f"{out}/snapshots/*/*/*.csv")
    assert written.count() == result.bars.count()
    assert set(written.columns) >= {"date", "open", "high", "low", "close", "volume", "symbol"}
    assert spark.read.parquet(f"{out}/rejects").count() == result.rejects.count()
    ingest_runs(runs.where(F.col("run_id") == 1), pulls, rows, out)
    assert sorted(glob.glob(f"{out}/snapshots/loader=*/run_date=*")) == folders
    assert snap.read_snapshot_csv(spark, f"{out}/snapshots/*/*/*.csv").count() == result.bars.count()


def test_quality_report_is_written_and_failure_raised(spark):
    out = tempfile.mkdtemp(prefix="sparkbars-dq-")
    clean = bars(spark, [("AAA", day(d), 1.0 + d) for d in (1, 2, 3, 4, 5)])
    report = run_quality(clean, None, "2024-01-05", f"{out}/ok")
    assert report.where(F.col("check") == "verdict").first()["passed"]
    assert spark.read.parquet(f"{out}/ok").count() == report.count()
    with pytest.raises(QualityFailure):
        run_quality(read_table(spark, data_dir("odd"), "equity_bars"), None, "2025-01-03", f"{out}/bad")
    assert spark.read.parquet(f"{out}/bad").where(F.col("check") == "verdict").first()["passed"] is False
