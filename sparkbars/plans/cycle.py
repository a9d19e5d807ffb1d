"""The daily cycle: vendor frames to the tables and views that a dashboard reads.

Ingest, warehouse, features, quality run and serving views follow each other, and each
reads what the one before it wrote.  A cycle that fails can therefore start again at the stage that
failed, and a stage can be run alone on the folders of an earlier cycle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from sparkbars.plans.dashboard import DashboardViews, publish_dashboard, refresh_dashboard
from sparkbars.plans.features import run_feature_build
from sparkbars.plans.ingest import ingest_runs, landed_lines
from sparkbars.plans.quality import write_quality_report
from sparkbars.plans.warehouse import rebuild_warehouse
from sparkbars.sources.store import KeyedTable
from sparkbars.sources.tables import price_source


@dataclass
class CycleResult:
    """What a cycle wrote, as read back; the quality report tells its verdict, which stops nothing here."""

    rejects: DataFrame
    quality: DataFrame
    views: DashboardViews


def run_daily_cycle(runs: DataFrame, pulls: DataFrame, rows: DataFrame, base_dir: str, as_of: str) -> CycleResult:
    """Run all stages on loader runs and their frames; every table lies below ``base_dir``.

    ``landing`` keeps the ingested bars and snapshots, ``warehouse`` one bar per symbol and date with its
    return, ``features`` the keyed feature table, ``quality`` the report as of the given date and ``views``
    the serving views.  A later cycle in the same folder adds its runs to the landed ones.
    """
    spark, base = runs.sparkSession, base_dir.rstrip("/")
    ingested = ingest_runs(runs, pulls, rows, f"{base}/landing")
    rebuild_warehouse(spark, landed_lines(spark, f"{base}/landing"), f"{base}/warehouse", one_bar_a_day=True)
    prices = price_source(spark, f"{base}/warehouse")
    features, _ = run_feature_build(prices, KeyedTable(spark, f"{base}/features"))
    return CycleResult(
        rejects=ingested.rejects,
        quality=write_quality_report(prices, features, as_of, f"{base}/quality"),
        views=publish_dashboard(refresh_dashboard(prices, features), f"{base}/views"))
