"""Warehouse rebuild: landed snapshot lines to the raw price and fact tables.

Steps: fail when no snapshot line exists; keep the latest landed version of
each file; write lines that fail the casts to a quarantine table; fully
replace the raw price table with the typed valid lines (repeats across
overlapping files are kept, unless one bar a day is asked for); fully replace the fact table with one-day
returns; write a report of row and symbol counts and the first five fact rows.

Tables live under ``<warehouse>/raw/`` and ``<warehouse>/core/`` (the two
namespaces).  The fact table is computed from the *written* raw table, so the
raw write is the lineage cut: a lost executor re-reads Parquet, not the
landing zone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.operators.returns import daily_returns
from sparkbars.operators.serving import prices_preview
from sparkbars.sources.snapshots import (
    current_lines,
    newest_bars,
    raw_prices_typed,
    require_rows,
    run_date,
    snapshot_validate,
    type_lines,
    warehouse_summary,
)
from sparkbars.sources.tables import FACT_TABLE, RAW_PRICE_SCHEMA, RAW_TABLE


@dataclass
class RebuildReport:
    """Paths of the written tables, and the counts, preview and fact table as read back."""

    raw_path: str
    fact_path: str
    quarantine_path: str
    summary: DataFrame
    preview: DataFrame
    facts: DataFrame


def rebuild_warehouse(spark: SparkSession, lines: DataFrame, warehouse: str, one_bar_a_day: bool = False) -> RebuildReport:
    """Run the full rebuild and return the report and the written fact table.

    With ``one_bar_a_day`` the lines also tell their ``run_id``, and of the bars that overlapping snapshots hold for
    one symbol and date only that of the latest run date, run and line is loaded.
    """
    require_rows(lines, "snapshot line")
    base = warehouse.rstrip("/")
    raw_path, fact_path, bad_path = f"{base}/{RAW_TABLE}", f"{base}/{FACT_TABLE}", f"{base}/raw/quarantine"
    current = current_lines(lines)
    snapshot_validate(current).write.mode("overwrite").parquet(bad_path)
    if one_bar_a_day:
        typed = type_lines(current).withColumn("run_date", run_date(F.col("file_name")))
        raw = newest_bars(typed, "run_date", "run_id", "line_no")
    else:
        raw = raw_prices_typed(current)
    raw = raw.select(*RAW_PRICE_SCHEMA.fieldNames())
    # Parts of a bounded size, so that no task sorts more of a larger landing.
    raw.hint("rebalance", F.col("symbol")).sortWithinPartitions("symbol", "date").write.mode("overwrite").parquet(raw_path)
    raw_written = spark.read.parquet(raw_path)
    daily_returns(raw_written).sortWithinPartitions("symbol", "date").write.mode("overwrite").parquet(fact_path)
    facts = spark.read.parquet(fact_path)
    reports = {"summary": warehouse_summary(raw_written), "preview": prices_preview(facts, 5)}
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{base}/report/{name}")
        reports[name] = spark.read.parquet(f"{base}/report/{name}")
    return RebuildReport(raw_path=raw_path, fact_path=fact_path, quarantine_path=bad_path, facts=facts, **reports)
