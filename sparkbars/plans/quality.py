"""The quality run: every check as a (check, value, severity, passed) report.

Hard checks: NULL date, ticker or close, a NULL return after a series' first
row, repeated keys (each fails above 0) and staleness (fails above three
business days).  Info checks (NULL first-row returns, missing weekdays,
feature NULLs) always pass.  The verdict counts the failed hard checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.operators.quality import (
    FRESHNESS_LIMIT,
    as_check_rows,
    dq_date_gaps_global,
    dq_feature_nulls,
    dq_nulls,
    dq_nulls_unkeyed,
    duplicate_keys_from,
    freshness_from,
    gaps_from,
    key_counts,
)
from sparkbars.sources.tables import TICKER_CANDIDATES, pick_column

HARD = ("null_date", "null_ticker", "null_close", "null_ret_1d_excl_first", "n_dupes", "business_days_since_max_date")
CHECK_ORDER = (
    "null_date", "null_ticker", "null_close", "null_ret_1d_excl_first", "null_ret_1d_first_rows",
    "n_dupes", "missing_weekdays", "null_rsi", "null_mom", "null_vol", "business_days_since_max_date",
)


class QualityFailure(RuntimeError):
    """The verdict failed; raised so a scheduler sees a failed task."""


def quality_report(prices: DataFrame, features: DataFrame | None, as_of: str) -> DataFrame:
    """check, value, severity, passed for every check, then the verdict.

    The key, calendar and freshness checks share one (date, ticker) count table
    (one exchange); the NULL checks need the series window.  The check rows are
    gathered into one row (at most a dozen entries) so the verdict is derived in
    the same pass rather than by evaluating the checks twice.
    """
    if "date" not in prices.columns:
        raise ValueError("price table has no 'date' column")
    key = pick_column(prices.columns, TICKER_CANDIDATES)
    if "close" not in prices.columns and "Close" in prices.columns:
        prices = prices.withColumnRenamed("Close", "close")
    if key is None:
        # One unnamed series: NULL counts without instrument or return checks,
        # the whole-table gap estimate, and no key check.
        parts = [
            as_check_rows(dq_nulls_unkeyed(prices)),
            as_check_rows(dq_date_gaps_global(prices).select(F.col("missing_weekdays_estimate").alias("missing_weekdays"))),
        ]
        counts = prices
    else:
        counts = key_counts(prices, key)
        parts = [
            as_check_rows(dq_nulls(prices, key)),
            as_check_rows(duplicate_keys_from(counts)),
            as_check_rows(gaps_from(counts).agg(F.sum("missing_weekdays_estimate").cast("long").alias("missing_weekdays"))),
        ]
    if features is not None:
        nulls = dq_feature_nulls(features)
        if nulls.columns:
            parts.append(as_check_rows(nulls))
    parts.append(as_check_rows(freshness_from(counts, as_of).select("business_days_since_max_date")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    order = F.array_position(F.array(*[F.lit(c) for c in CHECK_ORDER]), F.col("check"))
    is_hard = F.col("check").isin(*HARD)
    limit = F.when(F.col("check") == "business_days_since_max_date", F.lit(FRESHNESS_LIMIT)).otherwise(F.lit(0))
    passed = F.when(is_hard, F.coalesce(F.col("value") <= limit, F.lit(False))).otherwise(F.lit(True))
    if "close" not in prices.columns:
        # There is no close to miss, so its check has no value and passes.
        passed = passed | (F.col("check") == "null_close")
    judged = rows.select(
        order.alias("i"),
        "check",
        "value",
        F.when(is_hard, F.lit("hard")).otherwise(F.lit("info")).alias("severity"),
        passed.alias("passed"),
    )
    gathered = judged.agg(F.sort_array(F.collect_list(F.struct("i", "check", "value", "severity", "passed"))).alias("r"))
    failed = F.size(F.filter("r", lambda x: ~x["passed"])).cast("long")
    verdict = F.struct(
        F.lit(len(CHECK_ORDER) + 1).alias("i"),
        F.lit("verdict").alias("check"),
        failed.alias("value"),
        F.lit("hard").alias("severity"),
        (failed == 0).alias("passed"),
    )
    out = gathered.select(F.explode(F.concat("r", F.array(verdict))).alias("x"))
    return out.select("x.check", "x.value", "x.severity", "x.passed")


def write_quality_report(prices: DataFrame, features: DataFrame | None, as_of: str, report_path: str) -> DataFrame:
    """Write the report as a table and return it as read back, whatever its verdict."""
    report = quality_report(prices, features, as_of)
    report.coalesce(1).write.mode("overwrite").parquet(report_path)
    return report.sparkSession.read.parquet(report_path)


def run_quality(prices: DataFrame, features: DataFrame | None, as_of: str, report_path: str | None = None) -> DataFrame:
    """Compute the report, write it (when a path is given) and raise on a failed verdict."""
    if report_path:
        report = write_quality_report(prices, features, as_of, report_path)
    else:
        report = quality_report(prices, features, as_of)
    require_pass(report)
    return report


def require_pass(report: DataFrame) -> None:
    """Raise ``QualityFailure`` unless the report's verdict passed."""
    verdict = report.where(F.col("check") == "verdict").select("passed", "value").first()
    if verdict is None or not verdict["passed"]:
        failed = 0 if verdict is None else verdict["value"]
        raise QualityFailure(f"quality verdict failed: {failed} hard check(s) failed")
