"""One function per named query: ``fn(spark, base_dir) -> DataFrame``.

Each reads the tables it needs from ``base_dir`` (Parquet, one folder or file
per table).  Queries return a lazy result.  Jobs write their tables to a new
folder under the session's checkpoint folder and return one as read back.
Parameters such as ``as_of`` default to the values the jobs are normally run with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.operators import features as feat_ops
from sparkbars.operators import quality as dq
from sparkbars.operators import returns as ret_ops
from sparkbars.operators import serving, signals
from sparkbars.operators.backfill import backfill_plan as plan_backfill
from sparkbars.operators.peers import ticker_peers as closest_peers
from sparkbars.plans import features as feat_plans
from sparkbars.plans.cycle import run_daily_cycle
from sparkbars.plans.dashboard import publish_dashboard, refresh_dashboard
from sparkbars.plans.ingest import ingest_runs
from sparkbars.plans.quality import write_quality_report
from sparkbars.plans.warehouse import rebuild_warehouse
from sparkbars.session import new_folder, written
from sparkbars.sources import snapshots as snap
from sparkbars.sources import vendor
from sparkbars.sources.tables import canonical_prices, price_source, read_features, read_table

DEFAULT_AS_OF = "2025-01-03"


def _bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "equity_bars")


def _facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fact_prices")


def _features(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_features(spark, base_dir, "feat_daily")


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "snapshot_lines")


def _vendor(spark: SparkSession, base_dir: str):
    return tuple(read_table(spark, base_dir, n) for n in ("loader_runs", "vendor_pulls", "vendor_rows"))


# --- returns and features ----------------------------------------------------

def series_row_number(spark, base_dir):
    return ret_ops.series_row_number(_bars(spark, base_dir)).select("symbol", "date", "close", "rn")


def prices_canonical(spark, base_dir):
    return canonical_prices(price_source(spark, base_dir))


def gain_loss(spark, base_dir):
    return ret_ops.gain_loss(_bars(spark, base_dir))


def rolling_mean(spark, base_dir):
    return feat_ops.rolling_mean(_bars(spark, base_dir))


def ewm_mean(spark, base_dir):
    return feat_ops.ewm_mean(_bars(spark, base_dir))


def rsi(spark, base_dir):
    return feat_ops.rsi(_bars(spark, base_dir))


def momentum(spark, base_dir):
    return feat_ops.momentum(_bars(spark, base_dir))


def volatility(spark, base_dir):
    return feat_ops.volatility(_bars(spark, base_dir))


def features_daily(spark, base_dir):
    return feat_ops.features_daily(_bars(spark, base_dir))


def daily_returns(spark, base_dir):
    return ret_ops.daily_returns(_bars(spark, base_dir))


def returns_ffill(spark, base_dir):
    return ret_ops.returns_ffill(_bars(spark, base_dir))


def features_incremental(spark, base_dir):
    out = new_folder(spark, "features-incremental")
    table = feat_plans.keyed_copy(_features(spark, base_dir), f"{out}/features")
    return feat_plans.run_features_incremental(_bars(spark, base_dir), table, f"{out}/new_rows")


def feature_build(spark, base_dir):
    out = new_folder(spark, "feature-build")
    table = feat_plans.keyed_copy(_features(spark, base_dir), f"{out}/features")
    result, newest = feat_plans.run_feature_build(_bars(spark, base_dir), table)
    newest.write.parquet(f"{out}/newest_rows")
    return result


def fact_feature_refresh(spark, base_dir):
    """Features from the fact table's stored returns, upserted and joined to every fact row."""
    out = new_folder(spark, "fact-features")
    table = feat_plans.keyed_copy(_features(spark, base_dir), f"{out}/features")
    return feat_plans.refresh_from_facts(_facts(spark, base_dir), table, f"{out}/views").price_history


def index_features(spark, base_dir):
    return feat_plans.index_features(_facts(spark, base_dir))


def feature_history_audit(spark, base_dir):
    return feat_plans.feature_history_audit(
        read_features(spark, base_dir, "feat_daily_prior"), _features(spark, base_dir))


def feature_reconcile(spark, base_dir):
    return feat_plans.feature_reconcile(_bars(spark, base_dir), _features(spark, base_dir))


def features_recent(spark, base_dir):
    return serving.features_recent(_features(spark, base_dir))


# --- quality -----------------------------------------------------------------

def weekday_calendar(spark, base_dir):
    return dq.weekday_calendar(spark, _bars(spark, base_dir))


def ticker_span(spark, base_dir):
    return dq.ticker_span(_bars(spark, base_dir))


def weekday_coverage(spark, base_dir):
    return dq.weekday_coverage(_bars(spark, base_dir))


def expected_weekdays(spark, base_dir):
    return dq.expected_weekdays(_bars(spark, base_dir))


def dq_date_gaps(spark, base_dir):
    return dq.dq_date_gaps(_bars(spark, base_dir))


def ticker_gap_days(spark, base_dir):
    return dq.ticker_gap_days(_bars(spark, base_dir))


def dq_date_gaps_global(spark, base_dir):
    return dq.dq_date_gaps_global(_bars(spark, base_dir))


def dq_worst_gaps(spark, base_dir):
    return dq.dq_worst_gaps(_bars(spark, base_dir))


def dq_nulls(spark, base_dir):
    return dq.dq_nulls(_bars(spark, base_dir))


def dq_nulls_unkeyed(spark, base_dir):
    return dq.dq_nulls_unkeyed(_bars(spark, base_dir))


def dq_duplicate_keys(spark, base_dir):
    return dq.dq_duplicate_keys(_bars(spark, base_dir))


def dq_feature_nulls(spark, base_dir):
    return dq.dq_feature_nulls(_features(spark, base_dir))


def dq_freshness(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    return dq.dq_freshness(_bars(spark, base_dir), as_of)


def dq_verdict(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    return dq.dq_verdict(_bars(spark, base_dir), as_of)


def ticker_freshness(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    return dq.ticker_freshness(_bars(spark, base_dir), as_of)


def backfill_plan(spark, base_dir):
    return plan_backfill(_bars(spark, base_dir))


def quality_run(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    """Checks over the fact table when one exists, else the raw price table."""
    return write_quality_report(
        price_source(spark, base_dir), _features(spark, base_dir), as_of, new_folder(spark, "quality-report"))


def returns_quality_run(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    """Checks over a price table that stores returns but no close."""
    return write_quality_report(
        _facts(spark, base_dir).drop("close"), _features(spark, base_dir), as_of, new_folder(spark, "quality-report"))


# --- signals -----------------------------------------------------------------

def performance_report(spark, base_dir):
    return signals.performance_report(_facts(spark, base_dir))


def signal_ic(spark, base_dir):
    return signals.signal_ic(_features(spark, base_dir), _facts(spark, base_dir))


def return_forecast(spark, base_dir):
    """Forecasts by monthly models, which are written as a table of their own."""
    return signals.return_forecast(*_forecast_models(spark, base_dir))


def _forecast_models(spark, base_dir):
    rows = signals.with_next_return(_features(spark, base_dir), _facts(spark, base_dir))
    return rows, written(signals.monthly_models(rows), new_folder(spark, "forecast-models"))


def signal_backtest(spark, base_dir):
    """Daily long-short portfolios of the stored features and of the forecasts, whose weights are written as a table."""
    rows = signals.with_forecast(*_forecast_models(spark, base_dir))
    return signals.signal_backtest(written(signals.signal_weights(rows), new_folder(spark, "signal-weights")))


def ticker_peers(spark, base_dir):
    return closest_peers(_facts(spark, base_dir))


# --- serving -----------------------------------------------------------------

def latest_date(spark, base_dir):
    return serving.latest_date(_bars(spark, base_dir))


def latest_prices(spark, base_dir):
    return serving.latest_prices(_bars(spark, base_dir))


def latest_features(spark, base_dir):
    return serving.latest_features(_features(spark, base_dir))


def price_history(spark, base_dir):
    return serving.price_history(_bars(spark, base_dir), _features(spark, base_dir))


def ticker_list(spark, base_dir):
    return serving.ticker_list(_bars(spark, base_dir))


def ticker_series(spark, base_dir, ticker: str | None = None):
    bars = _bars(spark, base_dir)
    return serving.ticker_series(bars, _features(spark, base_dir), ticker or bars.agg(F.min("symbol")).scalar())


def market_snapshot(spark, base_dir):
    return serving.market_snapshot(_bars(spark, base_dir), _features(spark, base_dir))


def prices_preview(spark, base_dir):
    return serving.first_returns(_bars(spark, base_dir), 5)


def dashboard_refresh(spark, base_dir):
    views = refresh_dashboard(_bars(spark, base_dir), _features(spark, base_dir))
    return publish_dashboard(views, new_folder(spark, "dashboard")).latest_prices


# --- snapshots and warehouse -------------------------------------------------

def csv_glob_scan(spark, base_dir):
    return snap.csv_glob_scan(_lines(spark, base_dir))


def snapshot_validate(spark, base_dir):
    return written(snap.snapshot_validate(_lines(spark, base_dir)), new_folder(spark, "quarantine"))


def raw_prices_typed(spark, base_dir):
    return snap.raw_prices_typed(_lines(spark, base_dir))


def warehouse_summary(spark, base_dir):
    return snap.warehouse_summary(snap.raw_prices_typed(_lines(spark, base_dir)))


def warehouse_rebuild(spark, base_dir):
    return rebuild_warehouse(spark, _lines(spark, base_dir), new_folder(spark, "warehouse")).facts


def snapshot_latest_bars(spark, base_dir):
    return snap.snapshot_latest_bars(_lines(spark, base_dir))


def stored_returns(spark, base_dir):
    facts = _facts(spark, base_dir).withColumnRenamed("symbol", "ticker")
    return ret_ops.returns_attach(canonical_prices(_bars(spark, base_dir)), facts)


def landed_bars(spark, base_dir):
    downloads = vendor.daily_ingest(*_vendor(spark, base_dir))
    snapshots = snap.raw_prices_typed(_lines(spark, base_dir))
    columns = ("date", *vendor.FIELDS, "symbol")
    return vendor.feeds_union(
        snapshots.select(*columns, F.lit("snapshot").alias("feed")), downloads.select(*columns, F.lit("download").alias("feed")))


def adjusted_history(spark, base_dir):
    return snap.adjusted_history(_lines(spark, base_dir))


def adjustment_events(spark, base_dir):
    return snap.adjustment_events(_lines(spark, base_dir))


def point_in_time_features(spark, base_dir):
    return snap.point_in_time_features(_lines(spark, base_dir))


def snapshot_revisions(spark, base_dir):
    return snap.snapshot_revisions(_lines(spark, base_dir))


def snapshot_file_audit(spark, base_dir):
    return snap.snapshot_file_audit(_lines(spark, base_dir))


def latest_bar_per_symbol(spark, base_dir):
    """Batch form of the streaming latest-bar table, for backfills and checks."""
    from sparkbars.streaming.latest import latest_bar_per_symbol as latest

    return latest(snap.type_lines(snap.current_lines(_lines(spark, base_dir))))


def symbol_count_approx(spark, base_dir):
    return snap.symbol_count_approx(_lines(spark, base_dir))


# --- vendor frames -----------------------------------------------------------

def universe_scan(spark, base_dir):
    return vendor.universe_scan(*_vendor(spark, base_dir))


def vendor_flatten(spark, base_dir):
    return vendor.vendor_flatten(read_table(spark, base_dir, "vendor_rows"))


def vendor_to_bars(spark, base_dir):
    _, pulls, rows = _vendor(spark, base_dir)
    return vendor.vendor_to_bars(pulls, rows)


def feed_rejects(spark, base_dir):
    _, pulls, rows = _vendor(spark, base_dir)
    return vendor.feed_rejects(pulls, rows)


def daily_ingest(spark, base_dir):
    return ingest_runs(*_vendor(spark, base_dir), new_folder(spark, "ingest")).bars


def daily_cycle(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    return run_daily_cycle(*_vendor(spark, base_dir), new_folder(spark, "cycle"), as_of).views.price_history


# --- additional checks -------------------------------------------------------

def feature_freshness(spark, base_dir):
    return dq.feature_freshness(_bars(spark, base_dir), _features(spark, base_dir))


def ingest_run_summary(spark, base_dir):
    return vendor.ingest_run_summary(*_vendor(spark, base_dir))
