"""Landed CSV snapshot files: current versions, validation, typing and sinks.

A loader writes one CSV per run date (``.../equity_prices_YYYYMMDD.csv``).  A
rerun lands the same file name again later the same day; the latest landing
replaces the earlier one.  The landed lines arrive either as real CSV files
(``read_snapshot_csv``) or as a table of lines with ``file_name, landed_at,
line_no`` and the seven text cells (``snapshot_lines``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkbars.functions.cells import first_failing_column, line_is_valid, parsed_date, typed_cells
from sparkbars.operators.features import newest_features
from sparkbars.session import dealt

CELLS = ("date", "open", "high", "low", "close", "volume", "symbol")
# The run date ends the file's name, or the name of the folder that holds its one part.
RUN_DATE_PATTERN = r"([0-9]{8})(?:\.csv|/[^/]*)$"


def run_date(file_name) -> F.Column:
    """The YYYYMMDD run date in the name of a snapshot file or of its folder."""
    return F.to_date(F.regexp_extract(file_name, RUN_DATE_PATTERN, 1), "yyyyMMdd")


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail fast when the input has no row (reads at most one row)."""
    if df.isEmpty():
        raise FileNotFoundError(f"no {what} found")
    return df


def current_lines(lines: DataFrame) -> DataFrame:
    """Lines of the latest landed version of each file name.

    The latest landing per file is a small aggregate, which each task keeps as
    a hash table for its files; so the lines are not sorted, and adaptive
    execution can split a file that holds many of them.
    """
    latest = lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    return lines.join(latest.hint("shuffle_hash"), ["file_name", "landed_at"], "left_semi")


def csv_glob_scan(lines: DataFrame) -> DataFrame:
    """All current snapshot lines as one text table; fails when there are none."""
    require_rows(lines, "snapshot file")
    return current_lines(lines).select("file_name", "line_no", *CELLS)


def snapshot_validate(lines: DataFrame) -> DataFrame:
    """Quarantine: file_name, line_no, the first failing column and its text."""
    cur = current_lines(lines).withColumn("column", first_failing_column())
    bad = cur.where(F.col("column").isNotNull())
    value = F.coalesce(*[F.when(F.col("column") == c, F.col(c)) for c in CELLS[:-1]])
    return bad.select("file_name", "line_no", "column", value.alias("value"))


def type_lines(lines: DataFrame) -> DataFrame:
    """Valid lines typed to the raw price schema, with their file and line."""
    return lines.where(line_is_valid()).select(
        "file_name", "line_no", *[c for c in lines.columns if c in ("landed_at", "run_id")], *typed_cells()
    )


def raw_prices_typed(lines: DataFrame) -> DataFrame:
    """file_name, line_no, date, open, high, low, close, volume, symbol for valid current lines."""
    return type_lines(current_lines(lines)).drop("landed_at", "run_id")


def warehouse_summary(raw: DataFrame) -> DataFrame:
    """total_rows and the exact number of distinct symbols (already upper-cased)."""
    return raw.agg(F.count(F.lit(1)).alias("total_rows"), F.count_distinct("symbol").alias("symbols"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Current lines with ``file_no``, which is greater for a newer file.

    A file is newer by its run date, then its landing, then its name.  The order is found
    once per file, so comparing two lines compares two numbers.
    """
    files = lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    in_order = files.withColumn("run_date", run_date(F.col("file_name"))).orderBy("run_date", "landed_at", "file_name")
    numbered = in_order.withColumn("file_no", F.monotonically_increasing_id())
    return lines.join(numbered.hint("shuffle_hash"), ["file_name", "landed_at"])


def newest_bars(typed: DataFrame, *rank: str) -> DataFrame:
    """The bar of each (symbol, date) whose line has the greatest ``rank``.

    ``max_by`` is combined map-side, so an instrument that every loader carries
    never funnels all its lines into one task.
    """
    keyed = typed.where(F.col("date").isNotNull() & F.col("symbol").isNotNull())
    values = [c for c in typed.columns if c not in ("symbol", "date")]
    best = keyed.groupBy("symbol", "date").agg(F.max_by(F.struct(*values), F.struct(*rank)).alias("bar"))
    return best.select("symbol", "date", "bar.*")


def snapshot_latest_bars(lines: DataFrame) -> DataFrame:
    """One bar per (symbol, date) from the file with the latest run date.

    Ties go to the later landing, then the greater file name, then the greater line.
    """
    typed = type_lines(current_lines(lines)).withColumn("run_date", run_date(F.col("file_name")))
    best = newest_bars(typed, "run_date", "landed_at", "file_name", "line_no")
    return best.select("symbol", "date", "open", "high", "low", "close", "volume", "run_date")


def adjusted_history(lines: DataFrame) -> DataFrame:
    """One continuous price series per symbol from overlapping, back-adjusted snapshots.

    Returns symbol, date, close (of the newest file with this bar), adj_close and ret_1d.  The
    closes of one file share one adjustment and those of another need not, so each return is taken inside the
    newest file that holds both its dates, and only where none does from the two closes returned.
    ``adj_close`` equals the last close and goes back from there by the returns.  Bars without a
    date, symbol or positive close are left out.

    Inside a file, a date's neighbour is the last earlier date that the file holds for the symbol.
    Where a file holds both of two successive dates of the whole series, that neighbour is the
    later one of all files' neighbours, so the pairs are found by aggregation, without a join.
    """
    typed = numbered_lines(lines).where(line_is_valid()).select("file_no", "line_no", *typed_cells())
    rows = lines.count()
    # One exchange serves both steps inside a file and symbol, which hold no more rows than a file has dates.
    in_file = dealt(usable_bars(typed), rows, "file_no", "symbol").groupBy("file_no", "symbol", "date").agg(
        F.max_by("close", "line_no").alias("close"))
    before = Window.partitionBy("file_no", "symbol").orderBy("date")
    pairs = in_file.withColumn("before", F.lag("date").over(before)).withColumn(
        "ratio", F.col("close") / F.lag("close").over(before))
    per_pair = pairs.groupBy("symbol", "date", "before").agg(
        F.max("file_no").alias("file_no"), F.max_by("close", "file_no").alias("close"),
        F.max_by("ratio", "file_no").alias("ratio"))
    daily = per_pair.groupBy("symbol", "date").agg(
        F.max_by("close", "file_no").alias("close"), F.max("before").alias("before"), F.max_by("ratio", "before").alias("ratio"))

    forward = Window.partitionBy("symbol").orderBy("date")
    shared = F.col("before") == F.lag("date").over(forward)
    joined = dealt(daily, rows, "symbol").withColumn(
        "ratio", F.when(shared, F.col("ratio")).otherwise(F.col("close") / F.lag("close").over(forward)))
    backward = Window.partitionBy("symbol").orderBy(F.desc("date"))
    later = F.coalesce(F.product("ratio").over(backward.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    return joined.select("symbol", "date", "close", (F.first("close").over(backward) / later).alias("adj_close"),
                         (F.col("ratio") - 1).alias("ret_1d"))


def usable_bars(typed: DataFrame) -> DataFrame:
    """Typed bars with a date, a symbol and a positive close."""
    return typed.where(F.col("date").isNotNull() & F.col("symbol").isNotNull() & (F.col("close") > 0))


def adjustment_events(lines: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Dividends and splits, recovered from the way each symbol's successive snapshots restate its history.

    Returns symbol, prev_run_date, run_date, shared_dates, price_factor and volume_factor for every two
    neighbouring run dates of a symbol between which its prices were rescaled by more than ``tolerance``.
    The factors are medians over the dates that both hold, so single revised bars do not move them: a
    two-for-one split gives 0.5 and 2, a dividend of one percent 0.99 and 1.

    Each bar meets its successor in a window over one (symbol, date), which holds one row per run
    date.  A pair of run dates counts only if the symbol has no run date between them.
    """
    typed = numbered_lines(lines).where(line_is_valid()).select("file_no", "run_date", "line_no", *typed_cells())
    in_file = usable_bars(typed).groupBy("run_date", "file_no", "symbol", "date").agg(
        F.max_by("close", "line_no").alias("close"), F.max_by("volume", "line_no").alias("volume"))
    bars = in_file.groupBy("run_date", "symbol", "date").agg(
        F.max_by("close", "file_no").alias("close"), F.max_by("volume", "file_no").alias("volume"))
    runs = Window.partitionBy("symbol", "date").orderBy("run_date")
    pairs = bars.where(F.col("run_date").isNotNull()).select(
        "symbol", F.col("run_date").alias("prev_run_date"), F.lead("run_date").over(runs).alias("run_date"),
        (F.lead("close").over(runs) / F.col("close")).alias("price"),
        F.when((F.col("volume") > 0) & (F.lead("volume").over(runs) > 0), F.lead("volume").over(runs) / F.col("volume")).alias("volume"))
    # Run dates without a successor on some date stay, so that every run date of a symbol is known below.
    factors = pairs.groupBy("symbol", "prev_run_date", "run_date").agg(
        F.count(F.lit(1)).alias("shared_dates"), F.median("price").alias("price_factor"), F.median("volume").alias("volume_factor"))
    later = Window.partitionBy("symbol").orderBy(F.unix_date("prev_run_date")).rangeBetween(1, Window.unboundedFollowing)
    return factors.withColumn("next_run", F.min("prev_run_date").over(later)).where(
        (F.col("run_date") == F.col("next_run")) & (F.abs(F.col("price_factor") - 1) > tolerance)).drop("next_run")


def point_in_time_features(lines: DataFrame) -> DataFrame:
    """Each snapshot's newest features per symbol, from that file alone, with the return that followed.

    Returns file_name, symbol, date, known_at, close, rsi_14, momentum_10d, vol_21d and next_ret_1d, one row
    per file and symbol for the last date that the file holds.  ``known_at`` is when the file landed.  A
    model trained on these rows sees nothing that was not known then; only ``next_ret_1d``, its
    target, comes from the whole history.  Features are NULL where the file holds too few dates.
    """
    typed = usable_bars(type_lines(current_lines(lines)))
    # One exchange serves all steps inside a file and symbol, which hold no more rows than a file has dates.
    bars = dealt(typed, lines.count(), "file_name", "symbol").groupBy("file_name", "symbol", "date").agg(
        F.max("landed_at").alias("known_at"), F.max_by("close", "line_no").alias("close"))
    newest = newest_features(bars, "file_name", "symbol")
    series = Window.partitionBy("symbol").orderBy("date")
    following = adjusted_history(lines).select("symbol", "date", F.lead("ret_1d").over(series).alias("next_ret_1d"))
    return newest.join(following, ["symbol", "date"], "left").select(
        "file_name", "symbol", "date", "known_at", "close", "rsi_14", "momentum_10d", "vol_21d", "next_ret_1d")


def snapshot_revisions(lines: DataFrame) -> DataFrame:
    """(symbol, date) keys whose close differs between snapshot lines."""
    typed = raw_prices_typed(lines).where(
        F.col("date").isNotNull() & F.col("symbol").isNotNull() & F.col("close").isNotNull()
    )
    per_close = typed.groupBy("symbol", "date", "close").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_close.groupBy("symbol", "date").agg(
        F.sum("n").cast("long").alias("n_lines"),
        F.count(F.lit(1)).alias("n_closes"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )
    return per_key.where(F.col("n_closes") >= 2)


def snapshot_file_audit(lines: DataFrame) -> DataFrame:
    """One row per landed file version with its size, bad lines, symbols and dates.

    ``current`` compares each version with the latest landing of its file name,
    a window over the per-version summary (one row per version, not per line).
    """
    from sparkbars.functions.calendar import utc_date

    ok = line_is_valid()
    per_version = lines.groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(ok, 0).otherwise(1)).cast("long").alias("bad_lines"),
        F.count_distinct(F.when(ok, F.upper("symbol"))).alias("symbols"),
        F.min(F.when(ok, parsed_date(F.col("date")))).alias("min_date"),
        F.max(F.when(ok, parsed_date(F.col("date")))).alias("max_date"),
    )
    latest = F.max("landed_at").over(Window.partitionBy("file_name"))
    rd = run_date(F.col("file_name"))
    return per_version.select(
        "file_name",
        "landed_at",
        rd.alias("run_date"),
        "lines",
        "bad_lines",
        "symbols",
        "min_date",
        "max_date",
        (F.col("landed_at") == latest).alias("current"),
        F.datediff(utc_date(F.col("landed_at")), rd).alias("lag_days"),
    )


def symbol_count_approx(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct symbols with a landed bar per date, from a mergeable HLL sketch.

    Small counts are exact (the sketch keeps a coupon list); larger ones lie
    within about 1% standard error at lg_k = 14.  Sketches combine map-side,
    so the shuffle carries one sketch per date per task.
    """
    typed = raw_prices_typed(lines).where(F.col("date").isNotNull() & F.col("symbol").isNotNull())
    return typed.groupBy("date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("symbol", lg_k)).alias("symbols")
    )


# --- CSV files -------------------------------------------------------------

CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CELLS])


def read_snapshot_csv(spark: SparkSession, pattern: str, partition_cols: tuple[str, ...] = ()) -> DataFrame:
    """Landed CSV snapshot files as snapshot lines: file_name, landed_at, line_no and the seven text cells.

    Every cell is read as a string and typed later by name; ``file_name`` is the
    source path, ``landed_at`` the time the file was written.  ``partition_cols`` are read, as text, from
    the names of the folders below ``pattern``.  Fails when no file matches.
    """
    cells = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .schema(T.StructType([*CSV_SCHEMA, *(T.StructField(c, T.StringType()) for c in partition_cols)]))
        .csv(pattern)
    )
    # A large file is read in several pieces, each in order.
    in_file = Window.partitionBy("file_name").orderBy("piece", "place")
    return cells.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("piece"), F.monotonically_increasing_id().alias("place"), *CELLS,
        *partition_cols,
    ).select("file_name", "landed_at", F.row_number().over(in_file).alias("line_no"), *CELLS, *partition_cols)


def write_snapshot_csv(bars: DataFrame, out_dir: str, partition_cols: list[str], order: tuple[str, ...] = ()) -> None:
    """Write one headed CSV snapshot per partition value, sorted by symbol, date and ``order``.

    Dynamic partition overwrite replaces only the snapshots present in ``bars``,
    so rerunning a run date replaces its snapshot and leaves the others; a run
    with no rows writes nothing.  NaN, which is no number in a snapshot cell, is left empty.
    """
    columns = [c for c in bars.columns if c not in order]
    prices = {c: F.when(~F.isnan(c), F.col(c)) for c in CELLS if dict(bars.dtypes).get(c) == "double"}
    (
        bars.withColumns(prices).repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "symbol", "date", *order).select(*columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .partitionBy(*partition_cols)
        .csv(out_dir)
    )
