"""Downloaded vendor frames: header flattening, column matching and bars.

Each download (a *pull*) of one ticker-list entry lands as rows of
``(pull_id, bar_ts, cells)``, where ``cells`` holds the frame's columns in
order as ``(level0, level1, value)``.  Headers vary between frames: one level
(``Open``), field then ticker (``Close``/``QVTX``), ticker then field, or
pre-joined names (``Close_QVTX``, ``close_px``).

A column name is the non-empty header levels joined by ``_``, lower-cased,
spaces turned into ``_``.  For field f and ticker t (trimmed, lower-cased) the
column is the first existing of ``f``, ``f_t``, ``t_f``, else the leftmost name
starting with ``f_``.

The layout of a pull is resolved once, on a one-row-per-pull table, and the
frame rows then pick their cells by position; the rows never group by pull.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("open", "high", "low", "close", "volume")
WINDOW_DAYS = 120


def listed_tickers(runs: DataFrame) -> DataFrame:
    """run_id, position (1-based), requested, symbol for every entry of each run's ticker list.

    The list is typed by people: entries are trimmed of spaces and upper-cased
    for the symbol; repeated entries are kept and empty ones are marked by an
    empty symbol, as each entry becomes its own download.
    """
    entries = runs.select("run_id", F.posexplode(F.split(F.col("tickers"), ",")).alias("pos", "requested"))
    return entries.select(
        "run_id", (F.col("pos") + 1).cast("int").alias("position"), "requested",
        pull_symbol(F.col("requested")).alias("symbol"),
    )


def flat_name(cell: Column) -> Column:
    """Joined, lower-cased header name of one cell struct."""
    levels = F.filter(F.array(cell["level0"], cell["level1"]), lambda x: x.isNotNull() & (x != ""))
    return F.regexp_replace(F.lower(F.array_join(levels, "_")), " ", "_")


def pull_symbol(requested: Column) -> Column:
    """The ticker a pull stands for: the list entry trimmed of spaces, upper-cased."""
    return F.upper(F.trim(requested))


def frame_layouts(rows: DataFrame) -> DataFrame:
    """pull_id and the flattened column names of its frame (from its earliest row)."""
    first = rows.groupBy("pull_id").agg(F.min_by("cells", "bar_ts").alias("cells"))
    return first.select("pull_id", F.transform("cells", flat_name).alias("names"))


def vendor_flatten(rows: DataFrame) -> DataFrame:
    """pull_id, position (1-based), name for every cell of each pull's frame."""
    return frame_layouts(rows).select("pull_id", F.posexplode("names").alias("pos", "name")).select(
        "pull_id", (F.col("pos") + 1).cast("int").alias("position"), "name"
    )


def field_position(names: Column, field: str, ticker: Column) -> Column:
    """1-based position of the column for ``field``; 0 when there is none."""
    exact = [F.lit(field), F.concat(F.lit(field + "_"), ticker), F.concat(ticker, F.lit("_" + field))]
    prefixed = F.array_position(F.transform(names, lambda n: n.startswith(field + "_")), F.lit(True))
    pos = prefixed
    for cand in reversed(exact):
        found = F.array_position(names, cand)
        pos = F.when(found > 0, found).otherwise(pos)
    return pos.cast("int")


def pull_layouts(pulls: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per pull: run, symbol, whether it has rows and a date index, and
    the position of each field's column (0 when missing)."""
    layouts = frame_layouts(rows)
    p = pulls.join(layouts, "pull_id", "left")
    ticker = F.lower(F.trim(F.col("requested")))
    out = p.select(
        "pull_id",
        "run_id",
        pull_symbol(F.col("requested")).alias("symbol"),
        F.col("names").isNotNull().alias("has_rows"),
        F.coalesce(F.lower(F.col("index_name")) == "date", F.lit(False)).alias("has_date"),
        *[F.coalesce(field_position(F.col("names"), f, ticker), F.lit(0)).alias(f"pos_{f}") for f in FIELDS],
    )
    missing = F.filter(
        F.array(*[F.when(F.col(f"pos_{f}") == 0, F.lit(f)) for f in FIELDS]), lambda x: x.isNotNull()
    )
    reason = (
        F.when(~F.col("has_rows"), F.lit("empty"))
        .when(F.size(missing) > 0, F.concat(F.lit("missing:"), F.array_join(missing, ",")))
        .when(~F.col("has_date"), F.lit("no_date"))
    )
    return out.withColumn("reason", reason)


def feed_rejects(pulls: DataFrame, rows: DataFrame) -> DataFrame:
    """pull_id, run_id, symbol, reason for every pull the loader cannot use."""
    return pull_layouts(pulls, rows).where(F.col("reason").isNotNull()).select("pull_id", "run_id", "symbol", "reason")


def vendor_to_bars(pulls: DataFrame, rows: DataFrame) -> DataFrame:
    """pull_id, date, open, high, low, close, volume, symbol for every row of a usable pull.

    Values are copied as they are (NULL cells pass); volume becomes a whole number.
    """
    return _timed_bars(pulls, rows).drop("bar_ts")


def _timed_bars(pulls: DataFrame, rows: DataFrame) -> DataFrame:
    """Bars of usable pulls with the time that their row carries."""
    usable = pull_layouts(pulls, rows).where(F.col("reason").isNull())
    joined = rows.join(usable.drop("run_id", "reason", "has_rows", "has_date"), "pull_id")

    def value(f: str) -> Column:
        return F.element_at(F.col("cells"), F.col(f"pos_{f}"))["value"]

    return joined.select(
        "pull_id",
        "bar_ts",
        F.to_date("bar_ts").alias("date"),
        *[value(f).alias(f) for f in FIELDS[:-1]],
        # NaN has no whole number; it is a gap.
        F.round(F.when(~F.isnan(value("volume")), value("volume"))).cast("long").alias("volume"),
        "symbol",
    )


def feeds_union(*feeds: DataFrame) -> DataFrame:
    """Accepted bars of several normalisations appended, duplicates kept."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out


def in_run_window(date: Column, as_of: Column, days: int = WINDOW_DAYS) -> Column:
    """as_of - days <= date <= as_of."""
    return date.between(F.date_sub(as_of, days), as_of)


def universe_scan(runs: DataFrame, pulls: DataFrame, rows: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """run_id, pull_id, symbol, date: each run's landed rows for its listed tickers
    inside the window ending on its run date."""
    listed = pulls.where(F.trim(F.col("requested")) != "").join(runs.select("run_id", "as_of"), "run_id")
    joined = rows.select("pull_id", F.to_date("bar_ts").alias("date")).join(
        listed.select("pull_id", "run_id", pull_symbol(F.col("requested")).alias("symbol"), "as_of"), "pull_id"
    )
    return joined.where(in_run_window(F.col("date"), F.col("as_of"), days)).select("run_id", "pull_id", "symbol", "date")


INGEST_COLUMNS = ("run_id", "as_of", "date", *FIELDS, "symbol")


def accepted_bars(runs: DataFrame, pulls: DataFrame, rows: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Each run's accepted bars with their loader, pull and time, inside the window ending on its run date."""
    run_of = pulls.select("pull_id", "run_id").join(runs.select("run_id", "loader", "as_of"), "run_id")
    joined = _timed_bars(pulls, rows).join(run_of, "pull_id")
    return joined.where(in_run_window(F.col("date"), F.col("as_of"), days))


def daily_ingest(runs: DataFrame, pulls: DataFrame, rows: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """run_id, as_of and the seven snapshot columns for each run's accepted bars."""
    return accepted_bars(runs, pulls, rows, days).select(*INGEST_COLUMNS)


def ingest_run_summary(runs: DataFrame, pulls: DataFrame, rows: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Per loader run: list entries, accepted and rejected pulls, accepted bars and symbols.

    The per-pull layout table and the accepted bars are both reduced to one row
    per run before they meet the run table.
    """
    layouts = pull_layouts(pulls, rows)
    per_pull = layouts.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).cast("long").alias("accepted_pulls"),
        F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).cast("long").alias("rejected_pulls"),
    )
    bars = daily_ingest(runs, pulls, rows, days)
    per_bar = bars.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("bars"), F.count_distinct("symbol").alias("symbols")
    )
    out = runs.select("run_id", "loader", "as_of").join(per_pull, "run_id", "left").join(per_bar, "run_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "run_id",
        "loader",
        "as_of",
        F.coalesce("entries", zero).alias("entries"),
        F.coalesce("accepted_pulls", zero).alias("accepted_pulls"),
        F.coalesce("rejected_pulls", zero).alias("rejected_pulls"),
        F.coalesce("bars", zero).alias("bars"),
        F.coalesce("symbols", zero).alias("symbols"),
    )
