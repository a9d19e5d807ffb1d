"""Which downloads would repair the gaps of a price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.functions.calendar import is_weekday
from sparkbars.operators.series import clean_close

# A loader downloads the run date and this many calendar days before it.
WINDOW_DAYS = 120


def priced_days(bars: DataFrame) -> DataFrame:
    """symbol, date, priced: the dates on which a symbol has a row, and whether any has a close other than 0."""
    close = clean_close(F.col("close"))
    return bars.where(F.col("date").isNotNull() & F.col("symbol").isNotNull()).groupBy("symbol", "date").agg(
        F.coalesce(F.max(close != 0), F.lit(False)).alias("priced"))


def trading_days(days: DataFrame, spans: DataFrame) -> DataFrame:
    """Weekdays on which at least half of the symbols whose span holds the day have a row.

    Spans are counted by their ends: one more symbol from its first date on, one less after its
    last.  The running total goes over one row per calendar date, however many symbols there are.
    """
    ends = spans.select(F.explode(F.array(
        F.struct(F.col("first").alias("date"), F.lit(1).alias("change")),
        F.struct(F.date_add("last", 1).alias("date"), F.lit(-1).alias("change")))).alias("end")).select("end.*")
    per_date = days.groupBy("date").agg(F.count(F.lit(1)).alias("present"), F.lit(0).cast("long").alias("change")).unionByName(
        ends.groupBy("date").agg(F.lit(0).cast("long").alias("present"), F.sum("change").alias("change")))
    totals = per_date.groupBy("date").agg(F.sum("present").alias("present"), F.sum("change").alias("change"))
    open_spans = F.sum("change").over(Window.orderBy("date"))
    return totals.withColumn("expected", open_spans).where(
        (F.col("present") > 0) & (2 * F.col("present") >= F.col("expected")) & is_weekday(F.col("date"))).select("date")


def backfill_plan(bars: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """symbol, as_of, first_missing, missing_days: the fewest downloads that cover every missing trading day.

    A trading day inside a symbol's span is missing without a usable close.  Each download starts
    at the earliest missing day that the ones before leave open, and none runs past the table's
    last date.  A symbol's days are held as one array, which is never longer than the calendar.
    """
    days = priced_days(bars)
    spans = days.groupBy("symbol").agg(
        F.min("date").alias("first"), F.max("date").alias("last"),
        F.collect_list(F.when(F.col("priced"), F.col("date"))).alias("priced"))
    calendar = trading_days(days, spans).agg(F.array_sort(F.collect_list("date"))).scalar()
    last_date = days.agg(F.max("date")).scalar()

    in_span = F.filter("calendar", lambda d: d.between(F.col("first"), F.col("last")))
    missing = spans.withColumn("calendar", calendar).select("symbol", F.array_except(in_span, "priced").alias("missing"))
    starts = F.aggregate(
        "missing", F.array().cast("array<date>"),
        lambda found, d: F.when(
            (F.size(found) == 0) | (d > F.date_add(F.try_element_at(found, F.lit(-1)), window_days)),
            F.concat(found, F.array(d))).otherwise(found))
    planned = missing.select("symbol", "missing", F.explode(starts).alias("first_missing"))
    end = F.date_add("first_missing", window_days)
    covered = F.filter("missing", lambda d: d.between(F.col("first_missing"), end))
    return planned.select(
        "symbol", F.least(end, last_date).alias("as_of"), "first_missing", F.size(covered).cast("long").alias("missing_days"))
