"""The panel-of-series model every window operator shares.

A price table is a panel: one series per instrument, rows ordered by date
ascending with NULL dates last.  Offsets and frames count rows, not days, so a
missing day is skipped, never filled.  Rows that repeat a (symbol, date) key
are ordered by their values (close, then the other prices and volume) so that
every operator, and every re-execution after a lost task, sees the same order.

All window operators over one series share ``series_window``; Catalyst then
plans one exchange on the instrument column and one sort for all of them.
Series too large for one task are evaluated in chunks instead (``panel``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

TIEBREAK = ("close", "open", "high", "low", "volume")


def clean_close(c: Column) -> Column:
    """NaN counts as missing: turn it into NULL."""
    return F.when(~F.isnan(c), c)


def series_window(df: DataFrame, key: str = "symbol") -> WindowSpec:
    """Rows of one series in date order, NULL dates last, value tiebreaks."""
    order = [F.col("date").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in TIEBREAK if c in df.columns]
    return Window.partitionBy(key).orderBy(*order)


def last_rows(w: WindowSpec, n: int) -> WindowSpec:
    """Frame of the current row and the n - 1 rows before it."""
    return w.rowsBetween(1 - n, 0)


def full_rows_mean(x: Column, w: WindowSpec, n: int) -> Column:
    """Mean of the last n rows, only when all n exist and are non-NULL."""
    frame = last_rows(w, n)
    return F.when(F.count(x).over(frame) == n, F.avg(x).over(frame))


def full_rows_stddev(x: Column, w: WindowSpec, n: int) -> Column:
    """Sample standard deviation of the last n rows, only when all n are non-NULL."""
    frame = last_rows(w, n)
    return F.when(F.count(x).over(frame) == n, F.stddev_samp(x).over(frame))


def ratio_change(x: Column, previous: Column) -> Column:
    """x / previous - 1; NULL when either is NULL or previous is 0."""
    return F.try_divide(x, previous) - F.lit(1.0)


def simple_return(close: Column, w: WindowSpec) -> Column:
    """Close over the previous row's close, minus one."""
    return ratio_change(close, F.lag(close, 1).over(w))
