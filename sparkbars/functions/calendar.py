"""Weekday arithmetic as plain column expressions.

Counting Monday-Friday days between two dates needs no calendar table: let
n be the days since Monday 1970-01-05; then ``5 * floor(n / 7) + least(n mod 7, 5)``
is the number of weekdays in [1970-01-05, d), and the weekdays in [a, b) are
the difference of that ordinal at b and at a.  Holidays are not removed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_MONDAY = "1970-01-05"


def weekday_ordinal(d: Column) -> Column:
    """Number of Monday-Friday days in [1970-01-05, d); negative before it."""
    n = F.datediff(d, F.lit(EPOCH_MONDAY).cast("date"))
    return (F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))).cast("long")


def weekdays_between(a: Column, b: Column) -> Column:
    """Monday-Friday days d with earlier <= d < later, for a and b in either order."""
    return F.abs(weekday_ordinal(b) - weekday_ordinal(a))


def weekdays_inclusive(first: Column, last: Column) -> Column:
    """Monday-Friday days in [first, last], both ends included."""
    return weekday_ordinal(F.date_add(last, 1)) - weekday_ordinal(first)


def is_weekday(d: Column) -> Column:
    """True for Monday to Friday (``weekday`` counts Monday as 0)."""
    return F.weekday(d) < 5


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
