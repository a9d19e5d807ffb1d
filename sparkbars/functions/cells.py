"""Validation and typing of the text cells of landed CSV snapshots.

A snapshot line carries seven text cells.  A non-NULL cell is valid when:
  date    begins with a real calendar date yyyy-MM-dd, followed by the end or
          a space (a time and UTC offset after it are ignored);
  prices  are decimal numbers: optional sign, digits with an optional fraction
          or a bare fraction, optional exponent ('nan' and 'inf' are rejected);
  volume  is digits, optionally followed by '.' and zeros ('1234.0' is 1234).
symbol and NULL cells are always valid.  Typing never fails on a valid line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_FIELDS = ("open", "high", "low", "close")
CELL_ORDER = ("date", "open", "high", "low", "close", "volume")

# Patterns the cells must match (Java regular expressions).
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( |\z)"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
VOLUME_PATTERN = r"^[0-9]+(\.0*)?\z"


def parsed_date(cell: Column) -> Column:
    """The leading yyyy-MM-dd as a date; NULL when it is not a real calendar date."""
    return F.when(cell.rlike(DATE_PATTERN), F.substring(cell, 1, 10).try_cast("date"))


def date_ok(cell: Column) -> Column:
    return cell.isNull() | parsed_date(cell).isNotNull()


def decimal_ok(cell: Column) -> Column:
    return cell.isNull() | cell.rlike(DECIMAL_PATTERN)


def volume_ok(cell: Column) -> Column:
    return cell.isNull() | (cell.rlike(VOLUME_PATTERN) & parsed_volume(cell).isNotNull())


def parsed_volume(cell: Column) -> Column:
    """Whole-number text (with an optional '.000' tail) as bigint."""
    return F.regexp_extract(cell, r"^([0-9]+)", 1).try_cast("long")


def cell_checks() -> list[tuple[str, Column]]:
    """(column, is-valid) pairs in the order a failing line is reported."""
    checks = [("date", date_ok(F.col("date")))]
    checks += [(c, decimal_ok(F.col(c))) for c in PRICE_FIELDS]
    checks.append(("volume", volume_ok(F.col("volume"))))
    return checks


def line_is_valid() -> Column:
    valid = F.lit(True)
    for _, ok in cell_checks():
        valid = valid & ok
    return valid


def first_failing_column() -> Column:
    """Name of the first failing cell in report order, NULL on a valid line."""
    expr = F.lit(None).cast("string")
    for name, ok in reversed(cell_checks()):
        expr = F.when(~ok, F.lit(name)).otherwise(expr)
    return expr


def typed_cells() -> list[Column]:
    """The seven cells cast to the raw price schema; only valid lines are passed."""
    return [
        parsed_date(F.col("date")).alias("date"),
        *[F.col(c).try_cast("double").alias(c) for c in PRICE_FIELDS],
        parsed_volume(F.col("volume")).alias("volume"),
        F.upper(F.col("symbol")).alias("symbol"),
    ]
