"""Small hand-built price tables for the edge-case tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sparkbars.sources.tables import RAW_PRICE_SCHEMA

JAN = dt.date(2024, 1, 1)  # a Monday


def day(n: int) -> dt.date:
    """n-th of January 2024."""
    return dt.date(2024, 1, n)


def weekdays(n: int, start: dt.date = JAN) -> list[dt.date]:
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def bars(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows of (symbol, date, close); the other prices copy close, volume is 1000."""
    data = [(d, c, c, c, c, 1000, s) for s, d, c in rows]
    return spark.createDataFrame(data, RAW_PRICE_SCHEMA)


def series(spark: SparkSession, closes: list, symbol: str = "AAA") -> DataFrame:
    return bars(spark, [(symbol, d, c) for d, c in zip(weekdays(len(closes)), closes)])


def zigzag(n: int = 40) -> list[float]:
    out = [100.0]
    for i in range(1, n):
        out.append(out[-1] + (2.0 if i % 2 == 1 else -1.0))
    return out


def column(df: DataFrame, name: str, order: str = "date") -> list:
    return [r[name] for r in df.orderBy(order).collect()]
