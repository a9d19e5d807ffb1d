"""Reading the warehouse tables.

Tables are Parquet folders or files under a base directory.  Consumers adapt
to the columns they find: the instrument column is the first of
``ticker, symbol, Ticker, SYMBOL``; the close is ``close`` or ``Close``; a
price table without ``date`` is an error.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkbars.operators.series import clean_close

TICKER_CANDIDATES = ("ticker", "symbol", "Ticker", "SYMBOL")
CLOSE_CANDIDATES = ("close", "Close")

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("rsi_14", T.DoubleType()),
        T.StructField("momentum_10d", T.DoubleType()),
        T.StructField("vol_21d", T.DoubleType()),
    ]
)

RAW_PRICE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("symbol", T.StringType()),
    ]
)


def _exists(path: str) -> bool:
    """Whether a path is there; Spark's own file systems answer for URIs."""
    if ":/" not in path:
        return os.path.exists(path)
    spark = SparkSession.active()
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def table_path(base_dir: str, name: str) -> str:
    """Path of a table: ``<base>/<name>.parquet`` if present, else ``<base>/<name>``."""
    file_path = os.path.join(base_dir, f"{name}.parquet")
    return file_path if _exists(file_path) else os.path.join(base_dir, name)


def table_exists(base_dir: str, name: str) -> bool:
    return _exists(os.path.join(base_dir, f"{name}.parquet")) or _exists(os.path.join(base_dir, name))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_features(spark: SparkSession, base_dir: str, name: str = "feat_daily") -> DataFrame:
    """The stored feature table, or an empty one with the feature schema when absent."""
    if not table_exists(base_dir, name):
        return spark.createDataFrame([], FEATURE_SCHEMA)
    return read_table(spark, base_dir, name)


def pick_column(columns: list[str], candidates: tuple[str, ...]) -> str | None:
    for name in candidates:
        if name in columns:
            return name
    return None


# Where a price table may lie: as the warehouse rebuild leaves it, or on its own; fact tables first.
FACT_TABLE, RAW_TABLE = "core/fct_prices_daily", "raw/equity_prices"
PRICE_TABLES = (FACT_TABLE, "fct_prices_daily", RAW_TABLE, "equity_bars")


def price_source(spark: SparkSession, base_dir: str, names: tuple[str, ...] = PRICE_TABLES) -> DataFrame:
    """The first of the price tables ``names`` that exists, fact tables before raw ones; fails when none
    does or the chosen one has no ``date`` column."""
    for name in names:
        if table_exists(base_dir, name):
            df = read_table(spark, base_dir, name)
            if "date" not in df.columns:
                raise ValueError(f"price table {name!r} has no 'date' column")
            return df
    raise FileNotFoundError(f"none of {', '.join(names)} exists under {base_dir}")


def canonical_prices(prices: DataFrame) -> DataFrame:
    """Project any price table to ``date, ticker, close[, ret_1d]``.

    A table with no instrument column is one series named ``UNKNOWN``; one
    with no close column gets a NULL close.  A stored ``ret_1d`` is kept.
    """
    cols = prices.columns
    if "date" not in cols:
        raise ValueError("price table has no 'date' column")
    ticker = pick_column(cols, TICKER_CANDIDATES)
    close = pick_column(cols, CLOSE_CANDIDATES)
    out = [
        F.col("date").cast("date").alias("date"),
        (F.col(ticker).cast("string") if ticker else F.lit("UNKNOWN")).alias("ticker"),
        (F.col(close).cast("double") if close else F.lit(None).cast("double")).alias("close"),
    ]
    if "ret_1d" in cols and ticker:
        out.append(clean_close(F.col("ret_1d").cast("double")).alias("ret_1d"))
    return prices.select(*out)


def parse_tickers(tickers: str) -> list[str]:
    """A comma-separated ticker list as typed: entries trimmed of spaces,
    upper-cased, empty ones dropped."""
    return [t.strip(" ").upper() for t in tickers.split(",") if t.strip(" ")]


def universe_bars(bars: DataFrame, tickers: str, as_of: str, days: int = 120, key: str = "symbol") -> DataFrame:
    """Bars of the listed tickers from ``days`` calendar days before ``as_of`` through it.

    The ticker list is a parameter, so its size is bounded by what the caller
    typed; it becomes an ``IN`` filter that reaches the Parquet scan together
    with the date range.
    """
    listed = parse_tickers(tickers)
    end = F.lit(as_of).cast("date")
    return bars.where(F.upper(F.col(key)).isin(listed) & F.col("date").between(F.date_sub(end, days), end))
