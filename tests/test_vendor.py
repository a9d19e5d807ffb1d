"""Vendor frame normalisation across header layouts."""

import datetime as dt

from pyspark.sql import types as T

from sparkbars.sources import vendor

PULLS = "pull_id long, run_id long, requested string, index_name string, pulled_at timestamp"
ROWS = T.StructType(
    [
        T.StructField("pull_id", T.LongType()),
        T.StructField("bar_ts", T.TimestampNTZType()),
        T.StructField(
            "cells",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("level0", T.StringType()),
                        T.StructField("level1", T.StringType()),
                        T.StructField("value", T.DoubleType()),
                    ]
                )
            ),
        ),
    ]
)
FIELDS = ("Open", "High", "Low", "Close", "Volume")


def frame(pull_id, headers, ts=dt.datetime(2024, 1, 2, 0, 0)):
    values = {"open": 1.0, "high": 2.0, "low": 0.5, "close": 1.5, "volume": 1000.0}
    cells = []
    for level0, level1, field in headers:
        cells.append((level0, level1, values.get(field)))
    return (pull_id, ts, cells)


def layouts():
    one = [(f, None, f.lower()) for f in FIELDS]
    field_ticker = [(f, "AAA", f.lower()) for f in FIELDS]
    ticker_field = [("AAA", f, f.lower()) for f in FIELDS]
    joined = [(f"{f}_AAA", None, f.lower()) for f in FIELDS]
    joined_rev = [(f"AAA_{f}", "", f.lower()) for f in FIELDS]
    suffixed = [(f"{f.lower()}_px", None, f.lower()) for f in FIELDS]
    extra = [("Adj Close", None, None)] + one + [("Dividends", None, None)]
    return [one, field_ticker, ticker_field, joined, joined_rev, suffixed, extra]


def test_every_layout_gives_the_same_bar(spark):
    shapes = layouts()
    pulls = spark.createDataFrame(
        [(i + 1, 1, " aaa ", "Date", dt.datetime(2024, 1, 3)) for i in range(len(shapes))], PULLS
    )
    rows = spark.createDataFrame([frame(i + 1, h) for i, h in enumerate(shapes)], ROWS)
    got = vendor.vendor_to_bars(pulls, rows).collect()
    assert len(got) == len(shapes)
    for r in got:
        assert (r["date"], r["open"], r["high"], r["low"], r["close"], r["volume"], r["symbol"]) == (
            dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 1000, "AAA"
        )
    assert vendor.feed_rejects(pulls, rows).count() == 0


def test_flattened_names(spark):
    rows = spark.createDataFrame(
        [frame(1, [("Adj Close", None, None), ("Close", "QVTX", "close"), ("QVTX", "Open", "open")])], ROWS
    )
    got = [(r["position"], r["name"]) for r in vendor.vendor_flatten(rows).orderBy("position").collect()]
    assert got == [(1, "adj_close"), (2, "close_qvtx"), (3, "qvtx_open")]


def test_rejects_with_reasons(spark):
    one = [(f, None, f.lower()) for f in FIELDS]
    no_volume = one[:-1]
    pulls = spark.createDataFrame(
        [
            (1, 1, "AAA", "Date", dt.datetime(2024, 1, 3)),
            (2, 1, "BBB", "Date", dt.datetime(2024, 1, 3)),
            (3, 1, "CCC", "Datetime", dt.datetime(2024, 1, 3)),
            (4, 1, "", "Date", dt.datetime(2024, 1, 3)),
            (5, 1, "EEE", None, dt.datetime(2024, 1, 3)),
            (6, 1, "FFF", "date", dt.datetime(2024, 1, 3)),
        ],
        PULLS,
    )
    rows = spark.createDataFrame([frame(2, no_volume), frame(3, one), frame(5, one), frame(6, one)], ROWS)
    got = {r["pull_id"]: (r["symbol"], r["reason"]) for r in vendor.feed_rejects(pulls, rows).collect()}
    assert got == {
        1: ("AAA", "empty"),
        2: ("BBB", "missing:volume"),
        3: ("CCC", "no_date"),
        4: ("", "empty"),
        5: ("EEE", "no_date"),
    }
    assert [r["pull_id"] for r in vendor.vendor_to_bars(pulls, rows).collect()] == [6]


def test_run_window_and_repeated_entries(spark):
    one = [(f, None, f.lower()) for f in FIELDS]
    runs = spark.createDataFrame(
        [(1, "ember", dt.date(2024, 5, 1), "aaa, aaa ,", dt.datetime(2024, 5, 1))],
        "run_id long, loader string, as_of date, tickers string, started_at timestamp",
    )
    pulls = spark.createDataFrame(
        [(1, 1, "aaa", "Date", dt.datetime(2024, 5, 1)), (2, 1, " aaa ", "Date", dt.datetime(2024, 5, 1)),
         (3, 1, "", "Date", dt.datetime(2024, 5, 1))],
        PULLS,
    )
    stamps = [dt.datetime(2024, 1, 1, 5), dt.datetime(2024, 1, 2, 4), dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 2)]
    rows = spark.createDataFrame([frame(p, one, ts) for p in (1, 2) for ts in stamps], ROWS)
    scan = vendor.universe_scan(runs, pulls, rows).collect()
    assert sorted((r["pull_id"], str(r["date"])) for r in scan) == [
        (1, "2024-01-02"), (1, "2024-05-01"), (2, "2024-01-02"), (2, "2024-05-01")
    ]
    ingest = vendor.daily_ingest(runs, pulls, rows).collect()
    assert len(ingest) == 4 and {r["symbol"] for r in ingest} == {"AAA"}
