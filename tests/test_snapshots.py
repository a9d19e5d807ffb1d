"""Snapshot lines: versions, validation, typing, resolution of overlaps and CSV files."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sparkbars.sources import snapshots as snap
from sparkbars.streaming.lines import LINE_SCHEMA

T0 = dt.datetime(2024, 1, 10, 18, 0, tzinfo=dt.timezone.utc)
F1 = "landing/a/equity_prices_20240110.csv"
F2 = "landing/b/equity_prices_20240111.csv"


def lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def line(file_name, landed, no, date="2024-01-09", close="10.5", volume="100", symbol="aaa", price="10.0"):
    return (file_name, landed, no, date, price, price, price, close, volume, symbol)


@pytest.mark.parametrize(
    "cells, column",
    [
        (dict(date="date", close="close", volume="volume", symbol="symbol", price="open"), "date"),
        (dict(date="2024-02-30"), "date"),
        (dict(date="2024-1-09"), "date"),
        (dict(date="2024-01-09T00:00"), "date"),
        (dict(close="nan"), "close"),
        (dict(close="inf"), "close"),
        (dict(close="1,5"), "close"),
        (dict(price="abc"), "open"),
        (dict(volume="12.5"), "volume"),
        (dict(volume="-3"), "volume"),
    ],
)
def test_failing_cells(spark, cells, column):
    df = lines(spark, [line(F1, T0, 1, **cells)])
    got = snap.snapshot_validate(df).collect()
    assert [(r["line_no"], r["column"]) for r in got] == [(1, column)]
    assert snap.raw_prices_typed(df).count() == 0


@pytest.mark.parametrize(
    "cells, expect",
    [
        (dict(date="2024-01-09 00:00:00-05:00"), ("date", dt.date(2024, 1, 9))),
        (dict(volume="1234.0"), ("volume", 1234)),
        (dict(volume="1234.000"), ("volume", 1234)),
        (dict(close="23.149999618530273"), ("close", 23.149999618530273)),
        (dict(close="-1.5e3"), ("close", -1500.0)),
        (dict(close=".5"), ("close", 0.5)),
        (dict(close=None), ("close", None)),
        (dict(symbol=" qv tx"), ("symbol", " QV TX")),
    ],
)
def test_valid_cells_are_typed(spark, cells, expect):
    df = lines(spark, [line(F1, T0, 1, **cells)])
    assert snap.snapshot_validate(df).count() == 0
    assert snap.raw_prices_typed(df).first()[expect[0]] == expect[1]


def test_latest_landing_replaces_earlier_version(spark):
    later = T0 + dt.timedelta(hours=2)
    df = lines(spark, [line(F1, T0, 1), line(F1, T0, 2, date="2024-01-10"), line(F1, later, 1, close="11.0")])
    got = snap.csv_glob_scan(df).collect()
    assert [(r["line_no"], r["close"]) for r in got] == [(1, "11.0")]


def test_empty_landing_fails(spark):
    with pytest.raises(FileNotFoundError):
        snap.csv_glob_scan(lines(spark, []))


def test_latest_run_date_wins_then_landing_then_name_then_line(spark):
    df = lines(
        spark,
        [
            line(F1, T0, 1, close="1.0"),
            line(F2, T0, 7, close="2.0"),
            line(F2, T0, 9, close="3.0"),
            line(F1, T0, 2, date="2024-01-08", close="4.0", symbol="BBB"),
        ],
    )
    got = {(r["symbol"], str(r["date"])): (r["close"], r["run_date"]) for r in snap.snapshot_latest_bars(df).collect()}
    assert got == {("AAA", "2024-01-09"): (3.0, dt.date(2024, 1, 11)), ("BBB", "2024-01-08"): (4.0, dt.date(2024, 1, 10))}


def test_revisions_need_two_distinct_closes(spark):
    df = lines(spark, [line(F1, T0, 1, close="1.0"), line(F2, T0, 1, close="1.0", symbol="AAA"),
                       line(F2, T0, 2, close="2.0", symbol="Aaa"), line(F1, T0, 3, date="2024-01-08")])
    got = snap.snapshot_revisions(df).collect()
    assert [(r["symbol"], r["n_lines"], r["n_closes"], r["min_close"], r["max_close"]) for r in got] == [
        ("AAA", 3, 2, 1.0, 2.0)
    ]


def test_file_audit(spark):
    late = dt.datetime(2024, 3, 1, 1, 0, tzinfo=dt.timezone.utc)
    df = lines(spark, [line(F1, T0, 1), line(F1, T0, 2, date="date"), line(F1, late, 1, symbol="bbb"),
                       line(F1, late, 2, symbol="ccc")])
    got = {r["landed_at"].replace(tzinfo=None): r for r in snap.snapshot_file_audit(df).collect()}
    first, second = got[dt.datetime(2024, 1, 10, 18)], got[dt.datetime(2024, 3, 1, 1)]
    assert (first["lines"], first["bad_lines"], first["symbols"], first["current"], first["lag_days"]) == (2, 1, 1, False, 0)
    assert (second["symbols"], second["current"], second["lag_days"]) == (2, True, 51)


def test_symbol_count_is_exact_for_small_counts(spark):
    rows = [line(F1, T0, i, symbol=f"s{i % 37}") for i in range(200)]
    got = snap.symbol_count_approx(lines(spark, rows)).first()
    assert got["symbols"] == 37


def test_csv_round_trip(spark):
    out = tempfile.mkdtemp(prefix="sparkbars-csv-")
    bars = spark.createDataFrame(
        [("r1", dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 10, "AAA"), ("r2", dt.date(2024, 1, 3), 1.0, 2.0, 0.5, None, 11, "BBB")],
        "run string, date date, open double, high double, low double, close double, volume long, symbol string",
    )
    snap.write_snapshot_csv(bars, out, ["run"])
    snap.write_snapshot_csv(bars.where(F.col("run") == "r2").withColumn("volume", F.lit(99).cast("long")), out, ["run"])
    assert sorted(os.path.basename(p) for p in glob.glob(f"{out}/run=*")) == ["run=r1", "run=r2"]
    back = snap.read_snapshot_csv(spark, f"{out}/run=*/*.csv").collect()
    got = sorted((r["symbol"], r["volume"], r["close"]) for r in back)
    assert got == [("AAA", "10", "1.5"), ("BBB", "99", None)]
