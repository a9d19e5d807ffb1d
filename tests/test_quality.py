"""Quality checks on small tables with known answers."""

import datetime as dt

import pytest

from sparkbars.operators import quality
from sparkbars.plans.quality import QualityFailure, quality_report, run_quality
from tests.frames import bars, day


def test_duplicate_keys_count_keys_not_rows(spark):
    df = bars(spark, [("AAA", day(2), 1.0)] * 3 + [("BBB", day(2), 1.0)] * 2 + [("CCC", day(2), 1.0)])
    assert quality.dq_duplicate_keys(df).first()["n_dupes"] == 2
    verdict = quality.dq_verdict(df, "2024-01-03").first()
    assert not verdict["passed"] and "n_dupes" in verdict["failed_checks"].split(",")


def test_null_keys_compare_as_equal_in_duplicates(spark):
    df = bars(spark, [(None, day(2), 1.0), (None, day(2), 2.0), (None, None, 3.0), (None, None, 4.0)])
    assert quality.dq_duplicate_keys(df).first()["n_dupes"] == 2


def gap_table(spark):
    rows = [("AAA", day(d), 1.0) for d in (1, 2, 5, 8)]
    rows += [("BBB", day(d), 1.0) for d in (5, 6, 8)]
    rows += [("CCC", day(d), 1.0) for d in (6, 7)]
    return bars(spark, rows)


def test_gaps_inside_each_span(spark):
    got = {r["ticker"]: r for r in quality.dq_date_gaps(gap_table(spark)).collect()}
    assert set(got) == {"AAA", "BBB"}
    assert (got["AAA"]["have_days"], got["AAA"]["missing_weekdays_estimate"]) == (4, 2)
    assert (got["BBB"]["have_days"], got["BBB"]["missing_weekdays_estimate"]) == (2, 0)
    assert got["BBB"]["max_d"] == day(8) and got["BBB"]["min_d"] == day(5)


def test_expected_weekdays_count_every_span(spark):
    extra = [(None, day(3), 1.0), ("AAA", None, 1.0), ("AAA", day(2), 2.0), ("DDD", day(3), 1.0)]
    df = gap_table(spark).unionByName(bars(spark, extra))
    got = {r["ticker"]: r for r in quality.expected_weekdays(df).collect()}
    assert set(got) == {"AAA", "BBB", "CCC", "DDD"}
    for r in got.values():
        span = (r["max_d"] - r["min_d"]).days + 1
        brute = sum((r["min_d"] + dt.timedelta(i)).weekday() < 5 for i in range(span))
        assert r["expected_days"] == brute
    assert [got[t]["expected_days"] for t in ("AAA", "BBB", "CCC", "DDD")] == [6, 2, 0, 1]


def test_gap_days_list_the_missing_weekdays(spark):
    extra = [(None, day(3), 1.0), ("AAA", None, 1.0), ("AAA", day(2), 2.0), ("EEE", day(6), 1.0), ("EEE", day(13), 1.0)]
    df = gap_table(spark).unionByName(bars(spark, extra))
    got = sorted((r["ticker"], r["missing_date"]) for r in quality.ticker_gap_days(df).collect())
    assert got == [("AAA", day(3)), ("AAA", day(4))]
    estimate = {r["ticker"]: r["missing_weekdays_estimate"] for r in quality.dq_date_gaps(df).collect()}
    assert estimate == {"AAA": 2, "BBB": 0}


def test_gap_days_match_brute_force(spark):
    present = {"AAA": [1, 2, 9, 10, 11, 22], "BBB": [3, 4, 5, 6, 7, 8, 15], "CCC": [16]}
    df = bars(spark, [(t, day(d), 1.0) for t, ds in present.items() for d in ds])
    expected = set()
    for t, ds in present.items():
        for i in range(min(ds), max(ds) + 1):
            if i not in ds and day(i).weekday() < 5:
                expected.add((t, day(i)))
    got = [(r["ticker"], r["missing_date"]) for r in quality.ticker_gap_days(df).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_gaps_of_the_whole_table(spark):
    row = quality.dq_date_gaps_global(gap_table(spark)).first()
    assert row["ticker"] is None and (row["have_days"], row["missing_weekdays_estimate"]) == (4, 2)


def test_repeated_rows_do_not_inflate_have_days(spark):
    df = bars(spark, [("AAA", day(d), 1.0) for d in (1, 1, 1, 3)])
    row = quality.dq_date_gaps(df).first()
    assert (row["have_days"], row["missing_weekdays_estimate"]) == (2, 1)


def test_worst_gaps_ties_by_ticker(spark):
    rows = [(t, day(d), 1.0) for t in ("BBB", "AAA", "CCC") for d in (1, 3)]
    got = [r["ticker"] for r in quality.dq_worst_gaps(bars(spark, rows), k=2).collect()]
    assert got == ["AAA", "BBB"]


@pytest.mark.parametrize(
    "as_of, days, passed",
    [(5, 0, True), (6, 1, True), (8, 1, True), (10, 3, True), (11, 4, False), (1, 4, False)],
)
def test_freshness_counts_weekdays(spark, as_of, days, passed):
    df = bars(spark, [("AAA", day(2), 1.0), ("AAA", day(5), 1.0)])
    row = quality.dq_freshness(df, str(day(as_of))).first()
    assert row["max_date"] == day(5)
    assert (row["business_days_since_max_date"], row["passed"]) == (days, passed)


def test_freshness_fails_on_empty_table(spark):
    row = quality.dq_freshness(bars(spark, []), "2024-01-05").first()
    assert row["max_date"] is None and row["business_days_since_max_date"] is None and row["passed"] is False


def test_null_counts_are_null_on_empty_table(spark):
    assert tuple(quality.dq_nulls(bars(spark, [])).first()) == (None,) * 5


def test_weekday_calendar(spark):
    df = bars(spark, [("AAA", day(5), 1.0), ("AAA", day(9), 1.0)])
    got = [r["d"] for r in quality.weekday_calendar(spark, df).orderBy("d").collect()]
    assert got == [day(5), day(8), day(9)]
    assert quality.weekday_calendar(spark, bars(spark, [])).count() == 0


def test_weekday_count_matches_numpy_busday_count():
    import numpy as np

    from sparkbars.functions.calendar import weekdays_between
    from pyspark.sql import SparkSession, functions as F

    spark = SparkSession.getActiveSession()
    start = dt.date(1969, 12, 1)
    pairs = [(start + dt.timedelta(days=3 * i), start + dt.timedelta(days=7 * i + i % 5)) for i in range(300)]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r[0] for r in df.select(weekdays_between(F.col("a"), F.col("b"))).collect()]
    exp = [abs(int(np.busday_count(min(a, b), max(a, b)))) for a, b in pairs]
    assert got == exp


def test_ticker_freshness(spark):
    df = bars(spark, [("AAA", day(10), 1.0), ("BBB", day(3), 1.0), (None, day(10), 1.0), ("CCC", None, 1.0)])
    got = {r["ticker"]: (r["business_days_stale"], r["stale"]) for r in quality.ticker_freshness(df, "2024-01-10").collect()}
    assert got == {"AAA": (0, False), "BBB": (5, True)}


def test_report_and_verdict(spark):
    clean = bars(spark, [("AAA", day(d), 1.0 + d) for d in (1, 2, 3, 4, 5)])
    report = {r["check"]: r for r in quality_report(clean, None, "2024-01-05").collect()}
    assert report["verdict"]["passed"] and report["verdict"]["value"] == 0
    assert report["null_ret_1d_first_rows"]["severity"] == "info"
    assert report["missing_weekdays"]["value"] == 0
    dirty = bars(spark, [("AAA", day(1), 1.0), ("AAA", day(1), 2.0), ("AAA", day(2), None)])
    with pytest.raises(QualityFailure):
        run_quality(dirty, None, "2024-01-05")


def test_report_needs_a_date_column(spark):
    df = bars(spark, [("AAA", day(1), 1.0)]).drop("date")
    with pytest.raises(ValueError):
        quality_report(df, None, "2024-01-05")
