"""Streaming jobs: restarts, replays, re-landed files and arrival order."""

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from sparkbars.plans.features import feature_build
from sparkbars.sources import snapshots as snap
from sparkbars.sources.store import KeyedTable
from sparkbars.sources.tables import FEATURE_SCHEMA
from sparkbars.streaming.features import FeatureStreamUpsert, price_stream
from sparkbars.streaming.latest import LatestBars, latest_bar_per_symbol
from sparkbars.streaming.lines import LINE_SCHEMA, LineStore
from sparkbars.streaming.snapshots import line_stream, start_snapshot_ingest
from tests.frames import bars, weekdays

UTC = dt.timezone.utc
FA = "landing/a/equity_prices_20240110.csv"
FB = "landing/b/equity_prices_20240111.csv"


def line(f, landed, no, date, close, symbol="aaa"):
    return (f, landed, no, date, "1.0", "1.0", "1.0", close, "100", symbol)


def chunks():
    t1 = dt.datetime(2024, 1, 10, 18, tzinfo=UTC)
    t2 = dt.datetime(2024, 1, 11, 18, tzinfo=UTC)
    t3 = dt.datetime(2024, 1, 11, 20, tzinfo=UTC)
    first = [line(FA, t1, 1, "2024-01-09", "10.0"), line(FA, t1, 2, "2024-01-10", "10.5"),
             line(FA, t1, 3, "date", "close")]
    second = [line(FB, t2, 1, "2024-01-10", "10.6"), line(FB, t2, 2, "2024-01-11", "11.0", "bbb")]
    third = [line(FA, t3, 1, "2024-01-09", "10.1")]
    return [first, second, third]


def stage(spark, landing, i, rows):
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(f"{landing}/chunk_{i:03d}")


def test_snapshot_ingest_resumes_and_replaces_versions(spark):
    root = tempfile.mkdtemp(prefix="sparkbars-stream-")
    landing, ckpt = f"{root}/landing", f"{root}/ckpt"
    store = LineStore(spark, f"{root}/store")
    parts = chunks()
    for i, rows in enumerate(parts[:2]):
        stage(spark, landing, i, rows)
    start_snapshot_ingest(line_stream(spark, f"{landing}/*"), store, ckpt).awaitTermination()
    assert store.raw_table().count() == 4
    stage(spark, landing, 2, parts[2])
    start_snapshot_ingest(line_stream(spark, f"{landing}/*"), store, ckpt).awaitTermination()
    got = sorted((r["file_name"], r["line_no"], r["close"]) for r in store.raw_table().collect())
    all_lines = spark.createDataFrame([r for p in parts for r in p], LINE_SCHEMA)
    exp = sorted((r["file_name"], r["line_no"], r["close"]) for r in snap.raw_prices_typed(all_lines).collect())
    assert got == exp == [(FA, 1, 10.1), (FB, 1, 10.6), (FB, 2, 11.0)]
    bad = spark.read.parquet(store.quarantine_path).collect()
    assert [(r["line_no"], r["column"], r["cell"]) for r in bad] == [(3, "date", "date")]


def test_first_batch_of_only_invalid_lines(spark):
    latest = LatestBars(spark, tempfile.mkdtemp(prefix="sparkbars-stream-"))
    first, second, _ = chunks()
    latest.process(spark.createDataFrame(first[2:], LINE_SCHEMA), 0)
    assert latest.table().count() == 0
    latest.process(spark.createDataFrame(second, LINE_SCHEMA), 1)
    assert sorted((r["symbol"], r["close"]) for r in latest.table().collect()) == [("AAA", 10.6), ("BBB", 11.0)]


def test_batch_is_stored_without_holding_it(spark, monkeypatch):
    def held(*_):
        raise AssertionError("a batch may be larger than memory")

    rows = [("a.csv", dt.datetime(2024, 1, 2), line, day, *["1.5"] * 4, "10", "abc") for line, day in enumerate(["2024-01-02", "no date"])]
    store = LineStore(spark, tempfile.mkdtemp())
    batch = spark.createDataFrame(rows, LINE_SCHEMA)
    for name in ("persist", "cache"):
        monkeypatch.setattr(type(batch), name, held)
    store.append(batch, 0)
    assert store.raw_table().count() == 1
    assert [r["symbols"] for r in spark.read.parquet(store.versions_path).collect()] == [["ABC"]]
    assert [r["cell"] for r in spark.read.parquet(store.quarantine_path).collect()] == ["no date"]


def test_batch_is_read_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            seen.add(len(rows))
            yield rows

    rows = [row for part in chunks() for row in part]
    store = LineStore(spark, tempfile.mkdtemp(prefix="sparkbars-stream-"))
    store.append(spark.createDataFrame(rows, LINE_SCHEMA).mapInPandas(counted, LINE_SCHEMA), 0)
    assert seen.value == len(rows)
    assert store.lines().count() == len(rows) - 1 and spark.read.parquet(store.quarantine_path).count() == 1


def test_replayed_batch_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="sparkbars-stream-")
    store = LineStore(spark, f"{root}/store")
    batch = spark.createDataFrame(chunks()[0], LINE_SCHEMA)
    store.append(batch, 0)
    once = sorted(map(tuple, store.raw_table().collect()))
    store.append(batch, 0)
    assert sorted(map(tuple, store.raw_table().collect())) == once


def test_latest_bar_follows_relanded_file(spark):
    root = tempfile.mkdtemp(prefix="sparkbars-stream-")
    landing = f"{root}/landing"
    for i, rows in enumerate(chunks()):
        stage(spark, landing, i, rows)
    job = LatestBars(spark, f"{root}/job")
    job.start(line_stream(spark, f"{landing}/*"), f"{root}/ckpt").awaitTermination()
    got = {r["symbol"]: (str(r["date"]), r["close"]) for r in job.table().collect()}
    assert got == {"AAA": ("2024-01-10", 10.6), "BBB": ("2024-01-11", 11.0)}


def test_latest_bar_is_merged_from_any_order_of_landings(spark):
    rng = random.Random(11)
    landed = []
    for version in range(7):  # made-up files, most of which land more than once
        run = rng.randint(10, 14)
        name = f"landing/{rng.choice('ab')}/equity_prices_202401{run}.csv"
        at = dt.datetime(2024, 1, run, 8, version, tzinfo=UTC)
        symbols = rng.sample(["aaa", "bbb", "ccc", "ddd"], rng.randint(1, 3))
        landed.append([line(name, at, i, f"2024-01-{rng.randint(5, run):02}", f"{version}.{i}", s) for i, s in enumerate(symbols, 1)])
    rng.shuffle(landed)
    # The newest file lands again without any of its bars.
    name, at = max((rows[0] for rows in landed), key=lambda r: r[1])[:2]
    landed.append([line(name, at + dt.timedelta(hours=1), 1, "2024-01-02", "0.5")])
    job = LatestBars(spark, tempfile.mkdtemp(prefix="sparkbars-stream-"), batches_per_full_copy=3)
    for i, rows in enumerate(landed):
        job.process(spark.createDataFrame(rows, LINE_SCHEMA), i)
        if i == 4:
            job.process(spark.createDataFrame(rows, LINE_SCHEMA), i)  # a replay
        so_far = spark.createDataFrame([r for part in landed[: i + 1] for r in part], LINE_SCHEMA)
        expected = latest_bar_per_symbol(snap.type_lines(snap.current_lines(so_far)))
        assert sorted(map(tuple, job.table().collect())) == sorted(map(tuple, expected.collect()))


def test_feature_stream_matches_batch_build_in_any_order(spark):
    root = tempfile.mkdtemp(prefix="sparkbars-stream-")
    days = weekdays(40)
    rows = [("AAA", d, 100.0 + (i * 7 % 11)) for i, d in enumerate(days)]
    rows += [("BBB", d, 50.0 + (i * 5 % 9)) for i, d in enumerate(days[:30])]
    prices = bars(spark, rows)
    stored = spark.createDataFrame([(days[0], "ZZZ", 1.0, 2.0, 3.0), (days[1], "AAA", 9.0, 9.0, 9.0)], FEATURE_SCHEMA)
    expected = sorted(map(tuple, feature_build(prices, stored).collect()))
    landing = f"{root}/landing"
    chunk = F.pmod(F.xxhash64("symbol", "date"), F.lit(4))
    for i in (3, 1, 0, 2):
        prices.where(chunk == i).coalesce(1).write.parquet(f"{landing}/chunk_{i}")
    table = KeyedTable(spark, f"{root}/features")
    table.upsert(stored)
    job = FeatureStreamUpsert(spark, f"{root}/prices", table)
    job.start(price_stream(spark, f"{landing}/*"), f"{root}/ckpt").awaitTermination()
    got = sorted(map(tuple, table.read().collect()))
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert a[:2] == b[:2]
        assert all((x is None and y is None) or abs(x - y) < 1e-9 for x, y in zip(a[2:], b[2:]))


def test_feature_stream_skips_an_empty_batch(spark):
    from sparkbars.streaming.features import PRICE_SCHEMA

    root = tempfile.mkdtemp(prefix="run-")
    table = KeyedTable(spark, f"{root}/features")
    job = FeatureStreamUpsert(spark, f"{root}/prices", table)
    table.ensure()
    job.process(spark.createDataFrame([], PRICE_SCHEMA), 0)
    job.process(bars(spark, [("AAA", d, 1.0) for d in weekdays(3)]), 1)
    assert table.read().count() == 3
