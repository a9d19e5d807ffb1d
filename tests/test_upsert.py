"""Keyed upsert: update matched keys, insert new ones, never delete."""

import glob
import tempfile

import pytest

from sparkbars.operators.upsert import KeyViolation, upsert
from sparkbars.plans.features import run_feature_build, run_features_incremental
from sparkbars.session import new_folder
from sparkbars.sources.store import KeyedTable
from sparkbars.sources.tables import FEATURE_SCHEMA
from tests.frames import day, series


def feats(spark, rows):
    return spark.createDataFrame([(d, t, r, r, r) for d, t, r in rows], FEATURE_SCHEMA)


def as_dict(df):
    return {(r["date"], r["ticker"]): r["rsi_14"] for r in df.collect()}


def test_upsert_replaces_inserts_and_keeps(spark):
    target = feats(spark, [(day(1), "k1", 5.0), (day(2), "k2", 6.0)])
    batch = feats(spark, [(day(2), "k2", None), (day(3), "k3", 9.0)])
    once = upsert(target, batch)
    assert as_dict(once) == {(day(1), "k1"): 5.0, (day(2), "k2"): None, (day(3), "k3"): 9.0}
    assert as_dict(upsert(once, batch)) == as_dict(once)


@pytest.mark.parametrize("bad", [[(day(3), "k3", 1.0), (day(3), "k3", 2.0)], [(None, "k3", 1.0)], [(day(3), None, 1.0)]])
def test_upsert_refuses_bad_keys(spark, bad):
    target = feats(spark, [(day(1), "k1", 5.0)])
    with pytest.raises(KeyViolation):
        upsert(target, feats(spark, bad))


def test_keyed_table_upsert_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="sparkbars-test-") + "/features"
    table = KeyedTable(spark, path).ensure()
    assert table.read().count() == 0
    table.upsert(feats(spark, [(day(1), "k1", 5.0), (day(2), "k2", 6.0)]))
    batch = feats(spark, [(day(2), "k2", None), (day(3), "k3", 9.0)])
    first = as_dict(table.upsert(batch))
    assert first == {(day(1), "k1"): 5.0, (day(2), "k2"): None, (day(3), "k3"): 9.0}
    assert as_dict(table.upsert(batch)) == first
    with pytest.raises(KeyViolation):
        table.upsert(feats(spark, [(day(4), "k4", 1.0), (day(4), "k4", 2.0)]))
    assert as_dict(table.read()) == first


def test_first_rows_are_written_once(spark):
    folder = tempfile.mkdtemp(prefix="sparkbars-test-")
    rows = feats(spark, [(day(1), "k1", 5.0), (day(2), "k2", 6.0)])
    table = KeyedTable(spark, f"{folder}/features").fill(rows)
    assert as_dict(table.read()) == as_dict(rows)
    with pytest.raises(FileExistsError):
        table.fill(rows)
    with pytest.raises(KeyViolation):
        KeyedTable(spark, f"{folder}/bad").fill(rows.union(rows))
    assert not KeyedTable(spark, f"{folder}/bad").exists()
    assert table.upsert(feats(spark, [(day(2), "k2", 7.0)])).count() == 2


def test_bucket_count_stays_with_the_table(spark):
    path = tempfile.mkdtemp(prefix="sparkbars-test-") + "/features"
    batch = feats(spark, [(day(n), f"k{n}", float(n)) for n in range(1, 9)])
    KeyedTable(spark, path, buckets=16).upsert(batch)
    assert KeyedTable(spark, path, buckets=32).upsert(batch).count() == 8


def test_failed_overwrite_keeps_the_merged_copy(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="sparkbars-test-")
    table = KeyedTable(spark, f"{folder}/features").ensure()
    write = table._write

    def fail_on_overwrite(df, path, mode):
        if mode == "overwrite":
            raise OSError("made up for the test")
        write(df, path, mode)

    monkeypatch.setattr(table, "_write", fail_on_overwrite)
    with pytest.raises(OSError):
        table.upsert(feats(spark, [(day(1), "k1", 5.0)]))
    (merged,) = glob.glob(f"{folder}/features_staging_*/merged")
    assert as_dict(table._stored(merged)) == {(day(1), "k1"): 5.0}


def test_feature_build_job_and_incremental(spark):
    path = tempfile.mkdtemp(prefix="sparkbars-test-") + "/features"
    table = KeyedTable(spark, path)
    prices = series(spark, [100.0 + (i % 7) for i in range(30)])
    result, recent = run_feature_build(prices, table)
    first = sorted(map(tuple, result.collect()))
    assert len(first) == 30 and recent.count() == 10
    assert recent.first()["date"] == max(r["date"] for r in prices.collect())
    again, _ = run_feature_build(prices, table)
    assert sorted(map(tuple, again.collect())) == first
    more = series(spark, [100.0 + (i % 7) for i in range(35)])
    new_rows = run_features_incremental(more, table, new_folder(spark, "new-features"))
    assert new_rows.count() == 5 and table.read().count() == 35
