"""Larger tables are dealt into more parts, so that no task has to sort more rows than for a small one."""

import re

import pytest

from sparkbars import session
from sparkbars.plans.warehouse import rebuild_warehouse
from sparkbars.sources import snapshots
from tests.compare import assert_same_rows
from tests.frames import bars


def landed(spark):
    """Sixty symbols with three dates each, in two files; a made-up landing."""
    return spark.range(360).selectExpr(
        "concat('landing/x_2024010', id % 2 + 1, '.csv') file_name", "timestamp'2024-01-05' landed_at", "cast(id as int) line_no",
        "cast(date_add(date'2024-01-01', cast(id % 6 div 2 as int)) as string) date", "'1' open", "'1' high", "'1' low",
        "cast(1 + id % 7 as string) close", "'5' volume", "concat('S', id div 6) symbol")


def plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name, keys", [("adjusted_history", ["file_no", "symbol"]), ("point_in_time_features", ["file_name", "symbol"])])
def test_snapshot_series_follow_the_rows(spark, monkeypatch, capsys, name, keys):
    lines, query = landed(spark), getattr(snapshots, name)
    usual = [tuple(r) for r in query(lines).collect()]
    monkeypatch.setattr(session, "ROWS_PER_PART", 10)
    exchange = r"hashpartitioning\(" + ", ".join(rf"{key}#\d+L?" for key in keys) + r", 36\)"
    assert re.search(exchange, plan(query(lines), capsys))
    assert_same_rows(usual, [tuple(r) for r in query(lines).collect()])


def test_current_lines_are_not_sorted(spark, capsys):
    found = plan(snapshots.current_lines(landed(spark)), capsys)
    assert "ShuffledHashJoin" in found and "Sort " not in found


def test_rebuild_keeps_every_line(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(session, "ROWS_PER_PART", 10)
    assert rebuild_warehouse(spark, landed(spark), str(tmp_path)).facts.count() == 360
