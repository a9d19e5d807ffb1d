"""Every query with a reference statement returns the same rows as DuckDB running it."""

import os

import pytest

from sparkbars import entrypoints
from sparkbars.reference_sql import all_reference_sql
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir

REFERENCE = all_reference_sql()


def scales():
    out = ["sf0.01"]
    if os.path.isdir(data_dir("odd")):
        out.append("odd")
    return out


@pytest.mark.parametrize("scale", scales())
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_query_matches_reference_sql(spark, name, scale):
    base = data_dir(scale)
    expected = duckdb_rows(base, REFERENCE[name])
    got = [tuple(r) for r in getattr(entrypoints, name)(spark, base).collect()]
    assert_same_rows(expected, got)


def test_every_statement_has_a_query():
    for name in REFERENCE:
        assert hasattr(entrypoints, name), name
