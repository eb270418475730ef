"""Test the catalogue queries against their reference SQL and on empty tables."""

import sys

import pytest

from loadloom.queries.catalogue import QUERIES
from tests.support import assert_same_rows, run_sql


def sql_of(name):
    return getattr(sys.modules[QUERIES[name].__module__], f"{name.upper()}_SQL", None)


@pytest.mark.parametrize("name", list(filter(sql_of, QUERIES)))
def test_matches_reference_sql(spark, dataset_dir, name):
    expected = run_sql(sql_of(name), dataset_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, dataset_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(spark, empty_dir, name):
    rows = QUERIES[name](spark, empty_dir).collect()
    for row in rows:
        metrics = [
            value
            for column, value in row.asDict().items()
            if column not in ("table_name", "run_no")
        ]
        assert row.row_count == 0 and set(metrics) <= {0, None}
