"""Each query with expected-result SQL beside its code returns exactly what the SQL returns.

Runs on the smallest tables, and on the table copy with nulls, repeated rows
and repeated keys when it is present.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from conftest import data_root
from courtline.plans import catalog
from helpers import assert_same_rows, duckdb_rows, spark_rows

PACKAGE = Path(__file__).resolve().parents[1] / "courtline"
SQL_FILES = sorted(PACKAGE.rglob("*.sql"))
OPERATOR_SQL = sorted((PACKAGE / "operators").glob("*.sql"))
ORDERED = {"serve_win_rates", "match_features", "select_features"}


def check(spark, folder, sql_file):
    name = sql_file.stem
    expected = duckdb_rows(sql_file.read_text(), folder)
    actual = spark_rows(getattr(catalog, name)(spark, folder))
    assert_same_rows(actual, expected, ordered=name in ORDERED)


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
def test_query_matches_expected_sql(spark, sf0001, sql_file):
    check(spark, sf0001, sql_file)


@pytest.mark.parametrize("sql_file", OPERATOR_SQL, ids=lambda p: p.stem)
def test_query_matches_expected_sql_on_odd_rows(spark, sql_file):
    odd = data_root() / "odd"
    if not odd.exists():
        pytest.skip("no odd-row tables")
    check(spark, str(odd), sql_file)
