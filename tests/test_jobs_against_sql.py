"""Every job that has a plain SQL statement returns the same rows as DuckDB
running that statement over the same tables."""

from __future__ import annotations

import pytest

from demographix import jobs, sql_statements
from oracle import assert_same_rows, duck_query

CHECKED = [name for name in sql_statements.available() if hasattr(jobs, name)]


def test_every_statement_has_a_job():
    assert set(sql_statements.available()) == set(CHECKED)


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql_on_odd_rows(spark, sf_odd, name):
    assert_same_rows(getattr(jobs, name)(spark, sf_odd), duck_query(sf_odd, sql_statements.load(name)))


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql_on_small_tables(spark, sf_small, name):
    assert_same_rows(getattr(jobs, name)(spark, sf_small), duck_query(sf_small, sql_statements.load(name)))
