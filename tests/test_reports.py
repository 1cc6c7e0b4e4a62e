"""Every report equals its SQL statement run in DuckDB over the same snapshot."""

from __future__ import annotations

import pytest

from shelfmark import entrypoints
from shelfmark.statements import statement as reference_sql
from shelfmark.statements import statement_names
from tests.compare import assert_same_rows, duck

REPORTS = [n for n in dir(entrypoints) if n in set(statement_names())]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf001, con, name):
    df = getattr(entrypoints, name)(spark, sf001)
    assert_same_rows(df, con, reference_sql(name))


@pytest.mark.parametrize("name", REPORTS)
def test_report_runs_on_odd_rows(spark, odd, name):
    odd_con = duck(odd)
    df = getattr(entrypoints, name)(spark, odd)
    assert_same_rows(df, odd_con, reference_sql(name))
