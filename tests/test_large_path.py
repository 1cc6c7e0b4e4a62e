"""The large-table code path: with the broadcast bound at zero no side counts as small,
so every size-checked join runs as a shuffle join. Results must not change."""

from __future__ import annotations

import tempfile

import pytest

from shelfmark import entrypoints
from shelfmark.plans import jobs
from shelfmark.statements import statement, statement_names
from tests.compare import assert_same_rows, duck

REPORTS = [n for n in statement_names() if hasattr(entrypoints, n)]
JOBS = [n for n in statement_names() if hasattr(jobs, n) and not hasattr(entrypoints, n)]


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set("shelfmark.broadcast.maxRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset("shelfmark.broadcast.maxRows")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", REPORTS)
def test_report_without_broadcasts(no_broadcast, odd, name):
    df = getattr(entrypoints, name)(no_broadcast, odd)
    assert_same_rows(df, duck(odd), statement(name))


@pytest.mark.parametrize("name", JOBS)
def test_job_without_broadcasts(no_broadcast, odd, name):
    fn = getattr(jobs, name)
    kwargs = {"out": f"{tempfile.mkdtemp(prefix='shelfmark-large-')}/run"} if "out" in fn.__code__.co_varnames else {}
    assert_same_rows(fn(no_broadcast, odd, **kwargs), duck(odd), statement(name))
