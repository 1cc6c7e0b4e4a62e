"""Enforced keys, erased members, strict returns and suggestions, against SQL and by their laws."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfmark.functions.joins import with_parents
from shelfmark.operators.companions import companions
from shelfmark.plans import jobs, upkeep
from shelfmark.plans.reports import catalogue
from shelfmark.sources.schemas import STATE_TABLES, TABLE_DDL
from shelfmark.sources.tables import read_table, read_tables, table_path
from shelfmark.operators.quality import audit_keys
from shelfmark.statements import statement
from tests.compare import assert_same_rows, duck


@pytest.fixture(params=["sf001", "odd"])
def snapshot(request):
    return request.getfixturevalue(request.param)


def same(one, two) -> bool:
    return one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()


def with_events(spark, source: str, target: str) -> None:
    """Completes a folder of written tables by an empty event table, so that it can be read again."""
    read_table(spark, source, "desk_events").where("false").write.parquet(table_path(target, "desk_events"))


def test_enforced_keys(spark, snapshot, tmp_path):
    out = str(tmp_path / "out")
    assert_same_rows(upkeep.enforce_keys(spark, snapshot, out), duck(snapshot), statement("enforce_keys"))
    for name in STATE_TABLES:
        kept, bad = read_table(spark, out, name), read_table(spark, f"{out}/quarantine", name)
        assert same(kept.unionByName(bad), read_table(spark, snapshot, name))
    with_events(spark, snapshot, out)
    assert audit_keys(read_tables(spark, out)).where("problem = 'orphan'").isEmpty()
    assert upkeep.enforce_keys(spark, out, str(tmp_path / "again")).isEmpty()


def test_erased_members(spark, snapshot, tmp_path):
    out = str(tmp_path / "out")
    found = upkeep.erase_inactive_members(spark, snapshot, out)
    assert_same_rows(found, duck(snapshot), statement("erase_inactive_members"))
    erased = [r[0] for r in found.where("outcome = 'erased'").distinct().select("member_id").collect()]
    removed = [r[0] for r in found.select("removed_address_id").dropna().distinct().collect()]
    before, after = read_table(spark, snapshot, "members"), read_table(spark, out, "members")
    is_erased = F.col("id").isin(erased) & ~F.col("status")
    assert same(after.where(~F.coalesce(is_erased, F.lit(False))), before.where(~F.coalesce(is_erased, F.lit(False))))
    assert {tuple(r) for r in after.where(is_erased).select("fullname", "email", "address_id").collect()} <= {("", None, None)}
    assert after.count() == before.count()
    address = read_table(spark, snapshot, "address")
    assert same(read_table(spark, out, "address"), address.where(~F.col("id").isin(removed)))
    for name in STATE_TABLES:
        if name not in ("members", "address"):
            read_table(spark, snapshot, name).write.parquet(table_path(out, name))
    with_events(spark, snapshot, out)
    again = str(tmp_path / "again")
    upkeep.erase_inactive_members(spark, out, again)
    assert all(same(read_table(spark, again, n), read_table(spark, out, n)) for n in ("members", "address"))


def test_strict_returns_match_sql(spark, snapshot, tmp_path):
    out = tmp_path / "out"
    found = jobs.record_returns_all_or_none(spark, snapshot, out=str(out))
    assert_same_rows(found, duck(snapshot), statement("record_returns_all_or_none"))
    refused = not found.where("blocking").isEmpty()
    assert (out / "borrow.parquet").exists() != refused


@pytest.mark.parametrize("overdue", [True, False])
def test_strict_returns_of_a_small_library(spark, tmp_path, overdue):
    """All rows are made up for the test: member 1 returns two books and waits for one, member 2 for the other."""
    day = dt.datetime(2026, 6, 1)
    due = dt.datetime(2026, 6, 15 if overdue else 30)
    now = dt.datetime(2026, 6, 20)
    tables = {
        "borrow": [(1, 1, 1, 1, day, dt.datetime(2026, 6, 15), None, None), (2, 1, 2, 1, day, dt.datetime(2026, 6, 15), None, None),
                   (3, 2, 3, 1, day, due, None, None)],
        "bookcopy": [(1, 1, None, False, day), (2, 2, None, False, day), (3, 3, None, False, day)],
        "members": [(i, f"Reader {i}", None, None, None, None, True) for i in (1, 2)],
        "book": [(i, f"Book {i}", None, None, None, None, None, None, None) for i in (1, 2, 3)],
        "librarian": [(1, "Desk", None, None, None, None)],
        "reserve": [(1, 1, 1, day), (2, 2, 2, day)],
        "desk_events": [(10, "return", now, now, None, 1, None, None), (11, "return", now, now, None, 2, None, None)],
    }
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    for name in [*STATE_TABLES, "desk_events"]:
        spark.createDataFrame(tables.get(name, []), TABLE_DDL[name]).write.parquet(table_path(root, name))
    found = jobs.record_returns_all_or_none(spark, root, "2026-06-20 12:00:00", out)
    # Member 1 has nothing overdue left after returning both books.
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 1, 1, 1, False, not overdue, 50002 if overdue else None),
        (2, 2, 1, 2, overdue, not overdue, 50002 if overdue else None),
    ]
    if overdue:
        assert not (tmp_path / "out" / "borrow.parquet").exists()
        return
    jobs.record_returns(spark, root, "2026-06-20 12:00:00", str(tmp_path / "plain"))
    for name in ("borrow", "bookcopy", "payment", "reserve"):
        assert same(read_table(spark, out, name), read_table(spark, str(tmp_path / "plain"), name))


@pytest.mark.parametrize("many_books", [3, 20, 60])
def test_suggestions_with_masked_accounts(spark, snapshot, many_books):
    found = catalogue.also_borrowed(read_tables(spark, snapshot), many_books=many_books)
    assert_same_rows(found, duck(snapshot), statement("also_borrowed"))


def test_pairs_that_only_masked_accounts_share(spark):
    """All rows are made up for the test."""
    rows = [(member, book) for member in (1, 2) for book in range(20)] + [(3, 5), (3, 6)]
    found = companions(spark.createDataFrame(rows, "member_id BIGINT, book_id BIGINT"), places=3, many_books=10)
    best = {}
    for r in sorted(found.collect()):
        best.setdefault(r[0], []).append((r[2], r[3]))
    assert best[5] == [(6, 3), (0, 2), (1, 2)] and best[0] == [(1, 2), (2, 2), (3, 2)]
    assert len(best) == 20


def test_pairs_are_dealt_by_their_number(spark, monkeypatch, capsys):
    """All rows are made up for the test."""
    rows = [(member, (member * k) % 23) for member in range(1, 40) for k in range(1, 8)]
    borrowed = spark.createDataFrame(sorted(set(rows)), "member_id BIGINT, book_id BIGINT")
    whole = sorted(companions(borrowed).collect())
    monkeypatch.setattr("shelfmark.operators.companions.TASK_PAIRS", 10)
    dealt = companions(borrowed)
    n_pairs = sum(n * (n - 1) // 2 for _, n in borrowed.groupBy("member_id").count().collect())
    dealt.explain()
    assert f", {1 + n_pairs // 10}), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert whole and sorted(dealt.collect()) == whole


def test_rows_of_crowded_keys_are_dealt_over_tasks(spark):
    """All rows are made up for the test."""
    settings = {"shelfmark.broadcast.maxRows": "0", "spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name, None) for name in settings}
    loans = spark.createDataFrame([(i, 1 if i < 400 else None if i < 800 else i) for i in range(1000)], "id BIGINT, member_id BIGINT")
    names = spark.createDataFrame([(1, "Reader 1"), (900, "Reader 900"), (5000, "Reader 5000")], "member_id BIGINT, name STRING")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = with_parents(loans, names, "member_id", loans, most=20)
        rows = found.select("id", "name", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert sorted((r[0], r[1]) for r in rows) == [(i, "Reader 1" if i < 400 else "Reader 900" if i == 900 else None) for i in range(1000)]
    assert max(Counter(r[2] for r in rows).values()) < 350
