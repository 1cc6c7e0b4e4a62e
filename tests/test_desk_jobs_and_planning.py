"""Settlements, selected returns, all-or-none checkouts, the loan mart and the planning reports."""

from __future__ import annotations

import datetime as dt
import heapq
from collections import defaultdict
from decimal import Decimal

import pytest

from shelfmark import entrypoints
from shelfmark.plans import jobs, loan_mart, settlements
from shelfmark.sources.schemas import TABLE_DDL
from shelfmark.sources.tables import read_table
from tests.compare import duck

NOW = dt.datetime(2026, 7, 1, 12)


@pytest.fixture(params=["sf001", "odd"])
def snapshot(request):
    return request.getfixturevalue(request.param)


def test_wait_times_match_a_simulated_desk(spark, snapshot):
    con = duck(snapshot)
    due = dict(con.sql("SELECT copy_id, max(expectedreturndate) FROM borrow WHERE actualreturndate IS NULL GROUP BY 1").fetchall())
    free = defaultdict(list)
    for copy, book in con.sql("SELECT id, book_id FROM bookcopy").fetchall():
        free[book].append(max(due.get(copy) or NOW, NOW))
    expected, place, seen = {}, defaultdict(int), set()
    for book in free.values():
        heapq.heapify(book)
    for book, member in con.sql(
        "SELECT book_id, member_id FROM reserve ORDER BY reservationdate NULLS FIRST, id"
    ).fetchall():
        if (book, member) in seen:
            continue
        seen.add((book, member))
        place[book] += 1
        when = free[book][0] if free[book] else None
        if when:
            heapq.heapreplace(free[book], when + dt.timedelta(days=14))
        expected[book, member] = (place[book], when)
    found = entrypoints.reservation_wait_times(spark, snapshot).collect()
    assert len(found) == len(expected)
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == expected


def test_daily_circulation_matches_counting_at_each_midnight(spark, snapshot):
    found = {r[0]: tuple(r[1:]) for r in entrypoints.daily_circulation(spark, snapshot).collect()}
    con = duck(snapshot)
    first = con.sql("SELECT min(borrowdate)::DATE FROM borrow").fetchall()[0][0]
    assert sorted(found) == [first + dt.timedelta(days=i) for i in range((dt.date(2026, 6, 30) - first).days + 1)]
    for day in sorted(found)[::97] + sorted(found)[-3:]:
        end = f"TIMESTAMP '{day + dt.timedelta(days=1)}'"
        is_out = f"borrowdate < {end} AND (actualreturndate IS NULL OR actualreturndate >= {end})"
        is_out += " AND coalesce(actualreturndate >= borrowdate, true)"
        assert found[day] == con.sql(
            f"""SELECT count(*) FILTER (borrowdate::DATE = DATE '{day}'), count(*) FILTER (actualreturndate::DATE = DATE '{day}'),
            count(*) FILTER ({is_out}), count(*) FILTER ({is_out} AND expectedreturndate < {end}) FROM borrow"""
        ).fetchall()[0]


def test_loan_mart_keeps_every_loan_and_charge(spark, snapshot, tmp_path):
    mart = loan_mart.publish_loan_mart(spark, snapshot, out=str(tmp_path / "mart"))
    con = duck(snapshot)
    found = {r["loan_id"]: r for r in mart.collect()}
    assert mart.count() == len(con.sql("SELECT id FROM borrow").fetchall())
    sums = con.sql(
        """SELECT b.id, count(p.paymentid), coalesce(sum(p.totalamount), 0),
        coalesce(sum(p.totalamount) FILTER (p.status), 0), coalesce(sum(p.totalamount) FILTER (NOT p.status), 0)
        FROM borrow b LEFT JOIN payment p ON p.borrowingid = b.id GROUP BY b.id"""
    ).fetchall()
    assert [(i, *(found[i][c] for c in ("charges", "charged", "paid", "owed"))) for i, *_ in sums] == sums
    for state, condition in {
        "returned late": "actualreturndate > expectedreturndate",
        "overdue": "actualreturndate IS NULL AND expectedreturndate < TIMESTAMP '2026-07-01 12:00:00'",
    }.items():
        ids = {i for (i,) in con.sql(f"SELECT id FROM borrow WHERE {condition}").fetchall()}
        assert {i for i, r in found.items() if r["state"] == state} == ids
    names = con.sql("SELECT b.id, k.title, m.fullname, l.fullname, c.name FROM borrow b LEFT JOIN bookcopy y ON y.id = copy_id "
                    "LEFT JOIN book k ON k.id = y.book_id LEFT JOIN members m ON m.id = member_id "
                    "LEFT JOIN librarian l ON l.id = employee_id LEFT JOIN category c ON c.id = k.category_id").fetchall()
    columns = ("title", "member_name", "librarian_name", "category_name")
    assert all(tuple(found[i][c] for c in columns) == tuple(texts) for i, *texts in names)


def test_first_settlement_pays_a_charge(spark):
    """All rows are made up for the test."""
    def at(hour):
        return dt.datetime(2026, 7, 1, hour)

    events = [
        (1, at(7), at(9), 10, 5), (2, at(6), at(8), 10, 5), (2, at(6), at(8), 10, 5),  # 2 arrives first, twice
        (3, at(7), at(7), 10, 99),  # nobody by this number, so it can't pay the charge
        (4, at(7), at(7), 11, 5), (5, at(7), at(7), 12, 5), (6, at(7), at(7), None, 5), (7, at(7), at(7), 77, 5),
    ]
    charges = [(10, 1, 5, None, None, None, None, None), (11, 1, 5, None, None, None, None, True),
               (12, 1, 5, None, None, Decimal("3.00"), "Rental", False), (13, 1, 5, None, None, None, None, False)]
    payment = spark.createDataFrame(charges, TABLE_DDL["payment"])
    staff = spark.createDataFrame([(5,)], "id BIGINT")
    outcomes = settlements.settlement_outcomes(spark.createDataFrame(events, TABLE_DDL["settlements"]), payment, staff)
    assert {r[0]: r[3] for r in outcomes.collect()} == {
        1: "already_paid", 2: "settled", 3: "unknown_id", 4: "already_paid", 5: "settled", 6: "missing_id", 7: "unknown_id",
    }
    paid = settlements.with_settled(payment, outcomes)
    assert {r["paymentid"]: r["status"] for r in paid.collect()} == {10: True, 11: True, 12: True, 13: False}
    again = settlements.settlement_outcomes(spark.createDataFrame(events, TABLE_DDL["settlements"]), paid, staff)
    assert again.where("outcome = 'settled'").isEmpty()


def test_settlements_as_a_stream_resume(spark, sf0001, tmp_path):
    batch = settlements.settle_charges(spark, sf0001, str(tmp_path / "batch")).collect()
    source, out = str(tmp_path / "tables"), str(tmp_path / "stream")
    for name in ("payment", "librarian"):
        read_table(spark, sf0001, name).write.parquet(f"{source}/{name}.parquet")
    events = read_table(spark, sf0001, "settlements")
    # The later half comes first.
    for half in (1, 0):
        events.where(f"event_id % 2 = {half}").write.mode("append").parquet(f"{source}/settlements.parquet")
        found = settlements.settle_charges(spark, source, out, as_stream=True).collect()
    assert sorted(found, key=str) == sorted(batch, key=str)


def test_returning_selected_loans(spark, snapshot, tmp_path):
    out = str(tmp_path / "out")
    returned = jobs.return_selected_loans(spark, snapshot, member_id=1001, out=out).collect()
    con = duck(snapshot)
    open_loans = con.sql("SELECT id FROM borrow WHERE member_id = 1001 AND actualreturndate IS NULL").fetchall()
    assert sorted((r["loan_id"],) for r in returned) == sorted(open_loans)
    assert {r["actualreturndate"] for r in returned} <= {NOW}
    after = {r["id"]: r for r in spark.read.parquet(f"{out}/borrow.parquet").collect()}
    assert all(after[i]["actualreturndate"] == NOW for (i,) in open_loans)
    handed = {(r["copy_id"], r["handed_to"]) for r in returned if r["handed_to"]}
    old = {i for (i,) in con.sql("SELECT id FROM borrow").fetchall()}
    assert {(r["copy_id"], r["member_id"]) for i, r in after.items() if i not in old} == handed


def test_checkouts_all_or_none(spark, sf0001, tmp_path):
    refused = jobs.check_out_all_or_none(spark, sf0001, out=str(tmp_path / "refused")).collect()
    assert any(r["blocking"] for r in refused)
    assert {(r["accepted"], r["error_code"]) for r in refused} == {(False, 50002)}
    assert not (tmp_path / "refused" / "borrow.parquet").exists()
    # Long before all due dates nobody is overdue.
    accepted = jobs.check_out_all_or_none(spark, sf0001, "2010-01-01 00:00:00", str(tmp_path / "accepted")).collect()
    assert {(r["blocking"], r["accepted"], r["error_code"]) for r in accepted} == {(False, True, None)}
    added = spark.read.parquet(str(tmp_path / "accepted" / "borrow.parquet")).count() - read_table(spark, sf0001, "borrow").count()
    assert added == len(accepted) == len(refused)
