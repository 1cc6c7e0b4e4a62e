"""Desk scenarios on a tiny library built by the test, with hand-worked expected values.

All rows here are made up for the test: two librarians, four members, two books, five
copies and four open loans, at noon of 2025-04-10.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfmark.plans import desk
from shelfmark.plans.reports import loans
from shelfmark.sources.schemas import TABLE_DDL
from shelfmark.sources.tables import Tables

AS_OF = dt.datetime(2025, 4, 10, 12, 0)


def d(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day)


@pytest.fixture()
def lib(spark) -> Tables:
    def table(name, rows):
        return spark.createDataFrame(rows, TABLE_DDL[name])

    return Tables(
        category=table("category", [(1, "History", None)]),
        book=table(
            "book",
            [
                (105, "The Salt Road", 1, "History", Decimal("2.00"), None, None, None, None),
                (117, "Learning Python", 1, "History", Decimal("1.50"), None, None, None, None),
            ],
        ),
        bookcopy=table(
            "bookcopy",
            [
                (10, 105, "SN-10", False, d("2024-01-01")),
                (11, 105, "SN-11", False, d("2024-01-01")),
                (21, 105, "SN-21", False, d("2024-01-01")),
                (77, 105, "SN-77", True, d("2024-01-01")),
                (20, 117, "SN-20", False, d("2024-01-01")),
            ],
        ),
        address=table("address", [(1, "1 Nile St", "Cairo", "11511")]),
        members=table(
            "members",
            [
                (1027, "Mona Adel", "mona@example.org", 1, "Regular", d("2020-01-01"), True),
                (1030, "Omar Said", "omar@example.org", 1, "Regular", d("2020-01-01"), True),
                (1032, "Hana Ali", "hana@example.org", 1, "Regular", d("2020-01-01"), True),
                (1037, "Karim Fathy", "karim@example.org", 1, "Student", d("2020-01-01"), True),
            ],
        ),
        librarian=table(
            "librarian",
            [
                (2012, "Desk B", None, None, None, "Librarian"),
                (2005, "Desk A", None, None, None, "Senior Librarian"),
            ],
        ),
        borrow=table(
            "borrow",
            [
                (1, 1030, 10, 2005, d("2025-03-20"), d("2025-04-03"), None, "SN-10"),
                (2, 1027, 11, 2005, d("2025-04-01"), d("2025-04-15"), None, "SN-11"),
                (3, 1027, 20, 2012, d("2025-04-02"), d("2025-04-16"), None, "SN-20"),
                (4, 1032, 21, 2012, d("2025-03-01"), d("2025-03-15"), None, "SN-21"),
            ],
        ),
        reserve=table("reserve", []),
        payment=table("payment", []),
        desk_events=table("desk_events", []),
    )


def requests(spark, rows):
    return spark.createDataFrame(
        rows, "request_id BIGINT, member_id BIGINT, copy_id BIGINT, employee_id BIGINT, ts TIMESTAMP_NTZ"
    )


def returns(spark, rows):
    return spark.createDataFrame(rows, "event_id BIGINT, copy_id BIGINT, ts TIMESTAMP_NTZ")


def flags(t: Tables) -> dict[int, bool]:
    return {r["id"]: r["availability"] for r in t.bookcopy.collect()}


def test_overdue_member_is_refused(spark, lib):
    done = desk.check_out(lib, requests(spark, [(1, 1032, 77, 2012, AS_OF)]), AS_OF)
    row = done.result.collect()[0]
    assert (row["accepted"], row["error_code"], row["loan_id"]) == (False, 50002, None)
    assert done.tables.borrow.count() == 4
    assert flags(done.tables)[77] is True


def test_return_frees_the_copy(spark, lib):
    done = desk.record_returns(lib, returns(spark, [(1, 11, AS_OF)]), AS_OF)
    assert flags(done.tables)[11] is True
    assert done.charges.count() == 0
    assert done.handoffs.count() == 0
    closed = {r["id"]: r["actualreturndate"] for r in done.tables.borrow.collect()}
    assert closed[2] == AS_OF


def test_returned_copy_goes_to_the_waiting_member(spark, lib):
    reservation = spark.createDataFrame(
        [(15, 117, 1037, AS_OF)], "event_id BIGINT, book_id BIGINT, member_id BIGINT, ts TIMESTAMP_NTZ"
    )
    placed = desk.place_reservations(lib, reservation)
    t = lib.with_(reserve=placed.reserve)
    done = desk.record_returns(t, returns(spark, [(2, 20, AS_OF)]), AS_OF)
    new = done.tables.borrow.where("id = 5").collect()
    assert len(new) == 1
    loan = new[0]
    assert (loan["member_id"], loan["copy_id"], loan["employee_id"]) == (1037, 20, 2005)
    assert loan["borrowdate"] == AS_OF
    assert loan["expectedreturndate"] == dt.datetime(2025, 4, 24, 12, 0)
    assert loan["serialnumber"] == "SN-20"
    assert done.tables.reserve.count() == 0
    assert flags(done.tables)[20] is False


def test_late_return_is_billed(spark, lib):
    done = desk.record_returns(lib, returns(spark, [(3, 10, d("2025-04-10"))]), AS_OF)
    charge = done.charges.collect()
    assert len(charge) == 1
    c = charge[0]
    assert (c["borrowingid"], c["employeeid"]) == (1, 2005)
    assert (c["amount"], c["fineamount"], c["totalamount"]) == (
        Decimal("42.00"),
        Decimal("35.00"),
        Decimal("77.00"),
    )
    assert (c["note"], c["status"]) == ("Late return", False)


def test_checkout_attaches_serial_and_flags_copy(spark, lib):
    done = desk.check_out(lib, requests(spark, [(1, 1037, 77, 2005, AS_OF)]), AS_OF)
    loan = done.tables.borrow.where("id = 5").collect()
    assert len(loan) == 1 and loan[0]["serialnumber"] == "SN-77"
    assert flags(done.tables)[77] is False


def test_reminders_and_overdue_list(lib):
    soon = loans.loans_due_soon(lib, AS_OF).collect()
    assert [(r["member_name"], r["days_remaining"]) for r in soon] == [
        ("Mona Adel", 5),
        ("Mona Adel", 6),
    ]
    overdue = loans.overdue_loans(lib, AS_OF).collect()
    assert [(r["member_name"], r["days_overdue"], r["estimated_fine"]) for r in overdue] == [
        ("Hana Ali", 26, Decimal("130.00")),
        ("Omar Said", 7, Decimal("35.00")),
    ]


def selection(spark, ddl, rows):
    return spark.createDataFrame(rows, ddl + ", ts TIMESTAMP_NTZ")


def test_returning_a_whole_book_hands_it_on(spark, lib):
    reservation = spark.createDataFrame(
        [(15, 117, 1037, AS_OF)], "event_id BIGINT, book_id BIGINT, member_id BIGINT, ts TIMESTAMP_NTZ"
    )
    t = lib.with_(reserve=desk.place_reservations(lib, reservation).reserve)
    done = desk.return_loans(t, selection(spark, "book_id BIGINT", [(117, AS_OF)]), AS_OF)
    loan = done.tables.borrow.where("id = 5").collect()[0]
    assert (loan["member_id"], loan["copy_id"], loan["employee_id"]) == (1037, 20, 2005)
    assert done.tables.reserve.count() == 0


def test_returning_by_member_and_copy_bills_that_loan(spark, lib):
    picked = selection(spark, "member_id BIGINT, copy_id BIGINT", [(1030, 10, d("2025-04-10"))])
    done = desk.return_loans(lib, picked, AS_OF)
    c = done.charges.collect()
    assert [(r["borrowingid"], r["totalamount"]) for r in c] == [(1, Decimal("77.00"))]
    # Another member's loan on the same copy would not be touched.
    other = selection(spark, "member_id BIGINT, copy_id BIGINT", [(1027, 10, AS_OF)])
    assert desk.return_loans(lib, other, AS_OF).closed.count() == 0


def test_only_open_keeps_past_returns(spark, lib):
    first = desk.return_loans(lib, selection(spark, "loan_id BIGINT", [(2, AS_OF)]), AS_OF)
    t = first.tables
    later = AS_OF + dt.timedelta(days=3)
    again = desk.return_loans(t, selection(spark, "loan_id BIGINT", [(2, later)]), AS_OF)
    assert again.closed.count() == 0
    rewritten = desk.return_loans(
        t, selection(spark, "loan_id BIGINT", [(2, later)]), AS_OF, only_open=False
    )
    dates = {r["id"]: r["actualreturndate"] for r in rewritten.tables.borrow.collect()}
    assert dates[2] == later


def test_strict_checkout_refuses_the_whole_batch(spark, lib):
    from shelfmark.config import Policy
    from shelfmark.operators.rules import BlockedMember

    batch = requests(spark, [(1, 1037, 77, 2005, AS_OF), (2, 1032, 11, 2012, AS_OF)])
    with pytest.raises(BlockedMember):
        desk.check_out(lib, batch, AS_OF, Policy(on_blocked_checkout="raise"))
    relaxed = desk.check_out(lib, batch, AS_OF)
    assert sorted(r["accepted"] for r in relaxed.result.collect()) == [False, True]


def test_overdue_reserver_is_skipped_or_fails_the_hand_off(spark, lib):
    from shelfmark.config import Policy
    from shelfmark.operators.rules import BlockedMember

    # Member 1032 holds an overdue loan and waits first; member 1037 waits second.
    reservations = spark.createDataFrame(
        [(15, 117, 1032, d("2025-04-01")), (16, 117, 1037, d("2025-04-02"))],
        "event_id BIGINT, book_id BIGINT, member_id BIGINT, ts TIMESTAMP_NTZ",
    )
    t = lib.with_(reserve=desk.place_reservations(lib, reservations).reserve)
    back = returns(spark, [(9, 20, AS_OF)])
    skipped = desk.record_returns(t, back, AS_OF)
    assert [(r["member_id"], r["reservation_id"]) for r in skipped.handoffs.collect()] == [(1037, 16)]
    assert [r["id"] for r in skipped.tables.reserve.collect()] == [15]
    with pytest.raises(BlockedMember):
        desk.record_returns(t, back, AS_OF, Policy(on_blocked_handoff="raise")).handoffs.collect()
