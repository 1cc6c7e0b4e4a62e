"""Reports on a tiny library built by the test, with hand-worked expected rows.

All rows are made up for the test. At noon of 2025-04-10 it has two members who share a name, a
member without an address, a loan of a copy that doesn't exist, a loan charged twice, and a
category whose only copy is lent. One reservation is undated and one is by an unknown member.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from shelfmark.plans.reports import catalogue, loans, payments, people, reservations
from shelfmark.sources.schemas import TABLE_DDL
from shelfmark.sources.tables import Tables

NOW = "2025-04-10 12:00:00"


def at(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day)


@pytest.fixture(scope="module")
def lib(spark) -> Tables:
    rows = {
        "category": [(1, "History", None), (2, "Poetry", None), (3, "Music", None)],
        "book": [
            (1, "Old Roads", 1, "History", D("2.00"), None, None, None, None),
            (2, "Short Poems", 2, "Poetry", D("1.00"), None, None, None, None),
        ],
        "bookcopy": [
            (10, 1, "SN-10", True, at("2024-01-01")),
            (11, 1, "SN-11", False, at("2024-01-01")),
            (20, 2, "SN-20", False, at("2024-01-01")),
        ],
        "address": [(1, "1 Nile St", "Cairo", "01151")],
        "members": [
            (1, "Mona Adel", "a@example.org", 1, "Regular", at("2020-01-01"), True),
            (2, "Mona Adel", "b@example.org", 1, "Student", at("2021-01-01"), None),
            (3, "Omar Said", None, None, "Regular", None, False),
        ],
        "librarian": [(5, "Desk A", None, None, None, "Librarian"), (6, "Desk B", None, None, None, "Librarian")],
        "borrow": [
            (100, 1, 10, 5, at("2025-01-01"), at("2025-01-15"), at("2025-01-20"), "SN-10"),
            (101, 1, 11, 5, at("2025-03-20"), at("2025-04-03"), None, "SN-11"),
            (102, 2, 20, 5, at("2025-04-01"), at("2025-04-15"), None, "SN-20"),
            (103, 3, 10, 6, at("2025-02-01"), at("2025-02-15"), at("2025-02-10"), "SN-10"),
            (104, 2, 99, 6, at("2025-03-01"), at("2025-03-15"), None, None),
        ],
        "reserve": [
            (1, 1, 3, at("2025-04-02")), (2, 1, 1, None), (3, 2, 3, at("2025-03-01")), (4, 1, 77, at("2025-01-01")),
        ],
        "payment": [
            (1, 100, 5, D("38.00"), D("25.00"), D("63.00"), "Late return", False),
            (2, 100, 6, D("38.00"), D("25.00"), D("63.00"), "Late return", True),
            (3, 103, 6, D("18.00"), D("0.00"), D("18.00"), "Rental", False),
            (4, 101, 5, D("10.00"), D("10.00"), D("20.00"), None, None),
            (5, 999, 5, D("1.00"), D("50.00"), D("51.00"), None, False),
        ],
        "desk_events": [],
    }
    return Tables(**{name: spark.createDataFrame(found, TABLE_DDL[name]) for name, found in rows.items()})


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_loans_due_soon(lib):
    assert rows(loans.loans_due_soon(lib, NOW)) == [
        ("Mona Adel", "b@example.org", "Short Poems", at("2025-04-01"), at("2025-04-15"), 5)
    ]


def test_overdue_loans_leave_out_unknown_copies(lib):
    assert rows(loans.overdue_loans(lib, NOW)) == [
        ("Old Roads", "Mona Adel", "a@example.org", at("2025-04-03"), 7, D("35.00"), "Yes")
    ]


def test_member_loan_history(lib):
    assert sorted(rows(loans.member_loan_history(lib, 1)), key=str) == [
        ("Mona Adel", "Old Roads", "SN-10", at("2025-01-01"), at("2025-01-15"), at("2025-01-20")),
        ("Mona Adel", "Old Roads", "SN-11", at("2025-03-20"), at("2025-04-03"), None),
    ]


def test_unpaid_balance_needs_an_address_and_a_known_state(lib):
    assert rows(payments.members_with_unpaid_balance(lib)) == [
        (1, "Mona Adel", "a@example.org", "1 Nile St", "Cairo", "01151", 1, D("63.00"))
    ]


def test_unpaid_payments_largest_first(lib):
    assert rows(payments.unpaid_payments(lib)) == [
        (1, "Mona Adel", "Old Roads", D("38.00"), D("25.00"), D("63.00"), "Late return"),
        (3, "Omar Said", "Old Roads", D("18.00"), D("0.00"), D("18.00"), "Rental"),
    ]


def test_top_paying_members(lib):
    assert rows(payments.top_paying_members(lib)) == [(1, "Mona Adel", "a@example.org", D("63.00"))]


def test_member_payment_history_shows_both_charges_of_a_loan(lib):
    found = rows(payments.member_payment_history(lib, 1))
    assert [r[0] for r in found][0] == 4 and sorted(r[0] for r in found) == [1, 2, 4]
    assert {r[0]: r[6] for r in found} == {1: "Unpaid", 2: "Paid", 4: "Unpaid"}


def test_high_fines_are_above_the_threshold(lib):
    assert sorted(rows(payments.high_fines(lib))) == [
        (n, "Mona Adel", "Old Roads", D("25.00"), at("2025-01-15"), at("2025-01-20"), 5) for n in (1, 2)
    ]


def test_payments_by_librarian_go_by_the_charge(lib):
    assert rows(payments.payments_by_librarian(lib, 6)) == [
        (2, "Mona Adel", "Old Roads", D("63.00"), "Desk B", "Late return"),
        (3, "Omar Said", "Old Roads", D("18.00"), "Desk B", "Rental"),
    ]


def test_available_copies_per_category(lib):
    # Poetry has a copy but none on the shelf; Music has no book at all.
    assert rows(catalogue.available_copies_per_category(lib)) == [("History", 1), ("Music", 0)]


def test_category_popularity(lib):
    assert rows(catalogue.category_popularity(lib)) == [("History", 3), ("Poetry", 1)]


def test_account_statements(lib):
    assert {r[0]: tuple(r)[-5:] for r in people.member_account_statements(lib).collect()} == {
        1: ("Active", 2, 1, 1, D("63.00")),
        2: ("Inactive", 2, 2, 0, None),
        3: ("Inactive", 1, 0, 1, D("18.00")),
    }
    assert rows(people.member_account_summary(lib, 3))[0][-4:] == (1, 0, 1, D("18.00"))


def test_loans_by_librarian(lib):
    assert sorted(rows(loans.loans_by_librarian(lib, 5))) == [
        (100, "Mona Adel", "Old Roads", at("2025-01-01")),
        (101, "Mona Adel", "Old Roads", at("2025-03-20")),
        (102, "Mona Adel", "Short Poems", at("2025-04-01")),
    ]
    # The other loan of this employee is of a copy that doesn't exist.
    assert [r[0] for r in rows(loans.loans_by_librarian(lib, 6))] == [103]


def test_most_borrowed_titles(lib):
    assert rows(catalogue.most_borrowed_titles(lib)) == [("Old Roads", 3), ("Short Poems", 1)]


def test_late_returns_leave_out_early_and_open_loans(lib):
    assert rows(loans.late_returns(lib)) == [("Old Roads", at("2025-01-20"), at("2025-01-15"), 5)]


def test_overdue_brief(lib):
    assert rows(loans.overdue_brief(lib, NOW)) == [("Old Roads", "Mona Adel", 7)]
    assert rows(loans.overdue_brief(lib, "2025-04-02 12:00:00")) == []


def test_member_loan_history_brief(lib):
    assert rows(loans.member_loan_history_brief(lib, 3)) == [
        ("Omar Said", "Old Roads", at("2025-02-01"), at("2025-02-15"), at("2025-02-10"))
    ]
    # Member 2 also has a loan of an unknown copy.
    assert [r[1] for r in rows(loans.member_loan_history_brief(lib, 2))] == ["Short Poems"]


def test_loans_count_by_name(lib):
    assert rows(people.librarian_workload(lib)) == [("Desk A", 3), ("Desk B", 2)]
    assert rows(people.loans_per_member(lib)) == [("Mona Adel", 4), ("Omar Said", 1)]


def test_lookups_ignore_case_and_trailing_blanks_only(lib):
    assert rows(catalogue.available_copies(lib, "OLD ROADS  ")) == [(1, "Old Roads", "SN-10", True)]
    assert rows(catalogue.available_copies(lib, " Old Roads")) == []
    assert rows(catalogue.books_in_category(lib, "poetry ")) == [("Poetry", "Short Poems")]
    assert rows(catalogue.books_in_category(lib, "Music")) == []
    assert rows(reservations.reservations_by_title(lib, "short poems")) == [("Short Poems", "Omar Said", at("2025-03-01"))]


def test_member_details_need_an_address(lib):
    assert sorted(rows(people.member_details(lib, "mona adel"))) == [
        (1, "Mona Adel", "a@example.org", "1 Nile St", "Cairo"), (2, "Mona Adel", "b@example.org", "1 Nile St", "Cairo")
    ]
    assert rows(people.member_details(lib, "Omar Said")) == []


def test_reservation_queue_puts_undated_rows_first(lib):
    assert rows(reservations.reservation_queue(lib, 1)) == [
        ("Mona Adel", 2, 1, 1, None), ("Omar Said", 1, 1, 3, at("2025-04-02"))
    ]


def test_monthly_revenue_counts_paid_charges_only(lib):
    assert rows(payments.monthly_revenue(lib)) == [(2025, 1, 1, D("38.00"), D("25.00"), D("63.00"))]


def test_average_fine_leaves_out_charges_without_a_fine_or_a_loan(lib):
    assert rows(payments.average_fine_per_category(lib)) == [("History", 20.0, 3)]


def test_reconciled_charges(lib):
    # Loan 100 is due 19 x 2.00 + 5 x 5.00 and was charged twice.
    assert rows(payments.reconcile_charges(lib)) == [(100, D("63.00"), 2, D("126.00"), D("63.00"), D("63.00"))]


def test_current_time_is_the_default(lib, monkeypatch):
    monkeypatch.delenv("SHELFMARK_AS_OF")
    days = (dt.date.today() - dt.date(2025, 4, 3)).days
    assert ("Old Roads", "Mona Adel", days) in rows(loans.overdue_brief(lib))
    monkeypatch.setenv("SHELFMARK_AS_OF", NOW)
    assert rows(loans.overdue_brief(lib)) == [("Old Roads", "Mona Adel", 7)]
