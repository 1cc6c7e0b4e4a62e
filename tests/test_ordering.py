"""Ordered reports return their rows in the stated order (ties in any order)."""

from __future__ import annotations

import pytest

from shelfmark import entrypoints

# report -> [(column, descending, nulls_first)]
ORDERS = {
    "loans_due_soon": [("expectedreturndate", False, True)],
    "overdue_loans": [("days_overdue", True, False)],
    "most_borrowed_titles": [("borrow_count", True, False)],
    "books_in_category": [("title", False, True)],
    "available_copies_per_category": [("available_copies", True, False)],
    "category_popularity": [("borrow_count", True, False)],
    "members_with_unpaid_balance": [("total_unpaid", True, False)],
    "unpaid_payments": [("totalamount", True, False)],
    "top_paying_members": [("total_paid", True, False)],
    "member_payment_history": [("borrowdate", True, False)],
    "monthly_revenue": [("year", True, False), ("month", True, False)],
    "high_fines": [("fineamount", True, False)],
    "payments_by_librarian": [("paymentid", False, True)],
    "average_fine_per_category": [("avg_fine_amount", True, False)],
    "loans_per_member": [("books_borrowed", True, False)],
    "librarian_workload": [("borrowings_handled", True, False)],
    "reservation_queue": [("reservationdate", False, True)],
    "reservation_queue_brief": [("reservationdate", False, True)],
    "overdue_aging": [("min_days", False, True)],
    "queue_pressure": [("waiting", True, False), ("on_shelf", False, True), ("book_id", False, True)],
    "copy_turnover": [("days_on_loan", False, True), ("loans", False, True), ("copy_id", False, True)],
    "member_fine_history": [("member_id", False, True), ("year", True, False)],
}


def key(value, descending: bool, nulls_first: bool):
    missing = value is None
    rank = 0 if missing == nulls_first else 1
    if missing:
        return (rank, 0)
    return (rank, _neg(value) if descending else value)


class _neg:
    def __init__(self, v):
        self.v = v

    def __lt__(self, other):
        return self.v > other.v

    def __eq__(self, other):
        return self.v == other.v


def sort_key(row, spec):
    return tuple(key(row[c], d, n) for c, d, n in spec)


@pytest.mark.parametrize("name", sorted(ORDERS))
@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_report_order(spark, name, snapshot):
    from tests.conftest import data_root

    rows = getattr(entrypoints, name)(spark, f"{data_root()}/{snapshot}").collect()
    spec = ORDERS[name]
    keys = [sort_key(r, spec) for r in rows]
    assert all(not (keys[i + 1] < keys[i]) for i in range(len(keys) - 1)), name
