"""One function per query, taking ``(spark, path)``.

``path`` is a snapshot folder holding ``<table>.parquet`` for the ten lending tables.
Parameters default to the values the reports are usually run with; jobs that write new
table versions put them in a fresh run folder under ``spark.checkpoint.dir`` unless
``out`` is given, and return their result read back from what they wrote.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shelfmark.config import POLICY
from shelfmark.operators import quality
from shelfmark.plans.reports import catalogue, loans, payments, people, reservations
from shelfmark.sources.tables import read_tables

AsOf = str | dt.datetime | None


# Catalogue and stock


def available_copies(spark: SparkSession, path: str, title: str = "The Salt Road") -> DataFrame:
    return catalogue.available_copies(read_tables(spark, path), title)


def idle_books(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return catalogue.idle_books(read_tables(spark, path), as_of)


def most_borrowed_titles(spark: SparkSession, path: str) -> DataFrame:
    return catalogue.most_borrowed_titles(read_tables(spark, path))


def copy_availability(spark: SparkSession, path: str) -> DataFrame:
    return catalogue.copy_availability(read_tables(spark, path))


def copy_availability_by_title(
    spark: SparkSession, path: str, title: str = "The Salt Road"
) -> DataFrame:
    return catalogue.copy_availability_by_title(read_tables(spark, path), title)


def empty_categories(spark: SparkSession, path: str) -> DataFrame:
    return catalogue.empty_categories(read_tables(spark, path))


def books_in_category(spark: SparkSession, path: str, name: str = "Comedy") -> DataFrame:
    return catalogue.books_in_category(read_tables(spark, path), name)


def category_count(spark: SparkSession, path: str) -> DataFrame:
    return catalogue.category_count(read_tables(spark, path))


def available_copies_per_category(spark: SparkSession, path: str) -> DataFrame:
    return catalogue.available_copies_per_category(read_tables(spark, path))


def category_popularity(spark: SparkSession, path: str) -> DataFrame:
    return catalogue.category_popularity(read_tables(spark, path))


def availability_mismatches(spark: SparkSession, path: str) -> DataFrame:
    return catalogue.availability_mismatches(read_tables(spark, path))


def also_borrowed(spark: SparkSession, path: str) -> DataFrame:
    return catalogue.also_borrowed(read_tables(spark, path))


# Loans


def loans_due_soon(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return loans.loans_due_soon(read_tables(spark, path), as_of)


def overdue_loans(
    spark: SparkSession,
    path: str,
    as_of: AsOf = None,
    fine_per_day: Decimal = POLICY.fine_per_day,
) -> DataFrame:
    return loans.overdue_loans(read_tables(spark, path), as_of, fine_per_day)


def overdue_brief(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return loans.overdue_brief(read_tables(spark, path), as_of)


def loans_by_librarian(spark: SparkSession, path: str, librarian_id: int = 2005) -> DataFrame:
    return loans.loans_by_librarian(read_tables(spark, path), librarian_id)


def late_returns(spark: SparkSession, path: str) -> DataFrame:
    return loans.late_returns(read_tables(spark, path))


def member_loan_history(spark: SparkSession, path: str, member_id: int = 1027) -> DataFrame:
    return loans.member_loan_history(read_tables(spark, path), member_id)


def member_loan_history_brief(
    spark: SparkSession, path: str, member_id: int = 1030
) -> DataFrame:
    return loans.member_loan_history_brief(read_tables(spark, path), member_id)


def blocked_members(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return loans.blocked_members(read_tables(spark, path), as_of)


def daily_circulation(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return loans.daily_circulation(read_tables(spark, path), as_of)


def double_lent_copies(spark: SparkSession, path: str) -> DataFrame:
    return loans.double_lent_copies(read_tables(spark, path))


# Members and staff


def loans_per_member(spark: SparkSession, path: str) -> DataFrame:
    return people.loans_per_member(read_tables(spark, path))


def members_registered_this_year(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return people.members_registered_this_year(read_tables(spark, path), as_of)


def librarian_workload(spark: SparkSession, path: str) -> DataFrame:
    return people.librarian_workload(read_tables(spark, path))


def members_without_loans(spark: SparkSession, path: str) -> DataFrame:
    return people.members_without_loans(read_tables(spark, path))


def member_details(spark: SparkSession, path: str, fullname: str = "Samir Odell") -> DataFrame:
    return people.member_details(read_tables(spark, path), fullname)


def member_account_summary(spark: SparkSession, path: str, member_id: int = 1030) -> DataFrame:
    return people.member_account_summary(read_tables(spark, path), member_id)


def member_account_statements(spark: SparkSession, path: str) -> DataFrame:
    return people.member_account_statements(read_tables(spark, path))


def librarians_by_role(
    spark: SparkSession, path: str, role: str = "Senior Librarian"
) -> DataFrame:
    return people.librarians_by_role(read_tables(spark, path), role)


# Reservations


def reservation_queue(spark: SparkSession, path: str, book_id: int = 105) -> DataFrame:
    return reservations.reservation_queue(read_tables(spark, path), book_id)


def reservation_queue_brief(spark: SparkSession, path: str, book_id: int = 101) -> DataFrame:
    return reservations.reservation_queue_brief(read_tables(spark, path), book_id)


def reserved_titles(spark: SparkSession, path: str) -> DataFrame:
    return reservations.reserved_titles(read_tables(spark, path))


def reservations_by_title(
    spark: SparkSession, path: str, title: str = "The Salt Road"
) -> DataFrame:
    return reservations.reservations_by_title(read_tables(spark, path), title)


def reservation_queue_positions(spark: SparkSession, path: str) -> DataFrame:
    return reservations.reservation_queue_positions(read_tables(spark, path))


def reservation_wait_times(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return reservations.reservation_wait_times(read_tables(spark, path), as_of)


def duplicate_reservations(spark: SparkSession, path: str) -> DataFrame:
    return reservations.duplicate_reservations(read_tables(spark, path))


# Payments and revenue


def members_with_unpaid_balance(spark: SparkSession, path: str) -> DataFrame:
    return payments.members_with_unpaid_balance(read_tables(spark, path))


def unpaid_payments(spark: SparkSession, path: str) -> DataFrame:
    return payments.unpaid_payments(read_tables(spark, path))


def rental_revenue(spark: SparkSession, path: str) -> DataFrame:
    return payments.rental_revenue(read_tables(spark, path))


def fine_revenue(spark: SparkSession, path: str) -> DataFrame:
    return payments.fine_revenue(read_tables(spark, path))


def top_paying_members(spark: SparkSession, path: str) -> DataFrame:
    return payments.top_paying_members(read_tables(spark, path))


def member_payment_history(spark: SparkSession, path: str, member_id: int = 1030) -> DataFrame:
    return payments.member_payment_history(read_tables(spark, path), member_id)


def monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    return payments.monthly_revenue(read_tables(spark, path))


def high_fines(
    spark: SparkSession, path: str, min_fine: Decimal = POLICY.high_fine
) -> DataFrame:
    return payments.high_fines(read_tables(spark, path), min_fine)


def payments_by_librarian(spark: SparkSession, path: str, librarian_id: int = 2005) -> DataFrame:
    return payments.payments_by_librarian(read_tables(spark, path), librarian_id)


def average_fine_per_category(spark: SparkSession, path: str) -> DataFrame:
    return payments.average_fine_per_category(read_tables(spark, path))


def payment_status_summary(spark: SparkSession, path: str) -> DataFrame:
    return payments.payment_status_summary(read_tables(spark, path))


def reconcile_charges(spark: SparkSession, path: str) -> DataFrame:
    return payments.reconcile_charges(read_tables(spark, path))


# Data quality


def audit_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.audit_keys(read_tables(spark, path))


def overdue_aging(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return loans.overdue_aging(read_tables(spark, path), as_of)


def queue_pressure(spark: SparkSession, path: str) -> DataFrame:
    return reservations.queue_pressure(read_tables(spark, path))


def copy_turnover(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return catalogue.copy_turnover(read_tables(spark, path), as_of)


def member_fine_history(spark: SparkSession, path: str) -> DataFrame:
    return payments.member_fine_history(read_tables(spark, path))
