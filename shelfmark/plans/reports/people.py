"""Member and staff reports: borrowing statistics, account overviews and lookups.

Loans and charges are aggregated per member or per employee before meeting the
people tables, so a member holding a large share of all loans is combined map-side
instead of landing in one reduce task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.config import parse_as_of
from shelfmark.functions.exprs import text_matches, ts_lit
from shelfmark.functions.joins import bounded, distinct_keys
from shelfmark.sources.tables import Tables


def loans_per_member(t: Tables) -> DataFrame:
    """Loans per exact member name, most first; namesakes merge, members without loans are absent."""
    per_member = t.borrow.groupBy("member_id").agg(F.count("id").alias("loans"))
    named = per_member.join(
        t.members.select(F.col("id").alias("member_id"), "fullname"), "member_id"
    )
    return (
        named.groupBy("fullname")
        .agg(F.sum("loans").cast("bigint").alias("books_borrowed"))
        .orderBy(F.col("books_borrowed").desc())
    )


def members_registered_this_year(t: Tables, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Members registered in the calendar year of ``as_of``, later dates of that year included."""
    year = parse_as_of(as_of).year
    start, end = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    reg = F.col("dateofregistration")
    return t.members.where((reg >= ts_lit(start)) & (reg < ts_lit(end)))


def librarian_workload(t: Tables) -> DataFrame:
    """Loans handled per exact librarian name, busiest first; idle staff are absent."""
    per_employee = t.borrow.groupBy("employee_id").agg(F.count(F.lit(1)).alias("loans"))
    staff = t.librarian.select(F.col("id").alias("employee_id"), "fullname")
    return (
        per_employee.join(staff, "employee_id")
        .groupBy("fullname")
        .agg(F.sum("loans").cast("bigint").alias("borrowings_handled"))
        .orderBy(F.col("borrowings_handled").desc())
    )


def members_without_loans(t: Tables) -> DataFrame:
    """Members who never borrowed; all member columns."""
    borrowers = distinct_keys(t.borrow, "member_id")
    return t.members.join(borrowers, t.members["id"] == borrowers["member_id"], "left_anti")


def member_details(t: Tables, fullname: str = "Samir Odell") -> DataFrame:
    """Members named ``fullname`` (ignoring case and trailing blanks) who have an address."""
    found = bounded(
        t.members.where(text_matches("fullname", fullname)).select(
            "id", "fullname", "email", "address_id"
        )
    )
    addresses = t.address.select(F.col("id").alias("address_id"), "street", "city")
    return found.join(addresses, "address_id").select("id", "fullname", "email", "street", "city")


def _loan_stats(borrow: DataFrame) -> DataFrame:
    return borrow.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("total_borrows"),
        F.count_if(F.col("actualreturndate").isNull()).alias("current_borrows"),
    )


def _unpaid_stats(payment: DataFrame, borrow: DataFrame, broadcast_loans: bool) -> DataFrame:
    loans = borrow.select(F.col("id").alias("borrowingid"), "member_id")
    if broadcast_loans:
        loans = F.broadcast(loans)
    unpaid = payment.where(~F.col("status")).select("borrowingid", "totalamount")
    return (
        unpaid.join(loans, "borrowingid")
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("unpaid_payments"),
            F.sum("totalamount").cast("decimal(20,2)").alias("outstanding_balance"),
        )
    )


def _statements(members: DataFrame, loan_stats: DataFrame, unpaid: DataFrame) -> DataFrame:
    rows = (
        members.select(
            F.col("id").alias("member_id"),
            "fullname",
            "email",
            "membershiptype",
            "dateofregistration",
            "status",
        )
        .join(loan_stats, "member_id", "left")
        .join(unpaid, "member_id", "left")
    )
    return rows.select(
        "member_id",
        "fullname",
        "email",
        "membershiptype",
        "dateofregistration",
        F.when(F.col("status"), "Active").otherwise("Inactive").alias("member_status"),
        F.coalesce("total_borrows", F.lit(0)).cast("bigint").alias("total_borrows"),
        F.coalesce("current_borrows", F.lit(0)).cast("bigint").alias("current_borrows"),
        F.coalesce("unpaid_payments", F.lit(0)).cast("bigint").alias("unpaid_payments"),
        "outstanding_balance",
    )


def member_account_statements(t: Tables) -> DataFrame:
    """Account overview of every member: status, loan counts, unpaid charges and balance.

    The balance is null for a member without unpaid charges; the counts are 0.
    """
    return _statements(t.members, _loan_stats(t.borrow), _unpaid_stats(t.payment, t.borrow, False))


def member_account_summary(t: Tables, member_id: int = 1030) -> DataFrame:
    """Account overview of one member, for customer service."""
    member = t.members.where(F.col("id") == F.lit(member_id))
    loans = t.borrow.where(F.col("member_id") == F.lit(member_id))
    small = _fits(loans.select("id", "member_id"))
    rows = _statements(member, _loan_stats(loans), _unpaid_stats(t.payment, loans, small))
    return rows.drop("member_id")


def _fits(df: DataFrame) -> bool:
    return bounded(df) is not df


def librarians_by_role(t: Tables, role: str = "Senior Librarian") -> DataFrame:
    """Staff whose role equals ``role`` ignoring case and trailing blanks."""
    return t.librarian.where(text_matches("role", role)).select(
        "id", "fullname", "email", "phonenumber", "workschedule"
    )
