"""Loan reports: reminders, overdue lists, late returns and loan histories."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.config import POLICY, parse_as_of
from shelfmark.functions.exprs import days_between, ts_lit
from shelfmark.functions.joins import bounded, flag_matches
from shelfmark.plans.reports.common import (
    semi_reduce,
    small_first,
    with_people,
    with_titles,
)
from shelfmark.sources.tables import Tables


def _open():
    return F.col("actualreturndate").isNull()


def loans_due_soon(
    t: Tables, as_of: str | dt.datetime | None = None, within_days: int = POLICY.reminder_days
) -> DataFrame:
    """Open loans due from ``as_of`` to ``as_of + within_days`` (both ends in), soonest first."""
    now = parse_as_of(as_of)
    end = now + dt.timedelta(days=within_days)
    due = t.borrow.where(
        _open() & F.col("expectedreturndate").between(ts_lit(now), ts_lit(end))
    ).select("member_id", "copy_id", "borrowdate", "expectedreturndate")
    due, small = small_first(due)
    rows = with_people(with_titles(due, t, small), t, small)
    return rows.select(
        F.col("fullname").alias("member_name"),
        "email",
        "title",
        "borrowdate",
        "expectedreturndate",
        days_between(ts_lit(now), F.col("expectedreturndate")).alias("days_remaining"),
    ).orderBy("expectedreturndate")


def _overdue_rows(t: Tables, now: dt.datetime) -> tuple[DataFrame, DataFrame, bool]:
    due = t.borrow.where(_open() & (F.col("expectedreturndate") < ts_lit(now))).select(
        F.col("id").alias("loan_id"), "member_id", "copy_id", "expectedreturndate"
    )
    due, small = small_first(due)
    rows = with_people(with_titles(due, t, small), t, small)
    return rows.withColumn(
        "days_overdue", days_between("expectedreturndate", ts_lit(now))
    ), due, small


def overdue_loans(
    t: Tables,
    as_of: str | dt.datetime | None = None,
    fine_per_day: Decimal = POLICY.fine_per_day,
) -> DataFrame:
    """Open loans past due, most overdue first, with the fine accrued so far.

    ``payment_created`` tells whether any charge (paid or not) exists for the loan.
    """
    now = parse_as_of(as_of)
    rows, due, small = _overdue_rows(t, now)
    charges = t.payment.select(F.col("borrowingid").alias("loan_id"))
    charges = semi_reduce(charges, due, "loan_id", small)
    flagged = flag_matches(rows, charges, "loan_id", "loan_id", "charged")
    return flagged.select(
        "title",
        F.col("fullname").alias("member_name"),
        "email",
        "expectedreturndate",
        "days_overdue",
        (F.col("days_overdue") * F.lit(Decimal(str(fine_per_day))))
        .cast("decimal(12,2)")
        .alias("estimated_fine"),
        F.when(F.col("charged"), "Yes").otherwise("No").alias("payment_created"),
    ).orderBy(F.col("days_overdue").desc())


def overdue_brief(t: Tables, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Title, member name and days overdue of every open loan past due, unordered."""
    rows, _, _ = _overdue_rows(t, parse_as_of(as_of))
    return rows.select("title", "fullname", "days_overdue")


def loans_by_librarian(t: Tables, librarian_id: int = 2005) -> DataFrame:
    """Every loan one employee issued, with member name and title."""
    issued = t.borrow.where(F.col("employee_id") == F.lit(librarian_id)).select(
        F.col("id").alias("borrow_id"), "member_id", "copy_id", "borrowdate"
    )
    issued, small = small_first(issued)
    rows = with_titles(with_people(issued, t, small), t, small)
    return rows.select(
        "borrow_id", F.col("fullname").alias("member_name"), "title", "borrowdate"
    )


def late_returns(t: Tables) -> DataFrame:
    """Loans returned after their due time, with calendar days late (0 for later the same day)."""
    late = t.borrow.where(F.col("actualreturndate") > F.col("expectedreturndate")).select(
        "copy_id", "actualreturndate", "expectedreturndate"
    )
    return with_titles(late, t).select(
        "title",
        "actualreturndate",
        "expectedreturndate",
        days_between("expectedreturndate", "actualreturndate").alias("days_late"),
    )


def _member_loans(t: Tables, member_id: int) -> DataFrame:
    mine = t.borrow.where(F.col("member_id") == F.lit(member_id)).select(
        "member_id", "copy_id", "borrowdate", "expectedreturndate", "actualreturndate"
    )
    mine, small = small_first(mine)
    member = t.members.where(F.col("id") == F.lit(member_id)).select(
        F.col("id").alias("member_id"), "fullname"
    )
    return with_titles(mine, t, small).join(bounded(member), "member_id")


def member_loan_history(t: Tables, member_id: int = 1027) -> DataFrame:
    """All loans of one member with title and the copy's serial number."""
    return _member_loans(t, member_id).select(
        "fullname",
        "title",
        F.col("copy_serial").alias("serialnumber"),
        "borrowdate",
        "expectedreturndate",
        "actualreturndate",
    )


def member_loan_history_brief(t: Tables, member_id: int = 1030) -> DataFrame:
    """All loans of one member with titles and dates, without serial numbers."""
    return _member_loans(t, member_id).select(
        "fullname", "title", "borrowdate", "expectedreturndate", "actualreturndate"
    )


def blocked_members(t: Tables, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Members the checkout screen refuses at ``as_of``, with their overdue loan count."""
    now = parse_as_of(as_of)
    overdue = (
        t.borrow.where(_open() & (F.col("expectedreturndate") < ts_lit(now)))
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("overdue_loans"),
            F.min("expectedreturndate").alias("oldest_due"),
        )
    )
    names = (
        t.members.groupBy(F.col("id").alias("member_id"))
        .agg(F.min("fullname").alias("fullname"))
    )
    return overdue.join(names, "member_id", "left").select(
        "member_id", "fullname", "overdue_loans", "oldest_due"
    )


def double_lent_copies(t: Tables) -> DataFrame:
    """Copies holding two or more open loans at once."""
    return (
        t.borrow.where(_open())
        .groupBy("copy_id")
        .agg(
            F.count(F.lit(1)).alias("open_loans"),
            F.min("borrowdate").alias("first_borrowdate"),
            F.max("borrowdate").alias("last_borrowdate"),
        )
        .where(F.col("open_loans") >= 2)
    )


# Buckets of days overdue: (label, first day, last day or None for open-ended).
AGING_BUCKETS = (("0-7", 0, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("over 90", 91, None))


def overdue_aging(
    t: Tables,
    as_of: str | dt.datetime | None = None,
    fine_per_day: Decimal = POLICY.fine_per_day,
) -> DataFrame:
    """Open loans past due per bucket of days overdue, with members and accrued fines.

    Every open loan due before ``as_of`` counts, whether or not its copy or member row
    exists, so collection sees the whole backlog.
    """
    now = parse_as_of(as_of)
    days = days_between("expectedreturndate", ts_lit(now))
    bucket = F.lit(None).cast("string")
    first = F.lit(None).cast("int")
    for label, low, high in reversed(AGING_BUCKETS):
        hit = days >= low if high is None else days.between(low, high)
        bucket = F.when(hit, F.lit(label)).otherwise(bucket)
        first = F.when(hit, F.lit(low)).otherwise(first)
    due = t.borrow.where(_open() & (F.col("expectedreturndate") < ts_lit(now))).select(
        "member_id", days.alias("days"), bucket.alias("bucket"), first.alias("min_days")
    )
    return (
        due.groupBy("bucket", "min_days")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count_distinct("member_id").alias("members"),
            (F.sum("days") * F.lit(Decimal(str(fine_per_day))))
            .cast("decimal(20,2)")
            .alias("accrued_fines"),
        )
        .orderBy("min_days")
    )


def daily_circulation(t: Tables, as_of=None) -> DataFrame:
    """Loans started, returned, out and overdue on every day up to the last full one.

    ``open_loans`` and ``overdue_loans`` describe the midnight that ends the day. Each loan adds
    one to the day from which it counts and takes one away on the day from which it no longer
    does, so the loans are reduced to one row per day before the running sums.
    """
    started, due, returned = (
        F.to_date(c) for c in ("borrowdate", "expectedreturndate", "actualreturndate")
    )
    overdue = F.when(started.isNotNull() & due.isNotNull(), F.greatest(started, due))
    one, zero = F.lit(1), F.lit(0)

    def change(day, starts=zero, returns=zero, out=zero, late=zero):
        return F.struct(
            day.alias("day"), starts.alias("starts"), returns.alias("returns"),
            out.alias("out"), late.alias("late"),
        )

    def still_out(since):
        return F.when(returned.isNull() | (returned > since), 1).otherwise(0)

    changes = t.borrow.select(
        F.inline(
            F.array(
                change(started, starts=one, out=still_out(started)),
                change(overdue, late=still_out(overdue)),
                change(returned, returns=one, out=-still_out(started), late=-still_out(overdue)),
            )
        )
    ).where(F.col("day").isNotNull())
    per_day = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("starts", "returns", "out", "late")])
    last = F.date_sub(F.to_date(ts_lit(parse_as_of(as_of))), 1)
    days = (
        t.borrow.agg(F.to_date(F.min("borrowdate")).alias("first"))
        .where(F.col("first") <= last)
        .select(F.explode(F.sequence("first", last)).alias("day"))
    )
    # One row per calendar day: a few thousand for any number of loans.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(per_day, "day", "left").select(
        "day",
        F.coalesce("starts", F.lit(0)).alias("loans_started"),
        F.coalesce("returns", F.lit(0)).alias("loans_returned"),
        F.coalesce(F.sum("out").over(so_far), F.lit(0)).alias("open_loans"),
        F.coalesce(F.sum("late").over(so_far), F.lit(0)).alias("overdue_loans"),
    )
