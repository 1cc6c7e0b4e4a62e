"""Payment and revenue reports.

A charge's member, copy and title are reached through its loan. Aggregating reports
sum per member or per copy first and join the people and catalogue tables to those
partial results; the grouping of the final step repeats the report's own grouping, so
repeated rows in the joined tables count exactly as a plain join would count them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.config import POLICY
from shelfmark.functions.exprs import days_between, paid_label
from shelfmark.functions.joins import one_per_key
from shelfmark.plans.reports.common import (
    books,
    copies,
    join_to,
    people,
    semi_reduce,
    small_first,
    with_people,
    with_titles,
)
from shelfmark.sources.tables import Tables

TOTAL = "decimal(20,2)"


def _charge_loans(t: Tables) -> DataFrame:
    """``loan_id, member_id, copy_id`` plus dates of every loan, keyed for charges."""
    return t.borrow.select(
        F.col("id").alias("borrowingid"),
        "member_id",
        "copy_id",
        "borrowdate",
        "expectedreturndate",
        "actualreturndate",
    )


def members_with_unpaid_balance(t: Tables) -> DataFrame:
    """Members with an address who owe money: contact details, unpaid count and total."""
    unpaid = t.payment.where(~F.col("status")).select("borrowingid", "paymentid", "totalamount")
    per_member = (
        unpaid.join(_charge_loans(t).select("borrowingid", "member_id"), "borrowingid")
        .groupBy("member_id")
        .agg(F.count("paymentid").alias("n"), F.sum("totalamount").alias("total"))
    )
    contact = t.members.select(F.col("id").alias("member_id"), "fullname", "email", "address_id")
    addresses = t.address.select(F.col("id").alias("address_id"), "street", "city", "postalcode")
    rows = per_member.join(contact, "member_id").join(addresses, "address_id")
    return (
        rows.groupBy(
            F.col("member_id").alias("id"), "fullname", "email", "street", "city", "postalcode"
        )
        .agg(
            F.sum("n").cast("bigint").alias("unpaid_count"),
            F.sum("total").cast(TOTAL).alias("total_unpaid"),
        )
        .where(F.col("total_unpaid") > 0)
        .orderBy(F.col("total_unpaid").desc())
    )


def unpaid_payments(t: Tables) -> DataFrame:
    """Every outstanding charge with member and title, largest first."""
    unpaid = t.payment.where(~F.col("status")).select(
        "paymentid", "borrowingid", "amount", "fineamount", "totalamount", "note"
    )
    loans = _charge_loans(t).select("borrowingid", "member_id", "copy_id")
    rows = with_titles(with_people(unpaid.join(loans, "borrowingid"), t), t)
    return rows.select(
        "paymentid",
        F.col("fullname").alias("member_name"),
        F.col("title").alias("book_title"),
        "amount",
        "fineamount",
        "totalamount",
        "note",
    ).orderBy(F.col("totalamount").desc())


def rental_revenue(t: Tables) -> DataFrame:
    """Sum of rental amounts over paid charges; null when there is none."""
    return t.payment.where(F.col("status")).agg(
        F.sum("amount").cast(TOTAL).alias("total_borrowing_revenue")
    )


def fine_revenue(t: Tables) -> DataFrame:
    """Sum of fines over paid charges; null when there is none."""
    return t.payment.where(F.col("status")).agg(
        F.sum("fineamount").cast(TOTAL).alias("total_fine_revenue")
    )


def top_paying_members(t: Tables) -> DataFrame:
    """Members ranked by the total they have paid."""
    paid = t.payment.where(F.col("status")).select("borrowingid", "totalamount")
    per_member = (
        paid.join(_charge_loans(t).select("borrowingid", "member_id"), "borrowingid")
        .groupBy("member_id")
        .agg(F.sum("totalamount").alias("total"))
    )
    return (
        per_member.join(people(t), "member_id")
        .groupBy(F.col("member_id").alias("id"), "fullname", "email")
        .agg(F.sum("total").cast(TOTAL).alias("total_paid"))
        .orderBy(F.col("total_paid").desc())
    )


def member_payment_history(t: Tables, member_id: int = 1030) -> DataFrame:
    """One member's charges with titles, amounts, paid state and loan dates, newest loan first."""
    loans = _charge_loans(t).where(F.col("member_id") == F.lit(member_id))
    loans, small = small_first(loans)
    charges = semi_reduce(t.payment, loans, "borrowingid", small)
    rows = with_titles(join_to(loans, charges, "borrowingid", small), t, small)
    return rows.select(
        "paymentid",
        F.col("title").alias("book_title"),
        F.col("amount").alias("borrowing_fee"),
        "fineamount",
        "totalamount",
        "note",
        paid_label("status").alias("payment_status"),
        "borrowdate",
        "actualreturndate",
    ).orderBy(F.col("borrowdate").desc())


def monthly_revenue(t: Tables) -> DataFrame:
    """Paid revenue per calendar month of the loan's return, newest first; open loans group as null."""
    paid = t.payment.where(F.col("status")).select(
        "borrowingid", "paymentid", "amount", "fineamount", "totalamount"
    )
    months = t.borrow.select(
        F.col("id").alias("borrowingid"),
        F.year("actualreturndate").alias("year"),
        F.month("actualreturndate").alias("month"),
    )
    return (
        paid.join(months, "borrowingid")
        .groupBy("year", "month")
        .agg(
            F.count("paymentid").alias("payment_count"),
            F.sum("amount").cast(TOTAL).alias("borrowing_revenue"),
            F.sum("fineamount").cast(TOTAL).alias("fine_revenue"),
            F.sum("totalamount").cast(TOTAL).alias("total_revenue"),
        )
        .orderBy(F.col("year").desc_nulls_last(), F.col("month").desc_nulls_last())
    )


def high_fines(t: Tables, min_fine: Decimal = POLICY.high_fine) -> DataFrame:
    """Charges whose fine is above ``min_fine``, paid or not, largest first."""
    high = t.payment.where(F.col("fineamount") > F.lit(Decimal(str(min_fine)))).select(
        "paymentid", "borrowingid", "fineamount"
    )
    loans = _charge_loans(t).select(
        "borrowingid", "member_id", "copy_id", "expectedreturndate", "actualreturndate"
    )
    rows = with_titles(with_people(high.join(loans, "borrowingid"), t), t)
    return rows.select(
        "paymentid",
        F.col("fullname").alias("member_name"),
        F.col("title").alias("book_title"),
        "fineamount",
        "expectedreturndate",
        "actualreturndate",
        days_between("expectedreturndate", "actualreturndate").alias("days_late"),
    ).orderBy(F.col("fineamount").desc())


def payments_by_librarian(t: Tables, librarian_id: int = 2005) -> DataFrame:
    """Charges processed by one employee (the charge's employee), by payment id."""
    mine = t.payment.where(F.col("employeeid") == F.lit(librarian_id)).select(
        "paymentid", "borrowingid", "employeeid", "totalamount", "note"
    )
    mine, small = small_first(mine)
    staff = t.librarian.where(F.col("id") == F.lit(librarian_id)).select(
        F.col("id").alias("employeeid"), F.col("fullname").alias("processed_by")
    )
    rows = join_to(mine, staff, "employeeid", small)
    rows = join_to(rows, _charge_loans(t).select("borrowingid", "member_id", "copy_id"), "borrowingid", small)
    rows = with_titles(with_people(rows, t, small), t, small)
    return rows.select(
        "paymentid",
        F.col("fullname").alias("member_name"),
        F.col("title").alias("book_title"),
        "totalamount",
        "processed_by",
        "note",
    ).orderBy("paymentid")


def average_fine_per_category(t: Tables) -> DataFrame:
    """Mean positive fine per legacy category text of the book, highest first."""
    fined = t.payment.where(F.col("fineamount") > 0).select(
        "borrowingid", "paymentid", "fineamount"
    )
    per_copy = (
        fined.join(_charge_loans(t).select("borrowingid", "copy_id"), "borrowingid")
        .groupBy("copy_id")
        .agg(F.sum("fineamount").alias("fines"), F.count("paymentid").alias("n"))
    )
    per_book = (
        per_copy.join(copies(t).select("copy_id", "book_id"), "copy_id")
        .groupBy("book_id")
        .agg(F.sum("fines").alias("fines"), F.sum("n").alias("n"))
    )
    return (
        per_book.join(books(t).select("book_id", "category"), "book_id")
        .groupBy("category")
        .agg(F.sum("fines").alias("fines"), F.sum("n").alias("n"))
        .select(
            "category",
            (F.col("fines").cast("double") / F.col("n")).alias("avg_fine_amount"),
            F.col("n").cast("bigint").alias("payment_count"),
        )
        .orderBy(F.col("avg_fine_amount").desc())
    )


def payment_status_summary(t: Tables) -> DataFrame:
    """Charges grouped on the raw paid flag; a null flag forms a second ``Unpaid`` row."""
    return (
        t.payment.groupBy("status")
        .agg(
            F.count(F.lit(1)).alias("payment_count"),
            F.sum("totalamount").cast(TOTAL).alias("total_amount"),
        )
        .select(paid_label("status").alias("payment_status"), "payment_count", "total_amount")
    )


def member_fine_history(t: Tables) -> DataFrame:
    """Charges per member and calendar year of the loan's return: billed, paid and owed.

    Charges on loans not yet returned form a year of their own (null). A charge with an
    unknown paid state counts in ``billed`` only.
    """
    loans = t.borrow.select(
        F.col("id").alias("borrowingid"), "member_id", F.year("actualreturndate").alias("year")
    )
    amount = F.col("totalamount")
    return (
        t.payment.select("borrowingid", "totalamount", "status")
        .join(loans, "borrowingid")
        .groupBy("member_id", "year")
        .agg(
            F.count(F.lit(1)).alias("charges"),
            F.sum(amount).cast(TOTAL).alias("billed"),
            F.sum(F.when(F.col("status"), amount)).cast(TOTAL).alias("paid"),
            F.sum(F.when(~F.col("status"), amount)).cast(TOTAL).alias("outstanding"),
        )
        .orderBy("member_id", F.col("year").desc_nulls_last())
    )


def reconcile_charges(t: Tables, fine_per_day: Decimal = POLICY.fine_per_day) -> DataFrame:
    """Late returns that were charged too little, too much or not at all.

    ``due`` is the price by the billing rule, null if the book or its price is unknown. Loans
    charged exactly what is due are left out.
    """
    late = t.borrow.where(F.col("actualreturndate") > F.col("expectedreturndate")).select(
        F.col("id").alias("loan_id"),
        "copy_id",
        days_between("borrowdate", "actualreturndate").alias("days"),
        days_between("expectedreturndate", "actualreturndate").alias("late_days"),
    )
    prices = one_per_key(books(t).select("book_id", "priceperday"), "book_id", "priceperday")
    prices = one_per_key(copies(t).select("copy_id", "book_id"), "copy_id", "book_id").join(prices, "book_id")
    charged = t.payment.groupBy(F.col("borrowingid").alias("loan_id")).agg(
        F.count("*").alias("charges"),
        F.sum("totalamount").alias("charged"),
        F.sum(F.when(F.col("status"), F.col("totalamount"))).alias("paid"),
    )
    due = F.col("days") * F.col("priceperday") + F.col("late_days") * F.lit(Decimal(str(fine_per_day)))
    nothing = F.lit(0).cast(TOTAL)
    return (
        late.join(prices, "copy_id", "left")
        .join(charged, "loan_id", "left")
        .select(
            "loan_id",
            due.cast(TOTAL).alias("due"),
            F.coalesce("charges", F.lit(0)).cast("long").alias("charges"),
            *[F.coalesce(F.col(c).cast(TOTAL), nothing).alias(c) for c in ("charged", "paid")],
        )
        .withColumn("difference", (F.col("charged") - F.col("due")).cast(TOTAL))
        .where(F.coalesce(F.col("difference") != 0, F.lit(True)))
    )
