"""A wide table of loans for dashboards and front ends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.config import new_run_dir, parse_as_of
from shelfmark.functions.exprs import ts_lit
from shelfmark.functions.joins import one_per_key, with_parents
from shelfmark.plans.jobs import publish
from shelfmark.sources.tables import Tables, read_tables

SUM = "decimal(20,2)"


def _names(people: DataFrame, key: str, name: str) -> DataFrame:
    return one_per_key(people.select(F.col("id").alias(key), F.col("fullname").alias(name)), key, name)


def loan_state(as_of: dt.datetime):
    """Whether a loan is open, overdue, returned or returned late."""
    returned, due = F.col("actualreturndate"), F.col("expectedreturndate")
    return (
        F.when(returned > due, "returned late")
        .when(returned.isNotNull(), "returned")
        .when(due < ts_lit(as_of), "overdue")
        .otherwise("open")
    )


def loan_mart(t: Tables, as_of: dt.datetime) -> DataFrame:
    """One row per loan with its title, category, people, state and charges.

    Charges are summed per loan and titles are found per copy before the loans are joined, so
    each join adds columns to a loan and never rows. A few members, librarians and copies have a large
    share of all loans, which are dealt over many tasks.
    """

    def total(condition=F.lit(True)):
        return F.coalesce(F.sum(F.when(condition, F.col("totalamount"))), F.lit(0)).cast(SUM)

    charges = t.payment.groupBy(F.col("borrowingid").alias("loan_id")).agg(
        F.count("*").alias("charges"),
        total().alias("charged"),
        total(F.col("status")).alias("paid"),
        total(~F.col("status")).alias("owed"),
    )
    categories = one_per_key(
        t.category.select(F.col("id").alias("category_id"), F.col("name").alias("category_name")),
        "category_id", "category_name",
    )
    books = one_per_key(
        t.book.select(F.col("id").alias("book_id"), "title", "category_id"), "book_id", "title", "category_id"
    )
    copies = one_per_key(t.bookcopy.select(F.col("id").alias("copy_id"), "book_id"), "copy_id", "book_id")
    titles = copies.join(books, "book_id", "left").join(categories, "category_id", "left")
    loans = t.borrow.withColumnRenamed("id", "loan_id").join(charges, "loan_id", "left")
    for key, parents in {
        "copy_id": titles,
        "member_id": _names(t.members, "member_id", "member_name"),
        "employee_id": _names(t.librarian, "employee_id", "librarian_name"),
    }.items():
        loans = with_parents(loans, parents, key, t.borrow)
    return (
        loans.select(
            "loan_id", "member_id", "member_name", "copy_id", "book_id", "title", "category_name",
            "librarian_name", "borrowdate", "expectedreturndate", "actualreturndate",
            loan_state(as_of).alias("state"),
            F.coalesce("charges", F.lit(0)).alias("charges"),
            *[F.coalesce(c, F.lit(0)).cast(SUM).alias(c) for c in ("charged", "paid", "owed")],
        )
    )


def publish_loan_mart(
    spark: SparkSession, path: str, as_of: str | dt.datetime | None = None, out: str | None = None
) -> DataFrame:
    """Write the wide table of all loans to a new place."""
    out = out.rstrip("/") if out else new_run_dir(spark, "publish_loan_mart")
    return publish(loan_mart(read_tables(spark, path), parse_as_of(as_of)), out, "loan_mart")
