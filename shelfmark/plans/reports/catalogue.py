"""Catalogue and stock reports: copies on the shelf, idle books and category counts.

Loan counts are aggregated per copy before they meet the catalogue, so the shuffles
carry one row per copy rather than one per loan.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.config import POLICY, parse_as_of
from shelfmark.functions.exprs import text_matches, ts_lit
from shelfmark.functions.joins import bounded, distinct_keys
from shelfmark.operators.companions import companions
from shelfmark.plans.desk import checkpointed
from shelfmark.plans.reports.common import books, copies
from shelfmark.sources.tables import Tables


def add_months(value: dt.datetime, months: int) -> dt.datetime:
    """Calendar month arithmetic that keeps the time of day and clamps at month end."""
    index = value.year * 12 + value.month - 1 + months
    year, month = divmod(index, 12)
    day = min(value.day, calendar.monthrange(year, month + 1)[1])
    return value.replace(year=year, month=month + 1, day=day)


def _titled(t: Tables, title: str) -> DataFrame:
    """Books whose title equals ``title`` ignoring case and trailing blanks, size-checked."""
    return bounded(
        t.book.where(text_matches("title", title)).select(
            F.col("id").alias("book_id"), "title"
        )
    )


def available_copies(t: Tables, title: str = "The Salt Road") -> DataFrame:
    """Copies on the shelf of every edition carrying ``title``; ``id`` is the book's id."""
    on_shelf = copies(t).where(F.col("availability"))
    return _titled(t, title).join(on_shelf, "book_id").select(
        F.col("book_id").alias("id"),
        "title",
        F.col("copy_serial").alias("serialnumber"),
        "availability",
    )


def copy_availability(t: Tables) -> DataFrame:
    """Every copy of an existing book with its title and stored shelf flag."""
    return books(t).join(copies(t), "book_id").select(
        "title", F.col("copy_serial").alias("serialnumber"), "availability"
    )


def copy_availability_by_title(t: Tables, title: str = "The Salt Road") -> DataFrame:
    """All copies of the editions carrying ``title``, on the shelf or not."""
    return _titled(t, title).join(copies(t), "book_id").select(
        "title", F.col("copy_serial").alias("serialnumber"), "availability"
    )


def idle_books(
    t: Tables, as_of: str | dt.datetime | None = None, months: int = POLICY.idle_months
) -> DataFrame:
    """Books with no loan started at or after ``as_of`` minus ``months``; all book columns."""
    cutoff = add_months(parse_as_of(as_of), -months)
    recent = distinct_keys(
        t.borrow.where(F.col("borrowdate") >= ts_lit(cutoff)), "copy_id"
    )
    active = distinct_keys(
        recent.join(copies(t).select("copy_id", "book_id"), "copy_id"), "book_id"
    )
    return t.book.join(active, t.book["id"] == active["book_id"], "left_anti")


def _loans_per_copy(t: Tables) -> DataFrame:
    return t.borrow.groupBy("copy_id").agg(F.count("id").alias("loans"))


def most_borrowed_titles(t: Tables) -> DataFrame:
    """Loans per exact title text, most borrowed first; editions with one title merge."""
    per_copy = _loans_per_copy(t).join(copies(t).select("copy_id", "book_id"), "copy_id")
    per_book = per_copy.groupBy("book_id").agg(F.sum("loans").alias("loans"))
    return (
        per_book.join(books(t).select("book_id", "title"), "book_id")
        .groupBy("title")
        .agg(F.sum("loans").cast("bigint").alias("borrow_count"))
        .orderBy(F.col("borrow_count").desc())
    )


def empty_categories(t: Tables) -> DataFrame:
    """Categories no book is assigned to."""
    used = distinct_keys(t.book, "category_id")
    return t.category.join(used, t.category["id"] == used["category_id"], "left_anti").select(
        "id", "name"
    )


def books_in_category(t: Tables, name: str = "Comedy") -> DataFrame:
    """Titles of the categories named ``name`` (ignoring case and trailing blanks), by title."""
    matching = bounded(
        t.category.where(text_matches("name", name)).select(
            F.col("id").alias("category_id"), F.col("name").alias("category_name")
        )
    )
    return matching.join(t.book.select("category_id", "title"), "category_id").select(
        "category_name", "title"
    ).orderBy("title")


def category_count(t: Tables) -> DataFrame:
    """Number of category rows."""
    return t.category.agg(F.count(F.lit(1)).alias("total_categories"))


def available_copies_per_category(t: Tables) -> DataFrame:
    """Copies on the shelf per category name, most first.

    A category with no books shows 0; one whose books all have copies but none on the
    shelf is absent, since only available copies and copy-less books are kept.
    """
    per_book_copies = t.bookcopy.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.count_if(F.col("availability")).alias("n_available"),
    )
    per_book = t.book.select(F.col("id").alias("book_id"), "category_id").join(
        per_book_copies, "book_id", "left"
    )
    per_category = per_book.groupBy("category_id").agg(
        F.sum(F.coalesce("n_available", F.lit(0))).alias("available"),
        F.max(F.col("n_copies").isNull() | (F.col("n_available") > 0)).alias("kept"),
    )
    cats = t.category.select(F.col("id").alias("category_id"), "name")
    return (
        cats.join(per_category, "category_id", "left")
        .where(F.col("kept").isNull() | F.col("kept"))
        .groupBy(F.col("name").alias("category_name"))
        .agg(F.coalesce(F.sum("available"), F.lit(0)).cast("bigint").alias("available_copies"))
        .orderBy(F.col("available_copies").desc())
    )


def category_popularity(t: Tables) -> DataFrame:
    """Loans per category name, most first; categories without copies are absent."""
    per_copy = copies(t).select("copy_id", "book_id").join(_loans_per_copy(t), "copy_id", "left")
    per_book = per_copy.groupBy("book_id").agg(
        F.sum(F.coalesce("loans", F.lit(0))).alias("loans")
    )
    per_category = (
        per_book.join(t.book.select(F.col("id").alias("book_id"), "category_id"), "book_id")
        .groupBy("category_id")
        .agg(F.sum("loans").alias("loans"))
    )
    cats = t.category.select(F.col("id").alias("category_id"), "name")
    return (
        cats.join(per_category, "category_id")
        .groupBy(F.col("name").alias("category_name"))
        .agg(F.sum("loans").cast("bigint").alias("borrow_count"))
        .orderBy(F.col("borrow_count").desc())
    )


def availability_mismatches(t: Tables) -> DataFrame:
    """Copies whose stored shelf flag is null or disagrees with their open loans."""
    open_per_copy = (
        t.borrow.where(F.col("actualreturndate").isNull())
        .groupBy("copy_id")
        .agg(F.count(F.lit(1)).alias("n_open"))
    )
    stock = t.bookcopy.select(F.col("id").alias("copy_id"), "availability")
    rows = stock.join(open_per_copy, "copy_id", "left").select(
        "copy_id",
        F.col("availability").alias("stored_availability"),
        F.coalesce("n_open", F.lit(0)).alias("open_loans"),
    )
    rows = rows.withColumn("expected_availability", F.col("open_loans") == 0)
    return rows.where(
        F.col("stored_availability").isNull()
        | (F.col("stored_availability") != F.col("expected_availability"))
    )


def copy_turnover(
    t: Tables, as_of: str | dt.datetime | None = None, months: int = 12
) -> DataFrame:
    """Loans and days on loan of every copy over the ``months`` before ``as_of``.

    A loan counts when it started inside the window; days on loan add up, per loan, the
    calendar days of the window it covered (an open loan runs to ``as_of``). Copies that
    never circulated show 0 and come first, so they can be moved or withdrawn.
    """
    now = parse_as_of(as_of)
    start = add_months(now, -months)
    begin = F.greatest(F.col("borrowdate"), ts_lit(start))
    end = F.least(F.coalesce(F.col("actualreturndate"), ts_lit(now)), ts_lit(now))
    covered = F.greatest(F.datediff(F.to_date(end), F.to_date(begin)), F.lit(0))
    in_window = (F.col("borrowdate") >= ts_lit(start)) & (F.col("borrowdate") <= ts_lit(now))
    touching = (F.col("borrowdate") <= ts_lit(now)) & (
        F.col("actualreturndate").isNull() | (F.col("actualreturndate") > ts_lit(start))
    )
    per_copy = t.borrow.groupBy("copy_id").agg(
        F.count_if(in_window).alias("loans"),
        F.sum(F.when(touching, covered).otherwise(0)).alias("days_on_loan"),
        F.max("borrowdate").alias("last_borrowdate"),
    )
    stock = t.bookcopy.select(F.col("id").alias("copy_id"), "book_id", "serialnumber")
    titles = t.book.groupBy(F.col("id").alias("book_id")).agg(F.min("title").alias("title"))
    return (
        stock.join(per_copy, "copy_id", "left")
        .join(titles, "book_id", "left")
        .select(
            "copy_id",
            "book_id",
            "title",
            "serialnumber",
            F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
            F.coalesce("days_on_loan", F.lit(0)).cast("bigint").alias("days_on_loan"),
            "last_borrowdate",
        )
        .orderBy("days_on_loan", "loans", "copy_id")
    )


def also_borrowed(t: Tables, places: int = 10, least: int = 2, many_books: int = 1000) -> DataFrame:
    """The books most often borrowed by the same members, for every book.

    Editions are books of their own. Every borrower counts, also institutions and people who are no
    longer members. See ``operators.companions`` for how accounts with very many books are counted.
    """
    known = t.book.select(F.col("id").alias("book_id"))
    stock = t.bookcopy.select(F.col("id").alias("copy_id"), "book_id").join(known, "book_id", "left_semi")
    lent = distinct_keys(t.borrow, "member_id", "copy_id")
    borrowed = checkpointed(distinct_keys(lent.join(stock, "copy_id"), "member_id", "book_id"), "borrowed")
    return companions(borrowed, places, least, many_books)
