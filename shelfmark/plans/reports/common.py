"""Projections and join steps shared by the reports.

Each projection renames the key to the name it has on the referring side, so joins are
written as ``using`` joins and no column is ambiguous.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.joins import bounded
from shelfmark.sources.tables import Tables


def copies(t: Tables) -> DataFrame:
    """``copy_id, book_id, copy_serial, availability`` of every copy."""
    return t.bookcopy.select(
        F.col("id").alias("copy_id"),
        "book_id",
        F.col("serialnumber").alias("copy_serial"),
        "availability",
    )


def books(t: Tables) -> DataFrame:
    """``book_id, title, category_id, category, priceperday`` of every book."""
    return t.book.select(
        F.col("id").alias("book_id"), "title", "category_id", "category", "priceperday"
    )


def people(t: Tables) -> DataFrame:
    """``member_id, fullname, email`` of every member."""
    return t.members.select(F.col("id").alias("member_id"), "fullname", "email")


def small_first(df: DataFrame) -> tuple[DataFrame, bool]:
    """``df`` and whether it passed the broadcast size check."""
    checked = bounded(df)
    return df, checked is not df


def join_to(left: DataFrame, right: DataFrame, on: str | list[str], small: bool) -> DataFrame:
    """Inner join; a checked-small ``left`` is broadcast so ``right`` is scanned, not shuffled."""
    if small:
        return F.broadcast(left).join(right, on, "inner")
    return left.join(right, on, "inner")


def with_titles(loans: DataFrame, t: Tables, small: bool = False) -> DataFrame:
    """Loans (with ``copy_id``) joined to their copy and book; orphans drop out."""
    step = join_to(loans, copies(t).drop("availability"), "copy_id", small)
    return join_to(step, books(t).select("book_id", "title"), "book_id", small)


def with_people(df: DataFrame, t: Tables, small: bool = False) -> DataFrame:
    """Rows (with ``member_id``) joined to their member; orphans drop out."""
    return join_to(df, people(t), "member_id", small)


def semi_reduce(big: DataFrame, keys: DataFrame, on: str, small: bool) -> DataFrame:
    """Rows of ``big`` whose ``on`` value is among ``keys``; broadcast when checked small."""
    wanted = keys.select(on).distinct()
    if small:
        wanted = F.broadcast(wanted)
    return big.join(wanted, on, "left_semi")
