"""Reservation reports: queues, reserved titles and repeated reservations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.config import POLICY, parse_as_of
from shelfmark.functions.exprs import text_matches, ts_lit
from shelfmark.functions.joins import bounded, distinct_keys
from shelfmark.operators.ranking import positions
from shelfmark.operators.rules import first_reservations
from shelfmark.plans.reports.common import join_to, small_first
from shelfmark.sources.tables import Tables


def queue_order() -> list[Column]:
    """Queue order inside one book: reservation date with undated rows first, then id."""
    return [F.col("reservationdate").asc_nulls_first(), F.col("id").asc()]


def _names(t: Tables) -> DataFrame:
    return t.members.select(F.col("id").alias("member_id"), "fullname")


def _queue(t: Tables, book_id: int) -> DataFrame:
    waiting = t.reserve.where(F.col("book_id") == F.lit(book_id))
    waiting, small = small_first(waiting)
    return join_to(waiting, _names(t), "member_id", small)


def reservation_queue(t: Tables, book_id: int = 105) -> DataFrame:
    """One book's reservations, oldest first, with the waiting members' names."""
    return _queue(t, book_id).select(
        "fullname", "id", "book_id", "member_id", "reservationdate"
    ).orderBy(*queue_order())


def reservation_queue_brief(t: Tables, book_id: int = 101) -> DataFrame:
    """Names and reservation dates of one book's queue, oldest first."""
    return _queue(t, book_id).orderBy(*queue_order()).select("fullname", "reservationdate")


def reserved_titles(t: Tables) -> DataFrame:
    """Distinct exact title texts of books with at least one reservation."""
    wanted = distinct_keys(t.reserve, "book_id")
    return (
        t.book.join(wanted, t.book["id"] == wanted["book_id"], "left_semi")
        .select("title")
        .distinct()
    )


def reservations_by_title(t: Tables, title: str = "The Salt Road") -> DataFrame:
    """Reservations on every edition carrying ``title``, with member names."""
    editions = bounded(
        t.book.where(text_matches("title", title)).select(F.col("id").alias("book_id"), "title")
    )
    waiting = editions.join(t.reserve.select("book_id", "member_id", "reservationdate"), "book_id")
    return waiting.join(_names(t), "member_id").select("title", "fullname", "reservationdate")


def reservation_queue_positions(t: Tables) -> DataFrame:
    """Every reservation's 1-based place in its book's queue, across all books."""
    rows = t.reserve.select("id", "book_id", "member_id", "reservationdate")
    return positions(rows, "book_id", queue_order()).select(
        "id", "book_id", "member_id", "position"
    )


def earliest_key() -> Column:
    """Sort key whose minimum is the first reservation by date (undated first), then id."""
    return F.struct(
        F.col("reservationdate").isNotNull().alias("dated"),
        F.col("reservationdate").alias("reservationdate"),
        F.col("id").alias("id"),
    )


def duplicate_reservations(t: Tables) -> DataFrame:
    """Members waiting more than once for the same book."""
    return (
        t.reserve.groupBy("book_id", "member_id")
        .agg(F.count(F.lit(1)).alias("n_reservations"), F.min(earliest_key()).alias("first"))
        .where(F.col("n_reservations") >= 2)
        .select(
            "book_id",
            "member_id",
            "n_reservations",
            F.col("first.id").alias("earliest_id"),
            F.col("first.reservationdate").alias("earliest_reservationdate"),
        )
    )


def queue_pressure(t: Tables) -> DataFrame:
    """Per book with waiting reservations: queue size, distinct members, stock and oldest wait.

    Books whose queue is long against few copies on the shelf come first; reservations
    on unknown books are kept with a null title.
    """
    waiting = t.reserve.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("waiting"),
        F.count_distinct("member_id").alias("members"),
        F.min("reservationdate").alias("oldest_wait"),
    )
    stock = t.bookcopy.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(F.col("availability")).alias("on_shelf"),
    )
    titles = t.book.groupBy(F.col("id").alias("book_id")).agg(F.min("title").alias("title"))
    return (
        waiting.join(stock, "book_id", "left")
        .join(titles, "book_id", "left")
        .select(
            "book_id",
            "title",
            "waiting",
            "members",
            F.coalesce("copies", F.lit(0)).alias("copies"),
            F.coalesce("on_shelf", F.lit(0)).alias("on_shelf"),
            "oldest_wait",
        )
        .orderBy(F.col("waiting").desc(), F.col("on_shelf").asc(), F.col("book_id").asc())
    )


def reservation_wait_times(t: Tables, as_of=None, loan_days: int = POLICY.loan_days) -> DataFrame:
    """When each waiting member can have a copy, if all keep theirs for ``loan_days``.

    A copy comes free when its last open loan is due, and again after every further loan. So
    the member in place n of a queue gets the n-th of all these times, in order, over the
    copies of the book. Both the queue and the times are numbered without gathering a book in
    one task.
    """
    queue = positions(
        first_reservations(t.reserve),
        "book_id",
        [F.col("reservationdate").asc_nulls_first(), F.col("reservation_id").asc()],
        "place",
    )
    waiting = t.reserve.groupBy("book_id").agg(F.count_distinct("member_id").alias("members"))
    due = (
        t.borrow.where(F.col("actualreturndate").isNull())
        .groupBy("copy_id").agg(F.max("expectedreturndate").alias("due"))
    )
    now = ts_lit(parse_as_of(as_of))
    copies = (
        t.bookcopy.select(F.col("id").alias("copy_id"), "book_id")
        .join(waiting, "book_id").join(due, "copy_id", "left")
        .select("book_id", "copy_id", "members", F.greatest(now, "due").alias("free"))
    )
    copies = positions(copies, "book_id", [F.col("free").asc(), F.col("copy_id").asc()], "nth")
    # The first n copies alone serve the whole queue by this time; the best n bounds the loans.
    rounds = F.ceil(F.col("members") / F.col("nth")) - 1
    served = F.timestamp_add("DAY", (rounds * loan_days).cast("int"), F.col("free"))
    ends = copies.groupBy("book_id").agg(F.min(served).alias("end"))
    loans = F.floor(F.timestamp_diff("DAY", F.col("free"), F.col("end")) / loan_days)
    times = (
        copies.join(ends, "book_id").where("free <= end")
        .select("book_id", "copy_id", "free", F.explode(F.sequence(F.lit(0).cast("long"), loans)).alias("loan"))
        .select(
            "book_id", "copy_id",
            F.timestamp_add("DAY", (F.col("loan") * loan_days).cast("int"), F.col("free")).alias("expected_from"),
        )
    )
    times = positions(times, "book_id", [F.col("expected_from").asc(), F.col("copy_id").asc()], "place")
    return queue.join(times.drop("copy_id"), ["book_id", "place"], "left").select(
        "book_id", "member_id", F.col("place").cast("long").alias("place"), "expected_from"
    )
