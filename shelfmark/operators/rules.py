"""The lending rules as set-based DataFrame transforms.

Each rule takes whole batches (checkout requests, closed loans, returned copies) and the
current tables, and returns new rows or a new version of a table; nothing is updated in
place. The rules:

* ``screen_checkouts``: a member holding an open loan due strictly before ``as_of`` is
  refused with code 50002. Only stored loans count, so requests of one batch never block
  each other, and copy availability, member status and debts are not checked.
* ``attach_serial_numbers``: a loan takes its copy's stored serial number.
* ``set_availability``: copies lent are flagged unavailable, copies returned available.
* ``bill_late_returns``: a loan returned after its due time with no charge yet gets one
  unpaid ``Late return`` charge: calendar days borrowed times the daily price, plus
  calendar days late times the daily fine.
* ``fulfil_reservations``: returned copies go to the earliest eligible reservers of their
  book for a new loan from ``as_of``.

New ids are the current maximum plus the offset of a unique key of the batch, so they are
distinct, never collide with stored ids, and do not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.config import LATE_RETURN_NOTE, OVERDUE_BLOCK_CODE, POLICY
from shelfmark.functions.exprs import MONEY, days_between, plus_days, ts_lit
from shelfmark.functions.joins import distinct_keys, fits, one_per_key, restrict


class BlockedMember(Exception):
    """A checkout or hand-off reached a member holding an overdue loan (code 50002)."""

    code = OVERDUE_BLOCK_CODE

    def __init__(self, rows):
        self.rows = rows
        super().__init__(
            f"{OVERDUE_BLOCK_CODE}: member has overdue loans and cannot borrow more until "
            f"they are returned ({len(rows)} shown: {[tuple(r) for r in rows]})"
        )


def new_ids(
    existing: DataFrame | None,
    id_col: str,
    keys: DataFrame,
    key: str,
    floor: int | None = None,
) -> Column:
    """Fresh ids: the max existing id plus the offset of a batch-unique ``key`` column.

    ``keys`` is any DataFrame whose ``key`` column covers the batch's keys (it gives the
    lower bound). Both bounds are scalar subqueries that Spark evaluates once; no task
    sees the whole batch. A known ``floor`` (an id at least as large as every stored one)
    replaces the scan of the stored ids; ``existing`` then only holds rows added since.
    """
    top = F.lit(floor if floor is not None else 0).cast("bigint")
    if existing is not None:
        top = F.greatest(top, existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("m")).scalar())
    low = keys.agg(F.min(key).alias("m")).scalar()
    return (top + (F.col(key) - low) + F.lit(1)).cast("bigint")


# Checkout screening


def _small(df: DataFrame | None, small: bool | None) -> bool:
    """The caller's size decision, or a fresh size check of ``df``."""
    if df is None:
        return False
    return fits(df) if small is None else small


def overdue_members(
    borrow: DataFrame,
    as_of: dt.datetime,
    among: DataFrame | None = None,
    small: bool | None = None,
) -> DataFrame:
    """Distinct ``member_id`` of members holding an open loan due strictly before ``as_of``.

    ``among`` (with a ``member_id`` column) limits the answer to those members; when it is
    small (``small``, or a size check when not given) the loan scan is filtered by a
    broadcast of them.
    """
    overdue = borrow.where(
        F.col("actualreturndate").isNull() & (F.col("expectedreturndate") < ts_lit(as_of))
    )
    if among is not None:
        overdue = restrict(overdue, "member_id", among, "member_id", _small(among, small))
    return distinct_keys(overdue, "member_id")


def screen_checkouts(
    requests: DataFrame, borrow: DataFrame, as_of: dt.datetime, small: bool | None = None
) -> DataFrame:
    """``requests`` with ``accepted`` and ``error_code`` (50002 when refused)."""
    blocked = overdue_members(borrow, as_of, requests, small).withColumnRenamed(
        "member_id", "__blocked"
    )
    screened = requests.join(blocked, requests["member_id"] == blocked["__blocked"], "left")
    accepted = F.col("__blocked").isNull()
    return screened.select(
        *requests.columns,
        accepted.alias("accepted"),
        F.when(~accepted, F.lit(OVERDUE_BLOCK_CODE)).cast("int").alias("error_code"),
    )


# Copies and serial numbers


def copy_serials(
    bookcopy: DataFrame, among: DataFrame | None = None, small: bool | None = None
) -> DataFrame:
    """``copy_id, copy_serial``: one stored serial per copy id.

    ``among`` (with a ``copy_id`` column) limits the lookup to those copies.
    """
    copies = bookcopy.select(
        F.col("id").alias("copy_id"), F.col("serialnumber").alias("copy_serial")
    )
    if among is not None:
        copies = restrict(copies, "copy_id", among, "copy_id", _small(among, small))
    return one_per_key(copies, "copy_id", "copy_serial")


def attach_serial_numbers(loans: DataFrame, bookcopy: DataFrame) -> DataFrame:
    """``loans`` whose ``serialnumber`` is their copy's, where the copy exists.

    A loan whose copy is missing keeps its serial number; no row is added or dropped.
    """
    serials = copy_serials(bookcopy).withColumn("__has_copy", F.lit(True))
    joined = loans.join(serials, "copy_id", "left")
    serial = F.when(F.col("__has_copy"), F.col("copy_serial")).otherwise(F.col("serialnumber"))
    return joined.select(
        *[serial.alias(c) if c == "serialnumber" else F.col(c) for c in loans.columns]
    )


def set_availability(
    bookcopy: DataFrame, changes: DataFrame, small: bool | None = None
) -> DataFrame:
    """``bookcopy`` with ``availability`` replaced for the copies in ``changes``.

    ``changes`` holds ``copy_id`` and the new ``available`` flag, at most one row per copy.
    It is broadcast when it is small (``small``, or a size check when not given), so the
    copy table is rewritten by a map-only pass.
    """
    changes = changes.select(F.col("copy_id").alias("__copy"), F.col("available"))
    if _small(changes, small):
        changes = F.broadcast(changes)
    joined = bookcopy.join(changes, bookcopy["id"] == changes["__copy"], "left")
    new_flag = F.when(F.col("__copy").isNotNull(), F.col("available")).otherwise(
        F.col("availability")
    )
    return joined.select(
        *[new_flag.alias(c) if c == "availability" else bookcopy[c] for c in bookcopy.columns]
    )


def mark_copies_unavailable(
    bookcopy: DataFrame, lent_copy_ids: DataFrame, small: bool | None = None
) -> DataFrame:
    """Copies named in ``lent_copy_ids.copy_id`` flagged unavailable; others unchanged."""
    changes = distinct_keys(lent_copy_ids, "copy_id").withColumn("available", F.lit(False))
    return set_availability(bookcopy, changes, small)


def mark_copies_available(
    bookcopy: DataFrame, returned_copy_ids: DataFrame, small: bool | None = None
) -> DataFrame:
    """Copies named in ``returned_copy_ids.copy_id`` flagged available; others unchanged."""
    changes = distinct_keys(returned_copy_ids, "copy_id").withColumn("available", F.lit(True))
    return set_availability(bookcopy, changes, small)


# Billing


def bill_late_returns(
    loans: DataFrame,
    bookcopy: DataFrame,
    book: DataFrame,
    payment: DataFrame,
    fine_per_day: Decimal = POLICY.fine_per_day,
    small: bool | None = None,
    id_floor: int | None = None,
) -> DataFrame:
    """New unpaid charges for ``loans`` returned after their due time and not yet charged.

    ``loans`` has the ``borrow`` columns. The copy and its book must exist; a null daily
    price gives a null rental amount and total. Charges come one per loan id. When the
    late loans are small (``small``, or a size check when not given) the charge, copy and
    book tables are read only for their keys.
    """
    late = loans.where(F.col("actualreturndate") > F.col("expectedreturndate")).select(
        F.col("id").alias("borrowingid"),
        F.col("employee_id").alias("employeeid"),
        "copy_id",
        "borrowdate",
        "expectedreturndate",
        "actualreturndate",
    )
    late = one_per_key(
        late,
        "borrowingid",
        "employeeid",
        "copy_id",
        "borrowdate",
        "expectedreturndate",
        "actualreturndate",
    )
    small = _small(late, small)
    charged = distinct_keys(restrict(payment, "borrowingid", late, "borrowingid", small), "borrowingid")
    unbilled = late.join(charged, "borrowingid", "left_anti")
    copies = restrict(
        bookcopy.select(F.col("id").alias("copy_id"), "book_id"), "copy_id", late, "copy_id", small
    )
    copies = one_per_key(copies, "copy_id", "book_id")
    prices = restrict(
        book.select(F.col("id").alias("book_id"), "priceperday"), "book_id", copies, "book_id", small
    )
    prices = one_per_key(prices, "book_id", "priceperday")
    priced = unbilled.join(copies, "copy_id").join(prices, "book_id")
    amount = (days_between("borrowdate", "actualreturndate") * F.col("priceperday")).cast(MONEY)
    fine = (
        days_between("expectedreturndate", "actualreturndate") * F.lit(Decimal(str(fine_per_day)))
    ).cast(MONEY)
    rows = priced.select(
        "borrowingid", "employeeid", amount.alias("amount"), fine.alias("fineamount")
    )
    keys = loans.select(F.col("id").alias("borrowingid"))
    return rows.select(
        new_ids(
            payment if id_floor is None else None, "paymentid", keys, "borrowingid", id_floor
        ).alias("paymentid"),
        "borrowingid",
        "employeeid",
        "amount",
        "fineamount",
        (F.col("amount") + F.col("fineamount")).cast(MONEY).alias("totalamount"),
        F.lit(LATE_RETURN_NOTE).alias("note"),
        F.lit(False).alias("status"),
    )


# Reservations


def first_reservations(reserve: DataFrame) -> DataFrame:
    """The earliest row (undated first, then id) per ``(book_id, member_id)``.

    Serving a member removes all their rows for the book, so only this row competes.
    """
    key = F.struct(
        F.col("reservationdate").isNotNull().alias("dated"),
        F.col("reservationdate").alias("reservationdate"),
        F.col("id").alias("id"),
    )
    return (
        reserve.groupBy("book_id", "member_id")
        .agg(F.min(key).alias("first"))
        .select(
            "book_id",
            "member_id",
            F.col("first.id").alias("reservation_id"),
            F.col("first.reservationdate").alias("reservationdate"),
        )
    )


def fulfil_reservations(
    returned: DataFrame,
    reserve: DataFrame,
    borrow_after: DataFrame,
    librarian: DataFrame,
    as_of: dt.datetime,
    loan_days: int = POLICY.loan_days,
    small: bool | None = None,
    on_blocked: str = "skip",
) -> DataFrame:
    """New loans handing each returned copy to the next eligible reserver of its book.

    ``returned`` holds ``copy_id, book_id, return_ts`` for copies whose open loan was just
    closed and whose book exists. Per book, copies ranked by return time then copy id meet
    queue rows ranked by reservation date (undated first) then id; the k-th copy goes to
    the k-th row. Members still holding an overdue loan in ``borrow_after`` are skipped and
    keep their place. The lowest librarian id issues the loans; without staff nothing is
    served.

    Only the first k queue rows of a book can be served, where k is the largest number of
    copies returned for one book; the ranking keeps at most k rows per book in every
    partition before the shuffle, so a very long queue never lands in one task whole.

    With ``on_blocked="serve"`` these members are served like all others. With ``"raise"`` the
    batch fails instead when one is among the queue rows the returned copies would reach.
    """
    copies_per_book = returned.groupBy("book_id").agg(F.count(F.lit(1)).alias("n"))
    most = copies_per_book.agg(F.max("n")).first()[0]
    spark = returned.sparkSession
    if not most:
        return spark.createDataFrame([], HANDOFF_SCHEMA)
    waiting = first_reservations(
        restrict(reserve, "book_id", returned, "book_id", _small(returned, small))
    )
    blocked = overdue_members(borrow_after, as_of)
    queue_rank = Window.partitionBy("book_id").orderBy(
        F.col("reservationdate").asc_nulls_first(), F.col("reservation_id").asc()
    )
    if on_blocked == "raise":
        reached = (
            waiting.withColumn("rank", F.row_number().over(queue_rank))
            .where(F.col("rank") <= F.lit(int(most)))
            .join(copies_per_book, "book_id")
            .where(F.col("rank") <= F.col("n"))
            .join(blocked, "member_id", "left_semi")
            .select("book_id", "member_id")
            .limit(20)
            .collect()
        )
        if reached:
            raise BlockedMember(reached)
    eligible = waiting if on_blocked == "serve" else waiting.join(blocked, "member_id", "left_anti")
    heads = eligible.withColumn("rank", F.row_number().over(queue_rank)).where(
        F.col("rank") <= F.lit(int(most))
    )
    copy_rank = Window.partitionBy("book_id").orderBy("return_ts", "copy_id")
    ranked_copies = returned.withColumn("rank", F.row_number().over(copy_rank))
    staff = librarian.agg(F.min("id").alias("employee_id")).scalar()
    start = ts_lit(as_of)
    matched = ranked_copies.join(heads, ["book_id", "rank"])
    return matched.select(
        "copy_id",
        "book_id",
        "member_id",
        "reservation_id",
        staff.alias("employee_id"),
        start.alias("borrowdate"),
        plus_days(start, loan_days).alias("expectedreturndate"),
    ).where(F.col("employee_id").isNotNull())


HANDOFF_SCHEMA = (
    "copy_id BIGINT, book_id BIGINT, member_id BIGINT, reservation_id BIGINT, "
    "employee_id BIGINT, borrowdate TIMESTAMP_NTZ, expectedreturndate TIMESTAMP_NTZ"
)
