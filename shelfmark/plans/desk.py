"""Applying desk events to the lending tables.

The functions here compose the lending rules into the desk's three actions and return
new table versions in a ``Tables`` bundle; they do no IO. ``plans.jobs`` runs them,
writes the results and cuts the lineage between steps.

* ``place_reservations``: reserve events become reservations with the event id as id.
* ``record_returns``: a return event closes every open loan on its copy at the earliest
  event time naming that copy, frees the copy, bills late returns and hands the copy to
  the next eligible reserver of its book.
* ``check_out``: checkout events are screened, accepted ones become loans due 14 days
  after the event time, carrying their copy's serial, and their copies are flagged lent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.config import POLICY, Policy, work_root
from shelfmark.functions.exprs import plus_days
from shelfmark.functions.joins import distinct_keys, fits, one_per_key, restrict
from shelfmark.operators import rules
from shelfmark.sources.tables import Tables


Materialize = Callable[[DataFrame, str], DataFrame]


def checkpointed(df: DataFrame, name: str) -> DataFrame:
    """Default ``materialize``: a reliable checkpoint in the shared checkpoint folder.

    Intermediate results of a desk action are batch-sized and read several times (size
    checks, joins, id bounds); storing them once keeps later plans small and lets a lost
    executor recompute from the stored rows.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def valid_of_kind(validated: DataFrame, kind: str) -> DataFrame:
    return validated.where(F.col("valid") & (F.col("kind") == F.lit(kind)))


def checkout_requests(validated: DataFrame) -> DataFrame:
    """``request_id, member_id, copy_id, employee_id, ts`` of valid checkout events."""
    return valid_of_kind(validated, "checkout").select(
        F.col("event_id").alias("request_id"), "member_id", "copy_id", "employee_id", "ts"
    )


def return_requests(validated: DataFrame) -> DataFrame:
    """``event_id, copy_id, ts`` of valid return events."""
    return valid_of_kind(validated, "return").select("event_id", "copy_id", "ts")


def reservation_requests(validated: DataFrame) -> DataFrame:
    """``event_id, book_id, member_id, ts`` of valid reserve events."""
    return valid_of_kind(validated, "reserve").select("event_id", "book_id", "member_id", "ts")


# Reservations


@dataclass(frozen=True)
class Placed:
    reserve: DataFrame
    outcomes: DataFrame


def place_reservations(t: Tables, requests: DataFrame) -> Placed:
    """New reserve table with the requests appended; an id already present is not added."""
    rows = requests.select(
        F.col("event_id").alias("id"),
        "book_id",
        "member_id",
        F.col("ts").alias("reservationdate"),
    )
    few = fits(rows)
    taken = distinct_keys(restrict(t.reserve, "id", rows, "id", few), "id")
    fresh = rows.join(taken, "id", "left_anti")
    seen = rows.join(taken, "id", "left_semi")
    outcomes = fresh.select(F.col("id").alias("event_id"), F.lit("queued").alias("outcome")).unionByName(
        seen.select(F.col("id").alias("event_id"), F.lit("duplicate").alias("outcome"))
    )
    return Placed(t.reserve.unionByName(fresh.select(*t.reserve.columns)), outcomes)


# Checkouts


@dataclass(frozen=True)
class CheckedOut:
    tables: Tables
    result: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class IdFloors:
    """Ids at least as large as every stored loan id and payment id."""

    loan: int
    payment: int


def check_out(
    t: Tables,
    requests: DataFrame,
    as_of: dt.datetime,
    policy: Policy = POLICY,
    floors: IdFloors | None = None,
    added_loans: DataFrame | None = None,
    materialize: Materialize | None = None,
) -> CheckedOut:
    """Screen ``requests`` against stored loans and record the accepted ones.

    With ``policy.on_blocked_checkout == "raise"`` a single refused request fails the whole
    batch before anything is recorded. The screened requests are stored by ``materialize``,
    as all later steps read them.
    """
    keep = materialize or checkpointed
    screened = keep(rules.screen_checkouts(requests, t.borrow, as_of), "screened")
    if policy.on_blocked_checkout == "raise":
        refused = screened.where(~F.col("accepted")).select("request_id", "member_id").limit(20)
        found = refused.collect()
        if found:
            raise rules.BlockedMember(found)
    return record_checkouts(t, screened, policy, floors, added_loans, keep)


def record_checkouts(
    t: Tables,
    screened: DataFrame,
    policy: Policy = POLICY,
    floors: IdFloors | None = None,
    added_loans: DataFrame | None = None,
    materialize: Materialize | None = None,
) -> CheckedOut:
    """Record the accepted ones of stored ``screened`` requests as loans.

    One size check of the requests decides whether their copy keys are broadcast into the
    scans of the copy table. With ``floors``, new loan ids start above ``floors.loan`` and
    above the ``added_loans`` of this batch, without scanning the loan table.
    """
    keep = materialize or checkpointed
    few = fits(screened)
    serials = rules.copy_serials(t.bookcopy, screened, few)
    recorded = keep(
        screened.join(serials, "copy_id", "left").select(
            *screened.columns,
            "copy_serial",
            F.when(
                F.col("accepted"),
                rules.new_ids(t.borrow, "id", screened, "request_id")
                if floors is None
                else rules.new_ids(added_loans, "id", screened, "request_id", floors.loan),
            ).alias("loan_id"),
            F.when(F.col("accepted"), F.col("ts")).alias("borrowdate"),
            F.when(F.col("accepted"), plus_days(F.col("ts"), policy.loan_days)).alias("expectedreturndate"),
        ),
        "recorded",
    )
    loans = recorded.where(F.col("accepted")).select(
        F.col("loan_id").alias("id"),
        "member_id",
        "copy_id",
        "employee_id",
        "borrowdate",
        "expectedreturndate",
        F.lit(None).cast("timestamp_ntz").alias("actualreturndate"),
        F.col("copy_serial").alias("serialnumber"),
    )
    result = recorded.select(
        "request_id",
        "member_id",
        "copy_id",
        "accepted",
        "error_code",
        "loan_id",
        F.col("copy_serial").alias("serialnumber"),
        "borrowdate",
        "expectedreturndate",
    )
    bookcopy = rules.mark_copies_unavailable(t.bookcopy, loans.select("copy_id"), few)
    rejected = screened.where(~F.col("accepted"))
    return CheckedOut(t.with_(borrow=t.borrow.unionByName(loans), bookcopy=bookcopy), result, rejected)


# Returns


def return_times(returns: DataFrame) -> DataFrame:
    """``copy_id, return_ts``: the earliest event time naming each copy."""
    return returns.groupBy("copy_id").agg(F.min("ts").alias("return_ts"))


def closed_loans(borrow: DataFrame, times: DataFrame) -> DataFrame:
    """Open loans on returned copies, with ``actualreturndate`` set to the return time."""
    open_loans = borrow.where(F.col("actualreturndate").isNull())
    joined = open_loans.join(times, "copy_id")
    return joined.select(
        *[
            F.col("return_ts").alias(c) if c == "actualreturndate" else F.col(c)
            for c in borrow.columns
        ]
    )


def apply_return_dates(borrow: DataFrame, times: DataFrame) -> DataFrame:
    """``borrow`` with every open loan on a returned copy closed at the copy's return time.

    The per-copy return times are broadcast when they pass the size check, so the loan
    table is rewritten without a shuffle.
    """
    times = times.select(F.col("copy_id").alias("__copy"), "return_ts")
    joined = borrow.join(times, borrow["copy_id"] == times["__copy"], "left")
    closing = F.col("actualreturndate").isNull() & F.col("return_ts").isNotNull()
    return joined.select(
        *[
            F.when(closing, F.col("return_ts")).otherwise(F.col(c)).alias(c)
            if c == "actualreturndate"
            else borrow[c]
            for c in borrow.columns
        ]
    )


@dataclass(frozen=True)
class Returned:
    tables: Tables
    result: DataFrame
    closed: DataFrame
    charges: DataFrame
    handoffs: DataFrame
    new_loans: DataFrame


def record_returns(
    t: Tables,
    returns: DataFrame,
    as_of: dt.datetime,
    policy: Policy = POLICY,
    materialize: Materialize | None = None,
    floors: IdFloors | None = None,
) -> Returned:
    """Close loans, free copies, bill late returns and hand copies to waiting members.

    ``returns`` holds desk return events (``copy_id, ts``): each closes every open loan on
    its copy at the earliest event time naming that copy.

    ``materialize(df, name)`` stores the intermediate results that later steps read
    several times (return times, closed loans, charges, returned copies and hand-offs);
    by default they are checkpointed, and jobs write them to their run folder instead.
    """
    keep = materialize or checkpointed
    times = keep(return_times(returns), "return_times")
    few = fits(times)
    if few:
        times = F.broadcast(times)
    closed = keep(closed_loans(t.borrow, times), "closed_loans")
    borrow_after = apply_return_dates(t.borrow, times)
    return _settle(t, closed, borrow_after, times, as_of, policy, keep, few, floors)


def return_loans(
    t: Tables,
    selection: DataFrame,
    as_of: dt.datetime,
    only_open: bool = True,
    policy: Policy = POLICY,
    materialize: Materialize | None = None,
    floors: IdFloors | None = None,
) -> Returned:
    """Set return dates on the loans a selection names, then free, bill and hand on copies.

    ``selection`` has a return time ``ts`` and names loans by ``loan_id``, by ``copy_id``
    (optionally with ``member_id``), or by ``book_id`` (every copy of the book). A loan
    named several times takes the earliest time. With ``only_open`` (the default) only
    open loans change; without it, already returned loans get the new date too, and are
    billed only if they have no charge yet.
    """
    keep = materialize or checkpointed
    dates = keep(_selected_dates(t, selection, only_open), "return_dates")
    few = fits(dates)
    if few:
        dates = F.broadcast(dates)
    candidates = t.borrow.where(F.col("actualreturndate").isNull()) if only_open else t.borrow
    closed = keep(
        candidates.join(dates, "id").select(
            *[
                F.col("return_ts").alias(c) if c == "actualreturndate" else F.col(c)
                for c in t.borrow.columns
            ]
        ),
        "closed_loans",
    )
    times = closed.groupBy("copy_id").agg(F.min("actualreturndate").alias("return_ts"))
    times = keep(times, "return_times")
    if few:
        times = F.broadcast(times)
    joined = t.borrow.join(dates.withColumnRenamed("id", "__loan"), t.borrow["id"] == F.col("__loan"), "left")
    changing = F.col("__loan").isNotNull()
    if only_open:
        changing = changing & F.col("actualreturndate").isNull()
    borrow_after = joined.select(
        *[
            F.when(changing, F.col("return_ts")).otherwise(F.col(c)).alias(c)
            if c == "actualreturndate"
            else t.borrow[c]
            for c in t.borrow.columns
        ]
    )
    return _settle(t, closed, borrow_after, times, as_of, policy, keep, few, floors)


def _selected_dates(t: Tables, selection: DataFrame, only_open: bool) -> DataFrame:
    """``id, return_ts``: the earliest selected return time of every named loan."""
    cols = set(selection.columns)
    loans = t.borrow.where(F.col("actualreturndate").isNull()) if only_open else t.borrow
    if "loan_id" in cols:
        named = selection.select(F.col("loan_id").alias("id"), "ts")
        matched = loans.select("id").join(named, "id")
    else:
        if "copy_id" not in cols:
            copies = t.bookcopy.select(F.col("id").alias("copy_id"), "book_id")
            selection = selection.join(copies, "book_id")
        on = ["copy_id"] + (["member_id"] if "member_id" in cols else [])
        matched = loans.select("id", *on).join(selection.select(*on, "ts"), on)
    return matched.groupBy("id").agg(F.min("ts").alias("return_ts"))


def _settle(
    t: Tables,
    closed: DataFrame,
    borrow_after: DataFrame,
    times: DataFrame,
    as_of: dt.datetime,
    policy: Policy,
    keep: Materialize,
    few: bool,
    floors: IdFloors | None = None,
) -> Returned:
    """Bill the closed loans, free their copies and hand the copies to waiting members."""
    few_loans = few and fits(closed)
    charges = keep(
        rules.bill_late_returns(
            closed,
            t.bookcopy,
            t.book,
            t.payment,
            policy.fine_per_day,
            few_loans,
            None if floors is None else floors.payment,
        ),
        "charges",
    )

    freed = distinct_keys(closed, "copy_id").join(times, "copy_id")
    copy_books = one_per_key(
        restrict(
            t.bookcopy.select(F.col("id").alias("copy_id"), "book_id"), "copy_id", freed, "copy_id", few
        ),
        "copy_id",
        "book_id",
    )
    known_books = distinct_keys(
        restrict(t.book.select(F.col("id").alias("book_id")), "book_id", copy_books, "book_id", few),
        "book_id",
    )
    returned = keep(freed.join(copy_books, "copy_id").join(known_books, "book_id"), "returned")
    handoffs = keep(
        rules.fulfil_reservations(
            returned,
            t.reserve,
            borrow_after,
            t.librarian,
            as_of,
            policy.loan_days,
            few,
            policy.on_blocked_handoff,
        ),
        "handoffs",
    )
    serials = rules.copy_serials(t.bookcopy, handoffs, few)
    new_loans = handoffs.join(serials, "copy_id", "left").select(
        (
            rules.new_ids(t.borrow, "id", returned, "copy_id")
            if floors is None
            else rules.new_ids(None, "id", returned, "copy_id", floors.loan)
        ).alias("id"),
        "member_id",
        "copy_id",
        "employee_id",
        "borrowdate",
        "expectedreturndate",
        F.lit(None).cast("timestamp_ntz").alias("actualreturndate"),
        F.col("copy_serial").alias("serialnumber"),
    )
    lent = handoffs.select("copy_id", F.lit(True).alias("__lent"))
    changes = freed.select("copy_id").join(lent, "copy_id", "left").select(
        "copy_id", F.col("__lent").isNull().alias("available")
    )
    served = handoffs.select("book_id", "member_id")
    tables = t.with_(
        borrow=borrow_after.unionByName(new_loans),
        bookcopy=rules.set_availability(t.bookcopy, changes, few),
        payment=t.payment.unionByName(charges),
        reserve=t.reserve.join(served, ["book_id", "member_id"], "left_anti").select(
            *t.reserve.columns
        ),
    )
    billed = charges.select(
        F.col("borrowingid").alias("id"),
        F.lit(True).alias("billed"),
        "amount",
        "fineamount",
        "totalamount",
    )
    result = closed.join(billed, "id", "left").select(
        F.col("id").alias("loan_id"),
        "copy_id",
        "member_id",
        "actualreturndate",
        F.coalesce("billed", F.lit(False)).alias("billed"),
        "amount",
        "fineamount",
        "totalamount",
    )
    return Returned(tables, result, closed, charges, handoffs, new_loans)


def return_outcomes(returns: DataFrame, borrow: DataFrame) -> DataFrame:
    """``event_id, outcome``: ``closed`` when the event's copy had an open loan."""
    open_loans = borrow.where(F.col("actualreturndate").isNull())
    open_copies = distinct_keys(
        restrict(open_loans, "copy_id", returns, "copy_id", fits(returns)), "copy_id"
    )
    flagged = returns.join(
        open_copies.withColumn("__open", F.lit(True)), "copy_id", "left"
    )
    return flagged.select(
        "event_id",
        F.when(F.col("__open").isNotNull(), "closed").otherwise("no_open_loan").alias("outcome"),
    )
