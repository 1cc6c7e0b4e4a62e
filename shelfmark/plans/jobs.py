"""Batch jobs that read a snapshot, apply the lending rules and write new table versions.

Every job writes into its own run folder (``out``, by default a fresh folder under
``spark.checkpoint.dir``) and never into the snapshot it reads. Intermediate results that
later steps read more than once are written to ``<out>/_stage`` and read back, which cuts
the lineage: a lost executor recomputes from those files, not from the start of the job.
Each job returns its result read back from the written files.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from shelfmark.config import OVERDUE_BLOCK_CODE, POLICY, Policy, new_run_dir, parse_as_of
from shelfmark.functions.exprs import ts_lit
from shelfmark.functions.joins import fits
from shelfmark.operators import intake, rules
from shelfmark.plans import desk
from shelfmark.sources.schemas import ALL_TABLES
from shelfmark.sources.tables import (
    Tables,
    cast_to_declared,
    declared_schema,
    read_tables,
    table_path,
    write_table,
)

AsOf = str | dt.datetime | None


def stage(df: DataFrame, out: str, name: str) -> DataFrame:
    """Write ``df`` under ``<out>/_stage/<name>`` and return it read back."""
    path = f"{out}/_stage/{name}"
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def publish(df: DataFrame, out: str, name: str) -> DataFrame:
    """Write ``df`` as ``<out>/<name>.parquet`` and return it read back."""
    path = table_path(out, name)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def _stager(out: str):
    """A ``materialize`` callback that stages intermediate results under ``out``."""
    return lambda df, name: stage(df, out, name)


def _run_dir(spark: SparkSession, job: str, out: str | None) -> str:
    return out.rstrip("/") if out else new_run_dir(spark, job)


def validated_events(t: Tables) -> DataFrame:
    """Desk events of the snapshot, one per event id, with validity and reason."""
    return intake.validate_events(t.desk_events, t)


def checked_events(t: Tables) -> DataFrame:
    """``validated_events`` stored once in a checkpoint, for queries that write nothing."""
    return desk.checkpointed(validated_events(t), "validated")


# Loading and intake


def _changed_by_cast(name: str, stored: DataType, declared: DataType) -> Column:
    """Whether the value of a column can't take its declared type without loss."""
    value = F.col(name)
    taken = value.try_cast(declared)
    if not isinstance(stored, StringType):
        kept = taken.try_cast(stored) == value
    elif isinstance(declared, NumericType):
        kept = value.try_cast("decimal(38,18)") == taken.cast("decimal(38,18)")
    else:
        kept = taken.isNotNull()
    return value.isNotNull() & ~F.coalesce(kept, F.lit(False))


def load_tables(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Read the ten raw tables, check them against their declared schemas and publish typed copies.

    A missing column or a value that cannot take its declared type exactly, such as a
    fractional id or an amount with a third decimal, fails the job before anything is written. Rows are copied unchanged; extra columns pass through.
    """
    out = _run_dir(spark, "load_tables", out)
    typed = {}
    for name in ALL_TABLES:
        raw = spark.read.parquet(table_path(path, name))
        declared = declared_schema(spark, name)
        actual = {f.name: f.dataType for f in raw.schema.fields}
        missing = [f.name for f in declared.fields if f.name not in actual]
        if missing:
            raise ValueError(f"{name}: missing columns {missing}")
        for field in declared.fields:
            if actual[field.name] != field.dataType:
                bad = raw.where(_changed_by_cast(field.name, actual[field.name], field.dataType))
                if not bad.isEmpty():
                    raise ValueError(
                        f"{name}.{field.name}: values do not fit {field.dataType.simpleString()}"
                    )
        typed[name] = cast_to_declared(raw, declared)
    counts = []
    for name, df in typed.items():
        counts.append((name, publish(df, out, name).count()))
    return spark.createDataFrame(counts, "table_name STRING, n_rows BIGINT")


def ingest_desk_events(
    spark: SparkSession, path: str, out: str | None = None, as_stream: bool = False
) -> DataFrame:
    """Validate the desk events, dropping redeliveries; write clean and quarantined events.

    Returns ``event_id, kind, ts, valid, reason``, one row per event id. With
    ``as_stream`` the events are read and validated by a streaming query that can be
    stopped and resumed; the result is the same.
    """
    out = _run_dir(spark, "ingest_desk_events", out)
    if as_stream:
        from shelfmark.streaming.desk_stream import ingest_stream

        return ingest_stream(spark, path, out)
    t = read_tables(spark, path)
    checked = stage(validated_events(t), out, "validated")
    publish(checked.where(F.col("valid")).drop("valid", "reason"), out, "clean_events")
    publish(checked.where(~F.col("valid")), out, "quarantine")
    return checked.select("event_id", "kind", "ts", "valid", "reason")


# Single rules over the snapshot


def screen_checkouts(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    """Valid checkout events split into accepted and refused (50002) requests."""
    t = read_tables(spark, path)
    requests = desk.checkout_requests(checked_events(t))
    screened = rules.screen_checkouts(requests, t.borrow, parse_as_of(as_of))
    return screened.select("request_id", "member_id", "copy_id", "accepted", "error_code")


def mark_copies_unavailable(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    """The copy table with copies lent by accepted checkout requests flagged unavailable."""
    t = read_tables(spark, path)
    requests = desk.checkout_requests(checked_events(t))
    few = fits(requests)
    accepted = rules.screen_checkouts(requests, t.borrow, parse_as_of(as_of), few).where(
        F.col("accepted")
    )
    marked = rules.mark_copies_unavailable(t.bookcopy, accepted.select("copy_id"), few)
    return marked.select("id", "book_id", "serialnumber", "availability")


def mark_copies_available(spark: SparkSession, path: str) -> DataFrame:
    """The copy table with copies whose open loan a return event closes flagged available."""
    t = read_tables(spark, path)
    returns = desk.return_requests(checked_events(t))
    times = desk.return_times(returns)
    few = fits(times)
    closed = desk.closed_loans(t.borrow, F.broadcast(times) if few else times)
    marked = rules.mark_copies_available(t.bookcopy, closed.select("copy_id"), few)
    return marked.select("id", "book_id", "serialnumber", "availability")


def attach_serial_numbers(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Every loan with its copy's serial number; writes the updated loan table."""
    out = _run_dir(spark, "attach_serial_numbers", out)
    t = read_tables(spark, path)
    borrow = publish(rules.attach_serial_numbers(t.borrow, t.bookcopy), out, "borrow")
    return borrow.select("id", "copy_id", "serialnumber")


def bill_late_returns(
    spark: SparkSession, path: str, out: str | None = None
) -> DataFrame:
    """Charges for every late, uncharged return in the loan table; writes the new payment table."""
    out = _run_dir(spark, "bill_late_returns", out)
    t = read_tables(spark, path)
    charges = stage(
        rules.bill_late_returns(t.borrow, t.bookcopy, t.book, t.payment, POLICY.fine_per_day),
        out,
        "charges",
    )
    publish(t.payment.unionByName(charges), out, "payment")
    return charges


# Desk actions


def place_reservations(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Append valid reserve events to the reservation table; returns the new table."""
    out = _run_dir(spark, "place_reservations", out)
    t = read_tables(spark, path)
    requests = desk.reservation_requests(stage(validated_events(t), out, "validated"))
    placed = desk.place_reservations(t, requests)
    return publish(placed.reserve, out, "reserve")


def check_out(
    spark: SparkSession, path: str, as_of: AsOf = None, out: str | None = None
) -> DataFrame:
    """Screen and record valid checkout events; writes borrow, bookcopy and the rejections."""
    out = _run_dir(spark, "check_out", out)
    t = read_tables(spark, path)
    requests = desk.checkout_requests(stage(validated_events(t), out, "validated"))
    done = desk.check_out(t, requests, parse_as_of(as_of), materialize=_stager(out))
    publish(done.tables.borrow, out, "borrow")
    publish(done.tables.bookcopy, out, "bookcopy")
    publish(done.rejected, out, "rejected_checkouts")
    return done.result


def check_out_all_or_none(
    spark: SparkSession, path: str, as_of: AsOf = None, out: str | None = None
) -> DataFrame:
    """Record all valid checkout events, or none if one of the members holds an overdue loan.

    Writes borrow and bookcopy only if the batch is accepted.
    """
    out = _run_dir(spark, "check_out_all_or_none", out)
    t = read_tables(spark, path)
    requests = desk.checkout_requests(stage(validated_events(t), out, "validated"))
    screened = stage(rules.screen_checkouts(requests, t.borrow, parse_as_of(as_of)), out, "screened")
    refused = not screened.where(~F.col("accepted")).isEmpty()
    if not refused and not screened.isEmpty():
        done = desk.record_checkouts(t, screened, materialize=_stager(out))
        publish(done.tables.borrow, out, "borrow")
        publish(done.tables.bookcopy, out, "bookcopy")
    return screened.select(
        "request_id",
        "member_id",
        "copy_id",
        (~F.col("accepted")).alias("blocking"),
        F.lit(not refused).alias("accepted"),
        F.lit(OVERDUE_BLOCK_CODE if refused else None).cast("int").alias("error_code"),
    )


def record_returns(
    spark: SparkSession, path: str, as_of: AsOf = None, out: str | None = None
) -> DataFrame:
    """Apply valid return events: close loans, free copies, bill and hand copies on.

    Writes borrow, bookcopy, payment and reserve; returns one row per closed loan.
    """
    out = _run_dir(spark, "record_returns", out)
    t = read_tables(spark, path)
    returns = desk.return_requests(stage(validated_events(t), out, "validated"))
    done = desk.record_returns(t, returns, parse_as_of(as_of), materialize=_stager(out))
    result = stage(done.result, out, "result")
    for name in ("borrow", "bookcopy", "payment", "reserve"):
        publish(getattr(done.tables, name), out, name)
    return result


def record_returns_all_or_none(
    spark: SparkSession, path: str, as_of: AsOf = None, out: str | None = None
) -> DataFrame:
    """Record all valid return events, or none if a copy would go to a member with overdue loans.

    Here such members are not passed over: the first in the queue of each returned book would get
    the copy. Loans that the batch itself returns no longer count against a member. Writes
    borrow, bookcopy, payment and reserve only if the batch is accepted; returns one row per loan
    that it closes or would close.
    """
    out = _run_dir(spark, "record_returns_all_or_none", out)
    t = read_tables(spark, path)
    now = parse_as_of(as_of)
    returns = desk.return_requests(stage(validated_events(t), out, "validated"))
    strict = Policy(on_blocked_handoff="serve")
    done = desk.record_returns(t, returns, now, strict, materialize=_stager(out))
    receivers = done.handoffs.select("copy_id", F.col("member_id").alias("handed_to"))
    few = fits(receivers)
    blocked = rules.overdue_members(
        done.tables.borrow, now, receivers.withColumnRenamed("handed_to", "member_id"), few
    )
    receivers = receivers.join(
        blocked.select(F.col("member_id").alias("handed_to"), F.lit(True).alias("blocking")), "handed_to", "left"
    )
    loans = stage(
        done.closed.join(F.broadcast(receivers) if few else receivers, "copy_id", "left").select(
            F.col("id").alias("loan_id"), "copy_id", "member_id", "handed_to",
            F.coalesce("blocking", F.lit(False)).alias("blocking"),
        ),
        out,
        "judged",
    )
    refused = not loans.where(F.col("blocking")).isEmpty()
    if not refused:
        for name in ("borrow", "bookcopy", "payment", "reserve"):
            publish(getattr(done.tables, name), out, name)
    return loans.select(
        "*",
        F.lit(not refused).alias("accepted"),
        F.lit(OVERDUE_BLOCK_CODE if refused else None).cast("int").alias("error_code"),
    )


def fulfil_reservations(
    spark: SparkSession, path: str, as_of: AsOf = None, out: str | None = None
) -> DataFrame:
    """Hand copies returned at the desk to waiting reservers; writes the changed tables."""
    out = _run_dir(spark, "fulfil_reservations", out)
    t = read_tables(spark, path)
    returns = desk.return_requests(stage(validated_events(t), out, "validated"))
    done = desk.record_returns(t, returns, parse_as_of(as_of), materialize=_stager(out))
    for name in ("borrow", "bookcopy", "payment", "reserve"):
        publish(getattr(done.tables, name), out, name)
    return done.handoffs


def return_selected_loans(
    spark: SparkSession,
    path: str,
    book_id: int | None = None,
    member_id: int | None = None,
    copy_id: int | None = None,
    returned_at: AsOf = None,
    as_of: AsOf = None,
    out: str | None = None,
) -> DataFrame:
    """Return every open loan of a book, a member or a copy, or of a combination of them.

    Without any of these, the loans of book 117 are returned. Late loans are billed and the
    copies handed on to waiting members. Writes borrow, bookcopy, payment and reserve; returns
    one row per closed loan, with the member who receives its copy next.
    """
    out = _run_dir(spark, "return_selected_loans", out)
    if book_id is None and member_id is None and copy_id is None:
        book_id = 117
    t = read_tables(spark, path)
    selected = t.borrow.where(F.col("actualreturndate").isNull())
    for column, value in (("member_id", member_id), ("copy_id", copy_id)):
        if value is not None:
            selected = selected.where(F.col(column) == F.lit(value))
    if book_id is not None:
        copies = t.bookcopy.where(F.col("book_id") == F.lit(book_id)).select(F.col("id").alias("copy_id"))
        selected = selected.join(copies, "copy_id", "left_semi")
    now = parse_as_of(as_of)
    moment = now if returned_at is None else parse_as_of(returned_at)
    named = selected.select(F.col("id").alias("loan_id"), ts_lit(moment).alias("ts"))
    done = desk.return_loans(t, named, now, materialize=_stager(out))
    for name in ("borrow", "bookcopy", "payment", "reserve"):
        publish(getattr(done.tables, name), out, name)
    receivers = done.handoffs.select("copy_id", F.col("member_id").alias("handed_to"))
    return done.result.join(receivers, "copy_id", "left").select(*done.result.columns, "handed_to")


@dataclass(frozen=True)
class DeskBatch:
    """One applied batch of desk events: lazy new tables and the staged batch results."""

    tables: Tables
    closed: DataFrame
    charges: DataFrame
    rejected: DataFrame
    outcomes: DataFrame
    touched_copies: DataFrame


def run_desk_batch(
    t: Tables,
    events: DataFrame,
    as_of: dt.datetime,
    out: str,
    floors: desk.IdFloors | None = None,
) -> DeskBatch:
    """Apply one batch of raw desk events to ``t`` without writing the tables.

    Reservations come first, then returns with billing and hand-offs on the reserve table
    that already holds the new reservations, then checkouts screened against the loans
    after those returns. Only batch-sized results are staged under ``out``; the new tables
    are lazy compositions of the stored versions and those results. Known id ``floors``
    spare the scans of the stored loan and payment ids.
    """
    checked = stage(intake.validate_events(events, t), out, "validated")
    placed = desk.place_reservations(t, desk.reservation_requests(checked))
    t1 = t.with_(reserve=placed.reserve)
    returns = desk.return_requests(checked)
    returned = desk.record_returns(t1, returns, as_of, materialize=_stager(out), floors=floors)
    done = desk.check_out(
        returned.tables,
        desk.checkout_requests(checked),
        as_of,
        floors=floors,
        added_loans=returned.new_loans,
        materialize=_stager(out),
    )
    checkout_outcomes = done.result.select(
        F.col("request_id").alias("event_id"),
        F.when(F.col("accepted"), "accepted").otherwise("rejected").alias("outcome"),
    )
    outcomes = (
        placed.outcomes.withColumn("kind", F.lit("reserve"))
        .unionByName(desk.return_outcomes(returns, t.borrow).withColumn("kind", F.lit("return")))
        .unionByName(checkout_outcomes.withColumn("kind", F.lit("checkout")))
        .select("event_id", "kind", "outcome")
    )
    touched = checked.where(F.col("valid") & F.col("kind").isin("return", "checkout"))
    touched = touched.select("copy_id").distinct()
    return DeskBatch(
        done.tables, returned.closed, returned.charges, done.rejected, outcomes, touched
    )


def apply_event_batch(
    t: Tables, events: DataFrame, as_of: dt.datetime, out: str
) -> tuple[Tables, DataFrame]:
    """Apply one batch of raw desk events to ``t`` and write the new tables under ``out``.

    Each changed table (borrow, bookcopy, payment, reserve) is written once, whole, with
    the refused checkouts and the outcome of every event. Returns the written tables and
    ``event_id, kind, outcome``.
    """
    batch = run_desk_batch(t, events, as_of, out)
    written = batch.tables.with_(
        **{
            name: publish(getattr(batch.tables, name), out, name)
            for name in ("borrow", "bookcopy", "payment", "reserve")
        }
    )
    publish(batch.rejected, out, "rejected_checkouts")
    return written, publish(batch.outcomes, out, "outcomes")


def apply_events(
    spark: SparkSession, path: str, as_of: AsOf = None, out: str | None = None
) -> DataFrame:
    """Apply the snapshot's desk events as one batch; returns ``event_id, kind, outcome``."""
    out = _run_dir(spark, "apply_events", out)
    t = read_tables(spark, path)
    _, outcomes = apply_event_batch(t, t.desk_events, parse_as_of(as_of), out)
    return outcomes
