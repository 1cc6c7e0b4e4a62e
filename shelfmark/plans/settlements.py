"""Marking charges as paid from the desk's stream of settlements.

The first settlement of an unpaid charge pays it, by arrival and then by event id. Which one
is first can change while older files still come in, so a streaming run only collects the
events, exactly once, and then settles all that it has collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.config import new_run_dir
from shelfmark.functions.joins import distinct_keys, one_per_key
from shelfmark.plans.jobs import publish, stage
from shelfmark.sources.events import stream_table
from shelfmark.sources.tables import read_table


def settlement_outcomes(events: DataFrame, payment: DataFrame, librarian: DataFrame) -> DataFrame:
    """``event_id, paymentid, employee_id, outcome`` of each distinct event.

    The outcome is ``missing_id``, ``unknown_id``, ``already_paid`` or ``settled``. Rows that
    share an ``event_id`` are copies of one event.
    """
    events = one_per_key(events, "event_id", "ingested_at", "paymentid", "employee_id")
    arrival = F.struct("ingested_at", "event_id")
    staff = distinct_keys(librarian, "id").select(F.col("id").alias("employee_id"), F.lit(True).alias("employed"))
    named = events.join(staff, "employee_id", "left")
    charges = payment.groupBy("paymentid").agg(F.coalesce(F.max("status"), F.lit(False)).alias("was_paid"))
    # The first of the events that can settle a charge, found before the charges are joined.
    first = named.where("employed and paymentid is not null").groupBy("paymentid").agg(F.min(arrival).alias("first"))
    charges = charges.join(first, "paymentid", "left")
    outcome = (
        F.when(F.col("paymentid").isNull() | F.col("employee_id").isNull(), "missing_id")
        .when(F.col("was_paid").isNull() | F.col("employed").isNull(), "unknown_id")
        .when(F.col("was_paid") | (F.col("first") != arrival), "already_paid")
        .otherwise("settled")
    )
    return named.join(charges, "paymentid", "left").select(
        "event_id", "paymentid", "employee_id", outcome.alias("outcome")
    )


def with_settled(payment: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``payment`` with the status of settled charges set to paid."""
    settled = outcomes.where(F.col("outcome") == "settled").select(
        F.col("paymentid").alias("__settled")
    )
    joined = payment.join(settled, F.col("paymentid") == F.col("__settled"), "left")
    status = F.when(F.col("__settled").isNotNull(), True).otherwise(F.col("status"))
    return joined.select(*[status.alias(c) if c == "status" else F.col(c) for c in payment.columns])


def collect_settlements(
    spark: SparkSession, path: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """All settlements that have arrived, copied by a stream that resumes where it stopped."""
    events = stream_table(spark, path, "settlements", max_files_per_trigger)
    query = (
        events.writeStream.format("parquet")
        .option("path", f"{out}/settlements")
        .option("checkpointLocation", f"{out}/_checkpoints/settlements")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(events.schema).parquet(f"{out}/settlements")


def settle_charges(
    spark: SparkSession,
    path: str,
    out: str | None = None,
    as_stream: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Mark charges as paid from the settlements taken at the desk.

    Writes the new payment table and, as ``quarantine``, the events with a missing or unknown
    id. With ``as_stream``, calling it again with the same ``out`` takes in what has arrived
    since, and writes to a new folder in it.
    """
    out = out.rstrip("/") if out else new_run_dir(spark, "settle_charges")
    payment, librarian = (read_table(spark, path, name) for name in ("payment", "librarian"))
    if as_stream:
        events = collect_settlements(spark, path, out, max_files_per_trigger)
        out = f"{out}/{new_run_dir(spark, 'settled').rpartition('/')[2]}"
    else:
        events = read_table(spark, path, "settlements")
    outcomes = stage(settlement_outcomes(events, payment, librarian), out, "outcomes")
    publish(with_settled(payment, outcomes), out, "payment")
    publish(outcomes.where(F.col("outcome").isin("missing_id", "unknown_id")), out, "quarantine")
    return outcomes
