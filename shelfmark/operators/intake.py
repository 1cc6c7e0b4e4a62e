"""Validation of desk events.

An event is one of ``checkout`` (member, copy, employee), ``return`` (copy) or ``reserve``
(member, book). Its kind is matched ignoring case and trailing blanks; every id the
kind requires must be present and must name an existing row. Ids a kind does not
require are never checked. The first failing check gives the reason: ``bad_kind``,
``missing_id`` or ``unknown_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.exprs import text_key
from shelfmark.functions.joins import fits
from shelfmark.sources.tables import Tables

KINDS = ("checkout", "return", "reserve")

# For each id column: the table it must exist in, and the kinds that require it.
REQUIRED_IDS: dict[str, tuple[str, tuple[str, ...]]] = {
    "member_id": ("members", ("checkout", "reserve")),
    "copy_id": ("bookcopy", ("checkout", "return")),
    "employee_id": ("librarian", ("checkout",)),
    "book_id": ("book", ("reserve",)),
}

EVENT_COLUMNS = (
    "event_id",
    "kind",
    "ts",
    "ingested_at",
    "member_id",
    "copy_id",
    "book_id",
    "employee_id",
)


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``; redelivered events are exact copies of the first."""
    return events.dropDuplicates(["event_id"])


def canonical_kind(kind: Column) -> Column:
    """The lower-case kind word, or null for anything that is not one of the three kinds."""
    folded = text_key(kind)
    return F.when(folded.isin(*KINDS), folded)


def _requires(kind: Column, kinds: tuple[str, ...]) -> Column:
    return F.coalesce(kind.isin(*kinds), F.lit(False))


def validate_events(events: DataFrame, t: Tables, check_size: bool = True) -> DataFrame:
    """Desk events with canonical ``kind``, ``valid`` and ``reason``, one row per event id.

    Existence checks read only the parent ids a batch mentions: when the batch passes
    the broadcast size check its ids are broadcast into the parent scans, otherwise the
    parent keys are reduced to distinct values and joined by shuffle. A streaming input
    is already deduplicated by its stateful operator and skips the size check
    (``check_size=False``).
    """
    batch = events if events.isStreaming else distinct_events(events)
    batch = batch.withColumn("kind", canonical_kind(F.col("kind")))
    small = check_size and fits(batch.select(*REQUIRED_IDS))
    wanted_ids = batch
    missing = F.lit(False)
    unknown = F.lit(False)
    for column, (table, kinds) in REQUIRED_IDS.items():
        needed = _requires(F.col("kind"), kinds)
        present = needed & F.col(column).isNotNull()
        parents = getattr(t, table).select(F.col("id").alias("__id"))
        if small:
            wanted = F.broadcast(wanted_ids.select(F.col(column).alias("__id")).distinct())
            parents = parents.join(wanted, "__id", "left_semi")
        # Most events need only some of the ids. The others are spread over all tasks, where
        # a null key would send them to a single one.
        spread = F.when(present, 0).otherwise(1 + F.pmod(F.xxhash64("event_id"), F.lit(4096)))
        known = parents.distinct().select("__id", F.lit(0).alias("__spread"), F.lit(True).alias("__known"))
        batch = (
            batch.withColumn("__id", F.when(present, F.col(column)).otherwise(0))
            .withColumn("__spread", spread.cast("int"))
            .join(F.broadcast(known) if small else known, ["__id", "__spread"], "left")
            .withColumn(f"__known_{column}", F.col("__known").isNotNull())
            .drop("__id", "__spread", "__known")
        )
        missing = missing | (needed & F.col(column).isNull())
        unknown = unknown | (present & ~F.col(f"__known_{column}"))
    reason = (
        F.when(F.col("kind").isNull(), "bad_kind")
        .when(missing, "missing_id")
        .when(unknown, "unknown_id")
    )
    return batch.withColumn("reason", reason).select(
        *EVENT_COLUMNS, F.col("reason").isNull().alias("valid"), "reason"
    )

