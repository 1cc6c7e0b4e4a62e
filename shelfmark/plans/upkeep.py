"""Jobs that keep the lending tables in order: references without parents, and data to be erased.

Both read a snapshot and write new tables to their run folder, as the jobs in ``plans.jobs`` do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.config import new_run_dir
from shelfmark.functions.joins import bounded, distinct_keys, fits, flag_matches, restrict
from shelfmark.plans.jobs import publish, stage
from shelfmark.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS, STATE_TABLES
from shelfmark.sources.tables import read_tables, table_path

BROKEN = "array<struct<key_column: string, cause: string>>"


def broken_references(
    child: DataFrame, column: str, parents: DataFrame, parent_key: str, rejected: DataFrame | None
) -> DataFrame:
    """``value, cause`` for each value of ``column`` that has no parent, or only rejected ones.

    ``rejected`` are the rejected rows of ``parents``, or None if there are none.
    """
    used = distinct_keys(child.select(F.col(column).alias("value")), "value")
    known = parents.select(F.col(parent_key).alias("value"))
    causes = used.join(known, "value", "left_anti").withColumn("cause", F.lit("orphan"))
    if rejected is None:
        return causes
    lost = distinct_keys(rejected.select(F.col(parent_key).alias("value")), "value")
    # A key that occurs twice is lost only if all its rows are.
    rows = restrict(known, "value", lost, "value", fits(lost)).groupBy("value").count()
    gone = rejected.groupBy(F.col(parent_key).alias("value")).agg(F.count("*").alias("gone"))
    lost = rows.join(gone, "value").where(F.col("count") == F.col("gone")).select("value")
    return causes.unionByName(used.join(lost, "value", "left_semi").withColumn("cause", F.lit("parent_rejected")))


def enforce_keys(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Publish tables in which every reference has its parent; put all other rows aside.

    Parents come before the tables that refer to them, so a rejected book takes its copies along,
    and these their loans and charges. References may be null. Writes the kept rows of the nine
    tables, and the rejected ones to ``quarantine``, as they were read. Returns one row per
    rejected row and broken reference.

    Few values are broken, so they are collected from the distinct references first and then sent
    to the rows: the large tables are rewritten without a shuffle.
    """
    out = out.rstrip("/") if out else new_run_dir(spark, "enforce_keys")
    tables = {name: spark.read.parquet(table_path(path, name)) for name in STATE_TABLES}
    rejected: dict[str, DataFrame] = {}
    found = []
    for name, rows in tables.items():
        columns, broken = rows.columns, []
        for child, column, parent, _ in FOREIGN_KEYS:
            if child != name:
                continue
            causes = stage(
                broken_references(tables[name], column, tables[parent], PRIMARY_KEYS[parent], rejected.get(parent)),
                out, f"{name}-{column}",
            )
            value, cause = f"__{column}", f"__{column}_cause"
            causes = bounded(causes.select(F.col("value").alias(value), F.col("cause").alias(cause)))
            rows = rows.join(causes, F.col(column) == F.col(value), "left")
            broken.append(F.when(F.col(cause).isNotNull(), F.struct(F.lit(column).alias("key_column"), F.col(cause).alias("cause"))))
        faults = F.filter(F.array(*broken), lambda fault: fault.isNotNull()) if broken else F.array()
        rows = rows.select(*columns, faults.cast(BROKEN).alias("__broken"))
        publish(rows.where(F.size("__broken") == 0).select(*columns), out, name)
        bad = stage(rows.where(F.size("__broken") > 0), out, f"{name}-rejected")
        publish(bad.select(*columns), f"{out}/quarantine", name)
        if broken:
            rejected[name] = bad
            found.append(bad.select(F.lit(name).alias("table_name"), F.col(PRIMARY_KEYS[name]).alias("row_id"), F.inline("__broken")))
    return reduce(DataFrame.unionByName, found)


def erase_inactive_members(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Erase names, e-mail and home addresses of inactive members who have nothing open.

    Members with an open loan, an unpaid charge or a reservation stay as they are. Loans and charges
    keep their member, so no statistic changes. An address goes only if nobody else lives there.
    Writes ``members`` and ``address``; returns the outcome for every inactive member.
    """
    out = out.rstrip("/") if out else new_run_dir(spark, "erase_inactive_members")
    t = read_tables(spark, path)
    unpaid = distinct_keys(t.payment.where(~F.coalesce("status", F.lit(False))), "borrowingid")
    unpaid = stage(unpaid, out, "unpaid")
    debtors = restrict(t.borrow.select("id", "member_id"), "id", unpaid, "borrowingid", fits(unpaid))
    debtors = debtors.join(unpaid.withColumnRenamed("borrowingid", "id"), "id", "left_semi")
    judged = t.members.where(~F.col("status")).select(F.col("id").alias("member_id"), "address_id")
    for flag, holders in (
        ("open_loan", t.borrow.where(F.col("actualreturndate").isNull())),
        ("unpaid_charge", debtors),
        ("waiting", t.reserve),
    ):
        judged = flag_matches(judged, holders, "member_id", "member_id", flag)
    outcome = F.lit("erased")
    for flag in ("waiting", "unpaid_charge", "open_loan"):
        outcome = F.when(F.col(flag), flag).otherwise(outcome)
    judged = stage(judged.select("member_id", "address_id", outcome.alias("outcome")), out, "judged")
    gone = bounded(distinct_keys(judged.where(F.col("outcome") == "erased"), "member_id"))
    members = t.members.join(gone, (t.members["id"] == gone["member_id"]) & ~F.col("status"), "left")
    erased = F.col("member_id").isNotNull()
    inhabited = distinct_keys(members.where(~erased), "address_id")
    removed = distinct_keys(judged.where(F.col("outcome") == "erased"), "address_id").join(inhabited, "address_id", "left_anti")
    removed = stage(removed.join(t.address.select(F.col("id").alias("address_id")), "address_id", "left_semi"), out, "removed")
    new_values = {"fullname": F.lit(""), "email": F.lit(None), "address_id": F.lit(None)}
    publish(
        members.select(*[
            F.when(erased, new_values[c]).otherwise(F.col(c)).alias(c) if c in new_values else F.col(c)
            for c in t.members.columns
        ]),
        out, "members",
    )
    removed = bounded(removed)
    publish(t.address.join(removed, t.address["id"] == removed["address_id"], "left_anti"), out, "address")
    shown = removed.select("address_id", F.col("address_id").alias("removed_address_id"))
    return judged.join(shown, (judged["address_id"] == shown["address_id"]) & (F.col("outcome") == "erased"), "left").select(
        "member_id", "outcome", "removed_address_id"
    )
