"""Key audit of the lending tables.

The tables carry no enforced keys, so this job reports what a database would have
refused: null and repeated primary keys, references to parents that do not exist, and
missing references where a reference is required.

References to one parent table are checked together: the child key values of every
referring column are tagged with their origin, combined, reduced to distinct values per
origin and anti-joined to the parent keys in one shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS
from shelfmark.sources.tables import Tables

AUDIT_SCHEMA = "table_name STRING, key_column STRING, problem STRING, n_rows BIGINT"


def _repeated_keys(t: Tables, table: str, key: str) -> DataFrame:
    return (
        getattr(t, table)
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("c"))
        .where(F.col("c") > 1)
        .agg(F.sum("c").cast("bigint").alias("n_rows"))
        .select(
            F.lit(table).alias("table_name"),
            F.lit(key).alias("key_column"),
            F.lit("duplicate_key").alias("problem"),
            "n_rows",
        )
    )


def _null_keys(t: Tables, table: str) -> DataFrame:
    """Rows without a primary key or a required reference, all counted in one pass."""
    needed = {PRIMARY_KEYS[table]: "null_key"} | {
        column: "null_reference" for child, column, _, required in FOREIGN_KEYS if child == table and required
    }
    counts = getattr(t, table).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in needed])
    rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("key_column"),
            F.lit(problem).alias("problem"),
            F.col(column).alias("n_rows"),
        )
        for column, problem in needed.items()
    ]
    return counts.select(F.inline(F.array(*rows)))


def _orphans(t: Tables, parent: str, refs: list[tuple[str, str]]) -> DataFrame:
    parent_keys = (
        getattr(t, parent)
        .select(F.col(PRIMARY_KEYS[parent]).alias("k"))
        .where(F.col("k").isNotNull())
        .distinct()
    )
    tagged = reduce(
        DataFrame.unionByName,
        [
            getattr(t, child).select(
                F.lit(child).alias("table_name"),
                F.lit(column).alias("key_column"),
                F.col(column).alias("k"),
            )
            for child, column in refs
        ],
    )
    per_value = (
        tagged.where(F.col("k").isNotNull())
        .groupBy("table_name", "key_column", "k")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return (
        per_value.join(parent_keys, "k", "left_anti")
        .groupBy("table_name", "key_column")
        .agg(F.sum("c").cast("bigint").alias("n_rows"))
        .select("table_name", "key_column", F.lit("orphan").alias("problem"), "n_rows")
    )


def audit_keys(t: Tables) -> DataFrame:
    """``table_name, key_column, problem, n_rows`` for every key problem found."""
    parts = [_null_keys(t, table) for table in PRIMARY_KEYS]
    parts += [_repeated_keys(t, table, key) for table, key in PRIMARY_KEYS.items()]
    by_parent: dict[str, list[tuple[str, str]]] = {}
    for child, column, parent, _ in FOREIGN_KEYS:
        by_parent.setdefault(parent, []).append((child, column))
    parts += [_orphans(t, parent, refs) for parent, refs in by_parent.items()]
    return reduce(DataFrame.unionByName, parts).where(F.col("n_rows") > 0)
