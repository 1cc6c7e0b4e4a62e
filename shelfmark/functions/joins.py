"""Join helpers that keep broadcasts behind a measured size.

A side is shipped to every task only after counting that it holds at most
``shelfmark.broadcast.maxRows`` rows and ``shelfmark.broadcast.maxBytes`` bytes; beyond that
the join stays a shuffle join, and adaptive execution may still re-plan it from runtime
statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from shelfmark.config import broadcast_max_bytes, broadcast_max_rows

VALUE_BYTES = 16  # room taken by a value of fixed size, or by a text beside its bytes
CROWDED_ROWS = 100_000  # rows of one key that a task takes in a join


def bounded(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast if its rows and bytes are within the limits, else unchanged.

    The check is a plain distributed aggregate: every task counts its own rows and only the
    partial counts move. (A ``limit`` before the count would gather rows of every
    partition into a single task.)
    """
    spark = df.sparkSession
    limit = broadcast_max_rows(spark) if max_rows is None else max_rows
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType | BinaryType)]
    length = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in texts), F.lit(VALUE_BYTES * len(df.columns)))
    rows, size = df.agg(F.count("*"), F.sum(length.cast("long"))).first()
    return F.broadcast(df) if rows <= limit and (size or 0) <= broadcast_max_bytes(spark) else df


def fits(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``df`` passes the broadcast size check."""
    return bounded(df, max_rows) is not df


def restrict(big: DataFrame, big_key: str, keys: DataFrame, key: str, small: bool) -> DataFrame:
    """Rows of ``big`` whose ``big_key`` is among ``keys[key]``, when ``keys`` is checked small.

    The distinct keys are broadcast into the scan of ``big``, so a batch touching a few
    rows of a large table reads it without shuffling it. When ``small`` is false ``big``
    is returned whole and the later join does the matching.
    """
    if not small:
        return big
    wanted = F.broadcast(
        keys.select(F.col(key).alias("__restrict_key")).where(F.col("__restrict_key").isNotNull()).distinct()
    )
    return big.join(wanted, big[big_key] == wanted["__restrict_key"], "left_semi")


def distinct_keys(df: DataFrame, *cols: str) -> DataFrame:
    """The distinct values of ``cols``; a partial aggregate runs before the shuffle."""
    return df.select(*cols).where(_all_not_null(cols)).distinct()


def with_parents(df: DataFrame, parents: DataFrame, key: str, keys: DataFrame, most: int = CROWDED_ROWS) -> DataFrame:
    """``df`` left-joined to ``parents``, which has one row per ``key``, without crowding a task.

    Small ``parents`` are broadcast. Else ``keys``, which has the same ``key`` values as ``df``, is counted: the rows of keys with more than ``most``, and
    those without a key, are dealt over several tasks, and the parents of such keys are copied to each.
    """
    small = bounded(parents)
    if small is not parents:
        return df.join(small, key, "left")
    crowded = keys.groupBy(key).count().where((F.col("count") > most) & F.col(key).isNotNull())
    crowded = F.broadcast(crowded.select(key, F.ceil(F.col("count") / most).alias("__parts")))
    parts = F.coalesce("__parts", F.lit(1))
    row = F.xxhash64(*df.columns)
    part = F.when(F.col(key).isNull(), row).otherwise(F.pmod(row, parts))
    dealt = df.join(crowded, key, "left").withColumn("__part", part).drop("__parts")
    copies = parents.join(crowded, key, "left").withColumn("__part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return dealt.join(copies.drop("__parts"), [key, "__part"], "left").drop("__part")


def flag_matches(
    df: DataFrame, keys: DataFrame, left_on: str, right_on: str, flag: str
) -> DataFrame:
    """``df`` with a boolean ``flag`` telling whether its ``left_on`` value is in ``keys``.

    ``keys`` is reduced to distinct values first, so no row of ``df`` is repeated.
    """
    hits = distinct_keys(keys, right_on).withColumnRenamed(right_on, "__hit_key")
    joined = df.join(hits, df[left_on] == hits["__hit_key"], "left")
    return joined.withColumn(flag, F.col("__hit_key").isNotNull()).drop("__hit_key")


def one_per_key(df: DataFrame, key: str, *cols: str) -> DataFrame:
    """One row per ``key``: the smallest ``(cols)`` tuple, deterministic and null-safe."""
    packed = F.min(F.struct(*[F.col(c) for c in cols])).alias("__v")
    return df.groupBy(key).agg(packed).select(key, *[F.col(f"__v.{c}").alias(c) for c in cols])


def _all_not_null(cols: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
