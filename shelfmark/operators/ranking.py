"""Positions within groups that stay balanced when one group is huge.

``Window.partitionBy(group).orderBy(...)`` sends a whole group to one task. A popular
book's reservation queue can hold a large share of all reservations, so positions are
computed in three balanced steps instead:

1. range-partition all rows on ``(group, order...)``; a large group is split over several
   partitions, each holding a contiguous slice of it; the partition id of each row is
   stored with it in a checkpoint;
2. count the rows of each ``(partition, group)`` slice and turn the counts into offsets
   with a running sum per group (at most one row per partition per group);
3. number the rows inside each slice and add the slice's offset.

The result equals ``row_number()`` over the whole group and never gathers a group in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.config import work_root


def positions(
    df: DataFrame,
    group: str,
    order: list[Column],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``name`` = 1-based place of each row in its ``group`` by ``order``.

    ``order`` must make rows unique within a group (add the primary key last) so the
    numbering is deterministic.
    """
    spark = df.sparkSession
    work_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds are sampled per exchange, so the slice ids are stored once (a reliable
    # checkpoint in the shared checkpoint folder) and both steps below read the same ones.
    ranged = (
        df.repartitionByRange(n, F.col(group).asc_nulls_first(), *order)
        .withColumn("__slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("__slice", group).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group).orderBy("__slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(
        F.col("__slice").alias("__o_slice"),
        F.col(group).alias("__o_group"),
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
    )
    inside = Window.partitionBy("__slice", group).orderBy(*order)
    numbered = ranged.withColumn("__local", F.row_number().over(inside))
    same_slice = (numbered["__slice"] == offsets["__o_slice"]) & numbered[group].eqNullSafe(
        offsets["__o_group"]
    )
    return (
        numbered.join(offsets, same_slice, "left")
        .withColumn(name, (F.col("__offset") + F.col("__local")).cast("int"))
        .drop("__slice", "__o_slice", "__o_group", "__offset", "__local")
    )
