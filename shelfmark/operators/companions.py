"""Books that the same members borrowed.

A member with ``n`` books adds to ``n * n / 2`` pairs of books. That is little work for people, but
not for the few institutional accounts that borrow most of the catalogue. These are set apart:
each book gets a mask with one bit per such account, and the number of accounts that two
books share is the number of common bits. Only the pairs of all other members are listed.

A pair that no other member shares is only known by its masks. For these, all books with one
mask have the same best companions, so they are found once per mask.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MASK_ACCOUNTS = 8  # at most 255 masks
TASK_PAIRS = 1_000_000  # pairs of books counted by one task


def _best(pairs: DataFrame, group: str, places: int) -> DataFrame:
    """The ``places`` companions with the highest ``shared`` in each group, lower ids first."""
    order = Window.partitionBy(group).orderBy(F.col("shared").desc(), "companion_id")
    return pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places)


def companions(
    borrowed: DataFrame, places: int = 10, least: int = 2, many_books: int = 1000
) -> DataFrame:
    """``book_id, place, companion_id, shared`` of the books most often shared with each book.

    ``borrowed`` has distinct pairs of ``member_id`` and ``book_id`` and is read several times.
    ``shared`` is the number of members who borrowed both books; companions share ``least`` of them
    at least. Up to eight accounts with more than ``many_books`` books are counted by masks.
    """
    sizes = borrowed.groupBy("member_id").count()
    accounts = (
        sizes.where(F.col("count") > many_books)
        .orderBy(F.col("count").desc(), "member_id").limit(MASK_ACCOUNTS).collect()
    )
    spark = borrowed.sparkSession
    bits = F.broadcast(
        spark.createDataFrame([(r[0], 1 << i) for i, r in enumerate(accounts)], "member_id BIGINT, bit BIGINT")
    )
    people = borrowed.join(bits, "member_id", "left_anti").withColumn("mask", F.lit(0).cast("long"))
    if accounts:
        masks = borrowed.join(bits, "member_id").groupBy("book_id").agg(F.sum("bit").alias("mask"))
        people = people.drop("mask").join(masks, "book_id", "left").fillna(0, "mask")
    one = people.select("member_id", F.col("book_id").alias("low"), F.col("mask").alias("low_mask"))
    other = people.select("member_id", F.col("book_id").alias("high"), F.col("mask").alias("high_mask"))
    common = F.bit_count(F.col("low_mask").bitwiseAND(F.col("high_mask"))).alias("common")
    # Hardly any pair comes twice in a task, so pairs are dealt out before they are counted.
    n_pairs = sizes.join(bits, "member_id", "left_anti").agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0]
    pairs = (
        one.join(other, "member_id").where(F.col("low") < F.col("high")).select("low", "high", common)
        .repartition(1 + int(n_pairs or 0) // TASK_PAIRS, "low", "high")
        .groupBy("low", "high").agg((F.count("*") + F.max("common")).alias("shared"))
    )
    directions = F.array(F.struct(F.col("low").alias("book_id"), F.col("high").alias("companion_id")),
                         F.struct(F.col("high").alias("book_id"), F.col("low").alias("companion_id")))
    found = pairs.where(F.col("shared") >= least).select(F.inline(directions), "shared")
    best = _best(found, "book_id", places)
    if len(accounts) >= least:
        by_mask = _by_mask(masks, places, least, len(accounts))
        best = best.drop("place").unionByName(by_mask).groupBy("book_id", "companion_id").agg(F.max("shared").alias("shared"))
        best = _best(best, "book_id", places)
    return best.select("book_id", F.col("place").cast("long"), "companion_id", F.col("shared").cast("long"))


def _by_mask(masks: DataFrame, places: int, least: int, accounts: int) -> DataFrame:
    """The best companions of each book when only the masked accounts count.

    One more than ``places`` is kept per mask, as a book may be among its own companions.
    """
    first = Window.partitionBy("mask").orderBy("book_id")
    heads = masks.withColumn("n", F.row_number().over(first)).where(F.col("n") <= places + 1)
    heads = heads.select(F.col("mask").alias("other"), F.col("book_id").alias("companion_id"))
    kinds = masks.select("mask").distinct().withColumn("other", F.explode(F.sequence(F.lit(1), F.lit((1 << accounts) - 1))))
    shared = F.bit_count(F.col("mask").bitwiseAND(F.col("other")))
    ranked = _best(
        kinds.withColumn("shared", shared.cast("long")).where(F.col("shared") >= least).join(heads, "other"), "mask", places + 1
    )
    return (
        masks.join(F.broadcast(ranked.select("mask", "companion_id", "shared")), "mask")
        .where(F.col("book_id") != F.col("companion_id"))
        .select("book_id", "companion_id", "shared")
    )
