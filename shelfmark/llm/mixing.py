"""Mixing document sources to target weights by capped water-filling.

Each source is to supply a share of the mix in proportion to its weight, but no source is
repeated more than ``max_epochs`` times. Sources whose share would exceed that cap are held at
it, and the excess goes to the others by weight until none is above. The level at which this
settles follows from the sources in order of cap per weight, so no loop is needed.

A source whose target is 2.3 times its size is taken twice as a whole and once more in part.
The partial repetition takes documents in an order fixed by a seeded hash: all below one slice
of hash values, and of those in that slice the share of their words that is still missing, so
that even a source of few, long documents meets its target. Sums per slice are small, whatever
the size of a source, so a source that holds most of the documents needs no task of its own. They
are written once, and all targets and cuts come from there. The result depends on the seed and the
rows only, not on their partitions.

Null and empty texts have size 0 and are taken 0 times their size. Null is a source like any
other and sorts last. Empty tables give empty results. Rows that agree in key and size share
one fate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.joins import bounded
from shelfmark.llm.storage import stored

SLICES = 4096


def word_count(text: str | Column) -> Column:
    """Runs of characters other than ASCII white space in ``text``; 0 for null."""
    spaced = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.regexp_count(spaced, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``sources`` with ``weight``: the given weights in turn by code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    )


def source_targets(sources: DataFrame, max_epochs: float = 3.0, total: float = 1.0) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``, the size each is to supply.

    Targets add up to ``total`` times all sizes, or to all caps if that is less.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # A source of weight 0 gets nothing, so it is never at its cap.
    by_level = Window.orderBy(
        F.when(F.col("weight") > 0, F.try_divide(cap, F.col("weight"))).asc_nulls_last(), F.col("source").asc_nulls_last()
    )
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(float(total)) - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    level = F.when((F.col("weight") > 0) & (weight_left > 0), F.try_divide(left, weight_left))
    # The first source that stays below its cap fixes the level for all after it.
    settled = F.min(F.when(F.col("__level") * F.col("weight") <= cap, F.struct("__place", "__level")))
    return (
        sources.withColumns({"__level": level, "__place": F.row_number().over(by_level)})
        .withColumn("__settled", settled.over(everything)["__level"])
        .withColumn(
            "target",
            F.when(F.col("weight") <= 0, F.lit(0.0)).otherwise(
                F.least(cap, F.coalesce(F.col("__settled") * F.col("weight"), cap))
            ),
        )
        .drop("__level", "__place", "__settled")
    )


def mix_sources(
    docs: DataFrame, weighted=cyclic_weights, key: str = "doc_id", source: str = "source",
    text: str = "text", max_epochs: float = 3.0, total: float = 1.0, seed: int = 17, words: str | None = None,
) -> DataFrame:
    """Every row of ``docs`` with its ``size``, ``source_size``, ``target`` and ``copies``.

    ``weighted`` adds a ``weight`` to the table of sources. ``copies`` tells how often the mix
    takes the document: 2.4 stands for two repetitions and 0.4 of its words. Columns of these names are replaced.
    ``words`` names a column that already holds the number of words; ``text`` is not read then.
    """
    sized = docs.drop("size", "source_size", "target", "copies").withColumns(
        {
            "size": F.coalesce(F.col(words).cast("long"), F.lit(0)) if words else word_count(text),
            "__slice": F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(SLICES)).cast("int"),
        }
    )
    slices = stored(
        sized.groupBy(F.col(source).alias("source"), "__slice").agg(F.sum("size").alias("words")), "slices"
    )
    sources = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(weighted(sources), max_epochs, total)
    # The slice within which the partial repetition reaches what whole ones leave open.
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    part = F.col("target") - whole * F.col("source_size")
    before = F.sum("words").over(Window.partitionBy("source").orderBy("__slice")) - F.col("words")
    cuts = (
        slices.join(targets.withColumnRenamed("source", "__of"), F.col("source").eqNullSafe(F.col("__of")))
        .withColumns({"whole": whole, "part": part, "before": before})
        .withColumn("reached", (F.col("before") < F.col("part")) & (F.col("before") + F.col("words") >= F.col("part")))
        .groupBy(F.col("source").alias("__of"), "source_size", "target", F.col("whole").alias("__whole"))
        .agg(
            F.min(F.when(F.col("reached"), F.struct("__slice", F.try_divide(F.col("part") - F.col("before"), F.col("words")).alias("share")))).alias("__cut")
        )
    )
    extra = (
        F.when(F.col("__slice") < F.col("__cut.__slice"), 1.0)
        .when(F.col("__slice") == F.col("__cut.__slice"), F.col("__cut.share")).otherwise(0.0)
    )
    return (
        sized.join(bounded(cuts), F.col(source).eqNullSafe(F.col("__of")), "left")
        .withColumn("copies", F.col("__whole") + extra)
        .drop("__of", "__slice", "__whole", "__cut")
    )
