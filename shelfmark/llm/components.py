"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for each end of ``links`` (a, b).

    Alternately every node hands its larger neighbours, then its smaller ones, to the smallest
    it knows, until each component is a star around its smallest node. The number of rounds
    grows with the logarithm of the number of nodes. Links of a node with itself are left out.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    pairs, mark = stored(pairs.distinct(), "links"), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == mark:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                pairs.select("low", "low").distinct()
            )
        mark = state
        both = pairs.select(F.col("high").alias("u"), F.col("low").alias("v")).union(pairs.select("low", "high"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        outward = both.join(least, "u").where("v > u").select(F.col("v").alias("high"), F.col("m").alias("low"))
        outward = outward.distinct()
        least = outward.groupBy("high").agg(F.min("low").alias("m"))
        inward = outward.join(least, "high").where("low > m").select(F.col("low").alias("high"), F.col("m").alias("low"))
        pairs = stored(inward.union(least.select("high", "m")).distinct(), "links")
