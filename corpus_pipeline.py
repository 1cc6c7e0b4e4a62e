"""Preparing a training corpus in five stages.

Each stage takes the documents that the one before has kept and returns those it keeps, with
the same columns; the last one tells how often the mix takes each document. Every result is
written as Parquet and read again, so a lost executor costs one stage at most.

Rows with null texts or keys pass through every stage that can't judge them; the quality classifier
judges null texts like empty ones. Empty tables give
empty results. Columns beyond those of ``documents`` are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.decontamination import with_benchmark_matches
from shelfmark.llm.mixing import mix_sources
from shelfmark.llm.near_duplicates import without_near_duplicates
from shelfmark.llm.quality import quality_score
from shelfmark.llm.queries import quality_model, surrogate_key
from shelfmark.llm.storage import stored
from shelfmark.llm.surrogates import replace_personal_data
from shelfmark.llm.workers import send_package


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model accepts."""
    send_package(spark)
    return docs.where(quality_score(quality_model(spark, docs, folder)) >= 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates, that with the smallest doc_id."""
    send_package(spark)
    return without_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    send_package(spark)
    matched = with_benchmark_matches(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), column="__matches")
    return matched.where(F.size("__matches") == 0).drop("__matches")


def replace_private_values(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with stand-ins for personal data."""
    send_package(spark)
    return replace_personal_data(docs, surrogate_key(spark))


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix of sources takes, each with the number of its ``copies``.

    Documents without any words stay, as nothing of them can be taken.
    """
    mixed = mix_sources(docs)
    return mixed.where((F.col("copies") > 0) | (F.col("size") == 0))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_unleaked),
    ("personal data", replace_private_values),
    ("source mixing", mix_by_weight),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prepared corpus from the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
