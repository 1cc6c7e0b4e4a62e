"""Corpus queries over a folder of tables: each applies one operator to a whole table.

The tables are ``documents`` (doc_id, text, source, lang), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding), one Parquet file or folder each.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.decontamination import with_benchmark_matches
from shelfmark.llm.hamming_search import nearest_codes, sign_code
from shelfmark.llm.languages import predicted_language, train_languages
from shelfmark.llm.licenses import license_scan
from shelfmark.llm.mixing import mix_sources, word_count
from shelfmark.llm.near_duplicates import near_duplicate_classes
from shelfmark.llm.quality import QualityModel, quality_score, train_quality
from shelfmark.llm.repeated_passages import without_repeated_passages
from shelfmark.llm.secret_scan import BASE_RULES, find_secrets, span_list
from shelfmark.llm.storage import stored
from shelfmark.llm.surrogates import new_key, replace_personal_data
from shelfmark.llm.token_alignment import with_token_links
from shelfmark.llm.token_counts import with_token_counts
from shelfmark.llm.vector_codes import vector_codes
from shelfmark.llm.workers import send_package


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def surrogate_key(spark: SparkSession) -> str:
    """The secret in the session's setting ``shelfmark.surrogates.key``, or a new one that is not kept."""
    return spark.conf.get("shelfmark.surrogates.key", None) or new_key()


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced, and the number of replaced values."""
    send_package(spark)
    return replace_personal_data(_table(spark, folder, "documents"), surrogate_key(spark), count="n_replaced")


def document_token_counts(
    spark: SparkSession, folder: str, vocabulary: str = "byte_bpe_50k.json", limit: int = 512
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    ``vocabulary`` is a path, taken from the folder in TOKENIZER_DIR if it is relative.
    """
    send_package(spark)
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), vocabulary)
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return with_token_counts(docs, path, limit=limit).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("words"))
    return mix_sources(stored(docs, "word-counts"), words="words").select(
        "doc_id", "size", "source_size", "target", F.round(F.col("size") * F.col("copies")).cast("long").alias("taken"), "copies"
    )


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k nearest embeddings, by signs, of every one whose id is divisible by 100."""
    send_package(spark)
    codes = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), sign_code("embedding").alias("code"))
    return nearest_codes(codes, codes.where("id % 100 = 0"), k)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of credentials in every document."""
    found = find_secrets(_table(spark, folder, "documents"))
    base = F.filter("matches", lambda m: m["place"] < len(BASE_RULES))

    def number(kind: str) -> Column:
        return F.size(F.filter("matches", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[number(rule.kind) for rule in BASE_RULES],
        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("matches")).alias("spans"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about the short phrases;
    ``labels`` adds the templates. ``score`` is the share of words that belong to the longest
    place.
    """
    send_package(spark)
    scanned = _table(spark, folder, "documents").select("doc_id", license_scan("text").alias("scan"))
    scanned = scanned.select(
        "doc_id", "scan.n_words", "scan.places", F.filter("scan.places", lambda p: p["phrase"]).alias("base")
    )

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{places}.label"))), ",")

    longest = F.array_max(F.transform("places", lambda p: p["end"] - p["start"]))
    return scanned.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"), F.array_max("base.start").alias("last_word"),
        labels("base").alias("base_labels"), labels("places").alias("labels"),
        F.coalesce(F.try_divide(longest, F.col("n_words")), F.lit(0.0)).alias("score"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document, named by its smallest doc_id."""
    send_package(spark)
    return near_duplicate_classes(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier."""
    send_package(spark)
    return without_repeated_passages(_table(spark, folder, "documents"), with_text=False).drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of documents and the benchmark items of which they hold a passage."""
    send_package(spark)
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    matched = with_benchmark_matches(docs, _table(spark, folder, "benchmark"))
    return matched.select("doc_id", F.explode("matches").alias("match")).select(
        "doc_id", F.col("match.item").alias("item_id"), "match.word", "match.similarity"
    )


def held_out(key: str = "doc_id", parts: int = 3, part: int = 1) -> Column:
    """Whether a document is kept for judging a model, by a checksum of its key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == part


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> QualityModel:
    """A quality model of the labelled documents that are not held out."""
    return train_quality(docs, _table(spark, folder, "labels").where(~held_out()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether its label was held out of training."""
    send_package(spark)
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = docs.select(
        "doc_id", held_out().alias("held_out"), quality_score(quality_model(spark, docs, folder)).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_token_links(
    spark: SparkSession, folder: str, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model"
) -> DataFrame:
    """How the tokens of two vocabularies match in every document.

    ``a`` and ``b`` are paths, taken from the folder in TOKENIZER_DIR if they are relative.
    """
    send_package(spark)
    tokenizers = os.environ.get("TOKENIZER_DIR", "")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return with_token_links(docs, os.path.join(tokenizers, a), os.path.join(tokenizers, b))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A code of 16 bytes for every usable embedding, and how far it is from the embedding."""
    send_package(spark)
    return vector_codes(_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The likeliest language of every document, from a model of those that are not held out.

    ``accepted`` is false where even the best language expects the text badly.
    """
    send_package(spark)
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    kept_back = held_out(parts=4, part=2)
    model = train_languages(docs.where(~kept_back))
    found = docs.select("doc_id", kept_back.alias("held_out"), predicted_language(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits", "found.accepted")
