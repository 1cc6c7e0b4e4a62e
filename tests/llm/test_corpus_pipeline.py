"""The corpus pipeline on a folder with nulls, repeated rows and repeated keys."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_run_keeps_different_texts_and_drops_copies(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    done = corpus_pipeline.run(spark, odd)
    assert set(docs.columns) <= set(done.columns)
    rows = done.select("doc_id", "text", "copies").collect()
    known = [r.text for r in rows if r.doc_id is not None and r.text is not None]
    assert 0 < len(known) == len(set(known))
    assert {r.doc_id for r in rows} <= {r.doc_id for r in docs.select("doc_id").distinct().collect()}


def test_near_duplicates_are_told_apart_by_key_and_text(spark):
    one, other = (" ".join(f"{word}{i}" for i in range(40)) for word in ("red", "blue"))
    rows = [(1, one), (1, other), (2, one), (3, None), (4, None), (None, one), (5, one + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("extra"))
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert found == sorted([(1, one), (1, other), (3, None), (4, None), (None, one)], key=str)
    assert corpus_pipeline.keep_one_of_near_duplicates(spark, docs.where("false"), "").isEmpty()
