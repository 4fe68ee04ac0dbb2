"""Stages of the corpus pipeline, one at a time."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_one_document_of_each_group_stays(spark):
    # Made-up documents.
    one, two, three = ("the cat sat on the mat today", "a wholly different line of words here", "nothing in common with any other text")
    rows = [(1, one), (1, one), (2, one), (3, two), (3, three), (None, one), (None, "rows without an id may still be clean"),
            (None, "and this is another of them"), (None, "and this is another of them"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted({(1, one), (3, two), (3, three), *rows[6:8], (None, None)}, key=str)


def test_texts_in_no_labelled_language_go(spark, data_root):
    tables = f"{data_root}/sf0.01"
    known = spark.read.parquet(f"{tables}/documents.parquet").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id", "left")
    docs = known.withColumn("lang", F.when(F.col("lang") != "fr", F.col("lang")))  # nobody has labelled French here
    kinds = {"foreign": "lang is null and length(text) >= 200", "clean": "lang is not null and quality = 1", "short": "lang is not null and length(text) between 20 and 100"}
    kept = corpus_pipeline.with_known_language(spark, docs, tables)
    before, after = (frame.agg(*(F.count_if(F.expr(c)).alias(k) for k, c in kinds.items())).first() for frame in (docs, kept))
    assert before["foreign"] > 100 and after["foreign"] < 0.1 * before["foreign"]
    assert after["clean"] >= 0.99 * before["clean"] > 0 and after["short"] == before["short"] > 0


def test_mix_keeps_documents_without_an_id_and_texts_under_one_id(spark):
    # Made-up documents of one source; twice the words are wanted of it at most, so every document is taken.
    rows = [(None, "s", "no id here " * 7), (4, "s", "first text " * 9), (4, "s", "second text under that id " * 3), (5, "s", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = corpus_pipeline.mixed_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns
    assert {(r.doc_id, r.text.split()[0]) for r in mixed.collect()} == {(None, "no"), (4, "first"), (4, "second")}


def test_all_stages_in_order(spark, data_root):
    tables = f"{data_root}/sf0.001"
    tokens = corpus_pipeline.run(spark, tables)
    kept = tokens.select("doc_id").distinct().count()
    assert 0.5 * spark.read.parquet(f"{tables}/documents.parquet").count() < kept <= tokens.count()
    assert tokens.where("size(token_ids) = 0").count() == 0
