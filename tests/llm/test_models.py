"""Language profiles and the quality classifier: held-out accuracy, and defined answers for odd texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridledger.llm import language, quality_model
from gridledger.llm.queries import document_languages, quality_scores

ODD = [(1, None), (2, ""), (3, "12 34 !!"), (4, "a"), (5, "word " * 50_000)]


def test_held_out_languages(spark, data_root):
    tables = f"{data_root}/sf0.01"
    known = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, tables).where("held_out").join(known, "doc_id").where("lang is not null")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_odd_texts_have_a_language(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    taught = spark.createDataFrame([("the word and the", "en"), ("der und die", "de"), (None, "fr"), ("x", None)], "text string, lang string")
    profiles = language.fit_profiles(taught)
    assert list(profiles) == ["de", "en"]
    found = {r.doc_id: r for r in language.identify_languages(docs, profiles).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and found[5].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in language.identify_languages(docs, {}).collect()} == {"und"}


def test_held_out_quality(spark, data_root):
    tables = f"{data_root}/sf0.01"
    held = quality_scores(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    assert held.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_odd_texts_have_a_quality(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (4, 1), (5, 0), (9, 1), (2, None), (3, 7)], "doc_id long, quality int")
    model = quality_model.fit_quality(docs, labels)
    assert set(model) == {0, 1}
    assert all(0 <= r.score <= 1 for r in quality_model.score_quality(docs, model).collect())
    assert {r.score for r in quality_model.score_quality(docs, {}).collect()} == {0.5}
    assert quality_model.fit_quality(docs, labels.limit(0)) == {}
