"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, tables_dir)``, works on all documents that the
stage before it kept, and returns the documents to go on with; the last returns
their tokens.  ``run`` stores every stage's result before the next one starts,
so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm import bpe, language, mixing, quality_model, simhash
from gridledger.llm.queries import KEPT_QUALITY, MIXED_SHARE, MOST_PASSES, SOURCE_WEIGHTS, tokenizer_path
from gridledger.session import materialize
from gridledger.sources.tables import read_table


def row_key() -> Column:
    """The id of a document with a digest of its text: ids may be missing or repeated, and both together tell all but equal rows apart."""
    return F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.md5("text").alias("digest"))


def with_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; texts without letters, in other languages and of mere junk go."""
    found = language.language_of(F.col("text"), language.fit_profiles(docs))
    return language.clearly_in_language(materialize(docs.select("*", found.alias("__found"))), "__found").select(*docs.columns)


def of_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones among them, doesn't reject.

    NULL and empty texts are scored like all others, and copies of a row get the same score.
    """
    model = quality_model.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("*", quality_model.quality_of(F.col("text"), model).alias("__score"))
    return scored.where(F.col("__score") >= KEPT_QUALITY).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, or any if none has an id."""
    keyed = docs.withColumn("__row", row_key())
    groups = simhash.near_duplicates(keyed.select(F.col("__row").alias("doc_id"), "text"), shingle_words=3, max_distance=3)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__row"))
    return keyed.join(first, "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The words that a mix of the sources takes: a document comes once for each pass over its source.

    Documents without an id and different texts under one id are mixed like all
    others; a text without words has nothing to take and goes.
    """
    keyed = docs.withColumn("doc_id", row_key())
    sizes = materialize(mixing.word_counts(keyed))
    targets = mixing.source_targets(sizes, SOURCE_WEIGHTS, MIXED_SHARE, MOST_PASSES)
    mixed = mixing.mixed_documents(keyed, mixing.mix(sizes, targets, MOST_PASSES))
    return mixed.withColumn("doc_id", F.col("doc_id.doc_id"))


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    return bpe.encode_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", with_known_language),
    ("quality", of_good_quality),
    ("near_duplicates", without_near_duplicates),
    ("mixing", mixed_to_weights),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
