"""The operators applied to whole tables: one function of ``(spark, tables_dir)`` per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.llm import (
    bpe, chat, embeddings, language, mixing, packing, quality_model, quality_rules, simhash, spelling, token_counts, web_archive,
    whitening)
from gridledger.session import materialize, state_folder
from gridledger.sources.tables import read_table

MAX_TOKENS = 1024
# Tokens of a packed sequence, and the id that ends each document in it.
SEQUENCE_TOKENS, END_ID = 2048, 1
# Embeddings in fixed point: steps to a unit, and what is added to keep numbers positive.
FIXED_STEPS, FIXED_OFFSET, MOST_FIXED = 64, 1_000_000, float(2**60)
COMPONENTS = 32
KEPT_QUALITY = 0.3
SOURCE_WEIGHTS, MIXED_SHARE, MOST_PASSES = (5, 2, 1), 1.5, 2


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.98 or more, as link counts and components."""
    return embeddings.near_duplicates(read_table(spark, tables_dir, "embeddings"), threshold=0.98)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds the context of 1,024 tokens."""
    counts = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"),
                                       state_folder(spark, "token-counts", tables_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Digests of every conversation's formatted chat, read back from its text.

    ``rows`` holds ``conv_id, turn, role, text``; each turn answers the one
    before it.  Turns of equal number are ordered by role and text.
    """
    numbered = rows.select("conv_id", "role", "text", F.row_number().over(
        Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long").alias("message_id"))
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    messages = materialize(numbered.select(F.col("conv_id").alias("tree_id"), "message_id", parent.alias("parent_id"), "role", "text",
                                           F.lit(0.0).alias("score")))
    chats = chat.read_learned(chat.format_chats(messages)).withColumn("turns", chat.read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted."""
    sizes = materialize(mixing.word_counts(read_table(spark, tables_dir, "documents")))
    targets = mixing.source_targets(sizes, SOURCE_WEIGHTS, MIXED_SHARE, MOST_PASSES)
    taken = mixing.mix(sizes, targets, MOST_PASSES).groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    by_source = targets.select(F.col("source").alias("of"), "source_size", "target")
    return (sizes.join(by_source, F.col("source").eqNullSafe(F.col("of"))).join(taken.hint("merge"), "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; one in five labelled documents is held out of the fit."""
    docs, held_out = read_table(spark, tables_dir, "documents"), fold(F.col("doc_id"), 5) == 0
    model = quality_model.fit_quality(docs.where(~held_out), read_table(spark, tables_dir, "labels"))
    scores = quality_model.score_quality(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEPT_QUALITY).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements of every document and the verdict of the full policy on them."""
    ledger = quality_rules.rule_ledger(read_table(spark, tables_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE_POLICY)).alias("base_failed"), quality_rules.passes(quality_rules.FULL_POLICY).alias("kept"),
        "failed")


def text_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in three bits or fewer."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; one in four documents is held out of the profiles."""
    docs, held_out = read_table(spark, tables_dir, "documents"), fold(F.col("doc_id"), 4) == 2
    found = language.identify_languages(docs, language.fit_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    encoded = bpe.encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def resolved_revisits(records: DataFrame) -> DataFrame:
    """Each revisit of an archive with the response it stands for, its merged headers and a digest of its content."""
    found = web_archive.resolve_revisits(records)
    header = F.array_join(F.transform("fields", lambda f: F.concat(f["name"], F.lit(": "), f["value"])), "\n")
    return found.select("record_id", "response_id", "outcome", header.alias("header"), F.sha2("content", 256).alias("content_sha256"),
                        F.length("content").cast("long").alias("content_chars"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 32 whitened principal components of every finite vector, in fixed point."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = lambda x: F.floor(F.greatest(F.least(x.cast("double") * FIXED_STEPS, F.lit(MOST_FIXED)), F.lit(-MOST_FIXED))) + FIXED_OFFSET
    fixed = read_table(spark, tables_dir, "embeddings").where(finite).select("vec_id", F.transform("embedding", steps).alias("vector"))
    return whitening.whiten(fixed, COMPONENTS).withColumn("deviation", F.expr("try_cast(deviation as long)"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of every document stands in sequences of 2,048 tokens, with a checksum of each piece."""
    packed = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"), END_ID, SEQUENCE_TOKENS)
    return packed.select("doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("length"),
                         F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
