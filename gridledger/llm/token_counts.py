"""Token counts of documents, with a lasting cache of counts by content and tokenizer version.

Counting is by far the dearest step, and corpora repeat themselves, within a
run and from one run to the next.  So texts are reduced to digests, digests are
joined to the stored counts, and only distinct texts that no run has counted
with this tokenizer are encoded and appended to the store.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.tokenizers import SPACED_WORDS, Remembered, TokenizerFile
from gridledger.streaming.sinks import read_if_exists


class TokenCounter:
    """Counts tokens as the tokenizer's own library does, without added special tokens."""

    def __init__(self, file: TokenizerFile):
        self.by_word = False
        if file.kind == ".model":
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_proto=file.content)
            count = lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
        else:
            from tokenizers import Tokenizer

            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use every core
            tokenizer = Tokenizer.from_str(file.content.decode())
            tokenizer.no_truncation()
            tokenizer.no_padding()
            count = lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            # Byte-level splitting never joins a word with white space after it, so words count on their own.
            parts = json.loads(file.content)
            split = parts["pre_tokenizer"] or {}
            self.by_word = parts["normalizer"] is None and split.get("type") == "ByteLevel" \
                and split["use_regex"] and not split["add_prefix_space"]
        self.count_all = count
        self.counts = Remembered(count)

    def __call__(self, text: str) -> int:
        if not self.by_word:
            return self.count_all([text])[0]
        words = SPACED_WORDS.findall(text)
        self.counts.learn(words)
        return sum(map(self.counts.__getitem__, words))


@cache
def _counter(file: TokenizerFile) -> TokenCounter:
    return TokenCounter(file)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs(doc_id, text)``.

    ``cache_path`` is the folder of stored counts, made when missing; one job at
    a time may append to it.  A NULL text counts as empty: no bytes, no tokens.
    Repeated rows are counted once and returned each time.  An empty table
    gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    file = TokenizerFile.read(tokenizer_path)
    shared = spark.sparkContext.broadcast(file)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = _counter(shared.value)
        for texts in batches:
            yield pd.Series([count(t) for t in texts], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    content = F.unhex(F.sha2(text, 256)).alias("content")
    missing = docs.select(content, text.alias("text")).dropDuplicates(["content"])
    stored = read_if_exists(spark, cache_path)
    if stored is not None:
        missing = missing.join(stored.where(F.col("version") == file.version), "content", "left_anti")
    (missing.select("content", tokens("text").alias("n_tokens"), F.lit(file.version).alias("version"))
     .write.mode("append").parquet(cache_path))
    # A job that was repeated after a failure may have stored a count twice.
    counts = (spark.read.parquet(cache_path).where(F.col("version") == file.version)
              .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))
    sizes = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), content)
    return sizes.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")
