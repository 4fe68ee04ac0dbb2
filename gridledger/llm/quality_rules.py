"""Quality rules as a ledger of failure bits.

Every text is measured and every rule evaluated once; the ledger keeps the
measurements and one bit per failed rule.  Policies are named sets of rules
applied to those bits afterwards, so a new policy, or the question what a rule
costs, never reads the texts again.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

# Rules in the order of their bits, each true when a text fails it. New rules go at the end: stored bits stay valid.
RULES: dict[str, Column | str] = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "n_lines >= 10 and 2 * n_dup_lines > n_lines",
    "odd_word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 20 * n_words)",
}


class Policy(NamedTuple):
    """A version of what is kept: texts that fail none of its rules."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE_POLICY = Policy("base", ("few_words", "repeated_passages"))
FULL_POLICY = Policy("full", tuple(RULES))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measurements of every row of ``docs(doc_id, text)``; a NULL text counts as empty.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words inside five-word windows that occur twice or
    more in the text.  Windows are told apart by 64-bit hashes.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select(
        "doc_id",
        F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
        F.transform(F.array_remove(F.split(text, r"[ \t-\r]+"), ""), lambda word: F.xxhash64(word)).alias("words"))
    starts = F.when(F.size("words") >= WINDOW_WORDS, F.sequence(F.lit(0), F.size("words") - WINDOW_WORDS))
    windows = words.select(
        "doc_id", "word_chars", "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("words").cast("long").alias("n_words"),
        F.coalesce(F.transform(starts, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW_WORDS)])),
                   F.array().cast("array<long>")).alias("windows"))
    # Only texts that repeat a window at all have their windows sorted to find where.
    ranked = windows.withColumn("ranked", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda w, i: F.struct(w.alias("window"), i.alias("at"))))))
    same = lambda x, k: F.coalesce(F.get("ranked", k)["window"] == x["window"], F.lit(False))
    repeats = ranked.withColumn("repeats", F.array_sort(F.transform(
        F.filter("ranked", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["at"])))
    reached = F.transform("repeats", lambda at, k: F.least(F.coalesce(F.get("repeats", k + 1) - at, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
    return repeats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
        F.coalesce(F.aggregate(reached, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long").alias("n_repeat_words"))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every row of ``docs`` with ``failed``, the bits of the rules it fails.

    An empty text fails for its few words; an empty table gives no rows; other
    columns are ignored and repeated rows are all returned.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << at)).otherwise(F.lit(0)).cast("long") for at, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs).withColumn("failed", failed)


def passes(policy: Policy) -> Column:
    """Whether a ledger row is kept under ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of ``policy`` does: ``version, rule, n_failed, n_only``.

    ``n_only`` counts the texts that no other rule of the policy rejects, which
    dropping the rule would bring back.  The ledger is first counted by its
    bits, so that the rules are compared on a few rows whatever its size.
    """
    counts = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(Policy("", (rule,)).mask).cast("long").alias("bit"))
                                for rule in policy.rules])).alias("r")
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0)).alias
    return (counts.select("failed", "n", rules).groupBy(F.lit(policy.version).alias("version"), F.col("r.rule").alias("rule"))
            .agg(total(F.col("failed").bitwiseAND(F.col("r.bit")) != 0)("n_failed"), total(F.col("failed") == F.col("r.bit"))("n_only")))
