"""Rule measurements and source mixing against plain Python over small made-up texts."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from gridledger.llm import mixing, quality_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " \n\t", "a b c d e a b c d e", "x x x x x x x", "one line\none line\n \n \n#*$ | <>& %", "é ü \x0b日本\x1c語 " * 400,
         " ".join(map(str, range(3000))) + " 5 6 7 8 9"]


def measured(text):
    words, text = WORD.findall(text or ""), text or ""
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_measurements_and_policies(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'x' as words", "3 as failed")
    ledger = rules.rule_ledger(docs)
    found = {r.doc_id: r for r in ledger.withColumn("kept", rules.passes(rules.BASE_POLICY)).collect()}
    for at, text in enumerate(TEXTS):
        r = found[at]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(text)
        assert r.kept == (r.n_words >= 10 and 100 * r.n_repeat_words <= 20 * r.n_words)
    ablated = {r.rule: (r.n_failed, r.n_only) for r in rules.ablations(ledger, rules.BASE_POLICY).collect()}
    few = {at for at, t in enumerate(TEXTS) if measured(t)[0] < 10}
    repeats = {at for at, t in enumerate(TEXTS) if 100 * measured(t)[4] > 20 * measured(t)[0]}
    assert ablated == {"few_words": (len(few), len(few - repeats)), "repeated_passages": (len(repeats), len(repeats - few))}


def test_targets_are_cut_and_shared_again(spark):
    sizes = spark.createDataFrame([(1, "a", 100), (2, "b", 1000), (3, None, 1000), (4, "c", 0)], "doc_id long, source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 1.5, 2).collect()}
    # 3,150 words by weights 5, 2, 1 and 5: "a" stops at 200 and "c" at 0; the rest splits 2 to 5, where NULL stops at 2,000.
    assert {k: round(v, 6) for k, v in found.items()} == {"a": 200, "b": 950, "c": 0, None: 2000}


def test_permutation_is_one(spark):
    for size in (1, 2, 97):
        sent = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size).cast("long"), F.lit(7)).alias("to")).collect()
        assert sorted(r.to for r in sent) == list(range(size))


def test_mix_meets_targets_and_keeps_text(spark):
    texts = [(i, f"s{i % 3}" if i % 4 else None, f" {i}\t" + " ".join(f"w{i}_{k}" for k in range(37 * i % 900)) + "\n") for i in range(120)]
    docs = spark.createDataFrame([*texts, (500, "s1", None)], "doc_id long, source string, text string")
    sizes = mixing.word_counts(docs)
    targets = mixing.source_targets(sizes, (5, 2, 1), 1.5, 2)
    mixed = mixing.mix(sizes, targets, 2, block_words=16)
    assert sorted(mixed.collect()) == sorted(mixing.mix(sizes.repartition(5), targets, 2, block_words=16).collect())
    size, taken = {r.doc_id: r for r in sizes.collect()}, Counter()
    for r in mixed.collect():
        taken[r.doc_id] += r.n_words
    assert all(n <= 2 * size[i].size for i, n in taken.items()) and 500 not in taken
    for t in targets.collect():
        assert abs(sum(n for i, n in taken.items() if size[i].source == t.source) - t.target) <= 40
    whole = {i: text for i, _, text in texts}
    cut = mixing.mixed_documents(docs, mixed).collect()
    assert sum(len(WORD.findall(r.text)) for r in cut) == sum(taken.values())
    assert any(r.text == whole[r.doc_id] for r in cut)
    assert mixing.mix(sizes.limit(0), targets.limit(0), 2).count() == 0
