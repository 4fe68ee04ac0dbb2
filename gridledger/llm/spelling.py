"""Spelling variants of words, found in a trie of letter counts.

A word is described by how often each group of letters occurs in it, and a
trie arranges words by these counts, one group after the other.  One inserted, deleted or
replaced letter changes the counts by one letter too many and one too few at
most, so a depth-first search through the trie may spend one of each.  Words
at the leaves it reaches are compared letter by letter.  Spark deals the
branches of the trie to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.word_columns import spread
from gridledger.session import materialize

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Groups of letters in the order of the trie's levels, the most frequent first; other characters join a group by their code.
LETTERS = "enatiorshuldcmgbfpvwzkyqxj"
# Counts above this are taken as equal, which only makes the search wider.
MOST_COUNTED = 15
# Bits of a count in a branch's number, and the levels that fit into it.
BITS, BRANCH_LEVELS = 4, 15
# Words of a branch that one task should search.
BRANCH_WORDS = 1 << 16
# Pairs of nodes expanded, and pairs of words compared, at a time.
BLOCK_NODES, BLOCK_PAIRS = 1 << 17, 1 << 20


def letter_runs(docs: DataFrame, least_letters: int) -> DataFrame:
    """``doc_id, word`` for every run of at least so many Latin letters in ``docs(doc_id, text)``, repeats included.

    Letters are those of ASCII and U+00C0 to U+00FF; only A to Z are put in lower case.
    """
    runs = F.regexp_extract_all("text", F.lit(rf"[A-Za-z\u00C0-\u00FF]{{{least_letters},}}+"), F.lit(0))
    lower = F.when(F.octet_length("word") > F.length("word"), F.translate("word", UPPER, UPPER.lower())).otherwise(F.lower("word"))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lower)


def letter_counts(flat: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Counts of each letter group for words given as code points laid end to end."""
    groups = len(LETTERS)
    table = np.arange(128) % groups
    table[[ord(c) for c in LETTERS]] = np.arange(groups)
    level = np.where(flat < 128, table[np.minimum(flat, 127)], flat % groups)
    counts = np.bincount(np.repeat(np.arange(len(lengths)), lengths) * groups + level, minlength=len(lengths) * groups)
    return np.minimum(counts, MOST_COUNTED).astype(np.int8).reshape(-1, groups)


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words laid end to end, and the words' lengths."""
    return (np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype=np.uint32).astype(np.int64),
            pa.compute.utf8_length(words).to_numpy().astype(np.int64))


class Trie:
    """A trie over rows of counts, level by level; leaves are distinct rows in sorted order."""

    def __init__(self, counts: np.ndarray):
        self.order = np.lexsort(counts.T[::-1])
        ordered = counts[self.order]
        differs = ordered[1:] != ordered[:-1]
        new = np.r_[True, differs.any(axis=1)]
        self.first = np.flatnonzero(new)
        self.size = np.diff(np.r_[self.first, len(ordered)])
        leaves = ordered[self.first]
        # The first level at which a leaf leaves its predecessor's path.
        fork = np.r_[-1, (leaves[1:] != leaves[:-1]).argmax(axis=1)]
        self.levels = []
        parents = np.zeros(len(leaves), dtype=np.int64)
        for level in range(leaves.shape[1]):
            starts = np.flatnonzero(fork <= level)
            value, parent = leaves[starts, level], parents[starts]
            parents = np.cumsum(fork <= level) - 1
            child = np.full((parent[-1] + 1, MOST_COUNTED + 3), -1, dtype=np.int32)
            child[parent, value + 1] = np.arange(len(starts))  # a margin on both sides stands for counts out of range
            begin = np.searchsorted(parent, np.arange(parent[-1] + 2))
            self.levels.append((value.astype(np.int64), begin, child))


def similar_leaves(looking: Trie, stored: Trie) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of leaves whose counts differ by at most one letter too many and one too few.

    Both tries are walked together, so that searches share the paths their
    words share, and depth first in blocks, which bounds the memory.
    """
    zero, free = np.zeros(1, dtype=np.int64), np.ones(1, dtype=bool)
    stack = [(0, zero, zero, free, free)]
    while stack:
        level, here, there, more, fewer = stack.pop()
        if level == len(looking.levels):
            yield here, there
            continue
        if len(here) > BLOCK_NODES:
            stack += [(level, *(x[at:at + BLOCK_NODES] for x in (here, there, more, fewer))) for at in range(0, len(here), BLOCK_NODES)]
            continue
        value, begin, _ = looking.levels[level]
        child = stored.levels[level][2]
        n = begin[here + 1] - begin[here]
        below, of = spread(begin[here], n), np.repeat(np.arange(len(here)), n)
        there, more, fewer, column = there[of], more[of], fewer[of], value[below] + 1
        found = []
        for step, may in ((0, None), (1, more), (-1, fewer)):
            to = child[there, column + step]
            at = np.flatnonzero(to >= 0 if may is None else (to >= 0) & may)
            found.append((below[at], to[at].astype(np.int64), more[at] & (step != 1), fewer[at] & (step != -1)))
        stack.append((level + 1, *map(np.concatenate, zip(*found, strict=True))))


def one_letter_apart(flat: np.ndarray, start: np.ndarray, length: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words ``a`` and ``b`` differ by exactly one inserted, deleted or replaced code point."""
    longer = np.maximum(length[a], length[b])
    shared = np.minimum(length[a], length[b])
    same = np.zeros(len(a), dtype=np.int64)
    alive, step = np.flatnonzero(shared > 0), 0
    while len(alive):
        alive = alive[flat[start[a[alive]] + step] == flat[start[b[alive]] + step]]
        step += 1
        same[alive] = step
        alive = alive[shared[alive] > step]
    # All after the first difference must agree, counted from the end.
    rest = longer - same - 1
    alive, step = np.flatnonzero((rest >= 0) & (longer - shared <= 1)), 1
    near = []
    while len(alive):
        done = rest[alive] < step
        near.append(alive[done])
        alive = alive[~done]
        alive = alive[flat[start[a[alive]] + length[a[alive]] - step] == flat[start[b[alive]] + length[b[alive]] - step]]
        step += 1
    result = np.zeros(len(a), dtype=bool)
    result[np.concatenate(near or [alive])] = True
    return result


def near_words(branch: pa.Table) -> pa.Table:
    """For each word of a branch or looking into it: how many words here are near, and the most frequent of them.

    Words at home in the branch look for each other, so such a pair counts in one order only.
    """
    branch = branch.sort_by("word").combine_chunks()
    words, n, home = branch["word"].combine_chunks(), branch["n"].to_numpy(), branch["home"].to_numpy()
    flat, length = code_points(words)
    start = np.cumsum(length) - length
    counts, stored = letter_counts(flat, length), np.flatnonzero(home)
    n_near, best = np.zeros(len(words), dtype=np.int64), np.full(len(words), -1, dtype=np.int64)
    if len(stored):
        # Places of the words by falling frequency, equal ones by code points: the smallest place is the best.
        place = np.empty(len(words), dtype=np.int64)
        by_place = np.lexsort((np.arange(len(words)), -n))
        place[by_place] = np.arange(len(words))
        best[:] = len(words)
        seekers, targets = Trie(counts), Trie(counts[stored])
        for here, there in similar_leaves(seekers, targets):
            pairs = np.cumsum(seekers.size[here] * targets.size[there])
            cuts = np.searchsorted(pairs, np.arange(BLOCK_PAIRS, pairs[-1] if len(pairs) else 0, BLOCK_PAIRS)) + 1
            for x, y in zip(np.split(here, cuts), np.split(there, cuts), strict=True):
                a = spread(seekers.first[x], seekers.size[x])
                sizes = np.repeat(targets.size[y], seekers.size[x])
                b = stored[targets.order[spread(np.repeat(targets.first[y], seekers.size[x]), sizes)]]
                a = seekers.order[np.repeat(a, sizes)]
                once = ~home[a] | (a < b)
                a, b = a[once], b[once]
                near = one_letter_apart(flat, start, length, a, b)
                a, b = a[near], b[near]
                for one, other in ((a, b), (b, a)):
                    n_near += np.bincount(one, minlength=len(words))
                    np.minimum.at(best, one, place[other])
    found = np.flatnonzero(n_near)
    form = by_place[best[found]] if len(found) else found
    return pa.table({"word": words.take(pa.array(found)), "n_near": n_near[found], "form": words.take(pa.array(form)), "form_n": n[form]})


def _branches(vocabulary: DataFrame) -> DataFrame:
    """Each word once for every branch of the trie that may hold a near word: ``branch, home, word, n``.

    The trie is cut at the level at which its largest branch is small enough.  A
    word visits its own branch and those within the budget that come after it.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = letter_counts(*code_points(batch.column("word")))[:, :BRANCH_LEVELS].astype(np.int64)
            path = counts @ (1 << BITS * np.arange(BRANCH_LEVELS)[::-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(path)], names=["word", "n", "path"])

    placed = materialize(vocabulary.select("word", "n").mapInArrow(place, "word string, n long, path long"))
    level = F.explode(F.sequence(F.lit(1), F.lit(BRANCH_LEVELS))).alias("level")
    sizes = placed.select("path", level).groupBy("level", F.expr(f"shiftright(path, {BITS} * ({BRANCH_LEVELS} - level))")).count()
    largest = dict(sizes.groupBy("level").agg(F.max("count")).collect())
    levels = next((k for k in range(1, BRANCH_LEVELS) if largest.get(k, 0) <= BRANCH_WORDS), BRANCH_LEVELS)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path = batch.column("path").to_numpy() >> BITS * (BRANCH_LEVELS - levels)
            for more in range(-1, levels):
                for fewer in range(-1, levels):
                    may = np.ones(len(path), dtype=bool)
                    to = path
                    if more >= 0:
                        may, to = may & (path >> BITS * more & MOST_COUNTED < MOST_COUNTED), to + (1 << BITS * more)
                    if fewer >= 0:
                        may, to = may & (path >> BITS * fewer & MOST_COUNTED > 0), to - (1 << BITS * fewer)
                    at = np.flatnonzero(may & (to > path)) if more != fewer else np.arange(len(path) if more < 0 else 0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(to[at]), pa.array(np.full(len(at), more == fewer)), *(batch.column(c).take(pa.array(at)) for c in ("word", "n"))],
                        names=["branch", "home", "word", "n"])

    return placed.mapInArrow(visit, "branch long, home boolean, word string, n long")


def group_spellings(words: DataFrame, least_letters: int = 7, least_n: int = 2, times: int = 10) -> DataFrame:
    """Each distinct word of ``words(word)`` with the far more frequent word it may be a misspelling of.

    ``words`` has one row per occurrence; words with fewer letters or occurrences than given are ignored, as
    are NULLs.  Two words are near if they differ by one inserted, deleted or replaced code point.  A
    row holds ``word, form, root, n, n_near, form_n``: its number of occurrences and of near words, and its most
    frequent near word (of equal ones the first in code-point order) with its occurrences, if these are at
    least ``times`` its own, else NULL.  ``root`` is where forms lead from word to word, the
    word itself without one.  An empty table gives no rows; other columns are ignored.
    """
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = materialize(counted.where(F.col("n") >= least_n))
    found = _branches(vocabulary).groupBy("branch").applyInArrow(near_words, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    is_form = -F.col("best.n") >= times * F.col("n")
    grouped = materialize(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")))

    # Every step to a form multiplies occurrences, so chains are short; each join doubles how far a word sees.
    most = grouped.agg(F.max("n")).first()[0] or 1
    steps = materialize(grouped.where("form is not null").select("word", F.col("form").alias("root")))
    for _ in range(ceil(log2(max(1.0, log10(most) / log10(times))))):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return grouped.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
