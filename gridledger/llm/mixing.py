"""Mixing sources to target weights by blocks of words.

Each source's documents are laid end to end and cut into blocks of equal
length.  A source's target becomes a number of slots, which are dealt over
the output shards by independent draws, so that its counts per shard are
multinomial while its total stays on target.  The slots of a source walk through its blocks
in the order of a pseudorandom permutation, pass after pass, and blocks are then
joined to slots by index.  Nothing is sorted and no state is kept: the same
seed gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_WORDS = 128
# Blocks of an output shard, on average.
SHARD_BLOCKS = 4_096
# Parts that each source's documents are dealt to for running totals, and slots made from one row at a time.
PARTS, SLOTS_A_ROW = 1_024, 1_024
SHUFFLE_ROUNDS = 16
WORD = r"[^ \t-\r]+"


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size`` with ``size`` in words; a NULL text has none."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_passes: float) -> DataFrame:
    """``source, source_size, target`` in words for each source of ``sizes``; NULL is a source as well.

    Sources take ``weights`` in turn, by code point with NULL last, and split
    ``share`` times all words accordingly.  No target exceeds ``most_passes``
    times its source; what is cut off goes to the others by weight.  The window
    over all sources sees one row for each of them.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn % len(weights)))
    most = F.col("source_size") * F.lit(float(most_passes))
    # In the order in which sources fill up, the level is what one unit of weight gets if all before are full:
    # it rises as long as the next source fills up too, so the highest level is the one that holds.
    order = Window.orderBy(most / F.col("weight"), F.col("source"))
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    budget = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = (budget - F.coalesce(F.sum(most).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (weighed.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
            .select("source", "source_size", F.least(most, F.col("weight") * F.col("level")).alias("target")))


def permuted(index: Column, size: Column, salt: Column) -> Column:
    """Where a pseudorandom permutation of ``0 .. size - 1`` sends ``index``.

    Each round pairs the numbers up around a random centre and swaps the pairs
    that a hash of their larger member picks, which is its own inverse.
    """
    def swap(x: Column, r: Column) -> Column:
        partner = F.pmod(F.xxhash64(r, salt) % size - x, size)
        return F.when(F.xxhash64(F.greatest(x, partner), r, salt) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("long"), swap)


def mix(sizes: DataFrame, targets: DataFrame, most_passes: int, seed: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix, as runs of words: ``shard, place, pass, doc_id, first_word, n_words``.

    ``sizes`` holds ``doc_id, source, size`` and ``targets`` the words wanted of
    each source.  ``place`` orders the blocks of a shard, ``pass`` counts how
    often the source was gone through before, and ``first_word`` counts from 0.
    A repeated ``doc_id`` is one document; one without words or without an id is never taken, so
    rows that may lack an id need another key in its place, such as a struct.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("key")
    plan = (targets.where("target > 0").select(key, "target", "source_size", F.ceil(F.col("source_size") / block_words).alias("n_blocks"))
            .withColumn("n_slots", F.least(F.round(F.col("target") / F.col("source_size") * F.col("n_blocks")).cast("long"),
                                           F.col("n_blocks") * most_passes))
            .withColumn("shards", F.ceil(F.sum("n_slots").over(Window.partitionBy()) / SHARD_BLOCKS)).where("n_slots > 0"))

    runs = plan.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n_slots") - 1) / SLOTS_A_ROW))))
    last = F.least(F.col("n_slots"), (F.col("run") + 1) * SLOTS_A_ROW) - 1
    # A few rows become very many here, so they are dealt to a fixed number of tasks.
    tasks = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = runs.repartition(tasks, "key", "run").withColumn("slot", F.explode(F.sequence(F.col("run") * SLOTS_A_ROW, last)))
    slots = (slots.withColumn("pass", F.floor(F.col("slot") / F.col("n_blocks")))
             .withColumn("salt", F.xxhash64(F.lit(seed), "key", "pass")))
    slots = slots.select(
        "key", "pass", permuted(F.col("slot") % F.col("n_blocks"), F.col("n_blocks"), F.col("salt")).alias("block"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), "key", "slot"), F.col("shards")).alias("shard"),
        F.xxhash64(F.lit(seed), F.lit("place"), "key", "slot").alias("place"))

    # Running totals in two steps: no window ever holds a whole source.
    docs = (sizes.where("size > 0 and doc_id is not null").groupBy("doc_id").agg(F.max(F.struct(key, "size")).alias("d"))
            .select("doc_id", "d.key", "d.size", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part")))
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = docs.groupBy("key", "part").agg(F.sum("size").alias("words")).select(
        "key", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("key", "part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    laid = docs.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0))).join(parts, ["key", "part"]) \
        .withColumn("start", F.col("start") + F.col("offset"))
    end = F.col("start") + F.col("size")
    pieces = laid.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))))
    first = F.greatest(F.col("start"), F.col("block") * block_words)
    pieces = pieces.select("key", "block", "doc_id", (first - F.col("start")).alias("first_word"),
                           (F.least(end, (F.col("block") + 1) * block_words) - first).alias("n_words"))
    # Both sides grow with the corpus but compress so well that Spark would broadcast one.
    return slots.join(pieces.hint("merge"), ["key", "block"]).select("shard", "place", "pass", "doc_id", "first_word", "n_words")


def mixed_documents(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs`` once for each pass that took words of them, with ``text`` cut to those words.

    White space stays with the words around it, so a document taken whole keeps
    its text.  ``n_chars`` follows the text; all other columns are unchanged.
    """
    taken = (mixed.groupBy("doc_id", "pass").agg(F.array_sort(F.collect_list(F.struct("first_word", "n_words"))).alias("runs"))
             .select(F.col("doc_id").alias("taken_id"), "runs"))
    joined = docs.join(taken.hint("merge"), docs.doc_id == taken.taken_id).select(*[docs[c] for c in docs.columns], taken.runs.alias("__runs"))
    words = F.regexp_extract_all("text", F.lit(rf"[ \t-\r]*{WORD}(?:[ \t-\r]+$)?"), F.lit(0))
    split = joined.withColumn("__words", words)
    chosen = F.aggregate("__runs", F.lit(0).cast("long"), lambda n, r: n + r["n_words"])
    parts = F.transform("__runs", lambda r: F.slice("__words", (r["first_word"] + 1).cast("int"), r["n_words"].cast("int")))
    text = F.when(chosen == F.size("__words"), F.col("text")).otherwise(F.array_join(F.flatten(parts), ""))
    cut = split.withColumn("text", text).drop("__runs", "__words")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut
