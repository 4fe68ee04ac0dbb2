"""Near-duplicate texts by SimHash, found by meeting in the middle of the Hamming ball.

Two fingerprints that differ in at most ``r`` bits share a variant that lies
within ``r / 2`` bits of both.  Every distinct fingerprint therefore emits all
its variants within half the radius, the variants are shuffled, and only
fingerprints that collide on one are compared.  An odd ``r`` leaves one bit
over: the variants are then emitted once per 16-bit block with that block
erased.  Erasing the block of any differing bit leaves at most ``r - 1``
differences, so one of these views always brings the pair together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridledger.llm.components import connected_components
from gridledger.session import materialize

BITS = 64
ERASED_BLOCK = 16
HASH_SEED = 42
# Shingles hashed, and fingerprints expanded, at a time: bounds memory for texts and partitions of any size.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit integer.

    ASCII letters are lower-cased and words end at ASCII white space.  A text
    shorter than a shingle counts as one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, CHUNK):
        stop = min(start + CHUNK, n)
        hashes = np.fromiter((xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
                              for i in range(start, stop)), dtype="<u8", count=stop - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row of ``docs``; a NULL text has no words."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def variant_masks(max_distance: int) -> list[tuple[int, np.ndarray]]:
    """``(kept bits, flips)`` pairs: two fingerprints within ``max_distance`` bits share a variant under one pair."""
    everything = (1 << BITS) - 1
    blocks = range(0, BITS, ERASED_BLOCK) if max_distance % 2 else [None]
    masks = []
    for block in blocks:
        erased = 0 if block is None else ((1 << ERASED_BLOCK) - 1) << block
        free = [1 << b for b in range(BITS) if not erased >> b & 1]
        flips = [sum(c) for k in range(max_distance // 2 + 1) for c in combinations(free, k)]
        masks.append((everything ^ erased, np.array(flips, dtype=np.uint64)))
    return masks


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``max_distance`` bits of each other.

    Colliding fingerprints are compared exactly, and of each collision only a
    spanning forest is returned: enough to reach every member, never all pairs.
    """
    masks = variant_masks(max_distance)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(1, CHUNK // len(masks[0][1]))
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for start in range(0, len(values), rows):
                part = values[start:start + rows]
                for kept, flips in masks:
                    variants = ((part & np.uint64(kept))[:, None] ^ flips).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(variants.view(np.int64)), pa.array(np.repeat(part, len(flips)).view(np.int64))],
                        names=["variant", "fingerprint"])

    def collide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for variants, values in _whole_groups(batches):
            pairs = _link_collisions(variants, values.view(np.uint64), max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].view(np.int64)), pa.array(pairs[:, 1].view(np.int64))],
                                             names=["a", "b"])

    variants = prints.select("fingerprint").distinct().mapInArrow(expand, "variant long, fingerprint long")
    return (variants.repartition("variant").sortWithinPartitions("variant")
            .mapInArrow(collide, "a long, b long").distinct())


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted ``(key, value)`` columns cut so that no key spans two pieces."""
    keys, values = [], []
    for batch in batches:
        key, value = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if not len(key):
            continue
        cut = int(np.searchsorted(key, key[-1]))
        if cut or (keys and keys[-1][-1] != key[0]):
            yield np.concatenate([*keys, key[:cut]]), np.concatenate([*values, value[:cut]])
            keys, values = [], []
        keys.append(key[cut:])
        values.append(value[cut:])
    if keys:
        yield np.concatenate(keys), np.concatenate(values)


def _link_collisions(keys: np.ndarray, values: np.ndarray, max_distance: int) -> np.ndarray:
    """Distinct links among values of equal key, each group connected as far as its distances allow."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, dtype=np.int64)
    sizes = np.diff(np.r_[starts, len(keys)])
    two = starts[sizes == 2]
    close = np.bitwise_count(values[two] ^ values[two + 1]) <= max_distance
    found = [np.column_stack([values[two], values[two + 1]])[close]]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
        found.append(_spanning_forest(np.unique(values[start:start + size]), max_distance))
    pairs = np.sort(np.concatenate(found), axis=1)
    return np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)


def _spanning_forest(values: np.ndarray, max_distance: int) -> np.ndarray:
    """Breadth-first links between values, each compared only with those not reached yet."""
    links = []
    while len(values):
        frontier, values = [values[0]], values[1:]
        while frontier and len(values):
            node = frontier.pop()
            near = np.bitwise_count(values ^ node) <= max_distance
            if near.any():
                reached, values = values[near], values[~near]
                links.append(np.column_stack([np.full(len(reached), node), reached]))
                frontier.extend(reached)
    return np.concatenate(links) if links else np.zeros((0, 2), dtype=np.uint64)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints that
    differ in at most ``max_distance`` bits.  Equal texts, repeated rows and all
    texts without words (NULL, empty, white space) share a fingerprint and so a
    component.  An empty table gives no rows; other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(near_links(prints, max_distance))
    placed = (classes.join(components, classes.fingerprint == components.node, "left")
              .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (prints.join(placed.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))
