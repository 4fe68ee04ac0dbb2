"""Near-duplicates of vectors and texts against plain all-pairs searches over small made-up rows."""

from __future__ import annotations

import numpy as np

from gridledger.llm import embeddings, simhash
from gridledger.llm.components import connected_components


def smallest_reachable(ids, linked):
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_components_of_a_long_chain_and_a_pair(spark):
    links = [(i, i + 1) for i in range(40)] + [(90, 91), (91, 90), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 91: 90}


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 16))
    rows = [(i, [float(x) for x in (c + 0.02 * rng.standard_normal(16))], i % 2) for i, c in enumerate(np.repeat(centres, 6, axis=0))]
    rows += [(900, rows[0][1], 0), (901, [0.0] * 16, 0), (902, None, 0), (903, [float("nan")] * 16, 0), (904, rows[0][1], None),
             (905, [1.0, None], 0), (906, [], 1), (907, [2.0, 0.0], 0), (908, [4.0, 0.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embeddings.near_duplicates(frame.selectExpr("*", "1 as links", "2 as component")).collect()}
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows
              if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    labels = {i: label for i, _, label in rows}
    linked = [(a, b) for a in usable for b in usable if a < b and labels[a] == labels[b]
              and len(usable[a]) == len(usable[b]) and usable[a] @ usable[b] >= 0.98]
    group = smallest_reachable(labels, linked)
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in found.items()} == {
        i: (sum(i in pair for pair in linked), group[i], group[i] == i) for i in labels}
    assert len(linked) > 100


def test_no_link_is_lost_between_cells(spark, monkeypatch):
    # Vectors with three dominant directions differ along those that tell codewords apart, and small tiles make many cells.
    monkeypatch.setattr(embeddings, "TILE_ROWS", 4)
    rng = np.random.default_rng(11)
    vectors = np.repeat(rng.standard_normal((400, 32)) * np.r_[np.ones(3), np.full(29, 0.01)], 2, axis=0)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    aside = rng.standard_normal((400, 32)) * np.r_[np.ones(3), np.zeros(29)]
    aside -= (aside * vectors[::2]).sum(axis=1, keepdims=True) * vectors[::2]
    vectors[1::2] = 0.9801 * vectors[::2] + np.sqrt(1 - 0.9801**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    for some in (vectors, vectors[:24]):
        frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(some)], "vec_id long, embedding array<double>, label int")
        unit = some / np.linalg.norm(some, axis=1, keepdims=True)
        links = (unit @ unit.T >= 0.98).sum(axis=1) - 1
        assert {r.vec_id: r.n_links for r in embeddings.near_duplicates(frame).collect()} == dict(enumerate(links))


def test_vectors_without_an_id(spark):
    rows = [(None, [1.0, 0.0], 1), (7, [1.0, 0.01], 1), (None, [0.0, 1.0], 1), (None, [0.0, 1.0], 1), (3, None, 1), (None, None, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "'x' as rep", "1 as component")
    found = sorted(map(tuple, embeddings.near_duplicates(frame).collect()), key=str)
    assert found == sorted([(None, 1, 7, False), (7, 1, 7, True), *[(None, 1, None, True)] * 2, (3, 0, 3, True), (None, 0, None, True)], key=str)
    assert embeddings.near_duplicates(frame.limit(0)).count() == 0


def test_fingerprint_by_hand():
    from xxhash import xxh64_intdigest

    hashes = [xxh64_intdigest(s.encode(), 42) for s in ("a b c", "b c d", "c d é")]
    bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash.fingerprint(" A b\tC d é\n", 3) % 2**64 == bits
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0
    assert simhash.fingerprint("Two words", 3) % 2**64 == xxh64_intdigest(b"two words", 42)


def test_links_match_all_pairs_at_every_distance(spark):
    rng = np.random.default_rng(3)
    prints = {0}
    for base in rng.integers(0, 2**63, 30):
        for flips in range(6):
            prints.add(int(base) ^ sum({1 << int(b) for b in rng.integers(0, 63, flips)}))
        prints.add(int(base) ^ 0b111)  # all differing bits in one block
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for distance in (0, 2, 3):
        links = [(r.a, r.b) for r in simhash.near_links(frame, distance).collect()]
        close = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= distance]
        assert smallest_reachable(prints, links) == smallest_reachable(prints, close)
        assert all((a ^ b).bit_count() <= distance for a, b in links)


def test_near_duplicate_texts(spark):
    rows = [(5, "one two three four"), (3, "One two three  four"), (9, None), (8, ""), (4, "something else entirely here"), (5, "one two three four")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as component", "'x' as fingerprint")
    found = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(frame).collect())
    assert found == [(3, 3), (4, 4), (5, 3), (5, 3), (8, 8), (9, 8)]
    assert simhash.near_duplicates(frame.limit(0)).count() == 0
