"""Near-duplicate embeddings over an inverted multi-index.

Unit vectors are cut into halves and each half gets its own small codebook;
the pairs of nearest codewords form a product grid of cells.  A vector is
stored in one cell and looks for partners in every cell that could hold one:
unit vectors with a cosine of at least t are no further apart than the root of
2 - 2t.  A cosine in double precision verifies every candidate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.components import connected_components
from gridledger.session import materialize

# Vectors the codebooks are fitted on, taken by the order of a hash; the bound of what the driver reads.
SAMPLE_ROWS = 20_000
# Most codewords of a half.  Smaller tables get fewer, as a cell pays off only once it fills a tile.
CODEWORDS = 32
# Vectors of one side compared at a time; larger cells are cut into tiles of this many rows a side.
TILE_ROWS = 4_096
# Codewords closer than this have no plane between them that double precision could place.
LEAST_APART = 1e-4


class ProductGrid(NamedTuple):
    """Codewords of both halves, and the squared distance up to which cells are visited."""

    first: np.ndarray
    second: np.ndarray
    reach: float


def unit_rows(column: pa.ListArray) -> np.ndarray:
    """Vectors of equal length as rows of length one, scaled first so that squares can't overflow."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def halves(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = rows.shape[1] // 2
    return rows[:, :middle], rows[:, middle:]


def fit_codebook(rows: np.ndarray, codewords: int, passes: int = 12) -> np.ndarray:
    """Centres of a k-means over ``rows``, started from rows spread evenly over the sample."""
    centres = rows[np.linspace(0, len(rows) - 1, min(codewords, len(rows))).astype(int)]
    for _ in range(passes):
        nearest = _squared_distances(rows, centres).argmin(axis=1)
        centres = np.stack([rows[nearest == k].mean(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
    return np.unique(centres, axis=0)


def _squared_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * rows @ centres.T


def cell_bounds(rows: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest codeword of each row, and the least squared distance from the row to any point of each codeword's region.

    A region lies behind the plane halfway between its codeword and every
    other one; the furthest of these planes bounds the distance.
    """
    to_centres = _squared_distances(rows, centres)
    between = np.sqrt(np.maximum(_squared_distances(centres, centres), 0))
    bound = np.zeros_like(to_centres)
    for other in range(len(centres)):
        apart = between[:, other] > LEAST_APART
        plane = (to_centres[:, apart] - to_centres[:, [other]]) / (2 * between[apart, other])
        bound[:, apart] = np.maximum(bound[:, apart], plane)
    return to_centres.argmin(axis=1), bound**2


def cells_to_visit(rows: np.ndarray, grid: ProductGrid) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, cell, is home)`` of the cells each row has to visit.

    Both halves' codewords are ranked by bound, and each row walks the product
    grid outwards from its home cell: for each first codeword as many second
    ones as keep the sum of both bounds within the grid's reach.  Of two cells
    that would visit each other only the lower one does, so that a pair of
    vectors meets once.
    """
    (first, near), (second, far) = (cell_bounds(h, b) for h, b in zip(halves(rows), grid[:2], strict=True))
    rank_first, rank_second = near.argsort(axis=1, kind="stable"), far.argsort(axis=1, kind="stable")
    near, far = np.take_along_axis(near, rank_first, 1), np.take_along_axis(far, rank_second, 1)
    row, a, b = [], [], []
    for i in range(near.shape[1]):
        open_rows = np.flatnonzero(near[:, i] <= grid.reach)
        if not len(open_rows):
            break
        r, j = np.nonzero(near[open_rows, i][:, None] + far[open_rows] <= grid.reach)
        row.append(open_rows[r])
        a.append(rank_first[open_rows[r], i])
        b.append(rank_second[open_rows[r], j])
    row, a, b = (np.concatenate(x) for x in (row, a, b))
    cell, home = a * far.shape[1] + b, (first * far.shape[1] + second)[row]
    onward = cell >= home
    return row[onward], cell[onward], (cell == home)[onward]


def fit_grid(rows: np.ndarray, threshold: float, codewords: int) -> ProductGrid:
    """Codebooks of unit ``rows``, with the squared distance that no partner exceeds."""
    return ProductGrid(*(fit_codebook(h, codewords) for h in halves(rows)), reach=2 - 2 * threshold + 1e-6)


def fit_grids(vectors: DataFrame, threshold: float, codewords: int, sample_rows: int) -> dict[int, ProductGrid]:
    """A product grid for each vector length found in a bounded sample of ``vectors``."""
    sample = vectors.orderBy(F.xxhash64("vector"), "label").limit(sample_rows).select("vector").toArrow().column(0).combine_chunks()
    lengths = np.asarray(pa.compute.list_value_length(sample))
    per_label = vectors.groupBy("label", F.size("vector").alias("length")).count()
    largest = dict(per_label.where(F.col("length").isin(np.unique(lengths).tolist())).groupBy("length").agg(F.max("count")).collect())
    return {n: fit_grid(unit_rows(sample.filter(pa.array(lengths == n))), threshold, min(codewords, math.ceil(math.sqrt(rows / TILE_ROWS))))
            for n, rows in largest.items()}


def link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Links of one tile: each linked vector with its number of partners here and the smallest id of its group here."""
    stored, looking = tile.filter(tile["stored"]), tile.filter(pa.compute.invert(tile["stored"]))
    rows, seekers = stored["rep"].to_numpy(), looking["rep"].to_numpy()
    if not len(rows) or not len(seekers):
        return pa.table({"rep": rows[:0], "links": np.zeros(0, dtype=np.int64), "hub": rows[:0]})
    near = unit_rows(looking["vector"].combine_chunks()) @ unit_rows(stored["vector"].combine_chunks()).T >= threshold
    # Vectors of the same home cell are on both sides: each pair counts in one order only.
    near &= ~looking["home"].to_numpy()[:, None] | (seekers[:, None] < rows)
    ids, at = np.unique(np.concatenate([rows, seekers]), return_inverse=True)
    of_row, of_seeker = at[:len(rows)], at[len(rows):]
    group, links = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)
    np.add.at(links, of_seeker, near @ stored["copies"].to_numpy())
    np.add.at(links, of_row, looking["copies"].to_numpy() @ near)
    for k in np.flatnonzero(near.any(axis=1)):
        members = np.unique(group[np.r_[of_seeker[k], of_row[near[k]]]])
        if len(members) > 1:
            group[np.isin(group, members)] = members[0]
    linked = links > 0
    return pa.table({"rep": ids[linked], "links": links[linked], "hub": ids[group[linked]]})


def near_duplicates(embeddings: DataFrame, threshold: float = 0.98, codewords: int = CODEWORDS,
                    sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per row of ``embeddings(vec_id, embedding, label)``: ``vec_id, n_links, component_id, kept``.

    Vectors link when their labels are equal and their cosine is at least
    ``threshold``.  ``n_links`` counts the other rows a row is linked with
    (copies of a vector are linked with each other), ``component_id`` is the
    smallest ``vec_id`` reachable over links and ``kept`` marks that row.  A
    row whose label is NULL or whose vector is NULL, empty, zero or holds a
    NULL or non-finite component has no links.  Vectors of different length
    never link.  Rows without a ``vec_id`` link like all others but name no component: theirs is NULL, and
    they are kept, if no linked row has an id.  An empty table gives no rows; other columns are ignored.
    """
    rows = embeddings.select("vec_id", "label", F.col("embedding").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    classes = materialize(rows.where(usable).groupBy("label", "vector")
                          .agg(F.min("vec_id").alias("smallest"), F.count(F.lit(1)).alias("copies"))
                          .withColumn("rep", F.monotonically_increasing_id()))
    grids = fit_grids(classes, threshold, codewords, sample_rows)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pa.compute.list_value_length(batch.column("vector")).to_numpy()
            for n in np.unique(lengths):
                part = batch.filter(pa.array(lengths == n))
                unit = unit_rows(part.column("vector"))
                # A length that the sample lacks has a single cell.
                grid = grids.get(int(n)) or ProductGrid(*(h[:1] for h in halves(unit * 0)), reach=0.0)
                row, cell, home = cells_to_visit(unit, grid)
                for stored in (True, False):
                    at = np.flatnonzero(home) if stored else np.arange(len(row))
                    yield pa.RecordBatch.from_arrays(
                        [*part.take(pa.array(row[at])).columns, pa.array(np.full(len(at), n, dtype=np.int32)),
                         pa.array(cell[at].astype(np.int32)), pa.array(np.full(len(at), stored)), pa.array(home[at])],
                        names=[*part.schema.names, "length", "cell", "stored", "home"])

    kind = embeddings.schema["embedding"].dataType.simpleString()
    label = embeddings.schema["label"].dataType.simpleString()
    placed = materialize(classes.select("label", "vector", "rep", "copies").mapInArrow(
        place, f"label {label}, vector {kind}, rep long, copies long, length int, cell int, stored boolean, home boolean"))
    found = materialize(_tiles(placed).groupBy("label", "length", "cell", "stored_tile", "looking_tile")
                        .applyInArrow(lambda tile: link_tile(tile, threshold), "rep long, links long, hub long"))
    partners = found.groupBy("rep").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("rep").alias("a"), F.col("hub").alias("b")))
    grouped = (classes.join(partners, "rep", "left").join(components.withColumnRenamed("node", "rep"), "rep", "left")
               .withColumn("component", F.coalesce("component", "rep")))
    smallest = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    answers = grouped.join(smallest, "component").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id", F.lit(True).alias("usable"))
    joined = rows.join(answers, ["label", "vector"], "left")
    component = F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("vec_id"))
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def _tiles(placed: DataFrame) -> DataFrame:
    """Each stored and looking row of a cell, dealt to tiles of bounded size that cover every pair of the two once."""
    cell = ["label", "length", "cell"]
    sizes = placed.groupBy(*cell).agg(
        F.ceil(F.count_if("stored") / TILE_ROWS).alias("stored_tiles"),
        F.ceil(F.count_if(~F.col("stored")) / TILE_ROWS).alias("looking_tiles"))
    own = lambda tiles: F.array(F.pmod(F.xxhash64("rep"), F.greatest(tiles, F.lit(1))))
    every = lambda tiles: F.sequence(F.lit(0).cast("long"), F.greatest(tiles, F.lit(1)) - 1)
    return (placed.join(sizes, cell)
            .withColumn("stored_tile", F.explode(F.when(F.col("stored"), own(F.col("stored_tiles"))).otherwise(every(F.col("stored_tiles")))))
            .withColumn("looking_tile", F.explode(F.when(F.col("stored"), every(F.col("looking_tiles"))).otherwise(own(F.col("looking_tiles"))))))
