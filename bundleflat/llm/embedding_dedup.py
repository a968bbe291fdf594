"""Near-duplicate vectors by a pigeonhole join over subspaces.

Unit vectors with cosine ``c`` are ``sqrt(2 - 2c)`` apart.  Rotated vectors are cut into blocks
of few dimensions, and two vectors within that distance must be near each other in at least one
block: within the block's share of the squared distance.  Each block is joined on that range,
and the union of its candidates is checked with the exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundleflat.llm.near_pairs import group_links, tile_groups, unite, whole_tiles
from bundleflat.session import cut_lineage

COSINE = 0.98
BLOCK_DIMENSIONS = 8
# Vectors of one label that a task compares with as many others at a time.
TILE_ROWS = 4_000
ROWS_AT_ONCE = 256


def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation, which spreads the vectors' differences evenly over all blocks."""
    q, r = np.linalg.qr(np.random.default_rng(11).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def near_pairs(a: np.ndarray, b: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions ``(i, j)`` in unit vectors ``a`` and ``b`` with a cosine of at least ``cosine``."""
    dimensions = a.shape[1]
    turn = rotation(dimensions)
    ra, rb = a @ turn, b @ turn
    slack = 1e-9  # for rounding in the range tests; the exact test follows
    blocks = []
    for start in range(0, dimensions, BLOCK_DIMENSIONS):
        pa_, pb = ra[:, start : start + BLOCK_DIMENSIONS], rb[:, start : start + BLOCK_DIMENSIONS]
        budget = 2 * (1 - cosine) * pa_.shape[1] / dimensions + slack
        order_a, order_b = np.argsort(pa_[:, 0]), np.argsort(pb[:, 0])
        blocks.append((budget, order_a, pa_[order_a], order_b, pb[order_b]))
    seen = np.zeros((len(a), len(b)), bool)
    for budget, order_a, xa, order_b, xb in blocks:
        reach, norm_b = budget**0.5, (xb**2).sum(axis=1)
        for start in range(0, len(a), ROWS_AT_ONCE):
            rows = xa[start : start + ROWS_AT_ONCE]
            # Only rows whose first coordinate is in reach can be in the range.
            low = np.searchsorted(xb[:, 0], rows[0, 0] - reach)
            high = np.searchsorted(xb[:, 0], rows[-1, 0] + reach, "right")
            squared = (rows**2).sum(axis=1)[:, None] + norm_b[low:high] - 2 * rows @ xb[low:high].T
            i, j = np.nonzero(squared <= budget)
            seen[order_a[start + i], order_b[low + j]] = True
    for start in range(0, len(a), ROWS_AT_ONCE):
        i, j = np.nonzero(seen[start : start + ROWS_AT_ONCE])
        for k in range(0, len(i), 1 << 16):
            x, y = i[k : k + (1 << 16)] + start, j[k : k + (1 << 16)]
            exact = np.einsum("ij,ij->i", a[x], b[y]) >= cosine
            if exact.any():
                yield x[exact], y[exact]


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every vector.

    Vectors are compared within equal labels only.  A null label, and a vector that is null,
    empty, zero or holds a null or non-finite component, links with nothing; so do vectors of
    different lengths.  Equal vectors are compared once and each counts as a link of the others.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & whole & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    distinct = cut_lineage(
        rows.where(usable)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")),
        "distinct-vectors",
    )
    keyed = distinct.select(
        F.struct("label", F.size("embedding").alias("n")).alias("comparable"), "id", "copies", "embedding"
    )
    tiles = tile_groups(keyed, "comparable", "id", TILE_ROWS).repartition("tile").sortWithinPartitions("tile", "part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tiles(batches):
            tile = table["tile"].to_numpy()
            starts = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1]])
            for start, end in zip(starts, [*starts[1:], len(tile)]):
                yield compare_tile(table.slice(start, end - start))

    def compare_tile(table: pa.Table) -> pa.RecordBatch:
        ids, copies, part = (table[c].to_numpy() for c in ("id", "copies", "part"))
        x = np.stack(table["embedding"].to_numpy())
        x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        everyone, label, links = np.arange(len(ids)), np.arange(len(ids)), np.zeros(len(ids), np.int64)
        within = table["within"][0].as_py()
        # Where two parts meet, pairs within a part are left to the tile that holds only that part.
        left, right = (everyone, everyone) if within else (np.flatnonzero(part == side) for side in (part[0], part[-1]))
        if not within and part[0] == part[-1]:  # the other part is empty
            right = right[:0]
        for i, j in near_pairs(x[left], x[right], cosine):
            i, j = left[i], right[j]
            if within:
                i, j = i[i < j], j[i < j]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            label = unite(label, i, j)
        linked = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[linked]), pa.array(ids[label[linked]]), pa.array(links[linked])], ["src", "dst", "n"]
        )

    found = cut_lineage(tiles.mapInArrow(compare, "src bigint, dst bigint, n bigint"), "vector-links")
    groups = group_links(found.where("src <> dst").select("src", "dst"))
    counts = found.groupBy(F.col("src").alias("id")).agg(F.sum("n").alias("n"))
    known = (
        distinct.join(counts, "id", "left")
        .join(groups, "id", "left")
        .select(
            "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
