"""Shared steps of the near-duplicate operators: splitting large groups, and grouping links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundleflat.operators.identity import connected_components
from bundleflat.session import broadcast_if_small


def tile_groups(rows: DataFrame, group: str, spread_by: str, limit: int) -> DataFrame:
    """``rows`` with a ``tile`` in place of ``group``, so that no tile holds over about twice ``limit`` rows.

    A group within the limit is one tile.  A larger one is cut into parts, and every two parts
    meet in a tile of their own, so each pair of the group's rows still meets.  ``within`` marks
    the tile of a single part; in the others ``part`` tells the two sides apart.
    """
    parts = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > limit)
    parts = parts.select(group, F.ceil(F.col("_n") / limit).cast("int").alias("_parts"))
    tiled = rows.join(broadcast_if_small(parts), group, "left").fillna({"_parts": 1})
    tiled = tiled.withColumn("part", F.pmod(F.xxhash64(spread_by), F.col("_parts")).cast("int"))
    tiled = tiled.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    tile = F.xxhash64(group, F.least("part", "_other"), F.greatest("part", "_other"))
    tiled = tiled.withColumns({"tile": tile, "within": F.col("part") == F.col("_other")})
    return tiled.drop(group, "_parts", "_other")


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join Arrow batches sorted by their ``tile`` column into tables that cut no tile."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        tiles = batch.column("tile").to_numpy()
        last = int(np.searchsorted(tiles, tiles[-1]))
        if last or (held and held[-1].column("tile")[-1].as_py() != tiles[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def unite(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Give linked positions one label, the smallest; ``label`` maps each position to its group's first."""
    while True:
        a, b = label[i], label[j]
        apart = a != b
        if not apart.any():
            return label
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]


def group_links(links: DataFrame) -> DataFrame:
    """``id, component``: the smallest id reachable from each id that ``links`` (``src, dst``) names."""
    both = links.unionAll(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    return connected_components(both.select(F.col("src").alias("id")).distinct(), both)
