"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits, each the majority vote of that bit over the hashes of the text's word
shingles.  Two documents are linked when their fingerprints differ in few bits.  Fingerprints
are cut into blocks of bits: two that differ in at most ``distance`` bits agree on all but that
many blocks, so they meet in the shard of the blocks they share.  Each shard is searched with a
BK-tree, whose children hang on edges labelled with their distance to the parent; a search
follows only edges within the radius of its own distance.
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

from bundleflat.llm.near_pairs import group_links, tile_groups, unite, whole_tiles
from bundleflat.session import broadcast_if_small, cut_lineage

SHINGLE_WORDS = 4
DISTANCE = 4
# Blocks a fingerprint is cut into.  More blocks make smaller shards but more copies of each
# fingerprint: 6 suit up to some 10 million distinct texts, 7 or 8 larger corpora.
BLOCKS = 6
SHARD_ROWS = 20_000
SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text; 0 for a text without words.

    Words are what stands between ASCII white space, with A-Z in lower case.  A text of fewer
    words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else iter([b" ".join(words)])
    total = max(1, len(words) - shingle + 1)
    votes = np.zeros(64, np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        n = min(HASHES_AT_ONCE, total - start)
        hashes = np.fromiter((xxh64_intdigest(g, SEED) for _, g in zip(range(n), grams)), "<u8", n)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > total, bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` of every document, the 64 bits as a signed number."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


class BKForest:
    """A BK-tree for every group of codes, stored as sorted arrays and searched many codes at a time."""

    def __init__(self, group: np.ndarray, code: np.ndarray) -> None:
        """``group`` must be sorted; the first code of each group is its tree's root."""
        self.code = code
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        self.root = np.repeat(first, np.diff(np.r_[first, len(code)]))
        waiting = np.setdiff1d(np.arange(len(code)), first, assume_unique=True)
        at, edges, children = self.root[waiting], [], []
        while len(waiting):
            edge = at * 65 + np.bitwise_count(code[waiting] ^ code[at])
            # Of the codes that ask for the same edge one becomes the child, the others go below it.
            taken, chosen, asks = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(taken)
            children.append(waiting[chosen])
            rest = np.ones(len(waiting), bool)
            rest[chosen] = False
            at, waiting = waiting[chosen][asks][rest], waiting[rest]
        edge, child = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (edges, children))
        order = np.argsort(edge)
        self.edge, self.child = edge[order], child[order]

    def near(self, radius: int, at_once: int = 1 << 15) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions, the larger first, whose codes differ in at most ``radius`` bits."""
        everyone = np.arange(len(self.code))
        todo = [(everyone, self.root)]
        while todo:
            query, node = todo.pop()
            if len(query) > at_once:
                todo += [(query[k : k + at_once], node[k : k + at_once]) for k in range(0, len(query), at_once)]
                continue
            distance = np.bitwise_count(self.code[query] ^ self.code[node]).astype(np.int64)
            hit = (distance <= radius) & (node < query)
            if hit.any():
                yield query[hit], node[hit]
            low = np.searchsorted(self.edge, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edge, node * 65 + np.minimum(distance + radius, 64), "right")
            n = high - low
            if total := int(n.sum()):
                step = np.arange(total) - np.repeat(np.cumsum(n) - n, n)
                todo.append((np.repeat(query, n), self.child[np.repeat(low, n) + step]))


def fingerprint_links(prints: DataFrame, distance: int = DISTANCE, blocks: int = BLOCKS) -> DataFrame:
    """``src, dst`` links that connect all ``id`` whose distinct ``fingerprint`` are near each other.

    Not every near pair becomes a link, but every one is connected through links.
    """
    if blocks <= distance:
        raise ValueError("a fingerprint needs more blocks than bits that may differ")
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    masks = [
        sum((1 << int(edges[b + 1])) - (1 << int(edges[b])) for b in kept)
        for kept in combinations(range(blocks), blocks - distance)
    ]
    shards = F.array(
        *[
            F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)))
            for k, m in enumerate(masks)
        ]
    )
    rows = prints.select("id", "fingerprint", F.explode(shards).alias("shard"))
    tiles = tile_groups(rows, "shard", "fingerprint", SHARD_ROWS).select("tile", "id", "fingerprint")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tiles(batches):
            tile = table["tile"].to_numpy()
            same = np.r_[False, tile[1:] == tile[:-1]]
            shared = same | np.r_[same[1:], False]
            if not shared.any():
                continue
            ids = table["id"].to_numpy()[shared]
            forest = BKForest(tile[shared], table["fingerprint"].to_numpy()[shared].view(np.uint64))
            label = np.arange(len(ids))
            for i, j in forest.near(distance):
                label = unite(label, i, j)
            linked = np.flatnonzero(label != np.arange(len(ids)))
            if len(linked):
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]])], ["src", "dst"])

    return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(search, "src bigint, dst bigint")


def group_near_documents(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = DISTANCE, blocks: int = BLOCKS
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own
    included.  Documents without words have fingerprint 0 and are linked like any other; rows
    with the same ``doc_id`` count as one document and an empty table gives no rows.
    """
    prints = cut_lineage(with_fingerprints(docs, shingle), "fingerprints")
    firsts = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprint-firsts")
    links = fingerprint_links(firsts.where("id is not null"), distance, blocks).where("src <> dst")
    groups = group_links(links)
    found = firsts.join(groups, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(broadcast_if_small(found), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group: that of the smallest ``doc_id``.

    A row is told by its ``doc_id`` and text, so ids may repeat or be null; null ids come last.
    Of rows equal in both, one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.xxhash64("text").alias("text_hash"))
    prints = with_fingerprints(docs.select(row.alias("doc_id"), "text"), shingle).withColumnRenamed("doc_id", "row")
    prints = cut_lineage(prints, "fingerprints")
    firsts = cut_lineage(prints.groupBy("fingerprint").agg(F.min("row").alias("first")), "fingerprint-firsts")
    # Fingerprints stand for themselves here, as ids may be missing or shared.
    links = fingerprint_links(firsts.select(F.col("fingerprint").alias("id"), "fingerprint"), distance).where("src <> dst")
    groups = cut_lineage(group_links(links).withColumnRenamed("id", "fingerprint").join(firsts, "fingerprint"), "near-groups")
    best = groups.groupBy("component").agg(F.min("first").alias("best"))
    linked = groups.join(broadcast_if_small(best), "component").select("fingerprint", "best")
    kept = firsts.join(broadcast_if_small(linked), "fingerprint", "left").select("fingerprint", F.coalesce("best", "first").alias("kept"))
    marked = prints.join(broadcast_if_small(kept), "fingerprint").select("row.doc_id", "row.text_hash", (F.col("row") == F.col("kept")).alias("stays"))
    # Rows that go, and those that stay once but occur more often.
    several = marked.groupBy("doc_id", "text_hash", "stays").agg(F.count(F.lit(1)).alias("n")).where("not stays or n > 1")
    several = cut_lineage(several, "near-copies")

    def joined(keys: DataFrame, how: str) -> DataFrame:
        same = F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")) & (F.xxhash64("d.text") == F.col("k.text_hash"))
        return docs.alias("d").join(broadcast_if_small(keys).alias("k"), same, how).select("d.*")

    once = joined(several, "left_anti")
    repeated = several.where("stays")
    return once if repeated.isEmpty() else once.unionAll(joined(repeated, "left_semi").dropDuplicates(["doc_id", "text"]))
