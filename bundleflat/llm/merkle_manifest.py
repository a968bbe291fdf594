"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for every row.

Each row is a leaf.  The leaves of a group stand in order, runs of FAN_OUT neighbours become one
digest until a single one is left, and these group roots are joined the same way into the root.

Proofs come from multiproofs: leaves are cut into blocks of neighbours, and of all digests that the
proofs of one block need, most lie inside the block or follow from it.  Only the rest, at the block's
two edges, is looked up, once for all of its rows; each row's own proof is then put together inside
the block.  An expression over a row and its proof (:func:`fold`) gives the root back.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bundleflat.session import broadcast_if_small, cut_lineage

FAN_OUT = 16
BITS = 4  # FAN_OUT = 2 ** BITS
# Leaves proved together; what is looked up for a block does not depend on its size.
BLOCK = 4096
# The tree that joins the group roots; those of the groups count from 0.
TOP = -1



def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its UTF-8 length, a colon and itself; a null is a single ``-``."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def numbered(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """``rows`` with their place ``at``, from 0, in ascending ``order`` (nulls first), as a written table.

    Rows are sorted in ranges, each by its own task.  Only the number of rows in each range is
    brought together.
    """
    # An id of the sorted rows holds the number of their range above 33 bits, and below it their place there.
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    sliced = cut_lineage(ranges, name).withColumn("_slice", F.shiftright("_id", 33))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sliced.groupBy("_slice").count()
    starts = sizes.select("_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return sliced.join(F.broadcast(starts), "_slice").withColumn("at", place).drop("_id", "_slice", "_start")


def _levels(nodes: DataFrame, largest: int, name: str) -> list[DataFrame]:
    """``nodes`` (``tree, idx, n, digest``, where ``n`` is the tree's width) and every level above them.

    A tree of one node is finished and takes no part in further levels.
    """
    levels = [nodes]
    while largest > 1:
        largest = -(-largest // FAN_OUT)
        run = F.sort_array(F.collect_list(F.struct("idx", "digest")))  # at most FAN_OUT
        parents = (
            levels[-1]
            .where(F.col("n") > 1)
            .groupBy("tree", F.shiftright("idx", BITS).alias("idx"), (F.shiftright(F.col("n") - 1, BITS) + 1).alias("n"))
            .agg(F.sha2(F.array_join(F.transform(run, lambda node: node.digest), ""), 256).alias("digest"))
        )
        levels.append(cut_lineage(parents, f"{name}-{len(levels)}"))
    return levels


def _union(levels: list[DataFrame]) -> DataFrame:
    out = None
    for level, nodes in enumerate(levels):
        own = nodes.select("tree", F.lit(level).alias("level"), "idx", "digest", "n")
        out = own if out is None else out.unionAll(own)
    return out


def missing_nodes(spans: DataFrame) -> DataFrame:
    """``block, tree, level, idx`` of the digests that a block cannot derive from its own leaves.

    ``spans`` has the first and last leaf, ``lo`` and ``hi``, of each block in each tree of ``n``
    leaves.  Known nodes of a level always lie side by side, so only neighbours of the first and
    the last one in their runs are missing.
    """
    level = spans.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(64 // BITS - 1)))).selectExpr(
        "block", "tree", "level",
        f"shiftright(lo, {BITS} * level) AS lo", f"shiftright(hi, {BITS} * level) AS hi",
        f"shiftright(n - 1, {BITS} * level) AS last",
    )
    lo, hi = F.col("lo"), F.col("hi")
    run_start = F.shiftleft(F.shiftright(lo, BITS), BITS)
    run_end = F.least(F.shiftleft(F.shiftright(hi, BITS), BITS) + FAN_OUT - 1, F.col("last"))
    none = F.array().cast("array<bigint>")
    left = F.when(run_start < lo, F.sequence(run_start, lo - 1)).otherwise(none)
    right = F.when(hi < run_end, F.sequence(hi + 1, run_end)).otherwise(none)
    return level.where("last > 0").select("block", "tree", "level", F.explode(F.concat(left, right)).alias("idx"))


class _Tree:
    """The part of one tree above some neighbouring nodes, and the way from each of them to its top."""

    def __init__(self, tree: int, n: int, nodes: dict[int, str], looked_up: dict[tuple, str]) -> None:
        self.runs: list[dict[int, list[str]]] = []
        self.ways: dict[tuple[int, int], list[dict]] = {}
        while n > 1:
            level, first, last = len(self.runs), min(nodes) // FAN_OUT, max(nodes) // FAN_OUT
            runs = {}
            for parent in range(first, last + 1):
                places = range(parent * FAN_OUT, min((parent + 1) * FAN_OUT, n))
                runs[parent] = [nodes[i] if i in nodes else looked_up[tree, level, i] for i in places]
            self.runs.append(runs)
            nodes = {parent: sha256("".join(run).encode()).hexdigest() for parent, run in runs.items()}
            n = -(-n // FAN_OUT)
        self.top = nodes[0]

    def way(self, idx: int, level: int = 0) -> list[dict]:
        """The other digests of each run between a node and the top, in the order of levels."""
        if level == len(self.runs):
            return []
        if (level, idx) not in self.ways:
            parent, place = divmod(idx, FAN_OUT)
            run = self.runs[level][parent]
            step = {"before": "".join(run[:place]), "after": "".join(run[place + 1 :])}
            self.ways[level, idx] = [step, *self.way(parent, level + 1)]
        return self.ways[level, idx]


def _prove_block(leaves: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    """The proofs of one block of leaves, given the digests it had to look up."""
    if leaves.empty:
        return leaves.assign(subroot=None, proof=None).drop(columns=["block", "tree", "idx", "n", "trees"])
    looked_up = dict(zip(zip(found["tree"], found["level"], found["idx"]), found["digest"]))
    groups = {
        tree: _Tree(tree, int(own["n"].iloc[0]), dict(zip(own["idx"], own["leaf"])), looked_up)
        for tree, own in leaves.groupby("tree")
    }
    top = _Tree(TOP, int(leaves["trees"].iloc[0]), {tree: part.top for tree, part in groups.items()}, looked_up)
    return leaves.assign(
        subroot=[groups[tree].top for tree in leaves["tree"]],
        proof=[groups[tree].way(idx) + top.way(tree) for tree, idx in zip(leaves["tree"], leaves["idx"])],
    ).drop(columns=["block", "tree", "idx", "n", "trees"])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one text, from the leaf's level upwards."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), "")


def prove_rows(leaves: DataFrame, group: str, order: str, block: int = BLOCK) -> tuple[str | None, DataFrame]:
    """The root of all ``leaves`` and the proof of each; None and no proofs for an empty table.

    ``leaves`` has the columns ``group``, ``order`` and ``leaf``, a digest; others are passed on.
    Null groups form one of their own, the first.  Leaves equal in ``order`` stand in the order of
    their digests.  Added columns: ``subroot``, the root of the row's group, and ``proof``, which
    holds for each level the digests of the leaf's run before and after its own.
    """
    own = [c for c in leaves.columns if c not in ("subroot", "proof")]
    rows = leaves.select(*own).withColumn("_row", F.monotonically_increasing_id())
    placed = numbered(rows, [group, order, "leaf", "_row"], "manifest-leaves")
    sizes = placed.groupBy(F.col(group).alias("_group")).agg(F.min("at").alias("_first"), F.count(F.lit(1)).alias("n"))
    trees = numbered(sizes, ["_group"], "manifest-groups").withColumnRenamed("at", "tree")
    n_trees, largest = trees.agg(F.count(F.lit(1)), F.max("n")).first()
    if not n_trees:
        return None, leaves.select(*own).withColumns({"subroot": F.lit(""), "proof": F.expr("array(struct('' AS before, '' AS after))")})
    inside = placed.join(broadcast_if_small(trees), F.col(group).eqNullSafe(F.col("_group"))).select(
        *own, F.expr(f"at DIV {block}").alias("block"), "tree", (F.col("at") - F.col("_first")).alias("idx"), "n",
        F.lit(n_trees).cast("bigint").alias("trees"),
    )
    inside = cut_lineage(inside, "manifest-places")

    lower = _union(_levels(inside.select("tree", "idx", "n", F.col("leaf").alias("digest")), largest, "manifest-nodes"))
    subroots = lower.where("n = 1").select(
        F.lit(TOP).cast("bigint").alias("tree"), F.col("tree").alias("idx"), F.lit(n_trees).cast("bigint").alias("n"), "digest"
    )
    upper = _union(_levels(cut_lineage(subroots, "manifest-subroots"), n_trees, "manifest-top"))
    root = upper.where("n = 1").first().digest

    spans = inside.groupBy("block", "tree", "n").agg(F.min("idx").alias("lo"), F.max("idx").alias("hi"))
    across = inside.groupBy("block").agg(F.min("tree").alias("lo"), F.max("tree").alias("hi")).select(
        "block", F.lit(TOP).cast("bigint").alias("tree"), F.lit(n_trees).cast("bigint").alias("n"), "lo", "hi"
    )
    wanted = missing_nodes(spans.unionByName(across))
    found = lower.unionAll(upper).join(wanted, ["tree", "level", "idx"]).select("block", "tree", "level", "idx", "digest")
    found = cut_lineage(found, "manifest-looked-up")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.select(*own).schema.fields)
    proofs = inside.groupBy("block").cogroup(found.groupBy("block")).applyInPandas(
        _prove_block, f"{kept}, subroot string, proof array<struct<before: string, after: string>>"
    )
    return root, proofs


def verify_documents(docs: DataFrame, copies: Column | None = None) -> DataFrame:
    """Check the text of every document against the manifest of ``docs``.

    A document's leaf covers its id, source, language, length and text.  ``copies`` is the text as
    someone else holds it; by default it is the same.  ``verified`` says whether that copy and the
    original proof lead to the root.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    held = F.col("text") if copies is None else copies
    leaves = docs.select(
        "doc_id", "source", leaf_digest(*fields, F.col("text")).alias("leaf"), leaf_digest(*fields, held).alias("held")
    )
    root, proofs = prove_rows(leaves, "source", "doc_id")
    return proofs.select(
        "doc_id", "leaf", "subroot", F.lit(root).alias("root"),
        F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256"),
        fold(F.col("held"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def tampered_text() -> Column:
    """``text`` with A-Z in lower case in the fifth of all documents that a checksum of the id picks."""
    picked = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(picked, lowered).otherwise(F.col("text"))
