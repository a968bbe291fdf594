"""Assigning rows to shards by jump consistent hashing.

The shard follows from the key and the number of shards alone: there is no ring table to keep,
shards fill evenly, and appending a shard moves only the rows that the new shard takes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 16
# Rows of a shard are numbered in this many independent parts, so no task sorts a whole shard.
PARTS = 256


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards - 1``, of a key; a null key counts as a key of its own.

    Each step draws the next number of the key's own random sequence and jumps to the next
    shard count at which the key would have moved; the last jump below ``shards`` is the answer.
    """

    def step(s: Column, _: Column) -> Column:
        drawn = F.xxhash64(s.seed)
        share = F.lit(float(1 << 31)) / (F.shiftrightunsigned(drawn, 33) + 1)
        moved = F.struct(
            s.next.alias("shard"), F.floor((s.next + 1) * share).cast("bigint").alias("next"), drawn.alias("seed")
        )
        return F.when(s.next < shards, moved).otherwise(s)

    start = F.struct(
        F.lit(-1).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"), F.xxhash64(key).alias("seed")
    )
    # The jumps grow with the logarithm of the count; the few keys that need more go on.
    usual = min(shards, 8 + 4 * math.ceil(math.log2(shards)))
    state = F.aggregate(F.sequence(F.lit(1), F.lit(usual)), start, step)
    if usual < shards:
        rest = F.aggregate(F.sequence(F.lit(1), F.lit(shards - usual)), state, step)
        state = F.when(state.next < shards, rest).otherwise(state)
    return state.shard.cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int = SHARDS, parts: int = PARTS) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the row's place in its shard: 0, 1, 2, ... without gaps.

    Slots follow the key within each part of a shard.  Rows equal in every column are
    interchangeable, so either may have the lower slot.  Columns of ``rows`` named ``shard`` or
    ``slot`` are replaced.
    """
    part = F.pmod(F.xxhash64(F.col(key), F.lit("part")), F.lit(parts)).cast("int")

    def placed(df: DataFrame) -> DataFrame:
        return df.withColumns({"shard": jump_hash(F.col(key), shards), "_part": part})

    order = Window.partitionBy("shard", "_part").orderBy(*[F.col(f"`{c}`") for c in [key, *(c for c in rows.columns if c != key)] if c not in ("shard", "slot")])
    # At most shards * parts rows, whatever the size of the input.
    counts = placed(rows.select(key)).groupBy("shard", "_part").count()
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return (
        placed(rows.drop("slot"))
        .withColumn("_row", F.row_number().over(order))
        .join(F.broadcast(offsets), ["shard", "_part"])
        .withColumn("slot", (F.col("_before") + F.col("_row") - 1).cast("bigint"))
        .drop("_part", "_row", "_before")
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard, slot and next shard of every document, keyed by ``doc_id``.

    ``grown_shard`` is the shard once one more is appended: unchanged, or the new one.  ``size``
    is the text's UTF-8 bytes plus 1 and ``text_crc32`` their checksum; a null text has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    light = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(light, "doc_id", shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        jump_hash(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )


def write_shards(rows: DataFrame, key: str, path: str, shards: int = SHARDS) -> None:
    """Write ``rows`` as Parquet, one ``shard=N`` folder per shard; ``path`` must not exist yet."""
    rows.withColumn("shard", jump_hash(F.col(key), shards)).write.partitionBy("shard").parquet(path)
