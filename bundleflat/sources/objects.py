"""The object store as a DataFrame of object versions.

Schema of ``objects``: ``object_id BIGINT, object_key STRING, size_bytes BIGINT,
content BINARY, content_type STRING, uploaded_at TIMESTAMP, etag STRING, storage_class STRING``.
One row per stored version; the current version of a key is the row with the greatest
``(uploaded_at, object_id)``.

The listing can come from a table of versions with bodies (:func:`read_object_table`) or from
a real folder (:func:`read_object_folder`).  Current-version selection only ever touches the
three light columns; bodies are not shuffled to find out which version is current.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bundleflat.session import cut_lineage

OBJECT_COLUMNS = [
    "object_id",
    "object_key",
    "size_bytes",
    "content",
    "content_type",
    "uploaded_at",
    "etag",
    "storage_class",
]


def read_object_table(spark: SparkSession, path: str) -> DataFrame:
    """Object versions stored as Parquet, one row per version with its body."""
    return spark.read.parquet(path).select(*OBJECT_COLUMNS)


def read_object_folder(
    spark: SparkSession, root: str, declared: DataFrame | None = None, location: str = ""
) -> DataFrame:
    """Object versions from a real folder tree, one row per file, in the ``objects`` schema.

    Only ``root/location`` is scanned when ``location`` is given (a folder or one file).
    ``object_key`` is the path relative to ``root``.  File systems keep one version per path,
    so ``object_id`` is a hash of the key and ``uploaded_at`` the modification time.  The
    declared content type comes from ``declared(key, content_type)`` when given; a file
    missing from it has a null type.  Zero-byte files are listed like any other.
    """
    from bundleflat.sources.bundle_files import read_files

    files = read_files(spark, root, location, declared=declared)
    return files.select(
        F.xxhash64("key").alias("object_id"),
        F.col("key").alias("object_key"),
        F.col("size").alias("size_bytes"),
        "content",
        "content_type",
        F.col("modified_at").alias("uploaded_at"),
        F.concat(F.lit('"'), F.md5("content"), F.lit('"')).alias("etag"),
        F.lit(None).cast("string").alias("storage_class"),
    )


# Offsets that make both parts of a version rank non-negative: timestamps of years 1 to 9999
# lie within +-2^59 microseconds of the epoch, and ids within +-2^63.
_TIME_OFFSET = 1 << 59
_ID_OFFSET = 1 << 63
_ID_SPAN = 1 << 64
_RANK_TYPE = "decimal(38,0)"


def version_rank(uploaded_at: str | Column = "uploaded_at", object_id: str | Column = "object_id") -> Column:
    """``(uploaded_at, object_id)`` packed into one DECIMAL(38,0) with the same order.

    A single decimal keeps the max in a hash aggregate with a fixed-width buffer, where a
    struct would force a sort-based aggregate.
    """
    t = F.col(uploaded_at) if isinstance(uploaded_at, str) else uploaded_at
    i = F.col(object_id) if isinstance(object_id, str) else object_id
    micros = F.unix_micros(t).cast("decimal(20,0)") + F.lit(Decimal(_TIME_OFFSET))
    shifted_id = i.cast("decimal(20,0)") + F.lit(Decimal(_ID_OFFSET))
    return (micros * F.lit(Decimal(_ID_SPAN)) + shifted_id).cast(_RANK_TYPE)


def object_id_of_rank(rank: Column) -> Column:
    return (F.pmod(rank, F.lit(Decimal(_ID_SPAN))) - F.lit(Decimal(_ID_OFFSET))).cast("bigint")


def current_version_ids(objects: DataFrame) -> DataFrame:
    """``object_id`` of the current version of every key.

    Reads only ``object_key``, ``uploaded_at`` and ``object_id``; the max is a partial hash
    aggregate, so a key with very many versions does not load one task.
    """
    return (
        objects.select("object_key", version_rank().alias("rank"))
        .groupBy("object_key")
        .agg(F.max("rank").alias("rank"))
        .select(object_id_of_rank(F.col("rank")).alias("object_id"))
    )


def keep_current(per_version: DataFrame, objects: DataFrame) -> DataFrame:
    """Rows of ``per_version`` (any frame with ``object_id``) that belong to current versions.

    Per-version work (checks, parsing) runs map-side first; only its compact result meets
    the current-version ids in the join, which adaptive execution broadcasts when small.
    """
    return per_version.join(current_version_ids(objects), "object_id", "left_semi")


# Most rows of 64 ids each that a broadcast of superseded versions may hold, about 100 MB.
BROADCAST_WORDS = 2_000_000


def superseded_words(objects: DataFrame) -> DataFrame:
    """``word, mask``: the ids of all superseded versions as a bitmap.  Bit ``b`` of ``mask`` stands for
    the id ``64 * word + b``, so ids that lie close together take little room."""
    ids = objects.select("object_id").where(F.col("object_id").isNotNull())
    superseded = ids.join(current_version_ids(objects), "object_id", "left_anti")
    word, bit = _word_and_bit()
    one = F.lit(1).cast("bigint")
    return superseded.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", one, bit)).alias("mask"))


def _word_and_bit() -> tuple[Column, Column]:
    return F.shiftright("object_id", 6), F.col("object_id").bitwiseAND(63).cast("int")


def _without(objects: DataFrame, words: DataFrame) -> DataFrame:
    """``objects`` less those whose bit is set in ``words``, dropped where they are read."""
    word, bit = _word_and_bit()
    return objects.join(F.broadcast(words), (word == F.col("word")) & (F.getbit("mask", bit) == 1), "left_anti")


def from_current(
    objects: DataFrame, work: Callable[[DataFrame], DataFrame], max_words: int = BROADCAST_WORDS
) -> DataFrame:
    """``work(objects)`` for current versions only, where ``work`` treats each version by itself.

    A broadcast bitmap leaves superseded versions out where the bodies are read, so they are never
    parsed and no body or text is shuffled.  A bitmap of more than ``max_words`` rows is used in
    several passes, each over one range of ids; the result of a pass is written before the next
    one starts, so that executors hold one part at a time.
    """
    words = cut_lineage(superseded_words(objects), "superseded")
    known = objects.where(F.col("object_id").isNotNull())
    n_words = words.count()
    if n_words <= max_words:
        return work(_without(known, words))
    # Cuts are off by at most a tenth of a part, so parts planned at 4/5 of the bound stay below it.
    parts = -(-n_words * 5 // (max_words * 4))
    shares = [i / parts for i in range(1, parts)]
    cuts = words.agg(F.percentile_approx("word", shares, 10 * parts)).first()[0]
    done = []
    for low, high in zip([None, *cuts], [*cuts, None]):
        ids, part = known, words
        if low is not None:
            ids, part = ids.where(F.col("object_id") >= low * 64), part.where(F.col("word") >= low)
        if high is not None:
            ids, part = ids.where(F.col("object_id") < high * 64), part.where(F.col("word") < high)
        done.append(cut_lineage(work(_without(ids, part)), "current"))
    return reduce(DataFrame.unionAll, done)


def current_objects(objects: DataFrame) -> DataFrame:
    """The store's current listing: the current version of every key."""
    return keep_current(objects, objects)


def current_listing(objects: DataFrame) -> DataFrame:
    """One row per key with the current version's metadata and the number of versions."""
    return (
        objects.select("object_key", "object_id", "size_bytes", "content_type", "uploaded_at", "etag")
        .groupBy("object_key")
        .agg(
            F.max(
                F.struct("uploaded_at", "object_id", "size_bytes", "content_type", "etag")
            ).alias("v"),
            F.count(F.lit(1)).alias("n_versions"),
        )
        .select(
            "object_key",
            F.col("v.object_id").alias("object_id"),
            F.col("v.size_bytes").alias("size_bytes"),
            F.col("v.content_type").alias("content_type"),
            F.col("v.uploaded_at").alias("uploaded_at"),
            F.col("v.etag").alias("etag"),
            F.col("n_versions").cast("bigint"),
        )
    )
