"""Incremental batch jobs over a growing store: folder verdicts and the keyed resource table.

Both keep their results in hash-bucketed Parquet tables and rewrite only the buckets that
new data touches.  A run remembers the largest ``object_id`` it has processed, so the next
run reads only newer versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundleflat.operators.admission import check_versions, gate_folders
from bundleflat.session import cut_lineage
from bundleflat.sources.keyed import BucketedTable, path_exists
from bundleflat.sources.objects import version_rank
from bundleflat.streaming.jobs import upsert_candidates

FILE_COLUMNS = ["key", "folder", "object_id", "uploaded_at", "rank", "status"]


class GateState:
    """Stored state of incremental folder verdicts under one folder ``root``:
    ``files`` (current check row per key), ``verdicts`` (per folder) and ``progress``
    (the largest ``object_id`` processed)."""

    def __init__(self, spark: SparkSession, root: str, n_buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = BucketedTable(spark, f"{self.root}/files", "folder", n_buckets)
        self.verdicts = BucketedTable(spark, f"{self.root}/verdicts", "folder", n_buckets)

    def last_object_id(self) -> int | None:
        path = f"{self.root}/progress"
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.parquet(path).first()["last_object_id"]

    def save_progress(self, last_object_id: int) -> None:
        self.spark.range(1).select(F.lit(last_object_id).cast("bigint").alias("last_object_id")).write.mode(
            "overwrite"
        ).parquet(f"{self.root}/progress")

    def read_verdicts(self) -> DataFrame:
        return self.verdicts.read().drop("bucket")


def refresh_gate_verdicts(objects: DataFrame, state: GateState) -> DataFrame:
    """Bring the stored folder verdicts up to date with ``objects`` (all versions seen so
    far) by re-checking only versions newer than the last run and recomputing only the
    folders they land in.  Returns the stored verdicts."""
    spark = objects.sparkSession
    last = state.last_object_id()
    new = objects if last is None else objects.where(F.col("object_id") > F.lit(last))
    new_checks = cut_lineage(
        check_versions(new).select(
            "key", "folder", "object_id", "uploaded_at", version_rank().alias("rank"), "status"
        ).withColumn("bucket", state.files.bucket_of())
    )
    top = new_checks.agg(F.max("object_id")).first()[0]
    if top is None:
        return state.read_verdicts()
    touched = new_checks.select("folder", "bucket").distinct()
    old_files = state.files.read()
    if old_files is not None:
        old_files = old_files.join(touched.select("bucket").distinct(), "bucket", "left_semi")
        candidates = old_files.select(*FILE_COLUMNS, "bucket").unionByName(new_checks.select(*FILE_COLUMNS, "bucket"))
    else:
        candidates = new_checks.select(*FILE_COLUMNS, "bucket")
    current = candidates.groupBy("bucket", "key").agg(F.max(F.struct("rank", *[c for c in FILE_COLUMNS if c not in ("key", "rank")])).alias("v"))
    files = current.select("bucket", "key", *[F.col(f"v.{c}").alias(c) for c in FILE_COLUMNS if c != "key"])
    state.files.replace_buckets(files.select(*FILE_COLUMNS, "bucket"))
    stored_files = state.files.read()
    recomputed = gate_folders(
        stored_files.join(touched.select("folder").distinct(), "folder", "left_semi").select("key", "folder", "status")
    ).withColumn("bucket", state.verdicts.bucket_of())
    old_verdicts = state.verdicts.read()
    if old_verdicts is not None:
        kept = old_verdicts.join(touched.select("bucket").distinct(), "bucket", "left_semi").join(
            touched.select("folder").distinct(), "folder", "left_anti"
        )
        recomputed = kept.unionByName(recomputed.select(*kept.columns))
    state.verdicts.replace_buckets(recomputed)
    state.save_progress(int(top) if last is None else max(int(top), int(last)))
    return state.read_verdicts()


def merge_resource_batch(objects: DataFrame, table: BucketedTable) -> None:
    """Upsert every occurrence in ``objects`` (any versions of ``.json`` keys) into the keyed
    resource table: per ``(resource_type, resource_id)`` the occurrence greatest in
    ``(uploaded_at, object_id, bundle, entry)`` order wins.  Merging the same versions again
    changes nothing, and batches may be merged in any order."""
    cand = upsert_candidates(objects).withColumn("bucket", table.bucket_of("resource_id"))
    cand = cut_lineage(cand)
    old = table.read()
    if old is not None:
        old = old.join(cand.select("bucket").distinct(), "bucket", "left_semi").select(
            "bucket",
            "resource_type",
            "resource_id",
            F.struct("uploaded_at", "object_id", "bundle_index", "entry_index", "text_div").alias("v"),
        )
        cand = cand.select("bucket", "resource_type", "resource_id", "v").unionByName(old)
    merged = cand.groupBy("bucket", "resource_type", "resource_id").agg(F.max("v").alias("v"))
    table.replace_buckets(
        merged.select(
            "bucket",
            "resource_type",
            "resource_id",
            F.col("v.uploaded_at").alias("uploaded_at"),
            F.col("v.object_id").alias("object_id"),
            F.col("v.bundle_index").alias("bundle_index"),
            F.col("v.entry_index").alias("entry_index"),
            F.col("v.text_div").alias("text_div"),
        )
    )


def resource_table(table: BucketedTable) -> DataFrame:
    return table.read().select("resource_type", "resource_id", "text_div", "object_id", "uploaded_at")
