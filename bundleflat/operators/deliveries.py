"""Upload requests: validation, de-duplication and reconciliation against the store.

The gateway log is delivered at least once, so a retried request appears again as an
identical row.  Every operator here first reduces the log to one row per ``request_id``
with a partial aggregate, never with a per-group collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bundleflat.functions.paths import DELIVERY_OK, delivery_key, delivery_status

REQUEST_COLUMNS = ["request_id", "requested_at", "sender_id", "folder_name", "file_name"]


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct ``request_id``.

    Rows that share a ``request_id`` are identical copies, so removing duplicate rows is the
    same as keeping one row per id, and it runs as a partial hash aggregate on all columns.
    """
    return requests.select(*REQUEST_COLUMNS).distinct()


def admit_deliveries(requests: DataFrame) -> DataFrame:
    """Status and target key of every distinct upload request; rejects never raise."""
    return dedupe_requests(requests).select(
        "request_id",
        delivery_status("folder_name", "file_name").alias("status"),
        delivery_key("folder_name", "file_name").alias("key"),
    )


def rejected_by_sender(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Per sender: requests, rejects by status, and accepted requests whose key never arrived."""
    admitted = dedupe_requests(requests).select(
        "request_id",
        "sender_id",
        delivery_status("folder_name", "file_name").alias("status"),
        delivery_key("folder_name", "file_name").alias("key"),
    )
    stored = objects.select(F.col("object_key").alias("key")).distinct()
    never = admitted.where(F.col("status") == DELIVERY_OK).join(stored, "key", "left_anti").select(
        "request_id", F.lit(True).alias("never_stored")
    )
    joined = admitted.join(never, "request_id", "left")
    return joined.groupBy("sender_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_requests"),
        F.count_if(F.col("status") == "missing_field").cast("bigint").alias("n_missing_field"),
        F.count_if(F.col("status") == "invalid_path").cast("bigint").alias("n_invalid_path"),
        F.count_if(F.col("never_stored")).cast("bigint").alias("n_never_stored"),
    )


def reconcile_uploads(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Requested keys against stored keys: one row per key in either set, with its state."""
    requested = (
        dedupe_requests(requests)
        .where(delivery_status("folder_name", "file_name") == DELIVERY_OK)
        .select(delivery_key("folder_name", "file_name").alias("key"), "request_id", "requested_at")
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n_requests"), F.min("requested_at").alias("first_requested_at"))
    )
    stored = (
        objects.where(~F.col("object_key").endswith("/"))
        .groupBy(F.col("object_key").alias("key"))
        .agg(F.count(F.lit(1)).alias("n_versions"))
    )
    both = requested.join(stored, "key", "full_outer")
    return both.select(
        "key",
        F.coalesce("n_requests", F.lit(0)).cast("bigint").alias("n_requests"),
        F.coalesce("n_versions", F.lit(0)).cast("bigint").alias("n_versions"),
        F.when(F.col("n_requests").isNotNull() & F.col("n_versions").isNotNull(), F.lit("both"))
        .when(F.col("n_requests").isNotNull(), F.lit("requested_only"))
        .otherwise(F.lit("stored_only"))
        .alias("state"),
        "first_requested_at",
    )


def upload_sessions(requests: DataFrame, gap_minutes: float = 30.0, bucket_minutes: int = 60) -> DataFrame:
    """Per sender, requests grouped into sessions split by quiet periods longer than ``gap``
    (a request exactly ``gap`` after the previous one stays in the session).

    Sessions are found inside (sender, time bucket) groups, then stitched across bucket
    edges using one summary row per bucket.  No task ever sorts all of one sender's
    requests, so a sender holding a large share of the log does not become one hot task.
    """
    gap = int(gap_minutes * 60_000_000)
    bucket = int(bucket_minutes * 60_000_000)
    reqs = dedupe_requests(requests).select(
        "sender_id",
        "request_id",
        F.unix_micros("requested_at").alias("t"),
        "requested_at",
        (delivery_status("folder_name", "file_name") != DELIVERY_OK).alias("rejected"),
    ).withColumn("bucket", F.floor(F.col("t") / bucket))
    # 1. Sessions inside each bucket; the first request of a bucket opens a local session.
    in_bucket = Window.partitionBy("sender_id", "bucket").orderBy("t", "request_id")
    prev_t = F.lag("t").over(in_bucket)
    local = reqs.withColumn("opens", prev_t.isNull() | ((F.col("t") - prev_t) > gap)).withColumn(
        "first_in_bucket", prev_t.isNull()
    )
    local = local.withColumn(
        "local_no",
        F.sum(F.col("opens").cast("long")).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)),
    )
    # 2. One summary row per bucket: does its first request continue the previous bucket's
    # last session, and how many sessions open before it?
    summary = local.groupBy("sender_id", "bucket").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.max("local_no").alias("n_local")
    )
    across = Window.partitionBy("sender_id").orderBy("bucket")
    summary = summary.withColumn(
        "continues", F.coalesce((F.col("first_t") - F.lag("last_t").over(across)) <= gap, F.lit(False))
    )
    opened_here = F.col("n_local") - F.col("continues").cast("long")
    summary = summary.withColumn(
        "offset", F.coalesce(F.sum(opened_here).over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("sender_id", "bucket", "continues", "offset")
    # 3. Global session number: local number shifted by the sessions opened in earlier buckets.
    numbered = local.join(summary, ["sender_id", "bucket"]).withColumn(
        "session", F.col("offset") + F.col("local_no") - F.col("continues").cast("long")
    )
    return numbered.groupBy("sender_id", "session").agg(
        F.min("requested_at").alias("session_start"),
        F.max("requested_at").alias("session_end"),
        F.count(F.lit(1)).cast("bigint").alias("n_requests"),
        F.count_if("rejected").cast("bigint").alias("n_rejected"),
    ).drop("session")


def check_deliveries(deliveries: DataFrame) -> DataFrame:
    """Adds ``status`` to ``folder_name, file_name`` rows: ``missing_field``, ``invalid_path``
    or ``ok``."""
    return deliveries.withColumn("status", delivery_status("folder_name", "file_name"))


def normalize_keys(deliveries: DataFrame) -> DataFrame:
    """Adds ``key``, the object key each accepted delivery writes (null when rejected)."""
    return deliveries.withColumn("key", delivery_key("folder_name", "file_name"))
