"""Streaming jobs.  Every ``start_*`` function returns a started ``StreamingQuery``.

The ``trigger`` argument is passed to ``DataStreamWriter.trigger``; the default
``{"availableNow": True}`` processes what has arrived and stops, which suits scheduled
incremental runs; ``{"processingTime": "1 minute"}`` keeps the query running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bundleflat.functions import json_body as jb
from bundleflat.functions.instants import utc_hour_start
from bundleflat.functions.paths import DELIVERY_OK, delivery_key, delivery_status
from bundleflat.operators import admission, batches, flatten, resources
from bundleflat.plans.process import publish_admitted
from bundleflat.session import cut_lineage
from bundleflat.sources.keyed import Changelog, path_exists
from bundleflat.sources.objects import version_rank

DEFAULT_TRIGGER = {"availableNow": True}

STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_disk_state(df: DataFrame) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    The deduplicating streams keep every request id and the keyed streams one row per key;
    on disk that state grows with the log instead of with executor memory.  A query that
    resumes from a checkpoint keeps the provider it started with.
    """
    spark = df.sparkSession
    if spark.conf.get(STATE_STORE_PROVIDER, None) is None:
        spark.conf.set(STATE_STORE_PROVIDER, ROCKSDB_PROVIDER)


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, **sink) -> StreamingQuery:
    _use_disk_state(df)
    writer = df.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
    if "foreach_batch" in sink:
        return writer.outputMode(sink.get("mode", "update")).foreachBatch(sink["foreach_batch"]).start()
    return writer.outputMode("append").format("parquet").start(sink["path"])


def start_flatten_stream(objects: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Flatten every arriving version of every ``.json`` key once, appending rows with their
    lineage (``object_id, bundle_index, entry_index``) to a Parquet folder.

    Flattening is stateless; the file sink and the checkpoint together make each version's
    rows land exactly once, however often the query stops and restarts.
    """
    rows = flatten.lineage_rows(objects).select(
        "object_id", "bundle_index", "entry_index", "resource_type", "resource_id", "text_div"
    )
    return _start(rows, checkpoint, trigger, path=output)


def start_admit_stream(requests: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Validate upload requests as the log grows; each ``request_id`` is emitted once.

    Repeats are dropped against every id seen so far (state without a watermark), because a
    retry can arrive arbitrarily late.
    """
    admitted = requests.dropDuplicates(["request_id"]).select(
        "request_id",
        delivery_status("folder_name", "file_name").alias("status"),
        delivery_key("folder_name", "file_name").alias("key"),
    )
    return _start(admitted, checkpoint, trigger, path=output)


def start_hourly_upload_counts(requests: DataFrame, log: Changelog, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Requests and rejects per sender and UTC hour, updated as (late) rows arrive.

    Hour groups keep their counts in the state store with no watermark, so a row arriving
    after later hours were seen is still counted in its own hour; the state holds one row
    per (hour, sender).
    """
    counts = (
        requests.dropDuplicates(["request_id"])
        .groupBy(utc_hour_start("requested_at").alias("window_start"), "sender_id")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count_if(delivery_status("folder_name", "file_name") != DELIVERY_OK).alias("n_rejected"),
        )
    )
    return _start(counts, checkpoint, trigger, foreach_batch=lambda df, bid: log.write_batch(df, bid))


def start_check_files_stream(objects: DataFrame, log: Changelog, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per key, the admission verdict of its newest version by ``(uploaded_at, object_id)``.

    Checks run per arriving version; the state store keeps, per key, the verdict with the
    greatest version rank, so a late version with an older ``uploaded_at`` never wins.
    """
    checked = admission.check_versions(objects).select(
        "key", F.struct(version_rank().alias("rank"), "object_id", "line_count", "status").alias("v")
    )
    newest = checked.groupBy("key").agg(F.max("v").alias("v")).select(
        "key", F.col("v.object_id").alias("object_id"), F.col("v.line_count").alias("line_count"), F.col("v.status").alias("status")
    )
    return _start(newest, checkpoint, trigger, foreach_batch=lambda df, bid: log.write_batch(df, bid))


UPSERT_ORDER = ["uploaded_at", "object_id", "bundle_index", "entry_index"]


def upsert_candidates(objects: DataFrame) -> DataFrame:
    """Every occurrence of every readable version of ``.json`` keys, as a merge candidate:
    ``resource_type, resource_id`` and the ordered value ``v``."""
    occ = resources.entry_occurrences(objects, exact_ids=True)
    return occ.select(
        "resource_type",
        "resource_id",
        F.struct(*UPSERT_ORDER, jb.v_string(F.col("resource"), "$.text.div").alias("text_div")).alias("v"),
    )


def start_upsert_stream(objects: DataFrame, log: Changelog, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the keyed resource table current as versions stream in.

    The state store holds, per ``(resource_type, resource_id)``, the occurrence that is
    greatest in ``(uploaded_at, object_id, bundle, entry)`` order; changed keys are written
    to the changelog each micro-batch, and a replayed micro-batch rewrites the same rows.
    """
    newest = upsert_candidates(objects).groupBy("resource_type", "resource_id").agg(F.max("v").alias("v"))
    out = newest.select(
        "resource_type",
        "resource_id",
        F.col("v.text_div").alias("text_div"),
        F.col("v.object_id").alias("object_id"),
        F.col("v.uploaded_at").alias("uploaded_at"),
    )
    return _start(out, checkpoint, trigger, foreach_batch=lambda df, bid: log.write_batch(df, bid))


def start_process_stream(
    requests: DataFrame,
    objects: DataFrame,
    log: Changelog,
    checkpoint: str,
    publish: Callable[[DataFrame, int], object] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Serve process requests from a stream against the store table ``objects``.

    Each micro-batch is handled once: its requests get verdicts as of their own times, the flat
    rows of its ``ok`` requests are published in request order, and the verdicts go to the
    changelog under the batch id.  A request that arrives after a later ``ok`` request has been
    published is already superseded and leaves the table alone.  A replayed batch ends with the
    same verdicts and the same published rows.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        reqs = batch.select("request_id", "requested_at", "body")
        listing = cut_lineage(batches.request_listing(objects, reqs), "listing")
        verdicts = cut_lineage(batches.request_verdicts(objects, reqs, listing), "verdicts")
        if publish is not None:
            due, place = verdicts, F.struct("requested_at", "request_id")
            if path_exists(log.spark, log.path):
                newest = log.current().where(F.col("status") == "ok").select(F.max(place).alias("newest"))
                due = verdicts.join(F.broadcast(newest)).where(F.col("newest").isNull() | (place >= F.col("newest")))
            publish_admitted(objects, listing, due, publish)
        log.write_batch(verdicts, batch_id)

    return _start(requests, checkpoint, trigger, foreach_batch=handle, mode="append")
