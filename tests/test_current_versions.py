"""Leaving superseded versions out before their bodies are read."""

import pytest
from pyspark.sql import functions as F

from bundleflat.operators.flatten import lineage_rows
from bundleflat.sources.objects import from_current


def versions(spark, n, keys, first=0, step=1):
    """``n`` made-up versions of ``keys`` keys, later ids newer, each with one entry."""
    body = F.format_string('{"resourceType":"Bundle","entry":[{"resource":{"resourceType":"Basic","id":"%d"}}]}', "id")
    return spark.range(n).select(
        (F.col("id") * step + first).alias("object_id"),
        F.format_string("in/%d.json", F.col("id") % keys).alias("object_key"),
        F.timestamp_seconds("id").alias("uploaded_at"),
        body.cast("binary").alias("content"),
    )


@pytest.mark.parametrize(
    "first, step, max_words",
    [(0, 1, 1000), (-5000, 1, 1000), (-5000, 1, 10), (-(2**62), 2**50, 1000), (-(2**62), 2**50, 300)],
)
def test_only_current_versions_stay(spark, first, step, max_words):
    objects = versions(spark, 5000, 4100, first, step)  # 900 keys have two versions
    rows = from_current(objects, lineage_rows, max_words=max_words)
    assert sorted(int(r.resource_id) for r in rows.select("resource_id").collect()) == list(range(900, 5000))


def test_all_current(spark):
    assert from_current(versions(spark, 50, 50), lineage_rows).count() == 50


def test_millions_of_superseded_versions_shuffle_no_text(spark):
    objects = versions(spark, 10_001_000, 1000)
    rows = from_current(objects, lineage_rows)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
