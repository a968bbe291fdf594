"""Flattening: hand-built bundles, and whole tables against the plain-Python model."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bundleflat.operators import flatten
from bundleflat.plans import jobs
from tests import model

OBJECT_SCHEMA = (
    "object_id bigint, object_key string, size_bytes bigint, content binary, content_type string, "
    "uploaded_at timestamp, etag string, storage_class string"
)


def make_objects(spark, bodies):
    """Object versions from (key, body bytes, uploaded second) triples; ids follow the list order."""
    import datetime as dt

    rows = [
        (i + 1, key, len(body), bytearray(body), "application/json", dt.datetime(2026, 10, 1) + dt.timedelta(seconds=t), '""', "STANDARD")
        for i, (key, body, t) in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, OBJECT_SCHEMA)


BUNDLE = {
    "resourceType": "Bundle",
    "entry": [
        {"resource": {"resourceType": "Patient", "id": "p1", "text": {"div": "<div>Zoë</div>"}}},
        {"resource": {"resourceType": "Encounter", "id": "e1", "extra": [1, 2]}},
        {"resource": {"resourceType": "Encounter", "id": "e1"}},
        {"resource": {"resourceType": "Observation", "text": {"div": ""}}},
        {},
        None,
    ],
}


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_flat_rows_of_one_bundle(spark):
    objects = make_objects(spark, [("in/a.json", json.dumps(BUNDLE).encode(), 0)])
    got = rows_of(flatten.flatten_objects(objects))
    assert got == Counter(
        {
            ("Patient", "p1", "<div>Zoë</div>"): 1,
            ("Encounter", "e1", "null"): 2,
            ("Observation", "null", ""): 1,
            ("null", "null", "null"): 2,
        }
    )


def test_bodies_without_entries_or_unreadable_give_nothing(spark):
    # Made-up bodies for the test; most are deliberately broken.
    bad = [
        b'{"entry": []}',
        b'{"entry": null}',
        b"{}",
        b'{"entry": "x"}',
        b'{"entry": [{"resource": {"id": "a"}}]} {"entry": []}',  # two values
        b'{"entry": [',  # truncated
        b"",
        b"  \n ",
        b"\xe9",  # Latin-1 byte, invalid UTF-8
        b"{'entry': [1]}",  # single quotes are not standard JSON
        b'{"entry": [1]}]',  # stray bracket after the value
    ]
    objects = make_objects(spark, [(f"in/f{i}.json", b, i) for i, b in enumerate(bad)])
    assert flatten.flatten_objects(objects).count() == 0


def test_bom_array_numbers_and_current_version(spark):
    bodies = [
        ("in/a.json", b"\xef\xbb\xbf" + json.dumps({"entry": [{"resource": {"resourceType": "X", "id": 12}}]}).encode(), 0),
        ("in/b.json", json.dumps([{"entry": [None]}, 5, {"entry": [{"resource": {"id": "q"}}]}]).encode(), 1),
        # An older upload of c.json with a greater id does not replace the newer one.
        ("in/c.json", json.dumps({"entry": [{"resource": {"id": "new"}}]}).encode(), 10),
        ("in/c.json", json.dumps({"entry": [{"resource": {"id": "old"}}]}).encode(), 5),
        ("in/d.JSON", json.dumps({"entry": [{"resource": {"id": "skip"}}]}).encode(), 1),
    ]
    got = rows_of(flatten.flatten_with_lineage(make_objects(spark, bodies)).select("object_key", "bundle_index", "entry_index", "resource_id"))
    assert got == Counter(
        {
            ("in/a.json", 0, 0, "12"): 1,
            ("in/b.json", 0, 0, None): 1,
            ("in/b.json", 2, 0, "q"): 1,
            ("in/c.json", 0, 0, "new"): 1,
        }
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_flatten_matches_model(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = model.flat_rows(model.table(path, "delivered_objects"))
    assert rows_of(jobs.flatten_bundles(spark, path)) == expected


def test_lineage_matches_model(spark, small_dir):
    rows = model.lineage_rows(model.table(small_dir, "delivered_objects"))
    expected = Counter(
        (r["object_key"], r["bundle_index"], r["entry_index"], r["resource_type"], r["resource_id"], r["text_div"]) for r in rows
    )
    got = rows_of(
        jobs.flatten_with_lineage(spark, small_dir).select(
            "object_key", "bundle_index", "entry_index", "resource_type", "resource_id", "text_div"
        )
    )
    assert got == expected


def test_flat_row_count_is_sum_of_entry_lengths(spark, small_dir):
    stats = jobs.bundle_stats(spark, small_dir).agg(F.sum("n_entries")).first()[0]
    assert jobs.flatten_bundles(spark, small_dir).count() == stats


def test_flagship_plan_has_no_python_and_shuffles_no_bodies(spark, small_dir):
    plan = jobs.flatten_bundles(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "content" in line)
    assert "StringEndsWith(object_key,.json)" in scan.split("PushedFilters:")[1]
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
