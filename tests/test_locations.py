"""Process request locations, as-of listings and verdicts against the plain-Python model."""

import datetime as dt

import pytest
from bundleflat.plans import jobs
from tests import model

PROCESS_SCHEMA = "request_id bigint, requested_at timestamp, body string"


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_check_locations_matches_model(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = model.check_locations(model.table(path, "delivered_objects"), model.table(path, "process_requests"))
    got = {r.request_id: tuple(r)[1:] for r in jobs.check_locations(spark, path).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_process_verdicts_match_model(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = model.process_verdicts(model.table(path, "delivered_objects"), model.table(path, "process_requests"))
    got = {
        r.request_id: (r.location, r.status, r.n_files, r.first_failed_key, r.n_rows)
        for r in jobs.process_verdicts(spark, path).collect()
    }
    assert got == expected


def test_listing_is_as_of_request_time(spark, small_dir):
    objects = model.table(small_dir, "delivered_objects")
    requests = model.table(small_dir, "process_requests")
    expected = set()
    for r in requests:
        loc = model.request_location(r["body"])
        if loc is None:
            continue
        for o in model.store_as_of(objects, r["requested_at"]):
            if o["object_key"].startswith(loc + "/"):
                expected.add((r["request_id"], o["object_key"], o["object_id"], o["size_bytes"]))
    got = {tuple(r) for r in jobs.list_location_files(spark, small_dir).collect()}
    assert got == expected
