"""Upload request validation, key building and the request log reports."""

import datetime as dt
from collections import Counter

import pytest

from bundleflat.operators import deliveries
from bundleflat.plans import jobs
from tests import model

REQUEST_SCHEMA = "request_id bigint, requested_at timestamp, sender_id bigint, folder_name string, file_name string"


def requests_of(spark, pairs, sender=1):
    t0 = dt.datetime(2026, 10, 1)
    rows = [(i + 1, t0 + dt.timedelta(minutes=i), sender, fo, fi) for i, (fo, fi) in enumerate(pairs)]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def test_delivery_rules(spark):
    cases = [
        ("in", "a.json", "ok", "in/a.json"),
        ("/in/day1/", "a.json", "ok", "in/day1/a.json"),
        ("in", "/x/a.json", "ok", "in/xa.json"),
        ("in", "x//a.json", "ok", "in/x//a.json"),
        ("/", "a.json", "ok", "/a.json"),
        ("", "a.json", "ok", "/a.json"),
        ("in//x", "a.json", "invalid_path", None),
        (None, "a.json", "missing_field", None),
        ("in//x", None, "missing_field", None),
        (" In", "A.json", "ok", " In/A.json"),
    ]
    got = deliveries.admit_deliveries(requests_of(spark, [(a, b) for a, b, _, _ in cases])).orderBy("request_id").collect()
    assert [(r.status, r.key) for r in got] == [(s, k) for _, _, s, k in cases]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_admit_matches_model(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = model.admit(model.table(path, "upload_requests"))
    got = {r.request_id: (r.status, r.key) for r in jobs.admit_deliveries(spark, path).collect()}
    assert got == expected


def test_dedupe_keeps_one_row_per_request(spark, odd_dir):
    rows = model.table(odd_dir, "upload_requests")
    got = jobs.dedupe_upload_requests(spark, odd_dir).collect()
    assert len(got) == len({r["request_id"] for r in rows})
    assert Counter(r.request_id for r in got).most_common(1)[0][1] == 1


def test_sessions_split_on_gaps_over_thirty_minutes(spark):
    t0 = dt.datetime(2026, 10, 1, 23, 40)
    minutes = [0, 30, 60, 91, 95, 200, 230]  # 60 -> 91 is a 31 minute gap
    rows = [(i + 1, t0 + dt.timedelta(minutes=m), 7, "in", "a.json" if i != 4 else None) for i, m in enumerate(minutes)]
    rows.append(rows[0])  # a retried copy
    df = spark.createDataFrame(rows, REQUEST_SCHEMA)
    got = sorted(tuple(r)[1:] for r in deliveries.upload_sessions(df).collect())

    def at(m):
        return t0 + dt.timedelta(minutes=m)

    assert got == [(at(0), at(60), 3, 0), (at(91), at(95), 2, 1), (at(200), at(230), 2, 0)]


def test_reconcile_states(spark, small_dir):
    got = jobs.reconcile_uploads(spark, small_dir)
    states = {r.state for r in got.select("state").distinct().collect()}
    assert states <= {"both", "requested_only", "stored_only"}
    keys = got.select("key").collect()
    assert len(keys) == len({k.key for k in keys})
