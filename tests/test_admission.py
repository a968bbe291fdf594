"""File checks and folder verdicts, on hand-built files and against the plain-Python model."""

import datetime as dt

import pytest
from bundleflat.plans import jobs
from tests import model
from tests.test_flatten import OBJECT_SCHEMA


def objects_with_types(spark, files):
    rows = [
        (i + 1, key, len(body), bytearray(body), ctype, dt.datetime(2026, 10, 1), '""', "STANDARD")
        for i, (key, body, ctype) in enumerate(files)
    ]
    return spark.createDataFrame(rows, OBJECT_SCHEMA)


# Made-up file bodies for the test, some deliberately empty or badly encoded.
FILES = [
    ("b/three.json", b"{\n\n\n}", "application/json", 2, "ok"),
    ("b/zero.json", b"", "application/json", -1, "no_data"),
    ("b/crlf.json", b"\r\n", "application/json", 0, "no_data"),
    ("b/lf3.json", b"\n\n\n", "application/json", 2, "no_data"),
    ("b/one.json", b'{"a":1}', "application/json", -1, "ok"),
    ("b/one-lf.json", b'{"a":1}\n', "application/json", 0, "ok"),
    ("b/plain.json", b"{}", "text/plain", -1, "non_json"),
    ("b/charset.json", b"{}", "application/json; charset=utf-8", -1, "non_json"),
    ("b/nullct.json", b"{}", None, -1, "non_json"),
    ("b/lf-plain.json", b"\n", "text/plain", 0, "no_data"),
    ("b/latin.json", b"\xe9", "application/json", None, "bad_encoding"),
    ("b/notes.txt", b"{}", "application/json", None, "skipped"),
    ("b/trunc.json", b'{"entry": [', "application/json", -1, "ok"),
    ("b/", b"", None, None, "skipped"),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_check_files_matches_model(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = model.check_files(model.table(path, "delivered_objects"))
    got = {r.key: (r.folder, r.line_count, r.status) for r in jobs.check_files(spark, path).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_gate_matches_model(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = model.gate(model.table(path, "delivered_objects"))
    got = {r.folder: tuple(r)[1:] for r in jobs.gate_batches(spark, path).collect()}
    assert got == expected
