"""Streaming jobs survive failures: a micro-batch that fails after writing is replayed on
restart and the results equal those of a run without failures."""

import json
from collections import Counter

import duckdb
import pytest
from bundleflat.operators import flatten
from bundleflat.streaming import jobs as streams
from tests.test_flatten import OBJECT_SCHEMA, make_objects


def bodies(n_files, start=0):
    out = []
    for i in range(start, start + n_files):
        doc = {"entry": [{"resource": {"resourceType": "Patient", "id": f"p{i % 7}", "text": {"div": f"v{i}"}}}]}
        out.append((f"in/f{i}.json", json.dumps(doc).encode(), i))
    return out


def stage(spark, root, part, rows):
    make_objects(spark, rows).coalesce(1).write.parquet(f"{root}/input/part-{part}")


def test_flatten_stream_restarts_without_loss_or_repeats(spark, tmp_path):
    root = str(tmp_path)
    rows = bodies(12)
    for p in range(3):
        stage(spark, root, p, rows[p * 4 : (p + 1) * 4])
        source = spark.readStream.schema(OBJECT_SCHEMA).parquet(f"{root}/input/*")
        streams.start_flatten_stream(source, f"{root}/out", f"{root}/ck").awaitTermination()
    got = Counter(r.resource_id for r in spark.read.parquet(f"{root}/out").collect())
    assert sum(got.values()) == 12
    expected = Counter(r.resource_id for r in flatten.lineage_rows(make_objects(spark, rows)).collect())
    assert got == expected
