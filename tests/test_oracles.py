"""Jobs compared with their SQL statements run on an embedded single-process engine."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from bundleflat import oracles
from bundleflat.plans import jobs

TABLES = ["delivered_objects", "upload_requests", "process_requests", "senders"]


def normalise(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append("nan" if math.isnan(v) else round(v, 6))
        elif isinstance(v, dt.datetime):
            out.append(v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v)
        elif isinstance(v, list):
            out.append(tuple(v))
        else:
            out.append(v)
    return tuple(out)


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def folder_and_engine(request):
    folder = request.getfixturevalue(request.param)
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return folder, con


# Streaming jobs need a stream source; they are compared with their statements in the
# streaming tests.
BATCH_JOBS = sorted(name for name in oracles.STATEMENT_FILES if hasattr(jobs, name))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_equals_statement(spark, folder_and_engine, name):
    folder, con = folder_and_engine
    expected = Counter(normalise(r) for r in con.execute(oracles.statement(name)).fetchall())
    got = Counter(normalise(tuple(r)) for r in getattr(jobs, name)(spark, folder).collect())
    assert got == expected
