"""Resource deduplication and typed clinical tables against the plain-Python model."""

import json
import math

import pytest
from pyspark.sql import functions as F

from bundleflat.operators import flatten, resources
from bundleflat.plans import jobs
from bundleflat.streaming.jobs import upsert_candidates
from tests import model
from tests.test_flatten import make_objects


def close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same(got: dict, expected: dict):
    assert got.keys() == expected.keys()
    for k, row in expected.items():
        assert all(close(a, b) for a, b in zip(got[k], row)), (k, got[k], row)


def as_utc_rows(rows):
    import datetime as dt

    out = {}
    for k, row in rows.items():
        out[k] = tuple(v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) and v.tzinfo is None else v for v in row)
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_dedupe_matches_model(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = {
        k: (lu, occ["object_key"], n)
        for k, (occ, lu, n) in model.chosen(model.occurrences(model.table(path, "delivered_objects"))).items()
    }
    got = {(r.resource_type, r.resource_id): (r.last_updated, r.object_key, r.n_occurrences) for r in jobs.dedupe_resources(spark, path).collect()}
    same(as_utc_rows(got), expected)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_patients_match_model(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = model.patients(model.table(path, "delivered_objects"))
    got = {r.patient_id: tuple(r)[1:] for r in jobs.patients_table(spark, path).collect()}
    same(got, expected)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_encounters_match_model(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = model.encounters(model.table(path, "delivered_objects"))
    got = {r.encounter_id: tuple(r)[1:] for r in jobs.encounters_table(spark, path).collect()}
    same(as_utc_rows(got), expected)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_observations_match_model(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = model.observations(model.table(path, "delivered_objects"))
    got = {r.observation_id: tuple(r)[1:] for r in jobs.observations_table(spark, path).collect()}
    same(as_utc_rows(got), expected)


def test_references_resolve_within_their_bundle(spark):
    def patient(url, rid):
        return {"fullUrl": url, "resource": {"resourceType": "Patient", "id": rid}}

    def goal(reference):
        return {"resource": {"resourceType": "Goal", "id": "g", "subject": {"reference": reference}}}

    first = [patient("urn:uuid:1", "a"), patient("urn:uuid:1", "b"), *map(goal, ["urn:uuid:1", "urn:uuid:2", "Patient/c", "Patient/z", "x"])]
    second = [patient("urn:uuid:2", "c"), goal("urn:uuid:2")]
    bodies = [(f"in/{i}.json", json.dumps({"entry": e}).encode(), i) for i, e in enumerate([first, second])]
    refs = resources.patient_references(make_objects(spark, bodies)).collect()
    got = {(r.object_key, r.entry_index): (r.patient_id, r.resolved_by, r.dangling) for r in refs}
    assert got == {
        ("in/0.json", 2): ("a", "fullUrl", False),
        ("in/0.json", 3): (None, None, True),
        ("in/0.json", 4): ("c", "type_id", False),
        ("in/0.json", 5): ("z", "type_id", True),
        ("in/0.json", 6): (None, None, True),
        ("in/1.json", 1): ("c", "fullUrl", False),
    }


def test_summaries_are_consistent(spark, small_dir):
    summary = jobs.patient_summary(spark, small_dir)
    patients = jobs.patients_table(spark, small_dir)
    assert summary.count() == patients.count()
    encounters = jobs.encounters_table(spark, small_dir)
    known = encounters.join(patients.select("patient_id"), "patient_id", "left_semi").count()
    assert summary.agg(F.sum("n_encounters")).first()[0] == known


def test_age_bands(spark):
    import datetime as dt

    from bundleflat.operators.clinical import patients_by_age_band

    rows = [
        ("a", dt.date(2016, 12, 1), "female"),  # tenth birthday on the reference date
        ("b", dt.date(2016, 12, 2), "female"),  # one day short of ten
        ("c", None, None),
        ("d", dt.date(1926, 11, 30), "male"),
    ]
    df = spark.createDataFrame(rows, "patient_id string, birth_date date, gender string")
    got = {(r.age_band, r.gender): r.n_patients for r in patients_by_age_band(df).collect()}
    assert got == {(10, "female"): 1, (0, "female"): 1, (None, None): 1, (100, "male"): 1}


def test_quantiles_are_within_rank_tolerance(spark, small_dir):
    obs = jobs.observations_table(spark, small_dir).where("code is not null and value is not null")
    values = {}
    for r in obs.select("code", "value").collect():
        values.setdefault(r.code, []).append(r.value)
    for r in jobs.approx_observation_value_quantiles(spark, small_dir).collect():
        vs = sorted(values[r.code])
        n = len(vs)
        assert r.n_values == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_distinct_patient_estimates(spark, data_root):
    path = f"{data_root}/sf0.1"
    occs = model.occurrences(model.table(path, "delivered_objects"))
    exact = {}
    for o in occs:
        if o["resource_type"] == "Patient":
            exact.setdefault(o["object_key"].split("/")[1], set()).add(o["resource_id"])
    got = {r.sender_code: r.est_patients for r in jobs.approx_distinct_patients_per_sender(spark, path).collect()}
    assert got.keys() == exact.keys()
    errors = sorted(abs(got[s] - len(ids)) / len(ids) for s, ids in exact.items())
    assert errors[-1] <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_numeric_ids_keep_their_digits_everywhere(spark):
    ids = ["1.50", "1e2", "12345678901234567890123456789012345678901234567890", "-0", "7"]
    entries = ",".join('{"resource": {"resourceType": "Patient", "id": %s}}' % i for i in ids)
    subject = '{"resource": {"resourceType": "Observation", "id": "o", "subject": {"reference": "Patient/1.50"}}}'
    objects = make_objects(spark, [("in/a.json", ('{"entry": [%s, %s]}' % (entries, subject)).encode(), 0)])
    flat = {r.ResourceID for r in flatten.flatten_objects(objects).collect()}
    latest = resources.latest_resources(resources.current_occurrences(objects))
    typed = {r.patient_id for r in resources.patients_table(latest).collect()}
    keyed = {r.resource_id for r in upsert_candidates(objects).collect()}
    assert flat == keyed == {*ids, "o"} and typed == set(ids)
    assert [r.dangling for r in resources.patient_references(objects).collect()] == [False]
