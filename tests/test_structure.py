"""Walking resource trees: every leaf of deep and mixed resources, and shape conflicts."""

import json

import pytest
from pyspark.sql import functions as F

from bundleflat.operators import flatten, resources, structure
from tests.test_flatten import make_objects


def occurrences_of(spark, docs):
    bodies = [(f"in/f{i}.json", json.dumps(d).encode(), i) for i, d in enumerate(docs)]
    return resources.entry_occurrences(make_objects(spark, bodies))


def test_deep_resource_leaves_are_all_found(spark):
    deep = {"v": 1}
    for i in range(20):
        deep = {f"k{i}": [deep]}
    doc = {"entry": [{"resource": {"resourceType": "Observation", "id": "o", "x": deep, "s": "t"}}]}
    occ = occurrences_of(spark, [doc])
    assert structure.max_nesting(occ) == 42
    leaves = {(r.path, r.kind, r.value) for r in structure.resource_path_values(occ).collect()}
    inner = "".join(f".k{i}[0]" for i in reversed(range(20)))
    assert leaves == {("$.resourceType", "string", "Observation"), ("$.id", "string", "o"), ("$.s", "string", "t"), (f"$.x{inner}.v", "number", "1")}


def test_depth_does_not_add_steps(spark):
    deep = 1
    for _ in range(300):
        deep = [deep]
    occ = occurrences_of(spark, [{"entry": [{"resource": {"resourceType": "Goal", "id": "g", "x": deep}}]}])
    leaves = structure.resource_path_values(occ)
    assert leaves._jdf.queryExecution().analyzed().toString().count("Generate") == occ._jdf.queryExecution().analyzed().toString().count("Generate")
    assert ("$.x" + "[0]" * 300, "number", "1") in {(r.path, r.kind, r.value) for r in leaves.collect()}


def test_leaf_text_is_that_of_the_variant(spark):
    numbers = "1.50 100.0 1e3 1E+25 -0.0 1e-7 0.1 12345678901234567890 123456789012345678901234567890123456789012 0.00000001 1.7976931348623157e308"
    fields = ", ".join(f'"n{i}": {n}' for i, n in enumerate(numbers.split()))
    body = '{"entry": [{"resource": {"resourceType": "Goal", "id": "g", "t": true, "z": null, "s": "a\\u0001\\n\\"\u00e9\U0001f600", %s}}]}' % fields
    occ = resources.entry_occurrences(make_objects(spark, [("in/f.json", body.encode(), 0)]))
    got = {r.path: r.value for r in structure.resource_path_values(occ).collect()}
    assert len(got) == 5 + len(numbers.split())
    row = occ.select(*[F.try_variant_get("resource", path, "string").alias(path[2:]) for path in got]).first()
    assert got == {f"$.{name}": value for name, value in row.asDict().items()}


def test_shape_conflicts_between_files(spark):
    docs = [
        {"entry": [{"resource": {"resourceType": "Patient", "id": "a", "gender": "male", "name": [{"family": "X"}]}}]},
        {"entry": [{"resource": {"resourceType": "Patient", "id": "b", "gender": 3, "name": {"family": "Y"}}}]},
        {"entry": [{"resource": {"resourceType": "Patient", "id": "c", "gender": None}}]},
    ]
    got = {(r.path, r.shape, r.n_files) for r in structure.field_shape_conflicts(occurrences_of(spark, docs)).collect()}
    assert got == {("$.gender", "string", 1), ("$.gender", "number", 1), ("$.name", "array", 1), ("$.name", "object", 1)}


def test_inferred_schema_covers_every_type(spark):
    docs = [{"entry": [{"resource": {"resourceType": "Patient", "id": "a"}}, {"resource": {"resourceType": "Encounter", "id": 5}}]}]
    objects = make_objects(spark, [("in/a.json", json.dumps(docs[0]).encode(), 0)])
    bundles = flatten.explode_bundles(flatten.parsed_bodies(objects))
    got = {r.scope: r.n_documents for r in structure.infer_bundle_schema(bundles, resources.entry_occurrences(objects)).collect()}
    assert got == {"Bundle": 1, "Patient": 1, "Encounter": 1}


def test_too_small_a_depth_raises(spark):
    occ = occurrences_of(spark, [{"entry": [{"resource": {"resourceType": "Patient", "id": "a", "name": [{"family": "X"}]}}]}])
    assert structure.resource_path_values(occ, max_depth=4).count() == 3
    with pytest.raises(Exception, match="nested deeper than 3 levels"):
        structure.resource_path_values(occ, max_depth=3).select("path").collect()


def resources_of(spark, *found):
    doc = {"entry": [{"resource": r} for r in found]}
    return resources.entry_resources(make_objects(spark, [("in/f.json", json.dumps(doc).encode(), 0)]))


def test_resources_without_type_or_id_keep_their_leaves(spark):
    found = resources_of(spark, {"id": "a"}, {"resourceType": "Patient"}, "text", None)
    leaves = {(r.entry_index, r.path, r.value) for r in structure.resource_path_values(found).collect()}
    assert leaves == {(0, "$.id", "a"), (1, "$.resourceType", "Patient")}


def test_conformance_accepts_valid_resources_and_names_broken_rules(spark):
    def care_plan(reference):
        return {"resourceType": "CarePlan", "id": "c", "subject": {"reference": reference}}

    urn = "urn:uuid:0c3151bd-1cbf-4d64-b04d-cd9187a4c6e0"
    valid = ["Patient/1", "Patient/1/_history/2", "#p", "https://example.com/base/Patient/1", urn, "urn:oid:1.2.40.3"]
    found = resources_of(
        spark, *map(care_plan, valid), care_plan("Patient 1"), {"id": "x"}, {"resourceType": "Patient"}, {"resourceType": "Pet", "id": "y"}
    )
    broken = {(r.entry_index, r.rule, r.element) for r in structure.conformance_violations(found).collect()}
    n = len(valid)
    assert broken == {
        (n, "reference_format", "subject.reference"),
        (n + 1, "required", "resourceType"),
        (n + 2, "required", "id"),
        (n + 3, "unknown_resource_type", "resourceType"),
    }


def test_typed_resources_follow_the_given_map(spark):
    found = resources_of(
        spark,
        {"resourceType": "Patient", "id": "a", "gender": "male", "meta": {"lastUpdated": "2026-10-02T00:00:00Z"}},
        {"resourceType": "Patient", "id": "a", "gender": "other", "meta": {"lastUpdated": "2026-10-01T00:00:00Z"}},
        {"resourceType": "Goal", "id": "g", "priority": 3},
        {"resourceType": "Encounter", "id": "e"},
    )
    path_map = {"Patient": [("$.gender", "gender", "string")], "Goal": [("$.priority", "gender", "int")]}
    every = structure.typed_resources(found, path_map)
    got = {(r.resource_type, r.resource_id, r.Patient and r.Patient.gender, r.Goal and r.Goal.gender) for r in every.collect()}
    assert got == {("Patient", "a", "male", None), ("Goal", "g", None, 3)}
    goals = structure.typed_tables_from_path_map(found, path_map)["Goal"]
    assert [tuple(r) for r in goals.collect()] == [("g", 3)]
