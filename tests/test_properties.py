"""Property tests: random bundles and random damage to them, checked against the model."""

import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bundleflat.operators import flatten
from tests import model
from tests.test_flatten import make_objects

text = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12)
scalar = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6), text, st.floats(allow_nan=False, allow_infinity=False))
leaf_or_container = st.recursive(scalar, lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(text, inner, max_size=3)), max_leaves=8)
resource = st.fixed_dictionaries(
    {},
    optional={
        "resourceType": st.one_of(st.sampled_from(["Patient", "Encounter", "Observation"]), scalar),
        "id": st.one_of(text, st.integers(0, 10**9), st.none(), st.lists(scalar, max_size=2)),
        "text": st.one_of(st.fixed_dictionaries({}, optional={"div": st.one_of(text, scalar)}), scalar),
        "extra": leaf_or_container,
    },
)
entry = st.one_of(st.none(), st.fixed_dictionaries({}, optional={"resource": st.one_of(resource, scalar), "fullUrl": text}))
bundle = st.fixed_dictionaries({}, optional={"entry": st.one_of(st.lists(entry, max_size=5), scalar), "id": text})
document = st.one_of(bundle, st.lists(st.one_of(bundle, scalar), max_size=3))


def encode(doc, indent, bom):
    body = json.dumps(doc, indent=indent, ensure_ascii=indent is None).encode("utf-8")
    return (b"\xef\xbb\xbf" if bom else b"") + body


damage = st.sampled_from(["none", "truncate", "twice", "stray_bracket", "stray_brace", "latin1", "trailing_comma", "spaces"])


def damaged(body: bytes, how: str) -> bytes:
    if how == "truncate":
        return body[: max(0, len(body) // 2)]
    if how == "twice":
        return body + b"\n" + body
    if how == "stray_bracket":
        return body + b"] x"
    if how == "stray_brace":
        return body + b"} x"
    if how == "latin1":
        return body + b"\xe9"
    if how == "trailing_comma":
        return body + b","
    if how == "spaces":
        return b" \r\n\t" + body + b"\n\n "
    return body


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(st.tuples(document, st.sampled_from([None, 0, 2]), st.booleans(), damage), min_size=1, max_size=40))
def test_flatten_equals_model_on_random_bodies(spark, cases):
    bodies = [(f"in/f{i}.json", damaged(encode(doc, indent, bom), how), i) for i, (doc, indent, bom, how) in enumerate(cases)]
    objects = make_objects(spark, bodies)
    rows = [
        dict(object_key=k, object_id=i + 1, size_bytes=len(b), content=b, content_type="application/json", uploaded_at=t)
        for i, (k, b, t) in enumerate(bodies)
    ]
    assert Counter(tuple(r) for r in flatten.flatten_objects(objects).collect()) == model.flat_rows(rows)
    readable = {r.object_key for r in flatten.parsed_bodies(objects).where("doc is not null").collect()}
    assert readable == {k for k, b, _ in bodies if model.parse_body(b)[0]}
