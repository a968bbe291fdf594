"""Connected components of Patient ids against a union-find over the same links."""

from bundleflat.operators.identity import connected_components
from bundleflat.plans import jobs
from tests import model


def test_components_of_a_small_graph(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcdefg"], "id string")
    pairs = [("b", "c"), ("c", "d"), ("d", "a"), ("f", "g")]
    edges = spark.createDataFrame(pairs + [(d, s) for s, d in pairs], "src string, dst string")
    got = {r.id: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "f", "g": "f"}


def test_long_chain_converges(spark):
    ids = [f"n{i:03d}" for i in range(200)]
    nodes = spark.createDataFrame([(n,) for n in ids], "id string")
    pairs = list(zip(ids[1:], ids[:-1]))
    edges = spark.createDataFrame(pairs + [(d, s) for s, d in pairs], "src string, dst string")
    got = {r.component for r in connected_components(nodes, edges).collect()}
    assert got == {"n000"}


def union_find_persons(folder):
    occs = [o for o in model.occurrences(model.table(folder, "delivered_objects")) if o["resource_type"] == "Patient"]
    nodes = {o["resource_id"] for o in occs}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_ident = {}
    for o in occs:
        for ident in model.get(o["resource"], "identifier") or []:
            system, value = model.scalar_text(model.get(ident, "system")), model.scalar_text(model.get(ident, "value"))
            if system is not None and value is not None:
                key = (system, value.replace(" ", ""))
                if key in by_ident:
                    union(by_ident[key], o["resource_id"])
                else:
                    by_ident[key] = o["resource_id"]
        for link in model.get(o["resource"], "link") or []:
            ref = model.get(link, "other", "reference")
            if isinstance(ref, str) and ref.startswith("Patient/") and ref[8:] in nodes:
                union(o["resource_id"], ref[8:])
    comps = {n: find(n) for n in nodes}
    sizes = {}
    for c in comps.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {n: (c, sizes[c]) for n, c in comps.items()}


def test_persons_match_union_find(spark, small_dir):
    expected = union_find_persons(small_dir)
    got = {r.patient_id: (r.person_id, r.cluster_size) for r in jobs.link_patient_identities(spark, small_dir).collect()}
    assert got == expected


def test_person_summary_matches_model(spark, small_dir):
    from collections import defaultdict

    objects = model.table(small_dir, "delivered_objects")
    persons = union_find_persons(small_dir)
    patients = model.patients(objects)
    enc = model.encounters(objects)
    obs = model.observations(objects)
    ids = defaultdict(set)
    for pid, (person, _) in persons.items():
        ids[person].add(pid)
    expected = {}
    for person, members in ids.items():
        senders = {patients[p][6] for p in members if p in patients and patients[p][6] is not None}
        expected[person] = (
            len(members),
            len(senders),
            sum(1 for e in enc.values() if e[0] in members),
            sum(1 for o in obs.values() if o[0] in members),
        )
    got = {r.person_id: tuple(r)[1:] for r in jobs.person_level_summary(spark, small_dir).collect()}
    assert got == expected


def test_person_level_summary_reads_the_store_once(spark, small_dir, monkeypatch):
    from bundleflat.sources import objects

    calls, superseded = [], objects.superseded_words
    monkeypatch.setattr(objects, "superseded_words", lambda versions: calls.append(1) or superseded(versions))
    jobs.person_level_summary(spark, small_dir)
    assert len(calls) == 1
