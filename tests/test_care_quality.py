"""Returns to hospital, implausible values and the history of patient details, against plain Python."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import groupby
from statistics import median

import pytest

from bundleflat.operators.care_quality import implausible_observations, inpatient_returns
from bundleflat.operators.patient_history import patient_detail_history
from bundleflat.plans import jobs
from tests import model

DAY = timedelta(days=1)


def test_returns_equal_a_comparison_of_all_stays(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        start = datetime(2024, 1, 1) + DAY * rng.randrange(500)
        # Some stays end before they start, and must not count as their own return.
        end = None if rng.random() < 0.1 else start + DAY * rng.randrange(-9, 20)
        rows.append(("Encounter", f"e{i}", f"p{rng.randrange(60)}", f"in/s{i % 3}/f.json", rng.choice(["inpatient"] * 5 + ["ambulatory", None]),
                     rng.choice(["finished", None, "cancelled"]), None if i % 50 == 0 else start, end))
    latest = spark.createDataFrame(rows, "resource_type string, resource_id string, patient_id string, object_key string, "
                                   "class_code string, status string, start_at timestamp, end_at timestamp")
    persons = {f"p{k}": f"p{k % 40}" for k in range(55)}
    stays = [r for r in rows if r[4] == "inpatient" and r[5] != "cancelled" and r[6] and r[2] in persons]
    expected = defaultdict(lambda: [0, 0])
    for a in stays:
        if a[7]:
            back = any(a is not b and persons[a[2]] == persons[b[2]] and a[7] < b[6] <= a[7] + 30 * DAY for b in stays)
            count = expected[a[3].split("/")[1], a[7].date().replace(day=1)]
            count[0] += 1
            count[1] += back
    got = inpatient_returns(latest, spark.createDataFrame(list(persons.items()), "patient_id string, person_id string"))
    assert {(r.sender_code, r.month): [r.n_discharges, r.n_returned] for r in got.collect()} == dict(expected)


def far_values(rows):
    groups = defaultdict(list)
    for r in rows:
        if r[2] is not None and r[4] is not None:
            groups[r[2], r[3]].append(r)
    out = {}
    for members in groups.values():
        mid = median(r[4] for r in members)
        spread = median(abs(r[4] - mid) for r in members)
        for r in members:
            score = 0.6745 * (r[4] - mid) / spread if spread else None
            if (r[4] != mid) if score is None else abs(score) > 3.5:
                out[r[0]] = (mid, score)
    return out


def test_values_far_from_the_median(spark):
    rng = random.Random(5)
    rows = [(f"o{i}", "p", rng.choice(["a", "b", None]), rng.choice(["kg", None]), float(round(rng.gauss(70, 5)))) for i in range(500)]
    rows += [("high", "p", "a", None, 700.0), ("low", None, "b", "kg", -7.0), ("none", "p", "a", "kg", None), ("one", "p", "x", "kg", 1.0)]
    rows += [(f"c{i}", "p", "constant", "kg", 1.0 if i else 2.0) for i in range(5)]
    df = spark.createDataFrame(rows, "observation_id string, patient_id string, code string, unit string, value double")
    got = {r.observation_id: (r.median_value, r.score) for r in implausible_observations(df).collect()}
    expected = far_values(rows)
    assert {"high", "low", "c0"} <= expected.keys() == got.keys()
    assert all(got[k] == pytest.approx(expected[k]) for k in got if got[k][1] is not None) and got["c0"] == (1.0, None)
    assert implausible_observations(df.where("false")).count() == 0


def test_whole_table_of_values(spark, small_dir):
    rows = [(k, o[0], o[3], o[6], o[5]) for k, o in model.observations(model.table(small_dir, "delivered_objects")).items()]
    assert {r.observation_id for r in jobs.implausible_observations(spark, small_dir).collect()} == far_values(rows).keys()


def test_details_that_return_start_a_new_period(spark):
    rng = random.Random(6)
    rows = [("Patient", f"p{rng.randrange(8)}", datetime(2024, 1, 1) + DAY * rng.randrange(90), i, 0, 0, rng.choice(["A", "a", None]),
             None, "male", rng.choice(["1980-01-02", "1980-01-02", "1980"]), None) for i in range(300)]
    df = spark.createDataFrame(rows, "resource_type string, resource_id string, uploaded_at timestamp, object_id long, bundle_index int, "
                               "entry_index int, family string, given string, gender string, birth_text string, national_id string")
    expected = set()
    for patient, deliveries in groupby(sorted(rows, key=lambda r: r[1:4]), key=lambda r: r[1]):
        periods = [list(g) for _, g in groupby(deliveries, key=lambda r: (r[6], len(r[9]) == 10))]
        for k, period in enumerate(periods):
            until = periods[k + 1][0][2] if k + 1 < len(periods) else None
            expected.add((patient, k + 1, period[0][6], period[0][2], until, len(period)))
    got = patient_detail_history(df).collect()
    assert len(got) == len(expected)
    assert {(r.patient_id, r.seq, r.family, r.valid_from, r.valid_to, r.n_deliveries) for r in got} == expected


def test_inpatient_returns_reads_the_store_once(spark, small_dir, monkeypatch):
    from bundleflat.sources import objects

    calls, superseded = [], objects.superseded_words
    monkeypatch.setattr(objects, "superseded_words", lambda versions: calls.append(1) or superseded(versions))
    jobs.inpatient_returns(spark, small_dir)
    assert len(calls) == 1
