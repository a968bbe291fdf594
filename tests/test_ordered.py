"""Ordered positions and previous rows, checked against a plain sort on skewed groups."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from bundleflat.operators.ordered import position_and_previous
from bundleflat.plans import jobs
from tests import model


def test_hot_group_spread_over_slices_matches_window(spark):
    rng = random.Random(7)
    rows = [("hot", rng.randrange(10_000), i) for i in range(3000)]  # one group holds most rows
    rows += [(f"g{i % 50}", rng.randrange(10_000), 3000 + i) for i in range(1000)]
    df = spark.createDataFrame(rows, "g string, t int, id int")
    got = position_and_previous(df, ["g"], ["t", "id"], ["id", "t"], n_slices=16)
    w = Window.partitionBy("g").orderBy("t", "id")
    expected = df.select("*", F.row_number().over(w).alias("seq"), F.lag("id").over(w).alias("prev_id"), F.lag("t").over(w).alias("prev_t"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_timeline_matches_model(spark, small_dir):
    enc = model.encounters(model.table(small_dir, "delivered_objects"))
    per = {}
    for eid, (pid, _, _, start, _, _) in enc.items():
        if pid is not None and start is not None:
            per.setdefault(pid, []).append((start, eid))
    expected = {}
    for pid, items in per.items():
        items.sort()
        for i, (start, eid) in enumerate(items):
            prev = items[i - 1] if i else None
            gap = (start - prev[0]).total_seconds() / 3600 if prev else None
            expected[eid] = (pid, i + 1, prev[1] if prev else None, None if gap is None else round(gap, 6))
    got = {
        r.encounter_id: (r.patient_id, r.seq, r.prev_encounter_id, None if r.gap_hours is None else round(r.gap_hours, 6))
        for r in jobs.patient_encounter_timeline(spark, small_dir).collect()
    }
    assert got == expected


def test_null_group_is_its_own_group(spark):
    rows = [(None, 1, 1), (None, 2, 2), ("a", 1, 3)]
    df = spark.createDataFrame(rows, "g string, t int, id int")
    got = sorted(((r.g or ""), r.seq, r.prev_id) for r in position_and_previous(df, ["g"], ["t", "id"], ["id"], n_slices=4).collect())
    assert got == [("", 1, None), ("", 2, 1), ("a", 1, None)]
