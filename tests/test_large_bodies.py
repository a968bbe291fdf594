"""Valid bodies that a parser's default limits would refuse."""

import pytest
from pyspark.sql import functions as F

from bundleflat.functions.json_body import with_elements, with_entry_lists, with_parsed_body
from bundleflat.operators.flatten import project_resources
from bundleflat.operators.ordered import position_and_previous
from bundleflat.operators.structure import resource_path_values


def entries(spark, body):
    rows = spark.createDataFrame([(bytearray(body.encode()),)], "content binary")
    return with_parsed_body(rows).select(F.try_variant_get("doc", "$.entry[0].resource.id", "string")).first()[0]


def test_a_long_narrative_is_read(spark):
    body = '{"entry": [{"resource": {"id": "a", "text": {"div": "%s"}}}]}' % ("x" * (21 << 20))
    assert entries(spark, body) == "a"


def test_the_last_of_a_repeated_key_counts(spark):
    assert entries(spark, '{"entry": [{"resource": {"id": "a", "id": "b"}}]}') == "b"


def flat_rows(spark, body):
    lists = with_entry_lists(spark.createDataFrame([(bytearray(body.encode()),)], "content binary"))
    entries = with_elements(with_elements(lists, [], "entry_lists", "bundle_index", "entries"), [], "entries", "i", "entry")
    return project_resources(entries)


def test_a_body_too_large_for_one_value_gives_all_its_entries(spark):
    entry = '{"resource": {"id": %d, "text": {"div": "' + "x" * 1000 + '"}}}'
    n = 135_000
    body = '{"entry": [' + ", ".join(entry % i for i in range(n)) + "]}"
    assert len(body) > 135 << 20
    found = flat_rows(spark, body).agg(F.count("*"), F.count_distinct("resource_id"), F.min(F.length("text_div"))).first()
    assert tuple(found) == (n, n, 1000)
    assert flat_rows(spark, body + " {}").count() == 0


def test_numeric_ids_keep_every_digit(spark):
    numbers = ["7", "-0", "1.50", "1e2", "1234567890" * 5]
    text = r'a \"id\": 5, b'
    body = '{"entry": [%s]}' % ", ".join('{"resource": {"id" : %s , "text": {"div": "%s"}}}' % (x, text) for x in numbers)
    assert [tuple(r)[2:] for r in flat_rows(spark, body).collect()] == [(x, 'a "id": 5, b') for x in numbers]


def test_positions_do_not_depend_on_the_selected_columns(spark):
    n = 1_000_000
    rows = spark.range(n, numPartitions=8).select(
        (F.xxhash64("id") % 5).alias("g"), F.xxhash64("id", F.lit(1)).alias("at"), F.col("id").alias("extra")
    )
    placed = position_and_previous(rows, ["g"], ["at"], ["extra"], n_slices=16)
    sizes = {r.g: r["count"] for r in rows.groupBy("g").count().collect()}
    found = placed.select("g", "seq").groupBy("g").agg(F.count("*"), F.count_distinct("seq"), F.max("seq")).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {g: (k, k, k) for g, k in sizes.items()}


def test_a_depth_that_is_too_small_raises(spark):
    keys = "object_id bigint, object_key string, uploaded_at timestamp, bundle_index int, entry_index int"
    row = spark.sql("select parse_json('{\"a\": {\"b\": {\"c\": {\"d\": 1}}}}') as resource, 'Patient' as resource_type, 'p' as resource_id")
    for field in keys.split(", "):
        name, kind = field.split()
        row = row.withColumn(name, F.lit(None).cast(kind))
    assert resource_path_values(row).count() == 1
    with pytest.raises(Exception, match="nested deeper"):
        resource_path_values(row, max_depth=2).collect()
