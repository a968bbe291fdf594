"""Single operators over small frames built by the tests."""


from bundleflat.operators import deliveries, flatten


def test_delivery_columns(spark):
    df = spark.createDataFrame([("in", "/x/a.json"), ("in//x", "a.json"), (None, "a")], "folder_name string, file_name string")
    got = [tuple(r) for r in deliveries.normalize_keys(deliveries.check_deliveries(df)).collect()]
    assert got == [("in", "/x/a.json", "ok", "in/xa.json"), ("in//x", "a.json", "invalid_path", None), (None, "a", "missing_field", None)]


def test_count_and_preview(spark):
    df = spark.createDataFrame([(i % 3,) for i in range(10)], "v int")
    assert flatten.count_rows(df).first()["n_rows"] == 10
    assert [r.v for r in flatten.preview(df, 4, ["v"]).collect()] == [0, 0, 0, 0]
    assert flatten.preview(df, 20).count() == 10


def test_ancestor_folders_of_short_keys(spark):
    from pyspark.sql import functions as F

    from bundleflat.functions.paths import ancestor_folders

    df = spark.createDataFrame([("a.json",), ("a/b.json",), ("/x",), ("a//b",), ("",)], "k string")
    got = {r.k: r.a for r in df.select("k", ancestor_folders(F.col("k")).alias("a")).collect()}
    assert got == {"a.json": [], "a/b.json": ["a"], "/x": [""], "a//b": ["a", "a/"], "": []}
