"""Size-checked broadcasts: a side is hinted only under both the row and the byte bound."""

from pyspark.sql import functions as F

from bundleflat.session import broadcast_if_small


def _join_strategy(spark, small):
    big = spark.range(1000).select(F.col("id").alias("k"))
    plan = big.join(small, "k")._jdf.queryExecution().executedPlan().toString()
    return "BroadcastHashJoin" in plan


def test_broadcast_needs_both_bounds(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        narrow = spark.range(10).select(F.col("id").alias("k"), F.lit("x").alias("v"))
        assert _join_strategy(spark, broadcast_if_small(narrow))
        assert not _join_strategy(spark, broadcast_if_small(narrow, max_rows=5))
        wide = spark.range(10).select(F.col("id").alias("k"), F.repeat(F.lit("x"), 1000).alias("v"))
        assert not _join_strategy(spark, broadcast_if_small(wide, max_bytes=5000))
        nested = spark.range(10).select(F.col("id").alias("k"), F.array_repeat(F.lit("xy"), 500).alias("v"))
        assert not _join_strategy(spark, broadcast_if_small(nested, max_bytes=5000))
        assert _join_strategy(spark, broadcast_if_small(nested, max_bytes=100_000))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
