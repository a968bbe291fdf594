"""Position and previous row within ordered groups, without sending a group to one task.

A window partitioned by a group sorts each group inside one task, so a group holding a
large share of the rows becomes one huge task.  Here the rows are range-partitioned on
``(group, order)`` instead, so a hot group is cut into several contiguous slices, each
sorted by its own task.  Positions and previous rows are computed inside each slice, and the
slice edges are stitched with one summary row per (slice, group): its row count and its
last row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bundleflat.session import cut_lineage


def position_and_previous(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    n_slices: int | None = None,
) -> DataFrame:
    """``df`` plus ``seq`` (1-based position in its group by ``order``) and ``prev_<c>`` for
    each column ``c`` of ``carry`` (the previous row's value, null for the first row).

    ``order`` must make rows of a group distinct, as a tie-breaking id column does.
    """
    spark = df.sparkSession
    n = n_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds are sampled, so they can differ between two runs of the same plan; the slices
    # are written once, and every use below reads the same ones.
    sliced = cut_lineage(df.repartitionByRange(n, *group, *order).withColumn("_slice", F.spark_partition_id()), "slices")
    keys = ["_slice", *group]
    w = Window.partitionBy(*keys).orderBy(*order)
    local = sliced.select(
        "*",
        F.row_number().over(w).alias("_local_seq"),
        *[F.lag(c).over(w).alias(f"_local_prev_{c}") for c in carry],
    )
    # One summary row per (slice, group): how many rows it holds and its last row.
    summary = local.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.struct(*carry), F.col("_local_seq")).alias("_last"),
    )
    across = Window.partitionBy(*group).orderBy("_slice")
    summary = summary.select(
        *keys,
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(across).alias("_before"),
    )
    # Group values may be null; such rows form their own group, so the join is null-safe.
    renamed = summary.select(*[F.col(k).alias(f"_s_{k}") for k in keys], "_offset", "_before")
    on = F.lit(True)
    for k in keys:
        on = on & F.col(k).eqNullSafe(F.col(f"_s_{k}"))
    joined = local.join(renamed, on)
    first_here = F.col("_local_seq") == 1
    return joined.select(
        *df.columns,
        (F.col("_offset") + F.col("_local_seq")).cast("int").alias("seq"),
        *[
            F.when(first_here, F.col("_before")[c]).otherwise(F.col(f"_local_prev_{c}")).alias(f"prev_{c}")
            for c in carry
        ],
    )
