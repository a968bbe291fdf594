"""Session-level helpers shared by operators: checkpoint folder and size-checked broadcast."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType, VariantType

# Largest number of rows a side may have to be broadcast to every executor.  A side is only
# broadcast after a count proves it is below this bound; otherwise the join shuffles.
DEFAULT_BROADCAST_ROWS = 200_000
# Largest amount of data, in bytes, a broadcast side may hold, checked with the row bound.
DEFAULT_BROADCAST_BYTES = 64 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage is cut with reliable checkpoints or written tables in this folder, never with a
    machine-local folder, so that lost executors do not lose intermediate results.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        # A single-process session has no shared folder to name: use a fresh private one.
        root = tempfile.mkdtemp(prefix="bundleflat-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in a fresh folder under the shared checkpoint
    folder and read it back.

    The plan runs once (a reliable RDD checkpoint of an unpersisted frame computes it twice),
    the copy survives lost executors, and later stages read it column-pruned.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def fits_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and at most ``max_bytes`` of data, by one aggregate.

    The byte figure adds the lengths of string and binary values, and of nested values written
    as JSON, to a fixed width for every other column, so a side with long texts does not fit just
    because it has few rows.
    """
    fixed = 0
    variable = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (StringType, BinaryType)):
            variable.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
            variable.append(F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)))
        else:
            fixed += 16
    width = F.lit(fixed)
    for v in variable:
        width = width + v
    n, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(width.cast("bigint")), F.lit(0))).first()
    return n <= max_rows and size <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Hint ``df`` for broadcast only when :func:`fits_broadcast` proves it small.

    Otherwise the plain DataFrame is returned and the join shuffles both sides, with adaptive
    execution free to split skewed partitions.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


def spread_bodies(df: DataFrame) -> DataFrame:
    """``df`` in as many partitions as the session's ``bundleflat.body.partitions`` says.

    Unset, as it should be for large tables, nothing is moved.  Set it where a table holds its
    bodies in a few large row groups, which Spark cannot split, and few tasks would parse them all.
    Streams are left as they are.
    """
    partitions = df.sparkSession.conf.get("bundleflat.body.partitions", None)
    return df if df.isStreaming or not partitions else df.repartition(int(partitions))
