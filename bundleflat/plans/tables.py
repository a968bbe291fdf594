"""Loading the input tables of a deployment from one folder of Parquet files.

The folder holds ``delivered_objects``, ``upload_requests``, ``process_requests`` and
``senders``, each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bundleflat.sources.objects import read_object_table


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def objects(spark: SparkSession, folder: str) -> DataFrame:
    return read_object_table(spark, table_path(folder, "delivered_objects"))


def upload_requests(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "upload_requests"))


def process_requests(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "process_requests"))


def senders(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "senders"))
