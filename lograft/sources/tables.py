"""Reading the record, changelog and log-file tables from a folder of Parquet.

A folder holds ``log_records.parquet`` (topic records), ``device_changes.parquet``
(the device table's changelog), ``access_files.parquet`` (lines of closed web
access log files) and ``firewall_rules.parquet`` (the rules defined on each firewall).  Readers only select and filter, so Spark pushes the
topic filter and the column list into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The record schema shared by topics, the topic export and the changelog.
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

ACCESS_FILES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("file_modified", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# Columns that identify one delivered record.
POSITION = ("topic", "partition", "offset")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def log_records(spark: SparkSession, folder: str, topics: str | tuple[str, ...] | None = None) -> DataFrame:
    """Topic records, optionally only those of some topics (pushed to the scan)."""
    df = read_table(spark, folder, "log_records")
    if topics is not None:
        df = df.where(F.col("topic") == topics) if isinstance(topics, str) else df.where(F.col("topic").isin(*topics))
    return df


def device_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "device_changes")


def access_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_files")
