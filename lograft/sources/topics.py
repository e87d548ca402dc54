"""Reading topic records in batch or as a stream, from Kafka or a record folder.

Two transports share the record schema (key, value, topic, partition,
offset, timestamp):

* **Kafka**: ``source`` is a dict of Kafka options holding at least
  ``kafka.bootstrap.servers``.  Spark's connector tracks offsets in the
  stream's checkpoint, which replaces a consumer group.
* **Record folder**: ``source`` is a path of Parquet files with the record
  schema (an export of topics, or the output of :mod:`lograft.sinks.topics`).
  New files are picked up by the streaming file source; each file is read
  once, and the checkpoint remembers which.

Both give the same DataFrame, so every job runs unchanged on either.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.sources.tables import ACCESS_FILES_SCHEMA, RECORD_SCHEMA

RECORD_COLUMNS = RECORD_SCHEMA.fieldNames()


def is_kafka(source) -> bool:
    return isinstance(source, dict) and "kafka.bootstrap.servers" in source


def _kafka_records(df: DataFrame) -> DataFrame:
    return df.select(
        "key", "value", "topic", "partition", "offset", F.col("timestamp").cast("timestamp").alias("timestamp")
    )


def read_topic(
    spark: SparkSession,
    source,
    topic: str,
    start: str = "earliest",
    max_per_trigger: int | None = None,
    streaming: bool = True,
) -> DataFrame:
    """All records of ``topic``, without end when ``streaming``.

    ``max_per_trigger`` caps one micro-batch: offsets for Kafka, files for a
    record folder.  A restarted stream resumes from its checkpoint, not from
    ``start``.
    """
    if is_kafka(source):
        r = spark.readStream if streaming else spark.read
        r = r.format("kafka").options(**source).option("subscribe", topic).option("startingOffsets", start)
        if max_per_trigger and streaming:
            r = r.option("maxOffsetsPerTrigger", max_per_trigger)
        return _kafka_records(r.load())
    if streaming:
        r = spark.readStream.schema(RECORD_SCHEMA)
        if max_per_trigger:
            r = r.option("maxFilesPerTrigger", max_per_trigger)
        df = r.parquet(source)
    else:
        df = spark.read.schema(RECORD_SCHEMA).parquet(source)
    return df.where(F.col("topic") == topic).select(*RECORD_COLUMNS)


def read_partition(
    spark: SparkSession,
    source,
    topic: str,
    partition: int,
    start: int | None = None,
    end: int | None = None,
    streaming: bool = False,
) -> DataFrame:
    """One partition of a topic from ``start`` (inclusive) to ``end`` (exclusive).

    No position is saved: every run replays from ``start`` (or the first
    offset).  ``end`` applies to batch reads.
    """
    if is_kafka(source):
        r = spark.readStream if streaming else spark.read
        r = r.format("kafka").options(**source).option("assign", json.dumps({topic: [partition]}))
        if start is not None:
            r = r.option("startingOffsets", json.dumps({topic: {str(partition): start}}))
        else:
            r = r.option("startingOffsets", "earliest")
        if end is not None and not streaming:
            r = r.option("endingOffsets", json.dumps({topic: {str(partition): end}}))
        return _kafka_records(r.load())
    df = read_topic(spark, source, topic, streaming=streaming).where(F.col("partition") == partition)
    if start is not None:
        df = df.where(F.col("offset") >= start)
    if end is not None:
        df = df.where(F.col("offset") < end)
    return df


def read_lines(spark: SparkSession, path: str, streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of log files as records: ``file_path``, ``value`` bytes, no position.

    Streams read each closed file once, including files added after a
    restart; lines appended to a file already read are not seen, so point
    the reader at rotated files.
    """
    r = spark.readStream if streaming else spark.read
    if streaming and max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    df = r.format("text").load(path)
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("value").cast("binary").alias("value"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
    )


def read_access_table(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """An ``access_files`` table (file path, close time, line) as a batch or stream."""
    if streaming:
        return spark.readStream.schema(ACCESS_FILES_SCHEMA).parquet(path)
    return spark.read.schema(ACCESS_FILES_SCHEMA).parquet(path)
