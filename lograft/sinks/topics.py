"""Writing records to Kafka or a record folder, and rows to files.

Kafka sinks need ``value`` (and optionally ``key``, ``topic``,
``partition``) columns; a record folder keeps the record schema partitioned
by topic and partition, plus the source position (``src_partition``,
``src_offset``) so readers can order and trace rows.

Writes that fail fail the query: nothing is dropped silently.  A stream
writes each micro-batch once to a file sink (exactly once through the
checkpoint) and at least once to Kafka.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lograft.sources.topics import is_kafka


def _as_binary(c: Column) -> Column:
    return c.cast("binary")


def topic_rows(df: DataFrame, topic: str, value: str = "value", key: str | None = None, partition: Column | None = None) -> DataFrame:
    """Rows shaped as output records; source columns ride along for files."""
    cols = [
        (_as_binary(F.col(key)) if key else F.lit(None).cast("binary")).alias("key"),
        _as_binary(F.col(value)).alias("value"),
        F.lit(topic).alias("topic"),
        (partition if partition is not None else F.lit(0)).cast("int").alias("partition"),
    ]
    extra = [c for c in ("src_partition", "src_offset") if c in df.columns]
    return df.select(*cols, *extra)


def with_source(records: DataFrame) -> DataFrame:
    """Records that stay in their partition, with the position they are copied from."""
    return records.withColumn("src_partition", F.col("partition")).withColumnRenamed("offset", "src_offset")


def _write(df: DataFrame, sink, checkpoint: str | None, partition_by: Sequence[str], fmt: str = "parquet", trigger=None):
    if df.isStreaming:
        w = df.writeStream.outputMode("append")
        if checkpoint:
            w = w.option("checkpointLocation", checkpoint)
        if trigger:
            w = w.trigger(**trigger)
        if is_kafka(sink):
            return w.format("kafka").options(**sink).start()
        if partition_by:
            w = w.partitionBy(*partition_by)
        return w.format(fmt).start(sink)
    if is_kafka(sink):
        df.write.format("kafka").options(**sink).save()
        return None
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.format(fmt).save(sink)
    return None


def write_partition(df: DataFrame, sink, topic: str, partition: int = 0, value: str = "value",
                    checkpoint: str | None = None, trigger=None) -> StreamingQuery | None:
    """Append keyless records to one fixed partition of ``topic``."""
    rows = topic_rows(df, topic, value, None, F.lit(partition))
    if is_kafka(sink):
        rows = rows.select("value", "topic", "partition")
    return _write(rows, sink, checkpoint, ("topic", "partition"), trigger=trigger)


def write_keyed(df: DataFrame, sink, topic: str, key: str = "key", value: str = "value", partition: str = "partition",
                checkpoint: str | None = None, trigger=None) -> StreamingQuery | None:
    """Write key/value records to the partitions given by column ``partition``."""
    rows = topic_rows(df, topic, value, key, F.col(partition))
    if is_kafka(sink):
        rows = rows.select("key", "value", "topic", "partition")
    return _write(rows, sink, checkpoint, ("topic", "partition"), trigger=trigger)


def write_files(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (),
                checkpoint: str | None = None, trigger=None) -> StreamingQuery | None:
    """Append rows to files (text needs one string column named ``value``)."""
    return _write(df, path, checkpoint, tuple(partition_by), fmt, trigger)
