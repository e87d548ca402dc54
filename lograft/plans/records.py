"""Jobs over raw topic records: progress, delivery audits, traffic and replay.

These read only record metadata and payload sizes, never the parsed text,
so each projects the few columns it needs before its first shuffle: copies
of a record are dropped on small rows, not on whole payloads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions.text import byte_length, decode_utf8, decode_utf8_or_empty, is_valid_utf8, literal_split
from lograft.functions.timeparts import MICROS_PER_HOUR, MICROS_PER_MINUTE, utc_trunc
from lograft.operators.ordered import jumps
from lograft.operators.records import render_list
from lograft.sinks.topics import with_source, write_keyed
from lograft.sources import tables
from lograft.sources.tables import POSITION

# Offsets per bucket when scanning a topic partition in offset order.
OFFSET_BUCKET = 1 << 20


def offset_progress(spark: SparkSession, folder: str) -> DataFrame:
    """How far each topic partition has been read, whatever the payload."""
    pos = tables.log_records(spark, folder).select(*POSITION).distinct()
    return pos.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
    )


def payload_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: rows, records, copies and the payload faults of records.

    Per-row facts are computed before the shuffle, so it moves a handful of
    numbers per row instead of the payload.
    """
    rows = tables.log_records(spark, folder).select(
        *POSITION,
        F.col("value").isNull().alias("null_value"),
        (byte_length("value") == 0).alias("empty_value"),
        (~is_valid_utf8("value")).alias("invalid_utf8"),
        F.col("key").isNull().alias("null_key"),
        byte_length("value").alias("size"),
    )
    rec = rows.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("null_value").alias("null_value"),
        F.first("empty_value").alias("empty_value"),
        F.first("invalid_utf8").alias("invalid_utf8"),
        F.first("null_key").alias("null_key"),
        F.first("size").alias("size"),
    )

    def n(flag):
        return F.count(F.when(F.col(flag), 1))

    return rec.groupBy("topic").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        n("null_value").alias("null_values"),
        n("empty_value").alias("empty_values"),
        n("invalid_utf8").alias("invalid_utf8"),
        n("null_key").alias("null_keys"),
        F.max("size").cast("bigint").alias("max_value_bytes"),
    )


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Positions delivered in more than one row, with the number of rows."""
    pos = tables.log_records(spark, folder).select(*POSITION)
    return pos.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


def dedup_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered record exactly once, all six columns unchanged."""
    return tables.log_records(spark, folder).select(*tables.RECORD_SCHEMA.fieldNames()).distinct()


def producer_retries(spark: SparkSession, folder: str, within_seconds: int = 5) -> DataFrame:
    """Records sent again: same topic, key and payload within a few seconds.

    A group is one message and its resends; NULL keys group together.
    Payloads are compared by their SHA-256, so that no shuffle moves them.
    """
    rec = (
        tables.log_records(spark, folder)
        .where(F.col("value").isNotNull() & (byte_length("value") > 0))
        .select("topic", "key", F.unhex(F.sha2("value", 256)).alias("value"), "partition", "offset", "timestamp")
        .distinct()
    )
    # The first record of each payload comes from a partial aggregate, so a
    # heartbeat line repeated for months is no task of its own.
    first = (
        rec.groupBy("topic", F.col("key").alias("_key"), "value")
        .agg(F.min(F.struct("timestamp", "partition", "offset")).alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(F.col("topic").alias("_topic"), "_key", F.col("value").alias("_value"), "_first")
    )
    d = rec.join(first, (F.col("topic") == F.col("_topic")) & F.col("key").eqNullSafe(F.col("_key")) & (F.col("value") == F.col("_value")))
    delay = F.unix_micros("timestamp") - F.unix_micros("_first.timestamp")
    return d.where(
        ((F.col("partition") != F.col("_first.partition")) | (F.col("offset") != F.col("_first.offset")))
        & (delay <= within_seconds * 1_000_000)
    ).select(
        "topic", "partition", "offset",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        F.floor(delay / 1000).cast("bigint").alias("delay_ms"),
    )


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing offsets between the first and last offset present."""
    pos = tables.log_records(spark, folder).select(*POSITION).distinct()
    return jumps(pos, ("topic", "partition"), "offset", OFFSET_BUCKET).select(
        "topic", "partition",
        (F.col("before") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("before") - 1).alias("missing"),
    )


def _record_facts(spark: SparkSession, folder: str, *extra) -> DataFrame:
    """Distinct records reduced to small facts: time, key text, size, emptiness."""
    return (
        tables.log_records(spark, folder)
        .select(
            *POSITION, "timestamp", "key",
            F.coalesce(byte_length("value"), F.lit(0)).cast("bigint").alias("size"),
            F.col("value").isNull().alias("null_value"),
            *extra,
        )
        .distinct()
    )


def topic_throughput_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Records and payload bytes per topic and UTC minute of arrival."""
    r = _record_facts(spark, folder)
    return (
        r.select("topic", utc_trunc("timestamp", MICROS_PER_MINUTE).alias("minute"), "size", "null_value")
        .groupBy("topic", "minute")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("size").cast("bigint").alias("bytes"),
            F.count(F.when(F.col("null_value") | (F.col("size") == 0), 1)).alias("null_or_empty"),
        )
    )


def hot_keys(spark: SparkSession, folder: str, min_share: float = 0.05) -> DataFrame:
    """Keys holding at least ``min_share`` of their topic's records."""
    r = _record_facts(spark, folder)
    per_key = r.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = per_key.groupBy("topic").agg(F.sum("records").alias("_n"))
    j = per_key.where(F.col("key").isNotNull()).join(totals, "topic")
    share = F.col("records") / F.col("_n")
    return j.where(share >= min_share).select(
        "topic", decode_utf8("key").alias("key_text"), "records", share.alias("share")
    )


def record_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Payload sizes per topic with exact nearest-rank percentiles.

    ``percentile_disc`` keeps one counter per distinct size, not per row,
    and merges partial counts across tasks.
    """
    r = _record_facts(spark, folder).where(~F.col("null_value"))
    return r.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("size").alias("min_bytes"),
        F.max("size").alias("max_bytes"),
        F.avg("size").alias("mean_bytes"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY size)").cast("bigint").alias("p50_bytes"),
        F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY size)").cast("bigint").alias("p99_bytes"),
    )


def host_activity_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Records and bytes per sending host (record key), topic and UTC hour."""
    r = _record_facts(spark, folder)
    return (
        r.select(decode_utf8("key").alias("host"), "topic", utc_trunc("timestamp", MICROS_PER_HOUR).alias("hour"), "size")
        .groupBy("host", "topic", "hour")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("size").cast("bigint").alias("bytes"))
    )


def partition_balance(spark: SparkSession, folder: str) -> DataFrame:
    """How evenly each topic's distinct records spread over its partitions."""
    pos = tables.log_records(spark, folder).select(*POSITION).distinct()
    per = pos.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("topic").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.min("n").alias("min_records"),
        F.max("n").alias("max_records"),
        F.avg("n").alias("mean_records"),
        (F.max("n") / F.avg("n")).alias("imbalance"),
    )


def replay_partition(
    spark: SparkSession,
    folder: str,
    topic: str = "pipes",
    partition: int = 0,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Replay one topic partition by offset range, split on pipes and rendered.

    ``start`` is inclusive and ``end`` exclusive; both filters reach the
    Parquet scan.
    """
    df = tables.log_records(spark, folder, topic).where(F.col("partition") == partition)
    if start is not None:
        df = df.where(F.col("offset") >= start)
    if end is not None:
        df = df.where(F.col("offset") < end)
    df = df.select("offset", "value").distinct()
    fields = literal_split(decode_utf8_or_empty("value"), "|")
    return df.select(F.col("offset").alias("src_offset"), fields.alias("fields")).withColumn(
        "rendered", render_list("fields")
    )


def replay_and_split(spark: SparkSession, folder: str) -> DataFrame:
    """Partition 0 of topic ``pipes`` from its start, split and rendered."""
    return replay_partition(spark, folder, "pipes", 0)


def delimited_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Pipe records of every partition counted by number of fields."""
    df = tables.log_records(spark, folder, "pipes").select(*POSITION, "value").distinct()
    fields = literal_split(decode_utf8_or_empty("value"), "|")
    return (
        df.select(F.size(fields).alias("field_count"), F.exists(fields, lambda f: F.trim(f, F.lit(" ")) == "").alias("e"))
        .groupBy("field_count")
        .agg(F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("e"), 1)).alias("with_empty"))
    )


REPLAY_TOPICS = ("events", "fwlogs")
REPLAY_START = dt.datetime(2025, 2, 10, tzinfo=dt.timezone.utc)


def replay_from(spark: SparkSession, folder: str, topics, start: dt.datetime) -> DataFrame:
    """Every record of the topics' partitions from the first at or after ``start``.

    The start offset per partition is one small aggregate; records then pass
    a plain range filter.
    """
    rec = tables.log_records(spark, folder, tuple(topics))
    at_or_after = F.col("timestamp") >= F.timestamp_micros(F.lit(int(start.timestamp() * 1_000_000)))
    starts = rec.where(at_or_after).groupBy("topic", "partition").agg(F.min("offset").alias("_start"))
    j = rec.join(starts, ["topic", "partition"]).where(F.col("offset") >= F.col("_start"))
    return j.select(*tables.RECORD_SCHEMA.fieldNames()).distinct()


def replay_from_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill of ``events`` and ``fwlogs`` from 2025-02-10 00:00 UTC."""
    return replay_from(spark, folder, REPLAY_TOPICS, REPLAY_START)


def write_replay(spark: SparkSession, folder: str, sink, topics=REPLAY_TOPICS, start: dt.datetime = REPLAY_START) -> None:
    """Send replayed records, keys included, to the topics and partitions they came from.

    ``sink`` is a record folder or Kafka options.  Each call appends, so a
    replay that is run twice arrives twice.
    """
    for topic in topics:
        write_keyed(with_source(replay_from(spark, folder, (topic,), start)), sink, topic)


def keyed_partition(n: int):
    """Output partition of a record: a hash of its source position.

    Repeatable, independent of the key (one key spreads over partitions),
    and even by bytes because positions are unique and hashes uniform.
    """
    return F.pmod(F.xxhash64("src_partition", "src_offset"), F.lit(n)).cast("int")


def keyed_publish(spark: SparkSession, folder: str, n: int = 12) -> DataFrame:
    """Shipper records re-keyed for publishing over ``n`` output partitions."""
    return rekeyed(tables.log_records(spark, folder, "shipper").select("partition", "offset", "key", "value").distinct(), n)


def rekeyed(records: DataFrame, n: int) -> DataFrame:
    """Records with their source position and the one of ``n`` output partitions they go to."""
    df = records.withColumnsRenamed({"partition": "src_partition", "offset": "src_offset"})
    return df.select("src_partition", "src_offset", "key", "value", keyed_partition(n).alias("partition"))
