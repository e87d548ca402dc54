"""The jobs as restartable Structured Streaming queries.

Every job reads records with :func:`lograft.sources.topics.read_topic` (Kafka
or a record folder), drops copies of a record, applies
the same column builders as the batch jobs, and writes through a checkpoint,
so a stopped query resumes where it stopped without losing or repeating
output (file sinks and ``foreachBatch`` writes keyed by batch id are
exactly once; Kafka sinks at least once).

No job sets a watermark, so no record is lost for arriving late.  In return
the state grows: by one range of offsets per gap in a topic partition
(:mod:`lograft.streaming.deliveries`), and by one row per counted window.  Jobs
that count also keep one position per record read.  Set ``spark.sql.streaming.stateStore.providerClass`` to RocksDB, which
keeps it on disk, and start a job on a new checkpoint when a topic is replaced.
The device table is kept in Parquet as a base and its changes, not in the driver.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lograft.functions import layouts as L
from lograft.functions.text import decode_utf8
from lograft.operators import devices as dev
from lograft.plans import applog, firewall, windowed
from lograft.plans.common import SRC
from lograft.plans.records import rekeyed
from lograft.sinks.topics import write_files, write_keyed, write_partition
from lograft.sources.tables import POSITION
from lograft.streaming.deliveries import first_deliveries
from lograft.streaming.keyed_table import read_last_changes, write_changes
from lograft.sources.topics import read_topic


def distinct_stream(records: DataFrame) -> DataFrame:
    """Drop copies of a record (same position), however late anything arrives.

    There is no watermark: a partition that lags behind the others, or a
    backfill of old records, would fall behind it and be lost.  The state
    keeps one position per record read: for streams that are aggregated
    afterwards and written in update or complete mode, where
    :func:`~lograft.streaming.deliveries.first_deliveries` cannot be used.
    """
    return records.dropDuplicates(list(POSITION))


def lines(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("timestamp").alias("record_ts"),
        decode_utf8("value").alias("line"),
    )


def app_log_stream(records: DataFrame) -> DataFrame:
    """The parsed application log of records from which copies have been dropped."""
    cols = L.app_log_columns("line")
    return lines(records).select(*SRC, "record_ts", "line", *[c.alias(n) for n, c in cols.items()])


def observe_progress(records: DataFrame, partitions: int, name: str = "progress") -> DataFrame:
    """Attach per-batch metrics: records read and the last offset of every partition.

    They are computed before any filter, so empty and unparseable records
    count.  Read them from ``query.lastProgress["observedMetrics"]``: the
    offset of partition 3 is ``last_offset_3``, NULL if the batch held none of
    its records.  ``partitions`` is the topic's number of partitions;
    ``last_partition`` shows when the topic has grown beyond it.
    """
    last = [F.max(F.when(F.col("partition") == i, F.col("offset"))).alias(f"last_offset_{i}") for i in range(partitions)]
    return records.observe(name, F.count(F.lit(1)).alias("records"), F.max("partition").alias("last_partition"), *last)


def _trigger(available_now: bool):
    return {"availableNow": True} if available_now else None


def start_forward(
    spark: SparkSession, source, sink, checkpoint: str, available_now: bool = False, partitions: int = 16
) -> StreamingQuery:
    """Forward the address and message of every matching ``events`` line.

    Each value goes as a keyless record to topic ``error``, partition 0.  The
    last offset read of each of the topic's ``partitions`` is reported per batch.
    """
    records = observe_progress(read_topic(spark, source, "events"), partitions)
    out = applog.forward_records(app_log_stream(first_deliveries(records)))
    return write_partition(out, sink, "error", 0, "value", checkpoint, _trigger(available_now))


def start_keyed_publish(
    spark: SparkSession, source, sink, topic: str, checkpoint: str, n: int = 12, available_now: bool = False
) -> StreamingQuery:
    """Publish shipper records with their keys to ``topic``, spread evenly over its ``n`` partitions."""
    out = rekeyed(first_deliveries(read_topic(spark, source, "shipper")), n)
    return write_keyed(out, sink, topic, checkpoint=checkpoint, trigger=_trigger(available_now))


def _start_updates(counts: DataFrame, out_dir: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Write the rows that a batch changed under its id; a rewritten batch overwrites its folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    w = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def read_updates(spark: SparkSession, out_dir: str, keys: tuple[str, ...]) -> DataFrame:
    """The newest row of each key that a counting job has written."""
    u = spark.read.parquet(out_dir).drop("batch")
    rest = [c for c in u.columns if c not in (*keys, "batch_id")]
    last = u.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch_id").alias("l"))
    return last.select(*[F.col(c) if c in keys else F.col("l")[c].alias(c) for c in u.columns if c != "batch_id"])


def start_progress(spark: SparkSession, source, table_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the per-partition progress table current, rewritten after each batch."""
    agg = distinct_stream(_all_topics(spark, source)).groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    w = agg.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def _all_topics(spark: SparkSession, source) -> DataFrame:
    from lograft.sources.tables import RECORD_SCHEMA

    if isinstance(source, dict):
        return spark.readStream.format("kafka").option("startingOffsets", "earliest").options(**source).option("subscribePattern", ".*").load().select(
            "key", "value", "topic", "partition", "offset", F.col("timestamp").cast("timestamp"))
    return spark.readStream.schema(RECORD_SCHEMA).parquet(source)


def start_archive(spark: SparkSession, source, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Archive matched application-log rows as Parquet by arrival day, exactly once."""
    rows = applog.archive_rows(app_log_stream(first_deliveries(read_topic(spark, source, "events"))))
    return write_files(rows, path, "parquet", ("record_date",), checkpoint, _trigger(available_now))


def start_dedup(spark: SparkSession, source, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Write each delivered record once, partitioned by topic."""
    clean = first_deliveries(_all_topics(spark, source))
    return write_files(clean, path, "parquet", ("topic",), checkpoint, _trigger(available_now))


# ------------------------------------------------------------ device table

def _versions(spark: SparkSession, table_dir: str, below: int | None = None) -> DataFrame | None:
    """Snapshot rows with their version ``v``; None when there is none yet.

    Listing goes through Spark's partition discovery, so it works on any
    file system the cluster uses.
    """
    try:
        df = spark.read.parquet(table_dir)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if below is not None:
        df = df.where(F.col("v") < below)
    return df


def _newest(spark: SparkSession, table_dir: str, below: int | None = None) -> DataFrame | None:
    df = _versions(spark, table_dir, below)
    if df is None:
        return None
    v = df.agg(F.max("v")).first()[0]
    if v is None:
        return None
    return df.where(F.col("v") == v).drop("v")


def read_device_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The device table as :func:`start_device_table` has left it."""
    last = read_last_changes(spark, table_dir, "ipsource", "src_offset")
    if last is None:
        return spark.createDataFrame([], "ipsource string, familly string, updated_at timestamp, src_offset bigint")
    return last.where(~F.col("is_delete")).select("ipsource", "familly", "updated_at", "src_offset")


def start_device_table(
    spark: SparkSession, source, table_dir: str, checkpoint: str, available_now: bool = False,
    rejects_dir: str | None = None,
) -> StreamingQuery:
    """Keep the device table current from topic ``mapping``; read it with :func:`read_device_table`.

    Changes the table skips are written to ``rejects_dir/batch=<id>`` with
    their reason, when a folder is given.  Each micro-batch writes only the
    devices it changed (see :mod:`lograft.streaming.keyed_table`), and the
    change with the highest offset counts.  A table that was written as one
    snapshot a batch is not read: start with a new folder and checkpoint.
    """
    changes = read_topic(spark, source, "mapping")

    def write(batch: DataFrame, batch_id: int) -> None:
        if rejects_dir is not None:
            dev.rejected_changes(batch).write.mode("overwrite").parquet(os.path.join(rejects_dir, f"batch={batch_id}"))
        accepted = dev.accepted_changes(batch).select(
            "ipsource", "familly", "is_delete", F.col("timestamp").alias("updated_at"), F.col("offset").alias("src_offset")
        )
        write_changes(accepted, table_dir, batch_id, "ipsource", "src_offset")

    w = changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


# ------------------------------------------------------------ firewall

def start_normalize_firewall(
    spark: SparkSession, source, table_dir: str, out_dir: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Normalise firewall lines against the device table as it is now.

    Each micro-batch joins the newest device-table snapshot (kept current by
    :func:`start_device_table`), writes its ten-field lines to
    ``lines/batch=<id>`` and its unmatched lines to ``rejects/batch=<id>``.
    Rewriting a batch id overwrites the same folders, so output is exactly
    once across restarts.
    """
    fw = lines(first_deliveries(read_topic(spark, source, "fwlogs")))
    cols = L.firewall_columns("line")
    parsed = fw.select(*SRC, "line", *[c.alias(n) for n, c in cols.items()])

    def write(batch: DataFrame, batch_id: int) -> None:
        table = read_device_table(spark, table_dir)
        matched = firewall.attribute_facts(batch.where("matched"))
        enriched = dev.enrich(matched, table, "device_ip", "ipsource", "familly", "device_type", firewall.MISSING)
        firewall.ten_fields(enriched).write.mode("overwrite").parquet(os.path.join(out_dir, "lines", f"batch={batch_id}"))
        batch.where(~F.col("matched") & (F.length("line") > 0)).select(*SRC, "line").write.mode("overwrite").parquet(
            os.path.join(out_dir, "rejects", f"batch={batch_id}")
        )

    w = parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def start_firewall_alerts(
    spark: SparkSession, source, out_dir: str, checkpoint: str, available_now: bool = False,
    threshold: int = firewall.ALERT_MIN_DENIES,
) -> StreamingQuery:
    """Alert per device and five-minute window once denies reach the threshold.

    No watermark: every record counts however late it arrives, so alerts are
    updated (``update`` mode) and each update is written under its batch id.
    :func:`read_alerts` gives the current alerts.
    """
    fw = lines(distinct_stream(read_topic(spark, source, "fwlogs")))
    cols = L.firewall_columns("line")
    parsed = L.add_instant(
        fw.select(*[c.alias(n) for n, c in cols.items()], "record_ts"), "event_time", F.col("date"), L.DAY_TIME, F.col("record_ts")
    )
    return _start_updates(firewall.alert_counts(firewall.deny_events(parsed), threshold), out_dir, checkpoint, available_now)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current alerts: the newest update of each (device, window)."""
    return read_updates(spark, out_dir, ("device_ip", "window_start")).select("device_ip", "window_start", "window_end", "denies")


def start_level_counts(
    spark: SparkSession, source, path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Lines per address, level and ten-minute window, updated as records arrive.

    Records logged more than an hour before their own arrival are left out.
    Nothing else is: no clock that runs ahead and no lagging partition closes
    a window.  :func:`read_level_counts` gives the current counts.
    """
    parsed = app_log_stream(distinct_stream(read_topic(spark, source, "events")))
    return _start_updates(windowed.window_counts(windowed.level_events(parsed)), path, checkpoint, available_now)


def read_level_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts written by :func:`start_level_counts`."""
    return read_updates(spark, out_dir, ("ipv4", "level", "window_start"))


def start_app_rejects(spark: SparkSession, source, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Write non-empty ``events`` lines the pattern does not match to their own folder."""
    parsed = app_log_stream(first_deliveries(read_topic(spark, source, "events")))
    rej = parsed.where(~F.col("matched") & (F.length("line") > 0)).select(*SRC, "line")
    return write_files(rej, path, "parquet", (), checkpoint, _trigger(available_now))


def start_normalize_envelopes(
    spark: SparkSession, source, table_dir: str, out_dir: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Normalise firewall attributes of ``fw-relay`` envelopes as they arrive.

    Each micro-batch writes ten-field lines to ``lines/batch=<id>`` and the
    records that are not valid envelopes to ``quarantine/batch=<id>``, so a
    bad record never stops the stream.
    """
    env = lines(first_deliveries(read_topic(spark, source, "shipper")))
    env = L.add_once(env, _env=L.envelope_struct("line"))
    fields = L.envelope_fields(F.col("_env"))
    parsed = env.select(*SRC, "record_ts", "line", *[c.alias(n) for n, c in fields.items()])

    def write(batch: DataFrame, batch_id: int) -> None:
        table = read_device_table(spark, table_dir)
        fw = firewall.envelope_firewall_facts(batch)
        enriched = dev.enrich(fw, table, "device_ip", "ipsource", "familly", "device_type", firewall.MISSING)
        firewall.ten_fields(enriched).write.mode("overwrite").parquet(os.path.join(out_dir, "lines", f"batch={batch_id}"))
        batch.where(F.col("corrupt") & (F.length("line") > 0)).select(
            *SRC, "record_ts", F.col("line").alias("raw")
        ).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", f"batch={batch_id}"))

    w = parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def start_replay(
    spark: SparkSession, source, topic: str, partition: int, path: str, checkpoint: str,
    start: int | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Replay one partition from ``start``, split on pipes and rendered as text lines."""
    from lograft.functions.text import decode_utf8_or_empty, literal_split
    from lograft.operators.records import render_list
    from lograft.sources.topics import read_partition

    rec = distinct_stream(read_partition(spark, source, topic, partition, start=start, streaming=True))
    text = rec.select(render_list(literal_split(decode_utf8_or_empty("value"), "|")).alias("value"))
    return write_files(text, path, "text", (), checkpoint, _trigger(available_now))


def start_throughput(spark: SparkSession, source, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Records and bytes per topic and minute of arrival, updated as records arrive.

    :func:`read_throughput` gives the current figures.
    """
    from lograft.functions.text import byte_length

    rec = distinct_stream(_all_topics(spark, source))
    size = F.coalesce(byte_length("value"), F.lit(0)).cast("bigint")
    counts = rec.groupBy("topic", F.window("timestamp", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(size).alias("bytes"),
        F.count(F.when(F.col("value").isNull() | (size == 0), 1)).alias("null_or_empty"),
    )
    out = counts.select("topic", F.col("w.start").alias("minute"), "records", "bytes", "null_or_empty")
    return _start_updates(out, path, checkpoint, available_now)


def read_throughput(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current figures written by :func:`start_throughput`."""
    return read_updates(spark, out_dir, ("topic", "minute"))


ACCEPTED_COLUMNS = ("ipsource", "familly", "is_delete", "timestamp", "offset", "partition")


def start_device_history(spark: SparkSession, source, history_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the device table's history current from topic ``mapping``.

    Each micro-batch adds its accepted changes to the previous snapshot of
    accepted changes and rewrites the validity intervals, so a new change
    closes the interval of the version before it.  Snapshots are written as
    ``changes/v=<batch id>`` and ``history/v=<batch id>``; a rewritten batch
    overwrites the same folders.  Read the current history with
    :func:`read_device_history`.
    """
    changes = read_topic(spark, source, "mapping")

    def merge(batch: DataFrame, batch_id: int) -> None:
        acc = dev.accepted_changes(batch).select(*ACCEPTED_COLUMNS)
        prev = _newest(spark, os.path.join(history_dir, "changes"), below=batch_id)
        if prev is not None:
            acc = prev.select(*ACCEPTED_COLUMNS).unionByName(acc).distinct()
        acc.write.mode("overwrite").parquet(os.path.join(history_dir, "changes", f"v={batch_id}"))
        saved = spark.read.parquet(os.path.join(history_dir, "changes", f"v={batch_id}"))
        dev.history_from_accepted(saved).write.mode("overwrite").parquet(
            os.path.join(history_dir, "history", f"v={batch_id}")
        )

    w = changes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def read_device_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The newest history snapshot written by :func:`start_device_history`."""
    h = _newest(spark, os.path.join(history_dir, "history"))
    if h is None:
        return spark.createDataFrame(
            [], "ipsource string, src_offset bigint, familly string, valid_from timestamp, valid_to timestamp"
        )
    return h
