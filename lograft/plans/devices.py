"""Jobs over the device changelog (topic ``mapping``) and the device table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lograft.functions.text import decode_utf8
from lograft.functions.timeparts import utc_date
from lograft.operators import devices as dev
from lograft.session import scratch_dir
from lograft.sinks.topics import with_source, write_keyed
from lograft.sources import tables

# A device is silent when it sent nothing in this many hours before the
# newest record of the data.
SILENT_HOURS = 24


def device_table(spark: SparkSession, folder: str) -> DataFrame:
    return dev.latest_table(tables.device_changes(spark, folder))


def device_table_build(spark: SparkSession, folder: str) -> DataFrame:
    """The current device table: one row per live device address."""
    return device_table(spark, folder)


def compact_device_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The changelog as a compacted topic keeps it: latest record per key."""
    return dev.compact(tables.device_changes(spark, folder))


def write_compacted_changelog(spark: SparkSession, folder: str, sink, topic: str) -> None:
    """Append the compacted changelog to ``topic`` of a record folder or Kafka, each key in its old partition."""
    write_keyed(with_source(compact_device_changelog(spark, folder)), sink, topic)


def device_table_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted version of each device with its validity interval."""
    return dev.table_history(tables.device_changes(spark, folder))


def device_change_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog records the table skips, with the reason."""
    return dev.rejected_changes(tables.device_changes(spark, folder))


def silent_devices(spark: SparkSession, folder: str, hours: int = SILENT_HOURS) -> DataFrame:
    """Live devices that sent no record in the last ``hours`` of the data.

    Records are first reduced to the newest arrival per key text (a partial
    aggregate), so the join sees one row per sending host.  That small
    table is checkpointed to the shared checkpoint folder, so the newest
    arrival overall is read from it and the records are scanned once.
    """
    scratch_dir(spark)
    rec = tables.log_records(spark, folder).select(decode_utf8("key").alias("host"), "timestamp")
    per_host = rec.groupBy("host").agg(F.max("timestamp").alias("last_seen")).checkpoint()
    newest = per_host.agg(F.max(F.unix_micros("last_seen"))).first()[0]
    table = device_table(spark, folder)
    j = table.join(per_host, table["ipsource"] == per_host["host"], "left")
    if newest is None:
        return j.select("ipsource", "familly", "last_seen")
    cutoff = F.timestamp_micros(F.lit(newest - hours * 3_600_000_000))
    return j.where(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff)).select("ipsource", "familly", "last_seen")


def device_table_updates(spark: SparkSession, folder: str) -> DataFrame:
    """What changed in the device table each UTC day: entries inserted, deleted or given another type.

    A device has one row a day at most before its days are put in order.
    """
    made = dev.accepted_changes(tables.device_changes(spark, folder))
    state = F.struct("offset", "partition", F.when(~F.col("is_delete"), F.col("familly")).alias("familly"))
    days = made.groupBy("ipsource", utc_date("timestamp").alias("day")).agg(F.max(state).alias("state"))
    in_order = Window.partitionBy("ipsource").orderBy("day")
    now = days.select("ipsource", "day", F.max("state").over(in_order)["familly"].alias("familly"))
    both = now.withColumn("old_familly", F.lag("familly").over(in_order))
    change = F.when(F.col("old_familly").isNull(), "insert").when(F.col("familly").isNull(), "delete").otherwise("update")
    return both.where(~F.col("familly").eqNullSafe(F.col("old_familly"))).select("day", "ipsource", change.alias("change"), "old_familly", "familly")
