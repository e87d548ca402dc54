"""Building blocks shared by the jobs: decoded topic lines and event times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions import layouts as L
from lograft.functions.text import decode_utf8
from lograft.sources import tables

# Source position of a record within one topic.
SRC = ("src_partition", "src_offset")


def topic_lines(spark: SparkSession, folder: str, topic: str, *extra: str | Column, dedup: bool = True) -> DataFrame:
    """Records of one topic: position, arrival time and decoded line.

    The topic filter reaches the Parquet scan.  Copies of a record are
    identical rows, so with ``dedup`` they are removed with ``distinct`` on
    the narrow ``(partition, offset, timestamp, value)`` projection: a hash
    aggregate that drops copies map-side, before the shuffle and before
    decoding.

    Aggregating jobs pass ``dedup=False``: they parse first, on the map
    side, and remove copies with :func:`distinct_facts` on the few parsed
    fields they need, so the shuffle moves those fields instead of whole
    payloads.  Parsing is deterministic, so copies give identical facts.
    """
    df = tables.log_records(spark, folder, topic).select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("timestamp").alias("record_ts"),
        "value",
        *extra,
    )
    if dedup:
        df = df.distinct()
    return df.select(*[c for c in df.columns if c != "value"], decode_utf8("value").alias("line"))


def distinct_facts(df: DataFrame, *cols: str | Column) -> DataFrame:
    """One row per record of the chosen facts (position always included)."""
    return df.select(*SRC, *cols).distinct()


def app_log(spark: SparkSession, folder: str, levels: tuple[str, ...] = (), dedup: bool = True) -> DataFrame:
    """``events`` records parsed with the application-log pattern."""
    lines = topic_lines(spark, folder, "events", dedup=dedup)
    cols = L.app_log_columns("line", L.app_log_pattern(levels))
    return lines.select(*SRC, "record_ts", "line", *[c.alias(n) for n, c in cols.items()])


def firewall(spark: SparkSession, folder: str, dedup: bool = True) -> DataFrame:
    """``fwlogs`` records parsed into date, device and attributes.

    Adds ``event_time``: the line's day and clock with the month and year of
    the record's arrival (see :func:`lograft.functions.layouts.day_time_instant`).
    """
    lines = topic_lines(spark, folder, "fwlogs", dedup=dedup)
    cols = L.firewall_columns("line")
    parsed = lines.select(*SRC, "record_ts", *[c.alias(n) for n, c in cols.items()])
    return L.add_instant(parsed, "event_time", F.col("date"), L.DAY_TIME, F.col("record_ts"))


def matched_firewall(spark: SparkSession, folder: str, dedup: bool = True) -> DataFrame:
    return firewall(spark, folder, dedup).where("matched")


def attr(name: str) -> Column:
    """One firewall attribute by exact, case-sensitive name (NULL if absent)."""
    return F.col("attrs").getItem(name)


def lower_action() -> Column:
    return F.lower(attr("Action"))


def is_deny() -> Column:
    return lower_action().isin("drop", "reject")


def envelopes(spark: SparkSession, folder: str, dedup: bool = True) -> DataFrame:
    """Distinct ``shipper`` records with the envelope fields and ``event_ts``.

    ``event_ts`` is the ``@timestamp`` field as a UTC instant.
    """
    lines = L.add_once(topic_lines(spark, folder, "shipper", dedup=dedup), _env=L.envelope_struct("line"))
    cols = L.envelope_fields(F.col("_env"))
    env = lines.select(*SRC, "record_ts", "line", *[c.alias(n) for n, c in cols.items()])
    return L.add_instant(env, "event_ts", F.col("@timestamp"), L.ISO_TIME)


def syslog(spark: SparkSession, folder: str, dedup: bool = True) -> DataFrame:
    lines = topic_lines(spark, folder, "syslog", dedup=dedup)
    cols = L.syslog_columns("line")
    parsed = lines.select(*SRC, "record_ts", *[c.alias(n) for n, c in cols.items()])
    return L.add_instant(parsed, "event_time", F.col("timestamp"), L.SYSLOG_TIME_FMT, F.col("record_ts"))


def tagged(spark: SparkSession, folder: str, dedup: bool = True) -> DataFrame:
    lines = topic_lines(spark, folder, "tagged", dedup=dedup)
    cols = L.tagged_columns("line")
    parsed = lines.select(*SRC, "record_ts", *[c.alias(n) for n, c in cols.items()])
    return L.add_instant(parsed, "event_time", F.col("timestamp"), L.SYSLOG_TIME_FMT, F.col("record_ts"))


def access(spark: SparkSession, folder: str) -> DataFrame:
    """Every access-file row parsed, with the request ``instant`` in UTC."""
    df = tables.access_files(spark, folder)
    cols = L.access_columns("line")
    parsed = df.select("file_path", *[c.alias(n) for n, c in cols.items()])
    return L.add_instant(parsed, "instant", F.col("time"), L.ACCESS_TIME)
