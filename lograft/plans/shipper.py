"""Jobs over log-shipper JSON envelopes (topic ``shipper``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions import layouts as L
from lograft.functions.timeparts import seconds_between
from lograft.plans import common
from lograft.plans.common import SRC


def parse_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct shipper record with its envelope fields and ``corrupt`` flag."""
    return common.envelopes(spark, folder).select(*SRC, "record_ts", "corrupt", *L.ENVELOPE_FIELDS)


def envelope_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty shipper records that are not valid envelopes, with their text."""
    env = common.envelopes(spark, folder)
    return env.where(F.col("corrupt") & (F.length("line") > 0)).select(*SRC, "record_ts", F.col("line").alias("raw"))


def logger_messages(spark: SparkSession, folder: str, dedup: bool = True) -> DataFrame:
    env = common.envelopes(spark, folder, dedup).where(
        ~F.col("corrupt") & F.col("message").isNotNull() & ~F.col("program").eqNullSafe("fw-relay")
    )
    cols = L.logger_columns("message")
    return env.select(*SRC, "host", *[c.alias(n) for n, c in cols.items()])


def parse_logger_message(spark: SparkSession, folder: str) -> DataFrame:
    """The nested logger message of non-firewall envelopes, split."""
    return logger_messages(spark, folder).select(*SRC, "matched", "time", "level", "text", "logger", "line_no")


def logger_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Logger messages per logger and level across all shipper hosts."""
    m = logger_messages(spark, folder, dedup=False).where("matched")
    m = common.distinct_facts(m, "logger", "level", "host", "line_no")
    return m.groupBy("logger", "level").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("host").alias("hosts"),
        F.countDistinct("line_no").alias("line_numbers"),
    )


def _priorities(spark: SparkSession, folder: str) -> DataFrame:
    env = common.envelopes(spark, folder).where(~F.col("corrupt"))
    derived = L.priority_columns("priority")
    return env.select(
        *SRC, "host", "priority", "facility", "severity", "facility_label", "severity_label",
        *[c.alias("expected_" + n) for n, c in derived.items()],
    )


def decode_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Facility, severity and labels derived from each envelope's priority."""
    p = _priorities(spark, folder)
    return p.select(
        *SRC, "priority",
        F.col("expected_facility").alias("facility"),
        F.col("expected_severity").alias("severity"),
        F.col("expected_facility_label").alias("facility_label"),
        F.col("expected_severity_label").alias("severity_label"),
    )


def envelope_priority_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes whose stated facility, severity or labels contradict the priority."""
    p = _priorities(spark, folder)

    def differs(a, b):
        return ~F.col(a).eqNullSafe(F.col(b))

    labels = differs("facility_label", "expected_facility_label") | differs("severity_label", "expected_severity_label")
    numbers = differs("facility", "expected_facility") | differs("severity", "expected_severity")
    return p.where(numbers | labels).select(
        *SRC, "host", "priority", "facility", "severity", "expected_facility", "expected_severity",
        labels.alias("label_mismatch"),
    )


def envelope_clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per host, how far the local timestamp text lies from the UTC ``@timestamp``."""
    env = common.envelopes(spark, folder, dedup=False).where(
        ~F.col("corrupt") & F.col("host").isNotNull() & F.col("timestamp").isNotNull() & F.col("@timestamp").isNotNull()
    )
    env = L.add_instant(env, "local", F.col("timestamp"), L.SYSLOG_TIME_FMT, F.col("event_ts"))
    skew = common.distinct_facts(env, "host", seconds_between("local", "event_ts").alias("skew")).where(
        F.col("skew").isNotNull()
    )
    return skew.groupBy("host").agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.min("skew").alias("min_skew_s"),
        F.max("skew").alias("max_skew_s"),
        F.avg("skew").alias("mean_skew_s"),
    )
