"""Jobs over the application-log topic ``events``.

Lines look like ``IPV4 TIMESTAMP_ISO8601 LEVEL [class]:message``.  The main
job forwards the address and the message of every matching line as two
keyless records; the others parse, quarantine, archive and count the lines.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions import layouts as L
from lograft.functions.timeparts import MICROS_PER_HOUR, utc_date, utc_trunc
from lograft.operators.records import fan_out
from lograft.plans import common
from lograft.plans.common import SRC
from lograft.session import scratch_dir

FIELDS = L.APP_LOG_FIELDS


def parse_app_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct ``events`` record with ``matched`` and the five fields."""
    return common.app_log(spark, folder).select(*SRC, "matched", *FIELDS)


def app_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty lines the pattern does not match, kept for inspection."""
    df = common.app_log(spark, folder)
    return df.where(~F.col("matched") & (F.length("line") > 0)).select(*SRC, "line")


def forward_records(parsed: DataFrame) -> DataFrame:
    """Two output records per matched line: its address, then its message.

    Filter, extraction and the two-way fan-out form one pipelined stage.
    """
    return fan_out(parsed.where("matched"), SRC, ("ipv4", "msg"), "field", "value")


def extract_and_forward(spark: SparkSession, folder: str) -> DataFrame:
    """The forwarding job: ``src_partition, src_offset, field, value`` per output record."""
    return forward_records(common.app_log(spark, folder))


def error_like_lines(spark: SparkSession, folder: str) -> DataFrame:
    """ERROR and FATAL lines, read with the level alternatives widened."""
    df = common.app_log(spark, folder, levels=("ERROR", "FATAL"))
    return df.where(F.col("matched") & F.col("loglevel").isin("ERROR", "FATAL")).select(*SRC, *FIELDS)


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time``: the matched time text as a UTC instant."""
    return L.add_instant(df, "event_time", F.col("time"), L.APP_TIME)


def level_counts_host_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Matched lines per address, UTC hour of the logged time and level."""
    df = with_event_time(common.app_log(spark, folder, dedup=False)).where("matched")
    facts = common.distinct_facts(
        df, "ipv4", utc_trunc("event_time", MICROS_PER_HOUR).alias("hour"), F.upper("loglevel").alias("level")
    )
    return facts.groupBy("ipv4", "hour", "level").agg(F.count(F.lit(1)).alias("lines"))


# Message templates: hexadecimal-looking runs (6+ characters holding a digit)
# become <h>, then the remaining digit runs become <n>.
HEX_RUN = r"(?<![0-9a-fA-F])(?=[0-9a-fA-F]*[0-9])[0-9a-fA-F]{6,}(?![0-9a-fA-F])"
DIGIT_RUN = r"[0-9]+"


def mask_message(c) -> F.Column:
    return F.regexp_replace(F.regexp_replace(c, HEX_RUN, "<h>"), DIGIT_RUN, "<n>")


def message_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Matched messages grouped by their masked template."""
    df = common.app_log(spark, folder, dedup=False).where("matched")
    return (
        common.distinct_facts(df, mask_message(F.col("msg")).alias("template"), "ipv4")
        .groupBy("template")
        .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("ipv4").alias("hosts"))
    )


ARCHIVE_COLUMNS = (*SRC, *FIELDS, "record_date")


def archive_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where("matched").select(*SRC, *FIELDS, utc_date("record_ts").alias("record_date"))


def write_archive(parsed: DataFrame, path: str) -> None:
    """Write matched rows as Parquet partitioned by ``record_date``.

    Dynamic partition overwrite replaces only the days being written, so
    writing the same input again leaves no duplicates.
    """
    (
        archive_rows(parsed)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("record_date")
        .parquet(path)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*ARCHIVE_COLUMNS)


def archive_parsed_logs(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Archive matched application-log rows by arrival day and read them back.

    ``path`` defaults to a new folder under the session's checkpoint
    directory, which a cluster keeps on shared storage.
    """
    if path is None:
        path = os.path.join(scratch_dir(spark), "archive_parsed_logs", uuid.uuid4().hex)
    write_archive(common.app_log(spark, folder), path)
    return read_archive(spark, path)
