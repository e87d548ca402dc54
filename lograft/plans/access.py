"""Jobs over lines of closed web access log files (table ``access_files``).

The layout is unquoted: ``CLIENT USER [dd/Mon/yyyy:HH:mm:ss +hhmm] METHOD
PATH PROTOCOL STATUS BYTES REFERRER AGENT``.  Repeated lines are separate
requests everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions.timeparts import MICROS_PER_HOUR, MICROS_PER_MINUTE, utc_date, utc_trunc
from lograft.operators.ordered import runs, top_k_per_group
from lograft.plans import common
from lograft.sources import tables

FIELDS = ("client_ip", "remote_user", "time", "method", "path", "protocol", "status", "bytes", "referrer", "user_agent")


def ingest_access_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each file line as a record: its file, the UTF-8 bytes, no position."""
    df = tables.access_files(spark, folder)
    return df.select(
        "file_path",
        F.col("line").cast("binary").alias("value"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
    )


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every line split into typed columns; ``-`` reads as missing."""
    return common.access(spark, folder).select("file_path", "matched", *FIELDS)


def access_status_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per UTC hour and status code."""
    a = common.access(spark, folder).where("matched")
    return a.groupBy(utc_trunc("instant", MICROS_PER_HOUR).alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def top_paths_daily(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most requested paths of each UTC day."""
    a = common.access(spark, folder).where(F.col("matched") & F.col("instant").isNotNull())
    counts = a.groupBy(utc_date("instant").alias("day"), "path").agg(F.count(F.lit(1)).alias("requests"))
    top = top_k_per_group(counts, ["day"], [F.col("requests").desc(), F.col("path").asc()], k, "rank", salt_col="path")
    return top.select("day", F.col("rank").cast("int").alias("rank"), "path", "requests")


SESSION_GAP_MINUTES = 30
# Width of the time buckets that bound the rows one task scans per client.
SESSION_BUCKET_MICROS = 6 * MICROS_PER_HOUR


def access_sessions(spark: SparkSession, folder: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each client's requests cut into sessions at gaps of over ``gap_minutes``.

    Requests of one client and instant are summed first, and sessions are
    built per time bucket before they are joined, so one very active client
    is spread over many tasks.
    """
    a = common.access(spark, folder).where(F.col("matched") & F.col("instant").isNotNull()).select(
        "client_ip",
        F.unix_micros("instant").alias("at"),
        F.lit(1).alias("requests"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        F.when(F.col("status") >= 400, 1).otherwise(0).alias("errors"),
    )
    s = runs(a, ["client_ip"], "at", gap_minutes * MICROS_PER_MINUTE, SESSION_BUCKET_MICROS, ["requests", "bytes", "errors"])
    return s.select(
        "client_ip",
        F.timestamp_micros("first").alias("session_start"),
        F.timestamp_micros("last").alias("session_end"),
        "requests", "bytes", "errors",
    )


def access_client_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Clients by the share of their requests that failed (status 400 or above)."""
    a = common.access(spark, folder).where("matched")
    return a.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status") >= 400, 1)).alias("errors"),
        F.countDistinct("path").alias("paths"),
    ).select("client_ip", "requests", "errors", (F.col("errors") / F.col("requests")).alias("error_rate"), "paths")


def approx_bytes_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile response size per status.

    ``percentile_approx`` keeps a mergeable quantile summary per group with
    rank error at most ``1/accuracy`` of the group size.
    """
    a = common.access(spark, folder).where(F.col("matched") & F.col("bytes").isNotNull())
    q = a.groupBy("status").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select("status", "n", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
