"""Event-time windowed counts of application-log lines.

The streaming job (:mod:`lograft.streaming.jobs`) counts lines per address
and level in ten-minute event-time windows.  The batch form
here gives the same final counts over a whole table.

Records logged more than an hour before they arrived are left out on
purpose, in both forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions.timeparts import seconds_between
from lograft.plans import common
from lograft.plans.applog import with_event_time

WINDOW = "10 minutes"
MAX_LATENESS_SECONDS = 3600


def level_events(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Matched lines logged at most an hour before arrival: ``ipv4, level, event_time``."""
    e = with_event_time(parsed).where(F.col("matched") & F.col("event_time").isNotNull())
    return e.where(seconds_between("record_ts", "event_time") <= MAX_LATENESS_SECONDS).select(
        *keep, "ipv4", F.upper("loglevel").alias("level"), "event_time"
    )


def window_counts(events: DataFrame) -> DataFrame:
    c = events.groupBy("ipv4", "level", F.window("event_time", WINDOW).alias("w")).agg(F.count(F.lit(1)).alias("lines"))
    return c.select("ipv4", "level", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lines")


def stream_level_counts_windowed(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per address, level and ten-minute event-time window."""
    ev = level_events(common.app_log(spark, folder, dedup=False), keep=common.SRC)
    return window_counts(ev.distinct().drop(*common.SRC))
