"""Dates for log lines whose times name no year, from the order of the lines.

A file that spans New Year holds lines of two years.  Its own time, at which
it was closed, gives the year of its last line; the turns of the year counted
along the file give that of every other.  They are counted per part of a file
and then over the parts, so a large file is as many tasks as it has parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lograft.functions import layouts as L
from lograft.functions.timeparts import month_number, year_near


def _turn(month: Column, before: Column) -> Column:
    """1 where a new year begins, -1 where a late line of the old year follows, else 0."""
    return F.when(before - month > 6, 1).when(month - before > 6, -1).otherwise(0)


def date_syslog_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of files and give each the instant its syslog time means.

    ``lines`` has ``file_path, file_time, part, place, line``: parts follow
    each other in the file, and lines in their part by ``place``.  Returns
    ``file_path, line_number`` (from 1)``, line, event_time``.  Lines without a
    syslog time at their start keep their number and have no instant; a line
    that arrives late, after the first of a new year, keeps the old year.  A
    silence of more than six months inside a file cannot be told from a late
    line.
    """
    text = F.regexp_extract("line", f"^({L.SYSLOG_TIME})", 1)
    rows = lines.withColumn("_time", F.when(text != "", text)).withColumn("_month", month_number(F.substring("_time", 1, 3)))
    in_part = Window.partitionBy("file_path", "part").orderBy("place")
    before = F.last("_month", ignorenulls=True).over(in_part.rowsBetween(Window.unboundedPreceding, -1))
    so_far = in_part.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_number", F.row_number().over(in_part)).withColumn("_turn", _turn(F.col("_month"), before))
    rows = rows.withColumn("_turns", F.sum("_turn").over(so_far))

    # One row per part: its lines, its turns, and the months at its two ends.
    timed = F.when(F.col("_month").isNotNull(), F.col("_number"))
    parts = rows.groupBy("file_path", "part").agg(
        F.max("file_time").alias("_closed"), F.count(F.lit(1)).alias("_lines"), F.sum("_turn").alias("_inside"),
        F.min_by("_month", timed).alias("_first"), F.max_by("_month", timed).alias("_last"),
    )
    in_file = Window.partitionBy("file_path").orderBy("part")
    earlier, whole = in_file.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("file_path").orderBy("part").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    parts = parts.withColumn("_edge", _turn(F.col("_first"), F.last("_last", ignorenulls=True).over(earlier)))
    last_year = year_near(F.last("_last", ignorenulls=True).over(whole), F.max("_closed").over(whole))
    opening = F.coalesce(F.sum(F.col("_inside") + F.col("_edge")).over(earlier), F.lit(0)) + F.col("_edge")
    parts = parts.select(
        F.col("file_path").alias("_path"), F.col("part").alias("_part"),
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_lines_before"),
        (last_year - F.sum(F.col("_inside") + F.col("_edge")).over(whole) + opening).alias("_year"),
    )
    found = rows.join(parts, F.col("file_path").eqNullSafe(F.col("_path")) & F.col("part").eqNullSafe(F.col("_part")))
    # Seen from June, every month lies in the same year.
    june = F.make_timestamp((F.col("_year") + F.col("_turns")).cast("int"), F.lit(6), F.lit(15), F.lit(12), F.lit(0), F.lit(0))
    return found.select(
        "file_path", (F.col("_lines_before") + F.col("_number")).alias("line_number"), "line",
        L.syslog_time_instant("_time", june).alias("event_time"),
    )
