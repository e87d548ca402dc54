"""Daily sketches that answer for any span of days without reading a log line again.

A day's distinct sources cannot be added to the next day's, but their sketches
can be merged.  Each day is summarised once and stored; a month or a year is then a
merge of small rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions.timeparts import utc_date
from lograft.plans import common
from lograft.plans.firewall import attr


def daily_source_sketches(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """The sources each device saw each day as a sketch: ``device_ip, day, lines, sources``.

    Store it partitioned by ``day``.  Lines without a source count as lines
    alone.  All days must be sketched with the same ``lg_config_k``.
    """
    facts = common.distinct_facts(
        common.matched_firewall(spark, folder, dedup=False),
        "device_ip", utc_date("event_time").alias("day"), attr("src").alias("src"),
    )
    return facts.groupBy("device_ip", "day").agg(F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg("src", lg_config_k).alias("sources"))


def merge_source_sketches(sketches: DataFrame, *by: str | Column, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Lines and estimated distinct sources of stored days, grouped by ``by``.

    ``first`` and ``last`` bound the days, both included.  The relative
    standard error is that of one sketch (0.8% by default), however many are merged.
    """
    if first is not None:
        sketches = sketches.where(F.col("day") >= F.lit(first))
    if last is not None:
        sketches = sketches.where(F.col("day") <= F.lit(last))
    merged = sketches.groupBy(*by).agg(F.sum("lines").alias("lines"), F.hll_union_agg("sources").alias("_all"))
    return merged.select("*", F.hll_sketch_estimate("_all").alias("sources_estimate")).drop("_all")


def monthly_distinct_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sources per device and calendar month, merged from daily sketches."""
    return merge_source_sketches(daily_source_sketches(spark, folder), "device_ip", F.trunc("day", "month").alias("month"))


def daily_size_sketches(spark: SparkSession, folder: str, k: int = 800) -> DataFrame:
    """The response sizes of each status and UTC day as a quantile sketch: ``status, day, sizes``."""
    rows = common.access(spark, folder).where(F.col("matched") & F.col("bytes").isNotNull())
    return rows.groupBy("status", utc_date("instant").alias("day")).agg(F.kll_sketch_agg_bigint(F.col("bytes").cast("bigint"), k).alias("sizes"))


def merge_size_sketches(sketches: DataFrame, *by: str | Column) -> DataFrame:
    """Responses and their median, 90th and 99th percentile size over stored days, grouped by ``by``.

    With ``k`` 800 the rank of a quantile is off by less than one hundredth of the responses.
    """
    merged = sketches.groupBy(*by).agg(F.kll_merge_agg_bigint("sizes").alias("_all"))
    ranks = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    sizes = [F.kll_sketch_get_quantile_bigint("_all", F.lit(r)).alias(n) for n, r in ranks.items()]
    return merged.select("*", F.kll_sketch_get_n_bigint("_all").alias("n"), *sizes).drop("_all")


def monthly_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Response sizes per status and calendar month, merged from daily sketches."""
    return merge_size_sketches(daily_size_sketches(spark, folder), "status", F.trunc("day", "month").alias("month"))
