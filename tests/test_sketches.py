"""Merged daily sketches against exact counts."""

import os

from pyspark.sql import functions as F

from lograft.functions.timeparts import utc_date
from lograft.plans import common, sketches
from lograft.plans.firewall import attr


def test_stored_days_answer_for_any_span(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    path = str(tmp_path / "sketches")
    sketches.daily_source_sketches(spark, folder).write.partitionBy("day").parquet(path)
    stored = spark.read.parquet(path)
    facts = common.matched_firewall(spark, folder).select(utc_date("event_time").alias("day"), "device_ip", attr("src").alias("src")).cache()
    first, last = facts.where("day is not null").agg(F.min("day"), F.max("day")).first()
    for a, b in ((None, None), (first, first + (last - first) / 2)):
        span = facts if a is None else facts.where(F.col("day").between(F.lit(a), F.lit(b)))
        lines, exact = span.agg(F.count(F.lit(1)), F.count_distinct("src")).first()
        got = sketches.merge_source_sketches(stored, first=a, last=b).first()
        assert exact > 0 and got.lines == lines and abs(got.sources_estimate - exact) <= 0.04 * exact
    monthly = {(r.device_ip, r.month): r for r in sketches.monthly_distinct_sources(spark, folder).collect()}
    exact = facts.groupBy("device_ip", F.trunc("day", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("src").alias("s")).collect()
    assert len(monthly) == len(exact)
    assert all(monthly[r.device_ip, r.month].lines == r.n and abs(monthly[r.device_ip, r.month].sources_estimate - r.s) <= 0.04 * r.s for r in exact)


def test_quantiles_of_merged_days_have_nearly_the_right_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    sizes = {}
    for r in common.access(spark, folder).where("matched and bytes is not null").select("status", "bytes", F.trunc(utc_date("instant"), "month").alias("month")).collect():
        sizes.setdefault((r.status, r.month), []).append(r.bytes)
    got = sketches.monthly_size_quantiles(spark, folder).collect()
    assert {(r.status, r.month): r.n for r in got} == {k: len(v) for k, v in sizes.items()}
    for r in got:
        own = sizes[r.status, r.month]
        for value, rank in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            slack = 0.01 * len(own) + 1
            assert sum(x < value for x in own) - slack <= rank * len(own) <= sum(x <= value for x in own) + slack
