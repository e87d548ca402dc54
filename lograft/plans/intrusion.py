"""Signs of break-ins in firewall lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions.timeparts import MICROS_PER_HOUR
from lograft.operators.ordered import running, runs
from lograft.plans import common
from lograft.plans.common import attr, lower_action
from lograft.session import stored


def accesses_after_denials(facts: DataFrame, hours: int = 6, least_services: int = 3) -> DataFrame:
    """First acceptances of a source at a destination, with the denials of the ``hours`` before.

    ``facts`` has a row per firewall decision: ``src_ip, dst_ip, service,
    accepted`` and ``at`` in microseconds.  A denial counts for the acceptances
    of the next ``hours``.  So it adds one to its source's sum at its time and
    takes it back when the hours are over, and a service does the same for each
    stretch in which its denials follow each other that closely.  The running
    sums at an acceptance are its denials and services, and no acceptance is
    ever paired with a denial.
    """
    facts, span = stored(facts), hours * MICROS_PER_HOUR
    denied = facts.where("not accepted").groupBy("src_ip", "service", "at").agg(F.count(F.lit(1)).alias("denies"))
    stretches = runs(denied.where("service is not null"), ["src_ip", "service"], "at", span, 4 * span, ["denies"])
    first = facts.where("accepted and length(dst_ip) > 0").groupBy("src_ip", "dst_ip").agg(F.min("at").alias("at"))
    none, long = F.lit(0).cast("bigint"), lambda n: F.lit(n).cast("bigint")
    columns = lambda at, denies, services: ("src_ip", at.alias("at"), denies.alias("denies"), services.alias("services"))
    steps = (
        denied.select(*columns(F.col("at"), F.col("denies"), none))
        .unionByName(denied.select(*columns(F.col("at") + span, -F.col("denies"), none)))
        .unionByName(stretches.select(*columns(F.col("first"), none, long(1))))
        .unionByName(stretches.select(*columns(F.col("last") + span, none, long(-1))))
        .groupBy("src_ip", "at").agg(F.sum("denies").alias("denies"), F.sum("services").alias("services"))
    )
    # At equal times the acceptance comes first: it still meets what ends then and not yet what begins.
    asked = first.select(*columns(F.col("at"), none, none), "dst_ip").withColumn("steps", F.lit(False))
    points = stored(asked.unionByName(steps.withColumn("steps", F.lit(True)), allowMissingColumns=True))
    sums = running(points, ["src_ip"], "at", "steps", span, denies=F.sum, services=F.sum)
    return sums.where(~F.col("steps") & (F.col("services") >= least_services)).select(
        "src_ip", "dst_ip", F.timestamp_micros("at").alias("accepted_at"), "services", "denies"
    )


def new_access_after_denials(spark: SparkSession, folder: str) -> DataFrame:
    """Possible break-ins: accepted for the first time soon after firewalls denied the source on several services."""
    fw = common.matched_firewall(spark, folder, dedup=False).where((F.length(attr("src")) > 0) & F.col("event_time").isNotNull())
    return accesses_after_denials(common.distinct_facts(
        fw.where(lower_action().isin("accept", "drop", "reject")),
        attr("src").alias("src_ip"), attr("dst").alias("dst_ip"), attr("service").alias("service"),
        (lower_action() == "accept").alias("accepted"), F.unix_micros("event_time").alias("at"),
    ))
