"""Predict the device type of hosts that are missing from the device table.

Each sending host (record key) is described by its traffic: its share of
records in every topic, its volume, and, for firewall devices, the share of
denied connections and the spread of sources and destinations.  A
multinomial logistic regression (Spark ML) is trained on hosts with a live
device-table row, whose badly written types are first normalised (trimmed,
upper-cased), and then labels the hosts the table does not know.

Features come from one partial aggregate per host, so the model sees one
row per host however many records a host sends.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions.text import decode_utf8
from lograft.plans import common
from lograft.plans.common import attr, is_deny
from lograft.plans.devices import device_table
from lograft.session import stored
from lograft.sources import tables
from lograft.sources.tables import POSITION

TOPICS = ("events", "fwlogs", "syslog", "tagged", "shipper", "pipes")
FEATURES = (
    *[f"share_{t}" for t in TOPICS],
    "log_records", "deny_share", "log_sources", "log_destinations",
)


def host_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row of traffic features per sending host."""
    rec = tables.log_records(spark, folder).select(*POSITION, "key").distinct()
    per = rec.where(F.col("key").isNotNull()).groupBy(decode_utf8("key").alias("host")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(F.when(F.col("topic") == t, 1)).alias(f"n_{t}") for t in TOPICS],
    )
    facts = common.distinct_facts(
        common.matched_firewall(spark, folder, dedup=False),
        F.col("device_ip").alias("host"), is_deny().alias("deny"), attr("src").alias("src"), attr("dst").alias("dst"),
    )
    fw = facts.groupBy("host").agg(
        F.count(F.lit(1)).alias("fw_lines"),
        F.count(F.when(F.col("deny"), 1)).alias("fw_denies"),
        F.approx_count_distinct("src", 0.02).alias("fw_sources"),
        F.approx_count_distinct("dst", 0.02).alias("fw_destinations"),
    )
    j = per.join(fw, "host", "left").fillna(0, ["fw_lines", "fw_denies", "fw_sources", "fw_destinations"])
    return j.select(
        "host",
        *[(F.col(f"n_{t}") / F.col("n")).alias(f"share_{t}") for t in TOPICS],
        F.log1p("n").alias("log_records"),
        F.when(F.col("fw_lines") > 0, F.col("fw_denies") / F.col("fw_lines")).otherwise(0.0).alias("deny_share"),
        F.log1p("fw_sources").alias("log_sources"),
        F.log1p("fw_destinations").alias("log_destinations"),
    )


def labelled_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Host features with the normalised device type (NULL when unknown)."""
    feats = host_features(spark, folder)
    table = device_table(spark, folder).select(
        F.col("ipsource").alias("host"), F.upper(F.trim(F.col("familly"))).alias("label")
    )
    return feats.join(table, "host", "left")


def build_model() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="skip"),
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label_idx", maxIter=100, regParam=0.01, family="multinomial"),
    ])


def train(train_rows: DataFrame):
    return build_model().fit(train_rows)


def predict(model, rows: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    out = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels).transform(model.transform(rows))
    return out.select(
        "host", "predicted_type",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def device_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted type of every sending host that has no live device-table row.

    Output: ``host, predicted_type, confidence`` (the predicted class's
    probability).  The table of one row per host is written once to the
    scratch folder, where training and prediction read it.
    """
    rows = stored(labelled_hosts(spark, folder))
    known = rows.where(F.col("label").isNotNull())
    model = train(known)
    return predict(model, rows.where(F.col("label").isNull()))
