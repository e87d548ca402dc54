"""Learn message templates from the data, for every log format.

Messages of all topics (the unified event table) are split on single spaces
after masking obvious variables (addresses, hexadecimal ids, numbers).
Messages with the same topic, token count and first token form a shape, in
the manner of fixed-depth parse-tree log parsers.  Within a shape, a token
position is a variable when it holds many distinct tokens (more than
``max_constants`` and more than ``variable_share`` of the shape's lines);
the template replaces those positions with ``<*>``.

Distinct tokens per (shape, position) are counted exactly with Spark's
distinct-aggregate plan, which shuffles on the token as well, so a large
shape is spread over tasks; the learned mask is one small row per shape,
joined back to the messages, so no shape is ever collected in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.plans.events import unified_log_events

IPV4_TOKEN = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]+)?"
HEX_TOKEN = r"(?<![0-9a-zA-Z])(?=[0-9a-fA-F]*[0-9])[0-9a-fA-F]{6,}(?![0-9a-zA-Z])"
NUMBER_TOKEN = r"(?<![A-Za-z0-9_])[0-9]+(?:[.,][0-9]+)?"
WILDCARD = "<*>"


def premask(message: Column) -> Column:
    m = F.regexp_replace(message, IPV4_TOKEN, "<ip>")
    m = F.regexp_replace(m, HEX_TOKEN, "<h>")
    return F.regexp_replace(m, NUMBER_TOKEN, "<n>")


def learn_templates(
    messages: DataFrame,
    max_constants: int = 8,
    variable_share: float = 0.05,
) -> DataFrame:
    """Add ``template`` to ``messages`` (columns ``topic`` and ``message``)."""
    tok = messages.select(
        "*", F.split(premask(F.coalesce(F.col("message"), F.lit(""))), " ", -1).alias("_tokens")
    ).withColumn("_n", F.size("_tokens")).withColumn("_first", F.element_at("_tokens", 1))
    shape = ["topic", "_n", "_first"]
    pos = tok.select(*shape, F.posexplode("_tokens").alias("_pos", "_tok"))
    per_pos = pos.groupBy(*shape, "_pos").agg(
        F.countDistinct("_tok").alias("_distinct"),
        F.count(F.lit(1)).alias("_lines"),
    )
    variable = (F.col("_distinct") > max_constants) & (F.col("_distinct") > F.col("_lines") * variable_share)
    mask = per_pos.groupBy(*shape).agg(
        F.array_sort(F.collect_list(F.struct("_pos", variable.alias("_var")))).alias("_mask")
    )
    j = tok.join(mask, shape, "left")
    template = F.array_join(
        F.transform("_tokens", lambda t, i: F.when(F.coalesce(F.col("_mask")[i]["_var"], F.lit(False)), F.lit(WILDCARD)).otherwise(t)),
        " ",
    )
    return j.withColumn("template", template).drop("_tokens", "_n", "_first", "_mask")


def log_template_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Learned templates of all topics: ``topic, template, lines, hosts, example``."""
    msgs = unified_log_events(spark, folder).select("topic", "host", "message")
    t = learn_templates(msgs)
    return t.groupBy("topic", "template").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("host", 0.02).alias("hosts"),
        F.min("message").alias("example"),
    )
