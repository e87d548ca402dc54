"""Firewall jobs: normalisation to the ten-field record, enrichment and reports.

Firewall lines read ``DD HH:MM:SS+HH:MM DEVICE_IP k="v" k="v" ...``.  The
main job joins each line to the current device table and renders
``date | device_type | technology | device_ip | device_host | src_ip |
dst_ip | src_port | dst_port | action``.

Reports aggregate per device before any join with the device table, so the
join sees one row per group instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions import layouts as L
from lograft.functions.timeparts import utc_date
from lograft.operators import devices as dev
from lograft.operators.graph import connected_components, with_component_size
from lograft.operators.ordered import top_k_per_group
from lograft.operators.records import format_delimited
from lograft.plans import common
from lograft.plans.common import SRC, attr, is_deny, lower_action
from lograft.plans.devices import device_table
from lograft.session import scratch_dir
from lograft.sources import tables

OUTPUT_FIELDS = (
    "date", "device_type", "technology", "device_ip", "device_host",
    "src_ip", "dst_ip", "src_port", "dst_port", "action",
)
MISSING = "?"


# Attributes the ten-field record reads, by column name.
RECORD_ATTRIBUTES = {"_src": "src", "_dst": "dst", "_action": "Action", "_product": "product",
                     "_s_port": "s_port", "_service": "service"}


def attribute_facts(df: DataFrame, *carry: str | Column) -> DataFrame:
    """Position, date, device and the record's attributes as plain strings, and the columns to ``carry``.

    Taking the attributes out of the map lets copies of a record be removed
    on these few strings rather than on the whole payload.
    """
    host = "logsource" if "logsource" in df.columns else F.lit(None).cast("string").alias("logsource")
    return df.select(*SRC, *carry, "date", "device_ip", host, *[attr(a).alias(c) for c, a in RECORD_ATTRIBUTES.items()])


def ten_fields(df: DataFrame, fill_known: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """The ten output fields from :func:`attribute_facts` columns and ``device_type``.

    By default technology, host and ports are ``?``; ``fill_known`` takes
    them from the attributes ``product``, ``s_port`` and ``service`` and from
    an envelope's ``logsource`` where present.
    """
    def a(c):
        return F.coalesce(F.col(c), F.lit(MISSING))

    q = F.lit(MISSING)
    return df.select(
        *SRC,
        *carry,
        F.coalesce(F.col("date"), q).alias("date"),
        "device_type",
        (a("_product") if fill_known else q).alias("technology"),
        "device_ip",
        (a("logsource") if fill_known else q).alias("device_host"),
        a("_src").alias("src_ip"),
        a("_dst").alias("dst_ip"),
        (a("_s_port") if fill_known else q).alias("src_port"),
        (a("_service") if fill_known else q).alias("dst_port"),
        a("_action").alias("action"),
    ).withColumn("line", format_delimited(OUTPUT_FIELDS, " | ", MISSING))


def normalize_firewall(spark: SparkSession, folder: str, fill_known: bool = False) -> DataFrame:
    """Matched firewall lines as ten-field records enriched with the device type.

    Lines are parsed map-side and copies removed on the extracted fields.
    """
    fw = attribute_facts(common.matched_firewall(spark, folder, dedup=False)).distinct()
    enriched = dev.enrich(fw, device_table(spark, folder), "device_ip", "ipsource", "familly", "device_type", MISSING)
    return ten_fields(enriched, fill_known)


def firewall_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty firewall lines that do not parse."""
    lines = common.topic_lines(spark, folder, "fwlogs")
    return lines.where(~L.firewall_columns("line")["matched"] & (F.length("line") > 0)).select(*SRC, "line")


def relayed_lines(env: DataFrame) -> DataFrame:
    """``fw-relay`` envelopes as firewall lines: date text, host as device, attributes."""
    return env.where(~F.col("corrupt") & (F.col("program") == "fw-relay")).select(
        *SRC,
        "record_ts",
        F.col("timestamp").alias("date"),
        F.col("host").alias("device_ip"),
        "logsource",
        L.attributes_of(F.coalesce(F.col("message"), F.lit(""))).alias("attrs"),
    )


def envelope_firewall_facts(env: DataFrame) -> DataFrame:
    """Firewall facts of ``fw-relay`` envelopes."""
    return attribute_facts(relayed_lines(env))


def normalize_firewall_envelopes(spark: SparkSession, folder: str, fill_known: bool = False) -> DataFrame:
    """Firewall attributes carried by ``fw-relay`` shipper envelopes, normalised."""
    fw = envelope_firewall_facts(common.envelopes(spark, folder, dedup=False)).distinct()
    enriched = dev.enrich(fw, device_table(spark, folder), "device_ip", "ipsource", "familly", "device_type", MISSING)
    return ten_fields(enriched, fill_known)


def firewall_full_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every firewall decision, from raw lines and envelopes alike, with all fields filled that the logs know."""
    direct = normalize_firewall(spark, folder, fill_known=True).select(F.lit("fwlogs").alias("topic"), "*")
    relayed = normalize_firewall_envelopes(spark, folder, fill_known=True).select(F.lit("shipper").alias("topic"), "*")
    return direct.unionByName(relayed)


def restate_firewall_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Corrections of ten-field lines whose device type has changed since they were sent.

    The old type is the one the device table held when the record arrived,
    the new one is the current type.  Lines with equal types need no correction.
    """
    direct = attribute_facts(common.matched_firewall(spark, folder, dedup=False), F.lit("fwlogs").alias("topic"), "record_ts")
    relayed = attribute_facts(relayed_lines(common.envelopes(spark, folder, dedup=False)), F.lit("shipper").alias("topic"), "record_ts")
    changes = tables.device_changes(spark, folder)
    sent = dev.enrich_as_of(direct.unionByName(relayed).distinct(), dev.accepted_changes(changes), "record_ts", "device_ip", "old_type", MISSING)
    now = dev.enrich(sent, dev.latest_table(changes), "device_ip", "ipsource", "familly", "device_type", MISSING)
    lines = ten_fields(now.where(F.col("old_type") != F.col("device_type")), carry=("topic", "old_type"))
    old = lines.withColumnRenamed("line", "new_line").withColumn("device_type", F.col("old_type"))
    return old.select("topic", *SRC, "device_ip", format_delimited(OUTPUT_FIELDS, " | ", MISSING).alias("old_line"), "new_line")


def write_restated_lines(spark: SparkSession, folder: str, path: str) -> None:
    """Write the corrections to a new Parquet folder; an existing one is an error."""
    restate_firewall_lines(spark, folder).write.parquet(path)


def rule_catalogue_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rules of the catalogue that no firewall line has hit, whatever its action.

    Hits are reduced to distinct (device, rule) pairs before they meet the catalogue.
    """
    rule = attr("rule").alias("rule")
    direct = common.matched_firewall(spark, folder, dedup=False).select("device_ip", rule)
    relayed = relayed_lines(common.envelopes(spark, folder, dedup=False)).select("device_ip", rule)
    entries = tables.read_table(spark, folder, "firewall_rules").select("rule_id", "device_ip", "rule", "rule_name").distinct()
    unused = entries.join(direct.unionByName(relayed).distinct(), ["device_ip", "rule"], "left_anti")
    return unused.select("rule_id", "device_ip", "rule", "rule_name")


def address_activity(spark: SparkSession, folder: str) -> DataFrame:
    """What firewalls and web servers saw of each address, in one row per address."""
    none = F.lit(False)
    fw = common.matched_firewall(spark, folder, dedup=False).where(F.length(attr("src")) > 0)
    fw = common.distinct_facts(fw, attr("src").alias("address"), lower_action().alias("act"), "event_time").select(
        "address", (F.col("act") == "accept").alias("accept"), F.col("act").isin("drop", "reject").alias("deny"),
        none.alias("web"), none.alias("error"), F.col("event_time").alias("seen"),
    )
    web = common.access(spark, folder).where("matched").select(
        F.col("client_ip").alias("address"), none.alias("accept"), none.alias("deny"),
        F.lit(True).alias("web"), (F.col("status") >= 400).alias("error"), F.col("instant").alias("seen"),
    )
    return fw.unionByName(web).groupBy("address").agg(
        F.count_if("accept").alias("fw_accepts"),
        F.count_if("deny").alias("fw_denies"),
        F.count_if("web").alias("web_requests"),
        F.count_if("error").alias("web_errors"),
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
    )


def parse_firewall(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct ``fwlogs`` record with date text, device and attributes."""
    return common.firewall(spark, folder).select(*SRC, "matched", "date", "device_ip", "attrs")


def unknown_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices that send firewall lines but have no live device-table row."""
    fw = common.distinct_facts(common.matched_firewall(spark, folder, dedup=False), "device_ip", "record_ts")
    per = fw.groupBy("device_ip").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("record_ts").alias("first_seen"),
        F.max("record_ts").alias("last_seen"),
    )
    table = device_table(spark, folder).select("ipsource")
    return per.join(table, per["device_ip"] == table["ipsource"], "left_anti")


def device_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per firewall device: volume, first and last logged time, current type."""
    fw = common.distinct_facts(common.matched_firewall(spark, folder, dedup=False), "device_ip", "event_time")
    per = fw.groupBy("device_ip").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    return dev.enrich(per, device_table(spark, folder), "device_ip", "ipsource", "familly", "device_type", MISSING)


def enrich_as_of_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each matched firewall line with the device type valid when it was logged."""
    fw = common.distinct_facts(common.matched_firewall(spark, folder, dedup=False), "device_ip", "event_time")
    changes = dev.accepted_changes(tables.device_changes(spark, folder))
    return dev.enrich_as_of(fw, changes, "event_time", "device_ip", "device_type", MISSING)


def firewall_action_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Firewall decisions per device type, action and UTC day of the logged time.

    Lines are counted per device first; only those counts meet the device
    table, and are summed again per type.
    """
    fw = common.distinct_facts(
        common.matched_firewall(spark, folder, dedup=False),
        "device_ip",
        F.coalesce(attr("Action"), F.lit(MISSING)).alias("action"),
        utc_date("event_time").alias("day"),
    )
    per_dev = fw.groupBy("device_ip", "action", "day").agg(F.count(F.lit(1)).alias("n"))
    typed = dev.enrich(per_dev, device_table(spark, folder), "device_ip", "ipsource", "familly", "device_type", MISSING)
    return typed.groupBy("device_type", "action", "day").agg(F.sum("n").cast("bigint").alias("lines"))


def firewall_rule_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How often each rule fired per device and action, first and last hit."""
    fw = common.distinct_facts(
        common.matched_firewall(spark, folder, dedup=False),
        "device_ip",
        attr("rule_uid").alias("rule_uid"),
        attr("rule_name").alias("rule_name"),
        attr("Action").alias("action"),
        "event_time",
    )
    return fw.groupBy("device_ip", "rule_uid", "rule_name", "action").agg(
        F.count(F.lit(1)).alias("hits"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def top_denied_sources(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per device, the ``k`` source addresses with the most denied connections."""
    fw = common.matched_firewall(spark, folder, dedup=False).where(is_deny() & attr("src").isNotNull())
    fw = common.distinct_facts(fw, "device_ip", attr("src").alias("src_ip"))
    counts = fw.groupBy("device_ip", "src_ip").agg(F.count(F.lit(1)).alias("denies"))
    top = top_k_per_group(counts, ["device_ip"], [F.col("denies").desc(), F.col("src_ip").asc()], k, "rank", salt_col="src_ip")
    return top.select("device_ip", F.col("rank").cast("int").alias("rank"), "src_ip", "denies")


def port_scan_suspects(spark: SparkSession, folder: str, min_services: int = 20) -> DataFrame:
    """Sources denied on at least ``min_services`` distinct services in one UTC day."""
    fw = common.matched_firewall(spark, folder, dedup=False).where(
        is_deny() & attr("src").isNotNull() & F.col("event_time").isNotNull()
    )
    fw = common.distinct_facts(
        fw, attr("src").alias("src_ip"), utc_date("event_time").alias("day"), attr("service").alias("service")
    )
    per = fw.groupBy("src_ip", "day").agg(
        F.countDistinct("service").alias("services"),
        F.count(F.lit(1)).alias("denies"),
    )
    return per.where(F.col("services") >= min_services)


def distinct_sources_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct source addresses per device and UTC day."""
    fw = common.distinct_facts(
        common.matched_firewall(spark, folder, dedup=False),
        "device_ip", utc_date("event_time").alias("day"), attr("src").alias("src"),
    )
    return fw.groupBy("device_ip", "day").agg(
        F.countDistinct("src").alias("sources"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_distinct_sources(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct sources per device and day from mergeable HLL sketches.

    The DataSketches HLL sketch keeps small groups as lists of hashed
    coupons, which count them exactly in practice, and switches to HLL
    registers as a group grows; with ``lg_config_k`` 14 its relative
    standard error is about 0.8%, so a 5% error is six standard deviations
    away.  Sketches merge across tasks, so memory per group stays bounded
    whatever the number of sources.
    """
    fw = common.distinct_facts(
        common.matched_firewall(spark, folder, dedup=False),
        "device_ip", utc_date("event_time").alias("day"), attr("src").alias("src"),
    )
    agg = fw.groupBy("device_ip", "day").agg(
        F.hll_sketch_agg("src", lg_config_k).alias("_sketch"),
        F.count(F.lit(1)).alias("lines"),
    )
    return agg.select("device_ip", "day", F.hll_sketch_estimate("_sketch").alias("sources_estimate"), "lines")


def firewall_attribute_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per attribute name: lines holding it, lines repeating it, lines whose last value is empty.

    Each line's pairs are summarised inside the row with array functions,
    so only one small row per (line, name) reaches the aggregate.
    """
    lines = common.topic_lines(spark, folder, "fwlogs")
    m = L.firewall_columns("line")["matched"]
    names, values = L.attribute_pairs("line")
    d = lines.where(m).select(names.alias("n"), values.alias("v"))
    per_name = F.transform(
        F.array_distinct("n"),
        lambda name: F.struct(
            name.alias("attr_name"),
            (F.size(F.filter("n", lambda x: x == name)) > 1).alias("repeated"),
            (F.element_at(F.reverse("v"), F.array_position(F.reverse("n"), name).cast("int")) == "").alias("empty"),
        ),
    )
    e = d.select(F.explode(per_name).alias("p")).select("p.*")
    return e.groupBy("attr_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("repeated"), 1)).alias("repeated"),
        F.count(F.when(F.col("empty"), 1)).alias("empty"),
    )


def talker_components(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses grouped into connected components of accepted connections."""
    fw = common.matched_firewall(spark, folder, dedup=False).where(
        (lower_action() == "accept") & (F.length(attr("src")) > 0) & (F.length(attr("dst")) > 0)
    )
    edges = fw.select(attr("src").alias("src"), attr("dst").alias("dst"))
    comps = connected_components(edges, "src", "dst")
    return with_component_size(comps).select(F.col("node").alias("address"), "component", "component_size")


def new_sources_daily(spark: SparkSession, folder: str) -> DataFrame:
    """When and where each source address was first seen by any firewall."""
    fw = common.matched_firewall(spark, folder, dedup=False).where(attr("src").isNotNull() & F.col("event_time").isNotNull())
    first = fw.groupBy(attr("src").alias("src_ip")).agg(F.min(F.struct("event_time", "device_ip")).alias("f"))
    return first.select(
        "src_ip",
        F.col("f.event_time").alias("first_seen"),
        utc_date("f.event_time").alias("first_day"),
        F.col("f.device_ip").alias("first_device"),
    )


def service_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Connections, accepts, denies and distinct sources per destination service."""
    fw = common.distinct_facts(
        common.matched_firewall(spark, folder, dedup=False),
        attr("dst").alias("dst_ip"), attr("service").alias("service"), attr("proto").alias("proto"),
        lower_action().alias("act"), attr("src").alias("src"),
    )
    return fw.groupBy("dst_ip", "service", "proto").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("act") == "accept", 1)).alias("accepts"),
        F.count(F.when(F.col("act").isin("drop", "reject"), 1)).alias("denies"),
        F.countDistinct("src").alias("sources"),
    )


def approx_heavy_hitters(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Source addresses with at least ``min_share`` of firewall lines.

    Per-source counts are aggregated partially on every task before the
    shuffle, so memory is one counter per distinct source per task and the
    counts are exact, which is within any stated error bound.  The counts
    are checkpointed to the shared checkpoint folder, so the total is read
    from them and the lines are scanned once.
    """
    scratch_dir(spark)
    fw = common.matched_firewall(spark, folder, dedup=False).where(attr("src").isNotNull())
    fw = common.distinct_facts(fw, attr("src").alias("src_ip"))
    counts = fw.groupBy("src_ip").agg(F.count(F.lit(1)).alias("count_estimate")).checkpoint()
    total = counts.agg(F.sum("count_estimate")).first()[0] or 0
    return counts.where(F.col("count_estimate") >= F.lit(min_share * total)).select(
        "src_ip", "count_estimate", (F.col("count_estimate") / F.lit(float(total) if total else 1.0)).alias("share_estimate")
    )


ALERT_WINDOW = "5 minutes"
ALERT_MIN_DENIES = 50


def deny_events(fw: DataFrame) -> DataFrame:
    return fw.where(F.col("matched") & F.col("event_time").isNotNull() & is_deny()).select("device_ip", "event_time")


def alert_counts(denies: DataFrame, threshold: int = ALERT_MIN_DENIES) -> DataFrame:
    """Denied connections per device and five-minute window, at or over ``threshold``."""
    c = denies.groupBy("device_ip", F.window("event_time", ALERT_WINDOW).alias("w")).agg(F.count(F.lit(1)).alias("denies"))
    return c.where(F.col("denies") >= threshold).select(
        "device_ip", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "denies"
    )


def stream_firewall_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Final state of the streaming alert job, computed over the whole table."""
    fw = common.firewall(spark, folder, dedup=False)
    denies = fw.where(F.col("matched") & F.col("event_time").isNotNull() & is_deny())
    return alert_counts(common.distinct_facts(denies, "device_ip", "event_time"))


def summary_columns(line) -> dict:
    """The ten fields of a pipe-delimited firewall summary, spaces trimmed.

    ``matched`` is true for exactly ten fields; ``?`` stays as written.
    """
    fields = L.pipe_fields(line)
    ok = F.size(fields) == len(OUTPUT_FIELDS)
    out = {"matched": F.coalesce(ok, F.lit(False))}
    for i, name in enumerate(OUTPUT_FIELDS):
        out[name] = F.when(ok, L.trim_spaces(F.get(fields, i)))
    return out


def parse_firewall_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Pipe-delimited firewall summaries (topic ``pipes``) read back into ten columns.

    The summaries have the layout that :func:`normalize_firewall` writes,
    joined by ``' | '`` or ``'|'``; records without exactly ten fields are
    flagged unmatched with NULL fields.
    """
    lines = common.topic_lines(spark, folder, "pipes")
    cols = summary_columns(F.coalesce(F.col("line"), F.lit("")))
    return lines.select(*SRC, *[c.alias(n) for n, c in cols.items()])
