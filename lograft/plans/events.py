"""Cross-topic jobs: one event time and one event table for every format.

Each record is parsed by its topic's layout inside one ``CASE`` on
``topic``, so the table is scanned once and deduplicated once, and Spark
evaluates only the parser of the record's own topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions import layouts as L
from lograft.functions.text import decode_utf8
from lograft.functions.timeparts import MICROS_PER_HOUR, seconds_between, utc_trunc
from lograft.sources import tables
from lograft.sources.tables import POSITION

ID_COLS = ("topic", "src_partition", "src_offset")


def _distinct_lines(spark: SparkSession, folder: str, dedup: bool = True) -> DataFrame:
    rec = tables.log_records(spark, folder).select(*POSITION, "timestamp", "value")
    if dedup:
        rec = rec.distinct()
    return rec.select(
        "topic",
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("timestamp").alias("record_ts"),
        decode_utf8("value").alias("line"),
    )


def _case(topic: Column, branches: dict[str, Column]) -> Column:
    out = None
    for t, c in branches.items():
        out = F.when(topic == t, c) if out is None else out.when(topic == t, c)
    return out


_TIME_FORMATS = {
    "events": L.APP_TIME,
    "syslog": L.SYSLOG_TIME_FMT,
    "tagged": L.SYSLOG_TIME_FMT,
    "fwlogs": L.DAY_TIME,
    "pipes": L.DAY_TIME,
    "shipper": L.ISO_TIME,
}


def _stage_parse(d: DataFrame) -> DataFrame:
    """Per record, the one expensive parse its topic needs, computed once.

    ``_m`` is the line-pattern match of the record's topic, ``_env`` the
    parsed envelope (shipper), ``_pipes`` the split fields (pipes).  Later
    projections read these columns instead of repeating the regex or JSON
    parse inside each branch.
    """
    topic, line = F.col("topic"), F.col("line")
    m = _case(topic, {
        "events": line.rlike(L.APP_LOG.regex),
        "syslog": line.rlike(L.SYSLOG_RE),
        "tagged": line.rlike(L.TAGGED_RE),
        "fwlogs": line.rlike(L.FIREWALL_RE),
    })
    return L.add_once(
        d,
        _m=F.coalesce(m, F.lit(False)),
        _env=F.when(topic == "shipper", L.envelope_struct(line)),
        _pipes=F.when((topic == "pipes") & line.isNotNull(), L.pipe_fields(line)),
    )


def _extract(regex: str, group: int) -> Column:
    return F.when(F.col("_m"), F.regexp_extract(F.col("line"), regex, group))


def _env_ok() -> Column:
    return F.col("_env").isNotNull()


def _time_text(topic: Column) -> Column:
    return _case(topic, {
        "events": _extract(L.APP_LOG.regex, L.APP_LOG.group("time")),
        "syslog": _extract(L.SYSLOG_RE, 1),
        "tagged": _extract(L.TAGGED_RE, 1),
        "fwlogs": _extract(L.FIREWALL_RE, 1),
        "pipes": L.trim_spaces(F.get(F.col("_pipes"), 0)),
        "shipper": F.when(_env_ok(), F.col("_env")["@timestamp"]),
    })


def _with_event_time(df: DataFrame) -> DataFrame:
    topic = F.col("topic")
    cases = {t: (F.col("_ttext"), fmt) for t, fmt in _TIME_FORMATS.items()}
    return L.add_instant_by(df, "event_time", topic, cases, F.col("record_ts")).drop("_ttext")


def normalize_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct record with one UTC ``event_time``, whatever its format.

    Lines are parsed map-side and copies removed on the small result
    (position, arrival, event time), so the shuffle never moves payloads.
    """
    d = _stage_parse(_distinct_lines(spark, folder, dedup=False))
    d = d.select(*ID_COLS, "record_ts", _time_text(F.col("topic")).alias("_ttext"))
    return _with_event_time(d).select(*ID_COLS, "record_ts", "event_time").distinct()


def unified_log_events(spark: SparkSession, folder: str) -> DataFrame:
    """All topics merged into ``host, event_time, level, message`` rows.

    Parsed map-side; copies are removed on the five output fields.
    """
    d = _stage_parse(_distinct_lines(spark, folder, dedup=False))
    topic = F.col("topic")
    app, pipes = L.APP_LOG, F.col("_pipes")
    keep = F.coalesce(_case(topic, {
        "events": F.col("_m"), "syslog": F.col("_m"), "tagged": F.col("_m"), "fwlogs": F.col("_m"),
        "shipper": _env_ok(),
        "pipes": F.size(pipes) == 10,
    }), F.lit(False))
    host = _case(topic, {
        "events": _extract(app.regex, app.group("ipv4")),
        "syslog": _extract(L.SYSLOG_RE, 2),
        "tagged": _extract(L.TAGGED_RE, 2),
        "fwlogs": _extract(L.FIREWALL_RE, 2),
        "shipper": F.col("_env.host"),
        "pipes": L.trim_spaces(F.get(pipes, 3)),
    })
    level = _case(topic, {
        "events": F.upper(_extract(app.regex, app.group("loglevel"))),
        "tagged": L.tagged_level(_extract(L.TAGGED_RE, 4)),
        "shipper": L.priority_columns(F.col("_env.priority"))["severity_label"],
    })
    message = _case(topic, {
        "events": _extract(app.regex, app.group("msg")),
        "syslog": _extract(L.SYSLOG_RE, 5),
        "tagged": _extract(L.TAGGED_RE, 6),
        "fwlogs": F.when(F.col("_m"), L.attributes_of(F.col("line")).getItem("Action")),
        "shipper": F.col("_env.message"),
        "pipes": L.trim_spaces(F.get(pipes, 9)),
    })
    kept = d.where(keep).select(
        *ID_COLS, "record_ts", host.alias("host"), level.alias("level"), message.alias("message"),
        _time_text(topic).alias("_ttext"),
    )
    return _with_event_time(kept).select(*ID_COLS, "host", "event_time", "level", "message").distinct()


LATE_SECONDS = 300
AHEAD_SECONDS = 60


def event_time_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Records logged far before their arrival (late) or after it (ahead)."""
    e = normalize_event_time(spark, folder).where(F.col("event_time").isNotNull())
    delay = seconds_between("record_ts", "event_time")
    kind = F.when(delay > LATE_SECONDS, F.lit("late")).when(-delay > AHEAD_SECONDS, F.lit("ahead"))
    return e.select(*ID_COLS, kind.alias("kind"), "record_ts", "event_time", F.abs(delay).alias("gap_seconds")).where(
        F.col("kind").isNotNull()
    )


def approx_event_delay_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 99th percentile of arrival minus logged time, per topic."""
    e = normalize_event_time(spark, folder).where(F.col("event_time").isNotNull())
    d = e.select("topic", seconds_between("record_ts", "event_time").alias("delay"))
    q = d.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("delay", [0.5, 0.99], accuracy).alias("q"))
    return q.select("topic", "n", F.col("q")[0].alias("p50_delay_s"), F.col("q")[1].alias("p99_delay_s"))


# A host hour is anomalous when its volume lies this many robust standard
# deviations (1.4826 median absolute deviations) from the host's median hour.
ANOMALY_Z = 3.5
MIN_HOURS = 24


def host_rate_anomalies(spark: SparkSession, folder: str, z: float = ANOMALY_Z, min_hours: int = MIN_HOURS) -> DataFrame:
    """Hours in which a host's record volume departs strongly from its normal.

    The baseline is each host's median hourly volume over the hours it
    sent anything, with the median absolute deviation as spread.  Both come
    from the host's hourly counts, gathered into one row: a host has one
    count an hour however many records it sends.  Hosts with fewer than
    ``min_hours`` active hours are not judged.  Output: ``host, hour,
    records, median_records, mad_records, robust_z, direction``.
    """
    rec = tables.log_records(spark, folder).select(*POSITION, "key", "timestamp").distinct()
    hourly = rec.groupBy(decode_utf8("key").alias("host"), utc_trunc("timestamp", MICROS_PER_HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("records")
    ).where(F.col("host").isNotNull())
    hosts = hourly.groupBy("host").agg(
        F.percentile_approx("records", 0.5, 10_000).alias("median_records"),
        F.collect_list(F.struct("hour", "records")).alias("hours"),
    ).where(F.size("hours") >= min_hours)
    off = F.sort_array(F.transform("hours", lambda h: F.abs(h["records"] - F.col("median_records"))))
    middle = F.ceil(F.size("hours") / 2).cast("int")
    scored = hosts.withColumn("mad_records", F.element_at(off, middle)).select(
        "host", "median_records", "mad_records", F.inline("hours")
    )
    spread = F.greatest(F.col("mad_records") * 1.4826, F.lit(1.0))
    rz = (F.col("records") - F.col("median_records")) / spread
    return scored.select(
        "host", "hour", "records", "median_records", "mad_records", rz.alias("robust_z"),
        F.when(rz > 0, F.lit("high")).otherwise(F.lit("low")).alias("direction"),
    ).where(F.abs(F.col("robust_z")) >= z)


def write_unified(spark: SparkSession, folder: str, path: str) -> None:
    """Write the unified event table as Parquet partitioned by topic.

    Dynamic partition overwrite replaces only the topics written, so a rerun
    leaves no duplicates.
    """
    (
        unified_log_events(spark, folder)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic")
        .parquet(path)
    )
