"""Jobs over BSD syslog (topic ``syslog``) and tagged syslog (topic ``tagged``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lograft.functions import layouts as L
from lograft.functions.grok import compile_pattern
from lograft.functions.timeparts import seconds_between, utc_date
from lograft.operators.undated import date_syslog_lines
from lograft.plans import common
from lograft.plans.common import SRC


def parse_syslog(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct syslog record split into time text, host, program, pid, message."""
    return common.syslog(spark, folder).select(*SRC, "matched", "timestamp", "host", "program", "pid", "message")


def date_syslog_by_order(spark: SparkSession, folder: str, part: int = 1_000_000) -> DataFrame:
    """Syslog lines with the year that their order implies, for logs whose single arrival times mean nothing.

    Each partition is taken as one log: ``src_partition, line_number, line,
    event_time``.  Only its last arrival is used, to date its end.  After a log has been
    copied from elsewhere, all its records carry about the time of the copy.
    """
    lines = common.topic_lines(spark, folder, "syslog").select(
        F.col("src_partition").alias("file_path"), F.col("record_ts").alias("file_time"),
        F.floor(F.col("src_offset") / part).alias("part"), F.col("src_offset").alias("place"), "line",
    )
    return date_syslog_lines(lines).withColumnRenamed("file_path", "src_partition")


def parse_tagged_syslog(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct tagged-syslog record split into its six columns."""
    return common.tagged(spark, folder).select(*SRC, "matched", *L.TAGGED_FIELDS)


# A user pattern over tagged syslog: the [ID ...] tag and the message id.
CUSTOM_DEFINITIONS = (
    ("WORD", r"[A-Za-z0-9_]+"),
    ("INT", r"[0-9]+"),
    ("MSGID", r"m:%{WORD}-%{WORD}-%{INT}"),
)
CUSTOM_PATTERN = r"\[ID %{INT:tag_id} %{WORD:facility}\.%{WORD:severity}\] %{MSGID:message_id}"


def extract_custom_pattern(
    spark: SparkSession, folder: str, pattern: str = CUSTOM_PATTERN, definitions=CUSTOM_DEFINITIONS
) -> DataFrame:
    """Run a user pattern of nested definitions over tagged syslog lines.

    The pattern is compiled (and bad definitions rejected) before any table
    is read.
    """
    compiled = compile_pattern(pattern, definitions, use_defaults=False)
    lines = common.topic_lines(spark, folder, "tagged")
    m = compiled.matched("line")
    return lines.select(*SRC, m.alias("matched"), *[c.alias(n) for n, c in compiled.columns("line", m).items()])


OPEN_RE = r"^New session ([0-9]+) of user ([^ ]+)\.\z"
CLOSE_RE = r"^Removed session ([0-9]+)\.\z"


def syslog_session_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Session open and close messages paired per host and session number.

    One scan marks every line as an open (it names a user) or a close.
    Session numbers are unique per host, so each (host, session) group holds
    a handful of rows.  A number beyond a bigint names no session.
    """
    # Earliest opens and closes are minima, which copies of a record cannot
    # change, so lines are parsed map-side and never deduplicated.
    s = common.syslog(spark, folder, dedup=False).where(F.col("matched") & F.col("event_time").isNotNull())
    opens = F.col("message").rlike(OPEN_RE)
    marks = s.where(opens | F.col("message").rlike(CLOSE_RE)).select(
        "host",
        F.regexp_extract("message", " session ([0-9]+)", 1).try_cast("bigint").alias("session_id"),
        F.when(opens, F.regexp_extract("message", OPEN_RE, 2)).alias("user"),
        "event_time",
    ).where(F.col("session_id").isNotNull())
    first_open = F.min(F.when(F.col("user").isNotNull(), F.struct("event_time", "user")))
    paired = (
        marks.withColumn("o", first_open.over(Window.partitionBy("host", "session_id")))
        .where(F.col("o").isNotNull())
        .groupBy("host", "session_id")
        .agg(
            F.min("o").alias("o"),
            F.min(F.when(F.col("user").isNull() & (F.col("event_time") >= F.col("o.event_time")), F.col("event_time"))).alias("closed_at"),
        )
    )
    return paired.select(
        "host", "session_id", F.col("o.user").alias("user"), F.col("o.event_time").alias("opened_at"), "closed_at",
        seconds_between("closed_at", "o.event_time").alias("duration_seconds"),
    )


def user_sessions_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per user and UTC day: count, hosts, closed ones and their length."""
    s = syslog_session_durations(spark, folder)
    return s.groupBy("user", utc_date("opened_at").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("host").alias("hosts"),
        F.count("closed_at").alias("closed"),
        F.coalesce(F.sum(F.when(F.col("closed_at").isNotNull(), F.col("duration_seconds"))), F.lit(0.0)).alias("closed_seconds"),
    )


def syslog_program_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Syslog lines per host, program and UTC day of the logged time."""
    s = common.syslog(spark, folder, dedup=False).where("matched")
    facts = common.distinct_facts(s, "host", "program", utc_date("event_time").alias("day"), F.col("pid").isNotNull().alias("has_pid"))
    return facts.groupBy("host", "program", "day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("has_pid"), 1)).alias("with_pid"),
    )


def tagged_message_id_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged messages per message id and level, with hosts and time range."""
    t = common.tagged(spark, folder, dedup=False).where("matched")
    t = common.distinct_facts(t, "message_id", L.tagged_level("facility_level").alias("level"), "loghost", "event_time")
    return t.groupBy("message_id", "level").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("loghost").alias("hosts"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
