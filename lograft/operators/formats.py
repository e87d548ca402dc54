"""Parsers that turn a text column into typed columns plus a ``matched`` flag.

Each parser is a narrow projection of built-in expressions (regular
expressions, ``from_json``, array functions); none runs Python per row, and
Catalyst drops the extraction of any field the caller does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.functions import layouts as L
from lograft.functions.grok import compile_pattern
from lograft.operators.records import add_columns


def parse_app_log(df: DataFrame, col: str = "line", levels: tuple[str, ...] = ()) -> DataFrame:
    """Address, time, level, class and message of application-log lines.

    ``levels`` adds alternatives to the accepted levels, for example
    ``("ERROR", "FATAL")``, which the default pattern does not accept.
    """
    return add_columns(df, L.app_log_columns(col, L.app_log_pattern(levels)))


def extract(df: DataFrame, col: str, pattern: str, definitions=None, use_defaults: bool = True) -> DataFrame:
    """One column per ``%{NAME:field}`` capture of a user pattern, plus ``matched``.

    The pattern is expanded and checked on the driver before any data is
    read; bad definitions raise :class:`lograft.functions.grok.PatternError`.
    """
    compiled = compile_pattern(pattern, definitions, use_defaults)
    m = compiled.matched(col)
    return add_columns(df, {"matched": m, **compiled.columns(col, m)})


def parse_syslog(df: DataFrame, col: str = "line") -> DataFrame:
    """BSD syslog: time text, host, program, optional pid, message."""
    return add_columns(df, L.syslog_columns(col))


def parse_tagged_syslog(df: DataFrame, col: str = "line") -> DataFrame:
    """Tagged syslog: the six documented columns, punctuation kept."""
    return add_columns(df, L.tagged_columns(col))


def parse_firewall(df: DataFrame, col: str = "line") -> DataFrame:
    """Firewall lines: date text, device address and the attribute map."""
    return add_columns(df, L.firewall_columns(col))


def parse_envelope(df: DataFrame, col: str = "line") -> DataFrame:
    """Shipper JSON envelopes: ``corrupt`` and the twelve fields."""
    parsed = L.add_once(df, _env=L.envelope_struct(col))
    return add_columns(parsed, L.envelope_fields(F.col("_env"))).drop("_env")


def parse_logger_message(df: DataFrame, col: str = "message") -> DataFrame:
    """Nested logger messages: time, level, text, logger, optional line number."""
    cols = L.logger_columns(col)
    return add_columns(df, {"logger_matched" if "matched" in df.columns else "matched": cols.pop("matched"), **cols})


def parse_access_log(df: DataFrame, col: str = "line") -> DataFrame:
    """Unquoted web access lines; ``-`` in user, bytes and referrer is NULL."""
    return add_columns(df, L.access_columns(col))


def decode_priority(df: DataFrame, col: str = "priority") -> DataFrame:
    """Facility, severity and their labels from a syslog priority number."""
    return add_columns(df, L.priority_columns(col))


# Time layouts that normalize_time reads, by name.
TIME_LAYOUTS = {
    "iso8601_app": L.APP_TIME,
    "iso8601": L.ISO_TIME,
    "syslog": L.SYSLOG_TIME_FMT,
    "day_time_offset": L.DAY_TIME,
    "access": L.ACCESS_TIME,
}


def normalize_time(
    df: DataFrame,
    col: str,
    layout: str,
    anchor: str | None = None,
    zone: str | None = None,
    out: str = "event_time",
) -> DataFrame:
    """Add one UTC event-time column from a time text of a known layout.

    ``layout`` is a key of :data:`TIME_LAYOUTS`.  Layouts without a year or
    month take them near ``anchor`` (a timestamp column, such as the
    record's arrival), never from the clock.  ``zone`` names the zone of a
    layout that carries no offset (syslog): its wall time is read in that
    zone; by default it is read in UTC.  Impossible dates give NULL.
    """
    fmt = TIME_LAYOUTS[layout]
    t = fmt.instant(F.col(col), F.col(anchor) if anchor else None)
    if zone is not None:
        t = F.to_utc_timestamp(t, zone)
    return add_columns(df, {out: t})
