"""Column builders for every log line layout the library reads.

Each ``*_columns(line)`` returns an ordered mapping of output name to Column:
``matched`` (never NULL) and the parsed fields (NULL when not matched).  The
builders are pure expressions, so one job can apply several of them inside a
single ``CASE`` on ``topic`` and read its input once.

All regular expressions are literals; Spark compiles each once per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lograft.functions import timeparts as tp
from lograft.functions.grok import (
    APP_LOG_PATTERN,
    DEFAULT_DEFINITIONS,
    CompiledPattern,
    PatternLibrary,
)
from lograft.functions.syslog_codes import priority_parts
from lograft.functions.text import as_col, closed_json, literal_split, text_mark

# Separator for splitting the groups of one anchored match into an array;
# it cannot occur in the digit-and-punctuation texts it is used on.
_SEP = "\u0001"


def regex_parts(text: str | Column, regex: str, groups: int) -> Column:
    """All groups of an anchored match as one array, from one regex pass.

    ``regexp_replace`` rewrites the whole text as its groups joined by a
    control character, and a literal split cuts them apart; a group that
    did not take part is ``""``.  The array has ``groups`` elements only
    when the text matched.  Read it through :func:`bind` (as
    :meth:`TimeFormat.instant` does) so that Spark evaluates it once per
    row, however many parts are read.  Text that holds the control character
    itself cannot match and gives NULL.
    """
    clean = F.when(~as_col(text).contains(_SEP), as_col(text))
    joined = F.regexp_replace(clean, regex, _SEP.join(f"${i}" for i in range(1, groups + 1)))
    return F.split(joined, _SEP, -1)


def _part(parts: Column, i: int) -> Column:
    return F.get(parts, i - 1)


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def bind(value: Column, fn) -> Column:
    """``fn(v)`` with ``value`` evaluated once per row.

    A ``transform`` over a one-element array evaluates its argument once and
    hands it to the lambda as a variable, however often the lambda reads
    it.  The optimizer may copy an expression (pushing a filter below the
    projection that defines it, for example); a bound expression stays one
    regex pass per copy instead of one per reference.
    """
    return F.get(F.transform(F.array(value), fn), 0)


class TimeFormat:
    """A time text layout: its anchored regex and how its parts make an instant."""

    def __init__(self, name: str, regex: str, groups: int, from_parts):
        self.name, self.regex, self.groups, self._from_parts = name, regex, groups, from_parts

    def parts(self, text: str | Column) -> Column:
        return regex_parts(text, self.regex, self.groups)

    def from_parts(self, parts: Column, anchor: Column | None = None) -> Column:
        return F.when(F.size(parts) == self.groups, self._from_parts(parts, anchor))

    def instant(self, text: str | Column, anchor: Column | None = None) -> Column:
        """UTC instant of ``text``; NULL when it does not match or is impossible."""
        return bind(self.parts(text), lambda p: self.from_parts(p, anchor))


def add_instant(df, out: str, text: Column, fmt: "TimeFormat", anchor: Column | None = None):
    """Add the UTC instant of ``text`` read with ``fmt`` as column ``out``."""
    return df.withColumn(out, fmt.instant(text, anchor))


def add_instant_by(df, out: str, key: Column, cases: dict, anchor: Column | None = None):
    """As :func:`add_instant`, choosing text and format by the value of ``key``.

    ``cases`` maps a key value to ``(text column, TimeFormat)``; only the
    matching format's regex runs for a row.
    """
    inst = None
    for k, (text, fmt) in cases.items():
        e = fmt.instant(text, anchor)
        inst = F.when(key == k, e) if inst is None else inst.when(key == k, e)
    return df.withColumn(out, inst)


# ---------------------------------------------------------------- app log

APP_LOG: CompiledPattern = PatternLibrary().compile(APP_LOG_PATTERN)

APP_LOG_FIELDS = ("ipv4", "time", "loglevel", "class", "msg")


def app_log_pattern(extra_levels: tuple[str, ...] = ()) -> CompiledPattern:
    """The application-log pattern, its level alternatives widened if asked."""
    if not extra_levels:
        return APP_LOG
    defs = []
    for name, body in DEFAULT_DEFINITIONS:
        if name == "LOGLEVEL":
            body = body[:-1] + "".join("|" + lv for lv in extra_levels) + ")"
        defs.append((name, body))
    return PatternLibrary(defs, use_defaults=False).compile(APP_LOG_PATTERN)


def app_log_columns(line: str | Column, pattern: CompiledPattern = APP_LOG) -> dict[str, Column]:
    line = as_col(line)
    matched = pattern.matched(line)
    return {"matched": matched, **pattern.columns(line, matched)}


# Parts of a matched application-log time, re-read with the same
# alternatives in the same order as the line pattern, so that the split is
# the one the line pattern made: year, month, day, hour, minute, second,
# fraction, 'Z', zone sign, zone hour, zone minute.
APP_TIME_RE = (
    r"^((?:19|20)[0-9]{2})-(0?[1-9]|1[0-2])-((?:0[1-9])|(?:[12][0-9])|(?:3[01])|[1-9])"
    r"[T ](2[0123]|[01]?[0-9]):?([0-5][0-9])(?::?([0-5]?[0-9]|60)(?:[:.,]([0-9]+))?)?"
    r"(?:(Z)|([+-])(2[0123]|[01]?[0-9]):?([0-5][0-9]))$"
)


def _zoned_instant(p: Column, anchor: Column | None = None) -> Column:
    """Instant from parts y, mo, d, h, mi, s, frac, 'Z', sign, oh, om."""
    g = [_part(p, 1 + i) for i in range(11)]
    sign = F.when(g[7] == "Z", F.lit("Z")).when(g[8] != "", g[8]).otherwise(F.lit("Z"))
    off = tp.offset_minutes(sign, F.when(g[9] != "", g[9]).otherwise(F.lit("0")), g[10])
    sec = F.when(g[5] == "", F.lit("0")).otherwise(g[5])
    return tp.instant(g[0], g[1], g[2], g[3], g[4], sec, _nonempty(g[6]), off)


APP_TIME = TimeFormat("app", APP_TIME_RE, 11, _zoned_instant)


def app_time_instant(time_text: str | Column) -> Column:
    """UTC instant of an application-log time; missing seconds are 0."""
    return APP_TIME.instant(time_text)


# ---------------------------------------------------------------- syslog

_MON = "(?:" + "|".join(tp.MONTHS) + ")"
# 'Mon dd HH:MM:SS' with a space-padded day: always 15 characters.
SYSLOG_TIME = _MON + " (?: [0-9]|[0-9]{2}) [0-9]{2}:[0-9]{2}:[0-9]{2}"

SYSLOG_RE = r"(?s)^(" + SYSLOG_TIME + r") ([^ ]+) ([^ \[:]+)(?:\[([0-9]+)\])?: (.*)\z"


def syslog_columns(line: str | Column) -> dict[str, Column]:
    line = as_col(line)
    m = F.coalesce(line.rlike(SYSLOG_RE), F.lit(False))

    def g(i):
        return F.when(m, F.regexp_extract(line, SYSLOG_RE, i))

    pid = F.regexp_extract(line, SYSLOG_RE, 4)
    return {
        "matched": m,
        "timestamp": g(1),
        "host": g(2),
        "program": g(3),
        "pid": F.when(m & (pid != ""), pid.try_cast("int")),
        "message": g(5),
    }


TAGGED_RE = (
    r"(?s)^(" + SYSLOG_TIME + r") ([^ ]+) ([^ ]*:) (\[ID [0-9]+ [^ \]]+\.[^ \]]+\]) (m:[^ ]*) (c:.*)\z"
)
TAGGED_FIELDS = ("timestamp", "loghost", "process", "facility_level", "message_id", "message")


def tagged_columns(line: str | Column) -> dict[str, Column]:
    line = as_col(line)
    m = F.coalesce(line.rlike(TAGGED_RE), F.lit(False))
    out = {"matched": m}
    for i, f in enumerate(TAGGED_FIELDS):
        out[f] = F.when(m, F.regexp_extract(line, TAGGED_RE, i + 1))
    return out


def tagged_level(facility_level: str | Column) -> Column:
    """The level of ``[ID n facility.level]``: text after the last dot."""
    return F.regexp_extract(as_col(facility_level), r"\.([^.\]]*)\]$", 1)


def _syslog_instant(p: Column, anchor: Column | None) -> Column:
    month = tp.month_number(_part(p, 1))
    year = tp.year_near(month, anchor)
    return tp.instant(year, month, _part(p, 2), _part(p, 3), _part(p, 4), _part(p, 5))


# 'Mon dd HH:MM:SS' read in UTC, the year taken near the anchor.
SYSLOG_TIME_FMT = TimeFormat(
    "syslog", r"^([A-Z][a-z]{2}) +([0-9]{1,2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$", 5, _syslog_instant
)


def syslog_time_instant(ts_text: str | Column, anchor: str | Column) -> Column:
    """UTC instant of 'Mon dd HH:MM:SS', its year taken near ``anchor``."""
    return SYSLOG_TIME_FMT.instant(ts_text, as_col(anchor))


# ---------------------------------------------------------------- firewall

_OCTET = "(?:[0-1]?[0-9]{1,2}|2[0-4][0-9]|25[0-5])"
IPV4_RE = _OCTET + r"\." + _OCTET + r"\." + _OCTET + r"\." + _OCTET
FW_DATE_RE = r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}"
FIREWALL_RE = r"^(" + FW_DATE_RE + r") +(" + IPV4_RE + r")(?= |\z)"
# One attribute: a name of letters, digits and underscores, '="', any text up
# to the next double quote, '"'.
PAIR_RE = r'([A-Za-z0-9_]+)="([^"]*)"'


def attribute_pairs(text: str | Column) -> tuple[Column, Column]:
    """Names and values of every ``name="value"`` pair, in line order."""
    t = as_col(text)
    return F.regexp_extract_all(t, F.lit(PAIR_RE), 1), F.regexp_extract_all(t, F.lit(PAIR_RE), 2)


def attributes_map(names: Column, values: Column) -> Column:
    """A map of the pairs where a repeated name keeps its last value.

    ``map_from_arrays`` rejects repeated keys, so the names are reversed and
    made distinct first (keeping each name's last occurrence), and each is
    paired with the value at that occurrence.  Pass column references or
    bound values: the lambda reads ``names`` and ``values`` once per name.
    """
    rn, rv = F.reverse(names), F.reverse(values)
    dn = F.array_distinct(rn)
    return F.map_from_arrays(dn, F.transform(dn, lambda k: F.get(rv, F.array_position(rn, k).cast("int") - 1)))


def attributes_of(text: str | Column) -> Column:
    """The attribute map of a text, with each regex pass made once per row."""
    names, values = attribute_pairs(text)
    return bind(F.struct(names.alias("n"), values.alias("v")), lambda s: attributes_map(s["n"], s["v"]))


def firewall_columns(line: str | Column) -> dict[str, Column]:
    line = as_col(line)
    m = F.coalesce(line.rlike(FIREWALL_RE), F.lit(False))
    return {
        "matched": m,
        "date": F.when(m, F.regexp_extract(line, FIREWALL_RE, 1)),
        "device_ip": F.when(m, F.regexp_extract(line, FIREWALL_RE, 2)),
        "attrs": F.when(m, attributes_of(line)),
    }


def _day_time(p: Column, anchor: Column | None) -> Column:
    day = _part(p, 1).cast("int")
    year, month = tp.month_near(day, anchor)
    off = tp.offset_minutes(_part(p, 5), _part(p, 6), _part(p, 7))
    return tp.instant(year, month, day, _part(p, 2), _part(p, 3), _part(p, 4), None, off)


# 'DD HH:MM:SS+HH:MM': day of month, clock and offset; month and year near the anchor.
DAY_TIME = TimeFormat(
    "day", r"^([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})([+-])([0-9]{2}):([0-9]{2})$", 7, _day_time
)


def day_time_instant(text: str | Column, anchor: str | Column) -> Column:
    """UTC instant of 'DD HH:MM:SS+HH:MM', month and year taken near ``anchor``."""
    return DAY_TIME.instant(text, as_col(anchor))


# ---------------------------------------------------------------- pipes

def pipe_fields(line: str | Column) -> Column:
    """Fields of a pipe-delimited record: every '|' splits, nothing trimmed."""
    return literal_split(line, "|")


def trim_spaces(c: Column) -> Column:
    return F.trim(c, F.lit(" "))


# ---------------------------------------------------------------- envelope

ENVELOPE_FIELDS = (
    "logsource", "program", "host", "priority", "timestamp", "severity_label",
    "@version", "message", "@timestamp", "facility", "severity", "facility_label",
)
ENVELOPE_NUMBERS = ("priority", "facility", "severity")
# Numbers are read as they are written, so that a quoted one can be told from a number.
_ENVELOPES = T.ArrayType(T.StructType([
    T.StructField(f, T.VariantType() if f in ENVELOPE_NUMBERS else T.StringType()) for f in ENVELOPE_FIELDS
]))

# ISO-8601 with optional fraction and zone; no zone means UTC.
ISO_TIME = TimeFormat(
    "iso",
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(?:[.,]([0-9]+))?(?:(Z)|([+-])([0-9]{2}):?([0-9]{2}))?$",
    11,
    _zoned_instant,
)


def iso_instant(text: str | Column) -> Column:
    """UTC instant of an ISO-8601 time; no zone means UTC."""
    return ISO_TIME.instant(text)


def envelope_struct(line: str | Column) -> Column:
    """The twelve fields of an envelope, or NULL if the text is no valid one; the JSON is parsed once.

    Valid is exactly one JSON object whose numbers are whole JSON numbers of
    32 bits.  Missing fields are NULL.
    """
    text = as_col(line)
    mark = text_mark(text)
    end = F.concat(F.lit('{"host":"'), mark, F.lit('"}'))
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

    def checked(parsed: Column) -> Column:
        first = F.get(parsed, 0)
        valid = (F.size(parsed) == 2) & (F.get(parsed, 1)["host"] == mark) & first.isNotNull()
        for f in ENVELOPE_NUMBERS:
            kind = F.schema_of_variant(first[f])
            valid &= first[f].isNull() | (kind == "VOID") | ((kind == "BIGINT") & F.try_variant_get(first[f], "$", "int").isNotNull())
        value = lambda f: F.try_variant_get(first[f], "$", "int") if f in ENVELOPE_NUMBERS else first[f]
        return F.when(valid, F.struct(*[value(f).alias(f) for f in ENVELOPE_FIELDS]))

    return bind(F.from_json(closed_json(text, end), _ENVELOPES, options), checked)


def envelope_fields(env: Column) -> dict[str, Column]:
    """``corrupt`` and the twelve fields of a parsed envelope column."""
    return {"corrupt": env.isNull(), **{f: env[f] for f in ENVELOPE_FIELDS}}


def envelope_columns(line: str | Column) -> dict[str, Column]:
    """Envelope fields straight from the line (single-use expression form)."""
    return envelope_fields(envelope_struct(line))


def add_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add costly columns so that each is computed once a row, whatever later steps read or filter.

    The optimizer copies the expression of a plain column into filters and
    into every place that reads it.  It cannot do so across a generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def priority_columns(priority: str | Column) -> dict[str, Column]:
    return priority_parts(priority)


# ---------------------------------------------------------------- logger message

LOGGER_RE = (
    r"(?s)^\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3})\] "
    r"([A-Z]+) (.*) \(([^ :()]+)(?::([0-9]+))?\)\z"
)


def logger_columns(message: str | Column) -> dict[str, Column]:
    msg = as_col(message)
    m = F.coalesce(msg.rlike(LOGGER_RE), F.lit(False))

    def g(i):
        return F.when(m, F.regexp_extract(msg, LOGGER_RE, i))

    line_no = F.regexp_extract(msg, LOGGER_RE, 5)
    return {
        "matched": m,
        "time": g(1),
        "level": g(2),
        "text": g(3),
        "logger": g(4),
        "line_no": F.when(m & (line_no != ""), line_no.try_cast("int")),
    }


# ---------------------------------------------------------------- access log

ACCESS_RE = (
    r"(?s)^([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "
    r"([A-Z]+) ([^ ]+) ([^ ]+) ([0-9]{3}) ([0-9]+|-) ([^ ]+) (.+)\z"
)


def access_columns(line: str | Column) -> dict[str, Column]:
    line = as_col(line)
    m = F.coalesce(line.rlike(ACCESS_RE), F.lit(False))

    def g(i):
        return F.when(m, F.regexp_extract(line, ACCESS_RE, i))

    def dash_null(c):
        return F.when(c != "-", c)

    return {
        "matched": m,
        "client_ip": g(1),
        "remote_user": dash_null(g(2)),
        "time": g(3),
        "method": g(4),
        "path": g(5),
        "protocol": g(6),
        "status": g(7).try_cast("int"),
        "bytes": dash_null(g(8)).try_cast("bigint"),
        "referrer": dash_null(g(9)),
        "user_agent": g(10),
    }


def _access_instant(p: Column, anchor: Column | None) -> Column:
    month = tp.month_number(_part(p, 2))
    off = tp.offset_minutes(_part(p, 7), _part(p, 8), _part(p, 9))
    return tp.instant(_part(p, 3), month, _part(p, 1), _part(p, 4), _part(p, 5), _part(p, 6), None, off)


# 'dd/Mon/yyyy:HH:mm:ss +hhmm' with an English month abbreviation.
ACCESS_TIME = TimeFormat(
    "access",
    r"^([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-])([0-9]{2})([0-9]{2})$",
    9,
    _access_instant,
)


def access_time_instant(time_text: str | Column) -> Column:
    """UTC instant of 'dd/Mon/yyyy:HH:mm:ss +hhmm'; impossible dates give NULL."""
    return ACCESS_TIME.instant(time_text)
