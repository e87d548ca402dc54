"""Plain-Python versions of the parsers, written from their specifications.

They read the Parquet tables with pyarrow and parse one line at a time with
Python's ``re`` module, so they share no code with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq

UTC = dt.timezone.utc


def records(folder, topic=None):
    """Distinct records as dicts (one per topic, partition, offset)."""
    t = pq.read_table(os.path.join(folder, "log_records.parquet")).to_pylist()
    seen, out = set(), []
    for r in t:
        if topic is not None and r["topic"] != topic:
            continue
        k = (r["topic"], r["partition"], r["offset"])
        if k in seen:
            continue
        seen.add(k)
        out.append(r)
    return out


def line_of(r):
    v = r["value"]
    return None if v is None else v.decode("utf-8", "replace")


# ---- application log, as specified
O = r"(?:[0-1]?[0-9]{1,2}|2[0-4][0-9]|25[0-5])"
Y = r"(?:19|20)[0-9]{2}"
M = r"(?:0?[1-9]|1[0-2])"
D = r"(?:0[1-9]|[12][0-9]|3[01]|[1-9])"
H = r"(?:2[0123]|[01]?[0-9])"
N = r"[0-5][0-9]"
S = r"(?:[0-5]?[0-9]|60)(?:[:.,][0-9]+)?"
LEVELS = r"[Ii]nfo|INFO|[Tt]race|TRACE|[Dd]ebug|DEBUG|WARN?(?:ING)?"


def app_regex(levels=LEVELS):
    return re.compile(
        rf"({O}\.{O}\.{O}\.{O}) ({Y}-{M}-{D}[T ]{H}:?{N}(?::?{S})?(?:Z|[+-]{H}:?{N})) ({levels}) (\[.+.\]):(.*)"
    )


APP = app_regex()


def parse_app(line, rx=APP):
    if not line:
        return None
    m = rx.search(line)
    return m.groups() if m else None


# ---- syslog and tagged
MON = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
TS15 = rf"(?:{MON}) (?: [0-9]|[0-9]{{2}}) [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
SYSLOG = re.compile(rf"({TS15}) ([^ ]+) ([^ \[:]+)(?:\[([0-9]+)\])?: (.*)", re.S)
TAGGED = re.compile(rf"({TS15}) ([^ ]+) ([^ ]*:) (\[ID [0-9]+ [^ \]]+\.[^ \]]+\]) (m:[^ ]*) (c:.*)", re.S)


def parse_syslog(line):
    m = SYSLOG.fullmatch(line) if line else None
    if not m:
        return None
    ts, host, prog, pid, msg = m.groups()
    return ts, host, prog, (int(pid) if pid is not None else None), msg


def parse_tagged(line):
    m = TAGGED.fullmatch(line) if line else None
    return m.groups() if m else None


# ---- firewall
FW = re.compile(rf"([0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+-][0-9]{{2}}:[0-9]{{2}}) +({O}\.{O}\.{O}\.{O})(?= |\Z)")
PAIR = re.compile(r'([A-Za-z0-9_]+)="([^"]*)"')


def parse_fw(line):
    if not line:
        return None
    m = FW.match(line)
    if not m:
        return None
    attrs = {}
    for k, v in PAIR.findall(line):
        attrs[k] = v
    return m.group(1), m.group(2), attrs


# ---- access log
ACCESS = re.compile(
    r"([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "
    r"([A-Z]+) ([^ ]+) ([^ ]+) ([0-9]{3}) ([0-9]+|-) ([^ ]+) (.+)", re.S)


def parse_access(line):
    m = ACCESS.fullmatch(line) if line else None
    if not m:
        return None
    g = list(m.groups())

    def dash(x):
        return None if x == "-" else x

    return (g[0], dash(g[1]), g[2], g[3], g[4], g[5], int(g[6]),
            None if g[7] == "-" else int(g[7]), dash(g[8]), g[9])


# ---- logger message
LOGGER = re.compile(
    r"\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3})\] ([A-Z]+) (.*) \(([^ :()]+)(?::([0-9]+))?\)",
    re.S)


def parse_logger(msg):
    m = LOGGER.fullmatch(msg) if msg is not None else None
    if not m:
        return None
    t, lv, text, lg, ln = m.groups()
    return t, lv, text, lg, (int(ln) if ln is not None else None)


# ---- envelope
INT_FIELDS = ("priority", "facility", "severity")
STR_FIELDS = ("logsource", "program", "host", "timestamp", "severity_label", "@version", "message",
              "@timestamp", "facility_label")


def parse_envelope(line):
    """The envelope dict, or None when corrupt."""
    if not line:
        return None
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    for f in INT_FIELDS:
        v = obj.get(f)
        if v is not None and (isinstance(v, bool) or not isinstance(v, int) or not -2**31 <= v < 2**31):
            return None
    for f in STR_FIELDS:
        v = obj.get(f)
        if isinstance(v, (dict, list)):
            return None
    return obj


# ---- times
MONTHS = MON.split("|")


def _instant(y, mo, d, h, mi, s, frac=None, off_min=0):
    if off_min is None or abs(off_min) > 18 * 60:
        return None
    if not 0 <= s <= 60 or (s == 60 and frac):
        return None
    try:
        base = dt.datetime(y, mo, d, h, mi, tzinfo=UTC)
    except ValueError:
        return None
    micros = int((frac or "")[:6].ljust(6, "0")) if frac else 0
    return base + dt.timedelta(seconds=s, microseconds=micros) - dt.timedelta(minutes=off_min)


APP_TIME = re.compile(rf"({Y})-({M})-({D})[T ]({H}):?({N})(?::?(?:([0-5]?[0-9]|60)(?:[:.,]([0-9]+))?))?(Z|([+-])({H}):?({N}))")


def app_time(text):
    m = APP_TIME.fullmatch(text)
    y, mo, d, h, mi, s, frac, z, sign, oh, om = m.groups()
    off = 0 if z == "Z" else (1 if sign == "+" else -1) * (int(oh) * 60 + int(om))
    return _instant(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), frac, off)


def year_near(month, anchor):
    a = anchor.astimezone(UTC)
    if month - a.month > 6:
        return a.year - 1
    if a.month - month > 6:
        return a.year + 1
    return a.year


def syslog_time(ts15, anchor):
    mon, rest = ts15[:3], ts15[4:]
    day, clock = rest[:2], rest[3:]
    month = MONTHS.index(mon) + 1
    h, mi, s = (int(x) for x in clock.split(":"))
    return _instant(year_near(month, anchor), month, int(day), h, mi, s)


DAYTIME = re.compile(r"([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})([+-])([0-9]{2}):([0-9]{2})")


def day_time(text, anchor):
    m = DAYTIME.fullmatch(text) if text is not None else None
    if not m:
        return None
    d, h, mi, s, sign, oh, om = m.groups()
    a = anchor.astimezone(UTC)
    y, mo, day = a.year, a.month, int(d)
    if day - a.day > 15:
        mo -= 1
    elif a.day - day > 15:
        mo += 1
    if mo == 0:
        y, mo = y - 1, 12
    if mo == 13:
        y, mo = y + 1, 1
    off = (1 if sign == "+" else -1) * (int(oh) * 60 + int(om))
    return _instant(y, mo, day, int(h), int(mi), int(s), None, off)


ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:[.,]([0-9]+))?(?:(Z)|([+-])([0-9]{2}):?([0-9]{2}))?")


def iso_time(text):
    m = ISO.fullmatch(text) if isinstance(text, str) else None
    if not m:
        return None
    y, mo, d, h, mi, s, frac, z, sign, oh, om = m.groups()
    off = 0 if not sign else (1 if sign == "+" else -1) * (int(oh) * 60 + int(om))
    return _instant(int(y), int(mo), int(d), int(h), int(mi), int(s), frac, off)


def event_time(r):
    """Event time of a record of any topic, as specified."""
    line, anchor, topic = line_of(r), r["timestamp"], r["topic"]
    if topic == "events":
        p = parse_app(line)
        return app_time(p[1]) if p else None
    if topic == "syslog":
        p = parse_syslog(line)
        return syslog_time(p[0], anchor) if p else None
    if topic == "tagged":
        p = parse_tagged(line)
        return syslog_time(p[0], anchor) if p else None
    if topic == "fwlogs":
        p = parse_fw(line)
        return day_time(p[0], anchor) if p else None
    if topic == "pipes":
        if line is None:
            return None
        return day_time(line.split("|")[0].strip(" "), anchor)
    if topic == "shipper":
        env = parse_envelope(line)
        return iso_time(env.get("@timestamp")) if env else None
    return None
