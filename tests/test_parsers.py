"""Each parsing job against its plain-Python version on small real tables."""

import datetime as dt

import pytest

import bruteforce as bf
from lograft.plans import access, applog, events, firewall, shipper, syslog

UTC = dt.timezone.utc


def by_pos(rows, key=("src_partition", "src_offset")):
    return {tuple(r[k] for k in key): r for r in rows}


def aware(ts):
    return None if ts is None else ts.replace(tzinfo=UTC)


def test_parse_app_log(spark, folder):
    got = by_pos(r.asDict() for r in applog.parse_app_log(spark, folder).collect())
    recs = bf.records(folder, "events")
    assert len(got) == len(recs)
    for r in recs:
        g = got[(r["partition"], r["offset"])]
        p = bf.parse_app(bf.line_of(r))
        assert g["matched"] is (p is not None)
        exp = p if p else (None,) * 5
        assert (g["ipv4"], g["time"], g["loglevel"], g["class"], g["msg"]) == exp


def test_forward_is_two_records_per_match(spark, folder):
    rows = applog.extract_and_forward(spark, folder).collect()
    recs = bf.records(folder, "events")
    exp = []
    for r in recs:
        p = bf.parse_app(bf.line_of(r))
        if p:
            exp += [(r["partition"], r["offset"], "ipv4", p[0]), (r["partition"], r["offset"], "msg", p[4])]
    assert sorted(tuple(x) for x in rows) == sorted(exp)


def test_rejects_and_matches_cover_every_record(spark, folder):
    rej = applog.app_log_rejects(spark, folder).count()
    parsed = applog.parse_app_log(spark, folder)
    matched = parsed.where("matched").count()
    recs = bf.records(folder, "events")
    empty = sum(1 for r in recs if not r["value"])
    assert rej + matched + empty == len(recs)


def test_error_like_lines(spark, folder):
    got = sorted(tuple(r) for r in applog.error_like_lines(spark, folder).collect())
    rx = bf.app_regex(bf.LEVELS + "|ERROR|FATAL")
    exp = []
    for r in bf.records(folder, "events"):
        p = bf.parse_app(bf.line_of(r), rx)
        if p and p[2] in ("ERROR", "FATAL"):
            exp.append((r["partition"], r["offset"], *p))
    assert got == sorted(exp)


def test_parse_syslog(spark, folder):
    got = by_pos(r.asDict() for r in syslog.parse_syslog(spark, folder).collect())
    for r in bf.records(folder, "syslog"):
        g = got[(r["partition"], r["offset"])]
        p = bf.parse_syslog(bf.line_of(r))
        assert g["matched"] is (p is not None)
        assert (g["timestamp"], g["host"], g["program"], g["pid"], g["message"]) == (p or (None,) * 5)


def test_parse_tagged_syslog(spark, folder):
    got = by_pos(r.asDict() for r in syslog.parse_tagged_syslog(spark, folder).collect())
    for r in bf.records(folder, "tagged"):
        g = got[(r["partition"], r["offset"])]
        p = bf.parse_tagged(bf.line_of(r))
        assert g["matched"] is (p is not None)
        cols = ("timestamp", "loghost", "process", "facility_level", "message_id", "message")
        assert tuple(g[c] for c in cols) == (p or (None,) * 6)


def test_parse_firewall(spark, folder):
    got = by_pos(r.asDict() for r in firewall.parse_firewall(spark, folder).collect())
    for r in bf.records(folder, "fwlogs"):
        g = got[(r["partition"], r["offset"])]
        p = bf.parse_fw(bf.line_of(r))
        assert g["matched"] is (p is not None)
        if p:
            assert (g["date"], g["device_ip"], g["attrs"]) == p
        else:
            assert g["date"] is None and g["attrs"] is None


def test_parse_access_log(spark, folder):
    import os

    import pyarrow.parquet as pq

    rows = access.parse_access_log(spark, folder).collect()
    lines = pq.read_table(os.path.join(folder, "access_files.parquet")).to_pylist()
    exp = [(x["file_path"], *(bf.parse_access(x["line"]) or (None,) * 10)) for x in lines]
    got = [(r["file_path"], *[r[c] for c in access.FIELDS]) for r in rows]
    assert sorted(got, key=_sort_key) == sorted(exp, key=_sort_key)


def _sort_key(t):
    return tuple("" if v is None else str(v) for v in t)


def test_envelopes_and_logger(spark, folder):
    env = by_pos(r.asDict() for r in shipper.parse_envelope(spark, folder).collect())
    logger = by_pos(r.asDict() for r in shipper.parse_logger_message(spark, folder).collect())
    for r in bf.records(folder, "shipper"):
        pos = (r["partition"], r["offset"])
        e = bf.parse_envelope(bf.line_of(r))
        assert env[pos]["corrupt"] is (e is None), bf.line_of(r)
        if e is None:
            assert pos not in logger
            continue
        assert env[pos]["host"] == e.get("host")
        if e.get("message") is None or e.get("program") == "fw-relay":
            assert pos not in logger
            continue
        p = bf.parse_logger(e["message"])
        g = logger[pos]
        assert g["matched"] is (p is not None)
        assert (g["time"], g["level"], g["text"], g["logger"], g["line_no"]) == (p or (None,) * 5)


def test_normalize_event_time(spark, folder):
    got = {
        (r["topic"], r["src_partition"], r["src_offset"]): aware(r["event_time"])
        for r in events.normalize_event_time(spark, folder).collect()
    }
    recs = bf.records(folder)
    assert len(got) == len(recs)
    for r in recs:
        assert got[(r["topic"], r["partition"], r["offset"])] == bf.event_time(r), bf.line_of(r)


def test_event_time_ignores_session_zone(spark, data_root):
    import os

    folder = os.path.join(data_root, "odd")
    base = sorted(events.normalize_event_time(spark, folder).selectExpr("src_offset", "unix_micros(event_time)").collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(events.normalize_event_time(spark, folder).selectExpr("src_offset", "unix_micros(event_time)").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other


@pytest.mark.parametrize("job", ["unified_log_events"])
def test_unified_rows_follow_parsers(spark, folder, job):
    rows = events.unified_log_events(spark, folder).collect()
    got = {(r["topic"], r["src_partition"], r["src_offset"]): r for r in rows}
    for r in bf.records(folder):
        line, pos = bf.line_of(r), (r["topic"], r["partition"], r["offset"])
        t = r["topic"]
        if t == "events":
            p = bf.parse_app(line)
            exp = p and (p[0], p[2].upper(), p[4])
        elif t == "syslog":
            p = bf.parse_syslog(line)
            exp = p and (p[1], None, p[4])
        elif t == "tagged":
            p = bf.parse_tagged(line)
            exp = p and (p[1], p[3][p[3].rindex(".") + 1:-1], p[5])
        elif t == "fwlogs":
            p = bf.parse_fw(line)
            exp = p and (p[1], None, p[2].get("Action"))
        elif t == "shipper":
            e = bf.parse_envelope(line)
            labels = ("Emergency", "Alert", "Critical", "Error", "Warning", "Notice", "Informational", "Debug")
            pr = e.get("priority") if e else None
            lvl = labels[pr % 8] if pr is not None and 0 <= pr <= 191 else None
            exp = e and (e.get("host"), lvl, e.get("message"))
        else:
            f = line.split("|") if line is not None else None
            exp = f and len(f) == 10 and (f[3].strip(" "), None, f[9].strip(" "))
        if not exp:
            assert pos not in got, line
        else:
            g = got[pos]
            assert (g["host"], g["level"], g["message"]) == exp, line
            assert aware(g["event_time"]) == bf.event_time(r)
