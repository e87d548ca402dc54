"""Report jobs against plain-Python versions of their specifications."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from lograft.plans import access, applog, devices, firewall, records, shipper, syslog

UTC = dt.timezone.utc


def aware(ts):
    return None if ts is None else ts.replace(tzinfo=UTC)


def utc_day(ts):
    return None if ts is None else ts.astimezone(UTC).date()


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def norm(rows):
    return sorted((tuple(v) for v in rows), key=lambda t: tuple((v is None, str(v)) for v in t))


def device_versions(folder):
    """Accepted changes of each device, oldest first."""
    t = pq.read_table(os.path.join(folder, "device_changes.parquet")).to_pylist()
    seen, out = set(), defaultdict(list)
    for r in t:
        k = (r["topic"], r["partition"], r["offset"])
        if k in seen or r["key"] is None:
            continue
        seen.add(k)
        v = r["value"]
        if v is not None:
            try:
                obj = json.loads(v.decode("utf-8", "replace"))
            except ValueError:
                continue
            if not isinstance(obj, dict) or not isinstance(obj.get("familly"), str):
                continue
        out[r["key"].decode("utf-8", "replace")].append({**r, "familly": None if v is None else obj["familly"]})
    return {k: sorted(v, key=lambda r: (r["offset"], r["partition"])) for k, v in out.items()}


def live_table(folder):
    return {k: v[-1] for k, v in device_versions(folder).items() if v[-1]["value"] is not None}


def firewall_rows(folder):
    out = []
    for r in bf.records(folder, "fwlogs"):
        p = bf.parse_fw(bf.line_of(r))
        if p:
            out.append((r, p, bf.day_time(p[0], r["timestamp"])))
    return out


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_normalize_firewall_lines(spark, folder):
    table = live_table(folder)
    exp = []
    for r, (date, dev, attrs), _ in firewall_rows(folder):
        fields = [date, table[dev]["familly"] if dev in table else "?", "?", dev, "?",
                  attrs.get("src", "?"), attrs.get("dst", "?"), "?", "?", attrs.get("Action", "?")]
        exp.append((r["partition"], r["offset"], " | ".join(fields)))
    got = [(r.src_partition, r.src_offset, r.line) for r in firewall.normalize_firewall(spark, folder).collect()]
    assert sorted(got) == sorted(exp)


def test_unknown_and_first_last_seen(spark, folder):
    table = live_table(folder)
    per = defaultdict(list)
    for r, (_, dev, _), et in firewall_rows(folder):
        per[dev].append((r["timestamp"], et))
    exp_unknown = [(d, len(v), min(x[0] for x in v), max(x[0] for x in v)) for d, v in per.items() if d not in table]
    got = [(r.device_ip, r.lines, aware(r.first_seen), aware(r.last_seen)) for r in firewall.unknown_devices(spark, folder).collect()]
    assert sorted(got) == sorted(exp_unknown)
    exp_seen = []
    for d, v in per.items():
        ets = [x[1] for x in v if x[1] is not None]
        exp_seen.append((d, len(v), min(ets) if ets else None, max(ets) if ets else None,
                         table[d]["familly"] if d in table else "?"))
    got = [(r.device_ip, r.lines, aware(r.first_seen), aware(r.last_seen), r.device_type)
           for r in firewall.device_first_last_seen(spark, folder).collect()]
    assert norm(got) == norm(exp_seen)


def test_top_denied_and_services(spark, folder):
    denies = Counter()
    usage = defaultdict(lambda: [0, 0, 0, set()])
    for _, (_, dev, a), _ in firewall_rows(folder):
        act = (a.get("Action") or "").lower() if "Action" in a else None
        if act in ("drop", "reject") and "src" in a:
            denies[(dev, a["src"])] += 1
        u = usage[(a.get("dst"), a.get("service"), a.get("proto"))]
        u[0] += 1
        u[1] += act == "accept"
        u[2] += act in ("drop", "reject")
        if "src" in a:
            u[3].add(a["src"])
    exp = []
    for dev in {d for d, _ in denies}:
        ranked = sorted(((s, n) for (d, s), n in denies.items() if d == dev), key=lambda x: (-x[1], x[0]))[:10]
        exp += [(dev, i + 1, s, n) for i, (s, n) in enumerate(ranked)]
    assert rows_of(firewall.top_denied_sources(spark, folder)) == norm(exp)
    exp_u = [(*k, v[0], v[1], v[2], len(v[3])) for k, v in usage.items()]
    assert rows_of(firewall.service_usage(spark, folder)) == norm(exp_u)


def test_sources_per_device_and_new_sources(spark, folder):
    per = defaultdict(lambda: [set(), 0])
    first = {}
    for _, (_, dev, a), et in firewall_rows(folder):
        g = per[(dev, utc_day(et))]
        g[1] += 1
        if "src" in a:
            g[0].add(a["src"])
            if et is not None:
                cand = (et, dev)
                if a["src"] not in first or cand < first[a["src"]]:
                    first[a["src"]] = cand
    exp = [(d, day, len(v[0]), v[1]) for (d, day), v in per.items()]
    assert rows_of(firewall.distinct_sources_per_device(spark, folder)) == norm(exp)
    got_new = [(r.src_ip, aware(r.first_seen), r.first_day, r.first_device) for r in firewall.new_sources_daily(spark, folder).collect()]
    assert norm(got_new) == norm((s, et, et.date(), d) for s, (et, d) in first.items())
    approx = {(r.device_ip, r.day): r.sources_estimate for r in firewall.approx_distinct_sources(spark, folder).collect()}
    for (d, day), v in per.items():
        assert abs(approx[(d, day)] - len(v[0])) <= 0.05 * len(v[0])


def test_attribute_profile(spark, folder):
    prof = defaultdict(lambda: [0, 0, 0])
    for r, _, _ in firewall_rows(folder):
        pairs = bf.PAIR.findall(bf.line_of(r))
        names = Counter(k for k, _ in pairs)
        last = {k: v for k, v in pairs}
        for k, n in names.items():
            prof[k][0] += 1
            prof[k][1] += n > 1
            prof[k][2] += last[k] == ""
    assert rows_of(firewall.firewall_attribute_profile(spark, folder)) == norm((k, *v) for k, v in prof.items())


def test_talker_components(spark, folder):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for _, (_, _, a), _ in firewall_rows(folder):
        if (a.get("Action") or "").lower() == "accept" and a.get("src") and a.get("dst"):
            ra, rb = find(a["src"]), find(a["dst"])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    exp = [(n, min(g), len(g)) for g in groups.values() for n in g]
    assert rows_of(firewall.talker_components(spark, folder)) == norm(exp)


def test_syslog_sessions(spark, folder):
    import re

    opens, closes = defaultdict(list), defaultdict(list)
    for r in bf.records(folder, "syslog"):
        p = bf.parse_syslog(bf.line_of(r))
        if not p:
            continue
        et = bf.syslog_time(p[0], r["timestamp"])
        if et is None:
            continue
        m = re.fullmatch(r"New session ([0-9]+) of user ([^ ]+)\.", p[4])
        if m:
            opens[(p[1], int(m.group(1)))].append((et, m.group(2)))
        m = re.fullmatch(r"Removed session ([0-9]+)\.", p[4])
        if m:
            closes[(p[1], int(m.group(1)))].append(et)
    exp = []
    for k, os_ in opens.items():
        at, user = min(os_)
        cl = [c for c in closes.get(k, []) if c >= at]
        c = min(cl) if cl else None
        exp.append((k[0], k[1], user, at, c, (c - at).total_seconds() if c else None))
    got = [(r.host, r.session_id, r.user, aware(r.opened_at), aware(r.closed_at), r.duration_seconds)
           for r in syslog.syslog_session_durations(spark, folder).collect()]
    assert norm(got) == norm(exp)


def test_priority_jobs(spark, folder):
    labels_s = ("Emergency", "Alert", "Critical", "Error", "Warning", "Notice", "Informational", "Debug")
    got = {(r.src_partition, r.src_offset): r for r in shipper.decode_priority(spark, folder).collect()}
    mism = {(r.src_partition, r.src_offset): r for r in shipper.envelope_priority_mismatch(spark, folder).collect()}
    for r in bf.records(folder, "shipper"):
        e = bf.parse_envelope(bf.line_of(r))
        pos = (r["partition"], r["offset"])
        if e is None:
            assert pos not in got
            continue
        p = e.get("priority")
        ok = p is not None and 0 <= p <= 191
        fac, sev = (p // 8, p % 8) if ok else (None, None)
        g = got[pos]
        assert (g.facility, g.severity, g.severity_label) == (fac, sev, labels_s[sev] if ok else None)
        differs = (e.get("facility") != fac or e.get("severity") != sev
                   or e.get("facility_label") != g.facility_label or e.get("severity_label") != g.severity_label)
        assert (pos in mism) == differs


def test_access_sessions_and_top_paths(spark, folder):
    lines = pq.read_table(os.path.join(folder, "access_files.parquet")).to_pylist()
    reqs = defaultdict(list)
    paths = Counter()
    for x in lines:
        p = bf.parse_access(x["line"])
        if not p:
            continue
        t = dt.datetime.strptime(p[2], "%d/%b/%Y:%H:%M:%S %z") if p[2][3:6] in bf.MONTHS else None
        if t is None:
            continue
        t = t.astimezone(UTC)
        reqs[p[0]].append((t, p[7], p[6]))
        paths[(t.date(), p[4])] += 1
    exp = []
    for c, rs in reqs.items():
        rs.sort(key=lambda x: x[0])
        cur = None
        for t, b, s in rs:
            if cur is None or t - cur[2] > dt.timedelta(minutes=30):
                if cur:
                    exp.append(tuple(cur[:2]) + (cur[2], cur[3], cur[4], cur[5]))
                cur = [c, t, t, 0, 0, 0]
            cur[2] = t
            cur[3] += 1
            cur[4] += b or 0
            cur[5] += s >= 400
        exp.append(tuple(cur[:2]) + (cur[2], cur[3], cur[4], cur[5]))
    got = [(r.client_ip, aware(r.session_start), aware(r.session_end), r.requests, r.bytes, r.errors)
           for r in access.access_sessions(spark, folder).collect()]
    assert norm(got) == norm(exp)
    top = []
    for day in {d for d, _ in paths}:
        ranked = sorted(((p, n) for (d, p), n in paths.items() if d == day), key=lambda x: (-x[1], x[0]))[:20]
        top += [(day, i + 1, p, n) for i, (p, n) in enumerate(ranked)]
    assert rows_of(access.top_paths_daily(spark, folder)) == norm(top)


def test_level_counts_and_templates(spark, folder):
    import re

    levels, templates = Counter(), defaultdict(lambda: [0, set()])
    for r in bf.records(folder, "events"):
        p = bf.parse_app(bf.line_of(r))
        if not p:
            continue
        et = bf.app_time(p[1])
        hour = et.replace(minute=0, second=0, microsecond=0) if et else None
        levels[(p[0], hour, p[2].upper())] += 1
        t = re.sub(r"(?<![0-9a-fA-F])(?=[0-9a-fA-F]*[0-9])[0-9a-fA-F]{6,}(?![0-9a-fA-F])", "<h>", p[4])
        t = re.sub(r"[0-9]+", "<n>", t)
        templates[t][0] += 1
        templates[t][1].add(p[0])
    got = [(r.ipv4, aware(r.hour), r.level, r.lines) for r in applog.level_counts_host_hour(spark, folder).collect()]
    assert norm(got) == norm((*k, v) for k, v in levels.items())
    assert rows_of(applog.message_templates(spark, folder)) == norm((k, v[0], len(v[1])) for k, v in templates.items())


def test_keyed_publish_keeps_records_and_spreads_keys(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    df = records.keyed_publish(spark, folder)
    rows = df.select("key", "value", "partition").collect()
    src = bf.records(folder, "shipper")
    assert Counter((r.key, r.value) for r in rows) == Counter((r["key"], r["value"]) for r in src)
    load = Counter()
    for r in rows:
        load[r.partition] += len(r.value or b"")
    mean = sum(load.values()) / 12
    assert set(load) == set(range(12))
    assert all(abs(v - mean) <= 0.1 * mean for v in load.values())
    again = {(r.src_partition, r.src_offset): r.partition for r in records.keyed_publish(spark, folder).collect()}
    assert again == {(r.src_partition, r.src_offset): r.partition for r in df.collect()}


def test_silent_devices(spark, folder):
    table = live_table(folder)
    recs = pq.read_table(os.path.join(folder, "log_records.parquet")).to_pylist()
    newest = max(r["timestamp"] for r in recs)
    last = {}
    for r in recs:
        if r["key"] is not None:
            k = r["key"].decode("utf-8", "replace")
            last[k] = max(last.get(k, r["timestamp"]), r["timestamp"])
    exp = [(d, t["familly"], last.get(d)) for d, t in table.items()
           if last.get(d) is None or last[d] < newest - dt.timedelta(hours=24)]
    got = [(r.ipsource, r.familly, aware(r.last_seen)) for r in devices.silent_devices(spark, folder).collect()]
    assert norm(got) == norm(exp)


def _rank_ok(values, q, est, n):
    """True when ``est`` is a value whose rank lies within 1% of n of q*n."""
    s = sorted(values)
    target = q * n
    ranks = [i + 1 for i, v in enumerate(s) if v == est]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_approximate_jobs_within_bounds(spark, data_root):
    from lograft.plans import events

    folder = os.path.join(data_root, "sf0.1")
    exact = {(r.device_ip, r.day): r.sources for r in firewall.distinct_sources_per_device(spark, folder).collect()}
    for r in firewall.approx_distinct_sources(spark, folder).collect():
        e = exact[(r.device_ip, r.day)]
        assert abs(r.sources_estimate - e) <= 0.05 * e
    sizes = defaultdict(list)
    for r in access.parse_access_log(spark, folder).where("matched and bytes is not null").select("status", "bytes").collect():
        sizes[r.status].append(r.bytes)
    for r in access.approx_bytes_quantiles(spark, folder).collect():
        v = sizes[r.status]
        assert r.n == len(v)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(v, q, est, len(v))
    delays = defaultdict(list)
    for r in events.normalize_event_time(spark, folder).where("event_time is not null").selectExpr(
            "topic", "(unix_micros(record_ts) - unix_micros(event_time)) / 1e6 as d").collect():
        delays[r.topic].append(r.d)
    for r in events.approx_event_delay_quantiles(spark, folder).collect():
        v = delays[r.topic]
        assert r.n == len(v)
        assert _rank_ok(v, 0.5, r.p50_delay_s, len(v)) and _rank_ok(v, 0.99, r.p99_delay_s, len(v))


def test_summary_parse_inverts_normalized_lines(spark, folder):
    from pyspark.sql import functions as F

    norm_rows = firewall.normalize_firewall(spark, folder)
    cols = firewall.summary_columns(F.col("line"))
    back = norm_rows.select(*firewall.OUTPUT_FIELDS, *[c.alias("p_" + n) for n, c in cols.items()]).collect()
    for r in back:
        assert r["p_matched"]
        assert all(r[f] == r["p_" + f] for f in firewall.OUTPUT_FIELDS)


def test_firewall_summaries_match_split(spark, folder):
    got = {(r.src_partition, r.src_offset): r for r in firewall.parse_firewall_summaries(spark, folder).collect()}
    for r in bf.records(folder, "pipes"):
        f = (bf.line_of(r) or "").split("|")
        g = got[(r["partition"], r["offset"])]
        assert g.matched is (len(f) == 10)
        if len(f) == 10:
            assert [g[n] for n in firewall.OUTPUT_FIELDS] == [x.strip(" ") for x in f]


def test_host_rate_anomalies_match_robust_scores(spark, data_root):
    import math

    from lograft.plans import events

    folder = os.path.join(data_root, "sf0.01")
    hourly = Counter()
    for r in bf.records(folder):
        if r["key"] is not None:
            ts = r["timestamp"].astimezone(UTC).replace(minute=0, second=0, microsecond=0)
            hourly[(r["key"].decode("utf-8", "replace"), ts)] += 1
    per_host = defaultdict(list)
    for (h, ts), n in hourly.items():
        per_host[h].append((ts, n))

    def lower_median(values):
        s = sorted(values)
        return s[math.ceil(0.5 * len(s)) - 1]

    exp = set()
    for h, rows in per_host.items():
        if len(rows) < events.MIN_HOURS:
            continue
        med = lower_median([n for _, n in rows])
        mad = lower_median([abs(n - med) for _, n in rows])
        spread = max(mad * 1.4826, 1.0)
        for ts, n in rows:
            if abs((n - med) / spread) >= events.ANOMALY_Z:
                exp.add((h, ts, n))
    got = {(r.host, aware(r.hour), r.records) for r in events.host_rate_anomalies(spark, folder).collect()}
    assert got == exp


def relayed_rows(folder):
    """Firewall attributes carried by envelopes: record, envelope, attributes."""
    for r in bf.records(folder, "shipper"):
        e = bf.parse_envelope(bf.line_of(r))
        if e and e.get("program") == "fw-relay":
            yield r, e, dict(bf.PAIR.findall(e.get("message") or ""))


def test_rules_never_hit(spark, folder):
    hit = {(dev, a.get("rule")) for _, (_, dev, a), _ in firewall_rows(folder)}
    hit |= {(e.get("host"), a.get("rule")) for _, e, a in relayed_rows(folder)}
    rules = {r["rule_id"]: r for r in pq.read_table(os.path.join(folder, "firewall_rules.parquet")).to_pylist()}
    exp = [(i, r["device_ip"], r["rule"], r["rule_name"]) for i, r in rules.items() if (r["device_ip"], r["rule"]) not in hit]
    assert 0 < len(exp) < len(rules)
    assert rows_of(firewall.rule_catalogue_coverage(spark, folder)) == norm(exp)


def test_restated_lines(spark, folder):
    versions, table = device_versions(folder), live_table(folder)
    sent = [("fwlogs", r, date, dev, a) for r, (date, dev, a), _ in firewall_rows(folder)]
    sent += [("shipper", r, e.get("timestamp"), e.get("host"), a) for r, e, a in relayed_rows(folder)]
    exp = []
    for topic, r, date, dev, a in sent:
        known = [v for v in versions.get(dev, []) if v["timestamp"] <= r["timestamp"]]
        old = known[-1]["familly"] if known and known[-1]["value"] is not None else "?"
        new = table[dev]["familly"] if dev in table else "?"
        if old != new:
            lines = [" | ".join("?" if x is None else x for x in (date, kind, "?", dev, "?", a.get("src", "?"), a.get("dst", "?"), "?", "?", a.get("Action", "?")))
                     for kind in (old, new)]
            exp.append((topic, r["partition"], r["offset"], dev, *lines))
    assert rows_of(firewall.restate_firewall_lines(spark, folder)) == norm(exp)


def test_device_table_updates(spark, folder):
    exp = []
    for key, changes in device_versions(folder).items():
        before = None
        for day in sorted({utc_day(aware(c["timestamp"])) for c in changes}):
            known = [c for c in changes if utc_day(aware(c["timestamp"])) <= day]
            now = known[-1]["familly"]
            if now != before:
                exp.append((day, key, "insert" if before is None else "delete" if now is None else "update", before, now))
            before = now
    assert len({e[2] for e in exp}) > 1
    assert rows_of(devices.device_table_updates(spark, folder)) == norm(exp)


def test_full_report(spark, folder):
    table = live_table(folder)
    lines = [("fwlogs", r, date, dev, "?", a) for r, (date, dev, a), _ in firewall_rows(folder)]
    lines += [("shipper", r, e.get("timestamp"), e.get("host"), e.get("logsource"), a) for r, e, a in relayed_rows(folder)]
    exp = []
    for topic, r, date, dev, host, a in lines:
        kind = table[dev]["familly"] if dev in table else "?"
        fields = (date, kind, a.get("product"), dev, host, a.get("src"), a.get("dst"), a.get("s_port"), a.get("service"), a.get("Action"))
        exp.append((topic, r["partition"], r["offset"], " | ".join("?" if x is None else x for x in fields)))
    got = firewall.firewall_full_report(spark, folder).select("topic", "src_partition", "src_offset", "line")
    assert rows_of(got) == norm(exp)


def test_types_as_of_event_time(spark, folder):
    versions, exp = device_versions(folder), []
    for r, (_, dev, _), et in firewall_rows(folder):
        known = [v for v in versions.get(dev, []) if et is not None and v["timestamp"] <= et]
        exp.append((r["partition"], r["offset"], dev, et, known[-1]["familly"] if known and known[-1]["value"] is not None else "?"))
    got = [(*r[:3], aware(r[3]), r[4]) for r in firewall.enrich_as_of_event_time(spark, folder).collect()]
    assert norm(got) == norm(exp)


def test_address_activity(spark, folder):
    seen = defaultdict(lambda: [0, 0, 0, 0, []])
    for _, (_, _, a), et in firewall_rows(folder):
        if a.get("src"):
            s, act = seen[a["src"]], a.get("Action", "").lower()
            s[0] += act == "accept"
            s[1] += act in ("drop", "reject")
            s[4].append(et)
    for x in pq.read_table(os.path.join(folder, "access_files.parquet")).to_pylist():
        p = bf.parse_access(x["line"])
        if p:
            s = seen[p[0]]
            s[2] += 1
            s[3] += p[6] >= 400
            s[4].append(dt.datetime.strptime(p[2], "%d/%b/%Y:%H:%M:%S %z").astimezone(UTC) if p[2][3:6] in bf.MONTHS else None)
    exp = []
    for k, s in seen.items():
        times = [t for t in s[4] if t is not None]
        exp.append((k, *s[:4], min(times, default=None), max(times, default=None)))
    got = [(*r[:5], aware(r.first_seen), aware(r.last_seen)) for r in firewall.address_activity(spark, folder).collect()]
    assert norm(got) == norm(exp)


def test_action_rule_and_scan_counts(spark, folder):
    table = live_table(folder)
    actions, rules, scans = Counter(), defaultdict(list), defaultdict(list)
    for _, (_, dev, a), et in firewall_rows(folder):
        actions[(table[dev]["familly"] if dev in table else "?", a.get("Action", "?"), utc_day(et))] += 1
        rules[(dev, a.get("rule_uid"), a.get("rule_name"), a.get("Action"))].append(et)
        if a.get("Action", "").lower() in ("drop", "reject") and "src" in a and et is not None:
            scans[(a["src"], utc_day(et))].append(a.get("service"))
    assert rows_of(firewall.firewall_action_summary(spark, folder)) == norm((*k, n) for k, n in actions.items())
    exp = []
    for k, v in rules.items():
        times = [t for t in v if t is not None]
        exp.append((*k, len(v), min(times, default=None), max(times, default=None)))
    got = [(*r[:5], aware(r.first_seen), aware(r.last_seen)) for r in firewall.firewall_rule_hits(spark, folder).collect()]
    assert norm(got) == norm(exp)
    found = [(*k, len(set(v) - {None}), len(v)) for k, v in scans.items()]
    assert rows_of(firewall.port_scan_suspects(spark, folder, 2)) == norm(r for r in found if r[2] >= 2)


def test_rejects_programs_and_field_counts(spark, folder):
    lines = [(r["partition"], r["offset"], bf.line_of(r)) for r in bf.records(folder, "fwlogs")]
    assert rows_of(firewall.firewall_rejects(spark, folder)) == norm(x for x in lines if x[2] and not bf.parse_fw(x[2]))
    programs = defaultdict(lambda: [0, 0])
    for r in bf.records(folder, "syslog"):
        p = bf.parse_syslog(bf.line_of(r))
        if p:
            n = programs[(p[1], p[2], utc_day(bf.syslog_time(p[0], r["timestamp"])))]
            n[0] += 1
            n[1] += p[3] is not None
    assert rows_of(syslog.syslog_program_counts(spark, folder)) == norm((*k, *n) for k, n in programs.items())
    fields = defaultdict(lambda: [0, 0])
    for r in bf.records(folder, "pipes"):
        f = (bf.line_of(r) or "").split("|")
        fields[len(f)][0] += 1
        fields[len(f)][1] += any(x.strip(" ") == "" for x in f)
    assert rows_of(records.delimited_field_profile(spark, folder)) == norm((k, *n) for k, n in fields.items())


def test_daily_sessions_sum_up_the_sessions(spark, folder):
    days = defaultdict(list)
    for s in syslog.syslog_session_durations(spark, folder).collect():
        days[(s.user, s.opened_at.date())].append(s)
    exp = [(*k, len(v), len({s.host for s in v}), sum(s.closed_at is not None for s in v), float(sum(s.duration_seconds or 0 for s in v)))
           for k, v in days.items()]
    assert rows_of(syslog.user_sessions_daily(spark, folder)) == norm(exp)
