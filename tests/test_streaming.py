"""Streaming jobs equal their batch forms, across a stop and restart."""

import datetime as dt
import os
import random
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lograft.plans import applog, devices, firewall, records, windowed
from lograft.sources.tables import RECORD_SCHEMA
from lograft.streaming import deliveries, jobs, keyed_table


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="lograft-stream-")


def split_table(src, dst, parts=3, column="partition"):
    """Copy a table into ``parts`` files partition by partition, so later files hold older records too."""
    t = pq.read_table(src).sort_by(column)
    n = t.num_rows
    os.makedirs(dst, exist_ok=True)
    files = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dst, f"part-{i}.parquet")
        files.append((path, chunk))
    return files


def feed(files, upto):
    for path, chunk in files[:upto]:
        if not os.path.exists(path):
            pq.write_table(chunk, path)


def run(q):
    q.awaitTermination()
    assert q.exception() is None


@pytest.fixture()
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_forward_stream_restart_equals_batch(spark, folder, work):
    src = os.path.join(work, "in")
    files = split_table(os.path.join(folder, "log_records.parquet"), src)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    feed(files, 2)
    run(jobs.start_forward(spark, src, out, ck, available_now=True))
    feed(files, 3)
    run(jobs.start_forward(spark, src, out, ck, available_now=True))
    got = sorted((r.src_partition, r.src_offset, bytes(r.value).decode()) for r in spark.read.parquet(out).collect())
    exp = sorted((r.src_partition, r.src_offset, r.value) for r in applog.extract_and_forward(spark, folder).collect())
    assert got == exp
    assert {r.topic for r in spark.read.parquet(out).select("topic").distinct().collect()} == {"error"}


def test_archive_stream_is_exactly_once(spark, folder, work):
    src = os.path.join(work, "in")
    files = split_table(os.path.join(folder, "log_records.parquet"), src)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    feed(files, 1)
    run(jobs.start_archive(spark, src, out, ck, available_now=True))
    run(jobs.start_archive(spark, src, out, ck, available_now=True))
    feed(files, 3)
    run(jobs.start_archive(spark, src, out, ck, available_now=True))
    got = sorted(tuple(r) for r in applog.read_archive(spark, out).collect())
    exp = sorted(tuple(r) for r in applog.archive_rows(applog.common.app_log(spark, folder)).collect())
    assert got == exp


def test_device_table_stream_equals_batch(spark, folder, work):
    src = os.path.join(work, "in")
    files = split_table(os.path.join(folder, "device_changes.parquet"), src, column="offset")
    table, ck = os.path.join(work, "table"), os.path.join(work, "ck")
    feed(files, 1)
    run(jobs.start_device_table(spark, src, table, ck, available_now=True))
    feed(files, 3)
    run(jobs.start_device_table(spark, src, table, ck, available_now=True))
    got = sorted(tuple(r) for r in jobs.read_device_table(spark, table).select("ipsource", "familly", "src_offset").collect())
    exp = sorted(tuple(r) for r in devices.device_table_build(spark, folder).select("ipsource", "familly", "src_offset").collect())
    assert got == exp


def test_firewall_stream_uses_current_table(spark, folder, work):
    src = os.path.join(work, "in")
    chg = os.path.join(work, "chg")
    feed(split_table(os.path.join(folder, "device_changes.parquet"), chg, 1, "offset"), 1)
    table = os.path.join(work, "table")
    run(jobs.start_device_table(spark, chg, table, os.path.join(work, "ck1"), available_now=True))
    files = split_table(os.path.join(folder, "log_records.parquet"), src)
    feed(files, 3)
    out = os.path.join(work, "fw")
    run(jobs.start_normalize_firewall(spark, src, table, out, os.path.join(work, "ck2"), available_now=True))
    got = sorted(r.line for r in spark.read.parquet(os.path.join(out, "lines")).collect())
    exp = sorted(r.line for r in firewall.normalize_firewall(spark, folder).collect())
    assert got == exp


def test_alert_stream_final_state_equals_batch(spark, data_root, work):
    folder = os.path.join(data_root, "sf0.01")
    src = os.path.join(work, "in")
    files = split_table(os.path.join(folder, "log_records.parquet"), src)
    out, ck = os.path.join(work, "alerts"), os.path.join(work, "ck")
    feed(files, 2)
    run(jobs.start_firewall_alerts(spark, src, out, ck, available_now=True, threshold=2))
    feed(files, 3)
    run(jobs.start_firewall_alerts(spark, src, out, ck, available_now=True, threshold=2))
    got = sorted(tuple(r) for r in jobs.read_alerts(spark, out).collect())
    exp = sorted(tuple(r) for r in firewall.alert_counts(firewall.deny_events(firewall.common.firewall(spark, folder)), 2).collect())
    assert exp and got == exp


def test_level_counts_stream_equals_batch(spark, folder, work):
    src = os.path.join(work, "in")
    files = split_table(os.path.join(folder, "log_records.parquet"), src)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    feed(files, 2)
    run(jobs.start_level_counts(spark, src, out, ck, available_now=True))
    feed(files, 3)
    run(jobs.start_level_counts(spark, src, out, ck, available_now=True))
    got = sorted(tuple(r) for r in jobs.read_level_counts(spark, out).collect())
    exp = sorted(tuple(r) for r in windowed.stream_level_counts_windowed(spark, folder).collect())
    assert got == exp and len(got) > 0


def test_level_counts_ignore_a_clock_years_ahead(spark, work):
    src, out, ck = (os.path.join(work, d) for d in ("in", "out", "ck"))
    at = dt.datetime(2025, 2, 3, 10, 0)

    def put(name, offset, line):
        row = (None, line.encode(), "events", 0, offset, at)
        spark.createDataFrame([row], RECORD_SCHEMA).write.parquet(os.path.join(src, name))

    os.makedirs(src)
    # Lines made up for the test; the first host's clock is wrong.
    put("k=1", 0, "10.0.0.1 2031-02-03T10:00:00Z INFO [app.Main]:hello")
    run(jobs.start_level_counts(spark, os.path.join(src, "*"), out, ck, available_now=True))
    put("k=2", 1, "10.0.0.2 2025-02-03T09:30:00Z INFO [app.Main]:hello")
    run(jobs.start_level_counts(spark, os.path.join(src, "*"), out, ck, available_now=True))
    assert sorted(r.ipv4 for r in jobs.read_level_counts(spark, out).collect()) == ["10.0.0.1", "10.0.0.2"]


def test_unreadable_device_table_stops_the_stream(spark, folder, work):
    table = os.path.join(work, "table", "changes", "slot=0")
    os.makedirs(table)
    with open(os.path.join(table, "part-0.parquet"), "w") as f:
        f.write("deliberately corrupted for the test")
    src, out = os.path.join(work, "in"), os.path.join(work, "out")
    feed(split_table(os.path.join(folder, "log_records.parquet"), src, 1), 1)
    q = jobs.start_normalize_firewall(spark, src, os.path.join(work, "table"), out, os.path.join(work, "ck"), available_now=True)
    with pytest.raises(StreamingQueryException):
        q.awaitTermination()
    assert not os.path.exists(out)


def test_keyed_table_is_bounded_and_survives_repeated_batches(spark, work, monkeypatch):
    """Random changes and deletions in eleven batches, with a new base every second one."""
    monkeypatch.setattr(keyed_table, "HALF", 2)
    monkeypatch.setattr(keyed_table, "KEEP", 4)
    rng, path, expected, offset = random.Random(7), os.path.join(work, "table"), {}, 0
    read = lambda: {r.k: (r.v1, r.at) for r in keyed_table.read_last_changes(spark, path, "k", "at").collect()}
    for batch in range(11):
        rows = []
        for _ in range(6):
            offset += 1
            rows.append((f"k{rng.randrange(9)}", rng.choice(["a", "b", None]), offset))
            expected[rows[-1][0]] = rows[-1][1:]
        changes = spark.createDataFrame(rows, "k string, v1 string, at long")
        for _ in range(1 + batch % 2):  # every second batch runs again after a stop
            keyed_table.write_changes(changes, path, batch, "k", "at")
        assert read() == expected
    assert len(os.listdir(os.path.join(path, "changes"))) == 4 and len(os.listdir(os.path.join(path, "base"))) == 2


def test_dedup_stream_writes_each_record_once(spark, folder, work):
    src = os.path.join(work, "in")
    files = split_table(os.path.join(folder, "log_records.parquet"), src)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    feed(files, 2)
    run(jobs.start_dedup(spark, src, out, ck, available_now=True))
    feed(files, 3)
    run(jobs.start_dedup(spark, src, out, ck, available_now=True))
    got = spark.read.parquet(out)
    assert got.count() == got.select("topic", "partition", "offset").distinct().count()
    assert got.count() == records.dedup_records(spark, folder).count()


def test_ranges_of_seen_numbers_equal_a_set():
    rng = random.Random(3)
    for _ in range(200):
        ranges, seen = np.empty((0, 2), dtype=np.int64), set()
        for _ in range(5):
            values = [rng.randrange(-5, 30) for _ in range(rng.randrange(12))]
            expected = [i for i, v in enumerate(values) if v not in seen and v not in values[:i]]
            ranges, new = deliveries.add_to_ranges(ranges, np.array(values, dtype=np.int64))
            seen.update(values)
            assert new.tolist() == expected
            assert [v for a, b in ranges.tolist() for v in range(a, b + 1)] == sorted(seen)
            assert all(b + 1 < a for (_, b), (a, _) in zip(ranges[:-1].tolist(), ranges[1:].tolist()))


def test_copies_are_dropped_across_restarts_with_one_range_a_lane(spark, work):
    """Offsets made up for the test: a second run repeats some and fills the gap that the first one left."""
    src, out, ck = (os.path.join(work, d) for d in ("in", "out", "ck"))
    at = dt.datetime(2025, 10, 26, 1, 30, 0, 123456)

    def put(name, offsets):
        rows = [(None, f"{name} {o}".encode(), "events", 0, o, at) for o in offsets]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(src, name))

    def copy():
        records = deliveries.first_deliveries(spark.readStream.schema(RECORD_SCHEMA).parquet(os.path.join(src, "*")), lanes=2)
        q = records.writeStream.format("parquet").option("checkpointLocation", ck).trigger(availableNow=True).start(out)
        run(q)
        return [p["stateOperators"][0]["numRowsTotal"] for p in q.recentProgress if p["stateOperators"]][-1]

    put("k=1", [*range(100), *range(90), *range(200, 300)])
    assert copy() == 2
    put("k=2", [*range(50, 250), None, None])
    assert copy() == 3  # two lanes, and the records without an offset
    got = spark.read.parquet(out).collect()
    assert sorted(r.offset for r in got if r.offset is not None) == list(range(300)) and len(got) == 302
    assert {r.timestamp for r in got} == {at}
    assert {bytes(r.value).decode() for r in got if r.offset in (0, 99, 250)} == {"k=1 0", "k=1 99", "k=1 250"}


def test_progress_stream_table(spark, folder, work):
    src = os.path.join(work, "in")
    files = split_table(os.path.join(folder, "log_records.parquet"), src)
    table, ck = os.path.join(work, "progress"), os.path.join(work, "ck")
    feed(files, 1)
    run(jobs.start_progress(spark, src, table, ck, available_now=True))
    feed(files, 3)
    run(jobs.start_progress(spark, src, table, ck, available_now=True))
    got = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    exp = sorted(tuple(r) for r in records.offset_progress(spark, folder).collect())
    assert got == exp


def test_line_files_are_read_once_across_restarts(spark, work):
    from lograft.sources.files import ingest_lines

    logs = os.path.join(work, "logs")
    os.makedirs(logs)
    # Lines made up for the test; the second file arrives after a restart.
    with open(os.path.join(logs, "a.log"), "w") as f:
        f.write("one\n\ntwo\n")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    from lograft.sinks.topics import write_files

    run(write_files(ingest_lines(spark, logs, streaming=True), out, "parquet", (), ck, {"availableNow": True}))
    with open(os.path.join(logs, "b.log"), "w") as f:
        f.write("three\n")
    run(write_files(ingest_lines(spark, logs, streaming=True), out, "parquet", (), ck, {"availableNow": True}))
    got = sorted((os.path.basename(r.file_path), bytes(r.value).decode()) for r in spark.read.parquet(out).collect())
    assert got == [("a.log", ""), ("a.log", "one"), ("a.log", "two"), ("b.log", "three")]


def test_envelope_stream_with_quarantine(spark, folder, work):
    from lograft.plans import shipper

    chg = os.path.join(work, "chg")
    feed(split_table(os.path.join(folder, "device_changes.parquet"), chg, 1, "offset"), 1)
    table = os.path.join(work, "table")
    run(jobs.start_device_table(spark, chg, table, os.path.join(work, "ck1"), available_now=True,
                                rejects_dir=os.path.join(work, "rejects")))
    src = os.path.join(work, "in")
    feed(split_table(os.path.join(folder, "log_records.parquet"), src), 3)
    out = os.path.join(work, "env")
    run(jobs.start_normalize_envelopes(spark, src, table, out, os.path.join(work, "ck2"), available_now=True))
    got = sorted(r.line for r in spark.read.parquet(os.path.join(out, "lines")).collect())
    exp = sorted(r.line for r in firewall.normalize_firewall_envelopes(spark, folder).collect())
    assert got == exp
    q = sorted(r.src_offset for r in spark.read.parquet(os.path.join(out, "quarantine")).collect())
    assert q == sorted(r.src_offset for r in shipper.envelope_quarantine(spark, folder).collect())


def test_replay_stream_renders_text(spark, folder, work):
    src = os.path.join(work, "in")
    feed(split_table(os.path.join(folder, "log_records.parquet"), src), 3)
    out = os.path.join(work, "text")
    run(jobs.start_replay(spark, src, "pipes", 0, out, os.path.join(work, "ck"), available_now=True))
    got = sorted(r.value for r in spark.read.text(out).collect())
    exp = sorted(r.rendered for r in records.replay_and_split(spark, folder).collect())
    assert got == exp


def test_throughput_stream_equals_batch(spark, folder, work):
    src = os.path.join(work, "in")
    files = split_table(os.path.join(folder, "log_records.parquet"), src)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    feed(files, 2)
    run(jobs.start_throughput(spark, src, out, ck, available_now=True))
    feed(files, 3)
    run(jobs.start_throughput(spark, src, out, ck, available_now=True))
    got = sorted(tuple(r) for r in jobs.read_throughput(spark, out).collect())
    assert got == sorted(tuple(r) for r in records.topic_throughput_minute(spark, folder).collect())


def test_device_history_stream_equals_batch(spark, folder, work):
    src = os.path.join(work, "in")
    files = split_table(os.path.join(folder, "device_changes.parquet"), src, column="offset")
    hist, ck = os.path.join(work, "hist"), os.path.join(work, "ck")
    feed(files, 1)
    run(jobs.start_device_history(spark, src, hist, ck, available_now=True))
    feed(files, 3)
    run(jobs.start_device_history(spark, src, hist, ck, available_now=True))
    cols = ("ipsource", "src_offset", "familly", "valid_from", "valid_to")
    got = sorted(tuple(r) for r in jobs.read_device_history(spark, hist).select(*cols).collect())
    exp = sorted(tuple(r) for r in devices.device_table_history(spark, folder).select(*cols).collect())
    assert got == exp


def test_forward_stream_reports_progress_before_filters(spark, folder, work):
    src = os.path.join(work, "in")
    files = split_table(os.path.join(folder, "log_records.parquet"), src, parts=1)
    feed(files, 1)
    q = jobs.start_forward(spark, src, os.path.join(work, "out"), os.path.join(work, "ck"), available_now=True)
    run(q)
    metrics = [p["observedMetrics"]["progress"] for p in q.recentProgress if p.get("observedMetrics")]
    events = [r for r in pq.read_table(os.path.join(folder, "log_records.parquet")).to_pylist() if r["topic"] == "events"]
    assert sum(m["records"] for m in metrics) == len(events)
    for p in {r["partition"] for r in events}:
        last = [m[f"last_offset_{p}"] for m in metrics if m[f"last_offset_{p}"] is not None]
        assert max(last) == max(r["offset"] for r in events if r["partition"] == p)
    assert max(m["last_partition"] for m in metrics if m["last_partition"] is not None) == max(r["partition"] for r in events)


def test_keyed_publish_stream_restart_equals_batch(spark, folder, work):
    src = os.path.join(work, "in")
    files = split_table(os.path.join(folder, "log_records.parquet"), src)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    for n in (2, 3):
        feed(files, n)
        run(jobs.start_keyed_publish(spark, src, out, "copy", ck, available_now=True))
    cols = ["src_partition", "src_offset", "key", "value", "partition"]
    got, exp = spark.read.parquet(out).select(cols), records.keyed_publish(spark, folder).select(cols)
    assert got.count() > 0
    assert got.exceptAll(exp).isEmpty() and exp.exceptAll(got).isEmpty()
