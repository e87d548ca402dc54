"""As-of labels, access after denials and stand-ins for addresses, on rows made up for the tests."""

import datetime as dt
import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from lograft.functions import addresses
from lograft.operators.devices import enrich_as_of
from lograft.plans import intrusion, sharing
from lograft.sources import tables

HOUR = 3_600_000_000
START = dt.datetime(2025, 2, 3, tzinfo=dt.timezone.utc)


def test_one_type_per_row_whatever_the_order_of_changes(spark):
    """Changes at seconds 5, 20, 10 and 30 in order of offset: the last offset known by then counts."""
    at = lambda s: None if s is None else START + dt.timedelta(seconds=s)
    made = [("d", kind, kind is None, at(s), i, 0) for i, (s, kind) in enumerate([(5, "A"), (20, "B"), (10, "C"), (30, None), (40, "E")])]
    changes = spark.createDataFrame(made, "ipsource string, familly string, is_delete boolean, timestamp timestamp, offset long, partition int")
    times = [0, 5, 7, 10, 15, 25, 30, 35, 40, 90_000, None]
    rows = [(i, "d", at(s)) for i, s in enumerate(times)] + [(50, "other", at(9)), (51, None, at(9))]
    got = enrich_as_of(spark.createDataFrame(rows, "id int, device_ip string, event_time timestamp"), changes).collect()
    assert [r.device_type for r in sorted(got)] == ["?", "A", "A", "C", "C", "C", "?", "?", "E", "E", "?", "?", "?"]


def test_accesses_after_denials(spark):
    """Against a plain search, with denials exactly at both ends of the six hours."""
    rng = random.Random(5)
    facts = []
    for i in range(600):
        at = rng.randrange(0, 40) * HOUR // 2
        facts.append((f"s{rng.randrange(4)}", rng.choice(["d1", "d2", "d3", "", None]), rng.choice(["22", "80", "443", "8080", None]), rng.random() < 0.03, at))
    expected = []
    for src, dst in {(f[0], f[1]) for f in facts if f[3] and f[1]}:
        first = min(f[4] for f in facts if f[3] and f[:2] == (src, dst))
        near = [f for f in facts if f[0] == src and not f[3] and first - 6 * HOUR <= f[4] < first]
        services = len({f[2] for f in near} - {None})
        if services >= 3:
            expected.append((src, dst, first, services, len(near)))
    df = spark.createDataFrame(facts, "src_ip string, dst_ip string, service string, accepted boolean, at long")
    got = intrusion.accesses_after_denials(df).withColumn("accepted_at", F.unix_micros("accepted_at"))
    assert expected and sorted(tuple(r) for r in got.collect()) == sorted(expected)


ADDRESS = re.compile(
    rb"(?<![0-9])(?<![0-9]\.)(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9])(?!\.[0-9])|(?<![0-9])(?<![0-9]-)(?:[0-9]{1,3}-){3}[0-9]{1,3}(?![0-9])(?!-[0-9])"
)


def check_stand_ins(pairs):
    """Everything but addresses is unchanged, and the stand-ins are one to one."""
    known = {}
    for old, new in pairs:
        if old is None:
            assert new is None
            continue
        assert ADDRESS.split(old) == ADDRESS.split(new)
        for a, b in zip(ADDRESS.findall(old), ADDRESS.findall(new), strict=True):
            assert (b"-" in a) == (b"-" in b)
            number, other = (tuple(map(int, re.split(rb"[.-]", x))) for x in (a, b))
            assert re.split(rb"[.-]", b) == [b"%d" % x for x in other]
            if max(number) > 255:
                assert other == (0, 0, 0, 0)
            else:
                assert known.setdefault(number, other) == other != number and max(other) < 256 and any(other)
    assert len(set(known.values())) == len(known)
    return known


def test_addresses_in_bytes_get_stand_ins(spark):
    values = [
        b"10.1.2.3 to 010.001.2.3, node-10-1-2-3.", b"1.2.3.4.5 1-2-3-4-5 1234.1.1.1 1.1.1.1234", b"\xff\x00 10.1.2.3\xc3(", b"", None,
        b"300.1.2.3 and 1-2-3-999", b"10.1.2.3-10.1.2.4", b"end 10.9.8.7.", b"2025-02-03 10:11:12",
    ] + [b"10.%d.%d.%d" % (i % 3, i % 7, i) for i in range(256)]
    rows = [(v, v, i) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key binary, value binary, offset long")
    hidden = sharing.pseudonymise(df, "a secret made up for the test")
    assert "made up" not in hidden._jdf.queryExecution().toString()
    got = {r.offset: r for r in hidden.collect()}
    known = check_stand_ins([(v, None if got[i].value is None else bytes(got[i].value)) for i, v in enumerate(values)])
    assert len(known) > 250 and got[1].value == values[1] and got[8].key == values[8]
    again = {r.offset: r.value for r in sharing.pseudonymise(df, "another secret").collect()}
    assert again[0] != got[0].value


def test_stand_ins_need_no_hashing_per_address(monkeypatch):
    """Equal to a permutation that hashes every half of every address, with a secret made up for the test."""
    known = addresses.StandIns("made up")
    turn = lambda i, half: int(hashlib.sha256(f"made up:{i}:{half}".encode()).hexdigest()[:4], 16)

    def plain(number):
        a, b = divmod(number, 1 << 16)
        for i in range(4):
            a, b = b, a ^ turn(i, b)
        a, b = divmod(((a << 16) + b + 1) % (1 << 32), 1 << 16)
        for i in reversed(range(4)):
            a, b = b ^ turn(i, a), a
        return (a << 16) + b

    rng = random.Random(3)
    numbers = [rng.randrange(1 << 32) for _ in range(500)]
    expected = [".".join(map(str, plain(n).to_bytes(4))).encode() for n in numbers]
    monkeypatch.setattr(addresses, "hashlib", None)
    assert [known.replace(".".join(map(str, n.to_bytes(4))).encode()) for n in numbers] == expected


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_records_can_be_shared(spark, data_root, name):
    folder = os.path.join(data_root, name)
    position = lambda r: (r.topic, r.partition, r.offset)
    before = {position(r): r for r in tables.log_records(spark, folder).unionByName(tables.device_changes(spark, folder)).distinct().collect()}
    after = sharing.pseudonymise_addresses(spark, folder).collect()
    assert len(after) == len(before)
    raw = lambda v: None if v is None else bytes(v)
    pairs = [(raw(before[position(r)][c]), raw(r[c])) for r in after for c in ("key", "value")]
    assert len(check_stand_ins(pairs)) > 50
    assert all(before[position(r)].timestamp == r.timestamp for r in after)
