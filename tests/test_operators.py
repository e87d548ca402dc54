"""Generic operators against brute-force versions on small built inputs."""

import random

from pyspark.sql import functions as F

from lograft.functions.text import literal_split
from lograft.operators.devices import compact, latest_table, rejected_changes, table_history
from lograft.operators.graph import connected_components
from lograft.operators.ordered import jumps, runs, top_k_per_group
from lograft.operators.records import format_delimited, render_list


def test_jumps_within_and_across_buckets(spark):
    rnd = random.Random(7)
    rows = {(k, rnd.randrange(0, span)) for k, span in (("dense", 400), ("even", 5000), ("sparse", 10**6)) for _ in range(300)}
    rows |= {("single", 5), ("edge", 96), ("edge", 97), ("edge", 194)}
    df = spark.createDataFrame(list(rows), "k string, o long")
    got = sorted((r.k, r.before, r.o) for r in jumps(df, ["k"], "o", 97).collect())
    exp = []
    for k in {k for k, _ in rows}:
        values = sorted(o for kk, o in rows if kk == k)
        exp += [(k, a, b) for a, b in zip(values, values[1:]) if b - a > 1]
    assert got == sorted(exp)


def test_runs_match_sequential_scan(spark):
    rnd = random.Random(3)
    rows = []
    for c in ("hot", "x", "y"):
        t = 0
        for _ in range(400 if c == "hot" else 40):
            t += rnd.choice([0, 5, 60, 1700, 1801, 3600 * 5])
            rows.append((c, t))
    df = spark.createDataFrame(rows, "c string, s long").withColumn("n", F.lit(1))
    got = sorted(tuple(r) for r in runs(df, ["c"], "s", 1800, 6 * 3600, ["n"]).select("c", "first", "last", "n").collect())
    exp = []
    for c in ("hot", "x", "y"):
        for s in sorted(s for cc, s in rows if cc == c):
            if exp and exp[-1][0] == c and s - exp[-1][2] <= 1800:
                exp[-1] = (c, exp[-1][1], s, exp[-1][3] + 1)
            else:
                exp.append((c, s, s, 1))
    assert got == sorted(exp)


def test_top_k_with_salting_equals_global_rank(spark):
    rnd = random.Random(5)
    rows = [("g%d" % (i % 3), "s%03d" % i, rnd.randrange(5)) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, s string, n long")
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("s").asc()], 10, "rank", "s", 16)
                 .select("g", "rank", "s", "n").collect())
    exp = []
    for g in ("g0", "g1", "g2"):
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:10]
        exp += [(g, i + 1, s, n) for i, (_, s, n) in enumerate(ranked)]
    assert got == sorted(exp)


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = [("n%02d" % rnd.randrange(60), "n%02d" % rnd.randrange(60)) for _ in range(50)]
    edges += [("chain%02d" % i, "chain%02d" % (i + 1)) for i in range(40)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    exp = {n: min(ms) for ms in members.values() for n in ms}
    assert got == exp


def test_split_and_render_keep_empty_fields(spark):
    df = spark.createDataFrame([("a||b|",), ("",), (None,), (" x | y ",)], "line string")
    rows = df.select(literal_split("line", "|").alias("f")).select("f", render_list("f").alias("r")).collect()
    assert [r.f for r in rows] == [["a", "", "b", ""], [""], [""], [" x ", " y "]]
    assert [r.r for r in rows] == ["[a  b ]", "[]", "[]", "[ x   y ]"]


def test_format_delimited_always_ten_fields(spark):
    df = spark.createDataFrame([(None, "b")], "a string, b string")
    assert df.select(format_delimited(["a", "b"]).alias("l")).first().l == "? | b"


# Changelog records made up for the test: keys are addresses, values JSON.
CHANGES = [
    (b"k1", b'{"ipsource":"k1","familly":"FW"}', 0, 1),
    (b"k1", b'{"ipsource":"k1","familly":"SRV"}', 0, 2),
    (b"k2", b'{"familly":" fw","x":1}', 1, 1),
    (b"k2", None, 1, 2),
    (b"k3", b'{"familly":"LB"}', 2, 1),
    (b"k3", None, 2, 2),
    (b"k3", b'{"familly":"RTR"}', 2, 3),
    (b"k4", b'{"familly":"VPN"}', 3, 1),
    (b"k4", b'{"familly":"VP', 3, 2),
    (b"k4", b'{"familly":5}', 3, 3),
    (b"k4", b'{"familly":"VPN"}', 3, 1),
    (None, b'{"familly":"FW"}', 0, 9),
]


def changes_df(spark):
    return spark.createDataFrame(
        [(k, v, "mapping", p, o, o * 1000) for k, v, p, o in CHANGES],
        "key binary, value binary, topic string, partition int, offset long, s long",
    ).withColumn("timestamp", F.timestamp_seconds("s")).drop("s")


def test_device_table_update_delete_reinsert_and_bad_json(spark):
    t = {r.ipsource: (r.familly, r.src_offset) for r in latest_table(changes_df(spark)).collect()}
    assert t == {"k1": ("SRV", 2), "k3": ("RTR", 3), "k4": ("VPN", 1)}


def test_rejects_and_compaction(spark):
    rej = sorted((r.partition, r.offset, r.reason) for r in rejected_changes(changes_df(spark)).collect())
    assert rej == [(0, 9, "null_key"), (3, 2, "bad_json"), (3, 3, "bad_familly")]
    comp = {bytes(r.key): r.offset for r in compact(changes_df(spark)).collect()}
    assert comp == {b"k1": 2, b"k2": 2, b"k3": 3, b"k4": 3}


def test_history_intervals(spark):
    h = sorted((r.ipsource, r.src_offset, r.familly, r.valid_to is None) for r in table_history(changes_df(spark)).collect())
    assert h == [("k1", 1, "FW", False), ("k1", 2, "SRV", True), ("k2", 1, " fw", False),
                 ("k3", 1, "LB", False), ("k3", 3, "RTR", True), ("k4", 1, "VPN", True)]
