"""Quality rules, periodic runs and importance resampling against plain-Python versions, on texts made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lograft.llm import periodic, quality, resampling
from lograft.llm.words import split_words

# The last columns clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, row int, words string, score int, runs string"
ODD = [(901, None, "a"), (902, "", "a"), (903, " \n", None), (904, "x", "b"), (905, "y " * 30000, "b"), (905, "y " * 30000, "b"), (None, "no id " * 30, None)]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "w", 2, "r") for r in rows], SCHEMA)


def repeated_words(words):
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    return len({j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)})


def test_measures_equal_brute_force(spark):
    rng = random.Random(1)
    rows = [*ODD]
    for i in range(60):
        lines = [" ".join(rng.choices(["a", "bé", "#c", "d|", "Üb"], k=rng.randint(0, 12))) for _ in range(rng.randint(1, 9))]
        rows.append((i, "\n".join([*lines, *rng.choices(lines, k=rng.randint(0, 3))]), "s"))
    got = quality.judge_documents(table(spark, rows)).collect()
    expected = []
    for doc, text, _ in rows:
        words, seen, again = WORD.findall(text or ""), set(), 0
        for line in filter(WORD.search, (text or "").split("\n")):
            again += line in seen
            seen.add(line)
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        n = repeated_words(words)
        expected.append((doc, len(words), sum(map(len, words)), symbols, again, n, len(words) < 20 or 100 * n > 30 * len(words)))
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got), key=key) == sorted(expected, key=key)


def test_lines_that_a_host_repeats_are_removed(spark):
    """Forty pages under one menu: it goes, pages with little else are rejected, and another host keeps the line."""
    own = lambda i, n: " ".join(f"w{i}x{j}".translate(str.maketrans("0123456789", "abcdefghij")) for j in range(n))
    menu = "Home About Contact Imprint " * 8
    rows = [(i, f"{menu}\n{own(i, 60)}", "site") for i in range(40)]
    rows += [(100 + i, f"{own(i + 500, 3)}\n  {menu.lower()} ", "site") for i in range(5)]
    rows += [(200, f"{own(999, 3)}\n{menu}", "other")]
    rows += [(300 + i, own(7777, 30), "site") for i in range(30)]  # copies of one text
    found = quality.judge_documents(table(spark, rows), repeat_percent=100)
    found = found.join(table(spark, rows).select("doc_id", "text"), "doc_id").withColumn("left", quality.without_lines(F.col("text"), F.col("removed_lines")))
    got = {r.doc_id: r for r in found.collect()}
    assert all(got[i].kept and got[i].removed_lines == [0] and got[i].left == own(i, 60) for i in range(40))
    assert all(not got[100 + i].kept and not got[100 + i].base_failed and got[100 + i].removed_lines == [1] for i in range(5))
    assert got[200].kept and got[200].removed_lines == []
    assert all(got[300 + i].kept for i in range(30))


def plain_runs(words):
    out = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(12, 2 * q):
                out.setdefault((start, i + q), q)
            i += 1
    return sorted((s, q, e - s) for (s, e), q in out.items())


def periodic_text(rng):
    """Words of a small alphabet, often with a period of their own, as real text hardly has it."""
    n, letters = rng.randint(0, 140), rng.choice(["a", "ab", "abc", "abcdefghijklmnopq"])
    words = rng.choices(letters, k=n)
    if n and rng.random() < 0.6:
        a, p = rng.randrange(n), rng.randint(1, 30)
        words = [w if i < a else words[a + (i - a) % p] if a + (i - a) % p < n else w for i, w in enumerate(words)]
    return " ".join(words)


def test_runs_equal_brute_force():
    rng = random.Random(2)
    for _ in range(150):
        texts = [periodic_text(rng) for _ in range(rng.randint(1, 5))]
        texts += texts[:1]
        words = split_words(texts)
        start, end, period = periodic.find_runs(words)
        text = words.text_of()[start]
        for i, t in enumerate(texts):
            own = np.flatnonzero(text == i)
            assert [(start[j] - words.first[i], period[j], end[j] - start[j]) for j in own] == plain_runs(t.split())


def test_collapsed_texts_keep_one_period(spark):
    rows = [(1, "a b c\td " + "so it goes on " * 5 + "end", "s"), (2, "nothing repeats here", "s"), *ODD]
    got = {r.doc_id: r for r in periodic.collapse_runs(table(spark, rows)).collect()}
    assert [tuple(r) for r in got[1].runs] == [(4, 20, 4)]
    assert got[1].collapsed == "a b c d so it goes on end"
    assert got[2].runs == [] and got[2].collapsed == "nothing repeats here"
    assert got[905].collapsed == "y" and [tuple(r) for r in got[905].runs] == [(0, 30000, 1)]
    assert all(got[i].n_words == len(got[i].runs) == 0 and got[i].collapsed == "" for i in (901, 902, 903))


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(f.encode()) % 500 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def test_draw_equals_brute_force(spark):
    rng = random.Random(3)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=2)) for _ in range(rng.randint(10, 60)))
    rows = [(i, text("ABcdÉ-3" if i % 3 else "xyz"), "s") for i in range(300)] + ODD
    target = spark.createDataFrame([(text("xyz"),) for _ in range(20)] + [(None,)], "text string")
    got = resampling.resample(table(spark, rows), target, buckets=500).collect()
    corpus, wanted = Counter(), Counter()
    for r in rows:
        corpus.update(features(r[1])[1])
    for r in target.collect():
        wanted.update(features(r.text)[1])
    s, t = corpus.total() + 500, wanted.total() + 500
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(500)]
    expected = []
    for doc, body, _ in rows:
        n, buckets = features(body)
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        expected.append((doc, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n))
    drawn = sorted((e for e in expected if e[4] >= 20), key=lambda e: (-e[3], e[0] is not None, e[0]))
    drawn = drawn[: 25 * len(drawn) // 100]
    key = lambda r: (r[0] is not None, r[0])
    assert sorted(((r.doc_id, r.n_features, r.weight, r.score, r.n_words) for r in got), key=key) == sorted(expected, key=key)
    assert [r.doc_id for r in sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])] == [e[0] for e in drawn]
    xyz = sum(e[0] is not None and e[0] % 3 == 0 for e in drawn)
    assert xyz > 0.8 * len(drawn)  # texts like the target come first


@pytest.mark.parametrize("operator", [quality.judge_documents, periodic.collapse_runs, lambda d: resampling.resample(d, d)])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(table(spark, [])).count() == 0
