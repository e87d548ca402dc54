"""Removal of long passages that an earlier document already has.

Texts are recompressed in rounds: runs of a repeated symbol and then pairs of
neighbouring symbols are named, and a name depends on nothing but the symbols
it stands for.  Equal passages therefore get equal symbols everywhere in the
corpus, except near their ends.  A passage that two texts share shows up as a
shared group of high-level symbols, which is far cheaper to find than the
passage itself; every window around one is then verified.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.llm.words import U64, Words, in_batches, mix, run_hashes, split_words
from lograft.session import stored

WINDOW = 50
#: Longest symbol, in words, after each round.
CAPS = (2, 3)
#: How far from a window's ends its symbols can depend on words outside: in each round a run of up to the cap, then one symbol.
MARGIN = sum(cap + cap - 1 for cap in CAPS)
TOGETHER = 4
NONE = U64(2**64 - 1)


def recompress(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``starts, names`` of the high-level symbols of words with these hashes."""
    starts, size = np.arange(len(names)), np.ones(len(names), dtype=np.int64)
    for turn, cap in enumerate(CAPS):
        # Name runs of one symbol that fit the cap.
        same = (names[1:] == names[:-1]) & (text[starts[1:]] == text[starts[:-1]])
        first = np.flatnonzero(np.concatenate([[True], ~same]))
        count = np.diff(np.append(first, len(names)))
        fits = (count > 1) & (count * size[first] <= cap)
        keep = np.ones(len(names), dtype=bool)
        keep[1:] = ~(same & np.repeat(fits, count)[1:])
        names, size = names.copy(), size.copy()
        names[first[fits]] = mix(names[first[fits]] ^ mix(count[fits].astype(U64) + U64(64 * turn)))
        size[first[fits]] *= count[fits]
        starts, names, size = starts[keep], names[keep], size[keep]
        # Name pairs of a left-sided and a right-sided symbol; a symbol's side is part of its name.
        right = (mix(names + U64(turn + 1)) & U64(1)).astype(bool)
        pair = ~right[:-1] & right[1:] & (size[:-1] + size[1:] <= cap) & (text[starts[1:]] == text[starts[:-1]])
        at = np.flatnonzero(pair)
        names[at] = mix(names[at] * U64(3) + mix(names[at + 1]))
        size[at] += size[at + 1]
        keep = np.ones(len(names), dtype=bool)
        keep[at + 1] = False
        starts, names, size = starts[keep], names[keep], size[keep]
    return starts, names


def window_marks(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """``start, mark`` of every window of the texts.

    The mark is the smallest of the groups of ``TOGETHER`` symbols whose place
    in the window makes them depend on its words alone.  So equal windows have
    equal marks, and neighbouring windows mostly share theirs.
    """
    text = w.text_of()
    n = len(text) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=U64)
    starts, names = recompress(w.hashes, text)
    groups = run_hashes(names, TOGETHER)
    least = np.full(len(text), NONE)
    least[starts[: len(groups)]] = groups
    span = WINDOW - 2 * MARGIN - TOGETHER * CAPS[-1] + 1
    width = 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    whole = np.flatnonzero(text[:n] == text[WINDOW - 1 :])
    return whole, least[whole + MARGIN]


def _scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        texts = part["text"].to_pylist()
        for some in in_batches(texts):
            w = split_words(texts[some])
            start, mark = window_marks(w)
            cuts = np.searchsorted(start, w.first)
            marks = [np.unique(mark[a:b]).view(np.int64) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            digests = [hashlib.sha256(b" ".join((t or "").encode("utf-8", "surrogatepass").split())).hexdigest() for t in texts[some]]
            yield pa.record_batch({
                "doc_id": part["doc_id"].slice(some.start, len(marks)),
                "n_words": np.diff(w.first),
                "content": pa.array(digests, pa.string()),
                "marks": pa.array(marks, pa.list_(pa.int64())),
            })


def _windows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each text whose mark other texts have too."""
    for part in parts:
        texts, shared = part["text"].to_pylist(), part["marks"]
        for some in in_batches(texts):
            w = split_words(texts[some])
            start, mark = window_marks(w)
            names = run_hashes(w.hashes, WINDOW).view(np.int64)
            cuts = np.searchsorted(start, w.first)
            at, found = [], []
            for i in range(some.stop - some.start):
                a, b = cuts[i], cuts[i + 1]
                hit = start[a:b][np.isin(mark[a:b].view(np.int64), shared[some.start + i].values.to_numpy())]
                at.append((hit - w.first[i]).astype(np.int32))
                found.append(names[hit])
            rows = part.slice(some.start, len(at))
            yield pa.record_batch({
                "content": rows["content"], "doc": rows["doc"], "text": rows["text"],
                "at": pa.array(at, pa.list_(pa.int32())), "windows": pa.array(found, pa.list_(pa.int64())),
            })


def _remove(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        kept, gone = [], []
        for text, at in zip(part["text"].to_pylist(), part["at"], strict=True):
            words = text.encode("utf-8", "surrogatepass").split()
            at = at.values.to_numpy()
            edge = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + WINDOW, minlength=len(words) + 1)
            left = np.flatnonzero(np.cumsum(edge)[:-1] == 0)
            kept.append(b" ".join([words[i] for i in left]))
            gone.append(len(words) - len(left))
        yield pa.record_batch({
            "content": part["content"],
            "n_removed": pa.array(gone, pa.int64()),
            "kept_text": pa.array([k.decode("utf-8", "surrogatepass") for k in kept], pa.string()),
        })


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word in a window of 50 words that a document with a smaller id also has.

    Words are runs of characters other than ASCII white space.  Windows are
    judged on the input, not on what is left of it.  Equal texts are compared
    once, whatever their number.

    Returns ``doc_id, n_words, n_removed, kept_text, kept_sha256``, one row
    per input row.  ``kept_text`` joins the words left by a space; it is NULL
    where nothing was removed.  ``kept_sha256`` is the digest of the words
    left, so joined, of every row.  A NULL text has no words.  Rows with a
    NULL id keep all words and take none from others; rows that repeat an id
    never take words from each other.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    scanned = stored(rows.mapInArrow(_scan, "doc_id long, n_words long, content string, marks array<long>"))
    texts = (
        scanned.where((F.col("n_words") >= WINDOW) & F.col("doc_id").isNotNull())
        .groupBy("content").agg(F.min("doc_id").alias("doc"))
    )
    owned = scanned.join(texts, "content").where(F.col("doc_id") == F.col("doc")).select(
        "doc", "content", F.xxhash64("content").alias("code"), F.explode("marks").alias("mark")
    )
    shared = scanned.select(F.xxhash64("content").alias("code"), F.explode("marks").alias("mark"))
    shared = shared.groupBy("mark").agg(F.min("code").alias("a"), F.max("code").alias("b")).where("a != b").select("mark")
    asked = owned.join(shared, "mark").groupBy("doc", "content").agg(F.collect_set("mark").alias("marks"))

    same = F.sha2(F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")), 256) == F.col("content")
    # Texts always move in merge joins, so the plan is the same for small and large tables.
    suspects = rows.withColumnRenamed("doc_id", "doc").join(asked.hint("merge"), "doc").where(same)
    windows = stored(
        suspects.select("content", "doc", "text", "marks")
        .mapInArrow(_windows, "content string, doc long, text string, at array<int>, windows array<long>")
        .where(F.size("at") > 0)
    )
    each = windows.select("content", "doc", F.explode(F.arrays_zip("at", "windows")).alias("w")).select("content", "doc", "w.*")
    earliest = each.groupBy("windows").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b")
    taken = each.join(earliest, "windows").where("doc > a").groupBy("content").agg(F.collect_set("at").alias("at"))
    cut = (
        windows.select("content", "text").join(taken.hint("merge"), "content")
        .mapInArrow(_remove, "content string, n_removed long, kept_text string")
        .dropDuplicates(["content"])
    )

    copy = F.coalesce(F.col("doc_id") > F.col("doc"), F.lit(False))
    named = F.col("doc_id").isNotNull()
    n_removed = F.when(copy, F.col("n_words")).when(named, F.coalesce("n_removed", F.lit(0))).otherwise(0)
    kept_text = F.when(copy, F.lit("")).when(named, F.col("kept_text"))
    return (
        scanned.select("doc_id", "n_words", "content").join(texts, "content", "left").join(cut, "content", "left")
        .select("doc_id", "n_words", n_removed.alias("n_removed"), kept_text.alias("kept_text"), "content")
        .select("doc_id", "n_words", "n_removed", "kept_text", F.coalesce(F.sha2("kept_text", 256), "content").alias("kept_sha256"))
    )
