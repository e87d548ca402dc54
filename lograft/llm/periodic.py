"""Periodic runs: stretches of a text in which the same words come again and again.

The texts of a batch are compressed with Re-Pair: the pair of neighbouring
symbols that is the most frequent around is replaced by a new symbol, until few
pairs occur twice.  What is left is joined two by two, so that one symbol stands
for each text.  A run lies whole inside the smallest symbol that covers it and
crosses the boundary between that symbol's halves.  So runs are looked for only
across that boundary, once for each different symbol, and then copied to every
place where the symbol stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.llm.words import BASE, U64, Words, in_batches, mix, powers, run_hashes, split_words

LEAST = 12  # words in the shortest run
PROBE = 3
AT_ONCE = 1 << 21


def _names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The name of each pair, which depends on its two symbols alone."""
    return mix(left * U64(BASE) + (right ^ U64(0x5851F42D4C957F2D)))


def _chosen(pair: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Pairs to replace: those more frequent than both overlapping ones, so that none overlap."""
    _, index, count = np.unique(pair, return_inverse=True, return_counts=True)
    often = np.where(inside, count[index], 0)
    rank = np.where(often > 1, often.astype(np.int64) * 2**40 + (pair >> U64(24)).astype(np.int64), -1)
    around = np.concatenate([[-1], rank, [-1]])
    best = (rank > 0) & (rank >= around[:-2]) & (rank >= around[2:])
    # In a stretch of one symbol all pairs are equal: take every second one.
    follows = best & np.concatenate([[False], best[:-1]])
    at = np.arange(len(best))
    begin = np.maximum.accumulate(np.where(best & ~follows, at, 0))
    return best & ((at - begin) % 2 == 0)


def grammar(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``name, start, half, end`` of every joined symbol long enough to hold a run, wherever it stands."""
    start, end = np.arange(len(names)), np.arange(1, len(names) + 1)
    made: list[tuple[np.ndarray, ...]] = []
    repeats = True
    while len(names) > 1 and (inside := text[1:] == text[:-1]).any():
        pair = _names(names[:-1], names[1:])
        if repeats:
            at = np.flatnonzero(_chosen(pair, inside))
            repeats = len(at) * 50 > len(names)
        else:
            place = np.arange(len(names)) - np.searchsorted(text, text)
            at = np.flatnonzero(inside & (place[:-1] % 2 == 0))
        long = at[end[at + 1] - start[at] >= LEAST]
        made.append((pair[long], start[long], end[long], end[long + 1]))
        names[at], end[at] = pair[at], end[at + 1]
        stay = np.ones(len(names), dtype=bool)
        stay[at + 1] = False
        names, start, end, text = names[stay], start[stay], end[stay], text[stay]
    none = np.zeros(0, dtype=np.int64)
    return tuple(np.concatenate(c) for c in zip(*made, strict=True)) if made else (none.astype(U64), none, none, none)


class Matcher:
    """How far the words stay equal to those ``period`` words on, from many places at once."""

    def __init__(self, hashes: np.ndarray):
        self.up = powers(BASE, len(hashes) + 1)
        self.total = np.concatenate([[U64(0)], np.cumsum(hashes * self.up[:-1], dtype=U64)])

    def _equal(self, a: np.ndarray, b: np.ndarray, period: np.ndarray) -> np.ndarray:
        here = (self.total[b] - self.total[a]) * self.up[period]
        return here == self.total[b + period] - self.total[a + period]

    def reach(self, at: np.ndarray, limit: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
        """Equal words to the right (``step`` 1) or left (-1) of ``at``, up to ``limit``."""
        low, high = np.zeros_like(at), limit.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            far = at + step * middle
            same = self._equal(np.minimum(at, far), np.maximum(at, far), period)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _crossing(hashes: np.ndarray, lo: np.ndarray, half: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, ...]:
    """``symbol, start, end, period`` of the runs across the boundary ``half`` of each symbol ``lo:hi``."""
    probe, matcher = run_hashes(hashes, PROBE), Matcher(hashes)
    most = (hi - lo) // 2
    found: list[tuple[np.ndarray, ...]] = []
    ends = np.cumsum(most)
    first = 0
    while first < len(lo):
        before = ends[first] - most[first]
        last = max(first + 1, int(np.searchsorted(ends, before + AT_ONCE, side="right")))
        some = np.repeat(np.arange(first, last), most[first:last])
        period = np.arange(1, len(some) + 1) - (ends[some] - most[some] - before)
        a, b, c = lo[some], half[some], hi[some]
        # A run repeats at least six words a period on, and they include or touch one of two places.
        for at in (b, b - period):
            hit = np.zeros(len(at), dtype=bool)
            for place in (at, at - PROBE):
                ok = np.flatnonzero((place >= a) & (place + period + PROBE <= c))
                hit[ok] |= probe[place[ok]] == probe[place[ok] + period[ok]]
            hit = np.flatnonzero(hit & (at >= a) & (at + period <= c))
            s, p = at[hit], period[hit]
            begin = s - matcher.reach(s, s - a[hit], p, -1)
            end = s + matcher.reach(s, c[hit] - p - s, p, 1) + p
            run = end - begin >= np.maximum(LEAST, 2 * p)
            found.append((some[hit][run], begin[run], end[run], p[run]))
        first = last
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, dtype=np.int64),) * 4


def _shortest(group: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """One of the rows with the same stretch each: that with the smallest period."""
    order = np.lexsort((period, end, start, group))
    g, s, e = group[order], start[order], end[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (g[1:] != g[:-1]) | (s[1:] != s[:-1]) | (e[1:] != e[:-1])
    return order[new]


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, end, period`` of every run in a batch of texts, in order of start and period."""
    hashes, text = words.hashes, words.text_of()
    name, lo, half, hi = grammar(hashes.copy(), text)
    _, once, symbol = np.unique(name, return_index=True, return_inverse=True)
    which, start, end, period = _crossing(hashes, lo[once], half[once], hi[once])
    keep = _shortest(which, start, end, period)
    which, start, end, period = which[keep], start[keep] - lo[once][which[keep]], end[keep] - lo[once][which[keep]], period[keep]
    # To every place of the symbol.
    places = np.argsort(symbol, kind="stable")
    n = np.bincount(symbol, minlength=len(once))
    begin = np.cumsum(n) - n
    row = np.repeat(np.arange(len(which)), n[which])
    nth = np.arange(len(row)) - np.repeat(np.cumsum(n[which]) - n[which], n[which])
    base = lo[places[begin[which[row]] + nth]]
    start, end, period = base + start[row], base + end[row], period[row]
    # Stretches that go on beyond their symbol are parts of a run found across a higher boundary.
    first, last = words.first[text[start]], words.first[text[start] + 1]
    longer = (start > first) & (hashes[start - 1] == hashes[start - 1 + period])
    longer |= (end < last) & (hashes[np.minimum(end, len(hashes) - 1)] == hashes[end - period])
    start, end, period = start[~longer], end[~longer], period[~longer]
    keep = _shortest(np.zeros_like(start), start, end, period)
    keep = keep[np.lexsort((period[keep], start[keep]))]
    return start[keep], end[keep], period[keep]


def _collapsed(words: Words, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> list[str]:
    """The texts' words joined by spaces, with the first period of each run only."""
    change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    kept = np.cumsum(change[:-1]) == 0
    out = []
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        all_words = words.data[words.starts[a] : words.ends[b - 1]].split() if b > a else []
        if not kept[a:b].all():
            all_words = [all_words[i] for i in np.flatnonzero(kept[a:b])]
        out.append(b" ".join(all_words).decode("utf-8", "replace"))
    return out


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find all periodic runs of words in every text, and keep only the first period of each.

    A run is a stretch of at least twelve words whose smallest period fits into
    it twice or more, and which the words around it don't continue.

    Returns ``doc_id, n_words, runs, collapsed``, one row per input row: ``runs``
    lists ``start`` (a word number from 0), ``length`` and ``period`` in order of
    start and period, and ``collapsed`` is the text's remaining words joined by
    spaces.  NULL, empty and white texts have no runs and an empty ``collapsed``.
    Each row is treated alone, so repeated rows give equal results, and an empty
    table gives no rows.
    """

    def find(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = part["text"].to_pylist()
            for some in in_batches(texts):
                words = split_words(texts[some])
                start, end, period = find_runs(words)
                of = words.text_of()[start]
                runs = pa.StructArray.from_arrays([start - words.first[of], end - start, period], ["start", "length", "period"])
                offsets = np.searchsorted(of, np.arange(some.stop - some.start + 1))
                yield pa.record_batch({
                    "doc_id": part["doc_id"].slice(some.start, some.stop - some.start),
                    "n_words": np.diff(words.first),
                    "runs": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
                    "collapsed": _collapsed(words, start, end, period),
                })

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(find, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
