"""Words of many texts at once, as arrays of positions and 64-bit hashes.

A word is a run of characters other than ASCII white space.  Hashing works on
the UTF-8 bytes of a whole batch in a few array operations, with memory that
the block size bounds, so very long texts need no special care.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BLOCK = 1 << 20
U64 = np.uint64
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_rng = np.random.default_rng(20)
BYTE = _rng.integers(1, 2**63, 256, dtype=U64)  # fixed random values, the same in every task
BASE, UNBASE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2 ... modulo 2**64."""
    out = np.full(n, base, dtype=U64)
    out[0] = 1
    return np.cumprod(out, dtype=U64)


UP, DOWN = powers(BASE, BLOCK + 2), powers(UNBASE, BLOCK + 2)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@dataclass
class Words:
    """Words of a batch of texts; those of text i are ``first[i]:first[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: list[str | None]) -> Words:
    """All words of the texts; a NULL text has none."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = b"\n".join(raw) + b"\n"
    codes = np.frombuffer(data, dtype=np.uint8)
    gap = SPACE[codes]
    starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    ends = np.flatnonzero(gap[1:] & ~gap[:-1]) + 1
    hashes = np.zeros(len(starts), dtype=U64)
    for at in range(0, len(codes), BLOCK):
        total = np.concatenate([[U64(0)], np.cumsum(BYTE[codes[at : at + BLOCK]] * UP[: len(codes[at : at + BLOCK])], dtype=U64)])
        lo, hi = np.searchsorted(ends, at, side="right"), np.searchsorted(starts, at + BLOCK)
        a, b = np.maximum(starts[lo:hi], at), np.minimum(ends[lo:hi], at + BLOCK)
        part = (total[b - at] - total[a - at]) * DOWN[a - at]
        shift = a - starts[lo:hi]  # of a word that began in an earlier block
        late = np.flatnonzero(shift)
        for i in late:
            part[i] = U64(int(part[i]) * pow(BASE, int(shift[i]), 1 << 64) % (1 << 64))
        hashes[lo:hi] += part
    offsets = np.cumsum([0] + [len(r) + 1 for r in raw])
    return Words(data, starts, ends, mix(hashes), np.searchsorted(starts, offsets))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive values, by its start.

    Runs of 1, 2, 4 ... values are combined, so long runs cost few passes.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=U64)
    out, done, power, width = np.zeros(n, dtype=U64), 0, hashes, 1
    while True:
        if length & width:
            out = out * U64(pow(BASE, width, 1 << 64)) + power[done : done + n]
            done += width
        if done == length:
            return mix(out)
        power = power[:-width] * U64(pow(BASE, width, 1 << 64)) + power[width:]
        width *= 2


def in_batches(texts: list[str | None], size: int = BLOCK) -> Iterator[slice]:
    """Consecutive slices of about ``size`` characters, each with a text at least."""
    at = total = 0
    for i, t in enumerate(texts):
        if i > at and total + len(t or "") > size:
            yield slice(at, i)
            at, total = i, 0
        total += len(t or "")
    if at < len(texts):
        yield slice(at, len(texts))
