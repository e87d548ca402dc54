"""Stand-ins for IPv4 addresses inside text, decided by a secret alone.

The 32-bit addresses are permuted by a Feistel network whose round function is
a SHA-256 of the secret, so no table of addresses exists anywhere: any task
computes the same stand-in for the same address.  The function has only 65,536
inputs a round, so each worker hashes them once and then only looks them up.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

ROUNDS = 4
KNOWN = 1 << 17


def _chain(sep: bytes) -> bytes:
    """Four runs of one to three digits, not part of a longer chain or number.

    The first digit comes before the conditions on what precedes it, so that a
    search skips all other bytes at once.
    """
    return rb"(?<![0-9]%b[0-9])[0-9]{0,2}%b(?:[0-9]{1,3}%b){2}[0-9]{1,3}(?![0-9])(?!%b[0-9])" % ((sep,) * 4)


ADDRESS_RE = re.compile(rb"[0-9](?<![0-9][0-9])(?:" + _chain(rb"\.") + b"|" + _chain(b"-") + b")")


class StandIns:
    """The stand-ins that one secret decides."""

    def __init__(self, secret: str):
        self.turns = []
        for i in range(ROUNDS):
            start = hashlib.sha256(f"{secret}:{i}:".encode())
            turn = []
            for half in range(1 << 16):
                digest = start.copy()
                digest.update(b"%d" % half)
                turn.append(int.from_bytes(digest.digest()[:2]))
            self.turns.append(turn)
        self.of = lru_cache(maxsize=KNOWN)(self._of)

    def _next(self, number: int) -> int:
        """The address that follows in a secret order of all addresses, which is never the same one."""
        a, b = number >> 16, number & 0xFFFF
        for turn in self.turns:
            a, b = b, a ^ turn[b]
        place = ((a << 16 | b) + 1) % (1 << 32)
        a, b = place >> 16, place & 0xFFFF
        for turn in reversed(self.turns):
            a, b = b ^ turn[a], a
        return a << 16 | b

    def _of(self, address: bytes) -> bytes:
        """Another address for one in text, with its separator and without leading zeros.

        Different addresses have different stand-ins, and none is its own.  No
        address gets 0.0.0.0, which stands for all that are none (a part above 255).
        So of 2**32 addresses one must share: 0.0.0.0 and the address before it in
        the secret order have the same stand-in.
        """
        sep = b"-" if b"-" in address else b"."
        parts = [int(p) for p in address.split(sep)]
        number = 0
        if max(parts) < 256:
            number = self._next(int.from_bytes(bytes(parts))) or self._next(0)
        return sep.join(b"%d" % p for p in number.to_bytes(4))

    def replace(self, data: bytes) -> bytes:
        return ADDRESS_RE.sub(lambda found: self.of(found[0]), data)


@lru_cache(maxsize=2)
def stand_ins(secret: str) -> StandIns:
    """One table a secret and Python worker, so it lasts from task to task."""
    return StandIns(secret)


@arrow_udf(BinaryType())
def _replaced(data: pa.Array, secret: pa.Array) -> pa.Array:
    pairs = zip(data.to_pylist(), secret.to_pylist(), strict=True)
    return pa.array([None if d is None else stand_ins(s).replace(d) for d, s in pairs], pa.binary())


def with_stand_ins(data: Column, secret: Column) -> Column:
    """Bytes in which every address has become its stand-in; all other bytes stay, valid UTF-8 or not."""
    return _replaced(data, secret)
