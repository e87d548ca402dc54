"""Packing tokenised examples into sequences under several limits at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.llm.tokens import word_tokenizer

POOL = 512
AT_ONCE = 1 << 22  # bytes of text tokenised together: a word that repeats in them is looked up once
EMITTED = 1 << 20  # ids given out at once


@dataclass
class Piece:
    """A run of an example's ids that lies in one sequence."""

    doc: object
    start: int
    ids: np.ndarray
    total: int  # ids of the whole example
    quiet: int  # leading ids of the example that bear no loss

    def loss(self, n: int | None = None) -> int:
        """Loss-bearing ids among the first ``n``."""
        n = len(self.ids) if n is None else n
        return max(0, self.start + n - max(self.start, self.quiet))

    def split(self, n: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc, self.start, self.ids[:n], self.total, self.quiet),
            Piece(self.doc, self.start + n, self.ids[n:], self.total, self.quiet),
        )


class Packer:
    """Fills one sequence at a time from a bounded pool of pieces.

    Sizes are vectors: tokens, segments and loss-bearing tokens, each as a
    share of its limit.  The piece placed next is the one with the largest
    dot product of its size with the room left.  When none fits whole, one is
    cut to fill the room.
    """

    def __init__(self, tokens: int, segments: int, loss: int):
        self.caps = np.array([tokens, segments, loss], dtype=float)
        self.pool: list[Piece] = []
        self.sizes = np.zeros((POOL * 2, 3))

    def add(self, piece: Piece) -> None:
        self.sizes[len(self.pool)] = len(piece.ids), 1, piece.loss()
        self.pool.append(piece)

    def _take(self, i: int) -> Piece:
        last = len(self.pool) - 1
        piece, self.pool[i] = self.pool[i], self.pool[last]
        self.sizes[i] = self.sizes[last]
        self.pool.pop()
        return piece

    def _cut(self, room: np.ndarray) -> Piece | None:
        """The front of a piece, as long as the room allows."""
        i = int(self.sizes[: len(self.pool), 0].argmax())
        piece = self.pool[i]
        free = max(0, piece.quiet - piece.start)  # ids before the loss begins
        n = int(min(room[0], free + room[2], len(piece.ids)))
        if n < 1:
            return None
        front, rest = self._take(i).split(n)
        if len(rest.ids):
            self.add(rest)
        return front

    def fill(self) -> list[Piece]:
        """One sequence from the pool."""
        room, out = self.caps.copy(), []
        while self.pool and room[0] >= 1 and room[1] >= 1:
            sizes = self.sizes[: len(self.pool)]
            score = np.where((sizes <= room).all(axis=1), (sizes / self.caps) @ (room / self.caps), -1.0)
            best = int(score.argmax())
            piece = self._take(best) if score[best] >= 0 else self._cut(room)
            if piece is None:
                break
            out.append(piece)
            room -= (len(piece.ids), 1, piece.loss())
        return out


def in_powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """A partly filled sequence as full ones of 2048, 1024, 512 ... ids, which need no padding."""
    left = sum(len(p.ids) for p in pieces)
    queue = pieces[::-1]
    while left:
        want = 1 << (left.bit_length() - 1)
        left -= want
        out = []
        while want:
            piece = queue.pop()
            if len(piece.ids) > want:
                piece, rest = piece.split(want)
                queue.append(rest)
            want -= len(piece.ids)
            out.append(piece)
        yield out


def _by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``AT_ONCE`` bytes of text, and one row at least."""
    size = sum(pc.fill_null(pc.binary_length(batch[c]), 0).to_numpy().astype(np.int64) for c in ("prompt", "text"))
    cuts = np.flatnonzero(np.diff(np.cumsum(size) // AT_ONCE)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
        yield batch.slice(a, b - a)


def pack_examples(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 2,
    max_tokens: int = 4096,
    max_segments: int = 1024,
    max_loss_tokens: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
) -> DataFrame:
    """Tokenise every example and place all its ids in sequences.

    An example is the ids of its prompt (if ``prompt_col`` is given), which
    bear no loss, then those of its text and ``end_id``, which do.  Each
    sequence keeps to ``max_tokens`` (a power of two), ``max_segments`` and
    ``max_loss_tokens``.  Examples may be cut anywhere; every id lies in one
    piece.  Partitions are packed on their own, a bounded pool at a time, so
    nothing is shuffled.  A sequence that comes out short is given as several
    whose lengths are powers of two, so no sequence needs padding.

    Returns one row per piece: ``doc_id, start`` (ids of the example before
    it), ``length, ids`` (little-endian unsigned 32-bit), ``doc_tokens``
    (with the end id), ``loss_tokens, sequence_id`` and ``offset`` in it.
    NULL texts and prompts count as empty, so their rows hold the end id
    alone; repeated rows are packed once each; an empty table gives no rows.
    """
    if max_tokens & (max_tokens - 1) or min(max_tokens, max_segments, max_loss_tokens) < 1:
        raise ValueError("max_tokens must be a power of two and every limit at least 1")

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer).encode
        end = np.array([end_id], dtype="<u4")
        packer = Packer(max_tokens, max_segments, max_loss_tokens)
        base, made, held = TaskContext.get().partitionId() << 40, 0, 0
        rows: list[tuple] = []

        def emit(pieces: list[Piece]) -> None:
            nonlocal made, held
            n = sum(len(p.ids) for p in pieces)
            held += n
            for seq in [pieces] if n == max_tokens else in_powers_of_two(pieces):
                at = 0
                for p in seq:
                    rows.append((p.doc, p.start, len(p.ids), p.ids.tobytes(), p.total, p.loss(), base + made, at))
                    at += len(p.ids)
                made += 1

        def ready(doc_type: pa.DataType) -> pa.RecordBatch:
            nonlocal held
            values = list(zip(*rows, strict=True)) or [()] * 8
            rows.clear()
            held = 0
            types = [doc_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
            return pa.record_batch([pa.array(v, t) for v, t in zip(values, types, strict=True)], names=names)

        doc_type = pa.null()
        for part in (some for batch in parts for some in _by_size(batch)):
            doc_type = part["doc_id"].type
            for doc, quiet, text in zip(part["doc_id"].to_pylist(), encode(part["prompt"]), encode(part["text"]), strict=True):
                ids = np.concatenate([quiet, text, end])
                piece = Piece(doc, 0, ids, len(ids), len(quiet))
                while len(piece.ids) >= max_tokens and piece.loss(max_tokens) <= max_loss_tokens:
                    whole, piece = piece.split(max_tokens)
                    emit([whole])
                if len(piece.ids):
                    packer.add(piece)
                while len(packer.pool) >= POOL:
                    emit(packer.fill())
                if held >= EMITTED:
                    yield ready(doc_type)
        while packer.pool:
            emit(packer.fill())
            if held >= EMITTED:
                yield ready(doc_type)
        if rows:
            yield ready(doc_type)

    rows_in = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.col(prompt_col) if prompt_col else F.lit(None)).cast("string").alias("prompt"),
        F.col(text_col).cast("string").alias("text"),
    )
    kind = rows_in.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "loss_tokens", "sequence_id", "offset"]
    kinds = [kind, "long", "long", "binary", "long", "long", "long", "long"]
    return rows_in.mapInArrow(pack, ", ".join(map(" ".join, zip(names, kinds, strict=True))))
