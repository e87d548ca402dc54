"""Exact token ids of a public word-level tokenizer, with a cache of words."""

from __future__ import annotations

import os
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CACHED_WORDS = 300_000
CACHED_LENGTH = 64
TOGETHER = 200
#: Marks that often end a word and are always a piece of their own there.
CLOSING = ".,;:!?"
#: Words of letters that have a single form each, so the tokenizer changes nothing but their case.
SIMPLE = "^[A-Za-zÀ-ÖØ-öø-įıĲ-ſ]+$"


def byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte: itself if printable, else one after U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTokenizer:
    """Encodes texts as the tokenizer does, but each repeated word only once.

    The tokenizer never joins characters across white space, so a text's ids
    are those of its words in a row.  Words of simple letters are one piece
    each and go straight to its merge table; the other steps would leave them
    as they are.  Words are kept in two generations: a full one becomes the old
    one, whose words move over when they are met again.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.known: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}
        closing = [self._plain(c) for c in CLOSING]
        self.closing = np.frombuffer(b"".join(closing), dtype="<u4")
        self.direct = len(self.closing) == len(CLOSING) and all(
            self._piece(w.lower()) + closing[0] == self._plain(f"{w}.") for w in ("Words", "ÉTÉ", "straße")
        )

    def _piece(self, word: str) -> bytes:
        """The ids of a lower-case word of simple letters."""
        text = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        ids = [t.id for t in self.model.tokenize(text)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _by_offset(self, words: list[str]) -> list[bytes]:
        """The ids of any words, told apart by where their characters lie."""
        e = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids, ends = np.array(e.ids, dtype="<u4"), np.cumsum([len(w) + 1 for w in words])
        cuts = np.searchsorted([o[0] for o in e.offsets], ends).tolist()
        return [ids[a:b].tobytes() for a, b in zip([0, *cuts[:-1]], cuts, strict=True)]

    def _learn(self, fresh: list[bytes], simple: list[bool]) -> None:
        """Add words to the known ones; the simple ones are in lower case."""
        others = []
        for word, direct in zip(fresh, simple, strict=True):
            if direct:
                self.known[word] = self._piece(word.decode())
            else:
                others.append(word)
        for i in range(0, len(others), TOGETHER):
            some = others[i : i + TOGETHER]
            self.known.update(zip(some, self._by_offset([w.decode("utf-8", "replace") for w in some]), strict=True))

    def _ids(self, words: list[bytes], simple: np.ndarray) -> list[bytes]:
        """The ids of different words."""
        if len(self.known) > CACHED_WORDS:
            self.known, self.old = {}, self.known
        known, old = self.known, self.old
        new = [i for i, w in enumerate(words) if w not in known]
        if old:
            known.update((words[i], old[words[i]]) for i in new if words[i] in old)
            new = [i for i in new if words[i] not in old]
        fresh = [words[i] for i in new]
        self._learn(fresh, simple[new].tolist())
        out = [known[w] for w in words]
        for word in fresh:
            if len(word) > CACHED_LENGTH:
                del known[word]
        return out

    def _forms(self, words: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Words without the differences that leave their ids alone: ``form, simple, mark``.

        A simple word is in lower case and has lost a last mark, whose place in
        ``CLOSING`` is given (-1: none); any other word is as it was.
        """
        raw = words.cast(pa.binary())
        mark = pc.index_in(pc.binary_slice(raw, -1), pa.array([c.encode() for c in CLOSING]))
        stem = pc.if_else(pc.is_valid(mark), pc.binary_slice(raw, 0, -1), raw)
        stem = stem.view(pa.string())  # bytes that are no UTF-8 match no letters
        simple = pc.and_(pc.match_substring_regex(stem, SIMPLE), self.direct)
        small = pc.utf8_lower(stem.filter(simple)).cast(pa.binary())
        form = pc.replace_with_mask(raw, simple, small)
        return form, simple, pc.fill_null(pc.if_else(simple, mark, -1), -1).to_numpy(zero_copy_only=False)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text as little-endian unsigned 32-bit numbers; none for NULL and empty texts."""
        if not len(texts):
            return []
        parts = pc.ascii_split_whitespace(texts)
        words, text = pc.list_flatten(parts), pc.list_parent_indices(parts)
        real = pc.not_equal(words, "")
        coded = words.filter(real).dictionary_encode()
        form, simple, mark = self._forms(coded.dictionary)
        forms = form.dictionary_encode()
        of_word = forms.indices.to_numpy()
        is_simple = np.zeros(len(forms.dictionary), dtype=bool)
        is_simple[of_word] = simple.to_numpy(zero_copy_only=False)
        ids = self._ids(forms.dictionary.to_pylist(), is_simple)
        size = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        word = coded.indices.to_numpy()
        form_of, mark_of = of_word[word], mark[word]
        marked = mark_of >= 0
        plain = size[form_of]
        n = plain + marked
        # Each occurrence of a word is a range of the joined ids of all forms, and its mark the id after that.
        ends = np.cumsum(n)
        shift = (np.cumsum(size) - size)[form_of] - (ends - n)
        at = np.repeat(shift, n) + np.arange(n.sum())
        joined = np.frombuffer(b"".join([*ids, bytes(4)]), dtype="<u4")
        flat = joined[at]
        flat[ends[marked] - 1] = self.closing[mark_of[marked]]
        ends = np.cumsum(np.bincount(text.filter(real).to_numpy(), weights=n, minlength=len(texts))).astype(np.int64)
        return np.split(flat, ends[:-1])

    def _plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, so its cache lasts from task to task."""
    return WordTokenizer(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
