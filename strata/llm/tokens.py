"""Token ids of whole texts, with the ids of each word remembered.

The byte-pair encoder spends nearly all its time on merging words it has
already merged. Both supported pre-tokenizers cut a text before every blank or
line break that a visible character follows, and between a letter and a
punctuation mark. So the ids of a text are those of its parts put together, and
each worker encodes a part only once. Parts are looked up by 64-bit hashes, a
slice of texts at a time; a part becomes a string only when it is new.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from strata.llm.words import text_slices

#: Parts a worker remembers before it drops the less used half, and the most ids they may have together.
CACHED_WORDS, CACHED_IDS = 400_000, 4_000_000

#: Bytes of text that one step encodes. Its arrays take many times as much, so small steps keep workers small.
SLICE_BYTES = 1 << 18

#: First bytes of visible characters. Those of a few scripts are left out, as they also begin wide spaces, and so is
#: "<", which begins special tokens: the blanks before these belong together.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = _VISIBLE[0xC3:0xE1] = _VISIBLE[0xE4:] = True
_VISIBLE[ord("<")] = False
#: "|" is left out, as special tokens hold it after a letter.
_MARKS = np.isin(np.arange(256), list(b"!\"#$%&'),*.:;?"))
_LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
#: Letters from U+00C0 to U+00FF begin with this byte; the signs for times and divided by lie among them.
_LATIN, _LATIN_SIGNS = 0xC3, (0x97, 0xB7)
#: A digit is a part of its own between letters.
_SEPARATOR = b"0"


def _byte_characters() -> dict[int, str]:
    """The visible character by which byte-level vocabularies write each byte."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(others)}


def letters(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to letters from A to U+00FF."""
    inside = _LETTERS[data]
    first = np.flatnonzero(data[:-1] == _LATIN)
    first = first[~np.isin(data[first + 1], _LATIN_SIGNS)]
    inside[first] = inside[first + 1] = True
    return inside


class HashTable:
    """Numbers 64-bit hashes in the order in which they are added."""

    def __init__(self, hashes: np.ndarray, room: int) -> None:
        size = 1 << int(4 * max(room, len(hashes), 1)).bit_length()
        self._slots, self._codes = np.zeros(size, np.uint64), np.zeros(size, np.int32)
        self.hashes = np.zeros(0, np.uint64)
        self.add(hashes)

    def _walk(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.arange(len(hashes)), (hashes & np.uint64(len(self._slots) - 1)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        codes = np.full(len(hashes), -1)
        open_, at = self._walk(hashes)
        while len(open_):
            there = self._slots[at]
            same = there == hashes[open_]
            codes[open_[same]] = self._codes[at[same]]
            more = ~same & (there != 0)
            open_, at = open_[more], (at[more] + 1) % len(self._slots)
        return codes

    def add(self, hashes: np.ndarray) -> None:
        """Add hashes that are distinct and new."""
        if 2 * (len(self.hashes) + len(hashes)) > len(self._slots):
            self.__init__(np.concatenate([self.hashes, hashes]), 0)
            return
        open_, at = self._walk(hashes)
        while len(open_):
            free = self._slots[at] == 0
            self._slots[at[free]] = hashes[open_[free]]
            placed = self._slots[at] == hashes[open_]
            self._codes[at[placed]] = open_[placed] + len(self.hashes)
            open_, at = open_[~placed], (at[~placed] + 1) % len(self._slots)
        self.hashes = np.concatenate([self.hashes, hashes])


class TextEncoder:
    """Encodes texts to ids exactly as the tokenizer in ``path`` does; it adds no special tokens, but knows those in a text."""

    def __init__(self, path: str, cached_words: int = CACHED_WORDS) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        self._cached_words = cached_words
        steps = json.loads(self.tokenizer.to_str())["pre_tokenizer"]
        steps = steps.get("pretokenizers", [steps])
        self._blank = " " if steps[0]["type"] == "ByteLevel" else ""
        (self._separator,) = self.tokenizer.encode(_SEPARATOR.decode(), add_special_tokens=False).ids
        # Words that are already cut apart and spelt in the model's characters need the model only.
        self._words = Tokenizer(self.tokenizer.model)
        self._words.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self._spelling = {b: c for b, c in _byte_characters().items() if b != 0x0A and (self._blank or b != 0x20)}
        self._flat, self._starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self._known = HashTable(np.zeros(0, np.uint64), 0)
        self._keep(np.zeros(0, np.int64))

    def _keep(self, codes: np.ndarray) -> None:
        """Forget all remembered parts but those with the given numbers."""
        sizes = np.diff(self._starts)[codes]
        self._flat = self._gather(codes, sizes)
        self._starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self._known = HashTable(self._known.hashes[codes], self._cached_words)
        self._uses = np.zeros(len(codes), np.int64)

    def _gather(self, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The ids of parts one after another."""
        before = np.cumsum(sizes) - sizes
        return self._flat[np.arange(int(sizes.sum())) + np.repeat(self._starts[codes] - before, sizes)]

    def _encode_plain(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of parts that are a blank and letters, and how many each has; all are encoded as one text."""
        lines = b"".join(p + b"\n" + _SEPARATOR + b"\n" for p in parts)
        if self.tokenizer.normalizer:
            lines = self.tokenizer.normalizer.normalize_str(lines.decode()).encode()
        ids = self._words.encode_batch_fast([lines.decode("latin-1").translate(self._spelling)], add_special_tokens=False)[0].ids
        ids = np.array(ids, np.uint32)
        ends = np.flatnonzero(ids == self._separator)
        return ids[ids != self._separator], np.diff(ends, prepend=-1) - 1

    def _encode_others(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The same for parts of any kind, one by one."""
        texts = [p.decode() if self._blank else p.decode().removeprefix(" ") for p in parts]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((x for part in ids for x in part), np.uint32, int(sizes.sum())), sizes

    def _learn(self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, data: np.ndarray) -> None:
        """Encode new parts of ``data`` and remember them."""
        odd = np.concatenate([[0], np.cumsum(~letters(data))])
        plain = (data[starts] == 0x20) & (odd[ends] - odd[starts] == 1) & (ends - starts > 1)
        whole = data.tobytes()
        for own, encode in ((plain, self._encode_plain), (~plain, self._encode_others)):
            if own.any():
                ids, sizes = encode([whole[a:b] for a, b in zip(starts[own].tolist(), ends[own].tolist(), strict=True)])
                self._known.add(hashes[own])
                self._flat = np.concatenate([self._flat, ids])
                self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(sizes)])
        self._uses = np.concatenate([self._uses, np.zeros(len(hashes), np.int64)])

    def _codes_of(self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The numbers of parts of ``data``, learning those that are new."""
        codes = self._known.find(hashes)
        new = np.flatnonzero(codes < 0)
        if len(new):
            fresh, first = np.unique(hashes[new], return_index=True)
            self._learn(fresh, starts[new[first]], ends[new[first]], data)
            codes[new] = self._known.find(hashes[new])
        return codes

    def encode(self, texts: pa.Array | list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, each text closed by ``end_id``, and where each text starts.

        The second array has one more entry than there are texts. A null text is empty.
        """
        found, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for part in text_slices(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), SLICE_BYTES):
            if len(self._known.hashes) > self._cached_words or len(self._flat) > CACHED_IDS:
                self._keep(np.sort(np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]))
            begins = np.zeros(len(part.data) + 1, bool)
            begins[:-2] = ((part.data[:-1] == 0x20) | (part.data[:-1] == 0x0A)) & _VISIBLE[part.data[1:]]
            begins[1:-1] |= letters(part.data)[:-1] & _MARKS[part.data[1:]]
            edges = part.bounds[1:-1]
            # A blank at the end of a text has nothing behind it.
            begins[edges[edges > 0] - 1] = False
            begins[part.bounds] = True
            begins = np.flatnonzero(begins)
            starts, ends = begins[:-1], begins[1:]
            codes = self._codes_of(part.range_hashes(starts, ends), starts, ends, part.data)
            self._uses += np.bincount(codes, minlength=len(self._uses))
            sizes = self._starts[codes + 1] - self._starts[codes]
            bounds = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(begins, part.bounds)]
            found.append(np.insert(self._gather(codes, sizes), bounds[1:], end_id))
            counts.append(np.diff(bounds) + 1)
        return np.concatenate(found), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept between batches and tasks.

    It runs on one thread, as Spark gives each task a core.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path)
