"""Finding licence texts inside documents.

Texts are normalised to lower-case words of letters and digits. A passage
matches a template if the Dice coefficient of their sets of word pairs reaches
a threshold. With threshold t, a passage must share at least t / (2 - t) of the
template's pairs and be at most (2 - t) / t times as long; so a document is
compared only with templates of which it holds enough pairs, and only in
passages of fitting size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.license_texts import templates
from strata.llm.words import IS_LETTER, TextSlice, ngram_hashes, text_slices

THRESHOLD = 0.8

_NORMAL = IS_LETTER | np.isin(np.arange(256), np.arange(48, 58))


def word_pairs(texts: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and word number (within the slice) of all pairs of neighbouring words."""
    starts, ends, owners = texts.words(_NORMAL)
    hashes, first = ngram_hashes(texts.range_hashes(starts, ends, fold_case=True), owners, 2)
    return hashes, owners[first], first


@dataclass
class Match:
    """A passage like a template: its licence, the coefficient, its first word and length in words, and what it explains."""

    license: str
    dice: float
    first_word: int
    words: int
    gain: float


class LicenseScanner:
    """Compares texts with templates: pairs of a licence's name and a text."""

    def __init__(self, texts: list[tuple[str, str]], threshold: float = THRESHOLD) -> None:
        self.names = [name for name, _ in texts]
        self.threshold = threshold
        spelled = [word_pairs(next(text_slices(pa.array([t]))))[0] for _, t in texts]
        self.lengths = np.array([len(p) for p in spelled])
        pairs = [np.unique(p) for p in spelled]
        self.sizes = np.array([len(p) for p in pairs])
        self.known = np.unique(np.concatenate(pairs))
        self.within = np.zeros((len(self.known), len(pairs)), bool)
        for k, p in enumerate(pairs):
            self.within[np.searchsorted(self.known, p), k] = True
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[(self.known >> np.uint64(48)).astype(np.int64)] = True

    def scan(self, column: pa.Array) -> list[list[Match]]:
        """For each text its matches, best first. Matches of one text don't overlap."""
        out: list[list[Match]] = [[] for _ in range(len(column))]
        for texts in text_slices(column):
            hashes, owners, words = word_pairs(texts)
            hits = np.flatnonzero(self.maybe[(hashes >> np.uint64(48)).astype(np.int64)])
            place = np.minimum(np.searchsorted(self.known, hashes[hits]), len(self.known) - 1)
            real = self.known[place] == hashes[hits]
            hits, place = hits[real], place[real]
            firsts = np.searchsorted(owners[hits], np.arange(len(texts) + 1))
            starts = np.searchsorted(owners, np.arange(len(texts)))
            for i in np.flatnonzero(np.diff(firsts)):
                own = slice(firsts[i], firsts[i + 1])
                out[texts.first_row + i] = self._matches(place[own], words[hits[own]] - words[starts[i]])
        return out

    def _matches(self, place: np.ndarray, at: np.ndarray) -> list[Match]:
        """Matches among one text's known pairs, given by number and position.

        Of overlapping matches the one stays that explains most: three times
        the shared pairs less those of passage and template. So a licence that
        holds another one isn't taken for it.
        """
        t = self.threshold
        found: list[Match] = []
        distinct = self.within[np.unique(place)].sum(axis=0)
        for k in np.flatnonzero(distinct >= t / (2 - t) * self.sizes - 1e-9):
            own = self.within[place, k]
            found += self._passages(place[own], at[own], int(k))
        found.sort(key=lambda m: (-m.gain, -m.dice, -m.words, m.first_word, m.license))
        kept: list[Match] = []
        for m in found:
            if all(m.first_word >= x.first_word + x.words or m.first_word + m.words <= x.first_word for x in kept):
                kept.append(m)
        return sorted(kept, key=lambda m: (-m.dice, -m.words, m.first_word, m.license))

    def _passages(self, place: np.ndarray, at: np.ndarray, k: int) -> list[Match]:
        """The best passage from each start; ``place`` and ``at`` are the pairs shared with template k."""
        size, t = int(self.sizes[k]), self.threshold
        found = []
        order = np.argsort(place, kind="stable")
        earlier = np.full(len(place), -1)
        again = place[order][1:] == place[order][:-1]
        earlier[order[1:][again]] = order[:-1][again]
        lengths = np.searchsorted(at, at + (2 - t) / t * self.lengths[k], side="right") - np.arange(len(at))
        for i in np.flatnonzero(lengths >= t / (2 - t) * size - 1e-9):
            shared = np.cumsum(earlier[i : i + lengths[i]] < i)
            both = at[i : i + lengths[i]] - at[i] - np.arange(lengths[i]) + shared + size
            dice = 2 * shared / both
            best = int(np.argmax(dice))
            if dice[best] >= t - 1e-9:
                found.append(Match(self.names[k], float(dice[best]), int(at[i]), int(at[i + best] - at[i]) + 2, float((1.5 * dice[best] - 1) * both[best])))
        return found


@lru_cache(maxsize=2)
def scanner(threshold: float) -> LicenseScanner:
    """The worker's scanner for all templates, kept between batches and tasks."""
    return LicenseScanner(templates(), threshold)


MATCHES = "array<struct<license:string,dice:double,first_word:bigint,words:bigint>>"


def add_licenses(docs: DataFrame, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Add ``licenses``, the licence texts found in each document, best first, replacing a column of that name.

    Pairs of words that a passage shares with the template count once, its
    other pairs as often as they occur. A null, empty or unlicensed text has an empty
    list; of overlapping matches the one that explains most stays.
    """

    @F.arrow_udf(MATCHES)
    def scan(column: pa.Array) -> pa.Array:
        found = scanner(threshold).scan(column)
        kind = pa.struct([("license", pa.string()), ("dice", pa.float64()), ("first_word", pa.int64()), ("words", pa.int64())])
        return pa.array([[{f.name: getattr(m, f.name) for f in kind} for m in ms] for ms in found], pa.list_(kind))

    return docs.withColumn("licenses", scan(F.col(text)))
