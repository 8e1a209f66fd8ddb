"""Longest common prefixes of suffixes, from a sorted sample of the suffixes.

A suffix is sampled if its place modulo 13 is in ``COVER``, a difference cover:
for any two places there is one step of less than 13 words that takes both to
sampled places. So two suffixes are compared word by word for that step only.
From there on the sampled suffixes, sorted as sequences of blocks of 13 words,
tell the number of equal blocks by a range minimum; what is left is again less
than a block.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from strata.llm.words import mix

BLOCK = 13
#: Every difference modulo 13 is that of two of these numbers.
COVER = np.array([0, 1, 3, 9])
_SAMPLED = np.isin(np.arange(BLOCK), COVER)
_PLACES = np.arange(BLOCK)
#: _STEP[a, b] is the least step that takes places a and b (modulo 13) to sampled ones.
_STEP = np.array([[int(np.argmax(_SAMPLED[(a + _PLACES) % BLOCK] & _SAMPLED[(b + _PLACES) % BLOCK])) for b in _PLACES] for a in _PLACES])
_RANK_IN_COVER = np.searchsorted(COVER, _PLACES)


def _numbered(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


class CommonPrefixes:
    """Answers how many words from two places on are equal. Each of ``words`` is a number."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        # The end matches nothing, itself excepted.
        self.words = np.concatenate([words.view(np.uint64), mix(np.arange(1, 3 * BLOCK, dtype=np.uint64))])

    @cached_property
    def _sample(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """The order of the sampled suffixes, and the table of range minima over the equal blocks of neighbours."""
        blocks = -(-self.size // BLOCK)
        places = (np.arange(blocks)[:, None] * BLOCK + COVER).ravel()
        places = places[places < self.size]
        names = np.zeros(len(places), np.uint64)
        for i in range(BLOCK):
            names = mix(names + self.words[places + i])
        # The same suffix one block on is four samples further; behind the last come places that are all unlike.
        count, reach = len(places), len(COVER)
        ranks = [_numbered(names)]
        while ranks[-1].max(initial=0) < count - 1:
            later = np.zeros(count, np.int64)
            later[: max(count - reach, 0)] = ranks[-1][reach:] + 1
            ranks.append(_numbered(ranks[-1] * (count + 1) + later))
            reach *= 2
        order = np.argsort(ranks[-1])
        a, b = order[:-1].copy(), order[1:].copy()
        equal = np.zeros(len(a), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            inside = np.flatnonzero((a < count) & (b < count))
            inside = inside[ranks[level][a[inside]] == ranks[level][b[inside]]]
            equal[inside] += 1 << level
            a[inside] += len(COVER) << level
            b[inside] += len(COVER) << level
        table = [equal]
        while 2 << (len(table) - 1) <= len(equal):
            half = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return ranks[-1], table

    def _equal_words(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """The number of equal words from places a and b on, up to ``most`` (at most ``BLOCK``)."""
        found = most.copy()
        alive = np.arange(len(a))
        for i in range(int(most.max(initial=0))):
            alive = alive[most[alive] > i]
            same = self.words[a[alive] + i] == self.words[b[alive] + i]
            found[alive[~same]] = i
            alive = alive[same]
        return found

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal words from places a and b on; the places of a pair differ."""
        inside = (a < self.size) & (b < self.size)
        step = np.where(inside, _STEP[a % BLOCK, b % BLOCK], 0)
        found = self._equal_words(a, b, step)
        far = np.flatnonzero(inside & (found == step))
        if len(far):
            rank, table = self._sample
            a, b = a[far] + step[far], b[far] + step[far]
            ended = (a >= self.size) | (b >= self.size)
            far, a, b = far[~ended], a[~ended], b[~ended]
            ends = np.sort([rank[(p // BLOCK) * len(COVER) + _RANK_IN_COVER[p % BLOCK]] for p in (a, b)], axis=0)
            level = np.frexp((ends[1] - ends[0]).astype(np.float64))[1] - 1
            blocks = np.zeros(len(far), np.int64)
            for i in np.unique(level):
                own = level == i
                blocks[own] = np.minimum(table[i][ends[0][own]], table[i][ends[1][own] - (1 << i)])
            a, b = a + blocks * BLOCK, b + blocks * BLOCK
            found[far] += blocks * BLOCK + self._equal_words(a, b, np.full(len(far), BLOCK))
        return found
