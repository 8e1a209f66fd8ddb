"""Passages in which the same words come round and round.

A run is a longest stretch of a text in which each word equals the one a fixed
number of words (the period) before it. To find all of them, words are compared
at the points of a grid, one grid for each period, as wide as runs of that
period allow: a run that is long enough holds a point and its image one period
on. Where the two agree, common prefixes tell how far the run reaches to both
sides (``common_prefixes``). All grids together have about n log n points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common_prefixes import CommonPrefixes
from strata.llm.frames import without
from strata.llm.words import TextSlice, mix, text_slices

#: Grid points that are looked at together.
_STEP = 1 << 19
RUNS_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


def grid_points(sizes: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, place and period of the grid points of texts of so many words."""
    half = np.where(sizes >= least, sizes // 2, 0)
    text = np.repeat(np.arange(len(sizes)), half)
    period = np.arange(1, len(text) + 1) - np.repeat(np.cumsum(half) - half, half)
    gap = np.maximum(least - period, period)
    count = (sizes[text] - period - 1) // gap + 1
    ends = np.cumsum(count)
    cuts = np.searchsorted(ends, np.arange(_STEP, ends[-1] if len(ends) else 0, _STEP), side="right")
    for a, b in zip([0, *cuts], [*cuts, len(text)]):
        part = count[a:b]
        place = np.arange(part.sum()) - np.repeat(np.cumsum(part) - part, part)
        yield np.repeat(text[a:b], part), place * np.repeat(gap[a:b], part), np.repeat(period[a:b], part)


def _may_reach(words: np.ndarray, place: np.ndarray, period: np.ndarray, low: np.ndarray, high: np.ndarray, least: int) -> np.ndarray:
    """Which points have ``least`` equal words around them at one period's distance; low and high are their texts' bounds."""
    equal = np.zeros(len(place), np.int64)
    for way in (1, -1):
        alive = np.arange(len(place))
        at = place if way > 0 else place - 1
        for _ in range(least):
            alive = alive[(at[alive] >= low[alive]) & (at[alive] + period[alive] < high[alive])]
            alive = alive[words[at[alive]] == words[at[alive] + period[alive]]]
            equal[alive] += 1
            at = at + way
    return equal >= least


def find_runs(words: np.ndarray, sizes: np.ndarray, least: int) -> np.ndarray:
    """All runs of texts given as word numbers one after the other, of at least ``least`` words and two periods.

    Returned are rows of text, start, length and smallest period, in this order.
    """
    firsts = np.cumsum(sizes) - sizes
    found = []
    for text, place, period in grid_points(sizes, least):
        at = firsts[text] + place
        same = np.flatnonzero(words[at] == words[at + period])
        text, at, period = text[same], at[same], period[same]
        enough = _may_reach(words, at, period, firsts[text], firsts[text] + sizes[text], (least + 1) // 2)
        found.append(np.stack([text[enough], at[enough], period[enough]]))
    text, at, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    if not len(text):
        return np.zeros((0, 4), np.int64)

    # Only texts with such points are sampled, each followed by a word that no other text has.
    own = np.unique(text)
    parts = np.concatenate([np.append(words[firsts[i] : firsts[i] + sizes[i]], mix(np.array([~i]).view(np.uint64))) for i in own])
    moved = np.zeros(len(sizes), np.int64)
    moved[own] = np.cumsum(sizes[own] + 1) - sizes[own] - 1
    at = at - firsts[text] + moved[text]
    onward, back = CommonPrefixes(parts), CommonPrefixes(parts[::-1])
    runs = []
    for i in range(0, len(at), _STEP):
        t, a, p = text[i : i + _STEP], at[i : i + _STEP], period[i : i + _STEP]
        start = a - back(len(parts) - a, len(parts) - a - p)
        length = a + p + onward(a, a + p) - start
        long = length >= np.maximum(least, 2 * p)
        runs.append(np.unique(np.stack([t, start - moved[t], length, p], axis=1)[long], axis=0))
    runs = np.unique(np.concatenate(runs), axis=0)
    # A run is also found with multiples of its period.
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def kept_words(runs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each word, whether no run holds it after that run's first period."""
    firsts = (np.cumsum(sizes) - sizes)[runs[:, 0]] + runs[:, 1]
    total = int(sizes.sum()) + 1
    return np.cumsum(np.bincount(firsts + runs[:, 3], minlength=total) - np.bincount(firsts + runs[:, 2], minlength=total))[:-1] == 0


def joined_words(texts: TextSlice, starts: np.ndarray, ends: np.ndarray, owners: np.ndarray) -> pa.Array:
    """The given words of each text, joined by single spaces."""
    # A word takes the byte behind it along as a space, unless it is its text's last.
    more = np.zeros(len(starts), np.int64)
    more[:-1] = owners[1:] == owners[:-1]
    edge = np.bincount(starts, minlength=len(texts.data) + 1) - np.bincount(ends + more, minlength=len(texts.data) + 1)
    inside = np.cumsum(edge[:-1]) > 0
    data = texts.data.copy()
    data[ends[more > 0]] = 0x20
    bounds = np.concatenate([[0], np.cumsum(inside)])[texts.bounds]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[inside].tobytes()))


def collapse_texts(column: pa.Array, least: int) -> pa.Array:
    """The runs of each text, and its words without the repetitions."""
    lists, collapsed = [], []
    for texts in text_slices(column):
        starts, ends, owners = texts.words()
        sizes = np.bincount(owners, minlength=len(texts))
        runs = find_runs(texts.range_hashes(starts, ends), sizes, least)
        kept = kept_words(runs, sizes)
        collapsed.append(joined_words(texts, starts[kept], ends[kept], owners[kept]))
        offsets = np.concatenate([[0], np.cumsum(np.bincount(runs[:, 0], minlength=len(texts)))])
        values = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], names=["start", "length", "period"])
        lists.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values))
    if not lists:
        return pa.array([], pa.struct([("runs", pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))), ("collapsed", pa.large_string())]))
    return pa.StructArray.from_arrays([pa.concat_arrays(lists), pa.concat_arrays(collapsed)], names=["runs", "collapsed"])


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to a table with ``text``.

    A word is a run of bytes other than space and 0x09-0x0D. ``runs`` lists all
    runs of at least ``least`` words and two periods by start, then period:
    start (a word's number from 0), length and smallest period, in words.
    ``collapsed`` has the words that no run holds after its first period,
    joined by single spaces. A null or empty text has no runs and collapses to
    an empty one. Repeated rows stay, and columns named like the new ones are
    replaced.
    """

    @F.arrow_udf(f"struct<runs:{RUNS_TYPE},collapsed:string>")
    def collapse(column: pa.Array) -> pa.Array:
        return collapse_texts(column, least)

    found = without(docs, ["runs", "collapsed"]).withColumn("__found", collapse.asNondeterministic()("text"))
    return found.select("*", "__found.*").drop("__found")
