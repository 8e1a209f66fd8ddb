"""Robust-pruned neighbour graphs of unit vectors, and range search in them.

Vectors are the rows of a matrix, and neighbours are row numbers. Everything
works on many vectors at once.
"""

from __future__ import annotations

import numpy as np

#: Neighbours that a vector chooses, and at most keeps with those that chose it.
DEGREE, KEPT = 16, 24
#: Nearest and random vectors that it chooses from.
_NEAREST, _FAR = 40, 12
#: A neighbour is left out if a chosen one is nearer to it by this factor than the vector is.
_SLACK = 1.2
#: Vectors that a greedy search keeps in view.
BEAM = 12
_STEP = 256


def _prune(vectors: np.ndarray, near: np.ndarray, likeness: np.ndarray) -> np.ndarray:
    """Choose up to ``DEGREE`` of each row's candidates, given from the nearest on; -1 fills the rest."""
    chosen = np.full((len(near), DEGREE), -1)
    open_ = np.isfinite(likeness)
    points = vectors[near]
    rows = np.arange(len(near))
    for i in range(DEGREE):
        some = open_.any(axis=1)
        if not some.any():
            break
        next_ = open_.argmax(axis=1)
        chosen[some, i] = near[rows, next_][some]
        to_next = np.einsum("rcd,rd->rc", points, points[rows, next_])
        open_ &= _SLACK**2 * (1 - to_next) > 1 - likeness
        open_[rows, next_] = False
    return chosen


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The edges of a graph over the vectors: two arrays of row numbers."""
    count = len(vectors)
    draw = np.random.default_rng(count)
    sources, targets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(0, count, _STEP):
        rows = np.arange(start, min(start + _STEP, count))
        likeness = vectors[rows] @ vectors.T
        size = min(_NEAREST, count)
        near = np.argpartition(-likeness, size - 1, axis=1)[:, :size]
        near = np.sort(np.concatenate([near, draw.integers(0, count, (len(rows), _FAR))], axis=1), axis=1)
        found = np.take_along_axis(likeness, near, axis=1)
        found[near == rows[:, None]] = -np.inf
        found[:, 1:][near[:, 1:] == near[:, :-1]] = -np.inf
        order = np.argsort(-found, axis=1)
        chosen = _prune(vectors, np.take_along_axis(near, order, axis=1), np.take_along_axis(found, order, axis=1))
        row, column = np.nonzero(chosen >= 0)
        sources.append(rows[row])
        targets.append(chosen[row, column])
    source, target = np.concatenate(sources), np.concatenate(targets)
    edges = np.unique(np.concatenate([source * count + target, target * count + source]))
    return edges // count, edges % count


def neighbour_table(vectors: np.ndarray, source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each vector its ``KEPT`` nearest and farthest neighbours in turn, filled up with its own number."""
    likeness = np.einsum("rd,rd->r", vectors[source], vectors[target])
    order = np.lexsort((-likeness, source))
    source, target = source[order], target[order]
    count = np.bincount(source, minlength=len(vectors))
    rank = np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count)
    rank = np.minimum(2 * rank, 2 * (count[source] - rank) - 1)
    table = np.repeat(np.arange(len(vectors))[:, None], KEPT, axis=1)
    kept = rank < KEPT
    table[source[kept], rank[kept]] = target[kept]
    return table


def _greedy(vectors: np.ndarray, table: np.ndarray, queries: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk from ``start`` towards each query; the best vectors met, and how like the query they are."""
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(vectors)), bool)
    view = np.full((len(queries), BEAM), start)
    likeness = np.full(view.shape, -np.inf)
    likeness[:, 0] = queries @ vectors[start]
    fresh = np.isfinite(likeness)
    seen[:, start] = True
    while fresh.any():
        best = np.where(fresh, likeness, -np.inf).argmax(axis=1)
        moving = fresh[rows, best]
        fresh[rows, best] = False
        near = table[view[rows, best]]
        new = ~seen[rows[:, None], near] & moving[:, None]
        seen[rows[:, None], near] |= moving[:, None]
        found = np.where(new, np.einsum("rcd,rd->rc", vectors[near], queries), -np.inf)
        view = np.concatenate([view, near], axis=1)
        likeness = np.concatenate([likeness, found], axis=1)
        fresh = np.concatenate([fresh, new], axis=1)
        top = np.argpartition(-likeness, BEAM - 1, axis=1)[:, :BEAM]
        view, likeness, fresh = (np.take_along_axis(x, top, axis=1) for x in (view, likeness, fresh))
    return view, likeness


def range_search(vectors: np.ndarray, table: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) with a cosine of at least ``least``, as row numbers.

    From the vector nearest to the middle, a greedy walk leads to the query.
    Then the neighbours of all vectors in range are looked at, until nothing
    new is in range. A query that is itself one of the vectors finds itself.
    """
    start = int((vectors @ vectors.mean(axis=0)).argmax())
    asked, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first in range(0, len(queries), _STEP):
        part = queries[first : first + _STEP]
        view, likeness = _greedy(vectors, table, part, start)
        row, column = np.nonzero(likeness >= least)
        todo = [(row, view[row, column])]
        seen = np.zeros((len(part), len(vectors)), bool)
        seen[todo[0]] = True
        while todo:
            row, at = todo.pop()
            asked.append(row + first)
            found.append(at)
            for i in range(0, len(row), _STEP * 16):
                owner = np.repeat(row[i : i + _STEP * 16], table.shape[1])
                near = table[at[i : i + _STEP * 16]].ravel()
                new = np.flatnonzero(~seen[owner, near])
                owner, near = np.divmod(np.unique(owner[new] * len(vectors) + near[new]), len(vectors))
                seen[owner, near] = True
                # Blocks of pairs keep the gathered vectors small.
                for j in range(0, len(owner), _STEP * 64):
                    a, b = owner[j : j + _STEP * 64], near[j : j + _STEP * 64]
                    within = np.einsum("rd,rd->r", part[a], vectors[b]) >= least
                    if within.any():
                        todo.append((a[within], b[within]))
    return np.concatenate(asked), np.concatenate(found)
