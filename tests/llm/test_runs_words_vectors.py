"""Periodic runs, spelling variants and near vectors against plain versions, on small made-up rows."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm.common_prefixes import CommonPrefixes
from strata.llm.near_vectors import near_vector_groups
from strata.llm.periodic_runs import collapse_runs, collapse_texts
from strata.llm.spelling_variants import letter_runs, spelling_variants
from strata.llm.vector_graph import build_graph, neighbour_table, range_search


def plain_runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(least, 2 * period):
                found.setdefault((start, i + period - start), period)
            i += 1
    return sorted((s, n, p) for (s, n), p in found.items())


def plain_collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_common_prefixes_equal_a_plain_comparison():
    rng = np.random.default_rng(1)
    words = np.concatenate([np.tile(rng.integers(0, 3, 7), 40), rng.integers(0, 2, 90)]).astype(np.uint64)
    longest = CommonPrefixes(words)
    a, b = (x.ravel() for x in np.meshgrid(np.arange(len(words) + 1), np.arange(len(words) + 1)))
    a, b = a[a != b], b[a != b]
    listed = words.tolist()

    def plain(i, j):
        n = 0
        while max(i, j) + n < len(listed) and listed[i + n] == listed[j + n]:
            n += 1
        return n

    assert longest(a, b).tolist() == [plain(i, j) for i, j in zip(a, b)]


def test_runs_equal_a_plain_search():
    rng = np.random.default_rng(2)
    texts = [None, "", " \n", "a " * 11, "a " * 12, "x" + " a b" * 6, "ä ß " * 400 + "end"]
    for i in range(500):
        words = rng.choice([f"w{k}" for k in range(int(rng.choice([1, 2, 3, 40])))], int(rng.integers(0, 150))).tolist()
        if len(words) > 15 and i % 2:
            first = int(rng.integers(len(words) - 10))
            period = 1 + (len(words) - first) // int(rng.integers(2, 9))
            words = words[:first] + [words[first + k % period] for k in range(len(words) - first)]
        texts.append(str(rng.choice(["", " ", "\n"])) + str(rng.choice([" ", "  ", "\t"])).join(words))
    for text, got in zip(texts, collapse_texts(pa.array(texts), 12).to_pylist(), strict=True):
        words = (text or "").split()
        runs = plain_runs(words)
        assert [(r["start"], r["length"], r["period"]) for r in got["runs"]] == runs
        assert got["collapsed"] == plain_collapse(words, runs)


def test_collapse_runs_keeps_rows_and_replaces_columns(spark):
    rows = [(1, "na " * 20, 5), (1, "na " * 20, 5), (2, None, None)]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int"))
    assert got.columns == ["doc_id", "text", "runs", "collapsed"]
    assert sorted((r.doc_id, len(r.runs), r.collapsed) for r in got.collect()) == [(1, 1, "na"), (1, 1, "na"), (2, 0, "")]
    assert collapse_runs(spark.createDataFrame([], "text string")).count() == 0


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_equal_a_comparison_of_all_words(spark):
    rng = np.random.default_rng(3)
    words = {"".join(rng.choice(list("abé"), int(rng.integers(4, 8)))): int(rng.integers(1, 60)) for _ in range(500)}
    words |= {"a" * 40: 5, "a" * 41: 30, "a" * 39 + "b": 3}
    rows = [(w, 0) for w, n in words.items() for _ in range(n)] + [(None, 0), ("", 0)] * 5
    got = {r.word: r for r in spelling_variants(spark.createDataFrame(rows, "word string, form int")).collect()}
    words = {w: n for w, n in words.items() if n >= 3 and len(w) >= 5}
    assert got.keys() == words.keys()
    forms = {}
    for word, n in words.items():
        near = [w for w in words if one_edit(w, word)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 2 * n else None
        row = got[word]
        assert (row.n, row.n_near, row.form, row.form_n) == (n, len(near), forms[word], words.get(forms[word]))
    assert any(forms.values())
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert got[word].root == root


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Été ÉTÉ x2y, Don't—"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in letter_runs(docs).collect()] == ["Été", "ÉtÉ", "x", "y", "don", "t"]
    assert spelling_variants(letter_runs(docs.where("doc_id > 1"))).count() == 0


@pytest.fixture(scope="module")
def vectors():
    """Clumps of near copies, exact copies, multiples, a chain, and vectors without a direction; made up for the test."""
    rng = np.random.default_rng(4)
    base = rng.normal(size=(30, 12))
    clumps = np.repeat(base[:6], [2, 3, 5, 8, 40, 300], axis=0)
    rows = [*base, *(clumps + rng.normal(size=clumps.shape) * 0.03), *base[:3], *(base[3:6] * 7)]
    chain = [[math.cos(i * 0.3), math.sin(i * 0.3)] + [0.0] * 10 for i in range(9)]
    rows = [([float(x) for x in r], 1 if i % 11 else 2) for i, r in enumerate([*rows, *chain])]
    odd = [(None, 1), ([], 1), ([0.0] * 12, 1), ([float("nan")] + [1.0] * 11, 1), ([None] + [1.0] * 11, 1), (rows[0][0], None), ([1.0, 2.0], 1)]
    return [(i, vector, label) for i, (vector, label) in enumerate(rows + odd)]


def test_near_vectors_equal_a_comparison_of_all_pairs(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int").withColumn("key", F.lit("mine"))
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vector_groups(table, 0.93).collect()}
    usable = [(i, np.array(v), label) for i, v, label in vectors if v and len(v) == 12 and label and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([v / np.linalg.norm(v) for _, v, _ in usable])
    label = np.array([x for _, _, x in usable])
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label[None]) & ~np.eye(len(unit), dtype=bool)
    ids = np.array([i for i, _, _ in usable])
    component = ids.copy()
    while (lower := np.minimum(component, np.where(links, component[None], 10**9).min(axis=1))).tolist() != component.tolist():
        component = lower
    want = {i: (0, i) for i, _, _ in vectors} | {int(i): (int(n), int(c)) for i, n, c in zip(ids, links.sum(axis=1), component)}
    assert got == want
    assert near_vector_groups(table.limit(0)).count() == 0


def test_range_search_finds_most_neighbours():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    rows = centres[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 16)) * 0.25
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    query, found = range_search(rows, neighbour_table(rows, *build_graph(rows)), rows[::10], 0.93)
    want = (rows[::10] @ rows.T >= 0.93)
    assert want[query, found].all()
    assert len(np.unique(query * 3000 + found)) == len(query) >= 0.95 * want.sum()
