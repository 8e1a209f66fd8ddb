"""Signatures that sufficiently similar sets must share.

Two sets whose Jaccard coefficient reaches ``LEAST`` differ in few elements,
at most ``limit`` if neither is larger than their size band allows. Cut the
domain of the elements into more than ``limit`` partitions: then some
partitions hold exactly the same elements in both sets. Small bands sign every
pair of ``limit + 2`` partitions, of which one pair must agree. For larger
bands some partitions are spare: ``spare + 1`` of them agree at least. Order
the signatures by how many sets have them: then the rarest that two similar
sets share comes after ``spare`` more common ones in both. So each set can
leave out its ``spare`` most common signatures (``telling_signatures``). What is
left seldom links sets that merely quote the same passages.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.words import TextSlice, mix, ngram_hashes

#: Similar sets share at least LEAST[0] / LEAST[1] of their union.
LEAST = (85, 100)
#: Bands whose sets differ in at most so many elements sign pairs of partitions.
PAIRED = 8
#: Bits of a signature. The lowest ones hold its band, and the unused ones of a 64-bit number compress well.
SIGNATURE_BITS = 48


def band_edges(largest: int, least: tuple[int, int] = LEAST) -> list[int]:
    """The largest set size of each band, up to a band for ``largest``. Similar sets lie in equal or adjoining bands."""
    edges = [0, 1]
    while edges[-1] < largest:
        edges.append((edges[-1] + 1) * least[1] // least[0])
    return edges


@dataclass(frozen=True)
class Scheme:
    """How sets of one band and the next are signed: they differ in at most ``limit`` elements."""

    limit: int
    partitions: int
    spare: int
    pairs: tuple[tuple[int, int], ...]


@lru_cache(maxsize=None)
def scheme(largest: int, least: tuple[int, int] = LEAST) -> Scheme:
    """The scheme for sets of at most ``largest`` elements."""
    limit = 2 * largest * (least[1] - least[0]) // (least[1] + least[0])
    if limit <= PAIRED:
        return Scheme(limit, limit + 2, 0, tuple(combinations(range(limit + 2), 2)))
    return Scheme(limit, limit + 1 + limit // 3, limit // 3, ())


def sign(elements: np.ndarray, plan: Scheme) -> np.ndarray:
    """A 64-bit hash for each signature of one set, given as sorted, evenly spread 64-bit hashes."""
    edges = np.arange(1, plan.partitions, dtype=np.float64) * (2.0**64 / plan.partitions)
    cuts = np.searchsorted(elements, edges.astype(np.uint64))
    cuts = np.concatenate([[0], cuts, [len(elements)]])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(elements))])
    contents = sums[cuts[1:]] - sums[cuts[:-1]]
    named = mix(contents + (np.arange(plan.partitions, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    if plan.pairs:
        a, b = np.array(plan.pairs).T
        return mix(named[a] * np.uint64(3) + named[b])
    return named


def signatures(elements: np.ndarray, edges: list[int], least: tuple[int, int] = LEAST) -> np.ndarray:
    """All signatures of a set: those it may share with smaller bands, and with larger ones.

    Sets that can only be similar by being equal have none.
    """
    band = int(np.searchsorted(edges, len(elements)))
    tag = len(edges).bit_length()
    found = [np.zeros(0, np.uint64)]
    for low in (band - 1, band):
        plan = scheme(edges[low + 1], least)
        if low > 0 and plan.limit:
            hashes = sign(elements, plan) >> np.uint64(64 - SIGNATURE_BITS + tag)
            found.append((hashes << np.uint64(tag)) | np.uint64(low))
    return np.concatenate(found)


def telling_signatures(signed: DataFrame, edges: list[int], least: tuple[int, int] = LEAST) -> DataFrame:
    """The rows (signature, key) that are needed to link all similar sets.

    ``signed`` has all signatures of each set, which ``key`` names. Dropped are
    those of one set alone, and each set's most common ones in each band, as
    many as the band has spare partitions.
    """
    spare = F.array(*(F.lit(scheme(e, least).spare) for e in edges[1:]))
    owners = Window.partitionBy("signature")
    shared = signed.select("signature", "key", F.count("*").over(owners).alias("uses"),
                           (F.min("key").over(owners) != F.max("key").over(owners)).alias("shared")).where("shared")
    band = F.col("signature").bitwiseAND(F.lit((1 << len(edges).bit_length()) - 1)).cast("int")
    common_first = Window.partitionBy("key", "band").orderBy(F.desc("uses"), "signature")
    ranked = shared.select("signature", "key", "uses", band.alias("band")).withColumn("place", F.dense_rank().over(common_first))
    return ranked.where(F.col("place") > F.get(spare, F.col("band"))).select("signature", "key")


def shingle_sets(texts: TextSlice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of each text: sorted hashes text by text, and where each text's begin.

    A text with fewer than ``size`` words has one shingle of all its words, or none.
    """
    starts, ends, owners = texts.words()
    words = texts.range_hashes(starts, ends, fold_case=True)
    hashes, first = ngram_hashes(words, owners, size)
    owner = owners[first]
    count = np.bincount(owners, minlength=len(texts))
    for n in range(1, size):
        if (count == n).any():
            short, first = ngram_hashes(words, owners, n)
            own = count[owners[first]] == n
            hashes = np.concatenate([hashes, mix(short[own] + np.uint64(n))])
            owner = np.concatenate([owner, owners[first][own]])
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order].astype(np.uint32), kind="stable")]
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))
