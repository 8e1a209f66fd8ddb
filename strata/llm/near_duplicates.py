"""Near-duplicate documents: an exact similarity join of their word shingle sets.

Sets that are similar enough share a signature that few others have
(``set_signatures``), so only documents with such a signature in common are
compared. Documents that are linked by
signatures, directly or through others, form a cluster. A cluster is compared
in blocks of bounded size, ordered by set size, and blocks whose sizes rule out
similarity never meet. A comparison returns what is connected, not pairs.
Documents with equal sets are compared as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.frames import join_small, stored
from strata.llm.set_signatures import band_edges, shingle_sets, signatures, telling_signatures
from strata.llm.words import mix, text_slices

#: One block of a cluster has at most so many documents, and about so many shingles unless it is a single document.
BLOCK_DOCS = 256
BLOCK_SHINGLES = 1 << 20
#: Elements that a comparison of two blocks looks at together.
_STEP = 4_096
#: No text has more shingles than this.
_LARGEST = 1 << 31


def set_keys(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and 64-bit key of each text's shingle set. Equal sets have equal keys."""
    sizes, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for texts in text_slices(column):
        elements, bounds = shingle_sets(texts, words)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(elements))])
        sizes.append(np.diff(bounds))
        keys.append(mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64))
    return np.concatenate(sizes), np.concatenate(keys)


def signature_rows(docs: DataFrame, words: int, least: tuple[int, int]) -> DataFrame:
    """Rows of (signature, key) for all sets in a table with ``text``; each task signs equal sets once."""
    edges = band_edges(_LARGEST, least)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for texts in text_slices(batch["text"]):
                elements, bounds = shingle_sets(texts, words)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(elements))])
                keys = mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64).tolist()
                found, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for i, key in enumerate(keys):
                    if bounds[i + 1] > bounds[i] and key not in seen:
                        seen.add(key)
                        found.append(signatures(elements[bounds[i] : bounds[i + 1]], edges, least))
                        owners.append(np.full(len(found[-1]), key))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(owners))], names=["signature", "key"]
                )

    return docs.select("text").mapInArrow(sign, "signature long, key long")


def linked(left: np.ndarray, left_bounds: np.ndarray, right: np.ndarray, right_bounds: np.ndarray, least: tuple[int, int]) -> np.ndarray:
    """Which sets of one block (rows) are similar enough to which of another (columns)."""
    common = np.intersect1d(left, right)
    rows, columns = len(left_bounds) - 1, len(right_bounds) - 1
    shared = np.zeros((rows, columns), np.float32)

    def places(elements: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(common, elements), max(len(common) - 1, 0))
        known = common[at] == elements if len(common) else np.zeros(len(elements), bool)
        order = np.argsort(at[known], kind="stable")
        return at[known][order], np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[known][order]

    (left_at, left_row), (right_at, right_row) = places(left, left_bounds), places(right, right_bounds)
    for start in range(0, len(common), _STEP):
        parts = []
        for at, row, count in ((left_at, left_row, rows), (right_at, right_row, columns)):
            a, b = np.searchsorted(at, [start, start + _STEP])
            part = np.zeros((count, _STEP), np.float32)
            part[row[a:b], at[a:b] - start] = 1
            parts.append(part)
        shared += parts[0] @ parts[1].T
    shared = shared.astype(np.int64)
    union = np.diff(left_bounds)[:, None] + np.diff(right_bounds)[None] - shared
    return (shared * least[1] >= union * least[0]) & (shared > 0)


def spanning_links(keys: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between keys that connect what a symmetric matrix of links connects, one for each key at most."""
    label = np.arange(len(keys))
    links = links | np.eye(len(keys), dtype=bool)
    while True:
        lower = np.where(links, label[None], len(keys)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    moved = label != np.arange(len(keys))
    return keys[moved], keys[label[moved]]


def compare_blocks(members: DataFrame, words: int, least: tuple[int, int]) -> DataFrame:
    """Links (a, b) within each pair of blocks; ``members`` has pair, side, key and text."""

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("side")
        sets = [shingle_sets(t, words) for t in text_slices(group["text"].combine_chunks())]
        sizes = np.concatenate([np.diff(b) for _, b in sets])
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        elements = np.concatenate([e for e, _ in sets])
        cut = int((group["side"].to_numpy() == 0).sum())
        links = np.zeros((len(sizes), len(sizes)), bool)
        if cut == len(sizes):
            links[:] = linked(elements, bounds, elements, bounds, least)
        else:
            at = bounds[cut]
            links[:cut, cut:] = linked(elements[:at], bounds[: cut + 1], elements[at:], bounds[cut:] - at, least)
            links[cut:, :cut] = links[:cut, cut:].T
        a, b = spanning_links(group["key"].to_numpy(), links)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return members.groupBy("pair").applyInArrow(compare, "a long, b long")


def block_pairs(members: DataFrame, least: tuple[int, int]) -> DataFrame:
    """The pairs of blocks that each member of a cluster takes part in.

    ``members`` has cluster, key and size. Returned are key, pair and side.
    """
    weight = F.greatest("size", F.lit(BLOCK_SHINGLES // BLOCK_DOCS))
    by_size = Window.partitionBy("cluster").orderBy("size", "key").rowsBetween(Window.unboundedPreceding, 0)
    placed = members.withColumn("block", F.floor((F.sum(weight).over(by_size) - weight) / BLOCK_SHINGLES))
    placed = stored(placed, "blocks")
    blocks = placed.groupBy("cluster", "block").agg(F.min("size").alias("low"), F.max("size").alias("high"))
    other = blocks.select("cluster", F.col("block").alias("later"), F.col("low").alias("later_low"))
    meet = blocks.join(other, "cluster").where((F.col("later") >= F.col("block")) & (F.col("later_low") * least[0] <= F.col("high") * least[1]))
    pairs = meet.select("cluster", "block", "later", F.xxhash64("cluster", "block", "later").alias("pair"))
    sides = pairs.select("cluster", "block", "pair", F.lit(0).alias("side")).union(
        pairs.where("later > block").select("cluster", F.col("later").alias("block"), "pair", F.lit(1).alias("side"))
    )
    return placed.join(sides, ["cluster", "block"]).select("key", "pair", "side")


def near_duplicate_groups(docs: DataFrame, words: int = 5, least: tuple[int, int] = (80, 100)) -> DataFrame:
    """The group of near-duplicates of every document: doc_id, n_shingles and component_id.

    ``docs`` has doc_id and text. Two documents are linked if the sets of
    their ``words``-word shingles (A-Z read as a-z) share at least ``least[0]``
    of every ``least[1]`` elements of their union; component_id is the smallest
    doc_id reachable over links. A shorter text is one shingle. A text without
    words has no shingles and is linked with nothing. Rows with equal doc_id
    stay separate rows; a null doc_id is never a component_id unless a group
    has no other.
    """

    @F.arrow_udf("struct<n_shingles:bigint,key:bigint>")
    def profile(column: pa.Array) -> pa.Array:
        sizes, keys = set_keys(column, words)
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(keys)], names=["n_shingles", "key"])

    found = docs.select("doc_id", profile.asNondeterministic()("text").alias("set"))
    profiles = stored(found.select("doc_id", "set.*"), "set-profiles")
    telling = telling_signatures(signature_rows(docs, words, least), band_edges(_LARGEST, least), least)
    shared = telling.withColumn("leader", F.min("key").over(Window.partitionBy("signature"))).where("leader != key")
    clusters = connected_components(shared.select("key", "leader"))

    sets = profiles.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"))
    members = sets.join(clusters.withColumnsRenamed({"node": "key", "component": "cluster"}), "key")
    chosen = stored(members, "members")
    pairs = block_pairs(chosen.select("cluster", "key", "size"), least)
    sent = stored(pairs.join(chosen.select("key", "doc_id"), "key"), "comparisons")
    texts = join_small(docs.select("doc_id", "text"), sent, ["doc_id"], "inner").select("pair", "side", "key", "text")
    groups = connected_components(compare_blocks(texts, words, least))

    grouped = profiles.join(groups.withColumnRenamed("node", "key"), "key", "left")
    whole = F.coalesce("component", "key")
    named = grouped.withColumn("component", whole).where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.withColumnRenamed("component", "c")
    out = grouped.withColumn("component", whole).join(named, (F.col("component") == F.col("c")) & (F.col("n_shingles") > 0), "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, words: int = 5, least: tuple[int, int] = (80, 100)) -> DataFrame:
    """Keep one document of each group of near-duplicates, with the columns it came with.

    Rows are told apart by their place, so repeated rows and repeated or null
    doc_ids are handled like any others. Documents without words all stay.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("__row"), F.struct("*").alias("__doc")), "rows")
    groups = near_duplicate_groups(rows.select(F.col("__row").alias("doc_id"), "__doc.text"), words, least)
    copies = stored(groups.where("doc_id != component_id").select(F.col("doc_id").alias("__row")), "copies")
    return join_small(rows, copies, ["__row"], "left_anti").select("__doc.*")
