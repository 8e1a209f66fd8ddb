"""Near-duplicate vectors, found in a graph that is built shard by shard.

Equal vectors are taken as one. A bounded sample of them serves as centres.

* Dense clumps: if all vectors near a centre lie within half the largest angle
  of a link, any two of them are linked. If there is also a wide empty ring
  around them, they are linked with nothing else. Such a clump needs no
  comparisons, whatever its size.
* All others go to the shards of their nearest centres, so shards overlap. Each
  shard gets a robust-pruned graph. A vector's neighbours in all its shards are
  united, and each vector looks for its links in its nearest centre's shard.

A shard that is too large for a task is cut into parts, and its vectors look
for links in all of them. A bounded sample of vectors is compared with all
others; if the search found too few of its links, everything is done again with
more overlap.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components, roots_of_links
from strata.llm.frames import join_small, stored
from strata.llm.vector_graph import build_graph, neighbour_table, range_search

#: Vectors for each centre, and most centres. Their vectors are sent to every task.
PER_CENTRE, MOST_CENTRES = 1_000, 4_096
#: Vectors in one part of a shard.
SHARD_VECTORS = 4_096
#: Vectors whose links are counted by comparing them with all others, and the share of these links that must be found.
AUDITED, LEAST_RECALL = 256, 0.98
#: Shards that each vector belongs to, in the first and in later attempts.
OVERLAPS = (2, 4, 8)

Centres = dict[int, tuple[np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: it is not null, empty or zero, and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # Scaled first, so that squares of very large or small numbers stay in range.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("rd,rd->r", rows, rows))[:, None]


def sampled(nodes: DataFrame, count: int, order: Column) -> tuple[np.ndarray, Centres]:
    """The keys of ``count`` sampled nodes, and for each group the numbers and vectors of those in it."""
    chosen = nodes.orderBy(order).limit(count).select("key", "group", "vector").toArrow().combine_chunks()
    groups, vectors = chosen["group"].to_numpy(), chosen["vector"]
    own = {int(g): np.flatnonzero(groups == g) for g in np.unique(groups)}
    return chosen["key"].to_numpy(), {g: (rows, unit_rows(vectors.take(pa.array(rows)).combine_chunks())) for g, rows in own.items()}


def _likeness(batch: pa.RecordBatch, centres: Centres) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each group of a batch that has centres: its rows, the centres' numbers, and their cosines."""
    groups = batch["group"].to_numpy()
    for group in np.unique(groups):
        if int(group) in centres:
            numbers, points = centres[int(group)]
            rows = np.flatnonzero(groups == group)
            yield rows, numbers, unit_rows(batch["vector"].take(pa.array(rows))) @ points.T


def lone_clumps(nodes: DataFrame, centres: Centres, least: float) -> set[int]:
    """Centres whose near vectors are all linked with each other and with nothing else."""
    inner, outer = math.cos(math.acos(least) / 2) + 1e-9, math.cos(1.5 * math.acos(least)) - 1e-9

    def ringed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hit: set[int] = set()
        for batch in batches:
            for _, numbers, likeness in _likeness(batch, centres):
                hit.update(numbers[((likeness < inner) & (likeness >= outer)).any(axis=0)].tolist())
        yield pa.RecordBatch.from_arrays([pa.array(sorted(hit), pa.int32())], names=["centre"])

    busy = {r.centre for r in nodes.select("group", "vector").mapInArrow(ringed, "centre int").distinct().collect()}
    return {int(i) for numbers, _ in centres.values() for i in numbers} - busy


def placed(nodes: DataFrame, centres: Centres, clumps: set[int], least: float, overlap: int) -> DataFrame:
    """Add to each node its clump, or the numbers of its nearest centres; both are null or empty where there is none."""
    inner = math.cos(math.acos(least) / 2) + 1e-9

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clump = np.full(len(batch), -1)
            nearest = np.full((len(batch), overlap), -1)
            for rows, numbers, likeness in _likeness(batch, centres):
                lone = (likeness >= inner) & np.isin(numbers, list(clumps))
                clump[rows] = np.where(lone.any(axis=1), numbers[lone.argmax(axis=1)], -1)
                order = np.argsort(-likeness, axis=1, kind="stable")[:, :overlap]
                nearest[rows, : order.shape[1]] = numbers[order]
            offsets = pa.array(np.arange(len(batch) + 1) * overlap, pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(nearest.ravel(), pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(clump, pa.int32()), lists], names=["key", "clump", "centres"])

    return nodes.select("key", "group", "vector").mapInArrow(place, "key long, clump int, centres array<int>")


def shard_graphs(members: DataFrame) -> DataFrame:
    """The united neighbours of every node: key and neighbours. ``members`` has shard, part, key and vector."""

    def build(shard: pa.Table) -> pa.Table:
        keys = shard["key"].to_numpy()
        source, target = build_graph(unit_rows(shard["vector"].combine_chunks()))
        offsets = np.searchsorted(source, np.arange(len(keys) + 1))
        return pa.table({"key": keys, "near": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[target]))})

    lists = members.select("shard", "part", "key", "vector").groupBy("shard", "part").applyInArrow(build, "key long, near array<long>")
    return lists.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))


def shard_links(members: DataFrame, least: float) -> DataFrame:
    """Links of the nodes that ask in each part of a shard: key, links, and a node that it is connected with.

    ``members`` has shard, part, key, vector, copies, near, asks and indexed.
    """

    def search(shard: pa.Table) -> pa.Table:
        keys, copies = shard["key"].to_numpy(), shard["copies"].to_numpy()
        vectors = unit_rows(shard["vector"].combine_chunks())
        indexed, asks = (np.flatnonzero(shard[c].to_numpy()) for c in ("indexed", "asks"))
        if not len(indexed) or not len(asks):
            return pa.table({"key": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        near = shard["near"].combine_chunks().take(pa.array(indexed))
        source = np.repeat(np.arange(len(indexed)), np.diff(near.offsets.to_numpy()))
        order = np.argsort(keys[indexed])
        wanted = near.flatten().to_numpy()
        at = np.minimum(np.searchsorted(keys[indexed][order], wanted), len(indexed) - 1)
        here = keys[indexed][order][at] == wanted
        table = neighbour_table(vectors[indexed], source[here], order[at][here])
        row, found = range_search(vectors[indexed], table, vectors[asks], least)
        row, found = asks[row], indexed[found]
        row, found = row[row != found], found[row != found]
        links = np.bincount(row, weights=copies[found], minlength=len(keys)).astype(np.int64)
        roots = roots_of_links(len(keys), row, found)
        told = np.flatnonzero((links > 0) | (roots != np.arange(len(keys))))
        return pa.table({"key": keys[told], "links": links[told], "root": keys[roots[told]]})

    return members.groupBy("shard", "part").applyInArrow(search, "key long, links long, root long")


def counted_links(nodes: DataFrame, asked: Centres, keys: np.ndarray, least: float) -> int:
    """How many links some sampled nodes have, by comparing them with all nodes."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            copies, own = batch["copies"].to_numpy(), batch["key"].to_numpy()
            for rows, numbers, likeness in _likeness(batch, asked):
                others = own[rows][:, None] != keys[numbers][None]
                total += int((((likeness >= least) & others) * copies[rows][:, None]).sum())
        yield pa.RecordBatch.from_arrays([pa.array([total])], names=["links"])

    return nodes.select("group", "vector", "copies", "key").mapInArrow(compare, "links long").agg(F.sum("links")).first()[0] or 0


def node_links(nodes: DataFrame, least: float, overlap: int) -> tuple[DataFrame, DataFrame]:
    """Links of nodes, as (key, links, root) rows of which a node may have several, and the clumps, as (key, clump)."""
    _, centres = sampled(nodes, min(MOST_CENTRES, nodes.count() // PER_CENTRE), F.col("key"))
    clumps = lone_clumps(nodes, centres, least) if centres else set()
    places = stored(placed(nodes, centres, clumps, least, overlap), "vector-places")
    shards = places.where("clump < 0").select("key", F.posexplode(F.array_distinct("centres")).alias("rank", "centre"))
    shards = shards.where("centre >= 0 OR rank = 0").join(nodes, "key")
    shards = shards.withColumn("shard", F.xxhash64("group", "centre"))
    sizes = shards.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / SHARD_VECTORS).cast("int").alias("parts"))
    shards = join_small(shards, stored(sizes, "shard-sizes"), ["shard"])
    members = shards.select("shard", "parts", "rank", "key", "vector", "copies", F.pmod(F.xxhash64("key"), "parts").cast("int").alias("part"))
    near = stored(shard_graphs(members), "vector-graph")
    # A node asks in all parts of its nearest centre's shard, and is found in one part of each of its shards.
    visits = F.when(F.col("rank") == 0, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    visits = members.withColumn("own", F.col("part")).withColumn("part", F.explode(visits))
    visits = visits.withColumn("asks", F.col("rank") == 0).withColumn("indexed", F.col("part") == F.col("own"))
    links = shard_links(visits.join(near, "key").drop("parts", "rank", "own"), least)
    return stored(links, "vector-links"), places.where("clump >= 0").select("key", "clump")


def near_vector_groups(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """The links and the group of every vector: vec_id, n_links and component_id.

    ``vectors`` has vec_id, embedding and label. Two vectors are linked if
    their labels are equal, they are equally long and their cosine, in double
    precision, is at least ``least``; component_id is the smallest vec_id
    reachable over links. A vector whose label is null, or that is null,
    empty, zero or not finite, is linked with nothing. Repeated rows are
    linked like any equal vectors. An empty table gives an empty table.
    """
    node = F.when(F.col("label").isNotNull() & usable(F.col("embedding")), F.xxhash64("label", "embedding"))
    rows = stored(vectors.select("vec_id", "label", "embedding", node.alias("key")), "vectors")
    whole = rows.where("key IS NOT NULL").groupBy("key").agg(
        F.first(F.xxhash64("label", F.size("embedding"))).alias("group"), F.first("embedding").alias("vector"),
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"),
    )
    nodes = stored(whole, "vector-nodes")

    keys, asked = sampled(nodes, AUDITED, F.xxhash64("key"))
    true_links = counted_links(nodes, asked, keys, least)
    for overlap in OVERLAPS:
        links, clumps = node_links(nodes, least, overlap)
        sizes = clumps.join(nodes, "key").groupBy("clump").agg(F.sum("copies").alias("size"), F.min("key").alias("root"))
        clumped = clumps.join(F.broadcast(sizes), "clump").join(nodes.select("key", "copies"), "key")
        all_links = links.unionByName(clumped.select("key", (F.col("size") - F.col("copies")).alias("links"), "root"))
        found = stored(all_links.groupBy("key").agg(F.sum("links").alias("links"), F.array_distinct(F.collect_list("root")).alias("roots")), "found-links")
        audited = found.where(F.col("key").isin(keys.tolist())).agg(F.sum("links")).first()[0] or 0
        if audited >= LEAST_RECALL * true_links:
            break

    groups = connected_components(found.select("key", F.explode("roots").alias("root"))).withColumnRenamed("node", "key")
    joined = nodes.select("key", "copies", "first_id").join(found.select("key", "links"), "key", "left").join(groups, "key", "left")
    joined = stored(joined.withColumn("component", F.coalesce("component", "key")), "vector-groups")
    named = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    joined = joined.join(named, "component").select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    out = rows.select("vec_id", "key").join(joined, "key", "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
