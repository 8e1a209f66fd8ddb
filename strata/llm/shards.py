"""A uniform shuffle of all rows into shards of exact sizes.

How many rows each input partition sends to each shard is drawn first, from
the multivariate hypergeometric distribution, so that the counts are those of
a uniform shuffle of all rows and every shard gets its exact size. Each
partition then permutes its rows and deals them out by these counts, and each
shard permutes what it receives. Only the counts meet on the driver.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.frames import join_small, stored

#: Rows that are sorted together inside a shard, on average.
BLOCK_ROWS = 20_000
#: numpy draws hypergeometric numbers only from fewer rows than this.
LARGEST_DRAW = 10**9


def hypergeometric(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` rows are good ones, for any numbers of rows.

    The probabilities follow from their ratios, upwards and downwards from the
    likeliest number. What lies over 12 standard deviations away is left out:
    it is less likely than a double can tell from nothing.
    """
    low, high = max(0, taken - bad), min(good, taken)
    likeliest = min(max((taken + 1) * (good + 1) // (good + bad + 2), low), high)
    share = good / max(1, good + bad)
    reach = int(12 * (taken * share * (1 - share)) ** 0.5) + 40
    low, high = max(low, likeliest - reach), min(high, likeliest + reach)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) / (k + 1)) + np.log((taken - k) / (bad - taken + k + 1))
    chances = np.concatenate([[0.0], np.cumsum(steps)])
    sums = np.cumsum(np.exp(chances - chances.max()))
    return low + int(np.searchsorted(sums, rng.random() * sums[-1], side="right"))


def deal(rng: np.random.Generator, room: np.ndarray, rows: int) -> np.ndarray:
    """How many of ``rows`` rows each shard gets, if the places left in all shards are equally likely."""
    left = int(room.sum())
    if left < LARGEST_DRAW:
        return rng.multivariate_hypergeometric(room, rows, method="marginals")
    dealt = np.zeros(len(room), np.int64)
    for i, places in enumerate(room.tolist()):
        left -= places
        dealt[i] = hypergeometric(rng, places, left, rows)
        rows -= int(dealt[i])
    return dealt


def communication_matrix(partition_rows: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Rows from each partition (first axis) to each shard (second axis).

    The shards' sizes differ by one at most.
    """
    rng = np.random.default_rng(seed)
    total = int(partition_rows.sum())
    room = np.full(shards, total // shards, np.int64)
    room[: total % shards] += 1
    counts = np.zeros((len(partition_rows), shards), np.int64)
    for i, rows in enumerate(partition_rows):
        counts[i] = deal(rng, room, int(rows))
        room -= counts[i]
    return counts


@lru_cache(maxsize=4)
def _dealt(counts: tuple[int, ...], seed: int, partition: int) -> np.ndarray:
    """The shard of each row of a partition, by the row's position."""
    return np.random.default_rng([seed, partition]).permutation(np.repeat(np.arange(len(counts)), counts))


def shuffle_into_shards(table: DataFrame, shards: int = 8, seed: int = 11) -> DataFrame:
    """All rows of a table with their ``shard`` (from 0) and ``slot`` in it (gapless from 0).

    The two columns replace any of the same names. Shard sizes differ by one
    at most. Any rows are allowed: equal ones are placed independently, and
    nulls and very long values play no part. With fewer rows than shards, some
    shards stay empty. The input is written to the shared folder first, so that
    a lost executor can't change what a partition holds.
    """
    others = [c for c in table.columns if c not in ("shard", "slot")]
    rows = stored(table.select(*others, F.monotonically_increasing_id().alias("__row")), "shard-input")
    partition = F.shiftright("__row", 33)
    found = rows.groupBy(partition.alias("partition")).count().orderBy("partition").collect()
    numbers = np.array([r["partition"] for r in found], np.int64)
    matrix = communication_matrix(np.array([r["count"] for r in found], np.int64), shards, seed)

    @F.arrow_udf("int")
    def shard_of(ids: pa.Array) -> pa.Array:
        ids = ids.to_numpy(zero_copy_only=False)
        out = np.zeros(len(ids), np.int32)
        for number in np.unique(ids >> 33).tolist():
            here = ids >> 33 == number
            counts = matrix[np.searchsorted(numbers, number)]
            out[here] = _dealt(tuple(counts.tolist()), seed, number)[ids[here] & (2**33 - 1)]
        return pa.array(out)

    blocks = -(-int(matrix.sum()) // (shards * BLOCK_ROWS)) or 1
    lot = F.xxhash64(F.lit(seed), "__row")
    placed = rows.withColumns({"shard": shard_of("__row"), "__block": F.pmod(lot, F.lit(blocks))})
    before = Window.partitionBy("shard").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("shard", "__block").agg(F.count("*").alias("rows"))
    starts = sizes.select("shard", "__block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("__start"))
    position = F.row_number().over(Window.partitionBy("shard", "__block").orderBy(lot, "__row"))
    ranked = placed.withColumn("__position", position)
    slots = join_small(ranked, stored(starts, "shard-starts"), ["shard", "__block"])
    return slots.select(*others, "shard", (F.col("__start") + F.col("__position") - 1).alias("slot"))
