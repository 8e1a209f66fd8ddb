"""Window operators: newest row per key, version end dates, gap-free keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order_by``.

    Written as ``row_number() == 1`` so Spark plans a WindowGroupLimit on both
    sides of the shuffle: each map task forwards at most one row per key, so a
    key holding many rows does not flood one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    rn = "__rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def next_start_minus_one_day(keys: Sequence[str | Column], start: str,
                             order_by: Sequence[Column]) -> Column:
    """End date of a version: the next version's start date minus one day,
    NULL for the last version of its key."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return F.date_sub(F.lead(F.col(start)).over(w).cast("date"), 1)


def close_versions(df: DataFrame, keys: Sequence[str | Column], start: str, end: str,
                   order_by: Sequence[Column]) -> DataFrame:
    """Rebuild type 2 end dates from the start dates; the stored end is ignored."""
    return df.withColumn(end, next_start_minus_one_day(keys, start, order_by))


def previous_value(value: str | Column, keys: Sequence[str | Column], order_by: Sequence[Column]) -> Column:
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return F.lag(F.col(value) if isinstance(value, str) else value).over(w)


def materialise(df: DataFrame) -> DataFrame:
    """Cut the lineage of a DataFrame that several jobs read.

    Uses the cluster's shared checkpoint folder when the session names one;
    otherwise keeps the rows in executor memory and disk.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def number_rows(df: DataFrame, order_cols: Sequence[str], name: str) -> tuple[DataFrame, int]:
    """Number rows 1..N without gaps in ascending order of ``order_cols``
    (NULLs first), equal to ``row_number() OVER (ORDER BY ...)``.

    A global window would move every row to one partition.  Instead the rows
    are sorted by range once and kept with their partition and place in it; a
    row's number is its place plus the rows of the partitions before.  Only
    one count per partition reaches the driver.  Rows that tie on every
    ordering column get consecutive keys.  Returns the numbered rows and their
    count.
    """
    place, part = "__place", "__part"
    in_order = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    # The id holds the partition in its upper 31 bits and the row's place in the lower 33.
    base = materialise(in_order.withColumn(place, F.monotonically_increasing_id()))
    parts = base.withColumn(part, F.shiftright(place, 33))
    counts = sorted(parts.groupBy(part).count().collect())
    before = [0, *accumulate(n for _, n in counts)]
    starts = df.sparkSession.createDataFrame(
        [(p, start) for (p, _), start in zip(counts, before)], f"{part} long, __before long")
    number = F.col("__before") + F.col(place).bitwiseAND(F.lit(2**33 - 1)) + 1
    numbered = parts.join(F.broadcast(starts), part).withColumn(name, number)
    return numbered.drop(place, part, "__before"), before[-1]
