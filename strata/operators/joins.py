"""Join operators.

All warehouse joins are left outer equi-joins: NULL keys never match and a
key that matches several right-side rows yields one row per match.  A side
is broadcast only after a count proves it small; otherwise both sides are
shuffled, and adaptive execution splits partitions that a hot key fills.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Bounded size proof: scans at most ``max_rows + 1`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def left_lookup(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
                right_cols: Sequence[str], max_broadcast_rows: int, right_rows: int | None = None,
                also: Column | None = None, also_reads: Sequence[str] = ()) -> DataFrame:
    """Left join ``right_cols`` of ``right`` onto ``left`` by key expressions.

    ``right_rows``, when the caller already counted ``right``, replaces the
    bounded count.  ``also`` adds a non-equi condition (a range of dates, say)
    on columns of ``right`` that ``also_reads`` names.
    """
    lk, rk = "__lk", "__rk"
    extra = [c for c in also_reads if c not in right_cols]
    r = right.select(right_key.alias(rk), *right_cols, *extra)
    small = has_at_most(r, max_broadcast_rows) if right_rows is None else right_rows <= max_broadcast_rows
    match = F.col(lk) == F.col(rk)
    joined = left.withColumn(lk, left_key).join(
        F.broadcast(r) if small else r, match if also is None else match & also, "left")
    return joined.drop(lk, rk, *extra)


def enrich(master: DataFrame, master_key: Column, sources: Sequence[tuple[DataFrame, Column, Sequence[str]]],
           max_broadcast_rows: int) -> DataFrame:
    """Add columns from several sources to a master table, each by a left
    join on a key expression: every matching source row yields a row, an
    unmatched master row keeps one row with NULL source columns."""
    out = master
    for df, key, cols in sources:
        out = left_lookup(out, df, master_key, key, cols, max_broadcast_rows)
    return out
