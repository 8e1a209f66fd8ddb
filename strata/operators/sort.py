"""Report ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending sort with NULLs first (a range-partitioned global sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
