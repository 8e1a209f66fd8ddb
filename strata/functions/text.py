"""Text normalisation.

The warehouse compares business keys the way its source database did: equal
when they differ only in letter case or trailing spaces.  ``text_key`` is the
canonical form used for join, grouping and duplicate keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def text_key(col: str | Column) -> Column:
    """Upper-cased text without trailing spaces; NULL stays NULL."""
    return F.upper(F.rtrim(_c(col)))


def strip_spaces(col: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and CR stay)."""
    return F.trim(_c(col))


def is_blank(col: str | Column) -> Column:
    """True for an empty or all-space string, NULL for NULL."""
    return F.trim(_c(col)) == F.lit("")
