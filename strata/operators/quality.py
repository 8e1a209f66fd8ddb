"""Data-quality rule kinds.

A row rule is a predicate that is TRUE for a violating row (a NULL predicate
is not a violation), so many row rules over one table can be counted in a
single aggregation with ``count_if``.  A set rule needs grouping (duplicates,
distinct values) and returns its own DataFrame of violations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import calendar_year_age, is_valid_int_date
from strata.functions.text import text_key


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Row rules -------------------------------------------------------------------

def untrimmed(col: str) -> Column:
    """Leading or trailing spaces; NULL is not a violation."""
    return _c(col) != F.trim(_c(col))


def below_or_missing(col: str, low: int = 0) -> Column:
    return (_c(col) < low) | _c(col).isNull()


def out_of_order(first: str, *later: str) -> Column:
    """``first`` comes after any of ``later`` (comparisons with NULL pass)."""
    cond = None
    for c in later:
        p = _c(first) > _c(c)
        cond = p if cond is None else cond | p
    # OR with a NULL operand stays NULL unless another operand is TRUE.
    return F.coalesce(cond, F.lit(False))


def invalid_int_date(col: str, low: int = 19000101, high: int = 20500101) -> Column:
    return ~is_valid_int_date(col, low, high)


def any_null(cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        p = _c(c).isNull()
        cond = p if cond is None else cond | p
    return cond


def above_limits(limits: Mapping[str, int]) -> Column:
    cond = None
    for c, limit in limits.items():
        p = F.coalesce(_c(c) > limit, F.lit(False))
        cond = p if cond is None else cond | p
    return cond


def not_accepted(col: str, values: Sequence[str]) -> Column:
    """Outside the accepted values (binary comparison); NULL is a violation."""
    return _c(col).isNull() | ~_c(col).isin(*values)


def older_than(col: str, years: int, as_of: dt.date) -> Column:
    return _c(col).isNotNull() & (calendar_year_age(col, as_of) > years)


def blank(col: str, allow_null: bool = True) -> Column:
    p = F.trim(_c(col)) == F.lit("")
    return p if allow_null else (_c(col).isNull() | p)


def outside_dates(col: str, low: dt.date, high: dt.date) -> Column:
    return (_c(col) < F.lit(low)) | (_c(col) > F.lit(high))


def contains_text(col: str, text: str) -> Column:
    return _c(col).contains(text)


def violations(df: DataFrame, predicate: Column, columns: Sequence[str | Column]) -> DataFrame:
    return df.where(predicate).select(*columns)


# Set rules -------------------------------------------------------------------

def repeated_or_null_key(df: DataFrame, key: str, count_name: str = "duplicate_count") -> DataFrame:
    """Key values that repeat, plus the NULL group whatever its size."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
            .where((F.col(count_name) > 1) | F.col(key).isNull()))


def repeated_text_keys(df: DataFrame, keys: Sequence[str], count_name: str) -> DataFrame:
    """Groups of more than one row by text keys compared ignoring case and
    trailing spaces, each key shown in that canonical form."""
    return (df.groupBy(*[text_key(k).alias(k) for k in keys])
            .agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def profile(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column (binary comparison)."""
    return df.select(col).distinct()
