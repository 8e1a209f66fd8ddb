"""Projection, filtering and cleansing operators (narrow: no shuffle)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.codes import UNKNOWN, decode, normalize_country
from strata.functions.dates import int_to_date
from strata.functions.money import derived_price, repaired_amount
from strata.functions.text import strip_spaces


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond) if cond is not None else df


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: strip_spaces(c) for c in cols})


def decode_codes(df: DataFrame, col: str, mapping: Mapping[str, str],
                 default: str = UNKNOWN) -> DataFrame:
    return df.withColumn(col, decode(col, dict(mapping), default))


def normalize_values(df: DataFrame, col: str, aliases: Mapping[str, str],
                     blank: str = UNKNOWN) -> DataFrame:
    return df.withColumn(col, normalize_country(col, dict(aliases), blank))


def split_key(df: DataFrame, col: str, prefix_col: str, rest_col: str,
              prefix_len: int = 5, rest_from: int = 7) -> DataFrame:
    """Characters 1..prefix_len (with '-' -> '_') and characters rest_from..end."""
    c = F.col(col)
    return df.withColumns({
        prefix_col: F.translate(F.substring(c, 1, prefix_len), "-", "_"),
        rest_col: F.substring(c, rest_from, 1 << 30),
    })


def strip_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Remove one leading ``prefix`` (any letter case)."""
    c = F.col(col)
    return df.withColumn(col, F.when(F.upper(F.substring(c, 1, len(prefix))) == prefix.upper(),
                                     F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c))


def remove_chars(df: DataFrame, col: str, chars: str) -> DataFrame:
    return df.withColumn(col, F.translate(F.col(col), chars, ""))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def parse_int_dates(df: DataFrame, cols: Iterable[str], strict: bool = False) -> DataFrame:
    return df.withColumns({c: int_to_date(c, strict) for c in cols})


def truncate_to_date(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("date") for c in cols})


def null_outside_range(df: DataFrame, col: str, low: dt.date, high: dt.date) -> DataFrame:
    """Values outside [low, high] become NULL; both bounds are valid."""
    c = F.col(col)
    return df.withColumn(col, F.when(c.between(F.lit(low), F.lit(high)), c))


def repair_sales(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Repair amount and price together, both from the original row."""
    return df.withColumns({
        amount: repaired_amount(amount, quantity, price),
        price: derived_price(amount, quantity, price),
    })


def prefer_source(primary: str | Column, fallback: str | Column,
                  unknown: str = UNKNOWN) -> Column:
    """The primary value unless it is unknown or NULL, then the fallback, then unknown."""
    p = F.col(primary) if isinstance(primary, str) else primary
    f = F.col(fallback) if isinstance(fallback, str) else fallback
    return F.coalesce(F.nullif(p, F.lit(unknown)), f, F.lit(unknown))


def current_rows(df: DataFrame, end_col: str) -> DataFrame:
    """Open-ended versions only."""
    return df.where(F.col(end_col).isNull())


def stamp_load_time(df: DataFrame, load_ts: dt.datetime, col: str = "dwh_create_date") -> DataFrame:
    """Stamp every row with the load time (a wall-clock value: the text form
    keeps it independent of the session and process time zones)."""
    return df.withColumn(col, F.lit(load_ts.isoformat(sep=" ")).cast("timestamp_ntz"))
