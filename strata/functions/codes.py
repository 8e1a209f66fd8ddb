"""Code tables that turn source codes into readable labels.

Codes are matched after removing surrounding spaces and upper-casing; any
other value, including NULL and the empty string, becomes ``UNKNOWN``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "n/a"

# CRM marital status codes.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
# CRM gender codes (single letters only; full words are not codes here).
CRM_GENDER = {"F": "Female", "M": "Male"}
# CRM product line codes.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# ERP gender text: letters or full words.
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# ERP country codes that map to a country name; other names pass through.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decode(col: str | Column, mapping: dict[str, str], default: str = UNKNOWN) -> Column:
    """Map ``upper(trim(col))`` through ``mapping``; anything else -> default."""
    code = F.upper(F.trim(_c(col)))
    expr = None
    for source, label in mapping.items():
        expr = (F.when(code == F.lit(source), F.lit(label)) if expr is None
                else expr.when(code == F.lit(source), F.lit(label)))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def normalize_country(col: str | Column, aliases: dict[str, str] = COUNTRY_ALIASES,
                      blank: str = UNKNOWN) -> Column:
    """Country text: known codes (any case) to names, blank or NULL to ``blank``,
    every other value passes through with surrounding spaces removed."""
    trimmed = F.trim(_c(col))
    code = F.upper(trimmed)
    expr = F.when(trimmed.isNull() | (trimmed == F.lit("")), F.lit(blank))
    for source, label in aliases.items():
        expr = expr.when(code == F.lit(source), F.lit(label))
    return expr.otherwise(trimmed)
