"""What the raw feeds hold: a profile of every column, and texts that are too long.

Each table is scanned once.  Its columns become rows of (column, value), and
equal values are counted first, so that distinct counts are exact and a value
that fills a column is one row for each task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import strip_spaces
from strata.sources.feeds import FEED_SCHEMAS

#: Characters that a text column of the warehouse holds.
TEXT_LENGTH = 50


def counted_values(table: DataFrame) -> DataFrame:
    """Each distinct value of each column: column_name, is_text, number, text and n.

    ``text`` is the value as text, written so that dates sort by it; numbers
    are in ``number`` too.  Both are NULL for a NULL value."""
    values = []
    for field in table.schema.fields:
        column = F.col(field.name)
        number = column.cast("decimal(38,0)") if isinstance(field.dataType, T.IntegralType) else F.lit(None).cast("decimal(38,0)")
        text = F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS") if isinstance(field.dataType, T.TimestampNTZType) else column.cast("string")
        values.append(F.struct(F.lit(field.name).alias("column_name"), F.lit(isinstance(field.dataType, T.StringType)).alias("is_text"),
                               number.alias("number"), text.alias("text")))
    rows = table.select(F.inline(F.array(*values)))
    return rows.groupBy("column_name", "is_text", "number", "text").agg(F.count(F.lit(1)).alias("n"))


def profile_table(table: DataFrame) -> DataFrame:
    """One row per column: rows, NULLs, blank texts, distinct values, least and greatest value, longest text."""
    kinds = dict(table.dtypes)
    value = F.when(F.col("text").isNotNull(), F.struct("number", "text"))
    blank = F.when(F.col("is_text") & (strip_spaces("text") == ""), F.col("n"))
    found = counted_values(table).groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("text").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum(blank), F.lit(0)).alias("blank_count"), F.count("text").alias("distinct_count"),
        F.min(value).alias("least"), F.max(value).alias("greatest"), F.max(F.when(F.col("is_text"), F.char_length("text"))).alias("max_length"))
    timed = F.col("column_name").isin([name for name, kind in kinds.items() if kind == "timestamp_ntz"])
    shown = [F.when(timed, F.substring(F.col(c).text, 1, 19)).otherwise(F.col(c).text).alias(name)
             for c, name in (("least", "min_value"), ("greatest", "max_value"))]
    return found.select("column_name", "row_count", "null_count", "blank_count", "distinct_count", *shown, "max_length")


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """The profiles of several tables.  A table without rows has rows of zeros and NULLs."""
    parts = []
    for name, table in tables.items():
        columns = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column_name string")
        profile = columns.join(profile_table(table), "column_name", "left").fillna(0, ["row_count", "null_count", "blank_count", "distinct_count"])
        parts.append(profile.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def long_texts(tables: dict[str, DataFrame], longest: int = TEXT_LENGTH) -> DataFrame:
    """Every distinct text of more than ``longest`` characters in a column, and how many rows have it."""
    parts = []
    for name, table in tables.items():
        texts = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c, kind in table.dtypes if kind == "string"]
        long = table.select(F.inline(F.array(*texts))).where(F.char_length("value") > longest)
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counts.select(F.lit(name).alias("table_name"), "column_name", "value", F.char_length("value").alias("n_characters"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB dialect) over the raw feeds: one query per column.
def _column_sql(table: str, field: T.StructField) -> str:
    text = isinstance(field.dataType, T.StringType)
    column = f"date_trunc('second', {field.name})" if isinstance(field.dataType, T.TimestampNTZType) else field.name
    return (f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count, "
            f"count(*) - count({field.name}) AS null_count, "
            + (f"count(*) FILTER (WHERE trim({field.name}, ' ') = '') AS blank_count, " if text else "0 AS blank_count, ")
            + f"count(DISTINCT {field.name}) AS distinct_count, CAST(min({column}) AS VARCHAR) AS min_value, "
            f"CAST(max({column}) AS VARCHAR) AS max_value, " + (f"max(length({field.name}))" if text else "NULL") + f" AS max_length FROM {table}")


PROFILE_BRONZE_COLUMNS_SQL = "\nUNION ALL ".join(_column_sql(t, f) for t, schema in FEED_SCHEMAS.items() for f in schema.fields)
CHECK_TEXT_LENGTH_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {f.name} AS value, length({f.name}) AS n_characters, count(*) AS row_count "
    f"FROM {t} WHERE length({f.name}) > {TEXT_LENGTH} GROUP BY {f.name}"
    for t, schema in FEED_SCHEMAS.items() for f in schema.fields if isinstance(f.dataType, T.StringType))
