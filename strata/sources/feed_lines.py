"""Delivered sales files, read from their raw text lines.

A delivery is every line of one ``batch_id``: line 1 is a header (bound by
position, its names ignored), each later line one comma-separated sales row
in the nine columns of the CRM sales feed.  Quote characters are ordinary
text and an empty field is NULL.  A line is bad unless it has exactly nine
fields and every numeric field is empty or an optional minus sign and digits
that fit the column's type; a delivery with more than ``max_bad_lines`` bad
lines is refused as a whole.

Everything here is column expressions and aggregations, so deliveries of any
size parse in parallel; per-delivery figures are aggregated (map-side
partial counts) and joined back, never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.joins import left_lookup
from strata.sources.feeds import CRM_SALES_DETAILS

MAX_BAD_LINES = 10
SEPARATOR = ","

SALES_FIELDS = [f.name for f in CRM_SALES_DETAILS.fields]
REASON_FIELD_COUNT = "field_count"
REASON_BAD_NUMBER = "bad_number"
REASON_FILE_REJECTED = "file_rejected"


def strip_carriage_return(col: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(col.endswith("\r"), F.substring(col, F.lit(1), F.length(col) - 1)).otherwise(col)


def number_ok(field: Column, dtype: T.DataType) -> Column:
    """Empty, or an optional minus sign and digits that fit ``dtype``."""
    digits = field.rlike(r"^-?[0-9]+\z")
    fits = field.try_cast(dtype).isNotNull()
    return (field == F.lit("")) | (digits & fits)


def judge_lines(lines: DataFrame) -> DataFrame:
    """All lines with what they hold.

    Adds ``text`` (the line without its trailing CR), ``is_data`` (false for
    headers and empty lines), ``fields`` (the split text), ``n_fields`` and
    ``reason`` (``field_count`` or ``bad_number`` for a bad data line, else
    NULL)."""
    df = (lines.withColumn("text", strip_carriage_return(F.col("line")))
          .withColumn("is_data", (F.col("line_no") != 1) & (F.col("text") != F.lit("")))
          .withColumn("fields", F.split(F.col("text"), SEPARATOR, -1))
          .withColumn("n_fields", F.size("fields")))
    numbers_ok = None
    for i, f in enumerate(CRM_SALES_DETAILS.fields):
        if isinstance(f.dataType, (T.IntegerType, T.LongType)):
            ok = number_ok(F.col("fields")[i], f.dataType)
            numbers_ok = ok if numbers_ok is None else numbers_ok & ok
    reason = (F.when(~F.col("is_data"), F.lit(None))
              .when(F.col("n_fields") != len(SALES_FIELDS), F.lit(REASON_FIELD_COUNT))
              .when(~numbers_ok, F.lit(REASON_BAD_NUMBER)))
    return df.withColumn("reason", reason)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Data lines (header and empty lines dropped) with their fields; see ``judge_lines``."""
    return judge_lines(lines).where("is_data").drop("is_data")


def delivery_summary(classified: DataFrame, all_lines: DataFrame, max_bad_lines: int = MAX_BAD_LINES) -> DataFrame:
    """One row per delivery: file name, first arrival, good/bad line counts
    and whether it is refused for too many bad lines."""
    per_line = classified.groupBy("batch_id").agg(
        F.count_if(F.col("reason").isNull()).alias("good_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_lines"))
    arrivals = all_lines.groupBy("batch_id").agg(F.min("file_name").alias("file_name"),
                                                 F.min("received_at").alias("received_at"))
    summary = arrivals.join(per_line, "batch_id", "left").fillna(0, ["good_lines", "bad_lines"])
    return summary.withColumn("refused", F.col("bad_lines") > max_bad_lines)


def with_delivery_refusal(classified: DataFrame, summary: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """Attach each line's delivery ``refused`` flag.  Deliveries are far
    fewer than lines; the per-delivery table is broadcast when a count proves
    it small, and otherwise joined with hot deliveries split off."""
    return left_lookup(classified, summary.select("batch_id", "refused"), F.col("batch_id"),
                       F.col("batch_id"), ["refused"], max_broadcast_rows)


def bind_sales_fields(classified: DataFrame) -> DataFrame:
    """Bind the nine fields of good lines by position; empty fields are NULL."""
    cols = []
    for i, f in enumerate(CRM_SALES_DETAILS.fields):
        raw = F.col("fields")[i]
        value = F.when(raw != F.lit(""), raw)
        cols.append((value if isinstance(f.dataType, T.StringType) else value.cast(f.dataType)).alias(f.name))
    return classified.select("batch_id", "line_no", *cols)


def bind_sales_schema() -> T.StructType:
    """Schema of ``bind_sales_fields`` output."""
    return T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
                        + list(CRM_SALES_DETAILS.fields))
