"""Load the bronze tables from the text lines of delivered files, keeping refused lines.

Every data line of a file ends up in its feed's bronze table or, with a reason,
in the table of refused lines.  The seven tables are one joint write, so they
always add up to the same files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.joins import left_lookup
from strata.operators.windows import materialise
from strata.plans.feed_profile import TEXT_LENGTH
from strata.settings import RunSettings
from strata.sources.feed_lines import MAX_BAD_LINES, REASON_FIELD_COUNT, REASON_FILE_REJECTED, SEPARATOR, number_ok, strip_carriage_return
from strata.sources.feeds import FEED_SCHEMAS
from strata.sources.warehouse import JointWrite, Warehouse

REJECTS = ("bronze", "refused_file_lines")
UNKNOWN_FEED, BAD_VALUE, TOO_LONG = "unknown_feed", "bad_value", "too_long"
_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PATTERNS = {T.DateType: _DAY + r"\z", T.TimestampNTZType: _DAY + r"( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"}


def _value_ok(field: Column, dtype: T.DataType) -> Column:
    """Whether a field's text is empty or a value of its column's type."""
    if isinstance(dtype, T.StringType):
        return F.lit(True)
    if type(dtype) in _PATTERNS:
        return (field == "") | (field.rlike(_PATTERNS[type(dtype)]) & field.try_cast(dtype).isNotNull())
    return number_ok(field, dtype)


def _fault(schema: T.StructType) -> Column:
    """The first reason for which a line's ``fields`` don't fit a schema, or NULL."""
    fields = [F.get("fields", F.lit(i)) for i in range(len(schema.fields))]
    right = reduce(Column.__and__, (_value_ok(f, s.dataType) for f, s in zip(fields, schema.fields)))
    long = reduce(Column.__or__, (F.char_length(f) > TEXT_LENGTH for f, s in zip(fields, schema.fields) if isinstance(s.dataType, T.StringType)))
    return (F.when(F.size("fields") != len(schema.fields), F.lit(REASON_FIELD_COUNT))
            .when(~right, F.lit(BAD_VALUE)).when(long, F.lit(TOO_LONG)))


def judge_file_lines(lines: DataFrame, settings: RunSettings, max_bad_lines: int = MAX_BAD_LINES) -> DataFrame:
    """The data lines of delivered files with their ``fields`` and the ``reason`` for which each is refused, or NULL.

    ``lines`` has feed, file_name, line_no and line.  Headers and empty lines
    are left out, and ``line`` loses its trailing carriage return.  A file with
    more than ``max_bad_lines`` faulty lines is refused as a whole."""
    data = lines.withColumn("line", strip_carriage_return(F.col("line"))).where((F.col("line_no") != 1) & (F.col("line") != ""))
    data = data.withColumn("fields", F.split("line", SEPARATOR, -1))
    fault = reduce(lambda chain, feed: chain.when(F.col("feed") == feed, _fault(FEED_SCHEMAS[feed])), FEED_SCHEMAS, F.when(F.lit(False), F.lit("")))
    data = data.withColumn("fault", fault.otherwise(F.lit(UNKNOWN_FEED)))
    bad = data.where(F.col("fault").isNotNull()).groupBy("feed", "file_name").agg(F.count(F.lit(1)).alias("bad_lines"))
    refused = bad.where(F.col("bad_lines") > max_bad_lines).select(F.struct("feed", "file_name").alias("file"), F.lit(REASON_FILE_REJECTED).alias("refusal"))
    # Each table's write reads this list; finding it takes a look at every line.
    refused = materialise(refused)
    judged = left_lookup(data, refused, F.struct("feed", "file_name"), F.col("file"), ["refusal"], settings.broadcast_max_rows)
    return judged.withColumn("reason", F.coalesce("fault", "refusal")).drop("fault", "refusal")


def load_bronze_keeping_rejects(lines: DataFrame, warehouse: Warehouse, settings: RunSettings) -> DataFrame:
    """Replace the six bronze tables and the refused lines by what ``lines`` hold; returns the refused lines."""
    judged = judge_file_lines(lines, settings)
    write = JointWrite(warehouse)
    for feed, schema in FEED_SCHEMAS.items():
        values = [F.nullif(F.col("fields")[i], F.lit("")).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
        write.overwrite(judged.where((F.col("feed") == feed) & F.col("reason").isNull()).select(*values), "bronze", feed)
    refused = judged.where(F.col("reason").isNotNull()).select("feed", "file_name", "line_no", "line", "reason")
    write.overwrite(refused, *REJECTS)
    write.commit()
    return warehouse.read(*REJECTS)


# Reference SQL (DuckDB dialect) for the refused lines.
def _fault_sql(schema: T.StructType) -> str:
    wrong, long = [], []
    for i, f in enumerate(schema.fields, start=1):
        if isinstance(f.dataType, T.StringType):
            long.append(f"length(f[{i}]) > {TEXT_LENGTH}")
            continue
        pattern = {T.DateType: r"\d{4}-\d\d-\d\d", T.TimestampNTZType: r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?"}.get(type(f.dataType), "-?[0-9]+")
        kind = {T.DateType: "DATE", T.TimestampNTZType: "TIMESTAMP", T.LongType: "BIGINT", T.IntegerType: "INTEGER"}[type(f.dataType)]
        wrong.append(f"(f[{i}] <> '' AND NOT (regexp_full_match(f[{i}], '{pattern}') AND TRY_CAST(f[{i}] AS {kind}) IS NOT NULL))")
    bad = f"WHEN {' OR '.join(wrong)} THEN 'bad_value' " if wrong else ""
    return f"CASE WHEN len(f) <> {len(schema.fields)} THEN 'field_count' {bad}WHEN {' OR '.join(long)} THEN 'too_long' END"


LOAD_BRONZE_KEEPING_REJECTS_SQL = f"""
WITH data AS (
  SELECT feed, file_name, line_no, regexp_replace(line, '\\r$', '') AS line, string_split(regexp_replace(line, '\\r$', ''), ',') AS f
  FROM feed_file_lines WHERE line_no <> 1 AND regexp_replace(line, '\\r$', '') <> ''),
judged AS (
  SELECT *, CASE feed {' '.join(f"WHEN '{name}' THEN {_fault_sql(schema)}" for name, schema in FEED_SCHEMAS.items())}
    ELSE 'unknown_feed' END AS fault FROM data),
counted AS (SELECT *, count(fault) OVER (PARTITION BY feed, file_name) AS faults FROM judged)
SELECT feed, file_name, line_no, line, coalesce(fault, 'file_rejected') AS reason FROM counted WHERE fault IS NOT NULL OR faults > 10"""
