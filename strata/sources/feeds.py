"""The six raw feeds and how to read them.

Feeds bind by position to a fixed schema.  They arrive either as typed
Parquet tables (one per feed, named after its bronze table) or as
comma-separated text with one header line; both read into the same schema.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CRM_CUST_INFO = T.StructType([
    T.StructField("cst_id", T.LongType()),
    T.StructField("cst_key", T.StringType()),
    T.StructField("cst_firstname", T.StringType()),
    T.StructField("cst_lastname", T.StringType()),
    T.StructField("cst_marital_status", T.StringType()),
    T.StructField("cst_gndr", T.StringType()),
    T.StructField("cst_create_date", T.DateType()),
])
CRM_PRD_INFO = T.StructType([
    T.StructField("prd_id", T.LongType()),
    T.StructField("prd_key", T.StringType()),
    T.StructField("prd_nm", T.StringType()),
    T.StructField("prd_cost", T.IntegerType()),
    T.StructField("prd_line", T.StringType()),
    T.StructField("prd_start_dt", T.TimestampNTZType()),
    T.StructField("prd_end_dt", T.TimestampNTZType()),
])
CRM_SALES_DETAILS = T.StructType([
    T.StructField("sls_ord_num", T.StringType()),
    T.StructField("sls_prd_key", T.StringType()),
    T.StructField("sls_cust_id", T.LongType()),
    T.StructField("sls_order_dt", T.IntegerType()),
    T.StructField("sls_ship_dt", T.IntegerType()),
    T.StructField("sls_due_dt", T.IntegerType()),
    T.StructField("sls_sales", T.IntegerType()),
    T.StructField("sls_quantity", T.IntegerType()),
    T.StructField("sls_price", T.IntegerType()),
])
ERP_CUST_AZ12 = T.StructType([
    T.StructField("cid", T.StringType()),
    T.StructField("bdate", T.DateType()),
    T.StructField("gen", T.StringType()),
])
ERP_LOC_A101 = T.StructType([
    T.StructField("cid", T.StringType()),
    T.StructField("cntry", T.StringType()),
])
ERP_PX_CAT_G1V2 = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("cat", T.StringType()),
    T.StructField("subcat", T.StringType()),
    T.StructField("maintenance", T.StringType()),
])
SALES_FEED_LINES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

# Feed name -> schema, in bronze load order.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": CRM_CUST_INFO,
    "crm_prd_info": CRM_PRD_INFO,
    "crm_sales_details": CRM_SALES_DETAILS,
    "erp_cust_az12": ERP_CUST_AZ12,
    "erp_loc_a101": ERP_LOC_A101,
    "erp_px_cat_g1v2": ERP_PX_CAT_G1V2,
}
LOAD_ORDER = list(FEED_SCHEMAS)


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind columns by position and cast to the feed schema."""
    cols = df.columns
    if len(cols) != len(schema.fields):
        raise ValueError(f"feed has {len(cols)} columns, expected {len(schema.fields)}")
    return df.select(*[df[c].cast(f.dataType).alias(f.name) for c, f in zip(cols, schema.fields)])


def feed_path(feeds_dir: str, name: str) -> str:
    return os.path.join(feeds_dir, f"{name}.parquet")


def read_table(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    """A typed Parquet feed, conformed to its schema."""
    schema = FEED_SCHEMAS.get(name) or (SALES_FEED_LINES if name == "sales_feed_lines" else None)
    if schema is None:
        return spark.read.parquet(feed_path(feeds_dir, name))
    # The declared schema spares a footer read; Parquet columns bind by name.
    return spark.read.schema(schema).parquet(feed_path(feeds_dir, name))


def read_feed_csv(spark: SparkSession, path: str, schema: T.StructType,
                  bad_rows_col: str | None = None) -> DataFrame:
    """Comma-separated feed: header skipped, fields bound by position, quotes
    kept as ordinary characters, padding kept, empty fields NULL.

    With ``bad_rows_col`` the raw text of rows that do not fit the schema is
    kept in that column (PERMISSIVE mode) so they can be counted or
    quarantined; otherwise such rows fail the read.
    """
    reader_schema = schema
    reader = (spark.read.option("header", True).option("quote", "\u0000").option("escape", "\u0000")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("enforceSchema", True))
    if bad_rows_col:
        reader_schema = T.StructType(list(schema.fields) + [T.StructField(bad_rows_col, T.StringType())])
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", bad_rows_col)
    else:
        reader = reader.option("mode", "FAILFAST")
    return reader.schema(reader_schema).csv(path)


# Delivered file name of each feed when the feeds arrive as CSV files.
CSV_FILES = {
    "crm_cust_info": "cust_info.csv",
    "crm_prd_info": "prd_info.csv",
    "crm_sales_details": "sales_details.csv",
    "erp_cust_az12": "CUST_AZ12.csv",
    "erp_loc_a101": "LOC_A101.csv",
    "erp_px_cat_g1v2": "PX_CAT_G1V2.csv",
}
MAX_BAD_ROWS = 10
_BAD = "_bad_row"


class CsvFeeds:
    """Reads the six feeds from comma-separated files in one folder.

    Rows that do not fit the schema are left out of the load and counted
    before any row is written, in one more pass over the file. A feed with
    more than ``max_bad_rows`` such rows fails.
    """

    def __init__(self, spark: SparkSession, folder: str, max_bad_rows: int = MAX_BAD_ROWS,
                 files: dict[str, str] | None = None):
        self.spark, self.folder, self.max_bad_rows = spark, folder, max_bad_rows
        self.files = files or CSV_FILES
        self._bad: dict[str, int] = {}

    def __call__(self, name: str) -> DataFrame:
        df = read_feed_csv(self.spark, os.path.join(self.folder, self.files[name]), FEED_SCHEMAS[name],
                           bad_rows_col=_BAD)
        # The hash makes the reader parse every column, so that each bad one counts.
        bad = df.agg(F.count_if(F.col(_BAD).isNotNull()), F.max(F.hash("*"))).first()[0]
        self._bad[name] = bad
        if bad > self.max_bad_rows:
            raise ValueError(f"{self.files[name]}: {bad} rows do not fit the schema "
                             f"(at most {self.max_bad_rows} allowed)")
        return df.where(F.col(_BAD).isNull()).drop(_BAD)

    def bad_rows(self, name: str) -> int:
        return self._bad[name]
