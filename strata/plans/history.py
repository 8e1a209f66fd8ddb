"""Incremental silver maintenance: customer upserts and type 2 product history.

Both stored tables keep each row's raw feed values (``raw``) beside the clean
ones, so that a merge decides by the same values as a full build.  They are cut
into buckets by a hash of the business key; a merge reads and replaces only the
buckets that a batch touches, in one write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import text_key
from strata.operators.windows import latest_per_key
from strata.plans import silver
from strata.settings import RunSettings
from strata.sources.feeds import CRM_CUST_INFO, CRM_PRD_INFO
from strata.sources.warehouse import BUCKET, Warehouse

CUSTOMERS = ("silver", "crm_cust_info_merged")
PRODUCTS = ("silver", "crm_prd_info_history")
BUCKETS = 64
LOADED = "dwh_create_date"


def key_bucket(*keys: Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")


def _with_raw(bronze_rows: DataFrame, fields: list[str], loaded: dt.datetime) -> DataFrame:
    return bronze_rows.select(*fields, F.struct(*fields).alias("raw"), F.lit(loaded).cast("timestamp_ntz").alias(LOADED))


def _bucketed(rows: DataFrame, table: str, *keys: Column) -> DataFrame:
    return rows.select(*silver.SILVER_COLUMNS[table], "raw", key_bucket(*keys).alias(BUCKET))


def _touched(rows: DataFrame) -> list[int]:
    return [r[0] for r in rows.select(BUCKET).distinct().collect()]


def _customers(bronze_rows: DataFrame, loaded: dt.datetime) -> DataFrame:
    newest = silver.newest_customers(_with_raw(bronze_rows, CRM_CUST_INFO.fieldNames(), loaded))
    return _bucketed(silver.clean_customers(newest), "crm_cust_info", F.col("cst_id"))


def store_customers(warehouse: Warehouse, bronze_rows: DataFrame, settings: RunSettings) -> None:
    """Initial load of the mergeable silver customer table."""
    warehouse.store_buckets(_customers(bronze_rows, settings.load_time), *CUSTOMERS)


def upsert_customers(warehouse: Warehouse, batch_rows: DataFrame, merge_ts: dt.datetime,
                     settings: RunSettings) -> DataFrame:
    """Merge raw CRM customer rows into the stored silver customers.

    Of a customer's stored row and the batch's rows, the one stays that a full
    build would keep.  New ids are inserted; nothing is deleted.  Rows whose
    clean values changed carry the merge time, others keep their load time."""
    columns = silver.SILVER_COLUMNS["crm_cust_info"]
    batch = _customers(batch_rows, merge_ts)
    touched = _touched(batch)
    if touched:
        stored = warehouse.read_buckets(*CUSTOMERS, touched)
        both = stored.withColumn(BUCKET, key_bucket(F.col("cst_id"))).unionByName(batch)
        unchanged = Window.partitionBy("cst_id", *(c for c in columns if c not in ("cst_id", LOADED)))
        both = both.withColumn(LOADED, F.min(LOADED).over(unchanged))
        order = [F.col("raw.cst_create_date").desc_nulls_last(),
                 *(F.col(f"raw.{c}").asc_nulls_first() for c in silver.CUSTOMER_TIEBREAK)]
        warehouse.merge_buckets(latest_per_key(both, ["cst_id"], order), *CUSTOMERS)
    return warehouse.read_buckets(*CUSTOMERS).select(*columns)


def _products(raw_rows: DataFrame) -> DataFrame:
    """Silver product versions of rows made by ``_with_raw``, which hold all versions of their products."""
    built = silver.product_versions(raw_rows)
    return _bucketed(built, "crm_prd_info", text_key("raw.prd_key"))


def store_product_history(warehouse: Warehouse, bronze_rows: DataFrame, settings: RunSettings) -> None:
    """Initial load of the mergeable product history."""
    warehouse.store_buckets(_products(_with_raw(bronze_rows, CRM_PRD_INFO.fieldNames(), settings.load_time)), *PRODUCTS)


def merge_product_versions(warehouse: Warehouse, batch_rows: DataFrame, merge_ts: dt.datetime,
                           settings: RunSettings) -> DataFrame:
    """Insert product versions into the stored type 2 history, wherever they belong.

    A version may start before, between or after the stored ones; the end
    dates of its neighbours follow, as in a full build.  Rows equal to a
    stored raw row are skipped, so a replay changes nothing.  New versions
    carry the merge time, others keep their load time."""
    fields = CRM_PRD_INFO.fieldNames()
    batch = _with_raw(batch_rows, fields, merge_ts)
    touched = _touched(batch.select(key_bucket(text_key("prd_key")).alias(BUCKET)))
    if touched:
        stored = warehouse.read_buckets(*PRODUCTS, touched).select("raw.*", "raw", LOADED)
        fresh = batch.join(stored.select(F.col("raw").alias("known")), F.col("raw") == F.col("known"), "left_anti")
        warehouse.merge_buckets(_products(stored.unionByName(fresh)), *PRODUCTS)
    return warehouse.read_buckets(*PRODUCTS).select(*silver.SILVER_COLUMNS["crm_prd_info"])


# Reference SQL (DuckDB dialect) for the merged tables when the stored state
# holds the customers created before 2025-01-01 (products starting before
# 2021-01-01) and the rest arrives as one batch merged a day after the load.
def _merged_sql(silver_sql: str, batch_condition: str) -> str:
    return (f"SELECT * REPLACE (CASE WHEN {batch_condition} THEN TIMESTAMP '2026-01-02 00:00:00' "
            f"ELSE dwh_create_date END AS dwh_create_date) FROM ({silver_sql})")


UPSERT_SILVER_CUSTOMERS_SQL = _merged_sql(silver.SILVER_CRM_CUST_INFO_SQL, "cst_create_date >= DATE '2025-01-01'")
MERGE_PRODUCT_HISTORY_SCD2_SQL = _merged_sql(silver.SILVER_CRM_PRD_INFO_SQL, "prd_start_dt >= DATE '2021-01-01'")
