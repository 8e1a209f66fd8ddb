"""Costs of sales that follow product versions which arrive late.

Every sales line is costed with the product version that was valid on its order
date, and stored with that cost.  When versions arrive that belong between the
stored ones, they are inserted into the product history, and the lines of their
products are costed again; each line keeps what it cost at first.

Costs are worked out once for each product and order date, not for each line.
Lines are stored in buckets of products, and only touched buckets are rewritten.
A run that stopped between history and costs is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import text_key
from strata.operators.cleanse import split_key
from strata.plans import silver
from strata.plans.history import key_bucket, merge_product_versions, store_product_history
from strata.settings import RunSettings
from strata.sources.warehouse import BUCKET, Warehouse

COSTED = ("silver", "costed_sales")


def line_costs(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``line_cost``: quantity times the cost of all versions valid on the order date; 0 if there are none."""
    sales = sales.withColumn("product", text_key("sls_prd_key"))
    days = sales.select("product", "sls_order_dt").distinct()
    valid = ((F.col("product") == text_key("prd_key")) & (F.col("prd_start_dt") <= F.col("sls_order_dt"))
             & (F.col("prd_end_dt").isNull() | (F.col("sls_order_dt") <= F.col("prd_end_dt"))))
    costs = days.join(versions, valid).groupBy("product", "sls_order_dt").agg(F.sum("prd_cost").alias("unit_cost"))
    cost = F.coalesce(F.col("sls_quantity").cast("bigint") * F.col("unit_cost"), F.lit(0).cast("bigint"))
    return sales.join(costs, ["product", "sls_order_dt"], "left").withColumn("line_cost", cost).drop("product", "unit_cost")


def _stored_form(costed: DataFrame) -> DataFrame:
    return costed.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "first_cost", "line_cost",
                         key_bucket(text_key("sls_prd_key")).alias(BUCKET))


def store_costed_sales(warehouse: Warehouse, sales: DataFrame, product_rows: DataFrame, settings: RunSettings) -> None:
    """Store the history of raw product rows, and silver sales costed with it."""
    store_product_history(warehouse, product_rows, settings)
    costed = line_costs(sales, warehouse.read_buckets("silver", "crm_prd_info_history"))
    warehouse.store_buckets(_stored_form(costed.withColumn("first_cost", F.col("line_cost"))), *COSTED)


def restate_costs(warehouse: Warehouse, late_rows: DataFrame, settings: RunSettings) -> None:
    """Insert late raw product rows into the stored history and cost the sales of their products again."""
    versions = merge_product_versions(warehouse, late_rows, settings.load_time, settings)
    products = split_key(late_rows.select("prd_key"), "prd_key", "cat_id", "prd_key")
    touched = [r[0] for r in products.select(key_bucket(text_key("prd_key"))).distinct().collect()]
    if touched:
        sales = warehouse.read_buckets(*COSTED, touched).drop("line_cost")
        warehouse.merge_buckets(_stored_form(line_costs(sales, versions)), *COSTED)


def restated_months(warehouse: Warehouse) -> DataFrame:
    """Cost of each order month as first stored and as it is now, and how many lines changed."""
    costed = warehouse.read_buckets(*COSTED).where("sls_order_dt IS NOT NULL")
    return costed.groupBy(F.trunc("sls_order_dt", "month").alias("order_month")).agg(
        F.count_if(F.col("first_cost") != F.col("line_cost")).alias("restated_lines"),
        F.sum("first_cost").alias("cost_before"), F.sum("line_cost").alias("cost_after"))


# Reference SQL (DuckDB dialect) when the product rows without an end date are
# stored first and the others arrive late.
def _line_cost_sql(versions: str) -> str:
    return f"""coalesce(s.sls_quantity * (SELECT sum(v.prd_cost) FROM {versions} v
      WHERE upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(v.prd_key, ' ')) AND v.prd_start_dt <= s.sls_order_dt
        AND (v.prd_end_dt IS NULL OR s.sls_order_dt <= v.prd_end_dt)), 0)"""


_FIRST_VERSIONS_SQL = silver.SILVER_CRM_PRD_INFO_SQL.replace(
    "FROM crm_prd_info", "FROM (SELECT * FROM crm_prd_info WHERE prd_end_dt IS NULL)")
RESTATE_COSTS_AFTER_LATE_VERSIONS_SQL = f"""
WITH first_versions AS ({_FIRST_VERSIONS_SQL}), all_versions AS ({silver.SILVER_CRM_PRD_INFO_SQL}),
costed AS (
  SELECT CAST(date_trunc('month', s.sls_order_dt) AS DATE) AS order_month, {_line_cost_sql("first_versions")} AS before,
    {_line_cost_sql("all_versions")} AS now
  FROM ({silver.SILVER_CRM_SALES_DETAILS_SQL}) s WHERE s.sls_order_dt IS NOT NULL)
SELECT order_month, count(*) FILTER (before <> now) AS restated_lines, CAST(sum(before) AS BIGINT) AS cost_before,
  CAST(sum(now) AS BIGINT) AS cost_after
FROM costed GROUP BY order_month"""
