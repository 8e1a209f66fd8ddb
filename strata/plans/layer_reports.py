"""Reports on the warehouse itself: how its loads went, and whether its layers agree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.cleanse import parse_int_dates
from strata.plans.gold import star_sql
from strata.plans.silver import int_date_sql
from strata.sources.warehouse import Warehouse


def load_report(warehouse: Warehouse) -> DataFrame:
    """Loads and failures of every table, with its last successful load and last error."""
    audit = warehouse.read("audit", "load_audit")
    ok = F.col("status") == "ok"
    last = F.max(F.when(ok, F.struct("started_at", "rows_loaded", "seconds")))
    failure = F.max(F.when(~ok, F.struct("started_at", "error_message")))
    by_table = audit.groupBy("layer", "table_name").agg(
        F.count_if(ok).alias("loads_ok"), F.count_if(~ok).alias("loads_failed"), last.alias("last"), failure.alias("failure"))
    return by_table.select(
        "layer", "table_name", "loads_ok", "loads_failed", F.col("last.rows_loaded").alias("last_rows"),
        F.col("last.started_at").alias("last_started_at"), F.col("last.seconds").alias("last_seconds"),
        F.col("failure.error_message").alias("last_error"))


def reconcile_sales(feed: DataFrame, silver_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Sales lines and amounts of the raw feed, silver and gold for each month of the cleaned order date.

    Each layer is added up by itself, so months are compared without joining
    any lines.  Lines without a valid date form a row of their own."""
    def monthly(rows: DataFrame, date: str, amount: str, layer: str) -> DataFrame:
        sums = rows.groupBy(F.trunc(date, "month").alias("order_month")).agg(
            F.count("*").alias("lines"), F.coalesce(F.sum(F.col(amount).cast("bigint")), F.lit(0)).alias("sales"))
        return sums.withColumn("layer", F.lit(layer))

    layers = [monthly(parse_int_dates(feed, ["sls_order_dt"]), "sls_order_dt", "sls_sales", "raw"),
              monthly(silver_sales, "sls_order_dt", "sls_sales", "silver"),
              monthly(fact, "order_date", "sales_amount", "gold")]

    def total(layer: str, value: str) -> Column:
        return F.sum(F.when(F.col("layer") == layer, F.col(value)).otherwise(0)).alias(f"{layer}_{value}")

    months = reduce(DataFrame.unionByName, layers).groupBy("order_month").agg(
        total("silver", "lines"), total("gold", "lines"), total("raw", "sales"), total("silver", "sales"), total("gold", "sales"))
    return months.select(
        "*", (F.col("silver_sales") - F.col("raw_sales")).alias("repaired_sales"),
        (F.col("gold_sales") - F.col("silver_sales")).alias("extra_sales"),
        ((F.col("gold_lines") == F.col("silver_lines")) & (F.col("gold_sales") == F.col("silver_sales"))).alias("balanced"))


# Reference SQL (DuckDB dialect).
RECONCILE_SALES_ACROSS_LAYERS_SQL = star_sql(f"""
SELECT order_month, CAST(sum(sl) AS BIGINT) AS silver_lines, CAST(sum(gl) AS BIGINT) AS gold_lines, CAST(sum(ra) AS BIGINT) AS raw_sales,
  CAST(sum(sa) AS BIGINT) AS silver_sales, CAST(sum(ga) AS BIGINT) AS gold_sales, CAST(sum(sa) - sum(ra) AS BIGINT) AS repaired_sales,
  CAST(sum(ga) - sum(sa) AS BIGINT) AS extra_sales, sum(gl) = sum(sl) AND sum(ga) = sum(sa) AS balanced
FROM (
  SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, 1 AS sl, 0 AS gl, 0 AS ra, coalesce(sls_sales, 0) AS sa, 0 AS ga
  FROM silver_crm_sales_details
  UNION ALL
  SELECT CAST(date_trunc('month', order_date) AS DATE), 0, 1, 0, 0, coalesce(sales_amount, 0) FROM gold_fact_sales
  UNION ALL
  SELECT CAST(date_trunc('month', {int_date_sql("sls_order_dt")}) AS DATE), 0, 0, coalesce(sls_sales, 0), 0, 0
  FROM crm_sales_details)
GROUP BY order_month""")
