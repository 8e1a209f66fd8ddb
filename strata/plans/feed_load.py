"""Carry newly delivered sales lines through silver into the stored sales fact.

The lines of loaded deliveries wait in bronze.  One load cleans those that the
stored silver sales do not hold yet, adds them there, and adds the same lines to
the fact, with the keys of the stored dimensions.  Both additions and the list
of deliveries that they cover are one joint write: they count together or not
at all, so a load that stopped part-way is simply done again.

A full refresh replaces the silver sales and with them everything that loads
have added since; their deliveries then count as new again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans import gold, silver
from strata.plans.feed_ingest import append_deliveries, loaded_feed_rows
from strata.settings import RunSettings
from strata.sources.warehouse import JointWrite, Warehouse

SALES = ("silver", "crm_sales_details")
FACT = ("gold", "fact_sales")
DELIVERIES = ("silver", "loaded_deliveries")


def waiting_rows(warehouse: Warehouse) -> DataFrame:
    """Bronze rows of loaded deliveries that the stored silver sales do not hold."""
    rows = loaded_feed_rows(warehouse)
    held = warehouse.joint_writes(*SALES)
    if not held:
        return rows
    known = warehouse.read(*DELIVERIES).where(F.col("write_id").isin(held)).select("batch_id")
    return rows.join(known, "batch_id", "left_anti")


def require_current_fact(warehouse: Warehouse) -> None:
    """Refuse to change a fact that was built before the stored silver sales, as it would miss or repeat lines."""
    if warehouse.refreshed_at(*FACT) < warehouse.refreshed_at(*SALES):
        raise ValueError("silver sales are newer than the sales fact: build the gold layer first")


def load_waiting_rows(warehouse: Warehouse, settings: RunSettings) -> None:
    """Add the waiting rows to silver and gold; does nothing if there are none."""
    require_current_fact(warehouse)
    rows = waiting_rows(warehouse)
    if rows.isEmpty():
        return
    write = JointWrite(warehouse)
    sales = write.append(silver.crm_sales_details(rows, settings), *SALES)
    write.append(rows.select("batch_id").distinct().withColumn("write_id", F.lit(write.id)), *DELIVERIES)
    star = gold.Star.from_warehouse(warehouse)
    write.append(gold.fact_sales(sales, star.dim_products, star.dim_customers, settings), *FACT)
    write.commit()
    warehouse.publish(*FACT)


def load_sales_feed(warehouse: Warehouse, lines: DataFrame, settings: RunSettings) -> DataFrame:
    """Take raw feed lines into bronze, silver and the fact, each delivery once; returns the whole fact."""
    append_deliveries(lines, warehouse, settings)
    load_waiting_rows(warehouse, settings)
    return warehouse.read(*FACT)


# Reference SQL (DuckDB dialect): the fact over the CRM sales together with the
# lines of loaded deliveries, all cleaned by the same rules.
def _fact_with_feed_sql() -> str:
    from strata.plans.feed_ingest import LOADED_ROWS_SQL
    from strata.sources.feeds import CRM_SALES_DETAILS
    columns = ", ".join(CRM_SALES_DETAILS.fieldNames())
    both = f"(SELECT {columns} FROM crm_sales_details UNION ALL SELECT {columns} FROM ({LOADED_ROWS_SQL}))"
    return gold.FACT_SALES_SQL.replace("FROM crm_sales_details", f"FROM {both}")


LOAD_SALES_FEED_INTO_GOLD_SQL = _fact_with_feed_sql()
