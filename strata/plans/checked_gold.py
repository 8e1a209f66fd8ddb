"""Build the gold layer out of readers' sight and publish it only if its sales are linked.

A feed that arrives empty or damaged would leave the sales without their
customers or products.  Here the three new gold tables count together, once the
fact has passed; otherwise readers keep the tables that were published before.
Readers that need several tables of the same build use
``Warehouse.read_together``; names in the session catalog follow one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import functions as F

from strata.plans import gold
from strata.settings import RunSettings
from strata.sources.warehouse import JointWrite, Warehouse

TABLES = ["dim_customers", "dim_products", "fact_sales"]
#: At most this percentage of the sales may lack a customer, and likewise a product.
MAX_UNLINKED_PERCENT = 5


@dataclass
class Outcome:
    """What a newly built fact holds, and whether its build was published."""

    fact_rows: int
    null_customer_keys: int
    null_product_keys: int
    published: bool


def publish_checked_gold(warehouse: Warehouse, settings: RunSettings, max_unlinked_percent: int = MAX_UNLINKED_PERCENT) -> Outcome:
    """Build gold from the stored silver tables; publish all of it or nothing.  An empty fact passes."""
    def read(name: str):
        return warehouse.read("silver", name)

    write = JointWrite(warehouse)
    customers = gold.dim_customers(read("crm_cust_info"), read("erp_cust_az12"), read("erp_loc_a101"), settings)
    customers = gold.Dimension(write.overwrite(customers.df, "gold", "dim_customers"), customers.rows)
    products = gold.dim_products(read("crm_prd_info"), read("erp_px_cat_g1v2"), settings)
    products = gold.Dimension(write.overwrite(products.df, "gold", "dim_products"), products.rows)
    fact = write.overwrite(gold.fact_sales(read("crm_sales_details"), products, customers, settings), "gold", "fact_sales")
    rows, no_customer, no_product = fact.agg(
        F.count("*"), F.count_if(F.col("customer_key").isNull()), F.count_if(F.col("product_key").isNull())).first()
    linked = 100 * max(no_customer, no_product) <= max_unlinked_percent * rows
    if linked:
        write.commit()
        for name in TABLES:
            warehouse.publish("gold", name)
    return Outcome(rows, no_customer, no_product, linked)
