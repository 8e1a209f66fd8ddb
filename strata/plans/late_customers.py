"""Take customers that the CRM delivers late into a built warehouse.

The customer dimension is refreshed without renumbering: a known customer keeps
its surrogate key, and a key that was given once is never given to anyone else.
Stored sales whose customer was unknown, or has other dimension rows now, are
linked again; all other rows of the fact are copied as they are.

The new bronze rows, the silver customers, the dimension and the fact are one
joint write.  A run that stops before its end changes nothing, and one that is
repeated finds nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.windows import number_rows
from strata.plans import gold, silver
from strata.plans.feed_load import FACT, SALES, require_current_fact
from strata.settings import RunSettings
from strata.sources.warehouse import JointWrite, Warehouse

CRM = ("bronze", "crm_cust_info")
CUSTOMERS = ("silver", "crm_cust_info")
DIMENSION = ("gold", "dim_customers")
#: The highest key given up to each refresh of the dimension, which may have vanished from it since.
HIGHEST = ("gold", "highest_customer_keys")
#: Order of the rows of one customer, which repeated ERP rows tell apart.
ROW_ORDER = ["country", "birthdate", "gender"]


def highest_key(warehouse: Warehouse) -> int:
    """The highest customer key given since the dimension was last numbered anew; 0 if there is none."""
    highest = warehouse.read(*DIMENSION).agg(F.max("customer_key")).first()[0] or 0
    writes = warehouse.joint_writes(*DIMENSION)
    if writes and warehouse.exists(*HIGHEST):
        noted = warehouse.read(*HIGHEST).where(F.col("write_id").isin(writes))
        highest = max(highest, noted.agg(F.max("customer_key")).first()[0] or 0)
    return highest


def _placed(rows: DataFrame) -> DataFrame:
    """Number the rows of each customer."""
    order = [F.col(c).asc_nulls_first() for c in ROW_ORDER]
    return rows.withColumn("place", F.row_number().over(Window.partitionBy("customer_id").orderBy(*order)))


def keep_keys(stored: DataFrame, rows: DataFrame, highest: int, settings: RunSettings) -> gold.Dimension:
    """Give each customer's first row the key of its first stored row, its second that of the second, and so on.

    Rows left over get the keys after ``highest``, without gaps."""
    known = _placed(stored).select("customer_id", "place", "customer_key")
    paired = _placed(rows).join(known, ["customer_id", "place"], "left").drop("place")
    new = paired.where("customer_key IS NULL").drop("customer_key")
    numbered, n_new = number_rows(new, gold.CUSTOMER_KEY_ORDER, "customer_key")
    numbered = numbered.withColumn("customer_key", F.col("customer_key") + F.lit(highest))
    old = paired.where("customer_key IS NOT NULL")
    return gold.Dimension(old.unionByName(numbered).select(*gold.DIM_CUSTOMERS_COLUMNS), n_new)


def _relinked_ids(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customer ids whose keys differ between two states of the dimension."""
    sides = [side.select("customer_id", "customer_key", F.lit(n).alias("n")) for side, n in ((before, -1), (after, 1))]
    changed = sides[0].unionAll(sides[1]).groupBy("customer_id", "customer_key").agg(F.sum("n").alias("n")).where("n != 0")
    return changed.select("customer_id").distinct()


def relinked_sales(warehouse: Warehouse, before: DataFrame, after: gold.Dimension, settings: RunSettings) -> DataFrame:
    """The stored fact, with the orders of customers whose keys changed built again from silver.

    The fact has no customer id, so orders are replaced whole; sales without
    an order number count as one order."""
    sales, fact = warehouse.read(*SALES), warehouse.read(*FACT)
    ids = _relinked_ids(before, after.df)
    orders = (sales.join(ids, sales.sls_cust_id == ids.customer_id, "left_semi")
              .select(F.col("sls_ord_num").alias("changed_order")).distinct())
    kept = fact.join(orders, F.col("order_number").eqNullSafe(F.col("changed_order")), "left_anti")
    again = sales.join(orders, F.col("sls_ord_num").eqNullSafe(F.col("changed_order")), "left_semi")
    products = warehouse.read("gold", "dim_products")
    return kept.unionByName(gold.fact_sales(again, gold.Dimension(products, products.count()), after, settings))


def take_customers(warehouse: Warehouse, crm_rows: DataFrame, settings: RunSettings) -> None:
    """Add newly delivered CRM rows to a built warehouse and bring its customers and sales up to date.

    Rows that bronze holds already are skipped."""
    require_current_fact(warehouse)
    held, stored = warehouse.read(*CRM), warehouse.read(*DIMENSION)
    highest = highest_key(warehouse)
    write = JointWrite(warehouse)
    added = write.append(crm_rows.select(*held.columns).exceptAll(held), *CRM)
    customers = write.overwrite(silver.crm_cust_info(held.unionByName(added), settings), *CUSTOMERS)
    rows = gold.customer_rows(customers, warehouse.read("silver", "erp_cust_az12"), warehouse.read("silver", "erp_loc_a101"), settings)
    refreshed = keep_keys(stored, rows, highest, settings)
    dimension = write.overwrite(refreshed.df, *DIMENSION)
    note = warehouse.spark.createDataFrame([(write.id, highest + refreshed.rows)], "write_id string, customer_key bigint")
    write.append(note, *HIGHEST)
    write.overwrite(relinked_sales(warehouse, stored, gold.Dimension(dimension, dimension.count()), settings), *FACT)
    write.commit()
    warehouse.publish(*DIMENSION)
    warehouse.publish(*FACT)


# Reference SQL (DuckDB dialect): the dimension when the customers created
# before 2025-01-01, or at an unknown date, were stored first.
def _refreshed_dimension_sql() -> str:
    early = gold.DIM_CUSTOMERS_SQL.replace(
        "FROM crm_cust_info", "FROM (SELECT * FROM crm_cust_info WHERE cst_create_date IS NULL OR cst_create_date < DATE '2025-01-01')")
    order = "country NULLS FIRST, birthdate NULLS FIRST, gender NULLS FIRST"
    place = f"row_number() OVER (PARTITION BY customer_id ORDER BY {order}) AS place"
    columns = ", ".join(gold.DIM_CUSTOMERS_COLUMNS[1:])
    return f"""
WITH stored AS (SELECT *, {place} FROM ({early})),
delivered AS (SELECT *, {place} FROM ({gold.DIM_CUSTOMERS_SQL})),
paired AS (
  SELECT d.* EXCLUDE (customer_key), s.customer_key AS kept
  FROM delivered d LEFT JOIN stored s ON d.customer_id = s.customer_id AND d.place = s.place)
SELECT CAST(coalesce(kept, (SELECT coalesce(max(customer_key), 0) FROM stored)
    + row_number() OVER (PARTITION BY kept IS NULL ORDER BY customer_id, {order})) AS BIGINT) AS customer_key, {columns}
FROM paired"""


REFRESH_DIM_CUSTOMERS_KEEPING_KEYS_SQL = _refreshed_dimension_sql()

RELINK_SALES_TO_LATE_CUSTOMERS_SQL = f"""
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date,
  s.sls_due_dt AS due_date, s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
FROM ({silver.SILVER_CRM_SALES_DETAILS_SQL}) s
LEFT JOIN ({gold.DIM_PRODUCTS_SQL}) p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))
LEFT JOIN ({REFRESH_DIM_CUSTOMERS_KEEPING_KEYS_SQL}) c ON s.sls_cust_id = c.customer_id"""
