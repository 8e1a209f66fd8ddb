"""Gold layer: the star schema.

The customer and product dimensions carry gap-free surrogate keys numbered
over the whole dimension; the sales fact swaps business keys for those keys.
Dimensions are built (and, in a full run, stored) before the fact so the
fact joins against a fixed set of keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import text_key
from strata.operators.cleanse import current_rows, prefer_source
from strata.operators.joins import enrich, left_lookup
from strata.operators.windows import number_rows
from strata.settings import RunSettings

DIM_CUSTOMERS_COLUMNS = ["customer_key", "customer_id", "customer_number", "first_name", "last_name",
                         "country", "marital_status", "gender", "birthdate", "create_date"]
DIM_PRODUCTS_COLUMNS = ["product_key", "product_id", "product_number", "product_name", "category_id",
                        "category", "subcategory", "maintenance", "product_cost", "product_line",
                        "start_date"]
FACT_SALES_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "shipping_date",
                      "due_date", "sales_amount", "quantity", "price"]

# Surrogate key order.  Customers: id, then the ERP attributes that tell
# repeated matches apart.  Products: start date, number, id, category; the
# trailing columns only make the order total.
CUSTOMER_KEY_ORDER = ["customer_id", "country", "birthdate", "gender"]
PRODUCT_KEY_ORDER = ["start_date", "product_number", "product_id", "category", "subcategory",
                     "product_name", "maintenance", "product_cost", "product_line", "category_id"]


@dataclass
class Dimension:
    """A dimension's rows and their (exact) count, which sizes later joins."""

    df: DataFrame
    rows: int


def customer_rows(crm: DataFrame, erp: DataFrame, loc: DataFrame, settings: RunSettings) -> DataFrame:
    """CRM customers enriched with ERP birth date and country, without surrogate keys.

    Every matching ERP row yields a row (repeated ERP ids multiply the
    customer); unmatched customers keep one row with NULL attributes."""
    enriched = enrich(crm, text_key("cst_key"), [
        (erp.select(F.col("cid").alias("erp_cid"), "bdate", "gen"), text_key("erp_cid"), ["bdate", "gen"]),
        (loc.select(F.col("cid").alias("loc_cid"), "cntry"), text_key("loc_cid"), ["cntry"]),
    ], settings.broadcast_max_rows)
    return enriched.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(crm: DataFrame, erp: DataFrame, loc: DataFrame, settings: RunSettings) -> "Dimension":
    """The rows of ``customer_rows``, numbered from 1."""
    rows = customer_rows(crm, erp, loc, settings)
    keyed, n = number_rows(rows, CUSTOMER_KEY_ORDER, "customer_key")
    return Dimension(keyed.select(*DIM_CUSTOMERS_COLUMNS), n)


def dim_products(prd: DataFrame, cat: DataFrame, settings: RunSettings) -> "Dimension":
    """Current product versions with category attributes.

    The category list is small and fixed; it is broadcast after a bounded
    count confirms that."""
    current = current_rows(prd, "prd_end_dt")
    joined = left_lookup(current, cat, text_key("cat_id"), text_key("id"),
                         ["cat", "subcat", "maintenance"], settings.broadcast_max_rows)
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    keyed, n = number_rows(rows, PRODUCT_KEY_ORDER, "product_key")
    return Dimension(keyed.select(*DIM_PRODUCTS_COLUMNS), n)


def fact_sales(sales: DataFrame, products: "Dimension", customers: "Dimension",
               settings: RunSettings) -> DataFrame:
    """Sales lines with surrogate keys; every sale gets the current product
    version.  Unmatched or NULL business keys give a NULL surrogate key."""
    with_product = left_lookup(
        sales, products.df, text_key("sls_prd_key"), text_key("product_number"), ["product_key"],
        settings.broadcast_max_rows, products.rows)
    with_customer = left_lookup(
        with_product, customers.df, F.col("sls_cust_id"), F.col("customer_id"), ["customer_key"],
        settings.broadcast_max_rows, customers.rows)
    return with_customer.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


@dataclass
class Star:
    """The three gold tables of one run."""

    dim_customers: Dimension
    dim_products: Dimension
    fact_sales: DataFrame

    def enriched_facts(self, product_cols: list[str], customer_cols: list[str],
                       settings: RunSettings) -> DataFrame:
        """Fact rows with dimension attributes looked up through the
        surrogate keys (NULL attributes for a NULL key)."""
        fact = self.fact_sales
        if product_cols:
            fact = left_lookup(fact, self.dim_products.df.select("product_key", *product_cols),
                               F.col("product_key"), F.col("product_key"), product_cols,
                               settings.broadcast_max_rows, self.dim_products.rows)
        if customer_cols:
            fact = left_lookup(fact, self.dim_customers.df.select("customer_key", *customer_cols),
                               F.col("customer_key"), F.col("customer_key"), customer_cols,
                               settings.broadcast_max_rows, self.dim_customers.rows)
        return fact

    @classmethod
    def from_warehouse(cls, warehouse) -> "Star":
        """The gold tables a refresh stored, for reports over a large
        warehouse: the fact is read from storage (with filter and column
        pruning) instead of being kept in executor memory.  Dimension counts
        come from the Parquet footers."""
        customers = warehouse.read("gold", "dim_customers")
        products = warehouse.read("gold", "dim_products")
        return cls(Dimension(customers, customers.count()), Dimension(products, products.count()),
                   warehouse.read("gold", "fact_sales"))


def build_star(silver: dict[str, DataFrame], settings: RunSettings) -> Star:
    """Gold from silver DataFrames, dimensions kept for reuse by the fact."""
    customers = dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"], settings)
    products = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"], settings)
    customers.df.persist(StorageLevel.MEMORY_AND_DISK)
    products.df.persist(StorageLevel.MEMORY_AND_DISK)
    fact = fact_sales(silver["crm_sales_details"], products, customers, settings)
    return Star(customers, products, fact)


# Reference SQL (DuckDB dialect) for the star schema under the default run
# settings, over the raw feeds registered as views under their own names.
def _gold_ctes_sql() -> str:
    from strata.plans.silver import silver_ctes_sql
    return silver_ctes_sql() + """,
gold_dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, country NULLS FIRST, birthdate NULLS FIRST,
      gender NULLS FIRST) AS BIGINT) AS customer_key, *
  FROM (
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
      c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
      coalesce(nullif(c.cst_gndr, 'n/a'), e.gen, 'n/a') AS gender, e.bdate AS birthdate,
      c.cst_create_date AS create_date
    FROM silver_crm_cust_info c
    LEFT JOIN silver_erp_cust_az12 e ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(e.cid, ' '))
    LEFT JOIN silver_erp_loc_a101 l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' ')))),
gold_dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST,
      product_id NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST, product_name NULLS FIRST,
      maintenance NULLS FIRST, product_cost NULLS FIRST, product_line NULLS FIRST, category_id NULLS FIRST)
      AS BIGINT) AS product_key, *
  FROM (
    SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
      p.cat_id AS category_id, g.cat AS category, g.subcat AS subcategory, g.maintenance,
      p.prd_cost AS product_cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
    FROM silver_crm_prd_info p
    LEFT JOIN silver_erp_px_cat_g1v2 g ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(g.id, ' '))
    WHERE p.prd_end_dt IS NULL)),
gold_fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
    s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
    s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_crm_sales_details s
  LEFT JOIN gold_dim_products p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))
  LEFT JOIN gold_dim_customers c ON s.sls_cust_id = c.customer_id)"""


def star_sql(select: str) -> str:
    """A DuckDB query over the whole star: ``select`` may read the CTEs
    silver_<table>, gold_dim_customers, gold_dim_products and gold_fact_sales."""
    return "WITH " + _gold_ctes_sql() + "\n" + select


DIM_CUSTOMERS_SQL = star_sql("SELECT " + ", ".join(DIM_CUSTOMERS_COLUMNS) + " FROM gold_dim_customers")
DIM_PRODUCTS_SQL = star_sql("SELECT " + ", ".join(DIM_PRODUCTS_COLUMNS) + " FROM gold_dim_products")
FACT_SALES_SQL = star_sql("SELECT " + ", ".join(FACT_SALES_COLUMNS) + " FROM gold_fact_sales")
