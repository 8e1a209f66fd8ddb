"""Analytical reports over the gold star schema and the silver sales lines.

Reports aggregate the fact first and look dimension attributes up afterwards
wherever the grouping allows, so the large side is reduced (with map-side
partial aggregation, which also absorbs hot keys) before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import month_start, whole_years_between
from strata.functions.text import text_key
from strata.operators.joins import left_lookup
from strata.plans.gold import Star
from strata.plans.silver import product_version_keys, product_version_order
from strata.operators.windows import previous_value
from strata.settings import RunSettings


def _sum(col: str, name: str) -> "F.Column":
    return F.sum(col).cast("bigint").alias(name)


def _distinct(col: str, name: str):
    return F.countDistinct(col).alias(name)


def current_products_by_category(dim_products: DataFrame) -> DataFrame:
    return (dim_products.groupBy("category")
            .agg(F.count(F.lit(1)).alias("product_count"), _sum("product_cost", "total_cost")))


def sales_by_category_country(star: Star, settings: RunSettings) -> DataFrame:
    facts = star.enriched_facts(["category"], ["country"], settings)
    return facts.groupBy("category", "country").agg(
        _sum("sales_amount", "total_sales"), _sum("quantity", "total_quantity"),
        _distinct("order_number", "order_count"), F.count(F.lit(1)).alias("line_count"))


def monthly_sales_summary(star: Star, settings: RunSettings) -> DataFrame:
    facts = star.fact_sales.where(F.col("order_date").isNotNull())
    return facts.groupBy(month_start("order_date").alias("order_month")).agg(
        _sum("sales_amount", "total_sales"), _sum("quantity", "total_quantity"),
        _distinct("order_number", "order_count"), _distinct("customer_key", "customer_count"))


def customer_sales_report(star: Star, settings: RunSettings) -> DataFrame:
    # Grouped by order and by product at once, each sale is shuffled twice at most;
    # two distinct counts beside the sums would make three copies of it.
    keys = ["customer_key", "order_number", "product_key"]
    parts = (star.fact_sales.where(F.col("customer_key").isNotNull())
             .groupingSets([keys[:2], [keys[0], keys[2]]], *keys).agg(
                 F.grouping("product_key").alias("by_order"), F.sum("sales_amount").alias("sales"),
                 F.sum("quantity").alias("quantity"), F.min("order_date").alias("first"), F.max("order_date").alias("last")))
    by_order = F.col("by_order") == 1
    per_customer = parts.groupBy("customer_key").agg(
        F.count("order_number").alias("order_count"), F.sum(F.when(by_order, F.col("sales"))).alias("total_sales"),
        F.sum(F.when(by_order, F.col("quantity"))).alias("total_quantity"), F.count("product_key").alias("product_count"),
        F.min("first").alias("first_order_date"), F.max("last").alias("last_order_date"))
    first, last = F.col("first_order_date"), F.col("last_order_date")
    with_dim = left_lookup(
        per_customer, star.dim_customers.df, F.col("customer_key"), F.col("customer_key"),
        ["customer_id", "customer_number", "country"], settings.broadcast_max_rows, star.dim_customers.rows)
    return with_dim.select(
        "customer_key", "customer_id", "customer_number", "country", "order_count", "total_sales",
        "total_quantity", "product_count", "first_order_date", "last_order_date",
        (12 * (F.year(last) - F.year(first)) + (F.month(last) - F.month(first))).cast("int")
        .alias("lifespan_months"),
        F.when(F.col("order_count") > 0, F.col("total_sales") / F.col("order_count")).alias("avg_order_value"))


def product_sales_report(star: Star, settings: RunSettings) -> DataFrame:
    per_product = (star.fact_sales.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        _distinct("order_number", "order_count"), _distinct("customer_key", "customer_count"),
        _sum("sales_amount", "total_sales"), _sum("quantity", "total_quantity"),
        F.min("order_date").alias("first_sale_date"), F.max("order_date").alias("last_sale_date")))
    with_dim = left_lookup(
        per_product, star.dim_products.df, F.col("product_key"), F.col("product_key"),
        ["product_number", "product_name", "category"], settings.broadcast_max_rows, star.dim_products.rows)
    return with_dim.select(
        "product_key", "product_number", "product_name", "category", "order_count", "customer_count",
        "total_sales", "total_quantity",
        F.when(F.col("total_quantity") != 0, F.col("total_sales") / F.col("total_quantity"))
        .alias("avg_selling_price"),
        "first_sale_date", "last_sale_date")


def top_products_per_category(star: Star, settings: RunSettings, top: int = 5) -> DataFrame:
    """Products ranked by sales within their category; ties share a rank, so
    a category may list more than ``top`` products.  The rank filter lets
    Spark keep only the top rows per category on each side of the shuffle."""
    per_product = (star.fact_sales.where(F.col("product_key").isNotNull()).groupBy("product_key")
                   .agg(_sum("sales_amount", "total_sales")).where(F.col("total_sales").isNotNull()))
    with_dim = left_lookup(
        per_product, star.dim_products.df, F.col("product_key"), F.col("product_key"),
        ["product_number", "product_name", "category"], settings.broadcast_max_rows, star.dim_products.rows)
    w = Window.partitionBy("category").orderBy(F.col("total_sales").desc())
    ranked = with_dim.withColumn("sales_rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("sales_rank") <= top).select(
        "category", "product_key", "product_number", "product_name", "total_sales", "sales_rank")


def _customer_months(star: Star) -> DataFrame:
    """Distinct (customer, order month) pairs with each customer's first month."""
    active = (star.fact_sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_key", month_start("order_date").alias("order_month")).distinct())
    w = Window.partitionBy("customer_key")
    return active.withColumn("first_month", F.min("order_month").over(w))


def customer_cohort_retention(star: Star, settings: RunSettings) -> DataFrame:
    months = _customer_months(star)
    offset = F.months_between("order_month", "first_month").cast("int")
    active = (months.groupBy(F.col("first_month").alias("cohort_month"), offset.alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = (months.where(F.col("order_month") == F.col("first_month"))
             .groupBy(F.col("first_month").alias("cohort_month")).agg(F.count(F.lit(1)).alias("cohort_size")))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def new_vs_returning_customers(star: Star, settings: RunSettings) -> DataFrame:
    months = _customer_months(star)
    is_new = F.col("order_month") == F.col("first_month")
    return months.groupBy("order_month").agg(
        F.count_if(is_new).alias("new_customers"), F.count_if(~is_new).alias("returning_customers"))


def cumulative_monthly_sales(star: Star, settings: RunSettings) -> DataFrame:
    """Running total and three-month moving average.  The window runs over
    the monthly aggregate (one row per calendar month), not over sales rows."""
    monthly = (star.fact_sales.where(F.col("order_date").isNotNull())
               .groupBy(month_start("order_date").alias("order_month"))
               .agg(_sum("sales_amount", "monthly_sales")))
    ordered = Window.orderBy("order_month")
    return monthly.select(
        "order_month", "monthly_sales",
        F.sum("monthly_sales").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("bigint").alias("running_total"),
        F.avg("monthly_sales").over(ordered.rowsBetween(-2, Window.currentRow)).alias("moving_avg_3"))


def category_yoy_growth(star: Star, settings: RunSettings) -> DataFrame:
    facts = star.enriched_facts(["category"], [], settings).where(F.col("order_date").isNotNull())
    yearly = facts.groupBy("category", F.year("order_date").cast("int").alias("order_year")).agg(
        _sum("sales_amount", "total_sales"))
    prev = yearly.select(F.col("category").alias("p_category"), (F.col("order_year") + 1).alias("p_year"),
                         F.col("total_sales").alias("prev_year_sales"))
    joined = yearly.join(prev, F.col("category").eqNullSafe(F.col("p_category"))
                         & (F.col("order_year") == F.col("p_year")), "left")
    return joined.select(
        "category", "order_year", "total_sales", "prev_year_sales",
        F.when(F.col("prev_year_sales") != 0,
               (F.col("total_sales") - F.col("prev_year_sales")) / F.col("prev_year_sales") * 100)
        .alias("growth_pct"))


def product_line_share(star: Star, settings: RunSettings) -> DataFrame:
    facts = star.enriched_facts(["product_line"], [], settings)
    per_line = facts.groupBy("product_line").agg(_sum("sales_amount", "total_sales"),
                                                 F.count(F.lit(1)).alias("line_count"))
    grand = F.sum("total_sales").over(Window.partitionBy(F.lit(1)))
    return per_line.select("product_line", "total_sales", "line_count",
                           (F.col("total_sales") / grand * 100).alias("share_pct"))


def gross_margin_by_category(star: Star, settings: RunSettings) -> DataFrame:
    facts = (star.enriched_facts(["category", "product_cost"], [], settings)
             .where(F.col("product_key").isNotNull()))
    per_cat = facts.groupBy("category").agg(
        _sum("sales_amount", "revenue"),
        F.sum(F.col("quantity").cast("bigint") * F.col("product_cost")).cast("bigint").alias("cost"))
    margin = F.col("revenue") - F.col("cost")
    return per_cat.select("category", "revenue", "cost", margin.alias("margin"),
                          F.when(F.col("revenue") != 0, margin / F.col("revenue") * 100).alias("margin_pct"))


def sales_by_age_band(star: Star, settings: RunSettings) -> DataFrame:
    facts = star.enriched_facts([], ["birthdate"], settings)
    band = (F.floor(whole_years_between("birthdate", settings.as_of) / 10) * 10).cast("int")
    return facts.groupBy(band.alias("age_band")).agg(
        _distinct("customer_key", "customer_count"), _distinct("order_number", "order_count"),
        _sum("sales_amount", "total_sales"))


def sales_by_gender_marital(star: Star, settings: RunSettings) -> DataFrame:
    facts = star.enriched_facts([], ["gender", "marital_status"], settings)
    return facts.groupBy("gender", "marital_status").agg(
        _distinct("customer_key", "customer_count"), _sum("sales_amount", "total_sales"),
        _sum("quantity", "total_quantity"),
        (F.sum("sales_amount") / F.count("sales_amount")).alias("avg_line_sales"))


def unsold_current_products(star: Star, settings: RunSettings) -> DataFrame:
    sold = star.fact_sales.where(F.col("product_key").isNotNull()).select("product_key").distinct()
    return (star.dim_products.df.join(sold, "product_key", "left_anti")
            .select("product_key", "product_number", "product_name", "category", "start_date"))


def customers_without_sales(star: Star, settings: RunSettings) -> DataFrame:
    buyers = star.fact_sales.where(F.col("customer_key").isNotNull()).select("customer_key").distinct()
    return (star.dim_customers.df.join(buyers, "customer_key", "left_anti")
            .select("customer_key", "customer_id", "customer_number", "country", "create_date"))


# Reports over silver sales lines ---------------------------------------------

def order_summary(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("sls_ord_num").isNotNull()).groupBy(F.col("sls_ord_num").alias("order_number")).agg(
        F.count(F.lit(1)).alias("line_count"), _sum("sls_sales", "total_sales"),
        _sum("sls_quantity", "total_quantity"), _distinct("sls_cust_id", "customer_count"),
        F.min("sls_cust_id").alias("customer_id"), F.min("sls_order_dt").alias("order_date"),
        F.max("sls_ship_dt").alias("last_ship_date"))


def orders_per_customer_histogram(sales: DataFrame) -> DataFrame:
    per_customer = (sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_ord_num").isNotNull())
                    .groupBy("sls_cust_id").agg(F.countDistinct("sls_ord_num").alias("n_orders")))
    return per_customer.groupBy("n_orders").agg(F.count(F.lit(1)).alias("customer_count"))


def shipping_lead_times(sales: DataFrame) -> DataFrame:
    rows = sales.where(F.col("sls_order_dt").isNotNull())
    days = F.when(F.col("sls_ship_dt").isNotNull(), F.datediff("sls_ship_dt", "sls_order_dt"))
    return rows.groupBy(month_start("sls_order_dt").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count("sls_ship_dt").alias("shipped_lines"),
        F.avg(days).alias("avg_days_to_ship"), F.max(days).cast("int").alias("max_days_to_ship"),
        F.count_if(F.col("sls_ship_dt") > F.col("sls_due_dt")).alias("late_lines"),
        F.count_if(F.col("sls_ship_dt") < F.col("sls_order_dt")).alias("early_ship_lines"))


def approx_distinct_customers_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per month: a fixed-size sketch per group, merged
    across partitions, instead of shuffling every (month, customer) pair."""
    rows = sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    return rows.groupBy(month_start("sls_order_dt").alias("order_month")).agg(
        F.approx_count_distinct("sls_cust_id", rsd).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).alias("line_count"))


def approx_order_value_quantiles(sales: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                 accuracy: int = 10_000) -> DataFrame:
    """Order value quantiles from a mergeable quantile sketch (rank error
    about 1/accuracy of the order count)."""
    orders = (sales.where(F.col("sls_ord_num").isNotNull()).groupBy("sls_ord_num")
              .agg(F.sum("sls_sales").cast("bigint").alias("order_value"))
              .where(F.col("order_value").isNotNull()))
    agg = orders.agg(F.percentile_approx("order_value", list(quantiles), accuracy).alias("v"),
                     F.count(F.lit(1)).alias("n_orders"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("v").alias("value"))
    return agg.select(F.explode(pairs).alias("p"), "n_orders").select(
        F.col("p.quantile").alias("quantile"), F.col("p.value").cast("bigint").alias("order_value"), "n_orders")


def sales_with_product_version_as_of(sales: DataFrame, products: DataFrame, settings: RunSettings) -> DataFrame:
    """Each sale with the product version valid on its order date: an
    equi-join on the product key plus a date-range condition, so only the
    versions of one product are compared (no cross product)."""
    versions = products.select(F.col("prd_key").alias("v_key"), F.col("prd_id").alias("product_id"),
                               "cat_id", F.col("prd_cost").alias("unit_cost"),
                               F.col("prd_start_dt").alias("v_start"), F.col("prd_end_dt").alias("v_end"))
    in_range = (F.col("v_start") <= F.col("sls_order_dt")) & (
        F.col("v_end").isNull() | (F.col("sls_order_dt") <= F.col("v_end")))
    joined = left_lookup(
        sales.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales"),
        versions, text_key("sls_prd_key"), text_key("v_key"), ["product_id", "cat_id", "unit_cost"],
        settings.broadcast_max_rows, also=in_range, also_reads=["v_start", "v_end"])
    return joined.select(
        F.col("sls_ord_num").alias("order_number"), "sls_prd_key", F.col("sls_order_dt").alias("order_date"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_sales").alias("sales_amount"),
        "product_id", "cat_id", "unit_cost",
        (F.col("sls_quantity").cast("bigint") * F.col("unit_cost")).alias("line_cost"))


def product_cost_changes(bronze_products: DataFrame) -> DataFrame:
    """Cost change of each product version against the version it replaced,
    with versions ordered as in the silver product history."""
    cost = F.coalesce(F.col("prd_cost"), F.lit(0))
    keys, order = product_version_keys(), product_version_order()
    df = bronze_products.select(
        "*", previous_value(cost, keys, order).alias("prev_cost"),
        F.lag(F.lit(1)).over(Window.partitionBy(*keys).orderBy(*order)).alias("has_prev"))
    return df.where(F.col("has_prev").isNotNull()).select(
        F.translate(F.substring("prd_key", 1, 5), "-", "_").alias("cat_id"),
        F.substring("prd_key", 7, 1 << 30).alias("prd_key"), "prd_id",
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"), F.col("prev_cost").cast("int").alias("prev_cost"),
        cost.cast("int").alias("prd_cost"), (cost - F.col("prev_cost")).cast("int").alias("cost_change"))


def unmatched_erp_records(crm: DataFrame, erp: DataFrame, loc: DataFrame) -> DataFrame:
    """ERP ids (per source, exact text) whose key matches no CRM customer."""
    crm_keys = crm.where(F.col("cst_key").isNotNull()).select(text_key("cst_key").alias("k")).distinct()
    out = None
    for source, df in (("demographics", erp), ("locations", loc)):
        per_id = (df.where(F.col("cid").isNotNull()).groupBy("cid").agg(F.count(F.lit(1)).alias("row_count"))
                  .withColumn("k", text_key("cid")))
        part = per_id.join(crm_keys, "k", "left_anti").select(F.lit(source).alias("source"), "cid", "row_count")
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL (DuckDB dialect) for the reports under the default settings,
# over the raw feeds registered as views under their own names.
def _star_sql(select: str) -> str:
    from strata.plans.gold import star_sql
    return star_sql(select)


_ENRICHED = """enriched AS (
  SELECT f.*, p.category, p.product_line, p.product_cost, c.country, c.gender, c.marital_status, c.birthdate
  FROM gold_fact_sales f
  LEFT JOIN gold_dim_products p ON f.product_key = p.product_key
  LEFT JOIN gold_dim_customers c ON f.customer_key = c.customer_key)"""


def _enriched_sql(select: str) -> str:
    return _star_sql(", " + _ENRICHED + "\n" + select)


CURRENT_PRODUCTS_BY_CATEGORY_SQL = _star_sql("""
SELECT category, count(*) AS product_count, CAST(sum(product_cost) AS BIGINT) AS total_cost
FROM gold_dim_products GROUP BY category""")

SALES_BY_CATEGORY_COUNTRY_SQL = _enriched_sql("""
SELECT category, country, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
  CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT order_number) AS order_count,
  count(*) AS line_count
FROM enriched GROUP BY category, country""")

MONTHLY_SALES_SUMMARY_SQL = _star_sql("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
  CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT order_number) AS order_count,
  count(DISTINCT customer_key) AS customer_count
FROM gold_fact_sales WHERE order_date IS NOT NULL GROUP BY 1""")

CUSTOMER_SALES_REPORT_SQL = _star_sql("""
SELECT a.customer_key, c.customer_id, c.customer_number, c.country, a.order_count, a.total_sales, a.total_quantity,
  a.product_count, a.first_order_date, a.last_order_date,
  CAST(12 * (year(a.last_order_date) - year(a.first_order_date))
    + (month(a.last_order_date) - month(a.first_order_date)) AS INTEGER) AS lifespan_months,
  CASE WHEN a.order_count > 0 THEN a.total_sales / a.order_count END AS avg_order_value
FROM (SELECT customer_key, count(DISTINCT order_number) AS order_count, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
        CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT product_key) AS product_count,
        min(order_date) AS first_order_date, max(order_date) AS last_order_date
      FROM gold_fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key) a
LEFT JOIN gold_dim_customers c ON a.customer_key = c.customer_key""")

PRODUCT_SALES_REPORT_SQL = _star_sql("""
SELECT a.product_key, p.product_number, p.product_name, p.category, a.order_count, a.customer_count, a.total_sales,
  a.total_quantity, CASE WHEN a.total_quantity <> 0 THEN a.total_sales / a.total_quantity END AS avg_selling_price,
  a.first_sale_date, a.last_sale_date
FROM (SELECT product_key, count(DISTINCT order_number) AS order_count, count(DISTINCT customer_key) AS customer_count,
        CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
        min(order_date) AS first_sale_date, max(order_date) AS last_sale_date
      FROM gold_fact_sales WHERE product_key IS NOT NULL GROUP BY product_key) a
LEFT JOIN gold_dim_products p ON a.product_key = p.product_key""")

TOP_PRODUCTS_PER_CATEGORY_SQL = _star_sql("""
SELECT category, product_key, product_number, product_name, total_sales, sales_rank FROM (
  SELECT p.category, a.product_key, p.product_number, p.product_name, a.total_sales,
    CAST(rank() OVER (PARTITION BY p.category ORDER BY a.total_sales DESC) AS INTEGER) AS sales_rank
  FROM (SELECT product_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM gold_fact_sales
        WHERE product_key IS NOT NULL GROUP BY product_key HAVING sum(sales_amount) IS NOT NULL) a
  LEFT JOIN gold_dim_products p ON a.product_key = p.product_key)
WHERE sales_rank <= 5""")

_CUSTOMER_MONTHS = """, months AS (
  SELECT customer_key, order_month, min(order_month) OVER (PARTITION BY customer_key) AS first_month
  FROM (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS order_month
        FROM gold_fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL))"""

CUSTOMER_COHORT_RETENTION_SQL = _star_sql(_CUSTOMER_MONTHS + """
SELECT a.cohort_month, a.month_offset, s.cohort_size, a.active_customers,
  a.active_customers / s.cohort_size AS retention
FROM (SELECT first_month AS cohort_month,
        CAST(datediff('month', first_month, order_month) AS INTEGER) AS month_offset, count(*) AS active_customers
      FROM months GROUP BY 1, 2) a
JOIN (SELECT first_month AS cohort_month, count(*) AS cohort_size FROM months
      WHERE order_month = first_month GROUP BY 1) s ON a.cohort_month = s.cohort_month""")

NEW_VS_RETURNING_CUSTOMERS_SQL = _star_sql(_CUSTOMER_MONTHS + """
SELECT order_month, count(*) FILTER (WHERE order_month = first_month) AS new_customers,
  count(*) FILTER (WHERE order_month > first_month) AS returning_customers
FROM months GROUP BY order_month""")

CUMULATIVE_MONTHLY_SALES_SQL = _star_sql("""
SELECT order_month, monthly_sales,
  CAST(sum(monthly_sales) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
    AS running_total,
  avg(monthly_sales) OVER (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
        CAST(sum(sales_amount) AS BIGINT) AS monthly_sales
      FROM gold_fact_sales WHERE order_date IS NOT NULL GROUP BY 1)""")

CATEGORY_YOY_GROWTH_SQL = _enriched_sql("""
, yearly AS (SELECT category, CAST(year(order_date) AS INTEGER) AS order_year,
    CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM enriched WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT y.category, y.order_year, y.total_sales, p.total_sales AS prev_year_sales,
  CASE WHEN p.total_sales <> 0 THEN (y.total_sales - p.total_sales) / p.total_sales * 100 END AS growth_pct
FROM yearly y LEFT JOIN yearly p ON y.category IS NOT DISTINCT FROM p.category AND p.order_year = y.order_year - 1""")

PRODUCT_LINE_SHARE_SQL = _enriched_sql("""
SELECT product_line, CAST(sum(sales_amount) AS BIGINT) AS total_sales, count(*) AS line_count,
  sum(sales_amount) / (SELECT sum(sales_amount) FROM enriched) * 100 AS share_pct
FROM enriched GROUP BY product_line""")

GROSS_MARGIN_BY_CATEGORY_SQL = _enriched_sql("""
SELECT category, revenue, cost, revenue - cost AS margin,
  CASE WHEN revenue <> 0 THEN (revenue - cost) / revenue * 100 END AS margin_pct
FROM (SELECT category, CAST(sum(sales_amount) AS BIGINT) AS revenue,
        CAST(sum(CAST(quantity AS BIGINT) * product_cost) AS BIGINT) AS cost
      FROM enriched WHERE product_key IS NOT NULL GROUP BY category)""")

SALES_BY_AGE_BAND_SQL = _enriched_sql("""
SELECT CAST(floor((2026 - year(birthdate) - CASE WHEN month(birthdate) > 1 OR (month(birthdate) = 1
    AND day(birthdate) > 1) THEN 1 ELSE 0 END) / 10) * 10 AS INTEGER) AS age_band,
  count(DISTINCT customer_key) AS customer_count, count(DISTINCT order_number) AS order_count,
  CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM enriched GROUP BY 1""")

SALES_BY_GENDER_MARITAL_SQL = _enriched_sql("""
SELECT gender, marital_status, count(DISTINCT customer_key) AS customer_count,
  CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
  sum(sales_amount) / count(sales_amount) AS avg_line_sales
FROM enriched GROUP BY gender, marital_status""")

UNSOLD_CURRENT_PRODUCTS_SQL = _star_sql("""
SELECT product_key, product_number, product_name, category, start_date FROM gold_dim_products
WHERE product_key NOT IN (SELECT product_key FROM gold_fact_sales WHERE product_key IS NOT NULL)""")

CUSTOMERS_WITHOUT_SALES_SQL = _star_sql("""
SELECT customer_key, customer_id, customer_number, country, create_date FROM gold_dim_customers
WHERE customer_key NOT IN (SELECT customer_key FROM gold_fact_sales WHERE customer_key IS NOT NULL)""")


def _silver_sql(select: str) -> str:
    from strata.plans.silver import silver_ctes_sql
    return "WITH " + silver_ctes_sql() + "\n" + select


ORDER_SUMMARY_SQL = _silver_sql("""
SELECT sls_ord_num AS order_number, count(*) AS line_count, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
  CAST(sum(sls_quantity) AS BIGINT) AS total_quantity, count(DISTINCT sls_cust_id) AS customer_count,
  min(sls_cust_id) AS customer_id, min(sls_order_dt) AS order_date, max(sls_ship_dt) AS last_ship_date
FROM silver_crm_sales_details WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num""")

ORDERS_PER_CUSTOMER_HISTOGRAM_SQL = _silver_sql("""
SELECT n_orders, count(*) AS customer_count FROM (
  SELECT sls_cust_id, count(DISTINCT sls_ord_num) AS n_orders FROM silver_crm_sales_details
  WHERE sls_cust_id IS NOT NULL AND sls_ord_num IS NOT NULL GROUP BY sls_cust_id) GROUP BY n_orders""")

SHIPPING_LEAD_TIMES_SQL = _silver_sql("""
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, count(*) AS lines,
  count(sls_ship_dt) AS shipped_lines, avg(sls_ship_dt - sls_order_dt) AS avg_days_to_ship,
  CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_days_to_ship,
  count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS late_lines,
  count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS early_ship_lines
FROM silver_crm_sales_details WHERE sls_order_dt IS NOT NULL GROUP BY 1""")

SALES_WITH_PRODUCT_VERSION_AS_OF_SQL = _silver_sql("""
SELECT s.sls_ord_num AS order_number, s.sls_prd_key, s.sls_order_dt AS order_date, s.sls_quantity AS quantity,
  s.sls_sales AS sales_amount, p.prd_id AS product_id, p.cat_id, p.prd_cost AS unit_cost,
  CAST(s.sls_quantity AS BIGINT) * p.prd_cost AS line_cost
FROM silver_crm_sales_details s
LEFT JOIN silver_crm_prd_info p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.prd_key, ' '))
  AND p.prd_start_dt <= s.sls_order_dt AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)""")

PRODUCT_COST_CHANGES_SQL = """
SELECT replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, substr(prd_key, 7) AS prd_key, prd_id,
  CAST(prd_start_dt AS DATE) AS prd_start_dt, CAST(prev_cost AS INTEGER) AS prev_cost,
  CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost, CAST(coalesce(prd_cost, 0) - prev_cost AS INTEGER) AS cost_change
FROM (SELECT *, lag(coalesce(prd_cost, 0)) OVER w AS prev_cost, row_number() OVER w AS rn FROM crm_prd_info
      WINDOW w AS (PARTITION BY upper(rtrim(prd_key, ' ')) ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST,
        coalesce(prd_cost, 0), prd_key NULLS FIRST, prd_nm NULLS FIRST, prd_line NULLS FIRST, prd_end_dt NULLS FIRST))
WHERE rn > 1"""

UNMATCHED_ERP_RECORDS_SQL = _silver_sql("""
SELECT 'demographics' AS source, cid, count(*) AS row_count FROM silver_erp_cust_az12 e
WHERE cid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_crm_cust_info c
  WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(e.cid, ' ')))
GROUP BY cid
UNION ALL
SELECT 'locations', cid, count(*) FROM silver_erp_loc_a101 l
WHERE cid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_crm_cust_info c
  WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' ')))
GROUP BY cid""")
