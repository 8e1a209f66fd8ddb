"""Market-basket analysis: product pairs bought together in one order.

A pair can't be in more orders than either of its products, so products below
the threshold are dropped first.  The pairs of what is left of each order are
then counted directly.  Few products pass: at most the lines of all orders
divided by the threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import text_key

MIN_SUPPORT_SHARE = 0.0005
MIN_PAIR_ORDERS = 2


def basket_items(sales: DataFrame) -> DataFrame:
    """The distinct products (canonical keys) of each order number: sls_ord_num and item."""
    lines = sales.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
    return lines.select("sls_ord_num", text_key("sls_prd_key").alias("item")).distinct()


def frequent_pairs(sales: DataFrame, min_share: float = MIN_SUPPORT_SHARE,
                   min_orders: int = MIN_PAIR_ORDERS) -> DataFrame:
    """Pairs (a < b) in at least max(min_orders, ceil(min_share * N)) of the
    N baskets, with support, confidence (a -> b) and lift."""
    items = basket_items(sales).persist()
    n = items.agg(F.count_distinct("sls_ord_num")).first()[0]
    threshold = max(min_orders, math.ceil(min_share * n))
    singles = items.groupBy("item").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= threshold)
    baskets = items.join(singles, "item").groupBy("sls_ord_num").agg(F.array_sort(F.collect_list("item")).alias("items"))
    later = F.slice("items", F.col("at") + 2, F.size("items"))
    pairs = baskets.select("items", F.posexplode("items").alias("at", "product_a")).select("product_a", F.explode(later).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_orders")).where(F.col("pair_orders") >= threshold)
    a, b = (singles.select(F.col("item").alias(f"product_{x}"), F.col("orders").alias(f"{x}_orders")) for x in "ab")
    joined = pairs.join(a, "product_a").join(b, "product_b")
    return joined.select(
        "product_a", "product_b", "pair_orders",
        (F.col("pair_orders") / F.lit(n)).alias("support"),
        (F.col("pair_orders") / F.col("a_orders")).alias("confidence"),
        ((F.col("pair_orders") / F.lit(n)) / ((F.col("a_orders") / F.lit(n)) * (F.col("b_orders") / F.lit(n))))
        .alias("lift"))


# Reference SQL (DuckDB dialect): pairs counted by joining each order's
# distinct products with themselves, over the raw feeds.
def _pairs_sql() -> str:
    from strata.plans.silver import silver_ctes_sql
    return "WITH " + silver_ctes_sql() + """,
items AS (SELECT DISTINCT sls_ord_num AS o, upper(rtrim(sls_prd_key, ' ')) AS p FROM silver_crm_sales_details
          WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
n AS (SELECT count(DISTINCT o) AS n FROM items),
single AS (SELECT p, count(*) AS c FROM items GROUP BY p),
pairs AS (SELECT a.p AS product_a, b.p AS product_b, count(*) AS pair_orders
          FROM items a JOIN items b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2)
SELECT product_a, product_b, pair_orders, pair_orders / n AS support, pair_orders / sa.c AS confidence,
  (pair_orders / n) / ((sa.c / n) * (sb.c / n)) AS lift
FROM pairs, n, single sa, single sb
WHERE sa.p = product_a AND sb.p = product_b AND pair_orders >= greatest(2, ceil(0.0005 * n))"""


FREQUENT_PRODUCT_PAIRS_SQL = _pairs_sql()
