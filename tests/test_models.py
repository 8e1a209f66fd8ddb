"""Basket pairs against an exact SQL count; models against brute force and held-out data."""

from __future__ import annotations

import numpy as np
import pytest

from strata import jobs
from strata.plans import basket
from strata.plans.gold import star_sql
from tests.conftest import assert_same_rows, data_dir, duck_for

RFM_SQL = star_sql("""
SELECT customer_key, CAST(DATE '2026-01-01' - max(order_date) AS INTEGER) AS recency_days,
  count(DISTINCT order_number) AS frequency, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS monetary
FROM gold_fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_key""")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_frequent_pairs_match_exact_count(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(jobs.frequent_product_pairs(spark, folder), duck_for(folder), basket.FREQUENT_PRODUCT_PAIRS_SQL)


def test_frequent_pairs_small_baskets(spark):
    rows = [("O1", "a"), ("O1", "B "), ("O1", "b"), ("O2", "a"), ("O2", "b"), ("O3", "a"), ("O3", "c"),
            (None, "a"), ("O4", None)]
    sales = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string")
    got = {(r.product_a, r.product_b): r for r in basket.frequent_pairs(sales).collect()}
    assert set(got) == {("A", "B")}
    pair = got[("A", "B")]
    # Three baskets: the NULL order and the NULL product lines are left out.
    assert pair.pair_orders == 2 and pair.support == pytest.approx(2 / 3)
    assert pair.confidence == pytest.approx(2 / 3) and pair.lift == pytest.approx((2 / 3) / ((3 / 3) * (2 / 3)))


def test_forecast_trend_matches_least_squares(spark):
    folder = data_dir("sf0.01")
    got = jobs.monthly_revenue_forecast(spark, folder).collect()
    history = duck_for(folder).execute(star_sql("""
        SELECT p.category, CAST(date_trunc('month', f.order_date) AS DATE) AS m, coalesce(sum(f.sales_amount), 0)
        FROM gold_fact_sales f LEFT JOIN gold_dim_products p ON f.product_key = p.product_key
        WHERE f.order_date IS NOT NULL GROUP BY 1, 2""")).fetchall()
    last = max(m for _, m, _ in history)
    by_cat = {}
    for cat, m, v in history:
        idx = (m.year - last.year) * 12 + (m.month - last.month)
        by_cat.setdefault(cat, []).append((idx, float(v)))
    assert {r.category for r in got} == set(by_cat)
    for r in got:
        pts = np.array(by_cat[r.category])
        slope, intercept = np.polyfit(pts[:, 0], pts[:, 1], 1)
        assert r.slope == pytest.approx(slope, rel=1e-6, abs=1e-6)
        assert r.forecast_sales == pytest.approx(max(0.0, intercept + slope * r.months_ahead), rel=1e-6)
