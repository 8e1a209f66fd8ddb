"""Reports match their reference SQL on the test tables."""

from __future__ import annotations

import datetime as dt

import pytest

from strata import jobs
from strata.plans import gold, reports
from strata.settings import RunSettings
from tests.conftest import assert_same_rows, data_dir, duck_for

NAMES = ["sales_by_category_country", "monthly_sales_summary", "customer_sales_report", "product_sales_report",
         "top_products_per_category", "customer_cohort_retention", "new_vs_returning_customers",
         "cumulative_monthly_sales", "category_yoy_growth", "product_line_share", "gross_margin_by_category",
         "sales_by_age_band", "sales_by_gender_marital", "unsold_current_products", "customers_without_sales",
         "order_summary", "orders_per_customer_histogram", "shipping_lead_times",
         "sales_with_product_version_as_of", "product_cost_changes", "unmatched_erp_records"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    sql = getattr(reports, name.upper() + "_SQL")
    assert_same_rows(getattr(jobs, name)(spark, folder), duck_for(folder), sql)


def test_first_customer_report_copies_each_sale_twice_at_most_and_keeps_none(spark):
    folder = data_dir("sf0.001")
    jobs.forget_stars()
    plan = jobs.customer_sales_report(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    expanded = next(line for line in plan.splitlines() if "Expand [" in line)
    copies = expanded.count("[") - 2  # the list of copies and the names of their columns
    assert copies == 2
    assert "InMemoryRelation [order_number" not in plan


def test_customer_report_counts_orders_and_products_without_missing_ones(spark):
    day = dt.date(2025, 1, 1)
    sales = [(1, "a", 1, 5, 1, day), (1, "a", 2, 7, None, None), (1, None, 2, None, 2, day), (1, "b", None, 1, 1, day),
             (2, None, None, None, None, None), (None, "c", 1, 9, 9, day)]
    fact = spark.createDataFrame(
        sales, "customer_key long, order_number string, product_key long, sales_amount int, quantity int, order_date date")
    customers = gold.Dimension(spark.createDataFrame(
        [(1, 10, "x", "DE"), (2, 20, "y", None)], "customer_key long, customer_id long, customer_number string, country string"), 2)
    report = reports.customer_sales_report(gold.Star(customers, customers, fact), RunSettings())
    got = report.orderBy("customer_key").select("order_count", "total_sales", "total_quantity", "product_count").collect()
    assert [tuple(r) for r in got] == [(2, 13, 4, 2), (0, None, None, 0)]
