"""Customer upserts and type 2 product history merges."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.plans import history
from strata.settings import RunSettings
from strata.sources.feeds import CRM_CUST_INFO, read_table
from strata.sources.warehouse import Warehouse
from tests.conftest import assert_same_rows, data_dir, duck_for, rows_of_spark


@pytest.mark.parametrize("name,sql", [
    ("upsert_silver_customers", history.UPSERT_SILVER_CUSTOMERS_SQL),
    ("merge_product_history_scd2", history.MERGE_PRODUCT_HISTORY_SCD2_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_matches_sql(spark, name, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), duck_for(folder), sql)


def test_merges_are_idempotent(spark, scratch):
    folder = data_dir("odd")
    settings = RunSettings()
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="merge-", dir=scratch))
    feed = read_table(spark, folder, "crm_cust_info")
    date = F.col("cst_create_date")
    history.store_customers(wh, feed.where(date.isNull() | (date < F.lit(dt.date(2025, 1, 1)))), settings)
    batch = feed.where(date >= F.lit(dt.date(2025, 1, 1)))
    once = rows_of_spark(history.upsert_customers(wh, batch, dt.datetime(2026, 1, 2), settings))
    twice = rows_of_spark(history.upsert_customers(wh, batch, dt.datetime(2026, 1, 3), settings))
    assert once == twice

    products = read_table(spark, folder, "crm_prd_info")
    start = F.col("prd_start_dt")
    cutoff = F.lit(dt.datetime(2021, 1, 1))
    history.store_product_history(wh, products.where(start.isNull() | (start < cutoff)), settings)
    once = rows_of_spark(history.merge_product_versions(wh, products.where(start >= cutoff),
                                                        dt.datetime(2026, 1, 2), settings))
    twice = rows_of_spark(history.merge_product_versions(wh, products.where(start >= cutoff),
                                                         dt.datetime(2026, 1, 3), settings))
    assert once == twice
    merged = wh.read(*history.PRODUCTS)
    open_versions = merged.where(F.col("prd_end_dt").isNull()).groupBy(
        F.upper("cat_id"), F.upper(F.rtrim("prd_key"))).count()
    assert open_versions.where("count > 1 ").count() <= merged.where(F.col("prd_start_dt").isNull()).count()


def dealt(feed, columns, number, of):
    """A share of a feed's rows; equal rows stay together."""
    return feed.where(F.pmod(F.xxhash64(*columns), F.lit(of)) == number)


def test_a_new_initial_load_replaces_all_buckets(spark, scratch):
    settings = RunSettings()
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="merge-", dir=scratch))
    feed = read_table(spark, data_dir("odd"), "crm_cust_info").where("cst_id IS NOT NULL")
    history.store_customers(wh, feed, settings)
    one = feed.limit(1)
    history.store_customers(wh, one, settings)
    assert wh.read_buckets(*history.CUSTOMERS).count() == 1


def test_equal_dates_are_decided_by_raw_text(spark, scratch):
    """Names made up for the test: a leading space sorts before letters, but is trimmed."""
    settings, day = RunSettings(), dt.date(2025, 5, 5)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="merge-", dir=scratch))
    rows = [(1, "K", name, "L", "M", "F", day) for name in (" Zoe", "Anna")]
    history.store_customers(wh, spark.createDataFrame(rows[:1], CRM_CUST_INFO), settings)
    got = history.upsert_customers(wh, spark.createDataFrame(rows[1:], CRM_CUST_INFO), dt.datetime(2026, 1, 2), settings)
    assert [(r.cst_firstname, r.dwh_create_date) for r in got.collect()] == [("Zoe", settings.load_time)]
