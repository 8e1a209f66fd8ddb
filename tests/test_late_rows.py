"""Customers and product versions that arrive late, the gate before gold, and reports on the layers."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.plans import checked_gold, gold, late_costs, late_customers, layer_reports, refresh
from strata.settings import RunSettings
from strata.sources.feeds import read_table
from strata.sources.warehouse import JointWrite, Warehouse
from tests.conftest import assert_same_rows, data_dir, duck_for, rows_of_spark


class Stop(Exception):
    """Stands for a lost process."""


def _new_warehouse(spark, scratch) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="late-", dir=scratch), "late_rows")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_customers_keep_keys_and_get_their_sales(spark, scale):
    folder = data_dir(scale)
    wh = jobs._take_late_customers(spark, folder)
    con = duck_for(folder)
    assert_same_rows(wh.read("gold", "dim_customers"), con, late_customers.REFRESH_DIM_CUSTOMERS_KEEPING_KEYS_SQL)
    assert_same_rows(wh.read("gold", "fact_sales"), con, late_customers.RELINK_SALES_TO_LATE_CUSTOMERS_SQL)


def test_late_customers_again_after_a_stop_and_after_a_row_vanished(spark, scratch, monkeypatch):
    folder, settings = data_dir("sf0.001"), RunSettings()
    wh = _new_warehouse(spark, scratch)
    feed = read_table(spark, folder, "crm_cust_info")
    late = F.col("cst_id") % 3 == 0

    def read(name):
        return feed.where(~late) if name == "crm_cust_info" else read_table(spark, folder, name)

    refresh.load_bronze(spark, read, wh)
    refresh.load_silver(spark, wh, settings)
    refresh.build_gold_layer(spark, wh, settings)
    tables = [("bronze", "crm_cust_info"), ("silver", "crm_cust_info"), ("gold", "dim_customers"), ("gold", "fact_sales")]

    def state():
        return [rows_of_spark(wh.read(*t)) for t in tables]

    before = state()
    with monkeypatch.context() as patch:
        patch.setattr(JointWrite, "commit", lambda self: (_ for _ in ()).throw(Stop()))
        with pytest.raises(Stop):
            late_customers.take_customers(wh, feed.where(late), settings)
    assert state() == before
    late_customers.take_customers(wh, feed.where(late), settings)
    after = state()
    assert len(after[2]) > len(before[2]) and set(before[2]) <= set(after[2])
    late_customers.take_customers(wh, feed.where(late), settings)
    assert state() == after

    # The row with the highest key goes; its key stays taken.
    stored = wh.read("gold", "dim_customers")
    highest = late_customers.highest_key(wh)
    fewer = stored.where(F.col("customer_key") < highest)
    again = late_customers.keep_keys(fewer, stored.drop("customer_key"), highest, settings).df
    assert {r.customer_key for r in again.collect()} == set(range(1, highest)) | {highest + 1}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_versions_restate_costs(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(jobs.restate_costs_after_late_versions(spark, folder), duck_for(folder),
                     late_costs.RESTATE_COSTS_AFTER_LATE_VERSIONS_SQL)


def test_late_versions_in_any_batches_give_the_same_costs(spark, scratch):
    folder, settings = data_dir("sf0.001"), RunSettings()
    wh = _new_warehouse(spark, scratch)
    products = read_table(spark, folder, "crm_prd_info")
    sales = jobs.silver_frames(spark, folder, settings)["crm_sales_details"]
    late_costs.store_costed_sales(wh, sales, products.where("prd_end_dt IS NULL"), settings)
    late = products.where("prd_end_dt IS NOT NULL")
    for part in (1, 0, 1):
        late_costs.restate_costs(wh, late.where(F.col("prd_id") % 2 == part), settings)
    assert_same_rows(late_costs.restated_months(wh), duck_for(folder), late_costs.RESTATE_COSTS_AFTER_LATE_VERSIONS_SQL)


def test_gold_is_published_only_with_linked_sales(spark, scratch):
    folder, settings = data_dir("sf0.001"), RunSettings()
    wh = _new_warehouse(spark, scratch)
    refresh.load_bronze(spark, lambda name: read_table(spark, folder, name), wh)
    refresh.load_silver(spark, wh, settings)
    first = checked_gold.publish_checked_gold(wh, settings, 100)
    held = {name: rows_of_spark(df) for name, df in wh.read_together("gold", checked_gold.TABLES).items()}
    assert first.published and len(held["fact_sales"]) == first.fact_rows > 0

    wh.overwrite(wh.read("silver", "crm_cust_info").limit(0), "silver", "crm_cust_info")
    second = checked_gold.publish_checked_gold(wh, settings)
    assert not second.published
    unlinked = gold.FACT_SALES_SQL.replace("FROM crm_cust_info", "FROM (SELECT * FROM crm_cust_info WHERE false)")
    assert second.null_customer_keys == second.fact_rows == len(duck_for(folder).execute(unlinked).fetchall())
    assert {name: rows_of_spark(df) for name, df in wh.read_together("gold", checked_gold.TABLES).items()} == held


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_layers_are_reconciled(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(jobs.reconcile_sales_across_layers(spark, folder), duck_for(folder),
                     layer_reports.RECONCILE_SALES_ACROSS_LAYERS_SQL)


def test_load_report_counts_failures_and_keeps_the_last_good_load(spark, scratch):
    folder = data_dir("sf0.001")
    wh = _new_warehouse(spark, scratch)

    def broken(name):
        rows = read_table(spark, folder, name)
        return rows.withColumn("prd_nm", F.raise_error(F.lit("unreadable"))) if name == "crm_prd_info" else rows

    refresh.load_bronze(spark, lambda name: read_table(spark, folder, name), wh)
    with pytest.raises(Exception, match="unreadable"):
        refresh.load_bronze(spark, broken, wh)
    report = {r.table_name: r for r in layer_reports.load_report(wh).collect()}
    assert (report["crm_cust_info"].loads_ok, report["crm_cust_info"].loads_failed) == (2, 0)
    assert (report["crm_prd_info"].loads_ok, report["crm_prd_info"].loads_failed) == (1, 1)
    assert report["crm_prd_info"].last_rows == read_table(spark, folder, "crm_prd_info").count()
    assert "unreadable" in report["crm_prd_info"].last_error and report["crm_cust_info"].last_error is None
    assert report["crm_sales_details"].loads_ok == 1
