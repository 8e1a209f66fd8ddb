"""Loading deliveries into the stored fact, the delivery backlog, and the customer history."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import customer_history, feed_load, refresh
from strata.settings import RunSettings
from strata.sources.feeds import CRM_CUST_INFO, ERP_CUST_AZ12, read_table
from strata.sources.warehouse import JointWrite, Warehouse
from strata.streaming import delivery_backlog as backlog
from tests.conftest import assert_same_rows, data_dir, duck_for, rows_of_spark


class Stop(Exception):
    """Stands for a lost process."""


@pytest.fixture(scope="module")
def built(spark, scratch):
    """A folder with odd feeds and a warehouse built from them."""
    folder, settings = data_dir("odd"), RunSettings()
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="load-", dir=scratch))
    refresh.load_bronze(spark, lambda name: read_table(spark, folder, name), wh)
    refresh.load_silver(spark, wh, settings)
    refresh.build_gold_layer(spark, wh, settings)
    return folder, wh


def test_loads_that_stop_anywhere_lose_and_repeat_nothing(spark, built, monkeypatch):
    folder, wh = built
    settings = RunSettings()
    lines = read_table(spark, folder, "sales_feed_lines")
    before = rows_of_spark(wh.read("gold", "fact_sales"))
    first = lines.where(F.col("batch_id") % 2 == 0)

    real_append, real_commit = JointWrite.append, JointWrite.commit
    for step in range(4):
        done = []

        def append(self, df, layer, table):
            if len(done) == step:
                raise Stop
            done.append(table)
            return real_append(self, df, layer, table)

        def commit(self):
            raise Stop

        monkeypatch.setattr(JointWrite, "append", append)
        monkeypatch.setattr(JointWrite, "commit", commit)
        with pytest.raises(Stop):
            feed_load.load_sales_feed(wh, first, settings)
        assert rows_of_spark(wh.read("gold", "fact_sales")) == before
    monkeypatch.setattr(JointWrite, "append", real_append)
    monkeypatch.setattr(JointWrite, "commit", real_commit)

    feed_load.load_sales_feed(wh, first, settings)
    once = feed_load.load_sales_feed(wh, lines, settings).count()
    assert feed_load.load_sales_feed(wh, lines, settings).count() == once > len(before)
    assert once == spark.table("gold.fact_sales").count()
    assert wh.read("silver", "crm_sales_details").count() > wh.read("bronze", "crm_sales_details").count()

    # A refresh starts silver anew; the fact must follow before the next load.
    refresh.load_silver(spark, wh, settings)
    with pytest.raises(ValueError, match="build the gold layer"):
        feed_load.load_sales_feed(wh, lines, settings)
    refresh.build_gold_layer(spark, wh, settings)
    assert rows_of_spark(wh.read("gold", "fact_sales")) == before
    assert_same_rows(feed_load.load_sales_feed(wh, lines, settings), duck_for(folder), feed_load.LOAD_SALES_FEED_INTO_GOLD_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customer_history_matches_sql(spark, scale):
    feeds = [read_table(spark, data_dir(scale), n) for n in ("crm_cust_info", "erp_cust_az12", "erp_loc_history")]
    history = customer_history.dim_customers_history(*feeds, RunSettings())
    assert_same_rows(history, duck_for(data_dir(scale)), customer_history.DIM_CUSTOMERS_HISTORY_SQL)


def test_customer_history_of_one_customer(spark):
    """A customer made up for the test, with NULL dates, a repeated row and two locations on one day."""
    def day(d):
        return dt.date(2024, 1, d)

    crm = [(1, "K1", "A", "B", "S", "X", None), (1, "K1", "A", "B", "S", "F", day(5)), (1, "K1", "A", "B", "S", "F", day(5)),
           (1, "K1", "A", "B", "S", "F", day(7)), (1, "K1", "A", "B", "M", "F", day(9))]
    places = [("K-1", "US", day(3)), ("k1 ", "DE", day(7)), ("K1", "France", day(7)), ("K1", "France", day(8)), (None, "DE", day(8))]
    got = customer_history.dim_customers_history(
        spark.createDataFrame(crm, CRM_CUST_INFO), spark.createDataFrame([("NASK1", None, "male")], ERP_CUST_AZ12),
        spark.createDataFrame(places, "cid string, cntry string, changed_on date"), RunSettings())
    assert [tuple(r)[2:] for r in got.orderBy(F.col("valid_from").asc_nulls_first()).collect()] == [
        ("Single", "Male", None, None, day(2)), ("Single", "Male", "United States", day(3), day(4)),
        ("Single", "Female", "United States", day(5), day(6)), ("Single", "Female", "France", day(7), day(8)),
        ("Married", "Female", "France", day(9), None)]


def test_backlog_counts_each_line_once_in_any_order(spark, scratch):
    folder = data_dir("odd")
    manifest = read_table(spark, folder, "sales_feed_manifest")
    for order in (F.col("line_no").desc(), F.col("received_at")):
        landing = tempfile.mkdtemp(prefix="landing-", dir=scratch)
        wh = Warehouse(spark, tempfile.mkdtemp(prefix="backlog-", dir=scratch))
        lines = read_table(spark, folder, "sales_feed_lines").orderBy(order)
        for part in range(3):
            lines.where(F.col("line_no") % 3 == part).coalesce(1).write.parquet(f"{landing}/part={part}")
            backlog.follow_deliveries(spark, f"{landing}/*", wh)
        backlog.follow_deliveries(spark, f"{landing}/*", wh)
        got = backlog.delivery_backlog(backlog.latest_totals(wh), manifest)
        assert_same_rows(got, duck_for(folder), backlog.SALES_FEED_BACKLOG_SQL)
    empty = Warehouse(spark, tempfile.mkdtemp(prefix="backlog-", dir=scratch))
    assert backlog.delivery_backlog(backlog.latest_totals(empty), manifest).count() == manifest.count()


def test_resetting_one_warehouse_leaves_the_other(spark, scratch):
    settings = RunSettings()
    root = tempfile.mkdtemp(prefix="named-", dir=scratch)
    day = spark.createDataFrame([(1,)], "n int")
    for name in ("a", "b"):
        wh = Warehouse.named(spark, name, root)
        wh.overwrite(day, "gold", "fact_sales")
        wh.append(day, "audit", "load_audit")
        wh.publish("gold", "fact_sales")
    assert Warehouse.named(spark, "a", root).read("gold", "fact_sales").count() == 1
    reader = Warehouse.named(spark, "a", root)
    for _ in range(2):
        refresh.reset_warehouse(Warehouse.named(spark, "a", root), settings)
        left = refresh.inventory(Warehouse.named(spark, "a", root)).collect()
        assert [(r.layer, r.row_count) for r in left] == [("bronze", 0)] * 6 + [("silver", 0)] * 6
        assert [r.n_columns for r in left] == [7, 7, 9, 3, 2, 4, 8, 9, 10, 4, 3, 5]
    assert not Warehouse.named(spark, "a", root).tables("audit")
    assert not spark.catalog.tableExists("a_gold.fact_sales") and spark.table("a_silver.crm_cust_info").count() == 0
    assert spark.table("b_gold.fact_sales").count() == Warehouse.named(spark, "b", root).read("gold", "fact_sales").count() == 1
    assert reader.read("gold", "fact_sales").count() == 1
    with pytest.raises(ValueError, match="named"):
        refresh.reset_warehouse(Warehouse(spark, root), settings)
