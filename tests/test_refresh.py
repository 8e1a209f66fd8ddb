"""Full warehouse runs: counts, reruns, failure auditing and restart."""

from __future__ import annotations

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from strata.plans import refresh
from strata.settings import RunSettings
from strata.sources.feeds import LOAD_ORDER, read_table
from strata.sources.warehouse import Warehouse
from tests.conftest import assert_same_rows, data_dir, duck_for, rows_of_spark


@pytest.fixture()
def folder():
    return data_dir("odd")


def _reader(spark, folder):
    return lambda name: read_table(spark, folder, name)


def _fresh_warehouse(spark, scratch):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir=scratch))


def _all_tables(wh):
    out = {}
    for layer in ("bronze", "silver"):
        for name in LOAD_ORDER:
            out[(layer, name)] = rows_of_spark(wh.read(layer, name).drop("dwh_create_date"))
    for name, _ in refresh.GOLD_TABLES:
        out[("gold", name)] = rows_of_spark(wh.read("gold", name))
    return out


def test_refresh_counts_and_rerun(spark, scratch, folder):
    wh = _fresh_warehouse(spark, scratch)
    settings = RunSettings()
    result = refresh.refresh_warehouse(spark, _reader(spark, folder), wh, settings)
    assert_same_rows(result, duck_for(folder), refresh.REFRESH_WAREHOUSE_SQL)
    first = _all_tables(wh)
    again = refresh.refresh_warehouse(spark, _reader(spark, folder), wh, settings)
    assert rows_of_spark(again) == rows_of_spark(result)
    assert _all_tables(wh) == first
    assert spark.table("gold.fact_sales").count() == dict(
        ((r.layer, r.table_name), r.row_count) for r in result.collect())[("gold", "fact_sales")]
    stored = wh.read("audit", "quality_results")
    assert stored.select("run_id").distinct().count() == 2
    assert stored.count() == 2 * 19


def test_bronze_audit_and_silver_counts(spark, scratch, folder):
    wh = _fresh_warehouse(spark, scratch)
    bronze = refresh.load_bronze(spark, _reader(spark, folder), wh)
    con = duck_for(folder)
    assert_same_rows(bronze.drop("started_at", "seconds"), con, refresh.LOAD_BRONZE_COUNTS_SQL)
    assert bronze.where(F.col("seconds") < 0).count() == 0
    silver_rows = refresh.load_silver(spark, wh, RunSettings())
    assert_same_rows(silver_rows.drop("started_at", "seconds"), con, refresh.LOAD_SILVER_COUNTS_SQL)
    stamps = wh.read("silver", "crm_sales_details").select("dwh_create_date").distinct().count()
    assert stamps == 1
    gold_rows = refresh.build_gold_layer(spark, wh, RunSettings())
    assert_same_rows(gold_rows, con, refresh.BUILD_GOLD_LAYER_SQL)


def test_failure_is_audited_raised_and_restart_recovers(spark, scratch, folder):
    settings = RunSettings()
    clean = _fresh_warehouse(spark, scratch)
    refresh.refresh_warehouse(spark, _reader(spark, folder), clean, settings)
    expected = _all_tables(clean)

    wh = _fresh_warehouse(spark, scratch)
    refresh.refresh_warehouse(spark, _reader(spark, folder), wh, settings)

    def failing(name):
        df = read_table(spark, folder, name)
        if name == "erp_cust_az12":
            df = df.withColumn("gen", F.raise_error(F.lit("made-up failure for the test")).cast("string"))
        return df

    with pytest.raises(Exception):
        refresh.refresh_warehouse(spark, failing, wh, settings)
    audit = wh.read("audit", "load_audit")
    failed = audit.where(F.col("status") == "failed").collect()
    assert [(r.layer, r.table_name) for r in failed] == [("bronze", "erp_cust_az12")]
    assert failed[0].error_message
    # The failed full refresh leaves its table as the last complete one stored it.
    assert rows_of_spark(wh.read("bronze", "erp_cust_az12")) == expected[("bronze", "erp_cust_az12")]

    restarted = refresh.restart_refresh(spark, _reader(spark, folder), wh, settings)
    assert restarted.count() == 15
    assert _all_tables(wh) == expected
    assert wh.read("audit", "load_audit").where(F.col("status") == "failed").count() == 1


def test_reports_over_stored_gold_equal_in_memory_star(spark, scratch, folder):
    from strata import jobs
    from strata.plans import reports
    from strata.plans.gold import Star
    wh = _fresh_warehouse(spark, scratch)
    refresh.refresh_warehouse(spark, _reader(spark, folder), wh, RunSettings())
    stored = Star.from_warehouse(wh)
    in_memory = jobs.star(spark, folder, RunSettings())
    for report in (reports.sales_by_category_country, reports.customer_sales_report, reports.gross_margin_by_category):
        assert rows_of_spark(report(stored, RunSettings())) == rows_of_spark(report(in_memory, RunSettings()))


def _write_csv_feeds(spark, folder, target):
    from strata.sources.feeds import CSV_FILES, FEED_SCHEMAS
    import glob
    import shutil
    for name, file_name in CSV_FILES.items():
        out = os.path.join(target, "_" + name)
        (read_table(spark, folder, name).coalesce(1).write.option("header", True).option("quote", "\u0000")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("emptyValue", "").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(out))
        shutil.copy(glob.glob(os.path.join(out, "part-*.csv"))[0], os.path.join(target, file_name))
    return FEED_SCHEMAS


def test_bronze_from_csv_files_equals_bronze_from_tables(spark, scratch, folder):
    import os as _os
    from strata.sources.feeds import CsvFeeds
    target = tempfile.mkdtemp(prefix="csv-feeds-", dir=scratch)
    _write_csv_feeds(spark, folder, target)
    wh = _fresh_warehouse(spark, scratch)
    feeds = CsvFeeds(spark, target)
    audit = refresh.load_bronze(spark, feeds, wh)
    assert audit.where("status = 'ok'").count() == 6
    for name in LOAD_ORDER:
        assert feeds.bad_rows(name) == 0
        # CSV has no empty string apart from NULL: both read back as NULL.
        expected = read_table(spark, folder, name)
        expected = expected.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                                     if t == "string" else F.col(c) for c, t in expected.dtypes])
        assert rows_of_spark(wh.read("bronze", name)) == rows_of_spark(expected), name
    assert _os.path.isdir(target)


def test_csv_feed_with_too_many_bad_rows_fails_the_load(spark, scratch, folder):
    from strata.sources.feeds import CSV_FILES, CsvFeeds
    target = tempfile.mkdtemp(prefix="csv-bad-", dir=scratch)
    _write_csv_feeds(spark, folder, target)
    # Made-up corrupt rows for the test: ids that are not numbers.
    with open(os.path.join(target, CSV_FILES["crm_prd_info"]), "a", encoding="utf-8") as f:
        for i in range(11):
            f.write(f"not-a-number-{i},XX-YY-1,name,1,M,2020-01-01 00:00:00,\n")
    wh = _fresh_warehouse(spark, scratch)
    feeds = CsvFeeds(spark, target)
    with pytest.raises(ValueError):
        refresh.load_bronze(spark, feeds, wh)
    audit = wh.read("audit", "load_audit")
    assert [r.table_name for r in audit.where("status = 'failed'").collect()] == ["crm_prd_info"]
    assert feeds.bad_rows("crm_prd_info") == 11


def test_two_refreshes_at_once_leave_complete_tables(spark, folder, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    with ThreadPoolExecutor(2) as pool:
        runs = [pool.submit(refresh.load_bronze, spark, _reader(spark, folder), wh) for _ in range(2)]
        assert all(r.result().count() == 6 for r in runs)
    for name in LOAD_ORDER:
        assert wh.read("bronze", name).count() == read_table(spark, folder, name).count()
    assert wh.read("audit", "load_audit").count() == 12
