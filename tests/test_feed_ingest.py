"""Sales deliveries parsed from raw lines: SQL cross-checks and edge cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.plans import feed_ingest
from strata.settings import RunSettings
from strata.sources.feeds import SALES_FEED_LINES
from strata.sources.warehouse import Warehouse
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = [
    ("ingest_sales_feed_files", feed_ingest.INGEST_SALES_FEED_FILES_SQL),
    ("quarantine_sales_feed_rejects", feed_ingest.QUARANTINE_SALES_FEED_REJECTS_SQL),
    ("incremental_sales_feed_append", feed_ingest.INCREMENTAL_SALES_FEED_APPEND_SQL),
    ("feed_lateness_profile", feed_ingest.FEED_LATENESS_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_job_matches_sql(spark, name, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), duck_for(folder), sql)


def _lines(spark, rows):
    """Feed lines made up for the test: one arrival per line, one hour apart per delivery."""
    t0 = dt.datetime(2024, 1, 1, 8)
    data = [(b, name, n, t0 + dt.timedelta(hours=b, seconds=n), text) for b, name, n, text in rows]
    return spark.createDataFrame(data, SALES_FEED_LINES)


HEADER = "a,b,c,d,e,f,g,h,i\r"


def test_line_rules(spark):
    rows = [
        (1, "f1.csv", 1, HEADER),
        (1, "f1.csv", 2, 'SO1,"P-1 ",7,20240101,20240102,20240103,10,2,5\r'),   # quotes and padding kept
        (1, "f1.csv", 3, "SO2,P-2,,,,,,,"),                                    # empty fields are NULL
        (1, "f1.csv", 4, "SO3,P-3,7,two,20240102,20240103,10,2,5"),            # not a number
        (1, "f1.csv", 5, "SO4,P-4,7,20240101,20240102,20240103,10,2"),         # eight fields
        (1, "f1.csv", 6, "\r"),                                                # empty once CR removed
        (1, "f1.csv", 7, "SO5,P-5,99999999999,20240101,1,1,1,1,-1"),           # BIGINT customer id is fine
        (1, "f1.csv", 8, "SO6,P-6,1,99999999999,1,1,1,1,1"),                   # INT overflow
        (1, "f1.csv", 9, "SO7,P-7,1,1.5,1,1,1,1,1"),                           # decimal
        (1, "f1.csv", 10, "SO8,P-8,1,+5,1,1,1,1,1"),                           # plus sign is not allowed
    ]
    lines = _lines(spark, rows)
    got = {r.line_no: r for r in feed_ingest.ingest(lines, RunSettings()).collect()}
    assert sorted(got) == [2, 3, 7]
    assert got[2].sls_prd_key == '"P-1 "' and got[2].sls_price == 5
    assert got[3].sls_cust_id is None and got[3].sls_prd_key == "P-2"
    assert got[7].sls_cust_id == 99999999999 and got[7].sls_price == -1
    rejects = {r.line_no: r.reason for r in feed_ingest.quarantine(lines, RunSettings()).collect()}
    assert rejects == {4: "bad_number", 5: "field_count", 8: "bad_number", 9: "bad_number", 10: "bad_number"}


def test_delivery_with_more_than_ten_bad_lines_is_rejected(spark):
    rows = [(1, "f.csv", 1, HEADER)] + [(1, "f.csv", i, "x") for i in range(2, 13)] + \
        [(1, "f.csv", 13, "SO1,P,1,1,1,1,1,1,1")]
    rows += [(2, "g.csv", 1, HEADER)] + [(2, "g.csv", i, "x") for i in range(2, 12)] + \
        [(2, "g.csv", 12, "SO1,P,1,1,1,1,1,1,1")]
    rows += [(3, "g.csv", 1, HEADER), (3, "g.csv", 2, "SO1,P,1,1,1,1,1,1,1")]   # redelivered file
    lines = _lines(spark, rows)
    ledger = {r.batch_id: r for r in feed_ingest.delivery_ledger(lines, RunSettings()).collect()}
    assert (ledger[1].status, ledger[1].rows_loaded, ledger[1].rows_rejected) == ("rejected", 0, 12)
    assert (ledger[2].status, ledger[2].rows_loaded, ledger[2].rows_rejected) == ("loaded", 1, 10)
    assert (ledger[3].status, ledger[3].rows_loaded, ledger[3].rows_rejected) == ("duplicate", 0, 0)
    reasons = [r.reason for r in feed_ingest.quarantine(lines, RunSettings()).where("batch_id = 1").collect()]
    assert sorted(reasons) == ["field_count"] * 11 + ["file_rejected"]


def test_incremental_append_is_exactly_once(spark, scratch):
    folder = data_dir("odd")
    lines = spark.read.parquet(os.path.join(folder, "sales_feed_lines.parquet"))
    wh = Warehouse(spark, os.path.join(scratch, "incremental-test"))
    first_ids = [r.batch_id for r in lines.select("batch_id").distinct().orderBy("batch_id").collect()]
    half = set(first_ids[: len(first_ids) // 2])
    feed_ingest.append_deliveries(lines.where(F.col("batch_id").isin(*half)), wh, RunSettings())
    feed_ingest.append_deliveries(lines, wh, RunSettings())
    ledger = feed_ingest.append_deliveries(lines, wh, RunSettings())
    assert_same_rows(ledger, duck_for(folder), feed_ingest.INCREMENTAL_SALES_FEED_APPEND_SQL)
    loaded = feed_ingest.loaded_feed_rows(wh).select(
        "batch_id", "line_no", "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
        "sls_due_dt", "sls_sales", "sls_quantity", "sls_price")
    assert_same_rows(loaded, duck_for(folder), feed_ingest.LOADED_ROWS_SQL)
