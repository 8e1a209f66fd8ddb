"""The feed stream: results equal the batch rules, across stops and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.plans import feed_ingest
from strata.settings import RunSettings
from strata.sources.warehouse import Warehouse
from strata.streaming import feed_stream
from tests.conftest import assert_same_rows, data_dir, duck_for


@pytest.mark.parametrize("name,sql", [
    ("stream_sales_feed_ingest", feed_ingest.LOADED_ROWS_SQL),
    ("stream_daily_order_revenue", feed_ingest.STREAM_DAILY_ORDER_REVENUE_SQL),
    ("stream_feed_arrivals_hourly", feed_ingest.STREAM_FEED_ARRIVALS_HOURLY_SQL),
])
def test_stream_job_matches_sql(spark, name, sql):
    folder = data_dir("sf0.01")
    assert_same_rows(getattr(jobs, name)(spark, folder), duck_for(folder), sql)
    # Running again processes nothing new and gives the same rows.
    assert_same_rows(getattr(jobs, name)(spark, folder), duck_for(folder), sql)


def test_stream_restarts_are_exactly_once(spark, scratch):
    folder = data_dir("odd")
    lines = spark.read.parquet(os.path.join(folder, "sales_feed_lines.parquet"))
    landing = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="stream-wh-", dir=scratch))
    settings = RunSettings()
    # Lines land in arrival order as several files; a delivery may span files.
    bounds = lines.select(F.percentile_approx("received_at", [0.25, 0.5, 0.75]).alias("q")).collect()[0].q
    edges = [None] + list(bounds) + [None]
    for i in range(4):
        part = lines
        if edges[i] is not None:
            part = part.where(F.col("received_at") > F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.where(F.col("received_at") <= F.lit(edges[i + 1]))
        part.coalesce(1).write.parquet(os.path.join(landing, f"arrival={i}"))
        # Stop after each arrival and restart from the checkpoint.
        feed_stream.run_until_caught_up(spark, os.path.join(landing, "*"), wh, settings, max_files_per_trigger=1)
    feed_stream.run_until_caught_up(spark, os.path.join(landing, "*"), wh, settings)
    con = duck_for(folder)
    assert_same_rows(feed_stream.ingested_rows(wh), con, feed_ingest.LOADED_ROWS_SQL)
    assert_same_rows(feed_stream.daily_order_revenue(wh), con, feed_ingest.STREAM_DAILY_ORDER_REVENUE_SQL)
    assert_same_rows(feed_stream.feed_arrivals_hourly(wh), con, feed_ingest.STREAM_FEED_ARRIVALS_HOURLY_SQL)


def test_delivery_ids_stay_out_of_the_driver(spark, scratch, monkeypatch):
    collect = type(spark.range(1)).collect

    def one_row(self):
        rows = collect(self)
        assert len(rows) <= 1
        return rows

    # Lines made up for the test: a header and one sale for each of 40 deliveries.
    lines = spark.range(40).selectExpr("id AS batch_id", "concat('sales-', id) AS file_name", "explode(array(1, 2)) AS line_no",
                                       "TIMESTAMP_NTZ'2024-01-01 00:00:00' AS received_at", "'SO1,P1,1,20240101,20240102,20240103,5,1,5' AS line")
    wh = Warehouse(spark, tempfile.mkdtemp(dir=scratch))
    monkeypatch.setattr(type(lines), "collect", one_row)
    feed_stream.FeedStreamProcessor(wh, RunSettings())(lines, 0)
    monkeypatch.undo()
    assert feed_stream.ingested_rows(wh).count() == 40
