"""Profiles of raw feeds, long texts, and the bronze load that keeps refused lines."""

from __future__ import annotations

import tempfile

import pytest

from strata import jobs
from strata.plans import feed_profile, file_load
from strata.settings import RunSettings
from strata.sources.feeds import FEED_SCHEMAS, read_table
from strata.sources.warehouse import Warehouse
from tests.conftest import assert_same_rows, data_dir, duck_for


@pytest.mark.parametrize("name,sql", [
    ("profile_bronze_columns", feed_profile.PROFILE_BRONZE_COLUMNS_SQL),
    ("check_text_length", feed_profile.CHECK_TEXT_LENGTH_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_checks_match_sql(spark, name, sql, scale):
    assert_same_rows(getattr(jobs, name)(spark, data_dir(scale)), duck_for(data_dir(scale)), sql)


def test_long_and_missing_texts(spark):
    """Texts made up for the test; fifty characters are no violation, whatever their bytes."""
    table = spark.createDataFrame([("é" * 50, None), ("é" * 51, None), ("é" * 51, None), (" ", None)], "a string, n int")
    assert [tuple(r) for r in feed_profile.long_texts({"t": table}).collect()] == [("t", "a", "é" * 51, 51, 2)]
    got = {r.column_name: tuple(r)[2:] for r in feed_profile.profile_columns({"t": table}).collect()}
    assert got == {"a": (4, 0, 1, 3, " ", "é" * 51, 51), "n": (4, 4, 0, 0, None, None, None)}


def test_no_line_of_a_file_disappears(spark, scratch):
    folder = data_dir("odd")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="files-", dir=scratch))
    lines = read_table(spark, folder, "feed_file_lines")
    for _ in range(2):
        refused = file_load.load_bronze_keeping_rejects(lines, wh, RunSettings())
    assert_same_rows(refused, duck_for(folder), file_load.LOAD_BRONZE_KEEPING_REJECTS_SQL)
    data = lines.where("line_no != 1 AND regexp_replace(line, '\\r$', '') != ''").count()
    assert sum(wh.read("bronze", name).count() for name in FEED_SCHEMAS) + refused.count() == data


def test_reasons_for_refusal(spark):
    """Lines made up for the test, one for each reason and its limits."""
    lines = ["AW1,2020-02-29,F", "AW1,2021-02-29,F", "AW1,,F\r", "AW1,2020-1-1,F", "AW1,F", "x" * 51 + ",,F", "x" * 50 + ",,F", "\r"]
    rows = [("erp_cust_az12", "f", i + 2, line) for i, line in enumerate(lines)] + [("ERP_cust_az12", "g", 2, "a"), ("erp_cust_az12", "f", 1, "h")]
    table = spark.createDataFrame(rows, "feed string, file_name string, line_no int, line string")

    def reasons(limit):
        judged = file_load.judge_file_lines(table, RunSettings(), limit)
        return [r.reason for r in judged.orderBy("file_name", "line_no").collect()]

    assert reasons(10) == [None, "bad_value", None, "bad_value", "field_count", "too_long", None, "unknown_feed"]
    assert reasons(3)[0] == "file_rejected" and reasons(4)[0] is None


def test_refused_files_are_found_once(spark):
    lines = spark.createDataFrame([("erp_loc_a101", "LOC.csv", n, "no fields") for n in range(1, 20)], "feed string, file_name string, line_no int, line string")
    judged = file_load.judge_file_lines(lines, RunSettings())
    assert "Aggregate" not in judged._jdf.queryExecution().optimizedPlan().toString()
