"""Cleansing rules, key numbering, skew-aware joins and the CSV feed reader on small built rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.functions.codes import CRM_GENDER, ERP_GENDER, decode, normalize_country
from strata.functions.dates import calendar_year_age, int_to_date, whole_years_between
from strata.functions.money import derived_price, repaired_amount
from strata.operators.cleanse import prefer_source, split_key, strip_prefix
from strata.operators.joins import left_lookup
from strata.operators.windows import number_rows
from strata.sources.feeds import ERP_LOC_A101, read_feed_csv
from tests.conftest import rows_of_spark

REPAIRS = [
    # amount, quantity, price -> amount, price
    (50, 2, 25, 50, 25), (None, 2, 25, 50, 25), (-50, 2, 25, 50, 25), (40, 2, 25, 50, 25),
    (51, 2, None, 51, 25), (50, 2, -25, 50, 25), (50, 2, 0, 0, 25), (None, 2, -25, 50, None),
    (-51, 2, -25, 50, -25), (50, 0, None, 50, None), (50, 0, 25, 0, 25), (50, None, 25, 50, 25),
    (None, 2, None, None, None),
]


def test_amount_and_price_repair(spark):
    df = spark.createDataFrame([r[:3] for r in REPAIRS], "a int, q int, p int")
    got = df.select(repaired_amount("a", "q", "p").alias("a2"), derived_price("a", "q", "p").alias("p2")).collect()
    assert [(r.a2, r.p2) for r in got] == [(r[3], r[4]) for r in REPAIRS]


def test_codes_and_countries(spark):
    df = spark.createDataFrame([("f ",), ("Female",), ("",), (None,), (" female ",), ("x",), ("M",)], "g string")
    crm = [r[0] for r in df.select(decode("g", CRM_GENDER)).collect()]
    erp = [r[0] for r in df.select(decode("g", ERP_GENDER)).collect()]
    assert crm == ["Female", "n/a", "n/a", "n/a", "n/a", "n/a", "Male"]
    assert erp == ["Female", "Female", "n/a", "n/a", "Female", "n/a", "Male"]
    c = spark.createDataFrame([("DE",), ("de",), ("USA ",), (" ",), (None,), (" Peru ",), ("Österreich",)], "c string")
    assert [r[0] for r in c.select(normalize_country("c")).collect()] == [
        "Germany", "Germany", "United States", "n/a", "n/a", "Peru", "Österreich"]


def test_keys_prefixes_and_dates(spark):
    df = spark.createDataFrame([("AC-HE-HL-U509-R",), ("AC-HE",), (None,)], "k string")
    got = split_key(df, "k", "cat", "rest").collect()
    assert [(r.cat, r.rest) for r in got] == [("AC_HE", "HL-U509-R"), ("AC_HE", ""), (None, None)]
    ids = spark.createDataFrame([("NASAW1",), ("nasAW2",), ("XNAS1",), (None,)], "cid string")
    assert [r.cid for r in strip_prefix(ids, "cid", "NAS").collect()] == ["AW1", "AW2", "XNAS1", None]
    ints = spark.createDataFrame([(20240229,), (0,), (5489,), (None,), (20230230,), (-2024022,)], "d int")
    assert [r[0] for r in ints.select(int_to_date("d")).collect()] == [dt.date(2024, 2, 29)] + [None] * 5
    born = spark.createDataFrame([(dt.date(1925, 12, 31),), (dt.date(1926, 1, 1),), (dt.date(2000, 1, 2),)], "b date")
    as_of = dt.date(2026, 1, 1)
    got = born.select(calendar_year_age("b", as_of).alias("cal"), whole_years_between("b", as_of).alias("whole"))
    assert [(r.cal, r.whole) for r in got.collect()] == [(101, 100), (100, 100), (26, 25)]


def test_gender_preference(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "crm string, erp string")
    assert [r[0] for r in df.select(prefer_source("crm", "erp")).collect()] == ["Male", "Female", "n/a"]


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_gap_free_keys_equal_global_row_number(spark, coalesce):
    """Sorted rows lie in one partition or in many, depending on whether small ones are merged."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    data = [(i % 5 if i % 7 else None, f"k{i % 11}", i) for i in range(120)] + [(1, "k1", 3)] * 4
    df = spark.createDataFrame(data, "a int, b string, c int").repartition(6)
    numbered, n = number_rows(df, ["a", "b", "c"], "key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    empty, none = number_rows(df.limit(0), ["a"], "key")
    assert none == 0 and empty.count() == 0
    assert n == len(data)
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in ["a", "b", "c"]])
    expected = df.withColumn("key", F.row_number().over(w).cast("bigint"))
    assert rows_of_spark(numbered.select("key", "a", "b", "c")) == rows_of_spark(expected.select("key", "a", "b", "c"))


@pytest.mark.parametrize("limit", [3, 100])
def test_lookup_equals_plain_join(spark, limit):
    fact = spark.createDataFrame([(("HOT" if i % 3 else f"K{i % 17}") if i % 10 else None, i) for i in range(600)],
                                 "k string, v int")
    dim = spark.createDataFrame([("HOT", 1), ("HOT", 2)] + [(f"K{i}", 100 + i) for i in range(12)] + [(None, 9)],
                                "dk string, attr int")
    got = left_lookup(fact, dim, F.col("k"), F.col("dk"), ["attr"], max_broadcast_rows=limit)
    plain = fact.join(dim, fact.k == dim.dk, "left").select("k", "v", "attr")
    assert rows_of_spark(got) == rows_of_spark(plain)


def test_csv_feed_reader_binds_by_position(spark, scratch):
    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    path = os.path.join(folder, "LOC_A101.csv")
    # Made-up rows for the test: header names differ from the schema, padding and quotes are kept,
    # an empty field is NULL, and the last row has a field too many.
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write('CID,CNTRY\r\nAW-0001, DE \r\n"AW-0002",\r\nAW-0003,United States\r\nAW-0004,x,y\r\n')
    df = read_feed_csv(spark, path, ERP_LOC_A101, bad_rows_col="_bad")
    rows = df.collect()
    assert [(r.cid, r.cntry) for r in rows[:3]] == [("AW-0001", " DE "), ('"AW-0002"', None),
                                                    ("AW-0003", "United States")]
    assert rows[3]._bad is not None


def test_define_table_creates_an_empty_typed_table(spark, scratch):
    from strata.sources.feeds import ERP_PX_CAT_G1V2
    from strata.sources.warehouse import Warehouse
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="define-", dir=scratch))
    assert not wh.exists("bronze", "erp_px_cat_g1v2")
    df = wh.define("bronze", "erp_px_cat_g1v2", ERP_PX_CAT_G1V2)
    assert df.count() == 0 and df.schema.fieldNames() == ERP_PX_CAT_G1V2.fieldNames()
