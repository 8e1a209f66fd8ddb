"""The warehouse's quality checks and the quality report.

Each check returns the rows that violate it; no rows means it passes.  The
report counts every check's violations: row checks over the same table are
counted together in one scan, grouped checks run as their own aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import calendar_year_age
from strata.functions.money import derived_price, repaired_amount
from strata.functions.text import text_key
from strata.operators import quality as q
from strata.operators.sort import sort_report
from strata.settings import RunSettings

PLAUSIBLE_BIRTH_DATE = dt.date(1924, 1, 1)
MAX_CUSTOMER_AGE = 100
SALES_LIMITS = {"sls_quantity": 100_000, "sls_price": 1_000_000}
ACCEPTED_GENDERS = ["Male", "Female", "n/a"]


@dataclass(frozen=True)
class Check:
    """One quality check over one table of one layer.

    Row checks give ``predicate`` (TRUE for a violation) and ``columns``;
    grouped checks give ``grouped``, a function of the table and settings.
    """

    check_id: str
    name: str
    table: str
    layer: str
    columns: tuple = ()
    predicate: Callable[[RunSettings], Column] | None = None
    grouped: Callable[[DataFrame, RunSettings], DataFrame] | None = None

    def run(self, df: DataFrame, settings: RunSettings) -> DataFrame:
        if self.grouped is not None:
            return self.grouped(df, settings)
        columns = [c(settings) if callable(c) else c for c in self.columns]
        return q.violations(df, self.predicate(settings), columns)


def _amount_repairs(df: DataFrame, settings: RunSettings) -> DataFrame:
    """Distinct inconsistent raw (amount, quantity, price) next to the
    repaired amount and price, sorted by the repaired values."""
    a, qty, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    bad = F.coalesce(a != qty * p, F.lit(False)) | a.isNull() | qty.isNull() | p.isNull() | \
        (a <= 0) | (qty <= 0) | (p <= 0)
    rows = df.where(bad).select(
        a.alias("old_sls_sales"), qty.alias("sls_quantity"), p.alias("old_sls_price"),
        repaired_amount(a, qty, p).alias("sls_sales"), derived_price(a, qty, p).alias("sls_price"),
    ).distinct()
    return sort_report(rows, ["sls_sales", "sls_quantity", "sls_price"])


CHECKS: list[Check] = [
    Check("Q1", "check_product_id_unique", "crm_prd_info", "silver",
          grouped=lambda df, s: q.repeated_or_null_key(df, "prd_id", "duplicate_count")),
    Check("Q2", "check_product_name_trimmed", "crm_prd_info", "silver", ("prd_nm",),
          predicate=lambda s: q.untrimmed("prd_nm")),
    Check("Q3", "check_product_cost_valid", "crm_prd_info", "silver", ("prd_id", "prd_cost"),
          predicate=lambda s: q.below_or_missing("prd_cost", 0)),
    Check("Q5", "check_product_dates_ordered", "crm_prd_info", "silver",
          ("prd_id", "prd_key", "prd_start_dt", "prd_end_dt"),
          predicate=lambda s: F.col("prd_end_dt") < F.col("prd_start_dt")),
    Check("Q7", "check_sales_due_date_valid", "crm_sales_details", "bronze",
          (lambda s: F.nullif(F.col("sls_due_dt"), F.lit(0)).alias("sls_due_dt"),),
          predicate=lambda s: q.invalid_int_date("sls_due_dt")),
    Check("Q8", "check_sales_dates_ordered", "crm_sales_details", "silver",
          ("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt"),
          predicate=lambda s: q.out_of_order("sls_order_dt", "sls_ship_dt", "sls_due_dt")),
    Check("Q9", "sales_amount_repairs", "crm_sales_details", "bronze", grouped=_amount_repairs),
    Check("Q10", "check_sales_keys_not_null", "crm_sales_details", "silver",
          ("sls_ord_num", "sls_prd_key", "sls_cust_id"),
          predicate=lambda s: q.any_null(["sls_ord_num", "sls_prd_key", "sls_cust_id"])),
    Check("Q11", "check_sales_line_unique", "crm_sales_details", "silver",
          grouped=lambda df, s: q.repeated_text_keys(df, ["sls_ord_num", "sls_prd_key"], "duplicate_count")),
    Check("Q12", "check_sales_limits", "crm_sales_details", "silver",
          ("sls_ord_num", "sls_prd_key", "sls_quantity", "sls_price"),
          predicate=lambda s: q.above_limits(SALES_LIMITS)),
    Check("Q14", "check_birthdate_range", "erp_cust_az12", "silver",
          grouped=lambda df, s: q.profile(
              df.where(q.outside_dates("bdate", PLAUSIBLE_BIRTH_DATE, s.as_of)), "bdate")),
    Check("Q16", "check_erp_cid_not_null", "erp_cust_az12", "silver", ("cid", "bdate", "gen"),
          predicate=lambda s: F.col("cid").isNull()),
    Check("Q17", "check_erp_cid_unique", "erp_cust_az12", "silver",
          grouped=lambda df, s: q.repeated_text_keys(df, ["cid"], "cnt")),
    Check("Q18", "check_erp_gender_values", "erp_cust_az12", "silver", ("cid", "bdate", "gen"),
          predicate=lambda s: q.not_accepted("gen", ACCEPTED_GENDERS)),
    Check("Q19", "check_customer_max_age", "erp_cust_az12", "silver",
          ("cid", "bdate", lambda s: calendar_year_age("bdate", s.as_of).alias("calculated_age")),
          predicate=lambda s: q.older_than("bdate", MAX_CUSTOMER_AGE, s.as_of)),
    Check("Q20", "check_erp_cid_not_blank", "erp_cust_az12", "silver", ("cid", "bdate", "gen"),
          predicate=lambda s: q.blank("cid", allow_null=True)),
    Check("Q21", "check_location_cid_present", "erp_loc_a101", "bronze", ("cid", "cntry"),
          predicate=lambda s: q.blank("cid", allow_null=False)),
    Check("Q22", "check_location_cid_no_dash", "erp_loc_a101", "silver",
          grouped=lambda df, s: q.profile(df.where(q.contains_text("cid", "-")), "cid")),
    Check("Q24", "check_location_country_present", "erp_loc_a101", "bronze", ("cid", "cntry"),
          predicate=lambda s: q.blank("cntry", allow_null=False)),
]
CHECKS_BY_NAME = {c.name: c for c in CHECKS}

# Column profiles for a person to review (not pass/fail).
PROFILES = {
    "profile_product_line": ("crm_prd_info", "prd_line"),
    "profile_erp_gender": ("erp_cust_az12", "gen"),
    "profile_country": ("erp_loc_a101", "cntry"),
}


def run_check(name: str, tables: dict[str, dict[str, DataFrame]], settings: RunSettings) -> DataFrame:
    """Violations of one check; ``tables`` maps layer -> table -> DataFrame."""
    check = CHECKS_BY_NAME[name]
    df = tables[check.layer][check.table]
    return check.run(df, settings)


def run_profile(name: str, tables: dict[str, dict[str, DataFrame]]) -> DataFrame:
    table, col = PROFILES[name]
    return q.profile(tables["silver"][table], col)


def quality_report(spark: SparkSession, tables: dict[str, dict[str, DataFrame]],
                   settings: RunSettings) -> DataFrame:
    """One row per check with its violation count.

    Row checks over the same table are counted together with one
    ``count_if`` aggregation; grouped checks are counted by their own
    aggregation.  All counts are one union, so the report is a single job
    and only 19 small rows leave the executors."""
    by_table: dict[tuple[str, str], list[Check]] = {}
    parts = []
    for check in CHECKS:
        if check.predicate is not None:
            by_table.setdefault((check.layer, check.table), []).append(check)
        else:
            counted = check.run(tables[check.layer][check.table], settings).agg(
                F.count(F.lit(1)).alias("violations"))
            parts.append(counted.select(F.lit(check.check_id).alias("check_id"), "violations"))
    for (layer, table), group in by_table.items():
        counted = tables[layer][table].agg(*[
            F.count_if(F.coalesce(c.predicate(settings), F.lit(False))).alias(c.check_id) for c in group])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c.check_id).alias("check_id"), F.col(c.check_id).alias("violations"))
            for c in group])).alias("s")
        parts.append(counted.select(stacked).select("s.check_id", "s.violations"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    meta = spark.createDataFrame([(c.check_id, c.name, c.table, c.layer, i) for i, c in enumerate(CHECKS)],
                                 "check_id string, check_name string, table_name string, layer string, pos int")
    return (F.broadcast(meta).join(counts, "check_id").orderBy("pos")
            .select("check_id", "check_name", "table_name", "layer",
                    F.col("violations").cast("bigint").alias("violations"),
                    (F.col("violations") == 0).alias("passed")))


# Gold checks -------------------------------------------------------------------

def referential_integrity(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per dimension: fact rows, NULL keys and keys missing from the dimension.

    The fact is aggregated once per dimension with a left anti-style flag from
    a join against the dimension's distinct keys."""
    out = None
    for dim_name, (dim, key) in dims.items():
        keys = dim.select(F.col(key).alias("__k")).distinct().withColumn("__present", F.lit(True))
        joined = fact.select(F.col(key).alias("__fk")).join(keys, F.col("__fk") == F.col("__k"), "left")
        agg = joined.agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.count_if(F.col("__fk").isNull()).alias("null_key_rows"),
            F.count_if(F.col("__fk").isNotNull() & F.col("__present").isNull()).alias("dangling_key_rows"),
        ).select(F.lit(dim_name).alias("dimension"), "fact_rows", "null_key_rows", "dangling_key_rows",
                 ((F.col("null_key_rows") == 0) & (F.col("dangling_key_rows") == 0)).alias("passed"))
        out = agg if out is None else out.unionByName(agg)
    return out


def repeated_dimension_customers(dim_customers: DataFrame, erp: DataFrame, loc: DataFrame) -> DataFrame:
    """Customers with more than one dimension row, with how many ERP rows
    match their key in each ERP source."""
    repeated = (dim_customers.groupBy("customer_id", "customer_number")
                .agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1))
    erp_counts = erp.groupBy(text_key("cid").alias("k")).agg(F.count(F.lit(1)).alias("demographic_matches"))
    loc_counts = loc.groupBy(text_key("cid").alias("k")).agg(F.count(F.lit(1)).alias("location_matches"))
    rk = text_key("customer_number")
    out = (repeated.withColumn("__k", rk)
           .join(erp_counts, F.col("__k") == erp_counts["k"], "left").drop("k")
           .join(loc_counts, F.col("__k") == loc_counts["k"], "left").drop("k"))
    return out.select("customer_id", "row_count",
                      F.coalesce("demographic_matches", F.lit(0)).cast("bigint").alias("demographic_matches"),
                      F.coalesce("location_matches", F.lit(0)).cast("bigint").alias("location_matches"))


# Reference SQL (DuckDB dialect) for each check under the default settings,
# over the raw feeds registered as views under their own names.
def _silver_sql(select: str) -> str:
    from strata.plans.silver import silver_ctes_sql
    return "WITH " + silver_ctes_sql() + "\n" + select


CHECK_SQL = {
    "check_product_id_unique": _silver_sql(
        "SELECT prd_id, count(*) AS duplicate_count FROM silver_crm_prd_info GROUP BY prd_id "
        "HAVING count(*) > 1 OR prd_id IS NULL"),
    "check_product_name_trimmed": _silver_sql(
        "SELECT prd_nm FROM silver_crm_prd_info WHERE prd_nm <> trim(prd_nm, ' ')"),
    "check_product_cost_valid": _silver_sql(
        "SELECT prd_id, prd_cost FROM silver_crm_prd_info WHERE prd_cost < 0 OR prd_cost IS NULL"),
    "check_product_dates_ordered": _silver_sql(
        "SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM silver_crm_prd_info "
        "WHERE prd_end_dt < prd_start_dt"),
    "check_sales_due_date_valid": (
        "SELECT nullif(sls_due_dt, 0) AS sls_due_dt FROM crm_sales_details "
        "WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 "
        "OR sls_due_dt > 20500101 OR sls_due_dt < 19000101"),
    "check_sales_dates_ordered": _silver_sql(
        "SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt "
        "FROM silver_crm_sales_details WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt"),
    "sales_amount_repairs": """
SELECT DISTINCT sls_sales AS old_sls_sales, sls_quantity, sls_price AS old_sls_price,
  CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
    THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS INTEGER) AS sls_sales,
  CAST(CASE WHEN sls_price > 0 THEN sls_price WHEN sls_quantity <> 0 THEN trunc(sls_sales / sls_quantity) END
    AS INTEGER) AS sls_price
FROM crm_sales_details
WHERE sls_sales <> sls_quantity * sls_price OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
  OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST""",
    "check_sales_keys_not_null": _silver_sql(
        "SELECT sls_ord_num, sls_prd_key, sls_cust_id FROM silver_crm_sales_details "
        "WHERE sls_ord_num IS NULL OR sls_prd_key IS NULL OR sls_cust_id IS NULL"),
    "check_sales_line_unique": _silver_sql(
        "SELECT upper(rtrim(sls_ord_num, ' ')) AS sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS sls_prd_key, "
        "count(*) AS duplicate_count FROM silver_crm_sales_details GROUP BY 1, 2 HAVING count(*) > 1"),
    "check_sales_limits": _silver_sql(
        "SELECT sls_ord_num, sls_prd_key, sls_quantity, sls_price FROM silver_crm_sales_details "
        "WHERE sls_quantity > 100000 OR sls_price > 1000000"),
    "check_birthdate_range": _silver_sql(
        "SELECT DISTINCT bdate FROM silver_erp_cust_az12 "
        "WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2026-01-01'"),
    "check_erp_cid_not_null": _silver_sql(
        "SELECT cid, bdate, gen FROM silver_erp_cust_az12 WHERE cid IS NULL"),
    "check_erp_cid_unique": _silver_sql(
        "SELECT upper(rtrim(cid, ' ')) AS cid, count(*) AS cnt FROM silver_erp_cust_az12 GROUP BY 1 "
        "HAVING count(*) > 1"),
    "check_erp_gender_values": _silver_sql(
        "SELECT cid, bdate, gen FROM silver_erp_cust_az12 WHERE gen IS NULL OR gen NOT IN ('Male', 'Female', 'n/a')"),
    "check_customer_max_age": _silver_sql(
        "SELECT cid, bdate, CAST(2026 - year(bdate) AS INTEGER) AS calculated_age FROM silver_erp_cust_az12 "
        "WHERE bdate IS NOT NULL AND 2026 - year(bdate) > 100"),
    "check_erp_cid_not_blank": _silver_sql(
        "SELECT cid, bdate, gen FROM silver_erp_cust_az12 WHERE trim(cid, ' ') = ''"),
    "check_location_cid_present": (
        "SELECT cid, cntry FROM erp_loc_a101 WHERE cid IS NULL OR trim(cid, ' ') = ''"),
    "check_location_cid_no_dash": _silver_sql(
        "SELECT DISTINCT cid FROM silver_erp_loc_a101 WHERE cid LIKE '%-%'"),
    "check_location_country_present": (
        "SELECT cid, cntry FROM erp_loc_a101 WHERE cntry IS NULL OR trim(cntry, ' ') = ''"),
}

PROFILE_SQL = {
    "profile_product_line": _silver_sql("SELECT DISTINCT prd_line FROM silver_crm_prd_info"),
    "profile_erp_gender": _silver_sql("SELECT DISTINCT gen FROM silver_erp_cust_az12"),
    "profile_country": _silver_sql("SELECT DISTINCT cntry FROM silver_erp_loc_a101"),
}


def _report_sql() -> str:
    parts = []
    for c in CHECKS:
        parts.append(f"SELECT '{c.check_id}' AS check_id, '{c.name}' AS check_name, '{c.table}' AS table_name, "
                     f"'{c.layer}' AS layer, (SELECT count(*) FROM ({CHECK_SQL[c.name]})) AS violations")
    return ("SELECT check_id, check_name, table_name, layer, CAST(violations AS BIGINT) AS violations, "
            "violations = 0 AS passed FROM (" + " UNION ALL ".join(parts) + ")")


SILVER_QUALITY_REPORT_SQL = _report_sql()


def _gold_sql(select: str) -> str:
    from strata.plans.gold import star_sql
    return star_sql(select)


GOLD_REFERENTIAL_INTEGRITY_SQL = _gold_sql("""
SELECT 'dim_products' AS dimension, count(*) AS fact_rows,
  count(*) FILTER (WHERE f.product_key IS NULL) AS null_key_rows,
  count(*) FILTER (WHERE f.product_key IS NOT NULL
    AND f.product_key NOT IN (SELECT product_key FROM gold_dim_products)) AS dangling_key_rows,
  count(*) FILTER (WHERE f.product_key IS NULL) = 0 AND count(*) FILTER (WHERE f.product_key IS NOT NULL
    AND f.product_key NOT IN (SELECT product_key FROM gold_dim_products)) = 0 AS passed
FROM gold_fact_sales f
UNION ALL
SELECT 'dim_customers', count(*), count(*) FILTER (WHERE f.customer_key IS NULL),
  count(*) FILTER (WHERE f.customer_key IS NOT NULL
    AND f.customer_key NOT IN (SELECT customer_key FROM gold_dim_customers)),
  count(*) FILTER (WHERE f.customer_key IS NULL) = 0 AND count(*) FILTER (WHERE f.customer_key IS NOT NULL
    AND f.customer_key NOT IN (SELECT customer_key FROM gold_dim_customers)) = 0
FROM gold_fact_sales f""")

DIM_CUSTOMER_UNIQUE_SQL = _gold_sql("""
SELECT d.customer_id, d.row_count,
  (SELECT count(*) FROM silver_erp_cust_az12 e WHERE upper(rtrim(e.cid, ' ')) = upper(rtrim(d.customer_number, ' ')))
    AS demographic_matches,
  (SELECT count(*) FROM silver_erp_loc_a101 l WHERE upper(rtrim(l.cid, ' ')) = upper(rtrim(d.customer_number, ' ')))
    AS location_matches
FROM (SELECT customer_id, any_value(customer_number) AS customer_number, count(*) AS row_count
      FROM gold_dim_customers GROUP BY customer_id HAVING count(*) > 1) d""")
