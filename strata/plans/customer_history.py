"""Type 2 history of the customer dimension, aligned from dated sources.

CRM rows date a customer's marital status and gender, location rows the
country.  Each source is first reduced to one value per customer and date.
Then the dates of both are put in one order, every date takes over the last
known value of each source, and neighbouring periods without a change are
joined.  All windows are over one customer's dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.codes import UNKNOWN
from strata.functions.text import text_key
from strata.operators.windows import latest_per_key
from strata.plans import silver
from strata.settings import RunSettings

TRACKED = ["marital_status", "gender", "country"]


def merge_dated(versions: list[DataFrame], key: str, date: str) -> DataFrame:
    """Align dated sources: for each key and date of any of them, the value that each holds then.

    Every source has the key, the date from which a value holds (NULL is
    before all dates), at most one row for both, and one more column with a
    value that is not NULL.  A source's value is NULL before its first date."""
    values = [[c for c in v.columns if c not in (key, date)][0] for v in versions]
    events = versions[0]
    for other in versions[1:]:
        events = events.unionByName(other, allowMissingColumns=True)
    events = events.groupBy(key, date).agg(*(F.first(v, ignorenulls=True).alias(v) for v in values))
    until_now = Window.partitionBy(key).orderBy(F.col(date).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return events.select(key, date, *(F.last(v, ignorenulls=True).over(until_now).alias(v) for v in values))


def longest_periods(dated: DataFrame, key: str, date: str, tracked: list[str]) -> DataFrame:
    """Join neighbouring periods whose tracked columns are equal; adds valid_from and valid_to in place of the date."""
    order = Window.partitionBy(key).orderBy(F.col(date).asc_nulls_first())
    state = F.struct(*tracked)
    starts = dated.withColumn("__before", F.lag(state).over(order)).where(~state.eqNullSafe(F.col("__before"))).drop("__before")
    until = F.date_sub(F.lead(date).over(order), 1)
    return starts.withColumn("valid_to", until).withColumnRenamed(date, "valid_from")


def _dated_customers(crm: DataFrame) -> DataFrame:
    """Per customer and date, the codes of the row that the silver build would keep."""
    rows = crm.where(F.col("cst_id").isNotNull())
    # The least tuple, NULLs first, is also how the silver build breaks ties.
    kept = rows.groupBy(F.col("cst_id"), F.col("cst_create_date")).agg(F.min(F.struct(*silver.CUSTOMER_TIEBREAK)).alias("kept"))
    return silver.clean_customers(kept.select("cst_id", "cst_create_date", "kept.*"))


def _matching(customers: DataFrame, erp: DataFrame, value: str, by: list[Column]) -> DataFrame:
    """The least ``value`` of the ERP rows that match each customer's number, for each of ``by``."""
    least = erp.where(F.col("cid").isNotNull()).groupBy(text_key("cid").alias("erp_key"), *by).agg(F.min(value).alias(value))
    numbers = customers.select(F.col("customer_id"), text_key("customer_number").alias("erp_key"))
    return numbers.join(least, "erp_key").drop("erp_key")


def dim_customers_history(crm: DataFrame, erp: DataFrame, locations: DataFrame, settings: RunSettings) -> DataFrame:
    """Periods in which a customer's marital status, gender and country stay the same.

    ``crm``, ``erp`` and ``locations`` are raw feeds; the last has cid, cntry
    and changed_on.  A gender that the CRM doesn't know comes from the ERP.  The
    history starts at the first CRM date; the country is NULL before the first
    location.  A period that starts with a NULL date has a NULL valid_from, the
    last one a NULL valid_to.  Repeated rows change nothing."""
    dated = _dated_customers(crm)
    newest = latest_per_key(dated, ["cst_id"], silver.customer_version_order())
    customers = newest.select(F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"))

    genders = _matching(customers, silver.erp_cust_az12(erp, settings), "gen", [])
    crm_state = F.struct(F.col("cst_marital_status").alias("marital_status"), F.col("cst_gndr").alias("gender"))
    states = dated.select(F.col("cst_id").alias("customer_id"), F.col("cst_create_date").alias("since"), crm_state.alias("state"))
    cleaned = silver.clean_locations(locations)
    places = _matching(customers, cleaned, "cntry", [F.col("changed_on").alias("since")])
    places = places.withColumnRenamed("cntry", "country")

    aligned = merge_dated([states, places], "customer_id", "since").where(F.col("state").isNotNull())
    aligned = aligned.join(genders, "customer_id", "left")
    gender = F.when(F.col("state.gender") != UNKNOWN, F.col("state.gender")).otherwise(F.coalesce("gen", F.lit(UNKNOWN)))
    aligned = aligned.select("customer_id", "since", F.col("state.marital_status").alias("marital_status"), gender.alias("gender"), "country")
    periods = longest_periods(aligned, "customer_id", "since", TRACKED)
    return periods.join(customers, "customer_id").select("customer_id", "customer_number", *TRACKED, "valid_from", "valid_to")


# Reference SQL (DuckDB dialect) over the raw feeds: the state on each date is
# looked up by itself, without carrying values forward.
def _history_sql() -> str:
    locations = silver.SILVER_ERP_LOC_A101_SQL.replace("AS cntry,", "AS cntry, changed_on,").replace("FROM erp_loc_a101", "FROM erp_loc_history")
    day = "coalesce({}, DATE '0001-01-01')"
    return f"""
WITH {silver.silver_ctes_sql()},
crm AS (
  SELECT cst_id, {day.format('cst_create_date')} AS d,
    CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS marital_status,
    CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS gender
  FROM crm_cust_info WHERE cst_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cst_id, cst_create_date ORDER BY cst_key NULLS FIRST, cst_firstname NULLS FIRST,
    cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST) = 1),
loc AS (
  SELECT c.cst_id, {day.format('l.changed_on')} AS d, min(l.cntry) AS country
  FROM silver_crm_cust_info c JOIN ({locations}) l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' ')) GROUP BY 1, 2),
erp AS (
  SELECT c.cst_id, min(e.gen) AS gen
  FROM silver_crm_cust_info c JOIN silver_erp_cust_az12 e ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(e.cid, ' ')) GROUP BY 1),
dates AS (SELECT cst_id, d FROM crm UNION SELECT cst_id, d FROM loc),
states AS (
  SELECT dates.cst_id, dates.d, crm.marital_status, coalesce(nullif(crm.gender, 'n/a'), erp.gen, 'n/a') AS gender, loc.country
  FROM dates
  JOIN crm ON crm.cst_id = dates.cst_id AND crm.d = (SELECT max(x.d) FROM crm x WHERE x.cst_id = dates.cst_id AND x.d <= dates.d)
  LEFT JOIN loc ON loc.cst_id = dates.cst_id AND loc.d = (SELECT max(x.d) FROM loc x WHERE x.cst_id = dates.cst_id AND x.d <= dates.d)
  LEFT JOIN erp ON erp.cst_id = dates.cst_id),
changes AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY cst_id ORDER BY d)
  QUALIFY lag(d) OVER w IS NULL OR (marital_status, gender, coalesce(country, ''))
    <> (lag(marital_status) OVER w, lag(gender) OVER w, coalesce(lag(country) OVER w, '')))
SELECT h.cst_id AS customer_id, c.cst_key AS customer_number, h.marital_status, h.gender, h.country,
  nullif(h.d, DATE '0001-01-01') AS valid_from,
  CAST(lead(h.d) OVER (PARTITION BY h.cst_id ORDER BY h.d) - INTERVAL 1 DAY AS DATE) AS valid_to
FROM changes h JOIN silver_crm_cust_info c ON c.cst_id = h.cst_id"""


DIM_CUSTOMERS_HISTORY_SQL = _history_sql()
