"""Ready-to-run warehouse jobs.

Each job takes a Spark session and the folder holding the raw feeds (one
Parquet table per feed, named after its bronze table) and returns a
DataFrame.  Jobs that the warehouse defines as writes (silver and gold table
builds, loads, merges, stream ingests) store their tables in the session's
warehouse (see ``strata.sources.warehouse``) and return what they stored.
Run parameters come from the session (see ``strata.settings``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import gold, silver
from strata.settings import RunSettings
from strata.sources.feeds import FEED_SCHEMAS, read_table
from strata.sources.warehouse import Warehouse


def _settings(spark: SparkSession) -> RunSettings:
    return RunSettings.from_session(spark)


def source_warehouse(spark: SparkSession, feeds_dir: str) -> Warehouse:
    """The warehouse that holds the layers built from one feed location.

    Each feed location gets its own part of the session warehouse, so
    warehouses built from different sources never overwrite each other."""
    import hashlib
    scope = "src_" + hashlib.sha1(feeds_dir.rstrip("/").encode()).hexdigest()[:12]
    return Warehouse.for_session(spark).scoped(scope)


class _LazyTables(dict):
    """Table name -> DataFrame, each built on first use."""

    def __init__(self, factory):
        super().__init__()
        self._factory = factory

    def __missing__(self, name):
        df = self._factory(name)
        self[name] = df
        return df


def silver_frames(spark: SparkSession, feeds_dir: str, settings: RunSettings | None = None
                  ) -> dict[str, DataFrame]:
    """The six silver tables as DataFrames built from the raw feeds (lazily)."""
    settings = settings or _settings(spark)
    return _LazyTables(lambda name: silver.BUILDS[name](read_table(spark, feeds_dir, name), settings))


_STARS: dict[tuple, gold.Star] = {}


def star(spark: SparkSession, feeds_dir: str, settings: RunSettings | None = None, reads_fact_once: bool = False) -> gold.Star:
    """The gold star built from the feeds in ``feeds_dir``.

    Reports in one session share one build: the dimensions and the fact are
    kept in executor storage after the first use (recomputed from their
    deterministic lineage if an executor is lost).  A first report that
    ``reads_fact_once`` doesn't keep the fact, as it needs few of its columns.
    Call ``forget_stars`` after the feeds change."""
    from pyspark import StorageLevel
    settings = settings or _settings(spark)
    key = (id(spark), feeds_dir, settings)
    built = _STARS.get(key)
    if built is None:
        built = gold.build_star(silver_frames(spark, feeds_dir, settings), settings)
        _STARS[key] = built
        if reads_fact_once:
            return built
    if not built.fact_sales.is_cached:
        built.fact_sales.persist(StorageLevel.MEMORY_AND_DISK)
    return built


def forget_stars() -> None:
    for built in _STARS.values():
        for df in (built.fact_sales, built.dim_products.df, built.dim_customers.df):
            df.unpersist()
    _STARS.clear()


def _silver_job(name: str):
    def job(spark: SparkSession, feeds_dir: str) -> DataFrame:
        settings = _settings(spark)
        built = silver.BUILDS[name](read_table(spark, feeds_dir, name), settings)
        return source_warehouse(spark, feeds_dir).overwrite(built, "silver", name)
    job.__name__ = f"silver_{name}"
    job.__doc__ = f"Rebuild silver {name} from its feed and store it (full refresh)."
    return job


silver_crm_cust_info = _silver_job("crm_cust_info")
silver_crm_prd_info = _silver_job("crm_prd_info")
silver_crm_sales_details = _silver_job("crm_sales_details")
silver_erp_cust_az12 = _silver_job("erp_cust_az12")
silver_erp_loc_a101 = _silver_job("erp_loc_a101")
silver_erp_px_cat_g1v2 = _silver_job("erp_px_cat_g1v2")


def gold_dim_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Build and store the customer dimension."""
    settings = _settings(spark)
    s = silver_frames(spark, feeds_dir, settings)
    dim = gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"], settings)
    return source_warehouse(spark, feeds_dir).overwrite(dim.df, "gold", "dim_customers")


def gold_dim_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Build and store the product dimension."""
    settings = _settings(spark)
    s = silver_frames(spark, feeds_dir, settings)
    dim = gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"], settings)
    return source_warehouse(spark, feeds_dir).overwrite(dim.df, "gold", "dim_products")


def gold_fact_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store both dimensions, then the sales fact joined against the stored keys."""
    settings = _settings(spark)
    wh = source_warehouse(spark, feeds_dir)
    s = silver_frames(spark, feeds_dir, settings)
    customers = gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"], settings)
    products = gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"], settings)
    customers = gold.Dimension(wh.overwrite(customers.df, "gold", "dim_customers"), customers.rows)
    products = gold.Dimension(wh.overwrite(products.df, "gold", "dim_products"), products.rows)
    fact = gold.fact_sales(s["crm_sales_details"], products, customers, settings)
    return wh.overwrite(fact, "gold", "fact_sales")


def current_products_by_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Current products and their total cost per category (NULL category for
    products whose category id matches no category)."""
    from strata.plans.reports import current_products_by_category as report
    settings = _settings(spark)
    s = silver_frames(spark, feeds_dir, settings)
    return report(gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"], settings).df)


# Quality checks ------------------------------------------------------------------

def layer_frames(spark: SparkSession, feeds_dir: str, settings: RunSettings | None = None
                 ) -> dict[str, dict[str, DataFrame]]:
    """Bronze (the feeds as delivered) and silver DataFrames by layer and table."""
    settings = settings or _settings(spark)
    bronze = _LazyTables(lambda name: read_table(spark, feeds_dir, name))
    return {"bronze": bronze,
            "silver": _LazyTables(lambda name: silver.BUILDS[name](bronze[name], settings))}


def _check_job(name: str):
    def job(spark: SparkSession, feeds_dir: str) -> DataFrame:
        from strata.plans.checks import run_check
        settings = _settings(spark)
        return run_check(name, layer_frames(spark, feeds_dir, settings), settings)
    job.__name__ = name
    job.__doc__ = f"Rows that violate the {name} quality check (none means it passes)."
    return job


def _profile_job(name: str):
    def job(spark: SparkSession, feeds_dir: str) -> DataFrame:
        from strata.plans.checks import run_profile
        return run_profile(name, layer_frames(spark, feeds_dir))
    job.__name__ = name
    job.__doc__ = f"Distinct values for the {name} column profile."
    return job


check_product_id_unique = _check_job("check_product_id_unique")
check_product_name_trimmed = _check_job("check_product_name_trimmed")
check_product_cost_valid = _check_job("check_product_cost_valid")
check_product_dates_ordered = _check_job("check_product_dates_ordered")
check_sales_due_date_valid = _check_job("check_sales_due_date_valid")
check_sales_dates_ordered = _check_job("check_sales_dates_ordered")
sales_amount_repairs = _check_job("sales_amount_repairs")
check_sales_keys_not_null = _check_job("check_sales_keys_not_null")
check_sales_line_unique = _check_job("check_sales_line_unique")
check_sales_limits = _check_job("check_sales_limits")
check_birthdate_range = _check_job("check_birthdate_range")
check_erp_cid_not_null = _check_job("check_erp_cid_not_null")
check_erp_cid_unique = _check_job("check_erp_cid_unique")
check_erp_gender_values = _check_job("check_erp_gender_values")
check_customer_max_age = _check_job("check_customer_max_age")
check_erp_cid_not_blank = _check_job("check_erp_cid_not_blank")
check_location_cid_present = _check_job("check_location_cid_present")
check_location_cid_no_dash = _check_job("check_location_cid_no_dash")
check_location_country_present = _check_job("check_location_country_present")
profile_product_line = _profile_job("profile_product_line")
profile_erp_gender = _profile_job("profile_erp_gender")
profile_country = _profile_job("profile_country")


def silver_quality_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Count every silver and bronze check's violations and store the result
    in the warehouse's quality results table."""
    from strata.plans.checks import quality_report
    settings = _settings(spark)
    report = quality_report(spark, layer_frames(spark, feeds_dir, settings), settings)
    from strata.plans.refresh import append_quality_results, new_run_id
    return append_quality_results(source_warehouse(spark, feeds_dir), report, new_run_id())


def check_gold_referential_integrity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Fact rows whose surrogate keys are NULL or missing from their dimension."""
    from strata.plans.checks import referential_integrity
    s = star(spark, feeds_dir)
    return referential_integrity(s.fact_sales, {"dim_products": (s.dim_products.df, "product_key"),
                                                "dim_customers": (s.dim_customers.df, "customer_key")})


def check_dim_customer_unique(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers repeated in the dimension, with their ERP match counts."""
    from strata.plans.checks import repeated_dimension_customers
    settings = _settings(spark)
    s = silver_frames(spark, feeds_dir, settings)
    dim = gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"], settings)
    return repeated_dimension_customers(dim.df, s["erp_cust_az12"], s["erp_loc_a101"])


# Reports --------------------------------------------------------------------------

def _star_report(name: str, doc: str, reads_fact_once: bool = True):
    def job(spark: SparkSession, feeds_dir: str) -> DataFrame:
        from strata.plans import reports
        settings = _settings(spark)
        return getattr(reports, name)(star(spark, feeds_dir, settings, reads_fact_once), settings)
    job.__name__ = name
    job.__doc__ = doc
    return job


sales_by_category_country = _star_report(
    "sales_by_category_country", "Sales amount, quantity, orders and lines per product category and customer country.")
monthly_sales_summary = _star_report(
    "monthly_sales_summary", "Sales, quantity, orders and active customers per calendar month.")
customer_sales_report = _star_report(
    "customer_sales_report", "Per customer: orders, sales, quantity, products, first/last order, average order value.")
product_sales_report = _star_report(
    "product_sales_report", "Per product: orders, customers, sales, quantity, average price, first/last sale.")
top_products_per_category = _star_report(
    "top_products_per_category", "The five best-selling products of each category, ties included.")
customer_cohort_retention = _star_report(
    "customer_cohort_retention", "Monthly retention of customers grouped by the month of their first order.",
    reads_fact_once=False)
new_vs_returning_customers = _star_report(
    "new_vs_returning_customers", "Per month, first-time and returning ordering customers.")
cumulative_monthly_sales = _star_report(
    "cumulative_monthly_sales", "Monthly sales with a running total and a three-month moving average.")
category_yoy_growth = _star_report(
    "category_yoy_growth", "Sales per category and year with the change against the previous year.", reads_fact_once=False)
product_line_share = _star_report(
    "product_line_share", "Each product line's share of total sales.")
gross_margin_by_category = _star_report(
    "gross_margin_by_category", "Revenue, cost at current product cost and gross margin per category.")
sales_by_age_band = _star_report(
    "sales_by_age_band", "Sales and customers per ten-year age band at the as-of date.")
sales_by_gender_marital = _star_report(
    "sales_by_gender_marital", "Sales and customers per gender and marital status.")
unsold_current_products = _star_report(
    "unsold_current_products", "Current products that never appear on a sales line.")
customers_without_sales = _star_report(
    "customers_without_sales", "Customers in the dimension with no recorded order.")


def _sales_report(name: str, doc: str):
    def job(spark: SparkSession, feeds_dir: str) -> DataFrame:
        from strata.plans import reports
        return getattr(reports, name)(silver_frames(spark, feeds_dir)["crm_sales_details"])
    job.__name__ = name
    job.__doc__ = doc
    return job


order_summary = _sales_report("order_summary", "One row per sales order: lines, amount, quantity, customer, dates.")
orders_per_customer_histogram = _sales_report(
    "orders_per_customer_histogram", "How many customers placed 1, 2, 3, ... orders.")
shipping_lead_times = _sales_report(
    "shipping_lead_times", "Per order month: days to ship, and lines shipped late or before ordering.")
approx_distinct_customers_by_month = _sales_report(
    "approx_distinct_customers_by_month", "Estimated distinct ordering customers per month (HyperLogLog++).")
approx_order_value_quantiles = _sales_report(
    "approx_order_value_quantiles", "Approximate median, 90th and 99th percentile of order value.")


def sales_with_product_version_as_of(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each sale costed with the product version valid on its order date."""
    from strata.plans.reports import sales_with_product_version_as_of as report
    settings = _settings(spark)
    s = silver_frames(spark, feeds_dir, settings)
    return report(s["crm_sales_details"], s["crm_prd_info"], settings)


def product_cost_changes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Cost change of each product version against the version it replaced."""
    from strata.plans.reports import product_cost_changes as report
    return report(read_table(spark, feeds_dir, "crm_prd_info"))


def unmatched_erp_records(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """ERP demographic and location ids that match no CRM customer."""
    from strata.plans.reports import unmatched_erp_records as report
    s = silver_frames(spark, feeds_dir)
    return report(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


# Sales deliveries from raw feed lines ----------------------------------------------

def ingest_sales_feed_files(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Good rows of every delivered sales file, parsed by position."""
    from strata.plans.feed_ingest import ingest
    return ingest(read_table(spark, feeds_dir, "sales_feed_lines"), _settings(spark))


def quarantine_sales_feed_rejects(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every refused sales line with its reason, stored in the quarantine table."""
    from strata.plans.feed_ingest import quarantine
    rejects = quarantine(read_table(spark, feeds_dir, "sales_feed_lines"), _settings(spark))
    return source_warehouse(spark, feeds_dir).overwrite(rejects, "bronze", "sales_feed_rejects")


def incremental_sales_feed_append(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Apply deliveries not yet loaded, exactly once; returns the delivery ledger."""
    from strata.plans.feed_ingest import append_deliveries
    return append_deliveries(read_table(spark, feeds_dir, "sales_feed_lines"),
                             source_warehouse(spark, feeds_dir), _settings(spark))


def load_sales_feed_into_gold(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Build the gold star from the feeds, then add the lines of newly
    delivered sales files to the stored sales; returns the whole fact."""
    from strata.plans.feed_load import load_sales_feed
    build_gold_layer(spark, feeds_dir)
    lines = read_table(spark, feeds_dir, "sales_feed_lines")
    return load_sales_feed(source_warehouse(spark, feeds_dir), lines, _settings(spark))


def feed_lateness_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Days between order date and arrival for loaded sales lines."""
    from strata.plans.feed_ingest import lateness_profile
    return lateness_profile(read_table(spark, feeds_dir, "sales_feed_lines"), _settings(spark))


# Warehouse runs --------------------------------------------------------------------

def profile_bronze_columns(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Missing, blank and distinct values, range and longest text of every column of the six feeds."""
    from strata.plans.feed_profile import profile_columns
    return profile_columns({name: read_table(spark, feeds_dir, name) for name in FEED_SCHEMAS})


def check_text_length(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Feed texts that are longer than the warehouse's text columns."""
    from strata.plans.feed_profile import long_texts
    return long_texts({name: read_table(spark, feeds_dir, name) for name in FEED_SCHEMAS})


def load_bronze_keeping_rejects(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load bronze from the text of the delivered files; returns the refused lines with their reasons.

    The tables lie apart from those that are loaded from the typed feeds."""
    from strata.plans.file_load import load_bronze_keeping_rejects as load
    wh = source_warehouse(spark, feeds_dir).scoped("files")
    return load(read_table(spark, feeds_dir, "feed_file_lines"), wh, _settings(spark))


def dim_customers_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Periods in which each customer's marital status, gender and country stayed the same."""
    from strata.plans.customer_history import dim_customers_history as build
    feeds = [read_table(spark, feeds_dir, name) for name in ("crm_cust_info", "erp_cust_az12", "erp_loc_history")]
    return build(*feeds, _settings(spark))


def _feed_reader(spark: SparkSession, feeds_dir: str):
    return lambda name: read_table(spark, feeds_dir, name)


def load_bronze(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Full refresh of the six bronze tables from the feeds; returns the audit rows."""
    from strata.plans.refresh import load_bronze as run
    wh = source_warehouse(spark, feeds_dir)
    wh.provision()
    return run(spark, _feed_reader(spark, feeds_dir), wh)


def load_silver(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load bronze, so that it equals the feeds, and rebuild the six silver
    tables from it; returns the silver audit rows."""
    from strata.plans.refresh import load_bronze as run_bronze
    from strata.plans.refresh import load_silver as run
    wh = source_warehouse(spark, feeds_dir)
    run_bronze(spark, _feed_reader(spark, feeds_dir), wh)
    return run(spark, wh, _settings(spark))


def build_gold_layer(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Materialise and publish the gold star, loading bronze and silver first
    so that they equal the feeds."""
    from strata.plans.refresh import build_gold_layer as run
    from strata.plans.refresh import load_bronze as run_bronze
    from strata.plans.refresh import load_silver as run_silver
    settings = _settings(spark)
    wh = source_warehouse(spark, feeds_dir)
    run_bronze(spark, _feed_reader(spark, feeds_dir), wh)
    run_silver(spark, wh, settings)
    return run(spark, wh, settings)


def refresh_warehouse(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Provision, load bronze, silver and gold, store the quality results."""
    from strata.plans.refresh import refresh_warehouse as run
    return run(spark, _feed_reader(spark, feeds_dir), source_warehouse(spark, feeds_dir), _settings(spark))


# Streams -------------------------------------------------------------------------

def _run_feed_stream(spark: SparkSession, feeds_dir: str) -> Warehouse:
    """Bring the feed stream for this source up to date (processing only
    files it has not seen) and return the warehouse holding its tables."""
    from strata.sources.feeds import feed_path
    from strata.streaming.feed_stream import run_until_caught_up, single_path_glob
    wh = source_warehouse(spark, feeds_dir)
    run_until_caught_up(spark, single_path_glob(feed_path(feeds_dir, "sales_feed_lines")), wh, _settings(spark))
    return wh


def stream_sales_feed_ingest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales rows of loaded deliveries, ingested continuously and exactly once."""
    from strata.streaming.feed_stream import ingested_rows
    return ingested_rows(_run_feed_stream(spark, feeds_dir))


def stream_daily_order_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Running lines, sales and quantity per order date from the feed stream."""
    from strata.streaming.feed_stream import daily_order_revenue
    return daily_order_revenue(_run_feed_stream(spark, feeds_dir))


def stream_feed_arrivals_hourly(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Lines, bad lines and deliveries per arrival hour from the feed stream."""
    from strata.streaming.feed_stream import feed_arrivals_hourly
    return feed_arrivals_hourly(_run_feed_stream(spark, feeds_dir))


def sales_feed_backlog_by_delivery(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Announced deliveries that are still arriving, after counting the lines that landed since the last call."""
    from strata.sources.feeds import feed_path
    from strata.streaming import delivery_backlog as backlog
    from strata.streaming.feed_stream import single_path_glob
    wh = source_warehouse(spark, feeds_dir)
    backlog.follow_deliveries(spark, single_path_glob(feed_path(feeds_dir, "sales_feed_lines")), wh)
    return backlog.delivery_backlog(backlog.latest_totals(wh), read_table(spark, feeds_dir, "sales_feed_manifest"))


# Incremental merges --------------------------------------------------------------

# The split of the CRM feeds into what is already stored and a newer batch.
CUSTOMER_BATCH_FROM = "2025-01-01"
PRODUCT_BATCH_FROM = "2021-01-01"


def _merge_time(settings: RunSettings):
    """Merges are stamped one day after the initial load."""
    import datetime as dt
    return settings.load_time + dt.timedelta(days=1)


def upsert_silver_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store silver customers from the CRM rows created before the batch date,
    then merge the newer rows in place, keeping the newest version per id."""
    from pyspark.sql import functions as F
    from strata.plans.history import store_customers, upsert_customers
    settings = _settings(spark)
    wh = source_warehouse(spark, feeds_dir)
    feed = read_table(spark, feeds_dir, "crm_cust_info")
    date = F.col("cst_create_date")
    store_customers(wh, feed.where(date.isNull() | (date < F.lit(CUSTOMER_BATCH_FROM).cast("date"))), settings)
    batch = feed.where(date >= F.lit(CUSTOMER_BATCH_FROM).cast("date"))
    return upsert_customers(wh, batch, _merge_time(settings), settings)


def merge_product_history_scd2(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store the product history from versions starting before the batch
    date, then apply the newer versions, closing the versions they supersede."""
    from pyspark.sql import functions as F
    from strata.plans.history import merge_product_versions, store_product_history
    settings = _settings(spark)
    wh = source_warehouse(spark, feeds_dir)
    feed = read_table(spark, feeds_dir, "crm_prd_info")
    start = F.col("prd_start_dt")
    cutoff = F.lit(PRODUCT_BATCH_FROM).cast("timestamp_ntz")
    store_product_history(wh, feed.where(start.isNull() | (start < cutoff)), settings)
    return merge_product_versions(wh, feed.where(start >= cutoff), _merge_time(settings), settings)


def _take_late_customers(spark: SparkSession, feeds_dir: str) -> Warehouse:
    """Build a warehouse without the CRM rows created from the batch date on, then take those in."""
    from pyspark.sql import functions as F
    from strata.plans import refresh
    from strata.plans.late_customers import take_customers
    settings = _settings(spark)
    wh = source_warehouse(spark, feeds_dir).scoped("late_customers")
    late = F.coalesce(F.col("cst_create_date") >= F.lit(CUSTOMER_BATCH_FROM).cast("date"), F.lit(False))
    read = _feed_reader(spark, feeds_dir)
    refresh.load_bronze(spark, lambda name: read(name).where(~late) if name == "crm_cust_info" else read(name), wh)
    refresh.load_silver(spark, wh, settings)
    refresh.build_gold_layer(spark, wh, settings)
    take_customers(wh, read("crm_cust_info").where(late), settings)
    return wh


def refresh_dim_customers_keeping_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The stored customer dimension after late CRM rows; known customers keep their keys."""
    return _take_late_customers(spark, feeds_dir).read("gold", "dim_customers")


def relink_sales_to_late_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The stored fact after late CRM rows, with the sales of new customers linked to them."""
    return _take_late_customers(spark, feeds_dir).read("gold", "fact_sales")


def restate_costs_after_late_versions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly cost of sales before and after the ended product versions arrived late."""
    from strata.plans import late_costs
    settings = _settings(spark)
    wh = source_warehouse(spark, feeds_dir).scoped("late_costs")
    products = read_table(spark, feeds_dir, "crm_prd_info")
    late_costs.store_costed_sales(
        wh, silver_frames(spark, feeds_dir, settings)["crm_sales_details"], products.where("prd_end_dt IS NULL"), settings)
    late_costs.restate_costs(wh, products.where("prd_end_dt IS NOT NULL"), settings)
    return late_costs.restated_months(wh)


def reconcile_sales_across_layers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Lines and amounts of the raw feed, silver and gold per order month."""
    from strata.plans.layer_reports import reconcile_sales
    settings = _settings(spark)
    return reconcile_sales(read_table(spark, feeds_dir, "crm_sales_details"),
                           silver_frames(spark, feeds_dir, settings)["crm_sales_details"], star(spark, feeds_dir, settings).fact_sales)


# Basket analysis and models ---------------------------------------------------------

def frequent_product_pairs(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Product pairs bought together, with support, confidence and lift."""
    from strata.plans.basket import frequent_pairs
    return frequent_pairs(silver_frames(spark, feeds_dir)["crm_sales_details"])


def customer_segments_clustering(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Behavioural customer segments from recency, frequency and spend (k-means)."""
    from strata.plans.models import customer_segments
    settings = _settings(spark)
    return customer_segments(star(spark, feeds_dir, settings, reads_fact_once=True), settings)


def repeat_purchase_propensity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each customer's probability of ordering again within 90 days."""
    from strata.plans.models import repeat_purchase_propensity as model
    settings = _settings(spark)
    return model(star(spark, feeds_dir, settings), settings)


def monthly_revenue_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Next months' sales per category from each category's monthly trend."""
    from strata.plans.models import monthly_revenue_forecast as model
    settings = _settings(spark)
    return model(star(spark, feeds_dir, settings), settings)
