"""Warehouse runs: bronze, silver and gold loads with an audit trail.

Each load is a full refresh of its tables in a fixed order.  Row counts are
observed while the table is written (no second pass), and every table gets
an audit row with its start time and duration.  The first failure is
audited with Spark's error condition, SQL state and message, later tables
are left as they were, and the error is raised.  Rerunning a run from the
start after a failure restores every table to what an uninterrupted run
writes; the failed run's audit rows stay.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans import checks, gold, silver
from strata.settings import RunSettings
from strata.sources.feeds import FEED_SCHEMAS, LOAD_ORDER
from strata.sources.warehouse import Warehouse

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("load_order", T.IntegerType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("error_condition", T.StringType()),
    T.StructField("error_state", T.StringType()),
    T.StructField("error_message", T.StringType()),
])
AUDIT_COLUMNS = ["layer", "table_name", "load_order", "rows_loaded", "status", "started_at", "seconds"]
BATCH_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("status", T.StringType()),
])
GOLD_TABLES = [("dim_customers", len(gold.DIM_CUSTOMERS_COLUMNS)), ("dim_products", len(gold.DIM_PRODUCTS_COLUMNS)),
               ("fact_sales", len(gold.FACT_SALES_COLUMNS))]


def new_run_id() -> str:
    return uuid.uuid4().hex


def _now() -> dt.datetime:
    return dt.datetime.now()


def _error_fields(err: Exception) -> tuple[str | None, str | None, str]:
    if isinstance(err, PySparkException):
        return err.getCondition(), err.getSqlState(), str(err)
    return type(err).__name__, None, str(err)


class _Audit:
    """A layer's audit rows, written together when the layer finishes or
    fails (one small write per layer rather than one per table)."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, run_id: str, layer: str):
        self.spark, self.warehouse, self.run_id, self.layer = spark, warehouse, run_id, layer
        self._rows: list[tuple] = []

    def record(self, table: str, order: int, rows: int | None, status: str, started: dt.datetime,
               seconds: float, err: Exception | None = None) -> None:
        cond, state, msg = _error_fields(err) if err is not None else (None, None, None)
        self._rows.append((self.run_id, self.layer, table, order, rows, status, started, seconds, cond, state, msg))

    def flush(self, started: dt.datetime, seconds: float, status: str) -> DataFrame:
        """Append the table rows and the batch row; return this run's rows."""
        rows = self.spark.createDataFrame(self._rows, AUDIT_SCHEMA)
        self.warehouse.append(rows, "audit", "load_audit")
        batch = (self.run_id, self.layer, started, seconds, status)
        self.warehouse.append(self.spark.createDataFrame([batch], BATCH_SCHEMA), "audit", "batch_audit")
        return rows.select(*AUDIT_COLUMNS)


def _write_counted(warehouse: Warehouse, df: DataFrame, layer: str, table: str) -> int:
    """Overwrite a table and count its stored rows, which needs only the files' footers."""
    return warehouse.spark.read.parquet(warehouse.overwrite_only(df, layer, table)).count()


def _load_layer(spark: SparkSession, warehouse: Warehouse, run_id: str, layer: str,
                build: Callable[[str], DataFrame]) -> DataFrame:
    audit = _Audit(spark, warehouse, run_id, layer)
    batch_started, t_batch = _now(), time.monotonic()
    for order, name in enumerate(LOAD_ORDER, start=1):
        started, t0 = _now(), time.monotonic()
        try:
            rows = _write_counted(warehouse, build(name), layer, name)
        except Exception as err:
            audit.record(name, order, None, "failed", started, time.monotonic() - t0, err)
            audit.flush(batch_started, time.monotonic() - t_batch, "failed")
            raise
        audit.record(name, order, rows, "ok", started, time.monotonic() - t0)
    return audit.flush(batch_started, time.monotonic() - t_batch, "ok")


def load_bronze(spark: SparkSession, read_feed: Callable[[str], DataFrame], warehouse: Warehouse,
                run_id: str | None = None) -> DataFrame:
    """Copy every feed unchanged into its bronze table, in load order.

    ``read_feed`` maps a feed name to its rows; an error that it raises, such
    as too many bad rows in ``CsvFeeds``, fails the load before the table is
    replaced."""
    return _load_layer(spark, warehouse, run_id or new_run_id(), "bronze", read_feed)


def load_silver(spark: SparkSession, warehouse: Warehouse, settings: RunSettings,
                run_id: str | None = None) -> DataFrame:
    """Rebuild the six silver tables from bronze, all stamped with one load time."""
    def build(name: str) -> DataFrame:
        return silver.BUILDS[name](warehouse.read("bronze", name), settings)
    return _load_layer(spark, warehouse, run_id or new_run_id(), "silver", build)


def build_gold_layer(spark: SparkSession, warehouse: Warehouse, settings: RunSettings,
                     run_id: str | None = None) -> DataFrame:
    """Store both dimensions, then the fact against the stored keys, and
    publish the three tables as gold.<name>.  Every table is audited, also
    when it fails."""
    audit = _Audit(spark, warehouse, run_id or new_run_id(), "gold")
    batch_started, t_batch = _now(), time.monotonic()
    s = {name: warehouse.read("silver", name) for name in LOAD_ORDER}
    counts: dict[str, int] = {}

    def stored(name: str) -> gold.Dimension:
        return gold.Dimension(warehouse.read("gold", name), counts[name])

    builds = {
        "dim_customers": lambda: gold.dim_customers(
            s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"], settings).df,
        "dim_products": lambda: gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"], settings).df,
        "fact_sales": lambda: gold.fact_sales(
            s["crm_sales_details"], stored("dim_products"), stored("dim_customers"), settings),
    }
    for order, (name, build) in enumerate(builds.items(), start=1):
        started, t0 = _now(), time.monotonic()
        try:
            counts[name] = _write_counted(warehouse, build(), "gold", name)
            warehouse.publish("gold", name)
        except Exception as err:
            audit.record(name, order, None, "failed", started, time.monotonic() - t0, err)
            audit.flush(batch_started, time.monotonic() - t_batch, "failed")
            raise
        audit.record(name, order, counts[name], "ok", started, time.monotonic() - t0)
    audit.flush(batch_started, time.monotonic() - t_batch, "ok")
    rows = [(name, n_cols, counts[name]) for name, n_cols in GOLD_TABLES]
    return spark.createDataFrame(rows, "table_name string, n_columns int, row_count bigint")


def append_quality_results(warehouse: Warehouse, report: DataFrame, run_id: str) -> DataFrame:
    """Add a run's check results to audit/quality_results and return them as stored."""
    warehouse.append(report.withColumn("run_id", F.lit(run_id)), "audit", "quality_results")
    return warehouse.read("audit", "quality_results").where(F.col("run_id") == run_id).drop("run_id")


def store_quality_results(spark: SparkSession, warehouse: Warehouse, settings: RunSettings,
                          run_id: str) -> DataFrame:
    """Run the silver and bronze checks over the stored tables and append the
    results, tagged with the run, to audit/quality_results."""
    tables = {layer: {name: warehouse.read(layer, name) for name in LOAD_ORDER} for layer in ("bronze", "silver")}
    return append_quality_results(warehouse, checks.quality_report(spark, tables, settings), run_id)


def refresh_warehouse(spark: SparkSession, read_feed: Callable[[str], DataFrame], warehouse: Warehouse,
                      settings: RunSettings, run_id: str | None = None) -> DataFrame:
    """Provision, then bronze, silver and gold in order, then the quality
    checks.  Returns one row per table written with its row count."""
    run_id = run_id or new_run_id()
    warehouse.provision()
    bronze = load_bronze(spark, read_feed, warehouse, run_id)
    silver_rows = load_silver(spark, warehouse, settings, run_id)
    gold_rows = build_gold_layer(spark, warehouse, settings, run_id)
    store_quality_results(spark, warehouse, settings, run_id)
    layer_rows = bronze.unionByName(silver_rows).select(
        "layer", "table_name", F.col("rows_loaded").alias("row_count"))
    return layer_rows.unionByName(gold_rows.select(F.lit("gold").alias("layer"), "table_name", "row_count"))


def restart_refresh(spark: SparkSession, read_feed: Callable[[str], DataFrame], warehouse: Warehouse,
                    settings: RunSettings) -> DataFrame:
    """Recover from a refresh that stopped part-way: every load is a full
    refresh, so rerunning all layers from the start with the same settings
    gives the tables of an uninterrupted run.  The failed run's audit rows
    are kept and the restart adds its own."""
    return refresh_warehouse(spark, read_feed, warehouse, settings)


def table_schemas(spark: SparkSession, settings: RunSettings) -> dict[str, dict[str, T.StructType]]:
    """The schemas of the bronze and silver tables by layer, in load order."""
    empty = {name: spark.createDataFrame([], schema) for name, schema in FEED_SCHEMAS.items()}
    return {"bronze": dict(FEED_SCHEMAS), "silver": {name: silver.BUILDS[name](empty[name], settings).schema for name in LOAD_ORDER}}


def reset_warehouse(warehouse: Warehouse, settings: RunSettings) -> Warehouse:
    """Empty a named warehouse and set up its typed bronze and silver tables.

    All that it held is gone for everyone who opens it from now on; other
    warehouses stay as they are.  Returns the warehouse to go on with."""
    return warehouse.reset(table_schemas(warehouse.spark, settings))


def inventory(warehouse: Warehouse) -> DataFrame:
    """The feed, dimension and fact tables that a warehouse holds, with their columns and rows."""
    rows = []
    for layer, names in {"bronze": LOAD_ORDER, "silver": LOAD_ORDER, "gold": [name for name, _ in GOLD_TABLES]}.items():
        for name in names:
            if warehouse.exists(layer, name):
                table = warehouse.read(layer, name)
                rows.append((warehouse.name, layer, name, len(table.columns), table.count()))
    schema = "warehouse string, layer string, table_name string, n_columns int, row_count bigint"
    return warehouse.spark.createDataFrame(rows, schema)


# Reference SQL (DuckDB dialect) for the row counts a refresh reports, over
# the raw feeds registered as views under their own names.
def _refresh_sql() -> str:
    from strata.plans.gold import star_sql
    parts = []
    for name in LOAD_ORDER:
        parts.append(f"SELECT 'bronze' AS layer, '{name}' AS table_name, count(*) AS row_count FROM {name}")
    for name in LOAD_ORDER:
        parts.append(f"SELECT 'silver', '{name}', count(*) FROM silver_{name}")
    for name, _ in GOLD_TABLES:
        parts.append(f"SELECT 'gold', '{name}', count(*) FROM gold_{name}")
    return star_sql(" UNION ALL ".join(parts))


REFRESH_WAREHOUSE_SQL = _refresh_sql()


def _layer_audit_sql(layer: str) -> str:
    from strata.plans.silver import silver_ctes_sql
    source = "" if layer == "bronze" else "silver_"
    parts = [f"SELECT '{layer}' AS layer, '{name}' AS table_name, {i} AS load_order, count(*) AS rows_loaded, "
             f"'ok' AS status FROM {source}{name}" for i, name in enumerate(LOAD_ORDER, start=1)]
    return "WITH " + silver_ctes_sql() + "\n" + " UNION ALL ".join(parts)


LOAD_BRONZE_COUNTS_SQL = _layer_audit_sql("bronze")
LOAD_SILVER_COUNTS_SQL = _layer_audit_sql("silver")


def _gold_layer_sql() -> str:
    from strata.plans.gold import star_sql
    return star_sql(" UNION ALL ".join(
        f"SELECT '{name}' AS table_name, {n} AS n_columns, count(*) AS row_count FROM gold_{name}"
        for name, n in GOLD_TABLES))


BUILD_GOLD_LAYER_SQL = _gold_layer_sql()
