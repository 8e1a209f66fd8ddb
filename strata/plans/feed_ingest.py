"""Sales deliveries from raw feed lines: parsed rows, quarantine and ledger.

``ingest`` returns the good rows of every delivery that is not refused,
``quarantine`` every refused line with its reason, and ``delivery_ledger``
one row per delivery with its status in arrival order: a delivery whose file
name was delivered before is a ``duplicate``, one with too many bad lines is
``rejected``, the rest are ``loaded``.  ``append_deliveries`` applies new
deliveries to the warehouse exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import int_to_date
from strata.settings import RunSettings
from strata.sources import feed_lines as fl
from strata.sources.warehouse import Warehouse

LOADED, REJECTED, DUPLICATE = "loaded", "rejected", "duplicate"
LEDGER_COLUMNS = ["batch_id", "file_name", "received_at", "status", "rows_loaded", "rows_rejected"]
LOAD_KEY = "load_key"
QUARANTINE_COLUMNS = ["batch_id", "file_name", "line_no", "line", "reason"]


def _parsed(lines: DataFrame, settings: RunSettings) -> tuple[DataFrame, DataFrame]:
    classified = fl.classify_lines(lines)
    summary = fl.delivery_summary(classified, lines)
    return fl.with_delivery_refusal(classified, summary, settings.broadcast_max_rows), summary


def ingest(lines: DataFrame, settings: RunSettings) -> DataFrame:
    """Good data lines of every delivery with at most the allowed bad lines
    (redeliveries included), bound by position to the sales columns."""
    lines_with_refusal, _ = _parsed(lines, settings)
    good = lines_with_refusal.where(F.col("reason").isNull() & ~F.col("refused"))
    return fl.bind_sales_fields(good)


def quarantine(lines: DataFrame, settings: RunSettings) -> DataFrame:
    """Every refused data line with its reason; a good line of a refused
    delivery is quarantined as ``file_rejected``."""
    lines_with_refusal, _ = _parsed(lines, settings)
    reason = F.coalesce(F.col("reason"), F.when(F.col("refused"), F.lit(fl.REASON_FILE_REJECTED)))
    return (lines_with_refusal.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("batch_id", "file_name", "line_no", F.col("text").alias("line"), "reason"))


def _status(summary: DataFrame, earlier_names: DataFrame | None = None) -> DataFrame:
    """Ledger rows from delivery summaries.  A delivery is a duplicate when a
    delivery with the same file name arrived earlier (first arrival, then
    batch id), here or among ``earlier_names`` already in the ledger."""
    order = Window.partitionBy("file_name").orderBy("received_at", "batch_id")
    df = summary.withColumn("__first", F.row_number().over(order) == 1)
    if earlier_names is not None:
        seen = earlier_names.select("file_name").distinct().withColumn("__seen", F.lit(True))
        df = df.join(seen, "file_name", "left")
        df = df.withColumn("__first", F.col("__first") & F.col("__seen").isNull())
    status = (F.when(~F.col("__first"), F.lit(DUPLICATE)).when(F.col("refused"), F.lit(REJECTED))
              .otherwise(F.lit(LOADED)))
    df = df.withColumn("status", status)
    return df.select(
        "batch_id", "file_name", "received_at", "status",
        F.when(F.col("status") == LOADED, F.col("good_lines")).otherwise(0).cast("bigint").alias("rows_loaded"),
        F.when(F.col("status") == LOADED, F.col("bad_lines"))
        .when(F.col("status") == REJECTED, F.col("good_lines") + F.col("bad_lines"))
        .otherwise(0).cast("bigint").alias("rows_rejected"))


def delivery_ledger(lines: DataFrame, settings: RunSettings) -> DataFrame:
    classified = fl.classify_lines(lines)
    return _status(fl.delivery_summary(classified, lines))


def loaded_rows(lines: DataFrame, settings: RunSettings) -> DataFrame:
    """Rows of ``ingest`` for deliveries whose ledger status is loaded."""
    ledger = delivery_ledger(lines, settings).where(F.col("status") == LOADED).select("batch_id")
    return ingest(lines, settings).join(ledger, "batch_id", "left_semi")


def lateness_profile(lines: DataFrame, settings: RunSettings) -> DataFrame:
    """How many loaded lines arrive how many days after their order date."""
    rows = loaded_rows(lines, settings).withColumn("order_date", int_to_date("sls_order_dt"))
    arrivals = lines.select("batch_id", "line_no", F.to_date("received_at").alias("received_date"))
    joined = rows.where(F.col("order_date").isNotNull()).join(arrivals, ["batch_id", "line_no"])
    return (joined.groupBy(F.datediff("received_date", "order_date").cast("int").alias("lateness_days"))
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("batch_id").alias("deliveries")))


def append_deliveries(lines: DataFrame, warehouse: Warehouse, settings: RunSettings) -> DataFrame:
    """Apply deliveries not yet in the ledger, exactly once.

    One run writes the good rows of its loaded deliveries to
    ``bronze/sales_feed`` and its refused lines to
    ``bronze/sales_feed_quarantine``, each as one partition named by a load
    key derived from the set of deliveries it applies; a rerun after a stop
    (same pending deliveries) rewrites the same partition.  The ledger rows,
    carrying the load key, are appended last: they are the commit record,
    so a delivery already in the ledger is never applied again, and readers
    (``loaded_feed_rows``) keep only rows whose load is in the ledger.
    """
    ledger_path = ("audit", "sales_feed_ledger")
    known = warehouse.read(*ledger_path) if warehouse.exists(*ledger_path) else None
    pending = lines
    if known is not None:
        pending = lines.join(known.select("batch_id"), "batch_id", "left_anti")
    classified = fl.classify_lines(pending)
    summary = fl.delivery_summary(classified, pending)
    new_ledger = _status(summary, known).persist()
    # The load key: a hash of the pending delivery ids (order-independent).
    key_row = new_ledger.agg(F.count(F.lit(1)).alias("n"),
                             F.min("batch_id").alias("lo"),
                             F.sum(F.pmod(F.xxhash64("batch_id"), F.lit(1_000_000_007))).alias("h")).collect()[0]
    if key_row["n"] == 0:
        new_ledger.unpersist()
        return known.drop(LOAD_KEY) if known is not None else new_ledger
    load_key = f"{key_row['lo']}_{key_row['n']}_{key_row['h']}".replace("-", "m")
    lines_with_refusal = fl.with_delivery_refusal(classified, summary, settings.broadcast_max_rows)
    loaded = new_ledger.where(F.col("status") == LOADED).select("batch_id")
    good = lines_with_refusal.where(F.col("reason").isNull()).join(loaded, "batch_id", "left_semi")
    keyed = F.lit(load_key)
    warehouse.overwrite_partitions(fl.bind_sales_fields(good).withColumn(LOAD_KEY, keyed),
                                   "bronze", "sales_feed", [LOAD_KEY])
    refused_batches = new_ledger.where(F.col("status") != DUPLICATE).select("batch_id")
    reason = F.coalesce(F.col("reason"), F.when(F.col("refused"), F.lit(fl.REASON_FILE_REJECTED)))
    rejects = (lines_with_refusal.join(refused_batches, "batch_id", "left_semi")
               .withColumn("reason", reason).where(F.col("reason").isNotNull())
               .select("batch_id", "file_name", "line_no", F.col("text").alias("line"), "reason"))
    warehouse.overwrite_partitions(rejects.withColumn(LOAD_KEY, keyed), "bronze", "sales_feed_quarantine",
                                   [LOAD_KEY])
    warehouse.append(new_ledger.select(*LEDGER_COLUMNS).withColumn(LOAD_KEY, keyed), *ledger_path)
    new_ledger.unpersist()
    return warehouse.read(*ledger_path).drop(LOAD_KEY)


def loaded_feed_rows(warehouse: Warehouse) -> DataFrame:
    """Rows appended by committed loads (their load is in the ledger)."""
    ledger = warehouse.read("audit", "sales_feed_ledger").where(F.col("status") == LOADED)
    rows = warehouse.read("bronze", "sales_feed")
    return rows.join(ledger.select("batch_id", LOAD_KEY), ["batch_id", LOAD_KEY], "left_semi").drop(LOAD_KEY)


# Reference SQL (DuckDB dialect) over the raw feed lines registered as the
# view sales_feed_lines.
def _ok(field: str, sql_type: str) -> str:
    return f"({field} = '' OR (regexp_full_match({field}, '-?[0-9]+') AND TRY_CAST({field} AS {sql_type}) IS NOT NULL))"


CLASSIFIED_SQL = f"""
lines AS (
  SELECT batch_id, file_name, line_no, received_at,
    CASE WHEN suffix(line, chr(13)) THEN substring(line, 1, length(line) - 1) ELSE line END AS text
  FROM sales_feed_lines),
data AS (SELECT *, string_split(text, ',') AS f FROM lines WHERE line_no <> 1 AND text <> ''),
classified AS (
  SELECT *, CASE WHEN len(f) <> 9 THEN 'field_count'
    WHEN NOT ({_ok('f[3]', 'BIGINT')} AND {_ok('f[4]', 'INTEGER')} AND {_ok('f[5]', 'INTEGER')}
      AND {_ok('f[6]', 'INTEGER')} AND {_ok('f[7]', 'INTEGER')} AND {_ok('f[8]', 'INTEGER')}
      AND {_ok('f[9]', 'INTEGER')}) THEN 'bad_number' END AS reason
  FROM data),
deliveries AS (
  SELECT a.batch_id, a.file_name, a.received_at, coalesce(c.good_lines, 0) AS good_lines,
    coalesce(c.bad_lines, 0) AS bad_lines, coalesce(c.bad_lines, 0) > 10 AS refused
  FROM (SELECT batch_id, min(file_name) AS file_name, min(received_at) AS received_at FROM sales_feed_lines
        GROUP BY batch_id) a
  LEFT JOIN (SELECT batch_id, count(*) FILTER (WHERE reason IS NULL) AS good_lines,
               count(*) FILTER (WHERE reason IS NOT NULL) AS bad_lines FROM classified GROUP BY batch_id) c
    ON a.batch_id = c.batch_id),
ledger AS (
  SELECT batch_id, file_name, received_at, status,
    CAST(CASE WHEN status = 'loaded' THEN good_lines ELSE 0 END AS BIGINT) AS rows_loaded,
    CAST(CASE WHEN status = 'loaded' THEN bad_lines WHEN status = 'rejected' THEN good_lines + bad_lines ELSE 0 END
      AS BIGINT) AS rows_rejected
  FROM (SELECT *, CASE WHEN row_number() OVER (PARTITION BY file_name ORDER BY received_at, batch_id) > 1
      THEN 'duplicate' WHEN refused THEN 'rejected' ELSE 'loaded' END AS status FROM deliveries)),
ingested AS (
  SELECT c.batch_id, c.line_no, nullif(f[1], '') AS sls_ord_num, nullif(f[2], '') AS sls_prd_key,
    CAST(nullif(f[3], '') AS BIGINT) AS sls_cust_id, CAST(nullif(f[4], '') AS INTEGER) AS sls_order_dt,
    CAST(nullif(f[5], '') AS INTEGER) AS sls_ship_dt, CAST(nullif(f[6], '') AS INTEGER) AS sls_due_dt,
    CAST(nullif(f[7], '') AS INTEGER) AS sls_sales, CAST(nullif(f[8], '') AS INTEGER) AS sls_quantity,
    CAST(nullif(f[9], '') AS INTEGER) AS sls_price
  FROM classified c JOIN deliveries d ON c.batch_id = d.batch_id
  WHERE c.reason IS NULL AND NOT d.refused)"""

INGEST_SALES_FEED_FILES_SQL = "WITH " + CLASSIFIED_SQL + "\nSELECT * FROM ingested"

QUARANTINE_SALES_FEED_REJECTS_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT c.batch_id, c.file_name, c.line_no, c.text AS line,
  coalesce(c.reason, CASE WHEN d.refused THEN 'file_rejected' END) AS reason
FROM classified c JOIN deliveries d ON c.batch_id = d.batch_id
WHERE c.reason IS NOT NULL OR d.refused"""

INCREMENTAL_SALES_FEED_APPEND_SQL = "WITH " + CLASSIFIED_SQL + "\nSELECT * FROM ledger"

LOADED_ROWS_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT i.* FROM ingested i JOIN ledger g ON i.batch_id = g.batch_id WHERE g.status = 'loaded'"""

FEED_LATENESS_PROFILE_SQL = "WITH " + CLASSIFIED_SQL + f""",
loaded AS (SELECT i.* FROM ingested i JOIN ledger g ON i.batch_id = g.batch_id WHERE g.status = 'loaded'),
dated AS (
  SELECT l.batch_id, CAST(s.received_at AS DATE) - CASE WHEN l.sls_order_dt > 0
      AND length(CAST(l.sls_order_dt AS VARCHAR)) = 8
      THEN CAST(try_strptime(CAST(l.sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS lateness_days
  FROM loaded l JOIN sales_feed_lines s ON l.batch_id = s.batch_id AND l.line_no = s.line_no)
SELECT CAST(lateness_days AS INTEGER) AS lateness_days, count(*) AS lines, count(DISTINCT batch_id) AS deliveries
FROM dated WHERE lateness_days IS NOT NULL GROUP BY 1"""

STREAM_DAILY_ORDER_REVENUE_SQL = "WITH " + CLASSIFIED_SQL + """,
loaded AS (SELECT i.* FROM ingested i JOIN ledger g ON i.batch_id = g.batch_id WHERE g.status = 'loaded'),
dated AS (SELECT *, CASE WHEN sls_order_dt > 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
    THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS order_date FROM loaded)
SELECT order_date, count(*) AS lines, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
  CAST(sum(sls_quantity) AS BIGINT) AS total_quantity
FROM dated WHERE order_date IS NOT NULL GROUP BY order_date"""

STREAM_FEED_ARRIVALS_HOURLY_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT date_trunc('hour', l.received_at) AS window_start, count(c.line_no) AS data_lines,
  count(c.line_no) FILTER (WHERE c.reason IS NULL) AS good_lines, count(c.line_no) FILTER (WHERE c.reason IS NOT NULL) AS bad_lines,
  count(DISTINCT l.batch_id) AS deliveries
FROM lines l LEFT JOIN classified c ON c.batch_id = l.batch_id AND c.line_no = l.line_no GROUP BY 1"""
