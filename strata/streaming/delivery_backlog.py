"""Which announced sales deliveries are still arriving, from the stream of feed lines.

The stream keeps one state per delivery in Spark's state store: its lines and
bad lines so far, and when it began to arrive.  A restart goes on from the
checkpoint, so no line counts twice.  Each micro-batch stores the deliveries
that it changed; a replayed one overwrites its own rows.  The announcements are
joined when the backlog is read, so they may come before or after the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources import feed_lines as fl
from strata.sources.feeds import SALES_FEED_LINES
from strata.sources.warehouse import Warehouse

TOTALS = ("stream", "delivery_totals")
EPOCH = "epoch"


def delivery_totals(lines: DataFrame) -> DataFrame:
    """One row per delivery: file name, lines received, bad lines and first arrival."""
    return fl.judge_lines(lines).groupBy("batch_id").agg(
        F.min("file_name").alias("file_name"), F.count(F.lit(1)).alias("lines_received"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_lines"), F.min("received_at").alias("began_at"))


def follow_deliveries(spark: SparkSession, source_path: str, warehouse: Warehouse,
                      max_files_per_trigger: int | None = None) -> None:
    """Count the lines that have landed at ``source_path`` since the last call."""
    reader = spark.readStream.schema(SALES_FEED_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def store(changed: DataFrame, epoch: int) -> None:
        warehouse.overwrite_partitions(changed.withColumn(EPOCH, F.lit(epoch).cast("long")), *TOTALS, [EPOCH])

    query = (delivery_totals(reader.parquet(source_path)).writeStream.outputMode("update").foreachBatch(store)
             .option("checkpointLocation", warehouse.path("stream", "_delivery_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def latest_totals(warehouse: Warehouse) -> DataFrame:
    """Each delivery's totals after the last micro-batch that changed them."""
    if not warehouse.exists(*TOTALS):
        return delivery_totals(warehouse.spark.createDataFrame([], SALES_FEED_LINES))
    columns = ["file_name", "lines_received", "bad_lines", "began_at"]
    latest = F.max_by(F.struct(*columns), EPOCH).alias("last")
    return warehouse.read(*TOTALS).groupBy("batch_id").agg(latest).select("batch_id", "last.*")


def delivery_backlog(totals: DataFrame, manifest: DataFrame, max_bad_lines: int = fl.MAX_BAD_LINES) -> DataFrame:
    """Announced deliveries that are not complete yet, and whether each can still be loaded.

    It can't if it has too many bad lines, or if another delivery of the same
    file name began to arrive earlier; deliveries without lines come last."""
    announced = manifest.select("batch_id", F.col("file_name").alias("announced_name"), "line_count")
    known = totals.join(announced, "batch_id", "full").withColumn("name", F.coalesce("announced_name", "file_name"))
    arrival = Window.partitionBy("name").orderBy(F.col("began_at").asc_nulls_last(), "batch_id")
    known = known.withColumn("first", F.row_number().over(arrival) == 1).fillna(0, ["lines_received", "bad_lines"])
    return known.where(F.col("lines_received") < F.col("line_count")).select(
        "batch_id", F.col("announced_name").alias("file_name"), "line_count", "lines_received", "bad_lines",
        (F.col("first") & (F.col("bad_lines") <= max_bad_lines)).alias("can_load"))


# Reference SQL (DuckDB dialect) over the raw lines and the manifest.
def _backlog_sql() -> str:
    from strata.plans.feed_ingest import CLASSIFIED_SQL
    return "WITH " + CLASSIFIED_SQL + """,
received AS (
  SELECT batch_id, min(file_name) AS file_name, count(*) AS n, min(received_at) AS began FROM sales_feed_lines GROUP BY 1),
bad AS (SELECT batch_id, count(*) AS n FROM classified WHERE reason IS NOT NULL GROUP BY 1)
SELECT m.batch_id, m.file_name, m.line_count, coalesce(r.n, 0) AS lines_received, coalesce(b.n, 0) AS bad_lines,
  coalesce(b.n, 0) <= 10 AND NOT EXISTS (
    SELECT 1 FROM received o WHERE o.file_name = m.file_name AND o.batch_id <> m.batch_id
      AND (r.began IS NULL OR (o.began, o.batch_id) < (r.began, m.batch_id)))
  AND NOT EXISTS (
    SELECT 1 FROM sales_feed_manifest o WHERE o.file_name = m.file_name AND o.batch_id < m.batch_id AND r.began IS NULL
      AND o.batch_id NOT IN (SELECT batch_id FROM received)) AS can_load
FROM sales_feed_manifest m LEFT JOIN received r ON r.batch_id = m.batch_id LEFT JOIN bad b ON b.batch_id = m.batch_id
WHERE coalesce(r.n, 0) < m.line_count"""


SALES_FEED_BACKLOG_SQL = _backlog_sql()
