"""Continuous ingest of arriving sales feed lines.

One streaming query reads feed lines as files land and, per micro-batch
(``foreachBatch``), re-evaluates only the deliveries the micro-batch
touched, from all of their lines received so far.  Every table is an
append-only log partitioned by micro-batch (``epoch``):

* ``stream/lines``: the raw lines of each micro-batch;
* ``stream/status``: each touched delivery's status after the micro-batch;
* the touched deliveries' parsed rows, refused lines, and per-order-date and
  per-arrival-hour partial counts, recomputed from all their lines.

A micro-batch writes exactly one partition per table, and a replay of the
same micro-batch after a failure overwrites that partition with the same
rows, so results are exactly once.  Readers take, for each delivery, the
rows of the latest micro-batch that recomputed it.  A delivery's status can
change while its lines arrive (bad lines may pass the limit late); the
latest status wins.  The streaming checkpoint records which input files
were processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.dates import int_to_date
from strata.plans.feed_ingest import DUPLICATE, LOADED, REJECTED
from strata.settings import RunSettings
from strata.sources import feed_lines as fl
from strata.sources.feeds import SALES_FEED_LINES
from strata.sources.warehouse import Warehouse

LINES = ("stream", "lines")
STATUS = ("stream", "status")
ROWS = ("bronze", "sales_feed_stream")
REJECTS = ("bronze", "sales_feed_stream_quarantine")
DAILY = ("stream", "daily_partials")
HOURLY = ("stream", "hourly_partials")
EPOCH = "epoch"


class FeedStreamProcessor:
    """The per-micro-batch work of the feed stream."""

    def __init__(self, warehouse: Warehouse, settings: RunSettings):
        self.warehouse = warehouse
        self.settings = settings

    def _write(self, df: DataFrame, table: tuple[str, str], epoch_id: int) -> None:
        self.warehouse.overwrite_partitions(df.withColumn(EPOCH, F.lit(epoch_id).cast("bigint")),
                                            *table, [EPOCH])

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        wh = self.warehouse
        batch = batch.select(*SALES_FEED_LINES.fieldNames()).persist()
        n_lines, first, last = batch.agg(F.count("*"), F.min("batch_id"), F.max("batch_id")).first()
        if not n_lines:
            batch.unpersist()
            return
        self._write(batch, LINES, epoch_id)
        batch.unpersist()

        # Lines of the touched deliveries from every micro-batch so far; a
        # replayed micro-batch only repeats lines, which are dropped here.  The
        # range of ids spares reading files that hold none of them.
        received = wh.read(*LINES)
        touched = received.where(F.col(EPOCH) == epoch_id).select("batch_id").distinct()
        lines = (received.where(F.col("batch_id").between(first, last)).join(touched, "batch_id", "left_semi")
                 .drop(EPOCH).dropDuplicates(["batch_id", "line_no"]))
        classified = fl.classify_lines(lines).persist()
        summary = fl.delivery_summary(classified, lines).persist()
        status = self._status(summary, epoch_id)
        self._write(status, STATUS, epoch_id)
        status = wh.read(*STATUS).where(F.col(EPOCH) == epoch_id).select("batch_id", "status")

        with_status = fl.with_delivery_refusal(classified, summary, self.settings.broadcast_max_rows) \
            .join(status, "batch_id")
        rows = fl.bind_sales_fields(with_status.where(F.col("reason").isNull())).join(status, "batch_id")
        self._write(rows, ROWS, epoch_id)

        reason = F.coalesce(F.col("reason"), F.when(F.col("refused"), F.lit(fl.REASON_FILE_REJECTED)))
        rejects = (with_status.where(F.col("status") != DUPLICATE).withColumn("reason", reason)
                   .where(F.col("reason").isNotNull())
                   .select("batch_id", "file_name", "line_no", F.col("text").alias("line"), "reason", "status"))
        self._write(rejects, REJECTS, epoch_id)

        daily = (rows.withColumn("order_date", int_to_date("sls_order_dt")).where(F.col("order_date").isNotNull())
                 .groupBy("batch_id", "status", "order_date")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").cast("bigint").alias("sales"),
                      F.sum("sls_quantity").cast("bigint").alias("quantity")))
        self._write(daily, DAILY, epoch_id)

        hourly = (fl.judge_lines(lines).groupBy("batch_id", F.window("received_at", "1 hour").start.alias("window_start"))
                  .agg(F.count_if("is_data").alias("data_lines"),
                       F.count_if(F.col("is_data") & F.col("reason").isNull()).alias("good_lines"),
                       F.count_if(F.col("reason").isNotNull()).alias("bad_lines")))
        self._write(hourly, HOURLY, epoch_id)
        summary.unpersist()
        classified.unpersist()

    def _status(self, summary: DataFrame, epoch_id: int) -> DataFrame:
        """Duplicate when a delivery of the same file name arrived earlier
        (first arrival, then batch id); rejected past the bad-line limit.
        Earlier deliveries are the ones recorded by earlier micro-batches."""
        wh = self.warehouse
        names = summary.select("batch_id", "file_name", "received_at")
        if wh.exists(*STATUS):
            known = (wh.read(*STATUS).where(F.col(EPOCH) < epoch_id)
                     .select("batch_id", "file_name", "received_at"))
            names = names.unionByName(known.join(summary.select("file_name").distinct(), "file_name", "left_semi"))
        names = names.dropDuplicates(["batch_id"])
        first = (names.withColumn("rn", F.row_number().over(
            Window.partitionBy("file_name").orderBy("received_at", "batch_id"))).where(F.col("rn") == 1)
            .select("file_name", F.col("batch_id").alias("first_batch")))
        df = summary.join(first, "file_name", "left")
        status = (F.when(F.col("first_batch").isNotNull() & (F.col("first_batch") != F.col("batch_id")),
                         F.lit(DUPLICATE))
                  .when(F.col("refused"), F.lit(REJECTED)).otherwise(F.lit(LOADED)))
        return df.select("batch_id", "file_name", "received_at", status.alias("status"))


def single_path_glob(path: str) -> str:
    """A glob that matches exactly ``path``.  A file stream source watches a
    directory or a glob; this lets one Parquet file or folder be the source
    (its last character becomes a one-character class)."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def start_feed_stream(spark: SparkSession, source_path: str, warehouse: Warehouse, settings: RunSettings,
                      checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Start the feed stream over Parquet line files landing at ``source_path``."""
    reader = spark.readStream.schema(SALES_FEED_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_path)
    writer = (stream.writeStream.foreachBatch(FeedStreamProcessor(warehouse, settings))
              .option("checkpointLocation", checkpoint or warehouse.path("stream", "_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_until_caught_up(spark: SparkSession, source_path: str, warehouse: Warehouse, settings: RunSettings,
                        max_files_per_trigger: int | None = None) -> None:
    query = start_feed_stream(spark, source_path, warehouse, settings,
                              max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Results --------------------------------------------------------------------------

def _latest(warehouse: Warehouse, table: tuple[str, str], loaded_only: bool = True) -> DataFrame:
    """Rows of ``table`` from the latest micro-batch that recomputed each
    delivery (optionally only deliveries whose latest status is loaded)."""
    status = warehouse.read(*STATUS)
    latest = status.groupBy("batch_id").agg(F.max(EPOCH).alias(EPOCH))
    latest = latest.join(status.select("batch_id", EPOCH, F.col("status").alias("latest_status")),
                         ["batch_id", EPOCH])
    if loaded_only:
        latest = latest.where(F.col("latest_status") == LOADED)
    return warehouse.read(*table).join(latest.select("batch_id", EPOCH), ["batch_id", EPOCH], "left_semi")


def ingested_rows(warehouse: Warehouse) -> DataFrame:
    """Rows of loaded deliveries, as ingested so far."""
    cols = ["batch_id", "line_no"] + fl.SALES_FIELDS
    if not warehouse.exists(*ROWS):
        return warehouse.spark.createDataFrame([], fl.bind_sales_schema())
    return _latest(warehouse, ROWS).select(*cols)


def quarantined_lines(warehouse: Warehouse) -> DataFrame:
    """Refused lines of every delivery, as of its latest evaluation."""
    return _latest(warehouse, REJECTS, loaded_only=False).drop(EPOCH, "status")


def daily_order_revenue(warehouse: Warehouse) -> DataFrame:
    """Lines, sales and quantity per order date over loaded deliveries."""
    return (_latest(warehouse, DAILY).groupBy("order_date")
            .agg(F.sum("lines").cast("bigint").alias("lines"), F.sum("sales").cast("bigint").alias("total_sales"),
                 F.sum("quantity").cast("bigint").alias("total_quantity")))


def feed_arrivals_hourly(warehouse: Warehouse) -> DataFrame:
    """Data, good and bad lines and deliveries per arrival hour (every line
    judged alone; no delivery rule).  Headers and empty lines count for the
    hour's deliveries, and make an hour appear."""
    return (_latest(warehouse, HOURLY, loaded_only=False).groupBy("window_start")
            .agg(F.sum("data_lines").cast("bigint").alias("data_lines"),
                 F.sum("good_lines").cast("bigint").alias("good_lines"),
                 F.sum("bad_lines").cast("bigint").alias("bad_lines"),
                 F.countDistinct("batch_id").alias("deliveries")))
