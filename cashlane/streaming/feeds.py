"""Structured Streaming jobs over the order change feed and the payment feed.

Every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off. Output is written per micro-batch into a
folder named after the batch id, with overwrite: if a batch is replayed
after a failure it replaces its own earlier attempt, so nothing is applied
twice. Readers then fold the batch outputs together.

The jobs run with ``availableNow``: they drain what has arrived and stop,
which is how a scheduled refresh uses them; the same queries run
continuously with a processing-time trigger.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cashlane.functions.exact import MONEY
from cashlane.plans.changes import merge_order_changes
from cashlane.sources.tables import SCHEMAS


def _loose(schema: StructType) -> StructType:
    return StructType([f.__class__(f.name, f.dataType, True) for f in schema.fields])


def _exact_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    A file stream source needs a folder or a glob; written as a one-name
    glob, the same path works for a folder of arriving files and for a
    single file.
    """
    path = path.rstrip("/")
    return path[:-1] + f"[{path[-1]}]"


def read_feed(spark: SparkSession, path: str, table: str, files_per_batch: int = 100) -> DataFrame:
    """A stream over the Parquet files of ``table`` at ``path``, up to ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(_loose(SCHEMAS[table]))
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(_exact_glob(path)))


def _run(query_writer, checkpoint: str) -> None:
    query = (query_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_writer(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
    return write


def _read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(folder)
    except Exception as err:  # no batch written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema + ", batch_id int")
        raise


# -- order changes -----------------------------------------------------------

def stream_order_changes(spark: SparkSession, changes_path: str, base: DataFrame, out_dir: str, checkpoint: str,
                         files_per_batch: int = 100, **layout: int) -> DataFrame:
    """Merge the change feed as a stream into the stored order table, which starts as ``base``; return its orders.

    Each micro-batch is merged into the blocks of orders that it changes. A batch that
    runs again after a stop, a redelivered change and a late change older than the
    stored one all find their orders stamped at least as new, and change nothing.
    """
    orders = f"{out_dir.rstrip('/')}/orders"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_order_changes(base, batch, orders, **layout)

    _run(read_feed(spark, changes_path, "order_changes", files_per_batch).writeStream.foreachBatch(merge), checkpoint)
    nothing = spark.createDataFrame([], SCHEMAS["order_changes"])
    return merge_order_changes(base, nothing, orders, **layout)


# -- payments ----------------------------------------------------------------

TOTALS_SCHEMA = ("customer_number bigint, payment_count bigint, total_amount decimal(38,2), "
                 "last_payment_date date")
FOLD_SCHEMA = "folder string, through int"


def stream_customer_payments(spark: SparkSession, payments_path: str, out_dir: str,
                             checkpoint: str, files_per_batch: int = 100) -> DataFrame:
    """Running payment count, exact total and last date per customer from the payment feed.

    The totals live in the streaming aggregation's checkpointed state; each
    micro-batch writes the customers it updated. When the feed is drained, these
    rows replace the same customers' rows in the totals table of the drain before,
    and the new table is entered in ``folds`` once it is complete. Earlier
    micro-batches are therefore not read again; they and earlier tables stay until the
    folder's owner removes them.
    """
    out = out_dir.rstrip("/")
    batches, folds = f"{out}/customer_payment_totals", f"{out}/folds"
    agg = (read_feed(spark, payments_path, "payments", files_per_batch)
           .groupBy("customer_number")
           .agg(F.count(F.lit(1)).alias("payment_count"),
                F.sum("amount").cast(MONEY).alias("total_amount"),
                F.max("payment_date").alias("last_payment_date")))
    _run(agg.writeStream.outputMode("update").foreachBatch(_batch_writer(batches)), checkpoint)
    rows = _read_batches(spark, batches, TOTALS_SCHEMA)
    last = _read_batches(spark, folds, FOLD_SCHEMA).agg(F.max_by("folder", "through"), F.max("through")).first()
    if last[0] is not None:
        rows = rows.where(F.col("batch_id") > last[1])
    newest = rows.agg(F.max("batch_id")).first()[0]
    if newest is not None:
        if last[0] is not None:
            rows = rows.unionByName(spark.read.parquet(last[0]).withColumn("batch_id", F.lit(last[1])))
        current = rows.groupBy("customer_number").agg(
            *[F.max_by(c, "batch_id").alias(c) for c in ("payment_count", "total_amount", "last_payment_date")])
        folder = f"{out}/totals/{uuid.uuid4().hex}"
        current.write.parquet(folder)
        (spark.range(1).select(F.lit(folder).alias("folder"), F.lit(newest).alias("through"))
         .write.mode("append").parquet(folds))
        return spark.read.parquet(folder)
    return spark.read.parquet(last[0]) if last[0] is not None else rows.drop("batch_id")


# -- late shipment alerts ----------------------------------------------------

ALERT_SCHEMA = "change_id bigint, order_number bigint, changed_at timestamp, days_late int"


def _late_changes(stream: DataFrame) -> DataFrame:
    late = ((F.col("op") != "D") & F.col("shipped_date").isNotNull()
            & F.col("required_date").isNotNull()
            & (F.col("shipped_date") > F.col("required_date")))
    return stream.where(late)


def stream_late_shipment_alerts(spark: SparkSession, changes_path: str, out_dir: str,
                                checkpoint: str) -> DataFrame:
    """Orders flagged as soon as a change shows them shipped after their required date.

    Each micro-batch stores its late changes under its batch id, so a batch
    that runs again after a stop replaces itself. Copies of a change are
    dropped by ``change_id`` over all stored batches, however late they
    arrive. A later on-time change does not remove an alert.
    """
    alerts = f"{out_dir.rstrip('/')}/late_changes"
    late = _late_changes(read_feed(spark, changes_path, "order_changes")).select(
        "change_id", "order_number", "changed_at",
        F.datediff("shipped_date", "required_date").alias("days_late"))
    _run(late.writeStream.foreachBatch(_batch_writer(alerts)), checkpoint)
    return (_read_batches(spark, alerts, ALERT_SCHEMA).dropDuplicates(["change_id"])
            .groupBy("order_number")
            .agg(F.min("changed_at").alias("first_alert_at"),
                 F.count(F.lit(1)).alias("late_changes"),
                 F.max("days_late").alias("max_days_late")))


# -- daily change counts -----------------------------------------------------

LATENESS = "11 days"
DAY_COUNT_SCHEMA = "change_day date, op string, order_number bigint, changes bigint"


def utc_day(ts: F.Column) -> F.Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def _per_order_day(frame: DataFrame) -> DataFrame:
    return (frame.groupBy(F.window("changed_at", "1 day").alias("w"), "op", "order_number")
            .agg(F.count(F.lit(1)).alias("changes"))
            .select(utc_day(F.col("w.start")).alias("change_day"), "op", "order_number",
                    "changes"))


def stream_daily_change_counts(spark: SparkSession, changes_path: str, out_dir: str,
                               checkpoint: str) -> DataFrame:
    """Changes and distinct changed orders per UTC day and kind, accepting changes 11 days late.

    The stream drops copies by ``change_id`` within the watermark and counts
    changes per (day, kind, order) in append mode, so each day is written
    exactly once, after the watermark has passed its end plus the allowed
    lateness. Days still open when the feed is drained are counted from the
    feed directly, after the last closed day. The result folds both.
    """
    closed = f"{out_dir.rstrip('/')}/daily_change_counts"
    stream = (read_feed(spark, changes_path, "order_changes")
              .withWatermark("changed_at", LATENESS)
              .dropDuplicatesWithinWatermark(["change_id"]))
    _run(_per_order_day(stream).writeStream.outputMode("append").format("parquet")
         .option("path", closed), checkpoint)
    done = _read_batches(spark, closed, DAY_COUNT_SCHEMA)
    done = done.drop("batch_id") if "batch_id" in done.columns else done
    last_closed = done.agg(F.max("change_day").alias("last_closed"))
    feed = spark.read.schema(_loose(SCHEMAS["order_changes"])).parquet(changes_path)
    open_days = (feed.dropDuplicates(["change_id"])
                 .crossJoin(F.broadcast(last_closed))
                 .where(F.col("last_closed").isNull()
                        | (utc_day(F.col("changed_at")) > F.col("last_closed")))
                 .drop("last_closed"))
    rows = done.unionByName(_per_order_day(open_days))
    return (rows.groupBy("change_day", "op")
            .agg(F.sum("changes").alias("change_count"),
                 F.count(F.lit(1)).alias("orders_changed")))
