"""Streaming jobs equal their batch counterparts, survive a restart, and never apply a batch twice."""

from __future__ import annotations

import glob
import os
import tempfile
import time
from collections import Counter

import duckdb
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F
from cashlane.oracles import ORACLE_SQL
from cashlane.streaming import feeds, overdue
from cashlane.streaming.overdue import stream_overdue_orders


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _split_feed(spark, src: str, folder: str, parts: int) -> None:
    """Write the feed as several files, one after another in arrival order.

    A file stream picks files up by modification time, so writing the parts
    in sequence reproduces a feed whose files arrive over time.
    """
    arrival = ["received_at", "change_id"] if "changes" in src else ["payment_date", "check_number"]
    df = spark.read.parquet(src).withColumn(
        "_part", F.ntile(parts).over(Window.orderBy(*arrival)))
    for part in range(1, parts + 1):
        (df.where(F.col("_part") == part).drop("_part").coalesce(1)
         .write.mode("append").parquet(folder))
        time.sleep(1.1)


def test_stream_payments_totals_equal_batch_aggregate(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-pay-")
    feed = os.path.join(work, "feed")
    _split_feed(spark, f"{odd_dir}/payments.parquet", feed, 3)
    got = feeds.stream_customer_payments(spark, feed, os.path.join(work, "out"),
                                         os.path.join(work, "ckpt"))
    pay = spark.read.parquet(f"{odd_dir}/payments.parquet")
    want = pay.groupBy("customer_number").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("amount").cast("decimal(38,2)").alias("total_amount"),
        F.max("payment_date").alias("last_payment_date"))
    assert _rows(got) == _rows(want)


def test_payment_totals_over_several_drains_read_no_batch_twice(spark, odd_dir):
    """Each part of the feed is a drain of its own."""
    work = tempfile.mkdtemp(prefix="stream-pay-again-")
    feed, out, checkpoint = (os.path.join(work, name) for name in ("feed", "out", "ckpt"))
    payments = spark.read.parquet(f"{odd_dir}/payments.parquet").withColumn("part", F.pmod(F.xxhash64("check_number"), F.lit(3)))
    for part in range(3):
        payments.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(feed)
        got = _rows(feeds.stream_customer_payments(spark, feed, out, checkpoint))
        want = spark.read.parquet(feed).groupBy("customer_number").agg(
            F.count(F.lit(1)), F.sum("amount").cast("decimal(38,2)"), F.max("payment_date"))
        assert got == _rows(want)
        # A made-up customer in every finished batch would show if a later drain read the batch again.
        for batch in glob.glob(f"{out}/customer_payment_totals/batch_id=*"):
            made_up = spark.createDataFrame([(-1, 1, None, None)], feeds.TOTALS_SCHEMA)
            made_up.write.mode("append").parquet(batch)
    assert _rows(feeds.stream_customer_payments(spark, feed, out, checkpoint)) == got


def test_stream_alerts_and_daily_counts_equal_batch(spark, sf_tiny):
    work = tempfile.mkdtemp(prefix="stream-chg-")
    feed = os.path.join(work, "feed")
    _split_feed(spark, f"{sf_tiny}/order_changes.parquet", feed, 4)
    ch = spark.read.parquet(f"{sf_tiny}/order_changes.parquet").dropDuplicates(["change_id"])
    late = ch.where((F.col("op") != "D") & (F.col("shipped_date") > F.col("required_date")))
    want_alerts = late.groupBy("order_number").agg(
        F.min("changed_at").alias("first_alert_at"), F.count(F.lit(1)).alias("late_changes"),
        F.max(F.datediff("shipped_date", "required_date")).alias("max_days_late"))
    got_alerts = feeds.stream_late_shipment_alerts(spark, feed, os.path.join(work, "a"),
                                                   os.path.join(work, "ca"))
    assert _rows(got_alerts) == _rows(want_alerts)
    want_days = (ch.withColumn("change_day", feeds.utc_day(F.col("changed_at")))
                 .groupBy("change_day", "op")
                 .agg(F.count(F.lit(1)).alias("change_count"),
                      F.countDistinct("order_number").alias("orders_changed")))
    got_days = feeds.stream_daily_change_counts(spark, feed, os.path.join(work, "d"),
                                                os.path.join(work, "cd"))
    assert _rows(got_days) == _rows(want_days)


def test_alerts_of_a_feed_delivered_newest_first_after_a_stop(spark, sf_tiny):
    """Two drains of the same feed, the newest changes in the first, lose no alert."""
    work = tempfile.mkdtemp(prefix="stream-late-")
    feed, out, checkpoint = (os.path.join(work, name) for name in ("feed", "out", "ckpt"))
    changes = spark.read.parquet(f"{sf_tiny}/order_changes.parquet")
    middle = changes.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    for part in (F.col("received_at") > middle, F.col("received_at") <= middle):
        changes.where(part).coalesce(1).write.mode("append").parquet(feed)
        got = feeds.stream_late_shipment_alerts(spark, feed, out, checkpoint)
    late = changes.dropDuplicates(["change_id"]).where("op != 'D' AND shipped_date > required_date")
    assert got.count() == late.select("order_number").distinct().count()
    assert got.agg(F.sum("late_changes")).first()[0] == late.count()


def test_overdue_alerts_fire_across_stops_without_further_changes(spark, sf_tiny):
    """Each file is a drain of its own; after every one the alerts equal those of all changes so far."""
    work = tempfile.mkdtemp(prefix="stream-overdue-")
    feed, out, checkpoint = (os.path.join(work, name) for name in ("feed", "out", "ckpt"))
    changes = spark.read.parquet(f"{sf_tiny}/order_changes.parquet").withColumn("part", F.ntile(3).over(Window.orderBy("received_at", "change_id")))
    counts = []
    for part in (1, 2, 3):
        changes.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(feed)
        got = stream_overdue_orders(spark, feed, out, checkpoint)
        with duckdb.connect() as db:
            db.sql(f"CREATE VIEW order_changes AS FROM read_parquet('{feed}/*.parquet')")
            db.sql("SET TimeZone = 'UTC'")
            want = Counter(db.sql(ORACLE_SQL["stream_overdue_orders"]).fetchall())
        assert Counter((r.order_number, r.customer_number, r.required_date, r.overdue_at) for r in got.collect()) == want
        counts.append(len(want))
    assert 0 < counts[0] < counts[2]


class _State:
    """Stands in for the state that Spark keeps of one block of orders."""

    exists, get, timer = False, None, None

    def __init__(self, watermark: int) -> None:
        self.watermark = watermark

    def getCurrentWatermarkMs(self) -> int:
        return self.watermark

    def update(self, value: tuple) -> None:
        self.exists, self.get, self.timer = True, value, None

    def setTimeoutTimestamp(self, moment: int) -> None:
        self.timer = moment


def test_neighbouring_orders_share_one_state_and_the_earliest_timer():
    """Order 1 is overdue from second 5, order 2 from 9 and order 3 from 7; the changes are made up."""
    changes = pd.DataFrame({"order_number": [1, 2, 3], "changed": [1_000_000] * 3, "change_id": [1, 2, 3],
                            "due": [5_000_000, 9_000_000, 7_000_000], "customer_number": [10, 20, 30], "required": [0, 0, 0]})
    state, alerts = _State(6_000), []
    for watermark, batches in ((6_000, [changes]), (7_000, []), (9_000, [changes])):
        state.watermark = watermark
        alerts.append([row for found in overdue._watch((0,), batches, state) for row in found["order_number"]])
        alerts.append(state.timer)
    assert alerts == [[1], 6_999, [3], 8_999, [2], None]
