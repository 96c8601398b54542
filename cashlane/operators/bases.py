"""Intermediates that several reports share.

Every fact is aggregated to its own grain before it meets another fact or a
dimension: lines to orders, orders to customers, payments to customers. The
partial aggregates run map-side, so a hot customer or product becomes one
partial row per task before the shuffle, and joins see one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashlane.functions.exact import MONEY, line_revenue
from cashlane.sources.tables import Tables


def with_orders(lines: DataFrame, orders: DataFrame, how: str = "inner") -> DataFrame:
    """Join order lines to ``orders``, which has one row per order.

    The orders of a partition are hashed and its lines stream past them, so neither
    side is sorted in memory or sent to every machine.
    """
    return lines.join(orders.hint("shuffle_hash"), "order_number", how)


def in_parts(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal ``rows`` by ``keys`` into as many parts as the session shuffles into.

    Spark merges parts that are small when written, and a task that keeps all of its
    rows, or multiplies them, then needs much memory. Parts whose number is given
    are not merged.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def line_totals(t: Tables) -> DataFrame:
    """Lines summed per order number, headers not needed: ``order_number, revenue, line_count``.

    Uses the precomputed totals carried by ``t`` when there are some.
    """
    if t.order_line_totals is not None:
        return t.order_line_totals.select("order_number", "revenue", "line_count")
    return (t.order_details
            .groupBy("order_number")
            .agg(F.sum(line_revenue()).cast(MONEY).alias("revenue"),
                 F.count(F.lit(1)).alias("line_count")))


def order_totals(t: Tables) -> DataFrame:
    """Total value and line count of every order that has lines.

    One row per order header with at least one line. Repeated line rows count
    each time; lines without a header are dropped; orders of unknown
    customers are kept.
    """
    headers = t.order_headers.select("order_number", "customer_number", "order_date")
    return (with_orders(line_totals(t), headers)
            .select("order_number", "customer_number", "order_date",
                    "revenue", "line_count"))


def customer_revenue(t: Tables) -> DataFrame:
    """Orders with lines and their revenue per customer number: ``customer_number, order_count, revenue``."""
    return (order_totals(t)
            .groupBy("customer_number")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("revenue").cast(MONEY).alias("revenue")))


def customer_paid(t: Tables) -> DataFrame:
    """Payments summed per customer number, repeated rows counted: ``customer_number, paid``."""
    return (t.payments
            .groupBy("customer_number")
            .agg(F.sum("amount").cast(MONEY).alias("paid")))


def product_line_stats(t: Tables) -> DataFrame:
    """Per product code with lines: units, revenue, largest line and line count.

    Aggregating before the product join keeps a best seller on a tenth of all
    lines from becoming one hot join key.
    """
    return (t.order_details
            .groupBy("product_code")
            .agg(F.sum(F.col("quantity_ordered").cast("bigint")).alias("units"),
                 F.sum(line_revenue()).cast(MONEY).alias("revenue"),
                 F.max("quantity_ordered").alias("max_quantity"),
                 F.count(F.lit(1)).alias("line_count")))
