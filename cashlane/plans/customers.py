"""Customer behaviour: cohorts, reorder rhythm and RFM scores.

A few customers hold a large share of all orders, so nothing here sorts or
windows a customer's raw orders in one task. Orders are first reduced to at
most one row per customer and calendar day or month, which bounds every
per-customer group by the calendar span instead of by order volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashlane.functions.exact import exact_mean, pct
from cashlane.operators.bases import customer_revenue, order_totals
from cashlane.operators.ranking import global_position, tile_of
from cashlane.sources.storage import checkpoint_root
from cashlane.sources.tables import Tables


def _month_index(col: str) -> F.Column:
    return F.year(col) * 12 + F.month(col)


def customer_cohort_retention(t: Tables) -> DataFrame:
    """Share of each first-order-month cohort that orders again 0, 1, 2… months later.

    Orders become distinct (customer, month) pairs before anything else, so
    a customer with thousands of orders contributes one row per month.
    """
    active = (t.order_headers
              .select("customer_number", F.trunc("order_date", "month").alias("order_month"))
              .distinct())
    cohorts = (active.groupBy("customer_number")
               .agg(F.min("order_month").alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.join(cohorts, "customer_number")
            .withColumn("months_since",
                        (_month_index("order_month") - _month_index("cohort_month")).cast("int"))
            .groupBy("cohort_month", "months_since")
            .agg(F.count(F.lit(1)).alias("active_customers"))
            .join(sizes, "cohort_month")
            .withColumn("retention_pct", pct("active_customers", "cohort_size"))
            .select("cohort_month", "months_since", "active_customers", "cohort_size",
                    "retention_pct"))


def customer_reorder_interval(t: Tables) -> DataFrame:
    """Mean and longest gap in days between consecutive orders of each repeat customer.

    The gaps telescope, so their mean is ``(last - first) / (orders - 1)``
    from plain aggregates. The longest gap lies between consecutive distinct
    order days; same-day orders add gaps of 0. It is found with a window over
    distinct (customer, day) rows, at most one per calendar day.
    """
    per_customer = (t.order_headers.groupBy("customer_number")
                    .agg(F.count(F.lit(1)).alias("order_count"),
                         F.min("order_date").alias("first_order_date"),
                         F.max("order_date").alias("last_order_date"))
                    .where(F.col("order_count") >= 2))
    days = t.order_headers.select("customer_number", "order_date").distinct()
    w = Window.partitionBy("customer_number").orderBy("order_date")
    gaps = (days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
            .groupBy("customer_number").agg(F.max("gap").alias("max_gap")))
    span = F.datediff("last_order_date", "first_order_date")
    return (per_customer.join(gaps, "customer_number", "left")
            .select("customer_number", "order_count",
                    exact_mean(span, F.col("order_count") - 1, 2).alias("avg_gap_days"),
                    F.coalesce("max_gap", F.lit(0)).cast("int").alias("max_gap_days"),
                    "last_order_date"))


def customer_rfm_segments(t: Tables) -> DataFrame:
    """Recency, frequency and monetary quintile scores of customers with sold lines.

    Each ranking is a distributed global position (range partitioning plus
    per-partition offsets), cut into five groups whose sizes differ by at
    most one; the first group scores 5. The measures are stored once, as all three
    rankings start from them.
    """
    checkpoint_root(t.order_headers.sparkSession)
    last_any = t.order_headers.agg(F.max("order_date").alias("as_of"))
    last_sold = (order_totals(t).groupBy("customer_number")
                 .agg(F.max("order_date").alias("last_sold")))
    base = (customer_revenue(t)
            .join(t.customers.select("customer_number"), "customer_number", "left_semi")
            .join(last_sold, "customer_number")
            .crossJoin(F.broadcast(last_any))
            .select("customer_number",
                    F.datediff("as_of", "last_sold").alias("recency_days"),
                    F.col("order_count").alias("frequency"),
                    F.col("revenue").alias("monetary")).checkpoint())
    cid = F.col("customer_number").asc()
    r = global_position(base, [F.col("recency_days").asc(), cid], "r_pos")
    f = global_position(base.select("customer_number", "frequency"),
                        [F.col("frequency").desc(), cid], "f_pos")
    m = global_position(base.select("customer_number", "monetary"),
                        [F.col("monetary").desc(), cid], "m_pos")
    total = base.agg(F.count(F.lit(1)).alias("n"))
    scored = (r.join(f.select("customer_number", "f_pos"), "customer_number")
              .join(m.select("customer_number", "m_pos"), "customer_number")
              .crossJoin(F.broadcast(total)))
    n = F.col("n")
    out = scored.select(
        "customer_number", "recency_days", "frequency", "monetary",
        (5 - tile_of(F.col("r_pos"), n, 5)).alias("r_score"),
        (5 - tile_of(F.col("f_pos"), n, 5)).alias("f_score"),
        (5 - tile_of(F.col("m_pos"), n, 5)).alias("m_score"))
    return out.withColumn("rfm", F.concat(F.col("r_score").cast("string"),
                                          F.col("f_score").cast("string"),
                                          F.col("m_score").cast("string")))
