"""Money coming in per week from orders that are not fully paid yet.

Every order is split into the parts paid so far, each with its age in days when it
was paid, and the part still open. From all parts together comes, per class of
agreed terms, the rate at which open money of a given age gets paid; open parts
count for as long as they have waited, so orders that are never paid slow the rate
down. A customer who pays faster or slower than that has one factor on the rate,
drawn towards one while few orders are known.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashlane.functions.exact import MONEY
from cashlane.operators.bases import order_totals
from cashlane.plans.accounts import PAYMENT
from cashlane.sources.storage import checkpoint_root
from cashlane.sources.tables import Tables

#: Weeks of age with a rate of their own; older money is paid at one common rate.
AGE_WEEKS = 52
#: Longest agreed terms told apart, in weeks.
TERMS_WEEKS = 13
#: Orders' worth of average behaviour that a customer's own record is weighed against.
PRIOR_ORDERS = 5.0


def order_receipts(t: Tables) -> DataFrame:
    """Money received per order, customer and day, as remittances assign it; repeated rows count once."""
    payments = t.payments.select(*PAYMENT, "payment_date").dropDuplicates(PAYMENT)
    return (t.remittances.where("applied_amount > 0").dropDuplicates([*PAYMENT, "order_number"]).join(payments, PAYMENT)
            .groupBy("order_number", "customer_number", "payment_date").agg(F.sum("applied_amount").alias("amount")))


def _parts(t: Tables, as_of: DataFrame) -> DataFrame:
    """Order values split into paid and open parts, summed per customer, age in days and ``paid``.

    An order's own row closes its list of receipts and takes what they leave open.
    Money beyond the order's value is not counted.
    """
    orders = order_totals(t).where("revenue > 0").select(
        "order_number", "customer_number", "order_date", "revenue", F.col("revenue").alias("amount"),
        F.lit(None).cast("date").alias("payment_date"))
    rows = (orders.unionByName(order_receipts(t), allowMissingColumns=True).crossJoin(F.broadcast(as_of))
            .where("coalesce(payment_date, order_date) <= as_of"))
    order = Window.partitionBy("order_number", "customer_number")
    so_far = order.orderBy(F.col("payment_date").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.col("total")
    part = F.least(F.col("reached"), total) - F.least(F.col("reached") - F.col("amount"), total)
    return (rows.withColumn("total", F.max("revenue").over(order)).withColumn("ordered", F.max("order_date").over(order))
            .withColumn("reached", F.sum("amount").over(so_far))
            .where("total IS NOT NULL").withColumn("part", part).where("part > 0")
            .groupBy("customer_number", F.datediff(F.coalesce("payment_date", "as_of"), "ordered").alias("days"),
                     F.col("payment_date").isNotNull().alias("paid"))
            .agg(F.sum((F.col("part") / total).cast("double")).alias("orders"), F.sum("part").cast("double").alias("money"),
                 F.sum(F.pow(F.col("part").cast("double"), F.lit(2))).alias("squares")))


def _payment_rates(parts: DataFrame) -> DataFrame:
    """One row per class of terms: ``summed``, the rates added up through each week of age, and the ``later`` weekly rate.

    Week 0 is money paid by the day of the order, week 1 the seven days after it. Half
    an order that stays open is added everywhere, so no rate is without bound.
    """
    last = AGE_WEEKS + 1
    # Open money has waited through whole weeks only; what it waited of the next one is left out.
    week = F.when(F.col("paid"), F.greatest(F.lit(0), F.ceil(F.col("days") / 7))).otherwise(F.floor(F.col("days") / 7))
    ended = (parts.withColumn("through", week).groupBy("terms", F.least("through", F.lit(last)).alias("week"))
             .agg(F.sum("orders").alias("ended"), F.sum(F.when(F.col("paid"), F.col("orders"))).alias("paid"),
                  F.sum(F.col("orders") * (F.col("through") - AGE_WEEKS)).alias("later_weeks")))
    weeks = parts.sparkSession.range(last + 1).select(F.col("id").alias("week"))
    still_open = Window.partitionBy("terms").orderBy(F.desc("week"))
    waited = F.when(F.col("week") < last, F.sum("ended").over(still_open)).otherwise(F.col("later_weeks"))
    rates = (ended.select("terms").distinct().crossJoin(F.broadcast(weeks)).join(ended, ["terms", "week"], "left").fillna(0.0)
             .withColumn("rate", -F.log1p(-F.col("paid") / (waited + 0.5))))
    summed = F.sum("rate").over(Window.partitionBy("terms").orderBy("week"))
    return (rates.withColumn("summed", summed).groupBy("terms")
            .agg(F.transform(F.array_sort(F.collect_list(F.when(F.col("week") < last, F.struct("week", "summed")))),
                             lambda w: w["summed"]).alias("summed"),
                 F.max(F.when(F.col("week") == last, F.col("rate"))).alias("later")))


def _rate_through(days: Column) -> Column:
    """Rates added up until money is ``days`` old, evenly within a week."""
    weeks = F.greatest(F.lit(0.0), days / 7)
    whole = F.least(F.floor(weeks), F.lit(AGE_WEEKS - 1)).cast("int")
    low, high = F.get("summed", whole), F.get("summed", whole + 1)
    return F.when(weeks < AGE_WEEKS, low + (weeks - whole) * (high - low)).otherwise(
        F.get("summed", F.lit(AGE_WEEKS)) + (weeks - AGE_WEEKS) * F.col("later"))


def cash_receipts_forecast(t: Tables, weeks: int = 13, as_of: datetime.date | None = None) -> DataFrame:
    """Expected receipts per week from the orders open on ``as_of``, with bounds of two standard deviations.

    ``as_of`` is the latest order date unless given; later orders and payments are not
    looked at. Orders placed after it add nothing, so later weeks show only what
    today's open orders bring. Payments that no remittance assigns to an order leave
    it open; such money slows the rates of old orders down and is hardly expected any more.
    """
    checkpoint_root(t.order_headers.sparkSession)
    day = (t.order_headers.agg(F.max("order_date").alias("as_of")) if as_of is None
           else t.order_headers.sparkSession.range(1).select(F.lit(as_of).alias("as_of")))
    # At most one class per week of terms, and one for customers without terms.
    terms = t.customer_terms.groupBy("customer_number").agg(
        F.least(F.ceil(F.max("terms_days") / 7), F.lit(TERMS_WEEKS)).cast("int").alias("terms"))
    parts = (_parts(t, day).join(terms, "customer_number", "left")
             .withColumn("terms", F.coalesce("terms", F.lit(-1))).checkpoint())
    rated = parts.join(F.broadcast(_payment_rates(parts).checkpoint()), "terms")
    factors = rated.groupBy("customer_number").agg(
        ((F.sum(F.when(F.col("paid"), F.col("orders")).otherwise(0.0)) + PRIOR_ORDERS)
         / (F.sum(F.col("orders") * _rate_through(F.col("days"))) + PRIOR_ORDERS)).alias("factor"))
    now = _rate_through(F.col("days"))
    still_open = lambda week: F.exp(-F.col("factor") * (_rate_through(F.col("days") + 7 * week) - now))
    chance = F.col("chance")
    per_week = (rated.where("NOT paid").join(factors, "customer_number")
                .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
                .withColumn("chance", still_open(F.col("week")) - still_open(F.col("week") + 1))
                .groupBy("week").agg(F.sum(F.col("money") * chance).alias("expected"),
                                     F.sqrt(F.sum(F.col("squares") * chance * (1 - chance))).alias("deviation")))
    money = lambda amount: F.round(F.greatest(F.lit(0.0), amount), 2).cast(MONEY)
    expected, deviation = F.col("expected"), F.col("deviation")
    return (per_week.crossJoin(F.broadcast(day))
            .select(F.date_add("as_of", (F.col("week") * 7 + 1).cast("int")).alias("week_start"),
                    money(expected).alias("expected_amount"), money(expected - 2 * deviation).alias("lower"),
                    money(expected + 2 * deviation).alias("upper")))
