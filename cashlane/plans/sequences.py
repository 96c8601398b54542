"""Chains of products that customers buy one after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashlane.functions.exact import pct
from cashlane.sources.storage import checkpoint_root
from cashlane.sources.tables import Tables


def purchase_days(t: Tables) -> DataFrame:
    """The days on which each customer bought each product, in order; the calendar bounds their number."""
    return (t.order_details.select("order_number", "product_code")
            .join(t.order_headers.select("order_number", "customer_number", "order_date"), "order_number")
            .groupBy("customer_number", "product_code").agg(F.array_sort(F.collect_set("order_date")).alias("days")))


def purchase_sequences(t: Tables, min_share: tuple[int, int] = (5, 100)) -> DataFrame:
    """Chains of two or three products that at least ``min_share`` of all customers follow.

    A customer follows a chain by buying each product on a later day than the one
    before; a product may recur. ``follow_pct`` tells how many of those who got as
    far as the last product but one went on to the last.

    A chain can only be common if its parts are, so products that too few customers
    buy, then pairs that too few follow, drop out before longer chains are formed.
    Whether a customer follows a chain is settled by the earliest day on which it
    can reach each product, so each customer counts once for each chain.
    """
    num, den = min_share
    checkpoint_root(t.order_headers.sparkSession)
    bought = purchase_days(t).checkpoint()
    customers = F.broadcast(bought.agg(F.countDistinct("customer_number").alias("customers")))

    def common(chains: DataFrame, *products: str) -> DataFrame:
        counted = chains.groupBy(*products).agg(F.count(F.lit(1)).alias("customer_count"))
        return counted.crossJoin(customers).where(F.col("customer_count") * den >= F.col("customers") * num)

    single = common(bought, "product_code")
    kept = bought.join(single, "product_code", "left_semi")
    earlier = kept.select("customer_number", F.col("product_code").alias("first"), F.col("days")[0].alias("since"))
    later = kept.select("customer_number", F.col("product_code").alias("second"), "days", F.element_at("days", -1).alias("until"))
    steps = earlier.join(later, "customer_number").where("since < until").select(
        "customer_number", "first", "second", "until", F.expr("get(filter(days, day -> day > since), 0)").alias("reached"))
    pairs = common(steps, "first", "second")
    steps = steps.join(pairs, ["first", "second"], "left_semi")
    onward = steps.select("customer_number", F.col("first").alias("second"), F.col("second").alias("third"), F.col("until").alias("third_until"))
    triples = common(steps.join(onward, ["customer_number", "second"]).where("reached < third_until"), "first", "second", "third")

    before_pair = single.select(F.col("product_code").alias("first"), F.col("customer_count").alias("before"))
    before_triple = pairs.select("first", "second", F.col("customer_count").alias("before"))
    chains = (pairs.join(before_pair, "first").select(F.array("first", "second").alias("products"), "customer_count", "customers", "before")
              .unionByName(triples.join(before_triple, ["first", "second"])
                           .select(F.array("first", "second", "third").alias("products"), "customer_count", "customers", "before")))
    return chains.select("products", "customer_count", pct("customer_count", "customers").alias("support_pct"),
                         pct("customer_count", "before").alias("follow_pct"))
