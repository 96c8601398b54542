"""Market-basket analysis: product pairs bought together and frequent product sets.

A basket is the set of distinct product codes of an order that has a
header. Both jobs prune first: a product bought in fewer baskets than the
threshold cannot belong to a frequent pair or set, so it never enters the
pair join or the FP-tree. Pairs are formed within one order only, so the
work per order is bounded by the order's own line count.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashlane.functions.exact import round_ratio
from cashlane.operators.bases import in_parts, with_orders
from cashlane.operators.skew import spread_join
from cashlane.sources.storage import checkpoint_root
from cashlane.sources.tables import Tables


def baskets(t: Tables) -> DataFrame:
    """Distinct (order_number, product_code) of orders present in the headers."""
    return with_orders(t.order_details.select("order_number", "product_code"),
                       in_parts(t.order_headers.select("order_number"), "order_number"), "left_semi").distinct()


def product_pair_affinity(t: Tables, min_orders: int = 20) -> DataFrame:
    """Product pairs found together in at least ``min_orders`` baskets, with counts and lift.

    ``lift = pair_orders · N / (orders_a · orders_b)``, with N the number of
    baskets. Only products in at least ``min_orders`` baskets are paired. The
    baskets are stored once, as counts and pairs both start from them. An order
    has many more pairs than products, so orders are paired in small parts.
    """
    checkpoint_root(t.order_headers.sparkSession)
    b = baskets(t).checkpoint()
    per_item = b.groupBy("product_code").agg(F.count(F.lit(1)).alias("orders_of"))
    n = b.agg(F.countDistinct("order_number").alias("n"))
    frequent = per_item.where(F.col("orders_of") >= min_orders).select("product_code")
    kept = in_parts(spread_join(b, frequent.hint("shuffle_hash"), "product_code", "order_number", "left_semi"), "order_number")
    x = kept.select("order_number", F.col("product_code").alias("product_a"))
    y = kept.select("order_number", F.col("product_code").alias("product_b"))
    pairs = (x.join(y, "order_number")
             .where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b")
             .agg(F.count(F.lit(1)).alias("pair_orders"))
             .where(F.col("pair_orders") >= min_orders))
    ca = per_item.select(F.col("product_code").alias("product_a"), F.col("orders_of").alias("orders_a"))
    cb = per_item.select(F.col("product_code").alias("product_b"), F.col("orders_of").alias("orders_b"))
    lift = (F.col("pair_orders").cast("double") * F.col("n")
            / (F.col("orders_a").cast("double") * F.col("orders_b")))
    return (pairs.join(ca, "product_a").join(cb, "product_b")
            .crossJoin(F.broadcast(n))
            .select("product_a", "product_b", "pair_orders", "orders_a", "orders_b",
                    lift.alias("lift")))


def frequent_product_sets(t: Tables, min_share: tuple[int, int] = (5, 1000)) -> DataFrame:
    """Every product set contained in at least ``ceil(share · N)`` baskets, with its support.

    ``min_share`` is the threshold as an exact fraction (default 0.5%). The
    threshold count is computed exactly from N and handed to Spark's
    distributed FP-growth as a support just below it, so FP-growth's own
    rounding cannot move it. Supports are recomputed exactly from counts.
    """
    num, den = min_share
    b = baskets(t)
    n_baskets = b.select("order_number").distinct().count()
    if n_baskets == 0:
        return b.sparkSession.createDataFrame(
            [], "items array<string>, set_size int, order_count bigint, support_pct decimal(38,4)")
    min_orders = -(-n_baskets * num // den)
    support = (min_orders - 0.5) / n_baskets
    items = b.groupBy("order_number").agg(F.collect_list("product_code").alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(items)
    return (model.freqItemsets
            .where(F.col("freq") >= min_orders)
            .select(F.array_sort("items").alias("items"),
                    F.size("items").cast("int").alias("set_size"),
                    F.col("freq").alias("order_count"),
                    round_ratio(F.col("freq"), F.lit(n_baskets), 4, scale=100)
                    .alias("support_pct")))
