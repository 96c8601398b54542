"""Connected components of a table of links, without ever holding a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashlane.llm.textbytes import durable


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``links`` (a, b) that is not itself the smallest.

    Each turn hangs all neighbours of a node on the smallest of them, first the
    larger neighbours, then the smaller. The links end up as one star around
    each component's smallest node, after about log(nodes) turns.
    """
    edges = durable(links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.selectExpr("parent AS node", "node AS parent"))
        roots = both.groupBy("node").agg(F.min("parent").alias("root")).select("node", F.least("node", "root").alias("root"))
        large = both.join(roots, "node").filter("parent > node").selectExpr("parent AS node", "root AS parent").distinct()
        roots = large.groupBy("node").agg(F.min("parent").alias("root"))
        small = large.join(roots, "node").filter("parent != root").selectExpr("parent AS node", "root AS parent")
        edges = durable(small.unionByName(roots.withColumnRenamed("root", "parent")).distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "parent"))).first()
        if now == state:
            return edges.withColumnRenamed("parent", "component")
        state = now
