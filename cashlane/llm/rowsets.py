"""Tell rows apart from a set of keys without shuffling them.

Most corpus stages change or drop few documents. A bitmap of those documents'
hashed keys, of one size whatever the tables hold, goes to all tasks; rows that
it does not name pass where they are, and only the others need an exact join.
A fuller bitmap sends more rows to that join and loses none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The bitmap has 2**BITMAP_BITS places: 4 MB in rows of 64.
BITMAP_BITS = 25


def identified(docs: DataFrame) -> DataFrame:
    """Each row of documents as a struct ``row``, its ``text`` and an ``id`` that no two different texts share.

    The id is the row's doc_id. Where that is null, or other texts have it too,
    it is a negative hash of doc_id and text, so such rows come first in order.
    """
    number, text = F.col("doc_id").cast("long"), F.col("text").cast("string")
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), number.alias("id"), F.xxhash64(number, text).alias("own"))
    repeated = rows.groupBy("id").agg(F.min("own").alias("low"), F.max("own").alias("high")).filter("low < high").select("id")
    named = possibly_in(rows, repeated, F.col("id"))
    apart = F.col("id").isNull() | F.col("possible")
    return named.select("row", "text", F.when(apart, -F.shiftrightunsigned("own", 1) - 1).otherwise(F.col("id")).alias("id"))


def possibly_in(rows: DataFrame, keys: DataFrame, key: Column) -> DataFrame:
    """``rows`` with a column ``possible``: false only where ``key`` is surely not among the one column of ``keys``."""
    place = lambda column: F.shiftrightunsigned(F.xxhash64(column), 64 - BITMAP_BITS)
    bits = (keys.select(place(F.col(keys.columns[0])).alias("place"))
            .groupBy(F.shiftright("place", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 AS int)))").alias("bits")))
    marked = rows.withColumn("place", place(key)).withColumn("word", F.shiftright("place", 6)).join(F.broadcast(bits), "word", "left")
    return marked.withColumn("possible", F.expr("bits IS NOT NULL AND getbit(bits, cast(place % 64 AS int)) = 1")).drop("place", "word", "bits")
