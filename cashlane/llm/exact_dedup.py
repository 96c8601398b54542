"""Exact duplicates of whole texts, with frequent texts handled apart from the shuffle.

One text may fill a third of a corpus. A Misra-Gries summary names every digest
that could be that frequent, an aggregate counts those few exactly, and their
totals are broadcast, so their rows never meet in one task. All other digests
are rare enough for an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashlane.llm.textbytes import durable

#: Share of all rows from which a digest counts as frequent; the summary holds at most its inverse.
FREQUENT_SHARE = 0.001


def group_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """Per row: id, keep_id (the largest id among equal texts), group_size, kept, text_sha256.

    Null text counts as empty. Rows that repeat an id together with its text are
    one document: they count in group_size and stay or go together. A null id is
    kept only when no row of its group has an id. An empty table gives no rows.
    """
    digests = durable(docs.select(
        F.col(id_column).alias("doc_id"),
        F.sha2(F.coalesce(F.col(text_column), F.lit("")).cast("binary"), 256).alias("text_sha256")))
    frequent = digests.stat.freqItems(["text_sha256"], frequent_share).select(
        F.explode("text_sha256_freqItems").alias("text_sha256"))
    totals = (digests.join(F.broadcast(frequent), "text_sha256", "left_semi")
              .groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    # At most 1 / frequent_share rows, whatever the size of the corpus.
    marked = digests.join(F.broadcast(totals), "text_sha256", "left")
    same_text = Window.partitionBy("text_sha256")
    rare = (marked.filter(F.col("group_size").isNull())
            .withColumn("keep_id", F.max("doc_id").over(same_text))
            .withColumn("group_size", F.count("*").over(same_text)))
    return (marked.filter(F.col("group_size").isNotNull()).unionByName(rare)
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, path: str) -> DataFrame:
    """Which row of ``documents`` stays for each text, one row per document."""
    return group_copies(spark.read.parquet(f"{path}/documents.parquet"))
