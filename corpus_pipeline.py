"""From raw documents to training sequences: five stages, each written as Parquet before the next reads it.

Every stage takes ``(spark, docs, sf_dir)``; all but the last return the columns
of ``documents``. Rows are told apart by doc_id and text, so a row without a
doc_id, or one that shares it with another text, is judged like any other. Rows
that a stage keeps as they are stay where they are: texts are shuffled only if
they may have to go or change.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashlane.llm import exact_dedup, language, near_dedup, packing, repeated_text
from cashlane.llm.rowsets import identified, possibly_in
from cashlane.llm.textbytes import durable
from cashlane.sources.storage import checkpoint_root

#: Bytes of a passage that is cut where an earlier document has it: some 30 words, far beyond chance.
PASSAGE_BYTES = 160


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language: null or empty text, numbers, signs.

    Without labels no language can be learned; then every text with a letter stays.
    """
    model = language.fit_model(*language.labelled_sample(docs))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(language.language_of(F.col("text"), model) != language.UNKNOWN)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts only the document with the largest doc_id stays, and that once."""
    copies = durable(exact_dedup.group_copies(docs).filter("group_size > 1").select("doc_id", "text_sha256", "kept"))
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), digest.alias("digest"))
    marked = possibly_in(rows, copies.select("text_sha256"), F.col("digest"))
    gone = copies.filter("NOT kept").select(F.col("doc_id").alias("gone_id"), F.col("text_sha256").alias("gone_digest")).distinct()
    # An anti-join would be moved before the filter and shuffle all rows.
    same = F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("digest") == F.col("gone_digest"))
    left = marked.filter("possible").join(gone, same, "left").filter("gone_digest IS NULL").dropDuplicates(["id", "digest"])
    return marked.filter("NOT possible").select("row").unionByName(left.select("row")).select("row.*")


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates only the document with the smallest doc_id stays."""
    rows = identified(docs)
    gone = durable(near_dedup.near_duplicates(rows, id_column="id").filter("NOT kept").select(F.col("doc_id").alias("id"), F.lit(True).alias("gone")).distinct())
    marked = possibly_in(rows, gone, F.col("id"))
    left = marked.filter("possible").join(gone, "id", "left").filter("gone IS NULL")
    return marked.filter("NOT possible").select("row").unionByName(left.select("row")).select("row.*")


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages stay in the first document that has them; a document of nothing else goes."""
    rows = identified(docs)
    cut = durable(repeated_text.cut_repeated(rows, PASSAGE_BYTES, id_column="id", whole_characters=True).filter("n_removed > 0")
                  .select(F.col("doc_id").alias("id"), F.col("kept").cast("string").alias("rest")).dropDuplicates(["id"]))
    marked = possibly_in(rows, cut.select("id"), F.col("id"))
    shorter = F.col("row").withField("text", F.col("rest")).withField("n_chars", F.length("rest").cast("long"))
    changed = (marked.filter("possible").join(cut, "id", "left").filter("rest IS NULL OR trim(rest) != ''")
               .select(F.when(F.col("rest").isNull(), F.col("row")).otherwise(shorter).alias("row")))
    return marked.filter("NOT possible").select("row").unionByName(changed).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, none with text of two documents."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", keep_one_copy),
    ("near_duplicates", keep_one_version),
    ("shared_passages", cut_shared_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; their tables stay in a folder of this run under the checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
