"""Documents in these tests are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(3000)]
    prose = lambda words: " ".join(rng.choices(vocabulary, k=words))
    passage = prose(60)
    made = {i: prose(200) for i in range(20)}
    near = made[3].split()
    near[100] = "changed"
    return made | {20: made[2], 21: " ".join(near), 22: f"{prose(40)} {passage} {prose(40)}", 23: f"{prose(50)} {passage} {prose(30)}",
                   24: passage, 30: None, 31: "", 32: "12 - 34", 33: "y"}


def test_each_stage_decides(spark, texts, tmp_path):
    docs = spark.createDataFrame([(i, t, "xx", None, len(t or "")) for i, t in texts.items()], SCHEMA)
    left, kept = set(texts), docs
    gone = {"language": {30, 31, 32}, "exact_copies": {2}, "near_duplicates": {21}, "shared_passages": {24}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, kept, "").write.parquet(str(tmp_path / name))
        kept = spark.read.parquet(str(tmp_path / name))
        left -= gone[name]
        assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == left, name
    rows = {r.doc_id: r for r in kept.collect()}
    assert rows[22].text == texts[22] and rows[5].text == texts[5]
    assert 400 < len(rows[23].text) == rows[23].n_chars < len(texts[23]) - 200
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, "").collect()
    assert {r.doc_id for r in packed} == left


def test_texts_without_any_label_stay(spark, texts):
    docs = spark.createDataFrame([(i, t, None, None, len(t or "")) for i, t in [*texts.items(), (34, "1 é"), (35, "你好")]], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == (set(texts) | {34, 35}) - {30, 31, 32}


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark, texts):
    shared, other, third = texts[1], texts[4], texts[6]
    near = shared.replace(shared.split()[90], "changed")
    made = spark.createDataFrame([(5, shared, "xx", "a", 1), (5, other, "xx", "b", 1), (7, shared, "xx", "c", 1), (7, shared, "xx", "c", 1),
                                  (None, third, "xx", "d", 1), (None, other, "xx", "e", 1)], SCHEMA).withColumn("rest", F.lit("own")).withColumn("id", F.lit(1))
    found = lambda df: sorted((r.doc_id or 0, r.text) for r in df.collect())
    assert found(corpus_pipeline.keep_known_languages(spark, made, "")) == found(made)
    assert found(corpus_pipeline.keep_one_copy(spark, made, "")) == sorted([(5, other), (7, shared), (0, third)])

    made = made.filter("source IN ('a', 'b', 'd')").unionByName(spark.createDataFrame([(8, near, "xx", "f", 1, "own", 1)], made.schema))
    left = corpus_pipeline.keep_one_version(spark, made, "")
    assert left.columns == made.columns and found(left) == sorted([(5, shared), (5, other), (0, third)])

    sign = spark.createDataFrame([(1, f"\ufffd {shared}", "xx", "a", 1, "own", 1), (2, f"é\ufffd{shared} \ufffd {other}é", "xx", "b", 1, "own", 1),
                                  (2, third, "xx", "c", 1, "own", 1)], made.schema)
    left = corpus_pipeline.cut_shared_passages(spark, sign, "")
    rest = {(r.doc_id, r.source): r.text for r in left.collect()}
    # Rows whose id is not their own come first.
    assert left.columns == made.columns and rest == {(1, "a"): "\ufffd ", (2, "b"): f"é\ufffd{shared} \ufffd {other}é", (2, "c"): third}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_whole_run(spark, odd_dir):
    result = corpus_pipeline.run(spark, odd_dir)
    assert 0 < result.select("doc_id").distinct().count() < 1000
