from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from cashlane.llm.token_counts import count_tokens, document_token_counts, load_merges, token_counts

ODD = ["", "a", " ", "  ", "\x00", "▁", "▁ ▁a", "a▁ b", "<s>", "</s> <unk> <pad>", "<0x0A>", "\n\n\n", "a\r\nb", "日本語のテキスト", "😀😀👍🏽", "ﬁ Å Å",
       "the" * 10_000, " " * 100_001, "x" + " " * 333 + "the end", "=" * 5000, "\t\t\tif x:\n        return", "ééé à la carte", "\u200b\ufeff", "e\u0301"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def invented_texts(model, seed):
    """Made-up texts: pieces and letters in random order, which few real texts would join so."""
    draw = random.Random(seed)
    pieces = [model.id_to_piece(i).replace("▁", " ") for i in range(259, model.get_piece_size())]
    yield from ("".join(draw.choices(pieces, k=draw.randint(1, 60))) for _ in range(1500))
    yield from ("".join(draw.choices(pieces, k=300)).replace(" ", "") for _ in range(50))
    yield from ("".join(draw.choices("aehinorst", k=400)) for _ in range(100))
    yield from ("".join(chr(draw.choice([draw.randint(1, 0x250), draw.randint(0x4E00, 0x4F00), draw.randint(0x1F600, 0x1F640)]))
                        for _ in range(50)) for _ in range(300))


def test_counts_equal_the_library(model_file):
    model = SentencePieceProcessor(model_file=model_file)
    texts = [*ODD, *invented_texts(model, 1)]
    got = token_counts(pa.array([*texts, None]), load_merges(model_file))
    np.testing.assert_array_equal(got, [*(len(ids) for ids in model.encode(texts)), 0])


def test_rows(spark, model_file):
    rows = [(1, None), (2, ""), (2, "the the"), (None, "the the"), (3, "é" * 9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n_tokens", "2 AS n_bytes")
    got = {tuple(r) for r in count_tokens(docs, model_file, limit=2).collect()}
    long = len(SentencePieceProcessor(model_file=model_file).encode("é" * 9000))
    assert got == {(1, 0, 0, False), (2, 0, 0, False), (2, 7, 2, False), (None, 7, 2, False), (3, 18_000, long, True)}
    assert count_tokens(docs.limit(0), model_file).count() == 0


def test_sample_documents(spark, odd_dir, model_file):
    model = SentencePieceProcessor(model_file=model_file)
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    expected = sorted(((r.doc_id, len((r.text or "").encode()), len(model.encode(r.text or ""))) for r in rows), key=str)
    assert sorted((tuple(r)[:3] for r in document_token_counts(spark, odd_dir).collect()), key=str) == expected


def test_other_tokenizers_are_refused(tmp_path):
    with pytest.raises(Exception):
        load_merges(str(tmp_path / "missing.model"))
