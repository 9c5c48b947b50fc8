"""Encoding by distinct words against the tokenizers library, on whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vaxgrid.llm import word_bpe

# Made-up text, full of what could be cut in the wrong place.
PARTS = ["don't", "'start", "it's.", "<|endoftext|>", "<|ENDOFTEXT|>x", "<|", "|>", "ab12cd", "Éa", "éa", "≠b", "中文字", "a b", "İ", "ΑΣ", "ª1", "µm",
         "x" * 300, "\x00", "🙂", "a-b_c", " ", "\n", "\t\x0b", "...", "the", "The", "hello,world", "'", "''re", "'RE", "É'S"]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts() -> list[str | None]:
    rng = random.Random(5)
    mixed = [rng.choice(["", " "]).join(rng.choices(PARTS, k=rng.randint(1, 12))) for _ in range(300)]
    return [None, "", " \n ", "the", "the", "word " * 3000, *mixed]


def test_ids_and_text_equal_the_library(spark, path):
    tokenizer, texts = Tokenizer.from_file(path), _texts()
    docs = spark.createDataFrame([(None if i == 9 else i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    done = word_bpe.encoded(docs, path)
    rows = {r.doc_id: r for r in done.withColumn("text", word_bpe.decoder(spark, path)("ids")).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        row, ids = rows[None if i == 9 else i], tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, text
        assert row.text == row.decoded.decode() == tokenizer.decode(ids, skip_special_tokens=False)


def test_blocks_without_words_and_empty_tables(spark, path):
    empty = spark.createDataFrame([(1, None), (2, " ")], "doc_id long, text string")
    assert sorted(r.doc_id for r in word_bpe.encoded(empty, path).filter(F.octet_length("ids") == 0).collect()) == [1, 2]
    assert word_bpe.encoded(empty.limit(0), path).count() == 0


def test_small_blocks_give_the_same_ids(spark, path, monkeypatch):
    docs = spark.createDataFrame([(i, f"word{i % 7} and more words {i}") for i in range(200)], "doc_id long, text string")
    whole = {tuple(r) for r in word_bpe.encoded(docs, path).collect()}
    monkeypatch.setattr(word_bpe, "BLOCK_WORDS", 1)
    assert {tuple(r) for r in word_bpe.encoded(docs.repartition(40), path).collect()} == whole
