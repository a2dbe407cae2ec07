"""Token ids, decoded texts and token counts against the tokenizers library, on made-up texts."""

from __future__ import annotations

import os
import random
import struct
import time

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtline.llm import token_counts, tokens


@pytest.fixture(scope="module")
def vocabulary_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyz"
    endless = "".join(rng.choices(letters, k=20_000))
    prose = " ".join("".join(rng.choices(letters, k=rng.randrange(1, 12))) for _ in range(3000))
    return [
        None, "", " \t\n", "One word", "ONE  word\nIt's we'll 2024!?", "ÉCOLE école ΣΑΣ straße İstanbul",
        "<|endoftext|>a<|startoftext|> b <|other|>", "東京都は日本の首都です。ภาษาไทย", "á b c\x1fd\x00e", "👩‍👩‍👧 ok 😀😀",
        endless, prose, prose, f"{endless}  {prose} {endless}",
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, b"x", 7) for i, t in enumerate(texts)], "doc_id long, text string, ids binary, n_tokens int")


@pytest.fixture(scope="module")
def expected(vocabulary_file, texts) -> list[list[int]]:
    library = Tokenizer.from_file(vocabulary_file)
    return [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_and_decoded_texts_equal_the_library(spark, docs, expected, vocabulary_file):
    encoded = tokens.encode_texts(spark, docs, vocabulary_file)
    got = {r.doc_id: r for r in tokens.decode_ids(spark, encoded, vocabulary_file).collect()}
    library = Tokenizer.from_file(vocabulary_file)
    for i, ids in enumerate(expected):
        assert bytes(got[i].ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert got[i].text == library.decode(ids, skip_special_tokens=False)
    assert tokens.encode_texts(spark, docs.where("false"), vocabulary_file).count() == 0


def test_token_counts_equal_the_library(spark, docs, expected, vocabulary_file, monkeypatch):
    counted = token_counts.count_tokens(spark, docs, vocabulary_file)
    assert counted.columns == ["doc_id", "ids", "n_tokens"]
    assert [r.n_tokens for r in counted.orderBy("doc_id").collect()] == [len(ids) for ids in expected]
    assert token_counts.count_tokens(spark, docs.where(F.lit(False)), vocabulary_file).count() == 0


def test_windows_keep_the_text_and_cut_before_blanks(texts, monkeypatch):
    monkeypatch.setattr(token_counts, "WINDOW", 10)
    for text in filter(None, texts):
        parts = list(token_counts.windows(text))
        assert "".join(parts) == text and all(part[0] in " \n" for part in parts[1:])


def test_an_endless_word_takes_seconds(vocabulary_file):
    word = bytes(random.Random(1).choices(b"abcdefghijklmnopqrstuvwxyz", k=1_000_000))
    vocabulary = tokens.Vocabulary.read(vocabulary_file)
    start = time.monotonic()
    ids = vocabulary.merge(word)
    assert time.monotonic() - start < 60
    assert "".join(vocabulary.tokens[i] for (i,) in struct.iter_unpack("<I", ids)) == word.decode() + "</w>"
