"""The corpus pipeline on made-up documents with null ids, repeated rows and ids, and empty tables."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


def rows() -> list[tuple]:
    good = [(i, prose(i), "en", "ab"[i % 2], 1) for i in range(0, 200, 2)]
    poor = [(i, prose(i).replace(" ", "&& "), "en", "ab"[i % 2], 1) for i in range(1, 200, 2)]
    near = prose(901, 300)
    odd = [
        (None, prose(900), None, None, None),
        (None, near, "en", "a", 1),
        (None, f"{near} more", "en", "a", 1),
        (2, prose(2), "en", "a", 1),  # repeats a row
        (4, prose(902), "en", "b", 1),  # another text under a known id
        (500, prose(6).replace(" ", "\n"), "en", "b", 1),
        (501, None, "en", "b", 1),
        (502, "", "en", "b", 1),
    ]
    return good + poor + odd


@pytest.fixture()
def folder(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")

    def write(documents: list[tuple]) -> str:
        spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
        labels = [(i, 1 - i % 2, 0) for i in range(200)]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write


def test_each_stage_keeps_what_it_should(spark, folder):
    path, kept = folder(rows()), {}
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, path).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
        assert docs.columns == [c.split()[0] for c in DOCUMENTS.split(", ")]
        kept[name] = sorted((r.text or "" for r in docs.collect()))
    good = {r[1] for r in rows() if r[1] and "&&" not in r[1]}
    assert {t for t in kept["quality"] if t} == good
    # Either way of writing the text of document 6 may stay, but only one; the same holds for the near copies.
    once = {" ".join(t.split()) for t in good}
    assert sorted(" ".join(t.split()) for t in kept["exact_dedup"] if t) == sorted(once)
    near = [t for t in once if t.startswith(prose(901, 300))]
    left = {" ".join(t.split()) for t in kept["near_dedup"] if t}
    assert len(near) == 2 and len(left & set(near)) == 1 and left | set(near) == once
    assert {" ".join(t.split()) for t in kept["mix"]} <= left
    _, last = corpus_pipeline.STAGES[-1]
    for row in last(spark, docs, path).collect():
        assert row.n_tokens == len(row.ids) // 4 == len(row.text.split(" "))


def test_an_empty_table_stays_empty(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).count() == 0
