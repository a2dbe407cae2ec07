"""The named corpus jobs choose the right rows and settings (all texts and vectors are made up)."""

from __future__ import annotations

import math
import random
import zlib

from courtline.llm import queries


def test_a_third_of_the_quality_labels_is_held_out(spark, tmp_path):
    rows = [(n, n % 2) for n in range(300)]
    spark.createDataFrame(rows, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    learned = {r.doc_id for r in queries.learning_labels(spark, str(tmp_path)).collect()}
    assert learned == {n for n, _ in rows if zlib.crc32(str(n).encode()) % 3 != 1}


def test_every_fiftieth_vector_is_searched_for_among_all_others(spark, tmp_path):
    rng = random.Random(3)
    vectors = {n: [rng.uniform(-1, 1) for _ in range(8)] for n in range(120)}
    vectors[7] = vectors[50]  # a tie with another row
    spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    whole = {n: [math.floor(256 * x) for x in v] for n, v in vectors.items()}
    expected = set()
    for query in (0, 50, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), n) for n, v in whole.items() if n != query)
        expected |= {(query, rank, n, -score) for rank, (score, n) in enumerate(scores[:5], 1)}
    got = queries.nearest_vectors(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score").collect()
    assert {tuple(r) for r in got} == expected and len(got) == 15


def test_explicit_url_rules_decide_by_the_longest_match(spark, tmp_path):
    urls = ["https://a.example.org/es/x", "http://Example.org/en/12?q", "https://example.org/en/2", "https://x.com/fr/", "https://x.com/de/1", None, "no-scheme.org/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    assert got[0] == ("a.example.org", "example.org/es/", "block")
    assert got[1] == ("example.org", "example.org/en/1", "block")
    assert got[2] == ("example.org", "org/", "allow")
    assert got[3][1:] == ("com/fr/", "allow") and got[4][1:] == ("com/de/", "block")
    assert got[5][:2] == got[6][:2] == ("", None) and len(got) == 7
