"""Manifests against trees that are built level by level, on made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from courtline.llm import manifest

COLUMNS = ["doc_id", "source", "text"]


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    sizes = {None: 4, "": 1, "a": 82, "b": 9, "é": 28, "z": 2}
    found = [(i, s, f"text {i}\n") for s, n in sizes.items() for i in range(1000 * len(s or "xx"), 1000 * len(s or "xx") + n)]
    return found + [(None, "a", None), (5, "b", ""), (5, "b", ""), (5, "b", "other")]


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_roots_and_witnesses(spark, rows, levels):
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, text string, root string")
    got = manifest.build_manifest(spark, table, "doc_id", "source", COLUMNS, levels).collect()
    assert sorted(r.leaf for r in got) == sorted(map(leaf, rows))

    def order(row: tuple) -> tuple:
        return row[0] is not None, row[0] or 0, leaf(row)

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: root_of([leaf(r) for r in sorted((r for r in rows if r[1] == s), key=order)]) for s in sources}
    root = root_of([subroots[s] for s in sources])
    for r in got:
        node = r.leaf
        for run in r.witness:
            node = digest(run.before, node, run.after)
        assert (r.subroot, r.root, node) == (subroots[r.source], root, root)


def test_changed_and_missing_rows_fail(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    built = manifest.build_manifest(spark, table, "doc_id", "source", COLUMNS)
    now = table.where("doc_id is null or doc_id <> 2000").withColumn("text", F.when(F.col("doc_id") == 2001, "new").otherwise(F.col("text")))
    got = manifest.verify_rows(built, now, "doc_id", COLUMNS).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.verified == (r.doc_id not in (2000, 2001)) and (r.folded_root is None) == (r.doc_id == 2000)


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, None, "x")], "doc_id long, source string, text string")
    (row,) = manifest.build_manifest(spark, one, "doc_id", "source", COLUMNS).collect()
    assert row.leaf == row.subroot == row.root == leaf((1, None, "x")) and row.witness == []
    assert manifest.build_manifest(spark, one.where("false"), "doc_id", "source", COLUMNS).count() == 0
