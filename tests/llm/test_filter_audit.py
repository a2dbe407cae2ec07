"""The filter audit against a plain version, with files that bring smaller ids later (all texts are made up)."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from courtline.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, mask string"
GOOD, TOXIC = {1, 3, 11, 20}, {2, 12, 21}


def documents() -> list[tuple]:
    long = " ".join(f"word{i}" for i in range(250))
    texts = [None, "", "short", "SHORT", long, long + " $", long.upper(), "again " * 300, " \t" + long + "\n", "50% OFF"]
    found = [(i, t, ("en", "de", None, "")[i % 4], "x") for i, t in enumerate(texts * 4)]
    return found + [(4, long, "en", "x"), (None, long, "de", "x"), (None, "only without id", None, "x"), (None, "only without id", "de", "x")]


def failed(row: tuple, rows: list[tuple]) -> set[str]:
    text = row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    own = float("inf") if row[0] is None else row[0]
    tests = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": any(r[0] is not None and r[0] < own and (r[1] or "") == text for r in rows),
    }
    return {name for name, fails in tests.items() if fails}


def expected(rows: list[tuple]) -> dict[tuple, tuple]:
    known = [(r[2] or "", failed(r, rows), r[0] in GOOD, r[0] in TOXIC) for r in rows]
    found = {}
    for part in {k[0] for k in known}:
        own = [k[1:] for k in known if k[0] == part]
        removed = {}
        for order in permutations("ABCDE"):
            for step, name in enumerate(order):
                before = set(order[:step])
                gone = [k for k in own if name in k[0] and not before & k[0]]
                removed[order, name] = len(gone)
                found[part, "".join(order), step + 1] = (
                    sum(not k[0] & (before | {name}) for k in own),
                    len(gone),
                    sum(name in k[0] and bool(before & k[0]) for k in own),
                    sum(k[0] == {name} for k in own),
                    sum(k[1] for k in gone),
                    sum(k[2] for k in gone),
                )
        for key in [k for k in found if k[0] == part]:
            name = key[1][key[2] - 1]
            found[key] += (sum(removed[order, name] for order in permutations("ABCDE")),)
    return found


@pytest.fixture()
def labels(spark):
    rows = [(i, int(i in GOOD), int(i in TOXIC)) for i in range(30)]
    return spark.createDataFrame([*rows, (1, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("files", [1, 5])
def test_every_order_and_step(spark, tmp_path, labels, files):
    rows = documents()
    path = str(tmp_path / "documents.parquet")
    newest_first = sorted(rows, key=lambda r: -1 if r[0] is None else r[0], reverse=True)
    size = -(-len(rows) // files)
    for start in range(0, len(rows), size):  # later files hold smaller ids
        part = spark.createDataFrame(newest_first[start : start + size], SCHEMA)
        part.coalesce(1).write.mode("append").parquet(path)
    got = filter_audit.audit_filters(spark, path, labels, batches=files).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected(rows)


def test_empty_table(spark, tmp_path, labels):
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    assert filter_audit.audit_filters(spark, path, labels).count() == 0
