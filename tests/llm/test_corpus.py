"""The corpus operators against plain Python versions, on small made-up rows with nulls, repeats and ties."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtline.llm import (
    exact_dedup,
    languages,
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    quality,
    shingles,
    tokens,
    url_filter,
    vector_search,
)

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()
BLANKS = re.compile(r"[\x20\x09-\x0D]")


def prose(seed: int, words: int) -> str:
    """Invented text."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    long = prose(1, 300)
    found = {1: None, 2: "", 3: " \n\t", 4: "One", 5: "one ", 6: long, 7: long, 8: long.upper(), 9: long + " end"}
    found |= {10: prose(2, 30_000), 11: "a\nA \nb", 12: "a\nc", 13: "a\n\nc", 14: "é ß\u00a0x", 15: "c\r\na"}
    return found | {100 + i: f"{prose(3, 200)} edit{i}" for i in range(40)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "extra", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, node int")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_exact_copies(spark, docs, texts, nothing):
    groups: dict[str, list[int]] = {}
    for i, text in texts.items():
        groups.setdefault(BLANKS.sub("", text or ""), []).append(i)
    got = {r.doc_id: r for r in exact_dedup.group_copies(spark, docs, keys_per_filter=8).collect()}
    assert len(got) == len(texts)
    for key, members in groups.items():
        best = min(members, key=lambda i: (-len(texts[i] or ""), i))
        for i in members:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (best, len(members), i == best)
            assert bytes(got[i].digest) == hashlib.sha256(key.encode()).digest()
    assert exact_dedup.group_copies(spark, nothing).count() == 0


def test_fuse_filter_has_no_false_negatives():
    keys = np.random.default_rng(0).integers(0, 1 << 63, 20_000, np.uint64)
    built = exact_dedup.FuseFilter.from_bytes(exact_dedup.FuseFilter.build(keys[:10_000]).to_bytes())
    assert built.may_contain(keys[:10_000]).all() and built.may_contain(keys[10_000:]).mean() < 0.01


def test_frequent_lines(spark, docs, texts, nothing):
    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").lower()

    lines = {i: (t or "").split("\n") for i, t in texts.items()}
    count = Counter(k for found in lines.values() for k in {key(x) for x in found} if k)
    got = {r.doc_id: r for r in line_dedup.drop_frequent_lines(spark, docs, min_docs=3).collect()}
    for i, found in lines.items():
        kept = [x for x in found if count[key(x)] < 3]
        assert (got[i].n_lines, got[i].n_dropped, got[i].kept_text) == (len(found), len(found) - len(kept), "\n".join(kept))
    assert line_dedup.drop_frequent_lines(spark, nothing).count() == 0


def near_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int, bool]]:
    """Each text's number of two-word shingles, group and whether it stays, from comparing all pairs."""

    def shingles(text: str | None) -> frozenset:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return frozenset(zip(found, found[1:])) if len(found) > 1 else frozenset(map(tuple, [found] if found else []))

    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in texts}


def test_near_copies(spark, docs, texts, nothing):
    got = {r.doc_id: r for r in near_dedup.near_duplicates(spark, docs, words=2).collect()}
    assert len(got) == len(texts)
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == near_groups(texts)
    assert near_dedup.near_duplicates(spark, nothing).count() == 0


def edited_copies(seed: int, copies: int, edits: int) -> dict[int, str]:
    """Made-up texts that differ from a common one in some words, so that few pairs reach 80 %."""
    rng, base = random.Random(seed), prose(seed, 200).split()
    found = {}
    for i in range(copies):
        words = list(base)
        for at in rng.sample(range(200), edits):
            words[at] = f"edit{rng.randrange(10**9)}"
        found[i] = " ".join(words)
    return found


def test_rare_links_in_a_large_family_are_found(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 200_000)  # so that buckets are split
    texts = edited_copies(seed=1, copies=400, edits=7)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = near_dedup.near_duplicates(spark, table, words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == near_groups(texts)


def test_mix_meets_the_budgets(spark, docs, nothing):
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    plan = mixing.mixing_plan(spark, sized)
    rows = plan.collect()
    assert sorted(map(str, rows)) == sorted(map(str, plan.collect()))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == round(own[0].target) and own[0].source_size == sum(r["size"] for r in own)
        assert all(r.taken <= 3 * r["size"] for r in own)
    assert abs(sum({r.source: r.target for r in rows}.values()) - sum(r["size"] for r in rows)) < 1
    assert mixing.mixing_plan(spark, sized.where("false")).count() == 0
    assert mixing.mix_documents(spark, docs).columns == docs.columns and mixing.mix_documents(spark, nothing).count() == 0


def test_top_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 8)).round(1)
    vectors[7] = vectors[3]  # a tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.top_k(spark, table, F.col("vec_id") % 50 == 0, k=5).collect()
    whole = np.floor(vectors * 256).astype(int)
    expected = []
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == expected
    assert vector_search.top_k(spark, table.where("false"), F.lit(True)).count() == 0


def test_url_rules_and_mined_rules(spark):
    rules = [("org", "/", "allow"), ("com", "/ads/", "block"), ("x.org", "/a", "block")]
    urls = [None, "no host", "http://X.org/a/1?q", "http://sub.x.org/b", "http://notx.org#f", "s://a.net/ads/1", "s://a.net/news/1"]
    urls += [f"http://h{i}.com/ads/{i}" for i in range(40)] + [f"http://h{i}.org/news/{i}" for i in range(40)]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    found = [tuple(r)[1:5] for r in got.orderBy("page_id").collect()]
    assert found[:7] == [
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("x.org", "/a/1", "x.org/a", "block"),
        ("sub.x.org", "/b", "org/", "allow"),
        ("notx.org", "", None, "allow"),
        ("a.net", "/ads/1", None, "block"),
        ("a.net", "/news/1", None, "allow"),
    ]


def test_deep_paths_are_mined_like_short_ones(spark):
    deep = "/".join(f"part{i}" for i in range(60))  # as single tokens, these have 2 ** 60 combinations
    urls = [f"http://h{i}.com/{deep}/{i}" for i in range(40)] + [f"http://h{i}.org/news/{i}" for i in range(40)]
    urls += [f"http://a.net/{deep}", "http://a.net/part7", "http://a.net/other"]
    rules = [("com", "/", "block"), ("org", "/", "allow")]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    assert [r.verdict for r in got.where("page_id >= 80").orderBy("page_id").collect()] == ["block", "block", "allow"]


def test_large_components_are_scored_exactly(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.integers(-(2**40), 2**40, (40, 3)) / 256).tolist() + [[2.0**18, 0.0, 1.0], [1e300, -1e300, 0.5]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = vector_search.top_k(spark, table, F.col("vec_id") % 50 == 0, k=5).collect()
    top = 2**63 - 1
    whole = [[max(-top - 1, min(top, int(x * 256 // 1))) for x in v] for v in vectors]
    scores = [max(-top - 1, min(top, sum(a * b for a, b in zip(whole[0], v)))) for v in whole]
    best = sorted((-s, i) for i, s in enumerate(scores) if i)[:5]
    assert sorted(map(tuple, got)) == [(0, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]


def test_long_texts_are_hashed_in_parts():
    texts = pa.array([prose(8, 400), None, prose(9, 300) + " ", "x" * 500])
    data, ends = shingles.text_bytes(texts)
    starts, stops = shingles.word_spans(data, ends)
    whole = shingles.span_hashes(data, starts, stops)
    assert (shingles.span_hashes(data, starts, stops, most=100) == whole).all()
    parts = [part for part, _ in shingles.windows(texts[:1], most=100)]
    assert len(parts) > 5 and (np.concatenate([shingles.word_hashes(p)[0] for p in parts]) == shingles.word_hashes(texts[:1])[0]).all()


def test_lexicon_gives_back_every_entry(tmp_path):
    entries = {w.encode(): w[::-1].encode() * 4 for w in {*prose(5, 3000).split(), "é", "a", "ab", "abc"}}
    path = str(tmp_path / "lexicon")
    tokens.Lexicon.write(path, entries)
    lexicon = tokens.Lexicon(path)
    assert lexicon.find(sorted(entries)) == [entries[w] for w in sorted(entries)]
    assert lexicon.find([b"alph", b"zzz", b"abcd"]) == [None] * 3


def test_quality_model_on_unseen_texts(spark, nothing):
    rows = [(i, prose(i, 60) if i % 2 else re.sub(" ", "&& ", prose(i, 60)), i % 2) for i in range(400)]
    table = spark.createDataFrame([*rows, (999, None, 1)], "doc_id long, text string, quality int")
    labels = table.where("doc_id < 300").select("doc_id", "quality")
    got = {r.doc_id: r.quality_score for r in quality.score_quality(spark, table, labels).collect()}
    assert all((got[i] >= 0.5) == (i % 2 == 1) for i in range(300, 400)) and 0 <= got[999] <= 1
    assert quality.score_quality(spark, table, labels.where("false")).first().quality_score == 0.5
    assert quality.score_quality(spark, nothing, labels).count() == 0


def test_language_of_words_and_texts(spark, nothing):
    stems = {"aa": ["kato", "lumi", "sari", "tova"], "bb": ["strng", "whelk", "thrum", "crwth"]}

    def text(lang: str, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join(rng.choice(stems[lang]) + rng.choice(stems[lang])[:3] for _ in range(40))

    rows = [(i, text(lang := ("aa", "bb")[i % 2], i), lang) for i in range(200)]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "12 ?", "aa")], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in languages.tell_languages(spark, table, table.where("doc_id < 100")).collect()}
    assert all(got[i].lang_pred == ("aa", "bb")[i % 2] for i in range(100, 200))
    assert [(got[i].lang_pred, got[i].lang_share) for i in (900, 901)] == [("und", 0.0)] * 2
    assert languages.tell_languages(spark, nothing, table).count() == 0

    model = languages.LanguageModel.learn([t for _, t, _ in rows], [lang for *_, lang in rows])
    found, _ = model.label(pa.array([f"{text('aa', 7)} {text('bb', 8)} "]))
    assert found.argmax(1).tolist() == [0] * 40 + [1] * 40


GPL = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/."""


def test_license_notices(spark, texts, nothing):
    mit = dict(licenses.TEMPLATES[-5:])["MIT"]
    short = mit[: mit.index("IN NO EVENT")]  # without the last sentence
    bsd = {name: wording for name, wording in licenses.TEMPLATES if name.startswith("BSD")}
    cases = {
        1: (None, []),
        2: ("", []),
        3: ("MIT", []),
        4: (f"{prose(1, 500)}\nReleased under the MIT License.\n{prose(2, 500)}", ["MIT"]),
        5: ("This work is licensed under the GNU\nGeneral Public License, version 3.", ["GPL-3.0"]),
        6: ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        7: (f"{prose(3, 30)} {mit.replace(chr(34), chr(0x201C)).upper()} {prose(4, 9)}", ["MIT"]),
        8: (bsd["BSD-2-Clause"], ["BSD-2-Clause"]),
        9: (bsd["BSD-3-Clause"].replace("copyright holder", "owner"), ["BSD-3-Clause"]),
        10: ("Licensed under the Apache License, Version 2.0. " * 3, ["Apache-2.0"] * 3),
        11: ("Released under the moon, the play was licensed for a general public.", []),
        12: (prose(5, 30_000), []),
        13: (f"{prose(6, 400)} {short} {prose(7, 400)}", ["MIT"]),
        15: (f"{prose(9, 50)}\n{GPL}\n{prose(10, 50)}", ["GPL-3.0"]),
        16: (f"# SPDX-License-Identifier: MPL-2.0\n{prose(11, 50)}", ["MPL-2.0"]),
        17: ("// SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0"]),
        18: ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", []),
        19: (f"{MPL} {prose(12, 50)}", ["MPL-2.0"]),
        20: (f"{prose(13, 9)} is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        21: ("This is free and unencumbered software, and we like it.", []),
        14: (f"{bsd['BSD-2-Clause']} {short} {prose(8, 400)}", ["BSD-2-Clause", "MIT"]),
    }
    table = spark.createDataFrame([(i, t, "x") for i, (t, _) in cases.items()], "doc_id long, text string, notices string")
    got = {r.doc_id: r.notices for r in licenses.find_licenses(table).collect()}
    assert {i: [n.license for n in found] for i, found in got.items()} == {i: names for i, (_, names) in cases.items()}
    assert got[4][0].excerpt == "Released under the MIT License" and got[4][0].dice == 1
    assert licenses.find_licenses(nothing).count() == 0


def test_license_stretches_have_the_true_coefficient():
    rng = random.Random(6)
    template = " ".join(rng.choice("abcd") for _ in range(12))
    index = licenses.TemplateIndex([("x", template)], 0.5)

    def pairs(words: list[str]) -> Counter:
        return Counter(zip(words, words[1:]))

    whole = pairs(template.split())
    for _ in range(200):
        words = [rng.choice("abcdefg") for _ in range(rng.randrange(4, 40))]
        dice, free, expected = {}, set(range(len(words))), []
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                common = (pairs(words[i:j]) & whole).total()
                if 2 * common >= 0.5 * (total := j - i - 1 + 11):
                    dice[i, j] = 2 * common / total, 2 * common - total / 2
        while left := [(-gain, -d, i, j) for (i, j), (d, gain) in dice.items() if free.issuperset(range(i, j))]:
            *_, i, j = min(left)
            free -= set(range(i, j))
            expected.append((i, j, pytest.approx(dice[i, j][0])))
        found, begins, *_ = licenses.word_pairs(*licenses.text_bytes(pa.array([" ".join(words)])))
        matches = index.matches(*index.known(found[:-1]), len(words) - 1)
        assert [(m.first, m.end, m.dice) for m in matches] == expected
