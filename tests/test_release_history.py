"""The history of releases gives back each release, and rewrites only what changed (all matches are made up)."""

from __future__ import annotations

from pathlib import Path

import pytest

from courtline.plans import release_history
from helpers import assert_same_rows, spark_rows
from tables import tour_rows


def match(name: str, minutes: int | None, season: int = 2019) -> dict:
    return {"tourney_id": "t", "winner_name": name, "minutes": minutes, "source_file": f"atp_matches_{season}.csv"}


RELEASES = [
    [match("a", 60), match("b", None), match("b", None), match("x", 1, 2018)],
    [match("a", 61), match("b", None), match("x", 1, 2018), match("y", 1, 2020)],  # a corrected, one b less
    [match("x", 1, 2018), match("y", 1, 2020)],  # 2019 is missing
    [match("a", 60), match("b", None), match("x", 1, 2018), match("y", 1, 2020)],  # and returns
]
HISTORY = {
    ("a", 60, 1, 1, 1),
    ("b", None, 2, 1, 1),
    ("a", 61, 1, 2, 2),
    ("b", None, 1, 2, 2),
    ("a", 60, 1, 4, None),
    ("b", None, 1, 4, None),
    ("x", 1, 1, 1, None),
    ("y", 1, 1, 2, None),
}


def rows_of(spark, path: str) -> set:
    rows = release_history.history_table(spark, path).read().collect()
    found = {(r.winner_name, r.minutes, r.copies, r.valid_from, r.valid_to) for r in rows}
    assert len(found) == len(rows)
    return found


def test_every_release_can_be_read_again(spark, tmp_path):
    path = str(tmp_path)
    changed = []
    for number, rows in enumerate(RELEASES, 1):
        changed.append(release_history.take_in_release(tour_rows(spark, rows), path, number))
        files = {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*")}
        assert release_history.take_in_release(tour_rows(spark, rows[::-1]), path, number) == []
        assert files == {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*")}
    season = "atp_matches_{}.csv".format
    assert changed == [[season(2018), season(2019)], [season(2019), season(2020)], [season(2019)], [season(2019)]]
    assert rows_of(spark, path) == HISTORY
    for number, rows in enumerate(RELEASES, 1):
        assert_same_rows(spark_rows(release_history.release(spark, path, number)), spark_rows(tour_rows(spark, rows)))
    with pytest.raises(ValueError):
        release_history.take_in_release(tour_rows(spark, RELEASES[0]), path, 4)


def test_a_stopped_run_can_be_repeated(spark, tmp_path):
    path = str(tmp_path)
    for number, rows in enumerate(RELEASES, 1):
        release_history.take_in_release(tour_rows(spark, rows), path, number)
        # As if the run had been stopped before its last file was written.
        newest: Path = max((tmp_path / "versions").iterdir())
        (newest / "_SUCCESS").unlink()
        release_history.take_in_release(tour_rows(spark, rows), path, number)
    assert rows_of(spark, path) == HISTORY
