"""The worked match example and its variations, end to end through the event table."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from courtline.operators import features, slams
from helpers import assert_same_rows, spark_rows
from tables import EXAMPLE_ID, example_matches, example_points, example_tour, winner_rows


def feature_row(spark, points=None, tour=None, matches=None, winners=None):
    points = points if points is not None else example_points(spark)
    tour = tour if tour is not None else example_tour(spark)
    matches = matches if matches is not None else example_matches(spark)
    winners = winners if winners is not None else winner_rows(spark, [("2019-ausopen-1701", 0, 1)])
    rows = features.match_features(matches, points, tour, winners).collect()
    return rows


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def test_worked_example(spark):
    (row,) = feature_row(spark)
    assert row.match_id == EXAMPLE_ID
    assert (row.winner, row.year, row.surface) == (2, 8, 0)
    expected = {
        "p1_age": 0.5,
        "p1_rank_points": 0.5,
        "p1_first_won": 2 / 3,
        "p1_secnd_won": 0.5,
        "p1_win_err": 1.5,
        "p2_age": 0.6,
        "p2_rank_points": 0.25,
        "p2_first_won": 1.0,
        "p2_secnd_won": 0.0,
        "p2_win_err": 2.0,
    }
    for name, value in expected.items():
        assert close(row[name], value), (name, row[name], value)


def test_missing_second_serve_drops_the_match(spark):
    assert feature_row(spark, points=example_points(spark, drop_numbers=("8",))) == []


def test_all_flags_null_gives_zero_ratios(spark):
    (row,) = feature_row(spark, points=example_points(spark, null_flags=True))
    assert row.p1_win_err == 0.0 and row.p2_win_err == 0.0


def test_without_label_the_winner_stays_null(spark):
    (row,) = feature_row(spark, winners=winner_rows(spark, [("2019-ausopen-9999", 1, 1)]))
    assert row.winner is None


def test_points_of_a_heavy_match_stay_in_several_tasks(spark, monkeypatch):
    light = {"match_id": "2019-ausopen-MS702", "year": 2019, "slam": "ausopen", "player1": "A. Bell", "player2": "E. Fox"}
    matches = example_matches(spark, [light, light | {"match_id": "2019-ausopen-MS703"}])
    few = example_points(spark, light["match_id"], drop_numbers=("8",))
    points = example_points(spark).union(few).repartition(4)
    expected = spark_rows(slams.event_points(matches, points, example_tour(spark)))

    monkeypatch.setattr(slams, "BROADCAST_MATCH_ROWS", 0)
    monkeypatch.setattr(slams, "HEAVY_MATCH_POINTS", 8)
    events = slams.event_points(matches, points, example_tour(spark))
    assert_same_rows(spark_rows(events), expected)
    assert events.where(F.col("match_id") == EXAMPLE_ID).select(F.spark_partition_id()).distinct().count() > 1


def test_points_of_a_heavy_match_that_one_task_reads_are_dealt_to_several(spark, monkeypatch):
    monkeypatch.setattr(slams, "BROADCAST_MATCH_ROWS", 0)
    monkeypatch.setattr(slams, "HEAVY_MATCH_POINTS", 3)
    events = slams.event_points(example_matches(spark), example_points(spark).coalesce(1), example_tour(spark))
    per_task = events.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 1 and max(row["count"] for row in per_task) <= 3


def test_namesake_in_the_same_event_multiplies_rows(spark):
    tour = example_tour(spark, extra_players=[("Abe Bell", 35.0, 0, 2019)])
    events = slams.event_points(example_matches(spark), example_points(spark), tour)
    assert events.count() == 18
    (row,) = feature_row(spark, tour=tour)
    assert close(row.p1_age, 0.6) and close(row.p1_rank_points, 0.25) and close(row.p2_win_err, 4.0)
    assert close(row.p1_first_won, 2 / 3) and close(row.p1_win_err, 1.5) and close(row.p2_age, 0.6)


def test_namesake_in_another_season_changes_nothing(spark):
    tour = example_tour(spark, extra_players=[("Abe Bell", 35.0, 0, 2018)])
    (row,) = feature_row(spark, tour=tour)
    assert close(row.p1_age, 0.5) and close(row.p2_win_err, 2.0)


def test_match_without_points_has_one_event_row_and_no_features(spark):
    extra = {
        "match_id": "2019-ausopen-MS702",
        "year": 2019,
        "slam": "ausopen",
        "player1": "A. Bell",
        "player2": "C. Dorn",
        "source_file": "2019-ausopen-matches.csv",
    }
    matches = example_matches(spark, extra=[extra])
    events = slams.event_points(matches, example_points(spark), example_tour(spark))
    lonely = events.where("match_id = '2019-ausopen-MS702'").collect()
    assert len(lonely) == 1 and lonely[0].PointNumber is None and lonely[0].age == 25.0
    assert [r.match_id for r in feature_row(spark, matches=matches)] == [EXAMPLE_ID]


@pytest.mark.parametrize("remove", ["points", "tour"])
def test_incomplete_event_gives_no_rows(spark, remove):
    points = example_points(spark).where("1 = 0") if remove == "points" else example_points(spark)
    tour = example_tour(spark).where("tourney_name = 'Nowhere'") if remove == "tour" else example_tour(spark)
    assert slams.event_points(example_matches(spark), points, tour).count() == 0


def test_serve_rates_ignore_duplication(spark):
    points = example_points(spark)
    once = {r.match_id: r for r in features.serve_win_rates(points).collect()}
    twice = {r.match_id: r for r in features.serve_win_rates(points.unionByName(points)).collect()}
    assert once == twice


def test_winner_backfill_sources(spark):
    # Invented match ids: one decided in the match list, one only in the label file
    # (its last line says player 2 won), one with no label anywhere.
    base = {"year": 2019, "slam": "ausopen", "player1": "A. Bell", "player2": "C. Dorn", "source_file": "2019-ausopen-matches.csv"}
    matches = example_matches(spark, extra=[]).where("1 = 0").unionByName(
        example_matches(spark, extra=[
            {**base, "match_id": "2019-ausopen-MS702", "winner": 1},
            {**base, "match_id": "2019-ausopen-WS101"},
            {**base, "match_id": "2019-ausopen-MS703"},
        ]).where("match_id <> '2019-ausopen-MS701'")
    )
    labels = winner_rows(spark, [("2019-ausopen-2101", 1, 3), ("2019-ausopen-2101", 0, 9), ("2019-ausopen-1702", 0, 4)])
    got = {r.match_id: (r.winner, r.source) for r in features.winner_backfill(matches, labels).collect()}
    assert got == {
        "2019-ausopen-MS702": (1, "match_list"),
        "2019-ausopen-WS101": (2, "label_file"),
        "2019-ausopen-MS703": (None, None),
    }
