"""Rankings, pressure points, player pages, draw forecasts and feature drift, on hand-worked rows (all players are made up)."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest

from courtline.ml import drift
from courtline.operators import draw_forecast, pressure, rankings
from tables import match_rows, point_rows, tour_rows


def match(date, round_name, winner, loser, file="atp_matches_2019.csv", **more) -> dict:
    row = {"tourney_id": "t", "tourney_name": "Cup", "tourney_date": date, "round": round_name, "match_num": 1}
    return row | {"winner_id": winner, "loser_id": loser, "source_file": file} | more


def test_awards_count_for_a_year_of_mondays(spark):
    tiers = spark.createDataFrame([("Cup", 250)], "event string, points bigint")
    rows = [
        match("20190107", "F", 1, 2),  # a Monday: counts from the next one on; 100 and 60 points
        match("20190107", "F", 1, 2),  # repeats the row before
        match("20190109", "SF", 3, None),  # 60 points
        match("20200301", "R128", 8, 9),  # no points, but the lists go on to the Monday after
        match(None, "F", 4, 5),
        match("20190107", "F", 6, 7, "wta_matches_2019.csv"),
    ]
    got = rankings.weekly_rankings(tour_rows(spark, rows), tiers).collect()
    lists: dict = {}
    for r in got:
        lists.setdefault((r.tour, r.week), set()).add((r.player_id, r.points, r.player_rank))
    first = dt.date(2019, 1, 14)
    weeks = {("atp", first + dt.timedelta(7 * n)): {(1, 100, 1), (2, 60, 2), (3, 60, 2)} for n in range(52)}
    assert lists == weeks | {("wta", first): {(6, 100, 1), (7, 60, 2)}}
    with pytest.raises(ValueError):
        rankings.weekly_rankings(tour_rows(spark, rows), tiers, weeks=0)


def game(number: int, server: int, winners: str, to: int, first: int = 1, **more) -> list[dict]:
    """Made-up point rows of one game."""
    return [
        {"match_id": "2019-usopen-1101", "SetNo": 1, "GameNo": number, "PointNumber": str(first + at), "PointServer": server,
         "PointWinner": int(w), "GameWinner": to if at == len(winners) - 1 else 0, "P1Score": "0", "P2Score": "0", "source_file": "f"} | more
        for at, w in enumerate(winners)
    ]


def test_points_weigh_what_they_swing(spark):
    matches = match_rows(spark, [
        {"match_id": "2019-usopen-1101", "year": 2019, "slam": "usopen", "match_num": "1101", "player1": "Ana  Bell", "player2": "C. Dorn"},
    ] * 2)
    rows = (
        game(1, 1, "11", 1)
        + game(1, 1, "11", 1)  # sent again
        + game(2, 2, "11", 1, 3)
        + game(3, 1, "1", 0, 5)  # unfinished
        + game(4, 1, "1", 1, 6) + game(4, 2, "1", 1, 7)  # two servers
        + game(5, 1, "11", 1, 8) + game(5, 1, "2", 2, 9)  # a number twice
        + game(None, 1, "1", 1, 20)
    )
    got = {(r.player_key, r.serving): (r.points, r.win_share, r.pressure_share) for r in pressure.pressure_points(point_rows(spark, rows), matches).collect()}
    # Only 0-0 was both won and lost by servers: the game followed the point each time, so it weighs 1, other scores 0.
    assert got == {("A Bell", True): (2, 1.0, 1.0), ("C Dorn", False): (2, 0.0, 0.0), ("C Dorn", True): (2, 0.0, 0.0), ("A Bell", False): (2, 1.0, 1.0)}


def test_scores_past_deuce_keep_only_the_lead(spark):
    rows = game(1, 1, "121212121211", 1)
    scores = pressure.game_scores(point_rows(spark, rows)).groupBy("own", "other").sum("n").collect()
    assert {(own, other): n for own, other, n in scores} == {(0, 0): 1, (1, 0): 1, (1, 1): 1, (2, 1): 1, (2, 2): 1, (3, 2): 1, (3, 3): 3, (4, 3): 3}


def played_out(strengths: list[int]) -> dict[tuple[int, int], Fraction]:
    """Chances of getting through each round, by following every possible course of a draw."""
    size = 1
    while size < len(strengths):
        size *= 2
    chances: dict = {}

    def play(places: list, chance: Fraction, round_no: int) -> None:
        if len(places) == 1:
            return
        courses = [([], Fraction(1))]
        for a, b in zip(places[: len(places) // 2], reversed(places)):
            total = strengths[a] + strengths[b] if b is not None else 1
            ends = [(a, Fraction(strengths[a], total)), (b, Fraction(strengths[b], total))] if b is not None else [(a, Fraction(1))]
            courses = [([*through, end], c * p) for through, c in courses for end, p in ends]
        for through, c in courses:
            for player in through:
                chances[player, round_no] = chances.get((player, round_no), 0) + chance * c
            play(through, chance * c, round_no + 1)

    play([*range(len(strengths)), *[None] * (size - len(strengths))], Fraction(1), 1)
    return chances


@pytest.mark.parametrize("strengths", [[7], [3, 1], [900, 400, 400, 30, 1], [8, 7, 6, 5, 4, 3, 2, 1]])
def test_forecast_equals_all_courses_of_a_draw(spark, strengths):
    rows = [("atp", 2019, 1, at + 1, 100 + at, s) for at, s in enumerate(strengths)]
    random.Random(1).shuffle(rows)
    draws = spark.createDataFrame(rows, "tour string, season int, draw_no long, player_no int, player_id long, strength long")
    got = {(r.player_id - 100, r.round): r.win_chance for r in draw_forecast.draw_forecast(draws).collect()}
    expected = {k: float(v) for k, v in played_out(strengths).items()}
    assert {k: v for k, v in got.items() if v} == pytest.approx(expected)


def test_drift_is_the_largest_gap_between_distributions(spark):
    rng = random.Random(5)
    rows = [(f"m{n}", rng.choice([0, 3, 10, 11, 12]), rng.choice([-0.0, 0.0, 0.25, 0.5, 1 / 3]), rng.choice([-1, 0, 1])) for n in range(200)]
    features = spark.createDataFrame(rows, "match_id string, year long, age double, surface int")

    def gap(column: int, year: int) -> float:
        old, new = [r[column] for r in rows if r[1] <= 10], [r[column] for r in rows if r[1] == year]
        return max(abs(sum(x <= v for x in old) / len(old) - sum(x <= v for x in new) / len(new)) for v in old + new)

    got = {(r.feature, r.season): (r.matches, r.drift) for r in drift.feature_drift(features).collect()}
    expected = {(name, 2011 + y): (sum(r[1] == y for r in rows), pytest.approx(gap(c, y))) for c, name in ((2, "age"), (3, "surface")) for y in (11, 12)}
    assert got == expected
    untrained = drift.feature_drift(features.where("year > 10")).collect()
    assert len(untrained) == 4 and all(r.drift is None for r in untrained)
    same = drift.feature_drift(features.where("year = 10").unionByName(features.where("year = 10").selectExpr("match_id", "year + 1 AS year", "age", "surface")))
    assert {r.drift for r in same.collect()} == {0.0}
