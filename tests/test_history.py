"""Player histories, links and the models on them, on hand-worked matches (all players are made up)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtline.ml import inplay_model, logistic, prematch_model
from courtline.operators import history, player_links
from helpers import assert_same_rows, spark_rows
from tables import match_rows, point_rows, tour_rows, winner_rows


@pytest.fixture(scope="module")
def tiers(spark):
    return spark.createDataFrame([("Cup", 250)], "event string, points bigint")


def match(date, round_name, winner, loser, surface="Clay", num=1, file="atp_matches_2019.csv", **more) -> dict:
    row = {"tourney_id": "t", "tourney_name": "Cup", "tourney_date": date, "round": round_name, "match_num": num, "surface": surface}
    return row | {"winner_id": winner, "loser_id": loser, "source_file": file} | more


MATCHES = [
    match("20180101", "F", 1, 2, winner_rank_points=50, loser_rank_points=40),
    match("20190101", "R32", 2, 1, "Grass"),
    match("20190101", "QF", 1, 3),
    match("20190101", "QF", 1, 3),  # repeats the row before
    match("20190101", "F", 1, 2, None, winner_rank_points=70),
    match("20190102", "F", 2, 1, winner_rank_points=30, loser_rank_points=80),
    match("20190102", "F", 2, 1, num=2),  # the same date and round: neither is earlier
    match("20190103", "F", 1, 2, file="wta_matches_2019.csv"),
    match(None, "F", 1, 2),
    match("20190104", "F", 1, None),
    match("20190104", "F", 5, 5),
]


def test_form_over_the_last_matches(spark, tiers):
    got = history.player_form_index(tour_rows(spark, MATCHES), tiers, matches=3)
    found = [
        (r.match_no, r.opponent_id, r.won, r.award, r.window_matches, round(r.win_share, 3), r.points_gained)
        for r in got.where("tour = 'atp' and player_id = 1").orderBy("match_no").collect()
    ]
    assert found == [
        (1, 2, True, 100, 1, 1.0, 100),
        (2, 2, False, 5, 2, 0.5, 105),
        (3, 3, True, 45, 3, 0.667, 150),
        (4, 2, True, 100, 3, 0.667, 150),
        (5, 2, False, 60, 3, 0.667, 205),
        (6, 2, False, 60, 3, 0.333, 220),
        (7, None, True, 100, 3, 0.333, 220),
    ]
    # A player against themselves has two entries, of which the lost one comes first.
    twice = got.where("player_id = 5").orderBy("match_no").collect()
    assert [(r.match_no, r.won) for r in twice] == [(1, False), (2, True)]
    with pytest.raises(ValueError):
        history.player_form_index(tour_rows(spark, MATCHES), tiers, matches=0)


COLUMNS = ["tour", "tourney_date", "round_no", "match_num", "player_a", "player_b", "a_rank_points", "b_rank_points"]
KNOWN = ["a_form", "b_form", "a_surface_share", "b_surface_share", "meetings", "a_meetings_won", "a_won"]


def test_only_earlier_matches_are_known(spark, tiers):
    got = history.prematch_features(tour_rows(spark, MATCHES), tiers).orderBy("tour", "tourney_date", "round_no", "match_num")
    found = [tuple(r)[1:] for r in got.select(F.date_format("tourney_date", "MMdd"), "player_b", *COLUMNS[-2:], *KNOWN).collect()]
    assert found == [
        (2, 50, 40, None, None, None, None, 0, 0, True),
        (2, None, None, 1.0, 0.0, None, None, 1, 1, False),
        (3, None, None, 0.5, None, 1.0, None, 0, 0, True),
        (2, 70, None, pytest.approx(2 / 3), 0.5, None, None, 2, 1, True),
        # The match of 2018-01-01 is 366 days old and no longer counts as form.
        (2, 80, 30, pytest.approx(2 / 3), 0.5, 1.0, 0.0, 3, 2, False),
        (2, None, None, pytest.approx(2 / 3), 0.5, 1.0, 0.0, 3, 2, False),
        (2, None, None, None, None, None, None, 0, 0, True),
    ]


def test_a_result_does_not_leak_into_its_own_features(spark, tiers):
    def features(rows):
        found = history.prematch_features(tour_rows(spark, rows), tiers).where("tour = 'atp'").collect()
        return {(str(r.tourney_date), r.round_no, r.match_num): r for r in found}

    before = features(MATCHES)
    last = MATCHES[5]
    swapped = last | {"winner_id": 1, "loser_id": 2, "winner_rank_points": 80, "loser_rank_points": 30}
    after = features([*MATCHES[:5], swapped, *MATCHES[6:]])
    changed = {key: (before[key], after[key]) for key in before if before[key] != after[key]}
    ((old, new),) = changed.values()
    assert old.asDict() | {"a_won": True} == new.asDict() and not old.a_won


def test_links_between_slam_matches_and_results(spark):
    def listed(number: str, first, second) -> dict:
        return {"match_id": f"2019-ausopen-{number}", "year": 2019, "slam": "ausopen", "match_num": number, "player1": first, "player2": second}

    def result(round_name, winner, winner_id, loser, loser_id, season=2019, event="Australian Open") -> dict:
        names = {"winner_name": winner, "winner_id": winner_id, "loser_name": loser, "loser_id": loser_id}
        return names | {"tourney_name": event, "round": round_name, "source_file": f"atp_matches_{season}.csv"}

    matches = [
        listed("MS101", "É. Bell", "C. Dorn"),
        listed("MS101", "É. Bell", "C. Dorn"),
        listed("MS102", "F. Hale", "  Gus   Ilk "),
        listed("MS103", "A. Same", "Anna Same"),
        listed("MS104", "J. Kerr", "L. Moss"),
        listed("MS201", "É. Bell", "C. Dorn"),
        listed("MS105", None, "C. Dorn"),
        listed("XD101", "É. Bell", "C. Dorn"),
    ]
    results = [
        result("R128", "Emma  bell", 1, "Cam Dörn", 2),
        result("R128", "Emma Bell", 1, "Cam Dorn", 2),  # the same answer again
        result("R128", "Gus Ilk", 3, "Fay Hale", None),
        result("R128", "Ann Same", 5, "Abe Same", 6),
        result("R128", "Jo Kerr", 7, "Lu Moss", 8),
        result("R128", "Jan Kerr", 9, "Lu Moss", 8),
        result("R64", "Emma Bell", 1, "Cam Dorn", 2, season=2018),
        result("R64", "Emma Bell", 1, "Cam Dorn", 2, event="Wimbledon"),
        result("R128", None, 1, "Cam Dorn", 2),
    ]
    got = player_links.match_player_link(match_rows(spark, matches), tour_rows(spark, results))
    expected = [
        ("MS101", 1, 1, 2, 1),
        ("MS102", 1, None, 3, 2),
        ("MS103", 2, None, None, None),
        ("MS104", 2, None, None, None),
        ("MS105", 0, None, None, None),
        ("MS201", 0, None, None, None),
    ]
    assert_same_rows(spark_rows(got), (got.columns, [(f"2019-ausopen-{number}", *rest) for number, *rest in expected]))


def test_prematch_model_keeps_rows_with_missing_features(spark, tmp_path):
    known = spark.range(700).selectExpr(
        *("'atp' tour", "if(id < 500, 2015, 2023) season", "'t' tourney_id", "timestamp_ntz'2019-01-01' tourney_date"),
        *("1 round_no", "1 match_num", "'Clay' surface", "1L player_a", "2L player_b"),
        *("if(id % 5 = 0, null, id % 7 * 100) a_rank_points", "if(id % 11 = 0, null, 300L) b_rank_points"),
        *("if(id % 3 = 0, null, 0.5D) a_form", "0.5D b_form", "double(null) a_surface_share", "0.5D b_surface_share"),
        *("0L meetings", "0L a_meetings_won", "id % 7 > 3 a_won"),
    )
    path = str(tmp_path / "model")
    scored = prematch_model.train_and_score(known, path)
    rows = scored.collect()
    assert len(rows) == 200 and all(0 <= r.a_win <= 1 for r in rows)
    report = spark.read.json(f"{path}-report").first()
    assert report.scored_rows == 200 and report.accuracy > report.majority_share
    other = known.where("season = 2023").withColumn("a_won", ~F.col("a_won"))
    again = logistic.score(path, other, "a_win")
    assert sorted(r.a_win for r in again.collect()) == sorted(r.a_win for r in rows)
    with pytest.raises(ValueError):
        prematch_model.train_and_score(known.where("season = 2023"), str(tmp_path / "none"))


def points_of(match_id: str, winners: str) -> list[dict]:
    """A made-up match in which every game has four points, and every set two games."""
    return [
        {
            "match_id": match_id, "PointNumber": str(i + 1), "PointServer": 1 + i // 4 % 2, "PointWinner": int(w), "SetNo": 1 + i // 8, "GameNo": 1 + i // 4,
            "GameWinner": int(w) if i % 4 == 3 else 0, "SetWinner": int(w) if i % 8 == 7 else 0, "source_file": "x", "P1Score": "0", "P2Score": "0",
        }
        for i, w in enumerate(winners)
    ]


def test_play_so_far_knows_only_earlier_points(spark):
    ids = ["2019-usopen-1101", "2019-usopen-1102", "2019-usopen-1103"]
    matches = match_rows(spark, [{"match_id": i, "year": 2019, "slam": "usopen", "match_num": i[-4:]} for i in ids])
    played = points_of(ids[0], "1111211212")
    rows = [*played, played[3], {**played[0], "PointNumber": "0X", "PointWinner": 0}]
    rows += [*points_of(ids[1], "12"), {**points_of(ids[1], "1")[0], "PointWinner": 2}]  # two points share a number
    rows += points_of("2019-usopen-9999", "1")  # not listed
    got = inplay_model.play_so_far(point_rows(spark, rows), matches).orderBy("point_no")
    names = ["point_no", "set_no", "server", "before", "sets", "points", "recent", "games", "game_points"]
    found = [tuple(r) for r in got.select(*names).collect()]
    assert found[0] == (1, 1, 1, 0, 0, 0, 0, 0, 0)
    assert found[4] == (5, 1, 2, 4, 0, 4, 4, 1, 0)
    assert found[7] == (8, 1, 2, 7, 0, 5, 5, 1, 1)
    assert found[8] == (9, 2, 1, 8, -1, 4, 4, 0, 0)
    fewer = inplay_model.play_so_far(point_rows(spark, rows[:6]), matches).orderBy("point_no")
    assert [tuple(r) for r in fewer.select(*names).collect()] == found[:6]


def test_inplay_model_scores_every_later_point(spark, tmp_path):
    ids = {f"{2015 + 8 * (i % 2)}-usopen-11{i:02d}": i for i in range(24)}
    matches = match_rows(
        spark, [{"match_id": m, "year": int(m[:4]), "slam": "usopen", "match_num": m[-4:], "winner": 1 + i // 2 % 2} for m, i in ids.items()]
    )
    rows = [r for m, i in ids.items() for r in points_of(m, ("1121" if i // 2 % 2 == 0 else "2212") * 6)]
    labels = winner_rows(spark, [("2015-usopen-1100", 1, 1)])
    got = inplay_model.train_and_score(point_rows(spark, rows), matches, labels, str(tmp_path / "model")).collect()
    assert len(got) == 12 * 24 and all(0 <= r.P1_win <= 1 for r in got)
    late = [r for r in got if r.point_no > 12]
    assert all((r.P1_win > 0.5) == (r.winner == 1) for r in late)
