"""Small hand-built source tables for tests (all players and matches are invented)."""

from __future__ import annotations

from courtline.schemas import POINT_LOG_SOURCE, TOUR_SOURCE, ddl

SLAM_MATCHES = [
    ("match_id", "string"),
    ("year", "int"),
    ("slam", "string"),
    ("match_num", "string"),
    ("player1", "string"),
    ("player2", "string"),
    ("status", "string"),
    ("winner", "int"),
    ("court_name", "string"),
    ("source_file", "string"),
]
MATCH_WINNERS = [("match_id", "string"), ("winner", "int"), ("line_no", "bigint")]


def tour_rows(spark, rows: list[dict]):
    names = [n for n, _ in TOUR_SOURCE]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ddl(TOUR_SOURCE))


def point_rows(spark, rows: list[dict]):
    names = [n for n, _ in POINT_LOG_SOURCE]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ddl(POINT_LOG_SOURCE))


def match_rows(spark, rows: list[dict]):
    names = [n for n, _ in SLAM_MATCHES]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ddl(SLAM_MATCHES))


def winner_rows(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, ddl(MATCH_WINNERS))


# The worked example: one Australian Open 2019 men's match, A. Bell v C. Dorn.
# PointNumber, PointServer, PointWinner, ServeIndicator, ServeNumber, P1Winner, P2Winner, P1UnfErr, P2UnfErr
EXAMPLE_POINTS = [
    ("0X", 0, 0, None, 0, 0, 0, 0, 0),
    ("1", 1, 1, 1, None, 1, 0, 0, 0),
    ("2", 1, 1, None, 1, 1, 0, 0, 0),
    ("3", 1, 2, 1, None, 0, 0, 1, 0),
    ("4", 1, 1, 2, None, 1, 0, 0, 0),
    ("5", 1, 2, 2, None, 0, 1, 0, 0),
    ("6", 2, 2, 1, None, 0, 1, 0, 0),
    ("7", 2, 2, 1, None, 0, 0, 1, 0),
    ("8", 2, 1, 2, None, 0, 0, 0, 0),
]
EXAMPLE_ID = "2019-ausopen-MS701"


def example_points(spark, match_id=EXAMPLE_ID, drop_numbers=(), null_flags=False):
    rows = []
    for pn, srv, win, ind, num, w1, w2, e1, e2 in EXAMPLE_POINTS:
        if pn in drop_numbers:
            continue
        flags = (None, None, None, None) if null_flags else (w1, w2, e1, e2)
        rows.append(
            {
                "match_id": match_id,
                "PointNumber": pn,
                "PointServer": srv,
                "PointWinner": win,
                "ServeIndicator": ind,
                "ServeNumber": num,
                "P1Winner": flags[0],
                "P2Winner": flags[1],
                "P1UnfErr": flags[2],
                "P2UnfErr": flags[3],
                "P1Score": "0",
                "P2Score": "0",
                "source_file": "2019-ausopen-points.csv",
            }
        )
    return point_rows(spark, rows)


def example_tour(spark, extra_players=(), season=2019):
    """The event's tour row, plus one row per (name, age, rank_points, season) extra player."""
    rows = [
        {
            "tourney_id": "2019-580",
            "tourney_name": "Australian Open",
            "tourney_level": "G",
            "tourney_date": "20190114",
            "round": "F",
            "winner_name": "Cam Dorn",
            "winner_age": 30.0,
            "winner_rank": 5,
            "winner_rank_points": 4500,
            "loser_name": "Ari Bell",
            "loser_age": 25.0,
            "loser_rank": 1,
            "loser_rank_points": 9000,
            "source_file": f"atp_matches_{season}.csv",
        }
    ]
    for name, age, points, in_season in extra_players:
        rows.append(
            {
                "tourney_id": f"{in_season}-580",
                "tourney_name": "Australian Open",
                "tourney_level": "G",
                "tourney_date": f"{in_season}0114",
                "round": "R128",
                "winner_name": "Zed Other",
                "winner_age": 20.0,
                "winner_rank": 50,
                "winner_rank_points": 100,
                "loser_name": name,
                "loser_age": age,
                "loser_rank": 99,
                "loser_rank_points": points,
                "source_file": f"atp_matches_{in_season}.csv",
            }
        )
    return tour_rows(spark, rows)


def example_matches(spark, extra=()):
    rows = [
        {
            "match_id": EXAMPLE_ID,
            "year": 2019,
            "slam": "ausopen",
            "match_num": "MS701",
            "player1": "A. Bell",
            "player2": "C. Dorn",
            "winner": None,
            "source_file": "2019-ausopen-matches.csv",
        }
    ]
    rows += list(extra)
    return match_rows(spark, rows)
