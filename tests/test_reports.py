"""Hand-built cases for reports whose rules are easy to get subtly wrong."""

from __future__ import annotations

from pyspark.sql import functions as F

from courtline.operators import point_stats, quality
from tables import point_rows, tour_rows


def test_momentum_runs_follow_point_order(spark):
    # Invented points, listed out of order, with a repeated row and a placeholder.
    winners = {1: 1, 2: 1, 3: 2, 4: 1, 5: 1, 6: 1, 7: 2, 8: 2}
    rows = [{"match_id": "m1", "PointNumber": str(n), "PointWinner": w, "PointServer": 1, "P1Score": "0",
             "P2Score": "0", "source_file": "2019-ausopen-points.csv"} for n, w in sorted(winners.items(), reverse=True)]
    rows.append(dict(rows[0]))
    rows.append({**rows[0], "PointNumber": "0X", "PointWinner": 0})
    # A second match where two different rows share a point number: no defined order.
    rows += [{"match_id": "m2", "PointNumber": "1", "PointWinner": 1, "PointServer": 1, "P1Score": "0", "P2Score": "0",
              "source_file": "2019-ausopen-points.csv"},
             {"match_id": "m2", "PointNumber": "1", "PointWinner": 2, "PointServer": 2, "P1Score": "0", "P2Score": "0",
              "source_file": "2019-ausopen-points.csv"}]
    got = {r.match_id: (r.points, r.p1_longest_run, r.p2_longest_run)
           for r in point_stats.momentum_runs(point_rows(spark, rows)).collect()}
    assert got == {"m1": (8, 3, 2), "m2": (2, None, None)}


def test_tour_validation_writes_clean_and_quarantine(spark, tmp_path):
    # Invented tour rows: one valid, one with an impossible date, one from a badly named file.
    rows = tour_rows(spark, [
        {"tourney_id": "a", "tourney_name": "Doha", "round": "F", "tourney_date": "2019-01-07",
         "winner_name": "x", "loser_name": "y", "tourney_level": "A", "source_file": "atp_matches_2019.csv"},
        {"tourney_id": "b", "tourney_name": "Doha", "round": "F", "tourney_date": "20190231",
         "winner_name": "x", "loser_name": "y", "tourney_level": "A", "source_file": "atp_matches_2019.csv"},
        {"tourney_id": "c", "tourney_name": "Doha", "round": "F", "tourney_date": "20190107",
         "winner_name": "x", "loser_name": "y", "tourney_level": "A", "source_file": "ATP_matches_2019.csv"},
    ])
    path = str(tmp_path / "validated")
    quality.write_by_outcome(quality.tag_tour_rows(rows), path)
    assert [r.tourney_id for r in quality.clean_rows(spark, path).collect()] == ["a"]
    held = {r.tourney_id: r.outcome for r in quality.quarantined_rows(spark, path).collect()}
    assert held == {"b": "bad_date", "c": "bad_file"}
    counts = quality.outcome_counts(spark.read.parquet(path))
    assert counts.agg(F.sum("row_count")).first()[0] == 3


def test_serve_speed_trend_counts_repeats_once_and_joins_name_forms(spark):
    # Made-up matches: the same player under two forms of the name, at two events.
    matches = spark.createDataFrame(
        [("2019-usopen-1101", 2019, "usopen", "Ana  Bell", "Cy Dorn", 1), ("2019-wimbledon-1101", 2019, "wimbledon", None, "A. Bell ", 1)],
        "match_id string, year int, slam string, player1 string, player2 string, winner int",
    )
    points = spark.createDataFrame(
        [
            ("2019-usopen-1101", 1, 1, 100, "1"),
            ("2019-usopen-1101", 1, 1, 100, "1"),
            ("2019-usopen-1101", 2, 1, 120, "2"),
            ("2019-usopen-1101", 1, 2, 50, "3"),
            ("2019-wimbledon-1101", 2, 1, 110, "1"),
            ("2019-wimbledon-1101", 1, 1, 90, "2"),
            ("2019-wimbledon-1101", 1, 1, 0, "3"),
        ],
        "match_id string, PointServer int, ServeNumber int, Speed_MPH long, PointNumber string",
    ).withColumns({"ServeIndicator": F.lit(None).cast("int"), "Speed_KMH": F.lit(None).cast("long"), "source_file": F.lit("f")})
    got = {tuple(r) for r in point_stats.serve_speed_trend(points, matches).collect()}
    assert got == {("atp", "A Bell", 2019, 2, 105.0, 105.0), ("atp", "C Dorn", 2019, 1, 120.0, 110.0)}
