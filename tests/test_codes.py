"""Hand-worked cases for the column expressions (codes, parsers and keys)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtline.functions import codes


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def evaluate(spark, values, expr, kind="string"):
    return [r[0] for r in one_column(spark, values, kind).select(expr(F.col("v"))).collect()]


def test_tourney_timestamp(spark):
    got = evaluate(spark, ["20190114", "2019-01-14", None], codes.tourney_timestamp)
    assert got == [dt.datetime(2019, 1, 14), dt.datetime(2019, 1, 14), None]


def test_tourney_timestamp_rejects_bad_text(spark):
    with pytest.raises(Exception):
        evaluate(spark, ["2019x114"], codes.tourney_timestamp)


def test_level_and_round_codes(spark):
    assert evaluate(spark, ["G", "A", "D", None], codes.level_code) == [4, 1, 0, 0]
    assert evaluate(spark, ["R128", "RR", "F", "BR", None], codes.round_number) == [1, 5, 7, 0, 0]


def test_sets_played(spark):
    scores = ["6-4 7-6(3)", "6-4 2-1 RET", "W/O", "Walkover", "6-4 ret", "6-4 DEF", "6-4 6-3 ", None]
    assert evaluate(spark, scores, codes.sets_played) == [2, 2, 0, 0, 2, 2, 3, 0]


def test_slam_slug_and_surface(spark):
    assert evaluate(spark, ["Australian Open", "French Open", "US Open"], codes.slam_slug) == [
        "ausopen",
        "frenchopen",
        "usopen",
    ]
    assert evaluate(spark, ["frenchopen", "wimbledon", "usopen"], codes.surface_of_slug) == ["clay", "grass", "hard"]


def test_match_id_pieces(spark):
    ids = ["2019-ausopen-MS701", "2015-wimbledon-2101"]
    assert evaluate(spark, ids, codes.match_number) == ["MS701", "2101"]
    assert evaluate(spark, ids, codes.round_of_match_id) == [7, 1]
    assert evaluate(spark, ["MS701", "1101", "WS101", "2101", "3101", "MD101"], codes.draw_tour) == [
        "atp",
        "atp",
        "wta",
        "wta",
        None,
        None,
    ]
    assert evaluate(spark, ["2019-ausopen"], codes.match_number) == [None]


def test_scores_and_point_numbers(spark):
    assert evaluate(spark, ["AD", "40", None], codes.score_value) == [45, 40, None]
    assert evaluate(spark, ["0X", "0", "10"], codes.point_number) == [0, 0, 10]
    with pytest.raises(Exception):
        evaluate(spark, ["4O"], codes.score_value)


def test_name_key(spark):
    names = ["Ana Bell", "A. Bell", "Jo-Ann de la Rue", "Mono", None, "", " Bell", "Ana  Bell", "Élise Dorn"]
    assert evaluate(spark, names, codes.name_key) == [
        "A Bell",
        "A Bell",
        "J de la Rue",
        "M",
        None,
        "",
        " Bell",
        "A  Bell",
        "É Dorn",
    ]


def test_serve_speed_and_alternatives(spark):
    df = spark.createDataFrame([(120, 200), (None, 180), (0, 200), (None, None)], "mph bigint, kmh bigint")
    assert [r[0] for r in df.select(codes.serve_mph("mph", "kmh")).collect()] == [120, 111, 0, None]
    df = spark.createDataFrame([(None, 2), (0, 1), (3, 9)], "a int, b int")
    assert [r[0] for r in df.select(codes.serve_value("a", "b")).collect()] == [2, 0, 3]


def test_surface_code(spark):
    assert evaluate(spark, ["clay", "hard", "grass", None], codes.surface_code) == [-1, 0, 1, None]
    with pytest.raises(Exception):
        evaluate(spark, ["carpet"], codes.surface_code)


def test_label_key_and_side(spark):
    assert evaluate(spark, ["2019-ausopen-MS701", "2019-ausopen-WS101", "2015-usopen-1101"], codes.label_lookup_key) == [
        "2019-ausopen-1701",
        "2019-ausopen-2101",
        "2015-usopen-1101",
    ]
    assert evaluate(spark, [0, 1], codes.label_side, "int") == [2, 1]


def test_file_names(spark):
    files = ["wta_matches_2019.csv", "ATP_matches_2011.csv", "junk.csv"]
    assert evaluate(spark, files, codes.tour_of_tour_file) == ["wta", "atp", None]
    assert evaluate(spark, files, codes.season_of_tour_file) == [2019, 2011, None]
    assert evaluate(spark, ["2019-ausopen-points.csv"], codes.season_of_slam_file) == [2019]
    assert evaluate(spark, ["2019-ausopen-points.csv"], codes.slam_of_slam_file) == ["ausopen"]


def test_holdout_bucket_matches_md5(spark):
    import hashlib

    ids = ["2019-ausopen-MS701", "2015-wimbledon-2101", ""]
    expected = [int(hashlib.md5(f"0:{m}".encode()).hexdigest()[:8], 16) for m in ids]
    assert evaluate(spark, ids, codes.holdout_bucket) == expected
