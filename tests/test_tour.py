"""Tier lookups, ranking awards and tour consolidation on hand-built rows."""

from __future__ import annotations

import pytest

from courtline.operators import tour
from tables import tour_rows

# The short tier table, in file order.
TIERS = [
    ("Australian Open", 2000),
    ("Roland Garros", 2000),
    ("Wimbledon", 2000),
    ("US Open", 2000),
    ("Tour Finals", 1500),
    ("Rome Masters", 1000),
    ("Rio de Janeiro", 500),
    ("Rio De Janeiro", 250),
    ("Doha", 250),
]

# (tournament, round) -> (tier, winner points, loser points), default lookup and flat lookup.
CASES = [
    ("Wimbledon", "F", (2000, 800, 480), (250, 100, 60)),
    ("Us Open", "F", (2000, 800, 480), (2000, 800, 480)),
    ("Tour Finals", "RR", (1500, 200, 0), (250, 45, 25)),
    ("Tour Finals", "R16", (1500, 0, 0), (250, 25, 15)),
    ("Rio de Janeiro", "SF", (500, 120, 90), (250, 60, 45)),
    ("Doha", "BR", (250, 0, 0), (250, 0, 0)),
    ("Rio Olympics", "F", (0, 0, 0), (0, 0, 0)),
    ("Nowhere Cup", "F", (0, 0, 0), (0, 0, 0)),
]


@pytest.fixture(scope="module")
def tiers(spark, scratch):
    path = str(scratch / "tiers")
    spark.createDataFrame(TIERS, "event string, points bigint").coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def rows(spark):
    return tour_rows(
        spark,
        [
            {"tourney_name": name, "round": rnd, "tourney_date": "2019-01-0%d" % (i + 1), "score": "6-4 6-4",
             "source_file": "atp_matches_2019.csv", "winner_name": "P%d" % i, "loser_name": "Q%d" % i,
             "tourney_id": "t%d" % i, "tourney_level": "A"}
            for i, (name, rnd, _, _) in enumerate(CASES)
        ],
    )


def test_awards_default(spark, rows, tiers):
    got = {(r.tourney_name, r.round): (r.tour_points, r.points_winner, r.points_loser)
           for r in tour.tour_results(rows, tiers, "ATP").collect()}
    assert got == {(n, r): d for n, r, d, _ in CASES}


def test_awards_flat(spark, rows, tiers):
    got = {(r.tourney_name, r.round): (r.tour_points, r.points_winner, r.points_loser)
           for r in tour.tour_results(rows, tiers, "atp", flat_tiers=True).collect()}
    assert got == {(n, r): f for n, r, _, f in CASES}


def test_upsert_keeps_case_distinct_names(spark, tiers):
    table = {r.event: r.points for r in tour.tier_table_upsert(tiers).collect()}
    assert table["Rio de Janeiro"] == 500 and table["Rio De Janeiro"] == 250
    assert table["Us Open"] == 2000 and table["US Open"] == 2000 and table["Cagliari"] == 250
    assert len(table) == len(TIERS) + len(tour.TIER_OVERRIDES)


def test_champion_path_earns_the_tier():
    # A champion wins one match in each of rounds 1..7, so the winner awards
    # add up to the tier; in a 1500 event the round-robin round 5 counts three times.
    for tier in (2000, 1000, 500, 250):
        assert sum(w for w, _ in tour.AWARDS[tier].values()) == tier
    finals = tour.AWARDS[1500]
    assert 3 * finals[5][0] + finals[6][0] + finals[7][0] == 1500


def test_unknown_tour_is_rejected_before_reading(spark, rows, tiers):
    with pytest.raises(ValueError):
        tour.tour_results(rows, tiers, "itf")


def test_season_range_end_is_exclusive(spark, rows, tiers):
    assert tour.tour_results(rows, tiers, "atp", 2011, 2019).count() == 0
    assert tour.tour_results(rows, tiers, "atp", 2019, 2020).count() == len(CASES)


def test_level_codes_and_dates(spark, rows, tiers):
    first = tour.tour_results(rows, tiers, "atp").where("tourney_id = 't0'").first()
    assert first.tourney_level == 1 and first.tour == "atp" and first.season == 2019
    assert first.tourney_date.isoformat() == "2019-01-01T00:00:00" and first.sets_played == 2


def test_unparseable_date_fails(spark, tiers):
    bad = tour_rows(spark, [{"tourney_name": "Doha", "round": "F", "tourney_date": "2019-13-45",
                             "source_file": "atp_matches_2019.csv"}])
    with pytest.raises(Exception):
        tour.tour_results(bad, tiers, "atp").collect()
