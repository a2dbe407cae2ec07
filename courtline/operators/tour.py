"""Tour results: consolidate seasons into one enriched match table.

Each tour row gets its tournament level code, round number, tournament tier,
the ranking points earned by winner and loser, and the number of sets played.
Rows are never shuffled: the tier lookup is a join against a table of one row
per tournament name (small; adaptive execution broadcasts it after measuring
it), and the award table is a literal map evaluated inside the projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions import codes

# Override entries that take precedence over the tier file: event name -> tier points.
TIER_OVERRIDES = {
    "London Olympics": 0,
    "Rio Olympics": 0,
    "Tokyo Olympics": 0,
    "Paris Olympics": 0,
    "ATP Next Gen Finals": 0,
    "Us Open": 2000,
    "Cagliari": 250,
    "Marbella": 250,
}

# Ranking points per match, by tournament tier, for rounds 1..7 as (winner, loser).
# Tier 1500 awards only rounds 5, 6 and 7.  A pair not listed awards 0 / 0.
AWARDS = {
    2000: {1: (45, 10), 2: (45, 35), 3: (90, 45), 4: (180, 90), 5: (360, 180), 6: (480, 360), 7: (800, 480)},
    1500: {5: (200, 0), 6: (400, 0), 7: (500, 400)},
    1000: {1: (0, 0), 2: (45, 10), 3: (45, 35), 4: (90, 45), 5: (180, 90), 6: (240, 180), 7: (400, 240)},
    500: {1: (0, 0), 2: (20, 0), 3: (25, 20), 4: (45, 25), 5: (90, 45), 6: (120, 90), 7: (200, 120)},
    250: {1: (0, 0), 2: (5, 0), 3: (15, 5), 4: (25, 15), 5: (45, 25), 6: (60, 45), 7: (100, 60)},
}

TOUR_RESULT_DROPPED = ["winner_entry", "winner_seed", "loser_entry", "loser_seed", "source_file"]

TOUR_RESULT_COLUMNS = [
    "tourney_id", "tourney_name", "surface", "draw_size", "tourney_level", "tourney_date", "match_num",
    "winner_id", "winner_name", "winner_hand", "winner_age", "loser_id", "loser_name", "loser_hand",
    "loser_age", "score", "best_of", "round", "minutes", "winner_rank", "winner_rank_points",
    "loser_rank", "loser_rank_points", "tour", "season", "round_no", "tour_points", "points_winner",
    "points_loser", "sets_played",
]


def check_tour(tour: str) -> str:
    """Normalise a tour name ('ATP', 'wta', ...) or raise for an unknown one."""
    if not isinstance(tour, str) or tour.lower() not in codes.TOURS:
        raise ValueError(f"unknown tour {tour!r}: choose 'atp' or 'wta'")
    return tour.lower()


def override_table(spark, overrides: dict[str, int] | None = None) -> DataFrame:
    """The override entries as a small table built on the JVM (its size is known to the planner)."""
    overrides = TIER_OVERRIDES if overrides is None else overrides
    rows = [F.struct(F.lit(event).alias("event"), F.lit(points).cast("long").alias("points")) for event, points in overrides.items()]
    return spark.range(1).select(F.inline(F.array(*rows)))


def tier_table_upsert(event_tiers: DataFrame, overrides: dict[str, int] | None = None) -> DataFrame:
    """Effective tier lookup: the tier file with the override entries upserted.

    Names compare exactly (case, spaces and accents matter).  An override name
    in the file replaces that row's points; one not in the file is added.
    """
    extra = override_table(event_tiers.sparkSession, overrides)
    base = event_tiers.select("event", F.col("points").cast("long").alias("points")).groupBy("event").agg(
        F.max("points").alias("points")
    )
    return base.join(extra.select("event"), "event", "left_anti").unionByName(extra)


def flat_tier_table(event_tiers: DataFrame, overrides: dict[str, int] | None = None) -> DataFrame:
    """Legacy tier lookup: every listed name carries the points of the file's last row.

    Kept so results can be compared with tables consolidated under that
    lookup.  The override entries then apply as usual.
    """
    positioned = event_tiers.select(
        "event",
        F.col("points").cast("long").alias("points"),
        F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("_pos"),
    )
    # One scalar: the points on the file's last row.
    last_points = positioned.agg(F.max_by("points", "_pos")).first()[0]
    flat = positioned.select("event").distinct().withColumn("points", F.lit(last_points).cast("long"))
    extra = override_table(event_tiers.sparkSession, overrides)
    return flat.join(extra.select("event"), "event", "left_anti").unionByName(extra)


def _award_lookup(tier: Column, round_no: Column, side: int) -> Column:
    pairs = []
    for points, rounds in AWARDS.items():
        for rnd, awarded in rounds.items():
            pairs += [F.lit(points * 10 + rnd), F.lit(awarded[side])]
    key = tier.cast("long") * 10 + round_no.cast("long")
    found = F.try_element_at(F.create_map(*pairs), key)
    valid = (tier > 0) & (round_no > 0) & (round_no <= 7)
    return F.when(valid, F.coalesce(found, F.lit(0))).otherwise(F.lit(0)).cast("long")


def with_awards(tour_rows: DataFrame, tiers: DataFrame) -> DataFrame:
    """Attach tour_points, round_no, points_winner and points_loser to tour rows."""
    lookup = tiers.select(F.col("event").alias("_event"), F.col("points").alias("_tier"))
    joined = tour_rows.join(lookup, F.col("tourney_name") == F.col("_event"), "left")
    tier = F.coalesce(F.col("_tier"), F.lit(0)).cast("long")
    rnd = codes.round_number("round").cast("int")
    return (
        joined.withColumns({"tour_points": tier, "round_no": rnd})
        .withColumns(
            {
                "points_winner": _award_lookup(F.col("tour_points"), F.col("round_no"), 0),
                "points_loser": _award_lookup(F.col("tour_points"), F.col("round_no"), 1),
            }
        )
        .drop("_event", "_tier")
    )


def match_ranking_awards(tour_matches: DataFrame, event_tiers: DataFrame) -> DataFrame:
    """Per tour row: tier, round number and ranking points for winner and loser."""
    rows = tour_matches.select("source_file", "tourney_name", "round")
    return with_awards(rows, tier_table_upsert(event_tiers)).select(
        "source_file", "tourney_name", "round", "tour_points", "round_no", "points_winner", "points_loser"
    )


def _season_files(tour: str, start_season: int, end_season: int) -> list[str]:
    return [f"{tour}_matches_{season}.csv" for season in range(start_season, end_season)]


def enrich_tour_rows(tour_rows: DataFrame, tiers: DataFrame) -> DataFrame:
    """Codes, parsed date, tier, awards and sets played for raw tour rows."""
    enriched = with_awards(
        tour_rows.withColumns(
            {
                "tour": codes.tour_of_tour_file("source_file"),
                "season": codes.season_of_tour_file("source_file"),
            }
        ),
        tiers,
    )
    return enriched.withColumns(
        {
            "tourney_level": codes.level_code("tourney_level").cast("int"),
            "tourney_date": codes.tourney_timestamp("tourney_date"),
            "sets_played": codes.sets_played("score"),
        }
    ).select(*TOUR_RESULT_COLUMNS)


def tour_results(
    tour_matches: DataFrame,
    event_tiers: DataFrame,
    tour: str = "atp",
    start_season: int = 1968,
    end_season: int | None = None,
    flat_tiers: bool = False,
) -> DataFrame:
    """One enriched row per tour row of ``tour`` for seasons start..end (end exclusive).

    Tour and season come from the landed file name.  Only the files of the
    requested seasons are read: the file names are listed up front and the
    filter on them reaches the Parquet scan.  ``flat_tiers`` selects the
    legacy tier lookup (see ``flat_tier_table``).
    """
    tour = check_tour(tour)
    if end_season is None:
        end_season = dt.date.today().year + 1
    files = _season_files(tour, start_season, end_season)
    rows = tour_matches.where(F.col("source_file").isin(files) if files else F.lit(False))
    tiers = flat_tier_table(event_tiers) if flat_tiers else tier_table_upsert(event_tiers)
    return enrich_tour_rows(rows, tiers)


def all_tour_results(tour_matches: DataFrame, event_tiers: DataFrame) -> DataFrame:
    """Enriched rows of both tours and every season whose file name is well formed."""
    rows = tour_matches.where(codes.tour_of_tour_file("source_file").isin(list(codes.TOURS)))
    return enrich_tour_rows(rows, tier_table_upsert(event_tiers))
