"""What was known of tour players at a point in time: form, surface record and earlier meetings.

A player's matches are ordered by date and round.  Everything here is a running
sum over that order, in windows that end before the match itself, so nothing
leaks from a result into the figures of its own or an earlier match.  Windows run
per player or per pair of players, which bounds them by a career.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions import codes
from courtline.operators import tour

FORM_DAYS = 365
ENTRY = ["tour", "player_id", "tourney_date", "round_no", "tourney_id", "match_num", "opponent_id", "won", "award"]
PREMATCH = [
    ("tour", "string"),
    ("season", "int"),
    ("tourney_id", "string"),
    ("tourney_date", "timestamp_ntz"),
    ("round_no", "int"),
    ("match_num", "int"),
    ("surface", "string"),
    ("player_a", "bigint"),
    ("player_b", "bigint"),
    ("a_rank_points", "bigint"),
    ("b_rank_points", "bigint"),
    ("a_form", "double"),
    ("b_form", "double"),
    ("a_surface_share", "double"),
    ("b_surface_share", "double"),
    ("meetings", "bigint"),
    ("a_meetings_won", "bigint"),
    ("a_won", "boolean"),
]


def player_form_index(tour_matches: DataFrame, event_tiers: DataFrame, matches: int = 10) -> DataFrame:
    """After each match of each tour player: share won and ranking points gained over the last ``matches`` matches.

    ``match_no`` counts a player's matches from 1.  Repeated rows count once, rows
    without a date not at all.
    """
    if matches < 1:
        raise ValueError(f"matches must be at least 1, not {matches}")
    rows = tour.all_tour_results(tour_matches, event_tiers).where("tourney_date IS NOT NULL")
    sides = [
        F.struct(
            F.col(f"{own}_id").alias("player_id"),
            F.col(f"{other}_id").alias("opponent_id"),
            F.lit(own == "winner").alias("won"),
            F.col(f"points_{own}").alias("award"),
        )
        for own, other in (("winner", "loser"), ("loser", "winner"))
    ]
    match = ["tour", "tourney_date", "round_no", "tourney_id", "match_num"]
    entries = rows.select(*match, F.inline(F.array(*sides))).where("player_id IS NOT NULL").select(*ENTRY).distinct()
    career = Window.partitionBy("tour", "player_id").orderBy(*[F.col(c).asc_nulls_first() for c in ENTRY[2:]])
    last = career.rowsBetween(1 - matches, 0)
    return entries.select(
        "tour",
        "player_id",
        F.row_number().over(career).cast("long").alias("match_no"),
        *ENTRY[2:],
        F.count(F.lit(1)).over(last).alias("window_matches"),
        F.avg(F.col("won").cast("int")).over(last).alias("win_share"),
        F.sum("award").over(last).alias("points_gained"),
    )


def _share(won: Column, played: Column) -> Column:
    return F.try_divide(won, played).cast("double")


def prematch_features(tour_matches: DataFrame, event_tiers: DataFrame) -> DataFrame:
    """One row per tour match with what was known of both players before it.

    ``player_a`` has the smaller id.  Form is the share won of a player's matches
    in the 365 days before, the surface share that of all earlier matches on the
    match's surface; both are null without such matches.  Rows that repeat count
    once; rows without a date or with fewer than two players are left out.
    """
    rows = tour.all_tour_results(tour_matches, event_tiers).distinct()
    a_won = F.col("winner_id") < F.col("loser_id")

    def of(side: str, column: str) -> Column:
        return F.when(a_won == (side == "a"), F.col(f"winner_{column}")).otherwise(F.col(f"loser_{column}"))

    day = F.datediff(F.to_date("tourney_date"), F.lit("1970-01-01").cast("date"))
    # Two hashes of all columns tell the rows apart, without sending them whole through every window.
    keys = [codes.row_hash(rows.columns, seed) for seed in (0, 1)]
    matches = rows.where("tourney_date IS NOT NULL AND winner_id <> loser_id").select(
        F.struct(*keys).alias("row_key"),
        *[name for name, _ in PREMATCH[:7]],
        *[of(side, "id").alias(f"player_{side}") for side in "ab"],
        *[of(side, "rank_points").alias(f"{side}_rank_points") for side in "ab"],
        a_won.alias("a_won"),
        day.alias("day"),
        # Rounds are 0 to 7, so this number orders matches by date and round.
        (8 * day + F.col("round_no")).alias("moment"),
    )

    def before(*group: str) -> Window:
        return Window.partitionBy("tour", *group).orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)

    pair = before("player_a", "player_b")
    matches = matches.withColumns(
        {
            "meetings": F.count(F.lit(1)).over(pair),
            "a_meetings_won": F.coalesce(F.sum(F.col("a_won").cast("long")).over(pair), F.lit(0)),
        }
    )

    sides = [F.struct(F.lit(s).alias("side"), F.col(f"player_{s}").alias("player"), (F.col("a_won") == (s == "a")).cast("long").alias("won")) for s in "ab"]
    careers = matches.select("*", F.inline(F.array(*sides)))
    # Matches of the last 365 days are all earlier ones but those that are older than that.
    older = Window.partitionBy("tour", "player").orderBy("day").rangeBetween(Window.unboundedPreceding, -FORM_DAYS - 1)
    earlier, on_surface = before("player"), before("player", "surface")
    won, one = F.coalesce("won", F.lit(0)), F.lit(1)
    careers = careers.withColumns(
        {
            "form": _share(
                F.coalesce(F.sum(won).over(earlier), F.lit(0)) - F.coalesce(F.sum(won).over(older), F.lit(0)),
                F.count(one).over(earlier) - F.count(one).over(older),
            ),
            "surface_share": F.when(F.col("surface").isNotNull(), _share(F.sum(won).over(on_surface), F.count(one).over(on_surface))),
        }
    )
    known = careers.groupBy("row_key").agg(
        F.first(F.struct(*[c for c in matches.columns if c != "row_key"])).alias("match"),
        *[F.max(F.when(F.col("side") == s, F.col(c))).alias(f"{s}_{c}") for s in "ab" for c in ("form", "surface_share")],
    )
    return known.select("match.*", "a_form", "b_form", "a_surface_share", "b_surface_share").select(*[name for name, _ in PREMATCH])
