"""Player 1's chance of winning a slam match before each of its points, from the play so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions import codes
from courtline.ml import logistic
from courtline.operators import features, slams
from courtline.session import shared_checkpoint_root

RECENT = 12  # points that count as recent play

# All leads are player 1's, from earlier points; only the server is that of the point itself.
INPUTS = {
    "sets": "sets",
    "games": "games",
    "game_points": "game_points",
    "points": "points / sqrt(before + 10)",
    "recent": f"recent / {RECENT}",
    "serves": "CASE server WHEN 1 THEN 1 WHEN 2 THEN -1 ELSE 0 END",
    # A lead is worth more the later it is.
    "late_sets": "sets * (set_no - 1)",
    "late_games": "games * (set_no - 1)",
    "won_sets": "sets * abs(sets)",
    "won_games": "games * abs(games)",
}


def play_so_far(slam_points: DataFrame, slam_matches: DataFrame) -> DataFrame:
    """One row per point of the listed singles matches, with player 1's leads before it.

    Repeated rows count once.  Placeholders and points without a number above 0
    are left out, and so are matches in which two different rows share a number.
    Only earlier points of the match, and the point's own number, set, game and
    server enter a row.
    """
    season = slams.slam_draw_matches(slam_matches).groupBy("match_id").agg(F.max("season").alias("season"))
    number = F.when(F.col("PointNumber").rlike("^[0-9]+$"), F.expr("try_cast(PointNumber AS int)"))
    # Two hashes of the whole row tell different rows apart; so only the columns in use are shuffled.
    points = slam_points.select(
        "match_id",
        number.alias("point_no"),
        F.coalesce("SetNo", F.lit(1)).alias("set_no"),
        F.coalesce("GameNo", F.lit(0)).alias("game_no"),
        F.col("PointServer").alias("server"),
        *[
            F.when(F.col(name) == 1, 1).when(F.col(name) == 2, -1).otherwise(0).alias(alias)
            for name, alias in (("PointWinner", "point"), ("GameWinner", "game"), ("SetWinner", "set"))
        ],
        *[codes.row_hash(slam_points.columns, seed).alias(f"hash{seed}") for seed in (0, 1)],
    )
    points = points.where("point_no > 0 AND point <> 0").distinct().join(season, "match_id")

    match = Window.partitionBy("match_id").orderBy("point_no")
    same = (F.lag("point_no").over(match) == F.col("point_no")).cast("int")
    points = points.withColumn("same_no", same).withColumn("same_no", F.max("same_no").over(Window.partitionBy("match_id")))
    earlier = match.rowsBetween(Window.unboundedPreceding, -1)
    in_set = Window.partitionBy("match_id", "set_no").orderBy("point_no").rowsBetween(Window.unboundedPreceding, -1)
    in_game = Window.partitionBy("match_id", "set_no", "game_no").orderBy("point_no").rowsBetween(Window.unboundedPreceding, -1)

    def lead(column: str, window: Window):
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    return points.where("coalesce(same_no, 0) = 0").select(
        "match_id",
        "season",
        "point_no",
        "set_no",
        "server",
        F.count(F.lit(1)).over(earlier).alias("before"),
        lead("set", earlier).alias("sets"),
        lead("point", earlier).alias("points"),
        lead("point", match.rowsBetween(-RECENT, -1)).alias("recent"),
        lead("game", in_set).alias("games"),
        lead("point", in_game).alias("game_points"),
    )


def train_and_score(
    slam_points: DataFrame,
    slam_matches: DataFrame,
    match_winners: DataFrame,
    model_path: str,
    train: tuple[int, int] = (2011, 2021),
    later: tuple[int, int] = (2022, 2025),
) -> DataFrame:
    """Trains on all points of the seasons ``train`` with a known winner, and scores every point of ``later`` with the saved model."""
    shared_checkpoint_root(slam_points.sparkSession)
    winners = features.winner_backfill(slam_matches, match_winners).select("match_id", "winner")
    played = play_so_far(slam_points, slam_matches).join(winners, "match_id", "left").checkpoint(eager=True)
    labelled = played.where(F.col("season").between(*train)).withColumn("p1_won", F.col("winner") == 1)
    logistic.fit_and_save(labelled, "p1_won", INPUTS, model_path)
    scored = logistic.score(model_path, played.where(F.col("season").between(*later)), "P1_win")
    return scored.select("match_id", "point_no", "winner", "P1_win")
