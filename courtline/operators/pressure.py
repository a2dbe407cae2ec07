"""Who wins the points that matter: every point weighed by how much it swings its game."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions import codes
from courtline.operators import slams

GAME = ["match_id", "SetNo", "GameNo"]


def game_scores(slam_points: DataFrame) -> DataFrame:
    """Points of complete games by match, server, score before the point and outcome.

    ``own`` and ``other`` are the points that server and returner had won before;
    past deuce, only the lead counts.  A game is left out if its server changes,
    if two different rows have the same number, or if its last point has no game
    winner.  Repeated rows count once.
    """
    keys = [codes.row_hash(slam_points.columns, seed).alias(f"key_{seed}") for seed in (0, 1)]
    number = F.when(F.col("PointNumber").rlike("^[0-9]+$"), F.col("PointNumber").try_cast("long"))
    points = (
        slam_points.where(F.col("PointServer").isin(1, 2) & F.col("PointWinner").isin(1, 2))
        .select(*keys, *GAME, number.alias("number"), "PointServer", "PointWinner", "GameWinner")
        .where("number > 0 AND match_id IS NOT NULL AND SetNo IS NOT NULL AND GameNo IS NOT NULL")
        .distinct()
    )
    in_order = Window.partitionBy(*GAME).orderBy("number")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    won = F.col("PointWinner") == F.col("PointServer")
    points = points.withColumns(
        {
            "won": won,
            "own": F.count_if(won).over(before),
            "other": F.count_if(~won).over(before),
            "repeated": F.coalesce(F.lag("number").over(in_order) == F.col("number"), F.lit(False)),
            "game_winner": F.last("GameWinner").over(whole),
            "one_server": F.min("PointServer").over(whole) == F.max("PointServer").over(whole),
        }
    )
    points = points.withColumn("unclear", F.max("repeated").over(whole))
    past_deuce = F.greatest(F.least("own", "other") - 3, F.lit(0))
    return (
        points.where(F.col("one_server") & ~F.col("unclear") & F.col("game_winner").isin(1, 2))
        .groupBy(
            "match_id",
            "PointServer",
            (F.col("own") - past_deuce).alias("own"),
            (F.col("other") - past_deuce).alias("other"),
            "won",
            (F.col("game_winner") == F.col("PointServer")).alias("game_won"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )


def pressure_points(slam_points: DataFrame, slam_matches: DataFrame) -> DataFrame:
    """Per player, serving and returning: the share of points won, plain and weighed by importance.

    A score's weight is how much more often servers win the game after winning
    the point at that score than after losing it, over all matches.  Players are
    told apart by tour and abbreviated name.
    """
    matches = slams.slam_draw_matches(slam_matches).dropDuplicates(["match_id"]).select("match_id", "tour", "player1", "player2")
    scores = game_scores(slam_points).join(matches, "match_id")

    def games_won_after(won: bool):
        after = F.when(F.col("won") == won, F.col("n"))
        return F.try_divide(F.sum(F.when(F.col("game_won"), after).otherwise(0)), F.sum(after))

    # ``greatest`` skips a missing share, so such a score weighs 0.
    weight = F.greatest(games_won_after(True) - games_won_after(False), F.lit(0.0))
    weights = scores.groupBy("own", "other").agg(weight.alias("weight"))

    def side(serving: bool):
        first = (F.col("PointServer") == 1) == serving
        name = F.when(first, F.col("player1")).otherwise(F.col("player2"))
        return F.struct(
            codes.name_key(F.regexp_replace(F.trim(name), " +", " ")).alias("player_key"),
            F.lit(serving).alias("serving"),
            F.when(F.col("won") == serving, F.col("n")).otherwise(0).alias("n_won"),
        )

    return (
        scores.join(weights, ["own", "other"])
        .select("tour", "n", "weight", F.inline(F.array(side(True), side(False))))
        .where("player_key IS NOT NULL")
        .groupBy("tour", "player_key", "serving")
        .agg(
            F.sum("n").alias("points"),
            (F.sum("n_won") / F.sum("n")).alias("win_share"),
            F.try_divide(F.sum(F.col("n_won") * F.col("weight")), F.sum(F.col("n") * F.col("weight"))).alias("pressure_share"),
        )
    )
