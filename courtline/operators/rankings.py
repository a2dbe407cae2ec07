"""Ranking lists for every week, from the ranking points that players won in the year before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions import codes
from courtline.operators import tour


def weekly_rankings(tour_matches: DataFrame, event_tiers: DataFrame, weeks: int = 52) -> DataFrame:
    """Each tour's ranking for every Monday: the points won in the ``weeks`` weeks before it.

    Players with equal points share a rank; players without points have none.
    Repeated result rows count once, rows without a date not at all.

    An award changes a player's total twice, when it comes and when it expires.
    Between two changes the total stays the same, so the work follows the length
    of the lists, not the number of awards in each.
    """
    if weeks < 1:
        raise ValueError(f"weeks must be at least 1, not {weeks}")
    results = tour.all_tour_results(tour_matches, event_tiers).where("tourney_date IS NOT NULL")
    monday = F.next_day(F.to_date("tourney_date"), "Mon").alias("week")
    last = results.groupBy("tour").agg(F.max(monday).alias("last_week"))

    # Two hashes of all columns tell the rows apart, so that only a few columns are shuffled.
    keys = [codes.row_hash(results.columns, seed).alias(f"key_{seed}") for seed in (0, 1)]
    awards = ["winner_id", "points_winner", "loser_id", "points_loser"]
    distinct = results.select(*keys, "tour", monday, *awards).distinct()
    sides = [F.struct(F.col(f"{s}_id").alias("player_id"), F.col(f"points_{s}").alias("award")) for s in ("winner", "loser")]
    won = (
        distinct.select("tour", "week", F.inline(F.array(*sides)))
        .where("player_id IS NOT NULL AND award > 0")
        .groupBy("tour", "player_id", "week")
        .agg(F.sum("award").alias("award"))
    )
    comes = F.struct("week", F.col("award").alias("change"))
    expires = F.struct(F.date_add("week", 7 * weeks).alias("week"), (-F.col("award")).alias("change"))
    changes = (
        won.select("tour", "player_id", F.inline(F.array(comes, expires)))
        .groupBy("tour", "player_id", "week")
        .agg(F.sum("change").alias("change"))
    )
    career = Window.partitionBy("tour", "player_id").orderBy("week")
    totals = changes.select(
        "tour", "player_id", "week", F.sum("change").over(career).alias("points"), F.lead("week").over(career).alias("next_week")
    ).where("points > 0")
    until = F.least(F.date_sub("next_week", 7), F.col("last_week"))
    lists = (
        totals.join(last, "tour")
        .where("week <= last_week")
        .select("tour", F.explode(F.sequence("week", until, F.expr("interval 7 days"))).alias("week"), "player_id", "points")
    )
    by_points = Window.partitionBy("tour", "week").orderBy(F.desc("points"))
    return lists.withColumn("player_rank", F.rank().over(by_points).cast("long"))
