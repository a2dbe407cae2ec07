"""Reports over tour results: champions, upsets, endings, records and profiles.

All are single aggregations keyed by tour, season, tournament or player.  A
row that involves two players is turned into two side rows with ``inline`` on
a two-element array, so both sides are read in one scan; partial aggregation
then combines side rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions import codes
from courtline.operators import tour


def _with_tour_season(tour_matches: DataFrame) -> DataFrame:
    return tour_matches.withColumns(
        {
            "tour": codes.tour_of_tour_file("source_file"),
            "season": codes.season_of_tour_file("source_file"),
        }
    )


def _sides(winner: dict[str, Column], loser: dict[str, Column]) -> Column:
    return F.inline(
        F.array(
            F.struct(*[c.alias(k) for k, c in winner.items()]),
            F.struct(*[c.alias(k) for k, c in loser.items()]),
        )
    )


def tournament_champions(tour_matches: DataFrame) -> DataFrame:
    """Champion and runner-up of each tournament edition, from its final rows."""
    return (
        _with_tour_season(tour_matches.where(F.col("round") == "F"))
        .groupBy(
            "tour",
            "season",
            "tourney_id",
            "tourney_name",
            F.col("winner_name").alias("champion"),
            F.col("loser_name").alias("runner_up"),
        )
        .agg(F.count(F.lit(1)).alias("final_rows"))
    )


def upset_rates(tour_matches: DataFrame) -> DataFrame:
    """Share of matches won by the worse-ranked player, by tour, level and round."""
    ranked = tour_matches.where(
        F.col("winner_rank").isNotNull()
        & F.col("loser_rank").isNotNull()
        & (F.col("winner_rank") != F.col("loser_rank"))
    )
    return (
        _with_tour_season(ranked)
        .groupBy("tour", "tourney_level", "round")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(F.col("winner_rank") > F.col("loser_rank")).alias("upsets"),
        )
        .withColumn("upset_share", (F.col("upsets") / F.col("matches")).cast("double"))
    )


def match_ending(score: Column) -> Column:
    """How a match ended, judged on the trimmed, upper-cased score."""
    s = F.upper(F.trim(score))
    return (
        F.when(score.isNull(), F.lit("missing"))
        .when((s == "W/O") | s.endswith("WALKOVER"), F.lit("walkover"))
        .when(s.endswith("RET"), F.lit("retired"))
        .when(s.endswith("DEF"), F.lit("default"))
        .otherwise(F.lit("complete"))
    )


def match_endings(tour_matches: DataFrame) -> DataFrame:
    """Completed, retired, walkover, default and missing-score counts per tour and season."""
    return (
        _with_tour_season(tour_matches)
        .groupBy("tour", "season", match_ending(F.col("score")).alias("ending"))
        .agg(F.count(F.lit(1)).alias("matches"))
    )


def level_season_summary(tour_matches: DataFrame, event_tiers: DataFrame) -> DataFrame:
    """Matches, sets, awarded points and mean length per tour, season and level."""
    return (
        tour.all_tour_results(tour_matches, event_tiers)
        .groupBy("tour", "season", "tourney_level")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.sum("sets_played").cast("long").alias("total_sets"),
            F.sum(F.col("points_winner") + F.col("points_loser")).cast("long").alias("total_awards"),
            F.avg("minutes").alias("avg_minutes"),
        )
    )


def deepest_round(tour_matches: DataFrame, event_tiers: DataFrame) -> DataFrame:
    """Furthest round each player reached at each edition, and whether they won its final."""
    results = tour.all_tour_results(tour_matches, event_tiers)
    same_name = F.col("winner_name").eqNullSafe(F.col("loser_name"))
    sides = _sides(
        {"player_name": F.col("winner_name"), "is_winner": F.lit(True), "counts": F.lit(1)},
        {"player_name": F.col("loser_name"), "is_winner": F.lit(False), "counts": F.when(same_name, 0).otherwise(1)},
    )
    return (
        results.select("tour", "season", "tourney_id", "round", "round_no", sides)
        .where(F.col("player_name").isNotNull())
        .groupBy("tour", "season", "tourney_id", "player_name")
        .agg(
            F.max("round_no").alias("best_round_no"),
            F.sum("counts").cast("long").alias("matches"),
            F.bool_or(F.col("is_winner") & (F.col("round") == "F")).alias("won_final"),
        )
    )


def player_season_awards(tour_matches: DataFrame, event_tiers: DataFrame) -> DataFrame:
    """Ranking race: matches, wins and ranking points per tour, season and player name."""
    results = tour.all_tour_results(tour_matches, event_tiers)
    sides = _sides(
        {"player_name": F.col("winner_name"), "won": F.lit(1), "points": F.col("points_winner")},
        {"player_name": F.col("loser_name"), "won": F.lit(0), "points": F.col("points_loser")},
    )
    return (
        results.select("tour", "season", sides)
        .where(F.col("player_name").isNotNull())
        .groupBy("tour", "season", "player_name")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.sum("won").cast("long").alias("wins"),
            F.sum("points").cast("long").alias("award_points"),
        )
    )


def player_win_loss(tour_matches: DataFrame) -> DataFrame:
    """Career wins, losses and win share per tour and player id."""
    sides = _sides(
        {"player_id": F.col("winner_id"), "won": F.lit(1)},
        {"player_id": F.col("loser_id"), "won": F.lit(0)},
    )
    return (
        _with_tour_season(tour_matches)
        .select("tour", sides)
        .where(F.col("player_id").isNotNull())
        .groupBy("tour", "player_id")
        .agg(F.sum("won").cast("long").alias("wins"), F.sum(1 - F.col("won")).cast("long").alias("losses"))
        .withColumn("win_share", (F.col("wins") / (F.col("wins") + F.col("losses"))).cast("double"))
    )


def head_to_head(tour_matches: DataFrame) -> DataFrame:
    """Meetings and wins for every pair of players who met on tour (smaller id first)."""
    met = tour_matches.where(
        F.col("winner_id").isNotNull() & F.col("loser_id").isNotNull() & (F.col("winner_id") != F.col("loser_id"))
    )
    return (
        _with_tour_season(met)
        .select(
            "tour",
            F.least("winner_id", "loser_id").alias("player_a"),
            F.greatest("winner_id", "loser_id").alias("player_b"),
            "winner_id",
        )
        .groupBy("tour", "player_a", "player_b")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(F.col("winner_id") == F.col("player_a")).alias("a_wins"),
            F.count_if(F.col("winner_id") == F.col("player_b")).alias("b_wins"),
        )
    )


def player_season_rank(tour_matches: DataFrame) -> DataFrame:
    """Latest and best printed ranking of each player within each tour season."""
    digits = F.replace(F.col("tourney_date"), F.lit("-"), F.lit(""))
    date = F.when(codes.tourney_date_is_valid("tourney_date"), F.try_to_date(digits, "yyyyMMdd"))
    sides = _sides(
        {"player_id": F.col("winner_id"), "rank": F.col("winner_rank")},
        {"player_id": F.col("loser_id"), "rank": F.col("loser_rank")},
    )
    pairs = (
        _with_tour_season(tour_matches)
        .select("tour", "season", date.alias("date"), sides)
        .where(F.col("player_id").isNotNull() & F.col("rank").isNotNull() & F.col("date").isNotNull())
    )
    return (
        pairs.groupBy("tour", "season", "player_id")
        .agg(
            F.max(F.struct("date", (-F.col("rank")).alias("neg_rank"))).alias("_latest"),
            F.min("rank").alias("best_rank"),
            F.count(F.lit(1)).alias("ranked_matches"),
        )
        .select(
            "tour",
            "season",
            "player_id",
            F.col("_latest.date").alias("latest_date"),
            (-F.col("_latest.neg_rank")).alias("rank_at_latest"),
            "best_rank",
            "ranked_matches",
        )
    )


def player_profiles(tour_matches: DataFrame) -> DataFrame:
    """Per tour player id: names used, first and last season, and matches played."""
    same_id = F.col("winner_id") == F.col("loser_id")
    sides = _sides(
        {"player_id": F.col("winner_id"), "name": F.col("winner_name"), "counts": F.lit(1)},
        {"player_id": F.col("loser_id"), "name": F.col("loser_name"), "counts": F.when(same_id, 0).otherwise(1)},
    )
    return (
        _with_tour_season(tour_matches)
        .select("tour", "season", sides)
        .where(F.col("player_id").isNotNull())
        .groupBy("tour", "player_id")
        .agg(
            F.array_sort(F.collect_set("name")).alias("names"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            F.sum("counts").cast("long").alias("matches"),
        )
    )


def player_pages(tour_matches: DataFrame, most_rivals: int = 10) -> DataFrame:
    """One row per tour player with all that a page about them shows.

    These are the names used, every season's record and best rank, the titles
    won, and the opponents met most often.  Repeated rows count once; a match of
    an id against itself is one match without an opponent.
    """
    # Two hashes of all columns tell the rows apart, so that only a few columns are shuffled.
    keys = [codes.row_hash(tour_matches.columns, seed).alias(f"key_{seed}") for seed in (0, 1)]
    people = [f"{side}_{column}" for side in ("winner", "loser") for column in ("id", "name", "rank")]
    rows = _with_tour_season(tour_matches).select(*keys, "tour", "season", "tourney_id", "tourney_name", "round", *people).distinct()
    same_id = F.col("winner_id").eqNullSafe(F.col("loser_id"))

    def side(own: str, other: str) -> dict[str, Column]:
        return {
            "player_id": F.col(f"{own}_id"),
            "opponent_id": F.col(f"{other}_id"),
            "name": F.col(f"{own}_name"),
            "rank": F.col(f"{own}_rank"),
            "won": F.lit(int(own == "winner")),
            "counts": F.when(same_id, int(own == "winner")).otherwise(1),
        }

    title = F.when((F.col("round") == "F") & (F.col("won") == 1), F.struct("season", "tourney_id", "tourney_name"))
    entries = rows.select(
        "tour", "season", "tourney_id", "tourney_name", "round", _sides(side("winner", "loser"), side("loser", "winner"))
    ).where("player_id IS NOT NULL")
    record = [F.sum("counts").cast("long").alias("matches"), F.sum("won").cast("long").alias("wins")]

    seasons = entries.groupBy("tour", "player_id", "season").agg(
        *record, F.min("rank").alias("best_rank"), F.collect_set("name").alias("names"), F.collect_set(title).alias("titles")
    )
    pages = seasons.groupBy("tour", "player_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("names"),
        F.array_sort(F.collect_list(F.struct("season", "matches", "wins", "best_rank"))).alias("seasons"),
        F.array_sort(F.flatten(F.collect_list("titles"))).alias("titles"),
    )
    most_met = Window.partitionBy("tour", "player_id").orderBy(F.desc("matches"), "opponent_id")
    rivals = (
        entries.where("opponent_id <> player_id")
        .groupBy("tour", "player_id", "opponent_id")
        .agg(*record)
        .withColumn("place", F.row_number().over(most_met))
        .where(F.col("place") <= most_rivals)
        .groupBy("tour", "player_id")
        .agg(F.array_sort(F.collect_list(F.struct("place", "opponent_id", "matches", "wins"))).alias("placed"))
        .select("tour", "player_id", F.transform("placed", lambda r: r.dropFields("place")).alias("rivals"))
    )
    none = F.array().cast("array<struct<opponent_id:bigint,matches:bigint,wins:bigint>>")
    return pages.join(rivals, ["tour", "player_id"], "left").withColumn("rivals", F.coalesce("rivals", none))


def approx_distinct_players(tour_matches: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct player ids per tour and season (HyperLogLog++, ~1% error)."""
    sides = _sides({"player_id": F.col("winner_id")}, {"player_id": F.col("loser_id")})
    return (
        _with_tour_season(tour_matches)
        .select("tour", "season", sides)
        .where(F.col("player_id").isNotNull())
        .groupBy("tour", "season")
        .agg(F.approx_count_distinct("player_id", relative_sd).cast("double").alias("estimated_players"))
    )


_TIEBREAK_SET = r"^([0-9]+)-([0-9]+)\([0-9]+\)$"


def tiebreak_records(tour_matches: DataFrame) -> DataFrame:
    """Tiebreak sets played and won per tour and player id, parsed from tour scores.

    A score piece such as '7-6(4)' is a tiebreak set; scores are written from
    the match winner's side, so the winner took the tiebreak when the first
    game count is the larger.  Repeated rows count each time; a null id
    credits nobody on that side.
    """
    sets = _with_tour_season(tour_matches).select(
        "tour", "winner_id", "loser_id", F.explode(F.split(F.col("score"), " ", -1)).alias("piece")
    )
    tiebreaks = sets.where(F.col("piece").rlike(_TIEBREAK_SET)).select(
        "tour",
        "winner_id",
        "loser_id",
        (
            F.regexp_extract("piece", _TIEBREAK_SET, 1).cast("long")
            > F.regexp_extract("piece", _TIEBREAK_SET, 2).cast("long")
        ).alias("winner_took"),
    )
    sides = _sides(
        {"player_id": F.col("winner_id"), "won": F.col("winner_took").cast("int")},
        {"player_id": F.col("loser_id"), "won": (~F.col("winner_took")).cast("int")},
    )
    return (
        tiebreaks.select("tour", sides)
        .where(F.col("player_id").isNotNull())
        .groupBy("tour", "player_id")
        .agg(F.count(F.lit(1)).alias("tiebreaks_played"), F.sum("won").cast("long").alias("tiebreaks_won"))
        .withColumn("tiebreak_win_share", (F.col("tiebreaks_won") / F.col("tiebreaks_played")).cast("double"))
    )
