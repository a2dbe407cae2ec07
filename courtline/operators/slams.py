"""Grand Slam event tables: match lists, point logs, player ranks and their join.

An event is (tour, season, slam).  All events are processed in one plan: event
identity is data, carried as key columns, never a loop over events.

The large input is the point log.  It meets the match side in one join on
``match_id``.  A match may hold a large share of all points (a re-sent feed),
so that join is written as an inner join plus an anti join for matches with no
points: in an inner join, the points of such a match need not meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions import codes
from courtline.schemas import EVENT_KEY, EVENT_POINT_COLUMNS, EVENT_POINTS, POINT_LOG_SOURCE
from courtline.session import shared_checkpoint_root

# The match side of the point join is broadcast only when it has at most this
# many rows (about 100 bytes each); larger match sides use a shuffle join.
BROADCAST_MATCH_ROWS = 250_000

# A match with more points than this is broadcast even then, so that its points
# are not gathered in one task.
HEAVY_MATCH_POINTS = 100_000


def slam_draw_matches(slam_matches: DataFrame) -> DataFrame:
    """Singles match lists of every event, split into ATP and WTA draws.

    The draw comes from the match number (third piece of ``match_id``):
    'MS' or '1' is the men's draw (atp), 'WS' or '2' the women's (wta); other
    draws are dropped.  Repeated rows are kept.
    """
    num = codes.match_number("match_id")
    return (
        slam_matches.select(
            codes.draw_tour(num).alias("tour"),
            F.col("year").cast("int").alias("season"),
            F.col("slam"),
            F.col("match_id"),
            num.alias("match_num"),
            F.col("player1"),
            F.col("player2"),
            F.col("winner").cast("int").alias("winner"),
            codes.surface_of_slug("slam").alias("surface"),
        )
        .where(F.col("tour").isNotNull())
    )


def slam_point_log(slam_points: DataFrame) -> DataFrame:
    """Cleaned point log: typed game scores and point numbers, event from the file name.

    'AD' scores become 45 and placeholder point numbers ('0X') become 0; any
    other text that is not an integer fails the job.  Not filtered by draw.
    """
    cleaned = {
        "P1Score": codes.score_value("P1Score"),
        "P2Score": codes.score_value("P2Score"),
        "PointNumber": codes.point_number("PointNumber"),
    }
    present = set(slam_points.columns)
    cols = []
    for name, kind in POINT_LOG_SOURCE:
        if name == "source_file":
            continue
        if name in cleaned:
            cols.append(cleaned[name].alias(name))
        elif name in present:
            cols.append(F.col(name))
        else:
            cols.append(F.lit(None).cast(kind).alias(name))
    return slam_points.select(
        *cols,
        codes.season_of_slam_file("source_file").alias("season"),
        codes.slam_of_slam_file("source_file").alias("slam"),
    )


def slam_ranks(tour_matches: DataFrame, *more: Column | str) -> DataFrame:
    """Winner and loser name, age, rank and points from the tour rows of each slam, and the columns in ``more``.

    A tour row belongs to a slam when its lower-cased tournament name is that
    slam's tour name (the French Open is 'Roland Garros' there).  Tour and
    season come from the landed file name.
    """
    slug = F.try_element_at(
        F.create_map(*[F.lit(x) for kv in codes.SLAM_TOURNAMENT_SLUGS.items() for x in kv]),
        F.lower("tourney_name"),
    )
    return (
        tour_matches.select(
            codes.tour_of_tour_file("source_file").alias("tour"),
            codes.season_of_tour_file("source_file").alias("season"),
            slug.alias("slam"),
            "tourney_name",
            "winner_name",
            "winner_age",
            "winner_rank",
            "winner_rank_points",
            "loser_name",
            "loser_age",
            "loser_rank",
            "loser_rank_points",
            *more,
        )
        .where(F.col("slam").isNotNull())
    )


def player_ranks(ranks: DataFrame) -> DataFrame:
    """Distinct player tuples per event with the abbreviated name key.

    Both sides of every slam tour row give a (name, age, rank, rank_points)
    tuple; one row per distinct tuple within an event, nulls equal.
    """
    sides = F.array(
        F.struct(
            F.col("winner_name").alias("name"),
            F.col("winner_age").alias("age"),
            F.col("winner_rank").alias("rank"),
            F.col("winner_rank_points").alias("rank_points"),
        ),
        F.struct(
            F.col("loser_name").alias("name"),
            F.col("loser_age").alias("age"),
            F.col("loser_rank").alias("rank"),
            F.col("loser_rank_points").alias("rank_points"),
        ),
    )
    return (
        ranks.select(*EVENT_KEY, F.inline(sides))
        .distinct()
        .withColumn("join_name", codes.name_key("name"))
    )


def _point_rows_by_event(slam_points: DataFrame) -> DataFrame:
    """Point rows per (season, slam), counted per file before the name is parsed."""
    files = slam_points.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    # Spark moves filters on columns below a count, where they would parse the name of every row, but not below inline.
    return (
        files.select(F.inline(F.array(F.struct("source_file", "n"))))
        .select(
            codes.season_of_slam_file("source_file").alias("season"),
            codes.slam_of_slam_file("source_file").alias("slam"),
            "n",
        )
        .groupBy("season", "slam")
        .agg(F.sum("n").alias("point_rows"))
    )


def complete_events(slam_matches: DataFrame, slam_points: DataFrame, tour_matches: DataFrame) -> DataFrame:
    """Events with a match list, a point log and tour rank rows, with row counts.

    Point rows of either draw count for an event's season and slam.
    """
    matches = slam_draw_matches(slam_matches).groupBy(*EVENT_KEY).agg(F.count(F.lit(1)).alias("match_rows"))
    ranks = slam_ranks(tour_matches).groupBy(*EVENT_KEY).agg(F.count(F.lit(1)).alias("rank_rows"))
    points = _point_rows_by_event(slam_points)
    return (
        matches.join(points, ["season", "slam"], "inner")
        .join(ranks, EVENT_KEY, "inner")
        .select(*EVENT_KEY, "match_rows", "point_rows", "rank_rows")
    )


def restrict(df: DataFrame, tours=None, seasons=None, slams=None) -> DataFrame:
    if tours is not None:
        df = df.where(F.col("tour").isin(list(tours)))
    if seasons is not None:
        df = df.where(F.col("season").isin(list(seasons)))
    if slams is not None:
        df = df.where(F.col("slam").isin(list(slams)))
    return df


def event_matches(
    slam_matches: DataFrame,
    slam_points: DataFrame,
    tour_matches: DataFrame,
    tours=None,
    seasons=None,
    slams=None,
) -> DataFrame:
    """Match rows of complete events with both players' ranks attached.

    Ranks join on event and name key, so a key shared by two player tuples
    repeats the match row once per tuple.
    """
    draw = restrict(slam_draw_matches(slam_matches), tours, seasons, slams)
    ranks = restrict(slam_ranks(tour_matches), tours, seasons, slams)
    complete = complete_events(slam_matches, slam_points, tour_matches)
    complete = restrict(complete, tours, seasons, slams).select(*EVENT_KEY)
    players = player_ranks(ranks)
    p1 = players.select(
        *EVENT_KEY, F.col("join_name").alias("_k1"), "age", "rank", "rank_points"
    )
    p2 = players.select(
        *EVENT_KEY,
        F.col("join_name").alias("_k2"),
        F.col("age").alias("age_p2"),
        F.col("rank").alias("rank_p2"),
        F.col("rank_points").alias("rank_points_p2"),
    )
    return (
        draw.join(complete, EVENT_KEY, "left_semi")
        .withColumns(
            {
                "round": codes.round_of_match_id("match_id"),
                "_k1": codes.name_key("player1"),
                "_k2": codes.name_key("player2"),
            }
        )
        .join(p1, EVENT_KEY + ["_k1"], "left")
        .join(p2, EVENT_KEY + ["_k2"], "left")
        .drop("_k1", "_k2", "match_num")
    )


def points_between(slam_points: DataFrame, first_id: str | None, last_id: str | None) -> DataFrame:
    """The points of the matches from ``first_id`` to ``last_id``.

    Ids begin with season and slam, so this range lets the scan skip the points
    of other events.
    """
    return slam_points.where(F.col("match_id").between(F.lit(first_id), F.lit(last_id)))


def _shuffled_join(points: DataFrame, matches: DataFrame, logged: DataFrame) -> DataFrame:
    """Points with their match rows, shuffled on ``match_id`` except for matches with very many points.

    ``logged`` holds the number of points per match id.  The points of heavy
    matches are dealt evenly to tasks, and the match rows are sent to them all.
    A scan may read all points of such a match in one task, so without dealing
    them, that task would also make all their event rows.
    """
    counted = logged.where(F.col("n") > HEAVY_MATCH_POINTS)
    heavy = F.broadcast(counted.select("match_id"))
    tasks = max(1, -(-(counted.agg(F.sum("n")).first()[0] or 0) // HEAVY_MATCH_POINTS))
    task = (F.monotonically_increasing_id() % tasks).cast("int")
    dealt = points.join(heavy, "match_id", "left_semi").withColumn("_task", task).repartitionById(tasks, F.col("_task")).drop("_task")
    in_place = dealt.join(F.broadcast(matches.join(heavy, "match_id", "left_semi")), "match_id")
    shuffled = points.join(heavy, "match_id", "left_anti").join(matches, "match_id")
    return in_place.unionByName(shuffled)


def event_points(
    slam_matches: DataFrame,
    slam_points: DataFrame,
    tour_matches: DataFrame,
    tours=None,
    seasons=None,
    slams=None,
) -> DataFrame:
    """Point-level event table of every complete event (optionally restricted).

    Each match row of a complete event, with both players' ranks, is repeated
    once per point of that match; a match with no points gives one row with
    null point columns.  Points whose match is not listed are dropped.

    The match side is materialised once (it feeds both branches) and its row
    count decides the join: below ``BROADCAST_MATCH_ROWS`` it is broadcast and
    the point log streams past it without a shuffle; above, both sides are
    shuffled on ``match_id``, except for the points of very heavy matches.
    """
    shared_checkpoint_root(slam_points.sparkSession)
    matches = event_matches(slam_matches, slam_points, tour_matches, tours, seasons, slams).checkpoint(eager=True)
    rows, first_id, last_id = matches.agg(F.count("*"), F.min("match_id"), F.max("match_id")).first()
    slam_points = points_between(slam_points, first_id, last_id)
    points = slam_point_log(slam_points).select("match_id", *[name for name, _ in EVENT_POINT_COLUMNS])
    logged = slam_points.groupBy("match_id").agg(F.count(F.lit(1)).alias("n"))
    if rows <= BROADCAST_MATCH_ROWS:
        with_points = points.join(F.broadcast(matches), "match_id", "inner")
    else:
        logged = logged.checkpoint(eager=True)
        with_points = _shuffled_join(points, matches, logged)
    without_points = matches.join(logged, "match_id", "left_anti").withColumns(
        {name: F.lit(None).cast(kind) for name, kind in EVENT_POINT_COLUMNS}
    )
    order = [name for name, _ in EVENT_POINTS]
    return with_points.select(*order).unionByName(without_points.select(*order))


def name_collisions(tour_matches: DataFrame) -> DataFrame:
    """Name keys that match more than one player tuple within an event."""
    players = player_ranks(slam_ranks(tour_matches))
    return (
        players.where(F.col("join_name").isNotNull())
        .groupBy(*EVENT_KEY, "join_name")
        .agg(
            F.count(F.lit(1)).alias("tuples"),
            F.array_sort(F.collect_set("name")).alias("names"),
        )
        .where(F.col("tuples") >= 2)
    )


def orphan_points(slam_points: DataFrame, slam_matches: DataFrame) -> DataFrame:
    """Point logs whose match id is in no match list (any draw).

    Points and match lists are counted together: Spark would move an anti join
    below the count, and then sort every point row for it.
    """
    listed = slam_matches.where(F.col("match_id").isNotNull()).select("match_id", F.lit(0).alias("points"), F.lit(1).alias("listed"))
    logged = slam_points.select("match_id", F.lit(1).alias("points"), F.lit(0).alias("listed"))
    return (
        logged.unionByName(listed)
        .groupBy("match_id")
        .agg(F.sum("points").alias("point_rows"), F.max("listed").alias("listed"))
        .where(F.col("listed") == 0)
        .drop("listed")
    )


def unlogged_matches(slam_matches: DataFrame, slam_points: DataFrame) -> DataFrame:
    """Listed matches (any draw) that have no point log at all."""
    logged = slam_points.select("match_id").distinct()
    return (
        slam_matches.groupBy("match_id")
        .agg(F.max(F.col("year").cast("int")).alias("season"), F.max("slam").alias("slam"))
        .join(logged, "match_id", "left_anti")
    )
