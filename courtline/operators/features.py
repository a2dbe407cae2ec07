"""Per-match model features, labels and the conformed point table.

The twelve features of a match are means and ratios over its event-table rows
(one per point, repeated once per match-side row when name keys collide).  The
plan never builds that point-level join: the point log is first reduced to
per-match counts (partial aggregation, so a match holding a large share of
the log costs no more than any other), and only those counts meet the
per-match rank rows.  Ratios are unchanged by the fan-out, means over the
match-side rows equal means over their repeated point rows, and the one
quantity the fan-out does change (a winner count over a zero error count) is
scaled explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions import codes
from courtline.operators import slams
from courtline.schemas import CONFORMED_POINTS, FEATURES, MATCH_FEATURES

SEASON_OFFSET = 2011  # feature 'year' is the season minus this
MAX_AGE = 50.0  # ages are divided by this
MAX_RANK_POINTS = 18000.0  # ranking points are divided by this

_SERVES = ((1, "first"), (2, "secnd"))
_SIDES = (1, 2)


def serve_count_aggs() -> list[Column]:
    """Per side and serve: points served and points won by the server."""
    serve = codes.serve_value("ServeIndicator", "ServeNumber")
    out = []
    for p in _SIDES:
        for s, name in _SERVES:
            served = (F.col("PointServer") == p) & (serve == s)
            out.append(F.count_if(served).alias(f"_p{p}_{name}_served"))
            out.append(F.count_if(served & (F.col("PointWinner") == p)).alias(f"_p{p}_{name}_won"))
    return out


def _error_sum_aggs() -> list[Column]:
    """Per side: summed winners and unforced errors (0 when no value is present)."""
    out = []
    for p in _SIDES:
        out.append(F.coalesce(F.sum(f"P{p}Winner"), F.lit(0)).cast("long").alias(f"_w{p}"))
        out.append(F.coalesce(F.sum(f"P{p}UnfErr"), F.lit(0)).cast("long").alias(f"_e{p}"))
    return out


def serve_rate_columns() -> list[Column]:
    return [
        F.try_divide(F.col(f"_p{p}_{name}_won"), F.col(f"_p{p}_{name}_served")).cast("double").alias(f"p{p}_{name}_won")
        for p in _SIDES
        for _, name in _SERVES
    ]


def _win_err(p: int, fan_out: Column | None = None) -> Column:
    w, e = F.col(f"_w{p}"), F.col(f"_e{p}")
    if fan_out is not None:
        w, e = w * fan_out, e * fan_out
    return (w / F.when(e == 0, F.lit(1)).otherwise(e)).cast("double").alias(f"p{p}_win_err")


def match_point_counts(points: DataFrame) -> DataFrame:
    """Per match id: serve and outcome counts and summed winners and errors."""
    return points.groupBy("match_id").agg(*serve_count_aggs(), *_error_sum_aggs())


def serve_win_rates(slam_points: DataFrame) -> DataFrame:
    """Per match: share of first- and second-serve points each player won on serve.

    A rate with no qualifying serve points is null.  Every point row counts,
    repeats included.
    """
    return match_point_counts(slam_points).select("match_id", *serve_rate_columns()).orderBy("match_id")


def winner_error_ratio(slam_points: DataFrame) -> DataFrame:
    """Per match: each player's winners divided by unforced errors (1 when none)."""
    return match_point_counts(slam_points).select("match_id", _win_err(1), _win_err(2))


def latest_labels(match_winners: DataFrame) -> DataFrame:
    """The label file reduced to its last line per match id (largest line_no)."""
    return match_winners.groupBy("match_id").agg(F.max_by("winner", "line_no").alias("winner"))


def winner_backfill(slam_matches: DataFrame, match_winners: DataFrame) -> DataFrame:
    """Winner of each listed singles match, from the match list or the label file.

    The match list wins when it names a winner.  Otherwise the label file is
    read under the numeric form of the id ('MS' -> '1', 'WS' -> '2'); its
    0 (player 2 won) becomes 2.  ``source`` says where the value came from.
    """
    listed = slams.slam_draw_matches(slam_matches).groupBy("match_id").agg(F.max("winner").alias("_listed"))
    labels = latest_labels(match_winners).select(
        F.col("match_id").alias("_key"), codes.label_side("winner").cast("int").alias("_label")
    )
    return (
        listed.withColumn("_key", codes.label_lookup_key("match_id"))
        .join(labels, "_key", "left")
        .select(
            "match_id",
            F.coalesce("_listed", "_label").cast("int").alias("winner"),
            F.when(F.col("_listed").isNotNull(), F.lit("match_list"))
            .when(F.col("_label").isNotNull(), F.lit("label_file"))
            .alias("source"),
        )
    )


def conformed_points(event_points: DataFrame) -> DataFrame:
    """Event rows at one fixed schema, with serve speed and rally length merged.

    ``serve_mph`` is the mph reading, or the km/h reading converted and
    truncated; ``rally_count`` is whichever rally column is filled.  A value
    that cannot take its type fails the job.
    """
    derived = event_points.withColumns(
        {
            "serve_mph": codes.serve_mph("Speed_MPH", "Speed_KMH"),
            "rally_count": F.coalesce(F.col("Rally").cast("int"), F.col("RallyCount").cast("int")),
        }
    )
    return derived.select(*[F.col(name).cast(kind).alias(name) for name, kind in CONFORMED_POINTS])


def _features_from_parts(match_side: DataFrame, point_counts: DataFrame, winners: DataFrame) -> DataFrame:
    per_match = match_side.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("_fan_out"),
        (F.avg("season").cast("long") - SEASON_OFFSET).alias("year"),
        F.avg(codes.surface_code("surface")).cast("int").alias("surface"),
        (F.avg("age") / MAX_AGE).alias("p1_age"),
        (F.avg("age_p2") / MAX_AGE).alias("p2_age"),
        (F.avg("rank_points") / MAX_RANK_POINTS).alias("p1_rank_points"),
        (F.avg("rank_points_p2") / MAX_RANK_POINTS).alias("p2_rank_points"),
    )
    joined = per_match.join(point_counts, "match_id", "inner").join(winners, "match_id", "left")
    fan_out = F.col("_fan_out")
    out = joined.select(
        "match_id",
        F.col("winner").cast("int").alias("winner"),
        "year",
        "surface",
        "p1_age",
        "p2_age",
        "p1_rank_points",
        "p2_rank_points",
        *serve_rate_columns(),
        _win_err(1, fan_out),
        _win_err(2, fan_out),
    )
    return (
        out.select(*[F.col(name).cast(kind).alias(name) for name, kind in MATCH_FEATURES])
        .dropna(subset=FEATURES)
        .orderBy("match_id")
    )


def match_features(
    slam_matches: DataFrame,
    slam_points: DataFrame,
    tour_matches: DataFrame,
    match_winners: DataFrame | None,
    tours=None,
    seasons=None,
    slams_=None,
) -> DataFrame:
    """One row of twelve model features per logged match of the complete events.

    ``winner`` is the match list's winner, else the label file's (see
    ``winner_backfill``); without a label file it stays null.  Rows with a
    null feature are dropped; a null winner stays.  Of the point log, only the
    range of the chosen events' match ids is read.  Note that six features
    are measured during the match itself, so the model built on them explains
    finished matches rather than forecasting unplayed ones.
    """
    match_side = slams.event_matches(slam_matches, slam_points, tour_matches, tours, seasons, slams_)
    logged = slam_points
    if (tours, seasons, slams_) != (None, None, None):
        listed = slams.restrict(slams.slam_draw_matches(slam_matches), tours, seasons, slams_)
        logged = slams.points_between(slam_points, *listed.agg(F.min("match_id"), F.max("match_id")).first())
    counts = match_point_counts(logged)
    if match_winners is None:
        winners = match_side.groupBy("match_id").agg(F.max("winner").alias("winner"))
    else:
        winners = winner_backfill(slam_matches, match_winners).select("match_id", "winner")
    return _features_from_parts(match_side.drop("winner"), counts, winners)


def select_features(
    slam_matches: DataFrame,
    slam_points: DataFrame,
    tour_matches: DataFrame,
    match_winners: DataFrame | None,
    start_season: int = 2011,
    end_season: int = 2025,
    slugs=codes.SLAM_SLUGS,
    tours=None,
) -> DataFrame:
    """Feature rows of seasons ``start_season``..``end_season`` (inclusive) and chosen slams.

    The season range is applied to the match lists before aggregating, and a
    match is kept when its id contains any slug (case-sensitive).
    """
    seasons = range(start_season, end_season + 1)
    features = match_features(slam_matches, slam_points, tour_matches, match_winners, tours, seasons)
    contains_any = F.lit(False)
    for slug in slugs:
        contains_any = contains_any | F.col("match_id").contains(slug)
    return features.where(contains_any).orderBy("match_id")
