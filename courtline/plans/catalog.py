"""Named jobs over a landing folder: each takes (spark, folder) and returns a DataFrame.

These are the runnable entry points of the library.  Each reads the five
source tables from ``folder`` (lazily, with column pruning and filter
pushdown) and applies one job from ``courtline.operators``, ``courtline.ml``
or ``courtline.streaming``.  Jobs that write tables put them in a fresh folder
under the session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.ml import drift, inplay_model, prematch_model, win_model
from courtline.operators import features, history, player_links, point_stats, pressure, quality, rankings, ratings, slams, tour, tour_stats
from courtline.plans import jobs, keyed_table, nightly
from courtline.session import new_work_folder, shared_checkpoint_root
from courtline.sources import csv_landing, event_files
from courtline.sources.tables import TennisTables, read_table, table_path
from courtline.streaming import feed, live


def _tables(spark: SparkSession, folder: str) -> TennisTables:
    return TennisTables.load(spark, folder)


# --- slam events ------------------------------------------------------------


def slam_draw_matches(spark: SparkSession, folder: str) -> DataFrame:
    return slams.slam_draw_matches(_tables(spark, folder).slam_matches)


def slam_point_log(spark: SparkSession, folder: str) -> DataFrame:
    return slams.slam_point_log(_tables(spark, folder).slam_points)


def slam_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return slams.slam_ranks(_tables(spark, folder).tour_matches)


def player_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return slams.player_ranks(slams.slam_ranks(_tables(spark, folder).tour_matches))


def complete_events(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return slams.complete_events(t.slam_matches, t.slam_points, t.tour_matches)


def event_points(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return slams.event_points(t.slam_matches, t.slam_points, t.tour_matches)


def name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return slams.name_collisions(_tables(spark, folder).tour_matches)


def orphan_points(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return slams.orphan_points(t.slam_points, t.slam_matches)


def unlogged_matches(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return slams.unlogged_matches(t.slam_matches, t.slam_points)


# --- features ---------------------------------------------------------------


def serve_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    return features.serve_win_rates(_tables(spark, folder).slam_points)


def winner_error_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return features.winner_error_ratio(_tables(spark, folder).slam_points)


def winner_backfill(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return features.winner_backfill(t.slam_matches, t.match_winners)


def conformed_points(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return features.conformed_points(slams.event_points(t.slam_matches, t.slam_points, t.tour_matches))


def match_features(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return features.match_features(t.slam_matches, t.slam_points, t.tour_matches, t.match_winners)


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return features.select_features(t.slam_matches, t.slam_points, t.tour_matches, t.match_winners)


# --- tour results -----------------------------------------------------------


def tier_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return tour.tier_table_upsert(_tables(spark, folder).event_tiers)


def match_ranking_awards(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return tour.match_ranking_awards(t.tour_matches, t.event_tiers)


def tour_results(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return tour.tour_results(t.tour_matches, t.event_tiers, tour="atp")


def tour_results_flat_tiers(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return tour.tour_results(t.tour_matches, t.event_tiers, tour="atp", flat_tiers=True)


# --- tour reports -----------------------------------------------------------


def tournament_champions(spark: SparkSession, folder: str) -> DataFrame:
    return tour_stats.tournament_champions(_tables(spark, folder).tour_matches)


def upset_rates(spark: SparkSession, folder: str) -> DataFrame:
    return tour_stats.upset_rates(_tables(spark, folder).tour_matches)


def match_endings(spark: SparkSession, folder: str) -> DataFrame:
    return tour_stats.match_endings(_tables(spark, folder).tour_matches)


def level_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return tour_stats.level_season_summary(t.tour_matches, t.event_tiers)


def deepest_round(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return tour_stats.deepest_round(t.tour_matches, t.event_tiers)


def player_season_awards(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return tour_stats.player_season_awards(t.tour_matches, t.event_tiers)


def player_win_loss(spark: SparkSession, folder: str) -> DataFrame:
    return tour_stats.player_win_loss(_tables(spark, folder).tour_matches)


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return tour_stats.head_to_head(_tables(spark, folder).tour_matches)


def player_season_rank(spark: SparkSession, folder: str) -> DataFrame:
    return tour_stats.player_season_rank(_tables(spark, folder).tour_matches)


def player_form_index(spark: SparkSession, folder: str, matches: int = 10) -> DataFrame:
    t = _tables(spark, folder)
    return history.player_form_index(t.tour_matches, t.event_tiers, int(matches))


def prematch_features(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return history.prematch_features(t.tour_matches, t.event_tiers)


def match_player_link(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return player_links.match_player_link(t.slam_matches, t.tour_matches)


def player_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return tour_stats.player_profiles(_tables(spark, folder).tour_matches)


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    return tour_stats.approx_distinct_players(_tables(spark, folder).tour_matches)


# --- point log reports --------------------------------------------------------


def serve_profile(spark: SparkSession, folder: str) -> DataFrame:
    return point_stats.serve_profile(_tables(spark, folder).slam_points)


def break_point_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return point_stats.break_point_conversion(_tables(spark, folder).slam_points)


def match_points_won(spark: SparkSession, folder: str) -> DataFrame:
    return point_stats.match_points_won(_tables(spark, folder).slam_points)


def match_duration(spark: SparkSession, folder: str) -> DataFrame:
    return point_stats.match_duration(_tables(spark, folder).slam_points)


def serve_speed_by_event(spark: SparkSession, folder: str) -> DataFrame:
    return point_stats.serve_speed_by_event(_tables(spark, folder).slam_points)


def serve_speed_trend(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return point_stats.serve_speed_trend(t.slam_points, t.slam_matches)


def approx_serve_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return point_stats.approx_serve_speed_quantiles(_tables(spark, folder).slam_points)


def rally_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return point_stats.rally_length_histogram(_tables(spark, folder).slam_points)


def surface_serve_rates(spark: SparkSession, folder: str) -> DataFrame:
    return point_stats.surface_serve_rates(_tables(spark, folder).slam_points)


def player_serve_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return point_stats.player_serve_stats(t.slam_matches, t.slam_points)


def momentum_runs(spark: SparkSession, folder: str) -> DataFrame:
    return point_stats.momentum_runs(_tables(spark, folder).slam_points)


def heavy_match_ids(spark: SparkSession, folder: str) -> DataFrame:
    return point_stats.heavy_match_ids(_tables(spark, folder).slam_points)


def point_log_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated point table (one row per copy group) and report copies per match."""
    out = new_work_folder(spark, "point_log_dedup")
    point_stats.copy_groups(_tables(spark, folder).slam_points).write.parquet(out)
    return point_stats.copy_report(spark.read.parquet(out))


# --- data quality -------------------------------------------------------------


def point_log_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Tag point rows, write clean and quarantined rows, and count outcomes per file."""
    t = _tables(spark, folder)
    out = new_work_folder(spark, "point_log_validation")
    quality.write_by_outcome(quality.tag_point_rows(t.slam_points, t.slam_matches), out)
    return quality.outcome_counts(spark.read.parquet(out))


def tour_row_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Tag tour rows, write clean and quarantined rows, and count outcomes per file."""
    out = new_work_folder(spark, "tour_row_validation")
    quality.write_by_outcome(quality.tag_tour_rows(_tables(spark, folder).tour_matches), out)
    return quality.outcome_counts(spark.read.parquet(out))


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.label_conflicts(_tables(spark, folder).match_winners)


def source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quality.source_coverage(t.tour_matches, t.slam_matches, t.slam_points)


# --- win model ------------------------------------------------------------------


def _default_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of all four slams, 2011-2025, materialised once in the shared checkpoint folder."""
    shared_checkpoint_root(spark)
    t = _tables(spark, folder)
    return features.select_features(t.slam_matches, t.slam_points, t.tour_matches, t.match_winners).checkpoint(
        eager=True
    )


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return win_model.holdout_split(
        features.select_features(t.slam_matches, t.slam_points, t.tour_matches, t.match_winners)
    )


def win_model_training(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Train the network on the default feature rows, save it with its report, and return every row scored."""
    path = model_path or new_work_folder(spark, "win_model")
    return win_model.train(_default_features(spark, folder), model_path=path).scored


def score_matches(spark: SparkSession, folder: str, model_path: str) -> DataFrame:
    """Score the default feature rows with a model saved before."""
    return win_model.score(model_path, _default_features(spark, folder))


def holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout accuracy of a freshly trained network beside the majority-class share."""
    report = win_model.train(_default_features(spark, folder))
    return win_model.holdout_accuracy(report.scored)


def win_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the network, then load it from its path and score seasons 2022-2025."""
    rows = _default_features(spark, folder)
    path = new_work_folder(spark, "win_model")
    win_model.train(rows, model_path=path)
    later = rows.where(F.col("year").between(2022 - features.SEASON_OFFSET, 2025 - features.SEASON_OFFSET))
    return win_model.score(path, later)


def win_model_logistic(spark: SparkSession, folder: str) -> DataFrame:
    return win_model.train(_default_features(spark, folder), classifier="logistic").scored


def win_model_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    return win_model.cross_validate(_default_features(spark, folder))


def later_season_predictions(spark: SparkSession, folder: str) -> DataFrame:
    out = new_work_folder(spark, "later_season_predictions")
    return jobs.later_season_predictions(_tables(spark, folder), f"{out}/model", f"{out}/predictions")


def prematch_win_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Train on the seasons 2011-2021 of the prematch features, save the model, and score 2022-2025 with it."""
    shared_checkpoint_root(spark)
    path = model_path or new_work_folder(spark, "prematch_model")
    return prematch_model.train_and_score(prematch_features(spark, folder).checkpoint(eager=True), path)


def inplay_win_probability(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Train on the slam points of 2011-2021, save the model, and score every point of 2022-2025 with it."""
    t = _tables(spark, folder)
    path = model_path or new_work_folder(spark, "inplay_model")
    return inplay_model.train_and_score(t.slam_points, t.slam_matches, t.match_winners, path)


# --- written tables ---------------------------------------------------------------


def event_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.event_backfill(_tables(spark, folder), new_work_folder(spark, "event_backfill"))


def nightly_update(spark: SparkSession, folder: str, table_path: str) -> DataFrame:
    """Bring the event and feature tables below ``table_path`` up to date with the folder's sources."""
    return nightly.nightly_update(_tables(spark, folder), table_path)


def compact_events(spark: SparkSession, folder: str, table_path: str) -> DataFrame:
    """Rewrite the small files of the event table at ``table_path``; ``folder`` is not read.

    Returns each event's files and bytes before and after.
    """
    return nightly.event_table(spark, table_path).compact()


def tour_results_export(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.tour_results_export(_tables(spark, folder), new_work_folder(spark, "tour_results"), "atp")


def raw_files_to_features(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """From the raw CSV files in ``folder`` to match features; a run into the same ``path`` replaces its tables."""
    return jobs.raw_files_to_features(spark, folder, path or new_work_folder(spark, "raw_files_to_features"))


def tour_csv_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Here ``folder`` holds raw tour season files."""
    return csv_landing.land_tour_csv(spark, folder)


def slam_csv_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Here ``folder`` holds raw slam point files."""
    return csv_landing.land_point_csv(spark, folder)


def event_parquet_union(spark: SparkSession, folder: str) -> DataFrame:
    """Here ``folder`` holds one Parquet file per event."""
    return event_files.event_parquet_union(spark, folder)


# --- streams ------------------------------------------------------------------------


def _stream_of(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stream of the table's rows, whether it is one file or a folder of files."""
    schema = read_table(spark, folder, name).schema
    # Braces make the path a pattern: a plain one would have to be a folder.
    return live.file_stream(spark, table_path(folder, f"{{{name}}}"), schema, glob="*")


def live_serve_rates_stream(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_folder(spark, "live_serve_rates")
    live.live_serve_rates(_stream_of(spark, folder, "slam_points"), f"{work}/table", f"{work}/checkpoint")
    return live.read_serve_rates(spark, f"{work}/table")


def live_scoreboard_stream(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_folder(spark, "live_scoreboard")
    live.live_scoreboard(_stream_of(spark, folder, "slam_points"), f"{work}/table", f"{work}/checkpoint")
    return keyed_table.read_table(spark, f"{work}/table", ["match_id"]).select(
        "match_id", "rows_seen", "current_set", "p1_points_won", "p2_points_won"
    )


def live_momentum_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Points won per match in windows of ten minutes; messages that came too late go to a table beside the result."""
    work = new_work_folder(spark, "live_momentum")
    messages = _stream_of(spark, folder, "live_points")
    feed.live_momentum(messages, f"{work}/table", f"{work}/checkpoint")
    feed.late_messages(messages, f"{work}/late", f"{work}/late-checkpoint")
    return feed.read_momentum(spark, f"{work}/table")


def play_stretches_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of unbroken play per match; messages that came too late go to a table beside the result."""
    work = new_work_folder(spark, "play_stretches")
    messages = _stream_of(spark, folder, "live_points")
    feed.play_stretches(messages, f"{work}/table", f"{work}/checkpoint")
    feed.late_messages(messages, f"{work}/late", f"{work}/late-checkpoint")
    return feed.read_stretches(spark, f"{work}/table")


def label_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_folder(spark, "label_upserts")
    live.label_upserts(_stream_of(spark, folder, "match_winners"), f"{work}/table", f"{work}/checkpoint")
    return keyed_table.read_table(spark, f"{work}/table", ["match_id"]).select("match_id", "winner", "line_no")


def point_feed_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_folder(spark, "point_feed_dedup")
    points = _stream_of(spark, folder, "slam_points")
    live.dedup_point_feed(points, f"{work}/clean", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/clean").select(*points.columns)


def event_points_stream(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_folder(spark, "event_points_stream")
    live.event_point_appends(
        _stream_of(spark, folder, "slam_points"), _tables(spark, folder), f"{work}/events", f"{work}/checkpoint"
    )
    return jobs.read_event_table(spark, f"{work}/events")


def tour_results_stream(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_folder(spark, "tour_results_stream")
    live.tour_result_appends(
        _stream_of(spark, folder, "tour_matches"), _tables(spark, folder).event_tiers, f"{work}/results", f"{work}/checkpoint"
    )
    return spark.read.parquet(f"{work}/results").select(*tour.TOUR_RESULT_COLUMNS)


def event_refresh(spark: SparkSession, folder: str, table_path: str, tour_name: str, season: int, slam: str) -> DataFrame:
    """Rebuild one event in the written event table at ``table_path``."""
    return jobs.event_refresh(_tables(spark, folder), table_path, tour_name, season, slam)


def label_table_merge(spark: SparkSession, folder: str, table_path: str) -> DataFrame:
    """Merge the folder's label file into the label table at ``table_path``."""
    return jobs.label_table_merge(_tables(spark, folder).match_winners, table_path)


# --- ratings and graphs -------------------------------------------------------------


def elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return ratings.elo_ratings(t.tour_matches, t.event_tiers)


def player_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.player_pagerank(_tables(spark, folder).tour_matches)


def player_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.player_graph_components(_tables(spark, folder).tour_matches)


def bradley_terry_strengths(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.bradley_terry_strengths(_tables(spark, folder).tour_matches)


def tiebreak_records(spark: SparkSession, folder: str) -> DataFrame:
    return tour_stats.tiebreak_records(_tables(spark, folder).tour_matches)


# --- player pages, rankings and drift ------------------------------------------------


def player_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write one page of data per tour player, ordered for lookups, and return them."""
    out = new_work_folder(spark, "player_pages")
    jobs.write_player_pages(tour_stats.player_pages(_tables(spark, folder).tour_matches), out)
    return spark.read.parquet(out)


def weekly_rankings(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return rankings.weekly_rankings(t.tour_matches, t.event_tiers)


def pressure_points(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return pressure.pressure_points(t.slam_points, t.slam_matches)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return drift.feature_drift(features.select_features(t.slam_matches, t.slam_points, t.tour_matches, t.match_winners))
