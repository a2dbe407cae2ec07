"""Plan checks: no Python in the hot path, no cartesian products, filters reach the scans."""

from __future__ import annotations

import re

import pytest

from courtline.operators import slams
from courtline.plans import catalog
from courtline.sources.tables import TennisTables

CORE = [
    "tour_results",
    "match_ranking_awards",
    "slam_point_log",
    "event_points",
    "conformed_points",
    "serve_win_rates",
    "match_features",
    "select_features",
    "player_serve_stats",
    "match_points_won",
    "level_season_summary",
    "head_to_head",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_and_no_cartesian(spark, sf0001, name):
    text = plan_text(getattr(catalog, name)(spark, sf0001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text, f"{name}: {forbidden}"


def test_tour_results_reads_only_requested_season_files(spark, sf0001):
    text = plan_text(catalog.tour_results(spark, sf0001))
    assert "PushedFilters: [In(source_file" in text or "In(source_file" in text


def test_tour_rows_are_not_shuffled(spark, sf0001):
    text = plan_text(catalog.tour_results(spark, sf0001))
    assert "BroadcastHashJoin" in text


def scanned_columns(df) -> list[set[str]]:
    text = plan_text(df)
    return [set(cols.split(",")) for cols in re.findall(r"FileScan parquet \[([^\]]*)\]", text)]


def test_point_scan_reads_only_needed_columns(spark, sf0001):
    scans = scanned_columns(catalog.serve_win_rates(spark, sf0001))
    cleaned = [{c.split("#")[0] for c in cols} for cols in scans]
    assert cleaned == [{"match_id", "PointWinner", "PointServer", "ServeIndicator", "ServeNumber"}]


def test_tour_report_reads_only_needed_columns(spark, sf0001):
    scans = scanned_columns(catalog.head_to_head(spark, sf0001))
    cleaned = [{c.split("#")[0] for c in cols} for cols in scans]
    assert cleaned == [{"winner_id", "loser_id", "source_file"}]


def test_one_event_reads_only_its_range_of_match_ids(spark, sf001):
    t = TennisTables.load(spark, sf001)
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        text = plan_text(slams.event_points(t.slam_matches, t.slam_points, t.tour_matches, ["atp"], [2019], ["wimbledon"]))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(match_id,2019-wimbledon-" in text and "LessThanOrEqual(match_id,2019-wimbledon-" in text


def test_points_are_counted_without_sorting_or_joining_them(spark, sf0001):
    t = TennisTables.load(spark, sf0001)
    text = slams.orphan_points(t.slam_points, t.slam_matches)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [match_id" in text and "Join" not in text


def test_file_names_are_parsed_once_per_file(spark, sf0001):
    t = TennisTables.load(spark, sf0001)
    complete = slams.complete_events(t.slam_matches, t.slam_points, t.tour_matches)
    lines = complete._jdf.queryExecution().optimizedPlan().toString().splitlines()
    count = next(i for i, line in enumerate(lines) if "Aggregate [source_file" in line)
    scan = next(i for i, line in enumerate(lines) if i > count and "Relation" in line)
    assert "regexp_extract" not in "".join(lines[count:scan])
