"""Writing jobs: reruns, partition replacement, merges and validation outputs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from courtline.operators import point_stats, quality, tour
from courtline.sources.tables import TennisTables


def files_under(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            full = os.path.join(root, n)
            st = os.stat(full)
            out[full] = (st.st_size, st.st_mtime_ns)
    return out


def test_point_validation_writes_clean_and_quarantine(spark, sf0001, tmp_path):
    t = TennisTables.load(spark, sf0001)
    path = str(tmp_path / "validated")
    quality.write_by_outcome(quality.tag_point_rows(t.slam_points, t.slam_matches), path)
    counts = quality.outcome_counts(spark.read.parquet(path))
    assert counts.agg(F.sum("row_count")).first()[0] == t.slam_points.count()
    clean = quality.clean_rows(spark, path)
    assert clean.count() == clean.distinct().count()
    held = quality.quarantined_rows(spark, path)
    assert held.count() + clean.count() == t.slam_points.count()
    valid_distinct = t.slam_points.join(t.slam_matches.select("match_id").distinct(), "match_id", "left_semi").distinct()
    assert clean.count() <= valid_distinct.count()


def test_repeated_points_are_found_without_sorting_the_log(spark, sf0001):
    rows = quality._row_identity(TennisTables.load(spark, sf0001).slam_points).withColumn("key", F.xxhash64("match_id", "PointNumber"))
    found = quality.first_copies(rows, ["key"])
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
    expected = rows.groupBy("key").agg(F.min("_row"), F.count("*").alias("n")).where("n > 1").drop("n")
    assert sorted(found.collect()) == sorted(expected.collect())


def test_dedup_report_laws(spark, sf0001):
    points = TennisTables.load(spark, sf0001).slam_points
    report = point_stats.copy_report(point_stats.copy_groups(points)).collect()
    assert sum(r.rows for r in report) == points.count()
    assert all(r.distinct_rows <= r.rows and ((r.rows == r.distinct_rows) == (r.max_copies == 1)) for r in report)
