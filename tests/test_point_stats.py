"""Point log reports shuffle no more of the log than they need."""

from __future__ import annotations

import pytest

from courtline.operators import point_stats
from tables import example_points


@pytest.mark.parametrize(
    "report",
    [
        point_stats.momentum_runs,
        point_stats.match_points_won,
    ],
)
def test_copies_are_found_without_shuffling_whole_rows(spark, report):
    points = example_points(spark)
    found = report(points.union(points))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "ElapsedTime" in line]
    assert found.first() == report(points).first()


def test_copy_groups_shuffles_only_rows_that_have_copies(spark, monkeypatch):
    points = example_points(spark)
    twice = points.union(points.limit(1)).localCheckpoint()
    found = point_stats.copy_groups(twice)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan
    monkeypatch.setattr(point_stats, "BROADCAST_GROUPS", 0)
    everything_shuffled = point_stats.copy_groups(twice)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, everything_shuffled.collect()))
    assert found.agg({"copies": "sum"}).first()[0] == twice.count()
    assert found.where("copies > 1").count() == 1
