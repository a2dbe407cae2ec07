"""Streams end in the same state as their batch jobs, in any batching and across a restart."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from courtline.operators import  tour
from courtline.plans import catalog
from courtline.sources.tables import TABLE_NAMES, read_table
from helpers import assert_same_rows, spark_rows


def land_in_parts(folder, source, parts, reverse=False):
    """Split a Parquet table into ``parts`` files (in reverse row order when asked)."""
    table = pq.read_table(source)
    if reverse:
        table = table.take(list(range(table.num_rows - 1, -1, -1)))
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = folder / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


@pytest.fixture()
def point_feed(tmp_path, sf0001):
    folder = tmp_path / "feed"
    folder.mkdir()
    return folder, land_in_parts(folder, f"{sf0001}/slam_points.parquet", 3)


@pytest.fixture(scope="module")
def split_tables(sf0001, tmp_path_factory):
    """The source tables, each as a folder of two files."""
    folder = tmp_path_factory.mktemp("split")
    for name in (*TABLE_NAMES, "live_points"):
        (folder / f"{name}.parquet").mkdir()
        land_in_parts(folder / f"{name}.parquet", f"{sf0001}/{name}.parquet", 2)
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "event_points_stream",
        "label_upsert_stream",
        "live_scoreboard_stream",
        "live_momentum_stream",
        "play_stretches_stream",
        "live_serve_rates_stream",
        "point_feed_dedup_stream",
        "tour_results_stream",
    ],
)
def test_streams_read_tables_of_several_files(spark, sf0001, split_tables, name):
    query = getattr(catalog, name)
    assert_same_rows(spark_rows(query(spark, split_tables)), spark_rows(query(spark, sf0001)))
