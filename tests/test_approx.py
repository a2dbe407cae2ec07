"""Approximate reports stay within their stated error bounds (checked against exact pandas values)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from conftest import data_root
from courtline.operators import point_stats, tour_stats
from courtline.sources.tables import TennisTables


def folders():
    return ["sf0.01", "odd"]


@pytest.mark.parametrize("name", folders())
def test_distinct_players_within_five_percent(spark, name):
    folder = data_root() / name
    if not folder.exists():
        pytest.skip(f"no {name} tables")
    tm = pd.read_parquet(folder / "tour_matches.parquet")
    parts = tm.source_file.str.extract(r"^([A-Za-z]+)_matches_([0-9]+)\.csv$")
    tm["tour"], tm["season"] = parts[0].str.lower(), pd.to_numeric(parts[1])
    ids = pd.concat([tm[["tour", "season", "winner_id"]].rename(columns={"winner_id": "id"}),
                     tm[["tour", "season", "loser_id"]].rename(columns={"loser_id": "id"})]).dropna(subset=["id"])
    exact = ids.groupby(["tour", "season"], dropna=False).id.nunique()
    got = tour_stats.approx_distinct_players(TennisTables.load(spark, str(folder)).tour_matches).toPandas()
    assert len(got) == len(exact)
    for row in got.itertuples():
        key = (row.tour, row.season)
        truth = exact[key]
        assert abs(row.estimated_players - truth) <= 0.05 * truth, (key, row.estimated_players, truth)


@pytest.mark.parametrize("name", folders())
def test_speed_quantiles_are_population_values_near_their_rank(spark, name):
    folder = data_root() / name
    if not folder.exists():
        pytest.skip(f"no {name} tables")
    pts = pd.read_parquet(folder / "slam_points.parquet", columns=["source_file", "PointServer", "Speed_MPH", "Speed_KMH"])
    kmh = pts.Speed_KMH.astype("float64")
    mph = pts.Speed_MPH.astype("float64").where(pts.Speed_MPH.notna(), np.trunc(kmh / 1.60934))
    pts = pts.assign(mph=mph, season=pd.to_numeric(pts.source_file.str.split("-").str[0]), slam=pts.source_file.str.split("-").str[1])
    pts = pts[pts.PointServer.isin([1, 2]) & (pts.mph > 0)]
    got = point_stats.approx_serve_speed_quantiles(TennisTables.load(spark, str(folder)).slam_points).toPandas()
    groups = dict(tuple(pts.groupby(["season", "slam"])))
    assert len(got) == len(groups)
    for row in got.itertuples():
        population = np.sort(groups[(row.season, row.slam)].mph.to_numpy())
        n = len(population)
        assert row.serves == n
        for q, value in ((0.5, row.p50_mph), (0.9, row.p90_mph)):
            positions = np.flatnonzero(population == value) + 1
            assert len(positions), (row, q)
            target = math.ceil(q * n)
            assert np.min(np.abs(positions - target)) <= 0.01 * n, (row, q, target)
