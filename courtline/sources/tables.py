"""Readers for the landed source tables.

The five tennis tables live as Parquet datasets named after the table in one
folder.  Reads are lazy: Catalyst prunes columns and pushes filters into each
scan, so a job that needs two columns of the point log reads two columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("tour_matches", "slam_matches", "slam_points", "match_winners", "event_tiers")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class TennisTables:
    """The five source tables of one landing folder."""

    tour_matches: DataFrame
    slam_matches: DataFrame
    slam_points: DataFrame
    match_winners: DataFrame
    event_tiers: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TennisTables:
        return cls(**{name: read_table(spark, folder, name) for name in TABLE_NAMES})
