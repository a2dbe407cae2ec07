"""Declared column lists and types of the tables the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_KEY = ["tour", "season", "slam"]

# Raw point log columns, in landed order, with their types.
POINT_LOG_SOURCE = [
    ("match_id", "string"),
    ("ElapsedTime", "string"),
    ("SetNo", "bigint"),
    ("P1GamesWon", "int"),
    ("P2GamesWon", "int"),
    ("SetWinner", "int"),
    ("GameNo", "int"),
    ("GameWinner", "int"),
    ("PointNumber", "string"),
    ("PointWinner", "int"),
    ("PointServer", "int"),
    ("Speed_KMH", "bigint"),
    ("Rally", "int"),
    ("P1Score", "string"),
    ("P2Score", "string"),
    ("P1PointsWon", "bigint"),
    ("P2PointsWon", "bigint"),
    ("P1Ace", "int"),
    ("P2Ace", "int"),
    ("P1Winner", "int"),
    ("P2Winner", "int"),
    ("P1DoubleFault", "int"),
    ("P2DoubleFault", "int"),
    ("P1UnfErr", "int"),
    ("P2UnfErr", "int"),
    ("P1DistanceRun", "double"),
    ("P2DistanceRun", "double"),
    ("ServeIndicator", "int"),
    ("ServeNumber", "int"),
    ("Speed_MPH", "bigint"),
    ("RallyCount", "int"),
    ("P1NetPoint", "int"),
    ("P2NetPoint", "int"),
    ("P1NetPointWon", "int"),
    ("P2NetPointWon", "int"),
    ("P1BreakPoint", "int"),
    ("P2BreakPoint", "int"),
    ("P1BreakPointWon", "int"),
    ("P2BreakPointWon", "int"),
    ("ServeWidth", "string"),
    ("ServeDepth", "string"),
    ("ReturnDepth", "string"),
    ("source_file", "string"),
]

# Raw tour result columns, in landed order, with their types.
TOUR_SOURCE = [
    ("tourney_id", "string"),
    ("tourney_name", "string"),
    ("surface", "string"),
    ("draw_size", "int"),
    ("tourney_level", "string"),
    ("tourney_date", "string"),
    ("match_num", "int"),
    ("winner_id", "bigint"),
    ("winner_seed", "string"),
    ("winner_entry", "string"),
    ("winner_name", "string"),
    ("winner_hand", "string"),
    ("winner_age", "double"),
    ("loser_id", "bigint"),
    ("loser_seed", "string"),
    ("loser_entry", "string"),
    ("loser_name", "string"),
    ("loser_hand", "string"),
    ("loser_age", "double"),
    ("score", "string"),
    ("best_of", "int"),
    ("round", "string"),
    ("minutes", "int"),
    ("winner_rank", "bigint"),
    ("winner_rank_points", "bigint"),
    ("loser_rank", "bigint"),
    ("loser_rank_points", "bigint"),
    ("source_file", "string"),
]

# Slam match lists, tournament tiers and labels, in landed order, with their types.
SLAM_MATCH_SOURCE = [
    ("match_id", "string"),
    ("year", "int"),
    ("slam", "string"),
    ("match_num", "string"),
    ("player1", "string"),
    ("player2", "string"),
    ("status", "string"),
    ("winner", "int"),
    ("court_name", "string"),
    ("source_file", "string"),
]
TIER_SOURCE = [("event", "string"), ("points", "bigint")]
LABEL_SOURCE = [("match_id", "string"), ("winner", "int")]

# Point columns carried into the event table, with their cleaned types.
EVENT_POINT_COLUMNS = [
    ("ElapsedTime", "string"),
    ("SetNo", "bigint"),
    ("P1GamesWon", "int"),
    ("P2GamesWon", "int"),
    ("SetWinner", "int"),
    ("GameNo", "int"),
    ("GameWinner", "int"),
    ("PointNumber", "int"),
    ("PointWinner", "int"),
    ("PointServer", "int"),
    ("Speed_MPH", "bigint"),
    ("Speed_KMH", "bigint"),
    ("Rally", "int"),
    ("RallyCount", "int"),
    ("ServeIndicator", "int"),
    ("ServeNumber", "int"),
    ("P1DistanceRun", "double"),
    ("P2DistanceRun", "double"),
    ("P1Score", "int"),
    ("P2Score", "int"),
    ("P1PointsWon", "bigint"),
    ("P2PointsWon", "bigint"),
    ("P1Ace", "int"),
    ("P2Ace", "int"),
    ("P1Winner", "int"),
    ("P2Winner", "int"),
    ("P1DoubleFault", "int"),
    ("P2DoubleFault", "int"),
    ("P1UnfErr", "int"),
    ("P2UnfErr", "int"),
]

# Event table: one slam match with both players' ranks and one of its points.
EVENT_MATCH_COLUMNS = [
    ("match_id", "string"),
    ("surface", "string"),
    ("player1", "string"),
    ("player2", "string"),
    ("winner", "int"),
    ("round", "int"),
    ("age", "double"),
    ("rank", "bigint"),
    ("rank_points", "bigint"),
    ("age_p2", "double"),
    ("rank_p2", "bigint"),
    ("rank_points_p2", "bigint"),
]
EVENT_KEY_COLUMNS = [("tour", "string"), ("season", "int"), ("slam", "string")]
EVENT_POINTS = EVENT_MATCH_COLUMNS + EVENT_POINT_COLUMNS + EVENT_KEY_COLUMNS

# Conformed point table: the event table with serve speed and rally length
# merged from their alternative columns and every column at a fixed type.
CONFORMED_POINTS = [
    ("match_id", "string"),
    ("surface", "string"),
    ("player1", "string"),
    ("player2", "string"),
    ("winner", "int"),
    ("round", "int"),
    ("age", "double"),
    ("rank", "bigint"),
    ("rank_points", "bigint"),
    ("age_p2", "double"),
    ("rank_p2", "bigint"),
    ("rank_points_p2", "bigint"),
    ("ElapsedTime", "string"),
    ("SetNo", "bigint"),
    ("P1GamesWon", "int"),
    ("P2GamesWon", "int"),
    ("SetWinner", "int"),
    ("GameNo", "int"),
    ("GameWinner", "int"),
    ("PointNumber", "int"),
    ("PointWinner", "int"),
    ("PointServer", "int"),
    ("ServeIndicator", "int"),
    ("P1Score", "int"),
    ("P2Score", "int"),
    ("P1PointsWon", "bigint"),
    ("P2PointsWon", "bigint"),
    ("P1Ace", "int"),
    ("P2Ace", "int"),
    ("P1Winner", "int"),
    ("P2Winner", "int"),
    ("P1DoubleFault", "int"),
    ("P2DoubleFault", "int"),
    ("P1UnfErr", "int"),
    ("P2UnfErr", "int"),
    ("ServeNumber", "int"),
    ("P1DistanceRun", "double"),
    ("P2DistanceRun", "double"),
    ("serve_mph", "bigint"),
    ("rally_count", "int"),
] + EVENT_KEY_COLUMNS

# The twelve model features, in model order.
FEATURES = [
    "year",
    "surface",
    "p1_age",
    "p2_age",
    "p1_rank_points",
    "p2_rank_points",
    "p1_first_won",
    "p1_secnd_won",
    "p2_first_won",
    "p2_secnd_won",
    "p1_win_err",
    "p2_win_err",
]

MATCH_FEATURES = [
    ("match_id", "string"),
    ("winner", "int"),
    ("year", "bigint"),
    ("surface", "int"),
] + [(name, "double") for name in FEATURES[2:]]


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
}


def struct_type(columns: list[tuple[str, str]]) -> T.StructType:
    """A StructType from (name, SQL type name) pairs, every field nullable."""
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in columns])


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL schema string from (name, SQL type name) pairs."""
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)
