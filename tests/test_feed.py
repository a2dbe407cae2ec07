"""Live feed streams: the same result in one batch, in many and after a restart (all messages are made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from courtline.streaming import feed

SCHEMA = "match_id string, point_no long, set_no int, server int, winner int, point_time timestamp_ntz, arrived_at timestamp_ntz"
START = dt.datetime(2024, 3, 31, 1, 50)  # clocks change at 2:00 in some time zones


def message(match: str, number: int, minute: float, delay: float = 0, winner: int = 1) -> tuple:
    at = START + dt.timedelta(minutes=minute)
    return match, number, 1, 1, winner, at, at + dt.timedelta(minutes=delay)


MESSAGES = [
    message("a", 1, 0),
    message("a", 2, 9.99, winner=2),
    message("a", 2, 9.99, 3, winner=2),  # sent again
    message("a", 3, 10, 10),  # just on time
    message("a", 4, 11, 10.001),  # too late
    message("a", 4, 11, 12),
    message("a", 5, 12, -0.1),  # arrives before it was played
    message("a", 6, 30, winner=0),  # counts as play; no one won it
    message("a", 7, 50),  # 20 minutes later: a new stretch
    message("a", 8, 69.99),
    message("a", 9, 89.5, 1),
    message("b", 1, 0),
    message("b", 2, 25, 0.5),  # a new stretch, until the next message closes the gap
    message("b", 3, 15, 10.0, winner=2),
    message("b", 3, 15, 60.0, winner=2),
    message("c", 1, 60, 11),  # nothing on time
]


def at(minute: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minute)


MOMENTUM = [
    ("a", at(0), 2, 1, 1, 0.5),
    ("a", at(10), 1, 1, 0, 1.0),
    ("a", at(50), 1, 1, 0, 1.0),
    ("a", at(60), 1, 1, 0, 1.0),
    ("a", at(80), 1, 1, 0, 1.0),
    ("b", at(0), 1, 1, 0, 1.0),
    ("b", at(10), 1, 0, 1, 0.0),
    ("b", at(20), 1, 1, 0, 1.0),
]
STRETCHES = [("a", at(0), at(10), 3), ("a", at(30), at(30), 1), ("a", at(50), at(89.5), 3), ("b", at(0), at(25), 3)]
STREAMS = {
    "momentum": (feed.live_momentum, feed.read_momentum, MOMENTUM),
    "stretches": (feed.play_stretches, feed.read_stretches, STRETCHES),
}


def land(spark, folder, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))


def test_joined_stretches():
    minute = 60_000_000
    assert feed.join_stretches([(0, 5 * minute, 2), (25 * minute, 30 * minute, 3)]) == [(0, 5 * minute, 2), (25 * minute, 30 * minute, 3)]
    assert feed.join_stretches([(25 * minute - 1, 30 * minute, 3), (0, 5 * minute, 2)]) == [(0, 30 * minute, 5)]
