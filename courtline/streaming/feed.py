"""Streams over the live point feed, in which messages come late, twice, or both.

A message is on time when it arrives within ten minutes of its point, no matter
in which batch it is read; only such messages count, and the others go to a table
of their own.  The feed is read in order of arrival.  So once a point has been
seen, no message on time can be more than ten minutes older, and the watermark
lets Spark drop all state that only older points could change.

The results are kept as keyed tables (``courtline.plans.keyed_table``), which
hold open windows and stretches too.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from courtline.plans import keyed_table
from courtline.streaming.live import run_to_completion, upsert_writer

ON_TIME = "INTERVAL 10 MINUTES"
# A second more than messages may take, as the watermark also shuts out what is equal to it.
WATERMARK = "10 minutes 1 second"
WINDOW_KEY = ["match_id", "window_start"]
STRETCH_KEY = ["match_id", "started_at"]
BREAK = 20 * 60 * 1_000_000  # microseconds without a point that end a stretch
# Messages that are equal in these columns are one point.
POINT = ["point_no", "set_no", "server", "winner", "point_time"]
EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def is_on_time() -> Column:
    """Whether a message came at or after its point, by at most ten minutes."""
    return F.coalesce(F.expr(f"arrived_at BETWEEN point_time AND point_time + {ON_TIME}"), F.lit(False))


def microseconds(time: str) -> Column:
    """A timestamp without zone as microseconds since 1970, in any session time zone."""
    parts = [f"unix_date(date({time})) * 86400L", f"hour({time}) * 3600L", f"minute({time}) * 60L"]
    return F.expr(f"({' + '.join(parts)}) * 1000000L + bigint(extract(SECOND FROM {time}) * 1000000)")


def timestamp(micros: Column) -> Column:
    """The timestamp without zone for ``microseconds``."""
    return F.expr(EPOCH) + F.make_dt_interval(secs=micros.cast("decimal(20,0)") / F.lit(1_000_000))


def counted_messages(feed: DataFrame) -> DataFrame:
    """The messages on time, with ``moment`` as their event time."""
    moment = F.timestamp_micros(microseconds("point_time"))
    return feed.where(is_on_time()).withColumn("moment", moment).withWatermark("moment", WATERMARK)


def late_messages(feed: DataFrame, table_path: str, checkpoint: str) -> None:
    """Append the messages that are not on time to the table at ``table_path``."""
    late = feed.where(~is_on_time())
    run_to_completion(late.writeStream.outputMode("append").format("parquet").option("path", table_path), checkpoint)


# --- points won in windows of ten minutes ------------------------------------------


def momentum_stream(feed: DataFrame) -> DataFrame:
    """Per match and window of ten minutes: the distinct points so far, and how many each player won."""
    windows = counted_messages(feed).where("winner IN (1, 2)").groupBy("match_id", F.window("moment", "10 minutes").alias("window"))
    found = windows.agg(F.collect_set(F.struct(*POINT)).alias("seen"))
    return found.select(
        "match_id",
        timestamp(F.unix_micros("window.start")).alias("window_start"),
        F.size("seen").cast("long").alias("points"),
        *[F.expr(f"bigint(size(filter(seen, point -> point.winner = {player})))").alias(f"p{player}_points") for player in (1, 2)],
    )


def live_momentum(feed: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep the table of points won per match and window at ``table_path`` up to date."""
    run_to_completion(upsert_writer(momentum_stream(feed), table_path, WINDOW_KEY), checkpoint)


def read_momentum(spark: SparkSession, table_path: str) -> DataFrame:
    """Points won per match and window, with player 1's share."""
    table = keyed_table.read_table(spark, table_path, WINDOW_KEY)
    return table.select(*WINDOW_KEY, "points", "p1_points", "p2_points", (F.col("p1_points") / F.col("points")).alias("p1_share"))


# --- stretches of unbroken play ------------------------------------------------------


def join_stretches(stretches: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Joins stretches (start, end, points) with less than ``BREAK`` between them."""
    joined: list[tuple[int, int, int]] = []
    for start, end, points in sorted(stretches):
        if joined and start - joined[-1][1] < BREAK:
            before = joined.pop()
            start, end, points = before[0], max(before[1], end), before[2] + points
        joined.append((start, end, points))
    return joined


def _extend_stretches(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Adds a match's new points to its stretches, and puts out those that changed.

    The state holds the stretches that a message on time can still reach, and the
    points that it can still repeat.
    """
    if state.hasTimedOut:
        state.remove()
        return
    known, seen = json.loads(state.get[0]) if state.exists else ([], [])
    known, seen = [tuple(s) for s in known], {tuple(p) for p in seen}
    fresh = set()
    for frame in frames:
        fresh.update(tuple(None if pd.isna(v) else int(v) for v in row) for row in frame[["micros", *POINT[:-1]]].itertuples(index=False))
    fresh -= seen
    now = join_stretches([*known, *((point[0], point[0], 1) for point in fresh)])

    changed = [s for s in now if s not in known]
    # A stretch that was joined to an earlier one has no points of its own any more.
    starts = {s[0] for s in now}
    changed += [(start, end, 0) for start, end, _ in known if start not in starts]
    watermark = state.getCurrentWatermarkMs() * 1000
    kept = [s for s in now if s[1] + BREAK > watermark]
    state.update((json.dumps([kept, [p for p in seen | fresh if p[0] >= watermark]]),))
    last = max((s[1] for s in now), default=watermark)
    state.setTimeoutTimestamp(max(last + BREAK, watermark) // 1000 + 1)
    yield pd.DataFrame([(key[0], *s) for s in changed], columns=["match_id", "start", "end", "points"])


def stretch_stream(feed: DataFrame) -> DataFrame:
    """Per match, its new and changed stretches of play; one without points was joined to an earlier one."""
    points = counted_messages(feed).withColumn("micros", microseconds("point_time"))
    found = points.groupBy("match_id").applyInPandasWithState(
        _extend_stretches,
        "match_id string, start long, end long, points long",
        "known string",
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )
    return found.select("match_id", timestamp(F.col("start")).alias("started_at"), timestamp(F.col("end")).alias("ended_at"), "points")


def play_stretches(feed: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep the table of stretches at ``table_path`` up to date."""
    run_to_completion(upsert_writer(stretch_stream(feed), table_path, STRETCH_KEY), checkpoint)


def read_stretches(spark: SparkSession, table_path: str) -> DataFrame:
    """The stretches of play of each match: when they began and ended, and their points."""
    return keyed_table.read_table(spark, table_path, STRETCH_KEY).where("points > 0").select(*STRETCH_KEY, "ended_at", "points")
