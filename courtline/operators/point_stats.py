"""Reports over slam point logs: serve, break points, rallies, speeds and copies.

The point log is the largest table, so every report here reduces it with
partial aggregation before any shuffle.  Reports keyed by event or surface
first count per ``source_file`` (a dictionary-encoded column) and only then
parse the file name, so the name is parsed once per file, not once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions import codes
from courtline.operators import slams
from courtline.session import shared_checkpoint_root

# Up to so many groups of identical rows (a few numbers each, under 100 bytes) are sent to every executor.
BROADCAST_GROUPS = 2_000_000


def _serve():
    return codes.serve_value("ServeIndicator", "ServeNumber")


def serve_profile(slam_points: DataFrame) -> DataFrame:
    """Per match and player: serve points, first-serve share, aces and double faults."""
    serve = _serve()
    aggs = []
    for p in (1, 2):
        served = F.col("PointServer") == p
        aggs += [
            F.count_if(served & serve.isin(1, 2)).alias(f"p{p}_serve_points"),
            F.count_if(served & (serve == 1)).alias(f"_p{p}_first"),
            F.coalesce(F.sum(f"P{p}Ace"), F.lit(0)).cast("long").alias(f"p{p}_aces"),
            F.coalesce(F.sum(f"P{p}DoubleFault"), F.lit(0)).cast("long").alias(f"p{p}_double_faults"),
        ]
    out = slam_points.groupBy("match_id").agg(*aggs)
    cols = ["match_id"]
    for p in (1, 2):
        out = out.withColumn(
            f"p{p}_first_share", F.try_divide(F.col(f"_p{p}_first"), F.col(f"p{p}_serve_points")).cast("double")
        )
        cols += [f"p{p}_serve_points", f"p{p}_first_share", f"p{p}_aces", f"p{p}_double_faults"]
    return out.select(*cols)


def break_point_conversion(slam_points: DataFrame) -> DataFrame:
    """Per match and player: break points earned, converted, and the conversion rate."""
    aggs = []
    for p in (1, 2):
        aggs += [
            F.coalesce(F.sum(f"P{p}BreakPoint"), F.lit(0)).cast("long").alias(f"p{p}_break_points"),
            F.coalesce(F.sum(f"P{p}BreakPointWon"), F.lit(0)).cast("long").alias(f"p{p}_breaks"),
        ]
    out = slam_points.groupBy("match_id").agg(*aggs)
    return out.select(
        "match_id",
        "p1_break_points",
        "p1_breaks",
        F.try_divide(F.col("p1_breaks"), F.col("p1_break_points")).cast("double").alias("p1_conversion"),
        "p2_break_points",
        "p2_breaks",
        F.try_divide(F.col("p2_breaks"), F.col("p2_break_points")).cast("double").alias("p2_conversion"),
    )


def distinct_points(slam_points: DataFrame, *columns: Column) -> DataFrame:
    """The given columns of one row per group of identical point rows (all columns equal, nulls equal).

    Two hashes of the whole row tell different rows apart; so only they and the
    given columns are shuffled.
    """
    hashes = [codes.row_hash(slam_points.columns, seed).alias(f"_hash{seed}") for seed in (0, 1)]
    return slam_points.select(*columns, *hashes).distinct().drop("_hash0", "_hash1")


def match_points_won(slam_points: DataFrame) -> DataFrame:
    """Per match, after removing exact copies: points played and each player's share."""
    return (
        distinct_points(slam_points, F.col("match_id"), F.col("PointWinner"))
        .groupBy("match_id")
        .agg(
            F.count_if(F.col("PointWinner").isin(1, 2)).alias("points_played"),
            F.count_if(F.col("PointWinner") == 1).alias("p1_points"),
            F.count_if(F.col("PointWinner") == 2).alias("p2_points"),
        )
        .withColumn("p1_share", F.try_divide(F.col("p1_points"), F.col("points_played")).cast("double"))
    )


_CLOCK = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])$"


def clock_seconds(elapsed):
    """'H:MM:SS' -> seconds; null when the text is not a valid clock reading."""
    e = F.col(elapsed) if isinstance(elapsed, str) else elapsed
    ok = e.rlike(_CLOCK)
    secs = (
        F.regexp_extract(e, _CLOCK, 1).cast("long") * 3600
        + F.regexp_extract(e, _CLOCK, 2).cast("long") * 60
        + F.regexp_extract(e, _CLOCK, 3).cast("long")
    )
    return F.when(ok, secs)


def match_duration(slam_points: DataFrame) -> DataFrame:
    """Length of each logged match from the largest valid elapsed-time reading."""
    secs = clock_seconds("ElapsedTime")
    return slam_points.groupBy("match_id").agg(
        F.max(secs).alias("duration_seconds"), F.count(secs).alias("timed_points")
    )


def _file_event(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "season": codes.season_of_slam_file("source_file"),
            "slam": codes.slam_of_slam_file("source_file"),
        }
    )


def _counted_serves(slam_points: DataFrame) -> DataFrame:
    mph = codes.serve_mph("Speed_MPH", "Speed_KMH")
    return slam_points.select("match_id", "source_file", "PointServer", mph.alias("serve_mph")).where(
        F.col("PointServer").isin(1, 2) & (F.col("serve_mph") > 0)
    )


def serve_speed_by_event(slam_points: DataFrame) -> DataFrame:
    """Serves, mean and top serve speed (mph) per slam event."""
    per_file = (
        _counted_serves(slam_points)
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("serve_mph").alias("total"),
            F.max("serve_mph").alias("top"),
        )
    )
    return (
        _file_event(per_file)
        .groupBy("season", "slam")
        .agg(F.sum("n").alias("serves"), F.sum("total").alias("_total"), F.max("top").alias("max_mph"))
        .select("season", "slam", "serves", (F.col("_total") / F.col("serves")).alias("avg_mph"), "max_mph")
    )


def serve_speed_trend(slam_points: DataFrame, slam_matches: DataFrame) -> DataFrame:
    """Each player's mean first-serve speed by season, beside the mean of the events that they served in.

    The second mean tells a player's form from the speed of courts and radars.
    Players are told apart by tour and abbreviated name; repeated point rows
    count once.
    """
    event = ["tour", "season", "slam"]
    matches = slams.slam_draw_matches(slam_matches).dropDuplicates(["match_id"])
    per_server = (
        _counted_serves(slam_points.where(_serve() == 1).distinct())
        .groupBy("match_id", "PointServer")
        .agg(F.count("*").alias("n"), F.sum("serve_mph").alias("total"))
        .join(matches, "match_id")
    )
    event_means = per_server.groupBy(*event).agg((F.sum("total") / F.sum("n")).alias("event_mean"))
    name = F.when(F.col("PointServer") == 1, F.col("player1")).otherwise(F.col("player2"))
    player = codes.name_key(F.regexp_replace(F.trim(name), " +", " "))
    return (
        per_server.join(event_means, event)
        .withColumn("player_key", player)
        .where("player_key is not null")
        .groupBy("tour", "player_key", "season")
        .agg(
            F.sum("n").alias("first_serves"),
            (F.sum("total") / F.sum("n")).alias("avg_mph"),
            (F.sum(F.col("n") * F.col("event_mean")) / F.sum("n")).alias("event_mph"),
        )
    )


def approx_serve_speed_quantiles(slam_points: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile serve speed per slam event.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the
    quantiles of an event are computed without gathering its serves in one
    place; with ``accuracy`` 10000 the rank error is at most n / 10000.
    """
    q = F.percentile_approx("serve_mph", [0.5, 0.9], accuracy)
    return (
        _file_event(_counted_serves(slam_points))
        .groupBy("season", "slam")
        .agg(F.count(F.lit(1)).alias("serves"), q.alias("_q"))
        .select(
            "season",
            "slam",
            "serves",
            F.col("_q")[0].cast("long").alias("p50_mph"),
            F.col("_q")[1].cast("long").alias("p90_mph"),
        )
    )


def _file_surface(df: DataFrame) -> DataFrame:
    return df.withColumn("surface", codes.surface_of_slug(codes.slam_of_slam_file("source_file")))


def rally_length_histogram(slam_points: DataFrame) -> DataFrame:
    """Rally-length distribution per court surface, with each length's share."""
    rally = F.coalesce(F.col("Rally"), F.col("RallyCount")).cast("int")
    per_file = (
        slam_points.where(F.col("PointServer").isin(1, 2) & rally.isNotNull())
        .groupBy("source_file", rally.alias("rally_count"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = _file_surface(per_file).groupBy("surface", "rally_count").agg(F.sum("n").alias("points"))
    surface_total = F.sum("points").over(Window.partitionBy("surface"))
    return counts.withColumn("share", (F.col("points") / surface_total).cast("double"))


def surface_serve_rates(slam_points: DataFrame) -> DataFrame:
    """Share of first- and second-serve points won by the server, per surface."""
    serve = _serve()
    counted = slam_points.where(
        F.col("PointServer").isin(1, 2) & F.col("PointWinner").isin(1, 2) & serve.isin(1, 2)
    )
    won = F.col("PointWinner") == F.col("PointServer")
    per_file = counted.groupBy("source_file").agg(
        F.count_if(serve == 1).alias("f"),
        F.count_if((serve == 1) & won).alias("fw"),
        F.count_if(serve == 2).alias("s"),
        F.count_if((serve == 2) & won).alias("sw"),
    )
    totals = _file_surface(per_file).groupBy("surface").agg(
        F.sum("f").alias("first_points"),
        F.sum("fw").alias("_fw"),
        F.sum("s").alias("second_points"),
        F.sum("sw").alias("_sw"),
    )
    return totals.select(
        "surface",
        "first_points",
        F.try_divide(F.col("_fw"), F.col("first_points")).cast("double").alias("first_won_share"),
        "second_points",
        F.try_divide(F.col("_sw"), F.col("second_points")).cast("double").alias("second_won_share"),
    )


def player_serve_stats(slam_matches: DataFrame, slam_points: DataFrame) -> DataFrame:
    """Per tour and player name in the match lists: matches, serve points and share won."""
    matches = slams.slam_draw_matches(slam_matches).select("tour", "match_id", "player1", "player2").distinct()
    per_match = slam_points.groupBy("match_id").agg(
        F.count_if(F.col("PointServer") == 1).alias("s1"),
        F.count_if((F.col("PointServer") == 1) & (F.col("PointWinner") == 1)).alias("w1"),
        F.count_if(F.col("PointServer") == 2).alias("s2"),
        F.count_if((F.col("PointServer") == 2) & (F.col("PointWinner") == 2)).alias("w2"),
    )
    sides = F.inline(
        F.array(
            F.struct(
                F.col("player1").alias("player_name"),
                F.coalesce("s1", F.lit(0)).alias("served"),
                F.coalesce("w1", F.lit(0)).alias("won"),
            ),
            F.struct(
                F.col("player2").alias("player_name"),
                F.coalesce("s2", F.lit(0)).alias("served"),
                F.coalesce("w2", F.lit(0)).alias("won"),
            ),
        )
    )
    return (
        matches.join(per_match, "match_id", "left")
        .select("tour", "match_id", sides)
        .where(F.col("player_name").isNotNull())
        .groupBy("tour", "player_name")
        .agg(
            F.count_distinct("match_id").alias("matches"),
            F.sum("served").cast("long").alias("serve_points"),
            F.sum("won").cast("long").alias("serve_won"),
        )
        .withColumn("serve_won_share", F.try_divide(F.col("serve_won"), F.col("serve_points")).cast("double"))
    )


def momentum_runs(slam_points: DataFrame) -> DataFrame:
    """Longest run of consecutive points won by each player, in point order.

    Works on distinct point rows with a positive numeric point number; a match
    in which two rows share a point number has no defined order and gets null
    runs.  Runs are found as islands: within a match, the point's position
    minus its position among the same player's points is constant along a run.
    """
    counted = slam_points.where(F.col("PointWinner").isin(1, 2) & F.col("PointNumber").rlike(r"^[0-9]+$"))
    number = F.col("PointNumber").cast("long").alias("pn")
    pts = distinct_points(counted, F.col("match_id"), number, F.col("PointWinner")).where(F.col("pn") > 0)
    in_match = Window.partitionBy("match_id").orderBy("pn")
    in_side = Window.partitionBy("match_id", "PointWinner").orderBy("pn")
    islands = pts.select(
        "match_id",
        "PointWinner",
        (F.row_number().over(in_match) - F.row_number().over(in_side)).alias("_island"),
        F.coalesce(F.lag("pn").over(in_match) == F.col("pn"), F.lit(False)).alias("_repeated"),
    )
    runs = islands.groupBy("match_id", "PointWinner", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.bool_or("_repeated").alias("_repeated")
    )

    def longest(player: int) -> Column:
        run = F.max(F.when(F.col("PointWinner") == player, F.col("_len")))
        return F.when(~F.bool_or("_repeated"), F.coalesce(run, F.lit(0)).cast("int"))

    return runs.groupBy("match_id").agg(
        F.sum("_len").alias("points"), longest(1).alias("p1_longest_run"), longest(2).alias("p2_longest_run")
    )


def heavy_match_ids(slam_points: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Match ids holding at least ``min_share`` of all point rows, with their exact share.

    Counts per match id are exact (partial aggregation makes a heavy id no
    more expensive than a light one); the grand total is one scalar.
    """
    counts = slam_points.groupBy("match_id").agg(F.count(F.lit(1)).alias("n"))
    total = slam_points.count()
    if total == 0:
        return counts.select("match_id", F.lit(None).cast("double").alias("estimated_share")).where(F.lit(False))
    return counts.where(F.col("n") >= F.lit(min_share * total)).select(
        "match_id", (F.col("n") / F.lit(float(total))).alias("estimated_share")
    )


def copy_groups(slam_points: DataFrame) -> DataFrame:
    """Each group of identical point rows once, with the number of copies it had.

    Two hashes of the whole row find the groups of two or more rows.  Only such
    rows are shuffled as a whole; all others stay where they are, unless there
    are more groups of copies than can be sent to every executor.
    """
    shared_checkpoint_root(slam_points.sparkSession)
    columns = slam_points.columns
    keys = {f"_key_{seed}": codes.row_hash(columns, seed) for seed in (0, 1)}
    rows = slam_points.withColumns(keys)
    repeated = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*keys).checkpoint(eager=True)

    def grouped(some: DataFrame) -> DataFrame:
        return some.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))

    if repeated.count() > BROADCAST_GROUPS:
        return grouped(slam_points)
    single = rows.join(F.broadcast(repeated), list(keys), "left_anti")
    copied = rows.join(F.broadcast(repeated), list(keys), "left_semi")
    return single.select(*columns, F.lit(1).cast("long").alias("copies")).unionByName(grouped(copied))


def copy_report(groups: DataFrame) -> DataFrame:
    """Per match id: all rows, distinct rows and the size of the largest copy group."""
    return groups.groupBy("match_id").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("copies").cast("long").alias("max_copies"),
    )
