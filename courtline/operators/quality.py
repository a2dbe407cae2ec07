"""Data-quality jobs: validation with quarantine, label conflicts and source coverage.

Validation jobs tag every row with an outcome and write the tagged rows once,
partitioned by outcome: the ``outcome=valid`` partition is the clean table and
every other partition is quarantine.  One write, no second pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import codes
from courtline.operators.point_stats import BROADCAST_GROUPS
from courtline.session import shared_checkpoint_root

VALID_SCORES = ["0", "15", "30", "40", "AD"]
VALID_PLAYER_CODES = [0, 1, 2]
MOST_OUTCOMES = 8


def _row_identity(df: DataFrame) -> DataFrame:
    """A stable 64-bit key of each row of a file scan, from its file and position."""
    return df.withColumn("_row", F.xxhash64("_metadata.file_path", "_metadata.row_index"))


def first_copies(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Of each group of two or more rows with equal ``keys``, the row that is kept: the one with the smallest key ``_row``.

    All columns are plain numbers, so that Spark groups them in a hash table, without sorting.
    """
    groups = rows.groupBy(*keys).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_copies"))
    return groups.where("_copies > 1").drop("_copies")


def tag_point_rows(slam_points: DataFrame, slam_matches: DataFrame) -> DataFrame:
    """Every point row with its validation outcome (first that applies).

    Outcomes: orphan_match, bad_score, bad_point_number, bad_player_code,
    duplicate (an identical otherwise-valid row was kept) and valid.  Exactly
    one copy of each group of identical valid rows is kept.  Groups are found by
    two hashes of all columns, so only hashes and row keys are shuffled, and
    copies collapse before that.
    The groups of two or more rows are then matched with the whole rows, which
    stay where they are unless there are very many such groups.
    """
    data_cols = slam_points.columns
    spark = slam_points.sparkSession
    shared_checkpoint_root(spark)
    listed = slam_matches.select("match_id").distinct().withColumn("_listed", F.lit(True))
    keys = {f"_key_{seed}": codes.row_hash(data_cols, seed) for seed in (0, 1)}
    rows = _row_identity(slam_points).withColumns(keys).join(listed, "match_id", "left")
    score_ok = F.col("P1Score").isin(VALID_SCORES) & F.col("P2Score").isin(VALID_SCORES)
    number_ok = F.col("PointNumber").rlike(r"^[0-9]+$") | F.col("PointNumber").startswith("0")
    players_ok = F.col("PointServer").isin(VALID_PLAYER_CODES) & F.col("PointWinner").isin(VALID_PLAYER_CODES)
    early = (
        F.when(F.col("_listed").isNull(), F.lit("orphan_match"))
        .when(~F.coalesce(score_ok, F.lit(False)), F.lit("bad_score"))
        .when(~F.coalesce(number_ok, F.lit(False)), F.lit("bad_point_number"))
        .when(~F.coalesce(players_ok, F.lit(False)), F.lit("bad_player_code"))
    )
    tagged = rows.withColumn("_early", early)
    repeated = first_copies(tagged.where(F.col("_early").isNull()), list(keys)).checkpoint(eager=True)
    if repeated.count() <= BROADCAST_GROUPS:
        repeated = F.broadcast(repeated)
    is_copy = F.coalesce(F.col("_first") != F.col("_row"), F.lit(False))
    outcome = F.coalesce("_early", F.when(is_copy, F.lit("duplicate")).otherwise(F.lit("valid")))
    return tagged.join(repeated, list(keys), "left").withColumn("outcome", outcome).select(*data_cols, "outcome")


def tag_tour_rows(tour_matches: DataFrame) -> DataFrame:
    """Every tour row with its outcome: bad_file, bad_date or valid."""
    good_file = F.coalesce(F.col("source_file").rlike(r"^(atp|wta)_matches_[0-9]{4}\.csv$"), F.lit(False))
    outcome = (
        F.when(~good_file, F.lit("bad_file"))
        .when(~codes.tourney_date_is_valid("tourney_date"), F.lit("bad_date"))
        .otherwise(F.lit("valid"))
    )
    return tour_matches.withColumn("outcome", outcome)


def write_by_outcome(tagged: DataFrame, path: str) -> None:
    """Write tagged rows once, partitioned by outcome (valid = clean table), to a new ``path``."""
    # Few outcomes: each task writes at most one file per outcome, so no extra shuffle is needed.
    # With one writer for each of them, whole rows need not be sorted by outcome either.
    conf, writers = tagged.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers)
    conf.set(writers, MOST_OUTCOMES)
    try:
        tagged.write.partitionBy("outcome").parquet(path)
    finally:
        conf.set(writers, before)


def outcome_counts(tagged: DataFrame) -> DataFrame:
    """Rows per source file and outcome."""
    return tagged.groupBy("source_file", "outcome").agg(F.count(F.lit(1)).alias("row_count"))


def clean_rows(spark: SparkSession, path: str) -> DataFrame:
    """The clean table written by a validation job."""
    return spark.read.parquet(path).where(F.col("outcome") == "valid").drop("outcome")


def quarantined_rows(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined rows written by a validation job, with their outcome."""
    return spark.read.parquet(path).where(F.col("outcome") != "valid")


def label_conflicts(match_winners: DataFrame) -> DataFrame:
    """Label-file match ids on two or more lines, and the label that finally counts."""
    return (
        match_winners.groupBy("match_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("winner").alias("distinct_winners"),
            F.max_by("winner", "line_no").cast("int").alias("final_winner"),
        )
        .where(F.col("lines") >= 2)
        .withColumn("conflicting", F.col("distinct_winners") > 1)
    )


def expected_sources(spark: SparkSession, start_season: int, end_season: int) -> DataFrame:
    """Every source file expected for seasons start..end (inclusive)."""
    seasons = spark.range(1).select(F.explode(F.sequence(F.lit(start_season), F.lit(end_season))).alias("season"))
    seasons = seasons.select(F.col("season").cast("int").alias("season"))
    tour_files = seasons.select("season", F.explode(F.array(*[F.lit(t) for t in codes.TOURS])).alias("tour")).select(
        F.lit("tour").alias("kind"),
        "tour",
        "season",
        F.lit(None).cast("string").alias("slam"),
        F.concat("tour", F.lit("_matches_"), F.col("season").cast("string"), F.lit(".csv")).alias("source_file"),
    )
    slam_files = (
        seasons.select("season", F.explode(F.array(*[F.lit(s) for s in codes.SLAM_SLUGS])).alias("slam"))
        .select("season", "slam", F.explode(F.array(F.lit("matches"), F.lit("points"))).alias("kind"))
        .select(
            "kind",
            F.lit(None).cast("string").alias("tour"),
            "season",
            "slam",
            F.concat(F.col("season").cast("string"), F.lit("-"), "slam", F.lit("-"), "kind", F.lit(".csv")).alias(
                "source_file"
            ),
        )
    )
    return tour_files.unionByName(slam_files)


def source_coverage(
    tour_matches: DataFrame,
    slam_matches: DataFrame,
    slam_points: DataFrame,
    start_season: int = 2011,
    end_season: int = 2024,
) -> DataFrame:
    """Which expected source files exist and how many rows each holds."""
    spark = tour_matches.sparkSession
    counts = (
        tour_matches.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit("tour"))
        .unionByName(
            slam_matches.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit("matches"))
        )
        .unionByName(
            slam_points.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit("points"))
        )
    )
    return (
        expected_sources(spark, start_season, end_season)
        .join(counts, ["kind", "source_file"], "left")
        .select(
            "kind",
            "tour",
            "season",
            "slam",
            "source_file",
            F.coalesce("n", F.lit(0)).cast("long").alias("row_count"),
            (F.coalesce("n", F.lit(0)) > 0).alias("present"),
        )
    )
