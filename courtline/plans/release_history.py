"""A history of all published releases of the tour files, from which each can be read again as it stood.

The history holds every distinct row once for each unbroken run of releases that
have it equally often.  It is kept file by file, with a fingerprint of the
file's newest content, so a release rewrites only the files that it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import codes
from courtline.plans.nightly import PRINT, fingerprint
from courtline.plans.partition_table import Key, PartitionTable
from courtline.schemas import TOUR_SOURCE

COLUMNS = [name for name, _ in TOUR_SOURCE]
HISTORY = [*TOUR_SOURCE, ("copies", "bigint"), ("valid_from", "int"), ("valid_to", "int")]


def history_table(spark: SparkSession, path: str) -> PartitionTable:
    """The history at ``path``, one partition per source file."""
    return PartitionTable(spark, path, HISTORY, ["source_file"])


def take_in_release(tour_matches: DataFrame, path: str, number: int) -> list[str]:
    """Takes release ``number`` into the history at ``path``; returns the names of the files that it changed.

    ``tour_matches`` holds all rows of the release.  Releases come in ascending
    order.  Taking in the newest one again changes nothing, and a run that was
    stopped can be repeated.  A file that a release lacks ends there, and begins
    anew when it returns.  Rows have no identity but their values, so a
    corrected row ends and another one begins.
    """
    table = history_table(tour_matches.sparkSession, path)
    prints = tour_matches.groupBy("source_file").agg(*fingerprint(codes.row_hash(COLUMNS)))
    marks = {(r.source_file,): ",".join(str(r[c]) for c in PRINT) for r in prints.collect()}
    missing = dict.fromkeys(table.live().keys() - marks.keys(), "")

    def merged(files: list[Key]) -> DataFrame:
        history = table.read()
        newest = history.agg(F.max(F.greatest("valid_from", F.col("valid_to") + 1))).first()[0]
        if newest is not None and newest >= number:
            raise ValueError(f"release {number} differs from what was taken in, and the history has release {newest} already")
        changed = F.col("source_file").isin([file for (file,) in files])
        history = history.where(changed)
        absent = F.lit(None)
        before = history.where("valid_to IS NULL").select(*COLUMNS, F.col("copies").alias("old"), "valid_from", absent.cast("long").alias("new"))
        now = tour_matches.where(changed).groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("new"))
        rows = before.unionByName(now, allowMissingColumns=True).groupBy(*COLUMNS).agg(*[F.max(c).alias(c) for c in ("old", "valid_from", "new")])
        stays = F.col("old").eqNullSafe(F.col("new"))
        ends = F.when(~stays, F.lit(number - 1))
        runs = [
            F.struct(F.col("old").alias("copies"), F.col("valid_from"), ends.alias("valid_to")),
            F.struct(F.when(~stays, F.col("new")).alias("copies"), F.lit(number).alias("valid_from"), absent.cast("int").alias("valid_to")),
        ]
        return rows.select(*COLUMNS, F.inline(F.array(*runs))).where("copies IS NOT NULL").unionByName(history.where("valid_to IS NOT NULL"))

    return [file for (file,) in table.update(marks | missing, merged)]


def release(spark: SparkSession, path: str, number: int) -> DataFrame:
    """All rows of a past or the newest release, repeated as they were."""
    rows = history_table(spark, path).read().where((F.col("valid_from") <= number) & F.coalesce(F.col("valid_to") >= number, F.lit(True)))
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*COLUMNS)
