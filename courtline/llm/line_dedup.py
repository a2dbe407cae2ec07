"""Removing lines that many documents share.

An index of line hashes grows batch by batch.  Each batch first drops, by a
merge anti join, the lines that the index already knows to be frequent; the
counts of the rest become a new run, sorted by hash.  Runs lie on levels, like
a log-structured merge tree: when a level is full, its runs are merged into one
run on the next level.  So a batch costs its own size, not the index's, and a
line that is in a third of all documents is settled early and counted no more.

Everything here is DataFrame functions; texts never leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.session import new_work_folder

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only.  Pure ASCII text takes the fast built-in."""
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))


def line_keys(text: Column, min_chars: int) -> Column:
    """The 64-bit keys of a text's lines, in order; null for lines shorter than ``min_chars`` without their blanks."""

    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(BLANKS))
        return F.when(F.length(bare) >= min_chars, F.xxhash64(bare))

    return F.transform(F.split(ascii_lower(text), "\n"), key)


@dataclass
class LineIndex:
    """Counts of documents per line key, as sorted runs on levels.

    ``min_docs`` is the number of documents that makes a line frequent and
    ``fanout`` the number of runs that a level holds before they are merged.
    """

    spark: SparkSession
    folder: str
    min_docs: int
    fanout: int = 2
    levels: list[list[str]] = field(default_factory=list)
    written: int = 0

    def runs(self) -> DataFrame | None:
        """All runs together: line_key, n_docs.  A key can be in several runs."""
        found = [self.spark.read.parquet(path) for level in self.levels for path in level]
        return reduce(DataFrame.union, found) if found else None

    def add(self, keys: DataFrame) -> None:
        """Count a batch of documents; ``keys`` has one array of line keys per document."""
        lines = keys.select(F.explode(F.array_distinct("line_keys")).alias("line_key")).where("line_key is not null")
        counts = lines.groupBy("line_key").agg(F.count("*").alias("n_docs"))
        if (known := self.runs()) is not None:
            settled = known.where(F.col("n_docs") >= self.min_docs)
            counts = counts.join(settled.hint("merge"), "line_key", "left_anti")
        self._write(counts, 0)

    def _write(self, counts: DataFrame, level: int) -> None:
        path = f"{self.folder}/level{level}-run{self.written}"
        self.written += 1
        counts.sortWithinPartitions("line_key").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.fanout:
            runs = reduce(DataFrame.union, [self.spark.read.parquet(p) for p in self.levels[level]])
            self.levels[level] = []
            self._write(runs.groupBy("line_key").agg(F.sum("n_docs").alias("n_docs")), level + 1)

    def frequent(self) -> DataFrame:
        """The keys of lines that are in at least ``min_docs`` documents."""
        total = self.runs().groupBy("line_key").agg(F.sum("n_docs").alias("n_docs"))
        return total.where(F.col("n_docs") >= self.min_docs).select("line_key")


def drop_frequent_lines(
    spark: SparkSession, docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 4
) -> DataFrame:
    """Remove every line that at least ``min_docs`` documents hold.

    Lines end at ``\\n`` and are compared without blanks at their ends and
    without the case of A-Z; lines with fewer than ``min_chars`` characters
    after that always stay.  ``docs`` has doc_id and text.  Returns one row per
    row of ``docs``: doc_id, n_lines, n_dropped, kept_text (the remaining lines
    joined by ``\\n``).  A null text counts as an empty one, which is a single
    empty line.  A document counts once however often it repeats a line; rows
    that repeat are separate documents.  An empty table gives an empty result.
    """
    folder = new_work_folder(spark, "line-dedup")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # The text's hash keeps rows apart that share an id.
    text_key = F.xxhash64("text").alias("text_key")
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")
    keys = texts.select("doc_id", text_key, line_keys(F.col("text"), min_chars).alias("line_keys"), batch)
    keys.write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")

    index = LineIndex(spark, f"{folder}/index", min_docs)
    for number in range(batches):
        index.add(keys.where(F.col("batch") == number))

    hits = (
        keys.select("doc_id", "text_key", F.posexplode("line_keys").alias("line_no", "line_key"))
        .join(index.frequent(), "line_key")
        .groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"))
        .agg(F.collect_set("line_no").alias("dropped"))
    )
    lines = F.split("text", "\n")
    kept = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped")), lambda i: F.col("lines")[i]
    )
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    return (
        texts.withColumn("text_key", text_key)
        .join(hits, same, "left")
        .withColumn("lines", lines)
        .select(
            "doc_id",
            F.size("lines").cast("long").alias("n_lines"),
            F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
            F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("kept_text"),
        )
    )
