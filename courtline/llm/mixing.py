"""Mixing the sources of a corpus to target weights.

Every source gets a word budget.  Its documents are put in a hash-random
order, word counts are summed along that order, and the source is cut exactly
where the running sum reaches the budget.  A budget above the source's size is
met by whole passes over the source plus one such cut.

The order is kept by range partitions on (source, random key), so one source
that holds most of the corpus spreads over many tasks, and the running sums
are put together from one sum per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.session import new_work_folder

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_budgets(sized: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """One row per source: source, source_size, target.

    Sources take the weights in turn, by code point with null last, and share
    the corpus size in proportion.  No target exceeds ``max_repeats`` times its
    source's size; what lies above is shared again among the others by weight.
    The sources that end at their limit are those with the smallest ratio of
    limit to weight, so running sums in that order give the final shares.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    limits = sizes.select(
        "source",
        "source_size",
        (F.col("source_size") * max_repeats).alias("limit"),
        F.element_at(F.array(*[F.lit(int(w)) for w in weights]), turn.cast("int") + 1).alias("weight"),
    )
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    all_rows = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    shares = limits.select(
        "*",
        (F.sum("source_size").over(all_rows) - F.coalesce(F.sum("limit").over(before), F.lit(0))).alias("left_size"),
        (F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0))).alias("left_weight"),
    ).withColumn("per_weight", F.col("left_size") / F.col("left_weight"))
    at_limit = F.col("limit") <= F.col("per_weight") * F.col("weight")
    # Past the sources at their limit, the first free source fixes the share that all free ones use.
    free_share = F.first(F.when(~at_limit, F.col("per_weight")), ignorenulls=True).over(all_rows)
    return shares.select(
        "source",
        "source_size",
        F.when(at_limit, F.col("limit").cast("double")).otherwise(free_share * F.col("weight")).alias("target"),
    )


def mixing_plan(
    spark: SparkSession,
    sized: DataFrame,
    weights: Sequence[int] = (1, 2, 3),
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """How many words the mix takes of each document.

    ``sized`` has doc_id, source and size (words).  Returns its rows with
    source_size, target (the source's budget in words) and taken (words taken
    of the document, repeats counted).  The document at the cut gives only the
    words still missing, so a source's taken words add up to its rounded
    budget.  Documents without words give 0; a null source is a source of its
    own; rows that repeat are separate documents; an empty table gives an empty
    result.  The same rows and seed always give the same mix.
    """
    folder = new_work_folder(spark, "mixing")
    # Counting words is the costly part; range partitioning reads its input twice, so the counts are written first.
    sized.select("doc_id", "source", "size", F.xxhash64(F.lit(seed), "doc_id").alias("key")).write.parquet(
        f"{folder}/sizes"
    )
    sizes = spark.read.parquet(f"{folder}/sizes")
    order = [F.col("source").asc_nulls_last(), F.col("key"), F.col("doc_id"), F.col("size")]
    (
        sizes.repartitionByRange(spark.sparkContext.defaultParallelism * 4, *order)
        .withColumn("part", F.spark_partition_id())
        .write.parquet(f"{folder}/ordered")
    )
    ordered = spark.read.parquet(f"{folder}/ordered")
    in_source = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ordered.groupBy("source", "part")
        .agg(F.sum("size").alias("part_size"))
        .select(
            F.col("source").alias("o_source"),
            F.col("part").alias("o_part"),
            F.coalesce(F.sum("part_size").over(in_source), F.lit(0)).alias("offset"),
        )
    )
    budgets = source_budgets(sizes, weights, max_repeats).withColumnRenamed("source", "b_source")
    in_part = Window.partitionBy("part", "source").orderBy("key", "doc_id", "size")
    placed = (
        ordered.withColumn("upto", F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, 0)))
        .join(offsets, F.col("source").eqNullSafe(F.col("o_source")) & (F.col("part") == F.col("o_part")))
        .join(budgets, F.col("source").eqNullSafe(F.col("b_source")))
    )
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.greatest("source_size", F.lit(1)))).otherwise(0)
    before = F.col("offset") + F.col("upto") - F.col("size")
    missing = budget - F.col("passes") * F.col("source_size") - before
    return placed.withColumn("passes", passes).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("passes") * F.col("size") + F.greatest(F.lit(0), F.least(missing, F.col("size")))).alias("taken"),
        "source",
    )


def mix_documents(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document's row as often as the mix takes it.

    ``docs`` has doc_id, text and source, and keeps all its columns.  Documents
    stay whole: the one at a source's cut is taken once more when at least half
    of its words fit the budget.  Documents without words belong to no budget
    and are left out.  Rows that share doc_id and source are mixed as one
    document.  See ``mixing_plan`` for the options and the other cases.
    """
    sized = docs.groupBy("doc_id", "source").agg(F.sum(word_count(F.col("text"))).alias("size"))
    plan = mixing_plan(spark, sized, **options).select(
        F.col("doc_id").alias("m_id"),
        F.col("source").alias("m_source"),
        F.when(F.col("size") > 0, F.round(F.col("taken") / F.greatest("size", F.lit(1))))
        .otherwise(0)
        .cast("int")
        .alias("copies"),
    )
    rows = docs.select("doc_id", "source", F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    same = F.col("doc_id").eqNullSafe(F.col("m_id")) & F.col("source").eqNullSafe(F.col("m_source"))
    return (
        rows.join(plan.where("copies > 0"), same)
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("row.*")
    )
