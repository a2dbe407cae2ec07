"""How text filters interact: what each removes, alone and behind the others, in every order.

The documents are streamed in a few large micro-batches.  Four filters look at a
text alone; the fifth fails every copy of a text but the one with the smallest
id, wherever in the table that is.  So the stream keeps the smallest id of every
text as state.  When a later file brings a smaller one, the old holder's count is
taken back and entered again as a copy.

What comes out are counts of documents per part and set of failed filters.  They
are few, and all filter orders are worked out from them.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from courtline.session import new_work_folder

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
BLANKS = " \t\n\x0b\x0c\r"
# The state of about so many texts is kept together, so that updating it is one step.
TEXTS_PER_BUCKET = 2000
NO_ID = (1 << 63) - 1  # stands for a null id, which is larger than all others

# What is known of a text's documents: their id, part, labels, the filters that the text fails, and their number.
KEYS = ["digest", "doc_id", "part", "good", "toxic", "mask"]
THIN = "bucket long, digest binary, doc_id long, part string, good boolean, toxic boolean, mask int, n long"
CHANGES = "part string, mask int, n long, good long, toxic long"


def text_mask(text: Column) -> Column:
    """The filters that a text fails by itself, as bits: too short, too repetitive, too many capitals, odd signs."""

    def by_words(words: Column) -> Column:
        # A text without words gives one empty word, which changes neither result.
        few = F.when(F.size(words) < 200, 1).otherwise(0)
        return few + F.when(2 * F.size(F.array_distinct(words)) < F.size(words), 2).otherwise(0)

    # The array of one item makes Spark split the text once.
    failed = F.transform(F.array(F.split(F.btrim(text, F.lit(BLANKS)), f"[{BLANKS}]+")), by_words)[0]
    capitals = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    return (
        failed
        + F.when(100 * capitals > 3 * F.length(text).cast("long"), 4).otherwise(0)
        + F.when(text.rlike(r"[#$%&*|]"), 8).otherwise(0)
    )


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the copies of a text within a batch: those with its smallest id, and the others."""
    for batch in batches:
        if not len(batch):
            continue
        rows = batch.to_pandas()
        smallest = rows.groupby("digest")["doc_id"].transform("min")
        rows["copy"] = rows["doc_id"] > smallest
        keys = ["bucket", "digest", "part", "good", "toxic", "mask", "copy"]
        found = rows.groupby(keys, as_index=False).agg(doc_id=("doc_id", "min"), n=("n", "sum"))
        yield pa.RecordBatch.from_pandas(found[batch.schema.names], schema=batch.schema, preserve_index=False)


def _update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Takes the new documents of a bucket of texts, and puts out how the counts change."""
    held = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else None
    # ``known`` is how often the counts already hold a row, as a text's smallest id.
    rows = pd.concat([frame[[*KEYS, "n"]].assign(known=0) for frame in frames], ignore_index=True)
    if held is not None:
        rows = pd.concat([held.assign(known=held["n"]), rows], ignore_index=True)
    first = rows["doc_id"] == rows.groupby("digest")["doc_id"].transform("min")
    kept = rows[first].groupby(KEYS, as_index=False)["n"].sum()
    table = pa.Table.from_pandas(kept, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))

    entered = rows.assign(mask=rows["mask"] + COPY * ~first, n=rows["n"] - rows["known"] * first)
    taken_back = rows[~first & (rows["known"] > 0)]
    changes = pd.concat([entered, taken_back.assign(n=-taken_back["known"])])
    changes = changes.assign(good=changes["n"] * changes["good"], toxic=changes["n"] * changes["toxic"])
    yield changes.groupby(["part", "mask"], as_index=False)[["n", "good", "toxic"]].sum()


def failure_counts(spark: SparkSession, path: str, labels: DataFrame, part: str = "lang", batches: int = 4) -> DataFrame:
    """Per part and set of failed filters (``mask``): the number of documents, of good and of toxic ones.

    ``path`` names a Parquet table with doc_id, text and ``part``; ``labels`` has
    doc_id, quality and toxic.  All files are read in about ``batches``
    micro-batches.  Each one's changes are written under its number, so a batch
    that is repeated counts once.
    """
    docs = spark.read.parquet(path)
    labels = labels.groupBy(F.col("doc_id").alias("label_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    buckets = max(1, docs.count() // TEXTS_PER_BUCKET)
    # A pattern, as the path may name one file as well as a folder.
    stream = (
        spark.readStream.schema(docs.schema)
        .option("maxFilesPerTrigger", max(1, math.ceil(len(docs.inputFiles()) / batches)))
        .parquet(f"{path[:-1]}[{path[-1]}]")
    )
    text = F.coalesce("text", F.lit(""))
    thin = stream.select(
        F.unhex(F.sha2(text, 256)).alias("digest"),
        "doc_id",
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        text_mask(text).alias("mask"),
    )
    labelled = thin.join(labels, F.col("doc_id") == F.col("label_id"), "left").select(
        F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket"),
        "digest",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        "part",
        F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"),
        "mask",
        F.lit(1).cast("long").alias("n"),
    )
    changes = (
        labelled.mapInArrow(_combine, THIN)
        .groupBy("bucket")
        .applyInPandasWithState(_update, CHANGES, "texts binary", "update", GroupStateTimeout.NoTimeout)
    )

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])

    work, written = new_work_folder(spark, "filter-audit"), []

    def write(batch: DataFrame, number: int) -> None:
        target = f"{work}/changes/{number}"
        summed(batch).write.mode("overwrite").parquet(target)
        written.append(target)

    query = (
        changes.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not written:
        return spark.createDataFrame([], CHANGES)
    return summed(spark.read.schema(CHANGES).parquet(*written)).where("n > 0")


def order_report(counts: DataFrame) -> DataFrame:
    """What every filter removes at every step of every filter order, from the counts of ``failure_counts``."""
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            steps.append({"filter_order": "".join(order), "step": step, "bit": bit, "before": before})
            before |= bit
    # 120 orders of 5 steps each, as a constant.
    steps = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,bit:int,before:int>>")
    mask, bit, before = F.col("mask"), F.col("bit"), F.col("before")
    fails, earlier = mask.bitwiseAND(bit) != 0, mask.bitwiseAND(before) != 0
    # Of all orders, a filter comes first among those that a document fails in an equal share.
    share = F.lit(math.factorial(len(FILTERS))) / F.greatest(F.bit_count("mask"), F.lit(1))

    def total(column: str | Column, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column) if isinstance(column, str) else column)), F.lit(0)).cast("long")

    return (
        counts.select("*", F.inline(steps))
        .groupBy("part", "filter_order", "step")
        .agg(
            total("n", ~fails & ~earlier).alias("kept"),
            total("n", fails & ~earlier).alias("removed"),
            total("n", fails & earlier).alias("redundant"),
            total("n", mask == bit).alias("unique_fails"),
            total("good", fails & ~earlier).alias("good_lost"),
            total("toxic", fails & ~earlier).alias("toxic_lost"),
            total(F.col("n") * share, fails).alias("shapley"),
        )
    )


def audit_filters(spark: SparkSession, path: str, labels: DataFrame, part: str = "lang", batches: int = 4) -> DataFrame:
    """One row per part, filter order and step, with the documents kept, removed and lost there.

    The filters fail texts with under 200 words (A), with under half as many
    distinct words as words (B), with over 3 % capitals A-Z (C), with any of
    ``#$%&*|`` (D), and copies of a text with a smaller id (E).  Null texts count
    as empty, and a null part as an empty string.  Documents with the smallest id
    of their text all stay, if it is repeated; a null id is larger than all
    others.  Without a label, a document is neither good nor toxic; of several
    labels, the highest counts.  Texts of any length are read whole.  An empty
    table gives an empty result.
    """
    return order_report(failure_counts(spark, path, labels, part, batches))
