"""The corpus pipeline: from raw documents to the token ids of a clean, deduplicated and mixed training set.

Each stage takes (spark, docs, folder), works on all documents that the stage
before kept, and returns the documents that go on; the last one returns token
ids.  ``folder`` holds the tables ``documents`` and ``labels``.

Every row is a document of its own, also if its doc_id is null or repeated.  An
empty table passes all stages and stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import exact_dedup, mixing, near_dedup, quality, tokens
from courtline.llm.queries import learning_labels
from courtline.session import new_work_folder
from courtline.sources.tables import read_table


ROW = "row_number_"


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects.

    Null and empty texts are judged as texts without words; of repeated rows all
    go or all stay.
    """
    scored = quality.score_quality(spark, docs, learning_labels(spark, folder))
    return scored.where(F.col("quality_score") >= 0.5).select(docs.columns)


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Adds a number that no other row has: the doc_id, or a new one if there are null or repeated ids."""
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn(ROW, F.col("doc_id").cast("long"))
    path = new_work_folder(spark, "numbered-documents")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _kept(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The numbered documents that stay of their groups."""
    return docs.join(groups.where("kept").select(F.col("doc_id").alias(ROW)), ROW, "left_semi").drop(ROW)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text; blanks make no difference, and null counts as empty."""
    docs = _numbered(spark, docs)
    return _kept(docs, exact_dedup.group_copies(spark, docs.select(F.col(ROW).alias("doc_id"), "text")))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles; texts without words stay."""
    docs = _numbered(spark, docs)
    rows = docs.select(F.col(ROW).alias("doc_id"), "text")
    return _kept(docs, near_dedup.near_duplicates(spark, rows, words=5, percent=80))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents until the sources have their target weights.

    A null source is one of its own.  Texts without words belong to no source's
    budget and go.
    """
    return mixing.mix_documents(spark, docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes every document, and decodes its ids to the text that a model will see.

    Returns doc_id, source, ids, n_tokens and that text.  The vocabulary lies in
    the folder that TOKENIZER_DIR names.
    """
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = tokens.encode_texts(spark, docs.select("doc_id", "source", "text"), file)
    # Written in between, so that no executor holds the workers of both steps at once.
    path = new_work_folder(spark, "token-ids")
    encoded.withColumn("n_tokens", F.expr("octet_length(ids) div 4")).write.parquet(path)
    return tokens.decode_ids(spark, spark.read.parquet(path), file)


STAGES = [
    ("quality", good_documents),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents``; each stage's result is written before the next one starts."""
    docs, work = read_table(spark, folder, "documents"), new_work_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
