"""Named jobs over a folder of corpus tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import (
    exact_dedup,
    filter_audit,
    languages,
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    quality,
    token_counts,
    tokens,
    url_filter,
    vector_search,
)
from courtline.sources.tables import read_table, table_path


def frequent_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many lines it has, how many are dropped as frequent, and the digest of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cleaned = line_dedup.drop_frequent_lines(spark, docs, min_docs=10, min_chars=1)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the copy that stays for its text, and how many copies there are."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    groups = exact_dedup.group_copies(spark, docs)
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the words that the mix takes of it, with its source's size and budget."""
    docs = read_table(spark, folder, "documents")
    sized = docs.select("doc_id", "source", mixing.word_count(docs.text).alias("size"))
    return mixing.mixing_plan(spark, sized, weights=(1, 2, 3), max_repeats=3)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector among all others, in whole 1/256 steps."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return vector_search.top_k(spark, rows, is_query=F.col("vec_id") % 50 == 0, k=5, scale=256)


# Hosts and path starts with a settled verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path and verdict, with the explicit rule that decided it, if any."""
    return url_filter.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)


def token_ids(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Per document: the number of its tokens, and digests of its ids and of the text they decode to.

    The vocabulary lies in ``tokenizer_folder``, by default the folder that
    TOKENIZER_DIR names.
    """
    file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    decoded = tokens.decode_ids(spark, tokens.encode_texts(spark, docs, file), file)
    return decoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def token_totals(spark: SparkSession, folder: str, tokenizer_folder: str | None = None, most_tokens: int = 2048) -> DataFrame:
    """Per document: its bytes and tokens, and whether it has more than ``most_tokens``.

    The vocabulary lies in ``tokenizer_folder``, by default the folder that
    TOKENIZER_DIR names.
    """
    file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    docs = read_table(spark, folder, "documents").select("doc_id", n_bytes, "text")
    return token_counts.count_tokens(spark, docs, file).select("*", (F.col("n_tokens") > most_tokens).alias("over_limit"))


def filter_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, order of the five filters and step: how many documents stay, go and are lost there."""
    return filter_audit.audit_filters(spark, table_path(folder, "documents"), read_table(spark, folder, "labels"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its group of near copies by two-word shingles, and whether it is the one that stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return near_dedup.near_duplicates(spark, docs, words=2, percent=80)


def _remainder(doc_id: Column, parts: int) -> Column:
    """Deals documents into parts by their id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts


def _label_held_out() -> Column:
    return _remainder(F.col("doc_id"), 3) == 1


def learning_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The quality labels to learn from; a third of all is held out for tests."""
    return read_table(spark, folder, "labels").where(~_label_held_out()).select("doc_id", "quality")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its quality score, and whether its label was held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score_quality(spark, docs, learning_labels(spark, folder))
    return scored.select(
        "doc_id",
        _label_held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its predicted language, and whether its own label was held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = _remainder(F.col("doc_id"), 4) == 2
    labelled = docs.where(~held_out).select("doc_id", "text", "lang")
    found = languages.tell_languages(spark, docs.select("doc_id", "text"), labelled)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_share").alias("score"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the licence of its strongest notice (null without one), how well that fits, and all notices."""
    found = licenses.find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    strongest = F.get("notices", F.lit(0))
    return found.select(
        "doc_id",
        strongest["license"].alias("license"),
        strongest["dice"].alias("score"),
        F.size("notices").alias("n_notices"),
        "notices",
    )
