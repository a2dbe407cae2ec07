"""Filtering urls by explicit rules and by association rules mined from labelled urls.

Explicit rules name a host and the start of a path.  For the urls that no rule
decides, Spark's FP-growth finds combinations of url tokens that go with the
label ``block``; a combination that is frequent and reliable enough becomes a
filter rule.  Tokens that always come together count as one there, and any of
them satisfies a rule.  Each mined rule is looked up by its rarest token, so a url meets
only the rules that it has a chance to match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.line_dedup import ascii_lower

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
BLOCK, ALLOW = "block", "allow"

# (host, start of the path, verdict)
Rule = tuple[str, str, str]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if there is none."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def explicit_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (length, rule, verdict); null if none does.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    fitting = [
        F.when(
            ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path),
            F.struct(
                F.lit(len(rule_host + rule_path)).alias("length"),
                F.lit(rule_host + rule_path).alias("rule"),
                F.lit(verdict).alias("verdict"),
            ),
        )
        for rule_host, rule_path, verdict in rules
    ]
    return F.greatest(*fitting, F.lit(None), F.lit(None))


def url_tokens(host: Column, path: Column) -> Column:
    """A url's tokens: the labels of its host and the segments of its path, without those that are only numbers."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    segments = F.filter(F.split(path, "/"), lambda x: (x != "") & ~x.rlike(r"^[0-9]+(\.\w+)?$"))
    return F.array_distinct(F.concat(labels, F.transform(segments, lambda x: F.concat(F.lit("path:"), x))))


def token_items(labelled: DataFrame) -> DataFrame:
    """token and item: the first of all tokens that occur in exactly the same rows of ``labelled``.

    The number of rule candidates doubles with each token that goes with the same
    others, as the segments of a deep path do; as one item they add one.
    """
    row = F.xxhash64("tokens")
    places = [F.sum(row.bitwiseAND(F.lit(0xFFFFFFFF))), F.sum(F.shiftrightunsigned(row, 32)), F.count(F.lit(1))]
    found = labelled.select("tokens", F.explode("tokens").alias("token")).groupBy("token").agg(F.struct(*places).alias("places"))
    return found.select("token", F.min("token").over(Window.partitionBy("places")).alias("item"))


def with_items(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Adds items to ``rows``: the items of their tokens, for each distinct set of tokens; sets without any are left out."""
    sets = rows.select("tokens").distinct()
    found = sets.select("tokens", F.explode("tokens").alias("token")).join(items, "token")
    return rows.join(found.groupBy("tokens").agg(F.collect_set("item").alias("items")), "tokens")


def mine_block_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Combinations of items that go with the label ``block``: rule_items, rarest, confidence.

    ``labelled`` has items and label.  A combination must occur with the label
    in at least ``min_support`` of all labelled urls, and at least
    ``min_confidence`` of the labelled urls that hold it must be blocked.
    """
    baskets = labelled.select(F.concat("items", F.array(F.concat(F.lit("label:"), "label"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    counts = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    rules = model.associationRules.where(F.col("consequent")[0] == f"label:{BLOCK}")
    return (
        rules.select("antecedent", "confidence", F.explode("antecedent").alias("item"))
        .join(counts, "item")
        .groupBy(F.array_sort("antecedent").alias("rule_items"))
        .agg(F.min(F.struct("freq", "item"))["item"].alias("rarest"), F.max("confidence").alias("confidence"))
    )


def judge_urls(
    urls: DataFrame,
    rules: Sequence[Rule],
    min_support: float = 0.01,
    min_urls: int = 20,
    min_confidence: float = 0.95,
) -> DataFrame:
    """Allow or block every url.

    ``urls`` has page_id and url.  Returns one row per row: page_id, host,
    path, rule (the explicit rule that decided, else null), verdict, and
    confidence (of the best mined rule where one blocked the url).  The urls
    that explicit rules decide are the labels from which rules for all others
    are mined; a url that no rule of either kind fits is allowed.  A mined rule
    must rest on ``min_support`` of the labelled urls and on ``min_urls`` at
    least, so a handful of labels gives no rules by chance.  A null url,
    or one without ``://``, has an empty host and path and is allowed.  Rows
    that repeat are judged alike; an empty table gives an empty result.
    """
    parts = urls.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parts.select(
        "*",
        explicit_rule(F.col("host"), F.col("path"), rules).alias("explicit"),
        url_tokens(F.col("host"), F.col("path")).alias("tokens"),
    )
    labelled = judged.where("explicit is not null").select("tokens", F.col("explicit.verdict").alias("label"))
    if (labels := labelled.count()) < min_urls:
        blocked = judged.select("tokens").limit(0).withColumn("confidence", F.lit(0.0))
    else:
        items = token_items(labelled)
        mined = mine_block_rules(with_items(labelled, items), max(min_support, min_urls / labels), min_confidence)
        # Urls differ mostly in numbers, so the distinct token sets are few: match those, not the urls.
        blocked = (
            with_items(judged.where("explicit is null").select("tokens").distinct(), items)
            .select("tokens", "items", F.explode("items").alias("rarest"))
            .join(mined, "rarest")
            .where(F.size(F.array_except("rule_items", "items")) == 0)
            .groupBy("tokens")
            .agg(F.max("confidence").alias("confidence"))
        )
    return judged.join(blocked.withColumnRenamed("tokens", "blocked_tokens"), F.col("tokens") == F.col("blocked_tokens"), "left").select(
        "page_id",
        "host",
        "path",
        F.col("explicit.rule").alias("rule"),
        F.when(F.col("explicit").isNotNull(), F.col("explicit.verdict"))
        .when(F.col("confidence").isNotNull(), BLOCK)
        .otherwise(ALLOW)
        .alias("verdict"),
        F.when(F.col("explicit").isNull(), F.col("confidence")).alias("confidence"),
    )
