"""Bounded samples of rows from which models are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, most: int, by: str | None = None) -> DataFrame:
    """About ``most`` rows, dealt evenly to the values of the column ``by`` if there is one; all rows if there are fewer.

    A hash of doc_id decides, so the same rows give the same sample, and a
    large table needs no sort.
    """
    rank = (F.xxhash64(F.lit("sample"), "doc_id") / F.lit(2.0**64)) + 0.5
    if by is None:
        return rows.where(rank <= most / max(1, rows.count()))
    # There is one row per value here, so a single window over all of them is small.
    values = F.count(F.lit(1)).over(Window.partitionBy())
    shares = rows.groupBy(by).count().select(by, (most / values / F.col("count")).alias("share"))
    return rows.join(F.broadcast(shares), by).where(rank <= F.col("share")).drop("share")
