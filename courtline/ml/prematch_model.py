"""Predicting tour matches before they are played, from what was known of both players."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.ml import logistic

# What is unknown counts as even, and has an input of its own that says so.
INPUTS = {
    "rank": "ln(1 + coalesce(a_rank_points, 0)) - ln(1 + coalesce(b_rank_points, 0))",
    "points": "(coalesce(a_rank_points, 0) - coalesce(b_rank_points, 0)) / 1000",
    "form": "coalesce(a_form, 0.5) - coalesce(b_form, 0.5)",
    "surface": "coalesce(a_surface_share, 0.5) - coalesce(b_surface_share, 0.5)",
    "meetings": "(a_meetings_won - meetings / 2) / (meetings + 2)",
    "unranked": "int(a_rank_points IS NULL) - int(b_rank_points IS NULL)",
    "new": "int(a_form IS NULL) - int(b_form IS NULL)",
    "new_on_surface": "int(a_surface_share IS NULL) - int(b_surface_share IS NULL)",
}
OUTPUT = ["tour", "season", "tourney_id", "tourney_date", "round_no", "match_num", "player_a", "player_b", "a_won", "a_win"]


def train_and_score(
    known: DataFrame, model_path: str, train: tuple[int, int] = (2011, 2021), later: tuple[int, int] = (2022, 2025)
) -> DataFrame:
    """Trains on the seasons ``train`` of ``prematch_features`` and scores the seasons ``later`` with the saved model.

    ``a_win`` is the probability that player_a wins.  Missing features drop no
    row.  Beside the model, ``<model_path>-report`` holds the date, the scored
    rows, the accuracy and the share of the more common outcome as JSON.
    """
    logistic.fit_and_save(known.where(F.col("season").between(*train)), "a_won", INPUTS, model_path)
    scored = logistic.score(model_path, known.where(F.col("season").between(*later)), "a_win").select(*OUTPUT)
    report = scored.agg(
        F.lit(dt.date.today().isoformat()).alias("trained_on"),
        F.count(F.lit(1)).alias("scored_rows"),
        F.avg(((F.col("a_win") > 0.5) == F.col("a_won")).cast("int")).alias("accuracy"),
        F.greatest(F.avg(F.col("a_won").cast("int")), 1 - F.avg(F.col("a_won").cast("int"))).alias("majority_share"),
    )
    report.coalesce(1).write.json(f"{model_path}-report")
    return scored
