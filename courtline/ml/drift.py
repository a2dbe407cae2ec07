"""How far the model's features have moved since the seasons that it was trained on."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.features import SEASON_OFFSET

NOT_COMPARED = ("match_id", "winner", "year")


def feature_drift(features: DataFrame, training: Iterable[int] = range(2011, 2022), later: Iterable[int] = range(2022, 2026)) -> DataFrame:
    """Per feature and later season: the largest gap between its distribution and that of the training seasons.

    The gap (Kolmogorov-Smirnov distance) is 0 for equal distributions and 1 for
    values that don't overlap; it is null without training rows.  Seasons
    without rows are left out.

    Values are rounded to 6 decimals and counted first.  All features lie in
    small ranges, so a feature has a bounded number of values to go through in
    order, however many matches there are.
    """
    training, later = list(training), list(later)
    season = F.col("year") + SEASON_OFFSET
    names = [c for c in features.columns if c not in NOT_COMPARED]
    # Adding 0 makes -0.0 and 0.0 one value.
    values = [F.struct(F.lit(c).alias("feature"), (F.round(F.col(c).cast("double"), 6) + 0.0).alias("value")) for c in names]
    groups = {"training": season.isin(training), **{str(s): season == s for s in later}}
    counts = (
        features.where(season.isin(training + later))
        .select("year", F.inline(F.array(*values)))
        .groupBy("feature", "value")
        .agg(*[F.count_if(rows).alias(name) for name, rows in groups.items()])
    )
    up_to = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shares = counts.select("feature", *groups, *[F.try_divide(F.sum(g).over(up_to), F.sum(g).over(whole)).alias(f"{g}_share") for g in groups])
    gaps = shares.groupBy("feature").agg(
        F.array(
            *[
                F.struct(
                    F.lit(s).alias("season"),
                    F.sum(str(s)).alias("matches"),
                    F.max(F.abs(F.col(f"{s}_share") - F.col("training_share"))).alias("drift"),
                )
                for s in later
            ]
        ).alias("seasons")
    )
    return gaps.select("feature", F.inline("seasons")).where("matches > 0")
