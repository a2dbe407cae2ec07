"""Linking slam matches to tour results, to give point data player ids and winners."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions import codes
from courtline.operators import slams
from courtline.schemas import EVENT_KEY


@lru_cache(maxsize=1)
def accented_letters() -> tuple[str, str]:
    """All letters that are a plain character with accents, and those plain characters in the same order."""
    accented, plain = [], []
    for letter in map(chr, range(0x80, sys.maxunicode + 1)):
        parts = unicodedata.normalize("NFD", letter)
        base = [c for c in parts if not unicodedata.category(c).startswith("M")]
        if parts != letter and len(base) == 1:
            accented.append(letter)
            plain.append(base[0])
    return "".join(accented), "".join(plain)


def folded_name_key(name: Column | str) -> Column:
    """A name's key without accents, case and extra spaces: 'É. Bell' and 'Emma  Bell' both give 'e bell'."""
    bare = F.regexp_replace(F.translate(F.col(name) if isinstance(name, str) else name, *accented_letters()), r"\p{M}+", "")
    return codes.name_key(F.regexp_replace(F.trim(F.lower(bare)), " +", " "))


def match_player_link(slam_matches: DataFrame, tour_matches: DataFrame) -> DataFrame:
    """Each slam match's player ids and winner, from the tour result of the same event, round and players.

    Names are compared by ``folded_name_key``, in either order.  ``candidates``
    counts the different answers that the tour results give; only a single one is
    taken.  If both players have the same key, either may be player 1, which makes
    two answers.
    """
    def keys(first: str, second: str) -> dict[str, Column]:
        return {"low": F.least(first, second), "high": F.greatest(first, second)}

    matches = (
        slams.slam_draw_matches(slam_matches)
        .dropDuplicates(["match_id"])
        .select("match_id", *EVENT_KEY, F.substring("match_id", -3, 1).alias("round"), *[folded_name_key(f"player{i}").alias(f"key{i}") for i in (1, 2)])
    )
    results = slams.slam_ranks(
        tour_matches, "winner_id", "loser_id", codes.round_number("round").cast("string").alias("round")
    ).select(*EVENT_KEY, "round", "winner_id", "loser_id", *[folded_name_key(f"{side}_name").alias(side) for side in ("winner", "loser")])

    def answer(winner: int) -> Column:
        """The ids and winner if player ``winner`` of the match won, provided that the names allow it."""
        own, other = f"key{winner}", f"key{3 - winner}"
        ids = ["winner_id", "loser_id"] if winner == 1 else ["loser_id", "winner_id"]
        fields = [F.col(name).alias(f"player{i}_id") for i, name in enumerate(ids, 1)]
        return F.when((F.col(own) == F.col("winner")) & (F.col(other) == F.col("loser")), F.struct(*fields, F.lit(winner).alias("winner")))

    fits = (
        matches.where("key1 IS NOT NULL AND key2 IS NOT NULL")
        .withColumns(keys("key1", "key2"))
        .join(results.where("winner IS NOT NULL AND loser IS NOT NULL").withColumns(keys("winner", "loser")), [*EVENT_KEY, "round", "low", "high"])
        .select("match_id", F.explode(F.array_compact(F.array(answer(1), answer(2)))).alias("answer"))
        .groupBy("match_id")
        .agg(F.collect_set("answer").alias("answers"))
    )
    only = F.when(F.size("answers") == 1, F.col("answers")[0])
    return matches.join(fits, "match_id", "left").select(
        "match_id",
        F.when(F.col("answers").isNull(), 0).otherwise(F.size("answers")).cast("long").alias("candidates"),
        only["player1_id"].alias("player1_id"),
        only["player2_id"].alias("player2_id"),
        only["winner"].cast("int").alias("winner"),
    )
