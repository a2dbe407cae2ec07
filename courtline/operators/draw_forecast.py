"""Forecasts of whole tournaments from a draw and the strengths of its players."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

DRAW = ["tour", "season", "draw_no"]


def draw_forecast(draws: DataFrame) -> DataFrame:
    """Every entrant's chance of getting through each round of their draw.

    ``draws`` has one row per entrant: tour, season, draw_no, player_no (from 1,
    without gaps), player_id and strength (above 0).  In the first round, number
    i of a full draw of S meets S + 1 - i, and the winner goes on under the
    smaller number; missing numbers are byes.  Strength a beats b with
    probability a / (a + b).  A draw of one player has no rounds.

    Draws are forecast in parallel, each in one task, which needs memory for the
    square of the number of its entrants (128 at the largest tournaments).
    """

    def play(draw: pd.DataFrame) -> pd.DataFrame:
        strength = draw["strength"].to_numpy("float64")
        beats = strength[:, None] / (strength[:, None] + strength)
        number, chance = draw["player_no"].to_numpy(), np.ones(len(draw))
        size = 1 << (len(draw) - 1).bit_length()
        rounds = [draw.iloc[:0].assign(round=0, win_chance=0.0)]
        while size > 1:
            meets = number[:, None] + number == size + 1
            chance = chance * np.where(meets.any(axis=1), (meets * beats) @ chance, 1.0)
            number = np.minimum(number, size + 1 - number)
            size //= 2
            rounds.append(draw.assign(round=len(rounds), win_chance=chance))
        return pd.concat(rounds[1:] or rounds)[[*DRAW, "player_id", "round", "player_no", "win_chance"]]

    schema = "tour string, season int, draw_no long, player_id long, round int, player_no int, win_chance double"
    return draws.groupBy(*DRAW).applyInPandas(play, schema)
