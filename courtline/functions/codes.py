"""Column expressions for codes, keys and parsed values.

Everything here builds a ``Column`` from built-in Spark functions, so it runs
inside whole-stage code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tournament level letter -> level code; any other letter, or none, is 0.
LEVEL_CODES = {"A": 1, "M": 2, "F": 3, "G": 4}

# Round name -> round number; any other round name, or none, is 0.
ROUND_NUMBERS = {"R128": 1, "R64": 2, "R32": 3, "R16": 4, "QF": 5, "SF": 6, "F": 7, "RR": 5}

# Slam slug -> court surface; slugs not listed play on hard courts.
SLAM_SURFACES = {"frenchopen": "clay", "wimbledon": "grass"}

# Court surface -> numeric model feature.
SURFACE_CODES = {"clay": -1, "hard": 0, "grass": 1}

# Lower-cased tournament name on tour rows -> slam slug.
SLAM_TOURNAMENT_SLUGS = {
    "australian open": "ausopen",
    "roland garros": "frenchopen",
    "wimbledon": "wimbledon",
    "us open": "usopen",
}

SLAM_SLUGS = ("ausopen", "frenchopen", "wimbledon", "usopen")
TOURS = ("atp", "wta")

_TOUR_FILE = r"^([A-Za-z]+)_matches_([0-9]+)\.csv$"
_SLAM_FILE = r"^([0-9]+)-([^-]+)-"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(mapping: dict, key: Column, default=None) -> Column:
    """Look ``key`` up in a literal map; a missing key gives ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*pairs), key)
    return found if default is None else F.coalesce(found, F.lit(default))


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


# --- file names -------------------------------------------------------------


def tour_of_tour_file(source_file: Column | str) -> Column:
    """'wta_matches_2019.csv' -> 'wta' (lower case); null when not that form."""
    return F.lower(_nonempty(F.regexp_extract(_col(source_file), _TOUR_FILE, 1)))


def season_of_tour_file(source_file: Column | str) -> Column:
    """'wta_matches_2019.csv' -> 2019; null when not that form."""
    return _nonempty(F.regexp_extract(_col(source_file), _TOUR_FILE, 2)).cast("int")


def season_of_slam_file(source_file: Column | str) -> Column:
    """'2019-ausopen-points.csv' -> 2019."""
    return _nonempty(F.regexp_extract(_col(source_file), _SLAM_FILE, 1)).cast("int")


def slam_of_slam_file(source_file: Column | str) -> Column:
    """'2019-ausopen-points.csv' -> 'ausopen'."""
    return _nonempty(F.regexp_extract(_col(source_file), _SLAM_FILE, 2))


# --- tour rows --------------------------------------------------------------


def tourney_timestamp(tourney_date: Column | str) -> Column:
    """'20190114' or '2019-01-14' -> midnight timestamp without zone.

    Null stays null; text that is not a date raises (ANSI mode).
    """
    return F.to_timestamp_ntz(F.replace(_col(tourney_date), F.lit("-"), F.lit("")), F.lit("yyyyMMdd"))


def tourney_date_is_valid(tourney_date: Column | str) -> Column:
    """True when the text, hyphens removed, is a calendar date in yyyyMMdd form."""
    digits = F.replace(_col(tourney_date), F.lit("-"), F.lit(""))
    return (
        _col(tourney_date).isNotNull()
        & digits.rlike(r"^[0-9]{8}$")
        & F.try_to_timestamp(digits, F.lit("yyyyMMdd")).isNotNull()
    )


def level_code(tourney_level: Column | str) -> Column:
    return _lookup(LEVEL_CODES, _col(tourney_level), 0)


def round_number(round_name: Column | str) -> Column:
    return _lookup(ROUND_NUMBERS, _col(round_name), 0)


def sets_played(score: Column | str) -> Column:
    """Pieces of the score split on single spaces, less one for an early end.

    Empty pieces count (a doubled or trailing space adds one); an unfinished
    set or 'DEF' counts as a piece.  A null score gives 0.
    """
    s = _col(score)
    ended_early = s.endswith("RET") | s.endswith("W/O") | F.lower(s).endswith("walkover")
    return F.coalesce(
        (F.size(F.split(s, " ", -1)) - ended_early.cast("int")).cast("long"), F.lit(0).cast("long")
    )


# --- slam match lists and point logs ------------------------------------------


def slam_slug(slam_name: Column | str) -> Column:
    """'Australian Open' -> 'ausopen'; others lower-cased with spaces removed."""
    lowered = F.lower(_col(slam_name))
    return F.when(lowered == "australian open", F.lit("ausopen")).otherwise(F.replace(lowered, F.lit(" "), F.lit("")))


def surface_of_slug(slug: Column | str) -> Column:
    return _lookup(SLAM_SURFACES, _col(slug), "hard")


def match_number(match_id: Column | str) -> Column:
    """Third hyphen-separated piece of a match id; null when there is none."""
    return F.try_element_at(F.split(_col(match_id), "-", -1), F.lit(3))


def draw_tour(match_num: Column | str) -> Column:
    """'MS...' or '1...' -> 'atp'; 'WS...' or '2...' -> 'wta'; other draws null."""
    m = _col(match_num)
    return (
        F.when(m.startswith("MS") | m.startswith("1"), F.lit("atp"))
        .when(m.startswith("WS") | m.startswith("2"), F.lit("wta"))
    )


def round_of_match_id(match_id: Column | str) -> Column:
    """Third character from the end of the match id, as an integer."""
    return F.substring(_col(match_id), -3, 1).cast("int")


def score_value(score: Column | str) -> Column:
    """Game score text -> int; 'AD' is 45; other text must be an integer."""
    s = _col(score)
    return F.when(s == "AD", F.lit(45)).otherwise(s.cast("int"))


def point_number(text: Column | str) -> Column:
    """Point number text -> int; text starting with '0' ('0X', '0Y') is 0."""
    s = _col(text)
    return F.when(s.startswith("0"), F.lit(0)).otherwise(s.cast("int"))


def name_key(name: Column | str) -> Column:
    """Cut the first word of a name to its first character.

    'Ana Bell' and 'A. Bell' both give 'A Bell'.  An empty name, or one that
    starts with a space, is unchanged; no case or accent folding.
    """
    return F.regexp_replace(_col(name), r"^([^ ])[^ ]*", "$1")


def serve_value(indicator: Column | str, number: Column | str) -> Column:
    """Serve (1 first, 2 second) from whichever of the two columns is filled."""
    return F.coalesce(_col(indicator), _col(number))


def serve_mph(mph: Column | str, kmh: Column | str) -> Column:
    """Serve speed in mph; from km/h (truncated) when mph is missing."""
    return F.coalesce(_col(mph).cast("long"), (_col(kmh).cast("long") / F.lit(1.60934)).cast("long"))


def surface_code(surface: Column | str) -> Column:
    """clay -1, hard 0, grass 1; any other non-null surface raises."""
    s = _col(surface)
    return (
        F.when(s.isNull(), F.lit(None).cast("int"))
        .when(s == "clay", F.lit(-1))
        .when(s == "hard", F.lit(0))
        .when(s == "grass", F.lit(1))
        .otherwise(F.raise_error(F.concat(F.lit("unknown surface: "), s)).cast("int"))
    )


def label_lookup_key(match_id: Column | str) -> Column:
    """Label-file key: the first 'MS' becomes '1' and the first 'WS' becomes '2'."""
    men = F.regexp_replace(_col(match_id), r"^(.*?)MS", "$11")
    return F.regexp_replace(men, r"^(.*?)WS", "$12")


def label_side(winner: Column | str) -> Column:
    """Label-file winner (1 player 1, 0 player 2) -> side number 1 or 2."""
    w = _col(winner)
    return F.when(w == 0, F.lit(2)).otherwise(w)


def holdout_bucket(match_id: Column | str, seed: int = 0) -> Column:
    """Unsigned value of the first 8 hex digits of md5('<seed>:' + match_id).

    Depends on nothing but the id, so splits and folds are the same under any
    partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(match_id)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def row_hash(columns: list[str], seed: int = 0) -> Column:
    """A 64-bit hash of a row's values that also tells which of them are null."""
    return F.xxhash64(F.lit(seed), *columns, *[F.col(c).isNull() for c in columns])
