"""Scalar expressions that type and label landed box-score rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.schemas import MEASURES

# Game-date text: a calendar date, optionally followed by 'T' or a space and a
# time of day.
GAME_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?$"


def season_label(season_id: Column) -> Column:
    """'22024' -> '2024-25': characters 2-5, '-', last two digits of year + 1.

    The first character (season type) is ignored; '21999' gives '1999-00'.
    """
    year = F.substring(season_id, 2, 4)
    next_year = (year.cast("int") + 1).cast("string")
    return F.concat(year, F.lit("-"), F.substring(next_year, -2, 2))


def game_season(game_id: Column) -> Column:
    """'0022400000017' -> '2024-25': a game id's 4th and 5th characters end its start year.

    46 to 99 lie in the 1900s, 00 to 45 in the 2000s; ids without two digits there give NULL.
    """
    digits = F.substring(game_id, 4, 2)
    year = F.when(digits.rlike("^[0-9]{2}$"), digits.cast("int"))
    year = year + F.when(year >= 46, 1900).otherwise(2000)
    return F.concat(year.cast("string"), F.lit("-"), F.substring((year + 1).cast("string"), -2, 2))


def parse_game_date(text: Column) -> Column:
    """Game-date text to a date; NULL stays NULL and any other text fails.

    ``to_date`` alone ignores anything after the date, so the shape is checked
    first and a mismatch raises inside the job.
    """
    return (F.when(text.isNull(), F.lit(None).cast("date"))
            .when(text.rlike(GAME_DATE_PATTERN), F.to_date(F.substring(text, 1, 10)))
            .otherwise(F.raise_error(F.concat(F.lit("malformed game date: "), text))
                       .cast("date")))


def win_flag(wl: Column) -> Column:
    """True only for exactly 'W'; 'L', other text and NULL are false."""
    return wl.eqNullSafe(F.lit("W"))


def home_away_flag(matchup: Column) -> Column:
    """'home' when the matchup contains 'vs.' (case-sensitive), else 'away'."""
    return F.when(matchup.contains("vs."), F.lit("home")).otherwise(F.lit("away"))


def cast_box_score(prefix: str = "") -> list[Column]:
    """The 20 measures typed and renamed: counts to bigint, the rest to double."""
    return [F.col(prefix + raw).cast(dtype).alias(staged) for raw, staged, dtype in MEASURES]


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
