"""Staging: rename and type landed logs, and rebuild staging in one pass.

Staged rows keep ``extracted_at`` (the landing time) while they move through
the incremental and streaming jobs; published staging tables drop it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.box_score import (
    cast_box_score, home_away_flag, parse_game_date, season_label, win_flag)
from courtside.operators.latest import latest_per_key
from courtside.schemas import (
    PLAYER_STAGING_COLUMNS, PLAYER_STAGING_KEY, TEAM_STAGING_COLUMNS, TEAM_STAGING_KEY)

LANDED_AT = "extracted_at"


def stage_team_game_logs(raw: DataFrame, keep_landing_time: bool = False) -> DataFrame:
    """One staged row per landed team-log row; no row is dropped."""
    cols = [
        F.col("GAME_ID").cast("string").alias("game_id"),
        F.col("TEAM_ID").cast("long").alias("team_id"),
        F.col("TEAM_ABBREVIATION").cast("string").alias("team_abbreviation"),
        F.col("TEAM_NAME").cast("string").alias("team_name"),
        F.col("SEASON_ID").cast("string").alias("season_id"),
        season_label(F.col("SEASON_ID")).alias("season"),
        parse_game_date(F.col("GAME_DATE")).alias("game_date"),
        F.col("MATCHUP").cast("string").alias("matchup"),
        win_flag(F.col("WL")).alias("is_win"),
        *cast_box_score(),
        home_away_flag(F.col("MATCHUP")).alias("home_away"),
    ]
    if keep_landing_time:
        cols.append(F.col("EXTRACTED_AT").alias(LANDED_AT))
    return raw.select(*cols)


def stage_player_game_logs(raw: DataFrame, keep_landing_time: bool = False) -> DataFrame:
    """One staged row per landed player-log row, did-not-play rows included."""
    cols = [
        F.col("GAME_ID").cast("string").alias("game_id"),
        F.col("PLAYER_ID").cast("long").alias("player_id"),
        F.col("PLAYER_NAME").cast("string").alias("player_name"),
        F.col("TEAM_ID").cast("long").alias("team_id"),
        F.col("TEAM_ABBREVIATION").cast("string").alias("team_abbreviation"),
        parse_game_date(F.col("GAME_DATE")).alias("game_date"),
        F.col("MATCHUP").cast("string").alias("matchup"),
        win_flag(F.col("WL")).alias("is_win"),
        *cast_box_score(),
        F.col("FANTASY_PTS").cast("double").alias("fantasy_points"),
    ]
    if keep_landing_time:
        cols.append(F.col("EXTRACTED_AT").alias(LANDED_AT))
    return raw.select(*cols)


def latest_team_rows(staged: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Latest landing per (game_id, team_id), keeping ``extracted_at``."""
    return latest_per_key(staged, [*extra_keys, *TEAM_STAGING_KEY], LANDED_AT, "team rows")


def latest_player_rows(staged: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Latest landing per (game_id, player_id), keeping ``extracted_at``."""
    return latest_per_key(staged, [*extra_keys, *PLAYER_STAGING_KEY], LANDED_AT, "player rows")


def full_refresh_team_logs(raw: DataFrame) -> DataFrame:
    """Team staging rebuilt from every landed row: latest landing per key wins."""
    staged = stage_team_game_logs(raw, keep_landing_time=True)
    return latest_team_rows(staged).select(*TEAM_STAGING_COLUMNS)


def full_refresh_player_logs(raw: DataFrame) -> DataFrame:
    """Player staging rebuilt from every landed row: latest landing per key wins."""
    staged = stage_player_game_logs(raw, keep_landing_time=True)
    return latest_player_rows(staged).select(*PLAYER_STAGING_COLUMNS)


def exclude_dnp(staged_players: DataFrame) -> DataFrame:
    """Drop did-not-play rows: minutes zero, negative or NULL."""
    return staged_players.filter(F.col("minutes") > 0)
