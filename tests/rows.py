"""Small hand-built landed rows for tests (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

TEAM_LOG_SCHEMA = T.StructType([
    T.StructField("SEASON_ID", T.StringType()), T.StructField("TEAM_ID", T.LongType()),
    T.StructField("TEAM_ABBREVIATION", T.StringType()), T.StructField("TEAM_NAME", T.StringType()),
    T.StructField("GAME_ID", T.StringType()), T.StructField("GAME_DATE", T.StringType()),
    T.StructField("MATCHUP", T.StringType()), T.StructField("WL", T.StringType()),
    T.StructField("MIN", T.DoubleType()),
    *[T.StructField(c, T.LongType()) for c in ("FGM", "FGA")], T.StructField("FG_PCT", T.DoubleType()),
    *[T.StructField(c, T.LongType()) for c in ("FG3M", "FG3A")], T.StructField("FG3_PCT", T.DoubleType()),
    *[T.StructField(c, T.LongType()) for c in ("FTM", "FTA")], T.StructField("FT_PCT", T.DoubleType()),
    *[T.StructField(c, T.LongType()) for c in ("OREB", "DREB", "REB", "AST", "STL", "BLK", "TOV", "PF", "PTS")],
    T.StructField("PLUS_MINUS", T.DoubleType()), T.StructField("VIDEO_AVAILABLE", T.LongType()),
    T.StructField("EXTRACTED_AT", T.TimestampType()),
])

PLAYER_LOG_SCHEMA = T.StructType([
    T.StructField("GAME_ID", T.StringType()), T.StructField("PLAYER_ID", T.LongType()),
    T.StructField("PLAYER_NAME", T.StringType()), T.StructField("TEAM_ID", T.LongType()),
    T.StructField("TEAM_ABBREVIATION", T.StringType()), T.StructField("GAME_DATE", T.StringType()),
    T.StructField("MATCHUP", T.StringType()), T.StructField("WL", T.StringType()),
    T.StructField("MIN", T.DoubleType()), T.StructField("PTS", T.LongType()),
    *[T.StructField(c, T.LongType()) for c in ("FGM", "FGA")], T.StructField("FG_PCT", T.DoubleType()),
    *[T.StructField(c, T.LongType()) for c in ("FG3M", "FG3A")], T.StructField("FG3_PCT", T.DoubleType()),
    *[T.StructField(c, T.LongType()) for c in ("FTM", "FTA")], T.StructField("FT_PCT", T.DoubleType()),
    *[T.StructField(c, T.LongType()) for c in ("OREB", "DREB", "REB", "AST", "STL", "BLK", "TOV", "PF")],
    T.StructField("PLUS_MINUS", T.DoubleType()), T.StructField("FANTASY_PTS", T.DoubleType()),
    T.StructField("NICKNAME", T.StringType()), T.StructField("VIDEO_AVAILABLE", T.LongType()),
    T.StructField("EXTRACTED_AT", T.TimestampType()),
])

LANDED = dt.datetime(2025, 1, 10, 9, 0, 0)


def team_row(game, team, abbr, date, matchup, wl, pts, plus_minus, season="22024", landed=LANDED,
             fga=80, fta=20, ftm=15):
    return (season, team, abbr, f"{abbr} Club", game, date, matchup, wl, 240.0,
            40, fga, 0.5, 10, 30, 0.333, ftm, fta, 0.75, 10, 30, 40, 20, 5, 3, 12, 18, pts,
            plus_minus, 1, landed)


def player_row(game, player, team, abbr, minutes, pts, fga, fta, tov, wl="W", date="2025-01-01",
               landed=LANDED, name=None, plus_minus=1.0):
    return (game, player, name or f"Player {player}", team, abbr, date, f"{abbr} vs. XXX", wl, minutes, pts,
            fga // 2, fga, 0.5 if fga else None, 0, 0, None, fta // 2, fta, 0.5 if fta else None,
            1, 2, 3, 4, 1, 0, tov, 2, plus_minus, 20.0, "Nick", 1, landed)


def team_logs(spark, rows):
    return spark.createDataFrame(rows, TEAM_LOG_SCHEMA)


def player_logs(spark, rows):
    return spark.createDataFrame(rows, PLAYER_LOG_SCHEMA)
