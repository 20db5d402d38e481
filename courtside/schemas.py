"""Declared tables: column names, types, NOT NULL rules and text lengths.

The raw tables mirror what the box-score source delivers (upper-case names).
Staging and mart columns are lower case.  ``Column.max_length`` is the
declared ``VARCHAR(n)`` limit; ``vector_size`` the fixed vector length.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = True
    max_length: int | None = None
    vector_size: int | None = None
    comment: str = ""


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    comment: str = ""
    extra: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def struct(self) -> T.StructType:
        return T.StructType([
            T.StructField(c.name, c.dtype, c.nullable,
                          {"comment": c.comment} if c.comment else {})
            for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


LONG = T.LongType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
FLOAT_VECTOR = T.ArrayType(T.FloatType())

DEFAULT_VECTOR_SIZE = 64


def _s(name, n, nullable=True, comment=""):
    return Column(name, STRING, nullable, max_length=n, comment=comment)


def _l(name, nullable=True, comment=""):
    return Column(name, LONG, nullable, comment=comment)


def _d(name, comment=""):
    return Column(name, DOUBLE, True, comment=comment)


RAW_TEAMS = TableSpec(
    "RAW_TEAMS",
    (
        _l("ID", False, "team id"),
        _s("FULL_NAME", 100, False),
        _s("ABBREVIATION", 5, False),
        _s("NICKNAME", 50),
        _s("CITY", 50),
        _s("STATE", 50),
        _l("YEAR_FOUNDED"),
    ),
    key=("ID",),
    comment="static team list",
)

# The 20 box-score measures shared by team and player logs, in source order
# for team logs (player logs put PTS first), with their staged names.
MEASURES = (
    ("MIN", "minutes", DOUBLE),
    ("PTS", "points", LONG),
    ("FGM", "fgm", LONG),
    ("FGA", "fga", LONG),
    ("FG_PCT", "fg_pct", DOUBLE),
    ("FG3M", "fg3m", LONG),
    ("FG3A", "fg3a", LONG),
    ("FG3_PCT", "fg3_pct", DOUBLE),
    ("FTM", "ftm", LONG),
    ("FTA", "fta", LONG),
    ("FT_PCT", "ft_pct", DOUBLE),
    ("OREB", "offensive_rebounds", LONG),
    ("DREB", "defensive_rebounds", LONG),
    ("REB", "rebounds", LONG),
    ("AST", "assists", LONG),
    ("STL", "steals", LONG),
    ("BLK", "blocks", LONG),
    ("TOV", "turnovers", LONG),
    ("PF", "personal_fouls", LONG),
    ("PLUS_MINUS", "plus_minus", DOUBLE),
)
MEASURE_TYPES = {raw: dtype for raw, _, dtype in MEASURES}

RAW_TEAM_GAME_LOGS = TableSpec(
    "RAW_TEAM_GAME_LOGS",
    (
        _s("SEASON_ID", 10, False, "2 + season start year"),
        _l("TEAM_ID", False, "references RAW_TEAMS.ID"),
        _s("TEAM_ABBREVIATION", 5),
        _s("TEAM_NAME", 100),
        _s("GAME_ID", 20, False, "kept as text, leading zeros"),
        _s("GAME_DATE", 20),
        _s("MATCHUP", 20),
        _s("WL", 1),
        _d("MIN"), _l("FGM"), _l("FGA"), _d("FG_PCT"), _l("FG3M"), _l("FG3A"),
        _d("FG3_PCT"), _l("FTM"), _l("FTA"), _d("FT_PCT"), _l("OREB"), _l("DREB"),
        _l("REB"), _l("AST"), _l("STL"), _l("BLK"), _l("TOV"), _l("PF"), _l("PTS"),
        _d("PLUS_MINUS"),
    ),
    key=("SEASON_ID", "TEAM_ID", "GAME_ID"),
    comment="team box scores of one season",
)

RAW_PLAYER_GAME_LOGS = TableSpec(
    "RAW_PLAYER_GAME_LOGS",
    (
        _s("GAME_ID", 20, False),
        _l("PLAYER_ID", False),
        _s("PLAYER_NAME", 100),
        _l("TEAM_ID", comment="references RAW_TEAMS.ID"),
        _s("TEAM_ABBREVIATION", 5),
        _s("GAME_DATE", 20),
        _s("MATCHUP", 20),
        _s("WL", 1),
        _d("MIN"), _l("PTS"), _l("FGM"), _l("FGA"), _d("FG_PCT"), _l("FG3M"),
        _l("FG3A"), _d("FG3_PCT"), _l("FTM"), _l("FTA"), _d("FT_PCT"), _l("OREB"),
        _l("DREB"), _l("REB"), _l("AST"), _l("STL"), _l("BLK"), _l("TOV"), _l("PF"),
        _d("PLUS_MINUS"), _d("FANTASY_PTS"),
    ),
    key=("GAME_ID", "PLAYER_ID"),
    comment="player box scores of one season",
)

# Player-log columns kept from an extract, in this order.
PLAYER_LOG_ALLOWLIST = tuple(RAW_PLAYER_GAME_LOGS.names)

EMBEDDINGS = TableSpec(
    "EMBEDDINGS",
    (
        _s("ENTITY_TYPE", 20, False, "team or player"),
        _l("ENTITY_ID", False),
        _s("ENTITY_NAME", 100, False),
        _s("SUMMARY", 2000, False),
        Column("EMBEDDING", FLOAT_VECTOR, False, vector_size=DEFAULT_VECTOR_SIZE),
        Column("EMBEDDED_AT", T.TimestampNTZType(), False),
    ),
    key=("ENTITY_TYPE", "ENTITY_ID"),
    comment="entity summaries and their vectors",
)

RAW_TABLES = {t.name: t for t in (RAW_TEAMS, RAW_TEAM_GAME_LOGS, RAW_PLAYER_GAME_LOGS, EMBEDDINGS)}

# Staged columns.
TEAM_STAGING_COLUMNS = (
    ["game_id", "team_id", "team_abbreviation", "team_name", "season_id", "season",
     "game_date", "matchup", "is_win"]
    + [staged for _, staged, _ in MEASURES]
    + ["home_away"]
)
PLAYER_STAGING_COLUMNS = (
    ["game_id", "player_id", "player_name", "team_id", "team_abbreviation",
     "game_date", "matchup", "is_win"]
    + [staged for _, staged, _ in MEASURES]
    + ["fantasy_points"]
)
TEAM_STAGING_KEY = ("game_id", "team_id")
PLAYER_STAGING_KEY = ("game_id", "player_id")

TEAM_MART_KEY = ("team_id", "team_abbreviation", "team_name", "season")
PLAYER_MART_KEY = ("player_id", "player_name", "team_id", "team_abbreviation")

TEAM_MART_COLUMNS = list(TEAM_MART_KEY) + [
    "games_played", "wins", "losses", "win_pct", "avg_points", "avg_fg_pct",
    "avg_fg3_pct", "avg_ft_pct", "avg_rebounds", "avg_offensive_rebounds",
    "avg_defensive_rebounds", "avg_assists", "avg_steals", "avg_blocks",
    "avg_turnovers", "avg_plus_minus", "home_win_pct", "away_win_pct",
    "win_pct_rank", "scoring_rank", "net_rating_rank",
]
PLAYER_MART_COLUMNS = list(PLAYER_MART_KEY) + [
    "games_played", "avg_minutes", "ppg", "rpg", "apg", "spg", "bpg", "topg",
    "avg_plus_minus", "fg_pct", "fg3_pct", "ft_pct", "true_shooting_pct",
    "possession_actions_per_game", "wins", "avg_fantasy_pts", "ppg_rank", "ts_pct_rank",
]

PLAYER_SEASON_KEY = (*PLAYER_MART_KEY, "season")
PLAYER_SEASON_COLUMNS = [*PLAYER_SEASON_KEY, *PLAYER_MART_COLUMNS[len(PLAYER_MART_KEY):]]
