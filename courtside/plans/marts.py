"""Season marts: one grouped aggregate each, then ranks.

All conditional counts, sums and means of a mart come out of a single
partial + final hash aggregate.  Means and ratios are rounded exactly (see
``functions.rounding``); ranks are taken on the rounded values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.config import checkpointed
from courtside.functions.box_score import game_season
from courtside.functions.rounding import mean_parts, micro_units, rounded_mean, rounded_quotient
from courtside.operators.ranking import rank_measures, rank_within
from courtside.plans.staging import exclude_dnp
from courtside.schemas import (
    PLAYER_MART_COLUMNS, PLAYER_MART_KEY, PLAYER_SEASON_COLUMNS, PLAYER_SEASON_KEY, TEAM_MART_COLUMNS, TEAM_MART_KEY)

MIN_QUALIFIED_GAMES = 10

# Team mart means: (output column, staged column, decimal places).
TEAM_MEANS = (
    ("avg_points", "points", 1),
    ("avg_fg_pct", "fg_pct", 3),
    ("avg_fg3_pct", "fg3_pct", 3),
    ("avg_ft_pct", "ft_pct", 3),
    ("avg_rebounds", "rebounds", 1),
    ("avg_offensive_rebounds", "offensive_rebounds", 1),
    ("avg_defensive_rebounds", "defensive_rebounds", 1),
    ("avg_assists", "assists", 1),
    ("avg_steals", "steals", 1),
    ("avg_blocks", "blocks", 1),
    ("avg_turnovers", "turnovers", 1),
    ("avg_plus_minus", "plus_minus", 1),
)

# Player mart means: (output column, staged column, decimal places).
PLAYER_MEANS = (
    ("avg_minutes", "minutes", 1),
    ("ppg", "points", 1),
    ("rpg", "rebounds", 1),
    ("apg", "assists", 1),
    ("spg", "steals", 1),
    ("bpg", "blocks", 1),
    ("topg", "turnovers", 1),
    ("avg_plus_minus", "plus_minus", 1),
    ("fg_pct", "fg_pct", 3),
    ("fg3_pct", "fg3_pct", 3),
    ("ft_pct", "ft_pct", 3),
    ("avg_fantasy_pts", "fantasy_points", 1),
)


def merge_totals(parts: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Add up totals of the same ``key``; keys left without a game are dropped.

    Totals are integer sums and counts, so rows that staging replaced are taken
    out again exactly by adding their totals with the opposite sign.
    """
    sums = [F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in parts.columns if c not in key]
    return parts.groupBy(*key).agg(*sums).filter("games_played > 0").select(*parts.columns)


def negated(totals: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Totals with the opposite sign, to take rows out with ``merge_totals``."""
    return totals.select(*[F.col(c) if c in key else (-F.col(c)).alias(c) for c in totals.columns])


def team_totals(staged_teams: DataFrame) -> DataFrame:
    """Sums and counts per team season that the mart is worked out from."""
    home = F.col("home_away") == "home"
    away = F.col("home_away") == "away"
    win = F.col("is_win")
    parts = [p for out, src, _ in TEAM_MEANS for p in mean_parts(F.col(src), out)]
    return staged_teams.groupBy(*TEAM_MART_KEY).agg(
        F.count(F.lit(1)).alias("games_played"),
        F.count_if(win).alias("wins"),
        F.count_if(home & win).alias("_home_wins"),
        F.count_if(home).alias("_home_games"),
        F.count_if(away & win).alias("_away_wins"),
        F.count_if(away).alias("_away_games"),
        *parts,
    )


def team_stats_from_totals(totals: DataFrame) -> DataFrame:
    """Record, means and venue splits per team season, before ranking."""
    return totals.select(
        *TEAM_MART_KEY,
        F.col("games_played"),
        F.col("wins"),
        (F.col("games_played") - F.col("wins")).alias("losses"),
        rounded_quotient(F.col("wins"), F.col("games_played"), 3).alias("win_pct"),
        *[rounded_mean(out, places).alias(out) for out, _, places in TEAM_MEANS],
        rounded_quotient(F.col("_home_wins"), F.col("_home_games"), 3).alias("home_win_pct"),
        rounded_quotient(F.col("_away_wins"), F.col("_away_games"), 3).alias("away_win_pct"),
    )


def team_season_aggregates(staged_teams: DataFrame) -> DataFrame:
    """Record, means and venue splits of staged rows, before ranking."""
    return team_stats_from_totals(team_totals(staged_teams))


def add_team_ranks(team_stats: DataFrame) -> DataFrame:
    """Within-season ranks on the rounded win rate, scoring and margin.

    A season holds one row per team, so the window partitions stay small;
    all three ranks share one exchange on ``season``.
    """
    return team_stats.select(
        "*",
        rank_within("win_pct", ["season"]).alias("win_pct_rank"),
        rank_within("avg_points", ["season"]).alias("scoring_rank"),
        rank_within("avg_plus_minus", ["season"]).alias("net_rating_rank"),
    )


def rank_teams(team_stats: DataFrame) -> DataFrame:
    """The 25-column team season mart from its rows without ranks."""
    return add_team_ranks(team_stats).select(*TEAM_MART_COLUMNS)


def team_season_stats(staged_teams: DataFrame) -> DataFrame:
    """The 25-column team season mart."""
    return rank_teams(team_season_aggregates(staged_teams))


def player_totals(staged_players: DataFrame, key: tuple[str, ...] = PLAYER_MART_KEY) -> DataFrame:
    """Sums and counts per ``key`` that the player mart is worked out from; games not played are left out."""
    played = exclude_dnp(staged_players)
    parts = [p for out, src, _ in PLAYER_MEANS for p in mean_parts(F.col(src), out)]
    return played.groupBy(*key).agg(
        F.count(F.lit(1)).alias("games_played"),
        F.count_if(F.col("is_win")).alias("wins"),
        F.sum("points").alias("_pts"),
        F.sum("fga").alias("_fga"),
        F.sum("fta").alias("_fta"),
        F.sum("turnovers").alias("_tov"),
        F.count("fga").alias("_fga__c"),
        F.count("fta").alias("_fta__c"),
        *parts,
    )


def player_stats_from_totals(totals: DataFrame, key: tuple[str, ...] = PLAYER_MART_KEY) -> DataFrame:
    """Games, wins, means and shooting ratios per ``key``."""
    # A sum of no values is missing, not 0.
    pts, fga, fta, tov = (F.when(F.col(count) > 0, F.col(total)) for total, count in (
        ("_pts", "ppg__c"), ("_fga", "_fga__c"), ("_fta", "_fta__c"), ("_tov", "topg__c")))
    # 0.44 is exact: scale by 100 so numerator and divisor stay integral.
    ts_num = pts * 100
    ts_den = fga * 200 + fta * 88
    pa_num = fga * 100 + fta * 44 + tov * 100
    pa_den = F.col("games_played") * 100
    return totals.select(
        *key,
        "games_played",
        "wins",
        *[rounded_mean(out, places).alias(out) for out, _, places in PLAYER_MEANS],
        rounded_quotient(ts_num, ts_den, 3).alias("true_shooting_pct"),
        rounded_quotient(pa_num, pa_den, 1).alias("possession_actions_per_game"),
    )


def player_aggregates(staged_players: DataFrame, key: tuple[str, ...] = PLAYER_MART_KEY) -> DataFrame:
    """The player mart without ranks, per ``key``: by default per player and team, seasons blended."""
    return player_stats_from_totals(player_totals(staged_players, key), key)


def add_player_ranks(player_stats: DataFrame, min_games: int = MIN_QUALIFIED_GAMES,
                     within: tuple[str, ...] = ()) -> DataFrame:
    """Ranks over the whole table, or ``within`` groups; shown only for players with ``min_games``."""
    # The ranks need the rows twice; the aggregates behind them are worked out once.
    ranked = rank_measures(checkpointed(player_stats), {"ppg": "_ppg_rank", "true_shooting_pct": "_ts_rank"}, within=within)
    qualified = F.col("games_played") >= min_games
    return ranked.withColumn("ppg_rank", F.when(qualified, F.col("_ppg_rank"))) \
        .withColumn("ts_pct_rank", F.when(qualified, F.col("_ts_rank"))) \
        .drop("_ppg_rank", "_ts_rank")


def rank_players(player_stats: DataFrame, min_games: int = MIN_QUALIFIED_GAMES) -> DataFrame:
    """The 22-column player mart from its rows without ranks."""
    return add_player_ranks(player_stats, min_games).select(*PLAYER_MART_COLUMNS)


def player_season_stats(staged_players: DataFrame, min_games: int = MIN_QUALIFIED_GAMES) -> DataFrame:
    """The 22-column player mart."""
    return rank_players(player_aggregates(staged_players), min_games)


def player_season_splits(staged_players: DataFrame, min_games: int = MIN_QUALIFIED_GAMES) -> DataFrame:
    """The player mart with a row per season; ranks compare players of one season."""
    by_season = staged_players.withColumn("season", game_season(F.col("game_id")))
    return add_player_ranks(player_aggregates(by_season, PLAYER_SEASON_KEY), min_games,
                            within=("season",)).select(*PLAYER_SEASON_COLUMNS)


def rolling_team_form(staged_teams: DataFrame, window_games: int = 10) -> DataFrame:
    """Record, scoring and margin over each team's last games of the season, after every game.

    The window holds the row's own game and up to ``window_games - 1`` before
    it.  Games without a date have no place in the order and are left out.  A
    window partition is one team's season, so it stays small.
    """
    last = Window.partitionBy("team_id", "season").orderBy("game_date", "game_id").rowsBetween(1 - window_games, 0)
    form = staged_teams.filter(F.col("game_date").isNotNull()).select(
        "game_id", "team_id", "team_abbreviation", "team_name", "season", "game_date",
        F.count(F.lit(1)).over(last).alias("games"), F.count_if("is_win").over(last).alias("wins"),
        *[part for out, column in (("avg_points", "points"), ("avg_plus_minus", "plus_minus")) for part in
          (F.sum(micro_units(F.col(column))).over(last).alias(f"{out}__n"),
           F.count(column).over(last).alias(f"{out}__c"))])
    return form.select(
        "game_id", "team_id", "team_abbreviation", "team_name", "season", "game_date", "games", "wins",
        (F.col("games") - F.col("wins")).alias("losses"),
        rounded_quotient(F.col("wins"), F.col("games"), 3).alias("win_pct"),
        rounded_mean("avg_points", 1).alias("avg_points"), rounded_mean("avg_plus_minus", 1).alias("avg_plus_minus"))
