"""Text rendering of mart rows: percentages, signed margins, summaries.

Values are already rounded, so each renders exactly; every NULL renders as
'N/A'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "N/A"


def percent_text(rate: Column) -> Column:
    """0.581 -> '58.1%'; NULL -> 'N/A'."""
    tenths = F.round(rate * 1000).cast("long")
    return F.when(rate.isNull(), F.lit(MISSING)).otherwise(
        F.concat(F.format_string("%.1f", tenths.cast("double") / 10.0), F.lit("%")))


def signed_text(value: Column) -> Column:
    """7.7 -> '+7.7', -2.3 -> '-2.3', zero (also -0.0) -> '+0.0'; NULL -> 'N/A'."""
    return F.when(value.isNull(), F.lit(MISSING)).otherwise(
        F.format_string("%+.1f", F.when(value == 0, F.lit(0.0)).otherwise(value)))


def decimal1_text(value: Column) -> Column:
    """A 1-dp average with exactly one decimal; NULL -> 'N/A'."""
    return F.when(value.isNull(), F.lit(MISSING)).otherwise(
        F.format_string("%.1f", F.when(value == 0, F.lit(0.0)).otherwise(value)))


def plain_text(value: Column) -> Column:
    """Integers as digits, text as stored; NULL -> 'N/A'."""
    return F.coalesce(value.cast("string"), F.lit(MISSING))


def _render(*parts) -> Column:
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def team_summary(c=F.col) -> Column:
    """One sentence describing a team-season mart row."""
    return _render(
        "The ", plain_text(c("team_name")), " (", plain_text(c("team_abbreviation")), ") have a ",
        plain_text(c("wins")), "-", plain_text(c("losses")), " record (", percent_text(c("win_pct")),
        " win rate) in the ", plain_text(c("season")), " season, averaging ",
        decimal1_text(c("avg_points")), " PPG, ", decimal1_text(c("avg_rebounds")), " RPG, ",
        decimal1_text(c("avg_assists")), " APG, ", signed_text(c("avg_plus_minus")),
        " net rating. Home win rate: ", percent_text(c("home_win_pct")), ", Away win rate: ",
        percent_text(c("away_win_pct")), ". Ranked ", plain_text(c("win_pct_rank")),
        " in win percentage, ", plain_text(c("net_rating_rank")), " in net rating.")


def player_summary(c=F.col) -> Column:
    """One sentence describing a player-team mart row."""
    return _render(
        plain_text(c("player_name")), " (", plain_text(c("team_abbreviation")), ") played ",
        plain_text(c("games_played")), " games averaging ", decimal1_text(c("ppg")), " PPG, ",
        decimal1_text(c("rpg")), " RPG, ", decimal1_text(c("apg")), " APG, ",
        decimal1_text(c("spg")), " SPG, ", decimal1_text(c("bpg")), " BPG with a ",
        percent_text(c("true_shooting_pct")), " true shooting percentage and ",
        signed_text(c("avg_plus_minus")), " plus/minus. Shoots ", percent_text(c("fg_pct")),
        " FG, ", percent_text(c("fg3_pct")), " 3PT, ", percent_text(c("ft_pct")), " FT.")
