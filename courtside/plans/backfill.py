"""Season backfill: load past seasons again, without the nightly date cutoff.

Nightly runs drop rows dated before what is already staged, so games that
landed late, or corrections of old ones, never arrive.  A backfill replaces the
staged rows of whole seasons by everything that landed for them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.box_score import game_season
from courtside.operators.upsert import merge_upsert
from courtside.plans import loading, marts, staging
from courtside.plans.incremental import PLAYER, TEAM, Staging
from courtside.schemas import RAW_PLAYER_GAME_LOGS, RAW_TEAM_GAME_LOGS
from courtside.sources.tables import Warehouse

log = logging.getLogger(__name__)

REPORT = "backfill_report"


def _in_seasons(season: F.Column, first: str, last: str) -> F.Column:
    """True for season labels from ``first`` to ``last``; labels start with a four-digit year, so they sort."""
    loading.season_start_year(first), loading.season_start_year(last)
    return F.coalesce(season.between(first, last), F.lit(False))


def replace_seasons(staged: DataFrame | None, rebuilt: DataFrame, family: Staging, season: F.Column,
                    first: str, last: str) -> DataFrame:
    """``staged`` with its rows of the chosen seasons replaced by those of ``rebuilt``.

    A rebuilt row also replaces a staged row of its key that another season holds.
    """
    chosen = _in_seasons(season, first, last)
    loaded = rebuilt.filter(chosen).select(*family.columns)
    if staged is None:
        return loaded
    return merge_upsert(staged.select(*family.columns).filter(~chosen), loaded, family.key, check_source=False)


def backfill_seasons(warehouse: Warehouse, team_logs: DataFrame, player_logs: DataFrame,
                     first: str, last: str) -> DataFrame:
    """Reload the seasons ``first`` to ``last`` into both staging tables and rebuild both marts.

    All landed rows are checked before anything is written.  Staging, marts and
    the report of loaded rows are published together; a failure keeps the old
    tables.  Returns the team mart.
    """
    loading.validate({
        RAW_TEAM_GAME_LOGS.name: (loading.ingest_team_game_logs(team_logs, None), RAW_TEAM_GAME_LOGS),
        RAW_PLAYER_GAME_LOGS.name: (loading.ingest_player_game_logs(player_logs, None), RAW_PLAYER_GAME_LOGS)})
    families = ((TEAM, staging.full_refresh_team_logs(team_logs), F.col("season")),
                (PLAYER, staging.full_refresh_player_logs(player_logs), game_season(F.col("game_id"))))
    with warehouse.transaction() as tx:
        written, counts = {}, []
        for family, rebuilt, season in families:
            table = tx.write(family.name, replace_seasons(warehouse.read(family.name), rebuilt, family, season,
                                                          first, last))
            written[family.name] = table
            # After a backfill a chosen season holds the loaded rows and no others.
            counts.append(table.filter(_in_seasons(season, first, last)).groupBy(season.alias("season"))
                          .agg(F.count(F.lit(1)).alias("rows_loaded"))
                          .select(F.lit(family.name).alias("table_name"), "season", "rows_loaded"))
        report = tx.write(REPORT, counts[0].unionByName(counts[1]))
        tx.write("mart_player_season_stats", marts.player_season_stats(written[PLAYER.name]))
        team_mart = tx.write("mart_team_season_stats", marts.team_season_stats(written[TEAM.name]))
    for row in report.orderBy("table_name", "season").toLocalIterator():  # one row per season and log
        log.info("backfilled %s %s: %d rows", row.table_name, row.season, row.rows_loaded)
    return team_mart
