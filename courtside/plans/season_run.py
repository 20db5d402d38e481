"""The whole nightly job: raw tables, staging and marts from the season's current extracts.

The source delivers a season as it stands, not what is new.  The raw tables are
replaced by it, and staging takes over only games dated after its latest one, so
nights that were missed are caught up by the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtside.operators.upsert import high_watermark_filter, merge_upsert, watermark
from courtside.plans import loading, marts
from courtside.plans.incremental import PLAYER, TEAM
from courtside.schemas import RAW_PLAYER_GAME_LOGS, RAW_TEAM_GAME_LOGS
from courtside.sources.tables import Warehouse


def run_season_extracts(warehouse: Warehouse, teams: DataFrame, team_logs: DataFrame, player_logs: DataFrame,
                        season: str = loading.DEFAULT_SEASON) -> DataFrame:
    """Replace the raw tables, stage newer games from them, and rebuild both marts.

    The inputs are checked before anything is written, and all seven tables
    become visible together; a failure keeps the previous ones.  An extract that
    holds a key twice fails the job.  Late games, dated up to the latest staged
    one, stay out, and running the same extracts again changes nothing.  Returns
    the player mart.
    """
    raw = loading.season_tables(teams, team_logs, player_logs, season)
    with warehouse.transaction() as tx:
        written = {name: tx.write(name, rows) for name, rows in raw.items()}
        loading.rows_loaded(written)
        staged = {}
        for family, table in ((TEAM, RAW_TEAM_GAME_LOGS), (PLAYER, RAW_PLAYER_GAME_LOGS)):
            incoming, target = family.stage(written[table.name]), warehouse.read(family.name)
            if target is None:
                target = incoming.limit(0)
            newer = high_watermark_filter(incoming, watermark(target)).select(*family.columns)
            staged[family] = tx.write(family.name, merge_upsert(target.select(*family.columns), newer, family.key))
        tx.write("mart_team_season_stats", marts.team_season_stats(staged[TEAM]))
        return tx.write("mart_player_season_stats", marts.player_season_stats(staged[PLAYER]))
