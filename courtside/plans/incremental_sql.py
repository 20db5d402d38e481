"""Reference SQL (DuckDB dialect) for incremental staging and its checks."""

from __future__ import annotations

from courtside.plans.marts_sql import (
    FULL_REFRESH_TEAM_LOGS_SQL, STAGE_PLAYER_GAME_LOGS_SQL, STAGE_TEAM_GAME_LOGS_SQL, team_mart_sql)

CUT = "TIMESTAMPTZ '2023-01-01 00:00:00+00'"


def _catch_up(stage_sql: str, table: str, key: str) -> str:
    with_night = stage_sql.replace(
        f"from {table}",
        f", EXTRACTED_AT as extracted_at, cast(timezone('UTC', EXTRACTED_AT) as date) as night from {table}")
    return f"""
select * exclude (extracted_at, night, mark) from (
  select r.*, m.mark from ({with_night}) r join (
    select night, max(night_max) over (order by night rows between unbounded preceding and 1 preceding) as mark
    from (select night, max(game_date) as night_max from (
            select * from ({with_night}) s
            qualify row_number() over (partition by night, {key} order by extracted_at desc) = 1) x
          group by night) n
  ) m using (night)
  where m.mark is null or r.game_date > m.mark
  qualify row_number() over (partition by night, {key} order by extracted_at desc) = 1
) k qualify row_number() over (partition by {key} order by night desc) = 1
"""


INCREMENTAL_TEAM_LOGS_SQL = _catch_up(STAGE_TEAM_GAME_LOGS_SQL, "team_game_logs", "game_id, team_id")
INCREMENTAL_PLAYER_LOGS_SQL = _catch_up(STAGE_PLAYER_GAME_LOGS_SQL, "player_game_logs", "game_id, player_id")

MERGE_UPSERT_SQL = FULL_REFRESH_TEAM_LOGS_SQL

HIGH_WATERMARK_FILTER_SQL = f"""
select * exclude (extracted_at) from (
  {STAGE_TEAM_GAME_LOGS_SQL.replace('from team_game_logs', ', EXTRACTED_AT as extracted_at from team_game_logs')}
) s
where extracted_at >= {CUT}
  and (game_date > (select max(game_date) from (
          select * from (
            {STAGE_TEAM_GAME_LOGS_SQL.replace('from team_game_logs', ', EXTRACTED_AT as extracted_at from team_game_logs')}
          ) b where extracted_at < {CUT}
          qualify row_number() over (partition by game_id, team_id order by extracted_at desc) = 1) t)
       or (select max(game_date) from (
          select * from (
            {STAGE_TEAM_GAME_LOGS_SQL.replace('from team_game_logs', ', EXTRACTED_AT as extracted_at from team_game_logs')}
          ) b where extracted_at < {CUT}) t) is null)
"""

REFRESH_MARTS_SQL = team_mart_sql(INCREMENTAL_TEAM_LOGS_SQL)

NOT_NULL_CHECKS_SQL = f"""
select 'stg_team_game_logs' as model, c as column_name, n::bigint as null_count, n = 0 as passed from (
  select count(*) filter (where game_id is null) as game_id, count(*) filter (where team_id is null) as team_id,
    count(*) filter (where is_win is null) as is_win from ({INCREMENTAL_TEAM_LOGS_SQL}) t
) unpivot (n for c in (game_id, team_id, is_win))
union all
select 'stg_player_game_logs', c, n::bigint, n = 0 from (
  select count(*) filter (where game_id is null) as game_id, count(*) filter (where player_id is null) as player_id
  from ({INCREMENTAL_PLAYER_LOGS_SQL}) p
) unpivot (n for c in (game_id, player_id))
"""
