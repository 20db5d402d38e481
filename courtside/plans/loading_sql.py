"""Reference SQL (DuckDB dialect) for raw loads, transfer files and checks."""

from __future__ import annotations

from courtside.plans.loading import DEFAULT_SEASON, season_start_year
from courtside.schemas import (
    EMBEDDINGS, PLAYER_LOG_ALLOWLIST, RAW_PLAYER_GAME_LOGS, RAW_TEAM_GAME_LOGS, RAW_TEAMS, TableSpec)

_LANDED = {RAW_TEAMS.name: "teams", RAW_TEAM_GAME_LOGS.name: "team_game_logs",
           RAW_PLAYER_GAME_LOGS.name: "player_game_logs", EMBEDDINGS.name: "entity_vectors"}


def _bad_row(spec: TableSpec) -> str:
    conds = []
    for c in spec.columns:
        if not c.nullable:
            conds.append(f"{c.name} is null")
        if c.max_length is not None:
            conds.append(f"coalesce(length({c.name}) > {c.max_length}, false)")
        if c.vector_size is not None:
            conds.append(f"({c.name} is not null and len({c.name}) <> {c.vector_size})")
    return " or ".join(conds) or "false"


def _cols(spec: TableSpec) -> str:
    return ", ".join(spec.names)


_YEAR = season_start_year(DEFAULT_SEASON)

INGEST_TEAMS_SQL = f"select {_cols(RAW_TEAMS)} from teams"
INGEST_TEAM_GAME_LOGS_SQL = (f"select {_cols(RAW_TEAM_GAME_LOGS)} from team_game_logs "
                             f"where SEASON_ID = '2{_YEAR}' and substr(GAME_ID, 3, 1) = '2'")
INGEST_PLAYER_GAME_LOGS_SQL = (f"select {', '.join(PLAYER_LOG_ALLOWLIST)} from player_game_logs "
                               f"where substr(GAME_ID, 3, 1) = '2' and substr(GAME_ID, 4, 2) = '{_YEAR[2:]}'")
KEEP_COLUMNS_SQL = f"select {', '.join(PLAYER_LOG_ALLOWLIST)} from player_game_logs"
DROP_COLUMNS_SQL = "select * exclude (VIDEO_AVAILABLE) from team_game_logs"
NORMALIZE_COLUMNS_SQL = "select * from player_game_logs"
CSV_EXPORT_SQL = f"select {_cols(RAW_TEAM_GAME_LOGS)} from team_game_logs"
CSV_BULK_LOAD_SQL = CSV_EXPORT_SQL
REPLACE_TABLE_SQL = "select 'RAW_TEAM_GAME_LOGS' as table_name, count(*)::bigint as rows_loaded from team_game_logs"

LOAD_SEASON_SQL = f"""
select 'RAW_TEAMS' as table_name, count(*)::bigint as rows_loaded from teams
union all
select 'RAW_TEAM_GAME_LOGS', count(*)::bigint from ({INGEST_TEAM_GAME_LOGS_SQL}) t
union all
select 'RAW_PLAYER_GAME_LOGS', count(*)::bigint from ({INGEST_PLAYER_GAME_LOGS_SQL}) p
"""

ENFORCE_SCHEMA_SQL = "\nunion all\n".join(
    f"select '{spec.name}' as table_name, count(*)::bigint as rows, "
    f"count(*) filter (where {_bad_row(spec)})::bigint as bad_rows, "
    f"count(*) filter (where {_bad_row(spec)}) = 0 as accepted from {_LANDED[spec.name]}"
    for spec in (RAW_TEAMS, RAW_TEAM_GAME_LOGS, RAW_PLAYER_GAME_LOGS, EMBEDDINGS))


def _key_text(spec: TableSpec) -> str:
    return " || '|' || ".join(f"coalesce(cast({k} as varchar), '')" for k in spec.key)


def _key_groups(spec: TableSpec) -> str:
    keys = ", ".join(spec.key)
    return (f"select {keys}, sum(n)::bigint as row_count, count(*)::bigint as distinct_rows from "
            f"(select *, count(*) as n from {_LANDED[spec.name]} group by all) r group by {keys}")


PRIMARY_KEY_CHECKS_SQL = "\nunion all\n".join(
    f"select '{spec.name}' as table_name, {_key_text(spec)} as key_value, row_count, distinct_rows "
    f"from ({_key_groups(spec)}) g where row_count > 1"
    for spec in (RAW_TEAMS, RAW_TEAM_GAME_LOGS, RAW_PLAYER_GAME_LOGS, EMBEDDINGS))

RAW_QUALITY_REPORT_SQL = "\nunion all\n".join(
    f"select '{spec.name}' as table_name, coalesce(sum(row_count), 0)::bigint as rows, "
    f"coalesce(sum(distinct_rows), 0)::bigint as distinct_rows, "
    f"count(*) filter (where row_count > 1)::bigint as repeated_keys, "
    f"count(*) filter (where distinct_rows > 1)::bigint as conflicting_keys, "
    f"(select count(*) filter (where {_bad_row(spec)}) from {_LANDED[spec.name]})::bigint as bad_rows "
    f"from ({_key_groups(spec)}) g"
    for spec in (RAW_TEAMS, RAW_TEAM_GAME_LOGS, RAW_PLAYER_GAME_LOGS, EMBEDDINGS))
