"""Reference SQL (DuckDB dialect) for summaries, change detection and the cache."""

from __future__ import annotations

from courtside.models.embedding import DEFAULT_MODEL
from courtside.plans.marts_sql import PLAYER_SEASON_STATS_SQL, TEAM_SEASON_STATS_SQL


def _pct(c: str) -> str:
    return f"(case when {c} is null then 'N/A' else printf('%.1f', round({c} * 1000)::bigint / 10.0) || '%' end)"


def _signed(c: str) -> str:
    return f"(case when {c} is null then 'N/A' else printf('%+.1f', case when {c} = 0 then 0.0 else {c} end) end)"


def _dec1(c: str) -> str:
    return f"(case when {c} is null then 'N/A' else printf('%.1f', case when {c} = 0 then 0.0 else {c} end) end)"


def _plain(c: str) -> str:
    return f"coalesce(cast({c} as varchar), 'N/A')"


TEAM_SUMMARY_TEXT = " || ".join([
    "'The '", _plain("team_name"), "' ('", _plain("team_abbreviation"), "') have a '", _plain("wins"), "'-'",
    _plain("losses"), "' record ('", _pct("win_pct"), "' win rate) in the '", _plain("season"),
    "' season, averaging '", _dec1("avg_points"), "' PPG, '", _dec1("avg_rebounds"), "' RPG, '",
    _dec1("avg_assists"), "' APG, '", _signed("avg_plus_minus"), "' net rating. Home win rate: '",
    _pct("home_win_pct"), "', Away win rate: '", _pct("away_win_pct"), "'. Ranked '", _plain("win_pct_rank"),
    "' in win percentage, '", _plain("net_rating_rank"), "' in net rating.'"])

PLAYER_SUMMARY_TEXT = " || ".join([
    _plain("player_name"), "' ('", _plain("team_abbreviation"), "') played '", _plain("games_played"),
    "' games averaging '", _dec1("ppg"), "' PPG, '", _dec1("rpg"), "' RPG, '", _dec1("apg"), "' APG, '",
    _dec1("spg"), "' SPG, '", _dec1("bpg"), "' BPG with a '", _pct("true_shooting_pct"),
    "' true shooting percentage and '", _signed("avg_plus_minus"), "' plus/minus. Shoots '", _pct("fg_pct"),
    "' FG, '", _pct("fg3_pct"), "' 3PT, '", _pct("ft_pct"), "' FT.'"])

TEAM_SUMMARY_SQL = (f"select team_id, team_abbreviation, team_name, season, {TEAM_SUMMARY_TEXT} as summary "
                    f"from ({TEAM_SEASON_STATS_SQL}) t")
PLAYER_SUMMARY_SQL = (f"select player_id, player_name, team_id, team_abbreviation, {PLAYER_SUMMARY_TEXT} as summary "
                      f"from ({PLAYER_SEASON_STATS_SQL}) p")

FORMAT_STATS_SQL = f"""
select team_id, team_abbreviation, team_name, season, {_pct('win_pct')} as win_pct_text,
  {_pct('home_win_pct')} as home_win_pct_text, {_pct('away_win_pct')} as away_win_pct_text,
  {_signed('avg_plus_minus')} as avg_plus_minus_text
from ({TEAM_SEASON_STATS_SQL}) t
"""

ENTITY_CANDIDATES_SQL = f"""
select 'team' as entity_type, team_id as entity_id, season as entity_variant,
  coalesce(team_name, 'N/A') as entity_name, {TEAM_SUMMARY_TEXT} as summary, games_played
from ({TEAM_SEASON_STATS_SQL}) t
union all
select 'player', player_id, coalesce(cast(team_id as varchar), 'N/A'), coalesce(player_name, 'N/A'),
  {PLAYER_SUMMARY_TEXT}, games_played
from ({PLAYER_SEASON_STATS_SQL}) p
"""

_REDUCED = f"""
select * from ({ENTITY_CANDIDATES_SQL}) c
qualify row_number() over (partition by entity_type, entity_id, entity_variant
                           order by games_played desc, summary) = 1
"""

DETECT_CHANGES_SQL = f"""
select r.entity_type, r.entity_id, r.entity_variant, r.entity_name, r.summary, r.games_played,
  case when exists (select 1 from entity_vectors e where e.ENTITY_TYPE = r.entity_type
                    and e.ENTITY_ID = r.entity_id) then 'changed' else 'new' end as status
from ({_REDUCED}) r
where not exists (select 1 from entity_vectors e where e.ENTITY_TYPE = r.entity_type
                  and e.ENTITY_ID = r.entity_id and e.SUMMARY = r.summary)
"""

_CACHED = f"""
select SUMMARY as summary, arg_max(EMBEDDING, CACHED_AT) as embedding
from summary_cache where MODEL_ID = '{DEFAULT_MODEL}' group by SUMMARY
"""

EMBEDDING_CACHE_LOOKUP_SQL = f"""
select d.entity_type, d.entity_id, d.entity_variant, d.summary, c.embedding is not null as cached, c.embedding
from ({DETECT_CHANGES_SQL}) d left join ({_CACHED}) c on c.summary = d.summary
"""

EMBEDDING_REFRESH_STATS_SQL = f"""
with r as ({_REDUCED}), l as ({EMBEDDING_CACHE_LOOKUP_SQL}),
  n as (select (select count(*) from r)::bigint as total, (select count(*) from l)::bigint as changed,
               (select count(*) filter (where cached) from l)::bigint as cached)
select total, changed, total - changed as unchanged, cached, changed - cached as fresh from n
"""
