"""Runnable jobs over a landing folder.

Each job takes a session and the folder the nightly extracts land in (one
Parquet table per source: ``teams``, ``team_game_logs``, ``player_game_logs``,
``entity_vectors``, ``summary_cache``, ``questions``) and returns a DataFrame.
Jobs that publish tables return what they wrote, read back.  Full rebuilds
and raw loads publish into the session's shared warehouse, so a rerun
replaces the previous version; jobs whose result depends on earlier state
(incremental replays, streams, the embedding cache) start from a new
warehouse so their result depends only on the landed tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.config import checkpointed
from courtside.functions import box_score, text, vectors
from courtside.functions.rounding import rounded_quotient
from courtside.models import embedding
from courtside.operators import quality, upsert
from courtside.operators.ordering import number_rows
from courtside.plans import (
    answering, backfill, entities, incremental, kept_vectors, loading, marts, night_runs, relevance, season_run,
    staging)
from courtside.schemas import (
    DEFAULT_VECTOR_SIZE, EMBEDDINGS, PLAYER_MART_KEY, RAW_PLAYER_GAME_LOGS, RAW_TEAM_GAME_LOGS, RAW_TEAMS,
    TEAM_MART_KEY)
from courtside.sources import csv_transfer
from courtside.sources import landed as landed_io
from courtside.sources.landed import read_landed
from courtside.sources.tables import Warehouse


def _team_logs(spark: SparkSession, landed: str) -> DataFrame:
    return read_landed(spark, landed, "team_game_logs")


def _player_logs(spark: SparkSession, landed: str) -> DataFrame:
    return read_landed(spark, landed, "player_game_logs")


def _team_staging(spark: SparkSession, landed: str) -> DataFrame:
    return staging.full_refresh_team_logs(_team_logs(spark, landed))


def _player_staging(spark: SparkSession, landed: str) -> DataFrame:
    return staging.full_refresh_player_logs(_player_logs(spark, landed))


# -- scalar functions over the landed logs -----------------------------------

def season_label(spark: SparkSession, landed: str) -> DataFrame:
    """Every distinct season id with its label."""
    ids = _team_logs(spark, landed).select(F.col("SEASON_ID").alias("season_id")).distinct()
    return ids.select("season_id", box_score.season_label(F.col("season_id")).alias("season"))


def parse_game_date(spark: SparkSession, landed: str) -> DataFrame:
    """Every distinct game-date text of both logs, parsed."""
    texts = (_team_logs(spark, landed).select(F.col("GAME_DATE").alias("game_date_text"))
             .union(_player_logs(spark, landed).select(F.col("GAME_DATE").alias("game_date_text")))
             .distinct())
    return texts.select("game_date_text", box_score.parse_game_date(F.col("game_date_text")).alias("game_date"))


def win_flag(spark: SparkSession, landed: str) -> DataFrame:
    """Every distinct result letter of both logs with its win flag."""
    letters = (_team_logs(spark, landed).select(F.col("WL").alias("wl"))
               .union(_player_logs(spark, landed).select(F.col("WL").alias("wl"))).distinct())
    return letters.select("wl", box_score.win_flag(F.col("wl")).alias("is_win"))


def home_away_flag(spark: SparkSession, landed: str) -> DataFrame:
    """Every distinct team matchup text with its venue."""
    texts = _team_logs(spark, landed).select(F.col("MATCHUP").alias("matchup")).distinct()
    return texts.select("matchup", box_score.home_away_flag(F.col("matchup")).alias("home_away"))


def cast_box_score(spark: SparkSession, landed: str) -> DataFrame:
    """The 20 typed measures of every landed team row."""
    logs = _team_logs(spark, landed)
    return logs.select(F.col("GAME_ID").alias("game_id"), F.col("TEAM_ID").cast("long").alias("team_id"),
                       *box_score.cast_box_score())


def rounded_ratio(spark: SparkSession, landed: str) -> DataFrame:
    """Season field-goal and free-throw ratios per team over landed rows."""
    sums = _team_logs(spark, landed).groupBy("TEAM_ID", "SEASON_ID").agg(
        F.sum("FGM").alias("fgm"), F.sum("FGA").alias("fga"),
        F.sum("FTM").alias("ftm"), F.sum("FTA").alias("fta"))
    return sums.select(
        F.col("TEAM_ID").alias("team_id"), F.col("SEASON_ID").alias("season_id"),
        rounded_quotient(F.col("fgm"), F.col("fga"), 3).alias("fg_ratio"),
        rounded_quotient(F.col("ftm"), F.col("fta"), 3).alias("ft_ratio"))


# -- staging -------------------------------------------------------------------

def stage_team_game_logs(spark: SparkSession, landed: str) -> DataFrame:
    """Every landed team row renamed and typed."""
    return staging.stage_team_game_logs(_team_logs(spark, landed))


def stage_player_game_logs(spark: SparkSession, landed: str) -> DataFrame:
    """Every landed player row renamed and typed."""
    return staging.stage_player_game_logs(_player_logs(spark, landed))


def exclude_dnp(spark: SparkSession, landed: str) -> DataFrame:
    """Staged player rows that played (minutes > 0)."""
    return staging.exclude_dnp(staging.stage_player_game_logs(_player_logs(spark, landed)))


def full_refresh_team_logs(spark: SparkSession, landed: str) -> DataFrame:
    """Rebuild and publish team staging from every landed row."""
    wh = Warehouse.shared(spark)
    return wh.replace("stg_team_game_logs", _team_staging(spark, landed))


def full_refresh_player_logs(spark: SparkSession, landed: str) -> DataFrame:
    """Rebuild and publish player staging from every landed row."""
    wh = Warehouse.shared(spark)
    return wh.replace("stg_player_game_logs", _player_staging(spark, landed))


# -- marts -----------------------------------------------------------------------

def team_season_stats(spark: SparkSession, landed: str) -> DataFrame:
    """Build and publish the team season mart from rebuilt staging."""
    wh = Warehouse.shared(spark)
    return wh.replace("mart_team_season_stats", marts.team_season_stats(_team_staging(spark, landed)))


def player_season_stats(spark: SparkSession, landed: str) -> DataFrame:
    """Build and publish the player mart from rebuilt staging."""
    wh = Warehouse.shared(spark)
    return wh.replace("mart_player_season_stats",
                      marts.player_season_stats(_player_staging(spark, landed)))


def team_record(spark: SparkSession, landed: str) -> DataFrame:
    """Games, wins, losses and win rate per team season."""
    return marts.team_season_aggregates(_team_staging(spark, landed)).select(
        *TEAM_MART_KEY, "games_played", "wins", "losses", "win_pct")


def team_averages(spark: SparkSession, landed: str) -> DataFrame:
    """Per-game averages per team season."""
    return marts.team_season_aggregates(_team_staging(spark, landed)).select(
        *TEAM_MART_KEY, *[out for out, _, _ in marts.TEAM_MEANS])


def home_away_splits(spark: SparkSession, landed: str) -> DataFrame:
    """Home and away win rates per team season."""
    return marts.team_season_aggregates(_team_staging(spark, landed)).select(
        *TEAM_MART_KEY, "home_win_pct", "away_win_pct")


def team_season_ranks(spark: SparkSession, landed: str) -> DataFrame:
    """Within-season ranks on win rate, scoring and margin."""
    return marts.team_season_stats(_team_staging(spark, landed)).select(
        *TEAM_MART_KEY, "win_pct", "avg_points", "avg_plus_minus",
        "win_pct_rank", "scoring_rank", "net_rating_rank")


def player_averages(spark: SparkSession, landed: str) -> DataFrame:
    """Games, wins and per-game averages per player and team."""
    return marts.player_aggregates(_player_staging(spark, landed)).select(
        *PLAYER_MART_KEY, "games_played", "wins", "avg_minutes", "ppg", "rpg", "apg", "spg",
        "bpg", "topg", "avg_plus_minus", "fg_pct", "fg3_pct", "ft_pct", "avg_fantasy_pts")


def true_shooting_pct(spark: SparkSession, landed: str) -> DataFrame:
    """True shooting per player and team, a ratio of sums."""
    return marts.player_aggregates(_player_staging(spark, landed)).select(
        *PLAYER_MART_KEY, "true_shooting_pct")


def possession_actions(spark: SparkSession, landed: str) -> DataFrame:
    """Shots, weighted free throws and turnovers per game per player and team."""
    return marts.player_aggregates(_player_staging(spark, landed)).select(
        *PLAYER_MART_KEY, "possession_actions_per_game")


def player_qualified_ranks(spark: SparkSession, landed: str, min_games: int = marts.MIN_QUALIFIED_GAMES
                           ) -> DataFrame:
    """Table-wide ppg and true-shooting ranks, shown for qualified players."""
    return marts.player_season_stats(_player_staging(spark, landed), min_games).select(
        *PLAYER_MART_KEY, "games_played", "ppg", "true_shooting_pct", "ppg_rank", "ts_pct_rank")


def player_season_splits(spark: SparkSession, landed: str, min_games: int = marts.MIN_QUALIFIED_GAMES) -> DataFrame:
    """Build and publish the player mart that keeps seasons apart."""
    return Warehouse.shared(spark).replace(
        "mart_player_season_splits", marts.player_season_splits(_player_staging(spark, landed), min_games))


def rolling_team_form(spark: SparkSession, landed: str, window_games: int = 10) -> DataFrame:
    """Build and publish each team's form over its last games, after every game."""
    return Warehouse.shared(spark).replace(
        "mart_rolling_team_form", marts.rolling_team_form(_team_staging(spark, landed), window_games))


def leaderboards(team_mart: DataFrame, player_mart: DataFrame) -> DataFrame:
    """Team board by win rate and player board by ppg, with positions."""
    teams = team_mart.select(
        F.lit("team").alias("board"), F.col("team_id").alias("entity_id"),
        F.col("team_name").alias("entity_name"), "team_id", "team_abbreviation", "season",
        F.col("win_pct").alias("value"))
    players = player_mart.select(
        F.lit("player").alias("board"), F.col("player_id").alias("entity_id"),
        F.col("player_name").alias("entity_name"), "team_id", "team_abbreviation",
        F.lit(None).cast("string").alias("season"), F.col("ppg").alias("value"))
    order = [F.col("value").desc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in
        ("entity_id", "entity_name", "team_id", "team_abbreviation", "season")]
    numbered = number_rows(teams.unionByName(players), "board", order)
    return numbered.select("board", "position", "entity_id", "entity_name", "team_id",
                           "team_abbreviation", "season", "value")


def leaderboard_order(spark: SparkSession, landed: str) -> DataFrame:
    """Standings and scoring leaderboard with positions."""
    team_mart = marts.team_season_aggregates(_team_staging(spark, landed))
    player_mart = marts.player_aggregates(_player_staging(spark, landed))
    return leaderboards(team_mart, player_mart)


# -- raw loads, transfer files and checks ---------------------------------------

def ingest_teams(spark: SparkSession, landed: str) -> DataFrame:
    """Conform the landed team list and publish RAW_TEAMS if it is valid."""
    wh = Warehouse.shared(spark)
    rows = loading.ingest_teams(read_landed(spark, landed, "teams"))
    loading.validate({RAW_TEAMS.name: (rows, RAW_TEAMS)})
    return wh.replace(RAW_TEAMS.name, quality.enforce(rows, RAW_TEAMS))


def ingest_team_game_logs(spark: SparkSession, landed: str,
                          season: str = loading.DEFAULT_SEASON) -> DataFrame:
    """Conform one season's team logs and publish RAW_TEAM_GAME_LOGS if valid."""
    wh = Warehouse.shared(spark)
    rows = loading.ingest_team_game_logs(_team_logs(spark, landed), season)
    loading.validate({RAW_TEAM_GAME_LOGS.name: (rows, RAW_TEAM_GAME_LOGS)})
    return wh.replace(RAW_TEAM_GAME_LOGS.name, quality.enforce(rows, RAW_TEAM_GAME_LOGS))


def ingest_player_game_logs(spark: SparkSession, landed: str,
                            season: str = loading.DEFAULT_SEASON) -> DataFrame:
    """Conform one season's player logs and publish RAW_PLAYER_GAME_LOGS if valid."""
    wh = Warehouse.shared(spark)
    rows = loading.ingest_player_game_logs(_player_logs(spark, landed), season)
    loading.validate({RAW_PLAYER_GAME_LOGS.name: (rows, RAW_PLAYER_GAME_LOGS)})
    return wh.replace(RAW_PLAYER_GAME_LOGS.name, quality.enforce(rows, RAW_PLAYER_GAME_LOGS))


def normalize_columns(spark: SparkSession, landed: str) -> DataFrame:
    """Player logs whose column names arrive lower-cased, names upper-cased again."""
    logs = _player_logs(spark, landed)
    lowered = logs.toDF(*[c.lower() for c in logs.columns])
    return landed_io.normalize_columns(lowered)


def keep_columns(spark: SparkSession, landed: str) -> DataFrame:
    """Player logs reduced to the allowlisted columns."""
    return landed_io.keep_columns(_player_logs(spark, landed))


def drop_columns(spark: SparkSession, landed: str) -> DataFrame:
    """Team logs without the video-availability column."""
    return landed_io.drop_columns(_team_logs(spark, landed), "VIDEO_AVAILABLE")


def _export_team_logs(spark: SparkSession, landed: str, wh: Warehouse) -> str:
    path = f"{wh.root}/transfer/{RAW_TEAM_GAME_LOGS.name}"
    rows = loading.ingest_team_game_logs(_team_logs(spark, landed), season=None)
    csv_transfer.export_csv(rows, path)
    return path


def csv_export(spark: SparkSession, landed: str) -> DataFrame:
    """Export all raw team logs as gzip CSV, returned as read back by header."""
    wh = Warehouse.fresh(spark, "csv-export")
    path = _export_team_logs(spark, landed, wh)
    return csv_transfer.read_csv_by_header(spark, path, RAW_TEAM_GAME_LOGS)


def csv_bulk_load(spark: SparkSession, landed: str) -> DataFrame:
    """Export team logs, then bulk-load the files into RAW_TEAM_GAME_LOGS."""
    wh = Warehouse.fresh(spark, "csv-bulk-load")
    path = _export_team_logs(spark, landed, wh)
    loaded = csv_transfer.bulk_load_csv(spark, path, RAW_TEAM_GAME_LOGS)
    return wh.replace(RAW_TEAM_GAME_LOGS.name, loaded)


def replace_table(spark: SparkSession, landed: str) -> DataFrame:
    """Replace RAW_TEAM_GAME_LOGS with every landed team row; rows loaded."""
    wh = Warehouse.shared(spark)
    rows = loading.ingest_team_game_logs(_team_logs(spark, landed), season=None)
    return loading.replace_table(wh, RAW_TEAM_GAME_LOGS.name, rows, RAW_TEAM_GAME_LOGS)


def load_season(spark: SparkSession, landed: str, season: str = loading.DEFAULT_SEASON) -> DataFrame:
    """Load one season into the three raw tables; rows now in each."""
    wh = Warehouse.shared(spark)
    return loading.load_season(wh, read_landed(spark, landed, "teams"), _team_logs(spark, landed),
                               _player_logs(spark, landed), season)


def _landed_targets(spark: SparkSession, landed: str):
    return [
        (RAW_TEAMS, read_landed(spark, landed, "teams")),
        (RAW_TEAM_GAME_LOGS, _team_logs(spark, landed)),
        (RAW_PLAYER_GAME_LOGS, _player_logs(spark, landed)),
        (EMBEDDINGS, read_landed(spark, landed, "entity_vectors")),
    ]


def _union(frames):
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out


def enforce_schema(spark: SparkSession, landed: str) -> DataFrame:
    """Schema report of every landed table against its declared raw table."""
    return _union(quality.schema_report(df, spec) for spec, df in _landed_targets(spark, landed))


def primary_key_checks(spark: SparkSession, landed: str) -> DataFrame:
    """Every declared key value held by more than one landed row."""
    return _union(quality.duplicate_keys(df, spec.key, spec.name)
                  for spec, df in _landed_targets(spark, landed))


def raw_quality_report(spark: SparkSession, landed: str) -> DataFrame:
    """Rows, distinct rows, repeated and conflicting keys and bad rows per table."""
    return _union(quality.repeat_summary(df, spec.key, spec.name, spec)
                  for spec, df in _landed_targets(spark, landed))


# -- incremental staging ---------------------------------------------------------

DEFAULT_CUT = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def _landed_before(df: DataFrame, cut: dt.datetime) -> F.Column:
    micros = int(cut.timestamp() * 1_000_000)
    return F.unix_micros(F.col("EXTRACTED_AT")) < F.lit(micros)


def high_watermark_filter(spark: SparkSession, landed: str, cut: dt.datetime = DEFAULT_CUT,
                          lookback_days: int = 0) -> DataFrame:
    """Team rows landed from ``cut`` on, dated after what was staged before it."""
    logs = _team_logs(spark, landed)
    before = _landed_before(logs, cut)
    target = staging.full_refresh_team_logs(logs.filter(before))
    incoming = staging.stage_team_game_logs(logs.filter(~before))
    return upsert.high_watermark_filter(incoming, upsert.watermark(target), lookback_days=lookback_days)


def merge_upsert(spark: SparkSession, landed: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Upsert team rows landed from ``cut`` on into staging built from earlier rows."""
    wh = Warehouse.fresh(spark, "merge-upsert")
    logs = _team_logs(spark, landed)
    before = _landed_before(logs, cut)
    target = wh.replace(incremental.TEAM.name, staging.full_refresh_team_logs(logs.filter(before)))
    source = staging.full_refresh_team_logs(logs.filter(~before))
    merged = upsert.merge_upsert(target, source, incremental.TEAM.key)
    return wh.replace(incremental.TEAM.name, merged)


def _incremental(spark: SparkSession, logs: DataFrame, family, purpose: str) -> DataFrame:
    """Staging after every landed night; each run of nights is published as it finishes."""
    wh = Warehouse.fresh(spark, purpose)
    night_runs.run_new_nights(wh, {family: logs})
    staged = night_runs.read_staging(wh, family)
    return family.stage(logs.limit(0)) if staged is None else staged


def incremental_team_logs(spark: SparkSession, landed: str) -> DataFrame:
    """Team staging after every landed night, run in date order."""
    return _incremental(spark, _team_logs(spark, landed), incremental.TEAM, "incremental-team")


def incremental_player_logs(spark: SparkSession, landed: str) -> DataFrame:
    """Player staging after every landed night, run in date order."""
    return _incremental(spark, _player_logs(spark, landed), incremental.PLAYER, "incremental-player")


def run_new_nights(spark: SparkSession, warehouse_root: str, landed: str) -> DataFrame | None:
    """The scheduled nightly job: stage all nights landed since the last run and bring both marts up to date.

    Nights that were missed are caught up.  If one fails, the nights before it
    stay published and the next call starts from there.  Returns the team mart.
    """
    wh = Warehouse(spark, warehouse_root)
    logs = {incremental.TEAM: _team_logs(spark, landed), incremental.PLAYER: _player_logs(spark, landed)}
    night_runs.run_new_nights(wh, logs, with_marts=True)
    return wh.read("mart_team_season_stats")


def refresh_marts(spark: SparkSession, landed: str) -> DataFrame:
    """Every landed night staged from an empty warehouse, with both marts kept up to date; the team mart."""
    mart = run_new_nights(spark, Warehouse.fresh(spark, "refresh-marts").root, landed)
    return marts.team_season_stats(_team_staging(spark, landed)).limit(0) if mart is None else mart


def not_null_checks(spark: SparkSession, landed: str) -> DataFrame:
    """The five declared not-null tests on incrementally built staging."""
    team = incremental.catch_up(_team_logs(spark, landed), incremental.TEAM)
    player = incremental.catch_up(_player_logs(spark, landed), incremental.PLAYER)
    return quality.not_null_counts(team, "stg_team_game_logs", ["game_id", "team_id", "is_win"]) \
        .unionByName(quality.not_null_counts(player, "stg_player_game_logs", ["game_id", "player_id"]))


# -- summaries and embeddings ------------------------------------------------------

def _marts(spark: SparkSession, landed: str):
    """What summaries are made of; the player text shows no rank, so none is worked out."""
    return (marts.team_season_stats(_team_staging(spark, landed)),
            marts.player_aggregates(_player_staging(spark, landed)))


def _stored(spark: SparkSession, landed: str) -> DataFrame | None:
    """Stored vectors; None (every candidate new) when the table is absent."""
    return entities.stored_vectors(landed_io.read_optional(spark, landed, "entity_vectors"))


def format_stats(spark: SparkSession, landed: str) -> DataFrame:
    """Rates and margins of every team season rendered as text."""
    team_mart = marts.team_season_stats(_team_staging(spark, landed))
    return team_mart.select(
        *TEAM_MART_KEY,
        text.percent_text(F.col("win_pct")).alias("win_pct_text"),
        text.percent_text(F.col("home_win_pct")).alias("home_win_pct_text"),
        text.percent_text(F.col("away_win_pct")).alias("away_win_pct_text"),
        text.signed_text(F.col("avg_plus_minus")).alias("avg_plus_minus_text"))


def team_summary(spark: SparkSession, landed: str) -> DataFrame:
    """One descriptive sentence per team season."""
    return entities.team_summaries(marts.team_season_stats(_team_staging(spark, landed)))


def player_summary(spark: SparkSession, landed: str) -> DataFrame:
    """One descriptive sentence per player and team."""
    return entities.player_summaries(marts.player_aggregates(_player_staging(spark, landed)))


def entity_candidates(spark: SparkSession, landed: str) -> DataFrame:
    """Team-season and player-team rows with their summaries."""
    return entities.entity_candidates(*_marts(spark, landed))


def detect_changes(spark: SparkSession, landed: str) -> DataFrame:
    """Candidates that are new or whose summary changed."""
    return entities.detect_changes(entities.entity_candidates(*_marts(spark, landed)),
                                   _stored(spark, landed))


def _cache(spark: SparkSession, landed: str) -> DataFrame:
    return entities.normalize_cache(read_landed(spark, landed, "summary_cache"))


def embedding_cache_lookup(spark: SparkSession, landed: str,
                           model_id: str = embedding.DEFAULT_MODEL) -> DataFrame:
    """Changed summaries split into cache hits (with vectors) and misses."""
    changes = checkpointed(detect_changes(spark, landed))
    return entities.cache_lookup(changes, _cache(spark, landed), model_id).select(
        *entities.ENTITY_KEY, "summary", "cached", "embedding")


def embed_texts(spark: SparkSession, landed: str) -> DataFrame:
    """Every question with text embedded by the stand-in model."""
    embedder = embedding.HashingEmbedder()
    asked = read_landed(spark, landed, "questions").filter(F.col("QUESTION").isNotNull())
    vectors = embedding.embed_texts(asked, "QUESTION", embedder)
    return asked.join(vectors, asked["QUESTION"] == vectors["text"]).select(
        F.col("QUESTION_ID").alias("question_id"), F.lit(embedder.model_id).alias("model_id"),
        F.col("embedding"))


def embedding_cache_update(spark: SparkSession, landed: str,
                           model_id: str = embedding.DEFAULT_MODEL) -> DataFrame:
    """The cache after embedding every missing changed summary."""
    wh = Warehouse.fresh(spark, "cache-update")
    cache = entities.EmbeddingCache(wh, read_landed(spark, landed, "summary_cache"))
    looked_up = entities.cache_lookup(checkpointed(detect_changes(spark, landed)), cache.read(), model_id)
    entities.fill_cache(cache, looked_up.filter(~F.col("cached")),
                        embedding.HashingEmbedder(model_id), model_id)
    return cache.read()


def upsert_embeddings(spark: SparkSession, landed: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Embed changed summaries and upsert them into the stored vectors."""
    wh = Warehouse.fresh(spark, "upsert-embeddings")
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    embedder = embedding.HashingEmbedder(embedding.DEFAULT_MODEL)
    changes = detect_changes(spark, landed)
    vectors = embedding.embed_texts(changes, "summary", embedder)
    source = changes.join(vectors, changes["summary"] == vectors["text"]).select(
        *entities.ENTITY_KEY, "entity_name", "summary",
        embedding.vector_size_checked(F.col("embedding"), DEFAULT_VECTOR_SIZE).alias("embedding"),
        F.lit(run_time).cast("timestamp_ntz").alias("embedded_at"))
    source = checkpointed(source)  # the upsert reads it more than once; each text is embedded once
    stored = _stored(spark, landed)
    table = source if stored is None else entities.upsert_vectors(stored, source)
    return wh.replace("embeddings", table.select(*entities.VECTOR_COLUMNS))


def _refresh(spark: SparkSession, landed: str, wh: Warehouse, embedder=None, **options) -> entities.RefreshResult:
    cache = entities.EmbeddingCache(wh, read_landed(spark, landed, "summary_cache"))
    candidates = entities.entity_candidates(*_marts(spark, landed))
    return entities.refresh_embeddings(
        wh, candidates, landed_io.read_optional(spark, landed, "entity_vectors"), cache,
        embedder or embedding.HashingEmbedder(embedding.DEFAULT_MODEL), **options)


def refresh_embeddings(spark: SparkSession, landed: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Summarize, embed what changed, reuse cached vectors, publish the vector table."""
    return _refresh(spark, landed, Warehouse.fresh(spark, "refresh-embeddings"), run_time=run_time).table


def embedding_refresh_stats(spark: SparkSession, landed: str,
                            model_id: str = embedding.DEFAULT_MODEL) -> DataFrame:
    """Counts of a refresh: total, changed, unchanged, cached and fresh."""
    candidates = checkpointed(entities.entity_candidates(*_marts(spark, landed)))
    changes = entities.detect_changes(candidates, _stored(spark, landed))
    return entities.refresh_stats(candidates, entities.cache_lookup(changes, _cache(spark, landed), model_id))


class _Unplugged:
    """An embedder that fails after its first answer."""

    def __init__(self, embedder):
        self.embedder, self.answered = embedder, False

    def embed(self, texts: list[str]) -> list[list[float]]:
        if self.answered:
            raise ConnectionError("the model does not answer any more")
        self.answered = True
        return self.embedder.embed(texts)


def resume_embedding_refresh(spark: SparkSession, landed: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Stop a refresh after its first paid batch, then run it again to the end."""
    wh = Warehouse.fresh(spark, "resume-embeddings")
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    embedder = embedding.HashingEmbedder(embedding.DEFAULT_MODEL)
    try:
        _refresh(spark, landed, wh, _Unplugged(embedder), run_time=run_time, tasks=1, batch_size=10)
    except PySparkException:
        pass
    return _refresh(spark, landed, wh, run_time=run_time).table


def cosine_similarity(spark: SparkSession, landed: str) -> DataFrame:
    """Cosine of each cached vector with each stored vector of the same text."""
    cache = _cache(spark, landed).select(
        "model_id", "summary", "cached_at", F.col("embedding").alias("a"))
    stored = _stored(spark, landed).select(
        "entity_type", "entity_id", "summary", "embedded_at", F.col("embedding").alias("b"))
    cache = cache.withColumn("na", vectors.norm(F.col("a")))
    stored = stored.withColumn("nb", vectors.norm(F.col("b")))
    pairs = cache.join(stored, "summary")
    return pairs.select("model_id", "entity_type", "entity_id", "cached_at", "embedded_at",
                        vectors.cosine(F.col("a"), F.col("b"), F.col("na"), F.col("nb")).alias("cosine"))


# -- retrieval and answers ------------------------------------------------------------

def _questions(spark: SparkSession, landed: str) -> DataFrame:
    return answering.question_table(read_landed(spark, landed, "questions"))


def _vectors(spark: SparkSession, landed: str) -> DataFrame:
    return answering.stored_table(read_landed(spark, landed, "entity_vectors"))


def similarity_top_k(spark: SparkSession, landed: str) -> DataFrame:
    """Each question's k closest stored entity rows by cosine."""
    return answering.similarity_top_k(_questions(spark, landed), _vectors(spark, landed))


def assemble_context(spark: SparkSession, landed: str) -> DataFrame:
    """Each question's retrieved summaries joined into one context text."""
    asked = _questions(spark, landed)
    hits = answering.similarity_top_k(asked, _vectors(spark, landed))
    return answering.assemble_context(asked, hits).select("question_id", "context")


def build_prompts(spark: SparkSession, landed: str) -> DataFrame:
    """The analyst prompt of every question with hits."""
    asked = _questions(spark, landed)
    hits = answering.similarity_top_k(asked, _vectors(spark, landed))
    return answering.build_prompts(asked, answering.assemble_context(asked, hits))


def generate_answers(spark: SparkSession, landed: str) -> DataFrame:
    """One answer per question: the model's reply, or the notice without hits."""
    return answer_questions(spark, landed).select("question_id", "answer")


def answer_questions(spark: SparkSession, landed: str) -> DataFrame:
    """Retrieve, prompt and answer every question."""
    return answering.answer_questions(read_landed(spark, landed, "questions"),
                                      read_landed(spark, landed, "entity_vectors"))


def approx_similarity_top_k(spark: SparkSession, landed: str) -> DataFrame:
    """The k best stored rows per question, with candidates picked in single precision."""
    return answering.approx_similarity_top_k(_questions(spark, landed), _vectors(spark, landed))


def _retrieve_from_marts(spark: SparkSession, landed: str, wh: Warehouse):
    """Questions, the vector table of the current marts, and the hits of every question."""
    embedder = embedding.HashingEmbedder()
    rows = checkpointed(entities.reduce_candidates(entities.entity_candidates(*_marts(spark, landed))))
    vectors = embedding.embed_texts(rows, "summary", embedder)
    table = wh.replace("embeddings", rows.join(vectors, rows["summary"] == vectors["text"]).select(
        *entities.ENTITY_KEY, "entity_name", "summary", "embedding"))
    asked = _questions(spark, landed)
    return asked, table, checkpointed(answering.retrieve_for_texts(asked, table, embedder))


def embed_then_ask(spark: SparkSession, landed: str) -> DataFrame:
    """Embed the current marts and all questions with one model, retrieve, and publish the answers.

    Returns the hits; answers are kept in the table ``answers``.
    """
    wh = Warehouse.fresh(spark, "embed-then-ask")
    asked, _, hits = _retrieve_from_marts(spark, landed, wh)
    with wh.transaction() as tx:
        tx.write("answers", answering.answer_from_hits(asked, hits))
        found = tx.write("hits", hits)
    return found


def retrieval_relevance(spark: SparkSession, landed: str) -> DataFrame:
    """For every question that names a team or player: are the retrieved summaries about them?"""
    return relevance.retrieval_relevance(
        *_retrieve_from_marts(spark, landed, Warehouse.fresh(spark, "retrieval-relevance")))


# -- streaming ------------------------------------------------------------------------

def _stream_upserts(spark: SparkSession, landed: str, table: str, family) -> DataFrame:
    from courtside.streaming import log_upserts
    wh = Warehouse.fresh(spark, f"stream-{family.name}")
    query = log_upserts.stream_upserts(spark, landed_io.landed_path(landed, table), family, wh,
                                       f"{wh.root}/_checkpoints/{family.name}")
    query.awaitTermination()
    return log_upserts.staged_rows(wh, family)


def stream_team_log_upserts(spark: SparkSession, landed: str) -> DataFrame:
    """Team rows applied to staging as a stream; staging once caught up."""
    return _stream_upserts(spark, landed, "team_game_logs", incremental.TEAM)


def stream_player_log_upserts(spark: SparkSession, landed: str) -> DataFrame:
    """Player rows applied to staging as a stream; staging once caught up."""
    return _stream_upserts(spark, landed, "player_game_logs", incremental.PLAYER)


def stream_question_retrieval(spark: SparkSession, landed: str) -> DataFrame:
    """Top-k hits of questions retrieved as they stream in."""
    from courtside.streaming import question_retrieval
    wh = Warehouse.fresh(spark, "stream-questions")
    output = f"{wh.root}/retrieved"
    query = question_retrieval.stream_retrieval(
        spark, landed_io.landed_path(landed, "questions"), read_landed(spark, landed, "entity_vectors"),
        output, f"{wh.root}/_checkpoints/questions")
    query.awaitTermination()
    return question_retrieval.retrieved(spark, output)


def nightly_refresh_marts(spark: SparkSession, landed: str) -> DataFrame:
    """The nightly job on real data: stage every night but the last in one
    catch-up, then run the last landing night as the nightly job does
    (watermark, latest landing, upsert, both marts, one atomic publish)."""
    wh = Warehouse.fresh(spark, "nightly-refresh")
    team, player = _team_logs(spark, landed), _player_logs(spark, landed)
    last = team.select(box_score.utc_date(F.col("EXTRACTED_AT")).alias("d")).unionByName(
        player.select(box_score.utc_date(F.col("EXTRACTED_AT")).alias("d"))).agg(F.max("d")).first()[0]

    def before(df):
        return df.filter(box_score.utc_date(F.col("EXTRACTED_AT")) < F.lit(last))

    def tonight(df):
        return df.filter(box_score.utc_date(F.col("EXTRACTED_AT")) == F.lit(last))

    wh.publish({incremental.TEAM.name: incremental.catch_up(before(team), incremental.TEAM),
                incremental.PLAYER.name: incremental.catch_up(before(player), incremental.PLAYER)})
    return incremental.refresh_marts_night(wh, tonight(team), tonight(player), tag=f"night{last:%Y%m%d}")


def repeat_embedding_refresh(spark: SparkSession, landed: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Refresh twice, the second time over the first refresh's vector table
    and cache; returns the second refresh's counts (nothing changes, nothing
    is embedded)."""
    wh = Warehouse.fresh(spark, "repeat-refresh")
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    cache = entities.EmbeddingCache(wh, read_landed(spark, landed, "summary_cache"))
    candidates = entities.entity_candidates(*_marts(spark, landed))
    embedder = embedding.HashingEmbedder(embedding.DEFAULT_MODEL)
    first = entities.refresh_embeddings(wh, candidates, landed_io.read_optional(spark, landed, "entity_vectors"),
                                        cache, embedder, run_time=run_time)
    second = entities.refresh_embeddings(wh, candidates, first.table, cache, embedder, run_time=run_time)
    return second.stats


def run_nightly(spark: SparkSession, warehouse_root: str, landed_night: str, night: str,
                in_place: bool = False) -> DataFrame:
    """The scheduled nightly job: apply one night's landed team and player
    extracts (``landed_night``) to the staging kept at ``warehouse_root`` and
    rebuild both marts.  Running a night that was already applied changes
    nothing.  Returns the team mart.

    By default staging and marts are published together in one snapshot.
    With ``in_place`` staging is kept partitioned by season under
    ``warehouse_root/staging`` and a night rewrites only the seasons it
    touches; the marts are then published as one snapshot.
    """
    wh = Warehouse(spark, warehouse_root)
    team_night, player_night = _team_logs(spark, landed_night), _player_logs(spark, landed_night)
    if not in_place:
        return incremental.refresh_marts_night(wh, team_night, player_night, tag=f"night{night}")
    team = incremental.run_night_in_place(spark, f"{wh.root}/staging/{incremental.TEAM.name}", team_night,
                                          incremental.TEAM)
    player = incremental.run_night_in_place(spark, f"{wh.root}/staging/{incremental.PLAYER.name}",
                                            player_night, incremental.PLAYER)
    with wh.transaction(f"marts{night}") as tx:
        tx.write("mart_player_season_stats", marts.player_season_stats(player))
        team_mart = tx.write("mart_team_season_stats", marts.team_season_stats(team))
    return team_mart


def run_backfill(spark: SparkSession, warehouse_root: str, landed: str, first: str, last: str) -> DataFrame:
    """Reload whole seasons into the staging kept at ``warehouse_root`` and rebuild both marts."""
    return backfill.backfill_seasons(Warehouse(spark, warehouse_root), _team_logs(spark, landed),
                                     _player_logs(spark, landed), first, last)


def run_embedding_refresh(spark: SparkSession, warehouse_root: str, embedder=None,
                          run_time: dt.datetime | None = None) -> entities.RefreshResult:
    """Update the vectors kept at ``warehouse_root`` from the marts published there.

    Scheduled after each mart rebuild; embeds only summaries that changed.
    """
    wh = Warehouse(spark, warehouse_root)
    return kept_vectors.refresh_kept_vectors(
        wh, entities.EmbeddingCache(wh), embedder or embedding.HashingEmbedder(embedding.DEFAULT_MODEL), run_time)


def run_season_extracts(spark: SparkSession, warehouse_root: str, landed: str,
                        season: str = loading.DEFAULT_SEASON) -> DataFrame:
    """The nightly job where the source delivers the whole season: raw tables, staging and marts in one publish.

    Returns the player mart.
    """
    return season_run.run_season_extracts(Warehouse(spark, warehouse_root), read_landed(spark, landed, "teams"),
                                          _team_logs(spark, landed), _player_logs(spark, landed), season)


def ask_kept_vectors(spark: SparkSession, warehouse_root: str, landed: str, embedder=None, answerer=None) -> DataFrame:
    """Answer the landed questions from the vector table that ``run_embedding_refresh`` keeps.

    Questions are embedded by the model that made the table, which is only read.
    """
    table = Warehouse(spark, warehouse_root).read(kept_vectors.TABLE)
    if table is None:
        raise ValueError(f"no kept vectors in {warehouse_root}")
    asked = _questions(spark, landed)
    hits = answering.retrieve_for_texts(asked, table, embedder or embedding.HashingEmbedder(embedding.DEFAULT_MODEL))
    return answering.answer_from_hits(asked, checkpointed(hits), answerer)
