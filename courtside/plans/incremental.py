"""Incremental staging: nightly runs, their set-based catch-up, and marts.

A nightly run takes the rows landed that UTC day, keeps those dated after
the staged watermark (the latest staged game date), keeps the latest landing
of each key, and upserts them.  ``run_night`` does exactly one such run.

``catch_up`` computes what running every landed night in date order would
leave behind, in one plan instead of one job per night.  Staged dates only
ever grow (a kept row is dated after everything already staged), so the
watermark before a night is the running maximum of the game dates of the
nights before it, taken over the rows each night keeps after its own
latest-landing reduction.  Nights become a small table (one row per landing
day, a bound set by the calendar), joined back to the rows; the final
staging is the newest night's row per key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.config import checkpointed
from courtside.functions.box_score import utc_date
from courtside.operators.latest import latest_per_key
from courtside.operators.upsert import high_watermark_filter, merge_upsert, watermark
from courtside.plans import marts
from courtside.plans.staging import (
    LANDED_AT, stage_player_game_logs, stage_team_game_logs)
from courtside.schemas import (
    PLAYER_STAGING_COLUMNS, PLAYER_STAGING_KEY, TEAM_STAGING_COLUMNS, TEAM_STAGING_KEY)
from courtside.sources.tables import Warehouse

NIGHT = "landing_night"


class Staging:
    """How one log family is staged: staging function, key and columns."""

    def __init__(self, name: str, stage, key: Sequence[str], columns: Sequence[str]):
        self.name = name
        self.stage = stage
        self.key = list(key)
        self.columns = list(columns)


TEAM = Staging("stg_team_game_logs", stage_team_game_logs, TEAM_STAGING_KEY, TEAM_STAGING_COLUMNS)
PLAYER = Staging("stg_player_game_logs", stage_player_game_logs, PLAYER_STAGING_KEY,
                 PLAYER_STAGING_COLUMNS)


def run_night(target: DataFrame | None, landed_night: DataFrame, family: Staging,
              lookback_days: int = 0, full_refresh: bool = False) -> DataFrame:
    """One nightly run: watermark filter, latest landing per key, upsert.

    ``lookback_days`` also keeps rows dated up to that many days before the
    watermark; ``full_refresh`` ignores the watermark for this run.
    """
    staged = family.stage(landed_night, keep_landing_time=True)
    mark = None if target is None or full_refresh else watermark(target)
    kept = high_watermark_filter(staged, mark, lookback_days=lookback_days)
    latest = latest_per_key(kept, family.key, LANDED_AT).select(*family.columns)
    if target is None:
        return latest
    return merge_upsert(target.select(*family.columns), latest, family.key, check_source=False)


def _night_marks(staged: DataFrame, family: Staging, start: dt.date | None = None) -> DataFrame:
    """The watermark each night starts from: latest game date staged before it.

    ``start`` is the watermark before the first of the nights.  What a night
    stages depends on its own watermark.  The marks are first taken from each
    night's latest game date, which is right unless a key lands twice in a night
    with different dates; then passes correct them until one changes nothing.
    Every pass settles at least one more night.  There is one row per night.
    """
    dates = staged.select(NIGHT, *family.key, LANDED_AT, "game_date")

    def marked(tops: DataFrame, nights: list[dt.date] | None = None) -> list[tuple]:
        """Each night with the latest date of all nights before it."""
        found = {row[NIGHT]: row["_top"] for row in tops.collect()}
        marks, mark = [], start
        for night in nights or sorted(night for night in found if night):
            marks.append((night, mark))
            mark = max((day for day in (mark, found.get(night)) if day), default=None)
        return marks

    marks = marked(dates.groupBy(NIGHT).agg(F.max("game_date").alias("_top")))
    while True:
        table = staged.sparkSession.createDataFrame(marks, f"{NIGHT} date, _mark date")
        if len(marks) < 2:
            return table
        latest = _after_mark(dates, table).groupBy(NIGHT, *family.key).agg(F.max_by("game_date", LANDED_AT).alias("_date"))
        found = marked(latest.groupBy(NIGHT).agg(F.max("_date").alias("_top")), [night for night, _ in marks])
        if found == marks:
            return table
        marks = found


def _after_mark(rows: DataFrame, marks: DataFrame) -> DataFrame:
    return rows.join(F.broadcast(marks), NIGHT).filter(
        F.col("_mark").isNull() | (F.col("game_date") > F.col("_mark"))).drop("_mark")


def kept_per_night(landed: DataFrame, family: Staging, start: dt.date | None = None) -> DataFrame:
    """Rows each landed night keeps: dated after the watermark left by the
    nights before, then the latest landing per key, with the night.
    ``start`` is the watermark before the first night."""
    staged = family.stage(landed, keep_landing_time=True).withColumn(NIGHT, utc_date(F.col(LANDED_AT)))
    kept = _after_mark(staged, _night_marks(staged, family, start))
    return latest_per_key(kept, [NIGHT, *family.key], LANDED_AT).select(*family.columns, NIGHT)


def catch_up(landed: DataFrame, family: Staging) -> DataFrame:
    """Staging after running every landed night in date order, from empty."""
    kept = kept_per_night(landed, family)
    return latest_per_key(kept, family.key, NIGHT).select(*family.columns)


def catch_up_history(landed: DataFrame, family: Staging) -> DataFrame:
    """Every row any night put into staging, with ``staged_on`` (that night)
    and ``replaced_on`` (the night a later row of its key replaced it, NULL
    while current).  Staging as it stood after any night is a filter on this
    table (``staging_as_of``); the rows with no ``replaced_on`` are the
    current staging.  A key holds at most one row per night, so the window
    over a key's versions stays small.
    """
    kept = kept_per_night(landed, family)
    versions = Window.partitionBy(*family.key).orderBy(NIGHT)
    return kept.select(*family.columns, F.col(NIGHT).alias("staged_on"),
                       F.lead(NIGHT).over(versions).alias("replaced_on"))


def staging_as_of(history: DataFrame, night, family: Staging) -> DataFrame:
    """Staging as the run of ``night`` left it."""
    live = (F.col("staged_on") <= F.lit(night)) & (
        F.col("replaced_on").isNull() | (F.col("replaced_on") > F.lit(night)))
    return history.filter(live).select(*family.columns)


def publish_staging(warehouse: Warehouse, team_logs: DataFrame | None = None,
                    player_logs: DataFrame | None = None) -> dict[str, str]:
    """Catch up both staging tables and publish them together."""
    tables = {}
    if team_logs is not None:
        tables[TEAM.name] = catch_up(team_logs, TEAM)
    if player_logs is not None:
        tables[PLAYER.name] = catch_up(player_logs, PLAYER)
    return warehouse.publish(tables)


def _stage_and_build(warehouse: Warehouse, team_stg: DataFrame, player_stg: DataFrame,
                     tag: str = "") -> DataFrame:
    """Write both staging tables and both marts into one snapshot.

    The marts are built from the staging just written (read back inside the
    uncommitted snapshot), and the four tables become visible together.
    """
    with warehouse.transaction(tag) as tx:
        team = tx.write(TEAM.name, team_stg)
        player = tx.write(PLAYER.name, player_stg)
        tx.write("mart_player_season_stats", marts.player_season_stats(player))
        team_mart = tx.write("mart_team_season_stats", marts.team_season_stats(team))
    return team_mart


def refresh_marts(warehouse: Warehouse, team_logs: DataFrame, player_logs: DataFrame) -> DataFrame:
    """Catch up both staging tables from every landed night, rebuild both marts.

    Returns the team mart as published.
    """
    return _stage_and_build(warehouse, catch_up(team_logs, TEAM), catch_up(player_logs, PLAYER))


def refresh_marts_night(warehouse: Warehouse, team_night: DataFrame, player_night: DataFrame,
                        tag: str = "") -> DataFrame:
    """The nightly job: one run on both staging tables, then both marts.

    A failed run publishes nothing; the next run starts from the previous
    snapshot.  ``tag`` names the run so a finished run is not applied twice.
    """
    if tag and warehouse.has_committed(tag):
        return warehouse.read("mart_team_season_stats")
    team_stg = run_night(warehouse.read(TEAM.name), team_night, TEAM)
    player_stg = run_night(warehouse.read(PLAYER.name), player_night, PLAYER)
    return _stage_and_build(warehouse, team_stg, player_stg, tag)


SEASON_KEY = "season_key"


def season_key(game_id: F.Column) -> F.Column:
    """Season digits of a game id (its 4th and 5th characters); a key never
    changes season, so corrections stay in their partition.  Ids too short
    to hold them share the partition 'none' (an empty value would become
    Spark's NULL partition, which a season filter cannot select).  The
    leading letter keeps partition values text when they are read back."""
    digits = F.substring(game_id, 4, 2)
    return F.when(F.length(digits) == 2, F.concat(F.lit("s"), digits)).otherwise(F.lit("none"))


def run_night_in_place(spark, staging_path: str, landed_night: DataFrame, family: Staging,
                       lookback_days: int = 0) -> DataFrame:
    """One nightly run on a staging table partitioned by season, rewriting
    only the seasons the night touches (dynamic partition overwrite).

    Other seasons' files are left as they are, so a night costs the size of
    the seasons it touches, not of all staging.  The watermark is a max over
    one column, answered from Parquet footers when aggregate push-down is on.
    Until the write commits, the previous partitions stay readable.
    Returns the staging table.
    """
    from courtside.sources.landed import path_exists

    staged = family.stage(landed_night, keep_landing_time=True)
    current = spark.read.parquet(staging_path) if path_exists(spark, staging_path) else None
    mark = None if current is None else watermark(current)
    kept = high_watermark_filter(staged, mark, lookback_days=lookback_days)
    latest = latest_per_key(kept, family.key, LANDED_AT).select(*family.columns) \
        .withColumn(SEASON_KEY, season_key(F.col("game_id")))
    if current is not None:
        touched = [r[0] for r in latest.select(SEASON_KEY).distinct().collect()]
        before = current.filter(F.col(SEASON_KEY).isin(touched))
        # Materialised first: the job below overwrites the partitions it reads.
        latest = checkpointed(merge_upsert(before.select(*family.columns, SEASON_KEY), latest,
                                           [*family.key], check_source=False))
    (latest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(SEASON_KEY).parquet(staging_path))
    return spark.read.parquet(staging_path).select(*family.columns)
