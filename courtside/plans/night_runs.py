"""Landed nights applied run by run, with a ledger of what is done.

A run takes the next nights that no run has applied, in order, and commits
staging, marts and its ledger row together.  A run that fails leaves nothing
behind: it is tried again in halves until the night at fault stands alone, so
all nights before it are published, and the next call starts from there.

What a run costs follows what landed.  Staging is kept in parts by season, and
only the parts with new rows are written; the ledger names the folder of every
part.  The marts come from totals per team season and per player, to which a run
adds its new rows and from which it takes the rows they replace.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from courtside.config import checkpointed
from courtside.functions.box_score import utc_date
from courtside.operators.latest import latest_per_key
from courtside.operators.upsert import merge_upsert
from courtside.plans import marts
from courtside.plans.incremental import NIGHT, PLAYER, SEASON_KEY, TEAM, Staging, kept_per_night, season_key
from courtside.schemas import PLAYER_MART_KEY, TEAM_MART_KEY
from courtside.sources.tables import Snapshot, Warehouse

log = logging.getLogger(__name__)

LEDGER = "night_runs"
LEDGER_SCHEMA = ("log string, first_night date, last_night date, watermark date, rows_kept long, "
                 "parts map<string,string>")
NIGHTS_PER_RUN = 730  # nights that one run applies when many are waiting

# How the totals of each log are made, and their key.
TOTALS = {TEAM.name: (marts.team_totals, TEAM_MART_KEY), PLAYER.name: (marts.player_totals, PLAYER_MART_KEY)}


def ledger(warehouse: Warehouse) -> list[Row]:
    """Every run so far, a row for each log it applied, oldest first."""
    runs = warehouse.read(LEDGER)
    return [] if runs is None else sorted(runs.collect(), key=lambda run: run.last_night)


def _last_run(runs: list[Row], family: Staging) -> Row | None:
    return next((run for run in reversed(runs) if run.log == family.name), None)


def read_staging(warehouse: Warehouse, family: Staging) -> DataFrame | None:
    """Staging as the last committed run left it; None before the first run."""
    run = _last_run(ledger(warehouse), family)
    return None if run is None or not run.parts else warehouse.spark.read.parquet(*run.parts.values()).select(*family.columns)


def _landed_between(landed: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows landed on the UTC dates ``first`` to ``last``, by a filter that reaches the scan."""
    begin, end = (dt.datetime.combine(day, dt.time(), dt.timezone.utc) for day in (first, last + dt.timedelta(days=1)))
    return landed.filter((F.col("EXTRACTED_AT") >= F.lit(begin)) & (F.col("EXTRACTED_AT") < F.lit(end)))


def _apply(warehouse: Warehouse, tx: Snapshot, family: Staging, landed: DataFrame, before: Row | None,
           first: dt.date, last: dt.date, with_totals: bool) -> Row:
    """Write one log's changed parts, and its totals, into the snapshot; the run's ledger row."""
    mark, parts = (before.watermark, dict(before.parts)) if before else (None, {})
    kept = latest_per_key(kept_per_night(_landed_between(landed, first, last), family, mark), family.key, NIGHT)
    kept = checkpointed(kept.select(*family.columns, season_key(F.col("game_id")).alias(SEASON_KEY)))
    touched = kept.groupBy(SEASON_KEY).agg(F.count(F.lit(1)).alias("n"), F.max("game_date").alias("latest")).collect()
    rows = kept.select(*family.columns)
    old_parts = [parts[part[SEASON_KEY]] for part in touched if part[SEASON_KEY] in parts]
    old = warehouse.spark.read.schema(rows.schema).parquet(*old_parts) if old_parts else rows.limit(0)
    if touched:
        merged = merge_upsert(old, rows, family.key, check_source=False)
        folder = tx.write_parts(f"{family.name}_parts", merged.withColumn(SEASON_KEY, season_key(F.col("game_id"))), SEASON_KEY)
        parts |= {part[SEASON_KEY]: f"{folder}/{SEASON_KEY}={part[SEASON_KEY]}" for part in touched}
    if with_totals:
        add_up, key = TOTALS[family.name]
        replaced = old.join(rows.select(*family.key), family.key, "left_semi")
        change = add_up(rows).unionByName(marts.negated(add_up(replaced), key))
        known = warehouse.read(f"{family.name}_totals")
        tx.write(f"{family.name}_totals", marts.merge_totals(change if known is None else known.unionByName(change), key))
    latest = max((day for day in (mark, *(part.latest for part in touched)) if day), default=None)
    return Row(log=family.name, first_night=first, last_night=last, watermark=latest,
               rows_kept=sum(part.n for part in touched), parts=parts)


def _run(warehouse: Warehouse, logs: Mapping[Staging, DataFrame], nights: list[dt.date], with_marts: bool,
         runs: list[Row]) -> None:
    """Apply ``nights`` as one run: everything becomes visible together, or nothing.  Adds to ``runs``."""
    with warehouse.transaction() as tx:
        done = [_apply(warehouse, tx, family, landed, _last_run(runs, family), nights[0], nights[-1], with_marts)
                for family, landed in logs.items()]
        if with_marts:
            team, player = (warehouse.spark.read.parquet(tx.paths[f"{family.name}_totals"]) for family in (TEAM, PLAYER))
            tx.write("mart_player_season_stats", marts.rank_players(marts.player_stats_from_totals(player)))
            tx.write("mart_team_season_stats", marts.rank_teams(marts.team_stats_from_totals(team)))
        tx.write(LEDGER, warehouse.spark.createDataFrame([*map(tuple, [*runs, *done])], LEDGER_SCHEMA).coalesce(1))
    runs += done
    log.info("applied nights %s to %s: %s rows kept", nights[0], nights[-1], [run.rows_kept for run in done])


def _run_or_split(warehouse: Warehouse, logs: Mapping[Staging, DataFrame], nights: list[dt.date], with_marts: bool,
                  runs: list[Row]) -> None:
    try:
        _run(warehouse, logs, nights, with_marts, runs)
    except PySparkException:
        if len(nights) == 1:
            log.error("night %s failed; the nights before it are published", nights[0])
            raise
        half = len(nights) // 2
        _run_or_split(warehouse, logs, nights[:half], with_marts, runs)
        _run_or_split(warehouse, logs, nights[half:], with_marts, runs)


def run_new_nights(warehouse: Warehouse, logs: Mapping[Staging, DataFrame], with_marts: bool = False,
                   nights_per_run: int = NIGHTS_PER_RUN) -> None:
    """Apply every landed night after the last one applied, in order.

    ``logs`` holds the landed rows of each log; nights that were applied before
    are not read again.  ``with_marts`` also keeps both season marts, and needs
    both logs.  If a night fails, the nights before it stay published, and the
    error is raised.
    """
    runs = ledger(warehouse)
    last = max((run.last_night for run in runs), default=dt.date.min)
    nights: set[dt.date] = set()
    for landed in logs.values():
        if last > dt.date.min:
            landed = _landed_between(landed, last + dt.timedelta(days=1), dt.date(9998, 12, 31))
        found = landed.select(utc_date(F.col("EXTRACTED_AT")).alias("night")).distinct()
        nights |= {row.night for row in found.collect() if row.night}  # one row per calendar day
    waiting = sorted(nights)
    for start in range(0, len(waiting), nights_per_run):
        _run_or_split(warehouse, logs, waiting[start:start + nights_per_run], with_marts, runs)
