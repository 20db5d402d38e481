"""The kept vector table: refreshed from the published marts after every rebuild.

The table and the cache live in the warehouse beside the marts.  A refresh
embeds only summaries that neither of them knows, and replaces the table once
every vector is there.

With the table goes a fingerprint of the mart rows behind each entity.  The next
refresh renders and compares only entities whose fingerprint has changed.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.config import checkpointed
from courtside.functions.text import player_summary, team_summary
from courtside.models.embedding import DEFAULT_MODEL, vector_size_checked
from courtside.plans.entities import (
    ENTITY_KEY, VECTOR_COLUMNS, EmbeddingCache, RefreshResult, cache_lookup, cache_vectors, entity_candidates,
    fill_cache, player_entity, reduce_candidates, refresh_stats, stored_vectors, team_entity, upsert_vectors)
from courtside.schemas import DEFAULT_VECTOR_SIZE
from courtside.sources.tables import Warehouse

log = logging.getLogger(__name__)

TABLE = "embeddings"
FINGERPRINTS = "embedding_fingerprints"


def _fingerprint(summary: Callable, name: str) -> Column:
    """Hash of the mart columns that an entity's name, its text and the choice between its rows depend on."""
    read = [name, "games_played"]
    summary(lambda column: read.append(column) or F.col(column))
    columns = sorted(set(read))
    # A NULL leaves the hash as it is, so where the NULLs are is hashed too.
    return F.xxhash64(*columns, *(F.isnull(column) for column in columns))


def fingerprints(team_mart: DataFrame, player_mart: DataFrame) -> DataFrame:
    """One row per entity of the marts: its key and ``fingerprint``, the sum over its mart rows."""
    rows = team_mart.select(*team_entity(), _fingerprint(team_summary, "team_name").alias("row")).unionByName(
        player_mart.select(*player_entity(), _fingerprint(player_summary, "player_name").alias("row")))
    return rows.groupBy(*ENTITY_KEY).agg(F.sum(F.col("row").cast("decimal(20,0)")).alias("fingerprint"))


def changed_rows(team_mart: DataFrame, player_mart: DataFrame, current: DataFrame,
                 before: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The rows of both marts whose entity has another fingerprint than ``before``; all without it.

    Entities with a NULL in their key always count as changed.
    """
    if before is None:
        return team_mart, player_mart
    same = checkpointed(current.join(before, [*ENTITY_KEY, "fingerprint"], "left_semi").select(*ENTITY_KEY))

    def changed(mart: DataFrame, entity: list[Column]) -> DataFrame:
        return mart.select("*", *entity).join(same, list(ENTITY_KEY), "left_anti").select(*mart.columns)

    return changed(team_mart, team_entity()), changed(player_mart, player_entity())


def _last_fingerprints(warehouse: Warehouse) -> DataFrame | None:
    """Fingerprints behind the current vector table; None if the table was since written without them."""
    table, known = warehouse.location(TABLE), warehouse.location(FINGERPRINTS)
    if table is None or known is None or table.rpartition("/")[0] != known.rpartition("/")[0]:
        return None
    return warehouse.read(FINGERPRINTS)


def with_kept_vectors(reduced: DataFrame, kept: DataFrame) -> DataFrame:
    """Candidates with ``kept``: the vector and time of the latest row that still describes them, or NULL.

    A kept row describes a candidate when type, id and summary agree and its
    variant is the same or missing.
    """
    latest = kept.groupBy("entity_type", "entity_id", "summary", F.col("entity_variant").alias("_variant")).agg(
        F.max(F.struct("embedded_at", "embedding")).alias("_kept"))
    same = ["entity_type", "entity_id", "summary"]
    matched = reduced.select(*ENTITY_KEY, "summary").join(latest, same).filter(
        F.col("_variant").isNull() | F.col("_variant").eqNullSafe(F.col("entity_variant")))
    best = matched.groupBy(*[F.col(c).alias(f"_{c}") for c in ENTITY_KEY]).agg(F.max("_kept").alias("kept"))
    on = [reduced[c].eqNullSafe(best[f"_{c}"]) for c in ENTITY_KEY]
    return reduced.join(best, on, "left").select(*ENTITY_KEY, "entity_name", "summary", "kept")


def refresh_kept_vectors(warehouse: Warehouse, cache: EmbeddingCache, embedder, run_time: dt.datetime | None = None,
                         model_id: str = DEFAULT_MODEL, vector_size: int = DEFAULT_VECTOR_SIZE,
                         **embed_options) -> RefreshResult:
    """Bring the kept vector table up to date with the marts published in ``warehouse``.

    New vectors are saved to ``cache`` chunk by chunk, so a stopped refresh
    does not pay for them again; ``embedded_at`` of changed rows is ``run_time``.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    team_mart, player_mart = (warehouse.read(f"mart_{kind}_season_stats") for kind in ("team", "player"))
    if team_mart is None or player_mart is None:
        raise ValueError(f"no published marts in {warehouse.root}")
    current = checkpointed(fingerprints(team_mart, player_mart))
    reduced = reduce_candidates(entity_candidates(
        *changed_rows(team_mart, player_mart, current, _last_fingerprints(warehouse))))
    kept = stored_vectors(warehouse.read(TABLE))
    known = checkpointed(reduced.select(*ENTITY_KEY, "entity_name", "summary",
                                        F.lit(None).cast("struct<embedded_at:timestamp_ntz,embedding:array<float>>")
                                        .alias("kept")) if kept is None else with_kept_vectors(reduced, kept))
    changes = known.filter(F.col("kept").isNull()).drop("kept")
    looked_up = checkpointed(cache_lookup(changes, cache.read(), model_id))
    stats = checkpointed(refresh_stats(current, looked_up, reduced=True))
    counts = stats.first()
    if counts["fresh"]:
        fill_cache(cache, looked_up.filter(~F.col("cached")), embedder, model_id, **embed_options)
    changed = changes.join(cache_vectors(cache.read(), model_id), "summary", "left").select(
        *ENTITY_KEY, "entity_name", "summary", vector_size_checked(F.col("embedding"), vector_size).alias("embedding"),
        F.lit(run_time).cast("timestamp_ntz").alias("embedded_at"))
    unchanged = known.filter(F.col("kept").isNotNull()).select(
        *ENTITY_KEY, "entity_name", "summary", "kept.embedding", "kept.embedded_at")
    described = changed.unionByName(unchanged)
    table = described if kept is None else upsert_vectors(kept, checkpointed(described))
    with warehouse.transaction() as tx:
        tx.write(FINGERPRINTS, current)
        published = tx.write(TABLE, table.select(*VECTOR_COLUMNS))
    log.info("kept vectors: %s", counts.asDict())
    return RefreshResult(published, counts["changed"], stats)
