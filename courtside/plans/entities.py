"""Entity summaries and their vectors: refresh only what changed.

Candidates are the mart rows rendered as text.  A candidate is unchanged
when a stored vector row has its entity and exactly its summary; the rest
are looked up in the text-to-vector cache (by model and exact text), and
only cache misses are embedded.  Every batch of new vectors is saved to the
cache as it is made, so a stopped refresh resumes without paying again, and the vector table is published once, at the end.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.config import checkpointed
from courtside.functions.text import MISSING, player_summary, team_summary
from courtside.models.embedding import DEFAULT_MODEL, embed_texts, vector_size_checked
from courtside.schemas import DEFAULT_VECTOR_SIZE
from courtside.sources.batch_files import BatchFiles
from courtside.sources.tables import Warehouse

log = logging.getLogger(__name__)

ENTITY_KEY = ("entity_type", "entity_id", "entity_variant")
VECTOR_COLUMNS = ("entity_type", "entity_id", "entity_variant", "entity_name", "summary",
                  "embedding", "embedded_at")
CACHE_COLUMNS = ("model_id", "summary", "embedding", "cached_at")
CACHE_SCHEMA = "model_id string, summary string, embedding array<float>, cached_at timestamp"
# Text hashes that a lookup sends to every task; more are joined by a shuffle.
MAX_SENT_HASHES = 1_000_000


def team_summaries(team_mart: DataFrame) -> DataFrame:
    return team_mart.select("team_id", "team_abbreviation", "team_name", "season",
                            team_summary().alias("summary"))


def player_summaries(player_mart: DataFrame) -> DataFrame:
    return player_mart.select("player_id", "player_name", "team_id", "team_abbreviation",
                              player_summary().alias("summary"))


def team_entity() -> list[Column]:
    """The entity key of a team mart row."""
    return _entity_key(F.lit("team"), F.col("team_id"), F.col("season"))


def player_entity() -> list[Column]:
    """The entity key of a player mart row."""
    return _entity_key(F.lit("player"), F.col("player_id"), F.coalesce(F.col("team_id").cast("string"), F.lit(MISSING)))


def _entity_key(*values: Column) -> list[Column]:
    return [value.alias(column) for column, value in zip(ENTITY_KEY, values)]


def entity_candidates(team_mart: DataFrame, player_mart: DataFrame) -> DataFrame:
    """Every team-season and player-team row as (type, id, variant, name, summary, games)."""
    def rendered(mart: DataFrame, entity: list[Column], name: str, summary: Column) -> DataFrame:
        return mart.select(*entity, F.coalesce(F.col(name), F.lit(MISSING)).alias("entity_name"),
                           summary.alias("summary"), "games_played")

    return rendered(team_mart, team_entity(), "team_name", team_summary()).unionByName(
        rendered(player_mart, player_entity(), "player_name", player_summary()))


def reduce_candidates(candidates: DataFrame) -> DataFrame:
    """One row per entity key: most games played, then the smallest summary."""
    best = candidates.groupBy(*ENTITY_KEY).agg(F.min(F.struct(
        (-F.col("games_played")).alias("g"), F.col("summary").alias("s"),
        F.col("entity_name").alias("n"))).alias("b"))
    return best.select(*ENTITY_KEY, F.col("b.n").alias("entity_name"), F.col("b.s").alias("summary"),
                       (-F.col("b.g")).alias("games_played"))


def stored_vectors(stored: DataFrame | None) -> DataFrame | None:
    """Stored vector rows in lower-case columns, with ``entity_variant``."""
    if stored is None:
        return None
    cols = {c.lower(): c for c in stored.columns}
    variant = F.col(cols["entity_variant"]) if "entity_variant" in cols else F.lit(None).cast("string")
    return stored.select(
        F.col(cols["entity_type"]).alias("entity_type"), F.col(cols["entity_id"]).alias("entity_id"),
        variant.alias("entity_variant"), F.col(cols["entity_name"]).alias("entity_name"),
        F.col(cols["summary"]).alias("summary"), F.col(cols["embedding"]).alias("embedding"),
        F.col(cols["embedded_at"]).cast("timestamp_ntz").alias("embedded_at"))


def classify(reduced: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Reduced candidates with ``status``: 'unchanged', 'changed' or 'new'."""
    if stored is None:
        return reduced.withColumn("status", F.lit("new")).select(
            *ENTITY_KEY, "entity_name", "summary", "games_played", "status")
    texts = stored.select("entity_type", "entity_id", "summary").distinct().withColumn("_same", F.lit(True))
    known = stored.select("entity_type", "entity_id").distinct().withColumn("_known", F.lit(True))
    flagged = reduced.join(texts, ["entity_type", "entity_id", "summary"], "left") \
        .join(known, ["entity_type", "entity_id"], "left")
    status = (F.when(F.col("_same"), F.lit("unchanged")).when(F.col("_known"), F.lit("changed"))
              .otherwise(F.lit("new")))
    return flagged.withColumn("status", status).select(
        *ENTITY_KEY, "entity_name", "summary", "games_played", "status")


def detect_changes(candidates: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Reduced candidates that are new or whose summary differs from every stored one."""
    return classify(reduce_candidates(candidates), stored).filter(F.col("status") != "unchanged")


def normalize_cache(cache: DataFrame) -> DataFrame:
    cols = {c.lower(): c for c in cache.columns}
    return cache.select(*[F.col(cols[c]).alias(c) for c in CACHE_COLUMNS])


def cache_vectors(cache: DataFrame, model_id: str) -> DataFrame:
    """(summary, embedding) for ``model_id``, the latest saved vector per text."""
    mine = cache.filter(F.col("model_id") == F.lit(model_id))
    return mine.groupBy("summary").agg(F.max_by("embedding", "cached_at").alias("embedding"))


def cache_lookup(changes: DataFrame, cache: DataFrame, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Each changed row with ``cached`` and the cached vector (NULL for a miss).

    Hashes of the texts meet first, so vectors are only read for texts that are
    wanted, and are not shuffled to find out which those are.
    """
    wanted = changes.select(F.xxhash64("summary").alias("_text")).distinct()
    mine = cache.filter(F.col("model_id") == F.lit(model_id)).withColumn("_text", F.xxhash64("summary"))
    hits = checkpointed(mine.select("_text").distinct().join(wanted, "_text", "left_semi"))
    few = hits.count() <= MAX_SENT_HASHES
    found = mine.join(F.broadcast(hits) if few else hits, "_text", "left_semi")
    return changes.join(cache_vectors(found, model_id), "summary", "left") \
        .withColumn("cached", F.col("embedding").isNotNull())


class EmbeddingCache:
    """The text-to-vector cache: landed rows, and what each run added.

    A run's rows are one committed folder.  Until it is there, the batches that
    its tasks saved stand in for it, so a stopped run keeps every vector it paid
    for.  Rows are never rewritten or removed.
    """

    def __init__(self, warehouse: Warehouse, base: DataFrame | None = None, name: str = "summary_cache"):
        self.warehouse = warehouse
        self.base = None if base is None else normalize_cache(base)
        self.root = f"{warehouse.root}/{name}"

    def _folders(self) -> list[str]:
        wh = self.warehouse
        if not wh._exists(self.root):
            return []
        names = {s.getPath().getName() for s in wh._fs(self.root).listStatus(wh._path(self.root))}
        done = {name for name in names if name.startswith("chunk-") and wh._exists(f"{self.root}/{name}/_SUCCESS")}
        unfinished = {name for name in names if name.startswith("batches-") and name.replace("batches-", "chunk-", 1) not in done}
        return [f"{self.root}/{name}" for name in sorted(done | unfinished)]

    def read(self) -> DataFrame:
        spark, folders = self.warehouse.spark, self._folders()
        added = spark.read.schema(CACHE_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], CACHE_SCHEMA)
        return added if self.base is None else self.base.unionByName(added)

    def append(self, rows: DataFrame, run: str) -> None:
        rows.select(*CACHE_COLUMNS).write.mode("errorifexists").parquet(f"{self.root}/chunk-{run}")

    def batch_files(self, run: str, model_id: str) -> BatchFiles:
        """Where the tasks of ``run`` save their batches."""
        return BatchFiles(f"{self.root}/batches-{run}", model_id)


@dataclass
class RefreshResult:
    table: DataFrame
    changed: int
    stats: DataFrame


def fill_cache(cache: EmbeddingCache, texts: DataFrame, embedder, model_id: str, **embed_options) -> None:
    """Embed the ``summary`` texts that are missing from the cache and add them to it.

    The cache is read once, for its texts alone.  Tasks save each batch as soon
    as it is paid for, so a stop loses at most the batch in hand of each task.
    """
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    known = cache.read().filter(F.col("model_id") == F.lit(model_id)).select("summary")
    missing = checkpointed(texts.select("summary").distinct().join(known, "summary", "left_anti"))
    vectors = embed_texts(missing, "summary", embedder, saved=cache.batch_files(run, model_id), **embed_options)
    cache.append(vectors.select(F.lit(model_id).alias("model_id"), F.col("text").alias("summary"), "embedding",
                                F.current_timestamp().alias("cached_at")), run)


def upsert_vectors(target: DataFrame, source: DataFrame) -> DataFrame:
    """Source rows plus every target row they do not replace; nothing is deleted.

    A target row is replaced by a source row of the same entity and variant,
    or, when the target row has no variant, by any source row of its entity.
    """
    source = source.select(*VECTOR_COLUMNS)
    target = target.select(*VECTOR_COLUMNS)
    by_entity = source.select("entity_type", "entity_id").distinct()
    by_variant = source.select(*ENTITY_KEY).distinct()
    no_variant = target.filter(F.col("entity_variant").isNull()).join(
        by_entity, ["entity_type", "entity_id"], "left_anti")
    with_variant = target.filter(F.col("entity_variant").isNotNull()).join(
        by_variant, list(ENTITY_KEY), "left_anti")
    return source.unionByName(no_variant).unionByName(with_variant)


def refresh_stats(candidates: DataFrame, looked_up: DataFrame, reduced: bool = False) -> DataFrame:
    """total, changed, unchanged, cached, fresh: one row of counts."""
    rows = (candidates if reduced else reduce_candidates(candidates)).select(
        F.lit(True).alias("_candidate"), F.lit(False).alias("_changed"), F.lit(False).alias("_cached"))
    rows = rows.unionByName(looked_up.select(
        F.lit(False).alias("_candidate"), F.lit(True).alias("_changed"), F.col("cached").alias("_cached")))
    counts = rows.agg(F.count_if("_candidate").alias("total"), F.count_if("_changed").alias("changed"),
                      F.count_if("_cached").alias("cached"))
    return counts.select(
        "total", "changed", (F.col("total") - F.col("changed")).alias("unchanged"),
        "cached", (F.col("changed") - F.col("cached")).alias("fresh"))


def refresh_embeddings(warehouse: Warehouse, candidates: DataFrame,
                       stored: DataFrame | None, cache: EmbeddingCache, embedder,
                       model_id: str = DEFAULT_MODEL, run_time: dt.datetime | None = None,
                       vector_size: int = DEFAULT_VECTOR_SIZE, **embed_options) -> RefreshResult:
    """Refresh the vector table from ``entity_candidates`` rows.

    Returns the published table with the changed count and the stats.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stored = stored_vectors(stored)
    classified = checkpointed(classify(reduce_candidates(candidates), stored))
    reduced = classified.drop("status")
    changes = classified.filter(F.col("status") != "unchanged")
    looked_up = cache_lookup(changes, cache.read(), model_id)
    changed = looked_up.count()
    if changed:
        fill_cache(cache, looked_up.filter(~F.col("cached")), embedder, model_id, **embed_options)
    # Vectors for changed rows come from the cache, as saved.
    vectors = cache_vectors(cache.read(), model_id)
    fresh = changes.join(vectors, "summary", "left").select(
        *ENTITY_KEY, "entity_name", "summary",
        vector_size_checked(F.col("embedding"), vector_size).alias("embedding"),
        F.lit(run_time).cast("timestamp_ntz").alias("embedded_at"))
    if stored is None:
        unchanged = reduced.limit(0).select(*ENTITY_KEY, "entity_name", "summary",
                                            F.lit(None).cast("array<float>").alias("embedding"),
                                            F.lit(None).cast("timestamp_ntz").alias("embedded_at"))
        leftovers = unchanged
    else:
        latest = stored.groupBy("entity_type", "entity_id", "summary").agg(
            F.max_by(F.struct("embedding", "embedded_at"), "embedded_at").alias("v"))
        unchanged = reduced.join(changes.select(*ENTITY_KEY), list(ENTITY_KEY), "left_anti") \
            .join(latest, ["entity_type", "entity_id", "summary"], "inner") \
            .select(*ENTITY_KEY, "entity_name", "summary", F.col("v.embedding").alias("embedding"),
                    F.col("v.embedded_at").alias("embedded_at"))
        leftovers = stored.join(reduced.select("entity_type", "entity_id").distinct(),
                                ["entity_type", "entity_id"], "left_anti").select(*VECTOR_COLUMNS)
    table = fresh.unionByName(unchanged).unionByName(leftovers)
    published = warehouse.replace("embeddings", table)
    stats = refresh_stats(reduced, looked_up, reduced=True)
    log.info("refreshed %d changed entities", changed)
    return RefreshResult(published, changed, stats)
