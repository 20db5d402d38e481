"""Change detection, the vector cache and the embedding refresh."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from courtside.models.embedding import HashingEmbedder
from courtside.plans import entities

T0 = dt.datetime(2025, 1, 1, 8)
RUN = dt.datetime(2025, 2, 1, 12)
MODEL = "embed-model-a"
VEC = [1.0] + [0.0] * 63


def stored_rows(spark):
    rows = [("team", 1, "A", "a", VEC, T0), ("team", 2, "B", "b", VEC, T0), ("team", 26, "Z", "z", VEC, T0)]
    return spark.createDataFrame(rows, "ENTITY_TYPE string, ENTITY_ID long, ENTITY_NAME string, SUMMARY string, "
                                       "EMBEDDING array<float>, EMBEDDED_AT timestamp_ntz")


def cache_rows(spark):
    rows = [(MODEL, t, VEC, T0) for t in ("a", "b", "c")] + [("other-model", "b2", VEC, T0)]
    return spark.createDataFrame(rows, "MODEL_ID string, SUMMARY string, EMBEDDING array<float>, CACHED_AT timestamp")


def candidates(spark):
    rows = [("team", 1, "2024-25", "A", "a", 5), ("team", 2, "2024-25", "B", "b2", 5),
            ("team", 3, "2024-25", "C", "c", 5), ("team", 3, "2024-25", "C", "c-shorter-run", 2)]
    return spark.createDataFrame(rows, "entity_type string, entity_id long, entity_variant string, "
                                       "entity_name string, summary string, games_played long")


def test_golden_refresh(spark, warehouse):
    cache = entities.EmbeddingCache(warehouse, cache_rows(spark))
    result = entities.refresh_embeddings(warehouse, candidates(spark), stored_rows(spark), cache,
                                         HashingEmbedder(MODEL), MODEL, run_time=RUN)
    assert result.changed == 2
    s = result.stats.first()
    assert (s.total, s.changed, s.unchanged, s.cached, s.fresh) == (3, 2, 1, 1, 1)
    table = {(r.entity_id, r.summary): r for r in result.table.collect()}
    assert set(table) == {(1, "a"), (2, "b2"), (3, "c"), (26, "z")}
    assert table[(1, "a")].embedded_at == T0 and table[(26, "z")].entity_variant is None
    assert table[(2, "b2")].embedded_at == RUN
    assert list(table[(2, "b2")].embedding) == HashingEmbedder(MODEL).vector("b2")
    added = cache.read().filter(F.col("cached_at") > F.lit(T0)).collect()
    assert [(r.model_id, r.summary) for r in added] == [(MODEL, "b2")]

    second = entities.refresh_embeddings(warehouse, candidates(spark), result.table, cache,
                                         HashingEmbedder(MODEL), MODEL, run_time=RUN)
    assert second.changed == 0
    assert sorted(map(tuple, second.table.collect())) == sorted(map(tuple, result.table.collect()))
    assert cache.read().count() == 5


def test_detect_changes_statuses(spark):
    stored = entities.stored_vectors(stored_rows(spark))
    got = {r.entity_id: r.status for r in entities.detect_changes(candidates(spark), stored).collect()}
    assert got == {2: "changed", 3: "new"}
    none = {r.entity_id: r.status for r in entities.detect_changes(candidates(spark), None).collect()}
    assert none == {1: "new", 2: "new", 3: "new"}


def test_cache_lookup_by_model_and_text(spark):
    stored = entities.stored_vectors(stored_rows(spark))
    changes = entities.detect_changes(candidates(spark), stored)
    cache = entities.normalize_cache(cache_rows(spark))
    got = {r.summary: r.cached for r in entities.cache_lookup(changes, cache, MODEL).collect()}
    assert got == {"b2": False, "c": True}


def test_cache_lookup_shuffles_vectors_of_hits_only(spark):
    changes = entities.detect_changes(candidates(spark), entities.stored_vectors(stored_rows(spark)))
    found = entities.cache_lookup(changes, entities.normalize_cache(cache_rows(spark)), MODEL)
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    hits = next(i for i, line in enumerate(plan) if "LeftSemi" in line and "_text" in line)
    depth = len(plan[hits]) - len(plan[hits].lstrip(" :+-"))
    below = plan[hits + 1:]
    below = below[:next((i for i, line in enumerate(below) if len(line) - len(line.lstrip(" :+-")) <= depth), len(below))]
    assert "BroadcastHashJoin" in plan[hits] and not any(" Exchange hash" in line for line in below)


def test_stop_in_a_batch_keeps_the_batches_before(spark, warehouse, tmp_path):
    class PaidModel(HashingEmbedder):
        """Writes down every text it is paid for, and fails after a number of batches."""

        def __init__(self, paid, batches):
            super().__init__(MODEL)
            self.paid, self.batches = paid, batches

        def embed(self, texts):
            if self.batches == 0:
                raise ConnectionError("made-up outage")
            self.batches -= 1
            with open(self.paid, "a") as f:
                f.writelines(f"{text}\n" for text in texts)
            return super().embed(texts)

    cache = entities.EmbeddingCache(warehouse, cache_rows(spark).limit(0))
    many = spark.createDataFrame([("team", i, "v", f"T{i}", f"text {i}", 1) for i in range(40)],
                                 "entity_type string, entity_id long, entity_variant string, entity_name string, "
                                 "summary string, games_played long")
    paid = tmp_path / "paid"
    with pytest.raises(PySparkException):
        entities.refresh_embeddings(warehouse, many, None, cache, PaidModel(str(paid), 2), MODEL, run_time=RUN,
                                    tasks=1, batch_size=10)
    assert cache.read().count() == 20 and warehouse.read("embeddings") is None
    done = entities.refresh_embeddings(warehouse, many, None, cache, PaidModel(str(paid), -1), MODEL, run_time=RUN,
                                       batch_size=10)
    assert cache.read().count() == 40 and done.table.count() == 40
    assert sorted(paid.read_text().split("\n")[:-1]) == sorted(f"text {i}" for i in range(40))  # each paid for once
    fresh_run = entities.refresh_embeddings(warehouse, many, None,
                                            entities.EmbeddingCache(warehouse, cache_rows(spark).limit(0), "other"),
                                            HashingEmbedder(MODEL), MODEL, run_time=RUN)
    assert sorted(map(tuple, done.table.collect())) == sorted(map(tuple, fresh_run.table.collect()))


def test_upsert_vectors_replaces_by_entity_and_variant(spark):
    target = entities.stored_vectors(stored_rows(spark))
    source = spark.createDataFrame([("team", 1, "2024-25", "A", "a2", VEC, RUN)],
                                   "entity_type string, entity_id long, entity_variant string, entity_name string, "
                                   "summary string, embedding array<float>, embedded_at timestamp_ntz")
    once = entities.upsert_vectors(target, source)
    twice = entities.upsert_vectors(once, source)
    got = sorted((r.entity_id, r.summary) for r in once.collect())
    assert got == [(1, "a2"), (2, "b"), (26, "z")]
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_absent_stored_table_means_all_new(spark, sf001):
    import shutil
    import tempfile
    from courtside import jobs
    landing = tempfile.mkdtemp(prefix="run-landing-")
    for name in ("team_game_logs", "player_game_logs", "summary_cache"):
        shutil.copy(f"{sf001}/{name}.parquet", f"{landing}/{name}.parquet")
    changes = jobs.detect_changes(spark, landing)
    assert {r.status for r in changes.collect()} == {"new"}
    assert changes.count() == jobs.entity_candidates(spark, sf001).select(*entities.ENTITY_KEY).distinct().count()


def test_repeat_refresh_on_real_tables_changes_nothing(spark, sf001):
    from courtside import jobs
    s = jobs.repeat_embedding_refresh(spark, sf001).first()
    assert (s.changed, s.cached, s.fresh) == (0, 0, 0) and s.unchanged == s.total > 0


def test_cache_update_job_adds_one_row_per_missed_text(spark, sf001):
    import duckdb
    from courtside import jobs
    from courtside.plans import entities_sql
    con = duckdb.connect()
    for t in ("team_game_logs", "player_game_logs", "entity_vectors", "summary_cache"):
        con.execute(f"create view {t} as select * from '{sf001}/{t}.parquet'")
    missed = {r[0] for r in con.execute(
        f"select distinct summary from ({entities_sql.EMBEDDING_CACHE_LOOKUP_SQL}) l where not cached").fetchall()}
    landed = con.execute("select count(*) from summary_cache").fetchone()[0]
    out = jobs.embedding_cache_update(spark, sf001)
    assert out.count() == landed + len(missed)
    new = out.join(spark.read.parquet(f"{sf001}/summary_cache.parquet")
                   .select(F.col("SUMMARY").alias("summary"), F.col("CACHED_AT").alias("cached_at")),
                   ["summary", "cached_at"], "left_anti").collect()
    assert sorted(r.summary for r in new) == sorted(missed)
    embedder = HashingEmbedder(MODEL)
    assert all(r.model_id == MODEL and list(r.embedding) == embedder.vector(r.summary) for r in new)


def test_upsert_job_keeps_unreplaced_stored_rows(spark, sf001):
    import duckdb
    from courtside import jobs
    from courtside.plans import entities_sql
    con = duckdb.connect()
    for t in ("team_game_logs", "player_game_logs", "entity_vectors"):
        con.execute(f"create view {t} as select * from '{sf001}/{t}.parquet'")
    changes = con.execute(f"select entity_type, entity_id, entity_variant, summary from "
                          f"({entities_sql.DETECT_CHANGES_SQL}) d").fetchall()
    kept = con.execute(f"""select ENTITY_TYPE, ENTITY_ID, SUMMARY from entity_vectors e where not exists (
        select 1 from ({entities_sql.DETECT_CHANGES_SQL}) d
        where d.entity_type = e.ENTITY_TYPE and d.entity_id = e.ENTITY_ID)""").fetchall()
    run = dt.datetime(2026, 1, 1, 12)
    out = jobs.upsert_embeddings(spark, sf001, run_time=run).collect()
    fresh = sorted((r.entity_type, r.entity_id, r.entity_variant, r.summary) for r in out if r.embedded_at == run)
    stayed = sorted((r.entity_type, r.entity_id, r.summary) for r in out if r.embedded_at != run)
    assert fresh == sorted(changes) and stayed == sorted(kept)
    assert all(r.entity_variant is None for r in out if r.embedded_at != run)


def test_refresh_job_matches_change_list(spark, sf001):
    import duckdb
    from courtside import jobs
    from courtside.plans import entities_sql
    con = duckdb.connect()
    for t in ("team_game_logs", "player_game_logs", "entity_vectors", "summary_cache"):
        con.execute(f"create view {t} as select * from '{sf001}/{t}.parquet'")
    candidates = con.execute(f"select distinct entity_type, entity_id from ({entities_sql.ENTITY_CANDIDATES_SQL}) c").fetchall()
    changes = con.execute(f"select entity_type, entity_id, entity_variant, summary from "
                          f"({entities_sql.DETECT_CHANGES_SQL}) d").fetchall()
    run = dt.datetime(2026, 1, 1, 12)
    out = jobs.refresh_embeddings(spark, sf001, run_time=run).collect()
    fresh = sorted((r.entity_type, r.entity_id, r.entity_variant, r.summary) for r in out if r.embedded_at == run)
    assert fresh == sorted(changes)
    known = set(candidates)
    leftovers = [r for r in out if r.embedded_at != run and (r.entity_type, r.entity_id) not in known]
    stored_left = con.execute("select count(*) from entity_vectors where (ENTITY_TYPE, ENTITY_ID) not in "
                              f"(select (entity_type, entity_id) from ({entities_sql.ENTITY_CANDIDATES_SQL}) c)"
                              ).fetchone()[0]
    assert len(leftovers) == stored_left
