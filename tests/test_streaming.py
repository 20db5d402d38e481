"""Streams: restartable staging upserts and question retrieval."""

import os
import tempfile

from courtside.plans import answering, incremental, staging
from courtside.sources.landed import read_landed
from courtside.sources.tables import Warehouse
from courtside.streaming import log_upserts, question_retrieval


def split_into_files(df, parts):
    folder = tempfile.mkdtemp(prefix="run-landing-")
    df.repartition(parts).write.parquet(os.path.join(folder, "logs"))
    return os.path.join(folder, "logs")


def test_stream_upserts_survive_a_restart(spark, sf001):
    logs = read_landed(spark, sf001, "team_game_logs")
    landing = split_into_files(logs, 5)
    wh = Warehouse.fresh(spark, "test-stream")
    checkpoint = f"{wh.root}/_checkpoints/team"
    first = log_upserts.stream_upserts(spark, landing, incremental.TEAM, wh, checkpoint, max_files_per_trigger=2)
    first.awaitTermination()
    # A second start on the same checkpoint finds nothing new and changes nothing.
    log_upserts.stream_upserts(spark, landing, incremental.TEAM, wh, checkpoint, max_files_per_trigger=2) \
        .awaitTermination()
    got = sorted(log_upserts.staged_rows(wh, incremental.TEAM).collect())
    assert got == sorted(staging.full_refresh_team_logs(logs).collect())
    assert len([t for t in wh.committed_tags() if t.startswith("batch")]) == 3


def test_replayed_batch_is_not_applied_twice(spark, sf001):
    logs = read_landed(spark, sf001, "team_game_logs")
    wh = Warehouse.fresh(spark, "test-replay")
    log_upserts.apply_batch(wh, incremental.TEAM, logs, 0)
    before = wh.location(incremental.TEAM.name)
    log_upserts.apply_batch(wh, incremental.TEAM, logs, 0)
    assert wh.location(incremental.TEAM.name) == before


def test_stream_retrieval_equals_batch(spark, sf001):
    qs = read_landed(spark, sf001, "questions")
    landing = split_into_files(qs, 3)
    wh = Warehouse.fresh(spark, "test-stream-q")
    stored = read_landed(spark, sf001, "entity_vectors")
    question_retrieval.stream_retrieval(spark, landing, stored, f"{wh.root}/out", f"{wh.root}/_cp",
                                        max_files_per_trigger=1).awaitTermination()
    got = sorted(map(tuple, question_retrieval.retrieved(spark, f"{wh.root}/out").collect()))
    expected = sorted(map(tuple, answering.similarity_top_k(answering.question_table(qs),
                                                            answering.stored_table(stored)).collect()))
    assert got == expected


def test_in_place_stream_upserts_equal_full_refresh(spark, sf001):
    logs = read_landed(spark, sf001, "player_game_logs")
    landing = split_into_files(logs, 4)
    root = tempfile.mkdtemp(prefix="run-stream-inplace-")
    path, checkpoint = os.path.join(root, "stg"), os.path.join(root, "_cp")
    log_upserts.stream_upserts_in_place(spark, landing, incremental.PLAYER, path, checkpoint,
                                        max_files_per_trigger=1).awaitTermination()
    # Re-applying a batch leaves staging as it is.
    before = sorted(spark.read.parquet(path).select(*incremental.PLAYER.columns).collect())
    log_upserts.apply_batch_in_place(spark, path, incremental.PLAYER, spark.read.parquet(landing).limit(500))
    after = sorted(spark.read.parquet(path).select(*incremental.PLAYER.columns).collect())
    assert before == after == sorted(staging.full_refresh_player_logs(logs).collect())
