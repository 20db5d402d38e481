"""Jobs that work on kept tables: season backfill, vector refresh, extract files, name matching.

All rows are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from rows import player_logs, player_row, team_logs, team_row

from courtside.models.embedding import DEFAULT_MODEL, HashingEmbedder
from courtside.plans import backfill, entities, incremental, kept_vectors, marts, relevance, staging

OLD, NEW = "0022300000001", "0022400000001"


@pytest.fixture
def logs(spark):
    late = dt.datetime(2025, 3, 1, 9)
    team = team_logs(spark, [
        team_row(NEW, 1, "AAA", "2025-01-01", "AAA vs. BBB", "W", 110, 10.0),
        team_row(OLD, 1, "AAA", "2024-01-01", "AAA vs. BBB", "W", 100, 5.0, season="22023", landed=late)])
    player = player_logs(spark, [player_row(NEW, 7, 1, "AAA", 30.0, 20, 10, 4, 2),
                                 player_row(OLD, 7, 1, "AAA", 30.0, 10, 10, 4, 2, date="2024-01-01", landed=late)])
    return team, player


def test_backfill_regains_late_games_and_leaves_other_seasons(warehouse, logs):
    incremental.publish_staging(warehouse, *logs)
    assert [r.game_id for r in warehouse.read(incremental.TEAM.name).collect()] == [NEW]
    other = backfill.backfill_seasons(warehouse, *logs, "2020-21", "2022-23")
    assert [r.season for r in other.collect()] == ["2024-25"]
    for _ in range(2):  # repeating it changes nothing
        mart = backfill.backfill_seasons(warehouse, *logs, "2023-24", "2023-24")
        assert sorted(r.season for r in mart.collect()) == ["2023-24", "2024-25"]
        assert warehouse.read(incremental.PLAYER.name).count() == 2
    assert sorted(tuple(r) for r in warehouse.read(backfill.REPORT).collect()) == [
        (incremental.PLAYER.name, "2023-24", 1), (incremental.TEAM.name, "2023-24", 1)]


def test_backfill_checks_inputs_first(warehouse, logs, spark):
    incremental.publish_staging(warehouse, *logs)
    bad = logs[1].unionByName(player_logs(spark, [player_row(None, 8, 1, "AAA", 1.0, 1, 1, 1, 1)]))
    with pytest.raises(ValueError, match="rejected"):
        backfill.backfill_seasons(warehouse, logs[0], bad, "2023-24", "2023-24")
    assert warehouse.read(incremental.TEAM.name).count() == 1


def test_kept_vectors_follow_the_published_marts(warehouse, logs, spark):
    def publish(team, player):
        warehouse.publish({
            "mart_team_season_stats": marts.team_season_stats(staging.full_refresh_team_logs(team)),
            "mart_player_season_stats": marts.player_season_stats(staging.full_refresh_player_logs(player))})

    def refresh(day):
        result = kept_vectors.refresh_kept_vectors(warehouse, entities.EmbeddingCache(warehouse),
                                                   HashingEmbedder(DEFAULT_MODEL), dt.datetime(2025, 1, day))
        rows = {tuple(r)[:3]: (r.summary, r.embedded_at.day) for r in result.table.collect()}
        return rows, result.stats.first().asDict()

    gone = entities.stored_vectors(spark.createDataFrame(
        [("team", 99, "Old Club", "gone", [1.0] * 64, dt.datetime(2024, 1, 9)),
         ("team", 1, "AAA Club", "older text", [1.0] * 64, dt.datetime(2024, 1, 9))],
        "entity_type string, entity_id long, entity_name string, summary string, embedding array<float>, "
        "embedded_at timestamp_ntz"))
    warehouse.publish({"embeddings": gone})
    publish(*[df.filter(df.GAME_ID == NEW) for df in logs])
    first, counts = refresh(1)
    assert counts == {"total": 2, "changed": 2, "unchanged": 0, "cached": 0, "fresh": 2}
    assert set(first) == {("team", 99, None), ("team", 1, "2024-25"), ("player", 7, "1")}
    publish(*logs)
    second, counts = refresh(2)
    assert counts == {"total": 3, "changed": 2, "unchanged": 1, "cached": 0, "fresh": 2}
    assert {key: day for key, (_, day) in second.items()} == {
        ("team", 99, None): 9, ("team", 1, "2024-25"): 1, ("team", 1, "2023-24"): 2, ("player", 7, "1"): 2}
    third, counts = refresh(3)
    assert third == second and counts["changed"] == 0


def test_only_changed_mart_rows_are_rendered(warehouse, logs):
    team = marts.team_season_stats(staging.full_refresh_team_logs(logs[0]))
    player = marts.player_season_stats(staging.full_refresh_player_logs(logs[1]))
    before = kept_vectors.fingerprints(team, player)

    def changed(team, player):
        return [df.count() for df in kept_vectors.changed_rows(team, player, kept_vectors.fingerprints(team, player), before)]

    assert changed(team, player) == [0, 0]
    assert changed(team, player.withColumn("ppg_rank", player.ppg_rank + 1)) == [0, 0]  # no text names this rank
    assert changed(team.withColumn("wins", F.expr("if(season = '2024-25', 9, wins)")), player) == [1, 0]
    # A value that moves to a column that was NULL, and a second row of the same entity.
    half = player.withColumn("rpg", F.lit(None).cast("double")).withColumn("apg", F.lit(4.0))
    before = kept_vectors.fingerprints(team, half)
    assert changed(team, half.withColumn("rpg", F.lit(4.0)).withColumn("apg", F.lit(None).cast("double"))) == [0, 1]
    assert changed(team, half.unionByName(half.withColumn("player_name", F.lit("Other Name")))) == [0, 2]


def test_vector_table_written_by_others_is_compared_anew(warehouse, logs):
    warehouse.publish({"mart_team_season_stats": marts.team_season_stats(staging.full_refresh_team_logs(logs[0])),
                       "mart_player_season_stats": marts.player_season_stats(staging.full_refresh_player_logs(logs[1]))})

    def refresh():
        return kept_vectors.refresh_kept_vectors(warehouse, entities.EmbeddingCache(warehouse), HashingEmbedder(DEFAULT_MODEL))

    first = refresh().table
    warehouse.replace("embeddings", first.filter("entity_type = 'player'"))
    again = refresh()
    assert again.stats.first().asDict() == {"total": 3, "changed": 2, "unchanged": 1, "cached": 2, "fresh": 0}
    assert again.table.count() == 3


def test_names_are_found_as_whole_words(spark):
    questions = spark.createDataFrame(
        [(1, "How good is ANN-LEE?"), (2, "joann lee"), (3, "Ann Lee Smith and the Hawks"), (4, None), (5, "")],
        "question_id long, question string")
    known = spark.createDataFrame(
        [("player", 1, "Ann Lee"), ("player", 2, "Ann  Lee"), ("player", 3, "Ann Lee Smith"), ("team", 4, "Hawks"),
         ("team", 5, "N/A"), ("team", 6, "...")], "entity_type string, entity_id long, entity_name string")
    hits = spark.createDataFrame([(1, 2, "player", 2), (3, 4, "team", 4), (3, 5, "team", 4), (2, 1, "player", 1)],
                                 "question_id long, rank long, entity_type string, entity_id long")
    found = relevance.retrieval_relevance(questions, known, hits)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 2, 1, 2), (3, 4, 1, 4)]
