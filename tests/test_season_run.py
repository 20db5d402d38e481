"""The nightly job from whole-season extracts, and answers from the kept vectors. All rows are made up."""

import datetime as dt

import pytest

from courtside import jobs
from courtside.plans.incremental import PLAYER, TEAM
from courtside.schemas import RAW_PLAYER_GAME_LOGS, RAW_TEAM_GAME_LOGS, RAW_TEAMS
from tests.rows import player_logs, player_row, team_logs, team_row

GAME = "00225{:08d}"


def extracts(spark, folder, games):
    """A season as the source delivers it; ``games`` are (number, date, points)."""
    spark.createDataFrame([(1, "Ayville Ants", "AAA", "Ants", "Ayville", "AY", 1970)],
                          RAW_TEAMS.struct()).write.parquet(f"{folder}/teams.parquet")
    team = team_logs(spark, [team_row(GAME.format(n), 1, "AAA", date, "AAA vs. BBB", "W", pts, 1.0, season="22025")
                             for n, date, pts in games])
    player = player_logs(spark, [player_row(GAME.format(n), 7, 1, "AAA", 30.0, pts, 10, 4, 1, date=date)
                                 for n, date, pts in games])
    team.write.parquet(f"{folder}/team_game_logs.parquet")
    player.write.parquet(f"{folder}/player_game_logs.parquet")
    return team, player


def test_missed_nights_are_caught_up_and_late_games_stay_out(spark, warehouse, tmp_path):
    first = [(1, "2025-11-01", 10), (2, "2025-11-03", 20)]
    team, player = extracts(spark, str(tmp_path / "1"), first)
    assert [r.ppg for r in jobs.run_season_extracts(spark, warehouse.root, str(tmp_path / "1")).collect()] == [15.0]
    # Two later games, one late game, and a correction of a staged one.
    extracts(spark, str(tmp_path / "2"), [(1, "2025-11-01", 99), *first[1:], (3, "2025-11-02", 70), (4, "2025-11-04", 30), (5, "2025-11-06", 40)])
    for _ in range(2):
        mart = jobs.run_season_extracts(spark, warehouse.root, str(tmp_path / "2"))
        assert [(r.games_played, r.ppg) for r in mart.collect()] == [(4, 25.0)]
        assert warehouse.read(TEAM.name).count() == warehouse.read(PLAYER.name).count() == 4
        assert warehouse.read(RAW_TEAM_GAME_LOGS.name).count() == warehouse.read(RAW_PLAYER_GAME_LOGS.name).count() == 5


def test_bad_extract_leaves_all_tables(spark, warehouse, tmp_path):
    extracts(spark, str(tmp_path / "1"), [(1, "2025-11-01", 10)])
    jobs.run_season_extracts(spark, warehouse.root, str(tmp_path / "1"))
    for name, games in (("twice", [(2, "2025-11-02", 1), (2, "2025-11-02", 2)]), ("undated", [(2, "not a date", 1)])):
        extracts(spark, str(tmp_path / name), games)
        with pytest.raises(Exception):
            jobs.run_season_extracts(spark, warehouse.root, str(tmp_path / name))
        assert [r.GAME_ID for r in warehouse.read(RAW_TEAM_GAME_LOGS.name).collect()] == [GAME.format(1)]
        assert warehouse.read(PLAYER.name).count() == 1


def test_questions_are_answered_from_the_kept_table(spark, warehouse, tmp_path):
    extracts(spark, str(tmp_path), [(1, "2025-11-01", 10)])
    jobs.run_season_extracts(spark, warehouse.root, str(tmp_path))
    kept = jobs.run_embedding_refresh(spark, warehouse.root, run_time=dt.datetime(2025, 12, 1)).table
    before = sorted(map(tuple, kept.collect()))
    asked = [(1, "How did the AAA Club do?", None), (2, "Player 7 points", 1), (3, None, 5), (4, "!?", 5), (5, "Player 7 points", 0)]
    spark.createDataFrame([(n, text, dt.datetime(2025, 12, 2), k, [0.0] * 64) for n, text, k in asked],
                          "QUESTION_ID long, QUESTION string, ASKED_AT timestamp, TOP_K long, QUESTION_EMBEDDING array<float>"
                          ).write.parquet(f"{tmp_path}/questions.parquet")
    found = {r.question_id: r for r in jobs.ask_kept_vectors(spark, warehouse.root, str(tmp_path)).collect()}
    assert {n: r.hit_count for n, r in found.items()} == {1: 2, 2: 1, 3: 0, 4: 0, 5: 0}
    assert "Player 7 (player):" in found[2].prompt and found[2].answer
    assert found[3].prompt is None and found[3].answer == found[5].answer
    assert sorted(map(tuple, warehouse.read("embeddings").collect())) == before
