"""Incremental staging: the golden case, and catch-up equal to night-by-night runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtside.plans import incremental, staging
from courtside.sources.tables import Warehouse
from tests.rows import team_logs, team_row


def night(d):
    return dt.datetime(2025, 1, d, 9, 30)


def test_golden_incremental_case(spark):
    first = [team_row("G1", 1, "AAA", "2025-01-01", "AAA vs. BBB", "W", 100, 5.0, landed=night(2)),
             team_row("G2", 1, "AAA", "2025-01-02", "AAA vs. BBB", "W", 101, 5.0, landed=night(3))]
    later = [team_row("G3", 1, "AAA", "2025-01-03", "AAA vs. BBB", "W", 102, 5.0, landed=night(5)),
             team_row("G4", 1, "AAA", "2025-01-02", "AAA vs. BBB", "W", 103, 5.0, landed=night(5)),
             team_row("G2", 1, "AAA", "2025-01-02", "AAA vs. BBB", "W", 999, 5.0, landed=night(5)),
             team_row("G1", 1, "AAA", "2025-01-04", "AAA vs. BBB", "W", 555, 5.0, landed=night(5))]
    logs = team_logs(spark, first + later)
    got = {r.game_id: (str(r.game_date), r.points) for r in incremental.catch_up(logs, incremental.TEAM).collect()}
    assert got == {"G1": ("2025-01-04", 555), "G2": ("2025-01-02", 101), "G3": ("2025-01-03", 102)}


def test_catch_up_equals_nightly_runs(spark, warehouse):
    rows = []
    for d in range(1, 9):
        rows.append(team_row(f"G{d}", 1, "AAA", f"2025-01-{d:02d}", "AAA vs. BBB", "W", 100 + d, 1.0,
                             landed=night(d + 1)))
        rows.append(team_row(f"G{d}", 2, "BBB", f"2025-01-{d:02d}", "BBB @ AAA", "L", 90 + d, -1.0,
                             landed=night(d + 1)))
    # Late landing, a re-dated correction, a same-day correction, a NULL date and exact repeats.
    rows.append(team_row("G2", 1, "AAA", "2025-01-02", "AAA vs. BBB", "W", 300, 1.0, landed=night(6)))
    rows.append(team_row("G3", 2, "BBB", "2025-01-12", "BBB @ AAA", "L", 301, -1.0, landed=night(7)))
    rows.append(team_row("G9", 1, "AAA", None, "AAA vs. BBB", "W", 302, 1.0, landed=night(8)))
    rows.append(team_row("G8", 1, "AAA", "2025-01-08", "AAA vs. BBB", "W", 108, 1.0, landed=night(9)))
    logs = team_logs(spark, rows)
    expected = sorted(incremental.catch_up(logs, incremental.TEAM).collect())

    history = incremental.catch_up_history(logs, incremental.TEAM).cache()
    landed_nights = sorted({r[-1].date() for r in rows})
    target = None
    for d in landed_nights:
        tonight = logs.filter(F.to_date("EXTRACTED_AT") == F.lit(d))
        target = warehouse.replace("stg", incremental.run_night(target, tonight, incremental.TEAM))
        assert sorted(target.collect()) == sorted(incremental.staging_as_of(history, d, incremental.TEAM).collect())
    assert sorted(target.collect()) == expected


def test_nightly_mart_refresh_is_atomic_and_idempotent(spark, warehouse):
    from tests.rows import player_logs, player_row
    teams = team_logs(spark, [team_row("G1", 1, "AAA", "2025-01-01", "AAA vs. BBB", "W", 100, 5.0)])
    players = player_logs(spark, [player_row("G1", 7, 1, "AAA", 30.0, 20, 10, 4, 1)])
    first = incremental.refresh_marts_night(warehouse, teams, players, tag="n20250101")
    assert first.count() == 1
    again = incremental.refresh_marts_night(warehouse, teams, players, tag="n20250101")
    assert sorted(again.collect()) == sorted(first.collect())
    bad = team_logs(spark, [team_row("G2", 1, "AAA", "not a date", "AAA vs. BBB", "W", 1, 1.0)])
    with pytest.raises(Exception):
        incremental.refresh_marts_night(warehouse, bad, players, tag="n20250102")
    assert warehouse.read("mart_team_season_stats").count() == 1
    assert warehouse.read("stg_team_game_logs").count() == 1


def test_full_refresh_keeps_null_dates_and_corrections(spark):
    rows = [team_row("G1", 1, "AAA", None, "AAA vs. BBB", "W", 1, 1.0, landed=night(2)),
            team_row("G2", 1, "AAA", "2025-01-05", "AAA vs. BBB", "W", 2, 1.0, landed=night(6)),
            team_row("G2", 1, "AAA", "2025-01-01", "AAA vs. BBB", "W", 3, 1.0, landed=night(9))]
    got = {r.game_id: r.points for r in staging.full_refresh_team_logs(team_logs(spark, rows)).collect()}
    assert got == {"G1": 1, "G2": 3}


def test_warehouse_failed_publish_keeps_previous(spark):
    wh = Warehouse.fresh(spark, "test-publish")
    wh.replace("t", spark.createDataFrame([(1,)], "x long"))
    bad = spark.createDataFrame([(1,)], "x long").select(F.raise_error(F.lit("boom")).cast("long").alias("x"))
    with pytest.raises(Exception):
        wh.publish({"u": spark.createDataFrame([(5,)], "x long"), "t": bad})
    assert [r.x for r in wh.read("t").collect()] == [1]
    assert wh.read("u") is None


def test_night_run_lookback_and_full_refresh(spark):
    staged = team_logs(spark, [team_row("G1", 1, "AAA", "2025-01-10", "AAA vs. BBB", "W", 1, 1.0, landed=night(11))])
    target = incremental.run_night(None, staged, incremental.TEAM)
    late = team_logs(spark, [team_row("G0", 1, "AAA", "2025-01-08", "AAA vs. BBB", "W", 2, 1.0, landed=night(12)),
                             team_row("G9", 1, "AAA", "2025-01-01", "AAA vs. BBB", "W", 3, 1.0, landed=night(12))])
    assert {r.game_id for r in incremental.run_night(target, late, incremental.TEAM).collect()} == {"G1"}
    assert {r.game_id for r in incremental.run_night(target, late, incremental.TEAM, lookback_days=3).collect()} == \
        {"G1", "G0"}
    assert {r.game_id for r in incremental.run_night(target, late, incremental.TEAM, full_refresh=True).collect()} == \
        {"G1", "G0", "G9"}


def test_rank_null_placement(spark):
    from courtside.operators.ranking import rank_over_table
    df = spark.createDataFrame([(1, 5.0), (2, None), (3, 7.0)], "id long, v double")
    first = {r.id: r.r for r in rank_over_table(df, "v", "r").collect()}
    last = {r.id: r.r for r in rank_over_table(df, "v", "r", nulls_first=False).collect()}
    assert first == {2: 1, 3: 2, 1: 3} and last == {3: 1, 1: 2, 2: 3}


def test_run_nightly_over_landing_folders_equals_catch_up(spark):
    import os
    import tempfile
    from courtside import jobs
    from tests.rows import player_logs, player_row
    root = tempfile.mkdtemp(prefix="run-nightly-")
    nights = {
        "2025-01-02": ([team_row("G1", 1, "AAA", "2025-01-01", "AAA vs. BBB", "W", 100, 5.0, landed=night(2)),
                        team_row("G1", 2, "BBB", "2025-01-01", "BBB @ AAA", "L", 95, -5.0, landed=night(2))],
                       [player_row("G1", 7, 1, "AAA", 30.0, 20, 10, 4, 1, landed=night(2))]),
        "2025-01-03": ([team_row("G2", 1, "AAA", "2025-01-02", "AAA @ BBB", "L", 90, -3.0, landed=night(3)),
                        team_row("G1", 2, "BBB", "2025-01-01", "BBB @ AAA", "L", 96, -4.0, landed=night(3))],
                       [player_row("G2", 7, 1, "AAA", 28.0, 12, 9, 2, 2, landed=night(3))]),
    }
    all_team, all_player = [], []
    for day, (t_rows, p_rows) in nights.items():
        folder = os.path.join(root, day)
        team_logs(spark, t_rows).write.parquet(os.path.join(folder, "team_game_logs.parquet"))
        player_logs(spark, p_rows).write.parquet(os.path.join(folder, "player_game_logs.parquet"))
        all_team += t_rows
        all_player += p_rows
        mart = jobs.run_nightly(spark, os.path.join(root, "warehouse"), folder, day)
        in_place = jobs.run_nightly(spark, os.path.join(root, "warehouse-in-place"), folder, day, in_place=True)
    again = jobs.run_nightly(spark, os.path.join(root, "warehouse"), folder, day)
    again_in_place = jobs.run_nightly(spark, os.path.join(root, "warehouse-in-place"), folder, day, in_place=True)
    assert sorted(in_place.collect()) == sorted(again_in_place.collect()) == sorted(mart.collect())
    expected = incremental.refresh_marts(Warehouse.fresh(spark, "test-expected"), team_logs(spark, all_team),
                                         player_logs(spark, all_player))
    assert sorted(mart.collect()) == sorted(expected.collect()) == sorted(again.collect())


def test_in_place_nightly_runs_rewrite_only_touched_seasons(spark):
    import os
    import tempfile
    root = tempfile.mkdtemp(prefix="run-inplace-")
    path = os.path.join(root, "stg_team_game_logs")
    first = [team_row("0021900000001", 1, "AAA", "2020-01-01", "AAA vs. BBB", "W", 100, 5.0, season="22019",
                      landed=dt.datetime(2020, 1, 2, 9)),
             team_row("0022400000001", 1, "AAA", "2025-01-01", "AAA vs. BBB", "W", 101, 5.0,
                      landed=dt.datetime(2025, 1, 2, 9))]
    second = [team_row("0022400000002", 1, "AAA", "2025-01-05", "AAA @ BBB", "L", 90, -3.0,
                       landed=dt.datetime(2025, 1, 6, 9)),
              team_row("0022400000001", 1, "AAA", "2025-01-07", "AAA vs. BBB", "W", 111, 5.0,
                       landed=dt.datetime(2025, 1, 8, 9))]
    incremental.run_night_in_place(spark, path, team_logs(spark, first), incremental.TEAM)
    old_season = os.path.join(path, "season_key=s19")
    files_before = sorted(os.listdir(old_season))
    stamps_before = [os.path.getmtime(os.path.join(old_season, f)) for f in files_before]
    got = incremental.run_night_in_place(spark, path, team_logs(spark, second), incremental.TEAM)
    assert sorted(os.listdir(old_season)) == files_before
    assert [os.path.getmtime(os.path.join(old_season, f)) for f in files_before] == stamps_before
    expected = incremental.catch_up(team_logs(spark, first + second), incremental.TEAM)
    assert sorted(got.collect()) == sorted(expected.collect())


def test_in_place_runs_on_real_nights_equal_catch_up(spark, sf001):
    import os
    import tempfile
    from courtside.functions.box_score import utc_date
    from courtside.sources.landed import read_landed
    logs = read_landed(spark, sf001, "player_game_logs")
    nights = [r[0] for r in logs.select(utc_date(F.col("EXTRACTED_AT")).alias("d")).distinct()
              .orderBy(F.col("d").desc()).limit(3).collect()][::-1]
    path = os.path.join(tempfile.mkdtemp(prefix="run-inplace-"), "stg")
    earlier = logs.filter(utc_date(F.col("EXTRACTED_AT")) < F.lit(nights[0]))
    incremental.catch_up(earlier, incremental.PLAYER) \
        .withColumn(incremental.SEASON_KEY, incremental.season_key(F.col("game_id"))) \
        .write.partitionBy(incremental.SEASON_KEY).parquet(path)
    for d in nights:
        got = incremental.run_night_in_place(spark, path, logs.filter(utc_date(F.col("EXTRACTED_AT")) == F.lit(d)),
                                             incremental.PLAYER)
    assert sorted(got.collect()) == sorted(incremental.catch_up(logs, incremental.PLAYER).collect())


def test_second_landing_in_a_night_does_not_lose_the_first(spark):
    """Rows dated too early, or undated, are dropped before the latest landing of a key is taken."""
    def row(game, date, points, landed):
        return team_row(game, 1, "AAA", date, "AAA vs. BBB", "W", points, 1.0, landed=landed)
    soon = dt.timedelta(minutes=5)
    first = [row("G1", "2025-01-01", 100, night(2))]
    second = [row("G2", "2025-01-03", 101, night(4)), row("G2", None, 102, night(4) + soon),
              row("G3", "2025-01-02", 103, night(4)), row("G3", "2024-12-01", 104, night(4) + soon)]
    third = [row("G4", "2025-01-03", 105, night(5)), row("G5", "2025-01-04", 106, night(5))]
    found = incremental.catch_up(team_logs(spark, first + second + third), incremental.TEAM)
    target = None
    for rows in (first, second, third):
        target = incremental.run_night(target, team_logs(spark, rows), incremental.TEAM)
    points = {r.game_id: r.points for r in found.collect()}
    assert points == {r.game_id: r.points for r in target.collect()} == {"G1": 100, "G2": 101, "G3": 103, "G5": 106}


def test_in_place_run_keeps_one_row_for_early_seasons_and_short_ids(spark, tmp_path):
    path = str(tmp_path / "staging")
    for day, games in ((2, ["0020500001", "X1"]), (3, ["0020500002"])):
        rows = [team_row(g, 1, "AAA", f"2006-01-{day:02d}", "AAA vs. BBB", "W", 100, 1.0,
                         landed=dt.datetime(2006, 1, day + 1, 9)) for g in games]
        staged = incremental.run_night_in_place(spark, path, team_logs(spark, rows), incremental.TEAM)
    assert sorted(r.game_id for r in staged.collect()) == ["0020500001", "0020500002", "X1"]
