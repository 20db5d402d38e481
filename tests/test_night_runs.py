"""Runs of landed nights: equal to night-by-night replays, restartable, and no dearer than what landed."""

import datetime as dt

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from courtside.plans import incremental, marts, night_runs
from courtside.plans.incremental import PLAYER, TEAM
from tests.rows import player_logs, player_row, team_logs, team_row

START = dt.date(2024, 6, 20)


def landed_rows(n_nights=14, seed=1):
    """Made-up games over a change of seasons, with corrections, late rows, missing dates and repeats."""
    rng = np.random.default_rng(seed)
    team, player = [], []
    for night in range(n_nights):
        landed = dt.datetime.combine(START + dt.timedelta(days=night), dt.time(9))
        for _ in range(6):
            game = int(rng.integers(max(0, 3 * night - 8), 3 * night + 3))
            season = 23 if game < 20 else 24
            day = START + dt.timedelta(days=int(night - rng.integers(0, 3)))
            date = None if rng.random() < 0.05 else str(day)
            key = (f"002{season}{game:05d}", int(rng.integers(1, 4)))
            if any((r[4], r[1]) == key and r[-1] == landed for r in team):
                continue
            pts, landed_row = int(rng.integers(80, 130)), landed
            team.append(team_row(*key, f"T{key[1]}", date, "AAA vs. BBB" if game % 2 else "AAA @ BBB", "W" if pts > 100 else "L",
                                 pts, float(pts - 100), season=f"220{season}", landed=landed_row))
            player.append(player_row(key[0], 10 + key[1], key[1], f"T{key[1]}", float(rng.integers(0, 3)), pts, int(rng.integers(0, 5)),
                                     int(rng.integers(0, 2)), 1, date=date, landed=landed_row))
    return team + team[:3], player + player[:3]


def test_runs_equal_catch_up_and_full_marts(spark, warehouse):
    team, player = landed_rows()
    logs = {TEAM: team_logs(spark, team), PLAYER: player_logs(spark, player)}
    night_runs.run_new_nights(warehouse, logs, with_marts=True, nights_per_run=4)
    for family, landed in logs.items():
        expected = incremental.catch_up(landed, family)
        assert sorted(map(repr, night_runs.read_staging(warehouse, family).collect())) == sorted(map(repr, expected.collect()))
    full = {"mart_team_season_stats": marts.team_season_stats(night_runs.read_staging(warehouse, TEAM)),
            "mart_player_season_stats": marts.player_season_stats(night_runs.read_staging(warehouse, PLAYER))}
    for name, expected in full.items():
        assert expected.count() and sorted(map(repr, warehouse.read(name).collect())) == sorted(map(repr, expected.collect()))
    runs = night_runs.ledger(warehouse)
    assert [run.first_night for run in runs if run.log == TEAM.name] == [START + dt.timedelta(days=d) for d in (0, 4, 8, 12)]
    night_runs.run_new_nights(warehouse, logs, with_marts=True)
    assert len(night_runs.ledger(warehouse)) == len(runs)  # nothing is applied twice


def test_bad_night_leaves_earlier_nights_published(spark, warehouse):
    team, _ = landed_rows(7)
    last = max(row[-1] for row in team)
    bad = team_row("0022499999", 1, "AAA", "not a date", "AAA vs. BBB", "W", 1, 1.0, landed=last)
    with pytest.raises(PySparkException):
        night_runs.run_new_nights(warehouse, {TEAM: team_logs(spark, [*team, bad])})
    earlier = team_logs(spark, [row for row in team if row[-1] < last])
    expected = incremental.catch_up(earlier, TEAM).collect()
    assert night_runs.ledger(warehouse)[-1].last_night == last.date() - dt.timedelta(days=1)
    assert sorted(map(repr, night_runs.read_staging(warehouse, TEAM).collect())) == sorted(map(repr, expected))
    # The source mends the night; the next call applies just that one.
    night_runs.run_new_nights(warehouse, {TEAM: team_logs(spark, team)})
    assert night_runs.ledger(warehouse)[-1].first_night == last.date()
    expected = incremental.catch_up(team_logs(spark, team), TEAM).collect()
    assert sorted(map(repr, night_runs.read_staging(warehouse, TEAM).collect())) == sorted(map(repr, expected))


def test_run_writes_only_parts_with_new_rows(spark, warehouse):
    def row(season, game, day):
        landed = dt.datetime.combine(day, dt.time(9))
        return team_row(f"002{season}{game:05d}", 1, "AAA", str(day), "AAA vs. BBB", "W", 100, 1.0, season=f"220{season}", landed=landed)
    old, new = [row(23, 1, START), row(24, 1, START)], [row(24, 2, START + dt.timedelta(days=1))]
    night_runs.run_new_nights(warehouse, {TEAM: team_logs(spark, old)})
    before = night_runs.ledger(warehouse)[-1].parts
    night_runs.run_new_nights(warehouse, {TEAM: team_logs(spark, old + new)})
    after = night_runs.ledger(warehouse)[-1].parts
    assert after["s23"] == before["s23"] and after["s24"] != before["s24"]
    assert night_runs.read_staging(warehouse, TEAM).count() == 3


def test_nothing_landed(spark, warehouse):
    night_runs.run_new_nights(warehouse, {TEAM: team_logs(spark, [])})
    assert night_runs.ledger(warehouse) == [] and night_runs.read_staging(warehouse, TEAM) is None


def test_landing_filter_reaches_the_scan(spark, tmp_path):
    team_logs(spark, landed_rows(3)[0]).write.parquet(str(tmp_path / "logs"))
    found = night_runs._landed_between(spark.read.parquet(str(tmp_path / "logs")), START, START)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(EXTRACTED_AT" in plan
    assert {row.EXTRACTED_AT.date() for row in found.select(F.col("EXTRACTED_AT")).collect()} == {START}
