"""Golden mart cases worked out by hand, and rank properties."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from courtside.operators.ranking import rank_over_table
from courtside.plans import marts, staging
from tests.rows import player_logs, player_row, team_logs, team_row


def team_games(spark):
    # AAA 110-100 BBB, BBB 101-99 AAA, AAA 120-105 CCC, BBB 98-97 CCC (CCC's WL NULL).
    rows = [
        team_row("0022400000001", 1, "AAA", "2025-01-01", "AAA vs. BBB", "W", 110, 10.0),
        team_row("0022400000001", 2, "BBB", "2025-01-01", "BBB @ AAA", "L", 100, -10.0),
        team_row("0022400000002", 2, "BBB", "2025-01-02", "BBB vs. AAA", "W", 101, 2.0),
        team_row("0022400000002", 1, "AAA", "2025-01-02", "AAA @ BBB", "L", 99, -2.0),
        team_row("0022400000003", 1, "AAA", "2025-01-03", "AAA vs. CCC", "W", 120, 15.0),
        team_row("0022400000003", 3, "CCC", "2025-01-03", "CCC @ AAA", "L", 105, -15.0),
        team_row("0022400000004", 2, "BBB", "2025-01-04", "BBB vs. CCC", "W", 98, 1.0),
        team_row("0022400000004", 3, "CCC", "2025-01-04", "CCC @ BBB", None, 97, -1.0),
    ]
    return team_logs(spark, rows)


def test_team_mart_golden(spark):
    mart = marts.team_season_stats(staging.full_refresh_team_logs(team_games(spark)))
    got = {r["team_abbreviation"]: r for r in mart.collect()}
    a, b, c = got["AAA"], got["BBB"], got["CCC"]
    assert (a.wins, a.losses, a.win_pct, a.avg_points, a.avg_plus_minus) == (2, 1, 0.667, 109.7, 7.7)
    assert (a.home_win_pct, a.away_win_pct) == (1.0, 0.0)
    assert (b.wins, b.losses, b.win_pct, b.avg_points, b.avg_plus_minus) == (2, 1, 0.667, 99.7, -2.3)
    assert (c.wins, c.losses, c.win_pct, c.avg_points, c.avg_plus_minus) == (0, 2, 0.0, 101.0, -8.0)
    assert (c.home_win_pct, c.away_win_pct) == (None, 0.0)
    assert [(x.win_pct_rank, x.scoring_rank, x.net_rating_rank) for x in (a, b, c)] == [(1, 1, 1), (1, 3, 2), (3, 2, 3)]
    assert mart.columns[-3:] == ["win_pct_rank", "scoring_rank", "net_rating_rank"]


def test_player_mart_golden(spark):
    rows = []
    # P2: 2 games of 40 pts, 20 FGA, 10 FTA, 3 TOV.
    rows += [player_row(f"00224000001{i:02d}", 2, 1, "AAA", 30.0, 40, 20, 10, 3) for i in range(2)]
    # P1 with AAA: 10 games of 20 pts, 15 FGA, 5 FTA, 2 TOV; plus a 0-minute row.
    rows += [player_row(f"00224000002{i:02d}", 1, 1, "AAA", 30.0, 20, 15, 5, 2) for i in range(10)]
    rows += [player_row("0022400000299", 1, 1, "AAA", 0.0, 0, 0, 0, 0)]
    # P1 with BBB: 1 game of 10 pts, 10 FGA, 0 FTA, 1 TOV.
    rows += [player_row("0022400000301", 1, 2, "BBB", 30.0, 10, 10, 0, 1)]
    # P3: 10 games without a shot; P4: a NULL-minute row only.
    rows += [player_row(f"00224000004{i:02d}", 3, 2, "BBB", 12.0, 0, 0, 0, 0) for i in range(10)]
    rows += [player_row("0022400000501", 4, 2, "BBB", None, 5, 5, 0, 0)]
    mart = marts.player_season_stats(staging.full_refresh_player_logs(player_logs(spark, rows)))
    got = {(r.player_id, r.team_abbreviation): r for r in mart.collect()}
    assert set(got) == {(2, "AAA"), (1, "AAA"), (1, "BBB"), (3, "BBB")}
    expect = {
        (2, "AAA"): (2, 40.0, 0.82, 27.4, None, None),
        (1, "AAA"): (10, 20.0, 0.581, 19.2, 2, 3),
        (1, "BBB"): (1, 10.0, 0.5, 11.0, None, None),
        (3, "BBB"): (10, 0.0, None, 0.0, 4, 1),
    }
    for key, (games, ppg, ts, pa, ppg_rank, ts_rank) in expect.items():
        r = got[key]
        assert (r.games_played, r.ppg, r.true_shooting_pct, r.possession_actions_per_game,
                r.ppg_rank, r.ts_pct_rank) == (games, ppg, ts, pa, ppg_rank, ts_rank), key


def test_histogram_rank_equals_rank(spark):
    values = [(i, v) for i, v in enumerate([3.0, None, 1.5, 3.0, 2.0, None, 1.5, 0.0, 7.0, 3.0])]
    df = spark.createDataFrame(values, "id long, v double")
    ours = {r.id: r.r for r in rank_over_table(df, "v", "r").collect()}
    w = Window.orderBy(F.col("v").desc_nulls_first())
    theirs = {r.id: r.r for r in df.select("id", F.rank().over(w).alias("r")).collect()}
    assert ours == theirs


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from courtside.sources.landed import read_landed
    logs = read_landed(spark, sf001, "team_game_logs")
    a = sorted(marts.team_season_stats(staging.full_refresh_team_logs(logs)).collect())
    b = sorted(marts.team_season_stats(staging.full_refresh_team_logs(logs.repartition(13))).collect())
    assert a == b
    for r in a:
        assert r.wins + r.losses == r.games_played
        assert 0 <= r.win_pct <= 1
