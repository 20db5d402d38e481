import pytest
from pyspark.sql import functions as F

from courtside.functions import box_score, text
from courtside.functions.rounding import rounded_quotient


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("v")).collect()]


def test_season_label(spark):
    got = one(spark, box_score.season_label(F.col("s")), [("22024",), ("22019",), ("21999",), ("42000",)], "s string")
    assert got == ["2024-25", "2019-20", "1999-00", "2000-01"]


def test_parse_game_date_accepts_dates_and_times(spark):
    got = one(spark, box_score.parse_game_date(F.col("d")).cast("string"),
              [("2024-01-05",), ("2024-01-05T00:00:00",), ("2024-01-05 12:30:00",), (None,)], "d string")
    assert got == ["2024-01-05", "2024-01-05", "2024-01-05", None]


@pytest.mark.parametrize("bad", ["2024-01-05Tjunk", "05/01/2024", "2024", ""])
def test_parse_game_date_rejects_other_text(spark, bad):
    with pytest.raises(Exception, match="malformed game date"):
        one(spark, box_score.parse_game_date(F.col("d")), [(bad,)], "d string")


def test_win_and_home_flags(spark):
    assert one(spark, box_score.win_flag(F.col("w")), [("W",), ("L",), ("w",), (None,)], "w string") == \
        [True, False, False, False]
    assert one(spark, box_score.home_away_flag(F.col("m")), [("AAA vs. BBB",), ("AAA @ BBB",), ("AAA VS. B",), (None,)],
               "m string") == ["home", "away", "away", "away"]


def test_rounded_quotient_half_away_from_zero(spark):
    rows = [(4445, 10000), (-5, 10000), (2, 3), (1, 0), (None, 5), (0, 7), (-1, 3000)]
    got = one(spark, rounded_quotient(F.col("n"), F.col("d"), 3), rows, "n long, d long")
    assert got == [0.445, -0.001, 0.667, None, None, 0.0, 0.0]
    assert str(got[-1]) == "0.0"  # never negative zero


def test_text_forms(spark):
    rates = one(spark, text.percent_text(F.col("v")), [(0.581,), (1.0,), (0.0,), (None,), (0.125,)], "v double")
    assert rates == ["58.1%", "100.0%", "0.0%", "N/A", "12.5%"]
    signed = one(spark, text.signed_text(F.col("v")), [(7.7,), (-2.3,), (0.0,), (-0.0,), (None,)], "v double")
    assert signed == ["+7.7", "-2.3", "+0.0", "+0.0", "N/A"]
    plain = one(spark, text.decimal1_text(F.col("v")), [(110.0,), (99.7,), (-0.5,), (None,)], "v double")
    assert plain == ["110.0", "99.7", "-0.5", "N/A"]


def test_team_summary_text(spark):
    row = dict(team_name="Alpha Club", team_abbreviation="AAA", wins=2, losses=1, win_pct=0.667,
               season="2024-25", avg_points=109.7, avg_rebounds=40.0, avg_assists=20.0,
               avg_plus_minus=7.7, home_win_pct=1.0, away_win_pct=None, win_pct_rank=1, net_rating_rank=1)
    schema = ("team_name string, team_abbreviation string, wins long, losses long, win_pct double, season string, "
              "avg_points double, avg_rebounds double, avg_assists double, avg_plus_minus double, "
              "home_win_pct double, away_win_pct double, win_pct_rank long, net_rating_rank long")
    got = spark.createDataFrame([tuple(row.values())], schema).select(text.team_summary()).first()[0]
    assert got == ("The Alpha Club (AAA) have a 2-1 record (66.7% win rate) in the 2024-25 season, averaging "
                   "109.7 PPG, 40.0 RPG, 20.0 APG, +7.7 net rating. Home win rate: 100.0%, Away win rate: N/A. "
                   "Ranked 1 in win percentage, 1 in net rating.")


def test_player_summary_text(spark):
    schema = ("player_name string, team_abbreviation string, games_played long, ppg double, rpg double, "
              "apg double, spg double, bpg double, true_shooting_pct double, avg_plus_minus double, "
              "fg_pct double, fg3_pct double, ft_pct double")
    row = ("Renée O'Dell Jr.", "BBB", 10, 20.0, 5.5, 3.0, 1.0, 0.5, None, -0.0, 0.5, None, 0.75)
    got = spark.createDataFrame([row], schema).select(text.player_summary()).first()[0]
    assert got == ("Renée O'Dell Jr. (BBB) played 10 games averaging 20.0 PPG, 5.5 RPG, 3.0 APG, 1.0 SPG, 0.5 BPG "
                   "with a N/A true shooting percentage and +0.0 plus/minus. Shoots 50.0% FG, N/A 3PT, 75.0% FT.")


def test_cosine_stays_in_range(spark):
    from courtside.functions.vectors import cosine
    vectors = spark.range(500).selectExpr("transform(sequence(1, 64), i -> cast(rand(7) + i * id AS float)) AS v")
    assert vectors.select(cosine(F.col("v"), F.col("v")).alias("c")).where("c > 1 OR c < -1").count() == 0
