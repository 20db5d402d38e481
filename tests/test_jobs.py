"""Job-level behaviour: reruns replace published tables."""

from courtside import jobs
from courtside.sources.tables import Warehouse


def test_rerun_replaces_the_published_mart(spark, sf001):
    first = jobs.team_season_stats(spark, sf001)
    shared = Warehouse.shared(spark)
    first_path = shared.location("mart_team_season_stats")
    second = jobs.team_season_stats(spark, sf001)
    second_path = shared.location("mart_team_season_stats")
    assert first_path != second_path
    assert sorted(first.collect()) == sorted(second.collect())
    assert spark.read.parquet(first_path).count() == second.count()
