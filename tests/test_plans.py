"""Physical plans: marts stay JVM-side, scans read only what they need."""

from courtside import jobs


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas")


def test_marts_and_staging_have_no_python_stage(spark, sf001):
    for job in (jobs.team_season_stats, jobs.player_qualified_ranks, jobs.incremental_player_logs,
                jobs.raw_quality_report, jobs.leaderboard_order):
        plan = plan_of(job(spark, sf001))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_ratio_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(jobs.rounded_ratio(spark, sf001))
    assert "ReadSchema: struct<SEASON_ID:string,TEAM_ID:bigint,FGM:bigint,FGA:bigint,FTM:bigint,FTA:bigint>" in plan
