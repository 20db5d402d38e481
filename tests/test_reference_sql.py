"""Jobs against their reference SQL, run in DuckDB over the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from courtside import jobs

TABLES = ("teams", "team_game_logs", "player_game_logs", "entity_vectors", "summary_cache", "questions")


def canonical(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    return value


def rows(records):
    return sorted((tuple(canonical(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from '{sf001}/{t}.parquet'")
    return con


@pytest.fixture(scope="module")
def duck_odd(odd):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from '{odd}/{t}.parquet'")
    return con


def test_conflicting_landings_fail_the_reduction(spark, odd):
    with pytest.raises(Exception, match="conflicting"):
        jobs.full_refresh_team_logs(spark, odd)
