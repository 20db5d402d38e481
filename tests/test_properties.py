"""Property tests on random inputs: rounding, latest landing, ranks."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtside.functions.rounding import rounded_quotient
from courtside.operators.latest import latest_per_key
from courtside.operators.ranking import rank_over_table

PAIRS = st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)), min_size=1, max_size=60)


def half_away(n: int, d: int, places: int):
    if d == 0:
        return None
    q = (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return float(q)


@settings(max_examples=8, deadline=None)
@given(PAIRS, st.sampled_from([0, 1, 3]))
def test_rounded_quotient_matches_decimal(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(rounded_quotient(F.col("n"), F.col("d"), places)).collect()]
    assert got == [half_away(n, d, places) for n, d in pairs]


ROWS = st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3), st.sampled_from(["a", "b", None])),
                min_size=1, max_size=40)


@settings(max_examples=8, deadline=None)
@given(ROWS)
def test_latest_per_key_matches_brute_force(spark, rows):
    # Values are a function of (key, time), so rows tied on time are identical.
    base = dt.datetime(2025, 1, 1)
    data = [(k, (v or "") + str(t), base + dt.timedelta(hours=t)) for k, t, v in rows]
    data = [(k, {row[1] for row in data if row[0] == k and row[2] == ts}.pop(), ts) for k, _, ts in data]
    df = spark.createDataFrame(data, "k long, v string, ts timestamp")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], "ts").collect())
    expected = {}
    for k, v, ts in data:
        if k not in expected or ts > expected[k][1]:
            expected[k] = (v, ts)
    assert got == sorted((k, v, ts) for k, (v, ts) in expected.items())


VALUES = st.lists(st.one_of(st.none(), st.integers(-5, 5).map(lambda x: x / 2)), min_size=1, max_size=50)


@settings(max_examples=8, deadline=None)
@given(VALUES)
def test_histogram_rank_matches_rank(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "id long, v double")
    ours = {r.id: r.r for r in rank_over_table(df, "v", "r").collect()}
    w = Window.orderBy(F.col("v").desc_nulls_first())
    theirs = {r.id: r.r for r in df.select("id", F.rank().over(w).alias("r")).collect()}
    assert ours == theirs
