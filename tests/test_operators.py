import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtside.operators import quality
from courtside.operators.latest import latest_per_key
from courtside.operators.ordering import number_rows
from courtside.operators.upsert import merge_upsert
from courtside.schemas import RAW_TEAMS

T1 = dt.datetime(2025, 1, 1, 9)
T2 = dt.datetime(2025, 1, 2, 9)


def test_latest_per_key_keeps_latest_and_collapses_repeats(spark):
    rows = [(1, "a", T1), (1, "b", T2), (1, "b", T2), (2, None, T1), (2, None, T1)]
    df = spark.createDataFrame(rows, "k long, v string, ts timestamp")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], "ts").collect())
    assert got == [(1, "b", T2), (2, None, T1)]


def test_latest_per_key_fails_on_conflicting_latest_rows(spark):
    df = spark.createDataFrame([(1, "a", T2), (1, "b", T2), (1, "c", T1)], "k long, v string, ts timestamp")
    with pytest.raises(Exception, match="conflicting"):
        latest_per_key(df, ["k"], "ts").collect()


def test_latest_per_key_handles_a_hot_key(spark):
    rows = [(0, f"v{i:05d}", dt.datetime(2025, 1, 1) + dt.timedelta(seconds=i)) for i in range(3000)]
    rows += [(k, "x", T1) for k in range(1, 3000)]
    df = spark.createDataFrame(rows, "k long, v string, ts timestamp").repartition(7)
    got = {r.k: r.v for r in latest_per_key(df, ["k"], "ts").collect()}
    assert got[0] == "v02999" and len(got) == 3000


def test_latest_per_key_shuffles_rows_before_it_sorts_them(spark):
    df = spark.createDataFrame([(1, "a", T1), (1, "b", T2)], "k long, v string, ts timestamp")
    plan = latest_per_key(df, ["k"], "ts")._jdf.queryExecution().executedPlan().toString()
    # A plan lists its last step first.
    assert "Sort" in plan and "Sort" not in plan[plan.index("Exchange"):]


def test_merge_upsert_replaces_inserts_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], "k long, v string")
    source = spark.createDataFrame([(1, "new"), (3, "added")], "k long, v string")
    once = merge_upsert(target, source, ["k"])
    twice = merge_upsert(once, source, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [(1, "new"), (2, "keep"), (3, "added")]


def test_merge_upsert_rejects_repeated_source_keys(spark):
    target = spark.createDataFrame([(1, "old")], "k long, v string")
    source = spark.createDataFrame([(1, "a"), (1, "b")], "k long, v string")
    with pytest.raises(Exception, match="repeated key"):
        merge_upsert(target, source, ["k"]).collect()


def test_number_rows_is_a_total_order_per_group(spark):
    rows = [("a", None if v is None else float(v), i) for i, v in enumerate([5, 3, 5, None, 1, 3, 9, 0, 2, 2])]
    rows += [("b", float(v), i) for i, v in enumerate([1, 2, 3])]
    df = spark.createDataFrame(rows, "g string, v double, id long")
    out = number_rows(df, "g", [F.col("v").desc_nulls_first(), F.col("id").asc()], partitions=4).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append(r)
    for g, items in by_group.items():
        expected = sorted(items, key=lambda r: (r.v is not None, -(r.v or 0), r.id))
        assert [r.position for r in sorted(items, key=lambda r: r.position)] == list(range(1, len(items) + 1))
        assert [r.id for r in sorted(items, key=lambda r: r.position)] == [r.id for r in expected]


def test_schema_report_and_enforce(spark):
    good = [(1, "Alpha", "AAA", None, None, None, 1950)]
    bad = [(2, None, "TOOLONG", None, None, None, None)]
    schema = "ID long, FULL_NAME string, ABBREVIATION string, NICKNAME string, CITY string, STATE string, YEAR_FOUNDED long"
    df = spark.createDataFrame(good + bad, schema)
    report = quality.schema_report(df, RAW_TEAMS).first()
    assert (report.rows, report.bad_rows, report.accepted) == (2, 1, False)
    assert quality.enforce(spark.createDataFrame(good, schema), RAW_TEAMS).count() == 1
    with pytest.raises(Exception, match="RAW_TEAMS"):
        quality.enforce(df, RAW_TEAMS).collect()
    missing = quality.schema_report(df.drop("CITY"), RAW_TEAMS).first()
    assert missing.accepted is False


def test_duplicate_keys_and_repeat_summary(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e"), (None, "e")],
                               "k long, v string")
    dups = sorted((r.key_value, r.row_count, r.distinct_rows) for r in quality.duplicate_keys(df, ["k"], "T").collect())
    assert dups == [("", 2, 1), ("1", 2, 1), ("2", 2, 2)]
    s = quality.repeat_summary(df, ["k"], "T").first()
    assert (s.rows, s.distinct_rows, s.repeated_keys, s.conflicting_keys) == (7, 5, 3, 1)


def test_whole_rows_are_compared_without_shuffling_them(spark):
    rows = [(1, None, "x", [1.0, None]), (1, "x", None, [1.0, None]), (1, "x", None, [1.0, None]), (1, "x", None, [None, 1.0])]
    df = spark.createDataFrame(rows, "k long, wide string, other string, v array<float>")
    assert quality.duplicate_keys(df, ["k"], "T").first()[2:] == (4, 3)
    assert quality.repeat_summary(df, ["k"], "T").first().distinct_rows == 3
    for report in (quality.duplicate_keys, quality.repeat_summary):
        plan = report(df.drop("v"), ["k"], "T")._jdf.queryExecution().executedPlan().toString()
        grouped = [line for line in plan.splitlines() if "Aggregate(" in line or "Join" in line]
        assert grouped and not any("wide" in line for line in grouped)


def test_not_null_counts(spark):
    df = spark.createDataFrame([(1, None), (None, None)], "a long, b long")
    got = {r.column_name: (r.null_count, r.passed) for r in quality.not_null_counts(df, "m", ["a", "b"]).collect()}
    assert got == {"a": (1, False), "b": (2, False)}


def test_rows_that_differ_only_in_where_a_null_is_conflict(spark):
    rows = spark.createDataFrame([(1, 5, 7, None), (1, 5, None, 7)], "key long, t long, a long, b long")
    with pytest.raises(Exception, match="conflicting rows"):
        latest_per_key(rows, ["key"], "t").collect()
