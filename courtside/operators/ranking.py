"""Competition ranks ("1, 1, 3") on descending values, NULL counting as greatest.

``rank_measures`` ranks across a whole table, or within groups of any size,
without sending a group's rows to one task: it counts rows per distinct value,
ranks that small histogram with a running sum, and joins the ranks back.  Ranked values are rounded, so the
histogram has few rows; adaptive execution broadcasts it when its measured
size allows and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _descending(col: F.Column, nulls_first: bool) -> F.Column:
    return col.desc_nulls_first() if nulls_first else col.desc_nulls_last()


def rank_within(value: str, partition: Sequence[str], nulls_first: bool = True) -> F.Column:
    """rank() by descending value inside each partition (NULLs first by default)."""
    w = Window.partitionBy(*partition).orderBy(_descending(F.col(value), nulls_first))
    return F.rank().over(w).cast("long")


def rank_over_table(df: DataFrame, value: str, out: str, nulls_first: bool = True,
                    within: Sequence[str] = ()) -> DataFrame:
    """Add the rank ``out`` of one measure (see ``rank_measures``)."""
    return rank_measures(df, {value: out}, nulls_first, within)


def rank_measures(df: DataFrame, values: Mapping[str, str], nulls_first: bool = True,
                  within: Sequence[str] = ()) -> DataFrame:
    """Add a rank for each measure: ``values`` maps its column to the name of the rank.

    A rank is 1 + the number of rows ranked strictly before the value (greater
    values, and NULLs when ``nulls_first``), among the rows that share the columns
    ``within``.  One histogram holds the values of all measures.  ``df`` is read
    once for it and once for each row's ranks, so pass it materialised.
    """
    groups = {c: f"_in_{c}" for c in within}
    measures = F.array(*[F.struct(F.lit(out).alias("_rank_of"), F.col(value).cast("double").alias("_value"))
                         for value, out in values.items()])
    hist = df.select(*[F.col(c).alias(tag) for c, tag in groups.items()], F.inline(measures)) \
        .groupBy(*groups.values(), "_rank_of", "_value").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups.values(), "_rank_of").orderBy(
        _descending(F.col("_value"), nulls_first)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(*groups.values(), "_rank_of", "_value",
                        (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("long").alias("_rank"))
    out = df
    for value, name in values.items():
        own = ranks.filter(F.col("_rank_of") == name).select(*groups.values(), "_value", F.col("_rank").alias(name))
        same = [out[c].eqNullSafe(own[tag]) for c, tag in groups.items()] + [out[value].eqNullSafe(own["_value"])]
        out = out.join(own, same, "left").drop(*groups.values(), "_value")
    return out
