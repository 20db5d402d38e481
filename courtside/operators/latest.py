"""Keep the latest landing of each key.

Rows are dealt out by key and reduced where they arrive, as few keys land more
than once.  All landings of one key meet in one task, which sorts them on disk
if they do not fit in memory.  Exact repeats collapse; two different rows
sharing the latest landing time fail the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str,
                   what: str = "rows") -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    When the highest and the lowest hash of the rows at the greatest time differ,
    the rows conflict.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    kind = dict(df.dtypes)[order_col]
    if kind.startswith("timestamp"):
        stamp = F.unix_micros(F.col(order_col).cast("timestamp"))
    elif kind == "date":
        stamp = F.unix_date(F.col(order_col)).cast("long")
    else:
        stamp = F.col(order_col).cast("long")
    row = F.struct(*[F.col(c) for c in values])
    # Hashing passes over NULLs, so where they are is hashed too.
    mark = F.xxhash64(*values, *[F.col(c).isNull() for c in values])
    # Dealt out first: grouping before the shuffle would sort every whole row twice, and carry it with its marks.
    best = df.repartition(*keys).groupBy(*keys).agg(
        F.max(F.struct(stamp.alias("t"), row.alias("r"))).alias("_best"),
        F.max(F.struct(stamp.alias("t"), mark.alias("h"))).alias("_hi"),
        F.min(F.struct((-stamp).alias("t"), mark.alias("h"))).alias("_lo"),
    )
    conflict = F.concat(
        F.lit(f"conflicting {what} share the latest {order_col} for key "),
        F.concat_ws("|", *[F.col(k).cast("string") for k in keys]))
    checked = best.select(
        *keys,
        F.when(F.col("_hi.h") == F.col("_lo.h"), F.col("_best.r"))
        .otherwise(F.raise_error(conflict)).alias("_r"))
    return checked.select(*keys, *[F.col("_r")[c].alias(c) for c in values]).select(*df.columns)
