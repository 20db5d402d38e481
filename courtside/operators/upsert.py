"""Keyed upsert and the high-watermark filter of incremental loads."""

from __future__ import annotations

from collections.abc import Sequence
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_by_key(df: DataFrame, keys: Sequence[str], what: str = "source") -> DataFrame:
    """Pass rows through; the job fails when a key occurs more than once.

    One grouped aggregate (partial aggregation before the shuffle).
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                F.max(F.struct(*[F.col(c) for c in values])).alias("_r"))
    message = F.concat(F.lit(f"repeated key in {what}: "),
                       F.concat_ws("|", *[F.col(k).cast("string") for k in keys]))
    checked = agg.select(*keys, F.when(F.col("_n") == 1, F.col("_r"))
                         .otherwise(F.raise_error(message)).alias("_r"))
    return checked.select(*keys, *[F.col("_r")[c].alias(c) for c in values]).select(*df.columns)


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 check_source: bool = True) -> DataFrame:
    """Replace target rows whose key is in ``source``, insert the rest, delete nothing.

    Only the source's keys meet the target in the anti join, so a small
    nightly source is broadcast by adaptive execution and the target is not
    shuffled.
    """
    keys = list(keys)
    if check_source:
        source = unique_by_key(source, keys)
    source = source.select(*target.columns)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source)


def watermark(target: DataFrame, date_col: str = "game_date") -> dt.date | None:
    """Latest date already staged (None when empty or all NULL)."""
    return target.agg(F.max(date_col).alias("w")).first()["w"]


def high_watermark_filter(incoming: DataFrame, mark: dt.date | None, date_col: str = "game_date",
                          lookback_days: int = 0) -> DataFrame:
    """Rows dated strictly after ``mark`` minus ``lookback_days``; all when no mark.

    Rows with a NULL date are dropped unless there is no mark.
    """
    if mark is None:
        return incoming
    cut = F.date_sub(F.lit(mark), lookback_days)
    return incoming.filter(F.col(date_col) > cut)
