"""Positions 1, 2, ... in a total order, without a single-task window.

The rows are range-partitioned and sorted within partitions (a distributed
sort), numbered inside each partition, and shifted by the row counts of the
partitions before them.  The numbered rows are checkpointed to the session's
checkpoint directory first, so the numbering is computed once and reused.
The offset table has one row per partition and group, a bound fixed by the
partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.config import ensure_checkpoint_dir


def number_rows(df: DataFrame, group: str, order: Sequence[Column], out: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its ``group``.

    ``order`` must make the order total inside a group (ties broken by a key).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(group).asc_nulls_first(), *order]
    numbered = (df.repartitionByRange(n, *sort)
                .sortWithinPartitions(*sort)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id()))
    ensure_checkpoint_dir(spark)
    numbered = numbered.checkpoint(eager=True)
    blocks = numbered.groupBy("_pid", group).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_pid", group, "_first",
                           F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    joined = numbered.join(F.broadcast(blocks), ["_pid", group], "inner")
    return joined.withColumn(out, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1)
                             .cast("long")).drop("_pid", "_mid", "_first", "_offset")
