"""Landed log rows applied to staging as a stream.

Each micro-batch is staged and merged with the current staging: for the
keys the batch holds, the later landing wins (identical rows count once;
different rows landed at the same time fail the batch); other staged rows
are carried over.  The result is published as a new staging snapshot
tagged with the batch id.  Progress is
kept in the stream checkpoint; a batch replayed after a restart finds its
tag committed and is skipped, so no row is lost or applied twice.  Readers
keep reading the previous snapshot while a batch is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.latest import latest_per_key
from courtside.plans.incremental import Staging
from courtside.plans.staging import LANDED_AT
from courtside.sources.tables import Warehouse
from courtside.streaming.sources import stream_parquet


def apply_batch(warehouse: Warehouse, family: Staging, batch: DataFrame, batch_id: int) -> None:
    tag = f"batch{batch_id:012d}"
    if warehouse.has_committed(tag):
        return
    staged = family.stage(batch, keep_landing_time=True)
    current = warehouse.read(family.name)
    if current is None:
        merged = latest_per_key(staged, family.key, LANDED_AT, family.name)
    else:
        # Only staged rows sharing a key with the batch take part in the
        # reduction; the rest of staging is carried over untouched.
        keys = staged.select(*family.key).distinct()
        touched = current.join(keys, family.key, "left_semi")
        kept = current.join(keys, family.key, "left_anti")
        merged = kept.unionByName(latest_per_key(touched.unionByName(staged), family.key, LANDED_AT,
                                                 family.name))
    warehouse.publish({family.name: merged}, tag=tag)


def stream_upserts(spark: SparkSession, source_path: str, family: Staging, warehouse: Warehouse,
                   checkpoint: str, max_files_per_trigger: int | None = None,
                   available_now: bool = True):
    """Start the stream; with ``available_now`` it stops when caught up."""
    stream = stream_parquet(spark, source_path, max_files_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: apply_batch(warehouse, family, df, batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def staged_rows(warehouse: Warehouse, family: Staging) -> DataFrame | None:
    """Current staging without the landing time."""
    current = warehouse.read(family.name)
    return None if current is None else current.select(*family.columns)


def apply_batch_in_place(spark: SparkSession, staging_path: str, family: Staging, batch: DataFrame) -> None:
    """Merge one micro-batch into a season-partitioned staging table,
    rewriting only the seasons the batch touches.

    Re-applying a batch gives the same partitions (the later landing wins
    either way), so a batch replayed after a restart changes nothing.
    """
    from courtside.config import checkpointed
    from courtside.plans.incremental import SEASON_KEY, season_key
    from courtside.sources.landed import path_exists

    staged = family.stage(batch, keep_landing_time=True).withColumn(SEASON_KEY, season_key(F.col("game_id")))
    rows = staged
    if path_exists(spark, staging_path):
        touched = [r[0] for r in staged.select(SEASON_KEY).distinct().collect()]
        current = spark.read.parquet(staging_path).filter(F.col(SEASON_KEY).isin(touched))
        rows = current.select(*staged.columns).unionByName(staged)
    # Materialised first: the write below overwrites the partitions it reads.
    merged = checkpointed(latest_per_key(rows, [*family.key], LANDED_AT, family.name))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(SEASON_KEY).parquet(staging_path))


def stream_upserts_in_place(spark: SparkSession, source_path: str, family: Staging, staging_path: str,
                            checkpoint: str, max_files_per_trigger: int | None = None):
    """Stream landed rows into season-partitioned staging (available-now trigger)."""
    stream = stream_parquet(spark, source_path, max_files_per_trigger)
    return (stream.writeStream
            .foreachBatch(lambda df, batch_id: apply_batch_in_place(spark, staging_path, family, df))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
