"""Questions retrieved as they arrive.

Each micro-batch of questions is ranked against the fixed stored vector
table exactly as the batch retrieval does, and its hits are written to a
folder named by the batch id (overwritten on replay, so a restarted stream
answers every question once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.plans import answering
from courtside.streaming.sources import stream_parquet


def stream_retrieval(spark: SparkSession, questions_path: str, stored: DataFrame, output: str,
                     checkpoint: str, max_files_per_trigger: int | None = None):
    """Start the stream (available-now trigger) and return the query handle."""
    stored = answering.stored_table(stored)

    def apply(batch: DataFrame, batch_id: int) -> None:
        hits = answering.similarity_top_k(answering.question_table(batch), stored)
        hits.write.mode("overwrite").parquet(f"{output}/batch={batch_id:012d}")

    stream = stream_parquet(spark, questions_path, max_files_per_trigger)
    return (stream.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def retrieved(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).drop("batch")
