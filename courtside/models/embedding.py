"""Text embedding as a Spark job.

``embed_texts`` embeds each distinct text once: texts are de-duplicated by a
shuffle, spread over a fixed number of tasks (so the request budget can be
split between them), and each task sends batches of at most 50 texts to the
embedder, retrying throttled calls.

``HashingEmbedder`` is the offline stand-in model: signed feature hashing of
lower-cased tokens (Weinberger et al., 2009) with MD5, normalised to unit
length.  It is deterministic, so it tests the data flow, not retrieval quality.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.config import ship_code
from courtside.models.calls import RequestBudget, batches, call_with_retry
from courtside.sources.batch_files import BatchFiles

BATCH_SIZE = 50
REQUESTS_PER_MINUTE = 3000
DEFAULT_MODEL = "embed-model-a"
STAND_IN_MODEL = "hash-64"

# Tokens: maximal runs of Unicode letters or digits.
_TOKEN = re.compile(r"[^\W_]+")


class HashingEmbedder:
    """Deterministic stand-in embedder (see module docstring)."""

    def __init__(self, model_id: str = STAND_IN_MODEL, dimension: int = 64):
        self.model_id = model_id
        self.dimension = dimension

    def vector(self, text: str) -> list[float]:
        sums = [0] * self.dimension
        for token in _TOKEN.findall(text.lower()):
            digest = hashlib.md5(token.encode("utf-8")).hexdigest()
            index = int(digest[:8], 16) % self.dimension
            sums[index] += 1 if int(digest[8], 16) % 2 == 0 else -1
        length = math.sqrt(sum(s * s for s in sums))
        if length == 0:
            return [0.0] * self.dimension
        return np.asarray([s / length for s in sums], dtype=np.float32).tolist()

    def embed(self, texts: list[str]) -> list[list[float]]:
        return [self.vector(t) for t in texts]


def embed_texts(texts: DataFrame, text_col: str, embedder, batch_size: int = BATCH_SIZE,
                requests_per_minute: int | None = REQUESTS_PER_MINUTE, tasks: int | None = None,
                max_retries: int = 5, saved: BatchFiles | None = None) -> DataFrame:
    """(text, embedding) for every distinct non-NULL text of ``text_col``.

    With ``saved`` each batch is stored as soon as the model has answered, and
    a batch found there is not sent again.

    ``requests_per_minute`` is the whole job's budget; each of ``tasks``
    tasks gets an equal share (so there are never more tasks than requests).
    None lifts the budget.
    """
    spark = texts.sparkSession
    ship_code(spark)
    parallel = tasks or spark.sparkContext.defaultParallelism
    if requests_per_minute is not None:
        parallel = max(1, min(parallel, requests_per_minute))
    share = None if requests_per_minute is None else max(1, requests_per_minute // parallel)
    distinct = (texts.select(F.col(text_col).alias("text")).filter(F.col("text").isNotNull())
                .distinct().repartition(parallel, "text"))
    if saved is not None:
        distinct = distinct.sortWithinPartitions("text")  # a task run again forms the same batches

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        budget = None if share is None else RequestBudget(share)
        for frame in frames:
            values = frame["text"].tolist()
            vectors: list = []
            for batch in batches(values, batch_size):
                found = saved.load(batch) if saved else None
                if found is None:
                    found = call_with_retry(embedder.embed, batch, max_retries=max_retries, budget=budget)
                    if saved:
                        saved.save(batch, found)
                vectors.extend(found)
            yield pd.DataFrame({"text": values, "embedding": vectors})

    schema = T.StructType([T.StructField("text", T.StringType()),
                           T.StructField("embedding", T.ArrayType(T.FloatType()))])
    return distinct.mapInPandas(run, schema)


def vector_size_checked(vector: Column, size: int) -> Column:
    """The vector, or a job failure when it does not have ``size`` elements."""
    return F.when(F.size(vector) == size, vector).otherwise(
        F.raise_error(F.concat(F.lit(f"vector size is not {size}: "), F.size(vector).cast("string")))
        .cast("array<float>"))
