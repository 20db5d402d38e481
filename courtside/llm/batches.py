"""Shared plumbing of the operators that run Python over Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.config import ensure_checkpoint_dir, ship_code

# A-Z to a-z, every other byte unchanged: texts are lowered in ASCII only.
ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

# Rows are handed back to Spark once about this many bytes are waiting.
FLUSH_BYTES = 8 << 20


def write_shared(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share, and read it back."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns an operator reads, as ``doc_id`` and UTF-8 bytes ``body``.

    A missing text becomes an empty one; all other columns are left out, so
    their names cannot clash with an operator's own.
    """
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("body"))


def map_texts(texts: DataFrame, process: Callable[[Iterator[tuple]], Iterator[tuple]],
              schema: str) -> DataFrame:
    """Run ``process`` over the rows of each partition as one stream.

    ``process`` receives an iterator of row tuples and yields output tuples in
    the order of ``schema``.  Output is flushed in bounded batches.
    """
    ship_code(texts.sparkSession)
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string
    arrow_schema = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                # Slices keep the Python copies of long texts small.
                for start in range(0, batch.num_rows, 256):
                    part = batch.slice(start, 256)
                    yield from zip(*(column.to_pylist() for column in part.columns))

        waiting, size = [], 0
        for row in process(rows()):
            waiting.append(row)
            size += 64 + sum(len(v) * (1 if isinstance(v, (bytes, str)) else 8)
                             for v in row if hasattr(v, "__len__"))
            if size >= FLUSH_BYTES:
                yield _batch(waiting, arrow_schema)
                waiting, size = [], 0
        if waiting:
            yield _batch(waiting, arrow_schema)

    return texts.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, type=field.type) for column, field in zip(zip(*rows), schema)], schema=schema)
