"""Batches of tokenised texts, and tables cut into pieces by hash.

Operators that look n-grams up in a table built from the whole corpus work on
a batch of texts at a time and on one piece of the table at a time, so memory
stays bounded on the driver and the workers whatever the size of the corpus.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow.parquet as pq
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.config import ensure_checkpoint_dir

BATCH_TOKENS = 1 << 19
PIECES_KEPT = 64  # pieces a worker process keeps between batches


class TokenBatch:
    """Tokens of some texts: numbered terms, their hashes, and the texts' lengths."""

    def __init__(self, end: bytes | None, table: bytes | None):
        self.end, self.table = end, table
        self.number = defaultdict(count().__next__)
        self.keys, self.bodies, self.found, self.size = [], [], [], 0

    def add(self, key, body: bytes) -> None:
        words = (body.translate(self.table) if self.table else body).split()
        if self.end is not None:
            words.append(self.end)
        self.found.append(np.fromiter(map(self.number.__getitem__, words), np.int32, len(words)))
        self.keys.append(key)
        self.bodies.append(body)
        self.size += len(words) + 1

    def close(self) -> "TokenBatch":
        self.lengths = np.array([len(f) for f in self.found], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.tokens = np.concatenate(self.found)
        self.terms = np.fromiter(map(xxhash.xxh3_64_intdigest, self.number), np.uint64, len(self.number))
        return self


def token_batches(rows: Iterator[tuple], end: bytes | None = None, table: bytes | None = None) -> Iterator[TokenBatch]:
    """Batches of ``(key, body)`` rows; words lie between ASCII white space.

    ``end`` is added after every text's last word, ``table`` translates the
    bytes of a text before it is split.
    """
    batch = TokenBatch(end, table)
    for key, body in rows:
        batch.add(key, body)
        if batch.size >= BATCH_TOKENS:
            yield batch.close()
            batch = TokenBatch(end, table)
    if batch.keys:
        yield batch.close()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def by_piece(hashes: np.ndarray, pieces: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each piece that some of the hashes belong to, with their positions."""
    piece = (hashes % np.uint64(pieces)).astype(np.uint32)
    order = np.argsort(piece, kind="stable")
    edges = np.searchsorted(piece[order], np.arange(pieces + 1))
    for i in range(pieces):
        if edges[i] < edges[i + 1]:
            yield i, order[edges[i]:edges[i + 1]]


def write_pieces(pieces: DataFrame, name: str) -> DataFrame:
    """Write a table with one row per ``piece`` to the shared folder."""
    spark = pieces.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    pieces.write.parquet(path)
    return spark.read.parquet(path)


def locate_pieces(table: DataFrame) -> list[tuple[str, int, int]]:
    """File, row and number of every piece: one short entry a piece."""
    found = table.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"), "piece")
    return [(r.file if "://" in r.file else r.file.replace("file:", "file://", 1), r.row, r.piece)
            for r in found.toLocalIterator()]


@lru_cache(maxsize=PIECES_KEPT)
def load_piece(file: str, row: int, columns: tuple[str, ...]) -> list[bytes]:
    """Binary columns of one piece, read by a worker."""
    store, inner = fs.FileSystem.from_uri(file)
    with store.open_input_file(inner) as f:
        table = pq.ParquetFile(f).read(list(columns)).slice(row, 1)
    return [table.column(c)[0].as_py() for c in columns]
