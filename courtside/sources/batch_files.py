"""Vectors saved from inside the tasks that pay for them, one small file per batch.

A file appears under its final name only when it is complete.  The name follows
from the batch's texts, so a task that is run again finds what it has paid for.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

SCHEMA = pa.schema([("model_id", pa.string()), ("summary", pa.string()), ("embedding", pa.list_(pa.float32())),
                    ("cached_at", pa.timestamp("us", "UTC"))])


class BatchFiles:
    """A folder, on storage that all executors share, with one model's batches."""

    def __init__(self, folder: str, model_id: str):
        self.folder = "/" + folder[len("file:"):].lstrip("/") if folder.startswith("file:") else folder
        self.model_id = model_id

    def _place(self, texts: list[str]) -> tuple[fs.FileSystem, str, str]:
        store, folder = fs.FileSystem.from_uri(self.folder)
        digest = hashlib.sha256()
        for text in texts:
            body = text.encode("utf-8")
            digest.update(len(body).to_bytes(8, "little") + body)
        return store, folder, f"{folder}/batch-{digest.hexdigest()}.parquet"

    def load(self, texts: list[str]) -> list[list[float]] | None:
        """The batch's vectors, or None if it was not saved."""
        store, _, path = self._place(texts)
        if store.get_file_info(path).type == fs.FileType.NotFound:
            return None
        return pq.read_table(path, filesystem=store, columns=["embedding"]).column(0).to_pylist()

    def save(self, texts: list[str], vectors: list[list[float]]) -> None:
        store, folder, path = self._place(texts)
        store.create_dir(folder, recursive=True)
        now = dt.datetime.now(dt.timezone.utc)
        table = pa.table([[self.model_id] * len(texts), texts, vectors, [now] * len(texts)], schema=SCHEMA)
        # Readers pass over names that begin with a dot.
        unfinished = f"{folder}/.{uuid.uuid4().hex}"
        pq.write_table(table, unfinished, filesystem=store)
        store.move(unfinished, path)
