"""Versioned Parquet tables with all-or-nothing publishing.

A publish writes one or more tables into a new snapshot folder and then
creates its ``_COMMITTED`` marker.  Readers take each table from the newest
committed snapshot that holds it, so they see either the old or the new
contents, never a partial write; a failed publish leaves the previous
snapshot current.  Files go through the Hadoop file system of the session,
so the root may be any shared store the cluster mounts.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from courtside.config import warehouse_root
from courtside.schemas import TableSpec

COMMIT_MARKER = "_COMMITTED"
SNAPSHOT_PREFIX = "snap-"


class Warehouse:
    """A folder of versioned tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    @classmethod
    def shared(cls, spark: SparkSession, name: str = "main") -> "Warehouse":
        """The session's long-lived warehouse: publishing a table here replaces
        the version an earlier run published."""
        return cls(spark, f"{warehouse_root(spark)}/{name}")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "Warehouse":
        """A new, empty warehouse under the session's shared root."""
        name = f"{purpose}-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
        return cls(spark, f"{warehouse_root(spark)}/{name}")

    # -- file system helpers -------------------------------------------------
    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def _exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def _snapshots(self) -> list[str]:
        base = f"{self.root}/snapshots"
        if not self._exists(base):
            return []
        names = [s.getPath().getName() for s in self._fs(base).listStatus(self._path(base))]
        return sorted((n for n in names if n.startswith(SNAPSHOT_PREFIX)), reverse=True)

    def _committed(self, snap: str) -> bool:
        return self._exists(f"{self.root}/snapshots/{snap}/{COMMIT_MARKER}")

    # -- reading -------------------------------------------------------------
    def location(self, table: str) -> str | None:
        """Path of the current version of ``table``, or None when absent."""
        for snap in self._snapshots():
            path = f"{self.root}/snapshots/{snap}/{table}"
            if self._exists(path) and self._committed(snap):
                return path
        return None

    def exists(self, table: str) -> bool:
        return self.location(table) is not None

    def read(self, table: str) -> DataFrame | None:
        path = self.location(table)
        return None if path is None else self.spark.read.parquet(path)

    def has_committed(self, tag: str) -> bool:
        """True when a committed snapshot carries ``tag``; only snapshots with
        that tag are checked, so the cost does not grow with history."""
        return any(self._committed(snap) for snap in self._snapshots() if snap.endswith(f"-{tag}"))

    def committed_tags(self) -> set[str]:
        """Tags of committed snapshots (used to make replays idempotent)."""
        tags = set()
        for snap in self._snapshots():
            parts = snap.split("-", 3)
            if len(parts) == 4 and self._committed(snap):
                tags.add(parts[3])
        return tags

    # -- writing -------------------------------------------------------------
    def transaction(self, tag: str = "") -> "Snapshot":
        """A new snapshot: write tables into it, committed when the block ends.

        ``with warehouse.transaction() as tx: tx.write(name, df)``; an error
        inside the block leaves the snapshot uncommitted and removes it.
        """
        snap = f"{SNAPSHOT_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        if tag:
            snap += f"-{tag}"
        return Snapshot(self, f"{self.root}/snapshots/{snap}")

    def publish(self, tables: Mapping[str, DataFrame], tag: str = "") -> dict[str, str]:
        """Write every table into one new snapshot; commit only if all succeed."""
        with self.transaction(tag) as tx:
            for name, df in tables.items():
                tx.write(name, df)
        return dict(tx.paths)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Publish one table and return its new contents, read back."""
        path = self.publish({name: df})[name]
        return self.spark.read.parquet(path)

    def ensure(self, spec: TableSpec) -> bool:
        """Create ``spec`` empty when absent; never replace it. True if created."""
        if self.exists(spec.name):
            return False
        empty = self.spark.createDataFrame([], spec.struct())
        self.publish({spec.name: empty})
        return True


class Snapshot:
    """An uncommitted snapshot being written (see ``Warehouse.transaction``)."""

    def __init__(self, warehouse: Warehouse, base: str):
        self.warehouse = warehouse
        self.base = base
        self.paths: dict[str, str] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table into the snapshot and return it, read back."""
        path = f"{self.base}/{name}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        self.paths[name] = path
        return self.warehouse.spark.read.parquet(path)

    def write_parts(self, name: str, df: DataFrame, by: str) -> str:
        """Write one folder for each value of column ``by`` into the snapshot; the folder that holds them.

        Rows of one value go to as few files as their size allows.
        """
        path = f"{self.base}/{name}"
        df.hint("rebalance", by).write.mode("errorifexists").option("compression", "zstd").partitionBy(by).parquet(path)
        self.paths[name] = path
        return path

    def __enter__(self) -> "Snapshot":
        return self

    def __exit__(self, exc_type, exc, tb) -> bool:
        wh = self.warehouse
        if exc_type is None:
            wh._fs(self.base).mkdirs(wh._path(self.base))
            wh._fs(self.base).create(wh._path(f"{self.base}/{COMMIT_MARKER}"), False).close()
        elif wh._exists(self.base):
            # Made by this snapshot and never committed.
            wh._fs(self.base).delete(wh._path(self.base), True)
        return False
