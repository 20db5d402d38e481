"""Session defaults and the shared work folder.

Tables written by the jobs live under a warehouse root.  On a cluster that
root must be shared storage, so it is read from the session: the
``courtside.warehouse`` setting when present, else a folder inside the
session's checkpoint directory (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "courtside.warehouse"

# Settings a job relies on: UTC for landing dates, adaptive execution so joins
# and shuffles are re-planned from runtime sizes, skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "courtside",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint directory, from the context or the setting."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint directory, set up when the session has none.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; only a
    single-machine (``local``) session gets a fresh folder of its own.
    """
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="courtside-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def warehouse_root(spark: SparkSession) -> str:
    """Shared root folder for written tables."""
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/courtside-warehouse"


_SHIPPED_CONF = "courtside.code.shipped"


def ship_code(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Python-backed stages (model calls, block scoring) unpickle functions of
    this package on the executors.  The package is zipped once per session
    and distributed with ``addPyFile``, as ``--py-files`` would.  On a
    cluster the archive is written to the shared checkpoint folder; only a
    ``local`` session keeps it in a temporary folder of its own.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    import io
    import os
    import uuid
    import zipfile
    package = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    if spark.sparkContext.master.startswith("local"):
        archive = os.path.join(tempfile.mkdtemp(prefix="courtside-code-"), "courtside.zip")
        with open(archive, "wb") as f:
            f.write(buffer.getvalue())
    else:
        archive = f"{ensure_checkpoint_dir(spark).rstrip('/')}/courtside-code-{uuid.uuid4().hex[:8]}/courtside.zip"
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(archive)
        out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, False)
        try:
            out.write(bytearray(buffer.getvalue()))
        finally:
            out.close()
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, "true")


def checkpointed(df):
    """Materialise ``df`` in the checkpoint directory and cut its lineage.

    Used where a result feeds several actions, or holds paid model output
    that must not be recomputed if a task is retried.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
