"""Turn a documents table into tokenised training text, stage by stage.

Each stage takes the session, the documents its predecessor kept, and the
folder of landed tables (the benchmark items are read from it).  All stages
but the last return the columns of ``documents``; the last one adds token ids.
Between stages the documents are written to the shared checkpoint folder, so a
lost executor never sets the pipeline back by more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.config import ensure_checkpoint_dir
from courtside.llm import bpe, decontamination, line_templates, quality_rules, simhash

ROW = "_row_no"


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the quality rules, without their hosts' page furniture."""
    return _recounted(quality_rules.keep_good_documents(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out lines whose template recurs across documents."""
    return _recounted(line_templates.drop_recurring_lines(docs).select(*docs.columns))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each near-duplicate group, by ``doc_id``; those without one come last."""
    rows = _numbered(spark, docs)
    groups = simhash.near_duplicate_groups(rows, shingle_words=4, max_bits=4, id_col=ROW)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = (groups.select(F.col("doc_id").alias(ROW), "component_id").join(rows.select(ROW, "doc_id"), ROW)
             .groupBy("component_id").agg(F.min(order)[ROW].alias(ROW)))
    return rows.join(first, ROW, "left_semi").select(*docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    rows = _numbered(spark, docs)
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaking = decontamination.contamination(rows, items, id_col=ROW).where("n_hit > 0").select(F.col("doc_id").alias(ROW))
    return rows.join(leaking, ROW, "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, and the text they decode to."""
    return bpe.encode_decode(docs, bpe.default_tokenizer())


STAGES = [("quality rules", quality), ("line dedup", line_dedup), ("simhash near-dedup", near_dedup),
          ("benchmark decontamination", decontaminate), ("bpe encoding", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    root = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-pipeline-{uuid.uuid4().hex[:12]}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a number for every row, as ``doc_id`` may be missing or repeated.

    The rows are written with their numbers: counted anew, they could differ.
    """
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/numbered-rows-{uuid.uuid4().hex[:12]}"
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows a text that was cut."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs
