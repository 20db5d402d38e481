"""Lines that recur in documents which otherwise differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_documents(rows: DataFrame, *by: str) -> DataFrame:
    """Number of distinct ``doc_id`` values for each combination of ``by``, as ``n_docs``."""
    return rows.groupBy(*by, "doc_id").agg(F.lit(1).alias("one")).groupBy(*by).agg(F.count("*").alias("n_docs"))


def recurring_apart(lines: DataFrame, by: list[str], min_docs: int) -> DataFrame:
    """Keys of the lines that stand in at least ``min_docs`` different surroundings.

    ``lines`` has a row for each line of each document with ``doc_id``, its
    place ``at``, and the columns ``by`` that name the line, the last of which
    tells the lines of one document apart.  A line's surroundings are the
    nearest lines before and after it that fewer than ``min_docs`` documents
    hold.  Documents alike in both are copies of a longer text and count once,
    as do all documents without any such line.
    """
    found = count_documents(lines, *by).where(F.col("n_docs") >= min_docs).select(*by, F.lit(True).alias("recurs"))
    own = F.when(F.col("recurs").isNull(), F.col(by[-1]))
    document = Window.partitionBy("doc_id")
    placed = (lines.select("doc_id", "at", *by).join(found, by, "left")
              .withColumn("before", F.last(own, ignorenulls=True).over(document.orderBy("at")))
              .withColumn("after", F.last(own, ignorenulls=True).over(document.orderBy(F.desc("at"))))
              .where("recurs"))
    around = placed.groupBy(*by, "doc_id").agg(F.min(F.struct("before", "after")).alias("around"))
    return (around.groupBy(*by, "around").agg(F.lit(1).alias("one")).groupBy(*by).agg(F.count("*").alias("n_texts"))
            .where(F.col("n_texts") >= min_docs).select(*by))
