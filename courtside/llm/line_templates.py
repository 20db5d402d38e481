"""Removal of lines whose template recurs across documents.

Lines are parsed by a tree of fixed depth, as log parsers do: the first level
splits by the number of words, the next ones by the leading words, with words
that hold a digit read as one variable field.  Lines in one leaf share a
template.  Its fixed words are the leading ones and those that most of the
leaf's lines have in the same place.  A line fits the template if at least half
of all its words are fixed ones; any other line stands for itself.

A template is boilerplate when it stands in many documents that otherwise
differ.  Documents that share the nearest lines of their own around it are
copies of one text and count once; such copies are for document-level
deduplication to settle.
"""

from __future__ import annotations

from collections.abc import Iterator

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.config import checkpointed
from courtside.llm.batches import ASCII_LOWER, map_texts, write_shared
from courtside.llm.recurrence import count_documents, recurring_apart

LEADING_WORDS = 3

DIGITS = b"0123456789"
FIELD = b"<*>"


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def parse_line(line: bytes) -> tuple[int, int, bytes] | None:
    """Leaf of a line in the template tree, the line's own hash, and its words; None for a blank line."""
    words = line.split()
    if not words:
        return None
    if line.translate(None, DIGITS) != line:
        words = [FIELD if word.translate(None, DIGITS) != word else word for word in words]
    leaf = xxhash.xxh3_64_intdigest(b"%d " % len(words) + b" ".join(words[:LEADING_WORDS]))
    joined = b" ".join(words)
    return _signed(leaf), _signed(xxhash.xxh3_64_intdigest(joined)), joined


def parse_lines(texts: DataFrame) -> DataFrame:
    """One row per line with words: ``doc_id, at, leaf, line, words``."""
    def process(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, body in rows:
            for at, line in enumerate(body.translate(ASCII_LOWER).split(b"\n")):
                if parsed := parse_line(line):
                    yield key, at, *parsed

    return map_texts(texts, process, "doc_id long, at int, leaf long, line long, words binary")


def crowded_lines(parsed: DataFrame, crowded: DataFrame) -> DataFrame:
    """``leaf, line, words, n`` of the distinct lines in ``crowded`` leaves.

    Lines of all other leaves, which are most of a corpus, are left out before
    any words are shuffled.  Equal lines are counted before they are cut into
    words, so a line in thousands of documents costs no more than one in a
    single document.
    """
    return (parsed.join(crowded, "leaf", "left_semi").groupBy("leaf", "line", "words")
            .agg(F.count(F.lit(1)).alias("n")))


def fitting_lines(parsed: DataFrame, crowded: DataFrame) -> DataFrame:
    """``line, leaf`` of the distinct lines in ``crowded`` leaves that fit their leaf's template.

    Words are compared by their hashes.
    """
    # The length is far above any line's: start and length must not add up to more than an integer holds.
    behind = F.transform(F.slice(F.split(F.col("words").cast("string"), " "), LEADING_WORDS + 1, F.lit(2**30)),
                         lambda word: F.xxhash64(word))
    lines = checkpointed(crowded_lines(parsed, crowded).select("leaf", "line", "n", behind.alias("words")))
    # The word that most lines of a leaf have in a place is fixed there, if over half have it.
    places = lines.select("leaf", "n", F.posexplode("words").alias("place", "word"))
    voted = (places.groupBy("leaf", "place", "word").agg(F.sum("n").alias("count"))
             .groupBy("leaf", "place").agg(F.max_by("word", "count").alias("word"), F.max("count").alias("most"),
                                           F.sum("count").alias("all")))
    fixed = F.when(2 * F.col("most") > F.col("all"), F.col("word")).alias("word")
    templates = voted.groupBy("leaf").agg(F.array_sort(F.collect_list(F.struct("place", fixed))).alias("fixed"))
    agree = F.expr("size(filter(words, (word, i) -> word = fixed[i].word))")
    # Lines without words behind the leading ones have no entry in ``templates``: all of them is fixed.
    return (lines.dropDuplicates(["line"]).join(templates, "leaf", "left")
            .where((F.size("words") == 0) | (2 * (LEADING_WORDS + agree) >= LEADING_WORDS + F.size("words")))
            .select("line", "leaf"))


def recurring_lines(parsed: DataFrame, min_docs: int) -> DataFrame:
    """``doc_id, at`` of the lines whose template is boilerplate."""
    lines = checkpointed(parsed.drop("words"))
    # Written, so that Spark knows its size and can send it to the lines instead of shuffling them.
    crowded = write_shared(count_documents(lines, "leaf").where(F.col("n_docs") >= min_docs).select("leaf"), "crowded-leaves")
    # A line that does not fit its leaf's template is a template of its own.
    fitting = fitting_lines(parsed, crowded).withColumnRenamed("leaf", "template")
    lines = checkpointed(lines.drop("leaf").join(fitting, "line", "left")
                         .select("doc_id", "at", F.coalesce("template", "line").alias("template")))
    return lines.join(recurring_apart(lines, ["template"], min_docs), "template").select("doc_id", "at")


def drop_recurring_lines(docs: DataFrame, min_docs: int = 20, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with boilerplate lines cut out of the text column, and ``n_lines_dropped``.

    ``min_docs`` is the number of documents from which a template counts as
    recurring.  All rows and columns stay, in particular rows without a key or
    a text; blank lines are kept, and a text of boilerplate alone becomes empty.
    """
    # Rows alike in key and text lose the same lines, so they can share one entry.
    row_key = F.xxhash64(F.col(id_col), F.col(text_col))
    texts = docs.select(row_key.alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"))
    dropped = (recurring_lines(parse_lines(texts), min_docs).groupBy("doc_id")
               .agg(F.collect_set("at").alias("_dropped_lines")).withColumnRenamed("doc_id", "_row_key"))
    marked = docs.withColumn("_row_key", row_key).join(dropped, "_row_key", "left")
    kept = F.array_join(F.filter(F.split(F.col(text_col), "\n", -1),
                                 lambda line, i: ~F.array_contains("_dropped_lines", i)), "\n")
    return (marked.withColumn(text_col, F.when(F.col("_dropped_lines").isNull(), F.col(text_col)).otherwise(kept))
            .withColumn("n_lines_dropped", F.size(F.coalesce("_dropped_lines", F.array().cast("array<int>"))).cast("long"))
            .drop("_row_key", "_dropped_lines"))
