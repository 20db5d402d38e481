"""Document quality from repetition inside a text and line frequency across a host.

Lines that many documents of one host share are navigation, notices and other
page furniture.  They are counted by hash, cut out, and documents of which
less than half is left are rejected, as are very short texts and texts that
repeat themselves.

Everything here is a DataFrame or SQL expression.  Only line hashes are
shuffled to judge the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.config import checkpointed
from courtside.llm.recurrence import recurring_apart

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_DOCS_PER_HOST = 20  # a line in this many documents of a host is page furniture
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
SPACE = r"[\\x20\\x09-\\x0D]+"  # as written in SQL text

WORDS = f"filter(split(body, '{SPACE}'), word -> word <> '')"

# A line's identity: lower case, numbers alike, spacing ignored.
LINE_HASH = f"xxhash64(regexp_replace(regexp_replace(lower(trim(line)), '[0-9]+', '0'), '{SPACE}', ' '))"

# Words inside three-word windows that the text holds twice or more.  Each
# window becomes one long: its hash, with its place in the lowest bits.  Sorting
# puts equal windows side by side; the places found cover three words each.
REPEATED_WORDS = """
transform(array(struct(words, length(bin(size(words))) AS bits)), t ->
  transform(array(sort_array(transform(
      CASE WHEN size(t.words) < 3 THEN array() ELSE sequence(0, size(t.words) - 3) END,
      i -> shiftleft(xxhash64(t.words[i], t.words[i + 1], t.words[i + 2]), t.bits) + i))), windows ->
    aggregate(
      sort_array(transform(
        filter(windows, (x, i) -> shiftright(x, t.bits) = shiftright(get(windows, i - 1), t.bits)
                               OR shiftright(x, t.bits) = shiftright(get(windows, i + 1), t.bits)),
        x -> x - shiftleft(shiftright(x, t.bits), t.bits))),
      named_struct('upto', 0L, 'n', 0L),
      (seen, x) -> named_struct('upto', x + 3, 'n', seen.n + x + 3 - greatest(seen.upto, x)),
      seen -> seen.n))[0])[0]
"""


def _row_key(id_col: str, text_col: str, host_col: str) -> Column:
    """Rows alike in key, text and host get the same verdict, so they share one entry."""
    return F.xxhash64(id_col, text_col, host_col)


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
          max_docs_per_host: int = MAX_DOCS_PER_HOST) -> DataFrame:
    """Statistics and verdict of every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_furniture_words, base_failed, kept`` with ``row_key`` and
    the hashes of the ``furniture`` lines.  A missing text is empty and fails; a
    missing host is a host of its own.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), _row_key(id_col, text_col, host_col).alias("row_key"),
        F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
        F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    lines = "filter(split(body, '\\n'), line -> line rlike '[^\\\\x20\\\\x09-\\\\x0D]')"
    measured = (
        texts.withColumn("words", F.expr(WORDS)).withColumn("lines", F.expr(lines))
        .select("doc_id", "row_key", "host",
                F.size("words").cast("long").alias("n_words"),
                F.length(F.translate("body", SPACES, "")).cast("long").alias("word_chars"),
                (F.length("body") - F.length(F.translate("body", SYMBOLS, ""))).cast("long").alias("n_symbols"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                F.expr(REPEATED_WORDS).alias("n_repeat_words"),
                F.expr(f"transform(lines, line -> struct({LINE_HASH} AS line, "
                       f"size(split(trim(line), '{SPACE}')) AS n))").alias("lines")))
    measured = checkpointed(measured)
    each = (measured.select(F.col("row_key").alias("doc_id"), "host", F.posexplode("lines").alias("at", "here"))
            .select("doc_id", "host", "at", "here.line"))
    furniture = recurring_apart(each, ["host", "line"], max_docs_per_host)
    cut = (measured.dropDuplicates(["row_key"]).select("row_key", "host", F.explode("lines").alias("here"))
           .select("row_key", "host", "here.line", "here.n").join(furniture, ["host", "line"])
           .groupBy("row_key").agg(F.sum("n").alias("n_furniture_words"), F.collect_set("line").alias("furniture")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (measured.drop("lines").join(cut, "row_key", "left")
            .withColumn("n_furniture_words", F.coalesce("n_furniture_words", F.lit(0)).cast("long"))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (2 * F.col("n_furniture_words") <= F.col("n_words"))))


def keep_good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        host_col: str = "source") -> DataFrame:
    """The documents that pass, with page furniture cut out of their texts; columns as before."""
    verdicts = (judge(docs, id_col, text_col, host_col).where("kept")
                .select(F.col("row_key").alias("_row_key"), F.col("furniture").alias("_furniture"))
                .dropDuplicates(["_row_key"]))
    rest = F.expr(f"array_join(filter(split(`{text_col}`, '\\n'), line -> NOT array_contains(_furniture, {LINE_HASH})), '\\n')")
    return (docs.withColumn("_row_key", _row_key(id_col, text_col, host_col)).join(verdicts, "_row_key")
            .withColumn(text_col, F.when(F.col("_furniture").isNull(), F.col(text_col)).otherwise(rest))
            .select(*docs.columns))
