"""Personal data in texts: fixed formats, and identifiers learned from context.

E-mail addresses, IP addresses, card and phone numbers have formats of their
own.  They are also the seeds for finding identifiers that have none: the word
before a seed and the word after it are lexical patterns, whatever signs or
numbers stand between.  A pattern that mostly stands beside known personal data
lends part of its confidence to the other values beside it, and those values in
turn support their further patterns.  This exchange over the whole corpus goes on
until the scores settle; what stands beside a trusted pattern is reported with
kind ``id``, if it looks like an identifier: ``MIN_CHARS`` characters or more, with
``MIN_DIGITS`` digits or more.

Everything here is a DataFrame or SQL expression.  Offsets count code points,
with the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.config import checkpointed
from courtside.llm.batches import write_shared
from courtside.llm.spans import SPANS, bound, match_spans

# Formats, leftmost matches first.  Possessive parts and the look-behinds only
# keep matching linear in very long tokens; they find the same text as plain
# repetition does.  The first entry is a text that every match contains.
FORMATS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
DIGITS = "regexp_replace(found.value, '[^0-9]', '')"
LUHN = f"""aggregate(transform(split(reverse({DIGITS}), ''), (digit, i) ->
    CASE WHEN i % 2 = 0 THEN int(digit) WHEN int(digit) > 4 THEN 2 * int(digit) - 9 ELSE 2 * int(digit) END),
    0, (total, digit) -> total + digit) % 10 = 0"""
VALID = {
    "email": "true",
    "ip": "forall(split(found.value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    "card": f"CASE WHEN length({DIGITS}) BETWEEN 13 AND 19 THEN {LUHN} ELSE false END",
    "phone": f"length({DIGITS}) BETWEEN 9 AND 15",
}

# Tokens that could be identifiers or seeds: no white space, with a digit or an @ in them.
TOKEN = r"(?<![^\s])[^\s0-9@]*+[0-9@][^\s]*+"
SIGNS = r"^[^\p{L}\p{M}\p{N}]*+"                      # punctuation around a token
WORD = r"^[^\p{L}]*+([\p{L}\p{M}\p{N}]++)"            # the nearest word with a letter
LONG_WORD = 40   # longer words, as in scripts without white space, are kept as a digest
MIN_CHARS, MIN_DIGITS = 6, 3

LENT = 0.5         # share of the patterns' confidence that an unknown value gets
SETTLED = 0.001    # scores that change by less are settled
TRUST = 0.5        # confidence from which a pattern is believed
MIN_VALUES = 5     # distinct values a pattern must have been seen with


def _carried(words: Column) -> Column:
    """For each word of an array, the last one up to it that is not empty, or ''."""
    def repeated(words: Column) -> Column:
        none = F.array(F.struct(F.lit(0).alias("at"), F.lit("").alias("word")))
        filled = F.concat(none, F.filter(F.transform(words, lambda word, i: F.struct(i.alias("at"), word.alias("word"))),
                                         lambda x: x["word"] != ""))
        return bound(filled, lambda f: F.flatten(F.zip_with(
            f, F.concat(F.slice(f["at"], 2, F.size(f)), F.array(F.size(words))),
            lambda x, end: F.array_repeat(x["word"], end - x["at"]))))

    return bound(words, repeated)


def _context(gaps: Column) -> Column:
    """The nearest words before and after each token, from the texts ``gaps`` around the tokens."""
    def kept(word: Column) -> Column:
        return F.when(F.length(word) > LONG_WORD, F.md5(word.cast("binary"))).otherwise(F.lower(word))

    before = F.transform(F.slice(gaps, 1, F.size(gaps) - 1),
                         lambda gap: kept(F.reverse(F.regexp_extract(F.reverse(gap), WORD, 1))))
    after = F.transform(F.slice(gaps, 2, F.size(gaps) - 1), lambda gap: kept(F.regexp_extract(gap, WORD, 1)))
    return F.arrays_zip(_carried(before).alias("before"), F.reverse(_carried(F.reverse(after))).alias("after"))


def _trimmed(span: Column, context: Column) -> Column:
    """A token without the punctuation around it, with its context."""
    def cut(text: Column) -> Column:
        return F.length(F.regexp_extract(text, SIGNS, 0))

    front, back = cut(span["value"]), cut(F.reverse(span["value"]))
    value = F.substring(span["value"], front + 1, F.length(span["value"]) - front - back)
    return bound(value, lambda text: F.struct(
        (span["start"] + front).alias("start"), (span["finish"] - back).alias("finish"), F.xxhash64(text).alias("value"),
        ((F.length(text) >= MIN_CHARS) & (F.length(F.regexp_replace(text, "[^0-9]", "")) >= MIN_DIGITS)).alias("id_like"),
        context["before"].alias("before"), context["after"].alias("after")))


def find_formats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the spans of each format, and the tokens that could be identifiers.

    Returns ``doc_id, row_no``, one array column for each format, and ``tokens``.
    """
    body = F.col("body")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row_no"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("body"))
    matched = texts.select(
        "doc_id", "row_no", *(F.when(body.contains(sign), match_spans(body, pattern)).otherwise(F.array().cast(SPANS)).alias(kind)
                              for kind, (sign, pattern) in FORMATS.items()),
        F.zip_with(match_spans(body, TOKEN), bound(F.split(body, TOKEN, -1), _context), _trimmed).alias("tokens"))
    return matched.select(
        "doc_id", "row_no", *(F.expr(f"transform(filter({kind}, found -> {VALID[kind]}), found -> struct(found.start, found.finish))")
                              .alias(kind) for kind in FORMATS), "tokens")


def _tokens(found: DataFrame) -> DataFrame:
    """One row per token and pattern beside it; ``known`` tells whether a format covers part of the token.

    Tokens and formats are put in order of their start, so that a text with very
    many of both is not compared pair by pair.
    """
    spans = found.select("row_no", F.explode(F.concat(*FORMATS)).alias("x")).select("row_no", "x.*", F.lit(True).alias("is_format"))
    tokens = found.select("row_no", F.explode("tokens").alias("x")).select("row_no", "x.*", F.lit(False).alias("is_format"))
    up = Window.partitionBy("row_no").orderBy("start")
    down = Window.partitionBy("row_no").orderBy(F.desc("start"))
    reached = F.max(F.when(F.col("is_format"), F.col("finish"))).over(up)
    begun = F.min(F.when(F.col("is_format"), F.col("start"))).over(down)
    known = F.coalesce(reached > F.col("start"), F.lit(False)) | F.coalesce(begun < F.col("finish"), F.lit(False))
    beside = F.array(F.struct(F.lit("before").alias("side"), F.col("before").alias("word")),
                     F.struct(F.lit("after").alias("side"), F.col("after").alias("word")))
    return (tokens.unionByName(spans, allowMissingColumns=True).withColumn("known", known).where("NOT is_format AND start < finish")
            .select("row_no", "start", "finish", "value", "id_like", "known", F.explode(beside).alias("pattern"))
            .where("pattern.word != ''"))


def trusted_patterns(tokens: DataFrame) -> DataFrame:
    """Patterns whose confidence reaches ``TRUST``: ``pattern, confidence``.

    A known value has confidence 1, any other ``LENT`` times the mean of its
    patterns' confidences; a pattern has the mean over its distinct values.  As
    only a part is lent, each exchange at least halves the changes of the last.
    """
    links = checkpointed(tokens.groupBy("pattern", "value").agg(F.max("known").alias("known")))
    scores = checkpointed(links.groupBy("pattern").agg(F.avg(F.col("known").cast("double")).alias("confidence"),
                                                       F.count("*").alias("n_values")))
    change = 1.0
    while change >= SETTLED:
        values = links.join(scores, "pattern").groupBy("value").agg(
            F.when(F.max("known"), 1.0).otherwise(LENT * F.avg("confidence")).alias("belief"))
        better = checkpointed(links.join(values, "value").groupBy("pattern").agg(
            F.avg("belief").alias("confidence"), F.count("*").alias("n_values")))
        moved = better.join(scores.select("pattern", F.col("confidence").alias("former")), "pattern")
        change = moved.agg(F.max(F.abs(F.col("confidence") - F.col("former")))).first()[0] or 0.0
        scores = better
    return scores.where((F.col("confidence") >= TRUST) & (F.col("n_values") >= MIN_VALUES)).select("pattern", "confidence")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every document.

    Returns ``doc_id``, one array of ``kind:start:end`` texts for each format,
    and ``id`` with those learned from context.  Formats keep their spans
    whatever is learned; an ``id`` span never overlaps them.  Missing and empty
    texts have no spans; repeated rows and missing keys are kept.
    """
    found = write_shared(find_formats(docs, id_col, text_col), "personal-data")  # the rows' numbers must not change any more
    tokens = checkpointed(_tokens(found))
    learned = (tokens.where("id_like AND NOT known").join(trusted_patterns(tokens), "pattern", "left_semi")
               .groupBy("row_no").agg(F.array_sort(F.collect_set(F.struct("start", "finish"))).alias("id")))

    def listed(kind: str) -> Column:
        texts = F.transform(kind, lambda x: F.concat_ws(":", F.lit(kind), x["start"], x["finish"]))
        return F.coalesce(texts, F.array().cast("array<string>")).alias(kind)

    return found.join(learned, "row_no", "left").select("doc_id", *map(listed, (*FORMATS, "id")))
