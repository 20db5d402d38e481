"""Where a pattern matches in a text, as a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,finish:int,value:string>>"
BLOCK = 256  # matches whose offsets are added up in one go


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once."""
    return F.transform(F.array(value), use)[0]


def match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of ``pattern``, leftmost first, as ``start, finish, value``.

    Offsets count code points, with the end exclusive.  ``value`` is the given
    group of the match.  The pattern must not match an empty text.  Lengths of
    the matches and of the text between them give the offsets; they are added up
    in blocks, as a growing array is copied for each match.
    """
    def sizes(m: Column) -> Column:
        pairs = F.arrays_zip(F.slice(m["gaps"], 1, F.size(m["whole"])).alias("gap"), m["whole"].alias("whole"), m["kept"].alias("kept"))
        return F.transform(pairs, lambda x: F.struct(F.length(x["gap"]).alias("gap"), F.length(x["whole"]).alias("own"), x["kept"].alias("value")))

    def block(part: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))
        return F.aggregate(part, start, lambda seen, x: F.struct(
            (seen["at"] + x["gap"] + x["own"]).alias("at"),
            F.array_append(seen["found"], F.struct(
                (seen["at"] + x["gap"]).alias("start"), (seen["at"] + x["gap"] + x["own"]).alias("finish"), x["value"].alias("value"))
            ).cast(SPANS).alias("found")))

    def joined(blocks: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("offsets"))
        offsets = F.aggregate(blocks, start, lambda seen, x: F.struct(
            (seen["at"] + x["at"]).alias("at"), F.array_append(seen["offsets"], seen["at"]).cast("array<int>").alias("offsets")))["offsets"]
        return F.flatten(F.zip_with(blocks, offsets, lambda b, offset: F.transform(b["found"], lambda x: F.struct(
            (x["start"] + offset).alias("start"), (x["finish"] + offset).alias("finish"), x["value"].alias("value"))))).cast(SPANS)

    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    kept = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    found = F.struct(F.split(text, pattern, -1).alias("gaps"), whole.alias("whole"), kept.alias("kept"))
    spans = bound(bound(found, sizes), lambda all_sizes: bound(
        F.transform(F.sequence(F.lit(1), F.size(all_sizes), F.lit(BLOCK)), lambda first: block(F.slice(all_sizes, first, BLOCK))), joined))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))
