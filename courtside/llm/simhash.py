"""Near-duplicate documents by 64-bit SimHash and ball hashing.

A document's fingerprint has a bit set where over half of its word-shingle
hashes have it.  Two fingerprints within distance r meet in the middle: some
value lies within r/2 of both.  So every fingerprint is sent to all values
within half the radius, and only fingerprints that arrive at the same value
are compared.

Over 64 bits and radius 4 that would be 2,081 values a fingerprint.  Four
differing bits leave at most two in one of the fingerprint's halves, so the
ball is drawn in each 32-bit half instead: 33 values of radius 1 a half, 66 in
all, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.config import checkpointed
from courtside.llm.batches import ASCII_LOWER, keyed_texts, map_texts
from courtside.llm.components import connected_components

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16  # bounds the bit matrix of a very long text


def fingerprint(body: bytes, shingle_words: int) -> int:
    """SimHash of one text; a text without words has fingerprint zero."""
    words = body.translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda a, b: a + b + 1))
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts, ends[shingle_words - 1:] or ends[-1:])], "<u8")
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[i:i + SHINGLES_AT_ONCE]
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, print`` with the fingerprint's 64 bits as a signed long."""
    def process(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, body in rows:
            value = fingerprint(body, shingle_words)
            yield doc_id, value - (1 << 64) if value >> 63 else value

    texts = keyed_texts(docs, id_col, text_col)
    key_type = texts.schema["doc_id"].dataType.simpleString()
    return map_texts(texts, process, f"doc_id {key_type}, print long")


def _half_ball(half, radius: int):
    """All 32-bit values within ``radius`` of ``half``, as an array column."""
    flips = {0}
    for _ in range(radius):
        flips |= {f ^ (1 << bit) for f in flips for bit in range(32)}
    return F.transform(F.array(*(F.lit(f) for f in sorted(flips))), lambda f: half.bitwiseXOR(f))


def _spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, int]]:
    """Links that connect whatever is within ``max_bits``, one per fingerprint at most.

    Each fingerprint reached takes its unreached neighbours with it, so a tight
    group of any size costs a few passes and no pair is listed twice.
    """
    left = prints
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                yield left[near], at
                reached.extend(left[near])
                left = left[~near]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``print`` values within ``max_bits``."""
    low = F.col("print").bitwiseAND(0xFFFFFFFF)
    high = F.shiftrightunsigned("print", 32)
    radius = -(-(max_bits // 2) // 2)
    # Key: which half, and a value near it.
    sent = prints.select("print", F.explode(F.concat(
        _half_ball(low, radius), F.transform(_half_ball(high, radius), lambda v: v + (1 << 32)))).alias("variant"))

    # Most values are reached by one fingerprint only; those never leave the JVM.
    together = Window.partitionBy("variant")
    crowded = (sent.withColumn("n", F.count("*").over(together)).where("n > 1").select("variant", "print"))

    def link(rows: Iterator[tuple]) -> Iterator[tuple]:
        # The window leaves equal variants side by side.
        for _, group in groupby(rows, key=itemgetter(0)):
            values = np.array([value for _, value in group], np.int64).view(np.uint64)
            for near, at in _spanning_links(values, max_bits):
                for value in near.view(np.int64).tolist():
                    yield value, int(at.view(np.int64))

    return map_texts(crowded, link, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_bits: int,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and group of every document: ``doc_id, fingerprint, component_id``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest key reachable over links.  Texts without
    words share fingerprint zero and link like any other.  Equal fingerprints
    are one node, so thousands of exact copies cost no more than one text.
    Repeated rows stay; a row without a key keeps its group's smallest key.
    """
    found = checkpointed(fingerprints(docs, shingle_words, id_col, text_col))
    nodes = checkpointed(found.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(near_links(nodes.select("print"), max_bits)).withColumnRenamed("node", "print")
    placed = nodes.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "component").select("print", "component_id")
    return found.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
