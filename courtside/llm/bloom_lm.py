"""N-gram language model in a log-frequency Bloom filter.

The filter holds no n-grams and no numbers.  A count is rounded down to a
power of two, 2^q, and the n-gram is entered q + 1 times, each time marked
with a level from 0 to q.  To read a count back, the filter is asked for level
0, 1, 2 and so on until it says no.  Probabilities are interpolated from these
counts.

The filter and the exact word counts are cut into pieces by hash.  Workers
read the pieces one after the other from the shared folder, so neither the
driver nor a worker ever has to hold a model that grew with the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.batches import ASCII_LOWER, keyed_texts, map_texts
from courtside.llm.token_batches import (TokenBatch, by_piece, load_piece, locate_pieces, mix, token_batches,
                                         write_pieces)

BITS_PER_ENTRY = 10
PROBES = 4               # with 10 bits an entry, 1.2 % of absent entries are taken for present
END = b""                # the token after a text's last word; no word is empty

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class LogFrequencyFilter:
    """Bloom filter from 64-bit n-gram hashes to counts rounded down to powers of two."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @staticmethod
    def _places(grams: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
        first = mix(mix(grams) + np.uint64((level + 1) * int(_MULTIPLIER) % 2**64))
        step = mix(first) | np.uint64(1)
        for i in range(PROBES):
            yield ((first + np.uint64(i) * step) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, grams: np.ndarray, counts: np.ndarray) -> "LogFrequencyFilter":
        levels = np.log2(counts).astype(np.int64) + 1
        marked = np.zeros(-(-max(64, int(levels.sum()) * BITS_PER_ENTRY) // 8) * 8, bool)
        for level in range(int(levels.max(initial=0))):
            for places in cls._places(grams[levels > level], level, len(marked)):
                marked[places] = True
        return cls(np.packbits(marked, bitorder="little"))

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """The power of two stored for each n-gram, 0 for unknown ones."""
        out, asked, level = np.zeros(len(grams)), np.arange(len(grams)), 0
        while len(asked):
            held = np.ones(len(asked), bool)
            for places in self._places(grams[asked], level, len(self.bits) * 8):
                held &= (self.bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1
            asked = asked[held]
            out[asked] = 2.0 ** level
            level += 1
        return out


def _bigrams(batch: TokenBatch) -> np.ndarray:
    """Hash of each token with the one before it; a text's first token follows an end."""
    hashes = batch.terms[batch.tokens]
    before = np.roll(hashes, 1)
    before[batch.starts] = np.uint64(xxhash.xxh3_64_intdigest(END))
    return mix(before * _MULTIPLIER + hashes)


def train(docs: DataFrame, training: Column, pieces: int | None = None, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Count words and word pairs of the texts where ``training`` holds; one row per piece.

    ``terms, counts`` are exact word counts, ``filter`` holds all n-gram
    counts, ``n_terms, n_tokens`` are the piece's totals.  Texts are counted
    in batches first, so a common word is sent once a batch.  The result is
    written to the shared folder.  Without training texts it has no rows.
    """
    spark = docs.sparkSession
    pieces = pieces or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = keyed_texts(docs.where(F.coalesce(training, F.lit(False))), id_col, text_col)

    def count_batches(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in token_batches(rows, END, ASCII_LOWER):
            counts = np.bincount(batch.tokens, minlength=len(batch.terms))
            pairs, pair_counts = np.unique(_bigrams(batch), return_counts=True)
            shares = defaultdict(lambda: [b"", b"", b"", b""])
            for at, grams, n in ((0, batch.terms, counts), (2, pairs, pair_counts)):
                for piece, where in by_piece(grams, pieces):
                    shares[piece][at:at + 2] = grams[where].tobytes(), n[where].astype(np.uint32).tobytes()
            for piece, share in shares.items():
                yield piece, *share

    def build(group: pd.DataFrame) -> pd.DataFrame:
        totals = []
        for grams, n in (("terms", "counts"), ("pairs", "pair_counts")):
            values, inverse = np.unique(np.frombuffer(b"".join(group[grams]), np.uint64), return_inverse=True)
            totals.append((values, np.bincount(inverse, np.frombuffer(b"".join(group[n]), np.uint32), len(values))))
        (terms, counts), (pairs, pair_counts) = totals
        held = LogFrequencyFilter.build(np.concatenate([terms, pairs]), np.concatenate([counts, pair_counts]))
        return pd.DataFrame([(int(group.piece.iloc[0]), terms.tobytes(), counts.astype(np.int64).tobytes(),
                              held.bits.tobytes(), len(terms), int(counts.sum()), pieces)],
                            columns=["piece", "terms", "counts", "filter", "n_terms", "n_tokens", "pieces"])

    shares = map_texts(texts, count_batches, "piece long, terms binary, counts binary, pairs binary, pair_counts binary")
    return write_pieces(shares.groupBy("piece").applyInPandas(
        build, "piece long, terms binary, counts binary, filter binary, n_terms long, n_tokens long, pieces long"),
        "ngram-model")


def score(docs: DataFrame, model: DataFrame, history_weight: float = 0.2, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under the model.

    Returns ``doc_id, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens, base_score`` (add-one word probabilities from exact
    counts) and ``score``.  ``score`` gives a token ``history_weight`` times its
    share among the followers of the token before it, plus the rest times its
    add-one word probability, both from counts read back from the filter.  An
    empty text has one token, its end.  Every input row has one output row.
    """
    totals = model.agg(F.sum("n_terms"), F.sum("n_tokens"), F.max("pieces")).first()
    n_terms, n_tokens, pieces = (v or 0 for v in totals)
    where = locate_pieces(model)
    divisor = n_tokens + n_terms + 1

    def score_batches(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in token_batches(rows, END, ASCII_LOWER):
            pairs = _bigrams(batch)
            exact, rounded, followed = np.zeros(len(batch.terms)), np.zeros(len(batch.terms)), np.zeros(len(pairs))
            of_terms, of_pairs = (dict(by_piece(grams, pieces)) if pieces else {} for grams in (batch.terms, pairs))
            for file, row, piece in where:
                terms, counts, bits = load_piece(file, row, ("terms", "counts", "filter"))
                terms, counts = np.frombuffer(terms, np.uint64), np.frombuffer(counts, np.int64)
                held = LogFrequencyFilter(np.frombuffer(bits, np.uint8))
                if piece in of_terms:
                    mine = of_terms[piece]
                    asked = batch.terms[mine]
                    if len(terms):
                        at = np.minimum(np.searchsorted(terms, asked), len(terms) - 1)
                        exact[mine] = np.where(terms[at] == asked, counts[at], 0)
                    rounded[mine] = held.counts(asked)
                if piece in of_pairs:
                    followed[of_pairs[piece]] = held.counts(pairs[of_pairs[piece]])
            starts = batch.starts
            base = np.log10((exact + 1) / divisor)[batch.tokens]
            word = rounded[batch.tokens]
            history = np.roll(word, 1)
            history[starts] = rounded[batch.number[END]]
            share = np.minimum(1, followed / np.maximum(history, 1))
            smooth = np.log10(history_weight * share + (1 - history_weight) * (word + 1) / divisor)
            columns = (batch.lengths, np.add.reduceat((exact > 0).astype(np.int64)[batch.tokens], starts),
                       np.add.reduceat(base, starts), np.add.reduceat(smooth, starts))
            for doc_id, n, known, plain, value in zip(batch.keys, *(c.tolist() for c in columns)):
                yield doc_id, n, known, n_tokens, plain, value

    texts = keyed_texts(docs, id_col, text_col)
    key_type = texts.schema["doc_id"].dataType.simpleString()
    return map_texts(texts, score_batches, f"doc_id {key_type}, n_tokens long, n_known long, "
                                           "train_tokens long, base_score double, score double")
