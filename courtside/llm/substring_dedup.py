"""Removal of passages that repeat across documents.

The suffixes of all texts form a suffix tree over words, and a passage of n
words repeats exactly where an inner node lies n words deep.  The tree is built
in parts: suffixes are dealt out by their first words, so that every subtree
falls into one group, and a group only follows its suffixes down to that depth.
A suffix travels as the hash of its first n words together with the text it
starts in, and each task sends a passage once however often it read it.

Each group keeps the nodes that more than one text reaches, with the smallest
key among them.  A second pass over the texts looks its windows up in these
nodes and drops the words covered by a passage that an earlier text has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.batches import keyed_texts, map_texts
from courtside.llm.token_batches import (TokenBatch, by_piece, load_piece, locate_pieces, mix, token_batches,
                                         write_pieces)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
NO_KEY = np.iinfo(np.int64).max  # rows without a key come last


def _powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _suffixes(batch: TokenBatch, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the first ``window`` words of every suffix that has as many, its place and its text."""
    n = len(batch.tokens)
    powers, inverse = (_powers(base, n) for base in (_BASE, _INVERSE))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(batch.terms[batch.tokens] * inverse, dtype=np.uint64, out=sums[1:])
    long_enough = np.maximum(batch.lengths - window + 1, 0)
    text = np.repeat(np.arange(len(batch.lengths)), long_enough)
    place = np.arange(len(text)) + np.repeat(batch.starts - (np.cumsum(long_enough) - long_enough), long_enough)
    return mix((sums[place + window] - sums[place]) * powers[place]), place, text


def _keys(batch: TokenBatch) -> np.ndarray:
    return np.array([NO_KEY if key is None else key for key in batch.keys], np.int64)


def repeated_nodes(texts: DataFrame, window: int) -> DataFrame:
    """Nodes ``window`` words deep that several texts reach, with the smallest key; one row per group."""
    pieces = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in token_batches(rows):
            hashes, _, text = _suffixes(batch, window)
            # A passage leaves the batch once, with its smallest key and whether other texts have it.
            rank = np.argsort(np.argsort(_keys(batch), kind="stable"), kind="stable")
            ranked = np.sort(_keys(batch))
            order = np.lexsort((rank[text], hashes))
            hashes, rank = hashes[order], rank[text][order]
            first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
            if not len(first):
                continue
            hashes, least, most = hashes[first], rank[first], np.maximum.reduceat(rank, first)
            for piece, where in by_piece(hashes, pieces):
                yield (piece, hashes[where].tobytes(), least[where].astype(np.uint32).tobytes(),
                       np.packbits(most[where] > least[where]).tobytes(), ranked.tobytes())

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        hashes = np.concatenate([np.frombuffer(h, np.uint64) for h in group.hashes])
        keys = np.concatenate([np.frombuffer(k, np.int64)[np.frombuffer(r, np.uint32)]
                               for k, r in zip(group["keys"], group.ranks)])
        several = np.concatenate([np.unpackbits(np.frombuffer(s, np.uint8), count=len(h) // 8).astype(bool)
                                  for s, h in zip(group.several, group.hashes)])
        order = np.argsort(hashes, kind="stable")
        hashes, keys, several = hashes[order], keys[order], several[order]
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        repeated = (np.diff(np.append(first, len(hashes))) > 1) | np.logical_or.reduceat(several, first)
        return pd.DataFrame([(int(group.piece.iloc[0]), hashes[first][repeated].tobytes(),
                              np.minimum.reduceat(keys, first)[repeated].tobytes(), pieces)],
                            columns=["piece", "nodes", "first_keys", "pieces"])

    dealt = map_texts(texts, deal, "piece long, hashes binary, ranks binary, several binary, keys binary")
    return write_pieces(dealt.groupBy("piece").applyInPandas(
        merge, "piece long, nodes binary, first_keys binary, pieces long"), "repeated-passages")


def drop_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Remove words that lie in a ``window``-word passage which a text with a smaller key has too.

    Returns ``doc_id, n_words, n_removed, kept``, the words left joined by one
    space.  Keys are whole numbers; texts without a key count as last and texts
    with equal keys do not remove each other's words.  Passages are judged on
    the texts as they came in.  Texts shorter than the window stay whole.
    """
    texts = keyed_texts(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    nodes = repeated_nodes(texts, window)
    where = locate_pieces(nodes)
    pieces = nodes.agg(F.max("pieces")).first()[0]

    def trim(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in token_batches(rows):
            hashes, place, text = _suffixes(batch, window)
            keys = _keys(batch)[text]
            earlier = np.zeros(len(hashes), bool)
            mine = dict(by_piece(hashes, pieces)) if pieces else {}
            for file, row, piece in where:
                if piece not in mine:
                    continue
                known, first_keys = load_piece(file, row, ("nodes", "first_keys"))
                known, first_keys = np.frombuffer(known, np.uint64), np.frombuffer(first_keys, np.int64)
                if len(known):
                    asked = mine[piece]
                    at = np.minimum(np.searchsorted(known, hashes[asked]), len(known) - 1)
                    earlier[asked] = (known[at] == hashes[asked]) & (first_keys[at] < keys[asked])
            edge = np.zeros(len(batch.tokens) + 1, np.int64)
            edge[place[earlier]] += 1
            edge[place[earlier] + window] -= 1
            dropped = np.cumsum(edge)[:-1] > 0
            for key, body, start, n in zip(batch.keys, batch.bodies, batch.starts.tolist(), batch.lengths.tolist()):
                words = body.split()
                gone = dropped[start:start + n]
                if gone.any():
                    words = [word for word, drop in zip(words, gone.tolist()) if not drop]
                yield key, n, int(gone.sum()), b" ".join(words).decode("utf-8", "replace")

    return map_texts(texts, trim, "doc_id long, n_words long, n_removed long, kept string")
