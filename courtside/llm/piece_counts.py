"""Word-piece token counts by a linear longest-match automaton.

Greedy longest-match splitting takes the longest vocabulary piece at the start
of what is left of a word, again and again.  The automaton is a trie of the
vocabulary in which every node knows where to go on when the next byte has no
edge (its failure link) and how many pieces that step finishes.  One pass over
a word's bytes then gives its number of pieces; no piece is ever built and no
byte is read twice.

A word's last byte is a symbol of its own, the complement of the byte: only
pieces that may end a word can take it.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame

from courtside.llm.batches import ASCII_LOWER, keyed_texts, map_texts
from courtside.llm.bpe import BYTE_SYMBOLS, CACHE_ENTRIES

ROOT = 0


class LongestMatchCounter:
    """Counts greedy longest-match pieces over symbol sequences.

    ``pieces`` are tuples of symbols.
    """

    def __init__(self, pieces: set[tuple[int, ...]]):
        self.edges: list[dict[int, int]] = [{}]
        ends = [False]
        for piece in pieces:
            node = ROOT
            for symbol in piece:
                if symbol not in self.edges[node]:
                    self.edges[node][symbol] = len(self.edges)
                    self.edges.append({})
                    ends.append(False)
                node = self.edges[node][symbol]
            ends[node] = bool(piece)
        # A node without a failure link (-1) cannot be split into pieces from its start.
        self.link, self.popped = [-1] * len(ends), [0] * len(ends)
        queue = deque((child, ROOT, symbol) for symbol, child in self.edges[ROOT].items())
        while queue:
            node, parent, symbol = queue.popleft()
            if ends[node]:
                self.link[node], self.popped[node] = ROOT, 1
            else:
                at, popped = self.link[parent], self.popped[parent]
                while at >= 0 and symbol not in self.edges[at]:
                    popped += self.popped[at]
                    at = self.link[at]
                if at >= 0:
                    self.link[node], self.popped[node] = self.edges[at][symbol], popped
            queue.extend((child, node, s) for s, child in self.edges[node].items())

    def count(self, symbols) -> int | None:
        """Number of pieces, or None when greedy splitting gets stuck."""
        node, pieces = ROOT, 0
        for symbol in symbols:
            while symbol not in self.edges[node]:
                pieces += self.popped[node]
                node = self.link[node]
                if node < 0:
                    return None
            node = self.edges[node][symbol]
        while node > ROOT:
            pieces += self.popped[node]
            node = self.link[node]
        return pieces if node == ROOT else None


@lru_cache(maxsize=1)
def load(path: str) -> LongestMatchCounter:
    """Automaton over the byte-level vocabulary file at ``path``."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    suffix = model.get("end_of_word_suffix") or ""
    byte_of = {chr(symbol): byte for byte, symbol in BYTE_SYMBOLS.items()}
    pieces = set()
    for token in model["vocab"]:
        final = token.endswith(suffix)
        bare = [byte_of.get(c, ord(c)) for c in token.removesuffix(suffix)]
        if final and bare:
            pieces.add((*bare[:-1], ~bare[-1]))
        if not final or not suffix:
            pieces.add(tuple(bare))
    return LongestMatchCounter(pieces)


def count_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Words and greedy word pieces of every text: ``doc_id, n_words, n_pieces``.

    Words are the stretches between ASCII white space, with A-Z lowered.  A
    word that the vocabulary cannot spell counts as one unknown piece.  A
    missing or blank text has no words; repeated rows are kept.
    """
    def process(rows: Iterator[tuple]) -> Iterator[tuple]:
        count = load(tokenizer_file).count
        known: dict[bytes, int] = {}
        for doc_id, body in rows:
            words = body.translate(ASCII_LOWER).split()
            total = 0
            for word in words:
                n = known.get(word)
                if n is None:
                    n = count((*word[:-1], ~word[-1])) or 1
                    if len(word) <= 64:
                        if len(known) >= CACHE_ENTRIES:
                            known.clear()
                        known[word] = n
                total += n
            yield doc_id, len(words), total

    texts = keyed_texts(docs, id_col, text_col)
    key_type = texts.schema["doc_id"].dataType.simpleString()
    return map_texts(texts, process, f"doc_id {key_type}, n_words long, n_pieces long")
