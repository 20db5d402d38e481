"""Which tokens of two tokenizers stand for the same bytes.

Both tokenizers cut the same bytes.  Where a token of A and one of B end at the
same byte, the text falls into groups, and the two tokens are linked.  Counting
the links of the whole corpus tells which B token an A token turns into most.

Most groups are one token on each side with the same bytes.  Which B token has
an A token's bytes is known beforehand, so such groups are counted in a vector
as long as A's vocabulary; only the links of other groups are counted as pairs.

Linked tokens end in the same bytes, so the shorter is a suffix of the longer.
The number of different links is therefore at most the number of bytes in both
vocabularies, whatever the size of the corpus: that is what makes it safe to
send the counts of all links to every task.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.config import ship_code
from courtside.llm.batches import keyed_texts, map_texts, write_shared
from courtside.llm.bpe import BYTE_SYMBOLS

CACHE_ENTRIES = 200_000  # words whose alignment a worker keeps, in each of two generations
SHORT = 64               # characters of a word worth keeping
SPACE_SIGN = "▁"    # stands for a space in B's pieces
WORD_START = re.compile(r"(?<=\S) (?=\S)")
# How byte-level BPE splits texts before it merges.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
UNLIKE = (0, 0, 0, b"", b"", "")  # what a text without tokens has


class Aligner:
    """Byte-level BPE file A beside SentencePiece model B."""

    def __init__(self, a_file: str, b_file: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.a, self.b = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
        self.a.encode_special_tokens = True
        self.a.no_padding()
        self.a.no_truncation()
        to_byte = {chr(BYTE_SYMBOLS.get(i, i)): i for i in range(256)}
        self.a_bytes = {i: bytes(map(to_byte.__getitem__, token)) if set(token) <= to_byte.keys() else token.encode()
                        for token, i in self.a.get_vocab().items()}
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.b_bytes = [bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace(SPACE_SIGN, " ").encode()
                        for i, piece in enumerate(pieces)]
        own = {piece: i for i, piece in reversed([*enumerate(self.b_bytes)]) if not self.b.is_control(i)}
        #: For every A token the B token with the same bytes, or -1.
        self.same = [own.get(self.a_bytes.get(i), -1) for i in range(max(self.a_bytes) + 1)]
        self.same_text = [f"{a}|{b}" for a, b in enumerate(self.same)]
        # A space after a word begins a new token in both, unless a piece holds text on both its sides.
        self.cuts_words = len(self.a.pre_tokenizer.pre_tokenize_str("a b")) == 2 and not any(
            SPACE_SIGN in piece.lstrip(SPACE_SIGN) for piece in pieces)
        self._encode_short = self._fast_encoder(a_file)
        self._recent: dict[str, tuple] = {}
        self._older: dict[str, tuple] = {}

    def _fast_encoder(self, a_file: str) -> Callable[[str], list[int]]:
        """A quicker encoder with the same ids; it overflows on long runs of white space, so it gets short words only."""
        import tiktoken
        with open(a_file, encoding="utf-8") as f:
            spec = json.load(f)
        merged = [self.a.token_to_id("".join(m if isinstance(m, list) else m.split(" "))) for m in spec["model"]["merges"]]
        if merged != sorted(merged):  # then ids do not tell the order of the merges
            return lambda text: self.a.encode(text, add_special_tokens=False).ids
        special = {token["id"] for token in spec["added_tokens"]}
        return tiktoken.Encoding("a", pat_str=BYTE_LEVEL_PATTERN, special_tokens={}, mergeable_ranks={
            token: i for i, token in self.a_bytes.items() if i not in special}).encode_ordinary

    def _align_word(self, text: bytes, a: list[int], b: list[int]) -> tuple:
        """``n_a, n_b, n_groups, same, other, groups`` of one word; ``UNLIKE`` if B does not give the text back."""
        a_parts = [*map(self.a_bytes.__getitem__, a)]
        if b"".join(a_parts) != text:
            return UNLIKE
        if [*map(self.same.__getitem__, a)] == b:  # every group is one token on each side
            return len(a), len(b), len(a), array("i", a).tobytes(), b"", ";".join(map(self.same_text.__getitem__, a))
        b_parts = [*map(self.b_bytes.__getitem__, b)]
        if b"".join(b_parts) != text:
            return UNLIKE
        b_ends = {end: j for j, end in enumerate(accumulate(map(len, b_parts)), 1)}
        groups, same, other, i, j = [], [], [], 0, 0
        for i_end, end in enumerate(accumulate(map(len, a_parts)), 1):
            if end in b_ends:
                j_end = b_ends[end]
                last = a[i_end - 1]
                if self.same[last] == b[j_end - 1]:  # the same bytes, so both begin together too
                    same.append(last)
                    groups.append(self.same_text[last])
                else:
                    other.append((last << 32) + b[j_end - 1])
                    groups.append(f"{','.join(map(str, a[i:i_end]))}|{','.join(map(str, b[j:j_end]))}")
                i, j = i_end, j_end
        return len(a), len(b), len(groups), array("i", same).tobytes(), array("q", other).tobytes(), ";".join(groups)

    def _learn(self, words: list[str]) -> dict[str, tuple]:
        """Align words that are not in the table of recent ones, and keep the short ones there."""
        found = {word: self._older[word] for word in words if word in self._older}
        new = [word for word in dict.fromkeys(words) if word not in found]
        for word, b in zip(new, self.b.encode(new, num_threads=1)):
            text = f" {word}"
            a = self._encode_short(text) if len(word) <= SHORT else self.a.encode(text, add_special_tokens=False).ids
            found[word] = self._align_word(text.encode(), a, b)
        if len(self._recent) >= CACHE_ENTRIES:
            self._recent, self._older = {}, self._recent
        self._recent.update((word, entry) for word, entry in found.items() if len(word) <= SHORT)
        return found

    def align(self, text: str) -> tuple:
        """``n_a, n_b, n_groups``, A ids of one-to-one groups, other links, and the groups as text.

        The links are packed integers; a text without tokens has zeros and empty values.
        """
        if not text:
            return UNLIKE
        words = WORD_START.split(text) if self.cuts_words else [text]
        known = self._recent
        new = [word for word in words if word not in known]
        if new:
            known = {**{word: known[word] for word in words if word in known}, **self._learn(new)}
        found = [*map(known.__getitem__, words)]
        if UNLIKE in found:
            return UNLIKE
        n_a, n_b, n_groups, same, other, groups = zip(*found)
        return sum(n_a), sum(n_b), sum(n_groups), b"".join(same), b"".join(other), ";".join(groups)


@lru_cache(maxsize=2)
def load(a_file: str, b_file: str) -> Aligner:
    """The two tokenizers, read once per process."""
    return Aligner(a_file, b_file)


def _unpacked(batch: pa.RecordBatch, name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All links in a batch's binary column, and where each row's begin and the last row's end."""
    values = batch.column(name).to_pylist()
    ends = np.cumsum([0, *map(len, values)]) // np.dtype(kind).itemsize
    return np.frombuffer(b"".join(values), kind), ends


def align_texts(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align every text: ``doc_id, n_a, n_b, n_groups, same, other, groups``.

    One row per input row.  ``groups`` lists each group as ``a1,a2|b1``, with
    semicolons between; the other links are packed integers.  A missing or empty text, and one that B does not give back
    byte for byte, has no tokens: zeros and empty values.
    """
    def process(rows: Iterator[tuple]) -> Iterator[tuple]:
        aligner = load(a_file, b_file)
        for doc_id, body in rows:
            yield doc_id, *aligner.align(body.decode("utf-8", "replace"))

    texts = keyed_texts(docs, id_col, text_col)
    key_type = texts.schema["doc_id"].dataType.simpleString()
    return map_texts(texts, process, f"doc_id {key_type}, n_a long, n_b long, n_groups long, same binary, other binary, groups string")


def count_links(aligned: DataFrame, same: Broadcast) -> DataFrame:
    """How often each A token is linked to each B token in the corpus: ``a, b, n``.

    ``same`` has for every A token the B token with its bytes.  Tasks send one
    number per A token for such links, and one per pair for the others.
    """
    ship_code(aligned.sparkSession)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = same.value
        vector = np.zeros(len(known), np.int64)
        pairs, n_pairs = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            vector += np.bincount(_unpacked(batch, "same", np.int32)[0], minlength=len(known))
            more, n_more = np.unique(_unpacked(batch, "other", np.int64)[0], return_counts=True)
            pairs, place = np.unique(np.concatenate([pairs, more]), return_inverse=True)
            n_pairs = np.bincount(place, np.concatenate([n_pairs, n_more]), len(pairs)).astype(np.int64)
        own = np.flatnonzero(vector)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([own, pairs >> 32]), pa.int32()),
             pa.array(np.concatenate([known[own], pairs & 0xFFFFFFFF]), pa.int32()),
             pa.array(np.concatenate([vector[own], n_pairs]), pa.int64())], ["a", "b", "n"])

    parts = aligned.select("same", "other").mapInArrow(add_up, "a int, b int, n long")
    return parts.groupBy("a", "b").agg(F.sum("n").alias("n"))


def align_corpus(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Align every text and weigh its links by the whole corpus.

    Returns the links with their counts (``a, b, n``), and one row per text:
    ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.
    ``n_best`` counts the links that are their B token's most frequent, ties
    included; ``count_sum`` adds up the counts of the text's links; texts cut
    alike have the same digest of their groups.  Texts without tokens have zeros
    and an empty digest; repeated rows all count.
    """
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    aligned = align_texts(docs, a_file, b_file, id_col, text_col).withColumn("groups_sha256", digest).drop("groups")
    aligned = write_shared(aligned, "aligned-tokens")  # read by both passes over the links
    same = docs.sparkSession.sparkContext.broadcast(np.array(load(a_file, b_file).same))
    links = write_shared(count_links(aligned, same), "token-links")
    found = links.toArrow()  # bounded by the vocabularies
    a, b, n = (found.column(name).to_numpy().astype(np.int64) for name in ("a", "b", "n"))
    order = np.argsort((a << 32) + b)
    keys, b, n = ((a << 32) + b)[order], b[order], n[order]
    most = np.zeros(b.max() + 1 if len(b) else 0, np.int64)
    np.maximum.at(most, b, n)
    table = aligned.sparkSession.sparkContext.broadcast((keys, n, n == most[b]))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, is_best = table.value
        known = same.value
        for batch in batches:
            n_links, n_best, count_sum = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for name, kind in (("same", np.int32), ("other", np.int64)):
                link, ends = _unpacked(batch, name, kind)
                place = np.searchsorted(keys, link if name == "other" else (link.astype(np.int64) << 32) + known[link])
                n_links += np.diff(ends)
                for total, values in ((n_best, is_best), (count_sum, n)):
                    total += np.diff(np.concatenate([[0], np.cumsum(values[place], dtype=np.int64)])[ends])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups")), *map(pa.array, (n_links, n_best, count_sum)),
                 batch.column("groups_sha256")],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    key_type = aligned.schema["doc_id"].dataType.simpleString()
    return links, aligned.mapInArrow(weigh, f"doc_id {key_type}, n_a long, n_b long, n_groups long, n_links long, "
                                            "n_best long, count_sum long, groups_sha256 string")
