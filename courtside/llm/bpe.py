"""Byte-pair encoding by forced boundaries, and decoding.

A merge can only join two symbols whose touching bytes stand side by side
inside some vocabulary token.  Every other byte pair is therefore a certain
cut: the fragments between cuts are encoded on their own and the ids
concatenated, with exactly the ids that encoding the whole text gives.
Words repeat endlessly, so the ids of each are kept and looked up.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from courtside.llm.batches import keyed_texts, map_texts

# Entries of the per-process table of word ids.  A full table is kept as the
# older one, from which words in use come back, and a new one is begun.
CACHE_ENTRIES = 250_000
PACKED_ENTRIES = 1_000_000  # the same for words kept as packed integers, which take less room

# The characters that stand for bytes in byte-level vocabularies: printable
# Latin-1 characters stand for themselves, the other bytes follow from U+0100.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_SYMBOLS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PackedWords(dict):
    """Token ids of words as little-endian integers, worked out when first asked for."""

    def __init__(self, bpe: "BoundaryBpe", width: int):
        super().__init__()
        self.bpe, self.kind, self.older = bpe, {2: "H", 4: "I"}[width], {}

    def __missing__(self, word: bytes) -> bytes:
        packed = self.older.get(word)
        if packed is None:
            bare = word.rstrip(b".,;:!?")
            if word.isalpha():  # ASCII letters are one piece, and stand for themselves
                piece = word.lower().decode()
                whole = self.bpe.joined.issuperset(zip(piece, piece[1:]))
                packed = self.pack([token.id for token in self.bpe.merge_last.tokenize(piece)] if whole else self.bpe._encode_piece(piece))
            elif bare and len(bare) < len(word) and bare.decode("utf-8", "replace").isalpha():
                # Punctuation after a word is a piece of its own.
                packed = self[bare] + self[word[len(bare):]]
            else:
                packed = self.pack(self.bpe._encode_chunk(word.decode("utf-8", "replace")))
        if len(word) <= 64:
            if len(self) >= PACKED_ENTRIES:
                self.older = dict(self)
                self.clear()
            self[word] = packed
        return packed

    def pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.kind}", *ids)


class BoundaryBpe:
    """A byte-level BPE vocabulary file, encoded fragment by fragment."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.models import BPE
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.library = Tokenizer.from_file(path)
        self.library.no_padding()
        self.library.no_truncation()
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        # A fragment that ends its piece takes the end-of-word symbol, an inner one does not.
        self.merge_last = self.library.model
        self.merge_inner = BPE(vocab=self.vocab, merges=merges) if self.suffix else self.library.model
        self.joined = {pair for token in map(self._bare, self.vocab) for pair in zip(token, token[1:])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in {**self.vocab, **self.special}.items()}
        self._special_re = re.compile("(" + "|".join(
            re.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None
        # White space may be cut away beforehand only where the vocabulary never sees it.
        self.drops_space = not any("Ġ" in piece for piece, _ in self._pieces("a b"))
        self._recent: dict[bytes, tuple[int, ...]] = {}
        self._older: dict[bytes, tuple[int, ...]] = {}
        self._packed: dict[int, PackedWords] = {}

    def _bare(self, token: str) -> str:
        return token[:-len(self.suffix)] if self.suffix and token.endswith(self.suffix) else token

    def _pieces(self, text: str):
        if self.library.normalizer is not None:
            text = self.library.normalizer.normalize_str(text)
        return self.library.pre_tokenizer.pre_tokenize_str(text)

    def fragments(self, piece: str) -> list[str]:
        """Cut one pre-tokenised piece wherever its byte pair occurs in no token."""
        if self.joined.issuperset(zip(piece, piece[1:])):
            return [piece]
        cuts = [i for i, pair in enumerate(zip(piece, piece[1:]), 1) if pair not in self.joined]
        return [piece[a:b] for a, b in zip([0, *cuts], [*cuts, None])]

    def _encode_piece(self, piece: str) -> list[int]:
        *inner, last = self.fragments(piece)
        ids = [token.id for fragment in inner for token in self.merge_inner.tokenize(fragment)]
        return ids + [token.id for token in self.merge_last.tokenize(last)]

    def _encode_chunk(self, chunk: str) -> list[int]:
        if self.drops_space and chunk.isalpha() and max(chunk) <= "ÿ":
            # The library's rules leave a Western word in one piece.
            return self._encode_piece(chunk.lower().encode().decode("latin-1").translate(BYTE_SYMBOLS))
        ids: list[int] = []
        for part in self._special_re.split(chunk) if self._special_re else [chunk]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for piece, _ in self._pieces(part):
                    ids += self._encode_piece(piece)
        return ids

    def _encode_cached(self, chunk: bytes) -> tuple[int, ...]:
        word = chunk.rstrip(b".,;:!?")
        if word and len(word) < len(chunk) and word.decode("utf-8", "replace").isalpha():
            # Punctuation after a word is a piece of its own.
            return self._encode_cached(word) + self._encode_cached(chunk[len(word):])
        found = self._recent.get(chunk)
        if found is None:
            found = self._older.get(chunk) or tuple(self._encode_chunk(chunk.decode("utf-8", "replace")))
            if len(chunk) <= 64:
                if len(self._recent) >= CACHE_ENTRIES:
                    self._recent, self._older = {}, self._recent
                self._recent[chunk] = found
        return found

    def encode(self, body: bytes) -> list[int]:
        """Token ids of one UTF-8 text."""
        if not self.drops_space:
            return self._encode_chunk(body.decode("utf-8", "replace"))
        ids: list[int] = []
        known = self._recent
        for chunk in body.split():
            ids += known.get(chunk) or self._encode_cached(chunk)
        return ids

    def encode_packed(self, body: bytes, width: int) -> bytes:
        """The ids of ``encode`` as little-endian integers of ``width`` bytes."""
        known = self._packed.setdefault(width, PackedWords(self, width))
        if not self.drops_space:
            return known.pack(self.encode(body))
        return b"".join(map(known.__getitem__, body.split()))

    def decode(self, ids: list[int]) -> str:
        """Text of token ids, special tokens included."""
        if self.library.decoder is None:  # the library then joins the token strings
            return " ".join(map(self.tokens.__getitem__, ids))
        return self.library.decode(ids, skip_special_tokens=False)


@lru_cache(maxsize=2)
def load(path: str) -> BoundaryBpe:
    """The tokenizer at ``path``, built once per process."""
    return BoundaryBpe(path)


def encode_decode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Encode every text and decode the ids again: ``doc_id, ids, decoded``.

    One row per input row.  A missing or blank text has no ids and decodes to
    an empty text; repeated rows and missing keys are kept as they are.
    """
    def process(rows: Iterator[tuple]) -> Iterator[tuple]:
        bpe = load(tokenizer_file)
        for doc_id, body in rows:
            ids = bpe.encode(body)
            yield doc_id, np.array(ids, np.int32), bpe.decode(ids)

    texts = keyed_texts(docs, id_col, text_col)
    key_type = texts.schema["doc_id"].dataType.simpleString()
    return map_texts(texts, process, f"doc_id {key_type}, ids array<int>, decoded string")
