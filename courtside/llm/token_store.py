"""Token-id files with keyed access.

A store is a folder of shards.  A shard holds the raw ids of its documents
back to back, in ascending key order, then the keys and an index from key to
place.  The index is a minimal perfect hash: it gives each of the n keys its
own slot 0..n-1, and the slot holds a fingerprint of the key (so that foreign
keys are turned away) with the document's offset and length.  One document is
read with one probe and one seek, whatever the size of the shard.

Shard layout, little-endian: ids (uint16 or uint32), keys (JSON), index
(NumPy archive), then a footer of magic, id width, and the lengths of ids, keys
and index.
"""

from __future__ import annotations

import io
import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.config import ensure_checkpoint_dir
from courtside.llm.batches import keyed_texts, map_texts
from courtside.llm.bpe import load

MAGIC = b"IDSHARD1"
FOOTER = struct.Struct("<8s4Q")
SHARD_IDS = 64 << 20  # a shard is closed once it holds this many ids
TEXT_BYTES_PER_SHARD = 64 << 20

MANIFEST = "shard string, n_docs long, n_ids long"


class KeyIndex:
    """A minimal perfect hash over distinct 64-bit key hashes.

    Level by level, keys that fall alone into a cell of a bit table own it;
    the others move on to the next level.  A key's slot is the number of owned
    cells before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels  # packed bits
        self.before, total = [], 0  # owned cells before each byte
        for bits in levels:
            counts = np.bitwise_count(bits).astype(np.int64)
            self.before.append(total + np.cumsum(counts) - counts)
            total += int(counts.sum())

    @staticmethod
    def _cell(hashes, level: int, cells: int):
        mixed = (hashes ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
        return (mixed ^ (mixed >> np.uint64(31))) % np.uint64(cells)

    @classmethod
    def build(cls, hashes: np.ndarray) -> "KeyIndex":
        levels = []
        while len(hashes):
            cells = -(-len(hashes) * 2 // 8) * 8
            cell = cls._cell(hashes, len(levels), cells).astype(np.int64)
            alone = np.bincount(cell, minlength=cells) == 1
            levels.append(np.packbits(alone, bitorder="little"))
            hashes = hashes[~alone[cell]]
        return cls(levels)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Slot of each hash; -1 where no level holds it."""
        out = np.full(len(hashes), -1, np.int64)
        left = np.arange(len(hashes))
        for level, bits in enumerate(self.levels):
            cell = self._cell(hashes[left], level, len(bits) * 8).astype(np.int64)
            byte, bit = cell >> 3, cell & 7
            own = (bits[byte] >> bit.astype(np.uint8)) & 1 == 1
            below = np.bitwise_count(bits[byte] & ((1 << bit) - 1).astype(np.uint8))
            out[left[own]] = (self.before[level][byte] + below)[own]
            left = left[~own]
        return out


def _key_hashes(keys: list, copies: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Placing hash and stored fingerprint of each key; repeated keys differ by copy."""
    both = [xxhash.xxh3_128_digest(f"{copy}:{key}") for key, copy in zip(keys, copies)]
    pairs = np.frombuffer(b"".join(both), "<u8").reshape(-1, 2)
    return pairs[:, 0].copy(), (pairs[:, 1] & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path else path.replace("file:", "file://", 1)
                                  if path.startswith("file:") else f"file://{path}")


class ShardWriter:
    """Appends documents' ids to one shard file and closes it with its index."""

    def __init__(self, folder: str, width: int):
        # A retried task writes a file of its own; the manifest names the one that counts.
        self.path = f"{folder}/shard-{uuid.uuid4().hex}.ids"
        self.width = width
        store, path = _store(self.path)
        self.file = store.open_output_stream(path)
        self.keys, self.copies, self.lengths = [], [], []
        self.n_ids = 0

    def add(self, key, ids: bytes) -> None:
        repeated = self.keys and self.keys[-1] == key
        self.copies.append(self.copies[-1] + 1 if repeated else 0)
        self.keys.append(key)
        self.lengths.append(len(ids) // self.width)
        self.n_ids += self.lengths[-1]
        self.file.write(ids)

    def close(self) -> tuple[str, int, int]:
        hashes, marks = _key_hashes(self.keys, self.copies)
        index = KeyIndex.build(hashes)
        slots = index.slots(hashes)
        lengths = np.array(self.lengths, np.int64)
        fingerprints = np.empty(len(marks), np.uint32)
        places = np.empty((len(marks), 2), np.int64)
        fingerprints[slots] = marks
        places[slots] = np.stack([np.cumsum(lengths) - lengths, lengths], axis=1)
        packed = io.BytesIO()
        np.savez(packed, fingerprints=fingerprints, places=places,
                 **{f"level{i}": bits for i, bits in enumerate(index.levels)})
        keys = json.dumps([self.keys, self.copies]).encode()
        for part in (keys, packed.getvalue(),
                     FOOTER.pack(MAGIC, self.width, self.n_ids * self.width, len(keys), packed.tell())):
            self.file.write(part)
        self.file.close()
        return self.path, len(self.keys), self.n_ids


class ShardReader:
    """Keyed and ordered access to one shard file."""

    def __init__(self, path: str):
        store, inner = _store(path)
        self.file = store.open_input_file(inner)
        self.file.seek(self.file.size() - FOOTER.size)
        magic, self.width, ids, keys, index = FOOTER.unpack(self.file.read(FOOTER.size))
        if magic != MAGIC:
            raise ValueError(f"not a token-id shard: {path}")
        self.file.seek(ids)
        self.keys, self.copies = json.loads(self.file.read(keys))
        packed = np.load(io.BytesIO(self.file.read(index)))
        self.fingerprints, self.places = packed["fingerprints"], packed["places"]
        self.index = KeyIndex([packed[f"level{i}"] for i in range(len(packed.files) - 2)])

    def find(self, keys: list, copies: list[int] | None = None) -> list[tuple[int, int] | None]:
        """Offset and length in ids of each key's document, None for foreign keys."""
        if not keys:
            return []
        hashes, marks = _key_hashes(keys, copies or [0] * len(keys))
        slots = self.index.slots(hashes)
        known = (slots >= 0) & (self.fingerprints[slots] == marks) if len(self.fingerprints) else slots >= 0
        return [tuple(self.places[s].tolist()) if ok else None for s, ok in zip(slots, known)]

    def read(self, offset: int, length: int) -> np.ndarray:
        self.file.seek(offset * self.width)
        return np.frombuffer(self.file.read(length * self.width), f"<u{self.width}").astype("<u4")

    def get(self, key, copy: int = 0) -> np.ndarray | None:
        """Ids of one document, or None when the shard does not hold the key."""
        place = self.find([key], [copy])[0]
        return None if place is None else self.read(*place)


def write_store(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int | None = None,
                shards: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and write the ids into ``folder``, ascending by key.

    Returns the manifest, one row per shard in key order: ``shard_no, shard,
    n_docs, n_ids, start`` with ``start`` the number of ids in all shards
    before it.  ``end_id`` is appended to each document.  Missing texts hold
    only the end id; a missing key sorts first; repeated keys are all kept and
    told apart by a copy number.  An empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    texts = keyed_texts(docs, id_col, text_col)

    def process(rows: Iterator[tuple]) -> Iterator[tuple]:
        bpe = load(tokenizer_file)
        width = 2 if max(max(bpe.tokens), end_id or 0) < 1 << 16 else 4
        end = b"" if end_id is None else end_id.to_bytes(width, "little")
        writer = None
        for doc_id, body, *_ in rows:
            writer = writer or ShardWriter(folder, width)
            writer.add(doc_id, bpe.encode_packed(body, width) + end)
            if writer.n_ids >= SHARD_IDS:
                yield writer.close()
                writer = None
        if writer:
            yield writer.close()

    # The row's place in the input splits a key that holds many rows.
    ordered = texts.withColumn("place", F.monotonically_increasing_id())
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(shards, "doc_id", "place").sortWithinPartitions("doc_id", "place")
    written = map_texts(ordered, process, MANIFEST).withColumn("order", F.monotonically_increasing_id())
    written.write.parquet(f"{folder}/written")
    # One row per shard: small whatever the corpus.
    rows, start = [], 0
    for row in spark.read.parquet(f"{folder}/written").orderBy("order").toLocalIterator():
        rows.append((len(rows), row.shard, row.n_docs, row.n_ids, start))
        start += row.n_ids
    return spark.createDataFrame(rows, "shard_no long, shard string, n_docs long, n_ids long, start long")


def read_store(manifest: DataFrame, key_type: str = "bigint") -> DataFrame:
    """Every document of a store, looked up by key: ``doc_id, start, ids_crc32, n_tokens``.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    checksum of the ids as little-endian 32-bit integers.
    """
    def process(rows: Iterator[tuple]) -> Iterator[tuple]:
        for path, start in rows:
            shard = ShardReader(path)
            for key, place in zip(shard.keys, shard.find(shard.keys, shard.copies)):
                ids = shard.read(*place)
                yield key, start + place[0], len(ids), zlib.crc32(ids.tobytes())

    shards = manifest.select("shard", "start").repartition(max(1, manifest.count()), "shard")
    return map_texts(shards, process, f"doc_id {key_type}, start long, n_tokens long, ids_crc32 long")


def new_folder(spark: SparkSession) -> str:
    """A fresh store folder in the cluster's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/token-store-{uuid.uuid4().hex[:12]}"
