"""Benchmark decontamination over a distributed positional inverted index.

``build_index`` stores, for every term of the training documents, the places
where it stands.  The documents are cut into shards of a bounded number of
words, and a shard's index is complete in itself, so a very common term is
spread over all shards and no list grows with the corpus.

``find_phrases`` looks test phrases up.  For each phrase it starts from the
places of its rarest term, shifts them to where the phrase would begin, and
intersects them with the shifted lists of the next rarest terms until none or
whole phrases are left.  With some slack a term may stand a few words away
from its place, which gives proximity matches.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from courtside.config import checkpointed, ensure_checkpoint_dir, ship_code
from courtside.llm.batches import keyed_texts

SHARD_WORDS = 1 << 20    # a shard is closed once it holds this many words
PHRASES_AT_ONCE = 100_000  # test phrases sent to the workers together
GAP = 64                 # empty places between documents; slack must stay below half of it

# Words are runs of a-z, 0-9 and all non-ASCII characters, with A-Z lowered.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))


def words_of(body: bytes) -> list[bytes]:
    return body.translate(WORD_BYTES).split()


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the index of all documents to the shared folder and return it.

    Rows with a ``term`` hold its ``places`` in the shard as 32-bit steps from
    one to the next; rows without one describe a document: ``doc_no, doc_id,
    start, n`` (its number of words).
    """
    spark = docs.sparkSession
    ship_code(spark)
    texts = keyed_texts(docs, id_col, text_col)
    key = texts.schema["doc_id"].dataType
    schema = pa.schema([("shard", pa.string()), ("term", pa.string()), ("places", pa.binary()), ("n", pa.int64()),
                        ("doc_no", pa.int64()), ("doc_id", to_arrow_type(key)), ("start", pa.int64())])

    def shard_rows(shard: str, ids: list, lengths: list, terms: list, numbers: np.ndarray) -> Iterator[pa.RecordBatch]:
        lengths = np.array(lengths, np.int64)
        starts = np.cumsum(lengths + GAP) - lengths
        places = np.arange(len(numbers)) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        order = np.argsort(numbers, kind="stable")
        counts = np.bincount(numbers, minlength=len(terms))
        ends = np.cumsum(counts)
        steps = np.diff(places[order], prepend=0)
        first = (ends - counts)[counts > 0]
        steps[first] = places[order][first]
        offsets = np.concatenate([[0], ends]).astype(np.int32) * 4
        postings = pa.BinaryArray.from_buffers(pa.binary(), len(terms), [
            None, pa.py_buffer(offsets), pa.py_buffer(steps.astype("<i4"))])
        none = lambda name, n: pa.nulls(n, schema.field(name).type)
        n, m = len(terms), len(ids)
        yield pa.RecordBatch.from_arrays([
            pa.array([shard] * n), pa.array([t.decode("utf-8", "replace") for t in terms]), postings,
            pa.array(counts), none("doc_no", n), none("doc_id", n), none("start", n)], schema=schema)
        yield pa.RecordBatch.from_arrays([
            pa.array([shard] * m), none("term", m), none("places", m), pa.array(lengths),
            pa.array(range(m), pa.int64()), pa.array(ids, schema.field("doc_id").type), pa.array(starts)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard_no = TaskContext.get().partitionId(), count()
        number, ids, lengths, found, size = defaultdict(count().__next__), [], [], [], 0
        for batch in batches:
            for doc_id, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(body.as_py())
                found.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
                ids.append(doc_id)
                lengths.append(len(words))
                size += len(words)
                if size >= SHARD_WORDS:
                    yield from shard_rows(f"{part}-{next(shard_no)}", ids, lengths, list(number), np.concatenate(found))
                    number, ids, lengths, found, size = defaultdict(count().__next__), [], [], [], 0
        if ids:
            yield from shard_rows(f"{part}-{next(shard_no)}", ids, lengths, list(number), np.concatenate(found))

    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/positional-index-{uuid.uuid4().hex[:12]}"
    (texts.mapInArrow(run, f"shard string, term string, places binary, n long, doc_no long, "
                           f"doc_id {key.simpleString()}, start long")
     .write.option("compression", "zstd").parquet(path))
    return spark.read.parquet(path)


def _phrase_blocks(items: DataFrame, window: int, id_col: str, text_col: str) -> Iterator[dict[tuple, set[str]]]:
    """Distinct windows of all items with the ids that hold them, a bounded number at a time."""
    block: dict[tuple, set[str]] = {}
    for item_id, text in items.select(F.col(id_col).cast("string"), F.col(text_col).cast("string")).toLocalIterator():
        words = words_of((text or "").encode())
        for i in range(max(len(words) - window + 1, min(1, len(words)))):
            block.setdefault(tuple(words[i:i + window]), set()).add(item_id)
            if len(block) >= PHRASES_AT_ONCE:
                yield block
                block = {}
    if block:
        yield block


class PhraseSearch:
    """Finds phrases, given as rows of term numbers, in one shard of the index."""

    def __init__(self, phrases: list[tuple[int, ...]], rarity: np.ndarray, slack: int):
        self.slack = slack
        self.by_length = []
        for length in sorted({len(p) for p in phrases}):
            which = np.array([i for i, p in enumerate(phrases) if len(p) == length])
            terms = np.array([phrases[i] for i in which], np.int64)
            self.by_length.append((which, terms, np.argsort(rarity[terms], axis=1, kind="stable")))

    def matches(self, postings: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, int, np.ndarray]]:
        """Phrase numbers, first places, length, and whether each match is exact."""
        if not postings:
            return
        numbers = np.array(sorted(postings), np.int64)
        counts = np.array([len(postings[t]) for t in numbers])
        span = max(int(postings[t][-1]) for t in numbers) + 2 * GAP
        listed = np.concatenate([t * span + postings[t] for t in numbers])  # ascending by term, then place
        firsts = np.cumsum(counts) - counts
        top = int(numbers[-1]) + 1
        size, first = np.zeros(top, np.int64), np.zeros(top, np.int64)
        size[numbers], first[numbers] = counts, firsts
        for which, terms, order in self.by_length:
            length = terms.shape[1]
            here = np.flatnonzero((terms < top).all(axis=1))
            here = here[(size[terms[here]] > 0).all(axis=1)]  # every term occurs in the shard
            if not len(here):
                continue
            rarest = terms[here, order[here, 0]]
            row = np.repeat(here, size[rarest])
            within = np.arange(len(row)) - np.repeat(np.cumsum(size[rarest]) - size[rarest], size[rarest])
            at = listed[np.repeat(first[rarest], size[rarest]) + within] - terms[row, order[row, 0]] * span
            start, exact = at - order[row, 0], np.ones(len(row), bool)
            for step in range(1, length):
                term, shift = terms[row, order[row, step]], order[row, step]
                wanted = term * span + start + shift
                near = np.searchsorted(listed, wanted - self.slack)
                same = listed[np.minimum(np.searchsorted(listed, wanted), len(listed) - 1)] == wanted
                found = listed[np.minimum(near, len(listed) - 1)]
                keep = (near < len(listed)) & (found <= wanted + self.slack)
                row, start, exact = row[keep], start[keep], (exact & same)[keep]
            yield which[row], start, length, exact


def find_phrases(index: DataFrame, items: DataFrame, window: int = 10, slack: int = 0,
                 id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Matches of the items' word windows: ``shard, doc_no, item_ids, near_ids, spans``.

    An item of fewer than ``window`` words is one phrase.  ``item_ids`` have an
    exact match in the document, ``near_ids`` one in which every word stands
    within ``slack`` words of its place.  ``spans`` are the word ranges covered
    by exact matches.  Only documents with matches have rows, one for each
    block of phrases.  Items without words match nothing; an item without an
    id marks its words but is not listed.
    """
    if not 0 <= slack < GAP // 2:
        raise ValueError(f"slack must be below {GAP // 2}")
    spark = index.sparkSession
    ship_code(spark)
    span = "array<struct<first:bigint,last:bigint>>"
    schema = f"shard string, doc_no long, item_ids array<string>, near_ids array<string>, spans {span}"
    matches = spark.createDataFrame([], schema)
    for block in _phrase_blocks(items, window, id_col, text_col):
        number: dict[bytes, int] = {}
        phrases = [tuple(number.setdefault(w, len(number)) for w in phrase) for phrase in block]
        owners = [sorted(i for i in ids if i is not None) for ids in block.values()]
        terms = spark.createDataFrame([(w.decode("utf-8", "replace"), n) for w, n in number.items()],
                                      "term string, term_no long")
        # The terms of one block of phrases: bounded whatever the corpus.
        wanted = index.where("term is not null").join(F.broadcast(terms), "term")
        rarity = np.zeros(len(number), np.int64)
        for row in wanted.groupBy("term_no").agg(F.sum("n").alias("n")).toLocalIterator():
            rarity[row.term_no] = row.n
        shared = spark.sparkContext.broadcast((PhraseSearch(phrases, rarity, slack), owners))

        def search(group: pd.DataFrame) -> pd.DataFrame:
            engine, owned = shared.value
            listed, described = group[group.term_no >= 0], group[group.term_no < 0].sort_values("start")
            starts, lengths = described.start.to_numpy(), described.n.to_numpy()
            covered = np.zeros(int(starts[-1] + lengths[-1]) + GAP + 1, np.int32)
            exact_ids, near_ids = defaultdict(set), defaultdict(set)
            for phrase, first, length, exact in engine.matches(
                    {t: np.cumsum(np.frombuffer(p, "<i4").astype(np.int64)) for t, p in zip(listed.term_no, listed.places)}):
                doc = np.searchsorted(starts, first + length - 1, side="right") - 1
                np.add.at(covered, first[exact], 1)
                np.add.at(covered, first[exact] + length, -1)
                for ids, picked in ((exact_ids, exact), (near_ids, ~exact)):
                    for d, p in set(zip(doc[picked].tolist(), phrase[picked].tolist())):
                        ids[d].update(owned[p])
                for d in np.unique(doc[exact]).tolist():
                    exact_ids[d]  # listed even where no item has an id
            edges = np.diff((np.cumsum(covered) > 0).astype(np.int8), prepend=0)
            firsts, lasts = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
            inside = np.searchsorted(starts, firsts, side="right") - 1
            rows = []
            for d in sorted({*exact_ids, *near_ids}):
                mine = inside == d
                rows.append((group.shard.iloc[0], int(described.doc_no.iloc[d]), sorted(exact_ids[d]), sorted(near_ids[d]),
                             [{"first": int(a), "last": int(b)} for a, b in zip(firsts[mine] - starts[d], lasts[mine] - starts[d])]))
            return pd.DataFrame(rows, columns=["shard", "doc_no", "item_ids", "near_ids", "spans"])

        described = index.where("term is null").select(
            "shard", F.lit(-1).cast("long").alias("term_no"), F.lit(None).cast("binary").alias("places"), "n", "doc_no", "start")
        rows = wanted.select("shard", "term_no", "places", "n", F.lit(None).cast("long").alias("doc_no"),
                             F.lit(None).cast("long").alias("start")).unionByName(described)
        matches = matches.unionByName(checkpointed(rows.groupBy("shard").applyInPandas(search, schema)))
    return matches


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 2,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Overlap of every document with the items.

    Returns ``doc_id, n_words, n_hit`` (words inside a matching window),
    ``item_ids`` (exact matches, ascending) and ``near_ids`` (items matched in
    proximity only).  One row per input row, repeated and keyless rows
    included; texts without words and tables without items hit nothing.
    """
    index = build_index(docs, id_col, text_col)
    matches = find_phrases(index, items, window, slack).groupBy("shard", "doc_no").agg(
        F.array_distinct(F.flatten(F.collect_list("item_ids"))).alias("item_ids"),
        F.array_distinct(F.flatten(F.collect_list("near_ids"))).alias("near_ids"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    union = F.expr("aggregate(spans, named_struct('upto', 0L, 'n', 0L), (seen, s) -> named_struct("
                   "'upto', greatest(seen.upto, s.last), "
                   "'n', seen.n + greatest(0L, s.last - greatest(seen.upto, s.first))), seen -> seen.n)")
    none = F.array().cast("array<string>")
    return (index.where("term is null").select("shard", "doc_no", "doc_id", F.col("n").alias("n_words"))
            .join(matches.withColumn("n_hit", union), ["shard", "doc_no"], "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.array_sort(F.coalesce("item_ids", none)).alias("item_ids"),
                    F.array_sort(F.array_except(F.coalesce("near_ids", none), F.coalesce("item_ids", none))).alias("near_ids")))
