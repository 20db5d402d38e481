"""Aligned tokenizers against a plain loop over byte offsets of whole texts."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from courtside.llm import bpe, jobs, token_alignment

SCHEMA = "doc_id long, text string, n_a string, same string"  # the last two clash with inner columns


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    parts = ["the", "transformer", " ", "  ", "\n", "naïve", "漢字", "don't", "x=1;", "🙂", "Ünïcode", "\t", "12345", " ", "ab-cd"]
    mixed = [" ".join(rng.choice(parts, 30)) for _ in range(40)] + ["".join(rng.choice(parts, 30)) for _ in range(20)]
    return [None, "", " ", "   ", "a", "a b", " lead", "trail ", "<|endoftext|> <s> </s> <unk>", "bad ▁ sign", "nul \0 x", "\r\n", "x\u001cy z",
            "the same text", "the same text", "word " * 5000, "y" * 20_000, *mixed]


def whole_text_alignment(texts):
    """Per text ``(n_a, n_b, groups, links)``, encoding each text in one go."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders
    a = Tokenizer.from_file(bpe.default_tokenizer("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=bpe.default_tokenizer("piece_bpe_32k.model"))
    out = []
    for text in texts:
        encoded = a.encode(" " + (text or ""), add_special_tokens=False)
        b_ids = b.encode(text or "")
        b_parts = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, b.id_to_piece(i)) for i in b_ids)]
        if not text or b"".join(b_parts) != (" " + text).encode():
            out.append((0, 0, "", []))
            continue
        # One character stands for each byte of an A token.
        a_ends = np.cumsum([len(token) for token in encoded.tokens]).tolist()
        b_ends = np.cumsum([len(part) for part in b_parts]).tolist()
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            p, q = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
            groups.append(",".join(map(str, encoded.ids[i:p])) + "|" + ",".join(map(str, b_ids[j:q])))
            links.append((encoded.ids[p - 1], b_ids[q - 1]))
            i, j = p, q
        out.append((len(encoded.ids), len(b_ids), ";".join(groups), links))
    return out


def test_job_equals_whole_text_alignment(spark, texts, tmp_path):
    rows = [(i if i % 9 else i + 1, t, "x", None) for i, t in enumerate(texts)]  # some keys repeat
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    expected = whole_text_alignment(texts)
    counts = Counter(link for *_, links in expected for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    wanted = [(key, n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
               groups and hashlib.sha256(groups.encode()).hexdigest())
              for (key, *_), (n_a, n_b, groups, links) in zip(rows, expected)]
    found = jobs.aligned_tokenizers(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(wanted)
    links, _ = token_alignment.align_corpus(spark.read.parquet(f"{tmp_path}/documents.parquet"),
                                            bpe.default_tokenizer("byte_bpe_50k.json"), bpe.default_tokenizer("piece_bpe_32k.model"))
    assert {(r.a, r.b): r.n for r in links.collect()} == counts


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.aligned_tokenizers(spark, str(tmp_path)).collect() == []
