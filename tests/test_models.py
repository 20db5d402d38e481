"""The embedding stand-in, batching, request budget and retries."""

import hashlib
import math
import re

import pytest

from courtside.models.calls import RequestBudget, Throttled, call_with_retry
from courtside.models.embedding import HashingEmbedder, embed_texts


def brute_force(text, dim=64):
    sums = [0] * dim
    for token in re.findall(r"[^\W_]+", text.lower()):
        h = hashlib.md5(token.encode()).hexdigest()
        sums[int(h[:8], 16) % dim] += 1 if int(h[8], 16) % 2 == 0 else -1
    n = math.sqrt(sum(s * s for s in sums))
    return [s / n for s in sums] if n else [0.0] * dim


def test_hashing_embedder_laws():
    e = HashingEmbedder()
    a = e.vector("Who leads the LEAGUE in points?")
    assert a == e.vector("who   leads the league in points")
    assert abs(sum(x * x for x in a) - 1) < 1e-6
    assert e.vector("?!  ") == [0.0] * 64
    for text in ["Quién lidera la liga 🏀", "Élan rapide, n'est-ce pas", "x" * 5000]:
        assert e.vector(text) == pytest.approx(brute_force(text), abs=1e-7)


def test_retry_waits_on_throttling_and_gives_up():
    waits = []
    calls = {"n": 0}

    def flaky(x):
        calls["n"] += 1
        if calls["n"] <= 3:
            raise Throttled(retry_after=1.0 if calls["n"] == 2 else None)
        return x * 2

    assert call_with_retry(flaky, 21, sleep=waits.append) == 42
    assert waits == [10.0, 3.0, 40.0]

    def always(x):
        raise Throttled()
    waits.clear()
    with pytest.raises(Throttled):
        call_with_retry(always, 1, sleep=waits.append)
    assert waits == [10.0, 20.0, 40.0, 80.0, 120.0]

    def broken(x):
        raise ValueError("bad request")
    with pytest.raises(ValueError):
        call_with_retry(broken, 1, sleep=waits.append)


def test_request_budget_sliding_window():
    now = {"t": 0.0}
    slept = []

    def sleep(s):
        slept.append(s)
        now["t"] += s
    budget = RequestBudget(2, 60.0, clock=lambda: now["t"], sleep=sleep)
    for _ in range(5):
        budget.acquire()
    assert slept == [60.0, 60.0]


def test_batches_hold_at_most_the_batch_size():
    from courtside.models.calls import batches
    sizes = [len(b) for b in batches(list(range(120)), 50)]
    assert sizes == [50, 50, 20]


def test_embed_texts_embeds_each_distinct_text_once(spark):
    texts = [(f"text {i % 120}",) for i in range(400)] + [(None,)]
    df = spark.createDataFrame(texts, "t string")
    out = embed_texts(df, "t", HashingEmbedder(), requests_per_minute=1000, tasks=3)
    rows = out.collect()
    assert len(rows) == 120 and len({r.text for r in rows}) == 120
    e = HashingEmbedder()
    assert all(list(r.embedding) == pytest.approx(e.vector(r.text), abs=1e-7) for r in rows)
