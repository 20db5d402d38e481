"""Cosine top-k (exact, blocked and approximate), context, prompts and answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtside.functions.vectors import cosine
from courtside.plans import answering
from courtside.sources.landed import read_landed

T0 = dt.datetime(2025, 1, 1)


def stored(spark, vectors):
    rows = [("team", i, f"E{i}", f"summary {i}", v, T0) for i, v in vectors]
    return spark.createDataFrame(rows, "entity_type string, entity_id long, entity_name string, summary string, "
                                       "embedding array<float>, embedded_at timestamp_ntz")


def questions(spark, rows):
    return spark.createDataFrame(rows, "question_id long, question string, asked_at timestamp, k long, "
                                       "question_vector array<float>")


def golden(spark):
    return stored(spark, [(1, [2.0, 0.0]), (2, [3.0, 4.0]), (3, [6.0, 8.0]), (4, [-1.0, 0.0]), (5, [0.0, 0.0])])


def test_cosine_expression(spark):
    df = spark.createDataFrame([([1.0, 0.0], [3.0, 4.0]), ([1.0, 2.0], [0.0, 0.0]), ([2.0, 2.0], [4.0, 4.0])],
                               "a array<float>, b array<float>")
    got = [r[0] for r in df.select(cosine(F.col("a"), F.col("b"))).collect()]
    assert got[0] == pytest.approx(0.6) and got[1] is None and got[2] == pytest.approx(1.0)
    bad = spark.createDataFrame([([1.0], [1.0, 2.0])], "a array<float>, b array<float>")
    with pytest.raises(Exception, match="different sizes"):
        bad.select(cosine(F.col("a"), F.col("b"))).collect()


def test_golden_top_k(spark):
    q = questions(spark, [(1, "q", T0, 2, [1.0, 0.0]), (2, "zero", T0, 5, [0.0, 0.0]), (3, "all", T0, 9, [1.0, 0.0])])
    hits = answering.similarity_top_k(q, golden(spark)).collect()
    by_q = {}
    for h in sorted(hits, key=lambda h: (h.question_id, h.rank)):
        by_q.setdefault(h.question_id, []).append((h.entity_id, round(h.similarity, 12)))
    assert by_q[1] == [(1, 1.0), (2, 0.6)]
    assert by_q[3] == [(1, 1.0), (2, 0.6), (3, 0.6), (4, -1.0)]
    assert 2 not in by_q


def test_blocked_and_approximate_match_exact(spark, sf001):
    q = answering.question_table(read_landed(spark, sf001, "questions"))
    s = answering.stored_table(read_landed(spark, sf001, "entity_vectors"))
    exact = answering.similarity_top_k(q, s).collect()
    blocked = answering.similarity_top_k(q, s, query_block_rows=37, stored_block_rows=41).collect()
    assert sorted(map(tuple, exact)) == sorted(map(tuple, blocked))
    approx = answering.approx_similarity_top_k(q, s, query_block_rows=50, stored_block_rows=60).collect()
    assert sorted(map(tuple, approx)) == sorted(map(tuple, exact))
    clustered = answering.probed_similarity_top_k(q, s, clusters=6, probes=6, stored_block_rows=30).collect()
    assert recall(exact, clustered) == 1.0


def recall(exact, approx):
    truth = {}
    for h in exact:
        truth.setdefault(h.question_id, []).append(h)
    found = {}
    for h in approx:
        found.setdefault(h.question_id, []).append(h)
    recalls = []
    for qid, rows in truth.items():
        kth = min(r.similarity for r in rows)
        keys = {(r.entity_type, r.entity_id, r.summary) for r in rows}
        got = found.get(qid, [])
        assert len(got) == len(rows)
        hit = sum(1 for g in got if (g.entity_type, g.entity_id, g.summary) in keys or g.similarity >= kth - 1e-12)
        recalls.append(hit / len(rows))
    assert set(found) <= set(truth)
    return sum(recalls) / len(recalls)


def test_context_prompt_and_answers(spark):
    q = questions(spark, [(1, "Who is best?", T0, 2, [1.0, 0.0]), (2, None, T0, 5, None)])
    asked = answering.embed_missing_questions(q)
    hits = answering.similarity_top_k(asked, golden(spark))
    ctx = {r.question_id: (r.hit_count, r.context) for r in answering.assemble_context(asked, hits).collect()}
    assert ctx[1] == (2, "E1 (team):\nsummary 1\n\nE2 (team):\nsummary 2")
    assert ctx[2] == (0, None)
    prompts = answering.build_prompts(asked, answering.assemble_context(asked, hits)).collect()
    assert len(prompts) == 1
    assert prompts[0].prompt == ("You are a basketball data analyst. Answer the following question using\n"
                                 "only the context provided. Be concise and specific.\n\nQuestion: Who is best?\n\n"
                                 "Context:\nE1 (team):\nsummary 1\n\nE2 (team):\nsummary 2\n\nAnswer:")


def test_answer_questions_end_to_end(spark, sf001):
    out = answering.answer_questions(read_landed(spark, sf001, "questions"),
                                     read_landed(spark, sf001, "entity_vectors")).collect()
    total = read_landed(spark, sf001, "questions").count()
    assert len(out) == total and len({r.question_id for r in out}) == total
    for r in out:
        if r.hit_count == 0:
            assert r.prompt is None and r.answer == answering.NO_HITS_NOTICE
        else:
            assert r.prompt.startswith("You are a basketball data analyst") and r.answer


def test_many_copies_of_one_stored_row_spread_over_blocks(spark):
    copies = stored(spark, [(7, [1.0, 1.0])] * 300 + [(i, [float(i), 1.0]) for i in range(1, 20)])
    q = questions(spark, [(1, "q", T0, 3, [1.0, 1.0])])
    exact = answering.similarity_top_k(q, copies).collect()
    blocked = answering.similarity_top_k(q, copies, stored_block_rows=50).collect()
    assert sorted(map(tuple, exact)) == sorted(map(tuple, blocked))
    assert [h.entity_id for h in sorted(blocked, key=lambda h: h.rank)] == [1, 7, 7]


def test_blocks_meet_without_partition_coalescing(spark, sf001):
    q = answering.question_table(read_landed(spark, sf001, "questions"))
    s = answering.stored_table(read_landed(spark, sf001, "entity_vectors"))
    exact = sorted(map(tuple, answering.similarity_top_k(q, s).collect()))
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                            "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for qb, sb in [(1000, 100), (50, 1000), (50, 60)]:
            got = answering.similarity_top_k(q, s, query_block_rows=qb, stored_block_rows=sb).collect()
            assert sorted(map(tuple, got)) == exact, (qb, sb)
        approx = answering.probed_similarity_top_k(q, s, clusters=5, probes=5, stored_block_rows=40).collect()
        assert sorted(map(tuple, approx)) == exact
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_generate_answers_one_per_prompt_under_a_budget(spark):
    prompts = spark.createDataFrame(
        [(i, f"Question: q{i}\n\nContext:\nE{i} (team):\nsummary {i}\n\nAnswer:") for i in range(12)],
        "question_id long, prompt string")
    got = {r.question_id: r.answer for r in answering.generate_answers(prompts, requests_per_minute=600, tasks=3)
           .collect()}
    assert got == {i: f"summary {i}" for i in range(12)}


def test_cluster_probing_keeps_recall_on_clustered_vectors(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    centers = rng.normal(size=(6, 16))
    rows = []
    for i in range(600):
        c = centers[i % 6]
        rows.append((i, (c + 0.05 * rng.normal(size=16)).astype(float).tolist()))
    s = stored(spark, rows)
    qrows = [(j, "q", T0, 5, (centers[j % 6] + 0.05 * rng.normal(size=16)).astype(float).tolist())
             for j in range(60)]
    q = questions(spark, qrows)
    exact = answering.similarity_top_k(q, s).collect()
    probed = answering.probed_similarity_top_k(q, s, clusters=6, probes=2, stored_block_rows=50).collect()
    assert recall(exact, probed) >= 0.9


@pytest.mark.parametrize("precision", ["float64", "float32"])
def test_candidates_hold_the_best_rows_on_near_ties(precision):
    import numpy as np
    import pandas as pd
    from courtside.operators.topk import _score_block, best_k, sequential_norms
    rng = np.random.default_rng(3)
    base = rng.normal(size=3072).astype(np.float32).astype(np.float64)
    near = np.vstack([base + 1e-4 * rng.normal(size=3072) for _ in range(40)]).astype(np.float32).astype(np.float64)
    vn, qn = sequential_norms(near), sequential_norms(base[None, :])[0]
    full = np.array([sum(base[i] * v[i] for i in range(len(base))) for v in near]) / (qn * vn)
    got = _score_block("q", getattr(np, precision))(pd.DataFrame({"q": [1], "_k": [5], "_qvec": [base]}),
                                                    pd.DataFrame({"_no": range(40), "_vec": list(near)}))
    assert got["_no"].tolist() == best_k(full, 5).tolist()


def test_no_rows_for_questions_without_k_and_for_an_empty_table(spark):
    q = questions(spark, [(1, "none", T0, 0, [1.0, 0.0]), (2, "one", T0, 1, [1.0, 0.0])])
    assert [(h.question_id, h.entity_id) for h in answering.similarity_top_k(q, golden(spark)).collect()] == [(2, 1)]
    assert answering.similarity_top_k(q, golden(spark).limit(0)).collect() == []
    assert answering.similarity_top_k(q.limit(0), golden(spark)).collect() == []


def test_bounded_search_equals_the_full_one_and_passes_clusters_over(spark, monkeypatch):
    import numpy as np
    from courtside.operators import topk
    rng = np.random.default_rng(9)
    middles = rng.normal(size=(12, 8))
    near = lambda i: (middles[i] + 0.02 * rng.normal(size=8)).astype(np.float32).tolist()
    stored = spark.createDataFrame([("player", i, f"P{i}", f"s{i % 200}", near(i % 200 % 12) if i < 300 else near(0), T0) for i in range(500)]
                                   + [("player", 900, "Zero", "z", [0.0] * 8, T0)],
                                   "entity_type string, entity_id long, entity_name string, summary string, "
                                   "embedding array<float>, embedded_at timestamp")
    asked = questions(spark, [(i, "q", T0, [3, 1, 60, 700][i % 4], near(i % 12)) for i in range(24)] + [(99, "none", T0, 0, near(1))])
    visited, visit = [], topk._visit
    monkeypatch.setattr(topk, "_visit", lambda visits, *a: visited.append(
        {r.question_id: len(r._clusters) for r in visits.collect()}) or visit(visits, *a))
    found = answering.bounded_similarity_top_k(asked, stored, clusters=12)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, answering.similarity_top_k(asked, stored).collect()))
    clusters = max(visited[1].values())
    few = [n for question, n in visited[1].items() if question % 4 < 2]
    assert clusters >= 8 and sum(few) < 0.4 * clusters * len(few)  # only k above the table's size needs them all
    assert answering.bounded_similarity_top_k(asked, stored.limit(0), clusters=12).collect() == []


def test_memory_of_a_block_pair_is_small():
    import tracemalloc

    import numpy as np
    import pandas as pd
    from courtside.operators.topk import _score_block, block_rows

    rng = np.random.default_rng(5)
    n = min(40_000, block_rows(64))
    stored = pd.DataFrame({"_no": np.arange(n), "_vec": list(rng.normal(size=(n, 64)).astype(np.float32))})
    asked = pd.DataFrame({"q": np.arange(256), "_k": 5, "_qvec": list(rng.normal(size=(256, 64)).astype(np.float32))})
    tracemalloc.start()
    try:
        assert len(_score_block("q", np.float64)(asked, stored)) == 5 * 256
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()
