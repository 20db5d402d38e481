"""Corpus operators against brute force, on small made-up texts."""

import json
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtside.llm import (bloom_lm, bpe, decontamination, line_templates, personal_data, piece_counts, quality_rules,
                           simhash, substring_dedup, token_store)
from courtside.llm.batches import keyed_texts

SCHEMA = "doc_id long, text string, source string, n_words string"  # n_words clashes with a result column


def table(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else "host", "x") for i, t in enumerate(texts)], SCHEMA)


def words(n, seed):
    """Made-up words without digits."""
    letters = str.maketrans("0123456789", "abcdefghij")
    return " ".join(f"w{x}".translate(letters) for x in np.random.default_rng(seed).integers(0, 5000, n))


@pytest.fixture(scope="module")
def odd_texts():
    return [None, "", "  \n\t ", "one", words(60, 1), words(60, 1), words(20_000, 2), "é ñ ß 漢字 <|endoftext|> it's 12", "a " * 300]


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_bpe_equals_library(spark, odd_texts):
    from tokenizers import Tokenizer
    path = bpe.default_tokenizer()
    library = Tokenizer.from_file(path)
    found = rows(bpe.encode_decode(table(spark, odd_texts), path))
    for i, text in enumerate(odd_texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == ids
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_piece_counts_equal_greedy_splitting():
    pieces = {tuple(p.encode()) for p in ("a", "b", "ab", "abc", "bcd", "c", "d", "abcdx")}
    counter = piece_counts.LongestMatchCounter(pieces)
    for text in ("abcd", "abcdabc", "aabbccdd", "abcdx", "", "abq"):
        left, n = text.encode(), 0
        while left and n is not None:
            fits = [p for p in pieces if left[:len(p)] == bytes(p)]
            n, left = (n + 1, left[max(map(len, fits)):]) if fits else (None, left)
        assert counter.count(text.encode()) == n


def test_words_end_in_final_pieces(spark, tmp_path):
    path = tmp_path / "vocabulary.json"
    vocab = ["t", "h", "e", "th", "the", "e</w>", "h</w>", "the</w>", "thet"]
    path.write_text(json.dumps({"model": {"end_of_word_suffix": "</w>", "vocab": {t: i for i, t in enumerate(vocab)}}}))
    # e|t|h, as th cannot end a word, thet|h|e, the|h, and thet|h|e|h; no final piece ends in t.
    texts = ["eth", "thethe", "theh", "thetheh", "thet", "the eth"]
    found = rows(piece_counts.count_pieces(table(spark, texts), str(path)))
    assert [found[i].n_pieces for i in range(6)] == [3, 3, 2, 4, 1, 4]


def test_token_store_keyed_access(spark, odd_texts):
    docs = table(spark, odd_texts).unionByName(table(spark, ["again"]))  # key 0 twice
    manifest = token_store.write_store(docs, bpe.default_tokenizer(), token_store.new_folder(spark), end_id=2, shards=3)
    found = token_store.read_store(manifest).orderBy("start").collect()
    assert [r.doc_id for r in found] == [0, *range(len(odd_texts))]
    tokenizer, start = bpe.load(bpe.default_tokenizer()), 0
    for r in found[2:]:
        ids = tokenizer.encode((odd_texts[r.doc_id] or "").encode()) + [2]
        assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
    for r in found:
        assert r.start == start
        start += r.n_tokens
    shard = token_store.ShardReader(manifest.first().shard)
    assert shard.get(shard.keys[-1]) is not None and shard.get(10**9) is None


def test_simhash_groups(spark, odd_texts):
    found = rows(simhash.near_duplicate_groups(table(spark, odd_texts), 4, 4))
    assert [found[i].component_id for i in range(6)] == [0, 0, 0, 3, 4, 4]
    prints = [int(found[i].fingerprint, 16) for i in range(len(odd_texts))]
    assert prints[0] == 0 and prints[3] == simhash.fingerprint(b"one", 4)


def test_near_links_miss_no_close_pair(spark):
    rng = np.random.default_rng(5)
    base = [int(x) for x in rng.integers(0, 2**62, 40)]
    near = [b ^ sum(1 << int(bit) for bit in rng.choice(62, rng.integers(1, 7), replace=False)) for b in base for _ in range(5)]
    values = sorted({*base, *near})
    links = {(r.a, r.b) for r in simhash.near_links(spark.createDataFrame([(v,) for v in values], "print long"), 4).collect()}
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    group = {v: v for v in values}

    def top(v):
        while group[v] != v:
            v = group[v]
        return v
    for a, b in links:
        group[top(a)] = top(b)
    assert all(top(a) == top(b) for a in values for b in values if (a ^ b).bit_count() <= 4)


def test_contamination_equals_scan(spark):
    item = words(14, 9)
    texts = [None, "", f"x {item} y", f"{item[:30]}", f"SHORT, one! {item.upper()}", "nothing short here", "short one " * 3]
    items = spark.createDataFrame([(1, item), (2, "short one"), (3, None), (None, item), (2, "short one")], "item_id int, text string")
    found = rows(decontamination.contamination(table(spark, texts), items))
    assert [(found[i].n_hit, found[i].item_ids) for i in range(7)] == [
        (0, []), (0, []), (14, ["1"]), (0, []), (16, ["1", "2"]), (0, []), (6, ["2"])]
    empty = decontamination.contamination(table(spark, texts), items.limit(0))
    assert empty.where("n_hit > 0").count() == 0 and empty.count() == 7


def test_repeated_passages(spark):
    passage = words(50, 3)
    texts = [None, passage, f"a {passage} b", words(49, 4), words(49, 4), f"{passage} {passage}"]
    found = rows(substring_dedup.drop_repeated_passages(table(spark, texts)))
    assert [found[i].n_removed for i in range(6)] == [0, 0, 50, 0, 0, 100]
    assert found[2].kept == "a b"


def test_language_model_base_scores(spark, odd_texts):
    docs = table(spark, odd_texts)
    found = rows(bloom_lm.score(docs, bloom_lm.train(docs, F.col("doc_id") < 6)))
    tokens = [[*(t or "").lower().split(), None] for t in odd_texts]
    counts = Counter(w for t in tokens[:6] for w in t)
    total = counts.total()
    for i, t in enumerate(tokens):
        expected = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)
        assert found[i].base_score == pytest.approx(expected) and found[i].n_known == sum(w in counts for w in t)
    untrained = bloom_lm.score(docs, bloom_lm.train(docs, F.lit(False)))
    assert untrained.where("n_known > 0").count() == 0 and untrained.count() == len(odd_texts)


def test_filter_reads_counts_back():
    grams = np.arange(1, 20_001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    counts = np.arange(20_000) % 40 + 1
    held = bloom_lm.LogFrequencyFilter.build(grams, counts)
    read = held.counts(grams)
    assert (read >= 2 ** np.floor(np.log2(counts))).all() and (read == 2 ** np.floor(np.log2(counts))).mean() > 0.97
    assert (held.counts(grams + np.uint64(1)) > 0).mean() < 0.03


def boilerplate_texts():
    notice = "Copyright 20{} by the made up company of this test, all rights reserved"
    copied = "\n".join(words(12, s) for s in range(3))
    return [f"{words(70, 100 + i)}\n{notice.format(10 + i)}\n{words(8, 200 + i)}" for i in range(30)] + [copied] * 30


def test_recurring_templates_go_and_copies_stay(spark):
    texts = boilerplate_texts()
    found = rows(line_templates.drop_recurring_lines(table(spark, [*texts, None, ""])))
    for i in range(30):
        assert found[i].text == "\n".join(texts[i].split("\n")[::2])
    assert all(found[i].text == texts[i] for i in range(30, 60)) and found[60].text is None and found[61].text == ""


def test_equal_lines_are_cut_into_words_once(spark, monkeypatch):
    copies = [f"see all of our {last} here" for last in ["pages"] * 50 + ["posts"] * 40 + ["notes"]]
    parsed = line_templates.parse_lines(keyed_texts(table(spark, copies)))
    cut = []
    monkeypatch.setattr(line_templates, "checkpointed", lambda df: cut.append(df.count()) or df)
    fitting = line_templates.fitting_lines(parsed, parsed.select("leaf").distinct())
    assert fitting.count() == 3 and cut == [3]
    # A line counts as often as it stands in the texts.
    long = [f"see all of {words(4, seed)}" for seed in (1, 2, 3)]
    parsed = line_templates.parse_lines(keyed_texts(table(spark, [long[0]] * 9 + long[1:])))
    assert fitting_words(parsed, parsed.select("leaf").distinct()) == {long[0]}


def test_words_of_lines_in_sparse_leaves_are_not_shuffled(spark, monkeypatch):
    parsed = line_templates.parse_lines(keyed_texts(table(spark, boilerplate_texts())))
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df.checkpoint()

    monkeypatch.setattr(line_templates, "checkpointed", noted)
    assert line_templates.recurring_lines(parsed, 20).count() == 30
    counted = next(plan for plan in plans if "count(1)" in plan and "words" in plan)
    # A plan lists its last step first: lines are picked by their leaf, then grouped with their words.
    assert counted.index("Aggregate") < counted.index("Join")


def fitting_words(parsed, crowded):
    """Distinct lines that fit their leaf's template."""
    found = line_templates.fitting_lines(parsed, crowded).join(parsed.select("line", "words").distinct(), "line")
    return {bytes(r.words).decode() for r in found.collect()}


def test_quality_rules(spark):
    texts = [t if i < 30 else f"{t}\n{words(40, 7)}" for i, t in enumerate(boilerplate_texts())] + [None, "", "a b c " * 40]
    found = rows(quality_rules.judge(table(spark, texts)))
    assert all(found[i].kept for i in range(60)) and not any(found[i].kept for i in range(60, 63))
    assert found[1].n_furniture_words == 13 and found[62].n_repeat_words == 120
    kept = quality_rules.keep_good_documents(table(spark, texts))
    assert kept.count() == 60 and "Copyright" not in kept.where("doc_id = 1").first().text


def test_sentences_with_a_common_start_stay(spark):
    # Of the three lines between others, 3 of 12, 12 of 40 and 20 of 40 words are the same in all texts.
    few, many = words(9, 70), words(17, 71)
    texts = ["\n".join([words(30, 700 + i), f"one of the {words(9, 400 + i)}", words(31, 800 + i),
                        f"this is how {few} {words(28, 500 + i)}", words(32, 900 + i),
                        f"all of our {many} {words(20, 600 + i)}", words(33, 1000 + i)]) for i in range(30)]
    found = rows(line_templates.drop_recurring_lines(table(spark, texts)))
    for i, text in enumerate(texts):
        lines = text.split("\n")
        assert found[i].text == "\n".join([*lines[:5], lines[6]])


def test_page_frames_of_several_lines_go(spark):
    frame = [words(6, s) for s in range(50, 54)]
    pages = ["\n".join([*frame[:2], words(80, 300 + i), *frame[2:]]) for i in range(30)]
    # One article in many copies holds the last notice too; its other lines stay.
    article = [words(60, 60), words(60, 61)]
    texts = [*pages, *["\n".join([article[0], frame[3], article[1]])] * 60]
    docs = table(spark, texts).withColumn("source", F.lit("host"))
    expected = [page.split("\n")[2] for page in pages] + ["\n".join(article)] * 60
    cut = rows(line_templates.drop_recurring_lines(docs))
    kept = rows(quality_rules.keep_good_documents(docs))
    assert [cut[i].text for i in range(90)] == expected
    assert [kept[i].text for i in range(90)] == expected


def test_personal_data_offsets_and_learned_ids(spark):
    # All personal data here is made up for the test.
    texts = [None, "", "é a@b.example_c@d.example +1 (555) 010-9999 x 4111 1111 1111 1111 y 1.2.3.4.5 300.1.1.1"]
    texts += [f"reach me via mail{i}@host.example today" for i in range(12)] + ["reach me via AB-1234567 today", "since AB-99 then"]
    found = rows(personal_data.find_personal_data(table(spark, texts)))
    assert found[2].email == ["email:2:13", "email:13:25"] and found[2].phone == ["phone:26:43"]
    assert found[2].ip == ["ip:68:75"] and found[0].email == []
    assert found[15].id == ["id:13:23"] and found[16].id == []


def test_bare_numbers_are_learned(spark):
    # All personal data here is made up for the test.
    texts = [f"reach me via mail{i}@host.example today" for i in range(12)] + ["reach me via 078-05-1120 today"]
    assert rows(personal_data.find_personal_data(table(spark, texts)))[12].id == ["id:13:24"]


def test_context_words_of_any_script_and_distance(spark):
    # All personal data here is made up for the test.
    for lead in ("напишите на", "token = \"", "code #", "via 12 / 7 -", f"mark {'- ' * 20_000}"):
        texts = [f"{lead} mail{i}@host.example x" for i in range(12)] + [f"{lead} AB-1234567 x"]
        at = len(lead) + 1
        assert rows(personal_data.find_personal_data(table(spark, texts)))[12].id == [f"id:{at}:{at + 10}"]


def test_pipeline_keeps_and_drops_rows_without_a_key(spark, tmp_path):
    leak = words(12, 80)
    spark.createDataFrame([(1, leak)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [(None, words(60, 81)), (None, words(60, 82)), (5, words(60, 83)), (5, words(60, 83)), (None, words(60, 83)),
             (None, f"{words(60, 84)} {leak}"), (6, f"{words(60, 85)} {leak}")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    once = corpus_pipeline.near_dedup(spark, docs, str(tmp_path))
    assert sorted(map(str, once.collect())) == sorted(map(str, docs.limit(3).collect() + docs.collect()[5:]))
    clean = corpus_pipeline.decontaminate(spark, docs, str(tmp_path))
    assert sorted(map(str, clean.collect())) == sorted(map(str, docs.collect()[:5]))


def test_empty_tables(spark):
    docs = table(spark, ["x"]).limit(0)
    path = bpe.default_tokenizer()
    for result in (bpe.encode_decode(docs, path), piece_counts.count_pieces(docs, path), quality_rules.judge(docs),
                   simhash.near_duplicate_groups(docs, 4, 4), substring_dedup.drop_repeated_passages(docs),
                   line_templates.drop_recurring_lines(docs), personal_data.find_personal_data(docs),
                   token_store.read_store(token_store.write_store(docs, path, token_store.new_folder(spark)))):
        assert result.count() == 0
