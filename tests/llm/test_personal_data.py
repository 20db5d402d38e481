"""Personal data against plain regular expressions. All personal data here is made up."""

import hashlib
import re
import time

import numpy as np

from courtside.llm import jobs, personal_data

SCHEMA = "doc_id long, text string, id string, row_no int"  # the last two clash with inner columns


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(part) <= 255 for part in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
}


def brute_force(text):
    found = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text or "") if valid(m[0])]
             for kind, (pattern, valid) in PLAIN.items()}
    spans = ",".join(span for kind in found.values() for span in kind)
    return (*map(len, found.values()), hashlib.sha256(spans.encode()).hexdigest()), spans


def test_job_equals_plain_expressions(spark, tmp_path):
    rng = np.random.default_rng(5)
    parts = ["a@b.example", "x.y+z@mail-1.example.org", "@", "a@b", "a@b..c", "1.2.3.4", "1.2.3.4.5", "300.1.1.1", "0001.2.3.4", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "5500000000000004", "+1 (555) 010-9999", "+44 20 7946 0958", "+1 2", "++4930123456", "1" * 30, "é", "🙂", "words", " ", "\n", "- - -"]
    texts = [None, "", "@" * 300, *parts, *("".join(rng.choice(parts, 8)) for _ in range(80)), *(" ".join(rng.choice(parts, 30)) for _ in range(80))]
    rows = [(None if i == 9 else i % 100, text, "x", 1) for i, text in enumerate([*texts, *texts[20:25]])]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.personal_data_spans(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    order = lambda row: (row[0] is None, row[0] or 0, *row[1:])
    got = [(*row[:6], re.sub(r"(^|,)id:.*", "", row[6])) for row in map(tuple, found.collect())]
    assert sorted(got, key=order) == sorted(((key, *brute_force(text)[0], brute_force(text)[1]) for key, text, *_ in rows), key=order)


def learned(spark, texts):
    table = spark.createDataFrame([(i, text, "", 0) for i, text in enumerate(texts)], SCHEMA)
    found = {row.doc_id: row.id for row in personal_data.find_personal_data(table).collect()}
    return [[tuple(map(int, span.split(":")[1:])) for span in found[i]] for i in range(len(texts))]


def test_learned_identifiers_have_no_punctuation_around_them(spark):
    seeds = [f"reach me via mail{'abcdefghijkl'[i]}@host.example" for i in range(12)]
    texts = [*seeds, "via AB-1234567,", 'via "AB-1234567".', "via (AB-1234567)", "via ---", "from AB-7654321"]
    assert learned(spark, texts) == [[]] * 12 + [[(4, 14)], [(5, 15)], [(5, 15)], [], []]


def test_context_behind_an_identifier(spark):
    texts = [f"{lead} mail{i}@host.example belongs to me" for i, lead in enumerate("abcdefgh")] + ["z AB-1234567 belongs to me", "z AB-1234568 is a part"]
    assert learned(spark, texts) == [[]] * 8 + [[(2, 12)], []]


def test_numbers_in_ordinary_text_are_left_alone(spark):
    texts = [f"sold {n} units of part {n + 7} to mail{n}@host.example" for n in range(100_000, 100_040)]
    assert set(map(len, learned(spark, texts))) == {0}


def test_text_with_very_many_numbers(spark):
    began = time.time()
    text = " ".join(f"{n} a{n}@b.example" for n in range(100_000, 150_000))
    assert len(learned(spark, [text])) == 1
    assert time.time() - began < 90
