"""Document counts against a brute-force version, and the verdict on boilerplate."""

from __future__ import annotations

import random
import re

from nutrispark.llm.quality_rules import judge_documents, keep_good_documents


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a", "a b", "a a a a", "a b c\x0ba b c", "é\x1c# *\n# *\n\r\n# *"]
    texts += ["".join(rng.choice(["a", "b", "é", "#", "<x>"]) + rng.choice([" ", " ", "\n", "\t", "  "]) for _ in range(rng.randint(1, 150))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, source string, words int")
    got = {r._id: r for r in judge_documents(docs).collect()}
    for i, text in enumerate(texts):
        r, want = got[i], counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 2 * want[4] > want[0]) and (not r.kept or not r.base_failed)
    assert judge_documents(docs.limit(0)).count() == 0


def test_documents_of_frequent_lines_go(spark):
    rng = random.Random(1)
    prose = lambda n: " ".join("%x" % rng.getrandbits(40) for _ in range(n))
    footer = prose(60)
    rows = [(i, prose(80), "a") for i in range(40)] + [(100 + i, f"{prose(5)}\n{footer.upper()}", "a") for i in range(25)]
    rows += [(200 + i, f"{prose(90)}\n {footer}", "a") for i in range(5)] + [(300, f"{prose(5)}\n{footer}", "b"), (None, prose(60), None)]
    copy = prose(70)
    rows += [(400 + i, copy, "c") for i in range(30)]  # copies of one text do not make its lines frequent
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, *range(40), *range(200, 205), 300, *range(400, 430)]


def test_frequent_lines_leave_kept_documents(spark):
    rng = random.Random(3)
    bodies = [" ".join("%x" % rng.getrandbits(40) for _ in range(60)) for _ in range(30)]
    rows = [(i, f"Home | About  us\n\n{b}\n  home | about us\r\nend {i}", "a", 0) for i, b in enumerate(bodies)]
    rows += [(100, f"Home | About us\n{bodies[0]}", "b", 0), (101, "Home | About us\nshort", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars bigint")
    cleaned = keep_good_documents(docs)
    assert cleaned.columns == docs.columns
    want = {i: f"\n{b}\nend {i}" for i, b in enumerate(bodies)} | {100: rows[30][1]}
    got = cleaned.collect()
    assert {r.doc_id: r.text for r in got} == want and len(got) == len(want)
    assert all(r.n_chars == len(r.text) for r in got)
