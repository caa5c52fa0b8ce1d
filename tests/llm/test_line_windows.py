"""Removal of repeated three-line passages against a brute-force version."""

from __future__ import annotations

import random

from nutrispark.llm.line_windows import drop_repeated_lines, replace_texts


def brute_force(texts):
    """Sequential version: texts in order of id, windows of three non-blank lines, later ones go."""
    seen, out = set(), {}
    for doc_id in sorted(texts):
        lines = (texts[doc_id] or "").split("\n")
        places = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        gone = set()
        for i in range(len(places) - 2):
            window = tuple(lines[p] for p in places[i:i + 3])
            if window in seen:
                gone |= set(places[i:i + 3])
            seen.add(window)
        if 0 < len(places) < 3:  # all lines of a short text are one window
            window = tuple(lines[p] for p in places)
            gone |= set(places) if window in seen else set()
            seen.add(window)
        for a, b in zip(places, places[1:]):
            if a in gone and b in gone:
                gone |= set(range(a, b))
        out[doc_id] = None if texts[doc_id] is None else "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return out


def test_equals_brute_force(spark):
    rng = random.Random(2)
    texts = {0: None, 1: "", 2: "a\nb\nc", 3: "x\na\n\nb\nc\ny", 4: "a\nb", 5: "r\n" * 8}
    for i in range(6, 90):
        texts[i] = "\n".join(rng.choice(["a", "b", "c", "d d", "", " ", "e", f"own {i}"]) for _ in range(rng.randint(1, 25)))
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id bigint, text string, starts int")
    got = drop_repeated_lines(docs).select("_row.*", "_lines.text").toDF("doc_id", "old", "starts", "text").collect()
    assert {r.doc_id: r.text for r in got} == brute_force(texts)
    assert {r.doc_id: r.old for r in got} == texts
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_passages_within_long_lines(spark):
    passage = "The river rises in the northern hills. It passes two old mills on its way!  Below them it turns to the sea. "
    texts = ["Own words stand at the beginning here. " + passage + "Then the first text ends in its own way.",
             "Another text begins in another manner. " + passage + "J. R. Smith wrote the rest of it.\r\nlast line",
             passage.replace("hills. ", "hills.\n") + "\nOnly this sentence is new.",
             "J. R. R. Smith", "J. R. R. Jones", "One line alone", "One line alone", "One line alone\nand another"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).select("_row.doc_id", "_lines.text").collect()}
    assert got == dict(enumerate(texts)) | {
        1: "Another text begins in another manner. J. R. Smith wrote the rest of it.\r\nlast line",
        2: "Only this sentence is new.", 6: ""}
    assert sorted(r.doc_id for r in replace_texts(docs).collect()) == [0, 1, 2, 3, 4, 5, 7]
