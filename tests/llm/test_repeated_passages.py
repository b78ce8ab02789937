"""Repeated passages, against comparing all windows of all documents."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from shopstar.llm.repeated_passages import drop_repeated_passages
from shopstar.llm.scratch import Scratch
from texts import ODD, documents, prose


def expected(rows, length):
    first = {}
    split = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text or "")
    for i, text in rows:
        if i is not None:
            words = split(text)
            for a in range(len(words) - length + 1):
                window = tuple(words[a : a + length])
                first[window] = min(i, first.get(window, i))
    out = []
    for i, text in rows:
        words, gone = split(text), set()
        for a in range(len(words) - length + 1 if i is not None else 0):
            if first[tuple(words[a : a + length])] < i:
                gone.update(range(a, a + length))
        out.append((i, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    return sorted(out, key=str)


def check(spark, rows, length=50):
    docs = documents(spark, rows).withColumns({"row": F.lit(1), "spans": F.lit("x"), "n_words": F.lit("y")})
    kept = drop_repeated_passages(docs, Scratch(spark), length)
    assert {"row", "spans", "lang"} <= set(kept.columns)
    assert sorted(((r.doc_id, r.text, r.n_words, r.n_removed) for r in kept.collect()), key=str) == expected(rows, length)


def test_passages_stay_in_the_first_document_only(spark):
    pick, passages = random.Random(7), [prose(i, n) for i, n in enumerate([49, 50, 51, 75, 120, 400])]
    texts = [*ODD, "a b " * 40, "a b " * 45, "b a " * 60, passages[3] + passages[3], passages[5].upper()]
    for i in range(70):
        parts = [prose(100 + i, pick.randrange(60))]
        for _ in range(pick.randrange(4)):
            words = pick.choice(passages).split()
            a = pick.randrange(0, len(words), 9)
            parts += [pick.choice([" ", "\n\t"]).join(words[a : a + pick.randrange(40, 130)]), prose(500 + pick.randrange(400), pick.randrange(9))]
        texts.append(" ".join(parts))
    rows = [((i * 37) % 1009, t) for i, t in enumerate(texts)]
    # one id twice, with the same and with another text, and a row without an id
    check(spark, [*rows, rows[-1], (rows[-1][0], passages[5] + passages[4]), (None, passages[5])])


def test_no_documents(spark):
    docs = documents(spark, ["a"]).limit(0)
    assert drop_repeated_passages(docs, Scratch(spark)).count() == 0
