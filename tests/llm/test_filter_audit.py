"""Counts of every order of filters, against filtering a plain list in that order."""

from __future__ import annotations

import itertools
import random
import re

from shopstar.llm import jobs
from texts import ODD, SCHEMA, prose

RULES = {
    "A": lambda t, words: len(words) < 200,
    "B": lambda t, words: 100 * len(set(words)) < 50 * len(words),
    "C": lambda t, words: 100 * sum("A" <= c <= "Z" for c in t) > 2 * len(t),
    "D": lambda t, words: re.search(r"[#$%&*|]", t) is not None,
}


def expected(rows, labels):
    docs, least = [], {}
    key = lambda r: (r[0] is None, r[0] or 0, r[3] or "", labels.get(r[0], (0, 0)))
    for r in sorted(rows, key=key):
        text = r[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {name for name, rule in RULES.items() if rule(text, words)}
        docs.append((r[3] or "", fails | ({"E"} if text in least else set()), *labels.get(r[0], (0, 0))))
        least.setdefault(text, r[0])
    out, value = {}, {}
    for part in {d[0] for d in docs}:
        for order in itertools.permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            for step, name in enumerate(order, 1):
                failing = [d for d in docs if d[0] == part and name in d[1]]
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                value[part, name] = value.get((part, name), 0) + len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(d[1] == {name} for d in failing),
                    sum(d[2] for d in gone), sum(d[3] for d in gone)]
    return {k: (*v, value[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def check(spark, folder, files, labels, **options):
    """Every file is written on its own, so each can be a micro-batch."""
    for rows in files:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    found = jobs.filter_orders(spark, str(folder), **options)
    rows = [r for rows in files for r in rows]
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == expected(rows, labels)


def test_counts_follow_smaller_ids_that_arrive_later(spark, tmp_path):
    pick = random.Random(4)
    texts = ODD + [prose(i, 260) for i in range(4)] + ["A B C $"] + ["w " * 300]
    rows = [(900 - i, pick.choice(texts), None, pick.choice([None, "", "web", "code"]), None) for i in range(200)]
    rows += [rows[5], rows[5], (None, texts[-1], None, "web", None), (None, texts[-1], None, "code", None)]
    labels = {i: (pick.randrange(2), pick.randrange(2)) for i in range(700, 900, 3)}
    check(spark, tmp_path, [rows[:80], rows[80:150], rows[150:]], labels, files_at_once=1)


def test_no_documents(spark, tmp_path):
    check(spark, tmp_path, [[]], {1: (1, 1)})
