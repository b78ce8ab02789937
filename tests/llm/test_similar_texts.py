"""Grouping by shingle overlap, against comparing every pair."""

from __future__ import annotations

import random

import numpy as np

from shopstar.llm import similar_texts
from texts import ODD, documents, prose


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows))


def edited(text, pick, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"new{pick.randrange(99)}"
    return " ".join(words)


def test_groups_match_comparing_every_pair(spark):
    pick = random.Random(2)
    texts = list(ODD) + ["a b c d", "A B c d", "a b c", "d"]
    for size in (5, 6, 8, 9, 12, 20, 40, 90, 250, 700):
        own = prose(size, size)
        texts += [own, own] + [edited(own, pick, e) for e in (0, 1, 1, 1, size // 60, size // 45, size // 30)]
        texts += [own + " " + prose(size + 1, size // 5), own + prose(size + 2, size // 4)]
        texts.append(edited(texts[-3], pick, size // 50 + 1))
    passage = prose(99, 60)
    texts += [prose(1000 + i, 30 + i) + passage for i in range(60)]
    pick.shuffle(texts)
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    found = similar_texts.group_similar(documents(spark, rows))
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_similar_sets_always_share_a_signature():
    random_ = np.random.default_rng(5)
    alike = similar_texts.Similarity(80)
    for size in [*range(1, 70), *range(70, 1500, 37)]:
        for _ in range(12):
            shared = random_.integers(0, 2**63, size).astype(np.uint64)
            union = 100 * size // 80
            extra = random_.integers(0, 2**63, union - size).astype(np.uint64)
            cut = random_.integers(0, len(extra) + 1)
            sets = [np.unique(np.append(shared, e)) for e in (extra[:cut], extra[cut:])]
            marks, owner, least = similar_texts.signatures(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), alike)
            common = np.intersect1d(marks[owner == 0], marks[owner == 1]).size
            assert common >= least.max() >= 1, (size, cut)


def test_no_documents(spark):
    assert similar_texts.group_similar(documents(spark, ["x"]).limit(0)).count() == 0
    none = similar_texts.group_similar(documents(spark, [None, ""])).collect()
    assert sorted(map(tuple, none)) == [(0, 0, 0), (1, 0, 1)]


def test_a_long_chain_of_links_is_one_component(spark):
    from shopstar.llm.scratch import Scratch

    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(300, 200), (200, 250)], "a bigint, b bigint")
    roots = dict(map(tuple, similar_texts.components(links, Scratch(spark), "chain").collect()))
    assert roots == {i: 0 for i in range(101)} | {i: 200 for i in (200, 250, 300)}


def test_sets_that_share_many_signatures_are_paired_once(spark):
    alike, sets = similar_texts.Similarity(80), 12
    rows = [(s, key, key, 10, [0] * similar_texts.PARITY_WORDS, []) for key in range(sets) for s in range(40) if s % 13 != key]
    members = spark.createDataFrame(rows, "signature bigint, key bigint, root bigint, size int, parity array<bigint>, wide array<bigint>")
    few = similar_texts._with_few(members)
    pairs = similar_texts._apart(few, few, alike).collect()  # any two of them share 34 signatures or more
    assert sorted(map(tuple, pairs)) == [(a, b) for a in range(sets) for b in range(a + 1, sets)]


def test_a_second_bitmap_tells_large_sets_apart():
    random_ = np.random.default_rng(7)
    sets = [np.unique(random_.integers(0, 2**63, 6000).astype(np.uint64)) for _ in range(2)]
    ends = np.cumsum([0, *map(len, sets)])

    def differ(words):
        a, b = np.split(similar_texts.parities(np.concatenate(sets), ends, words), 2)
        return int(np.bitwise_count(a ^ b).sum())

    most = similar_texts.Similarity(80).difference(ends[-1])
    assert differ(similar_texts.PARITY_WORDS) <= most < differ(similar_texts.WIDE_WORDS) <= ends[-1]
