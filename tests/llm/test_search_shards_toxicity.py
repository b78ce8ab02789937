"""Vector search, shards and the toxicity model, against plain computations. All rows are made up for the tests."""

from __future__ import annotations

import math
import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from shopstar.llm import sharding, toxicity, vector_search
from texts import ODD, documents, prose


def test_nearest_vectors_match_scoring_all(spark):
    random_ = np.random.default_rng(1)
    rows = [(i, random_.normal(0, 0.5, 8).round(1).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 340)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, [])]
    vectors = vector_search.scaled(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>"))
    codes = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in rows}
    found = vector_search.nearest(vectors, vectors.filter("vec_id % 20 = 0"), 5).collect()
    expected = []
    for q in range(0, 340, 20):
        scores = sorted((-sum(a * b for a, b in zip(codes[q], v)), i) for i, v in codes.items() if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, found)) == expected
    assert vector_search.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_a_repeated_id_is_one_query_and_never_its_own_result(spark):
    rows = [(0, [9, 9])] * 6 + [(0, [8, 9])] + [(i, [i, 1]) for i in range(1, 9)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, code array<bigint>").coalesce(1)
    found = vector_search.nearest(vectors, vectors.filter("vec_id = 0"), 4).collect()
    assert sorted(map(tuple, found)) == [(0, rank, 9 - rank, 8 * (9 - rank) + 9) for rank in range(1, 5)]


def test_smallest_capacity_matches_trying_every_cut():
    random_ = np.random.default_rng(2)
    for shards in (1, 2, 3, 4):
        sizes = random_.integers(0, 20, 9).tolist()

        def largest(starts):
            edges = [0, *starts, len(sizes)]
            return max(sum(sizes[a:b]) for a, b in zip(edges, edges[1:]))

        best = min(largest(c) for c in combinations(range(1, len(sizes)), shards - 1))
        assert sharding.smallest_capacity(sizes, shards) == best == largest(sharding.cut(sizes, shards))


def test_shards_keep_equal_texts_together_and_number_rows(spark):
    texts = ODD + [prose(i % 150, 40) for i in range(300)]
    rows = sharding.assign_shards(documents(spark, texts), 4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    of_text, slots = {}, {}
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        assert of_text.setdefault(raw, r.shard) == r.shard
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(documents(spark, texts).limit(0)).count() == 0


def test_toxicity_is_learned_and_holds_on_other_texts(spark):
    texts = [prose(i, 60) + ("nasty" if i % 4 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (1, None)],
                                   "doc_id bigint, toxic int")
    model = toxicity.train(documents(spark, texts), labels)
    scores = {r.doc_id: r.score for r in toxicity.score(documents(spark, texts + ODD), model).collect()}
    assert len(scores) == len(texts + ODD)
    assert min(scores[i] for i in range(300, 400, 4)) > max(scores[i] for i in range(300, 400) if i % 4)
    assert toxicity.train(documents(spark, texts), labels.limit(0)).bias == 0


def test_learning_follows_the_update_rule():
    pick, rate, l1, l2 = random.Random(8), 0.5, 0.3, 1.0
    examples = [(np.array(sorted(pick.sample(range(12), 4))), pick.randrange(2)) for _ in range(60)]
    z, n, bias = dict.fromkeys(range(13), 0.0), dict.fromkeys(range(13), 0.0), 12

    def weight(i):
        free = 0 if i == bias else l1
        if abs(z[i]) <= free:
            return 0.0
        return -(z[i] - math.copysign(free, z[i])) / ((1 + math.sqrt(n[i])) / rate + l2)

    for keys, label in examples * 3:
        own = {i: weight(i) for i in [*keys.tolist(), bias]}
        slope = 1 / (1 + math.exp(-sum(own.values()))) - label
        for i, w in own.items():
            z[i] += slope - (math.sqrt(n[i] + slope**2) - math.sqrt(n[i])) / rate * w
            n[i] += slope**2
    model = toxicity.learn(examples, passes=3, rate=rate, l1=l1, l2=l2)
    assert model.weights[:12] == pytest.approx([weight(i) for i in range(12)], abs=1e-6)
    assert model.bias == pytest.approx(weight(bias)) and not model.weights[12:].any()
