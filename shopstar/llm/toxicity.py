"""Scores texts for toxicity with a sparse linear model of hashed word groups.

Features are the presence of words, pairs of neighbours and pairs with one word
between them. The FTRL-proximal rule learns a logistic regression over them: each
weight has its own learning rate, and an L1 penalty keeps most weights at zero,
so the model is small enough to broadcast whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.llm.textblocks import ALPHANUMERIC, Block, find_words, hash_words, mix, text_blocks, with_arrays, with_fields

BITS = 20
SCORE = {"score": T.DoubleType()}


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a text's number in the block and a feature, in no order and with repeats."""
    words = find_words(block, ALPHANUMERIC)
    hashes, texts = hash_words(block, words), [words.text]
    keys = [hashes]
    for gap in (1, 2):
        together = words.text[:-gap] == words.text[gap:]
        keys.append((mix(hashes[:-gap] + np.uint64(gap)) + hashes[gap:])[together])
        texts.append(words.text[:-gap][together])
    return np.concatenate(texts), (mix(np.concatenate(keys)) >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class Model:
    """Weights by feature; most are zero."""

    weights: np.ndarray
    bias: float

    def score(self, block: Block) -> np.ndarray:
        """The probability that each text is toxic; only features with a weight are sorted out per text."""
        texts, keys = features(block)
        weighted = self.weights[keys] != 0
        pairs = np.unique(texts[weighted] << BITS | keys[weighted])
        sums = np.bincount(pairs >> BITS, self.weights[pairs & ((1 << BITS) - 1)], len(block))
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -40, 40)))


def learn(examples: Iterable[tuple[np.ndarray, int]], passes: int = 4, rate: float = 2.0, l1: float = 5.0,
          l2: float = 1.0) -> Model:
    """FTRL-proximal over examples of distinct features and a label 0 or 1."""
    examples = list(examples)
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)  # the last place is the bias, without a penalty

    def weights(at):
        own = z[at]
        free = np.where(at == 1 << BITS, 0, l1)
        return np.where(np.abs(own) <= free, 0, -(own - np.sign(own) * free) / ((1 + np.sqrt(n[at])) / rate + l2))

    for _ in range(passes):
        for keys, label in examples:
            at = np.append(keys, 1 << BITS)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -40, 40))) - label
            step = (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / rate
            z[at] += slope - step * w
            n[at] += slope**2
    final = weights(np.arange((1 << BITS) + 1))
    return Model(final[:-1].astype(np.float32), float(final[-1]))


def train(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> Model:
    """Learns from ``labels`` (``doc_id``, ``toxic``) of ``docs``, at most ``most`` of them, picked by a hash of the id.

    Rows with a null id or label are left out. Without any examples every text
    scores one half. One task learns from the bounded sample, since each step
    builds on the one before.
    """
    picked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts, keys = features(block)
            pairs = np.unique(texts << BITS | keys)
            edges = np.searchsorted(pairs, np.arange(len(block) + 1) << BITS)
            keys = pa.array((pairs & ((1 << BITS) - 1)).astype(np.int32))
            yield with_arrays(block.rows.drop_columns(["text"]), {
                "keys": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), keys)})

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def examples():
            for batch in batches:
                keys = batch.column("keys")
                for i, label in enumerate(batch.column("toxic").to_pylist()):
                    yield keys[i].values.to_numpy(), label

        model = learn(examples())
        used = np.flatnonzero(model.weights)
        yield pa.RecordBatch.from_pydict({"keys": [used], "weights": [model.weights[used].astype(float)],
                                          "bias": [model.bias]})

    one = sample.mapInArrow(extract, "doc_id bigint, toxic int, keys array<int>").repartition(1)
    row = one.sortWithinPartitions(F.xxhash64("doc_id", F.lit(1)), "doc_id", "keys").mapInArrow(
        fit, "keys array<bigint>, weights array<double>, bias double").head()
    model = Model(np.zeros(1 << BITS, np.float32), 0.0)
    if row:
        model.weights[np.array(row["keys"], np.int64)], model.bias = row["weights"], row["bias"]
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """All rows and columns of ``docs`` with ``score``, from 0 to 1; a null text scores like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield with_arrays(block.rows, {"score": pa.array(shared.value.score(block).astype(float))})

    return docs.mapInArrow(rate, with_fields(docs.schema, SCORE))
