"""Small documents made up for the tests, odd ones among them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark: SparkSession, texts: list, partitions: int = 3) -> DataFrame:
    """One row per text, numbered from 0; a pair gives its own doc_id."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    rows = [(i, t, None if k % 5 == 0 else "en", "made up", len(t or "")) for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def prose(seed: int, words: int, vocabulary: int = 300) -> str:
    pick = random.Random(seed)
    made = [f"{pick.choice(['Wo', 'ka', 'é', 'ni'])}{pick.randrange(vocabulary)}" for _ in range(words)]
    return "".join(w + pick.choice([" ", " ", " ", ", ", ".\n", "  "]) for w in made)


ODD = [None, "", " ", "\n", "\n\n", "x", "\t \x0b", "é" * 4000, "word " * 3000, "日本語 text\r\nline", "same", "same"]
