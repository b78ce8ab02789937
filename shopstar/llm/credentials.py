"""Finds secrets in texts: known formats, and values after credential words that are hard to guess.

How hard a value is to guess is the least number of guesses over all ways to cut
it into common words, dates, repeats, keyboard walks and stretches of plain
brute force, found by dynamic programming. ``password: changeme`` is cheap,
``password is f7Kq-x02`` is not. Common words are well-known passwords and the
words that most texts of the corpus itself use.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.llm.textblocks import text_blocks, with_arrays, with_fields

#: Kind, pattern, the group whose length counts, and its least length; matches that fail are dropped.
FORMATS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),  # a shorter run fails wherever a match starts in it
]
#: A value in quotes ends at the closing one, any other at white space. Names such as DB_PASSWORD count too.
CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|api[_ -]?key)["']?"""
                     r"""(?:\x20+(?:is|was)\x20+|\x20*[:=]\x20*)"""
                     r"""(?:"(?P<double>(?:[!#-\[\]-~]|\\[!-~])*+)"|'(?P<single>(?:[!-&(-\[\]-~]|\\[!-~])*+)'|"""
                     r"""["']?(?P<bare>[!-~]{6,}+))""", re.IGNORECASE | re.ASCII)

#: Common passwords and the words that describe them, most frequent first.
COMMON = """password admin welcome letmein monkey dragon master login qwerty abc iloveyou sunshine princess football
shadow secret token hello freedom whatever trustno changeme default example test guest root user access the and you
that this with from your have are not for was but all can required reset forgotten invalid missing expired correct
wrong unknown empty none null true false hidden redacted removed stored field name value string""".split()
RANKS = {word: rank for rank, word in enumerate(COMMON, 1)}
LONGEST = 12  # letters of a common word
ROWS = ["1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./"]
NEXT_KEYS = {a + b for row in ROWS for a, b in (*zip(row, row[1:]), *zip(row[1:], row))}
DATE = re.compile(r"(?:19|20)\d\d(?:(?P<month>[-/.]?(?:0[1-9]|1[0-2]))(?P<day>[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?")
SPANS = {"secrets": T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                                              T.StructField("kind", T.StringType())]))}


def common_words(docs: DataFrame, most: int = 50_000, fewest: int = 10) -> list[str]:
    """Words of 3 to 12 letters a-z that at least ``fewest`` texts hold, those in most texts first; at most ``most``."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(rf"(?<![a-z])[a-z]{{3,{LONGEST}}}(?![a-z])"), F.lit(0))
    held = docs.select(F.explode(F.array_distinct(words)).alias("word")).groupBy("word").agg(F.count("*").alias("texts"))
    held = held.filter(F.col("texts") >= fewest).orderBy(F.desc("texts"), "word").limit(most)
    return [row["word"] for row in held.collect()]


def guess_cost(value: str, ranks: dict[str, int] = RANKS) -> float:
    """log10 of the guesses that a value takes, by its cheapest cut into segments; ``ranks`` numbers common words."""
    size, lower = len(value), value.lower()
    best = [0.0] + [float("inf")] * size
    repeat = walk = 0  # ends of the runs that position i lies in
    for i in range(size):
        def offer(end: int, cost: float) -> None:
            best[end] = min(best[end], best[i] + cost)

        def offer_run(end: int, kinds: int) -> None:
            # a run may give its last signs to a word; to give up more never pays
            for stop in range(max(i + 3, end - LONGEST), end + 1):
                offer(stop, log10(kinds * (stop - i)))

        own = value[i]
        offer(i + 1, log10(10 if own.isdigit() else 26 if own.isalpha() else 33))
        for end in range(i + 3, min(size, i + LONGEST) + 1):
            if rank := ranks.get(lower[i:end]):
                offer(end, log10(rank + 1) + log10(2) * (value[i:end] != lower[i:end]))
        if date := DATE.match(value, i):
            offer(i + 4, log10(150))
            if date["month"]:
                offer(date.end("month"), log10(150 * 12))
            if date["day"]:
                offer(date.end("day"), log10(150 * 12 * 31))
        repeat, walk = max(repeat, i + 1), max(walk, i + 1)
        while repeat < size and value[repeat] == own:
            repeat += 1
        while walk < size and lower[walk - 1 : walk + 1] in NEXT_KEYS:
            walk += 1
        offer_run(repeat, 95)
        offer_run(walk, 94 * 2)
    return best[size]


def find_spans(text: str, hardest: float, ranks: dict[str, int] = RANKS) -> list[tuple[int, int, str]]:
    """Start, end and kind of all secrets, by start and then by the order of kinds."""
    order = {kind: k for k, (kind, *_) in enumerate(FORMATS)} | {"guess": len(FORMATS)}
    found = [(*m.span(), kind) for kind, pattern, group, least in FORMATS for m in pattern.finditer(text)
             if len(m[group]) >= least]
    known = sorted(found)
    starts, reach = [a for a, _, _ in known], list(accumulate((b for _, b, _ in known), max))
    for m in CONTEXT.finditer(text):
        value = m[m.lastgroup]
        if m.lastgroup == "bare":  # marks that close a sentence
            value = value.rstrip(".,;:!?\"')")
        start, end = m.start(m.lastgroup), m.start(m.lastgroup) + len(value)
        before = bisect_right(starts, start)
        covered = before and reach[before - 1] >= end
        if not covered and len(value) >= 6 and guess_cost(value, ranks) >= hardest:
            found.append((start, end, "guess"))
    return sorted(found, key=lambda s: (s[0], order[s[2]]))


def find_secrets(docs: DataFrame, hardest: float = 8.0) -> DataFrame:
    """All rows and columns of ``docs`` with ``secrets``: start, end (exclusive, in characters) and kind of each.

    Kinds are ``assign``, ``access`` and ``hex``, which may overlap, and ``guess`` for
    values after a credential word that none of them covers completely and that
    take at least 10 ** ``hardest`` guesses. A null text has none. A column named
    ``secrets`` is replaced.
    """
    ranks = dict(RANKS)
    for word in common_words(docs):
        ranks.setdefault(word, len(ranks) + 1)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # bounded by the most words that common_words gives

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        for block in text_blocks(batches):
            spans = [[dict(zip(("start", "end", "kind"), s)) for s in find_spans(text or "", hardest, shared.value)]
                     for text in block.rows.column("text").to_pylist()]
            yield with_arrays(block.rows, {"secrets": pa.array(spans, kind)})

    return docs.mapInArrow(scan, with_fields(docs.schema, SPANS))
