"""Benchmark passages and repeated lines, against plain loops over the same rows."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shopstar.llm import decontamination, line_dedup, repeats, similar_texts
from texts import ODD, documents, prose

ITEMS = [(1, prose(1, 60)), (2, prose(2, 14)), (10, "Three short words"), (11, prose(1, 60)), (12, None), (13, ""),
         (14, "unum"), (None, prose(3, 20)), (2, prose(2, 14)), (15, "a a a a a a a a a a a a")]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage) if item is not None else []
        size = min(10, len(w))
        windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(own), sorted(hit), sorted(found)


def passages():
    one, two = ITEMS[0][1].split(), ITEMS[1][1].split()
    return ODD + [
        prose(50, 700) + " ".join(one[5:40]) + " " + prose(51, 900) + " " + " ".join(two).upper(),
        " ".join(one[:9]), " ".join(one[:10]), "three SHORT, words! unum", " ".join(one[:10] + ["x"] + one[10:]),
        "a " * 40, " ".join(two) * 3, *(prose(i, 400) for i in range(20))]


def test_passages_match_a_plain_search(spark):
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    docs = documents(spark, passages())
    for most_bytes in (1 << 20, 300):  # one pass, and several
        found = decontamination.find_benchmark_passages(docs, items, most_bytes=most_bytes)
        for row in found.collect():
            n, hit, ids = expected(passages()[row.doc_id], ITEMS)
            bits = np.unpackbits(np.frombuffer(row.hits, np.uint8), count=n)
            assert (row.n_words, np.flatnonzero(bits).tolist(), row["items"]) == (n, hit, ids)
            assert row.n_hit == len(hit)


def test_no_items_and_no_documents(spark):
    items, docs = spark.createDataFrame(ITEMS, "item_id bigint, text string"), documents(spark, ["a b"])
    row = decontamination.find_benchmark_passages(docs, items.limit(0)).collect()[0]
    assert (row.n_words, row.n_hit, row["items"]) == (2, 0, [])
    assert decontamination.find_benchmark_passages(docs.limit(0), items).count() == 0


def without_repeats(rows):
    strip = " \t\n\v\f\r"
    key = lambda x: re.sub("[A-Z]+", lambda m: m[0].lower(), x.strip(strip))
    holders = {}
    for i, text in rows:
        if i is not None:
            for line in (text or "").split("\n"):
                holders.setdefault(key(line), set()).add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(key(x)) < 10 or min(holders[key(x)]) == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_repeated_lines_stay_in_the_first_document_only(spark):
    shared = ["A line that is SHARED\t", "  a line that is shared", "short one", "ninechars", "ünïcödé ä line"]
    texts = ODD + [prose(i % 9, 80) + "\n" + "\n".join(shared[: i % 6]) for i in range(40)]
    texts += ["only here, only here\nonly here, only here", "\n".join(shared) + "\n", "é" * 9 + "\n" + "é" * 10,
              "é" * 10 + "\n" + "é" * 9]
    rows = [*enumerate(texts), (None, shared[0]), (5, shared[0]), (5, shared[0])]
    kept = line_dedup.drop_repeated_lines(documents(spark, rows))
    assert "lang" in kept.columns
    assert sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in kept.collect()), key=str) == without_repeats(rows)
    assert line_dedup.drop_repeated_lines(documents(spark, rows).limit(0)).count() == 0


def test_a_line_of_very_many_documents_and_clashing_columns(spark):
    texts = [f"the same heading everywhere\nnumber {i} has its own line\n{'shared by two ' + str(i // 2)}" for i in range(10_050)]
    docs = documents(spark, texts).withColumns({"_lines": F.lit(1), "n_lines": F.lit("x"), "keeper": F.lit(2), "line": F.lit(3)})
    kept = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert [r.n_dropped for _, r in sorted(kept.items())] == [0, 2] + [1, 2] * 5024
    assert (kept[7]["_lines"], kept[7].keeper, kept[7].line, kept[7].n_lines) == (1, 2, 3, 3)
    assert kept[7].text == "number 7 has its own line"


def test_a_repeated_hash_is_always_suspected(spark):
    bits = repeats.filter_bits(1000)
    hashes = np.random.default_rng(0).integers(0, 2**63, 1000).astype(np.uint64)
    batches = [b for part in ([hashes[:600]], [hashes[550:], hashes[990:]]) for b in repeats.fill(part, bits)]
    filters = spark.createDataFrame([r for b in batches for r in b.to_pylist()], repeats.FILTERS)
    held = repeats.holds(repeats.merged(filters, bits), hashes, bits)
    assert held[550:600].all() and held[990:].all()
    assert held.mean() < 0.2


def parity_words():
    """Two words of 2,048 letters that every polynomial hash modulo 2**64 takes for the same."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_words_that_simple_hashes_confuse_are_told_apart(spark):
    one, other = parity_words()
    items = spark.createDataFrame([(1, f"{one} tail")], "item_id bigint, text string")
    docs = documents(spark, [f"{other} tail", f"{one.upper()} tail"])
    found = decontamination.find_benchmark_passages(docs, items)
    assert {r.doc_id: r.n_hit for r in found.collect()} == {0: 0, 1: 2}
    groups = similar_texts.group_similar(documents(spark, [f"{one} a b c d", f"{other} a b c d"]))
    assert {r.doc_id: r.component_id for r in groups.collect()} == {0: 0, 1: 1}


def test_equal_hashes_alone_are_no_occurrence(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "hash_words", lambda block, words: np.ones(len(words.starts), np.uint64))
    batch = lambda name, texts: pa.RecordBatch.from_pydict({name: list(range(len(texts))), "text": texts})
    known = decontamination.build_windows(batch("item_id", ["one two three", "four five six"]), 2)
    found = next(decontamination._search([batch("doc_id", ["zero ONE two", "two one", "five six"])], *known))
    assert found.column("n_hit").to_pylist() == [2, 0, 2] and found.column("items").to_pylist() == [[0], [], [1]]
