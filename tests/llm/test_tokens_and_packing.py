"""Tokenization by pieces, packing into sequences and token files, against whole texts encoded one by one."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shopstar.llm import packing, token_files, tokens
from shopstar.llm.textblocks import text_blocks
from shopstar.llm.tokens import encode_block, load_tokenizer
from texts import ODD, documents, prose

TEXTS = ODD + [prose(i, 3 ** (i % 8)) for i in range(120)] + [prose(7, 9000), "one <|endoftext|>two"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(name, monkeypatch):
    pick = random.Random(3)
    signs = ["a", "B", "é", "ß", "'s", "'", "1", "23", ".", ",", " ", "  ", "\n", "\t", " ", "　", "́",
             "中", "😀", "I", "̇", "Å", "K", "̊", "\v", "\r", "Σ", "İ", "=", "̸", "\x85", "\x1c", "<|endoftext|>", "×", "각",
             "<|EndOfText|>", "<|startoftext|>", "<|endof", "text|>"]
    texts = ["".join(pick.choices(signs, k=pick.randrange(30))) for _ in range(5000)]
    encoder, plain = load_tokenizer(path(name)), Tokenizer.from_file(path(name))
    monkeypatch.setattr(tokens, "REMEMBERED", 8000)
    for block in text_blocks([pa.record_batch({"text": texts})], limit=20_000):
        ids, edges = encode_block(encoder, block)
        whole = plain.encode_batch(block.rows["text"].to_pylist(), add_special_tokens=False)
        assert [x.ids for x in whole] == [ids[a:b].tolist() for a, b in zip(edges[:-1], edges[1:])]


@pytest.mark.parametrize("name,token", [("byte_bpe_50k.json", 50256), ("word_bpe_49k.json", 49407)])
def test_the_string_of_an_added_token_is_one_id(name, token):
    block = next(text_blocks([pa.record_batch({"text": ["one<|endoftext|>two", "<|ENDOFTEXT|>"]})]))
    ids, edges = encode_block(load_tokenizer(path(name)), block)
    assert ids[: edges[1]].tolist().count(token) == 1 and edges[1] == 3
    assert token not in ids[edges[1] :]


def test_every_token_lands_once_and_sequences_have_no_gaps(spark):
    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    pieces = packing.cut_documents(documents(spark, TEXTS), path("byte_bpe_50k.json"), capacity=100, keep_ids=True)
    rows = packing.pack(pieces, capacity=100).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert b"".join(r.ids for r in own) == np.array(ids, "<u4").tobytes()
        assert [r.ids_crc32 for r in own] == [crc(ids[r.start : r.start + r.length]) for r in own]
        assert all(r.length == 100 for r in own[1:])
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    assert len(by_sequence) <= 1.05 * sum(r.length for r in rows) / 100 + 2


def test_sum_of_squares_choice_matches_trying_every_gap():
    pick, capacity = random.Random(1), 12
    sizes = [pick.randint(1, capacity) for _ in range(300)]
    gaps = []
    for size, (sequence, offset) in zip(sizes, packing.place(sizes, capacity)):
        def score(k):
            after = [g - size * (i == k) for i, g in enumerate(gaps + [capacity] * (k == len(gaps)))]
            return sum(n * n for g, n in Counter(after).items() if g)
        best = min(score(k) for k in range(len(gaps) + 1) if k == len(gaps) or gaps[k] >= size)
        assert score(sequence) == best
        if sequence == len(gaps):
            gaps.append(capacity)
        assert offset == capacity - gaps[sequence]
        gaps[sequence] -= size


def test_best_fit_matches_trying_every_sequence():
    pick, capacity, gaps = random.Random(2), 20, []
    sizes = [pick.randint(1, capacity) for _ in range(400)]
    for size, (sequence, offset) in zip(sizes, packing.place_tightly(sizes, capacity)):
        least = min((g for g in gaps if g >= size), default=capacity)
        gaps += [capacity] * (sequence == len(gaps))
        assert gaps[sequence] == least and offset == capacity - least
        gaps[sequence] -= size


def test_roomy_sequences_are_filled_anew():
    sizes = np.sort(np.random.default_rng(3).integers(1, 1025, 20_000))[::-1]
    sequence, offset = packing.arrange(sizes, 1024)
    order = np.lexsort((offset, sequence))
    ends = (offset + sizes)[order]
    first = np.append(True, np.diff(sequence[order]) > 0)
    assert (offset[order] == np.where(first, 0, np.append(0, ends[:-1]))).all() and ends.max() <= 1024
    by_one_rule = 1 + max(s for s, _ in packing.place(sizes.tolist(), 1024))
    fewest = max(sizes.sum() / 1024, (sizes > 512).sum())  # no two pieces of over half a sequence share one
    assert len(set(sequence.tolist())) < min(by_one_rule, 1.01 * fewest)


def test_pieces_are_packed_in_groups_of_a_fixed_size(spark):
    pieces = spark.range(1000).selectExpr("id AS doc_id", "0 AS piece", "0L AS start", "1 + id % 60 AS length", "id AS ids_crc32")
    rows = packing.pack(pieces, capacity=60, together=70).collect()
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    assert sorted(r.doc_id for r in rows) == list(range(1000))
    for (a, start, size), (b, offset, _) in zip(places, places[1:]):
        assert offset == (start + size if a == b else 0)


def test_no_documents(spark, tmp_path):
    none = documents(spark, ["x"]).limit(0)
    assert packing.pack(packing.cut_documents(none, path("byte_bpe_50k.json"))).count() == 0
    token_files.write_token_files(none, str(tmp_path / "t"), path("word_bpe_49k.json"))
    assert token_files.read_documents(spark, str(tmp_path / "t")).count() == 0


def test_token_files_give_back_every_document(spark, tmp_path):
    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    token_files.write_token_files(documents(spark, TEXTS), str(tmp_path / "t"), path("word_bpe_49k.json"))
    start = 0
    rows = token_files.read_documents(spark, str(tmp_path / "t")).orderBy("doc_id").collect()
    assert len(rows) == len(TEXTS)
    for row, text in zip(rows, TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)


@pytest.mark.parametrize("size,top", [(0, 5), (1, 1), (9000, 50), (20000, 40000)])
def test_wavelet_matrix_answers_like_a_plain_array(size, top):
    ids = np.random.default_rng(size).integers(0, top, size).astype(np.uint32)
    matrix = token_files.WaveletMatrix.build(ids)
    assert (matrix.ids() == ids).all()
    for position in range(0, size, 977):
        token = int(ids[position])
        places = np.flatnonzero(ids == token)
        assert matrix.token(position) == token
        assert matrix.count(token) == len(places)
        assert matrix.count(token, position) == (places < position).sum()
        assert [matrix.occurrence(token, k) for k in (0, len(places) - 1, len(places))] == [places[0], places[-1], -1]
    assert matrix.count(10**6) == 0
