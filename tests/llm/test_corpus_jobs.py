"""The jobs and the corpus pipeline over a small folder of tables whose texts are made up here."""

from __future__ import annotations

import hashlib
import random

import pytest

import corpus_pipeline
from shopstar.llm import jobs
from texts import ODD, documents, prose

HEADING = "Read this notice before you go on\n"
PLANTED = 20  # documents of each kind


def near_copy(text: str, seed: int) -> str:
    words = text.split(" ")
    words[random.Random(seed).randrange(len(words))] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean documents 0 to 199; copies, near copies, toxic texts and benchmark passages after them."""
    root = str(tmp_path_factory.mktemp("corpus"))
    clean = [prose(i, 150, 5000).replace("\n", " ") for i in range(200)]
    passage = prose(900, 40, 5000).replace("\n", " ")
    toxic = [prose(300 + i, 60, 5000) + " you utter worthless fool " + prose(400 + i, 60, 5000) for i in range(PLANTED)]
    texts = [*clean, *clean[:PLANTED], *(near_copy(t, i) for i, t in enumerate(clean[20 : 20 + PLANTED])), *toxic,
             *(prose(500 + i, 80, 5000).replace("\n", " ") + passage for i in range(PLANTED)), *ODD,
             *(HEADING + prose(600 + i, 90, 5000) for i in range(PLANTED))]
    docs = documents(spark, texts)
    docs.write.parquet(f"{root}/documents.parquet")
    bad = range(240, 240 + PLANTED)
    spark.createDataFrame([(i, int(i in bad), 1) for i in range(len(texts))], "doc_id bigint, toxic int, quality int").write.parquet(
        f"{root}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, texts


def test_every_stage_works_on_what_the_one_before_kept(spark, folder):
    root, texts = folder
    docs, kept = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, root).cache()
        assert after.columns == docs.columns
        kept[name], docs = {r.doc_id: r.text for r in after.collect()}, after
    assert not set(range(240, 260)) & set(kept["toxicity"]) and set(range(240)) <= set(kept["toxicity"])
    lines = kept["line_dedup"]
    assert sum(HEADING.strip() in (t or "") for t in lines.values()) == 1
    assert all(lines[i] == texts[i] for i in range(200))
    assert set(range(200)) <= set(kept["near_duplicates"])
    assert not set(range(200, 220)) & set(lines), "all their lines are in earlier documents"
    assert set(range(280, 280 + len(ODD) - 1)) <= set(lines), "blank from the start"
    assert not set(range(220, 240)) & set(kept["near_duplicates"])
    assert not set(range(260, 280)) & set(kept["decontamination"]) and set(range(200)) <= set(kept["decontamination"])

    packed = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id for r in packed} == set(kept["decontamination"])
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    for (one, at, length), (other, start, _) in zip(places, places[1:]):
        assert start == (at + length if one == other else 0)


def test_digests_of_lines_benchmark_and_passages(spark, folder):
    root, texts = folder
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    lines = {r.doc_id: r for r in jobs.without_repeated_lines(spark, root).collect()}
    assert len(lines) == len(texts)
    assert (lines[3].n_dropped, lines[3].kept_sha256) == (0, sha(texts[3]))
    assert (lines[200].n_lines, lines[200].n_dropped, lines[200].kept_sha256) == (1, 1, sha(""))
    found = {r.doc_id: r for r in jobs.benchmark_passages(spark, root).collect()}
    assert [i for i, r in found.items() if r.contaminated] and {i for i, r in found.items() if r.contaminated} == set(range(260, 280))
    assert (found[260].n_hit, found[260].n_items, found[260].items_sha256) == (40, 1, sha("1"))
    assert (found[0].n_items, found[0].items_sha256) == (0, sha(""))


def test_joined_spans_are_ordered_by_start_and_kind(spark, tmp_path):
    # an address and numbers made up for the test
    text = "me@site.org 10.0.0.1 +1 (212) 555-0100 password=0123456789abcdef01234567"
    documents(spark, [text, None]).write.parquet(f"{tmp_path}/documents.parquet")
    row, empty = jobs.personal_data_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    exact = "email:0:11,ip:12:20,phone:21:38"
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 0, 1)
    assert row.base_sha256 == hashlib.sha256(exact.encode()).hexdigest() and row.spans.startswith(exact)
    assert (empty.n_email, empty.spans, empty.base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
    row = jobs.secret_spans(spark, str(tmp_path)).orderBy("doc_id").first()
    assert row.spans == "assign:39:72,hex:48:72" and (row.n_assign, row.n_access, row.n_hex) == (1, 0, 1)
