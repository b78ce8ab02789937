"""The hash tree against a plain tree over the same rows."""

from __future__ import annotations

import hashlib
import zlib

from pyspark.sql import functions as F

from shopstar.llm import jobs, merkle
from shopstar.llm.scratch import Scratch
from texts import ODD, SCHEMA


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(level: list[str], at: int, own: str) -> tuple[str, str, list[str]]:
    """The true top, the top that ``own`` leads to, and the digests beside the path."""
    beside = []
    while len(level) > 1:
        first = at - at % 8
        run = level[first : first + 8]
        beside += run[: at % 8] + run[at % 8 + 1 :]
        own = h(*run[: at % 8], own, *run[at % 8 + 1 :])
        level, at = [h(*level[i : i + 8]) for i in range(0, len(level), 8)], at // 8
    return level[0], own, beside


def lowered(text):
    return text and "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected(rows):
    """Rows are (doc_id, text, lang, source, n_chars)."""
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {g: sorted(((r[0] is not None, r[0] or 0, leaf((r[0], r[3], r[2], r[4], r[1])), r) for r in rows if r[2] == g),
                       key=lambda x: x[:3]) for g in langs}
    subroots = [climb([x[2] for x in trees[g]], 0, "")[0] for g in langs]
    out = []
    for rank, g in enumerate(langs):
        leaves = [x[2] for x in trees[g]]
        for at, (*_, own, r) in enumerate(trees[g]):
            changed = r[0] is not None and zlib.crc32(str(r[0]).encode()) % 3 == 0
            claimed = leaf((r[0], r[3], r[2], r[4], lowered(r[1]))) if changed else own
            subroot, folded, beside = climb(leaves, at, claimed)
            root, folded, above = climb(subroots, rank, folded)
            out.append((r[0], own, subroot, root, h(*beside, *above), folded, folded == root))
    return sorted(out, key=str)


def check(spark, tmp_path, rows, **extra):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumns(extra)
    docs.write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
    found = jobs.document_proofs(spark, str(tmp_path))
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(rows)


def test_proofs_match_a_plain_tree(spark, tmp_path):
    texts = [*ODD, "MIXED Case É", *(f"Text {i}" for i in range(700))]
    langs = [None, "", "de", "en", "en", "en", "fr", "ja", "ko", "pt", "zh", "é"]
    rows = [(i * 7 % 5003, t, langs[i % 12] if i < 80 else "en", None if i % 4 else "web", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, "no id", "en", None, None), (None, None, None, None, None)]
    # columns of the operator's own names, made up to clash
    check(spark, tmp_path, rows, place=F.lit(1), parent=F.lit("x"), rank=F.lit(2), size=F.lit(3), leaf=F.lit(None))


def test_small_trees(spark, tmp_path):
    for n, (langs, count) in enumerate([(["en"], 1), (["en"], 9), (["en", None], 2), ([str(i) for i in range(9)], 9)]):
        check(spark, tmp_path / str(n), [(i, f"A{i}", langs[i % len(langs)], "web", 2) for i in range(count)])


def test_no_rows(spark, tmp_path):
    check(spark, tmp_path, [])


def test_only_the_true_digest_leads_to_the_root(spark):
    rows = spark.range(100).withColumn("leaf", merkle.record_digest(F.col("id"))).withColumn("kind", F.col("id") % 3)
    scratch = Scratch(spark)
    manifest = merkle.build_manifest(rows, "kind", "id", scratch)
    swapped = F.when(F.col("id") == 42, merkle.record_digest(F.lit(43))).otherwise(F.col("leaf"))
    wrong = merkle.climb(manifest, swapped, scratch).filter(F.col("folded") != F.lit(manifest.root))
    assert [r.id for r in wrong.collect()] == [42]
