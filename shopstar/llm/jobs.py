"""The operators of this subpackage applied to the tables of a folder.

Each job takes a session and the folder with ``documents.parquet`` and its
companions, and returns one row per document, piece or match.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm import (credentials, decontamination, filter_audit, line_dedup, merkle, packing, personal_data,
                          repeated_passages, sharding, similar_texts, token_files, toxicity, vector_search)
from shopstar.llm.scratch import Scratch


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    pieces = packing.cut_documents(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"))
    return packing.pack(pieces)


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Writes the corpus to compressed token files and reports what they hold per document."""
    path = f"{Scratch(spark).path}/tokens"
    token_files.write_token_files(_table(spark, root, "documents"), path, _tokenizer("word_bpe_49k.json"))
    return token_files.read_documents(spark, path)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents with the words and benchmark items that they share with the benchmark."""
    found = decontamination.find_benchmark_passages(
        _table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark"))
    items = F.concat_ws(",", F.sort_array(F.col("items").cast("array<string>")))
    return found.select("doc_id", "n_words", "n_hit",
                        F.size("items").cast("bigint").alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and a digest of each document after repeated lines are gone."""
    kept = line_dedup.drop_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the largest inner products, for every twentieth vector."""
    vectors = vector_search.scaled(_table(spark, root, "embeddings"))
    return vector_search.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place in 16 shards of nearly equal bytes."""
    placed = sharding.assign_shards(_table(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from labels of two thirds of them; the rest is held out."""
    docs, labels = _table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "labels")
    model = toxicity.train(docs, labels.filter(~_held_out()))
    return toxicity.score(docs, model).select("doc_id", _held_out().alias("held_out"), "score",
                                              (F.col("score") >= TOXIC).cast("int").alias("predicted"))


TOXIC = 0.7


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 80 % or more."""
    return similar_texts.group_similar(_table(spark, root, "documents"))


def _joined(spans, kinds: list[str]):
    """``kind:start:end`` of spans by start and then by the order of kinds, comma-separated."""
    order = F.array(*map(F.lit, kinds))
    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["end"], s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    found = personal_data.find_personal_data(_table(spark, root, "documents"))
    kinds, checked = personal_data.KINDS, F.col("checked")
    return found.select("doc_id", *(_count(checked, kind) for kind in kinds),
                        F.sha2(_joined(checked, kinds), 256).alias("base_sha256"),
                        _joined(F.concat("checked", "added"), kinds).alias("spans"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds passwords, access keys and other secrets."""
    found = credentials.find_secrets(_table(spark, root, "documents").select("doc_id", "text"))
    kinds = [kind for kind, *_ in credentials.FORMATS]
    known = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select("doc_id", *(_count(known, kind) for kind in kinds),
                        F.sha2(_joined(known, kinds), 256).alias("base_sha256"),
                        _joined(F.col("secrets"), [*kinds, "guess"]).alias("spans"))


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Which documents a hash tree still proves after some texts lost their capitals, with each proof's digest."""
    text, scratch = F.col("text"), Scratch(spark)
    digest = lambda shown: merkle.record_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), shown)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    docs = _table(spark, root, "documents").select(
        "doc_id", "lang", digest(text).alias("leaf"), F.when(changed, digest(lowered)).alias("changed"))
    manifest = merkle.build_manifest(docs, "lang", "doc_id", scratch)
    found = merkle.climb(manifest, F.coalesce("changed", "leaf"), scratch)
    shown = lambda digest: F.lower(F.hex(digest))
    root_digest = F.lit(manifest.root and manifest.root.hex())
    return found.select("doc_id", shown("leaf").alias("leaf"), shown("subroot").alias("subroot"), root_digest.alias("root"),
                        F.col("proof").alias("proof_sha256"), shown("folded").alias("folded_root"),
                        (shown("folded") == root_digest).alias("verified"))


SPACES = r"[\x20\x09-\x0D]+"


def quality_filters() -> dict:
    """What rejects a text: too few words, too few different ones, many capitals, signs of code or markup."""
    text = F.col("text")
    words = F.filter(F.split(text, SPACES), lambda word: word != "")
    return {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": F.length(F.regexp_replace(text, "[^A-Z]+", "")) * 100 > F.length(text) * 2,
        "D": text.rlike("[#$%&*|]"),
    }


def filter_orders(spark: SparkSession, root: str, files_at_once: int | None = None) -> DataFrame:
    """What four text filters and the removal of repeated texts (E) take away per source, in each of their orders."""
    stored = _table(spark, root, "documents").select("doc_id", "text", "source")
    reader = spark.readStream.schema(stored.schema)
    reader = reader.option("maxFilesPerTrigger", files_at_once) if files_at_once else reader.option("maxBytesPerTrigger", 64 << 30)
    files = f"{root}/documents.parque[t]"  # a stream reads a single file only by a pattern
    counts = filter_audit.count_masks(reader.parquet(files), _table(spark, root, "labels"), "source",
                                      quality_filters(), Scratch(spark), stored.count())
    return filter_audit.audit_orders(counts, "ABCDE")


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and a digest of each document after passages of 50 words and more from earlier ones are gone."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    kept = repeated_passages.drop_repeated_passages(docs, Scratch(spark))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
