"""Groups texts whose word shingles overlap by at least a given Jaccard similarity, without missing a pair.

Sets whose sizes may be similar meet in a size band. A band cuts the hash space
of shingles into more segments than two similar sets can differ in, so at least
one segment of them is equal: its hash is a signature both sets have. Three
levels make this hold for every set:

1. segments with two or more shingles, whole;
2. for sets with too few of those: fewer segments, whole and with each shingle
   left out, which also meet when a segment differs by one shingle;
3. for what is still left, mostly tiny sets: single shingles, the first ones in
   hash order of which two similar sets must share one.

Similar sets differ in a bounded number of segments and so share all others. A
set with fewer shared signatures than that has no similar set and is dropped.
The rest are compared exactly, first with the smallest of their signature. Members
that end up in different components meet once more, by their rarer signatures
only: as many of the most frequent as similar sets can spare are left out. A
bitmap of each set then bounds how far two of them differ, and only pairs within
the bound are formed and compared. Each signature first compares its members with
one of them, another one for each signature: near copies, which share many, so
come together in few comparisons. All pairs are formed only of what is still
apart. Copies are one set throughout.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.llm.repeats import add, holds
from shopstar.llm.scratch import Scratch
from shopstar.llm.textblocks import SPACE, Block, find_words, hash_words, mix, text_blocks

SIGNATURES_EACH = 1 << 20  # signatures matched in one task, about
MEMBER_BITS = 27  # size of the filter of sets that share a signature, 16 MB
PARITY_WORDS = 16  # 64-bit words of a set's bitmap; it tells sets of up to some 2,000 shingles apart
LARGE_SET = 1024  # sets of this size have a second bitmap of WIDE_WORDS, for up to some 16,000 shingles
WIDE_WORDS = 128
FEW = 16  # signatures that a set carries to tell whether a pair has met already


@dataclass(frozen=True)
class Similarity:
    """Bounds that follow from |A ∩ B| / |A ∪ B| >= percent / 100, in whole numbers."""

    percent: int = 80

    def overlap(self, total):
        """Least intersection of two similar sets with ``total`` elements together."""
        return -(-self.percent * total // (100 + self.percent))

    def difference(self, total):
        """Most elements that only one of two similar sets with ``total`` together has."""
        return total - 2 * self.overlap(total)

    def largest(self, size):
        """The largest set similar to one of this size."""
        return 100 * size // self.percent


def shingle_sets(block: Block, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, ascending within a text, and where each text's begin."""
    words = find_words(block, ~SPACE)
    hashes, edges = hash_words(block, words), np.searchsorted(words.text, np.arange(len(block) + 1))
    counts = np.diff(edges)
    sums = np.zeros(max(0, len(hashes) - words_each + 1), np.uint64)
    for k in range(words_each):
        sums = mix(sums + np.uint64(k)) + hashes[k : k + len(sums)]
    whole = words.text[: len(sums)] == words.text[words_each - 1 :]
    keys, texts = mix(sums[whole]), words.text[: len(sums)][whole]
    for text in np.flatnonzero((counts > 0) & (counts < words_each)):
        short = counts[text : text + 1].astype(np.uint64)
        for h in hashes[edges[text] : edges[text + 1]]:
            short = mix(short) + h
        keys, texts = np.append(keys, mix(short)), np.append(texts, text)
    order = np.lexsort((keys, texts))
    keys, texts = keys[order], texts[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])
    return keys[new], np.searchsorted(texts[new], np.arange(len(block) + 1))


def set_keys(sets: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One 64-bit key per set; equal sets have equal keys."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)])
    return mix(sums[edges[1:]] - sums[edges[:-1]] + np.diff(edges).astype(np.uint64)).view(np.int64)


def parities(sets: np.ndarray, edges: np.ndarray, words: int = PARITY_WORDS) -> np.ndarray:
    """A bitmap per set: each bit tells whether an odd number of its shingles fall on it.

    Two bitmaps differ in at most as many bits as the sets have shingles that only one holds.
    """
    bits = np.zeros((len(edges) - 1) * words, np.uint64)
    owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    word = (sets % np.uint64(words)).astype(np.int64)
    np.bitwise_xor.at(bits, owner * words + word, np.uint64(1) << (sets // np.uint64(words) % np.uint64(64)))
    return bits


def band(size: np.ndarray) -> np.ndarray:
    """Sizes from 2**b to 2**(b + 1) - 1 form band b."""
    return np.frexp(size.astype(float))[1] - 1


def signatures(sets: np.ndarray, edges: np.ndarray, alike: Similarity) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of all sets, the number of the set that each belongs to, and how many a set shares at least
    with any similar one."""
    sizes = np.diff(edges)
    least = np.full(len(sizes), np.iinfo(np.int64).max)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    last: set[int] = set()
    for ahead in (0, 1):  # a set's own band, and the next if a larger similar set may lie there
        which = np.flatnonzero((sizes > 0) & (band(np.maximum(alike.largest(sizes), 1)) >= band(np.maximum(sizes, 1)) + ahead))
        if not len(which):
            continue
        level, own = band(sizes[which]) + ahead, sizes[which]
        top = np.minimum((2 << level) - 1, alike.largest(own))  # the largest set it may meet here
        differ = np.maximum(alike.difference(own + top), alike.difference(own + top - 1))
        at = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own) + np.repeat(edges[which], own)
        number = np.repeat(np.arange(len(which)), own)

        segments = -(-(2 << level) * 10 // 36)
        sums, size, owner, _ = _segments(sets[at], number, segments, level, 1)
        strong = size >= 2
        found.append((sums[strong], which[owner[strong]]))
        spare = np.bincount(owner[strong], minlength=len(which)) - differ
        least[which] = np.minimum(least[which], np.maximum(spare, 1))
        unsure = spare <= 0

        picked = unsure[number]
        segments = alike.difference(2 * ((2 << level) - 1)) // 2 + 1
        tokens = sets[at][picked]
        sums, size, owner, place = _segments(tokens, number[picked], segments, level, 2)
        large = size >= 3
        without = _finish(sums[place] - mix(tokens), level[number[picked]], 2)
        keep = large[place]
        found.append((_finish(sums, level[owner], 2)[size >= 2], which[owner[size >= 2]]))
        found.append((without[keep], which[number[picked][keep]]))
        covered = 2 * np.bincount(owner[large], minlength=len(which)) > differ
        last.update(which[unsure & ~covered].tolist())
    for k in last:
        own = sets[edges[k] : edges[k + 1]]
        first = own[: len(own) - -(-alike.percent * len(own) // 100) + 1]
        found.append((mix(first + np.uint64(3)), np.full(len(first), k)))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), least
    return *(np.concatenate(x) for x in zip(*found)), least


def _finish(sums: np.ndarray, level: np.ndarray, kind: int) -> np.ndarray:
    return mix(sums + (level.astype(np.uint64) << np.uint64(8)) + np.uint64(kind))


def _segments(tokens, number, segments, level, kind):
    """Sum, size and owner of each segment that has tokens, and each token's segment.

    Tokens ascend within a set, so a segment, a range of the hash space, is a run.
    """
    if not len(tokens):
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, none
    place = ((tokens >> np.uint64(32)) * segments[number].astype(np.uint64)) >> np.uint64(32)
    new = np.ones(len(tokens), bool)
    new[1:] = (place[1:] != place[:-1]) | (number[1:] != number[:-1])
    starts = np.flatnonzero(new)
    sums = np.add.reduceat(mix(tokens), starts)
    owner = number[starts]
    if kind == 1:
        sums = _finish(sums, level[owner], 1)
    return sums, np.diff(np.append(starts, len(tokens))), owner, np.cumsum(new) - 1


def match(docs: DataFrame, buckets: int, words_each: int, alike: Similarity) -> DataFrame:
    """``signature`` and ``key`` of all sets that share a signature with another set."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=2 << 20):
            sets, edges = shingle_sets(block, words_each)
            keys = set_keys(sets, edges)
            copies = np.ones(len(keys), bool)
            copies[np.unique(keys, return_index=True)[1]] = False
            marks, owner, _ = signatures(sets, edges, alike)
            marks, owner = marks[~copies[owner]], keys[owner[~copies[owner]]]
            order = np.lexsort((owner, marks))
            marks, owner = marks[order], owner[order]
            # of sets that meet here already, one goes on to the signature's bucket; all are
            # passed on as they are, spread over the buckets, so no signature floods one task
            new = np.ones(len(marks), bool)
            new[1:] = marks[1:] != marks[:-1]
            met = ~new | np.append(~new[1:], False)
            home = (marks >> np.uint64(33)).astype(np.int64) % buckets
            spread = (mix(owner.view(np.uint64)) >> np.uint64(33)).astype(np.int64) % buckets
            for ready, chosen, bucket in ((False, new, home), (True, met, spread)):
                at = np.flatnonzero(chosen)
                at = at[np.argsort(bucket[at], kind="stable")]
                numbers, starts = np.unique(bucket[at], return_index=True)
                parts = np.split(at, starts[1:]) if len(at) else []
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(numbers, pa.int32()), "met": pa.array([ready] * len(numbers), pa.bool_()),
                    "marks": pa.array([marks[p].tobytes() for p in parts], pa.binary()),
                    "keys": pa.array([owner[p].tobytes() for p in parts], pa.binary())})

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for ready, *arrays in zip(*(batch.column(c).to_pylist() for c in ("met", "marks", "keys"))):
                marks, keys = (np.frombuffer(a, np.int64) for a in arrays)
                if ready:
                    yield pa.RecordBatch.from_arrays([pa.array(marks), pa.array(keys)], names=["signature", "key"])
                else:
                    single.append((marks, keys))
        if single:
            marks, keys = (np.concatenate(x) for x in zip(*single))
            order = np.argsort(marks, kind="stable")
            marks, keys = marks[order], keys[order]
            same = np.append(False, marks[1:] == marks[:-1])
            same |= np.append(same[1:], False)
            yield pa.RecordBatch.from_arrays([pa.array(marks[same]), pa.array(keys[same])], names=["signature", "key"])

    packed = docs.mapInArrow(sign, "bucket int, met boolean, marks binary, keys binary")
    return packed.groupBy("bucket").applyInArrow(meet, "signature bigint, key bigint")


def sets_of(docs: DataFrame, members: np.ndarray, words_each: int, alike: Similarity) -> DataFrame:
    """``key``, ``shingles``, ``parity``, ``wide`` and ``least`` (signatures shared with any similar set) of the sets
    that a filter holds.

    A few others are among them. ``wide``, the second bitmap, is empty for sets that are not large.
    """
    shared = docs.sparkSession.sparkContext.broadcast(members)

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets, edges = shingle_sets(block, words_each)
            keys, first = np.unique(set_keys(sets, edges), return_index=True)
            held = holds(shared.value, mix(keys.view(np.uint64)), MEMBER_BITS)
            own = [sets[edges[k] : edges[k + 1]] for k in first[held]]
            ends, flat = np.cumsum([0, *map(len, own)]), np.concatenate([sets[:0], *own])
            words = np.arange(len(ends)) * PARITY_WORDS
            large = np.diff(ends) >= LARGE_SET
            wide = np.cumsum(np.append(0, large * WIDE_WORDS))
            of_large = parities(flat[np.repeat(large, np.diff(ends))], np.append(0, np.cumsum(np.diff(ends)[large])), WIDE_WORDS)
            yield pa.RecordBatch.from_pydict({
                "key": pa.array(keys[held]), "least": pa.array(signatures(flat, ends, alike)[2]),
                "parity": pa.ListArray.from_arrays(pa.array(words, pa.int32()), pa.array(parities(flat, ends).view(np.int64))),
                "wide": pa.ListArray.from_arrays(pa.array(wide, pa.int32()), pa.array(of_large.view(np.int64))),
                "shingles": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))})

    found = docs.mapInArrow(collect, "key bigint, least bigint, parity array<bigint>, wide array<bigint>, shingles array<bigint>")
    return found.groupBy("key").agg(*(F.first(c).alias(c) for c in ("least", "parity", "wide", "shingles")))


def member_filter(keys: DataFrame) -> np.ndarray:
    """A filter of a fixed size that holds all keys."""
    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(1 << (MEMBER_BITS - 3), np.uint8)
        for batch in batches:
            add(held, mix(batch.column("key").to_numpy().view(np.uint64)), MEMBER_BITS)
        yield pa.RecordBatch.from_pydict({"slice": pa.array(range(64), pa.int32()),
                                          "held": pa.array([x.tobytes() for x in np.split(held, 64)], pa.binary())})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = np.zeros(1 << (MEMBER_BITS - 9), np.uint8), 0
        for batch in batches:
            for row in batch.to_pylist():
                held, number = held | np.frombuffer(row["held"], np.uint8), row["slice"]
        yield pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int32()), "held": pa.array([held.tobytes()])})

    form = "slice int, held binary"
    filled = np.zeros((64, 1 << (MEMBER_BITS - 9)), np.uint8)
    for row in keys.mapInArrow(fill, form).groupBy("slice").applyInArrow(join, form).toLocalIterator():
        filled[row["slice"]] = np.frombuffer(row["held"], np.uint8)
    return filled.reshape(-1)


def similar(pairs: DataFrame, sets: DataFrame, alike: Similarity) -> DataFrame:
    """The pairs ``a``, ``b`` of keys whose sets are similar."""
    both = pairs.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        sets.select(F.col("key").alias("b"), F.col("shingles").alias("of_b")), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.filter(common * (100 + alike.percent) >= (F.size("of_a") + F.size("of_b")) * alike.percent).select("a", "b")


def components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``key`` and ``root``, the smallest key that its links reach, of every linked key.

    Each round ties all larger neighbours of a key to its smallest one, then all
    smaller ones; the number of rounds grows with the logarithm of the number of keys.
    """
    edges, before, step = scratch.write(links.select("a", "b").distinct(), f"{name}-0"), None, 0
    while True:
        step += 1
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")
        edges = scratch.write(small.unionAll(least.select("a", F.col("least").alias("b"))).distinct(), f"{name}-{step}")
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("bigint"))).head()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("a").alias("key"), F.col("b").alias("root"))
    return roots.unionAll(roots.select(F.col("root").alias("key"), "root").distinct())


def _with_enough(shared: DataFrame, least: DataFrame) -> DataFrame:
    """Rows of sets that still share as many signatures as similar sets do."""
    enough = shared.groupBy("key").count().join(least, "key").filter("count >= least")
    return shared.join(enough.select("key"), "key", "left_semi").select(shared.columns)


def _rarest(members: DataFrame, least: DataFrame) -> DataFrame:
    """Rows of each set without its ``least - 1`` most frequent signatures.

    Similar sets share ``least`` signatures or more. The rarest of these has at least
    ``least - 1`` more frequent ones beside it in both sets, so it stays in both.
    """
    often = members.groupBy("signature").agg(F.count("*").alias("often"))
    order = Window.partitionBy("key").orderBy(F.desc("often"), "signature")
    ranked = members.join(often, "signature").withColumn("rank", F.row_number().over(order))
    return ranked.join(least, "key").filter("rank >= least").select(members.columns)


def _several_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members, with their ``root``, of the signatures whose members are in different components."""
    rooted = members.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    ends = rooted.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    return rooted.join(ends.filter("low < high"), "signature", "left_semi")


def _one_each(members: DataFrame) -> DataFrame:
    """One member of each signature, out of the component that most of its members are in.

    It is picked by a hash, so that a set meets different ones by its signatures.
    """
    by_root = members.groupBy("signature", "root").agg(
        F.count("*").alias("often"), F.min_by("key", F.xxhash64("key", "signature")).alias("key"))
    picked = by_root.groupBy("signature").agg(F.max_by("key", "often").alias("key"))
    return members.join(picked, ["signature", "key"], "left_semi")


def _with_few(members: DataFrame) -> DataFrame:
    """Members with ``few``, the smallest signatures of their set."""
    own = members.groupBy("key").agg(F.slice(F.array_sort(F.collect_set("signature")), 1, FEW).alias("few"))
    return members.join(own, "key")


def _apart(members: DataFrame, others: DataFrame, alike: Similarity) -> DataFrame:
    """Pairs ``a``, ``b`` of a member and another one of its signature, in different components, whose bitmaps allow
    them to be similar.

    Where both sides are all members, they come ``_with_few``: a pair is then formed once, not by each of the many
    signatures that both have. It is left to a smaller one if both carry that.
    """
    other = others.select("signature", *(F.col(c).alias(f"other_{c}") for c in others.columns if c != "signature"))
    most = (F.col("size") + F.col("other_size")) * (100 - alike.percent)
    bits = sum(F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("other_parity")[k])) for k in range(PARITY_WORDS))
    wide = F.aggregate(F.zip_with("wide", "other_wide", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    both_large = (F.col("size") >= LARGE_SET) & (F.col("other_size") >= LARGE_SET)
    near = (bits * (100 + alike.percent) <= most) & (~both_large | (wide * (100 + alike.percent) <= most))
    if "few" in members.columns:
        met = F.array_min(F.array_intersect("few", "other_few"))
        near &= (F.col("key") < F.col("other_key")) & (F.coalesce(met, "signature") >= F.col("signature"))
    pairs = members.join(other, "signature").filter("root != other_root").filter(near)
    return pairs.select(F.least("key", "other_key").alias("a"), F.greatest("key", "other_key").alias("b"))


def group_similar(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Words are runs of anything but white space, with A-Z lower-cased. A text of
    fewer than ``words_each`` words is one shingle. ``component_id`` is the smallest
    ``doc_id`` that links reach; a null, empty or blank text is linked with nothing.
    Rows that share a ``doc_id`` are linked by their texts only. Shingles and sets
    are told apart by 64-bit hashes.
    """
    scratch, alike = Scratch(docs.sparkSession), Similarity(percent)
    texts = docs.select("doc_id", "text")

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets, edges = shingle_sets(block, words_each)
            yield pa.RecordBatch.from_pydict({"doc_id": block.rows.column("doc_id"), "n_shingles": np.diff(edges),
                                              "key": set_keys(sets, edges)})

    sizes = scratch.write(texts.mapInArrow(measure, "doc_id bigint, n_shingles bigint, key bigint"), "sizes")
    shingles = sizes.agg(F.sum("n_shingles")).head()[0] or 0
    filled = texts.filter("length(text) > 0")
    matched = scratch.write(match(filled, shingles // SIGNATURES_EACH + 1, words_each, alike).distinct(), "matched")
    sets = scratch.write(sets_of(filled, member_filter(matched.select("key")), words_each, alike), "sets")
    least = sets.select("key", "least")
    shared = scratch.write(_with_enough(matched, least), "shared")

    first = shared.groupBy("signature").agg(F.min("key").alias("a"), F.count("*").alias("members"))
    pairs = shared.join(first, "signature").filter("key > a").select("a", F.col("key").alias("b")).distinct()
    links = scratch.write(similar(pairs, sets, alike), "links")
    roots = scratch.write(components(links, scratch, "first"), "roots")

    # members of a signature that are not in one component yet are compared with another one of them, then with all
    members = shared.join(first.filter("members > 2"), "signature").filter("key > a").select("signature", "key")
    members = _several_roots(members, roots).select("signature", "key")
    bitmaps = sets.select("key", F.size("shingles").alias("size"), "parity", "wide")
    members = scratch.write(_rarest(_with_enough(members, least), least).join(bitmaps, "key"), "members")
    for name in ("one", "another", "all"):
        left = _several_roots(members, roots)
        left, others = (_with_few(left),) * 2 if name == "all" else (left, _one_each(left))
        more = scratch.write(similar(_apart(left, others, alike).distinct(), sets, alike), f"more-{name}")
        if more.head():
            links = links.unionAll(more)
            roots = scratch.write(components(links, scratch, name), f"roots-{name}")

    # keys lead back to documents: the smallest id of all copies in a component names it
    rooted = sizes.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    names = rooted.groupBy("root").agg(F.min("doc_id").alias("component"))
    linked = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return rooted.join(names, "root").select("doc_id", "n_shingles", linked.alias("component_id"))
