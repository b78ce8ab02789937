"""A hash tree over the rows of a table, and proofs that single rows belong to it.

Every row is a leaf. The leaves of a group (such as a language) are combined
eight at a time until one digest is left, the group's own; the groups' digests
are combined in the same way into the root. Each combined run is stored as a row
that names its parent, so a recursive query climbs from any leaf to the root,
collecting the digests beside its path. Whoever keeps only the root can then
tell whether a row is still what it was.

Digests are SHA-256; a combined one is taken over the hexadecimal texts of its
parts. They are kept as 32 bytes each, which halves what the climb carries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.llm.scratch import Scratch
from shopstar.session import shuffle_partitions

WIDTH = 8        # digests combined into one
LEVEL = 1 << 50  # a node's number: its level, then its place within the level
UPPER = 32       # levels from here on combine groups
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

#: Ascends one level a step, which appends a row: ``folded`` is what the path so far comes to and ``beside`` the
#: digests next to its last node. The rows of a leaf are put together at the end, so no step carries earlier digests on.
CLIMB_SQL = """
WITH RECURSIVE climb AS (
    SELECT place, 0 AS step, parent, slot, claimed AS folded, X'' AS beside FROM {leaves}
    UNION ALL
    SELECT c.place, c.step + 1, n.parent, n.slot,
           unhex(sha2(lower(hex(concat(substring(n.digests, 1, 32 * c.slot), c.folded,
                                       substring(n.digests, 32 * c.slot + 33)))), 256)),
           concat(substring(n.digests, 1, 32 * c.slot), substring(n.digests, 32 * c.slot + 33))
    FROM climb c JOIN {nodes} n ON c.parent = n.node
)
SELECT place, max_by(folded, step) AS folded,
       sha2(lower(hex(aggregate(sort_array(collect_list(struct(step, beside))), X'', (all, s) -> concat(all, s.beside)))), 256)
       AS proof
FROM climb GROUP BY place
"""


def record_digest(*values: Column) -> Column:
    """SHA-256 of the values end to end: ``-`` for a null, else the UTF-8 length, a colon and the text."""
    texts = [value.cast("string") for value in values]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                                     for t in texts]), 256))


def numbered(rows: DataFrame, order: list[str], column: str, scratch: Scratch, name: str) -> DataFrame:
    """``rows`` with their places from 0 in this order, nulls first, without sorting them in one task.

    The sorted rows are written with their partition and their place in it; a table of one row a partition
    then gives the place where each partition begins.
    """
    ranged = rows.repartitionByRange(shuffle_partitions(rows.sparkSession), *order).sortWithinPartitions(*order)
    ranged = scratch.write(ranged.withColumn("_row", F.monotonically_increasing_id()), name)
    part = F.shiftright("_row", 33)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows")).collect()  # one row a partition
    begins, place = {}, 0
    for size in sorted(sizes):
        begins[size["_part"]] = place
        place += size["_rows"]
    starts = rows.sparkSession.createDataFrame(list(begins.items()), "_part bigint, _begin bigint")
    return (ranged.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(column, F.col("_begin") + F.col("_row").bitwiseAND((1 << 33) - 1)).drop("_row", "_part", "_begin"))


@dataclass
class Manifest:
    """The stored tree.

    ``leaves`` are the rows with ``place`` (their number in the order of the tree), ``parent`` and ``slot``;
    ``nodes`` has a row per combined run: ``node``, its own ``parent`` and ``slot``, and the ``digests`` it combines;
    ``groups`` has the digest ``subroot`` of each group.
    """

    leaves: DataFrame
    nodes: DataFrame
    groups: DataFrame
    root: bytes | None


def _parent(level: int, base: Column, at: Column) -> Column:
    return F.lit((level + 1) * LEVEL) + base + F.floor(at / WIDTH)


def _combine(scratch: Scratch, tree: DataFrame, level: int, top: Column, top_slot: Column) -> tuple[list[DataFrame], DataFrame]:
    """Combines digests level by level until each base has one left. Returns the runs and what was left.

    ``tree`` has ``base`` (where a group's numbers begin), ``size`` (its digests at the start), ``at`` (0 up to the
    size) and ``digest``. The last run of a group gets ``top`` and ``top_slot`` for its parent and slot.
    """
    runs, left, size = [], [], F.col("size")
    most = tree.agg(F.max("size")).first()[0] or 0
    while most > 1:
        left.append(tree.filter(size <= 1))
        run = (tree.filter(size > 1).groupBy("base", "size", "rank", F.floor(F.col("at") / WIDTH).alias("run"))
               .agg(F.sort_array(F.collect_list(F.struct("at", "digest"))).alias("parts")))  # at most WIDTH of them
        digests = F.aggregate("parts", F.lit(b""), lambda a, part: F.concat(a, part["digest"]))
        level, above = level + 1, F.ceil(size / WIDTH)
        run = run.select(
            (F.lit(level * LEVEL) + F.col("base") + F.col("run")).alias("node"),
            F.when(above > 1, _parent(level, F.col("base"), F.col("run"))).otherwise(top).alias("parent"),
            F.when(above > 1, F.col("run") % WIDTH).otherwise(top_slot).cast("int").alias("slot"),
            digests.alias("digests"), "base", above.alias("size"), "rank", F.col("run").alias("at"))
        run = scratch.write(run.withColumn("digest", F.unhex(F.sha2(F.lower(F.hex("digests")), 256))), f"level-{level}")
        runs.append(run.select("node", "parent", "slot", "digests"))
        tree, most = run.select("base", "size", "rank", "at", "digest"), -(-most // WIDTH)
    for rest in left:
        tree = tree.unionByName(rest.select(tree.columns))
    return runs, tree


def build_manifest(rows: DataFrame, group: str, order: str, scratch: Scratch) -> Manifest:
    """The tree over ``rows``, which bring their digest in ``leaf`` (32 bytes). Their other columns stay with the leaves,
    but for those named like the tree's own (``place``, ``parent``, ``slot``, ``base``, ``size``, ``rank``, ``at``).

    Groups ascend by the text of ``group``, a null first; leaves by ``order``, nulls first, and then by their digest,
    so repeated rows are leaves side by side. A group of one leaf has that leaf as its digest, and a single group's
    digest is the root. An empty table has no root. One group may hold most rows: only runs of eight meet in a task.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = rows.withColumn("group_key", key).drop("place", "parent", "slot", "base", "size", "rank", "at")
    digests = scratch.write(rows, "digests")  # the sort looks at its input twice
    leaves = numbered(digests, ["group_key", order, "leaf"], "place", scratch, "leaves")
    groups = leaves.groupBy("group_key").agg(F.min("place").alias("base"), F.count(F.lit(1)).alias("size"))
    groups = scratch.write(numbered(groups, ["group_key"], "rank", scratch, "group-order"), "groups")
    many = groups.count()
    top = F.lit((UPPER + 1) * LEVEL) + F.floor(F.col("rank") / WIDTH) if many > 1 else F.lit(None).cast("bigint")
    top_slot = F.col("rank") % WIDTH

    at = F.col("place") - F.col("base")
    leaves = leaves.join(groups, "group_key").select(
        *[c for c in leaves.columns if c != "group_key"], "base", "size", "rank", at.alias("at"),
        F.when(F.col("size") > 1, _parent(0, F.col("base"), at)).otherwise(top).alias("parent"),
        F.when(F.col("size") > 1, at % WIDTH).otherwise(top_slot).cast("int").alias("slot"))
    leaves = scratch.write(leaves, "placed")
    tree = leaves.select("base", "size", "rank", "at", F.col("leaf").alias("digest"))
    lower, subroots = _combine(scratch, tree, 0, top, top_slot)
    subroots = scratch.write(subroots.select("rank", "digest"), "subroots")
    tree = subroots.select(F.lit(0).cast("bigint").alias("base"), F.lit(many).cast("bigint").alias("size"),
                           F.lit(0).cast("bigint").alias("rank"), F.col("rank").alias("at"), "digest")
    upper, root = _combine(scratch, tree, UPPER, F.lit(None).cast("bigint"), F.lit(None).cast("int"))

    nodes = scratch.spark.createDataFrame([], "node bigint, parent bigint, slot int, digests binary")
    for runs in lower + upper:
        nodes = nodes.unionByName(runs)
    root = root.first()
    return Manifest(leaves.drop("base", "size", "at"), scratch.write(nodes, "nodes"),
                    subroots.withColumnRenamed("digest", "subroot"), bytes(root["digest"]) if root else None)


def climb(manifest: Manifest, claimed: Column, scratch: Scratch) -> DataFrame:
    """The leaves with ``subroot``, the root that follows from ``claimed`` (``folded``) and ``proof``.

    ``claimed`` is what a row's digest is now said to be, a column over the leaves. It leads to the root exactly if
    it equals the leaf. ``proof`` is the SHA-256 of the digests beside the path, from the leaf up.
    """
    spark = scratch.spark
    leaves = scratch.write(manifest.leaves.select("place", "parent", "slot", claimed.alias("claimed")), "claims")
    before = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")  # the climb ends at the root; the limit guards against endless recursion
    try:
        climbed = scratch.write(spark.sql(CLIMB_SQL, leaves=leaves, nodes=manifest.nodes), "climbed")
    finally:
        spark.conf.set(ROW_LIMIT, before)
    rows = manifest.leaves.drop("parent", "slot").join(climbed, "place")
    return rows.join(manifest.groups, "rank").drop("place", "rank")
