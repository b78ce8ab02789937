"""Finds personal data in texts: exact formats, and spans that a boosted model takes for the same.

Patterns with checks (Luhn digits, number ranges) find e-mail and IP addresses,
card and phone numbers. Wider generators propose any number and any word with a
digit or an @, overlapping each other and those finds. Gradient-boosted trees
learn from the checked finds what personal data looks like by format and context,
and a threshold set on held-out proposals for precision decides which further
spans are added. All of it runs as DataFrame expressions. The matches of a text
become rows, whose places and overlaps are running sums and maxima, so that a
text with many matches takes no more time for each of them.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.llm.scratch import Scratch

# Repeats are possessive and starts are tied to the start of a run where that cannot change a match: time stays
# proportional to the text. \G allows a start right behind the match before.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"(?<![0-9().\x20-])[).\x20-]*+[0-9(][0-9().\x20-]{5,}[0-9]"  # signs before the number are cut off later
WORD = r"(?<![^\s])[^\s0-9@]*+[0-9@][^\s]*+"
KINDS = ["email", "ip", "card", "phone"]
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
CONTEXT = 24  # characters before a span, back to the match before it, that count as its context
NO_SPANS = "CAST(array() AS array<struct<start:int,end:int,kind:string>>)"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.try_to_number(d, F.lit("9")).cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches from left to right with their kind, the length of the text since the last one, and its end."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), values.alias("value"))
    return F.transform(F.filter(pairs, lambda pair: pair["value"].isNotNull()), lambda pair: F.struct(
        F.lit(kind).alias("kind"), F.length(pair["gap"]).alias("gap"), F.right(pair["gap"], F.lit(CONTEXT)).alias("context"),
        pair["value"].alias("value")))


def _passes(kind: Column, value: Column) -> Column:
    """Whether a match meets the check of its kind; proposals have none."""
    digits = _digits(value)
    return (F.when(kind == "ip", value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
            .when(kind == "card", F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", F.length(digits).between(10, 15)).otherwise(True))


def _place(rows: DataFrame) -> DataFrame:
    """One row per match in ``matches`` that passes its check: start, end (exclusive, in characters), kind and more.

    ``known`` tells whether it overlaps a span that keeps to a format.
    """
    one = rows.select("row", F.posexplode("matches").alias("place", "match")).select("row", "place", "match.*")
    one = one.repartition("row")  # all windows and groups below keep this partitioning
    so_far = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    one = one.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(so_far).cast("int"))
    one = one.withColumn("value", F.when(F.col("kind") == "number", F.regexp_replace("value", r"^[).\x20-]+", ""))
                         .otherwise(F.col("value"))).filter(_passes(F.col("kind"), F.col("value")))
    one = one.withColumn("start", F.col("end") - F.length("value"))
    # a span meets an exact one if, of those that start before its end, the farthest reaches past its start
    exact = F.col("kind").isin(KINDS)
    before = Window.partitionBy("row").orderBy(F.when(exact, F.col("start")).otherwise(F.col("end")), exact).rowsBetween(
        Window.unboundedPreceding, 0)
    reach = F.max(F.when(exact, F.col("end"))).over(before)
    return one.select("row", "start", "end", "kind", "value", "context", (F.coalesce(reach, F.lit(0)) > F.col("start")).alias("known"))


def _merge(added: DataFrame) -> DataFrame:
    """Spans of a row that overlap as one; the surest gives the kind."""
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.max("end").over(before) <= F.col("start"), F.lit(True))
    group = F.sum(F.col("apart").cast("int")).over(
        Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0))
    return added.withColumn("apart", apart).withColumn("group", group).groupBy("row", "group").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        F.max_by("kind", F.struct("sure", "kind")).alias("kind"))


def _features(value: Column, context: Column) -> dict[str, Column]:
    """Numbers that describe a proposed span and the text before it."""
    length = F.length(value)
    signs = {"digits": "[^0-9]", "letters": "[^A-Za-z]", "capitals": "[^A-Z]", "dots": "[^.]", "ats": "[^@]",
             "blanks": "[^ ]", "dashes": "[^-]", "brackets": "[^()]", "others": r"[\w .@()-]"}
    counts = {name: F.length(F.regexp_replace(value, other, "")).cast("double") for name, other in signs.items()}
    return counts | {
        "length": length.cast("double"), "starts_with_digit": value.rlike("^[0-9(]").cast("double"),
        "groups": F.size(F.split(value, "[^0-9]+")).cast("double"),
        "named": context.rlike(r"(?i)(?:mail|phone|tel|call|card|visa|address|contact|ip)\W*$").cast("double"),
        "assigned": context.rlike(r"[=:]\s*[\"']?$").cast("double")}


def find_personal_data(docs: DataFrame, most: int = 20_000, precision: float = 0.99) -> DataFrame:
    """``doc_id``, ``checked`` and ``added`` of every row: arrays of spans with start, end and kind.

    ``checked`` holds the finds of exact formats, by kind and then by start; ``added`` the proposals that overlap
    none of them and that the model takes for personal data, joined where they overlap each other. It learns from
    at most ``most`` proposals, up to half of them personal data however rare that is, picked by a hash; its
    threshold is set on all proposals held out from that. It adds nothing if all proposals are alike. A null text
    counts as empty; repeated rows are searched each.
    """
    scratch, text = Scratch(docs.sparkSession), F.coalesce(F.col("text"), F.lit(""))
    marked = F.when(text.rlike("[0-9@]"), text).otherwise("")  # nothing to find in other texts
    patterns = dict(zip(KINDS, (EMAIL, IP, CARD, PHONE))) | {"number": NUMBER, "word": WORD}
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), marked.alias("text"))
    rows = scratch.write(rows.select("doc_id", "row", F.concat(*(
        _matches(F.col("text"), pattern, kind) for kind, pattern in patterns.items())).alias("matches")), "matches")
    spans = scratch.write(_place(rows), "spans")

    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    checked = spans.filter(F.col("kind").isin(KINDS)).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct(number.alias("number"), "start", "end", "kind"))).alias("checked"))
    checked = checked.withColumn("checked", F.transform("checked", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    rows = rows.select("doc_id", "row").join(checked, "row", "left").withColumn("checked", F.coalesce("checked", F.expr(NO_SPANS)))

    features = _features(F.col("value"), F.col("context"))
    proposals = spans.filter(~F.col("kind").isin(KINDS)).select(
        "row", "start", "end", "value", F.col("known").cast("double").alias("label"),
        F.xxhash64("row", "start", "end", "kind").alias("pick"), *(column.alias(name) for name, column in features.items()))
    proposals = scratch.write(VectorAssembler(inputCols=list(features), outputCol="features").transform(proposals).select(
        "row", "start", "end", "value", "label", "features", "pick"), "proposals")

    held_out, others = proposals.filter("pick % 3 = 0"), proposals.filter("pick % 3 != 0")
    alike = [others.filter(F.col("label") == label).select("label", "features", "pick").orderBy("pick").limit(most // 2)
             for label in (0, 1)]
    learned = scratch.write(alike[0].unionAll(alike[1]), "sample")
    if learned.select("label").distinct().count() < 2:
        return rows.select("doc_id", "checked", F.expr(NO_SPANS).alias("added"))
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=1).fit(learned)

    def sure(df: DataFrame) -> DataFrame:
        return model.transform(df).withColumn("sure", F.round(vector_to_array("probability")[1], 3))

    # the lowest threshold above which held-out proposals keep the precision asked for
    levels = sure(held_out).groupBy("sure").agg(F.sum("label").alias("right"), F.count("*").alias("all"))
    threshold, right, total = 1.1, 0.0, 0
    for level in sorted(levels.collect(), key=lambda r: -r["sure"]):
        right, total = right + level["right"], total + level["all"]
        if right >= precision * total:
            threshold = level["sure"]
    value = F.col("value")
    kind = (F.when(value.contains("@"), "email").when(value.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), "ip")
            .when(F.length(_digits(value)) >= 13, "card").otherwise("phone"))
    added = _merge(sure(proposals.filter("label = 0")).filter(F.col("sure") >= threshold).select(
        "row", "start", "end", "sure", kind.alias("kind")))
    added = added.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("added"))
    return rows.join(added, "row", "left").select("doc_id", "checked", F.coalesce("added", F.expr(NO_SPANS)).alias("added"))
