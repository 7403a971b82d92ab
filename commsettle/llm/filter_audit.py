"""How quality filters interact: what each one removes, alone and after others.

A filter's worth depends on what has run before it. Every document gets one bit
for each filter that it fails, and the documents are counted by combination of
bits. All orders of the filters, and what each filter removes in them, follow
from those few counts; the documents are not filtered again.

One of the failures is to repeat the text of a document with a smaller id. A
left semi join on the text's hash, the text itself and a smaller id finds it.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commsettle.llm.common import possibly_in, written

#: ASCII white space; what lies between is a word.
_SPACE = " \t\n\x0b\f\r"
#: No more than this many hashes are held to be common, and get several partitions each.
COMMON_HASHES = 1000


def text_failures(text: Column) -> dict[str, Column]:
    """Failures that a text shows by itself.

    A: under 200 words. B: under half of the words are distinct. C: over 2 percent
    of the characters are capital letters A-Z. D: holds any of #$%&*|.
    """
    trimmed = F.trim(text, F.lit(_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def later_copies(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """Rows of `texts` (doc_id, text, digest) whose text also stands under a smaller doc_id.

    `hashes` has the digest of every text, one row each. Only texts whose digest
    occurs twice are moved, and a text's first id stands for all its copies on
    the right side. A digest with over a thousandth of all rows is spread over
    several partitions; there can be at most `COMMON_HASHES` of them.
    """
    counted = written(hashes.groupBy("digest").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"), "shared-hashes")
    share = max(hashes.count() // COMMON_HASHES, 10_000)
    common = F.broadcast(counted.where(F.col("copies") > share).select("digest", F.ceil(F.col("copies") / share).cast("int").alias("lanes")))
    suspects = possibly_in(texts, F.col("digest"), counted, F.col("digest"))
    lanes = F.coalesce("lanes", F.lit(1))
    first = suspects.groupBy("digest", "text").agg(F.min("doc_id").alias("first_id")).join(common, "digest", "left")
    first = first.select("digest", "text", "first_id", F.explode(F.sequence(F.lit(0), lanes - 1)).alias("lane"))
    left = suspects.join(common, "digest", "left").withColumn("lane", F.pmod(F.xxhash64("doc_id"), lanes).cast("int")).drop("lanes")
    same = [left[c] == first[c] for c in ("digest", "lane", "text")]
    return left.join(first, [*same, first["first_id"] < left["doc_id"]], "left_semi")


def failure_combinations(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, str]:
    """Documents by part and combination of failures, and the filters' letters in bit order.

    Returns part, failed (bit k for filter k), documents, good, toxic. The last
    filter, E, is the repeated text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text"), F.xxhash64(text).alias("digest"))
    tests = text_failures(F.col("text"))
    bits = sum((F.when(failed, F.lit(1 << k)).otherwise(F.lit(0)) for k, failed in enumerate(tests.values())), F.lit(0))
    keys = ["doc_id", "part", "digest"]
    judged = written(rows.select(*keys, bits.alias("failed")), "failures")
    copies = later_copies(rows, judged.select("digest")).select(*keys, F.lit(1 << len(tests)).alias("failed"), F.lit(0).alias("rows"))
    # Rows that share all keys have one text, so they fail the same filters.
    merged = judged.withColumn("rows", F.lit(1)).unionByName(copies).groupBy(*keys).agg(F.bit_or("failed").alias("failed"), F.sum("rows").alias("rows"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*[F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")])
    counts = merged.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.sum("rows").alias("documents"),
        F.coalesce(F.sum(F.col("rows") * F.col("quality")), F.lit(0)).alias("good"),
        F.coalesce(F.sum(F.col("rows") * F.col("toxic")), F.lit(0)).alias("toxic"),
    )
    return counts, "".join(tests) + "E"


def order_report(counts: DataFrame, letters: str) -> DataFrame:
    """What every filter removes at every step of every order of the filters, by part.

    What a filter does depends only on which filters ran before it, not on their
    order. So the counts are first summed for each (filter, set before it), and
    then given to the orders and steps that have this pair.
    """
    spark, n = counts.sparkSession, len(letters)
    pairs = [(k, before) for k in range(n) for before in range(1 << n) if not before >> k & 1]
    effects = spark.createDataFrame([(failed, k, before) for failed in range(1 << n) for k, before in pairs], "failed int, filter int, before int")
    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, k in enumerate(order, 1):
            steps.append(("".join(letters[i] for i in order), step, k, before))
            before |= 1 << k
    steps = spark.createDataFrame(steps, "filter_order string, step int, filter int, before int")

    own = F.call_function("shiftleft", F.lit(1), F.col("filter"))
    fails = F.col("failed").bitwiseAND(own) != 0
    gone = F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(F.lit(0))).cast("long")

    # In a share of 1/k of all orders a filter is the first of the k that a document fails.
    share = (F.lit(factorial(n)) / F.bit_count("failed")).cast("long")
    found = counts.join(F.broadcast(effects), "failed").groupBy("part", "filter", "before").agg(
        total("documents", ~fails & ~gone).alias("kept"),
        total("documents", fails & ~gone).alias("removed"),
        total("documents", fails & gone).alias("redundant"),
        total("documents", F.col("failed") == own).alias("unique_fails"),
        total("good", fails & ~gone).alias("good_lost"),
        total("toxic", fails & ~gone).alias("toxic_lost"),
        F.sum(F.when(fails, F.col("documents") * share).otherwise(F.lit(0))).cast("long").alias("shapley"),
    )
    return found.join(F.broadcast(steps), ["filter", "before"]).drop("filter", "before").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per part, order of the five filters and step, with what the step removes.

    kept: documents left after the step. removed: those it takes out. redundant:
    those that fail its filter but are gone already. unique_fails: those that
    fail no other filter. good_lost and toxic_lost: removed documents so labelled.
    shapley: documents that the filter removes, summed over all orders.

    A null text is empty and a null part is the empty string. Rows that repeat an
    id and a text are counted each, and none is the other's earlier copy; a row
    without an id is nobody's copy. A document is good or toxic if any of its
    label rows says so. An empty table gives no rows. Other columns are ignored.
    """
    return order_report(*failure_combinations(docs, labels, part_col, id_col, text_col))
