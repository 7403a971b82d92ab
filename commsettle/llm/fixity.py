"""Fixity audit of replicated WARC archives with Merkle trees.

Every record is hashed by the task that reads it from its archive. Hashes of the records in each range of
offsets form a leaf, 16 nodes a parent, up to one root per archive. Two copies
compare their roots, then only the children of nodes that differ, and at last
only the records of ranges that differ. Record contents never leave the task
that hashes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commsettle.llm.common import written
from commsettle.llm.warc import hashed_records

RANGE_BYTES = 1 << 16
FANOUT = 16


def _joined(order: Column) -> Column:
    """One hash over the hashes of a group, each with its place, in their order."""
    return F.sha2(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order.alias("at"), F.col("digest")))), lambda x: F.concat_ws(":", x["at"].cast("string"), x["digest"])), "|"), 256).alias("digest")


def merkle_levels(records: DataFrame, height: int) -> list[DataFrame]:
    """Nodes (archive, node, digest) by level; the first holds ranges of offsets, the last the roots."""
    levels = [records.groupBy("archive", F.floor(F.col("offset") / RANGE_BYTES).alias("node")).agg(_joined(F.col("offset")))]
    for _ in range(height):
        levels.append(levels[-1].groupBy("archive", F.floor(F.col("node") / FANOUT).alias("node")).agg(_joined(F.col("node") % FANOUT)))
    return levels


def _differing(one: DataFrame, other: DataFrame) -> DataFrame:
    both = one.join(other.withColumnRenamed("digest", "other"), ["archive", "node"], "full")
    return both.where(~F.col("digest").eqNullSafe(F.col("other"))).select("archive", "node")


def audit(records: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two copies of the same archives.

    Both have archive, record_id, offset, length, digest. Returns archive,
    record_id, offset and length (by the first copy, or else the second) and
    finding: `changed`, `moved` (intact at another offset), `missing` or
    `extra` in the replica. Equal copies, empty ones included, give no row. A
    record that occurs n times in one copy and not in the other gives n rows.
    """
    records, replica = written(records, "records"), written(replica, "replica")
    last = max(t.agg(F.max("offset")).first()[0] or 0 for t in (records, replica)) // RANGE_BYTES
    height = 0
    while last:
        last //= FANOUT
        height += 1
    # Trees are small beside the records: a hash for each range.
    trees = [[written(level, "tree") for level in merkle_levels(t, height)] for t in (records, replica)]
    suspects = _differing(trees[0][-1], trees[1][-1])
    for one, other in list(zip(*trees, strict=True))[-2::-1]:
        parents = suspects.withColumnRenamed("node", "parent")
        below = [t.withColumn("parent", F.floor(F.col("node") / FANOUT)).join(parents, ["archive", "parent"], "left_semi").drop("parent") for t in (one, other)]
        suspects = _differing(*below)

    def within(t: DataFrame) -> DataFrame:
        return t.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(suspects, ["archive", "node"], "left_semi").drop("node")

    a, b = within(records).alias("a"), within(replica).alias("b")
    same = (F.col("a.archive") == F.col("b.archive")) & F.col("a.record_id").eqNullSafe(F.col("b.record_id"))
    finding = (
        F.when(F.col("b.digest").isNull(), "missing")
        .when(F.col("a.digest").isNull(), "extra")
        .when(F.col("a.digest") != F.col("b.digest"), "changed")
        .when(F.col("a.offset") != F.col("b.offset"), "moved")
    )
    found = a.join(b, same, "full").select(*[F.coalesce(F.col(f"a.{c}"), F.col(f"b.{c}")).alias(c) for c in ("archive", "record_id", "offset", "length")], finding.alias("finding"))
    return found.where("finding is not null")


def audit_archives(index: DataFrame, archives: str, replica: str) -> DataFrame:
    """Damaged records of a replica: two folders with archives of the same names, read by one index.

    Returns archive, page_id, offset, length and finding: `changed` (also if cut
    off) or `missing`; `extra` for records that only the replica still has.
    """
    found = audit(hashed_records(index, archives), hashed_records(index, replica))
    return found.join(index.select("archive", "record_id", "page_id"), ["archive", "record_id"]).select("archive", "page_id", "offset", "length", "finding")
