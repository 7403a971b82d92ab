"""Skew-safe row numbering equals a plain window, whatever the partitioning."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from commsettle.functions import numbering
from commsettle.functions.numbering import number_rows
from commsettle.operators.fulfilment import dequeue_closed


def _rows(spark):
    # One hot group holding most rows, a few small groups, and null order keys.
    data = [("hot", f"t{i:05d}", i % 7) for i in range(3000)]
    data += [(f"g{k}", f"t{i:03d}", None if i % 5 == 0 else i) for k in range(20) for i in range(k + 1)]
    data += [("hot", "t00010", 3)]  # a repeated order key
    return spark.createDataFrame(data, "grp string, txn string, v int")


def test_matches_window_under_any_partitioning(spark):
    df = _rows(spark)
    w = Window.partitionBy("grp").orderBy("txn", F.col("v").asc_nulls_first())
    expected = sorted(df.withColumn("n", F.row_number().over(w)).select("grp", "txn", "n").collect())
    for parts in (1, 3, 17):
        got = number_rows(
            df.repartition(parts), ["grp"], ["txn", F.col("v").asc_nulls_first()], "n",
            group_totals={"total": F.sum("v")},
        )
        assert sorted(got.select("grp", "txn", "n").collect()) == expected
        totals = {r.grp: r.total for r in got.select("grp", "total").distinct().collect()}
        assert totals == {r.grp: r.t for r in df.groupBy("grp").agg(F.sum("v").alias("t")).collect()}


def test_global_numbering_is_consecutive(spark):
    got = number_rows(_rows(spark), [], ["grp", "txn", "v"], "n").select("n").collect()
    assert sorted(r.n for r in got) == list(range(1, len(got) + 1))


def test_dequeue_keeps_other_documents(spark):
    queue = spark.createDataFrame([(1, "T"), (1, "O"), (2, "T"), (3, "T")], "doc bigint, doc_type string")
    closed = spark.createDataFrame([(1,), (3,)], "tsf_no bigint")
    left = sorted(tuple(r) for r in dequeue_closed(queue, closed).collect())
    assert left == [(1, "O"), (2, "T")]


def test_only_large_groups_are_split(spark):
    df = _rows(spark)
    sliced = []
    keep = numbering._number_slices
    w = Window.partitionBy("grp")
    expected = df.withColumns({"total": F.sum("v").over(w), "n": F.row_number().over(w.orderBy("txn", F.col("v").asc_nulls_first()))})

    def split(rows, *args):
        sliced.append({r.grp for r in rows.select("grp").distinct().collect()})
        return keep(rows, *args)

    numbering._number_slices = split
    try:
        for most in (100, 5000):
            got = number_rows(df.repartition(5), ["grp"], ["txn", F.col("v").asc_nulls_first()], "n", group_totals={"total": F.sum("v")}, most=most)
            columns = ["grp", "txn", "total", "n"]
            assert sorted(got.select(*columns).collect()) == sorted(expected.select(*columns).collect())
    finally:
        numbering._number_slices = keep
    assert sliced == [{"hot"}]
