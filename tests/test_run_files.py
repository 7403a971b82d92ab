"""How a run writes its tables."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from commsettle.plans.run import _write


def test_ids_are_written_without_dictionary(spark, tmp_path):
    ids = spark.range(1000).select(F.concat(F.lit("T"), "id").alias("txn_id"), (F.col("id") % 3).cast("string").alias("item"))
    back = _write(ids.coalesce(1), str(tmp_path / "rows"))
    assert sorted(back.collect()) == sorted(ids.collect())
    columns = pq.ParquetFile(glob.glob(f"{tmp_path}/rows/*.parquet")[0]).metadata.row_group(0)
    assert [columns.column(i).has_dictionary_page for i in range(2)] == [False, True]
