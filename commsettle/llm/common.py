"""What the document operators share: reading, written intermediate tables, Arrow slices."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commsettle.functions.workspace import new_work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns that text operators need, under fixed names; a null text is empty.

    Other columns of `docs` are left behind here, so their names cannot clash
    with what an operator adds.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared work folder and read it back.

    Cuts the lineage: what follows reads files that outlive any executor, and
    every reader sees the rows of one and the same run.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about `max_bytes` at most, or one row."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
        pending = [batch.slice(i, rows) for i in range(0, batch.num_rows, rows)][::-1]
        while pending:
            part = pending.pop()
            if part.num_rows > 1 and part.nbytes > 2 * max_bytes:
                half = part.num_rows // 2
                pending += [part.slice(half), part.slice(0, half)]
            else:
                yield part


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes."""
    return column.cast(pa.large_binary()).to_pylist() if pa.types.is_large_string(column.type) else column.cast(pa.binary()).to_pylist()


def possibly_in(df: DataFrame, key: Column, members: DataFrame, member: Column, bits: int = 20, negate: bool = False) -> DataFrame:
    """Rows of `df` whose key may be among `members`; no member's row is lost.

    With `negate`, all other rows: those whose key is surely not among them.

    A map of 2**`bits` words of 64 bits is broadcast, so it never holds more
    than 2**`bits` rows (1,048,576 by default, about 50 MB), however large
    `members` grows. A fuller map lets more other rows through, which the
    caller's exact step then sorts out.
    """

    def word(c: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(c), 64 - bits)

    def bit(c: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.xxhash64(c).bitwiseAND(F.lit(63)).cast("int"))

    table = members.select(word(member).alias("__word"), bit(member).alias("__bit")).groupBy("__word").agg(F.bit_or("__bit").alias("__bits"))
    found = df.withColumn("__word", word(key)).join(F.broadcast(table), "__word", "left" if negate else "inner")
    hit = F.coalesce(F.col("__bits").bitwiseAND(bit(key)) != 0, F.lit(False))
    return found.where(~hit if negate else hit).drop("__word", "__bits")


def drop_ids(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """`docs` without the rows whose id is in `dropped` (doc_id).

    Only rows that may be dropped are moved for the join; the others stay where
    they are read. Rows without an id stay.
    """
    gone = dropped.select(F.col("doc_id").alias("__gone"))
    key = F.col(id_col).cast("long")
    surely = possibly_in(docs, key, gone, F.col("__gone"), negate=True)
    maybe = possibly_in(docs, key, gone, F.col("__gone"))
    # An anti join would be planned before the map is looked up, and move all rows.
    stays = maybe.join(gone.distinct(), key == F.col("__gone"), "left").where(F.col("__gone").isNull()).drop("__gone")
    return surely.unionByName(stays)
