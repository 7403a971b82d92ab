"""Row numbering within groups that stays balanced when one group is huge.

`Window.partitionBy(keys).orderBy(...)` sends a whole group to one task. That
is the cheapest way for groups of bounded size, but a key holding a third of
the rows would make that one task a third of the job.  So the rows of large
groups are range-partitioned on (keys, order) instead, and a
hot group is split across many partitions.  Each partition numbers its
own slice, and a small table of per-(partition, group) counts supplies the
offset of every slice.  Only that small table is aggregated per group.

The range-partitioned rows are checkpointed before they are numbered:
range bounds come from sampling, and both the numbering and the slice
counts must see one and the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commsettle.functions.workspace import checkpoint_root

_PART = "__part"
_LOCAL = "__local_no"
_COUNT = "__count"
_OFFSET = "__offset"
#: Rows of a group that one task may sort; larger groups are split.
MOST_ROWS = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    out: str,
    group_totals: dict[str, Column] | None = None,
    sizes: DataFrame | None = None,
    most: int = MOST_ROWS,
) -> DataFrame:
    """Add `out` = 1..n within each `keys` group in `order`.

    `order` columns are plain names or sort expressions (e.g.
    `F.col('x').asc_nulls_first()`).  With no keys the numbering is global.
    `group_totals` maps new column names to aggregate expressions evaluated
    over the whole group (for example sums); they are computed from
    per-slice partial aggregates and attached to every row.
    Groups of more than `most` rows are split over tasks. `sizes` has the rows
    of each group (`keys`, `rows`) where they are known; else they are counted.
    """
    keys = list(keys)
    order_cols = [_col(c) for c in order]
    totals = group_totals or {}
    if not keys:
        return _number_slices(df, keys, order_cols, out, totals)
    df = df.dropna(subset=keys)
    if sizes is None:
        sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    # No more than one group per `most` rows.
    large = sizes.filter(F.col("rows") > most).select(*keys)
    found = large.collect()
    if not found:
        return _number_groups(df, keys, order_cols, out, totals)
    large = F.broadcast(df.sparkSession.createDataFrame(found, large.schema))
    split = _number_slices(df.join(large, keys, "left_semi"), keys, order_cols, out, totals)
    return _number_groups(df.join(large, keys, "left_anti"), keys, order_cols, out, totals).unionByName(split)


def _number_groups(df: DataFrame, keys: list[str], order: list[Column], out: str, totals: dict[str, Column]) -> DataFrame:
    """Each group in one task."""
    group = Window.partitionBy(*keys)
    summed = df.withColumns({name: expr.over(group) for name, expr in totals.items()}) if totals else df
    return summed.withColumn(out, F.row_number().over(group.orderBy(*order)))


def _number_slices(df: DataFrame, keys: list[str], order_cols: list[Column], out: str, totals: dict[str, Column]) -> DataFrame:
    """Groups of any size, each spread over tasks by its order."""
    checkpoint_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(*[F.col(k) for k in keys], *order_cols)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    slice_keys = [_PART, *keys]
    local = ranged.withColumn(
        _LOCAL, F.row_number().over(Window.partitionBy(*slice_keys).orderBy(*order_cols))
    )
    aggs = [F.count(F.lit(1)).alias(_COUNT)]
    partials = {name: f"__p_{i}" for i, name in enumerate(totals)}
    for name, expr in totals.items():
        aggs.append(expr.alias(partials[name]))
    slices = local.groupBy(*slice_keys).agg(*aggs)
    group_w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    running = group_w.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn(_OFFSET, F.coalesce(F.sum(_COUNT).over(running), F.lit(0)))
    for name, part in partials.items():
        offsets = offsets.withColumn(name, F.sum(part).over(group_w))
    offsets = offsets.drop(_COUNT, *partials.values())
    numbered = local.join(offsets, slice_keys, "inner")
    return numbered.withColumn(out, (F.col(_OFFSET) + F.col(_LOCAL)).cast("int")).drop(
        _PART, _LOCAL, _OFFSET
    )
