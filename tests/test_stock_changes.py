"""Approval, shipping and closing change stock once at each end of a line."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from commsettle.operators import fulfilment

LINE = "tsf_qty decimal(18,4), ship_qty decimal(18,4), from_loc long, from_loc_type string, to_loc long, to_loc_type string"


def test_a_line_changes_stock_once_at_each_end(spark):
    cases = [(5, 5), (5, 3), (3, 5), (5, None), (None, 5), (None, None)]
    rows = [(None if a is None else Decimal(a), None if b is None else Decimal(b), 1, "S", 2, "W") for a, b in cases]
    for row, (asked, shipped) in zip(rows, cases, strict=True):
        found = spark.createDataFrame([row], LINE).select(F.inline(fulfilment._until_closed())).collect()
        a, s = asked or 0, shipped or 0
        rest = 0 if asked is None else max(a - s, 0)
        assert [tuple(r) for r in found] == [(1, "S", -s, a - s - rest, 0, 0), (2, "W", 0, 0, a - s - rest, s)]
