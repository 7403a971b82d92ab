"""Approximate jobs stay within their stated error of the exact values."""

from __future__ import annotations

from pyspark.sql import functions as F

from commsettle import jobs
from commsettle.plans.settlement import SettlementPlan
from commsettle.sources.tables import read_inputs


def test_distinct_items_within_five_percent(spark, sf001):
    approx = jobs.approx_distinct_items_per_location(spark, sf001)
    signed = SettlementPlan(read_inputs(spark, sf001)).signed
    exact = signed.groupBy("location", "loc_type").agg(
        F.countDistinct("item").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    rows = approx.join(exact, ["location", "loc_type"], "full").collect()
    assert rows
    for r in rows:
        assert r.rows == r.n
        assert abs(r.approx_items - r.exact) <= 0.05 * r.exact


def test_landed_cost_quantiles_within_two_percent(spark, sf001):
    approx = {r.dept: r for r in jobs.approx_landed_cost_quantiles(spark, sf001).collect()}
    p = SettlementPlan(read_inputs(spark, sf001))
    rows = (
        p.landed.filter(F.col("cost_found") & F.col("unit_cost").isNotNull())
        .join(p.inputs.item_master.select("item", "dept"), "item")
        .select("dept", F.col("unit_cost").cast("double").alias("v"))
        .collect()
    )
    groups: dict[int, list[float]] = {}
    for r in rows:
        groups.setdefault(r.dept, []).append(r.v)
    assert set(groups) == set(approx)
    for dept, values in groups.items():
        values.sort()
        n = len(values)
        for q, got in ((0.5, approx[dept].p50), (0.9, approx[dept].p90)):
            exact = next(v for i, v in enumerate(values) if (i + 1) >= q * n)
            assert approx[dept].items == n
            assert abs(got - exact) <= 0.02 * abs(exact) + 1e-9
