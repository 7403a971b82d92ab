"""Held movements are netted with the next day's feed and settle once. The small feeds are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from commsettle import jobs
from commsettle.plans.carryover import settle_daily
from tests.test_hand_worked import CFG, feed_row, plan_of, tables

D = Decimal
MONDAY, TUESDAY = dt.date(2020, 3, 9), dt.date(2020, 3, 10)


def recorded(day, *row):
    return dict(feed_row(*row), tran_data_timestamp=day and dt.datetime(day.year, day.month, day.day, 23, 59))


def test_held_positions_wait_for_the_next_day(spark, tmp_path):
    feed = [
        recorded(dt.date(2020, 2, 1), "a1", "A", 1, None, "10", "50"),
        recorded(MONDAY, "b1", "B", 4, None, "3", "10"),  # no item of its direction can be shipped on Monday
        recorded(MONDAY, "b1", "B", 4, None, "3", "10"),
        recorded(MONDAY, "c1", "C", 1, None, "2", None),
        recorded(MONDAY, "k1", "K", 1, None, "2", "41"),  # has no primary supplier
        recorded(TUESDAY, "k2", "K", 4, None, "2", "41"),
        recorded(dt.date(2020, 5, 1), "a2", "A", 4, None, "2", "10"),
        recorded(None, "x1", "X", 4, None, "2", "10"),
    ]
    sources = [dict(r, primary_country_ind="N" if r["item"] == "B" else "Y") for r in tables()["item_sources"] if r["item"] != "K"]
    inputs = plan_of(spark, movements=feed, item_sources=sources).inputs
    rows = settle_daily(inputs, CFG, [MONDAY, TUESDAY], str(tmp_path / "run"))
    found = {(r.business_date, r.item): (r.carried_units, r.net_units, r.total_cost, r.outcome) for r in rows.collect()}
    assert found == {
        (MONDAY, "A"): (0, 10, 385, "settled"),
        (MONDAY, "B"): (0, -6, 0, "held"),
        (MONDAY, "C"): (0, 2, 0, "settled"),
        (MONDAY, "K"): (0, 2, 0, "held"),
        (TUESDAY, "A"): (0, -2, -77, "settled"),
        (TUESDAY, "B"): (-6, -6, 0, "settled"),
        (TUESDAY, "K"): (2, 0, None, "cleared"),
    }
    held = spark.read.parquet(str(tmp_path / "run" / f"day-{MONDAY}" / "held_movements"))
    assert sorted(r.txn_id for r in held.collect()) == ["b1", "b1", "k1"]
    assert spark.read.parquet(str(tmp_path / "run" / f"day-{TUESDAY}" / "held_movements")).count() == 0
    assert spark.read.parquet(str(tmp_path / "run" / "settled")).count() == 4


def test_empty_feed(spark, tmp_path):
    inputs = plan_of(spark, movements=[]).inputs
    assert settle_daily(inputs, CFG, [MONDAY, TUESDAY], str(tmp_path / "run")).count() == 0


def test_every_unit_settles_once_or_is_still_held(spark, sf001):
    rows = jobs.held_movement_carryover(spark, sf001)
    last = F.col("business_date") == F.lit(dt.date(2026, 6, 15))
    counted = (F.col("outcome") == "settled") | ((F.col("outcome") == "held") & last)
    sums = rows.groupBy("location", "loc_type", "item").agg(F.coalesce(F.sum(F.when(counted, F.col("net_units"))), F.lit(0)).alias("units"))
    found = {(r.location, r.loc_type, r.item): r.units for r in sums.collect()}
    assert found == {(r.location, r.loc_type, r.item): r.net_units for r in jobs.commission_net_positions(spark, sf001).collect()}
    assert {r.outcome for r in rows.select("outcome").distinct().collect()} >= {"held", "settled"}
