"""A store with most of the lines does not put them all into one task."""

from __future__ import annotations

import pytest

from commsettle.operators import fulfilment
from tests.test_hand_worked import plan_of


def explained(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lines_meet_their_legs_where_they_lie(spark, capsys, no_automatic_broadcast):
    p = plan_of(spark)
    text = explained(fulfilment.transfer_shipments(p.shared_lines, p.legs), capsys)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_greatest_shipment_is_found_before_lines_are_gathered(spark, capsys, no_automatic_broadcast):
    text = explained(plan_of(spark).latest_shipment, capsys)
    assert "partial_max(bol_no" in text and "SortMergeJoin" not in text
    assert "Exchange hashpartitioning" not in text[text.index("partial_max(bol_no") :]


def test_receipts_compare_descriptions_per_item(spark, capsys, no_automatic_broadcast):
    text = explained(plan_of(spark).receipts, capsys)
    keys = [line for line in text.splitlines() if "HashAggregate(keys=" in line and "item_desc" in line]
    assert keys and not any("shipment" in line for line in keys)


def test_stock_effects_are_summed_in_as_many_tasks_as_the_lines_ask_for(spark, capsys, monkeypatch):
    p = plan_of(spark)
    want = sorted(map(tuple, p.stock_effects.collect()))
    monkeypatch.setattr(fulfilment, "LINES_PER_TASK", 2)
    effects = fulfilment.net_stock_effects(p.closed_lines, p.legs, p.receipts)
    tasks = -(-p.closed_lines.count() // 2)
    text = explained(effects, capsys)
    assert tasks > 1 and f", {tasks}), REPARTITION_BY_NUM" in text
    assert sorted(map(tuple, effects.collect())) == want
