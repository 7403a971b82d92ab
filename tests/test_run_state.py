"""A whole run changes five tables together or none, and held positions settle later, once.

All rows are made up, on top of the small settlement worked out by hand.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from commsettle.plans.run import SUMMARY_NAMES, feed_with_held, read_published, result_row, run_settlement, state_after, summary_frame
from commsettle.plans.settlement import SettlementPlan
from commsettle.sources.monthly import month, saved_ledger, store_by_month
from commsettle.sources.schemas import LEDGER_POSTINGS, OPENING_SCHEMAS
from commsettle.sources.tables import Opening
from tests.test_hand_worked import CFG, plan_of, tables

D = Decimal
DAY = dt.date(2020, 1, 1)
NO_COUNTRY = [dict(r, primary_country_ind="N") if r["item"] == "B" else r for r in tables()["item_sources"]]


@pytest.fixture(scope="module")
def opening(spark):
    rows = {
        "item_stock": [("A", 101, "S", D(8), D(0), None, D(0)), ("X", 101, "s", D(1), D(2), D(3), D(4))],
        "item_locations": [("A", 6000, "W", "A", DAY), ("X", 101, "S", None, DAY)],
        "close_queue": [(1000, "T", None), (1000, "P", None), (77, "T", None), (1003, "T", None)],
    }
    return Opening(**{name: spark.createDataFrame(rows[name], schema) for name, schema in OPENING_SCHEMAS.items()})


def contents(inputs, opening):
    frames = [inputs.movements, inputs.ledger_postings, opening.item_stock, opening.item_locations, opening.close_queue]
    return [Counter(map(tuple, f.select(sorted(f.columns)).collect())) for f in frames]


def test_published_run_changes_all_five_tables(spark, opening, tmp_path):
    inputs = plan_of(spark).inputs
    result = run_settlement(SettlementPlan(inputs, CFG, materialize=False, opening=opening), str(tmp_path))
    assert result.published
    assert tuple(result_row(spark, result).first()) == (CFG.business_date, 2, 4, 0, True)
    after, state = state_after(spark, str(tmp_path), CFG.run_id, inputs, opening)
    assert all(a != b for a, b in zip(contents(inputs, opening), contents(after, state), strict=True))
    assert after.movements.count() == inputs.movements.count() + 16
    assert {(r.doc, r.doc_type) for r in state.close_queue.collect()} == {(1000, "P"), (77, "T")}
    ranged = {(r.item, r.location): r.ranged_date for r in state.item_locations.collect() if r.location != 101}
    assert ranged == {("A", 6000): DAY, **{pair: CFG.business_date for pair in [("A", 9000), ("B", 6000), ("B", 9000), ("K", 6000), ("K", 9000)]}}
    total = F.sum(F.col("on_hand") + F.col("in_transit"))
    assert state.item_stock.agg(total).first()[0] == opening.item_stock.agg(total).first()[0]
    counts = {r.output: r.rows for r in summary_frame(spark, result).collect()}
    assert counts.keys() == SUMMARY_NAMES.keys() and len(counts) == 14
    assert counts["ledger_after_posting"] == counts["ledger_purge"] + counts["feed_publication"]
    assert counts["transfer_shipments"] == counts["commission_transfer_lines"] == 6


def test_blocked_run_changes_nothing(spark, opening, tmp_path):
    inputs = plan_of(spark, item_sources=NO_COUNTRY).inputs
    result = run_settlement(SettlementPlan(inputs, CFG, materialize=False, opening=opening), str(tmp_path))
    assert not result.published and result.tables["close_queue"] == 3
    after, state = state_after(spark, str(tmp_path), CFG.run_id, inputs, opening)
    assert contents(after, state) == contents(inputs, opening)


def test_held_positions_settle_in_a_later_run(spark, opening, tmp_path):
    inputs = plan_of(spark, item_sources=NO_COUNTRY).inputs
    root = str(tmp_path)
    first = SettlementPlan(inputs, CFG, materialize=False, opening=opening, partial=True)
    assert run_settlement(first, root).published
    outcomes = {r.item: (r.outcome, r.reason) for r in first.outcomes.collect()}
    assert outcomes == {"A": ("settled", None), "K": ("settled", None), "B": ("held", "missing_shipment")}
    settled = read_published(spark, root, CFG.run_id, "feed")
    assert {r.item for r in settled.filter("tran_code <> 95 or txn_id like 'T1%'").collect()} == {"A", "K"}

    # Next day the sourcing is complete and nothing new has come in.
    whole = plan_of(spark).inputs
    after, state = state_after(spark, root, CFG.run_id, replace(whole, movements=whole.movements.limit(0)), opening)
    feed = feed_with_held(spark, root, CFG.run_id, whole.movements.limit(0))
    assert [r.txn_id for r in feed.collect()] == ["t07"]
    later = replace(CFG, run_id="T2", first_transfer_no=2000)
    second = SettlementPlan(replace(after, movements=feed), later, materialize=False, opening=state, partial=True)
    assert run_settlement(second, root).published
    assert {(r.item, r.units) for r in second.commission_postings.collect()} == {("B", D(-3))}
    assert read_published(spark, root, "T2", "held_movements").count() == 0


def test_waiting_posting_without_supplier_stays(spark, tmp_path):
    """L1 waits in the ledger for item A, which has no primary supplier here."""
    sources = [dict(r, primary_supp_ind="N") if r["item"] == "A" else r for r in tables()["item_sources"]]
    p = SettlementPlan(plan_of(spark, item_sources=sources).inputs, CFG, partial=True)
    assert {(r.item, r.reason) for r in p.held.collect()} == {("A", "missing_primary_supplier")}
    assert sorted(r.txn_id for r in p.ledger_after.collect()) == ["L1", "L2"]
    assert p.violations.count() == 0


def test_run_writes_only_months_it_sweeps(spark, opening, tmp_path):
    """L1 waits in January and leaves; the rows of other months, one without a date, stay in their files."""
    inputs = plan_of(spark).inputs
    old = [("old1", dt.date(2019, 5, 31)), ("old2", dt.date(2019, 5, 1)), ("undated", None)]
    more = spark.createDataFrame(old, "txn_id string, tran_date date").withColumns({f.name: F.lit(None).cast(f.dataType) for f in LEDGER_POSTINGS.fields if f.name not in ("txn_id", "tran_date")})
    swept_month = inputs.ledger_postings.filter("txn_id = 'L1'").select(month()).first()[0]
    whole = inputs.ledger_postings.unionByName(more)
    before = store_by_month(whole, str(tmp_path / "ledger"))
    assert before.rows == whole.count()
    assert run_settlement(SettlementPlan(replace(inputs, ledger_postings=whole), CFG, materialize=False, opening=replace(opening, ledger=before)), str(tmp_path / "runs")).published
    after = state_after(spark, str(tmp_path / "runs"), CFG.run_id, inputs, opening)[1].ledger
    assert {"2019-05", "undated"} <= after.months.keys()
    assert {name for name, part in before.months.items() if after.months.get(name) != part} == {swept_month}
    assert {r.txn_id for r in after.read(spark).collect()} == {"L2", "old1", "old2", "undated"}
    # The files of the state before are still there.
    assert before.read(spark).count() == before.rows


def test_empty_ledger_by_month(spark, tmp_path):
    nothing = store_by_month(spark.createDataFrame([], LEDGER_POSTINGS), str(tmp_path / "none"))
    nothing.save(spark, str(tmp_path / "saved"))
    assert nothing.rows == 0 and saved_ledger(spark, str(tmp_path / "saved")).read(spark).count() == 0


def test_sweep_does_not_shuffle_the_ledger(spark, sf001, capsys):
    """The scan of the ledger gets the sweep's conditions, and nothing stands between it and the result."""
    from commsettle import jobs

    jobs.ledger_sweep(spark, sf001).explain()
    lines = capsys.readouterr().out.splitlines()
    scan = next(i for i, line in enumerate(lines) if "ledger_postings.parquet" in line)
    assert "GreaterThanOrEqual(ref_no_1" in lines[scan]
    union = next(i for i, line in enumerate(lines) if "Union" in line)
    assert not any(word in line for line in lines[union:scan] for word in ("Exchange", "Join"))


def test_later_outputs_read_the_files_of_earlier_ones(spark, opening, tmp_path, monkeypatch):
    from commsettle.plans import run

    read = {}
    write = run._write_counted

    def noted(df, path):
        read[path.rsplit("/", 1)[-1]] = " ".join(df.inputFiles())
        return write(df, path)

    monkeypatch.setattr(run, "_write_counted", noted)
    run_settlement(SettlementPlan(plan_of(spark).inputs, CFG, materialize=False, opening=opening), str(tmp_path))
    assert "/receipts/" in read["stock_deltas"] and "/stock_deltas/" in read["stock"]
