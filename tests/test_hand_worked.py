"""A small settlement worked out by hand, and variations of it.

All rows below are made up for the test.  Store 101 sells items A, B, C
and the buyer pack K (2 A + 3 B) on commission; X is not on commission.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from commsettle.config import RunConfig
from commsettle.operators import checks
from commsettle.plans import run as runs
from commsettle.plans.run import backfill, ledger_of, published_attempt, run_settlement
from commsettle.plans.settlement import SettlementPlan
from commsettle.sources.schemas import INPUT_SCHEMAS, OPENING_SCHEMAS
from commsettle.sources.tables import Inputs, Opening, SchemaError, read_inputs
from commsettle.streaming.positions import run_net_positions

D = Decimal
CFG = RunConfig(
    business_date=dt.date(2020, 3, 10),
    last_eom_date=dt.date(2020, 2, 29),
    primary_currency="PRI",
    first_transfer_no=1000,
    run_id="T1",
)
HIER = {"A": (1, 1, 1), "B": (1, 1, 2), "C": (2, 1, 1), "K": (1, 2, 1), "X": (3, 1, 1)}
TS = dt.datetime(2020, 3, 10, 8, 0)


def feed_row(txn, item, code, reason, units, cost, loc=101, date=dt.date(2020, 3, 9)):
    d, c, s = HIER[item]
    row = {f.name: None for f in INPUT_SCHEMAS["movements"].fields}
    row.update(
        txn_id=txn, item=item, dept=d, **{"class": c}, subclass=s, loc_type="S", location=loc, tran_date=date,
        tran_code=code, gl_ref_no=reason, units=None if units is None else D(units),
        total_cost=None if cost is None else D(cost), tran_data_timestamp=TS,
    )
    return row


FEED = [
    ("t01", "A", 1, None, "10", "50"),
    ("t02", "A", 4, None, "4", "20"),
    ("t03", "A", 22, "2", "1", "5"),
    ("t04", "A", 22, "3", "9", "45"),
    ("t05", "A", 23, None, "7", "35"),
    ("t06", "A", 1, None, "0", "99"),
    ("t07", "B", 4, None, "3", "10"),
    ("t08", "C", 1, None, "2", "8"),
    ("t09", "C", 4, None, "2", "8"),
    ("t10", "K", 1, None, "2", "41"),
    ("t11", "X", 1, None, "5", "5"),
]
RULES = [(1, None, "Y", "+"), (4, None, "Y", "-"), (22, "1", "Y", "+"), (22, "2", "Y", "-"),
         (22, "3", "N", "+"), (23, None, "Y", None), (20, None, "N", "+")]


def tables(**overrides):
    ledger_rows = []
    for txn, item, code, reason, loc, date in [("L1", "A", 95, "1", 102, dt.date(2020, 2, 20)),
                                               ("L2", "B", 1, None, 101, dt.date(2020, 3, 1))]:
        r = feed_row(txn, item, code, reason, "1", "4", loc=loc, date=date)
        r["timestamp"] = r.pop("tran_data_timestamp")
        ledger_rows.append(r)
    t = {
        "movements": [feed_row(*r) for r in FEED],
        "ledger_postings": ledger_rows,
        "item_master": [
            dict(item=i, item_desc=f"item {i}", dept=HIER[i][0], **{"class": HIER[i][1]}, subclass=HIER[i][2],
                 standard_uom="EA", pack_type="B" if i == "K" else None, comm_item="N" if i == "X" else "Y",
                 status="A", create_ts=TS)
            for i in HIER
        ],
        "tran_rules": [dict(code=c, reason=r, commission_ind=ind, commission_sign=s, code_desc="") for c, r, ind, s in RULES],
        "item_sources": [
            dict(item=i, supplier=1, origin_country_id="C1", primary_supp_ind="Y", primary_country_ind="Y",
                 supp_pack_size=D("1")) for i in HIER
        ],
        "future_costs": [
            dict(item=i, supplier=1, origin_country_id="C1", location=29999, active_date=d, net_cost=D(c),
                 currency_code=cur, primary_supp_country_ind="Y")
            for i, d, c, cur in [
                ("A", dt.date(2020, 1, 1), "4", "AAA"), ("A", dt.date(2020, 3, 1), "5", "AAA"),
                ("A", dt.date(2020, 4, 1), "9", "AAA"), ("B", dt.date(2020, 1, 1), "3", "PRI"),
                ("K", dt.date(2020, 1, 1), "20", "PRI"),
            ]
        ],
        "exchange_rates": [
            dict(from_currency=f, to_currency="PRI", exchange_type="C", effective_date=d, exchange_rate=D(r))
            for f, d, r in [
                ("AAA", dt.date(2020, 1, 1), "7"), ("AAA", dt.date(2020, 2, 1), "7.4"),
                ("AAA", dt.date(2020, 2, 1), "7.5"), ("AAA", dt.date(2020, 3, 1), "8"),
                ("PRI", dt.date(2020, 1, 1), "1"),
            ]
        ],
        "price_events": [
            dict(item=i, loc=29999, tran_type=0, action_date=dt.date(2020, 2, 15), unit_retail=D("1"), reason=0)
            for i in HIER
        ],
        "pack_components": [dict(pack_no="K", item="A", pack_qty=D("2")), dict(pack_no="K", item="B", pack_qty=D("3"))],
        "item_fees": [
            dict(item=i, supplier=1, z_comp_id=z, est_exp_value=D(v), comp_currency="PRI")
            for i, z, v in [("A", "NCDTY", "0.5"), ("A", "MCEXC", "0.25"), ("A", "NCEXC", "0.25"),
                            ("A", "MCDTY", "9"), ("B", "MCPKG", "0.1")]
        ],
        "item_attrs": [dict(item=i, uda_id=10, uda_value=2) for i in HIER],
        "item_vat": [
            dict(item=i, vat_region=1000, active_date=dt.date(2020, 1, 1), vat_rate=D("22")) for i in ("A", "K", "C", "X")
        ],
    }
    t.update(overrides)
    return t


def plan_of(spark, cfg=CFG, **overrides) -> SettlementPlan:
    t = tables(**overrides)
    frames = {name: spark.createDataFrame(t[name], INPUT_SCHEMAS[name]) for name in INPUT_SCHEMAS}
    return SettlementPlan(Inputs(**frames), cfg)


def test_transfers_and_lines(spark):
    p = plan_of(spark)
    legs = {(r.tsf_no, r.from_loc, r.to_loc) for r in p.legs.collect()}
    assert legs == {(1000, 6000, 101), (1001, 101, 9000), (1002, 101, 6000), (1003, 9000, 101)}
    lines = {(r.tsf_no, r.item, r.tsf_qty, r.tsf_cost) for r in p.lines.collect()}
    assert lines == {
        (1000, "B", D("3"), D("3.3333")), (1001, "B", D("3"), D("3.3333")),
        (1002, "A", D("5"), D("5")), (1002, "K", D("2"), D("20.5")),
        (1003, "A", D("5"), D("5")), (1003, "K", D("2"), D("20.5")),
    }


def test_commission_postings(spark):
    p = plan_of(spark)
    got = {r.item: (r.units, r.total_cost) for r in p.commission_postings.collect()}
    assert got == {"A": (D("5"), D("192.5")), "B": (D("-3"), D("0")), "K": (D("2"), D("44.6"))}
    unit = {r.item: r.unit_cost for r in p.landed.collect()}
    assert unit["A"] == D("38.5") and unit["K"] == D("22.3") and unit["B"] == 0


def test_staging_links_and_ledger(spark):
    p = plan_of(spark)
    assert p.staged.count() == 8
    links = p.links.collect()
    assert len(links) == 12
    assert {r.source_txn_id for r in links} == {"t01", "t02", "t03", "t05", "t07", "t10"}
    assert p.feed_additions.count() == 16
    hist = p.history.collect()
    assert len(hist) == 16
    assert [r.post_date for r in hist if r.txn_id == "L1"] == [dt.date(2020, 3, 1)]
    assert [r.txn_id for r in p.ledger_after.collect()] == ["L2"]
    balance = checks.virtual_warehouse_balance_check(p.lines, p.legs, p.stock_effects, p.cfg).collect()
    assert all(r.balanced for r in balance)
    assert p.violations.count() == 0


def _net(p, item):
    return [r.net_units for r in p.positions.collect() if r.item == item][0]


def test_second_rule_counts_twice(spark):
    p = plan_of(spark, tran_rules=tables()["tran_rules"] + [dict(code=1, reason=None, commission_ind="Y", commission_sign="+", code_desc="")])
    assert _net(p, "A") == D("15")


def test_null_reason_never_matches(spark):
    feed = [feed_row(*(r[:3] + (None,) + r[4:])) if r[0] == "t03" else feed_row(*r) for r in FEED]
    assert _net(plan_of(spark, movements=feed), "A") == D("6")


def test_both_flag_values_double_pack_fees(spark):
    attrs = tables()["item_attrs"] + [dict(item="K", uda_id=10, uda_value=1)]
    unit = {r.item: r.unit_cost for r in plan_of(spark, item_attrs=attrs).landed.collect()}
    assert unit["K"] == D("24.6")


def test_later_anchor_uses_later_rate(spark):
    events = [dict(item=i, loc=29999, tran_type=0, action_date=dt.date(2020, 5, 1) if i == "A" else dt.date(2020, 2, 15),
                   unit_retail=D("1"), reason=0) for i in HIER]
    unit = {r.item: r.unit_cost for r in plan_of(spark, price_events=events).landed.collect()}
    assert unit["A"] == D("41")


def test_missing_primary_country_blocks_with_missing_shipment(spark):
    sources = [dict(r, primary_country_ind="N") if r["item"] == "B" else r for r in tables()["item_sources"]]
    p = plan_of(spark, item_sources=sources)
    found = {(r.check, r.key) for r in p.violations.collect()}
    assert found == {("missing_shipment", "1000"), ("missing_shipment", "1001")}


def test_empty_feed_sweeps_nothing(spark):
    p = plan_of(spark, movements=[])
    assert p.swept.count() == 0
    assert sorted(r.txn_id for r in p.ledger_after.collect()) == ["L1", "L2"]


def test_run_publishes_and_rerun_replaces(spark, tmp_path):
    root = str(tmp_path / "runs")
    first = run_settlement(SettlementPlan(plan_of(spark).inputs, CFG, materialize=False), root)
    assert first.published and first.violations == 0
    second = run_settlement(SettlementPlan(plan_of(spark).inputs, CFG, materialize=False), root)
    assert second.tables == first.tables
    assert published_attempt(spark, root, CFG.run_id) == second.attempt_dir
    feed = spark.read.parquet(second.attempt_dir + "/feed")
    assert feed.count() == 16


def test_blocked_run_is_not_published(spark, tmp_path):
    sources = [dict(r, primary_country_ind="N") if r["item"] == "B" else r for r in tables()["item_sources"]]
    p = SettlementPlan(plan_of(spark, item_sources=sources).inputs, replace(CFG, run_id="T2"), materialize=False)
    root = str(tmp_path / "runs")
    result = run_settlement(p, root)
    assert not result.published and result.violations == 2
    assert published_attempt(spark, root, "T2") is None


def test_backfill_settles_a_blocked_day_with_the_next(spark, tmp_path, monkeypatch):
    """Clean days build on one another; when day 1 publishes nothing, day 2 settles both."""
    days = [dt.date(2020, 3, 10), dt.date(2020, 3, 11)]
    base = tables()
    half = len(base["movements"]) // 2
    feed = [dict(m, tran_data_timestamp=dt.datetime.combine(days[k >= half], dt.time(9))) for k, m in enumerate(base["movements"])]
    whole = plan_of(spark, movements=feed)
    rows = {"item_stock": [("A", 1000, "S", D("5"), D("0"), None, D("0"))], "close_queue": [(1000, "T", None), (5, "P", None)]}
    opening = Opening(**{name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in OPENING_SCHEMAS.items()})

    clean = backfill(spark, whole.inputs, opening, CFG, days, str(tmp_path / "clean"))
    assert [r.published for r in clean] == [True, True]
    assert sum(r.tables["staged"] for r in clean) == whole.staged.count()
    left = ledger_of(spark, clean[0].attempt_dir).read(spark).count()
    assert clean[1].tables["ledger_after_posting"] == left + spark.read.parquet(clean[1].attempt_dir + "/postings").count()
    queues = [{r.doc for r in spark.read.parquet(r.attempt_dir + "/close_queue").collect()} for r in clean]
    assert queues == [{5}, {5}]
    ranged = [spark.read.parquet(r.attempt_dir + "/item_locations").count() for r in clean]
    assert 0 < ranged[0] <= ranged[1]
    assert spark.read.parquet(clean[1].attempt_dir + "/stock").agg(F.sum(F.col("on_hand") + F.col("in_transit"))).first()[0] == 5

    monkeypatch.setattr(runs, "run_settlement", lambda plan, root: replace(run_settlement(plan, root), published=plan.cfg.business_date != days[0]))
    found = backfill(spark, whole.inputs, opening, CFG, days, str(tmp_path / "blocked"))
    assert not found[0].published
    assert found[1].tables["staged"] == whole.staged.count()


def test_incomplete_settings_are_rejected():
    with pytest.raises(ValueError, match="wh_in, wh_out"):
        replace(CFG, wh_in=None, wh_out=None)


def test_inputs_are_checked_and_widened(spark, tmp_path):
    frames = plan_of(spark).inputs.items()
    for name, df in frames.items():
        df = df.withColumn("location", F.col("location").cast("int")) if name == "movements" else df
        df.write.parquet(str(tmp_path / "good" / f"{name}.parquet"))
        (df.drop("primary_country_ind") if name == "item_sources" else df).write.parquet(str(tmp_path / "bad" / f"{name}.parquet"))
    assert SettlementPlan(read_inputs(spark, str(tmp_path / "good")), CFG).lines.count() == plan_of(spark).lines.count()
    with pytest.raises(SchemaError, match="primary_country_ind"):
        read_inputs(spark, str(tmp_path / "bad"))
    with pytest.raises(SchemaError):
        runs.load_snapshot(spark, str(tmp_path / "bad"), str(tmp_path / "snapshot"))
    assert not (tmp_path / "snapshot").exists()
    # A table of several part files streams like a single file.
    found = run_net_positions(spark, str(tmp_path / "good"), frames["item_master"], frames["tran_rules"], CFG, str(tmp_path / "stream"))
    assert found.count() == plan_of(spark).positions.count()
