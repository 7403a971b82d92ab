"""Entry points: one function per job, each taking (spark, data_dir).

`data_dir` holds the twelve input tables, one `<name>.parquet` each.  Every
function reads them, builds its plan on the default run configuration
and returns the result DataFrame. Frames that several steps share are
checkpointed on the way; whole runs also write their outputs.  Output columns are selected explicitly so
that each job's shape is fixed.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commsettle.config import RunConfig
from commsettle.operators import checks, costing, fulfilment, holding, reports, tracing, valuation
from commsettle.plans.settlement import SettlementPlan
from commsettle.sources.monthly import stored_ledger
from commsettle.sources.tables import read_inputs, read_opening, read_table, table_path

LEDGER_VIEW = ["origin", "tran_code", "item", "location", "loc_type", "tran_date", "units", "total_cost", "ref_no_1", "ref_no_2", "gl_ref_no"]
POSTING_VIEW = ["txn_id", "item", "dept", "class", "subclass", "loc_type", "location", "tran_date", "tran_code", "units", "total_cost", "total_retail", "ref_no_1", "ref_no_2", "gl_ref_no"]


def plan(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> SettlementPlan:
    return SettlementPlan(read_inputs(spark, data_dir), cfg or RunConfig())


def run_plan(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None, partial: bool = False) -> SettlementPlan:
    """A plan for a whole run on a checked snapshot of the inputs; the run writes its shared frames itself."""
    from commsettle.functions.workspace import new_work_dir
    from commsettle.plans.run import load_snapshot

    snapshot = new_work_dir(spark, "snapshot")
    inputs, _ = load_snapshot(spark, data_dir, snapshot)
    opening = replace(read_opening(spark, data_dir), ledger=stored_ledger(spark, f"{snapshot}/ledger_postings"))
    return SettlementPlan(inputs, cfg or RunConfig(), materialize=False, opening=opening, partial=partial)


# Netting


def commission_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).transactions.select(
        "txn_id", "item", "location", "loc_type", "tran_code", "gl_ref_no", "units", "total_cost"
    )


def rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).matched.select("txn_id", "tran_code", "gl_ref_no", "reason", "commission_sign")


def signed_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).signed.select(
        "txn_id", "item", "location", "loc_type", "tran_code", "weight", "signed_units", "signed_cost"
    )


def stage_commission_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).staged.select(
        "txn_id", "item", "loc_type", "location", "abs_cost", "abs_units", "net_sign", "row_no"
    )


def commission_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).positions.select(
        "location", "loc_type", "item", "net_units", "net_cost", "staged_rows", "net_sign"
    )


def settlement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).groups.select("location", "loc_type", "net_sign", "positions", "net_units")


def daily_commission_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_commission_positions(plan(spark, data_dir).signed)


def zero_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zero_net_positions(plan(spark, data_dir).positions)


def cost_unit_sign_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cost_unit_sign_conflicts(plan(spark, data_dir).positions)


def weight_zero_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weight_zero_staged(plan(spark, data_dir).signed)


def hierarchy_mismatch_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    i = read_inputs(spark, data_dir)
    return reports.hierarchy_mismatch_drops(i.movements, i.item_master)


def unmatched_commission_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    p = plan(spark, data_dir)
    return reports.unmatched_commission_movements(p.transactions, p.inputs.tran_rules, p.cfg)


def unknown_item_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    i = read_inputs(spark, data_dir)
    return reports.unknown_item_movements(i.movements, i.item_master)


def duplicate_movement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_movement_report(read_inputs(spark, data_dir).movements)


def late_movements_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_movements_by_location(read_inputs(spark, data_dir).movements, RunConfig())


def feed_transfer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.feed_transfer_reconciliation(read_inputs(spark, data_dir).movements, RunConfig())


def top_commission_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_commission_items(plan(spark, data_dir).positions)


def approx_distinct_items_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_items_per_location(plan(spark, data_dir).signed)


# Transfers


def transfer_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).legs.select(
        "tsf_no", "location", "loc_type", "net_sign", "leg", "from_loc_type", "from_loc", "to_loc_type", "to_loc"
    )


def commission_transfer_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).headers.drop("close_date")


def commission_transfer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).lines


def primary_pack_size(spark: SparkSession, data_dir: str) -> DataFrame:
    from commsettle.operators.transfers import primary_pack_size as pps

    return pps(read_inputs(spark, data_dir).item_sources)


def positions_without_primary_country(spark: SparkSession, data_dir: str) -> DataFrame:
    p = plan(spark, data_dir)
    return reports.positions_without_primary_country(p.positions, p.inputs.item_sources)


# Costing


def price_anchor_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).anchors


def rate_validity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return costing.rate_validity_ranges(read_inputs(spark, data_dir).exchange_rates)


def fx_rate_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).fx


def cost_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).costs


def vat_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).vat


def cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).basis


def pack_explosion(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).exploded


def component_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).component_fees


def fee_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).fee_buckets


def landed_unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).landed


def unrecognised_fee_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return costing.unrecognised_fee_codes(read_inputs(spark, data_dir).item_fees)


def upcoming_cost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.upcoming_cost_changes(read_inputs(spark, data_dir).future_costs, RunConfig())


def pack_fee_doubling(spark: SparkSession, data_dir: str) -> DataFrame:
    p = plan(spark, data_dir)
    i = p.inputs
    return reports.pack_fee_doubling(i.item_master, i.pack_components, i.item_attrs, p.exploded, p.cfg)


def landed_cost_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    p = plan(spark, data_dir)
    return reports.landed_cost_gaps(p.positions, p.inputs.item_sources, p.costs, p.anchors, p.fx, p.vat, p.landed)


def transfer_vs_landed_cost_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    p = plan(spark, data_dir)
    return reports.transfer_vs_landed_cost_variance(p.positions, p.landed)


def approx_landed_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    p = plan(spark, data_dir)
    return reports.approx_landed_cost_quantiles(p.landed, p.inputs.item_master)


# Fulfilment


def virtual_warehouse_ranging(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).ranging


def stock_reservation_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).reservation_deltas


def transfer_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).shipment_lines


def latest_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).latest_shipment


def shipment_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).receipts


def receipt_stock_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).receipt_deltas


def transfer_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).closed_lines


def net_stock_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).stock_effects


def virtual_warehouse_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    p = plan(spark, data_dir)
    return checks.virtual_warehouse_balance_check(p.lines, p.legs, p.stock_effects, p.cfg)


# Ledger


def item_hierarchy_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).hierarchy


def primary_supplier_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).primary_suppliers


def commission_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).commission_postings.select(*POSTING_VIEW)


def transfer_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).transfer_postings.select(
        "txn_id", "tran_code", "item", "dept", "class", "subclass", "location", "loc_type", "tran_date",
        "units", "total_cost", "total_retail", "ref_no_1", "ref_no_2", "gl_ref_no",
    )


def ledger_after_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).ledger_after_posting.select(*LEDGER_VIEW)


def ledger_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).swept.select(*LEDGER_VIEW)


def feed_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).feed_additions.select(
        "txn_id", "tran_code", "item", "dept", "class", "subclass", "location", "loc_type", "tran_date",
        "units", "total_cost", "ref_no_1", "ref_no_2", "gl_ref_no", "tran_data_timestamp",
    )


def posting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    from commsettle.operators.ledger import posting_dates as pd_

    return pd_(read_inputs(spark, data_dir).ledger_postings, RunConfig())


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).history.select(
        "tran_code", "item", "location", "loc_type", "tran_date", "units", "total_cost", "ref_no_1",
        "gl_ref_no", "post_date", "supplier_id", "to_loc",
    )


def ledger_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).ledger_after.select(
        "txn_id", "tran_code", "item", "location", "loc_type", "tran_date", "ref_no_1", "gl_ref_no"
    )


def waiting_commission_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.waiting_commission_postings(read_inputs(spark, data_dir).ledger_postings, RunConfig())


def posting_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = plan(spark, data_dir)
    return reports.posting_period_summary(p.history, p.cfg)


def supplier_settlement_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    p = plan(spark, data_dir)
    return reports.supplier_settlement_statement(p.commission_postings, p.primary_suppliers, p.landed)


def commission_value_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.commission_value_by_department(plan(spark, data_dir).commission_postings)


def ledger_conservation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    p = plan(spark, data_dir)
    posted = p.transfer_postings.select("tran_code").unionByName(p.commission_postings.select("tran_code"))
    return checks.ledger_conservation_check(p.inputs.ledger_postings, posted, p.ledger_after, p.feed_additions)


# Lineage


def leg_posting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).leg_ids.select("ref_tsf_no", "item", "txn_id_30", "txn_id_32", "txn_id_95")


def lineage_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).links


def lineage_links_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).links_group_mode


def posting_source_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting in the run's history with the movements behind it."""
    p = plan(spark, data_dir)
    return tracing.posting_source_trace(p.history, tracing.posting_sources(p.leg_ids, p.positions), p.cfg)


def movement_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the settlement did with every feed movement."""
    p = plan(spark, data_dir)
    return tracing.movement_outcomes(p.inputs.movements, p.inputs.item_master, p.inputs.tran_rules, p.positions, p.cfg)


# Valuation


def redelivery_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions that copies in the feed distort; a correcting ledger row is written for each."""
    from commsettle.functions.workspace import new_work_dir

    p = plan(spark, data_dir)
    path = new_work_dir(spark, "redelivery-correction")
    valuation.redelivery_correction(p.transactions, p.inputs.tran_rules, p.landed, p.cfg).write.parquet(f"{path}/corrections")
    corrections = spark.read.parquet(f"{path}/corrections")
    valuation.correction_postings(corrections, p.inputs.item_master, p.cfg).write.parquet(f"{path}/ledger")
    return corrections


def commission_margin_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retail value against landed cost per supplier and month."""
    p = plan(spark, data_dir)
    return valuation.commission_margin_by_supplier(p.signed, p.landed, p.inputs.item_sources)


def movement_date_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements at the landed cost of their own dates against the run's single cost."""
    p = plan(spark, data_dir)
    moved = valuation.movement_dates(p.signed)
    dates = moved.select("item", "as_of")
    dated = costing.dated_unit_cost(dates, p.inputs.future_costs, p.inputs.item_vat, p.inputs.item_sources, p.fx, p.fee_buckets, p.cfg)
    return valuation.movement_date_valuation(moved, p.landed, dated)


def commission_stock_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission goods at each location after the run, per supplier."""
    p = plan(spark, data_dir)
    stock = fulfilment.stock_position(read_table(spark, data_dir, "item_stock"), p.stock_effects)
    return valuation.commission_stock_statement(stock, p.inputs.item_master, p.landed, p.inputs.item_sources)


# Checks


def settlement_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(spark, data_dir).violations


def stock_position_after_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock per item and location once the run's transfers are through, written to the work folder."""
    from commsettle.functions.workspace import new_work_dir

    after = fulfilment.stock_position(spark.read.parquet(table_path(data_dir, "item_stock")), plan(spark, data_dir).stock_effects)
    path = new_work_dir(spark, "stock-after-run")
    after.write.parquet(path)
    return spark.read.parquet(path)


# Whole runs


def settlement_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole settlement into a fresh attempt folder; one row that says how it ended."""
    from commsettle.functions.workspace import new_work_dir
    from commsettle.plans.run import result_row, run_settlement

    return result_row(spark, run_settlement(run_plan(spark, data_dir), new_work_dir(spark, "settlement")))


def settlement_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole settlement; the rows of each table that it wrote."""
    from commsettle.functions.workspace import new_work_dir
    from commsettle.plans.run import run_settlement, summary_frame

    return summary_frame(spark, run_settlement(run_plan(spark, data_dir), new_work_dir(spark, "settlement")))


def partial_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle and publish all positions that can be settled, and keep the movements of the others for a later run."""
    from commsettle.functions.workspace import new_work_dir
    from commsettle.plans.run import run_settlement

    p = run_plan(spark, data_dir, partial=True)
    run_settlement(p, new_work_dir(spark, "partial-settlement"))
    return holding.partial_settlement(p.outcomes, p.landed)


def held_movement_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the month up to the business date day by day; what a day holds back is netted with the next day's feed."""
    import datetime as dt

    from commsettle.functions.workspace import new_work_dir
    from commsettle.plans.carryover import settle_daily

    cfg = RunConfig()
    days = [cfg.business_date.replace(day=1) + dt.timedelta(days=k) for k in range(cfg.business_date.day)]
    return settle_daily(read_inputs(spark, data_dir), cfg, days, new_work_dir(spark, "held-carryover"))


def settlement_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run, then rerun under the same run id: the published view names one attempt only.

    Both attempts work on the run's one snapshot of the inputs.
    """
    from commsettle.functions.workspace import new_work_dir
    from commsettle.plans.run import published_attempt, result_frame, run_settlement

    root = new_work_dir(spark, "settlement-restart")
    start = run_plan(spark, data_dir)
    again = SettlementPlan(start.inputs, start.cfg, materialize=False, opening=start.opening)
    first = run_settlement(start, root)
    second = run_settlement(again, root)
    chosen = published_attempt(spark, root, second.run_id)
    frame = result_frame(spark, [first, second])
    current = chosen.rsplit("/", 1)[-1] if chosen else None
    return frame.withColumn("is_current", F.col("attempt") == F.lit(current) if current else F.lit(False))


def settlement_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the last three business days in order, each on the state left by the day before."""
    import datetime as dt

    from commsettle.functions.workspace import new_work_dir
    from commsettle.plans.run import backfill, result_frame

    cfg = RunConfig()
    past = [cfg.business_date - dt.timedelta(days=k) for k in range(6, -1, -1)]
    days = [day for day in past if day.weekday() < 5][-3:]
    start = run_plan(spark, data_dir)
    results = backfill(spark, start.inputs, start.opening, cfg, days, new_work_dir(spark, "settlement-backfill"))
    return result_frame(spark, results)


def input_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check and snapshot the twelve inputs; one row per table with its counts."""
    from commsettle.functions.workspace import new_work_dir
    from commsettle.plans.run import load_snapshot

    _, summary = load_snapshot(spark, data_dir, new_work_dir(spark, "snapshot"))
    return summary


# Streaming


def _stream_job(spark: SparkSession, name: str) -> str:
    from commsettle.functions.workspace import new_work_dir

    return new_work_dir(spark, name)


def streaming_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net positions maintained by a stream over the feed folder, with checkpointed progress."""
    from commsettle.streaming.positions import run_net_positions

    i = read_inputs(spark, data_dir)
    return run_net_positions(spark, data_dir, i.item_master, i.tran_rules, RunConfig(), _stream_job(spark, "stream-positions"))


def streaming_dedup_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed net positions counting each txn_id once."""
    from commsettle.streaming.positions import run_net_positions

    i = read_inputs(spark, data_dir)
    return run_net_positions(
        spark, data_dir, i.item_master, i.tran_rules, RunConfig(), _stream_job(spark, "stream-dedup"), dedup=True
    )


def streaming_hourly_commission_units(spark: SparkSession, data_dir: str) -> DataFrame:
    from commsettle.streaming.positions import run_hourly_units

    i = read_inputs(spark, data_dir)
    return run_hourly_units(spark, data_dir, i.item_master, i.tran_rules, RunConfig(), _stream_job(spark, "stream-hourly"))


def streaming_late_movement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    from commsettle.streaming.positions import run_late_alerts

    return run_late_alerts(spark, data_dir, RunConfig(), _stream_job(spark, "stream-late"))
