"""Every job with a reference SQL statement returns exactly its rows at sf0.01."""

from __future__ import annotations

import pytest

from commsettle import jobs
from commsettle.operators import checks, costing, fulfilment, holding, ledger, lineage, netting, reports, tracing, transfers, valuation
from commsettle.plans import run as runs
from commsettle.streaming import positions as streaming
from tests.compare import assert_same, rows_of_duck, rows_of_spark
from tests.conftest import duck

CASES = {
    "commission_transactions": (jobs.commission_transactions, netting.COMMISSION_TRANSACTIONS_SQL),
    "rule_matches": (jobs.rule_matches, netting.RULE_MATCHES_SQL),
    "signed_movements": (jobs.signed_movements, netting.SIGNED_MOVEMENTS_SQL),
    "stage_commission_movements": (jobs.stage_commission_movements, netting.STAGE_COMMISSION_MOVEMENTS_SQL),
    "commission_net_positions": (jobs.commission_net_positions, netting.COMMISSION_NET_POSITIONS_SQL),
    "settlement_groups": (jobs.settlement_groups, netting.SETTLEMENT_GROUPS_SQL),
    "zero_net_positions": (jobs.zero_net_positions, netting.ZERO_NET_POSITIONS_SQL),
    "weight_zero_staged": (jobs.weight_zero_staged, netting.WEIGHT_ZERO_STAGED_SQL),
    "daily_commission_positions": (jobs.daily_commission_positions, netting.DAILY_COMMISSION_POSITIONS_SQL),
    "transfer_legs": (jobs.transfer_legs, transfers.TRANSFER_LEGS_SQL),
    "commission_transfer_headers": (jobs.commission_transfer_headers, transfers.COMMISSION_TRANSFER_HEADERS_SQL),
    "commission_transfer_lines": (jobs.commission_transfer_lines, transfers.COMMISSION_TRANSFER_LINES_SQL),
    "primary_pack_size": (jobs.primary_pack_size, transfers.PRIMARY_PACK_SIZE_SQL),
    "price_anchor_dates": (jobs.price_anchor_dates, costing.PRICE_ANCHOR_DATES_SQL),
    "rate_validity_ranges": (jobs.rate_validity_ranges, costing.RATE_VALIDITY_RANGES_SQL),
    "fx_rate_as_of": (jobs.fx_rate_as_of, costing.FX_RATE_AS_OF_SQL),
    "cost_as_of": (jobs.cost_as_of, costing.COST_AS_OF_SQL),
    "vat_as_of": (jobs.vat_as_of, costing.VAT_AS_OF_SQL),
    "cost_basis": (jobs.cost_basis, costing.COST_BASIS_SQL),
    "pack_explosion": (jobs.pack_explosion, costing.PACK_EXPLOSION_SQL),
    "component_fees": (jobs.component_fees, costing.COMPONENT_FEES_SQL),
    "fee_buckets": (jobs.fee_buckets, costing.FEE_BUCKETS_SQL),
    "landed_unit_cost": (jobs.landed_unit_cost, costing.LANDED_UNIT_COST_SQL),
    "unrecognised_fee_codes": (jobs.unrecognised_fee_codes, costing.UNRECOGNISED_FEE_CODES_SQL),
    "upcoming_cost_changes": (jobs.upcoming_cost_changes, reports.UPCOMING_COST_CHANGES_SQL),
    "late_movements_by_location": (jobs.late_movements_by_location, reports.LATE_MOVEMENTS_BY_LOCATION_SQL),
    "duplicate_movement_report": (jobs.duplicate_movement_report, reports.DUPLICATE_MOVEMENT_REPORT_SQL),
    "hierarchy_mismatch_drops": (jobs.hierarchy_mismatch_drops, reports.HIERARCHY_MISMATCH_DROPS_SQL),
    "unmatched_commission_movements": (jobs.unmatched_commission_movements, reports.UNMATCHED_COMMISSION_MOVEMENTS_SQL),
    "unknown_item_movements": (jobs.unknown_item_movements, reports.UNKNOWN_ITEM_MOVEMENTS_SQL),
    "feed_transfer_reconciliation": (jobs.feed_transfer_reconciliation, reports.FEED_TRANSFER_RECONCILIATION_SQL),
    "waiting_commission_postings": (jobs.waiting_commission_postings, reports.WAITING_COMMISSION_POSTINGS_SQL),
    "pack_fee_doubling": (jobs.pack_fee_doubling, reports.PACK_FEE_DOUBLING_SQL),
    "commission_postings": (jobs.commission_postings, ledger.COMMISSION_POSTINGS_SQL),
    "transfer_postings": (jobs.transfer_postings, ledger.TRANSFER_POSTINGS_SQL),
    "ledger_after_posting": (jobs.ledger_after_posting, ledger.LEDGER_AFTER_POSTING_SQL),
    "ledger_sweep": (jobs.ledger_sweep, ledger.LEDGER_SWEEP_SQL),
    "feed_publication": (jobs.feed_publication, ledger.FEED_PUBLICATION_SQL),
    "posting_history": (jobs.posting_history, ledger.POSTING_HISTORY_SQL),
    "ledger_purge": (jobs.ledger_purge, ledger.LEDGER_PURGE_SQL),
    "posting_period_summary": (jobs.posting_period_summary, ledger.POSTING_PERIOD_SUMMARY_SQL),
    "posting_dates": (jobs.posting_dates, ledger.POSTING_DATES_SQL),
    "primary_supplier_lookup": (jobs.primary_supplier_lookup, ledger.PRIMARY_SUPPLIER_LOOKUP_SQL),
    "item_hierarchy_lookup": (jobs.item_hierarchy_lookup, ledger.ITEM_HIERARCHY_LOOKUP_SQL),
    "leg_posting_ids": (jobs.leg_posting_ids, lineage.LEG_POSTING_IDS_SQL),
    "lineage_links": (jobs.lineage_links, lineage.LINEAGE_LINKS_SQL),
    "lineage_links_group_mode": (jobs.lineage_links_group_mode, lineage.LINEAGE_LINKS_GROUP_MODE_SQL),
    "settlement_violations": (jobs.settlement_violations, checks.SETTLEMENT_VIOLATIONS_SQL),
    "streaming_net_positions": (jobs.streaming_net_positions, streaming.STREAMING_NET_POSITIONS_SQL),
    "streaming_dedup_net_positions": (jobs.streaming_dedup_net_positions, streaming.STREAMING_DEDUP_NET_POSITIONS_SQL),
    "streaming_hourly_commission_units": (jobs.streaming_hourly_commission_units, streaming.STREAMING_HOURLY_COMMISSION_UNITS_SQL),
    "streaming_late_movement_alerts": (jobs.streaming_late_movement_alerts, streaming.STREAMING_LATE_MOVEMENT_ALERTS_SQL),
    "virtual_warehouse_ranging": (jobs.virtual_warehouse_ranging, fulfilment.VIRTUAL_WAREHOUSE_RANGING_SQL),
    "stock_reservation_deltas": (jobs.stock_reservation_deltas, fulfilment.STOCK_RESERVATION_DELTAS_SQL),
    "transfer_shipments": (jobs.transfer_shipments, fulfilment.TRANSFER_SHIPMENTS_SQL),
    "latest_shipment": (jobs.latest_shipment, fulfilment.LATEST_SHIPMENT_SQL),
    "shipment_receipt_lines": (jobs.shipment_receipt_lines, fulfilment.SHIPMENT_RECEIPT_LINES_SQL),
    "receipt_stock_deltas": (jobs.receipt_stock_deltas, fulfilment.RECEIPT_STOCK_DELTAS_SQL),
    "transfer_close": (jobs.transfer_close, fulfilment.TRANSFER_CLOSE_SQL),
    "net_stock_effects": (jobs.net_stock_effects, fulfilment.NET_STOCK_EFFECTS_SQL),
    "virtual_warehouse_balance_check": (jobs.virtual_warehouse_balance_check, checks.VIRTUAL_WAREHOUSE_BALANCE_CHECK_SQL),
    "ledger_conservation_check": (jobs.ledger_conservation_check, checks.LEDGER_CONSERVATION_CHECK_SQL),
    "cost_unit_sign_conflicts": (jobs.cost_unit_sign_conflicts, reports.COST_UNIT_SIGN_CONFLICTS_SQL),
    "positions_without_primary_country": (jobs.positions_without_primary_country, reports.POSITIONS_WITHOUT_PRIMARY_COUNTRY_SQL),
    "top_commission_items": (jobs.top_commission_items, reports.TOP_COMMISSION_ITEMS_SQL),
    "transfer_vs_landed_cost_variance": (jobs.transfer_vs_landed_cost_variance, reports.TRANSFER_VS_LANDED_COST_VARIANCE_SQL),
    "landed_cost_gaps": (jobs.landed_cost_gaps, reports.LANDED_COST_GAPS_SQL),
    "supplier_settlement_statement": (jobs.supplier_settlement_statement, reports.SUPPLIER_SETTLEMENT_STATEMENT_SQL),
    "commission_value_by_department": (jobs.commission_value_by_department, reports.COMMISSION_VALUE_BY_DEPARTMENT_SQL),
    "partial_settlement": (jobs.partial_settlement, holding.PARTIAL_SETTLEMENT_SQL),
    "posting_source_trace": (jobs.posting_source_trace, tracing.POSTING_SOURCE_TRACE_SQL),
    "movement_outcomes": (jobs.movement_outcomes, tracing.MOVEMENT_OUTCOMES_SQL),
    "redelivery_correction": (jobs.redelivery_correction, valuation.REDELIVERY_CORRECTION_SQL),
    "commission_margin_by_supplier": (jobs.commission_margin_by_supplier, valuation.COMMISSION_MARGIN_BY_SUPPLIER_SQL),
    "movement_date_valuation": (jobs.movement_date_valuation, valuation.MOVEMENT_DATE_VALUATION_SQL),
    "commission_stock_statement": (jobs.commission_stock_statement, valuation.COMMISSION_STOCK_STATEMENT_SQL),
    "input_snapshot_load": (jobs.input_snapshot_load, runs.INPUT_SNAPSHOT_LOAD_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, con, name):
    job, sql = CASES[name]
    df = job(spark, sf001)
    assert_same(rows_of_spark(df), rows_of_duck(con, sql, df.columns), name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, odd_con, name):
    """The same comparison on tables full of nulls, repeated rows and repeated keys."""
    job, sql = CASES[name]
    df = job(spark, odd)
    assert_same(rows_of_spark(df), rows_of_duck(odd_con, sql, df.columns), name)
