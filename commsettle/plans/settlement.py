"""The settlement run as one lazily built set of DataFrames.

`SettlementPlan` wires the operators together once; every attribute is a
DataFrame built on first use and shared by everything that needs it, so a
report on the postings and the postings themselves come from one plan.
Nothing is collected: every frame is planned by Catalyst and executed by
whatever action the caller runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from commsettle.config import RunConfig
from commsettle.functions.workspace import checkpoint_root
from commsettle.operators import checks, costing, fulfilment, holding, ledger, lineage, netting, transfers
from commsettle.sources.schemas import INPUT_SCHEMAS
from commsettle.sources.tables import Inputs, Opening


class SettlementPlan:
    """All frames of one run.

    With `materialize`, the frames many outputs share (positions, legs,
    landed cost) are checkpointed when first built: later frames
    read them from the checkpoint folder instead of replanning the feed,
    and a lost executor recomputes from those files.

    `opening` holds stock, ranging and close queue before the run; only the
    frames that continue them need it.

    With `partial`, positions that would block the run are held back: transfers,
    postings and links are those of all others, and waiting postings of items
    without a primary supplier stay in the ledger.
    """

    def __init__(self, inputs: Inputs, cfg: RunConfig | None = None, materialize: bool = True, opening: Opening | None = None, partial: bool = False):
        self.inputs = inputs
        self.cfg = cfg or RunConfig()
        self.materialize = materialize
        self.opening = opening
        self.partial = partial

    def _shared(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)

    # netting
    @cached_property
    def transactions(self) -> DataFrame:
        return netting.commission_transactions(self.inputs.movements, self.inputs.item_master)

    @cached_property
    def matched(self) -> DataFrame:
        return netting.rule_matches(self.transactions, self.inputs.tran_rules, self.cfg)

    @cached_property
    def all_signed(self) -> DataFrame:
        """Signed movements of every position, held ones too."""
        return netting.signed_movements(self.matched)

    @cached_property
    def signed(self) -> DataFrame:
        return self._settled(self.all_signed) if self.partial else self.all_signed

    @cached_property
    def staged(self) -> DataFrame:
        return netting.stage_commission_movements(self.signed, self.__dict__.get("positions"))

    @cached_property
    def staged_table(self) -> DataFrame:
        """The staged table as a run publishes it."""
        return netting.staged_columns(self.staged)

    @cached_property
    def all_positions(self) -> DataFrame:
        """Every position, held ones too."""
        return self._shared(netting.net_positions(self.all_signed))

    @cached_property
    def positions(self) -> DataFrame:
        return self._settled(self.all_positions) if self.partial else self.all_positions

    # holding back
    @cached_property
    def outcomes(self) -> DataFrame:
        return self._shared(holding.position_outcomes(self.all_positions, self.inputs.item_sources))

    @cached_property
    def held(self) -> DataFrame:
        return self.outcomes.filter("outcome = 'held'")

    def _settled(self, df: DataFrame) -> DataFrame:
        return df.join(self.held.select(*netting.POSITION), netting.POSITION, "left_anti")

    @cached_property
    def held_movements(self) -> DataFrame:
        """Feed rows that wait for a later run."""
        columns = [f.name for f in INPUT_SCHEMAS["movements"].fields]
        return holding.held_movements(self.transactions, self.inputs.tran_rules, self.held, columns, self.cfg)

    @cached_property
    def groups(self) -> DataFrame:
        return netting.settlement_groups(self.positions)

    # transfers
    @cached_property
    def legs(self) -> DataFrame:
        return self._shared(transfers.transfer_legs(self.groups, self.cfg))

    @cached_property
    def numbers(self) -> range:
        """Numbers of the run's transfers; found from the legs, so these are computed here if they are not yet."""
        return transfers.transfer_numbers(self.legs)

    @cached_property
    def headers(self) -> DataFrame:
        return transfers.transfer_headers(self.legs, self.cfg)

    @cached_property
    def lines(self) -> DataFrame:
        # Numbering already checkpoints its input; the join to the legs is cheap to replay.
        return transfers.transfer_lines(self.legs, self.positions, self.inputs.item_sources)

    @cached_property
    def shared_lines(self) -> DataFrame:
        """The lines for frames that read them more than once."""
        return self._shared(self.lines)

    # costing
    @cached_property
    def anchors(self) -> DataFrame:
        return costing.price_anchor_dates(self.inputs.price_events, self.cfg)

    @cached_property
    def fx(self) -> DataFrame:
        return costing.fx_rate_as_of(self.anchors, self.inputs.exchange_rates, self.cfg)

    @cached_property
    def costs(self) -> DataFrame:
        return costing.cost_as_of(self.inputs.future_costs, self.cfg)

    @cached_property
    def vat(self) -> DataFrame:
        return costing.vat_as_of(self.inputs.item_vat, self.cfg)

    @cached_property
    def basis(self) -> DataFrame:
        return costing.cost_basis(self.costs, self.inputs.item_sources, self.fx, self.vat)

    @cached_property
    def exploded(self) -> DataFrame:
        i = self.inputs
        return costing.pack_explosion(i.item_master, i.pack_components, i.item_attrs, self.cfg)

    @cached_property
    def component_fees(self) -> DataFrame:
        return costing.component_fees(self.exploded, self.inputs.item_fees)

    @cached_property
    def fee_buckets(self) -> DataFrame:
        return costing.fee_buckets(self.component_fees)

    @cached_property
    def landed(self) -> DataFrame:
        return self._shared(costing.landed_unit_cost(self.inputs.item_master, self.basis, self.fee_buckets))

    # fulfilment
    @cached_property
    def ranging(self) -> DataFrame:
        return fulfilment.virtual_warehouse_ranging(self.lines, self.legs, self.cfg)

    @cached_property
    def reservation_deltas(self) -> DataFrame:
        return fulfilment.stock_reservation_deltas(self.shared_lines, self.legs)

    @cached_property
    def shipped_lines(self) -> DataFrame:
        return fulfilment.ship_lines(self.shared_lines)

    @cached_property
    def shipment_lines(self) -> DataFrame:
        return fulfilment.transfer_shipments(self.shared_lines, self.legs)

    @cached_property
    def latest_shipment(self) -> DataFrame:
        return fulfilment.latest_shipment(self.shipment_lines)

    @cached_property
    def receipts(self) -> DataFrame:
        return fulfilment.shipment_receipt_lines(
            self.latest_shipment, self.shipment_lines, self.inputs.item_master, self.cfg
        )

    @cached_property
    def received_shipment_lines(self) -> DataFrame:
        return fulfilment.mark_received(self.shipment_lines, self.receipts)

    @cached_property
    def receipt_deltas(self) -> DataFrame:
        return fulfilment.receipt_stock_deltas(self.shared_lines, self.legs, self.receipts)

    @cached_property
    def closed_lines(self) -> DataFrame:
        return fulfilment.transfer_close(self.shipped_lines, self.headers, self.cfg)

    @cached_property
    def closed_transfer_lines(self) -> DataFrame:
        return fulfilment.close_lines(self.shipped_lines, self.headers, self.cfg)

    @cached_property
    def closed_headers(self) -> DataFrame:
        return fulfilment.close_headers(self.headers, self.cfg)

    @cached_property
    def stock_effects(self) -> DataFrame:
        return fulfilment.net_stock_effects(self.closed_lines, self.legs, self.receipts)

    @cached_property
    def stock_after(self) -> DataFrame:
        return fulfilment.stock_position(self.opening.item_stock, self.stock_effects)

    @cached_property
    def locations_after(self) -> DataFrame:
        return fulfilment.locations_after(self.opening.item_locations, self.ranging, self.cfg)

    @cached_property
    def close_queue_after(self) -> DataFrame:
        """Documents still to close: a transfer that was shipped and received is closed."""
        return fulfilment.dequeue_closed(self.opening.close_queue, self.latest_shipment)

    # ledger
    @cached_property
    def hierarchy(self) -> DataFrame:
        return ledger.item_hierarchy_lookup(self.positions, self.inputs.item_master)

    @cached_property
    def commission_postings(self) -> DataFrame:
        return ledger.commission_postings(self.positions, self.landed, self.inputs.item_master, self.cfg)

    @cached_property
    def transfer_postings(self) -> DataFrame:
        return ledger.transfer_postings(self.shipped_lines, self.headers, self.inputs.item_master, self.cfg)

    @cached_property
    def posted(self) -> DataFrame:
        """All postings that the run adds to the ledger."""
        return self.transfer_postings.unionByName(self.commission_postings)

    @cached_property
    def ledger_after_posting(self) -> DataFrame:
        return ledger.ledger_after_posting(self.inputs.ledger_postings, self.posted)

    def mark(self, postings: DataFrame) -> DataFrame:
        """Ledger rows with `swept`: whether the run moves them out."""
        sourced = ledger.lowest_primary_supplier(self.inputs.item_sources) if self.partial else None
        return ledger.mark_swept(postings, self.numbers, self.cfg, sourced)

    @cached_property
    def marked(self) -> DataFrame:
        return self.mark(self.ledger_after_posting)

    @cached_property
    def violations(self) -> DataFrame:
        before = self.inputs.ledger_postings
        if self.partial:
            before = self.swept.filter("origin = 'ledger'")
        return checks.settlement_violations(
            self.legs, self.lines, self.positions, before, self.inputs.item_sources, self.numbers, self.cfg
        )

    @cached_property
    def swept(self) -> DataFrame:
        return ledger.ledger_sweep(self.marked)

    @cached_property
    def feed_additions(self) -> DataFrame:
        return ledger.feed_publication(self.swept)

    @cached_property
    def history(self) -> DataFrame:
        return ledger.posting_history(self.swept, self.inputs.item_sources, self.headers, self.cfg)

    @cached_property
    def ledger_after(self) -> DataFrame:
        return ledger.ledger_purge(self.marked)

    @cached_property
    def primary_suppliers(self) -> DataFrame:
        return ledger.primary_supplier_lookup(self.inputs.item_master, self.inputs.item_sources)

    # lineage
    @cached_property
    def leg_ids(self) -> DataFrame:
        return lineage.leg_posting_ids(
            self.legs, self.positions, self.transfer_postings, self.commission_postings, self.cfg
        )

    @cached_property
    def links(self) -> DataFrame:
        return lineage.lineage_links(self.signed, self.leg_ids, "item")

    @cached_property
    def links_group_mode(self) -> DataFrame:
        return lineage.lineage_links(self.signed, self.leg_ids, "group")
