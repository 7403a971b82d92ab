"""Positions that cannot be settled yet, and the movements that wait with them.

A run is blocked by a transfer without lines and by an item without a primary
supplier. Holding back just those positions lets all others settle. Their
movements are set aside as they came in, and a later run nets them together with
its own feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commsettle.config import RunConfig
from commsettle.functions.columns import money, sign_of
from commsettle.operators.netting import POSITION, commission_rules, rule_condition, settled_positions
from commsettle.operators.transfers import GROUP

NO_SHIPMENT, NO_SUPPLIER = "missing_shipment", "missing_primary_supplier"


def position_outcomes(positions: DataFrame, item_sources: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every position with net units, and whether it is 'settled' or 'held' and why; also its columns `keep`.

    missing_shipment: no item of its group (location, loc_type, net sign) has a
    primary sourcing row, so the group's transfers would have no lines.
    missing_primary_supplier: its own item has no primary supplier.
    """
    primary = F.col("primary_supp_ind") == "Y"
    sourcing = item_sources.filter(primary).groupBy("item").agg(F.max(F.coalesce(F.col("primary_country_ind") == "Y", F.lit(False))).alias("has_line"))
    known = settled_positions(positions).join(sourcing, "item", "left")
    groups = known.groupBy(*GROUP).agg(F.max(F.coalesce("has_line", F.lit(False))).alias("ships"))
    reason = F.when(~F.col("ships"), NO_SHIPMENT).when(F.col("has_line").isNull(), NO_SUPPLIER)
    return known.join(groups, GROUP).select(
        *POSITION, "net_sign", "net_units", *keep, F.when(reason.isNull(), "settled").otherwise("held").alias("outcome"), reason.alias("reason")
    )


def staged_movements(transactions: DataFrame, tran_rules: DataFrame, cfg: RunConfig) -> DataFrame:
    """Feed rows that a commission rule stages, each as often as delivered, however many rules match it."""
    return transactions.filter("units <> 0").join(F.broadcast(commission_rules(tran_rules)), rule_condition(cfg), "left_semi")


def held_movements(transactions: DataFrame, tran_rules: DataFrame, held: DataFrame, columns: list[str], cfg: RunConfig) -> DataFrame:
    """Feed rows, each as often as delivered, that were staged for the held positions.

    A row that several rules match is one row here; the next run matches it anew.
    """
    return staged_movements(transactions, tran_rules, cfg).join(held.select(*POSITION), POSITION, "left_semi").select(*columns)


def carried_positions(signed: DataFrame) -> DataFrame:
    """Positions of movements flagged `carried` or not: net units of all, and of the carried ones."""
    return (
        signed.groupBy(*POSITION)
        .agg(
            money(F.sum("signed_units")).alias("net_units"),
            money(F.coalesce(F.sum(F.when(F.col("carried"), F.col("signed_units"))), F.lit(0))).alias("carried_units"),
        )
        .withColumn("net_sign", sign_of(F.col("net_units")))
    )


def carried_outcomes(positions: DataFrame, item_sources: DataFrame) -> DataFrame:
    """Every position as 'settled', 'held', or 'cleared' where its movements cancel out."""
    columns = [*POSITION, "carried_units", "net_units", "outcome"]
    cleared = positions.filter("net_sign = 0").withColumn("outcome", F.lit("cleared"))
    return position_outcomes(positions, item_sources, ("carried_units",)).select(*columns).unionByName(cleared.select(*columns))


def partial_settlement(outcomes: DataFrame, landed: DataFrame) -> DataFrame:
    """The outcomes with each position's value at landed cost."""
    return outcomes.join(landed.select("item", "unit_cost"), "item", "left").select(
        *POSITION, "net_sign", "net_units", money(F.col("unit_cost") * F.col("net_units")).alias("total_cost"), "outcome", "reason"
    )


# Reference SQL (DuckDB) for the outcomes.


def _partial_sql() -> str:
    from commsettle.operators.ledger import _posted_ctes

    return _posted_ctes() + """
SELECT p.location, p.loc_type, p.item, p.net_sign, p.net_units, c95.total_cost,
       CASE WHEN r.reason IS NULL THEN 'settled' ELSE 'held' END AS outcome, r.reason
FROM p
JOIN c95 ON c95.location = p.location AND c95.loc_type = p.loc_type AND c95.item = p.item
JOIN LATERAL (
  SELECT CASE
    WHEN NOT EXISTS (SELECT 1 FROM legs JOIN lines USING (tsf_no)
                     WHERE legs.location = p.location AND legs.loc_type = p.loc_type AND legs.net_sign = p.net_sign) THEN 'missing_shipment'
    WHEN p.item NOT IN (SELECT item FROM item_sources WHERE primary_supp_ind = 'Y') THEN 'missing_primary_supplier'
  END AS reason
) r ON TRUE
WHERE p.net_sign <> 0
"""


PARTIAL_SETTLEMENT_SQL = _partial_sql()
