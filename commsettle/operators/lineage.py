"""Lineage from staged source movements to the transfers and postings they caused."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commsettle.config import RunConfig
from commsettle.operators.netting import POSITION, settled_positions

GROUP = ["location", "loc_type", "net_sign"]
IDS = ["txn_id_30", "txn_id_32", "txn_id_95"]


def leg_items(legs: DataFrame, positions: DataFrame) -> DataFrame:
    """(leg, item) for every settled position of the leg's group."""
    return settled_positions(positions).select(*GROUP, "item").join(F.broadcast(legs.select("tsf_no", *GROUP)), GROUP, "inner")


def leg_posting_ids(legs: DataFrame, positions: DataFrame, transfer_postings: DataFrame, commission_postings: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per leg and item: the highest 30 and 32 posting ids and the item's 95 id."""
    moves = transfer_postings.groupBy(F.col("ref_no_1").alias("tsf_no"), "item").agg(
        F.max(F.when(F.col("tran_code") == cfg.transfer_in_code, F.col("txn_id"))).alias("txn_id_30"),
        F.max(F.when(F.col("tran_code") == cfg.transfer_out_code, F.col("txn_id"))).alias("txn_id_32"),
    )
    c95 = commission_postings.select("location", "loc_type", "item", F.col("txn_id").alias("txn_id_95"))
    return (
        leg_items(legs, positions)
        .join(moves, ["tsf_no", "item"], "left")
        .join(c95, ["location", "loc_type", "item"], "left")
        .select(F.col("tsf_no").alias("ref_tsf_no"), "item", *IDS, *GROUP)
    )


def group_posting_ids(item_ids: DataFrame) -> DataFrame:
    """Per leg, the highest ids over all its items, and the highest 95 id of its group."""
    per_leg = item_ids.groupBy("ref_tsf_no", *GROUP).agg(
        F.max("txn_id_30").alias("txn_id_30"), F.max("txn_id_32").alias("txn_id_32")
    )
    per_group = item_ids.groupBy(*GROUP).agg(F.max("txn_id_95").alias("txn_id_95"))
    return per_leg.join(per_group, GROUP, "inner")


def lineage_links(signed: DataFrame, item_ids: DataFrame, mode: str = "item") -> DataFrame:
    """Two links per signed row of a settled position, one per leg of its group.

    mode 'item' links a row to its own item's postings; mode 'group' gives
    every row of a group leg the group's highest ids, as the original job did.
    The legs of a position are gathered first, so the feed is joined once and
    its rows multiply only after that.
    """
    if mode == "group":
        item_ids = item_ids.select("ref_tsf_no", *POSITION).join(group_posting_ids(item_ids).drop(*GROUP), "ref_tsf_no")
    elif mode != "item":
        raise ValueError(f"unknown link mode {mode!r}")
    legs = item_ids.groupBy(*POSITION).agg(F.collect_list(F.struct("ref_tsf_no", *IDS)).alias("legs"))
    linked = signed.select("txn_id", *POSITION).join(legs, POSITION)
    return linked.select(F.col("txn_id").alias("source_txn_id"), F.inline("legs"))


# Reference SQL (DuckDB) for posting ids and links.


def _ids_ctes() -> str:
    from commsettle.operators.ledger import _posted_ctes

    return _posted_ctes() + """
, li AS (
  SELECT legs.tsf_no AS ref_tsf_no, p.item, legs.location, legs.loc_type, legs.net_sign,
         (SELECT MAX(txn_id) FROM t3 WHERE t3.tran_code = 30 AND t3.ref_no_1 = legs.tsf_no AND t3.item = p.item) AS txn_id_30,
         (SELECT MAX(txn_id) FROM t3 WHERE t3.tran_code = 32 AND t3.ref_no_1 = legs.tsf_no AND t3.item = p.item) AS txn_id_32,
         (SELECT MAX(txn_id) FROM c95 WHERE c95.location = p.location AND c95.loc_type = p.loc_type AND c95.item = p.item) AS txn_id_95
  FROM legs JOIN p ON p.location = legs.location AND p.loc_type = legs.loc_type AND p.net_sign = legs.net_sign
), st AS (
  SELECT s.txn_id, s.item, s.location, s.loc_type, p.net_sign
  FROM s JOIN p ON p.location = s.location AND p.loc_type = s.loc_type AND p.item = s.item
  WHERE p.net_sign <> 0
)
"""


LEG_POSTING_IDS_SQL = _ids_ctes() + "SELECT ref_tsf_no, item, txn_id_30, txn_id_32, txn_id_95 FROM li"

LINEAGE_LINKS_SQL = _ids_ctes() + """
SELECT st.txn_id AS source_txn_id, li.ref_tsf_no, li.txn_id_30, li.txn_id_32, li.txn_id_95
FROM st JOIN li ON li.location = st.location AND li.loc_type = st.loc_type AND li.net_sign = st.net_sign
 AND li.item = st.item
"""

LINEAGE_LINKS_GROUP_MODE_SQL = _ids_ctes() + """
, gi AS (
  SELECT ref_tsf_no, location, loc_type, net_sign, MAX(txn_id_30) AS txn_id_30, MAX(txn_id_32) AS txn_id_32,
         MAX(MAX(txn_id_95)) OVER (PARTITION BY location, loc_type, net_sign) AS txn_id_95
  FROM li GROUP BY ref_tsf_no, location, loc_type, net_sign
)
SELECT st.txn_id AS source_txn_id, gi.ref_tsf_no, gi.txn_id_30, gi.txn_id_32, gi.txn_id_95
FROM st JOIN gi ON gi.location = st.location AND gi.loc_type = st.loc_type AND gi.net_sign = st.net_sign
"""
