"""Ranging, shipping, receiving and closing the virtual transfers.

The routines that range items, reserve stock, ship, receive and close
transfers are not part of the settlement job itself; these operators
follow a minimal contract of our own.  Each stock effect is a delta row
(item, location, loc_type, on_hand, reserved, expected, in_transit) and
effects are summed per item and location.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commsettle.config import RunConfig
from commsettle.functions.columns import MONEY

STOCK = ["on_hand", "reserved", "expected", "in_transit"]
STOCK_KEY = ["item", "location", "loc_type"]
#: About as many transfer lines have their stock effects summed in one task.
LINES_PER_TASK = 250_000


def _delta(loc: Column, loc_type: Column, **values: Column) -> Column:
    zero = F.lit(0).cast(MONEY)
    return F.struct(
        loc.alias("location"),
        loc_type.alias("loc_type"),
        *[(values.get(k, zero)).cast(MONEY).alias(k) for k in STOCK],
    )


def sum_deltas(deltas: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Sum delta rows per (item, location, loc_type); map-side combined."""
    cols = columns or STOCK
    return deltas.groupBy(*STOCK_KEY).agg(*[F.sum(c).cast(MONEY).alias(c) for c in cols])


def lines_with_ends(lines: DataFrame, legs: DataFrame) -> DataFrame:
    """Lines with their leg's ends and direction; the legs, at most four per location, are broadcast."""
    return lines.join(
        F.broadcast(legs.select("tsf_no", "leg", "net_sign", "from_loc", "from_loc_type", "to_loc", "to_loc_type")),
        "tsf_no",
        "inner",
    )


def virtual_warehouse_ranging(lines: DataFrame, legs: DataFrame, cfg: RunConfig, item_locations: DataFrame | None = None) -> DataFrame:
    """Item-warehouse pairs the transfers need, minus those already ranged."""
    wh = F.when(F.col("leg") == "in", F.lit(cfg.wh_in)).otherwise(F.lit(cfg.wh_out)).cast("bigint")
    pairs = (
        lines_with_ends(lines, legs)
        .select("item", wh.alias("location"), F.lit("W").alias("loc_type"))
        .distinct()
    )
    if item_locations is not None:
        pairs = pairs.join(item_locations.select(*STOCK_KEY), STOCK_KEY, "left_anti")
    return pairs


def locations_after(item_locations: DataFrame, pairs: DataFrame, cfg: RunConfig) -> DataFrame:
    """Ranging after the run: the pairs that its transfers need and that were missing are active from its date on."""
    new = pairs.select(*STOCK_KEY).join(item_locations.select(*STOCK_KEY), STOCK_KEY, "left_anti")
    added = new.withColumns({"status": F.lit("A"), "ranged_date": F.lit(cfg.business_date)})
    return item_locations.unionByName(added)


def _at_ends(source: dict[str, Column], destination: dict[str, Column]) -> Column:
    """A line's changes of stock where its transfer starts and where it ends."""
    return F.array(
        _delta(F.col("from_loc"), F.col("from_loc_type"), **source),
        _delta(F.col("to_loc"), F.col("to_loc_type"), **destination),
    )


def _reservation() -> Column:
    """Approval: the source reserves q and the destination expects q."""
    return _at_ends({"reserved": F.col("tsf_qty")}, {"expected": F.col("tsf_qty")})


def _shipping() -> Column:
    """Shipping q: source on_hand - q and reserved - q; destination expected - q and in_transit + q."""
    q = F.col("ship_qty")
    return _at_ends({"on_hand": -q, "reserved": -q}, {"expected": -q, "in_transit": q})


def _until_closed() -> Column:
    """Approval, shipping and closing of a line in one change at each end.

    Closing releases max(tsf_qty - ship_qty, 0) of reserved and expected. A
    missing quantity changes nothing.
    """
    asked, shipped = F.coalesce("tsf_qty", F.lit(0)), F.coalesce("ship_qty", F.lit(0))
    released = F.greatest(F.col("tsf_qty") - shipped, F.lit(0))
    still = asked - shipped - released
    return _at_ends({"on_hand": -shipped, "reserved": still}, {"expected": still, "in_transit": shipped})


def _receiving() -> Column:
    """Receiving q: destination in_transit - q, on_hand + q."""
    q = F.col("qty_received")
    return F.array(_delta(F.col("to_loc"), F.col("to_loc_type"), in_transit=-q, on_hand=q))


def _changes(lines: DataFrame, legs: DataFrame, step: Column) -> DataFrame:
    """What a step changes for every line."""
    return lines_with_ends(lines, legs).select("item", F.inline(step))


def stock_reservation_deltas(lines: DataFrame, legs: DataFrame) -> DataFrame:
    """What approval reserves and expects per item and location."""
    return sum_deltas(_changes(lines, legs, _reservation()), ["reserved", "expected"])


def ship_lines(lines: DataFrame) -> DataFrame:
    """Transfers ship in full: ship_qty = tsf_qty on every line."""
    return lines.withColumn("ship_qty", F.col("tsf_qty"))


def transfer_shipments(lines: DataFrame, legs: DataFrame) -> DataFrame:
    """One shipment per transfer (numbered like it) with one line per transfer line."""
    return lines_with_ends(ship_lines(lines), legs).select(
        F.col("tsf_no").alias("shipment"),
        F.col("tsf_seq_no").alias("seq_no"),
        F.col("tsf_no").cast("string").alias("bol_no"),
        "item",
        F.col("tsf_no").alias("distro_no"),
        F.lit("T").alias("distro_type"),
        F.col("tsf_qty").alias("qty_expected"),
        "ship_qty",
        "to_loc",
        F.lit("A").alias("status_code"),
    )


def latest_shipment(shipment_lines: DataFrame) -> DataFrame:
    """Per transfer, the greatest shipment, bill of lading and destination, each on its own."""
    return (
        shipment_lines.filter(F.col("distro_type") == "T")
        .groupBy(F.col("distro_no").alias("tsf_no"))
        .agg(
            F.max("shipment").alias("shipment"),
            F.max("bol_no").alias("bol_no"),
            F.max("to_loc").alias("to_loc"),
        )
    )


def shipment_receipt_lines(latest: DataFrame, shipment_lines: DataFrame, item_master: DataFrame, cfg: RunConfig) -> DataFrame:
    """Open lines of each transfer's latest shipment, received in full.

    Equal receipt lines are one. Both sides are made distinct before they meet, so
    that descriptions are compared per item and not per line.
    """
    open_lines = shipment_lines.filter(F.col("status_code") != "R").select(
        "shipment", "item", "qty_expected"
    )
    return (
        open_lines.join(F.broadcast(latest.select("tsf_no", "shipment").distinct()), "shipment", "inner")
        .distinct()
        .join(item_master.select("item", "item_desc", "standard_uom").distinct(), "item", "inner")
        .select(
            "tsf_no",
            "shipment",
            "item",
            "item_desc",
            "standard_uom",
            "qty_expected",
            F.col("qty_expected").alias("qty_received"),
            F.lit(cfg.receipt_disposition).alias("disposition"),
        )
    )


def mark_received(shipment_lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Shipment lines with status 'R' where a receipt line took them."""
    got = receipts.select("shipment", "item").distinct().withColumn("_got", F.lit(True))
    return (
        shipment_lines.join(got, ["shipment", "item"], "left")
        .withColumn("status_code", F.when(F.col("_got"), F.lit("R")).otherwise(F.col("status_code")))
        .drop("_got")
    )


def receipt_stock_deltas(lines: DataFrame, legs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Shipping and receiving effects per item and location."""
    return sum_deltas(_changes(ship_lines(lines), legs, _shipping()).unionByName(_changes(receipts, legs, _receiving())))


def close_lines(lines: DataFrame, headers: DataFrame, cfg: RunConfig) -> DataFrame:
    """Lines after closing, with all their columns: cancel the unshipped remainder; header status C.

    cancelled_qty = tsf_qty - nvl(ship_qty, 0) where the two differ
    (negative when over-shipped) and stays null where they are equal.
    """
    shipped = F.coalesce(F.col("ship_qty"), F.lit(0))
    closed = headers.select("tsf_no").withColumns(
        {"status": F.lit("C"), "close_date": F.lit(cfg.business_date)}
    )
    cancelled = F.when(F.col("tsf_qty") != shipped, (F.col("tsf_qty") - shipped).cast(MONEY))
    return lines.join(F.broadcast(closed), "tsf_no", "inner").withColumn("cancelled_qty", cancelled)


def transfer_close(lines: DataFrame, headers: DataFrame, cfg: RunConfig) -> DataFrame:
    """What closing changes on every line; see `close_lines`."""
    return close_lines(lines, headers, cfg).select(
        "tsf_no", "tsf_seq_no", "item", "tsf_qty", "ship_qty", "cancelled_qty", "status", "close_date"
    )


def close_headers(headers: DataFrame, cfg: RunConfig) -> DataFrame:
    """Headers of the run, closed on the business date."""
    return headers.withColumns({"status": F.lit("C"), "close_date": F.lit(cfg.business_date)})


def dequeue_closed(close_queue: DataFrame, closed_headers: DataFrame) -> DataFrame:
    """The close queue without its transfer ('T') rows for closed transfers."""
    done = closed_headers.select(F.col("tsf_no").alias("doc")).withColumn("doc_type", F.lit("T"))
    return close_queue.join(done, ["doc", "doc_type"], "left_anti")


def stock_position(stock: DataFrame, effects: DataFrame) -> DataFrame:
    """Stock after the run: opening quantities plus the run's changes, a missing one counting as 0."""
    keys, quantities = ["item", "location", "loc_type"], ["on_hand", "reserved", "expected", "in_transit"]
    rows = stock.select(*keys, *quantities).unionByName(effects.select(*keys, *quantities))
    return rows.groupBy(*keys).agg(*[F.coalesce(F.sum(q), F.lit(0)).cast(MONEY).alias(q) for q in quantities])


def net_stock_effects(closed_lines: DataFrame, legs: DataFrame, receipts: DataFrame) -> DataFrame:
    """All stock effects of the run summed per (item, location, loc_type).

    Lines and receipts are brought together by item before they become changes, in
    as many tasks as their number asks for: what a task sums does not grow with the run.
    """
    tasks = max(1, math.ceil(closed_lines.count() / LINES_PER_TASK))
    none = F.lit(None).cast(MONEY)
    lines = closed_lines.select("tsf_no", "item", "tsf_qty", "ship_qty", none.alias("qty_received"))
    received = receipts.select("tsf_no", "item", none.alias("tsf_qty"), none.alias("ship_qty"), "qty_received")
    steps = F.when(F.col("qty_received").isNull(), _until_closed()).otherwise(_receiving())
    return sum_deltas(_changes(lines.unionByName(received).repartition(tasks, "item"), legs, steps))


# Reference SQL (DuckDB) for shipping, receiving, closing and stock effects.


def _fulfilment_ctes() -> str:
    from commsettle.operators.transfers import LINES_CTE_SQL

    return LINES_CTE_SQL + """
, le AS (SELECT lines.*, legs.leg, legs.net_sign, legs.from_loc, legs.from_loc_type, legs.to_loc, legs.to_loc_type
         FROM lines JOIN legs USING (tsf_no))
, sl AS (
  SELECT tsf_no AS shipment, tsf_seq_no AS seq_no, CAST(tsf_no AS VARCHAR) AS bol_no, item, tsf_no AS distro_no,
         'T' AS distro_type, tsf_qty AS qty_expected, tsf_qty AS ship_qty, to_loc, 'A' AS status_code
  FROM le
)
, latest AS (
  SELECT distro_no AS tsf_no, MAX(shipment) AS shipment, MAX(bol_no) AS bol_no, MAX(to_loc) AS to_loc
  FROM sl WHERE distro_type = 'T' GROUP BY distro_no
)
, rl AS (
  SELECT DISTINCT latest.tsf_no, latest.shipment, sl.item, i.item_desc, i.standard_uom, sl.qty_expected,
         sl.qty_expected AS qty_received, 'ATS' AS disposition
  FROM latest JOIN sl ON sl.shipment = latest.shipment AND sl.status_code <> 'R'
  JOIN item_master i ON i.item = sl.item
)
, d_res AS (
  SELECT item, from_loc AS location, from_loc_type AS loc_type, tsf_qty AS reserved, 0 AS expected FROM le
  UNION ALL SELECT item, to_loc, to_loc_type, 0, tsf_qty FROM le
)
, d_rcv AS (
  SELECT item, from_loc AS location, from_loc_type AS loc_type, -tsf_qty AS on_hand, -tsf_qty AS reserved,
         0 AS expected, 0 AS in_transit FROM le
  UNION ALL SELECT item, to_loc, to_loc_type, 0, 0, -tsf_qty, tsf_qty FROM le
  UNION ALL SELECT rl.item, legs.to_loc, legs.to_loc_type, rl.qty_received, 0, 0, -rl.qty_received
            FROM rl JOIN legs USING (tsf_no)
)
, effects AS (
  SELECT item, location, loc_type, CAST(SUM(on_hand) AS DECIMAL(18,4)) AS on_hand,
         CAST(SUM(reserved) AS DECIMAL(18,4)) AS reserved, CAST(SUM(expected) AS DECIMAL(18,4)) AS expected,
         CAST(SUM(in_transit) AS DECIMAL(18,4)) AS in_transit
  FROM (SELECT item, location, loc_type, 0 AS on_hand, reserved, expected, 0 AS in_transit FROM d_res
        UNION ALL SELECT * FROM d_rcv)
  GROUP BY item, location, loc_type
)
"""


VIRTUAL_WAREHOUSE_RANGING_SQL = _fulfilment_ctes() + """
SELECT DISTINCT item, CAST(CASE WHEN leg = 'in' THEN 6000 ELSE 9000 END AS BIGINT) AS location, 'W' AS loc_type FROM le
"""
STOCK_RESERVATION_DELTAS_SQL = _fulfilment_ctes() + """
SELECT item, location, loc_type, CAST(SUM(reserved) AS DECIMAL(18,4)) AS reserved,
       CAST(SUM(expected) AS DECIMAL(18,4)) AS expected
FROM d_res GROUP BY item, location, loc_type
"""
TRANSFER_SHIPMENTS_SQL = _fulfilment_ctes() + "SELECT * FROM sl"
LATEST_SHIPMENT_SQL = _fulfilment_ctes() + "SELECT * FROM latest"
SHIPMENT_RECEIPT_LINES_SQL = _fulfilment_ctes() + "SELECT * FROM rl"
RECEIPT_STOCK_DELTAS_SQL = _fulfilment_ctes() + """
SELECT item, location, loc_type, CAST(SUM(on_hand) AS DECIMAL(18,4)) AS on_hand,
       CAST(SUM(reserved) AS DECIMAL(18,4)) AS reserved, CAST(SUM(expected) AS DECIMAL(18,4)) AS expected,
       CAST(SUM(in_transit) AS DECIMAL(18,4)) AS in_transit
FROM d_rcv GROUP BY item, location, loc_type
"""
TRANSFER_CLOSE_SQL = _fulfilment_ctes() + """
SELECT tsf_no, tsf_seq_no, item, tsf_qty, tsf_qty AS ship_qty,
       CASE WHEN tsf_qty <> tsf_qty THEN CAST(0 AS DECIMAL(18,4)) END AS cancelled_qty,
       'C' AS status, DATE '2026-06-15' AS close_date
FROM lines
"""
NET_STOCK_EFFECTS_SQL = _fulfilment_ctes() + "SELECT * FROM effects"
