"""Paired virtual transfers: legs, headers and lines.

Every settlement group (location, loc_type, net direction) gets two
transfers through the virtual warehouses.  With net sign +1 the in leg
goes location -> wh_in and the out leg wh_out -> location; with -1 the in
leg goes wh_in -> location and the out leg location -> wh_out.  Both legs
carry the same lines: one per settled item and primary sourcing row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commsettle.config import RunConfig
from commsettle.functions.columns import MONEY, unit_cost
from commsettle.functions.numbering import number_rows
from commsettle.operators.netting import POSITIONS_CTE_SQL, settled_positions

GROUP = ["location", "loc_type", "net_sign"]



def route_legs(groups: DataFrame, cfg: RunConfig) -> DataFrame:
    """Two rows per group, leg 'in' (order 0) and 'out' (order 1), with both ends."""
    here = (F.col("loc_type"), F.col("location"))
    wh_in = (F.lit("W"), F.lit(cfg.wh_in).cast("bigint"))
    wh_out = (F.lit("W"), F.lit(cfg.wh_out).cast("bigint"))
    plus = F.col("net_sign") > 0

    def leg(name: str, order: int, src_plus, dst_plus, src_minus, dst_minus):
        return F.struct(
            F.lit(name).alias("leg"),
            F.lit(order).alias("leg_order"),
            F.when(plus, src_plus[0]).otherwise(src_minus[0]).alias("from_loc_type"),
            F.when(plus, src_plus[1]).otherwise(src_minus[1]).alias("from_loc"),
            F.when(plus, dst_plus[0]).otherwise(dst_minus[0]).alias("to_loc_type"),
            F.when(plus, dst_plus[1]).otherwise(dst_minus[1]).alias("to_loc"),
        )

    legs = F.array(
        leg("in", 0, here, wh_in, wh_in, here),
        leg("out", 1, wh_out, here, here, wh_out),
    )
    return groups.select(*GROUP, F.inline(legs))


def transfer_legs(groups: DataFrame, cfg: RunConfig) -> DataFrame:
    """Routed legs numbered first_transfer_no .. in (location, loc_type, net_sign, leg) order.

    Numbers are consecutive over the whole run, so this is the one global
    window of the job; it sees at most four legs per location, never rows
    of the feed.
    """
    order = Window.orderBy("location", "loc_type", "net_sign", "leg_order")
    numbered = route_legs(groups, cfg).withColumn("leg_rank", F.row_number().over(order))
    return numbered.select(
        (F.lit(cfg.first_transfer_no - 1).cast("bigint") + F.col("leg_rank")).alias("tsf_no"),
        *GROUP,
        "leg",
        "from_loc_type",
        "from_loc",
        "to_loc_type",
        "to_loc",
    )


def transfer_numbers(legs: DataFrame) -> range:
    """The run's transfer numbers, which are consecutive; empty without transfers."""
    ends = legs.agg(F.min("tsf_no").alias("first"), F.max("tsf_no").alias("last")).first()
    return range(0) if ends is None or ends["first"] is None else range(ends["first"], ends["last"] + 1)


def transfer_headers(legs: DataFrame, cfg: RunConfig) -> DataFrame:
    """One approved header per leg; dates are the business date, ids the run user."""
    day = F.lit(cfg.business_date)
    user = F.lit(cfg.user)
    return legs.select(
        "tsf_no",
        "from_loc_type",
        "from_loc",
        "to_loc_type",
        "to_loc",
        F.lit("A").alias("status"),
        F.lit("MR").alias("tsf_type"),
        F.lit("A").alias("inventory_type"),
        F.lit("N").alias("freight_code"),
        F.lit("N").alias("repl_tsf_approve_ind"),
        F.lit("COMM").alias("context_type"),
        day.alias("create_date"),
        day.alias("approval_date"),
        day.alias("delivery_date"),
        day.alias("exp_dc_date"),
        user.alias("create_id"),
        user.alias("approval_id"),
        F.lit(None).cast("bigint").alias("tsf_parent_no"),
        F.lit(cfg.comment).alias("comment_desc"),
        F.lit(None).cast("date").alias("close_date"),
    )


def primary_pack_size(item_sources: DataFrame) -> DataFrame:
    """Sourcing rows of the primary supplier's primary country (each gives a line)."""
    return item_sources.filter(
        (F.col("primary_supp_ind") == "Y") & (F.col("primary_country_ind") == "Y")
    ).select("item", "supplier", "origin_country_id", "supp_pack_size")


def group_lines(positions: DataFrame, item_sources: DataFrame) -> DataFrame:
    """Lines of each group, numbered once per group; both legs reuse them.

    An item without a primary country gets no line; two primary rows give two.
    """
    lines = (
        settled_positions(positions)
        .join(primary_pack_size(item_sources).select("item", "supp_pack_size"), "item", "inner")
        .select(
            *GROUP,
            "item",
            F.abs(F.col("net_units")).cast(MONEY).alias("tsf_qty"),
            unit_cost(F.col("net_cost"), F.col("net_units")).alias("tsf_cost"),
            "supp_pack_size",
        )
    )
    return number_rows(
        lines, GROUP, ["item", F.col("supp_pack_size").asc_nulls_first(), "tsf_qty"], "tsf_seq_no"
    )


def transfer_lines(legs: DataFrame, positions: DataFrame, item_sources: DataFrame) -> DataFrame:
    """Lines of every leg: quantity |net units| at |net cost| / |net units|."""
    lines = group_lines(positions, item_sources)
    # At most four legs per location: broadcast, so that a store with most of the lines is not gathered in one task.
    return lines.join(F.broadcast(legs.select("tsf_no", *GROUP)), GROUP, "inner").select(
        "tsf_no",
        "tsf_seq_no",
        "item",
        "tsf_qty",
        "tsf_cost",
        "supp_pack_size",
        F.lit("N").alias("publish_ind"),
        F.lit("Y").alias("updated_by_rms_ind"),
    )


# Reference SQL (DuckDB) for legs, headers and lines, built on the position SQL.

_LEGS_SQL = """
, g AS (SELECT DISTINCT location, loc_type, net_sign FROM p WHERE net_sign <> 0)
, l AS (
  SELECT g.*, x.leg, x.leg_order FROM g, (VALUES ('in', 0), ('out', 1)) x(leg, leg_order)
)
, legs AS (
  SELECT 900000000000 + ROW_NUMBER() OVER (ORDER BY location, loc_type, net_sign, leg_order) - 1 AS tsf_no,
         location, loc_type, net_sign, leg,
         CASE WHEN (net_sign = 1) = (leg = 'in') THEN loc_type ELSE 'W' END AS from_loc_type,
         CASE WHEN net_sign = 1 AND leg = 'in' THEN location WHEN net_sign = 1 THEN 9000
              WHEN leg = 'in' THEN 6000 ELSE location END AS from_loc,
         CASE WHEN (net_sign = 1) = (leg = 'in') THEN 'W' ELSE loc_type END AS to_loc_type,
         CASE WHEN net_sign = 1 AND leg = 'in' THEN 6000 WHEN net_sign = 1 THEN location
              WHEN leg = 'in' THEN location ELSE 9000 END AS to_loc
  FROM l
)
"""

_LINES_SQL = """
, gl AS (
  SELECT p.location, p.loc_type, p.net_sign, p.item,
         CAST(ABS(p.net_units) AS DECIMAL(18,4)) AS tsf_qty,
         CAST((2 * CAST(ABS(p.net_cost) * 100000000 AS HUGEINT) + CAST(ABS(p.net_units) * 10000 AS HUGEINT))
              // (2 * CAST(ABS(p.net_units) * 10000 AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS raw_cost,
         s.supp_pack_size
  FROM p JOIN item_sources s ON s.item = p.item AND s.primary_supp_ind = 'Y' AND s.primary_country_ind = 'Y'
  WHERE p.net_sign <> 0
)
, lines AS (
  SELECT legs.tsf_no,
         CAST(ROW_NUMBER() OVER (PARTITION BY legs.tsf_no ORDER BY gl.item, gl.supp_pack_size NULLS FIRST) AS INTEGER) AS tsf_seq_no,
         gl.item, gl.tsf_qty, CAST(gl.raw_cost AS DECIMAL(18,4)) AS tsf_cost, gl.supp_pack_size,
         'N' AS publish_ind, 'Y' AS updated_by_rms_ind
  FROM gl JOIN legs USING (location, loc_type, net_sign)
)
"""

LEGS_CTE_SQL = POSITIONS_CTE_SQL + _LEGS_SQL
LINES_CTE_SQL = LEGS_CTE_SQL + _LINES_SQL

TRANSFER_LEGS_SQL = LEGS_CTE_SQL + """
SELECT tsf_no, location, loc_type, net_sign, leg, from_loc_type, from_loc, to_loc_type, to_loc FROM legs
"""

COMMISSION_TRANSFER_HEADERS_SQL = LEGS_CTE_SQL + """
SELECT tsf_no, from_loc_type, from_loc, to_loc_type, to_loc, 'A' AS status, 'MR' AS tsf_type,
       'A' AS inventory_type, 'N' AS freight_code, 'N' AS repl_tsf_approve_ind, 'COMM' AS context_type,
       DATE '2026-06-15' AS create_date, DATE '2026-06-15' AS approval_date,
       DATE '2026-06-15' AS delivery_date, DATE '2026-06-15' AS exp_dc_date,
       'SETTLE' AS create_id, 'SETTLE' AS approval_id, CAST(NULL AS BIGINT) AS tsf_parent_no,
       'Commission settlement transfer' AS comment_desc
FROM legs
"""

COMMISSION_TRANSFER_LINES_SQL = LINES_CTE_SQL + """
SELECT tsf_no, tsf_seq_no, item, tsf_qty, tsf_cost, supp_pack_size, publish_ind, updated_by_rms_ind FROM lines
"""

PRIMARY_PACK_SIZE_SQL = """
SELECT item, supplier, origin_country_id, supp_pack_size FROM item_sources
WHERE primary_supp_ind = 'Y' AND primary_country_ind = 'Y'
"""
