"""Following postings back to the movements behind them, and movements forward to what became of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commsettle.config import RunConfig
from commsettle.functions.columns import money, weight
from commsettle.operators.lineage import IDS
from commsettle.operators.netting import HIERARCHY, POSITION, commission_rules


def posting_sources(leg_ids: DataFrame, positions: DataFrame) -> DataFrame:
    """Per linked posting: how many staged rows lead to it, and their signed units.

    Every staged row of a position has the same links, so the links need not be
    read row by row: a posting's sources are all staged rows of its position. The
    posting shared by both legs counts them once.
    """
    linked = leg_ids.select(*POSITION, F.explode(F.array(*IDS)).alias("txn_id")).filter(F.col("txn_id").isNotNull()).distinct()
    return linked.join(positions.select(*POSITION, F.col("staged_rows").alias("source_rows"), F.col("net_units").alias("source_units")), POSITION).drop(*POSITION)


def posting_source_trace(history: DataFrame, sources: DataFrame, cfg: RunConfig) -> DataFrame:
    """Every history row with its sources, and whether they explain its units."""
    rows = history.join(sources, "txn_id", "left").withColumns(
        {"source_rows": F.coalesce("source_rows", F.lit(0)), "source_units": money(F.coalesce("source_units", F.lit(0)))}
    )
    due = F.when(F.col("tran_code") == cfg.commission_code, F.col("source_units")).otherwise(F.abs("source_units"))
    explained = (F.col("source_rows") > 0) & F.coalesce(F.col("units") == due, F.lit(False))
    return rows.select("tran_code", "item", "location", "loc_type", "ref_no_1", "units", "source_rows", "source_units", explained.alias("explained"))


def movement_outcomes(movements: DataFrame, item_master: DataFrame, tran_rules: DataFrame, positions: DataFrame, cfg: RunConfig) -> DataFrame:
    """What became of every movement, and the units it counted for over all its deliveries.

    The fixed-size rule table is first summed per code (and reason, for the code
    that has reasons), so that matching it never multiplies rows.
    """
    def key(code: str, reason: str):
        return F.when(F.col(code) == cfg.reason_code, F.concat(F.lit("r"), F.col(reason))).otherwise(F.lit(""))

    w = weight(F.col("commission_sign"))
    rules = commission_rules(tran_rules).groupBy("rule_code", key("rule_code", "reason").alias("rule_key")).agg(F.sum(w).alias("weights"), F.max(F.abs(w)).alias("signed"))
    items = item_master.select("item", F.coalesce(F.col("comm_item") == "Y", F.lit(False)).alias("on_commission"), *[F.col(c).alias(f"own_{c}") for c in HIERARCHY])
    one_hierarchy = F.lit(True)
    for c in HIERARCHY:
        one_hierarchy = one_hierarchy & (F.col(c) == F.col(f"own_{c}"))
    each = movements.groupBy("txn_id").agg(F.count(F.lit(1)).alias("deliveries"), *[F.any_value(c).alias(c) for c in (*POSITION, *HIERARCHY, "tran_code", "gl_ref_no", "units")])
    matched = (
        each.join(items, "item", "left")
        .withColumn("_key", key("tran_code", "gl_ref_no"))
        .join(F.broadcast(rules), (F.col("tran_code") == F.col("rule_code")) & (F.col("_key") == F.col("rule_key")), "left")
        .join(positions.select(*POSITION, "net_sign"), POSITION, "left")
    )
    outcome = (
        F.when(F.col("on_commission").isNull(), "unknown_item")
        .when(~F.col("on_commission"), "not_commission")
        .when(~F.coalesce(one_hierarchy, F.lit(False)), "other_hierarchy")
        .when(F.coalesce("units", F.lit(0)) == 0, "no_units")
        .when(F.col("signed").isNull(), "no_rule")
        .when(F.col("signed") == 0, "unsigned")
        .when(F.col("net_sign") == 0, "netted_out")
        .otherwise("settled")
    )
    judged = matched.withColumn("outcome", outcome)
    counted = F.when(F.col("outcome").isin("netted_out", "settled"), F.col("units") * F.col("weights").cast("decimal(5,0)") * F.col("deliveries").cast("decimal(10,0)"))
    return judged.select("txn_id", "item", "location", "loc_type", "deliveries", "outcome", money(F.coalesce(counted, F.lit(0))).alias("counted_units"))


# Reference SQL (DuckDB), by way of the single links.


def _trace_sql() -> str:
    from commsettle.operators.lineage import _ids_ctes

    return _ids_ctes() + """
, su AS (SELECT *, ROW_NUMBER() OVER () AS staged_row FROM s), link AS (
  SELECT DISTINCT u.id AS txn_id, su.staged_row, su.units * su.weight AS units
  FROM su JOIN p ON p.location = su.location AND p.loc_type = su.loc_type AND p.item = su.item AND p.net_sign <> 0
  JOIN li ON li.location = p.location AND li.loc_type = p.loc_type AND li.net_sign = p.net_sign AND li.item = p.item
  CROSS JOIN LATERAL (SELECT UNNEST([li.txn_id_30, li.txn_id_32, li.txn_id_95]) AS id) u WHERE u.id IS NOT NULL
), src AS (SELECT txn_id, COUNT(*) AS source_rows, SUM(units) AS source_units FROM link GROUP BY txn_id)
SELECT h.tran_code, h.item, h.location, h.loc_type, h.ref_no_1, h.units, COALESCE(src.source_rows, 0) AS source_rows,
       COALESCE(src.source_units, 0) AS source_units,
       COALESCE(src.source_rows > 0 AND h.units = CASE h.tran_code WHEN 95 THEN src.source_units ELSE ABS(src.source_units) END, FALSE) AS explained
FROM hist h LEFT JOIN src ON src.txn_id = h.txn_id
"""


POSTING_SOURCE_TRACE_SQL = _trace_sql()


def _outcomes_sql() -> str:
    from commsettle.operators.netting import POSITIONS_CTE_SQL

    return POSITIONS_CTE_SQL + """
, m AS (SELECT txn_id, COUNT(*) AS deliveries, ANY_VALUE(item) AS item, ANY_VALUE(location) AS location, ANY_VALUE(loc_type) AS loc_type,
               ANY_VALUE(dept) AS dept, ANY_VALUE(class) AS class, ANY_VALUE(subclass) AS subclass, ANY_VALUE(units) AS units
        FROM movements GROUP BY txn_id)
, st AS (SELECT txn_id, SUM(units * weight) AS counted, MAX(ABS(weight)) AS signed FROM s GROUP BY txn_id)
SELECT m.txn_id, m.item, m.location, m.loc_type, m.deliveries,
       CASE WHEN i.item IS NULL THEN 'unknown_item'
            WHEN i.comm_item IS DISTINCT FROM 'Y' THEN 'not_commission'
            WHEN m.dept <> i.dept OR m.class <> i.class OR m.subclass <> i.subclass THEN 'other_hierarchy'
            WHEN m.units IS NULL OR m.units = 0 THEN 'no_units'
            WHEN st.txn_id IS NULL THEN 'no_rule'
            WHEN st.signed = 0 THEN 'unsigned'
            WHEN p.net_sign = 0 THEN 'netted_out' ELSE 'settled' END AS outcome,
       CAST(COALESCE(st.counted, 0) AS DECIMAL(18,4)) AS counted_units
FROM m LEFT JOIN item_master i ON i.item = m.item LEFT JOIN st ON st.txn_id = m.txn_id
LEFT JOIN p ON p.location = m.location AND p.loc_type = m.loc_type AND p.item = m.item
"""


MOVEMENT_OUTCOMES_SQL = _outcomes_sql()
