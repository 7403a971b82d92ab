"""Analytic reports over the feed, the positions, the costing and the postings.

Each report is one grouped aggregate or a join of small per-key tables;
none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commsettle.config import RunConfig
from commsettle.functions.columns import MONEY, sign_of, unit_cost
from commsettle.operators.netting import HIERARCHY, POSITION, commission_items, commission_rules, settled_positions


def _rows():
    return F.count(F.lit(1))


def zero_net_positions(positions: DataFrame) -> DataFrame:
    """Positions whose units net to zero: no transfer and no posting, whatever the cost."""
    return positions.filter(F.col("net_sign") == 0).select(*POSITION, "net_cost", "staged_rows")


def cost_unit_sign_conflicts(positions: DataFrame) -> DataFrame:
    """Settled positions whose net cost has the opposite sign of their net units."""
    return settled_positions(positions).filter(sign_of(F.col("net_cost")) == -F.col("net_sign")).select(
        *POSITION, "net_units", "net_cost", unit_cost(F.col("net_cost"), F.col("net_units")).alias("transfer_cost")
    )


def positions_without_primary_country(positions: DataFrame, item_sources: DataFrame) -> DataFrame:
    """Settled positions that get a posting but no transfer line (no primary country row)."""
    flags = item_sources.groupBy("item").agg(
        F.max((F.col("primary_supp_ind") == "Y") & (F.col("primary_country_ind") == "Y")).alias("has_line"),
        F.max(F.col("primary_supp_ind") == "Y").alias("has_primary_supplier"),
    )
    return (
        settled_positions(positions)
        .join(flags, "item", "left")
        .filter(~F.coalesce("has_line", F.lit(False)))
        .select(*POSITION, "net_units", F.coalesce("has_primary_supplier", F.lit(False)).alias("has_primary_supplier"))
    )


def landed_cost_gaps(positions: DataFrame, item_sources: DataFrame, costs: DataFrame, anchors: DataFrame, fx: DataFrame, vat: DataFrame, landed: DataFrame) -> DataFrame:
    """Settled items valued at zero, with the first missing costing input."""
    settled = settled_positions(positions).groupBy("item").agg(_rows().alias("positions"))
    prim = item_sources.filter(F.col("primary_supp_ind") == "Y").select("item", "supplier").distinct()
    prim_costs = costs.join(prim, ["item", "supplier"], "inner")
    has_cost = prim_costs.select("item").distinct().withColumn("has_cost", F.lit(True))
    has_rate = (
        prim_costs.join(
            fx.select("item", F.col("from_currency").alias("currency_code")), ["item", "currency_code"], "inner"
        )
        .select("item")
        .distinct()
        .withColumn("has_rate", F.lit(True))
    )
    flags = (
        settled.join(landed.filter(~F.col("cost_found")).select("item"), "item", "inner")
        .join(prim.select("item").distinct().withColumn("has_supplier", F.lit(True)), "item", "left")
        .join(has_cost, "item", "left")
        .join(anchors.select("item").withColumn("has_anchor", F.lit(True)), "item", "left")
        .join(has_rate, "item", "left")
        .join(vat.select("item").withColumn("has_vat", F.lit(True)), "item", "left")
    )
    reason = (
        F.when(F.col("has_supplier").isNull(), "no_primary_supplier")
        .when(F.col("has_cost").isNull(), "no_cost")
        .when(F.col("has_anchor").isNull(), "no_anchor_date")
        .when(F.col("has_rate").isNull(), "no_rate")
        .when(F.col("has_vat").isNull(), "no_vat")
    )
    return flags.select("item", reason.alias("reason"), "positions")


def supplier_settlement_statement(postings: DataFrame, suppliers: DataFrame, landed: DataFrame) -> DataFrame:
    """Commission postings per primary supplier (null group: no primary supplier)."""
    rows = postings.join(suppliers.select("item", "supplier_id"), "item", "left").join(
        landed.select("item", "cost_found"), "item", "left"
    )
    return rows.groupBy("supplier_id").agg(
        _rows().alias("positions"),
        F.countDistinct("item").alias("items"),
        F.sum("units").cast(MONEY).alias("units"),
        F.coalesce(F.sum("total_cost"), F.lit(0)).cast(MONEY).alias("total_cost"),
        F.count(F.when(F.col("total_cost").isNull(), 1)).alias("null_cost_postings"),
        F.count(F.when(~F.coalesce("cost_found", F.lit(False)), 1)).alias("zero_cost_postings"),
    )


def commission_value_by_department(postings: DataFrame) -> DataFrame:
    """Units and value by (dept, class), with department subtotals and a grand total."""
    rolled = postings.rollup("dept", "class").agg(
        _rows().alias("postings"),
        F.sum("units").cast(MONEY).alias("units"),
        F.coalesce(F.sum("total_cost"), F.lit(0)).cast(MONEY).alias("total_cost"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "class").when(F.col("_gid") == 1, "dept").otherwise("all")
    return rolled.select(level.alias("level"), "dept", "class", "postings", "units", "total_cost")


def posting_period_summary(history: DataFrame, cfg: RunConfig) -> DataFrame:
    """History rows per posting date and code, with how many rolled forward."""
    rolled = F.col("tran_date").isNull() | (F.col("tran_date") <= F.lit(cfg.last_eom_date))
    return history.groupBy("post_date", "tran_code").agg(
        _rows().alias("rows"),
        F.count(F.when(rolled, 1)).alias("rolled_forward"),
        F.sum("units").cast(MONEY).alias("units"),
        F.sum("total_cost").cast(MONEY).alias("total_cost"),
    )


def late_movements_by_location(movements: DataFrame, cfg: RunConfig) -> DataFrame:
    """Feed rows dated in the closed period, per location and month, with their recording delay."""
    delay = F.datediff(F.to_date("tran_data_timestamp"), F.col("tran_date"))
    return (
        movements.filter(F.col("tran_date") <= F.lit(cfg.last_eom_date))
        .groupBy("location", "loc_type", F.trunc("tran_date", "month").alias("month"))
        .agg(
            _rows().alias("rows"),
            F.sum("units").cast(MONEY).alias("units"),
            F.max(delay).cast("int").alias("max_delay_days"),
        )
    )


def duplicate_movement_report(movements: DataFrame) -> DataFrame:
    """Row identities delivered more than once, whether the copies are identical, and the extra units."""
    whole = F.struct(*[F.col(c) for c in movements.columns])
    return (
        movements.groupBy("txn_id")
        .agg(
            _rows().alias("copies"),
            F.count_distinct(whole).alias("_variants"),
            F.min_by("units", F.struct("tran_data_timestamp", "units")).alias("_units"),
        )
        .filter(F.col("copies") > 1)
        .select(
            "txn_id",
            "copies",
            (F.col("_variants") == 1).alias("identical"),
            ((F.col("copies") - 1) * F.col("_units")).cast(MONEY).alias("extra_units"),
        )
    )


def hierarchy_mismatch_drops(movements: DataFrame, item_master: DataFrame) -> DataFrame:
    """Feed rows of commission items lost because their hierarchy differs from the master."""
    master = commission_items(item_master).select(
        "item", *[F.col(c).alias(f"master_{c}") for c in HIERARCHY]
    )
    differs = (
        (F.col("dept") != F.col("master_dept"))
        | (F.col("class") != F.col("master_class"))
        | (F.col("subclass") != F.col("master_subclass"))
    )
    return (
        movements.select("txn_id", "item", *HIERARCHY)
        .join(master, "item", "inner")
        .filter(differs)
        .select("txn_id", "item", *HIERARCHY, *[f"master_{c}" for c in HIERARCHY])
    )


def unmatched_commission_movements(transactions: DataFrame, tran_rules: DataFrame, cfg: RunConfig) -> DataFrame:
    """Commission feed rows with units that no commission rule takes, per code and reason."""
    rules = F.broadcast(commission_rules(tran_rules))
    cond = (F.col("tran_code") == F.col("rule_code")) & (
        (F.col("rule_code") != F.lit(cfg.reason_code)) | (F.col("gl_ref_no") == F.col("reason"))
    )
    with_units = transactions.filter(F.col("units").isNotNull() & (F.col("units") != 0))
    return (
        with_units.join(rules, cond, "left_anti")
        .groupBy("tran_code", "gl_ref_no")
        .agg(_rows().alias("rows"), F.sum("units").cast(MONEY).alias("units"))
    )


def unknown_item_movements(movements: DataFrame, item_master: DataFrame) -> DataFrame:
    """Feed rows naming items missing from the item master, per item."""
    return (
        movements.join(item_master.select("item"), "item", "left_anti")
        .groupBy("item")
        .agg(_rows().alias("rows"), F.min("tran_date").alias("first_date"), F.max("tran_date").alias("last_date"))
    )


def weight_zero_staged(signed: DataFrame) -> DataFrame:
    """Staged rows whose rule sign is neither plus nor minus, per code and sign."""
    return (
        signed.filter(F.col("weight") == 0)
        .groupBy("tran_code", "commission_sign")
        .agg(_rows().alias("rows"), F.sum("units").cast(MONEY).alias("units"))
    )


def waiting_commission_postings(ledger_postings: DataFrame, cfg: RunConfig) -> DataFrame:
    """Commission postings waiting in the ledger, per location, with age and closed-period count."""
    closed = F.col("tran_date").isNull() | (F.col("tran_date") <= F.lit(cfg.last_eom_date))
    return (
        ledger_postings.filter(
            (F.col("tran_code") == cfg.commission_code) & (F.col("gl_ref_no") == cfg.commission_gl_ref)
        )
        .groupBy("location", "loc_type")
        .agg(
            _rows().alias("rows"),
            F.sum("units").cast(MONEY).alias("units"),
            F.min("tran_date").alias("oldest_date"),
            F.count(F.when(closed, 1)).alias("closed_period_rows"),
        )
    )


def upcoming_cost_changes(future_costs: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per cost series at the costing location: the cost in force and the next scheduled change."""
    day = F.lit(cfg.business_date)
    point = F.struct("active_date", "net_cost")
    return (
        future_costs.filter(F.col("location") == cfg.costing_location)
        .groupBy("item", "supplier", "origin_country_id")
        .agg(
            F.max(F.when(F.col("active_date") <= day, point)).alias("cur"),
            F.min(F.when(F.col("active_date") > day, point)).alias("nxt"),
        )
        .filter(F.col("nxt").isNotNull())
        .select(
            "item",
            "supplier",
            "origin_country_id",
            F.col("cur.net_cost").alias("current_cost"),
            F.col("nxt.active_date").alias("next_date"),
            F.col("nxt.net_cost").alias("next_cost"),
        )
    )


def transfer_vs_landed_cost_variance(positions: DataFrame, landed: DataFrame) -> DataFrame:
    """Per settled position, the feed-based transfer cost next to the landed cost."""
    rows = settled_positions(positions).join(landed, "item", "left")
    transfer = unit_cost(F.col("net_cost"), F.col("net_units"))
    return rows.select(
        *POSITION,
        transfer.alias("transfer_cost"),
        F.col("unit_cost").alias("landed_cost"),
        (F.col("unit_cost") - transfer).cast(MONEY).alias("variance"),
        "cost_found",
    )


def pack_fee_doubling(item_master: DataFrame, pack_components: DataFrame, item_attrs: DataFrame, exploded: DataFrame, cfg: RunConfig) -> DataFrame:
    """Buyer packs carrying both fee-flag values, whose fees therefore count twice."""
    flagged = F.col("uda_value").isin(*cfg.fee_flag_values)
    both = (
        item_attrs.filter(F.col("uda_id") == cfg.fee_attribute)
        .groupBy("item")
        .agg(F.max(flagged).alias("_y"), F.max(~flagged).alias("_n"))
        .filter(F.col("_y") & F.col("_n"))
        .select("item")
    )
    packs = item_master.filter(F.col("pack_type") == cfg.exploded_pack_type).select("item").join(both, "item", "inner")
    comps = (
        pack_components.select(F.col("pack_no").alias("item"), F.col("item").alias("component_item"), "pack_qty")
        .distinct()
        .groupBy("item")
        .agg(_rows().alias("components"))
    )
    rows = exploded.groupBy("item").agg(_rows().alias("exploded_rows"))
    return packs.join(comps, "item", "inner").join(rows, "item", "left").select(
        "item", "components", F.coalesce("exploded_rows", F.lit(0)).cast("bigint").alias("exploded_rows")
    )


def feed_transfer_reconciliation(movements: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per transfer number and item in the feed: dispatched vs received units."""
    zero = F.lit(0).cast(MONEY)
    code = F.col("tran_code")
    out = (
        movements.filter(code.isin(cfg.transfer_in_code, cfg.transfer_out_code) & F.col("ref_no_1").isNotNull())
        .groupBy("ref_no_1", "item")
        .agg(
            F.coalesce(F.sum(F.when(code == cfg.transfer_out_code, F.col("units"))), zero).cast(MONEY).alias("dispatched"),
            F.coalesce(F.sum(F.when(code == cfg.transfer_in_code, F.col("units"))), zero).cast(MONEY).alias("received"),
            _rows().alias("rows"),
        )
    )
    return out.select(
        "ref_no_1", "item", "dispatched", "received",
        (F.col("dispatched") - F.col("received")).cast(MONEY).alias("remainder"), "rows",
    )


def daily_commission_positions(signed: DataFrame) -> DataFrame:
    """Per position and movement date: the day's signed units and the running position.

    Rows are first summed per day (map-side combined), so the running-sum
    window only sees one row per position and date.
    """
    daily = signed.groupBy(*POSITION, "tran_date").agg(F.sum("signed_units").cast(MONEY).alias("day_units"))
    w = Window.partitionBy(*POSITION).orderBy("tran_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cum_units", F.sum("day_units").over(w).cast(MONEY))


def top_commission_items(positions: DataFrame, n: int = 100) -> DataFrame:
    """The n items with the largest settled volume; a top-k report, so the limit is the feature."""
    per_item = settled_positions(positions).groupBy("item").agg(
        F.sum(F.abs("net_units")).cast(MONEY).alias("settled_units"), _rows().alias("positions")
    )
    top = per_item.orderBy(F.col("settled_units").desc(), F.col("item").asc()).limit(n)
    w = Window.orderBy(F.col("settled_units").desc(), F.col("item").asc())
    return top.select(F.row_number().over(w).alias("rank"), "item", "settled_units", "positions")


def approx_distinct_items_per_location(signed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct items per location (HyperLogLog++), with exact row counts."""
    return signed.groupBy("location", "loc_type").agg(
        F.approx_count_distinct("item", rsd).cast("double").alias("approx_items"), _rows().alias("rows")
    )


def approx_landed_cost_quantiles(landed: DataFrame, item_master: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median and 90th percentile of found landed unit costs per department."""
    rows = landed.filter(F.col("cost_found") & F.col("unit_cost").isNotNull()).join(
        item_master.select("item", "dept"), "item", "inner"
    )
    q = F.percentile_approx(F.col("unit_cost").cast("double"), [0.5, 0.9], accuracy)
    return rows.groupBy("dept").agg(_rows().alias("items"), q.alias("_q")).select(
        "dept", "items", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


# Reference SQL (DuckDB) for the reports that read the inputs directly.

UPCOMING_COST_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT item, supplier, origin_country_id, active_date, net_cost FROM future_costs WHERE location = 29999),
cur AS (
  SELECT item, supplier, origin_country_id, net_cost AS current_cost FROM c WHERE active_date <= DATE '2026-06-15'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY item, supplier, origin_country_id ORDER BY active_date DESC) = 1
),
nxt AS (
  SELECT item, supplier, origin_country_id, active_date AS next_date, net_cost AS next_cost FROM c
  WHERE active_date > DATE '2026-06-15'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY item, supplier, origin_country_id ORDER BY active_date) = 1
)
SELECT nxt.item, nxt.supplier, nxt.origin_country_id, cur.current_cost, nxt.next_date, nxt.next_cost
FROM nxt LEFT JOIN cur USING (item, supplier, origin_country_id)
"""

LATE_MOVEMENTS_BY_LOCATION_SQL = """
SELECT location, loc_type, CAST(date_trunc('month', tran_date) AS DATE) AS month, COUNT(*) AS rows,
       CAST(SUM(units) AS DECIMAL(18,4)) AS units,
       CAST(MAX(CAST(tran_data_timestamp AS DATE) - tran_date) AS INTEGER) AS max_delay_days
FROM movements WHERE tran_date <= DATE '2026-05-31' GROUP BY ALL
"""

DUPLICATE_MOVEMENT_REPORT_SQL = """
SELECT txn_id, COUNT(*) AS copies, COUNT(DISTINCT m) = 1 AS identical,
       CAST((COUNT(*) - 1) * MIN(units) AS DECIMAL(18,4)) AS extra_units
FROM movements m GROUP BY txn_id HAVING COUNT(*) > 1
"""

HIERARCHY_MISMATCH_DROPS_SQL = """
SELECT m.txn_id, m.item, m.dept, m.class, m.subclass, i.dept AS master_dept, i.class AS master_class,
       i.subclass AS master_subclass
FROM movements m JOIN item_master i ON i.item = m.item AND i.comm_item = 'Y'
WHERE m.dept <> i.dept OR m.class <> i.class OR m.subclass <> i.subclass
"""

UNMATCHED_COMMISSION_MOVEMENTS_SQL = """
SELECT m.tran_code, m.gl_ref_no, COUNT(*) AS rows, CAST(SUM(m.units) AS DECIMAL(18,4)) AS units
FROM movements m
JOIN item_master i ON i.item = m.item AND i.dept = m.dept AND i.class = m.class
 AND i.subclass = m.subclass AND i.comm_item = 'Y'
WHERE m.units IS NOT NULL AND m.units <> 0
  AND NOT EXISTS (SELECT 1 FROM tran_rules r WHERE r.code = m.tran_code AND r.commission_ind = 'Y'
                  AND (r.code <> 22 OR r.reason = m.gl_ref_no))
GROUP BY m.tran_code, m.gl_ref_no
"""

UNKNOWN_ITEM_MOVEMENTS_SQL = """
SELECT item, COUNT(*) AS rows, MIN(tran_date) AS first_date, MAX(tran_date) AS last_date
FROM movements WHERE item NOT IN (SELECT item FROM item_master) GROUP BY item
"""

FEED_TRANSFER_RECONCILIATION_SQL = """
SELECT ref_no_1, item,
       CAST(COALESCE(SUM(units) FILTER (WHERE tran_code = 32), 0) AS DECIMAL(18,4)) AS dispatched,
       CAST(COALESCE(SUM(units) FILTER (WHERE tran_code = 30), 0) AS DECIMAL(18,4)) AS received,
       CAST(COALESCE(SUM(units) FILTER (WHERE tran_code = 32), 0) - COALESCE(SUM(units) FILTER (WHERE tran_code = 30), 0)
            AS DECIMAL(18,4)) AS remainder,
       COUNT(*) AS rows
FROM movements WHERE tran_code IN (30, 32) AND ref_no_1 IS NOT NULL GROUP BY ref_no_1, item
"""

WAITING_COMMISSION_POSTINGS_SQL = """
SELECT location, loc_type, COUNT(*) AS rows, CAST(SUM(units) AS DECIMAL(18,4)) AS units,
       MIN(tran_date) AS oldest_date,
       COUNT(*) FILTER (WHERE tran_date IS NULL OR tran_date <= DATE '2026-05-31') AS closed_period_rows
FROM ledger_postings WHERE tran_code = 95 AND gl_ref_no = '1' GROUP BY location, loc_type
"""

PACK_FEE_DOUBLING_SQL = """
WITH a AS (
  SELECT item FROM item_attrs WHERE uda_id = 10 GROUP BY item
  HAVING COUNT(*) FILTER (WHERE uda_value IN (2, 3)) > 0 AND COUNT(*) FILTER (WHERE uda_value NOT IN (2, 3)) > 0
), comps AS (
  SELECT pack_no AS item, COUNT(DISTINCT (item, pack_qty)) AS components FROM pack_components GROUP BY pack_no
), ex AS (
  SELECT DISTINCT i.item, pc.pack_qty, pc.item AS component_item,
         CASE WHEN ia.uda_value IN (2, 3) THEN 'Y' ELSE 'N' END AS flag
  FROM item_master i JOIN item_attrs ia ON ia.item = i.item AND ia.uda_id = 10
  LEFT JOIN pack_components pc ON pc.pack_no = i.item
  WHERE i.pack_type = 'B'
)
SELECT i.item, comps.components, (SELECT COUNT(*) FROM ex WHERE ex.item = i.item) AS exploded_rows
FROM item_master i JOIN a USING (item) JOIN comps USING (item) WHERE i.pack_type = 'B'
"""


def _position_report_sql(body: str) -> str:
    from commsettle.operators.netting import POSITIONS_CTE_SQL

    return POSITIONS_CTE_SQL + body


def _money_quotient(num: str, den: str) -> str:
    """|num| / |den| rounded half up to 4 places, in exact integer arithmetic."""
    return (f"CAST(CAST((2 * CAST(ABS({num}) * 100000000 AS HUGEINT) + CAST(ABS({den}) * 10000 AS HUGEINT))"
            f" // (2 * CAST(ABS({den}) * 10000 AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4))"
            f" AS DECIMAL(18,4))")


COST_UNIT_SIGN_CONFLICTS_SQL = _position_report_sql(f"""
SELECT location, loc_type, item, net_units, net_cost, {_money_quotient('net_cost', 'net_units')} AS transfer_cost
FROM p WHERE net_sign <> 0 AND SIGN(net_cost) = -net_sign
""")

POSITIONS_WITHOUT_PRIMARY_COUNTRY_SQL = _position_report_sql("""
SELECT location, loc_type, item, net_units,
       item IN (SELECT item FROM item_sources WHERE primary_supp_ind = 'Y') AS has_primary_supplier
FROM p WHERE net_sign <> 0
  AND item NOT IN (SELECT item FROM item_sources WHERE primary_supp_ind = 'Y' AND primary_country_ind = 'Y')
""")

TOP_COMMISSION_ITEMS_SQL = _position_report_sql("""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY settled_units DESC, item) AS INTEGER) AS rank, item, settled_units, positions
FROM (SELECT item, CAST(SUM(ABS(net_units)) AS DECIMAL(18,4)) AS settled_units, COUNT(*) AS positions
      FROM p WHERE net_sign <> 0 GROUP BY item)
QUALIFY rank <= 100
""")


def _landed_report_sql(body: str) -> str:
    from commsettle.operators.costing import LANDED_CTE_SQL
    from commsettle.operators.netting import POSITIONS_CTE_SQL

    return POSITIONS_CTE_SQL + LANDED_CTE_SQL.replace("WITH a AS", ", a AS", 1) + body


TRANSFER_VS_LANDED_COST_VARIANCE_SQL = _landed_report_sql(f"""
SELECT p.location, p.loc_type, p.item, {_money_quotient('p.net_cost', 'p.net_units')} AS transfer_cost,
       l.unit_cost AS landed_cost,
       CAST(l.unit_cost - {_money_quotient('p.net_cost', 'p.net_units')} AS DECIMAL(18,4)) AS variance,
       l.cost_found
FROM p LEFT JOIN landed l ON l.item = p.item WHERE p.net_sign <> 0
""")

LANDED_COST_GAPS_SQL = _landed_report_sql("""
, pc AS (SELECT c.* FROM c JOIN ps USING (item, supplier))
SELECT p.item,
       CASE WHEN p.item NOT IN (SELECT item FROM ps) THEN 'no_primary_supplier'
            WHEN p.item NOT IN (SELECT item FROM pc) THEN 'no_cost'
            WHEN p.item NOT IN (SELECT item FROM a) THEN 'no_anchor_date'
            WHEN p.item NOT IN (SELECT pc.item FROM pc JOIN fx ON fx.item = pc.item AND fx.from_currency = pc.currency_code)
                 THEN 'no_rate'
            WHEN p.item NOT IN (SELECT item FROM v) THEN 'no_vat' END AS reason,
       COUNT(*) AS positions
FROM p JOIN landed l ON l.item = p.item AND NOT l.cost_found
WHERE p.net_sign <> 0 GROUP BY p.item
""")


def _postings_report_sql(body: str) -> str:
    from commsettle.operators.ledger import _posted_ctes

    return _posted_ctes() + body


SUPPLIER_SETTLEMENT_STATEMENT_SQL = _postings_report_sql("""
SELECT (SELECT MIN(supplier) FROM item_sources s WHERE s.item = c95.item AND s.primary_supp_ind = 'Y') AS supplier_id,
       COUNT(*) AS positions, COUNT(DISTINCT c95.item) AS items, CAST(SUM(units) AS DECIMAL(18,4)) AS units,
       CAST(COALESCE(SUM(total_cost), 0) AS DECIMAL(18,4)) AS total_cost,
       COUNT(*) FILTER (WHERE total_cost IS NULL) AS null_cost_postings,
       COUNT(*) FILTER (WHERE NOT COALESCE(l.cost_found, FALSE)) AS zero_cost_postings
FROM c95 LEFT JOIN landed l ON l.item = c95.item
GROUP BY 1
""")

COMMISSION_VALUE_BY_DEPARTMENT_SQL = _postings_report_sql("""
SELECT CASE GROUPING(dept, class) WHEN 0 THEN 'class' WHEN 1 THEN 'dept' ELSE 'all' END AS level, dept, class,
       COUNT(*) AS postings, CAST(SUM(units) AS DECIMAL(18,4)) AS units,
       CAST(COALESCE(SUM(total_cost), 0) AS DECIMAL(18,4)) AS total_cost
FROM c95 GROUP BY ROLLUP (dept, class)
""")
