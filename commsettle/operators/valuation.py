"""What commission movements and stock are worth, and what copies in the feed distort.

Sums of units are formed per item first and multiplied by its cost once, so that
every value is exact until it is rounded at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commsettle.config import RunConfig
from commsettle.functions.columns import MONEY, id_text, money
from commsettle.operators.ledger import _ledger_shape, hierarchy, lowest_primary_supplier
from commsettle.operators.netting import HIERARCHY, POSITION, commission_items, rule_matches, signed_movements

#: Wide enough for any sum of units, and exact when multiplied by a cost.
UNITS = "decimal(19,4)"


def _or_zero(total: Column) -> Column:
    return money(F.coalesce(total, F.lit(0)))


def known_costs(landed: DataFrame) -> DataFrame:
    """Items whose landed cost was found, with it."""
    return landed.filter("cost_found and unit_cost is not null").select("item", "unit_cost")


def redelivery_correction(transactions: DataFrame, tran_rules: DataFrame, landed: DataFrame, cfg: RunConfig) -> DataFrame:
    """Positions whose net units change when every movement counts once, however often it was delivered.

    Copies are counted before the rules are matched. One pass over the feed then
    gives both sums: with each movement taken as often as delivered, and once.
    """
    delivered = transactions.groupBy("txn_id", *POSITION, "tran_code", "gl_ref_no", "units", "total_cost").agg(F.count(F.lit(1)).alias("copies"))
    net = signed_movements(rule_matches(delivered, tran_rules, cfg)).groupBy(*POSITION).agg(
        money(F.sum(F.col("signed_units") * F.col("copies").cast("decimal(10,0)"))).alias("settled_units"),
        money(F.sum("signed_units")).alias("true_units"),
    )
    wrong = net.filter("settled_units <> true_units").withColumn("correction_units", money(F.col("true_units") - F.col("settled_units")))
    return wrong.join(landed.select("item", "unit_cost"), "item", "left").select(
        *POSITION, "settled_units", "true_units", "correction_units", "unit_cost", money(F.col("correction_units") * F.col("unit_cost")).alias("correction_cost")
    )


def correction_postings(corrections: DataFrame, item_master: DataFrame, cfg: RunConfig) -> DataFrame:
    """One commission posting per correction, to be added to the ledger."""
    rows = corrections.join(hierarchy(item_master), "item", "left")
    return _ledger_shape(
        rows.select(
            id_text(cfg.run_id, "fix", cfg.commission_code, F.col("loc_type"), F.col("location"), F.col("item")).alias("txn_id"),
            *POSITION,
            *HIERARCHY,
            F.lit(cfg.business_date).alias("tran_date"),
            F.lit(cfg.commission_code).alias("tran_code"),
            F.col("correction_units").alias("units"),
            F.col("correction_cost").alias("total_cost"),
            F.lit(cfg.commission_gl_ref).alias("gl_ref_no"),
        ),
        cfg,
    )


def commission_margin_by_supplier(signed: DataFrame, landed: DataFrame, item_sources: DataFrame) -> DataFrame:
    """Retail value less landed cost per lowest primary supplier and month of movement.

    A movement without a retail value, or of an item without a known cost, is
    counted in `unvalued_rows` instead. Each copy of a movement counts.
    """
    priced = F.col("total_retail").isNotNull()
    w = F.col("weight")
    months = signed.filter(w != 0).groupBy("item", F.trunc("tran_date", "month").alias("month")).agg(
        F.sum(F.when(priced, F.col("signed_units"))).cast(UNITS).alias("units"),
        F.sum(F.when(priced, (F.col("total_retail") * w).cast(MONEY))).alias("retail"),
        F.count(F.when(priced, 1)).alias("priced_rows"),
        F.count(F.when(~priced, 1)).alias("unpriced_rows"),
    )
    known = F.col("unit_cost").isNotNull()
    sums = (
        months.join(known_costs(landed), "item", "left")
        .join(lowest_primary_supplier(item_sources), "item", "left")
        .groupBy("supplier_id", "month")
        .agg(
            _or_zero(F.sum(F.when(known, F.col("units")))).alias("units"),
            _or_zero(F.sum(F.when(known, F.col("retail")))).alias("retail"),
            _or_zero(F.sum(F.col("units") * F.col("unit_cost"))).alias("landed_cost"),
            F.sum(F.col("unpriced_rows") + F.when(known, 0).otherwise(F.col("priced_rows"))).alias("unvalued_rows"),
        )
    )
    return sums.select("supplier_id", "month", "units", "retail", "landed_cost", money(F.col("retail") - F.col("landed_cost")).alias("margin"), "unvalued_rows")


def movement_dates(signed: DataFrame) -> DataFrame:
    """Net units and rows per item and day of movement, of rows that count; each copy counts."""
    return signed.filter("weight <> 0").groupBy("item", F.col("tran_date").alias("as_of")).agg(
        F.sum("signed_units").cast(UNITS).alias("units"), F.count(F.lit(1)).alias("rows")
    )


def movement_date_valuation(moved: DataFrame, landed: DataFrame, dated: DataFrame) -> DataFrame:
    """Per item and month, movements at the cost of their own day against the run's single cost.

    `moved` comes from `movement_dates`. Units of a day are summed before they are
    multiplied. Rows without both costs only count as `unvalued_rows`.
    """
    rows = moved.join(known_costs(landed).distinct(), "item", "left").join(
        dated.select("item", "as_of", F.col("unit_cost").alias("dated_cost")), ["item", "as_of"], "left"
    )
    valued = F.col("unit_cost").isNotNull() & F.col("dated_cost").isNotNull()
    sums = rows.groupBy("item", F.trunc("as_of", "month").alias("month")).agg(
        _or_zero(F.sum(F.when(valued, F.col("units")))).alias("units"),
        _or_zero(F.sum(F.when(valued, F.col("units") * F.col("dated_cost")))).alias("dated_value"),
        _or_zero(F.sum(F.when(valued, F.col("units") * F.col("unit_cost")))).alias("run_value"),
        F.sum(F.when(valued, 0).otherwise(F.col("rows"))).alias("unvalued_rows"),
    )
    return sums.select("item", "month", "units", "dated_value", "run_value", money(F.col("run_value") - F.col("dated_value")).alias("difference"), "unvalued_rows")


def commission_stock_statement(stock: DataFrame, item_master: DataFrame, landed: DataFrame, item_sources: DataFrame) -> DataFrame:
    """Units and landed value of commission goods per lowest primary supplier and location."""
    held = F.col("on_hand") + F.col("in_transit")
    known = F.col("unit_cost").isNotNull()
    rows = (
        stock.withColumn("stock", held.cast(UNITS))
        .join(commission_items(item_master).select("item").distinct(), "item", "left_semi")
        .join(known_costs(landed), "item", "left")
        .join(lowest_primary_supplier(item_sources), "item", "left")
    )
    return rows.groupBy("supplier_id", "location", "loc_type").agg(
        F.countDistinct(F.when(F.col("stock") != 0, F.col("item"))).alias("items"),
        _or_zero(F.sum("stock")).alias("units"),
        _or_zero(F.sum(F.col("stock") * F.col("unit_cost"))).alias("value"),
        _or_zero(F.sum(F.when(~known, F.col("stock")))).alias("unvalued_units"),
    )


# Reference SQL (DuckDB).


def _valued_sql(body: str) -> str:
    from commsettle.operators.costing import LANDED_CTE_SQL
    from commsettle.operators.netting import POSITIONS_CTE_SQL

    return POSITIONS_CTE_SQL + LANDED_CTE_SQL.replace("WITH a AS", ", a AS", 1) + body


REDELIVERY_CORRECTION_SQL = _valued_sql("""
, once AS (
  SELECT location, loc_type, item, SUM(units * weight) AS true_units
  FROM (SELECT DISTINCT txn_id, location, loc_type, item, units, weight, rule
        FROM (SELECT s.*, COALESCE(s.reason, '') || COALESCE(s.commission_sign, '') || '/' || nth AS rule
              FROM (SELECT s.*, ROW_NUMBER() OVER (PARTITION BY txn_id, reason, commission_sign ORDER BY txn_id) AS k,
                           COUNT(*) OVER (PARTITION BY txn_id) AS n FROM s) s
              JOIN (SELECT txn_id, COUNT(*) AS copies FROM movements GROUP BY txn_id) c USING (txn_id)
              CROSS JOIN LATERAL (SELECT (s.k - 1) // c.copies AS nth) x))
  GROUP BY location, loc_type, item
)
SELECT p.location, p.loc_type, p.item, p.net_units AS settled_units, CAST(o.true_units AS DECIMAL(18,4)) AS true_units,
       CAST(o.true_units - p.net_units AS DECIMAL(18,4)) AS correction_units, l.unit_cost,
       CAST((o.true_units - p.net_units) * l.unit_cost AS DECIMAL(18,4)) AS correction_cost
FROM p JOIN once o ON o.location = p.location AND o.loc_type = p.loc_type AND o.item = p.item
LEFT JOIN landed l ON l.item = p.item
WHERE o.true_units <> p.net_units
""")

COMMISSION_MARGIN_BY_SUPPLIER_SQL = _valued_sql("""
, valued AS (
  SELECT (SELECT MIN(supplier) FROM item_sources x WHERE x.item = s.item AND x.primary_supp_ind = 'Y') AS supplier_id,
         CAST(DATE_TRUNC('month', s.tran_date) AS DATE) AS month, s.units * s.weight AS units, s.total_retail * s.weight AS retail,
         CASE WHEN s.total_retail IS NOT NULL AND l.cost_found THEN l.unit_cost END AS cost
  FROM s LEFT JOIN landed l ON l.item = s.item WHERE s.weight <> 0
), t AS (
  SELECT supplier_id, month, COALESCE(SUM(units) FILTER (cost IS NOT NULL), 0) AS units,
         COALESCE(SUM(retail) FILTER (cost IS NOT NULL), 0) AS retail,
         CAST(COALESCE(SUM(CAST(units AS DECIMAL(19,4)) * cost), 0) AS DECIMAL(18,4)) AS landed_cost,
         COUNT(*) FILTER (cost IS NULL) AS unvalued_rows
  FROM valued GROUP BY supplier_id, month
)
SELECT supplier_id, month, units, retail, landed_cost, retail - landed_cost AS margin, unvalued_rows FROM t
""")


def _stock_sql() -> str:
    from commsettle.operators.costing import LANDED_CTE_SQL
    from commsettle.operators.fulfilment import _fulfilment_ctes

    return _fulfilment_ctes() + LANDED_CTE_SQL.replace("WITH a AS", ", a AS", 1) + """
, after_run AS (
  SELECT item, location, loc_type, COALESCE(SUM(on_hand), 0) + COALESCE(SUM(in_transit), 0) AS stock
  FROM (SELECT item, location, loc_type, on_hand, in_transit FROM item_stock
        UNION ALL SELECT item, location, loc_type, on_hand, in_transit FROM effects)
  GROUP BY item, location, loc_type
), valued AS (
  SELECT (SELECT MIN(supplier) FROM item_sources x WHERE x.item = s.item AND x.primary_supp_ind = 'Y') AS supplier_id,
         s.*, CASE WHEN l.cost_found THEN l.unit_cost END AS cost
  FROM after_run s JOIN item_master i ON i.item = s.item AND i.comm_item = 'Y' LEFT JOIN landed l ON l.item = s.item
)
SELECT supplier_id, location, loc_type, COUNT(DISTINCT item) FILTER (stock <> 0) AS items, SUM(stock) AS units,
       CAST(COALESCE(SUM(CAST(stock AS DECIMAL(19,4)) * cost), 0) AS DECIMAL(18,4)) AS value,
       COALESCE(SUM(stock) FILTER (cost IS NULL), 0) AS unvalued_units
FROM valued GROUP BY supplier_id, location, loc_type
"""


COMMISSION_STOCK_STATEMENT_SQL = _stock_sql()

MOVEMENT_DATE_VALUATION_SQL = _valued_sql("""
, days AS (
  SELECT DISTINCT item, tran_date AS d FROM s WHERE weight <> 0
), dc AS (
  SELECT days.d, f.* FROM days JOIN future_costs f ON f.item = days.item AND f.location = 29999 AND f.active_date <= days.d
  QUALIFY f.active_date = MAX(f.active_date) OVER (PARTITION BY f.item, days.d, f.supplier, f.origin_country_id)
), dated AS (
  SELECT dc.item, dc.d, CAST(CAST(dc.net_cost AS DECIMAL(38,14)) * fx.exchange_rate + COALESCE(fbt.total_fees, 0) AS DECIMAL(18,4)) AS cost
  FROM dc JOIN ps USING (item, supplier)
  JOIN fx ON fx.item = dc.item AND fx.from_currency = dc.currency_code
  LEFT JOIN fbt ON fbt.item = dc.item AND fbt.supplier = dc.supplier
  WHERE dc.primary_supp_country_ind = 'Y'
    AND EXISTS (SELECT 1 FROM item_vat v WHERE v.item = dc.item AND v.vat_region = 1000 AND v.active_date <= dc.d)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY dc.item, dc.d ORDER BY dc.supplier, dc.origin_country_id, dc.net_cost NULLS LAST) = 1
), moved AS (
  SELECT s.item, CAST(date_trunc('month', s.tran_date) AS DATE) AS month, CAST(s.units * s.weight AS DECIMAL(19,4)) AS units, dated.cost AS dated_cost, l.unit_cost AS run_cost,
         dated.cost IS NOT NULL AND l.unit_cost IS NOT NULL AS valued
  FROM s LEFT JOIN dated ON dated.item = s.item AND dated.d = s.tran_date
  LEFT JOIN (SELECT DISTINCT item, unit_cost FROM landed WHERE cost_found) l ON l.item = s.item
  WHERE s.weight <> 0
), m AS (
  SELECT item, month, CAST(COALESCE(SUM(units) FILTER (WHERE valued), 0) AS DECIMAL(18,4)) AS units,
         CAST(COALESCE(SUM(units * dated_cost) FILTER (WHERE valued), 0) AS DECIMAL(18,4)) AS dated_value,
         CAST(COALESCE(SUM(units * run_cost) FILTER (WHERE valued), 0) AS DECIMAL(18,4)) AS run_value,
         COUNT(*) FILTER (WHERE NOT valued) AS unvalued_rows
  FROM moved GROUP BY item, month
)
SELECT *, run_value - dated_value AS difference FROM m
""")
