"""Landed cost: as-of supplier cost, as-of exchange rate and pack-level fees.

unit cost = net_cost x rate + the thirteen fee buckets of the item's
primary supplier.  Every as-of lookup is a grouped maximum or an equi-join,
never a nested loop: the rate series (a fixed-size table) is expanded to
one row per day of validity, so "the rate valid on date d" is a plain join
on (currency, d).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commsettle.config import FEE_BUCKETS, RECOGNISED_FEE_CODES, RunConfig
from commsettle.functions.columns import FEE, MONEY, money

RATE = T.DecimalType(18, 10)


def price_anchor_dates(price_events: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per item, the latest new-item or price-change event at the costing location."""
    return (
        price_events.filter(
            F.col("tran_type").isin(*cfg.anchor_price_types) & (F.col("loc") == cfg.costing_location)
        )
        .groupBy("item")
        .agg(F.max("action_date").alias("anchor_date"))
    )


def rate_validity_ranges(exchange_rates: DataFrame) -> DataFrame:
    """Validity ranges per (from, to, type): one per effective date, ties to the highest rate.

    valid_to is the day before the next effective date, null for the last.
    """
    pair = ["from_currency", "to_currency", "exchange_type"]
    daily = exchange_rates.groupBy(*pair, "effective_date").agg(
        F.max("exchange_rate").alias("exchange_rate")
    )
    nxt = F.lead("effective_date").over(Window.partitionBy(*pair).orderBy("effective_date"))
    return daily.select(
        *pair,
        F.col("effective_date").alias("valid_from"),
        F.date_sub(nxt, 1).alias("valid_to"),
        "exchange_rate",
    )


def primary_rates(exchange_rates: DataFrame, cfg: RunConfig) -> DataFrame:
    """Ranges of the used exchange type into the primary currency."""
    return (
        rate_validity_ranges(
            exchange_rates.filter(
                (F.col("exchange_type") == cfg.exchange_type) & (F.col("to_currency") == cfg.primary_currency)
            )
        )
        .drop("to_currency", "exchange_type")
    )


def fx_rate_as_of(anchors: DataFrame, exchange_rates: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per item and source currency, the rate valid on the item's anchor date.

    The rate series is small and fixed in size, while items grow.  Every
    currency's ranges are expanded to one row per day, the open last range
    running to the series' last effective date, and anchors after that date
    are clamped to it.  "The rate valid on the anchor date" is then a
    broadcast equi-join on the day: no range or nested-loop join.  A
    currency whose series starts after an anchor has no row for that day.
    """
    ranges = primary_rates(exchange_rates, cfg)
    last = ranges.select(F.max("valid_from")).scalar()
    days = ranges.select(
        "from_currency",
        F.explode(F.sequence("valid_from", F.coalesce("valid_to", last), F.expr("interval 1 day"))).alias("day"),
        F.col("valid_from").alias("rate_date"),
        "exchange_rate",
    )
    keyed = anchors.withColumn("day", F.least("anchor_date", last))
    return keyed.join(F.broadcast(days), "day", "inner").select("item", "from_currency", "rate_date", "exchange_rate")


def _in_force(rows: DataFrame, cfg: RunConfig, dates: DataFrame | None) -> tuple[DataFrame, list[str]]:
    """Rows active by the business date or, given `dates` (item, as_of), by each date of their item; and the date column, if any."""
    if dates is None:
        return rows.filter(F.col("active_date") <= F.lit(cfg.business_date)), []
    return rows.join(dates, "item").filter("active_date <= as_of"), ["as_of"]


def cost_as_of(future_costs: DataFrame, cfg: RunConfig, dates: DataFrame | None = None) -> DataFrame:
    """Cost rows in force at the costing location on the business date, or on each of an item's `dates`.

    The latest active_date per (item, supplier, origin) is chosen first and
    only then the primary-country test applied, so a non-primary latest row
    hides an older primary one.  Rows on one date of one series are copies.
    """
    series = ["item", "supplier", "origin_country_id"]
    rows, on_date = _in_force(future_costs.filter(F.col("location") == cfg.costing_location), cfg, dates)
    latest = rows.groupBy(*series, *on_date).agg(
        F.max(F.struct("active_date", "primary_supp_country_ind", "net_cost", "currency_code")).alias("r")
    )
    return latest.filter(F.col("r.primary_supp_country_ind") == "Y").select(
        *series, *on_date, "r.active_date", "r.net_cost", "r.currency_code"
    )


def vat_as_of(item_vat: DataFrame, cfg: RunConfig, dates: DataFrame | None = None) -> DataFrame:
    """Per item, the selling region's VAT rate in force; ties take the highest rate."""
    rows, on_date = _in_force(item_vat.filter(F.col("vat_region") == cfg.vat_region), cfg, dates)
    return (
        rows.groupBy("item", *on_date)
        .agg(F.max(F.struct("active_date", "vat_rate")).alias("r"))
        .select("item", *on_date, "r.active_date", "r.vat_rate")
    )


def primary_suppliers(item_sources: DataFrame) -> DataFrame:
    """Distinct (item, supplier) pairs marked primary."""
    return item_sources.filter(F.col("primary_supp_ind") == "Y").select("item", "supplier").distinct()


def cost_basis(costs: DataFrame, item_sources: DataFrame, fx: DataFrame, vat: DataFrame, by: tuple[str, ...] = ("item",)) -> DataFrame:
    """Per item, or per item and date, the one cost row landed cost uses.

    Candidates come from a primary supplier, have a rate for their currency
    and an item VAT row; the lowest supplier, origin, then net cost (nulls
    last) wins.
    """
    candidates = (
        costs.join(primary_suppliers(item_sources), ["item", "supplier"], "inner")
        .join(
            fx.withColumnRenamed("from_currency", "currency_code").select("item", "currency_code", "exchange_rate"),
            ["item", "currency_code"],
            "inner",
        )
        .join(vat.select(*by), list(by), "left_semi")
    )
    best = candidates.groupBy(*by).agg(
        F.min(
            F.struct(
                "supplier",
                "origin_country_id",
                F.col("net_cost").isNull().alias("cost_missing"),
                "net_cost",
                "currency_code",
                "exchange_rate",
            )
        ).alias("b")
    )
    return best.select(
        *by, "b.supplier", "b.origin_country_id", "b.currency_code", "b.net_cost", "b.exchange_rate"
    )


def pack_explosion(item_master: DataFrame, pack_components: DataFrame, item_attrs: DataFrame, cfg: RunConfig) -> DataFrame:
    """Items eligible for cost components mapped to the items whose fees they carry.

    Needs an attribute row of the fee attribute.  A buyer pack maps to each
    component with its quantity, once per attribute row (flag Y for the fee
    flag values, else N); any other item maps to itself x 1 with flag Y.
    The result is distinct, so a pack with both flag values keeps each
    component twice.
    """
    attrs = item_attrs.filter(F.col("uda_id") == cfg.fee_attribute).select(
        "item", F.when(F.col("uda_value").isin(*cfg.fee_flag_values), "Y").otherwise("N").alias("flag")
    )
    items = item_master.select("item", "pack_type").join(attrs, "item", "inner")
    is_pack = F.col("pack_type") == cfg.exploded_pack_type
    packs = (
        items.filter(is_pack)
        .join(
            pack_components.select(
                F.col("pack_no").alias("item"), F.col("item").alias("component_item"), "pack_qty"
            ),
            "item",
            "left",
        )
        .select("item", "pack_qty", "component_item", "flag")
    )
    others = items.filter(~is_pack | F.col("pack_type").isNull()).select(
        "item", F.lit(1).cast(MONEY).alias("pack_qty"), F.col("item").alias("component_item"), F.lit("Y").alias("flag")
    )
    return packs.unionByName(others).distinct()


def component_fees(exploded: DataFrame, item_fees: DataFrame) -> DataFrame:
    """Fee rows of each exploded component, scaled by its pack quantity."""
    fees = item_fees.select(
        F.col("item").alias("component_item"), "supplier", "z_comp_id", "est_exp_value"
    )
    return exploded.join(fees, "component_item", "inner").select(
        "item",
        "component_item",
        "pack_qty",
        "flag",
        "supplier",
        "z_comp_id",
        (F.col("est_exp_value") * F.col("pack_qty")).cast(FEE).alias("fee_value"),
    )


def fee_buckets(fees: DataFrame) -> DataFrame:
    """The thirteen landed-cost buckets per (item, supplier); codes match exactly."""
    aggs = [
        F.coalesce(
            F.sum(F.when(F.col("z_comp_id").isin(*codes), F.col("fee_value"))), F.lit(0)
        ).cast(FEE).alias(name)
        for name, codes in FEE_BUCKETS.items()
    ]
    out = fees.groupBy("item", "supplier").agg(*aggs)
    total = sum((F.col(name) for name in FEE_BUCKETS), F.lit(0))
    return out.withColumn("total_fees", total.cast(FEE))


def basis_with_fees(basis: DataFrame, buckets: DataFrame) -> DataFrame:
    """The cost rows with `found_cost`, net cost in the primary currency plus fees, rounded half up."""
    fees = buckets.select("item", "supplier", "total_fees")
    cost = (F.col("net_cost") * F.col("exchange_rate")).cast(T.DecimalType(28, 14)) + F.coalesce("total_fees", F.lit(0).cast(FEE))
    return basis.join(fees, ["item", "supplier"], "left").withColumn("found_cost", money(cost))


def dated_unit_cost(
    dates: DataFrame, future_costs: DataFrame, item_vat: DataFrame, item_sources: DataFrame, fx: DataFrame, buckets: DataFrame, cfg: RunConfig
) -> DataFrame:
    """Landed cost on each of an item's `dates` (item, as_of, distinct), as if that were the business date.

    Only cost and VAT rows depend on the date; rates hang on price events and fees
    have no dates. A date without a cost has no row. A found cost may be null.
    """
    costs, vat = cost_as_of(future_costs, cfg, dates), vat_as_of(item_vat, cfg, dates)
    basis = cost_basis(costs, item_sources, fx, vat, ("item", "as_of"))
    return basis_with_fees(basis, buckets).select("item", "as_of", F.col("found_cost").alias("unit_cost"))


def landed_unit_cost(item_master: DataFrame, basis: DataFrame, buckets: DataFrame) -> DataFrame:
    """Per item: cost_found and unit cost = net_cost x rate + fees, rounded half up.

    No basis row gives cost_found false and 0; a found row with a null cost
    or rate gives null.  Fees are in the primary currency already.
    """
    found = basis_with_fees(basis, buckets).select("item", "found_cost", F.lit(True).alias("cost_found"))
    return (
        item_master.select("item")
        .join(found, "item", "left")
        .select(
            "item",
            F.coalesce("cost_found", F.lit(False)).alias("cost_found"),
            F.when(F.col("cost_found"), F.col("found_cost")).otherwise(F.lit(0).cast(MONEY)).alias("unit_cost"),
        )
    )


def unrecognised_fee_codes(item_fees: DataFrame) -> DataFrame:
    """Fee codes, as stored, that feed no bucket and so add nothing to cost."""
    return (
        item_fees.filter(~F.col("z_comp_id").isin(*RECOGNISED_FEE_CODES))
        .groupBy("z_comp_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("item").alias("items"),
            F.sum("est_exp_value").cast(MONEY).alias("value"),
        )
    )


# Reference SQL (DuckDB) for the costing chain.

PRICE_ANCHOR_DATES_SQL = """
SELECT item, MAX(action_date) AS anchor_date FROM price_events
WHERE tran_type IN (0, 2) AND loc = 29999 GROUP BY item
"""

RATE_VALIDITY_RANGES_SQL = """
WITH d AS (
  SELECT from_currency, to_currency, exchange_type, effective_date, MAX(exchange_rate) AS exchange_rate
  FROM exchange_rates GROUP BY ALL
)
SELECT from_currency, to_currency, exchange_type, effective_date AS valid_from,
       CAST(LEAD(effective_date) OVER (PARTITION BY from_currency, to_currency, exchange_type ORDER BY effective_date)
            - INTERVAL 1 DAY AS DATE) AS valid_to,
       exchange_rate
FROM d
"""

_FX_CTE_SQL = """
WITH a AS (
  SELECT item, MAX(action_date) AS anchor_date FROM price_events
  WHERE tran_type IN (0, 2) AND loc = 29999 GROUP BY item
), r AS (
  SELECT from_currency, effective_date, exchange_rate FROM exchange_rates
  WHERE exchange_type = 'C' AND to_currency = 'EUR'
), fx AS (
  SELECT a.item, r.from_currency, r.effective_date AS rate_date, r.exchange_rate
  FROM a JOIN r ON r.effective_date <= a.anchor_date
  QUALIFY RANK() OVER (PARTITION BY a.item, r.from_currency ORDER BY r.effective_date DESC) = 1
      AND ROW_NUMBER() OVER (PARTITION BY a.item, r.from_currency ORDER BY r.effective_date DESC, r.exchange_rate DESC) = 1
)
"""

FX_RATE_AS_OF_SQL = _FX_CTE_SQL + "SELECT item, from_currency, rate_date, exchange_rate FROM fx"

_COST_CTE_SQL = """
, c0 AS (
  SELECT * FROM future_costs WHERE location = 29999 AND active_date <= DATE '2026-06-15'
  QUALIFY active_date = MAX(active_date) OVER (PARTITION BY item, supplier, origin_country_id)
), c AS (
  SELECT DISTINCT item, supplier, origin_country_id, active_date, net_cost, currency_code
  FROM c0 WHERE primary_supp_country_ind = 'Y'
), v AS (
  SELECT item, active_date, MAX(vat_rate) AS vat_rate FROM item_vat
  WHERE vat_region = 1000 AND active_date <= DATE '2026-06-15'
  GROUP BY item, active_date
  QUALIFY active_date = MAX(active_date) OVER (PARTITION BY item)
), ps AS (
  SELECT DISTINCT item, supplier FROM item_sources WHERE primary_supp_ind = 'Y'
), basis AS (
  SELECT c.item, c.supplier, c.origin_country_id, c.currency_code, c.net_cost, fx.exchange_rate
  FROM c JOIN ps USING (item, supplier)
  JOIN fx ON fx.item = c.item AND fx.from_currency = c.currency_code
  WHERE c.item IN (SELECT item FROM v)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY c.item ORDER BY c.supplier, c.origin_country_id, c.net_cost NULLS LAST) = 1
)
"""

COST_AS_OF_SQL = "WITH x AS (SELECT 1)" + _COST_CTE_SQL + """
SELECT item, supplier, origin_country_id, active_date, net_cost, currency_code FROM c
"""

VAT_AS_OF_SQL = "WITH x AS (SELECT 1)" + _COST_CTE_SQL + "SELECT item, active_date, vat_rate FROM v"

COST_BASIS_SQL = _FX_CTE_SQL + _COST_CTE_SQL + """
SELECT item, supplier, origin_country_id, currency_code, net_cost, exchange_rate FROM basis
"""

_FEES_CTE_SQL = """
, attr AS (
  SELECT item, CASE WHEN uda_value IN (2, 3) THEN 'Y' ELSE 'N' END AS flag FROM item_attrs WHERE uda_id = 10
), ex AS (
  SELECT DISTINCT * FROM (
    SELECT i.item, pc.pack_qty, pc.item AS component_item, attr.flag
    FROM item_master i JOIN attr ON attr.item = i.item
    LEFT JOIN pack_components pc ON pc.pack_no = i.item
    WHERE i.pack_type = 'B'
    UNION ALL
    SELECT i.item, CAST(1 AS DECIMAL(18,4)), i.item, 'Y'
    FROM item_master i JOIN attr ON attr.item = i.item
    WHERE i.pack_type IS DISTINCT FROM 'B'
  )
), cf AS (
  SELECT ex.item, ex.component_item, ex.pack_qty, ex.flag, f.supplier, f.z_comp_id,
         CAST(f.est_exp_value * ex.pack_qty AS DECIMAL(28,8)) AS fee_value
  FROM ex JOIN item_fees f ON f.item = ex.component_item
), fb AS (
  SELECT item, supplier,
    CAST(COALESCE(SUM(fee_value) FILTER (WHERE z_comp_id = 'NCDTY'), 0) AS DECIMAL(28,8)) AS dty,
    CAST(COALESCE(SUM(fee_value) FILTER (WHERE z_comp_id IN ('MCEXC', 'NCEXC')), 0) AS DECIMAL(28,8)) AS exc,
    CAST(COALESCE(SUM(fee_value) FILTER (WHERE z_comp_id IN ('MCEXP', 'NCEXP')), 0) AS DECIMAL(28,8)) AS exp,
    CAST(COALESCE(SUM(fee_value) FILTER (WHERE z_comp_id IN ('MCOWT', 'NCOWT')), 0) AS DECIMAL(28,8)) AS own,
    CAST(COALESCE(SUM(fee_value) FILTER (WHERE z_comp_id IN ('MCOTS', 'NCOTS')), 0) AS DECIMAL(28,8)) AS ots,
    CAST(COALESCE(SUM(fee_value) FILTER (WHERE z_comp_id IN ('MCTRANS_C', 'NCTRANS_C')), 0) AS DECIMAL(28,8)) AS trans_c,
    CAST(COALESCE(SUM(fee_value) FILTER (WHERE z_comp_id IN ('MCPKG', 'NCPKG')), 0) AS DECIMAL(28,8)) AS pkg,
    CAST(COALESCE(SUM(fee_value) FILTER (WHERE z_comp_id IN ('MCGST', 'NCGST')), 0) AS DECIMAL(28,8)) AS gst,
    CAST(COALESCE(SUM(fee_value) FILTER (WHERE z_comp_id IN ('MCOTR', 'NCOTR')), 0) AS DECIMAL(28,8)) AS otr,
    CAST(COALESCE(SUM(fee_value) FILTER (WHERE z_comp_id IN ('MCAMBALAZA_C', 'NCAMBALAZA_C')), 0) AS DECIMAL(28,8)) AS ambalaza_c,
    CAST(COALESCE(SUM(fee_value) FILTER (WHERE z_comp_id IN ('MCIMPORT_T', 'NCIMPORT_T')), 0) AS DECIMAL(28,8)) AS import_t,
    CAST(COALESCE(SUM(fee_value) FILTER (WHERE z_comp_id IN ('MCFEE1', 'NCFEE1')), 0) AS DECIMAL(28,8)) AS fee1,
    CAST(COALESCE(SUM(fee_value) FILTER (WHERE z_comp_id IN ('MCFEE2', 'NCFEE2')), 0) AS DECIMAL(28,8)) AS fee2
  FROM cf GROUP BY item, supplier
), fbt AS (
  SELECT *, CAST(dty + exc + exp + own + ots + trans_c + pkg + gst + otr + ambalaza_c + import_t + fee1 + fee2
                 AS DECIMAL(28,8)) AS total_fees
  FROM fb
)
"""

PACK_EXPLOSION_SQL = "WITH x AS (SELECT 1)" + _FEES_CTE_SQL + "SELECT item, pack_qty, component_item, flag FROM ex"

COMPONENT_FEES_SQL = "WITH x AS (SELECT 1)" + _FEES_CTE_SQL + """
SELECT item, component_item, pack_qty, flag, supplier, z_comp_id, fee_value FROM cf
"""

FEE_BUCKETS_SQL = "WITH x AS (SELECT 1)" + _FEES_CTE_SQL + "SELECT * FROM fbt"

LANDED_CTE_SQL = _FX_CTE_SQL + _COST_CTE_SQL + _FEES_CTE_SQL + """
, landed AS (
  SELECT i.item, b.item IS NOT NULL AS cost_found,
         CASE WHEN b.item IS NULL THEN CAST(0 AS DECIMAL(18,4))
              ELSE CAST(CAST(b.net_cost AS DECIMAL(38,14)) * b.exchange_rate + COALESCE(f.total_fees, 0) AS DECIMAL(18,4))
         END AS unit_cost
  FROM item_master i
  LEFT JOIN basis b ON b.item = i.item
  LEFT JOIN fbt f ON f.item = b.item AND f.supplier = b.supplier
)
"""

LANDED_UNIT_COST_SQL = LANDED_CTE_SQL + "SELECT item, cost_found, unit_cost FROM landed"

UNRECOGNISED_FEE_CODES_SQL = """
SELECT z_comp_id, COUNT(*) AS rows, COUNT(DISTINCT item) AS items, CAST(SUM(est_exp_value) AS DECIMAL(18,4)) AS value
FROM item_fees
WHERE z_comp_id NOT IN ('NCDTY', 'MCEXC', 'NCEXC', 'MCEXP', 'NCEXP', 'MCOWT', 'NCOWT', 'MCOTS', 'NCOTS',
  'MCTRANS_C', 'NCTRANS_C', 'MCPKG', 'NCPKG', 'MCGST', 'NCGST', 'MCOTR', 'NCOTR', 'MCAMBALAZA_C',
  'NCAMBALAZA_C', 'MCIMPORT_T', 'NCIMPORT_T', 'MCFEE1', 'NCFEE1', 'MCFEE2', 'NCFEE2')
GROUP BY z_comp_id
"""
