"""Selecting commission movements and netting them per position.

A position is (location, loc_type, item) exactly as stored.  Every matched
movement row is staged with the weight of its rule's sign; the position's
net units decide whether, and in which direction, it is settled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commsettle.config import RunConfig
from commsettle.functions.columns import MONEY, sign_of, weight
from commsettle.functions.numbering import number_rows

POSITION = ["location", "loc_type", "item"]
HIERARCHY = ["dept", "class", "subclass"]
#: What positions, the staged table and links need of a signed movement.
SIGNED = [*POSITION, "txn_id", "weight", "reason", "signed_units", "signed_cost", "units", "tran_date", "tran_data_timestamp"]


def commission_items(item_master: DataFrame) -> DataFrame:
    """Items sold on commission (comm_item exactly 'Y') with their hierarchy."""
    return item_master.filter(F.col("comm_item") == "Y").select("item", *HIERARCHY)


def commission_transactions(movements: DataFrame, item_master: DataFrame) -> DataFrame:
    """Feed rows of commission items whose dept, class and subclass match the item master.

    An inner join on all four keys: a row with a different hierarchy or an
    unknown item is dropped, and exact copies each stay.
    """
    return movements.join(commission_items(item_master), ["item", *HIERARCHY], "inner")


def commission_rules(tran_rules: DataFrame) -> DataFrame:
    """Rules that take part in commission settlement (commission_ind exactly 'Y')."""
    return tran_rules.filter(F.col("commission_ind") == "Y").select(
        F.col("code").alias("rule_code"), "reason", "commission_sign"
    )


def rule_condition(cfg: RunConfig) -> Column:
    """When a commission rule applies to a movement."""
    return (F.col("tran_code") == F.col("rule_code")) & (
        (F.col("rule_code") != F.lit(cfg.reason_code)) | (F.col("gl_ref_no") == F.col("reason"))
    )


def rule_matches(transactions: DataFrame, tran_rules: DataFrame, cfg: RunConfig) -> DataFrame:
    """Pair each transaction with every commission rule of its code.

    For the reason-keyed code the rule's reason must equal gl_ref_no as
    text (a null never matches); other codes ignore the reason, so two rule
    rows give two pairs.  The rule table has a fixed size and is broadcast.
    """
    rules = F.broadcast(commission_rules(tran_rules))
    return transactions.join(rules, rule_condition(cfg), "inner").drop("rule_code")


def signed_movements(matched: DataFrame) -> DataFrame:
    """Drop movements without units and weight the rest by their rule's sign.

    Adds `weight` (1, -1 or 0), `signed_units` and `signed_cost` (null when
    total_cost is null).  Weight-0 rows stay: they are staged and linked.
    """
    w = weight(F.col("commission_sign"))
    return (
        matched.filter(F.col("units").isNotNull() & (F.col("units") != 0))
        .withColumn("weight", w)
        .withColumn("signed_units", (F.col("units") * F.col("weight")).cast(MONEY))
        .withColumn("signed_cost", (F.col("total_cost") * F.col("weight")).cast(MONEY))
    )


def signed_from_inputs(movements: DataFrame, item_master: DataFrame, tran_rules: DataFrame, cfg: RunConfig) -> DataFrame:
    return signed_movements(rule_matches(commission_transactions(movements, item_master), tran_rules, cfg))


def stage_commission_movements(signed: DataFrame, positions: DataFrame | None = None) -> DataFrame:
    """The staged table: every signed row with its position's totals and a row number.

    abs_units / abs_cost are the absolute net sums of the position, net_sign
    the sign of its unit sum, row_no numbers the position's rows by txn_id.
    Numbering and totals come from `number_rows`, so a hot position is
    spread over many tasks rather than sorted in one.  `positions`, if they are
    at hand, spare it counting the rows of each.
    """
    staged = number_rows(
        signed.select(*SIGNED),
        POSITION,
        ["txn_id", "weight", "reason"],
        "row_no",
        group_totals={
            "net_units": F.sum("signed_units"),
            "net_cost": F.sum("signed_cost"),
        },
        sizes=None if positions is None else positions.select(*POSITION, F.col("staged_rows").alias("rows")),
    )
    return staged.withColumns(
        {
            "abs_units": F.abs(F.col("net_units")).cast(MONEY),
            "abs_cost": F.abs(F.col("net_cost")).cast(MONEY),
            "net_sign": sign_of(F.col("net_units")),
        }
    )


def staged_columns(staged: DataFrame) -> DataFrame:
    """The staged table in its published shape."""
    return staged.select(
        "txn_id", "item", "loc_type", "location", "abs_cost", "abs_units", "net_sign", "row_no"
    )


def net_positions(signed: DataFrame) -> DataFrame:
    """One row per position: net units and cost, staged row count and net sign.

    A plain groupBy: Spark combines map-side before the shuffle, so even a
    hot position sends one partial row per task.
    """
    return (
        signed.groupBy(*POSITION)
        .agg(
            F.sum("signed_units").cast(MONEY).alias("net_units"),
            F.sum("signed_cost").cast(MONEY).alias("net_cost"),
            F.count(F.lit(1)).alias("staged_rows"),
        )
        .withColumn("net_sign", sign_of(F.col("net_units")))
    )


def settled_positions(positions: DataFrame) -> DataFrame:
    """Positions that are settled: net units not zero."""
    return positions.filter(F.col("net_sign") != 0)


def settlement_groups(positions: DataFrame) -> DataFrame:
    """Distinct (location, loc_type, net_sign) over settled positions."""
    return (
        settled_positions(positions)
        .groupBy("location", "loc_type", "net_sign")
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.sum("net_units").cast(MONEY).alias("net_units"),
        )
    )


# Reference SQL (DuckDB, over the input tables as views) for the netting steps.

COMMISSION_TRANSACTIONS_SQL = """
SELECT m.txn_id, m.item, m.location, m.loc_type, m.tran_code, m.gl_ref_no, m.units, m.total_cost
FROM movements m
JOIN item_master i ON i.item = m.item AND i.dept = m.dept AND i.class = m.class
 AND i.subclass = m.subclass AND i.comm_item = 'Y'
"""

RULE_MATCHES_SQL = """
SELECT m.txn_id, m.tran_code, m.gl_ref_no, r.reason, r.commission_sign
FROM movements m
JOIN item_master i ON i.item = m.item AND i.dept = m.dept AND i.class = m.class
 AND i.subclass = m.subclass AND i.comm_item = 'Y'
JOIN tran_rules r ON r.code = m.tran_code AND r.commission_ind = 'Y'
 AND (r.code <> 22 OR r.reason = m.gl_ref_no)
"""

SIGNED_CTE_SQL = """
WITH s AS (
  SELECT m.*, r.reason, r.commission_sign,
         CASE r.commission_sign WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END AS weight
  FROM movements m
  JOIN item_master i ON i.item = m.item AND i.dept = m.dept AND i.class = m.class
   AND i.subclass = m.subclass AND i.comm_item = 'Y'
  JOIN tran_rules r ON r.code = m.tran_code AND r.commission_ind = 'Y'
   AND (r.code <> 22 OR r.reason = m.gl_ref_no)
  WHERE m.units IS NOT NULL AND m.units <> 0
)
"""

SIGNED_MOVEMENTS_SQL = SIGNED_CTE_SQL + """
SELECT txn_id, item, location, loc_type, tran_code, weight,
       CAST(units * weight AS DECIMAL(18,4)) AS signed_units,
       CAST(total_cost * weight AS DECIMAL(18,4)) AS signed_cost
FROM s
"""

POSITIONS_CTE_SQL = SIGNED_CTE_SQL + """
, p AS (
  SELECT location, loc_type, item,
         CAST(SUM(units * weight) AS DECIMAL(18,4)) AS net_units,
         CAST(SUM(total_cost * weight) AS DECIMAL(18,4)) AS net_cost,
         COUNT(*) AS staged_rows,
         CAST(SIGN(SUM(units * weight)) AS INTEGER) AS net_sign
  FROM s GROUP BY location, loc_type, item
)
"""

COMMISSION_NET_POSITIONS_SQL = POSITIONS_CTE_SQL + """
SELECT location, loc_type, item, net_units, net_cost, staged_rows, net_sign FROM p
"""

STAGE_COMMISSION_MOVEMENTS_SQL = POSITIONS_CTE_SQL + """
SELECT s.txn_id, s.item, s.loc_type, s.location,
       CAST(ABS(p.net_cost) AS DECIMAL(18,4)) AS abs_cost,
       CAST(ABS(p.net_units) AS DECIMAL(18,4)) AS abs_units,
       p.net_sign,
       CAST(ROW_NUMBER() OVER (PARTITION BY s.location, s.loc_type, s.item ORDER BY s.txn_id) AS INTEGER) AS row_no
FROM s JOIN p USING (location, loc_type, item)
"""

SETTLEMENT_GROUPS_SQL = POSITIONS_CTE_SQL + """
SELECT location, loc_type, net_sign, COUNT(*) AS positions, CAST(SUM(net_units) AS DECIMAL(18,4)) AS net_units
FROM p WHERE net_sign <> 0 GROUP BY location, loc_type, net_sign
"""

ZERO_NET_POSITIONS_SQL = POSITIONS_CTE_SQL + """
SELECT location, loc_type, item, net_cost, staged_rows FROM p WHERE net_sign = 0
"""

WEIGHT_ZERO_STAGED_SQL = SIGNED_CTE_SQL + """
SELECT tran_code, commission_sign, COUNT(*) AS rows, CAST(SUM(units) AS DECIMAL(18,4)) AS units
FROM s WHERE weight = 0 GROUP BY tran_code, commission_sign
"""

DAILY_COMMISSION_POSITIONS_SQL = SIGNED_CTE_SQL + """
, d AS (
  SELECT location, loc_type, item, tran_date, CAST(SUM(units * weight) AS DECIMAL(18,4)) AS day_units
  FROM s GROUP BY ALL
)
SELECT location, loc_type, item, tran_date, day_units,
       CAST(SUM(day_units) OVER (PARTITION BY location, loc_type, item ORDER BY tran_date) AS DECIMAL(18,4)) AS cum_units
FROM d
"""
