"""Data checks of a run: conditions that block publication, and invariants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commsettle.config import RunConfig
from commsettle.functions.columns import MONEY
from commsettle.operators.ledger import mark_swept, of_transfers
from commsettle.operators.netting import settled_positions


def _check(df: DataFrame, name: str, key) -> DataFrame:
    return df.select(F.lit(name).alias("check"), key.cast("string").alias("key"))


def settlement_violations(legs: DataFrame, lines: DataFrame, positions: DataFrame, ledger_postings: DataFrame, item_sources: DataFrame, numbers: range, cfg: RunConfig) -> DataFrame:
    """Every (check, key) that makes the run unpublishable; empty means it may publish.

    missing_shipment: a transfer without lines, so nothing can be shipped.
    missing_primary_supplier: an item to post or history without a primary supplier.
    missing_transfer: a swept 30/32 row whose transfer is not one of the run's.

    `ledger_postings` are the rows before the run that it may sweep; `numbers` are
    those of its transfers.
    """
    no_lines = legs.join(lines.select("tsf_no").distinct(), "tsf_no", "left_anti")
    swept = mark_swept(ledger_postings, numbers, cfg).filter("swept")
    codes = [cfg.transfer_in_code, cfg.transfer_out_code, cfg.commission_code]
    items = (
        settled_positions(positions)
        .select("item")
        .unionByName(swept.filter(F.col("tran_code").isin(*codes)).select("item"))
        .distinct()
    )
    primary = item_sources.filter(F.col("primary_supp_ind") == "Y").select("item").distinct()
    no_supplier = items.join(primary, "item", "left_anti")
    no_transfer = swept.filter(
        F.col("tran_code").isin(cfg.transfer_in_code, cfg.transfer_out_code) & ~F.coalesce(of_transfers(numbers), F.lit(False))
    )
    return (
        _check(no_lines, "missing_shipment", F.col("tsf_no"))
        .unionByName(_check(no_supplier, "missing_primary_supplier", F.col("item")))
        .unionByName(_check(no_transfer, "missing_transfer", F.col("ref_no_1")))
        .distinct()
    )


def virtual_warehouse_balance_check(lines: DataFrame, legs: DataFrame, effects: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per transferred item: the virtual warehouses absorb the settled units, stores end unchanged."""
    zero = F.lit(0).cast(MONEY)
    settled = (
        lines.join(F.broadcast(legs.select("tsf_no", "leg", "net_sign")), "tsf_no", "inner")
        .groupBy("item")
        .agg(
            F.coalesce(
                F.sum(F.when(F.col("leg") == "in", F.col("net_sign") * F.col("tsf_qty"))), zero
            ).cast(MONEY).alias("settled_units")
        )
    )
    loc = F.col("location")
    change = effects.groupBy("item").agg(
        F.coalesce(F.sum(F.when(loc == cfg.wh_in, F.col("on_hand"))), zero).cast(MONEY).alias("wh6_change"),
        F.coalesce(F.sum(F.when(loc == cfg.wh_out, F.col("on_hand"))), zero).cast(MONEY).alias("wh9_change"),
        F.coalesce(F.sum(F.when(~loc.isin(cfg.wh_in, cfg.wh_out), F.col("on_hand"))), zero).cast(MONEY).alias("store_change"),
    )
    out = settled.join(change, "item", "left").select(
        "item",
        "settled_units",
        *[F.coalesce(c, zero).alias(c) for c in ("wh6_change", "wh9_change", "store_change")],
    )
    return out.withColumn(
        "balanced",
        (F.col("wh6_change") == F.col("settled_units"))
        & (F.col("wh9_change") == -F.col("settled_units"))
        & (F.col("store_change") == 0),
    )


def ledger_conservation_check(before: DataFrame, posted: DataFrame, after: DataFrame, moved: DataFrame) -> DataFrame:
    """Per code: before + posted = after + moved."""
    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("tran_code").agg(F.count(F.lit(1)).alias(name))

    out = (
        counts(before, "before_rows")
        .join(counts(posted, "posted_rows"), "tran_code", "full")
        .join(counts(after, "after_rows"), "tran_code", "full")
        .join(counts(moved, "moved_rows"), "tran_code", "full")
    )
    cols = ["before_rows", "posted_rows", "after_rows", "moved_rows"]
    out = out.select("tran_code", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])
    return out.withColumn(
        "balanced", (F.col("before_rows") + F.col("posted_rows")) == (F.col("after_rows") + F.col("moved_rows"))
    )


# Reference SQL (DuckDB) for the publication checks.


def _violations_sql() -> str:
    from commsettle.operators.transfers import LINES_CTE_SQL

    return LINES_CTE_SQL + """
, sw AS (
  SELECT * FROM ledger_postings
  WHERE EXISTS (SELECT 1 FROM legs)
    AND (ref_no_1 IN (SELECT tsf_no FROM legs) OR (tran_code = 95 AND gl_ref_no = '1'))
), need AS (
  SELECT item FROM p WHERE net_sign <> 0
  UNION SELECT item FROM sw WHERE tran_code IN (30, 32, 95)
)
SELECT DISTINCT 'missing_shipment' AS "check", CAST(tsf_no AS VARCHAR) AS key FROM legs
WHERE tsf_no NOT IN (SELECT tsf_no FROM lines)
UNION
SELECT 'missing_primary_supplier', item FROM need
WHERE item NOT IN (SELECT item FROM item_sources WHERE primary_supp_ind = 'Y')
UNION
SELECT 'missing_transfer', CAST(ref_no_1 AS VARCHAR) FROM sw
WHERE tran_code IN (30, 32) AND (ref_no_1 IS NULL OR ref_no_1 NOT IN (SELECT tsf_no FROM legs))
"""


SETTLEMENT_VIOLATIONS_SQL = _violations_sql()


def _balance_sql() -> str:
    from commsettle.operators.fulfilment import _fulfilment_ctes

    return _fulfilment_ctes() + """
, st AS (
  SELECT item, CAST(COALESCE(SUM(net_sign * tsf_qty) FILTER (WHERE leg = 'in'), 0) AS DECIMAL(18,4)) AS settled_units
  FROM le GROUP BY item
), ch AS (
  SELECT item,
         CAST(COALESCE(SUM(on_hand) FILTER (WHERE location = 6000), 0) AS DECIMAL(18,4)) AS wh6_change,
         CAST(COALESCE(SUM(on_hand) FILTER (WHERE location = 9000), 0) AS DECIMAL(18,4)) AS wh9_change,
         CAST(COALESCE(SUM(on_hand) FILTER (WHERE location NOT IN (6000, 9000)), 0) AS DECIMAL(18,4)) AS store_change
  FROM effects GROUP BY item
)
SELECT st.item, st.settled_units, COALESCE(ch.wh6_change, 0) AS wh6_change, COALESCE(ch.wh9_change, 0) AS wh9_change,
       COALESCE(ch.store_change, 0) AS store_change,
       COALESCE(ch.wh6_change, 0) = st.settled_units AND COALESCE(ch.wh9_change, 0) = -st.settled_units
       AND COALESCE(ch.store_change, 0) = 0 AS balanced
FROM st LEFT JOIN ch USING (item)
"""


VIRTUAL_WAREHOUSE_BALANCE_CHECK_SQL = _balance_sql()


def _conservation_sql() -> str:
    from commsettle.operators.ledger import _posted_ctes

    return _posted_ctes() + """
, b AS (SELECT tran_code, COUNT(*) AS n FROM ledger_postings GROUP BY 1)
, po AS (SELECT tran_code, COUNT(*) AS n FROM after WHERE origin = 'posted' GROUP BY 1)
, af AS (SELECT tran_code, COUNT(*) AS n FROM after WHERE txn_id NOT IN (SELECT txn_id FROM swept) GROUP BY 1)
, mv AS (SELECT tran_code, COUNT(*) AS n FROM swept GROUP BY 1)
, codes AS (SELECT tran_code FROM b UNION SELECT tran_code FROM po UNION SELECT tran_code FROM af
            UNION SELECT tran_code FROM mv)
SELECT codes.tran_code, COALESCE(b.n, 0) AS before_rows, COALESCE(po.n, 0) AS posted_rows,
       COALESCE(af.n, 0) AS after_rows, COALESCE(mv.n, 0) AS moved_rows,
       COALESCE(b.n, 0) + COALESCE(po.n, 0) = COALESCE(af.n, 0) + COALESCE(mv.n, 0) AS balanced
FROM codes LEFT JOIN b USING (tran_code) LEFT JOIN po USING (tran_code) LEFT JOIN af USING (tran_code)
LEFT JOIN mv USING (tran_code)
"""


LEDGER_CONSERVATION_CHECK_SQL = _conservation_sql()
