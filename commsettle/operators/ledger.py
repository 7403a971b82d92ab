"""Ledger postings, the sweep into the feed, history and purge.

New rows are appended to the run's ledger state; the sweep then moves out
every row referencing one of the run's transfers and every waiting
commission posting (code 95, gl_ref_no '1'), wherever it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commsettle.config import RunConfig
from commsettle.functions.columns import MONEY, id_text, money, post_date
from commsettle.operators.netting import HIERARCHY, settled_positions
from commsettle.sources.schemas import LEDGER_POSTINGS, MOVEMENTS

LEDGER_COLUMNS = [f.name for f in LEDGER_POSTINGS.fields]
FEED_COLUMNS = [f.name for f in MOVEMENTS.fields]


def _ledger_shape(df: DataFrame, cfg: RunConfig) -> DataFrame:
    """Fill the remaining ledger columns of new postings with nulls and the run stamp."""
    fixed = {
        "pgm_name": F.lit(cfg.program_name),
        "timestamp": F.lit(cfg.posted_at).cast("timestamp_ntz"),
    }
    out = []
    for f in LEDGER_POSTINGS.fields:
        if f.name in df.columns:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in fixed:
            out.append(fixed[f.name].cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*out)


def hierarchy(item_master: DataFrame) -> DataFrame:
    return item_master.select("item", *HIERARCHY)


def item_hierarchy_lookup(positions: DataFrame, item_master: DataFrame) -> DataFrame:
    """Hierarchy of every item needing a posting; found false is a missing item."""
    items = settled_positions(positions).select("item").distinct()
    return items.join(hierarchy(item_master).withColumn("found", F.lit(True)), "item", "left").select(
        "item", *HIERARCHY, F.coalesce("found", F.lit(False)).alias("found")
    )


def commission_postings(positions: DataFrame, landed: DataFrame, item_master: DataFrame, cfg: RunConfig) -> DataFrame:
    """One signed code-95 row per settled position, valued at landed cost."""
    rows = (
        settled_positions(positions)
        .join(landed.select("item", "unit_cost"), "item", "left")
        .join(hierarchy(item_master), "item", "left")
    )
    return _ledger_shape(
        rows.select(
            id_text(cfg.run_id, cfg.commission_code, F.col("loc_type"), F.col("location"), F.col("item")).alias("txn_id"),
            "item",
            *HIERARCHY,
            "loc_type",
            "location",
            F.lit(cfg.business_date).alias("tran_date"),
            F.lit(cfg.commission_code).alias("tran_code"),
            F.col("net_units").alias("units"),
            money(F.col("unit_cost") * F.col("net_units")).alias("total_cost"),
            F.lit(cfg.commission_gl_ref).alias("gl_ref_no"),
        ),
        cfg,
    )


def transfer_postings(lines: DataFrame, headers: DataFrame, item_master: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per shipped line: code 30 at the destination, code 32 at the source."""
    ends = headers.select("tsf_no", "from_loc", "from_loc_type", "to_loc", "to_loc_type")
    rows = lines.join(F.broadcast(ends), "tsf_no", "inner").join(hierarchy(item_master), "item", "left")
    legs = F.array(
        F.struct(
            F.lit(cfg.transfer_in_code).alias("tran_code"),
            F.col("to_loc").alias("location"),
            F.col("to_loc_type").alias("loc_type"),
        ),
        F.struct(
            F.lit(cfg.transfer_out_code).alias("tran_code"),
            F.col("from_loc").alias("location"),
            F.col("from_loc_type").alias("loc_type"),
        ),
    )
    posted = rows.select(
        "item", *HIERARCHY, "tsf_no", "tsf_seq_no", "tsf_qty", "tsf_cost", F.inline(legs)
    )
    return _ledger_shape(
        posted.select(
            id_text(cfg.run_id, F.col("tran_code"), F.col("tsf_no"), F.col("tsf_seq_no")).alias("txn_id"),
            "tran_code",
            "item",
            *HIERARCHY,
            "location",
            "loc_type",
            F.lit(cfg.business_date).alias("tran_date"),
            F.col("tsf_qty").alias("units"),
            money(F.col("tsf_qty") * F.col("tsf_cost")).alias("total_cost"),
            F.col("tsf_no").alias("ref_no_1"),
            F.col("tsf_seq_no").cast("bigint").alias("ref_no_2"),
        ),
        cfg,
    )


def ledger_after_posting(ledger: DataFrame, *postings: DataFrame) -> DataFrame:
    """The ledger with the run's postings appended unchanged (origin ledger / posted)."""
    out = ledger.select(*LEDGER_COLUMNS).withColumn("origin", F.lit("ledger"))
    for p in postings:
        out = out.unionByName(p.select(*LEDGER_COLUMNS).withColumn("origin", F.lit("posted")))
    return out


def waits(cfg: RunConfig) -> Column:
    """Whether a ledger row is a commission posting that waits for a run; may be null for no."""
    return (F.col("tran_code") == cfg.commission_code) & (F.col("gl_ref_no") == cfg.commission_gl_ref)


def of_transfers(numbers: range) -> Column:
    """Whether a row refers to one of the run's transfers, whose numbers are consecutive; null without a number."""
    return F.col("ref_no_1").between(numbers.start, numbers.stop - 1)


def mark_swept(after: DataFrame, numbers: range, cfg: RunConfig, sourced: DataFrame | None = None) -> DataFrame:
    """The ledger with `swept`: whether the run moves a row out; null is no.

    It does when ref_no_1 is one of the run's transfer numbers, or for a waiting
    95/'1' row, and only when the run has transfers at all. Both are conditions on
    the row, which reach the scan of the ledger; nothing is joined or shuffled.

    With `sourced`, waiting rows of other items (column item) stay in the ledger.
    Only waiting rows are joined for that.
    """
    if not numbers:
        return after.withColumn("swept", F.lit(False))
    if sourced is None:
        return after.withColumn("swept", of_transfers(numbers) | waits(cfg))
    goes = sourced.select("item").distinct().withColumn("_goes", F.lit(True))
    waiting = after.filter(waits(cfg)).join(goes, "item", "left").withColumn("swept", of_transfers(numbers) | F.col("_goes").isNotNull())
    others = after.filter(~F.coalesce(waits(cfg), F.lit(False))).withColumn("swept", of_transfers(numbers))
    return others.unionByName(waiting.drop("_goes"))


def ledger_sweep(marked: DataFrame) -> DataFrame:
    """The rows that the run moves out of the ledger."""
    return marked.filter("swept").drop("swept")


def feed_publication(swept: DataFrame) -> DataFrame:
    """Swept rows in feed shape; the ledger timestamp becomes tran_data_timestamp."""
    return swept.withColumnRenamed("timestamp", "tran_data_timestamp").select(*FEED_COLUMNS)


def posting_dates(ledger: DataFrame, cfg: RunConfig) -> DataFrame:
    """Each posting's open-period date: its own if after the month end, else the day after."""
    return ledger.select(
        "txn_id", "tran_date", post_date(F.col("tran_date"), cfg.last_eom_date, cfg.first_open_date).alias("post_date")
    )


def primary_supplier_lookup(item_master: DataFrame, item_sources: DataFrame) -> DataFrame:
    """One primary supplier per item: the lowest of those marked primary."""
    prim = (
        item_sources.filter(F.col("primary_supp_ind") == "Y")
        .groupBy("item")
        .agg(F.min("supplier").alias("supplier_id"), F.countDistinct("supplier").alias("primary_suppliers"))
    )
    return item_master.select("item").join(prim, "item", "left").select(
        "item", "supplier_id", F.coalesce("primary_suppliers", F.lit(0)).cast("bigint").alias("primary_suppliers")
    )


def lowest_primary_supplier(item_sources: DataFrame) -> DataFrame:
    return (
        item_sources.filter(F.col("primary_supp_ind") == "Y")
        .groupBy("item")
        .agg(F.min("supplier").alias("supplier_id"))
    )


def posting_history(swept: DataFrame, item_sources: DataFrame, headers: DataFrame, cfg: RunConfig) -> DataFrame:
    """History of swept 30, 32 and 95 rows with period date, supplier and destination."""
    codes = [cfg.transfer_in_code, cfg.transfer_out_code, cfg.commission_code]
    dest = headers.select(F.col("tsf_no").alias("_ref"), F.col("to_loc").alias("_to_loc"))
    is_transfer = F.col("tran_code").isin(cfg.transfer_in_code, cfg.transfer_out_code)
    rows = (
        feed_publication(swept.filter(F.col("tran_code").isin(*codes)))
        .join(lowest_primary_supplier(item_sources), "item", "left")
        .withColumn("_ref", F.when(is_transfer, F.col("ref_no_1")))
        .join(F.broadcast(dest), "_ref", "left")
    )
    return rows.select(
        *FEED_COLUMNS,
        post_date(F.col("tran_date"), cfg.last_eom_date, cfg.first_open_date).alias("post_date"),
        "supplier_id",
        F.col("_to_loc").alias("to_loc"),
    )


def ledger_purge(marked: DataFrame) -> DataFrame:
    """The ledger without the swept rows."""
    return marked.filter("swept is not true").drop("swept")


# Reference SQL (DuckDB) for postings, sweep, publication, history and purge.


def _posted_ctes() -> str:
    from commsettle.operators.costing import LANDED_CTE_SQL
    from commsettle.operators.transfers import LINES_CTE_SQL

    return LINES_CTE_SQL + LANDED_CTE_SQL.replace("WITH a AS", ", a AS", 1) + """
, c95 AS (
  SELECT 'R20260615-95-' || p.loc_type || '-' || p.location || '-' || p.item AS txn_id,
         p.item, i.dept, i.class, i.subclass, p.loc_type, p.location, DATE '2026-06-15' AS tran_date,
         95 AS tran_code, p.net_units AS units, CAST(l.unit_cost * p.net_units AS DECIMAL(18,4)) AS total_cost,
         CAST(NULL AS DECIMAL(18,4)) AS total_retail, CAST(NULL AS BIGINT) AS ref_no_1,
         CAST(NULL AS BIGINT) AS ref_no_2, '1' AS gl_ref_no
  FROM p LEFT JOIN landed l ON l.item = p.item LEFT JOIN item_master i ON i.item = p.item
  WHERE p.net_sign <> 0
), t3 AS (
  SELECT 'R20260615-' || x.code || '-' || lines.tsf_no || '-' || lines.tsf_seq_no AS txn_id,
         lines.item, i.dept, i.class, i.subclass,
         CASE x.code WHEN 30 THEN legs.to_loc_type ELSE legs.from_loc_type END AS loc_type,
         CASE x.code WHEN 30 THEN legs.to_loc ELSE legs.from_loc END AS location,
         DATE '2026-06-15' AS tran_date, x.code AS tran_code, lines.tsf_qty AS units,
         CAST(lines.tsf_qty * lines.tsf_cost AS DECIMAL(18,4)) AS total_cost,
         CAST(NULL AS DECIMAL(18,4)) AS total_retail, lines.tsf_no AS ref_no_1,
         CAST(lines.tsf_seq_no AS BIGINT) AS ref_no_2, CAST(NULL AS VARCHAR) AS gl_ref_no
  FROM lines JOIN legs ON legs.tsf_no = lines.tsf_no
  CROSS JOIN (VALUES (30), (32)) x(code)
  LEFT JOIN item_master i ON i.item = lines.item
), after AS (
  SELECT 'ledger' AS origin, txn_id, tran_code, item, dept, class, subclass, location, loc_type, tran_date,
         units, total_cost, ref_no_1, ref_no_2, gl_ref_no, "timestamp" AS tran_data_timestamp
  FROM ledger_postings
  UNION ALL
  SELECT 'posted', txn_id, tran_code, item, dept, class, subclass, location, loc_type, tran_date,
         units, total_cost, ref_no_1, ref_no_2, gl_ref_no, TIMESTAMP '2026-06-15 00:00:00' FROM t3
  UNION ALL
  SELECT 'posted', txn_id, tran_code, item, dept, class, subclass, location, loc_type, tran_date,
         units, total_cost, ref_no_1, ref_no_2, gl_ref_no, TIMESTAMP '2026-06-15 00:00:00' FROM c95
), swept AS (
  SELECT * FROM after
  WHERE EXISTS (SELECT 1 FROM legs)
    AND (ref_no_1 IN (SELECT tsf_no FROM legs) OR (tran_code = 95 AND gl_ref_no = '1'))
), hist AS (
  SELECT s.*, CASE WHEN s.tran_date > DATE '2026-05-31' THEN s.tran_date ELSE DATE '2026-06-01' END AS post_date,
         (SELECT MIN(supplier) FROM item_sources x WHERE x.item = s.item AND x.primary_supp_ind = 'Y') AS supplier_id,
         CASE WHEN s.tran_code IN (30, 32) THEN (SELECT MAX(to_loc) FROM legs WHERE legs.tsf_no = s.ref_no_1) END AS to_loc
  FROM swept s WHERE s.tran_code IN (30, 32, 95)
)
"""


_LEDGER_VIEW = "origin, tran_code, item, location, loc_type, tran_date, units, total_cost, ref_no_1, ref_no_2, gl_ref_no"
_POSTING_VIEW = ("txn_id, item, dept, class, subclass, loc_type, location, tran_date, tran_code, units, total_cost, "
                 "total_retail, ref_no_1, ref_no_2, gl_ref_no")

COMMISSION_POSTINGS_SQL = _posted_ctes() + f"SELECT {_POSTING_VIEW} FROM c95"
TRANSFER_POSTINGS_SQL = _posted_ctes() + f"SELECT {_POSTING_VIEW} FROM t3"
LEDGER_AFTER_POSTING_SQL = _posted_ctes() + f"SELECT {_LEDGER_VIEW} FROM after"
LEDGER_SWEEP_SQL = _posted_ctes() + f"SELECT {_LEDGER_VIEW} FROM swept"
FEED_PUBLICATION_SQL = _posted_ctes() + """
SELECT txn_id, tran_code, item, dept, class, subclass, location, loc_type, tran_date, units, total_cost,
       ref_no_1, ref_no_2, gl_ref_no, tran_data_timestamp FROM swept
"""
POSTING_HISTORY_SQL = _posted_ctes() + """
SELECT tran_code, item, location, loc_type, tran_date, units, total_cost, ref_no_1, gl_ref_no, post_date,
       supplier_id, to_loc FROM hist
"""
LEDGER_PURGE_SQL = _posted_ctes() + """
SELECT txn_id, tran_code, item, location, loc_type, tran_date, ref_no_1, gl_ref_no FROM after
WHERE txn_id NOT IN (SELECT txn_id FROM swept)
"""
POSTING_PERIOD_SUMMARY_SQL = _posted_ctes() + """
SELECT post_date, tran_code, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE tran_date IS NULL OR tran_date <= DATE '2026-05-31') AS rolled_forward,
       CAST(SUM(units) AS DECIMAL(18,4)) AS units, CAST(SUM(total_cost) AS DECIMAL(18,4)) AS total_cost
FROM hist GROUP BY post_date, tran_code
"""
POSTING_DATES_SQL = """
SELECT txn_id, tran_date, CASE WHEN tran_date > DATE '2026-05-31' THEN tran_date ELSE DATE '2026-06-01' END AS post_date
FROM ledger_postings
"""
PRIMARY_SUPPLIER_LOOKUP_SQL = """
SELECT i.item, MIN(s.supplier) AS supplier_id, COUNT(DISTINCT s.supplier) AS primary_suppliers
FROM item_master i LEFT JOIN item_sources s ON s.item = i.item AND s.primary_supp_ind = 'Y'
GROUP BY i.item
"""


def _hierarchy_sql() -> str:
    from commsettle.operators.netting import POSITIONS_CTE_SQL

    return POSITIONS_CTE_SQL + """
SELECT DISTINCT p.item, i.dept, i.class, i.subclass, i.item IS NOT NULL AS found
FROM p LEFT JOIN item_master i ON i.item = p.item WHERE p.net_sign <> 0
"""


ITEM_HIERARCHY_LOOKUP_SQL = _hierarchy_sql()
