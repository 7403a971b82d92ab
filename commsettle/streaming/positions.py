"""Structured Streaming over the movement feed.

The feed arrives as parquet files in a landing folder.  Each query reuses
the batch netting functions on the stream (stream-static joins with the
item master and the rule table), keeps its aggregates in Spark's state
store and records progress in a checkpoint, so a stopped query resumes
where it left off.

Position tables are upserted by appending each micro-batch's changed
rows under `batch=<id>`; readers take the row of the highest batch per
key.  A replayed batch whose folder was already committed is skipped, so
a restart never writes a batch twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commsettle.config import RunConfig
from commsettle.functions.columns import MONEY, sign_of
from commsettle.operators.netting import POSITION, signed_from_inputs
from commsettle.sources.schemas import MOVEMENTS

FEED_PATTERN = "movements*.parquet"


def movement_stream(spark: SparkSession, landing_dir: str, pattern: str = FEED_PATTERN, files_per_batch: int | None = None) -> DataFrame:
    """The movement feed as a stream of the parquet files arriving in `landing_dir`."""
    reader = spark.readStream.schema(MOVEMENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # In the path, the pattern finds single files and folders of part files alike.
    return reader.parquet(f"{landing_dir.rstrip('/')}/{pattern}")


def _committed(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(f"{path}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False


def upsert_sink(table_dir: str):
    """foreachBatch writer appending a batch's changed rows under batch=<id>, once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{table_dir.rstrip('/')}/batch={batch_id:012d}"
        if _committed(batch.sparkSession, target):
            return
        batch.write.mode("append").parquet(target)

    return write


def read_upserted(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> DataFrame:
    """Current rows of an upserted table: per key, the row of the latest batch."""
    rows = spark.read.parquet(table_dir)
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _run(query_writer, checkpoint: str):
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def stream_net_positions(movements: DataFrame, item_master: DataFrame, tran_rules: DataFrame, cfg: RunConfig, dedup: bool = False) -> DataFrame:
    """Streaming net positions; with `dedup` each txn_id counts once however often it arrives."""
    if dedup:
        movements = movements.dropDuplicates(["txn_id"])
    signed = signed_from_inputs(movements, item_master, tran_rules, cfg)
    return (
        signed.groupBy(*POSITION)
        .agg(
            F.sum("signed_units").cast(MONEY).alias("net_units"),
            F.sum("signed_cost").cast(MONEY).alias("net_cost"),
            F.count(F.lit(1)).alias("staged_rows"),
        )
        .withColumn("net_sign", sign_of(F.col("net_units")))
    )


def run_net_positions(spark: SparkSession, landing_dir: str, item_master: DataFrame, tran_rules: DataFrame, cfg: RunConfig, work: str, dedup: bool = False, files_per_batch: int | None = None) -> DataFrame:
    """Process everything available, upsert positions, and return the position table."""
    agg = stream_net_positions(movement_stream(spark, landing_dir, files_per_batch=files_per_batch), item_master, tran_rules, cfg, dedup)
    table = f"{work}/positions"
    _run(agg.writeStream.outputMode("update").foreachBatch(upsert_sink(table)), f"{work}/checkpoint")
    return read_upserted(spark, table, POSITION)


def stream_hourly_units(movements: DataFrame, item_master: DataFrame, tran_rules: DataFrame, cfg: RunConfig) -> DataFrame:
    """Staged rows and signed units per recording hour and location; late rows update their hour."""
    signed = signed_from_inputs(movements, item_master, tran_rules, cfg)
    return (
        signed.groupBy(F.window("tran_data_timestamp", "1 hour").alias("w"), "location", "loc_type")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("signed_units").cast(MONEY).alias("units"))
        .select(F.col("w.start").alias("window_start"), "location", "loc_type", "rows", "units")
    )


def run_hourly_units(spark: SparkSession, landing_dir: str, item_master: DataFrame, tran_rules: DataFrame, cfg: RunConfig, work: str, files_per_batch: int | None = None) -> DataFrame:
    agg = stream_hourly_units(movement_stream(spark, landing_dir, files_per_batch=files_per_batch), item_master, tran_rules, cfg)
    table = f"{work}/hourly"
    _run(agg.writeStream.outputMode("update").foreachBatch(upsert_sink(table)), f"{work}/checkpoint")
    return read_upserted(spark, table, ["window_start", "location", "loc_type"])


def stream_late_alerts(movements: DataFrame, cfg: RunConfig) -> DataFrame:
    """One alert per txn_id dated in the closed period, as it arrives."""
    late = movements.filter(F.col("tran_date") <= F.lit(cfg.last_eom_date)).dropDuplicates(["txn_id"])
    return late.select(
        "txn_id",
        "location",
        "loc_type",
        "item",
        "tran_date",
        F.col("tran_data_timestamp").alias("recorded_at"),
        F.datediff(F.to_date("tran_data_timestamp"), F.col("tran_date")).cast("int").alias("days_late"),
    )


def run_late_alerts(spark: SparkSession, landing_dir: str, cfg: RunConfig, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Append alerts to a parquet sink; the file sink's log makes each batch land exactly once."""
    alerts = stream_late_alerts(movement_stream(spark, landing_dir, files_per_batch=files_per_batch), cfg)
    sink = f"{work}/alerts"
    _run(alerts.writeStream.outputMode("append").format("parquet").option("path", sink), f"{work}/checkpoint")
    return spark.read.parquet(sink)


# Reference SQL (DuckDB): what each stream holds once every row has arrived.


def _net_sql(source: str) -> str:
    from commsettle.operators.netting import COMMISSION_NET_POSITIONS_SQL

    return COMMISSION_NET_POSITIONS_SQL.replace("FROM movements m", f"FROM {source} m", 1)


STREAMING_NET_POSITIONS_SQL = _net_sql("movements")
STREAMING_DEDUP_NET_POSITIONS_SQL = _net_sql("(SELECT DISTINCT ON (txn_id) * FROM movements)")

STREAMING_HOURLY_COMMISSION_UNITS_SQL = """
SELECT CAST(date_trunc('hour', m.tran_data_timestamp) AS TIMESTAMP) AS window_start, m.location, m.loc_type,
       COUNT(*) AS rows,
       CAST(SUM(m.units * CASE r.commission_sign WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END) AS DECIMAL(18,4)) AS units
FROM movements m
JOIN item_master i ON i.item = m.item AND i.dept = m.dept AND i.class = m.class
 AND i.subclass = m.subclass AND i.comm_item = 'Y'
JOIN tran_rules r ON r.code = m.tran_code AND r.commission_ind = 'Y' AND (r.code <> 22 OR r.reason = m.gl_ref_no)
WHERE m.units IS NOT NULL AND m.units <> 0
GROUP BY ALL
"""

STREAMING_LATE_MOVEMENT_ALERTS_SQL = """
SELECT DISTINCT txn_id, location, loc_type, item, tran_date, tran_data_timestamp AS recorded_at,
       CAST(CAST(tran_data_timestamp AS DATE) - tran_date AS INTEGER) AS days_late
FROM movements WHERE tran_date <= DATE '2026-05-31'
"""
