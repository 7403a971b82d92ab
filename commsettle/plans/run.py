"""Running, restarting and backfilling settlement runs with all-or-nothing publication.

Layout under a root folder (a shared path on a cluster):

    <root>/<run_id>/attempt-<id>/<table>/   parquet, one folder per output
    <root>/<run_id>/commits/                 one JSON marker row per committed attempt

An attempt writes every output into its own new folder, so nothing is
overwritten or deleted.  It is committed by appending its marker, which
happens only after every table is written and only when the run has no
violation.  The ledger is the exception to one folder per output: it lies in a
folder per month, and months that a run leaves alone stay in the folders of
earlier attempts or of the input snapshot, so these have to be kept.  Readers take the latest committed attempt of a run id, so a
rerun with the same run id replaces the published output instead of
doubling it, and a stopped attempt is never seen.  Intermediate frames
that many outputs share are written once and read back, which also cuts
their lineage: a lost executor recomputes from those files, not the feed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commsettle.config import RunConfig
from commsettle.operators import ledger, netting
from commsettle.plans.settlement import SettlementPlan
from commsettle.sources.monthly import MONTH, MonthlyLedger, month, saved_ledger, store_by_month
from commsettle.sources.schemas import INPUT_SCHEMAS
from commsettle.sources.tables import Inputs, Opening, SchemaError, check_schema, table_path

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("tables", T.MapType(T.StringType(), T.LongType())),
    ]
)


def _join(*parts: str) -> str:
    return "/".join([parts[0].rstrip("/"), *[p.strip("/") for p in parts[1:]]])


@dataclass(frozen=True)
class RunResult:
    """What a run did: its folder, whether it was published, and the rows of every table it wrote."""

    run_id: str
    attempt_dir: str
    published: bool
    violations: int
    tables: dict[str, int]
    business_date: dt.date
    groups: int
    transfers: int


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write `df` and read it back; ids, of which each row has its own, get no dictionary and no range."""
    ids = [c for c in df.columns if "txn_id" in c]
    plain = {f"parquet.{what}#{c}": "false" for c in ids for what in ("enable.dictionary", "column.statistics.enabled")}
    df.write.mode("errorifexists").options(**plain).parquet(path)
    return df.sparkSession.read.parquet(path)


def _write_counted(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write `df`; its rows are counted on the way."""
    seen = Observation()
    written = _write(df.observe(seen, F.count(F.lit(1)).alias("rows")), path)
    return written, seen.get["rows"]


#: Outputs written at the same time, so that the last tasks of one leave no core idle.
AT_ONCE = 4


def run_outputs(plan: SettlementPlan) -> list[dict[str, str]]:
    """The tables that one run publishes besides postings and ledger: name and frame of the plan.

    They come in steps: a frame that later outputs build on is written in an
    earlier step, and these read its files. With an opening state, stock, ranging
    and close queue after the run are among them; of a partial run, also the
    movements it holds back.
    """
    steps = [
        {"shipments": "latest_shipment", "new_locations": "ranging", "staged": "staged_table", "positions": "positions"},
        {"receipts": "receipts", "feed": "feed_additions", "history": "history", "violations": "violations", "transfers": "closed_headers"},
        {"stock_deltas": "stock_effects", "links": "links", "shipment_lines": "received_shipment_lines", "transfer_lines": "closed_transfer_lines"},
        {},
    ]
    if plan.partial:
        steps[2] |= {"outcomes": "outcomes", "held_movements": "held_movements"}
    if plan.opening is not None:
        steps[3] |= {"stock": "stock_after", "item_locations": "locations_after", "close_queue": "close_queue_after"}
    return steps


def _side_by_side(spark: SparkSession, tasks: dict[str, Callable[[], Result]]) -> dict[str, Result]:
    """Run tasks of the session at the same time; their results by name."""
    in_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(AT_ONCE) as pool:
        started = {name: pool.submit(in_session(task)) for name, task in tasks.items()}
    return {name: task.result() for name, task in started.items()}


def _write_outputs(plan: SettlementPlan, outputs: dict[str, str], adir: str) -> dict[str, int]:
    """Write frames of the plan, which then reads them from their files; returns the rows of each."""

    def write(name: str, frame: str) -> tuple[DataFrame, int]:
        return _write_counted(getattr(plan, frame), _join(adir, name))

    written = _side_by_side(plan.inputs.movements.sparkSession, {name: partial(write, name, frame) for name, frame in outputs.items()})
    plan.__dict__ |= {outputs[name]: df for name, (df, _) in written.items()}
    return {name: rows for name, (_, rows) in written.items()}


def _ledger_after(plan: SettlementPlan, before: MonthlyLedger, folder: str) -> MonthlyLedger:
    """The ledger after the sweep; months that lose and gain no row stay where they are."""
    spark = plan.posted.sparkSession
    staying = ledger.ledger_purge(plan.mark(plan.posted))
    months = plan.swept.filter("origin = 'ledger'").select(month()).union(staying.select(month())).distinct()
    changed = {r[MONTH] for r in months.collect()}
    left = ledger.ledger_purge(plan.mark(before.read(spark, changed)))
    return before.with_months(changed, left.unionByName(staying), folder)


def run_settlement(plan: SettlementPlan, root: str, attempt: str | None = None) -> RunResult:
    """Execute one run into a new attempt folder and commit it when it is clean."""
    spark = plan.inputs.movements.sparkSession
    cfg = plan.cfg
    attempt = attempt or uuid.uuid4().hex[:12]
    adir = _join(root, cfg.run_id, f"attempt-{attempt}")

    # Shared frames: written once so every output reads files, not the feed.
    shared = ["all_signed", "all_positions", "outcomes", "signed", "positions"] if plan.partial else ["signed", "positions"]
    def share(*names: str) -> None:
        for name in names:
            frame = getattr(plan, name)
            if name in ("all_signed", "signed"):
                frame = frame.select(*netting.SIGNED)
            plan.__dict__[name] = _write(frame, _join(adir, "work", name))

    # Landed cost does not depend on the feed.
    _side_by_side(spark, {"feed": partial(share, *shared, "legs", "lines"), "costs": partial(share, "landed")})
    plan.__dict__["shared_lines"] = plan.lines
    counts: dict[str, int] = {}
    before = plan.opening.ledger if plan.opening else None
    if before is None:
        before = store_by_month(plan.inputs.ledger_postings, _join(adir, "ledger_before"))
    plan.inputs = replace(plan.inputs, ledger_postings=before.read(spark))
    posted, counts["postings"] = _write_counted(plan.posted, _join(adir, "postings"))
    is_commission = F.col("tran_code") == cfg.commission_code
    plan.__dict__ |= {"posted": posted, "commission_postings": posted.filter(is_commission), "transfer_postings": posted.filter(~is_commission)}
    after = _ledger_after(plan, before, _join(adir, "ledger"))
    after.save(spark, _join(adir, "ledger_folders"))
    counts |= {"ledger_after_posting": before.rows + counts["postings"], "ledger": after.rows}
    for outputs in run_outputs(plan):
        counts |= _write_outputs(plan, outputs, adir)
    published = counts["violations"] == 0
    if published:
        marker = spark.createDataFrame(
            [(cfg.run_id, attempt, dt.datetime.now(), counts)], COMMIT_SCHEMA
        )
        marker.coalesce(1).write.mode("append").json(_join(root, cfg.run_id, "commits"))
    transfers = len(plan.numbers)
    return RunResult(cfg.run_id, adir, published, counts["violations"], counts, cfg.business_date, plan.groups.count(), transfers)


def committed_attempts(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """Commit markers of a run id (empty when none was committed)."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(_join(root, run_id, "commits"))
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)


def published_attempt(spark: SparkSession, root: str, run_id: str) -> str | None:
    """Folder of the latest committed attempt of a run id, or None."""
    latest = committed_attempts(spark, root, run_id).orderBy(F.desc("committed_at"), F.desc("attempt")).first()
    return None if latest is None else _join(root, run_id, f"attempt-{latest['attempt']}")


def read_published(spark: SparkSession, root: str, run_id: str, table: str) -> DataFrame | None:
    """A table of the latest committed attempt of a run id, or None."""
    adir = published_attempt(spark, root, run_id)
    if adir is None:
        return None
    return ledger_of(spark, adir).read(spark) if table == "ledger" else spark.read.parquet(_join(adir, table))


def ledger_of(spark: SparkSession, attempt_dir: str) -> MonthlyLedger:
    """The ledger that an attempt left."""
    return saved_ledger(spark, _join(attempt_dir, "ledger_folders"))


def state_after(spark: SparkSession, root: str, run_id: str, inputs: Inputs, opening: Opening) -> tuple[Inputs, Opening]:
    """Feed, ledger, stock, ranging and close queue after a run, given those before it.

    All five come from the one attempt that the latest commit marker names, so they
    change together; without a published attempt all are as they were.
    """
    adir = published_attempt(spark, root, run_id)
    if adir is None:
        return inputs, opening
    feed, *state = (spark.read.parquet(_join(adir, name)) for name in ("feed", "stock", "item_locations", "close_queue"))
    postings = ledger_of(spark, adir)
    after = replace(inputs, movements=inputs.movements.unionByName(feed), ledger_postings=postings.read(spark))
    return after, Opening(*state, postings)


def feed_with_held(spark: SparkSession, root: str, run_id: str, feed: DataFrame) -> DataFrame:
    """A new feed together with the movements that a published partial run held back."""
    held = read_published(spark, root, run_id, "held_movements")
    return feed if held is None else feed.unionByName(held)


def result_row(spark: SparkSession, result: RunResult) -> DataFrame:
    """One row that says how a run ended."""
    schema = "business_date date, groups bigint, transfers bigint, violations bigint, published boolean"
    return spark.createDataFrame([(result.business_date, result.groups, result.transfers, result.violations, result.published)], schema)


#: The tables of a run as its summary names them.
SUMMARY_NAMES = {
    "stage_commission_movements": "staged",
    "commission_transfer_headers": "transfers",
    "commission_transfer_lines": "transfer_lines",
    "shipment_headers": "shipments",
    "transfer_shipments": "shipment_lines",
    "virtual_warehouse_ranging": "new_locations",
    "stock_position_after_run": "stock",
    "close_queue_after_run": "close_queue",
    "ledger_after_posting": "ledger_after_posting",
    "ledger_purge": "ledger",
    "feed_publication": "feed",
    "posting_history": "history",
    "lineage_links": "links",
    "settlement_violations": "violations",
}


def summary_frame(spark: SparkSession, result: RunResult) -> DataFrame:
    """The rows of each table that a whole run wrote, counted while writing."""
    return spark.createDataFrame([(name, result.tables[table]) for name, table in SUMMARY_NAMES.items()], "output string, rows bigint")


def result_frame(spark: SparkSession, results: list[RunResult]) -> DataFrame:
    """One row per (attempt, table) of the given runs: counts only, never data."""
    rows = [
        (r.run_id, r.attempt_dir.rsplit("/", 1)[-1], r.published, r.violations, name, n)
        for r in results
        for name, n in sorted(r.tables.items())
    ]
    schema = "run_id string, attempt string, published boolean, violations bigint, table_name string, rows bigint"
    return spark.createDataFrame(rows, schema)


def load_snapshot(spark: SparkSession, data_dir: str, snapshot_dir: str) -> tuple[Inputs, DataFrame]:
    """Check every input against its declared schema, then write a run-scoped snapshot.

    All twelve checks run before anything is written; any problem raises
    and writes nothing.  Rows are copied exactly as stored, the ledger by month.  Returns the
    inputs read back from the snapshot and one count row per table.
    """
    problems: list[str] = []
    for name in INPUT_SCHEMAS:
        problems += check_schema(name, spark.read.parquet(table_path(data_dir, name)).schema)
    if problems:
        raise SchemaError("; ".join(problems))
    frames = {}
    stats = []
    for name, schema in INPUT_SCHEMAS.items():
        src = spark.read.schema(schema).parquet(table_path(data_dir, name))
        path = _join(snapshot_dir, name)
        frames[name] = store_by_month(src, path).read(spark) if name == "ledger_postings" else _write(src, path)
        first = schema.fields[0].name
        stats.append(
            frames[name].agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.countDistinct(first).alias("distinct_first_values"),
            )
        )
    summary = stats[0]
    for s in stats[1:]:
        summary = summary.unionByName(s)
    return Inputs(**frames), summary


def backfill(spark: SparkSession, inputs: Inputs, opening: Opening, cfg: RunConfig, days: list[dt.date], root: str) -> list[RunResult]:
    """Settle business days in order; each starts from the state that the last published day left.

    That is ledger, stock, ranging and close queue. Day d settles the movements
    recorded after the last published day up to the end of d (before any is
    published, everything recorded up to d).  So the movements of a blocked day
    wait for the next one.  Transfer numbers continue from the last published day.
    """
    results = []
    state = inputs
    first_no = cfg.first_transfer_no
    previous: dt.date | None = None
    for day in days:
        recorded = F.to_date("tran_data_timestamp")
        feed = inputs.movements.filter(recorded <= F.lit(day))
        if previous is not None:
            feed = feed.filter(recorded > F.lit(previous))
        eom = (day.replace(day=1) - dt.timedelta(days=1))
        day_cfg = cfg.for_day(day, last_eom=eom, first_transfer_no=first_no)
        plan = SettlementPlan(replace(state, movements=feed), day_cfg, materialize=False, opening=opening)
        result = run_settlement(plan, root)
        results.append(result)
        if result.published:
            first_no += result.transfers
            previous = day
            state, opening = state_after(spark, root, day_cfg.run_id, state, opening)
    return results


# Reference SQL (DuckDB) for the snapshot counts: rows and distinct first-column values per input.

INPUT_SNAPSHOT_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count, COUNT(DISTINCT {schema.fields[0].name}) AS distinct_first_values FROM {name}"
    for name, schema in INPUT_SCHEMAS.items()
)
