"""Streamed positions survive a stop and restart without loss or double counting."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from commsettle.config import RunConfig
from commsettle.jobs import commission_net_positions
from commsettle.sources.tables import read_inputs
from commsettle.streaming.positions import run_late_alerts, run_net_positions
from tests.compare import assert_same, rows_of_spark


def _split_feed(src: str, dst: str, parts: int) -> list[str]:
    """Write the feed as `parts` files, each a slice of the rows."""
    table = pq.read_table(os.path.join(src, "movements.parquet"))
    step = -(-table.num_rows // parts)
    names = []
    for k in range(parts):
        name = os.path.join(dst, f"movements-{k:03d}.parquet")
        pq.write_table(table.slice(k * step, step), name)
        names.append(name)
    return names


def test_restart_neither_loses_nor_double_counts(spark, sf0001, tmp_path):
    landing = tmp_path / "landing"
    staging = tmp_path / "staging"
    landing.mkdir()
    staging.mkdir()
    files = _split_feed(sf0001, str(staging), 4)
    inputs = read_inputs(spark, sf0001)
    work = str(tmp_path / "work")
    for f in files[:2]:
        os.link(f, landing / os.path.basename(f))
    run_net_positions(spark, str(landing), inputs.item_master, inputs.tran_rules, RunConfig(), work, files_per_batch=1)
    for f in files[2:]:
        os.link(f, landing / os.path.basename(f))
    run_net_positions(spark, str(landing), inputs.item_master, inputs.tran_rules, RunConfig(), work, files_per_batch=1)
    # a third start with nothing new must change nothing
    final = run_net_positions(spark, str(landing), inputs.item_master, inputs.tran_rules, RunConfig(), work, files_per_batch=1)
    expected = commission_net_positions(spark, sf0001)
    assert_same(rows_of_spark(final, expected.columns), rows_of_spark(expected), "streamed positions")


def test_late_alerts_once_per_txn(spark, sf0001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    files = _split_feed(sf0001, str(tmp_path), 3)
    for f in files:
        os.link(f, landing / os.path.basename(f))
    work = str(tmp_path / "work")
    run_late_alerts(spark, str(landing), RunConfig(), work, files_per_batch=1)
    alerts = run_late_alerts(spark, str(landing), RunConfig(), work, files_per_batch=1)
    assert alerts.count() == alerts.select("txn_id").distinct().count() > 0
