"""Settling a feed day by day, each day with the movements that earlier days held back.

The feed is read once and laid out by business day. A day then reads its own rows
and the held ones only, so the cost of a day does not grow with the feed's past.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commsettle.config import RunConfig
from commsettle.functions.columns import money
from commsettle.operators import costing, holding, netting
from commsettle.plans.run import _join, _write
from commsettle.plans.settlement import SettlementPlan
from commsettle.sources.schemas import INPUT_SCHEMAS
from commsettle.sources.tables import Inputs


def settle_daily(inputs: Inputs, cfg: RunConfig, days: list[dt.date], root: str) -> DataFrame:
    """Outcome of every position on every day it has movements, new or held; `days` ascend.

    A movement belongs to the first day at or after its recording, a later one or
    one without a time to the last day. All movements of a held position pass to the
    next day; those of settled and cancelled positions never return.

    Under `root`, each day gets the folders `outcomes` and `held_movements`, and
    `settled` has the settled positions of all days with their value.
    """
    plan = SettlementPlan(inputs, cfg, materialize=False)
    columns = [f.name for f in INPUT_SCHEMAS["movements"].fields]
    recorded = F.to_date("tran_data_timestamp")
    run_day = F.coalesce(*[F.when(recorded <= F.lit(day), F.lit(day)) for day in days], F.lit(days[-1]))
    staged = holding.staged_movements(plan.transactions, inputs.tran_rules, cfg).select(*columns, run_day.alias("run_day"))
    spark = staged.sparkSession
    staged.write.partitionBy("run_day").parquet(_join(root, "staged"))
    feed = spark.read.schema(staged.schema).parquet(_join(root, "staged"))

    outcomes, held = [], None
    for day in days:
        movements = feed.filter(F.col("run_day") == F.lit(day)).select(*columns, F.lit(False).alias("carried"))
        if held is not None:
            movements = movements.unionByName(held.withColumn("carried", F.lit(True)))
        signed = netting.signed_movements(netting.rule_matches(movements, inputs.tran_rules, cfg))
        folder = _join(root, f"day-{day}")
        positions = _write(holding.carried_positions(signed), _join(folder, "positions"))
        found = _write(holding.carried_outcomes(positions, inputs.item_sources), _join(folder, "outcomes"))
        waiting = found.filter("outcome = 'held'").select(*netting.POSITION)
        held = _write(movements.join(waiting, netting.POSITION, "left_semi").select(*columns), _join(folder, "held_movements"))
        outcomes.append(found.select(F.lit(day).alias("business_date"), "*"))

    valued = _valued(reduce(DataFrame.unionByName, outcomes), plan)
    valued = _write(valued, _join(root, "valued"))
    valued.filter("outcome = 'settled'").drop("outcome").write.partitionBy("business_date").parquet(_join(root, "settled"))
    return valued


def _valued(outcomes: DataFrame, plan: SettlementPlan) -> DataFrame:
    """The outcomes with their net units at the landed cost of their day; 0 without a cost, null if cancelled out."""
    i = plan.inputs
    dates = outcomes.select("item", F.col("business_date").alias("as_of")).distinct()
    costs = costing.dated_unit_cost(dates, i.future_costs, i.item_vat, i.item_sources, plan.fx, plan.fee_buckets, plan.cfg)
    costs = costs.select("item", F.col("as_of").alias("business_date"), "unit_cost", F.lit(True).alias("cost_found"))
    value = F.when(F.col("cost_found"), F.col("unit_cost") * F.col("net_units")).otherwise(F.lit(0))
    return outcomes.join(costs, ["item", "business_date"], "left").select(
        "business_date", *netting.POSITION, "carried_units", "net_units", money(F.when(F.col("outcome") != "cleared", value)).alias("total_cost"), "outcome"
    )
