"""Reading the raw inputs with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from commsettle.sources.monthly import MonthlyLedger
from commsettle.sources.schemas import INPUT_SCHEMAS, OPENING_SCHEMAS


_SCHEMAS = INPUT_SCHEMAS | OPENING_SCHEMAS


class SchemaError(ValueError):
    """An input table lacks a declared column or stores it as another type."""


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


#: Stored types that Spark reads as a wider declared one without loss.
_WIDENED = {T.LongType(): (T.ByteType(), T.ShortType(), T.IntegerType()), T.IntegerType(): (T.ByteType(), T.ShortType())}


def _readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    return stored == declared or stored in _WIDENED.get(declared, ())


def check_schema(name: str, found: T.StructType) -> list[str]:
    """Problems of a stored schema against the declared one (empty when fine)."""
    declared = _SCHEMAS[name]
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"{name}.{f.name}: missing")
        elif not _readable_as(stored[f.name], f.dataType):
            problems.append(f"{name}.{f.name}: stored as {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    return problems


def read_table(spark: SparkSession, base: str, name: str, check: bool = True) -> DataFrame:
    """One input table, read with its declared schema.

    With `check`, the stored schema (parquet footers only, no data scan) is
    compared with the declared one first and any difference raises.
    """
    path = table_path(base, name)
    if check:
        problems = check_schema(name, spark.read.parquet(path).schema)
        if problems:
            raise SchemaError("; ".join(problems))
    return spark.read.schema(_SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class Inputs:
    """The twelve raw inputs of one settlement run."""

    movements: DataFrame
    ledger_postings: DataFrame
    item_master: DataFrame
    tran_rules: DataFrame
    item_sources: DataFrame
    future_costs: DataFrame
    exchange_rates: DataFrame
    price_events: DataFrame
    pack_components: DataFrame
    item_fees: DataFrame
    item_attrs: DataFrame
    item_vat: DataFrame

    def items(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def read_inputs(spark: SparkSession, base: str, check: bool = True) -> Inputs:
    """All twelve inputs under `base` (one `<name>.parquet` each), their schemas checked."""
    return Inputs(**{name: read_table(spark, base, name, check) for name in INPUT_SCHEMAS})


@dataclass(frozen=True)
class Opening:
    """Stock, ranging and close queue as they are before a run.

    `ledger` says where the months of the ledger lie, if it is stored by month;
    a run then writes only the months that it changes.
    """

    item_stock: DataFrame
    item_locations: DataFrame
    close_queue: DataFrame
    ledger: MonthlyLedger | None = None


def read_opening(spark: SparkSession, base: str, check: bool = True) -> Opening:
    """The three tables under `base` that a run updates besides feed and ledger."""
    return Opening(**{name: read_table(spark, base, name, check) for name in OPENING_SCHEMAS})
