"""The ledger by calendar month, each month in a folder of its own.

A run takes rows out of some months only. It writes what stays of those to new
folders and goes on with the old folders of all others, so its cost follows the
postings it moves, not the age of the ledger. Nothing is overwritten: whoever
reads an earlier state still finds its files.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commsettle.sources.schemas import LEDGER_POSTINGS

MONTH = "posting_month"
_LAID_OUT = T.StructType([*LEDGER_POSTINGS.fields, T.StructField(MONTH, T.StringType())])
_FOLDERS = "month string, folder string, rows bigint"


def month() -> Column:
    """Calendar month of a posting; postings without a date have one of their own."""
    return F.coalesce(F.date_format("tran_date", "yyyy-MM"), F.lit("undated")).alias(MONTH)


@dataclass(frozen=True)
class MonthlyLedger:
    """Folder and number of rows of every month that has any."""

    months: dict[str, tuple[str, int]]

    @property
    def rows(self) -> int:
        return sum(rows for _, rows in self.months.values())

    def read(self, spark: SparkSession, months: Collection[str] | None = None) -> DataFrame:
        """The postings of the given months, or of all."""
        folders = [folder for name, (folder, _) in sorted(self.months.items()) if months is None or name in months]
        return spark.read.schema(LEDGER_POSTINGS).parquet(*folders) if folders else spark.createDataFrame([], LEDGER_POSTINGS)

    def with_months(self, changed: Collection[str], rows: DataFrame, folder: str) -> MonthlyLedger:
        """This ledger with `rows` as all there is of the `changed` months; only these are written."""
        if not changed:
            return self
        kept = {name: part for name, part in self.months.items() if name not in changed}
        return MonthlyLedger(kept | store_by_month(rows, folder).months)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write where the months lie, for `saved_ledger`."""
        spark.createDataFrame([(name, *part) for name, part in self.months.items()], _FOLDERS).coalesce(1).write.parquet(path)


def saved_ledger(spark: SparkSession, path: str) -> MonthlyLedger:
    return MonthlyLedger({r.month: (r.folder, r.rows) for r in spark.read.schema(_FOLDERS).parquet(path).collect()})


def stored_ledger(spark: SparkSession, folder: str) -> MonthlyLedger:
    """The ledger that `store_by_month` wrote to a folder."""
    counts = spark.read.schema(_LAID_OUT).parquet(folder).groupBy(MONTH).count().collect()
    return MonthlyLedger({r[MONTH]: (f"{folder.rstrip('/')}/{MONTH}={r[MONTH]}", r["count"]) for r in counts})


def store_by_month(postings: DataFrame, folder: str) -> MonthlyLedger:
    """Lay postings out by month under a new folder; a large month gets several files, a small one few."""
    laid_out = postings.select(*LEDGER_POSTINGS.fieldNames(), month()).hint("rebalance", F.col(MONTH))
    laid_out.write.partitionBy(MONTH).parquet(folder)
    return stored_ledger(postings.sparkSession, folder)
