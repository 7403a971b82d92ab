"""Scalar column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
FEE = T.DecimalType(28, 8)


def money(c: Column) -> Column:
    """Round half up to 4 places as decimal(18,4); casting rounds half up."""
    return c.cast(MONEY)


def weight(sign: Column) -> Column:
    """Commission weight of a rule sign: '+' is 1, '-' is -1, anything else 0."""
    return F.when(sign == "+", F.lit(1)).when(sign == "-", F.lit(-1)).otherwise(F.lit(0))


def sign_of(c: Column) -> Column:
    """-1, 0 or 1 as int (signum returns a double)."""
    return F.signum(c).cast("int")


def unit_cost(total: Column, units: Column) -> Column:
    """|total| / |units| rounded half up to 4 places; null when total is null.

    Both sides are narrowed to decimal(18,4) first so the quotient keeps
    enough scale before the final rounding.
    """
    return money(F.try_divide(F.abs(total.cast(MONEY)), F.abs(units.cast(MONEY))))


def post_date(tran_date: Column, last_eom, first_open) -> Column:
    """A posting's period date: its own date if after the month end, else the day after it."""
    return F.when(tran_date > F.lit(last_eom), tran_date).otherwise(F.lit(first_open))


def id_text(*parts) -> Column:
    """Deterministic identity text built from run and business keys."""
    return F.concat_ws("-", *[p if isinstance(p, Column) else F.lit(str(p)) for p in parts])
