"""Sums of energy and the one rounding of money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, rint, when

from wattledger.policy import TOLERANCE


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate: the sum of the known values, which is 0 rather than null if none is known."""
    return coalesce(F.sum(value), lit(0.0))


def sums_or_zero(*names: str) -> list[Column]:
    """Aggregates: ``sum_known`` of each column, under its own name."""
    return [sum_or_zero(name).alias(name) for name in names]


def least_or_null(left: Column, right: Column) -> Column:
    """The smaller value, and null if either is null.

    ``least`` skips nulls, and so would bill a full entitlement where consumption is unknown.
    """
    return when(left <= right, left).when(right < left, right)


def snap_to_zero(value: Column) -> Column:
    """``value``, or exactly 0 where it is within the tolerance of 0."""
    return when(F.abs(value) <= TOLERANCE, 0.0).otherwise(value)


def to_invoice(amount: Column) -> Column:
    """Round an amount half-to-even to cents.

    It is rounded to six decimals first, so that the order of a distributed sum cannot tip a tie.
    An amount too large for a decimal has no fraction left to round.
    """
    return coalesce(bround(amount.try_cast("decimal(38, 6)"), 2).cast("double"), amount)


def to_cents(invoice: Column) -> Column:
    """An already rounded amount in whole cents, in which sums and differences are exact."""
    return rint(invoice * 100).try_cast("long")
