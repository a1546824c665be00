"""Parse and validate text cells: blanks, numbers and billing months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, replace, trim, when

MONTH_PATTERN = "[0-9]{4}-(?:0[1-9]|1[0-2])"

# A decimal number with an optional exponent. Possessive quantifiers prevent backtracking on long invalid input.
_NUMBER_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_blank(text: Column | str) -> Column:
    """Return true if ``text`` is null, empty or contains only spaces."""
    return coalesce(trim(text) == "", lit(True))


def finite_or_null(value: Column) -> Column:
    """Return ``value``, or null if it is infinite or NaN (which Spark orders above infinity)."""
    return when(F.abs(value) < float("inf"), value)


def to_number(text: Column, decimal_mark: Column | None = None) -> Column:
    """Parse a cell as a finite double. Invalid input yields null, never zero.

    If ``decimal_mark`` is not ``.``, a cell that contains ``.`` is invalid.
    """
    if decimal_mark is not None:
        has_valid_mark = (decimal_mark == ".") | ~text.contains(".")
        text = when(has_valid_mark, replace(text, decimal_mark, lit(".")))
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def is_month(text: Column) -> Column:
    """Return true if ``text`` is exactly ``yyyy-MM`` with a month from 01 to 12, and false otherwise."""
    return coalesce(text.rlike(rf"^{MONTH_PATTERN}\z"), lit(False))
