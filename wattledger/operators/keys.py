"""Key columns shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, shiftleft, xxhash64

# Identifies one meter in one billing month.
SERIES_KEY = ("billing_month", "meter_id")

# Identifies one interval of one meter, as reported by one feed.
READING_KEY = ("feed", "meter_id", "interval_end")

# Sort key for the arrival order of lines; higher values arrived later.
ARRIVAL_ORDER = ("received_at", "line_id")

PORTFOLIO_MONTH_KEY = ("portfolio_id", "billing_month")
SITE_MONTH_KEY = (*PORTFOLIO_MONTH_KEY, "meter_id")

# Added to the line, reading and series keys when portfolios span multiple time zones.
ZONE_COLUMN = "zone_name"


# Number of bits needed to store an offset in seconds within a month.
_POSITION_BITS = 22


def series_order(key: Sequence[str], position: Column) -> Column:
    """Build a numeric sort key that clusters rows by ``key``, then ``position``, for use as the first grouping column.

    The aggregation's sort then rarely compares the other columns, and rows that are already clustered are nearly sorted.
    """
    hash_prefix = shiftleft(xxhash64(*key), _POSITION_BITS)
    return hash_prefix.bitwiseOR(pmod(position, lit(2**_POSITION_BITS))).alias(
        "series_order"
    )


def zone_columns(df: DataFrame) -> list[str]:
    """Return ``[ZONE_COLUMN]`` if ``df`` has that column, otherwise ``[]``, to extend a key or column list."""
    return [ZONE_COLUMN] if ZONE_COLUMN in df.columns else []
