"""Resolve the settlement time zone of each portfolio, meter and feed line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from wattledger.errors import ConfigurationError
from wattledger.functions.cells import is_blank
from wattledger.operators.keys import PORTFOLIO_MONTH_KEY, ZONE_COLUMN, zone_columns
from wattledger.operators.scaling import LookupTable
from wattledger.policy import zone_names
from wattledger.session import locked_cached_property, written
from wattledger.sources.contracts import FeedContract


def with_zone(portfolios: DataFrame, default: str) -> DataFrame:
    """Return ``portfolios`` with ``zone_name`` set to ``default`` wherever it is blank or missing."""
    configured_zone = (
        when(~is_blank(ZONE_COLUMN), col(ZONE_COLUMN))
        if zone_columns(portfolios)
        else lit(None)
    )
    return portfolios.withColumn(ZONE_COLUMN, coalesce(configured_zone, lit(default)))


def get_non_default_zones(portfolios: DataFrame, default: str) -> list[str]:
    """Return the time zones in ``portfolios`` other than ``default``, raising if one is not an IANA zone."""
    if not zone_columns(portfolios):
        return []
    non_default = with_zone(portfolios, default).filter(col(ZONE_COLUMN) != default)
    # Limit the rows collected: more names than there are known zones must include an invalid one.
    zone_rows = (
        non_default.groupBy(ZONE_COLUMN)
        .agg(F.min(struct(*PORTFOLIO_MONTH_KEY)))
        .take(len(zone_names()) + 1)
    )
    for zone, (portfolio_id, month) in sorted(zone_rows):
        if zone not in zone_names():
            raise ConfigurationError(
                f"portfolio {portfolio_id} in {month}: {zone!r} is not an IANA time zone"
            )
    return sorted(zone for zone, _ in zone_rows)


class LineZoneResolver:
    """Assigns time zones to feed lines.

    This must run before a local label is converted to a timestamp or any label is assigned a month.

    A line is assigned every zone in which a portfolio-month configures its meter, falling back to
    ``default``. A plant line has no meter yet, so it gets the zones of its portfolio and of every
    portfolio that configures that portfolio's plant meters. The lookup tables only hold meters and
    portfolios with a non-default zone.
    """

    def __init__(self, portfolios: DataFrame, claims: DataFrame, default: str) -> None:
        self._portfolios = portfolios
        self._default = default
        self._meter_zones = written(claims.select("meter_id", ZONE_COLUMN).distinct())

    def assign(self, feed: DataFrame, contract: FeedContract) -> DataFrame:
        """Explode ``feed`` into one row per line and zone, adding ``zone_name`` and a 0-based ``zone_no``."""
        join_key = col(
            "portfolio_id" if contract.is_plant else f"`{contract.meter_column}`"
        )
        lookup = self._of_plants if contract.is_plant else self._of_meters
        zones = coalesce("sender_zones", array(lit(self._default)))
        lines = lookup.join(feed.withColumn("sender_key", join_key), "left")
        return lines.select("*", posexplode(zones).alias("zone_no", ZONE_COLUMN)).drop(
            "sender_key", "sender_zones"
        )

    @locked_cached_property
    def _of_meters(self) -> LookupTable:
        return self._lookup(self._meter_zones, "meter_id")

    @locked_cached_property
    def _of_plants(self) -> LookupTable:
        plants = self._portfolios.selectExpr(
            "portfolio_id", "generator_meter AS meter_id"
        ).distinct()
        plant_zones = plants.join(self._meter_zones, "meter_id").select(
            "portfolio_id", ZONE_COLUMN
        )
        return self._lookup(
            plant_zones.union(self._portfolios.select("portfolio_id", ZONE_COLUMN)),
            "portfolio_id",
        )

    def _lookup(self, zone_mapping: DataFrame, key_column: str) -> LookupTable:
        zones = sort_array(collect_set(ZONE_COLUMN)).alias("sender_zones")
        grouped = zone_mapping.groupBy(col(key_column).alias("sender_key")).agg(zones)
        return LookupTable(
            written(grouped.filter(col("sender_zones") != array(lit(self._default)))),
            ["sender_key"],
        )
