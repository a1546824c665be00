"""Configurable business rules for a settlement run."""

from __future__ import annotations

import zoneinfo
from dataclasses import dataclass
from functools import cache

from wattledger.errors import ConfigurationError

# Energy and share comparisons treat differences up to this size as floating-point noise.
TOLERANCE = 1e-9

# Sentinel time zone: the feed's timestamp labels are in the local time of wherever the meter is settled.
LOCAL_ZONE = "local"


@cache
def zone_names() -> frozenset[str]:
    """Return the IANA time zone names, excluding the ``Factory`` and ``localtime`` placeholders."""
    return frozenset(zoneinfo.available_timezones() - {"Factory", "localtime"})


@dataclass(frozen=True)
class ReadingPolicy:
    """Rules for aligning, deduplicating and gap-filling readings.

    Attributes:
        zone: The time zone that defines months, days, weekdays and tariff periods, unless a
            portfolio overrides it.
        interpolate_max: The longest gap, in half-hours, to fill by linear interpolation.
        estimate_max: The longest gap to fill from the meter's typical weekly profile.
        run_min: The minimum number of consecutive equal readings to flag a meter as stuck.
        last_arrival_wins: Whether a re-sent reading replaces the previously received one.
    """

    zone: str = "Africa/Johannesburg"
    interpolate_max: int = 2
    estimate_max: int = 12
    run_min: int = 6
    last_arrival_wins: bool = True

    def __post_init__(self) -> None:
        if self.zone not in zone_names():
            raise ConfigurationError(f"{self.zone!r} is not an IANA time zone")
        if min(self.interpolate_max, self.estimate_max) < 0:
            raise ConfigurationError("gap limits cannot be negative")
        if self.run_min < 2:
            raise ConfigurationError("a run needs at least two readings")


DEFAULT_POLICY = ReadingPolicy()
