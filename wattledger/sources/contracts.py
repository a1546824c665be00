"""Data contracts for provider files. Adding a provider requires a new contract rather than new code."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from wattledger.errors import ConfigurationError, InputError
from wattledger.functions.labels import LAYOUT_PATTERNS

# The fields that define how a provider's values are interpreted, as shown in reports.
CONTRACT_FIELDS = (
    "zone_name",
    "interval_minutes",
    "unit",
    "convention",
    "register_kind",
    "sign_rule",
    "field_delimiter",
    "decimal_mark",
)

# The values that ingestion supports for each enumerated field.
ALLOWED_VALUES = {
    "unit": ("kwh", "kw"),
    "register_kind": ("interval", "cumulative"),
    "sign_rule": ("positive", "negative"),
    "convention": ("beginning", "ending"),
    "label_layout": tuple(LAYOUT_PATTERNS),
}


@dataclass(frozen=True, kw_only=True)
class FeedContract:
    """The CSV dialect and semantics of one provider's files.

    ``convention`` specifies whether a timestamp label marks the start or end of its interval, and is
    what ingestion uses. ``documented_convention`` is what the provider documents; a mismatch is
    reported as an override.

    ``register_kind`` specifies whether a value covers one ``interval`` or is the ``cumulative`` total
    at its timestamp. ``sign_rule`` specifies whether a site's consumption or a plant's generation
    is reported as a ``positive`` or a ``negative`` number.
    """

    provider: str
    file_glob: str
    zone_name: str
    interval_minutes: int
    unit: str
    convention: str
    documented_convention: str | None = None
    register_kind: str = "interval"
    sign_rule: str = "positive"
    field_delimiter: str = ","
    decimal_mark: str = "."
    label_layout: str
    meter_column: str | None = None
    label_column: str
    clock_column: str | None = None
    value_column: str

    def __post_init__(self) -> None:
        for name, choices in ALLOWED_VALUES.items():
            if getattr(self, name) not in choices:
                raise ConfigurationError(
                    f"{self.provider}: {name} must be one of {choices}"
                )
        if self.is_cumulative and self.unit != "kwh":
            raise ConfigurationError(
                f"{self.provider}: a cumulative register counts kwh"
            )

    @property
    def table(self) -> str:
        """The name of the table that holds the provider's lines."""
        return f"{self.provider}_feed"

    @property
    def columns(self) -> list[str]:
        """The names of the columns that a reading is parsed from."""
        names = (
            self.meter_column,
            self.label_column,
            self.clock_column,
            self.value_column,
        )
        return [name for name in names if name is not None]

    @property
    def file_columns(self) -> list[str]:
        """The columns required in every file's header."""
        return self.columns

    def adapt(self, lines: DataFrame) -> DataFrame:
        """Reshape lines with ``file_columns`` into one reading per row with ``columns``. A no-op by default."""
        return lines

    @property
    def is_cumulative(self) -> bool:
        """Whether energy is the delta between readings, which may be taken at any time."""
        return self.register_kind == "cumulative"

    @property
    def is_plant(self) -> bool:
        """Whether this is a plant feed, which has no meter column."""
        return self.meter_column is None

    @property
    def is_subdivided(self) -> bool:
        """Whether a half-hour consists of multiple interval readings."""
        return self.interval_minutes < 30 and not self.is_cumulative

    @property
    def seconds_to_end(self) -> int:
        """The offset in seconds from a timestamp label to the end of its interval."""
        return (
            self.interval_minutes * 60
            if self.convention == "beginning" and not self.is_cumulative
            else 0
        )

    def to_kwh(self, value: Column) -> Column:
        """Convert a provider's value to kWh, with consumption and generation both positive."""
        kwh = value * (self.interval_minutes / 60 if self.unit == "kw" else 1.0)
        return 0.0 - kwh if self.sign_rule == "negative" else kwh

    @property
    def overridden(self) -> bool:
        """Whether ``convention`` overrides the provider's documented convention."""
        return self.documented_convention not in (None, self.convention)


@dataclass(frozen=True, kw_only=True)
class AdaptedContract(FeedContract):
    """A contract for a provider whose lines must be reshaped into one reading per row.

    Attributes:
        header: The columns required in the provider's files.
        adapter: A ``DataFrame.transform`` function. It receives the header columns as strings, plus
            ``line_id``, ``file_name``, ``received_at`` and, for a plant, ``portfolio_id``. It returns
            one row per reading, with those metadata columns and the string columns that the rest of
            the contract describes. Rows from the same line may share a ``line_id``.
    """

    header: tuple[str, ...]
    adapter: Callable[[DataFrame], DataFrame]

    @property
    def file_columns(self) -> list[str]:
        return list(self.header)

    def adapt(self, lines: DataFrame) -> DataFrame:
        if missing := [name for name in self.header if name not in lines.columns]:
            raise InputError(
                f"{self.table} lacks the required column(s) {', '.join(missing)}"
            )
        adapted = lines.transform(self.adapter)
        required = [
            "line_id",
            "file_name",
            "received_at",
            *self.columns,
            *(["portfolio_id"] if self.is_plant else []),
        ]
        if missing := [name for name in required if name not in adapted.columns]:
            raise ConfigurationError(
                f"{self.provider}: its adapter does not return {', '.join(missing)}"
            )
        return adapted


ENERGY_CONTRACT = FeedContract(
    provider="energy",
    file_glob="energy_*.csv",
    zone_name="UTC",
    interval_minutes=30,
    unit="kwh",
    convention="ending",
    documented_convention="ending",
    label_layout="iso",
    meter_column="meter_serial",
    label_column="reading_timestamp_utc",
    value_column="consumption_kwh",
)

POWER_CONTRACT = FeedContract(
    provider="power",
    file_glob="power_*.csv",
    zone_name="Africa/Johannesburg",
    interval_minutes=15,
    unit="kw",
    convention="beginning",
    documented_convention="beginning",
    field_delimiter=";",
    label_layout="day_first",
    meter_column="serial",
    label_column="reading_date",
    clock_column="reading_time",
    value_column="kw",
)

GENERATION_CONTRACT = FeedContract(
    provider="generation",
    file_glob="*generation_*.csv",
    zone_name="Africa/Johannesburg",
    interval_minutes=30,
    unit="kwh",
    convention="beginning",
    documented_convention="ending",
    label_layout="year_first",
    label_column="timestamp_sast",
    value_column="generation_kwh",
)

# The feeds used for billing. If two supply the same meter-month, the one listed later takes precedence.
FEED_CONTRACTS = (ENERGY_CONTRACT, POWER_CONTRACT, GENERATION_CONTRACT)


def collect_contracts(contracts_df: DataFrame) -> list[FeedContract]:
    """Collect the contracts of feeds that a run reads individually, sorted by provider.

    See also ``ProviderContracts``.
    """
    return [
        FeedContract(**row.asDict())
        for row in sorted(contracts_df.collect(), key=lambda row: row.provider)
    ]


def contracts_to_array(contracts: Iterable[FeedContract], *field_names: str) -> Column:
    """Convert contracts to an array-of-structs column with the given fields (all by default)."""
    field_names = field_names or tuple(field.name for field in fields(FeedContract))
    rows = [
        {name: getattr(contract, name) for name in field_names}
        for contract in contracts
    ]
    schema = ", ".join(
        f"{name} {'int' if name == 'interval_minutes' else 'string'}"
        for name in field_names
    )
    return from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")


def contracts_to_df(
    spark: SparkSession, contracts: Iterable[FeedContract], *field_names: str
) -> DataFrame:
    """Return the output of ``contracts_to_array`` as a DataFrame with one row per contract."""
    return spark.range(1, numPartitions=1).select(
        inline(contracts_to_array(contracts, *field_names))
    )
