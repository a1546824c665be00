"""Input tables and their schemas."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattledger.errors import InputError
from wattledger.session import run_concurrently, apply_runtime_defaults
from wattledger.sources import files

_ARRIVAL_COLUMNS = {
    "line_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp",
}
_UPLOAD_COLUMNS = {
    "upload_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp",
    "body": "string",
}


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def _double_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "double")


SCHEMAS: dict[str, dict[str, str]] = {
    "energy_feed": _ARRIVAL_COLUMNS
    | _string_columns("meter_serial", "reading_timestamp_utc", "consumption_kwh"),
    "power_feed": _ARRIVAL_COLUMNS
    | _string_columns("serial", "reading_date", "reading_time", "kw"),
    "generation_feed": {
        **_ARRIVAL_COLUMNS,
        "portfolio_id": "bigint",
        **_string_columns("timestamp_sast", "generation_kwh"),
    },
    "register_feed": _ARRIVAL_COLUMNS
    | _string_columns("meter_serial", "reading_timestamp_utc", "register_kwh"),
    "portfolios": {
        "portfolio_id": "bigint",
        "billing_month": "string",
        "tariff_id": "bigint",
        **_string_columns("generator_name", "generator_meter"),
        "capacity_mw": "double",
        "invoiced_at": "timestamp",
        **_double_columns("buy_zar_per_kwh", "sell_zar_per_kwh", "levy_zar_per_kwh"),
    },
    "sites": {
        "portfolio_id": "bigint",
        "site_ord": "bigint",
        **_string_columns("site", "meter_id", "provider"),
        **_double_columns("allocation_pct", "max_demand_kw"),
    },
    "tariff_periods": {"tariff_id": "bigint", **_string_columns("tou", "period_text")},
    "tariff_rates": {
        "tariff_id": "bigint",
        "tou_ord": "int",
        "tou": "string",
        **_double_columns("rate_zar_per_kwh", "grid_zar_per_kwh"),
    },
    "config_documents": {
        "document_id": "bigint",
        "submitted_at": "timestamp",
        "body": "string",
    },
    "provider_contracts": {
        **_string_columns("provider", "file_glob", "zone_name"),
        "interval_minutes": "int",
        **_string_columns(
            "unit", "convention", "documented_convention", "register_kind", "sign_rule"
        ),
        **_string_columns("field_delimiter", "decimal_mark", "label_layout"),
        **_string_columns(
            "meter_column", "label_column", "clock_column", "value_column"
        ),
    },
    "raw_uploads": _UPLOAD_COLUMNS,
    "onboarding_uploads": _UPLOAD_COLUMNS,
    "outage_log": {
        "entry_id": "bigint",
        "portfolio_id": "bigint",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        **_string_columns("cause", "remark"),
    },
}

# Columns a table may have in addition to its required schema.
OPTIONAL_COLUMNS = {"portfolios": _string_columns("zone_name")}

# Primary key columns of each configuration table.
CONFIGURATION_KEYS = {
    "portfolios": ["portfolio_id", "billing_month"],
    "sites": ["portfolio_id", "site_ord"],
    "tariff_periods": ["tariff_id", "tou"],
    "tariff_rates": ["tariff_id", "tou"],
}


def get_schema_ddl(name: str) -> str:
    """Return an input table's schema as a DDL string, including optional columns."""
    return ", ".join(
        f"{column} {dtype}"
        for column, dtype in (SCHEMAS[name] | OPTIONAL_COLUMNS.get(name, {})).items()
    )


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate that ``df`` has the required columns of table ``name`` and cast them to the schema's types.

    Columns outside the schema are dropped. NaN and infinite values become null, meaning unknown.
    """
    missing_columns = [column for column in SCHEMAS[name] if column not in df.columns]
    if missing_columns:
        raise InputError(
            f"{name} lacks the required column(s) {', '.join(missing_columns)}"
        )

    def build_cast_expr(column: str, dtype: str) -> str:
        expr = f"CAST({column} AS {dtype})"
        return (
            f"if(abs({expr}) < double('inf'), {expr}, NULL)"
            if dtype == "double"
            else expr
        )

    schema = SCHEMAS[name] | {
        col: dtype
        for col, dtype in OPTIONAL_COLUMNS.get(name, {}).items()
        if col in df.columns
    }
    return df.selectExpr(
        *[
            f"{build_cast_expr(column, dtype)} AS {column}"
            for column, dtype in schema.items()
        ]
    )


class InputTables:
    """Provides a job's input tables by name.

    DataFrames in ``frames`` take precedence. Any other table is loaded lazily from the file or
    directory ``<folder>/<name>.parquet``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = apply_runtime_defaults(spark)
        self._folder = folder
        self._given = dict(frames or {})
        self._frames = dict(self._given)

    def __contains__(self, name: str) -> bool:
        if name in self._frames:
            return True
        return self._folder is not None and files.exists(self.spark, self._path(name))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise InputError(
                f"the table {name} is absent from {self._folder or 'the inputs'}"
            )
        if name not in self._frames:
            self._frames[name] = conform_to_schema(
                self.spark.read.parquet(self._path(name)), name
            )
        return self._frames[name]

    def is_stored(self, name: str) -> bool:
        """Return whether the table is read from storage rather than supplied as a DataFrame."""
        return name not in self._given

    def with_frames(self, frames: Mapping[str, DataFrame]) -> InputTables:
        """Return a copy with ``frames`` added, overriding any tables with the same names."""
        return InputTables(self.spark, self._folder, self._given | dict(frames))

    def require(self, *names: str) -> None:
        """Open the named tables eagerly, raising if a table or required column is missing."""
        run_concurrently(
            self.spark, *[partial(self.__getitem__, name) for name in names]
        )

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"
