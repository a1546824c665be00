"""Builders for small input tables. All serials, names and readings in the tests are synthetic."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import asdict
from datetime import UTC, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wattledger.sources.contracts import FEED_CONTRACTS, FeedContract
from wattledger.sources.tables import OPTIONAL_COLUMNS, SCHEMAS, InputTables

LOCAL_ZONE = ZoneInfo("Africa/Johannesburg")
HALF_HOUR = timedelta(minutes=30)
QUARTER_HOUR = timedelta(minutes=15)

# Default billing month for tests. It starts on a Monday and has 1,440 half-hour intervals.
JUNE = "2026-06"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(local_time: str, zone: ZoneInfo = LOCAL_ZONE) -> datetime:
    """Parse a local time such as ``2026-06-05 10:30`` and convert it to UTC."""
    return datetime.fromisoformat(local_time).replace(tzinfo=zone).astimezone(UTC)


RECEIVED_AT = at("2026-07-01 06:00")


def half_hour_ends(month: str = JUNE, zone: ZoneInfo = LOCAL_ZONE) -> list[datetime]:
    """Return the end timestamp of every half-hour interval in a month."""
    first_day = datetime.fromisoformat(f"{month}-01")
    start, end = (
        at(str(day), zone)
        for day in (first_day, (first_day + timedelta(days=31)).replace(day=1))
    )
    return [
        start + HALF_HOUR * slot for slot in range(1, (end - start) // HALF_HOUR + 1)
    ]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    rows = [
        tuple(row.values()) for row in df.select(*columns or "*").toArrow().to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


class Inputs:
    """Builder that accumulates rows for all input tables."""

    def __init__(self, contracts: Iterable[FeedContract] = FEED_CONTRACTS) -> None:
        self.rows: dict[str, list[dict]] = {name: [] for name in SCHEMAS}
        self.rows["provider_contracts"] = [asdict(contract) for contract in contracts]

    def add(self, table: str, **cells) -> None:
        """Append a row; omitted columns are null."""
        assert set(cells) <= {*SCHEMAS[table], *OPTIONAL_COLUMNS.get(table, ())}
        self.rows[table].append(cells)

    def line(
        self,
        feed: str,
        received: datetime = RECEIVED_AT,
        file: str | None = None,
        **cells,
    ) -> None:
        """Append a feed line with the next ``line_id``."""
        table = f"{feed}_feed"
        file_name = file or f"{feed}_{received:%Y%m%d}.csv"
        self.add(
            table,
            line_id=len(self.rows[table]) + 1,
            file_name=file_name,
            received_at=received,
            **cells,
        )

    def energy(
        self, meter: str | None, end: datetime | str | None, kwh, **metadata
    ) -> None:
        """Add an energy reading for the half-hour ending at ``end``. A string is used as the raw timestamp."""
        raw_timestamp = (
            f"{end:%Y-%m-%dT%H:%M:%SZ}" if isinstance(end, datetime) else end
        )
        self.line(
            "energy",
            meter_serial=meter,
            reading_timestamp_utc=raw_timestamp,
            consumption_kwh=_cell(kwh),
            **metadata,
        )

    def power(self, meter: str | None, local_start: str, kw, **metadata) -> None:
        """A power line for the quarter-hour that begins at a local time such as ``5/6/2026 10:00``."""
        reading_date, _, reading_time = local_start.partition(" ")
        self.line(
            "power",
            serial=meter,
            reading_date=reading_date,
            reading_time=reading_time,
            kw=_cell(kw),
            **metadata,
        )

    def generation(
        self, portfolio_id: int, local_start: str | None, kwh, **metadata
    ) -> None:
        """Add a generation reading for the half-hour starting at ``local_start``."""
        self.line(
            "generation",
            portfolio_id=portfolio_id,
            timestamp_sast=local_start,
            generation_kwh=_cell(kwh),
            **metadata,
        )

    def load_month(
        self,
        meter: str,
        kwh: Callable[[int], float | None],
        month: str = JUNE,
        **metadata,
    ) -> None:
        """Add an energy reading for each half-hour of the month where ``kwh(slot)`` is not None."""
        for slot, end in enumerate(half_hour_ends(month)):
            if kwh(slot) is not None:
                self.energy(meter, end, kwh(slot), **metadata)

    def plant_month(
        self,
        portfolio_id: int,
        kwh: Callable[[int], float | None],
        month: str = JUNE,
        **metadata,
    ) -> None:
        """Add a generation reading for each half-hour of the month where ``kwh(slot)`` is not None."""
        for slot, end in enumerate(half_hour_ends(month)):
            if kwh(slot) is not None:
                local_start = (end - HALF_HOUR).astimezone(LOCAL_ZONE)
                self.generation(
                    portfolio_id, f"{local_start:%Y-%m-%d %H:%M}", kwh(slot), **metadata
                )

    def tariff(
        self, tariff_id: int = 1, **buckets: tuple[str | None, float | None]
    ) -> None:
        """Add a tariff from ``bucket=(period_text, rate)`` arguments. Defaults to three time-of-use buckets."""
        buckets = buckets or {
            "peak": ("Mon to Fri 07:00-10:00, 18:00-20:00", 2.5),
            "standard": ("Mon to Fri 06:00-07:00; 10:00-18:00; 20:00-22:00", 1.8),
            "offpeak": ("The rest", 1.1),
        }
        for ordinal, (tou, (period_text, rate)) in enumerate(buckets.items()):
            bucket_key = {"tariff_id": tariff_id, "tou": tou}
            self.add("tariff_periods", **bucket_key, period_text=period_text)
            self.add(
                "tariff_rates",
                **bucket_key,
                tou_ord=ordinal,
                rate_zar_per_kwh=rate,
                grid_zar_per_kwh=4,
            )

    def portfolio(
        self,
        portfolio_id: int,
        allocations: dict | None = None,
        month: str = JUNE,
        **overrides,
    ) -> None:
        """Add a portfolio with a 5 MW generator (meter ``G<id>``) on tariff 1, and one site per meter in ``allocations``."""
        defaults = {
            "tariff_id": 1,
            "generator_name": "Weir",
            "generator_meter": f"G{portfolio_id}",
            "capacity_mw": 5.0,
        }
        self.add(
            "portfolios",
            portfolio_id=portfolio_id,
            billing_month=month,
            **defaults | overrides,
        )
        for meter, allocation_pct in (allocations or {}).items():
            self.site(portfolio_id, meter, allocation_pct)

    def site(
        self,
        portfolio_id: int,
        meter: str | None,
        allocation_pct: float | None,
        **overrides,
    ) -> None:
        """Add a site to a portfolio."""
        defaults = {
            "site_ord": 3 * len(self.rows["sites"]),
            "site": f"Site {meter}",
            "provider": "energy",
        }
        self.add(
            "sites",
            portfolio_id=portfolio_id,
            meter_id=meter,
            allocation_pct=allocation_pct,
            **defaults | overrides,
        )

    def upload(
        self,
        file_name: str,
        body: str,
        received: datetime = RECEIVED_AT,
        inbox: str = "raw_uploads",
    ) -> None:
        """Append an uploaded file to the ``inbox`` table with the next ``upload_id``."""
        self.add(
            inbox,
            upload_id=len(self.rows[inbox]) + 1,
            file_name=file_name,
            received_at=received,
            body=body,
        )

    def arrow(self, name: str) -> pa.Table:
        """Return the named table in Arrow format, including only the optional columns set in at least one row."""
        optional_columns = OPTIONAL_COLUMNS.get(name, {}).items()
        used_columns = {
            column: dtype
            for column, dtype in optional_columns
            if any(column in row for row in self.rows[name])
        }
        schema = pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in (SCHEMAS[name] | used_columns).items()
            }
        )
        return pa.Table.from_pylist(self.rows[name], schema)

    def write(self, output_dir: Path) -> str:
        """Write every table as a Parquet file and return the directory path."""
        output_dir.mkdir(parents=True, exist_ok=True)
        for name in SCHEMAS:
            pq.write_table(self.arrow(name), output_dir / f"{name}.parquet")
        return str(output_dir)

    def tables(self, spark: SparkSession, output_dir: Path) -> InputTables:
        """Write the tables to ``output_dir`` and return them as job inputs."""
        return InputTables(spark, self.write(output_dir))


def _cell(value) -> str | None:
    return None if value is None else str(value)
