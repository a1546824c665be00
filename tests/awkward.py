"""A small fleet dataset covering as many edge cases as possible. All malformed text is synthetic."""

from __future__ import annotations

import json
import random
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from tests.builders import (
    HALF_HOUR,
    LOCAL_ZONE,
    QUARTER_HOUR,
    Inputs,
    at,
    half_hour_ends,
)
from wattledger.sources.contracts import ENERGY_CONTRACT, FEED_CONTRACTS, POWER_CONTRACT

# Daylight saving time starts in Denver during the second month.
MONTHS = ("2026-02", "2026-03")

BERLIN_CONTRACT = replace(
    POWER_CONTRACT,
    provider="berlin",
    file_glob="b[1]?_*.txt",
    zone_name="Europe/Berlin",
    decimal_mark=",",
)
PIPE_DELIMITED_CONTRACT = replace(
    ENERGY_CONTRACT,
    provider="piped",
    file_glob="*.psv",
    field_delimiter="|",
    label_column="period.end",
)

_EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "NaN",
    "Infinity",
    "1e999",
    "12,5",
    "0x10",
    "5d",
    "5\t",
    "١٢",
    "+.5",
    "7.",
    " 1E1 ",
    "-0",
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "10:30",
    "2026-02-30T10:00:00Z",
    "2026-02-10T24:00:00Z",
    "2026-02-10 10:00:00",
]
_EDGE_CASE_TIMESTAMPS += [
    "2026-02-10T10:00:01Z",
    "2026-02-10T15:45:00+05:45",
    "2026-02-10T05:00:00-05:00",
    "2026-02-10T10:00:00",
]
_EDGE_CASE_TIMESTAMPS += [
    "0001-01-01T00:00:00Z",
    "9999-12-31T23:30:00Z",
    "2026-01-31T22:00:00Z",
    "2026-03-31T22:30:00Z",
]


class _FleetBuilder(Inputs):
    def __init__(self) -> None:
        super().__init__([*FEED_CONTRACTS, BERLIN_CONTRACT, PIPE_DELIMITED_CONTRACT])
        self.random = random.Random(7)

    def values(
        self, count: int, baseline: float, gaps: tuple[int, ...]
    ) -> list[float | None]:
        """Generate noisy values with spikes, constant runs around the length threshold, and gaps of the given lengths."""
        values = [
            round(baseline * self.random.uniform(0.8, 1.2), 2) for _ in range(count)
        ]
        anomalies = [[0.0] * n for n in (5, 6, 30)] + [
            [baseline] * n for n in (5, 6, 14)
        ]
        anomalies += [[baseline * 5] * n for n in (1, 2)]
        for anomaly in anomalies + [[None] * n for n in gaps]:
            start = self.random.choice(
                [0, count - len(anomaly), *self.random.sample(range(count - 30), 12)]
            )
            values[start : start + len(anomaly)] = anomaly
        return values

    def deliver(self, add_reading, end: datetime, value: float | None) -> None:
        """Add a reading received the next morning, with occasional duplicate, corrected or malformed redeliveries."""
        if value is None:
            return
        received = end.replace(hour=3, minute=0) + timedelta(days=1)
        add_reading(value, received=received)
        for _ in range(self.random.choices([0, 1, 4], [97, 2, 1])[0]):
            resent_value = self.random.choice(
                [
                    value,
                    f"{value:.4f}",
                    value + 3,
                    value * 1.5,
                    self.random.choice(_EDGE_CASE_VALUES),
                ]
            )
            add_reading(
                resent_value,
                received=received
                + timedelta(days=self.random.choice([0, -1, 2, 25, 60])),
            )

    def energy_meter(self, meter: str, month: str, baseline: float) -> None:
        ends = half_hour_ends(month)
        for end, value in zip(
            ends, self.values(len(ends), baseline, (1, 2, 3, 12, 13)), strict=True
        ):
            self.deliver(partial(self.energy, meter, end), end, value)

    def power_meter(self, meter: str, month: str, days: int = 31) -> None:
        ends = [
            end - offset
            for end in half_hour_ends(month)[: days * 48]
            for offset in (QUARTER_HOUR, timedelta())
        ]
        for end, value in zip(
            ends, self.values(len(ends), 200, (1, 2, 5, 30)), strict=True
        ):
            local_start = (
                f"{(end - QUARTER_HOUR).astimezone(LOCAL_ZONE):%d/%m/%Y %H:%M}"
            )
            self.deliver(partial(self.power, meter, local_start), end, value)

    def plant(
        self,
        portfolio_id: int,
        month: str,
        baseline: float,
        gaps: tuple[int, ...] = (1, 2, 3),
    ) -> None:
        ends = half_hour_ends(month)
        for end, value in zip(
            ends, self.values(len(ends), baseline, gaps), strict=True
        ):
            local_start = f"{(end - HALF_HOUR).astimezone(LOCAL_ZONE):%Y-%m-%d %H:%M}"
            self.deliver(
                partial(self.generation, portfolio_id, local_start), end, value
            )


def _add_config_rows(fleet: _FleetBuilder) -> None:
    february, march = MONTHS
    fleet.tariff(1)
    fleet.tariff(
        2, never=("3:05-3:25", 9.0), Day=("6:15 - 18:00", -0.25), day=(None, 0.0)
    )
    fleet.add(
        "tariff_periods", tariff_id=2, tou="note", period_text="Desk open 08:00-16:00"
    )
    fleet.tariff(
        3,
        a=("07:00-10:00, 09:00-11:00, 22:00-24:00, 23:00-01:00", 1.0),
        b=("07:00–08:00", float("nan")),
    )
    fleet.add("tariff_periods", tariff_id=4, tou="note")
    fleet.add("tariff_rates", tariff_id=4, tou_ord=1, tou="note")

    prices = {"buy_zar_per_kwh": 0.6, "sell_zar_per_kwh": 1.0, "levy_zar_per_kwh": 0.05}
    for month, invoiced_at in zip(
        MONTHS, (at("2026-03-03 05:00"), at("2026-04-04 12:00")), strict=True
    ):
        fleet.portfolio(
            1, month=month, capacity_mw=1.0, invoiced_at=invoiced_at, **prices
        )
        # Portfolio -2 reports readings for the same generator meter as portfolio 1, and shares a site with it.
        fleet.portfolio(
            -2,
            month=month,
            generator_meter="G1",
            tariff_id=2,
            invoiced_at=invoiced_at + timedelta(days=20),
        )
        fleet.portfolio(
            3,
            month=month,
            invoiced_at=invoiced_at - timedelta(days=9),
            sell_zar_per_kwh=float("inf"),
        )
    fleet.site(1, "E1", 40, site=' A|B, "C" \\ Süd ', max_demand_kw=230.0)
    fleet.site(1, 'e1, "é" ', 35, site="Two\nlines", max_demand_kw=float("nan"))
    fleet.site(1, "P1", 25, site="null")
    fleet.site(1, "VOID", 0, site_ord=-5)
    fleet.site(-2, "E1", 50)
    fleet.site(-2, "G1", 10)
    fleet.site(3, "P1", 100)
    fleet.portfolio(10, {"E1": 90, "P1": 90}, february, generator_meter="E1")
    fleet.portfolio(11, {"E1": 20, "SILENT": 20}, march, generator_meter="G1")
    fleet.portfolio(
        12,
        {"E1": 101, " ": None, "P1": float("nan")},
        february,
        capacity_mw=0.0,
        tariff_id=3,
    )
    fleet.site(12, "E1", 1, provider="")
    fleet.portfolio(
        13,
        month=march,
        generator_meter=" ",
        generator_name=None,
        capacity_mw=None,
        tariff_id=None,
    )
    for malformed_month in ("2026-13", "", "2026-02\n", "../x"):
        fleet.portfolio(1, month=malformed_month, invoiced_at=at("2026-03-03 05:00"))
    fleet.site(99, "STRANGER", 100)


def _add_feed_lines(fleet: _FleetBuilder) -> None:
    february, march = MONTHS
    for month, baseline in zip(MONTHS, (60, 150), strict=True):
        fleet.energy_meter("E1", month, 100)
        fleet.energy_meter('e1, "é" ', month, baseline)
        fleet.energy_meter("P1", month, 70)
        fleet.energy("VOID", half_hour_ends(month)[99], "n/a")
        fleet.plant(1, month, 300)
    fleet.power_meter("P1", february)
    fleet.power_meter("STRANGER", march, days=2)
    fleet.plant(-2, february, 280)
    fleet.plant(3, february, 0)
    fleet.plant(3, march, 90, gaps=(20,))

    for raw_timestamp in _EDGE_CASE_TIMESTAMPS:
        fleet.energy("E1", raw_timestamp, 95)
        fleet.line(
            "register",
            meter_serial="R",
            reading_timestamp_utc=raw_timestamp,
            register_kwh="5",
        )
    for serial in (None, "", "  ", "\t"):
        fleet.energy(serial, at("2026-02-10 12:00"), 1)
        fleet.power(serial, "10/2/2026 1:00", 1)
    for raw_timestamp in (
        "3/2/2026 9:00",
        "03/02/2026 09:07",
        "31/02/2026 10:00",
        "03/02/26 09:00",
        "1/1/1943 0:00",
        "",
    ):
        fleet.power("P1", raw_timestamp, 180)
    for raw_timestamp in (
        None,
        "TOTAL",
        "2026-2-3 9:00",
        "2026-02-03 09:10",
        "2026-02-03 09:00:00",
        "1942-09-20 02:30",
    ):
        fleet.generation(1, raw_timestamp, 310)
    for portfolio_id in (12, 13, 404):
        fleet.generation(portfolio_id, "2026-02-03 09:00", -4)
        fleet.generation(portfolio_id, "2026-03-03 09:00", 4)
    register_values = [
        999_990,
        999_995,
        "x",
        4,
        4,
        900_000,
        100_000,
        0,
        900_000,
        99_999,
    ]
    for end, value in zip(half_hour_ends(march), register_values, strict=False):
        fleet.line(
            "register",
            meter_serial="R",
            reading_timestamp_utc=f"{end:%FT%TZ}",
            register_kwh=str(value),
        )


def _add_outage_log(fleet: _FleetBuilder) -> None:
    intervals = [
        (None, at("2026-02-05")),
        (at("2026-02-09"), at("2026-02-02")),
        (at("1900-01-01"), at("2026-02-20")),
    ]
    intervals += 2 * [(at("2026-02-15 00:00:00.5"), at("9000-01-01"))]
    for entry_id, (start, end) in enumerate(3 * intervals):
        cause = fleet.random.choice(["plant", "telemetry", "Plant", None])
        portfolio_id = (1, -2, 3)[entry_id // len(intervals)]
        fleet.add(
            "outage_log",
            entry_id=entry_id,
            portfolio_id=portfolio_id,
            started_at=start,
            ended_at=end,
            cause=cause,
        )


def _add_uploads(fleet: _FleetBuilder) -> None:
    header = "meter_serial,reading_timestamp_utc,consumption_kwh"
    lines = [
        '"a,""b""",2026-02-01T00:30:00Z," 5 "',
        "m,2026-02-01T00:30:00Z,1,140.5",
        'm,"2026-02-01T01:00:00Z,2',
    ]
    lines += ["m", " ", ",2026-02-01T01:00:00Z,3", '"",,""']
    lines += ["m,0001-01-01T00:30:00Z,-1", "m,2026-02-01T03:00:00+02:00,1\r2"]
    berlin_lines = [
        "z;29/3/2026;1:45;4,0",
        "z;29/3/2026;2:15;4,0",
        "z;25/10/2026;2:15;4",
        "z;25/10/2026;3:00;4.5",
    ]
    bodies = {
        "energy_a.csv": "\ufeff\r\n" + "\r\n\n".join([header, *lines]),
        "energy_b.csv": f'extra,"consumption_kwh",{header}\nx,7,m,2026-02-01T01:00:00Z,8\nx,9,m,2026-02-01T01:00:00Z\n',
        "energy_.csv": "",
        "energy_mark.csv": "\ufeff",
        "energy_header.csv": header,
        "energy_case.csv": header.upper() + "\r",
        "Energy_c.csv": f"{header}\n",
        "power_generation_x.csv": 'a;"b,c,d";e\tf\n1;2\n1;2;3;4\n"1;2;3',
        "generation_1.csv": "timestamp_sast,generation_kwh\n2026-2-1 0:00,1\n2026-02-01 00:00,",
        "b[1]?_x.txt": "\n".join(
            ["serial;reading_date;reading_time;kw", *berlin_lines]
        ),
        "b1x_x.txt": "one column\nonly, really",
        "x.psv": 'meter_serial|period.end|consumption_kwh\n"p|q"|2026-02-01T00:30:00|1e3',
    }
    for day, (file_name, body) in enumerate(bodies.items(), start=1):
        fleet.upload(file_name, body, at(f"2026-02-{day:02}"))
    fleet.upload("energy_a_again.csv", bodies["energy_a.csv"], at("2026-03-01"))


def valid_config_document(**overrides) -> dict:
    """Return a valid config document for June 2026, with ``overrides`` replacing top-level sections."""
    return {
        "billing_month": "2026-06",
        "timezone": "Africa/Johannesburg (two hours ahead)",
        "generator": {"name": "Weir", "meter": "G1", "capacity_mw": 5},
        "sites": [
            {
                "site": "Mill Süd",
                "meter": "E1",
                "provider": "energy",
                "allocation_pct": 60,
            },
            {
                "site": "Dairy",
                "meter": "P1",
                "provider": "power",
                "allocation_pct": " 40.0",
            },
        ],
        "tou_periods_sast": {
            "peak": "07:00-10:00",
            "note": "Desk 08:00-16:00",
            "anytime": None,
        },
        "wheeling_rates_zar_per_kwh": {"peak": 2.5, "anytime": "1"},
    } | overrides


def _add_config_documents(fleet: _FleetBuilder) -> None:
    site = valid_config_document()["sites"][0]
    overrides = [
        {"memo": [1]},
        {"billing_month": "2026-10", "timezone": " Australia/Lord_Howe"},
        {"billing_month": "2026-12", "timezone": "Asia/Kathmandu\tsomewhere"},
        *({"billing_month": month} for month in (None, 202606, "2026-6", "2026-06\n")),
        *({"timezone": zone} for zone in ("", "africa/johannesburg", "UTC+2", ["UTC"])),
        *(
            {"generator": generator}
            for generator in ("G1", {"name": "W", "meter": None, "capacity_mw": 1})
        ),
        *(
            {"generator": {"name": "W", "meter": "G", "capacity_mw": mw}}
            for mw in (0, "five", True, "NaN")
        ),
        *({"sites": sites} for sites in ([], "none", site, [site, site], [site, None])),
        {"sites": [site | {"allocation_pct": 101}]},
        *(
            {"tou_periods_sast": periods}
            for periods in ({}, [], {"peak": "7:00-9:00 8:00-10:00", "anytime": ""})
        ),
        *(
            {"wheeling_rates_zar_per_kwh": rates}
            for rates in (None, {"Peak": 1, "anytime": 1})
        ),
        {"wheeling_rates_zar_per_kwh": {"peak": None, "anytime": 1}},
        {"wheeling_rates_zar_per_kwh": {"peak": 1, "anytime": 1, "note": 1}},
    ]
    valid_json = json.dumps(valid_config_document())
    bodies = [
        None,
        "",
        "null",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + valid_json,
        valid_json + "]",
        valid_json.replace('"', "'"),
    ]
    bodies += [
        json.dumps(valid_config_document(), ensure_ascii=False),
        *(json.dumps(valid_config_document(**override)) for override in overrides),
    ]
    for document_id, body in enumerate(bodies):
        fleet.add(
            "config_documents",
            document_id=document_id,
            submitted_at=at("2026-01-01"),
            body=body,
        )


def build_edge_case_fleet() -> Inputs:
    """Build all input tables, with their rows shuffled."""
    fleet = _FleetBuilder()
    for step in (
        _add_config_rows,
        _add_feed_lines,
        _add_outage_log,
        _add_uploads,
        _add_config_documents,
    ):
        step(fleet)
    for rows in fleet.rows.values():
        fleet.random.shuffle(rows)
    return fleet
