"""Test confirmed contracts for the sample tables against a brute-force search over all other parsing options."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone, tzinfo
from itertools import product
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
from pyspark.sql import Row

from wattledger.plans.uploads import infer_feed_contracts
from wattledger.policy import zone_names

EXISTING_READINGS_SQL = """-- uses: ingest_energy_feed
SELECT meter_id, epoch(interval_end), kwh FROM ingest_energy_feed WHERE kwh IS NOT NULL
"""
FORMATS = {
    "iso": ("%Y-%m-%dT%H:%M:%S%z", "%Y-%m-%dT%H:%M:%S"),
    "year_first": ("%Y-%m-%d %H:%M",),
    "day_first": ("%d/%m/%Y %H:%M",),
}
ZONES = [
    *map(ZoneInfo, sorted(zone_names())),
    *[timezone(timedelta(minutes=offset)) for offset in range(-720, 841, 15)],
]


def parse_label(cells: dict[str, str], contract: Row) -> datetime | None:
    text = " ".join(
        cells.get(name, "")
        for name in (contract.label_column, contract.clock_column)
        if name
    )
    for fmt in FORMATS[contract.label_layout]:
        try:
            return datetime.strptime(text, fmt)
        except ValueError:
            continue
    return None


def parse_number(cell: str, decimal_sep: str) -> float | None:
    match = re.fullmatch(
        r" *[+-]?([0-9]+M?[0-9]*|M[0-9]+)([eE][+-]?[0-9]+)? *".replace(
            "M", re.escape(decimal_sep)
        ),
        cell,
    )
    return (
        float(cell.replace(decimal_sep, "."))
        if match and abs(float(cell.replace(decimal_sep, "."))) < float("inf")
        else None
    )


def parse_lines(
    bodies: list[str], contract: Row
) -> list[tuple[str, datetime, dict[str, str]]]:
    """Return the meter, label and cells of each valid line in files with the contract's header, in arrival order."""
    parsed = []
    for text in (body.removeprefix("\ufeff") for body in dict.fromkeys(bodies)):
        if text.strip("\r\n").splitlines()[:1] == [contract.header]:
            header, *rows = filter(
                None,
                csv.reader(
                    io.StringIO(text, newline=""), delimiter=contract.field_delimiter
                ),
            )
            records = [
                dict(zip(header, row, strict=False))
                for row in rows
                if len(row) <= len(header)
            ]
            parsed += [
                (cells.get(contract.meter_column), parse_label(cells, contract), cells)
                for cells in records
            ]
    return [line for line in parsed if line[0] and line[1]]


def to_epoch_seconds(label: datetime, zone: tzinfo) -> int | None:
    candidates = {
        label.replace(tzinfo=label.tzinfo or zone, fold=fold).timestamp()
        for fold in (0, 1)
    }
    return int(candidates.pop()) if len(candidates) == 1 else None


def count_matches(
    readings: dict[tuple[str, int], float | None], step: int, existing: dict
) -> set[tuple[int, int]]:
    """Return (matched, compared) half-hour counts, treating the values first as kWh and then as kW.

    ``readings`` is keyed by meter and interval end.
    """
    energy = defaultdict(float)
    covered_seconds = defaultdict(int)
    for (meter, end), value in readings.items():
        for start in (
            range((end - step) // 1800 * 1800, end, 1800) if value is not None else ()
        ):
            overlap = min(end, start + 1800) - max(end - step, start)
            energy[meter, start + 1800] += value * (overlap / step)
            covered_seconds[meter, start + 1800] += overlap
    pairs = [
        (kwh, existing[key])
        for key, kwh in energy.items()
        if covered_seconds[key] >= 1800 and key in existing
    ]
    matches = [
        sum(abs(new * factor - old) <= abs(old) / 100 for new, old in pairs)
        for factor in (1, step / 3600)
    ]
    return {(count, len(pairs)) for count in matches}


def test_no_other_column_unit_convention_or_zone_has_more_matches(
    spark, data_dir, expected
):
    uploads = pq.read_table(f"{data_dir}/onboarding_uploads.parquet")
    bodies = uploads.sort_by(
        [("received_at", "ascending"), ("upload_id", "ascending")]
    )["body"].to_pylist()
    existing = {
        (meter, end): kwh
        for meter, end, kwh in zip(
            *expected.query(EXISTING_READINGS_SQL).to_pydict().values(), strict=True
        )
    }

    confirmed = (
        infer_feed_contracts(spark, data_dir).filter("status = 'confirmed'").collect()
    )
    assert len(confirmed) >= 3
    for contract in confirmed:
        lines, step, scores = (
            parse_lines(bodies, contract),
            60 * contract.interval_minutes,
            set(),
        )
        labels = list({label for _, label, _ in lines})
        epochs_per_zone = {
            tuple(to_epoch_seconds(label, zone) for label in labels) for zone in ZONES
        }
        epoch_maps = [
            dict(zip(labels, epochs, strict=True)) for epochs in epochs_per_zone
        ]
        parse_options = product({name for _, _, cells in lines for name in cells}, ".,")
        columns = {
            tuple(parse_number(cells.get(name, ""), sep) for _, _, cells in lines)
            for name, sep in parse_options
        }
        candidate_columns = [
            col
            for col in columns
            if (len(col) - col.count(None)) * step >= 1800 * contract.matches
        ]
        for values, epoch_map, shift in product(
            candidate_columns, epoch_maps, (0, step)
        ):
            readings = [
                (meter, epoch_map[label], value)
                for (meter, label, _), value in zip(lines, values, strict=True)
            ]
            scores |= count_matches(
                {(meter, ts + shift): value for meter, ts, value in readings if ts},
                step,
                existing,
            )
        assert (contract.matches, contract.compared) in scores, contract.header
        assert contract.matches == max(scores)[0], contract.header
