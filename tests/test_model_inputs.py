"""Series are prepared as model input in a single shuffle. All series are synthetic."""

from __future__ import annotations

from tests.builders import collect_sorted
from wattledger.operators.calendar import Calendar
from wattledger.operators.series import pad_missing_month
from wattledger.session import checkpoint


def make_series(spark, *keys: tuple[str, str]):
    keys_df = spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(repr, keys))} AS series(billing_month, meter_id)"
    )
    kwh_expr = "transform(sequence(1, 1440), slot -> abs(xxhash64(slot, meter_id, billing_month)) / 1e18) AS kwh"
    return checkpoint(
        keys_df.selectExpr("*", kwh_expr, "array_repeat(0Y, 1440) AS flags")
    )


def test_pads_missing_month_for_requested_meters_only(spark):
    series_df = make_series(
        spark,
        ("2026-04", "A"),
        ("2026-06", "A"),
        ("2026-04", "B"),
        ("2026-06", "unwanted"),
    )
    meters_df = spark.sql("SELECT explode(array('A', 'B', 'B', 'C')) AS meter_id")
    padded_df = pad_missing_month(
        series_df, meters_df, "2026-06", Calendar(spark, ["2026-04", "2026-06"], "UTC")
    )
    assert collect_sorted(
        padded_df.selectExpr(
            "meter_id", "billing_month", "size(kwh)", "size(array_compact(kwh))"
        )
    ) == [
        ("A", "2026-04", 1440, 1440),
        ("A", "2026-06", 1440, 1440),
        ("B", "2026-04", 1440, 1440),
        ("B", "2026-06", 1440, 0),
        ("C", "2026-06", 1440, 0),
    ]
