"""Joining site load to plant generation shuffles each series once. All series are synthetic."""

from __future__ import annotations

import pytest

from tests.builders import JUNE, collect_sorted
from tests.test_growth import shuffle_write_metrics
from tests.test_scaling import AT_SCALE_CONF
from wattledger.operators import allocation, scaling
from wattledger.session import checkpoint


def make_series(spark, *meters: str):
    kwh_expr = "transform(sequence(1, 1440), slot -> abs(xxhash64(slot, meter_id)) / 1e18) AS kwh"
    keys_df = spark.sql(
        f"SELECT '{JUNE}' AS billing_month, explode(array{meters}) AS meter_id"
    )
    return checkpoint(
        keys_df.selectExpr(
            "*", "timestamp_seconds(0) AS month_start", kwh_expr, "array(0Y) AS flags"
        )
    )


def make_members(spark, *sites: tuple[int, str, str]):
    values_clause = f"VALUES {', '.join(map(repr, sites))} AS sites(portfolio_id, meter_id, generator_meter)"
    return checkpoint(
        spark.sql(f"SELECT *, '{JUNE}' AS billing_month FROM {values_clause}")
    )


def test_each_series_is_shuffled_once(spark, settings):
    settings(AT_SCALE_CONF)
    members_df = make_members(spark, (1, "A", "G"), (1, "B", "G"), (2, "C", "H"))
    hot_keys_df = checkpoint(allocation.popular_series(members_df))
    joined_df = allocation.join_load_and_generation(
        members_df,
        make_series(spark, "A", "B", "C"),
        make_series(spark, "G", "H"),
        hot_keys_df,
    )
    assert len(joined_df.collect()) == 3
    shuffle_bytes = sum(
        size
        for _, size in shuffle_write_metrics(
            joined_df._jdf.queryExecution().executedPlan()
        )
    )
    assert shuffle_bytes // (8 * 1440) == 5


@pytest.mark.parametrize(
    "most_bytes, sites_per_salt", [(2**20, 32), (2**20, 3), (2**20, 1), (-1, 32)]
)
def test_load_generation_join_matches_plain_joins(
    spark, settings, monkeypatch, most_bytes, sites_per_salt
):
    settings(AT_SCALE_CONF)
    monkeypatch.setattr(scaling, "MAX_BROADCAST_BYTES", most_bytes)
    matched_sites = [
        (1, "A", "G"),
        (2, "A", "G"),
        (3, "A", "H"),
        (1, "B", "G"),
        (1, "B", "G"),
        (2, "H", "G"),
    ]
    members_df = make_members(
        spark, *matched_sites, (1, "silent", "G"), (4, "C", "idle")
    )
    load_df = make_series(spark, "A", "B", "C", "H", "stray")
    generation_df = make_series(spark, "G", "H")
    hot_keys_df = checkpoint(
        allocation.popular_series(members_df, sites_per_salt=sites_per_salt)
    )
    expected_df = members_df.join(
        load_df.withColumnRenamed("kwh", "consumption"), ["billing_month", "meter_id"]
    ).join(
        generation_df.selectExpr("meter_id AS generator_meter", "kwh AS generation"),
        "generator_meter",
    )
    joined_rows = collect_sorted(
        allocation.join_load_and_generation(
            members_df, load_df, generation_df, hot_keys_df
        ),
        *expected_df.columns,
    )
    assert joined_rows == collect_sorted(expected_df) and len(joined_rows) == len(
        matched_sites
    )
