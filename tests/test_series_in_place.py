"""Packed series are selected and assessed without being reshuffled. All readings are synthetic."""

from __future__ import annotations

import pytest

from tests.builders import JUNE, at, collect_sorted
from tests.test_scaling import AT_SCALE_CONF
from tests.test_volumes import count_shuffles
from wattledger.catalog import discover_jobs
from wattledger.operators import portfolios, quality, scaling, series
from wattledger.operators.keys import SERIES_KEY
from wattledger.session import checkpoint


class StepReached(Exception):
    """Raised to abort a job at the step under test. Carries the number of upstream shuffles of its series."""


def stop(df, *_):
    raise StepReached(count_shuffles(df))


def count_shuffles_until_stop(job_name, spark, inputs, input_dir) -> int:
    inputs.portfolio(1, {"M": 100})
    inputs.energy("M", at("2026-06-05 10:00"), 1)
    with pytest.raises(StepReached) as exc_info:
        discover_jobs()[job_name](spark, inputs.write(input_dir))
    return exc_info.value.args[0]


@pytest.mark.parametrize(
    "most_bytes, moves", [(scaling.MAX_BROADCAST_BYTES, False), (-1, True)]
)
def test_feed_and_role_resolution_avoids_shuffle_when_keys_are_broadcast(
    spark, settings, monkeypatch, most_bytes, moves
):
    settings(AT_SCALE_CONF)
    monkeypatch.setattr(scaling, "MAX_BROADCAST_BYTES", most_bytes)
    feed_values = "('energy', 'site'), ('energy', 'both'), ('generation', 'both'), ('generation', 'plant'), ('power', 'stray')"
    role_values = "('site', true), ('both', true), ('both', false), ('plant', false), ('silent', true)"
    series_df = spark.sql(
        f"SELECT *, '{JUNE}' billing_month, array(feed) sources FROM VALUES {feed_values} AS t(feed, meter_id)"
    )
    roles_df = spark.sql(
        f"SELECT *, '{JUNE}' billing_month FROM VALUES {role_values} AS t(meter_id, is_site)"
    )
    configured_df = portfolios.attach_meter_roles(
        series.select_preferred_feed_in_place(checkpoint(series_df)),
        roles_df,
        SERIES_KEY,
    )
    assert bool(count_shuffles(configured_df)) == moves
    assert collect_sorted(
        configured_df.selectExpr(
            "meter_id", "sources[0]", "feed_count", "is_site", "is_plant"
        )
    ) == [
        ("both", "generation", 2, True, True),
        ("plant", "generation", 1, False, True),
        ("site", "energy", 1, True, False),
    ]
