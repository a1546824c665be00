"""Test training constraints and edge cases for the clustering and classification models."""

from __future__ import annotations

import random

import pytest

from tests.builders import collect_sorted
from wattledger.errors import IntegrityError
from wattledger.models import outages, shapes


def noisy_load(slot: int) -> float:
    return round(100 + slot % 48 + random.Random(slot).uniform(-20, 20), 2)


@pytest.mark.parametrize("distinct", [1, 3, 6, 7])
def test_cluster_count_is_distinct_shape_count_capped_at_six(spark, distinct):
    sites = spark.range(200).selectExpr(
        "string(id) AS meter_id", f"array(exp(least(id, {distinct - 1})), 1D) AS shape"
    )
    assert {
        cluster_no
        for (cluster_no,) in collect_sorted(shapes.cluster_shapes(sites), "cluster_no")
    } == set(range(min(distinct, 6)))


def test_raises_when_clustering_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(shapes, "_ATTEMPTS", 2)
    monkeypatch.setattr(shapes, "_MAX_ITERATIONS", 1)
    with pytest.raises(IntegrityError, match="settled clusters"):
        shapes.cluster_shapes(
            spark.range(200).selectExpr(
                "string(id) AS meter_id", "array(sin(id), cos(id)) AS shape"
            )
        )


@pytest.mark.parametrize(
    ("label", "probability", "cause"),
    [(None, 0.5, "plant"), ("telemetry", 0, "telemetry")],
)
def test_classifier_handles_unlabeled_or_single_class_training_data(
    spark, label, probability, cause
):
    runs = spark.createDataFrame(
        [("train", label, [1.0]), ("test", "plant", [2.0])],
        "split string, logged_cause string, clues array<double>",
    )
    assert set(
        collect_sorted(
            outages.classify_causes(runs), "plant_probability", "predicted_cause"
        )
    ) == {(probability, cause)}
