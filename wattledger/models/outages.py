"""Classify a plant's runs of zero readings as plant outages or telemetry loss.

In a plant outage, output ramps down and back up, and the outage tends to be long and to fall in
working hours. Telemetry drops out and recovers at full output, at any time of day.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    transform,
    try_divide,
    weekday,
    when,
)

from wattledger.analytics.outages import join_plant_portfolios
from wattledger.functions import clock
from wattledger.functions.cells import finite_or_null
from wattledger.operators.keys import PORTFOLIO_MONTH_KEY, SERIES_KEY
from wattledger.operators.quality import span_columns
from wattledger.operators.staging import nameplate_kwh

PLANT, TELEMETRY = CAUSES = ("plant", "telemetry")

# Number of half-hours before or after a run at which the plant is assumed to be at normal output.
_RAMP = 4

# Sentinel for a feature that cannot be computed; the trees can separate it from any real value.
_UNKNOWN = -1.0


def extract_zero_run_features(
    screened_df: DataFrame, portfolios_df: DataFrame, zone: str
) -> DataFrame:
    """Return one row per portfolio-month and zero run of its plant, with the feature array in ``clues``."""

    def add_boundary_readings(run: Column) -> Column:
        first_slot = run["first"]
        last_slot = run["first"] + run["length"] - 1
        slots = (first_slot - _RAMP, first_slot - 1, last_slot + 1, last_slot + _RAMP)
        return run.withField("edges", array(*[get("kwh", slot) for slot in slots]))

    zero_runs = transform(
        expr("filter(runs, run -> run.kind = 'zero_run')"), add_boundary_readings
    )
    runs_df = screened_df.select(
        *SERIES_KEY, "month_start", explode(zero_runs).alias("run")
    )
    spans_df = join_plant_portfolios(runs_df, portfolios_df).select(
        "*", *span_columns(col("run"))
    )

    baseline_before, kwh_before, kwh_after, baseline_after = (
        col("run.edges")[index] for index in range(4)
    )
    features = [
        try_divide(kwh_before, baseline_before),
        try_divide(kwh_after, baseline_after),
        try_divide(kwh_before, nameplate_kwh()),
        try_divide(kwh_after, nameplate_kwh()),
        col("intervals"),
        clock.slot_of_day("span_start", zone),
        clock.slot_of_day("span_end", zone),
        weekday(clock.local_day("span_start", zone)),
    ]
    imputed_features = transform(
        array(*features),
        lambda feature: coalesce(finite_or_null(feature), lit(_UNKNOWN)),
    )
    return spans_df.select(
        *PORTFOLIO_MONTH_KEY,
        "span_start",
        "span_end",
        "intervals",
        imputed_features.alias("clues"),
    )


def classify_causes(runs_df: DataFrame, seed: int = 1) -> DataFrame:
    """Add ``plant_probability`` and ``predicted_cause`` from a model fitted to the ``train`` split's ``logged_cause``.

    If the training data does not contain both classes, no model is fitted: the probability is then
    the fraction of training examples that are plant outages, or 0.5 if there are no examples.
    """
    features_df = runs_df.withColumn("features", array_to_vector(col("clues")))
    train_df = features_df.filter(
        "split = 'train' AND logged_cause IS NOT NULL"
    ).select("features", (col("logged_cause") == PLANT).cast("double").alias("label"))
    plant_prior = train_df.agg(avg("label")).first()[0]
    if plant_prior in (None, 0.0, 1.0):
        scored_df = runs_df.withColumn(
            "plant_probability", lit(0.5 if plant_prior is None else plant_prior)
        )
    else:
        model = RandomForestClassifier(
            numTrees=50, maxDepth=5, minInstancesPerNode=3, seed=seed
        ).fit(train_df)
        probability = vector_to_array(col("probability"))[1]
        scored_df = model.transform(features_df).select(
            *runs_df.columns, probability.alias("plant_probability")
        )
    return scored_df.withColumn(
        "predicted_cause",
        when(col("plant_probability") >= 0.5, PLANT).otherwise(TELEMETRY),
    )
