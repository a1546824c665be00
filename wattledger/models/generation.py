"""Day-ahead forecasts of plant generation.

The base estimate is the plant's typical output at that time of day. A single fleet-wide regression,
on output normalized by capacity, learns how much of the previous day's deviation persists.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, expr, lag, unix_seconds, when

from wattledger.functions import clock
from wattledger.models.load import MIN_READINGS, in_last_week, known_kwh
from wattledger.operators.calendar import Calendar
from wattledger.operators.series import unpack_series
from wattledger.session import written

_FEATURES = ["usual", "deviation_yesterday", "deviation_last_week"]


def _build_lag_features(series_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the ``output`` per plant and half-hour, with features lagged by at least one day."""
    intervals_df = unpack_series(
        series_df.repartition("portfolio_id"), "portfolio_id", "capacity_mw"
    ).select(
        "portfolio_id",
        "interval_end",
        known_kwh().alias("actual_kwh"),
        expr("capacity_mw * 500 AS cap_kwh"),
        in_last_week(calendar).alias("wanted"),
    )
    output = expr("if(actual_kwh IS NULL, NULL, least(actual_kwh / cap_kwh, 1))")
    epoch_seconds = unix_seconds("interval_end")
    time_of_day_window = Window.partitionBy("time_of_day", "portfolio_id").orderBy(
        "seconds"
    )
    prior_days_window = time_of_day_window.rangeBetween(
        Window.unboundedPreceding, -clock.DAY_SECONDS
    )

    # Outages are unpredictable, so they are excluded from the mean unless zero is the typical value.
    positive_output = when(col("output") > 0, col("output"))
    typical_output = when(
        2 * count(positive_output).over(prior_days_window)
        > count("output").over(prior_days_window),
        avg(positive_output).over(prior_days_window),
    )
    rolling_means = {
        name: avg(positive_output).over(
            time_of_day_window.rangeBetween(
                -days * clock.DAY_SECONDS, -clock.DAY_SECONDS
            )
        )
        for name, days in (("deviation_yesterday", 1), ("deviation_last_week", 7))
    }
    history_count = count(when(~col("wanted"), col("output"))).over(
        Window.partitionBy("portfolio_id")
    )
    return (
        intervals_df.withColumns(
            {
                "output": output,
                "seconds": epoch_seconds,
                "time_of_day": epoch_seconds % clock.DAY_SECONDS,
            }
        )
        .withColumns(
            {
                "usual": typical_output,
                **{name: mean - typical_output for name, mean in rolling_means.items()},
            }
        )
        .withColumn("baseline_kwh", lag("actual_kwh").over(time_of_day_window))
        .withColumn("history", history_count)
        .fillna(0.0, _FEATURES)
    )


def forecast_last_week(series_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Return half-hourly day-ahead forecasts for each plant's last week, with actuals and a previous-day baseline.

    ``series_df`` holds the plants' monthly series, including the latest month, with ``portfolio_id`` and ``capacity_mw``.
    """
    features_df = written(_build_lag_features(series_df, calendar))
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")

    # Avoid data leakage: the coefficients must also use only values at least a day older than the first forecast.
    train_df = features_df.filter(
        col("seconds") <= calendar.span[1] - 8 * clock.DAY_SECONDS
    ).filter("usual > 0 AND output > 0")
    holdout_df = features_df.filter(col("wanted") & (col("history") >= MIN_READINGS))
    if train_df.isEmpty():
        predictions_df = holdout_df.withColumn("prediction", col("usual"))
    else:
        model = LinearRegression(labelCol="output", solver="normal", regParam=1e-4).fit(
            assembler.transform(train_df)
        )
        predictions_df = model.transform(assembler.transform(holdout_df))
    return predictions_df.selectExpr(
        "portfolio_id",
        "interval_end",
        "actual_kwh",
        "baseline_kwh",
        "cap_kwh * if(usual > 0, greatest(least(prediction, 1), 0), 0) AS forecast_kwh",
    )
