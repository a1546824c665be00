"""Streaming jobs that maintain per-meter results."""

from __future__ import annotations

from abc import abstractmethod
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lead, unix_seconds, when

from wattledger.functions import clock
from wattledger.functions.amounts import sum_or_zero
from wattledger.operators import quality, series
from wattledger.operators.keys import SERIES_KEY
from wattledger.operators.resends import to_resolved_schema
from wattledger.session import run_concurrently, written
from wattledger.sources.contracts import ENERGY_CONTRACT, POWER_CONTRACT
from wattledger.sources.store import StoredTable, by_bucket
from wattledger.sources.tables import InputTables
from wattledger.streaming.job import FeedJob


class _IncrementalJob(FeedJob):
    """Maintains a table derived from the current readings, recomputing each ``scope`` affected by a batch.

    A scope is one meter for one ``local_day`` or ``billing_month``. The table is partitioned by
    ``period`` and meter bucket.
    """

    name: str
    schema: str
    period: str
    scope: tuple[str, str] = ("local_day", "meter_id")

    @cached_property
    def table(self) -> StoredTable:
        """The derived table."""
        return self.stored(
            self.name, self.schema, by_bucket("meter_id", self.buckets, self.period)
        )

    @abstractmethod
    def derive(self, readings_df: DataFrame) -> DataFrame:
        """Compute the table's rows from the complete current readings of each scope."""

    def update(self, staged_df: DataFrame, batch_id: int) -> None:
        day_columns = ["local_day"] if "local_day" in self.scope else []
        affected_df = (
            self.readings.with_day(staged_df)
            .select("feed", *SERIES_KEY, *day_columns)
            .distinct()
        )
        affected_df, _ = run_concurrently(
            self.spark,
            partial(written, affected_df),
            partial(self.readings.merge, staged_df),
        )
        load_readings = (
            self.readings.of_days if day_columns else self.readings.of_series
        )
        self.table.replace_where(
            affected_df.select(*self.scope), self.derive(load_readings(affected_df))
        )


class DailyEnergyJob(_IncrementalJob):
    """Aggregates measured half-hours, energy and peak power per meter and day. Corrections overwrite earlier values."""

    feeds = (ENERGY_CONTRACT,)
    name = "daily_energy"
    schema = "meter_id string, local_day date, measured bigint, total_kwh double, peak_kw double"
    period = "trunc(local_day, 'month')"

    def derive(self, readings_df: DataFrame) -> DataFrame:
        return readings_df.groupBy("meter_id", "local_day").agg(
            count("kwh").alias("measured"),
            sum_or_zero("kwh").alias("total_kwh"),
            (2 * F.max("kwh")).alias("peak_kw"),
        )

    def result(self) -> DataFrame:
        return self.table.read()


class PowerHalfHoursJob(_IncrementalJob):
    """Resamples quarter-hour power to half-hour energy. An estimate is replaced when the missing quarter arrives."""

    feeds = (POWER_CONTRACT,)
    name = "power_half_hours"
    schema = "meter_id string, interval_end timestamp, quarters bigint, kwh double, flag string, local_day date"
    period = "trunc(local_day, 'week')"

    def derive(self, readings_df: DataFrame) -> DataFrame:
        calendar = self.run.calendar
        half_hours_df = series.to_half_hours(
            to_resolved_schema(readings_df), POWER_CONTRACT, calendar
        ).filter("parts > 0")
        return self.readings.with_day(
            half_hours_df.join(calendar.bounds(), "billing_month").select(
                "meter_id",
                clock.slot_end(col("slot")).alias("interval_end"),
                col("parts").alias("quarters"),
                "kwh",
                series.flag_label(col("flag")).alias("flag"),
            )
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("local_day")


class FrozenRunsJob(_IncrementalJob):
    """Maintains stuck-meter alerts. Corrections can extend, split or remove an alert."""

    feeds = (ENERGY_CONTRACT,)
    name = "frozen_runs"
    schema = """meter_id string, span_start timestamp, span_end timestamp, intervals bigint, kwh double, kind string,
        billing_month string"""
    period = "billing_month"
    scope = SERIES_KEY

    def derive(self, readings_df: DataFrame) -> DataFrame:
        calendar = self.run.calendar
        packed_df = series.pack_series(
            series.to_half_hours(
                to_resolved_schema(readings_df), ENERGY_CONTRACT, calendar
            ),
            calendar,
        )
        return quality.list_runs(quality.flag_runs(packed_df, self.run.policy))

    def result(self) -> DataFrame:
        return self.table.read().drop("billing_month")


def merge_reporting_periods(periods_df: DataFrame, max_gap: int) -> DataFrame:
    """Merge each meter's reporting periods that overlap or are separated by at most ``max_gap`` half-hours."""
    meter_window = Window.partitionBy("meter_id").orderBy("first_end", "last_end")
    prev_max_end = F.max("last_end").over(
        meter_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = col("first_end") <= clock.add_seconds(
        prev_max_end, (max_gap + 1) * clock.HALF_HOUR_SECONDS
    )
    return (
        periods_df.withColumn(
            "opens", when(is_continuation, None).otherwise(col("first_end"))
        )
        .withColumn("first_end", F.max("opens").over(meter_window))
        .groupBy("meter_id", "first_end")
        .agg(F.max("last_end").alias("last_end"), F.sum("lines").alias("lines"))
    )


class MeterSilencesJob(FeedJob):
    """Sessionizes each meter's readings into reporting periods, split at gaps too long to fill.

    Periods can be merged without the underlying lines, so they are the only state this job stores.
    """

    feeds = (ENERGY_CONTRACT,)

    @cached_property
    def table(self) -> StoredTable:
        """The table of reporting periods seen so far."""
        schema = (
            "meter_id string, first_end timestamp, last_end timestamp, lines bigint"
        )
        return self.stored("spells", schema, by_bucket("meter_id", self.buckets))

    def update(self, staged_df: DataFrame, batch_id: int) -> None:
        # Merging a replayed batch would double-count its lines, so the batch ID is stored with the counts.
        if self.table.progress == batch_id:
            return
        max_gap = self.run.policy.estimate_max
        # Pre-aggregate by time bucket: interval ends in one bucket always belong to the same reporting period.
        time_bucket = floor(
            unix_seconds("interval_end") / ((max_gap + 1) * clock.HALF_HOUR_SECONDS)
        )
        new_periods_df = staged_df.groupBy("meter_id", time_bucket.alias("block")).agg(
            F.min("interval_end").alias("first_end"),
            F.max("interval_end").alias("last_end"),
            count("*").alias("lines"),
        )
        partitions = self.table.partitions_of(staged_df)
        periods_df = self.table.read(partitions).unionByName(
            new_periods_df.drop("block")
        )
        self.table.replace_partitions(
            partitions, merge_reporting_periods(periods_df, max_gap), progress=batch_id
        )

    def result(self) -> DataFrame:
        next_first_end = lead("first_end").over(
            Window.partitionBy("meter_id").orderBy("first_end")
        )
        gap_half_hours = (
            unix_seconds(next_first_end) - unix_seconds("last_end")
        ) / clock.HALF_HOUR_SECONDS - 1
        return self.table.read().withColumn(
            "silence_after", gap_half_hours.cast("long")
        )


def stream_daily_energy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the energy feed and incrementally update each meter's daily consumption."""
    return DailyEnergyJob(InputTables(spark, data_dir), out_dir).backfill()


def stream_power_half_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the power feed and resample quarter-hour readings to half-hour energy as they arrive."""
    return PowerHalfHoursJob(InputTables(spark, data_dir), out_dir).backfill()


def stream_frozen_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the energy feed and maintain a table of suspected stuck meters."""
    return FrozenRunsJob(InputTables(spark, data_dir), out_dir).backfill()


def stream_meter_silences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the energy feed and track each meter's reporting periods and the gaps between them."""
    return MeterSilencesJob(InputTables(spark, data_dir), out_dir).backfill()
