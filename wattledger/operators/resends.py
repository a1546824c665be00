"""Deduplicate re-sent readings and audit the discarded duplicates.

Deduplication always uses an aggregate rather than a window. Lines are shuffled once, packed by
series. Hot series are pre-aggregated within each task before the shuffle, so a gateway that
repeatedly replays its backlog adds little cost.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    floor,
    isnull,
    sort_array,
    struct,
    unix_seconds,
)

from wattledger.operators.keys import (
    ARRIVAL_ORDER,
    READING_KEY,
    SERIES_KEY,
    series_order,
    zone_columns,
)
from wattledger.operators.scaling import (
    LookupTable,
    evaluate_once,
    repartition_packed,
    find_hot_keys,
)
from wattledger.session import checkpoint, scale_partitions

_REJECTION_REASONS = ("unreadable_label", "outside_months", "no_meter", "off_grid")

# Classifies a reading's duplicates by their number of distinct non-null values: several, one or none.
_DUPLICATE_KIND_SQL = "CASE WHEN lowest < highest THEN 'conflict' WHEN lowest = highest THEN 'exact' ELSE 'blank' END"

# Statistics over a reading's duplicates, as output column -> (aggregate function, per-line expression).
_DUPLICATE_AGGREGATES = {
    "copies": ("sum", "1L"),
    "known": ("sum", "bigint(kwh IS NOT NULL)"),
    "lowest": ("min", "kwh"),
    "highest": ("max", "kwh"),
}

# A series with more lines than this is treated as a hot key. A month has under 3,000 quarter-hours.
MAX_SERIES_LINES = 100_000


def latest(
    df: DataFrame, key: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the latest row for each ``key``, as ranked by the ``order`` columns."""
    value_columns = [name for name in df.columns if name not in (*key, *order)]
    latest_rows = df.groupBy(*key).agg(
        F.max(struct(*order, *value_columns)).alias("winner")
    )
    return latest_rows.select(
        *[name if name in key else f"winner.{name}" for name in df.columns]
    )


def reading_order(series_key: Sequence[str] = SERIES_KEY) -> Column:
    """Return the ``series_order`` sort key for readings."""
    return series_order(["feed", *series_key], unix_seconds("interval_end"))


def partition_by_series(
    readings: DataFrame, series_key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Repartition ``readings`` by feed and series. Each reading must have no more than a few duplicates."""
    # A literal feed would be inlined into each grouping key, where Spark no longer recognizes it as the same column.
    with_feed = evaluate_once(readings, feed=col("feed")).select(*readings.columns)
    return repartition_packed(with_feed, [*reversed(series_key), "feed"])


def preaggregate_hot_series(
    lines: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    series_key: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Pre-aggregate hot series so that ``lines`` is safe for ``partition_by_series`` with any number of duplicates.

    Counts the lines per series and uses ``aggregate_fn`` to reduce hot series to one row per reading.
    The total line count also sets the number of shuffle partitions.
    """
    key = ["feed", *series_key]
    counts = checkpoint(lines.groupBy(*key).count())
    total_lines, max_lines = counts.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    scale_partitions(lines.sparkSession, total_lines)
    if max_lines <= MAX_SERIES_LINES:
        return lines
    hot_keys = checkpoint(
        find_hot_keys(counts, key, MAX_SERIES_LINES, "count").select(*key)
    )
    # There are at most 1,000 hot meters. An IN list is pushed down to the scan, so other lines are not read twice.
    hot_meter_lines = lines.filter(
        col("meter_id").isin([row[0] for row in hot_keys.select("meter_id").collect()])
    )
    normal_lines = lines.join(broadcast(hot_keys), key, "left_anti")
    hot_lines = hot_meter_lines.join(broadcast(hot_keys), key, "left_semi")
    return normal_lines.unionByName(aggregate_fn(hot_lines), allowMissingColumns=True)


def aggregate_duplicates(
    staged: DataFrame,
    last_arrival_wins: bool = True,
    series_key: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Return the last (or first) arrival of each reading, with statistics over its duplicates.

    ``copies`` counts all its lines and ``known`` those with a non-null ``kwh``. ``lowest`` and
    ``highest`` are the minimum and maximum ``kwh``.
    """
    pick_fn = "max_by" if last_arrival_wins else "min_by"
    arrival_sql = f"struct({', '.join(ARRIVAL_ORDER)})"
    key = ["interval_end", *reversed(series_key), "feed"]
    value_columns = [
        name
        for name in ("kwh", "cap_kwh", "file_name", *ARRIVAL_ORDER)
        if name in staged.columns
    ]

    def aggregate_by_reading(df: DataFrame) -> DataFrame:
        stat_exprs = [
            (
                f"{agg_fn}(coalesce({name}, {line_expr})) AS {name}"
                if name in df.columns
                else f"{agg_fn}({line_expr}) AS {name}"
            )
            for name, (agg_fn, line_expr) in _DUPLICATE_AGGREGATES.items()
        ]
        value_exprs = [
            f"{pick_fn}({name}, {arrival_sql}) AS {name}" for name in value_columns
        ]
        return (
            df.groupBy(reading_order(series_key), *key)
            .agg(*map(expr, value_exprs + stat_exprs))
            .drop("series_order")
        )

    return aggregate_by_reading(
        partition_by_series(
            preaggregate_hot_series(
                staged.select(*key, *value_columns), aggregate_by_reading, series_key
            ),
            series_key,
        )
    )


def deduplicate_readings(
    staged: DataFrame,
    last_arrival_wins: bool = True,
    series_key: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Return one row per reading, partitioned by series, with its ``copies`` count and duplicate ``kind``.

    The last (or first) arrival is kept even if its value is null.
    """
    aggregated = aggregate_duplicates(staged, last_arrival_wins, series_key)
    return aggregated.withColumn("kind", expr(_DUPLICATE_KIND_SQL)).drop(
        "known", "lowest", "highest"
    )


def get_latest_records(
    staged: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each reading's ``copies`` count, with ``kwh`` and ``extra_columns`` from its highest ``line_id``."""
    key = ["interval_end", *SERIES_KEY, "feed"]
    value_columns = ["line_id", "kwh", *extra_columns]

    def keep_latest(df: DataFrame) -> DataFrame:
        copies = expr(
            "sum(coalesce(copies, 1L)) AS copies"
            if "copies" in df.columns
            else "count(*) AS copies"
        )
        latest_rows = df.groupBy(reading_order(), *key).agg(
            F.max(struct(*value_columns)).alias("winner"), copies
        )
        return latest_rows.select(*key, "winner.*", "copies")

    return keep_latest(
        partition_by_series(
            preaggregate_hot_series(staged.select(*key, *value_columns), keep_latest)
        )
    )


def to_resolved_schema(readings: DataFrame) -> DataFrame:
    """Conform stored readings, which are already unique per key, to the ``deduplicate_readings`` output schema."""
    return readings.selectExpr(
        "*", "string(NULL) AS file_name", "1L AS copies", "string(NULL) AS kind"
    )


def filter_duplicated_readings(resolved: DataFrame) -> DataFrame:
    """Return the readings that were sent more than once, with the value that was kept."""
    return resolved.filter("copies > 1").select(
        *READING_KEY, "billing_month", "copies", "kind", col("kwh").alias("kept_kwh")
    )


def find_conflicting_lines(staged: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return all staged lines for the readings in ``duplicates`` that have conflicting values, with ``kept_kwh``."""
    key = [*READING_KEY, *zone_columns(staged)]
    return LookupTable(
        duplicates.filter("kind = 'conflict'").select(*key, "kept_kwh", "copies"),
        key,
        "copies",
    ).join(staged)


def audit_duplicates(staged: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add each conflict's ``kwh_values``, in arrival order, to ``filter_duplicated_readings`` output.

    Values are collected only for conflicts; other duplicates, however many, are just counted. Values
    are sorted within hourly buckets first, so the final task only has to concatenate arrays of numbers.
    """
    hour = floor(unix_seconds("received_at") / 3600).alias("hour")
    conflict_values = (
        find_conflicting_lines(staged, duplicates)
        .groupBy(*READING_KEY, hour)
        .agg(
            sort_array(collect_list(struct(*ARRIVAL_ORDER, "kwh")))["kwh"].alias("sent")
        )
        .groupBy(*READING_KEY)
        .agg(
            flatten(sort_array(collect_list(struct("hour", "sent")))["sent"]).alias(
                "kwh_values"
            )
        )
    )
    return duplicates.join(conflict_values, list(READING_KEY), "left")


def reconcile_line_counts(lines: DataFrame, resolved: DataFrame) -> DataFrame:
    """Count the rejected, superseded and kept lines in each delivered file."""
    reason = col("reason")
    read_counts = lines.groupBy("feed", "file_name").agg(
        count("*").alias("lines_read"),
        *[count_if(reason == name).alias(name) for name in _REJECTION_REASONS],
        count_if(reason.isNull()).alias("placed"),
    )
    kept_counts = resolved.groupBy("feed", "file_name").agg(
        count("*").alias("kept"), count_if(isnull("kwh")).alias("kept_null")
    )
    return (
        read_counts.join(kept_counts, ["feed", "file_name"], "left")
        .fillna(0, ["kept", "kept_null"])
        .withColumn("superseded", col("placed") - col("kept"))
        .select(
            "feed",
            "file_name",
            "lines_read",
            *_REJECTION_REASONS,
            "superseded",
            "kept",
            "kept_null",
        )
    )
