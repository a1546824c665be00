"""An adapter for wide-format feeds with one line per meter and day and one column per half-hour.

The engine does not depend on this module. Use it as a template for a custom ``AdaptedContract``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    expr,
    left,
    lit,
    posexplode,
)

from wattledger.functions import clock, labels
from wattledger.functions.cells import is_blank
from wattledger.policy import LOCAL_ZONE
from wattledger.sources.contracts import AdaptedContract

_CLOCK_LABELS = [
    f"{minute // 60:02}:{minute % 60:02}" for minute in range(0, 24 * 60 + 1, 30)
]

# Each value column is named after the local end time of its half-hour, from 00:30 to 24:00.
VALUE_COLUMNS = tuple(_CLOCK_LABELS[1:])

# Optional columns with each line's send time, in Unix microseconds, and its sequence number.
SEND_ORDER_COLUMNS = ("sent_micros", "sequence")


def build_day_row_contract(
    provider: str, file_glob: str, sequenced: bool = False, **contract_fields: str
) -> AdaptedContract:
    """Build a contract for files with a ``meter``, a local ``day`` (e.g. 2026-06-01) and the ``VALUE_COLUMNS``.

    ``sequenced`` files also have the ``SEND_ORDER_COLUMNS``, which determine which line is the latest.
    ``contract_fields`` sets additional fields, such as ``sign_rule`` or ``decimal_mark``.
    """
    return AdaptedContract(
        provider=provider,
        file_glob=file_glob,
        header=(
            "meter",
            "day",
            *(SEND_ORDER_COLUMNS if sequenced else ()),
            *VALUE_COLUMNS,
        ),
        adapter=_unpivot_with_send_order if sequenced else one_row_per_half_hour,
        interval_minutes=30,
        convention="beginning",
        label_layout="year_first",
        meter_column="meter",
        label_column="begins",
        value_column="value",
        **{"zone_name": LOCAL_ZONE, "unit": "kwh"} | contract_fields,
    )


def one_row_per_half_hour(lines: DataFrame) -> DataFrame:
    """Unpivot to one row per half-hour. Blank values are dropped, so they never overwrite an earlier reading."""
    exploded_values = posexplode(array(*[f"`{name}`" for name in VALUE_COLUMNS])).alias(
        "slot", "value"
    )
    start_label = concat_ws(" ", "day", lit(_CLOCK_LABELS)[col("slot")]).alias("begins")
    id_columns = ("line_id", "file_name", "received_at", "meter")
    return (
        lines.select(*id_columns, "day", exploded_values)
        .filter(~is_blank("value"))
        .select(*id_columns, start_label, "value")
    )


def count_day_lines(lines: DataFrame) -> DataFrame:
    """Count the ``day_lines`` per meter and month, including lines whose values are all blank."""
    day = clock.date_of(
        labels.label_wall_time(concat("day", lit(" 0:00")), "year_first")
    )
    group_keys = left(day.cast("string"), lit(7)).alias("billing_month"), col(
        "meter"
    ).alias("meter_id")
    return lines.groupBy(*group_keys).agg(count("*").alias("day_lines"))


def _unpivot_with_send_order(lines: DataFrame) -> DataFrame:
    ordering_exprs = {
        "received_at": expr(
            "coalesce(timestamp_micros(try_cast(sent_micros AS bigint)), received_at)"
        ),
        "line_id": expr("coalesce(try_cast(sequence AS bigint), line_id)"),
    }
    return one_row_per_half_hour(lines.withColumns(ordering_exprs))
