"""Allocate each plant's half-hourly generation to its sites, and validate the allocation invariants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from wattledger.functions.amounts import (
    least_or_null,
    sum_or_zero,
    sums_or_zero,
    snap_to_zero,
)
from wattledger.functions.clock import slot_end
from wattledger.operators.keys import PORTFOLIO_MONTH_KEY, SERIES_KEY, SITE_MONTH_KEY
from wattledger.operators.scaling import (
    find_hot_keys,
    is_broadcastable,
    salted_join,
    union_all,
    replicate_across_salts,
    assign_salt,
)
from wattledger.operators.series import ASSESSED_FLAGS, flag_label
from wattledger.operators.tariffs import price_slot
from wattledger.policy import TOLERANCE
from wattledger.session import checkpoint

ALLOCATION_COLUMNS = (
    *SITE_MONTH_KEY,
    "interval_end",
    "flag",
    "generation_kwh",
    "consumption_kwh",
    "entitlement_kwh",
    "allocated_kwh",
    "residual_kwh",
)

# A series referenced by more than this many sites is salted and replicated across tasks.
SITES_PER_SALT = 32

_RELATIVE_TOLERANCE = 1e-5


def _exceeds_sql(amount: str, limit: str) -> str:
    return f"{amount} > {limit} + {TOLERANCE}"


def _unbalanced_sql(total: str, parts_sum: str) -> str:
    """Build a SQL predicate for a balance mismatch. One null side is a mismatch; two null sides are not."""
    exceeds_tolerance = f"abs({total} - ({parts_sum})) > {TOLERANCE} + {_RELATIVE_TOLERANCE} * abs({parts_sum})"
    return f"coalesce({exceeds_tolerance}, isnull({total}) != isnull({parts_sum}))"


# SQL predicates that are true when a half-hour of a site, or of the pool, violates the invariant.
SITE_RULES = {
    "over_consumption": _exceeds_sql("allocated_kwh", "consumption_kwh"),
    "over_entitlement": _exceeds_sql("allocated_kwh", "entitlement_kwh"),
    "negative_allocation": _exceeds_sql("-allocated_kwh", "0"),
    "negative_residual": _exceeds_sql("-residual_kwh", "0"),
    "site_balance": _unbalanced_sql("consumption_kwh", "allocated_kwh + residual_kwh"),
}
POOL_RULES = {
    "negative_pool": _exceeds_sql("-unallocated_kwh", "0"),
    "pool_balance": _unbalanced_sql(
        "generation_kwh", "allocated_kwh + unallocated_kwh"
    ),
}


def _count_violations(rules: dict[str, str]) -> list[Column]:
    return [count_if(expr(predicate)).alias(rule) for rule, predicate in rules.items()]


def _to_plant_key(series_key: Sequence[str]) -> list[str]:
    return ["generator_meter" if name == "meter_id" else name for name in series_key]


def _label_columns(series_df: DataFrame) -> list[str]:
    """Return the names of the per-interval metadata array columns; only traced series have ``sources``."""
    return [name for name in ("flags", "sources") if name in series_df.columns]


def popular_series(
    members_df: DataFrame,
    series_key: Sequence[str] = SERIES_KEY,
    sites_per_salt: int = SITES_PER_SALT,
) -> DataFrame:
    """Return the hot keys among the site and plant series that ``members_df`` references."""
    referenced_keys_df = members_df.select(*series_key).union(
        members_df.select(*_to_plant_key(series_key))
    )
    return find_hot_keys(referenced_keys_df, series_key, sites_per_salt)


def _replicate_site_series(
    series_df: DataFrame,
    members_df: DataFrame,
    hot_keys_df: DataFrame,
    join_key: Sequence[str],
) -> DataFrame:
    """Replicate each site's series for every plant and salt it has in ``members_df``.

    The site-to-plant mapping is broadcast. The series are shuffled only if the mapping is too large
    to broadcast, or if a single task would have to produce every replica of a hot series.
    """
    mapping_df = checkpoint(
        members_df.selectExpr(
            *join_key, "generator_meter", "salt AS plant_salt"
        ).distinct()
    )
    if (
        is_broadcastable(mapping_df)
        and mapping_df.join(
            broadcast(hot_keys_df), list(join_key), "left_semi"
        ).isEmpty()
    ):
        replicated_df = series_df.join(broadcast(mapping_df), list(join_key))
    else:
        replicated_df = salted_join(
            mapping_df, series_df, hot_keys_df, ["generator_meter", "plant_salt"]
        )
    return replicated_df.withColumnRenamed("plant_salt", "salt")


def join_load_and_generation(
    members_df: DataFrame,
    loads_df: DataFrame,
    plants_df: DataFrame,
    hot_keys_df: DataFrame,
) -> DataFrame:
    """Join each site-month to its ``consumption`` and ``flags`` and to its plant's ``generation``.

    ``members_df`` has one row per site-month, with its ``meter_id`` and ``generator_meter``, and
    ``loads_df`` has one row per series. All three inputs are co-partitioned in a single shuffle by
    plant. The shuffle is salted on the hot keys from ``popular_series`` to avoid skew, since one
    plant may serve a large fraction of all sites.
    """
    series_key = [name for name in hot_keys_df.columns if name != "salts"]
    load_struct = struct(
        "month_start", col("kwh").alias("consumption"), *_label_columns(loads_df)
    ).alias("load")
    generation_df = plants_df.select(*series_key, "kwh").toDF(
        *_to_plant_key(series_key), "generation"
    )
    hot_plants_df = hot_keys_df.toDF(*_to_plant_key(hot_keys_df.columns))
    salted_members_df = assign_salt(members_df, hot_plants_df, SITE_MONTH_KEY)
    partition_key = [*_to_plant_key(series_key), "salt"]
    consumption_df = _replicate_site_series(
        loads_df.select(*series_key, load_struct),
        salted_members_df,
        hot_keys_df,
        series_key,
    )

    # Joining on the meter would shuffle the series again, whereas a window reuses the existing partitioning.
    combined_df = union_all(
        [salted_members_df.withColumn("is_member", lit(True)), consumption_df]
    ).repartition(*partition_key)
    site_load = first("load", ignorenulls=True).over(
        Window.partitionBy(*partition_key, "meter_id")
    )
    with_consumption_df = combined_df.withColumn("load", site_load).filter(
        "is_member AND load IS NOT NULL"
    )
    joined_df = with_consumption_df.join(
        replicate_across_salts(generation_df, hot_plants_df), partition_key
    )
    return joined_df.select(*members_df.columns, "load.*", "generation")


def allocate(joined_df: DataFrame, zone: str) -> DataFrame:
    """Explode ``join_load_and_generation`` output to one row per site and half-hour, with its time-of-use bucket and rate.

    A site is entitled to its share of the generation, and is allocated the lesser of that
    entitlement and its consumption. Unused entitlement is neither carried forward nor reallocated.
    If either amount is null, the allocation is null.

    Tariffs use local time in ``zone``, unless each row has ``price_slots`` from its own calendar.
    """
    source_cols = ["cell.sources AS source"] if "sources" in joined_df.columns else []
    price_slot_cols = ["price_slots"] if "price_slots" in joined_df.columns else []
    exploded_cells = posexplode(
        arrays_zip(
            "generation", "consumption", *_label_columns(joined_df), *price_slot_cols
        )
    ).alias("slot", "cell")
    intervals_df = joined_df.select(
        *SITE_MONTH_KEY, "allocation_pct", "month_start", "prices", exploded_cells
    ).select(
        *SITE_MONTH_KEY,
        "allocation_pct",
        "prices",
        "cell",
        slot_end(col("slot")).alias("interval_end"),
        flag_label(col("cell.flags")).alias("flag"),
        col("cell.generation").alias("generation_kwh"),
        col("cell.consumption").alias("consumption_kwh"),
        expr("cell.generation * (allocation_pct / 100)").alias("entitlement_kwh"),
    )
    consumption = col("consumption_kwh")
    allocated = least_or_null(col("entitlement_kwh"), consumption)
    return intervals_df.withColumns(
        {
            "allocated_kwh": allocated,
            "residual_kwh": snap_to_zero(consumption - allocated),
            "price_slot": (
                col("cell.price_slots")
                if price_slot_cols
                else price_slot("interval_end", zone)
            ),
        }
    ).selectExpr(
        *ALLOCATION_COLUMNS,
        "allocation_pct",
        "price_slot",
        "prices[price_slot].tou AS tou",
        "prices[price_slot].rate_zar_per_kwh AS rate_zar_per_kwh",
        *source_cols,
    )


def pool(allocation_df: DataFrame) -> DataFrame:
    """Return the unallocated generation per portfolio and half-hour; it is negative if over-allocated."""
    generation = F.max("generation_kwh")
    allocated = sum_or_zero("allocated_kwh")
    return allocation_df.groupBy("portfolio_id", "interval_end", "billing_month").agg(
        generation.alias("generation_kwh"),
        allocated.alias("allocated_kwh"),
        snap_to_zero(generation - allocated).alias("unallocated_kwh"),
        count_if(isnull("allocated_kwh")).alias("unknown_sites"),
    )


def aggregate_by_bucket(allocation_df: DataFrame) -> DataFrame:
    """Aggregate half-hourly allocations into billing totals per site-month and time-of-use bucket.

    A single pass computes the energy totals, their breakdown by flag and the site invariant violation counts.
    """
    allocated = col("allocated_kwh")
    consumption = col("consumption_kwh")
    return allocation_df.groupBy(*SITE_MONTH_KEY, "tou").agg(
        *sums_or_zero("consumption_kwh", "allocated_kwh", "residual_kwh"),
        (sum_or_zero(allocated) * F.max("rate_zar_per_kwh")).alias("wheeling_zar"),
        *[
            sum_or_zero(when(col("flag") == flag.label, allocated)).alias(
                f"{flag.label}_kwh"
            )
            for flag in ASSESSED_FLAGS
        ],
        count("*").alias("intervals"),
        count_if(consumption.isNull()).alias("excluded_intervals"),
        count_if(F.abs(allocated - consumption) <= TOLERANCE).alias("capped_intervals"),
        *_count_violations(SITE_RULES),
    )


def aggregate_pool(pool_df: DataFrame) -> DataFrame:
    """Aggregate ``pool`` output into totals and invariant violation counts per portfolio-month."""
    return pool_df.groupBy(*PORTFOLIO_MONTH_KEY).agg(
        *sums_or_zero("generation_kwh", "allocated_kwh", "unallocated_kwh"),
        *_count_violations(POOL_RULES),
    )


def check_invariants(
    bucket_totals_df: DataFrame, pool_totals_df: DataFrame
) -> DataFrame:
    """Return the violation count of each of the seven rules per portfolio-month, including rules that passed."""
    key_cols = list(PORTFOLIO_MONTH_KEY)
    return (
        bucket_totals_df.groupBy(*key_cols)
        .agg(*[F.sum(rule).alias(rule) for rule in SITE_RULES])
        .join(pool_totals_df, key_cols)
        .unpivot(key_cols, [*SITE_RULES, *POOL_RULES], "rule", "violations")
        .withColumn("passed", col("violations") == 0)
    )


def locate_violations(allocation_df: DataFrame) -> DataFrame:
    """Return the violation count and the first and last violating interval per portfolio-month, ``rule`` and site.

    Pool rules are not specific to a site, so their ``meter_id`` is null.
    """

    def explode_violations(rules: dict[str, str]) -> Column:
        return explode(
            array(*[when(expr(predicate), rule) for rule, predicate in rules.items()])
        ).alias("rule")

    site_violations_df = allocation_df.select(
        *SITE_MONTH_KEY, "interval_end", explode_violations(SITE_RULES)
    )
    pool_violations_df = pool(allocation_df).select(
        *PORTFOLIO_MONTH_KEY, "interval_end", explode_violations(POOL_RULES)
    )
    return (
        union_all([site_violations_df, pool_violations_df])
        .filter("rule IS NOT NULL")
        .groupBy(*PORTFOLIO_MONTH_KEY, "rule", "meter_id")
        .agg(
            count("*").alias("violations"),
            F.min("interval_end").alias("first_end"),
            F.max("interval_end").alias("last_end"),
        )
    )
