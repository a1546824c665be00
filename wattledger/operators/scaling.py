"""Joins and window functions that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    inline,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)

from wattledger.session import checkpoint, scale_partitions

# Any key outside the top 1,000 holds under 0.1% of the rows, so it does not need salting.
_MAX_SALTED_KEYS = 1000
_MAX_SALTS = 4096

# Broadcast threshold for lookup tables, measured as their size when serialized to JSON.
MAX_BROADCAST_BYTES = 64 * 2**20

# A table with one row per series, replicated this many times, is still much smaller than the raw lines.
_LOOKUP_SALTS = 64

# Target number of lines per salt when per-key line counts are available.
LINES_PER_SALT = 100_000

# Size, in 64-bit words, of the Bloom filter used to pre-filter joins with tables too large to broadcast.
_BLOOM_FILTER_WORDS = 2**21

_ROWS_PER_RANGE = 2**16

_DAY_MICROS = 86_400_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, ensuring that each expression is evaluated only once.

    Catalyst inlines a projected expression into the filters, join keys and lambdas that use it.
    It never inlines generator output, so these columns are emitted through a generator.
    """
    replaced_columns = ", ".join(name for name in df.columns if name in columns)
    row = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select(
        expr(f"* EXCEPT ({replaced_columns})" if replaced_columns else "*"),
        inline(array(row)),
    )


def _split_column_encoding(name: str, kind: str) -> tuple[str, str, str]:
    """Return two SQL expressions that encode a column as non-null parts, and a template to decode ``{0}`` and ``{1}``.

    Timestamps and bigints are split into a slowly changing high part and a repeating low part, which
    compress far better than the original value. The second part also encodes nulls.
    """
    if kind == "timestamp":
        micros = f"unix_micros({name})"
        return (
            f"coalesce(int({micros} div {_DAY_MICROS}), 0)",
            f"coalesce({micros} % {_DAY_MICROS}, {_DAY_MICROS})",
            f"if({{1}} = {_DAY_MICROS}, NULL, timestamp_micros({{0}} * {_DAY_MICROS} + {{1}}))",
        )
    if kind == "bigint":
        high = f"coalesce({name} >> 7, 0)"
        low = f"coalesce(tinyint({name} & 127), -1Y)"
        return high, low, "if({1} < 0, NULL, ({0} << 7) | {1})"
    # '1970' is the null placeholder because it casts to every other supported type.
    return (
        f"coalesce({name}, CAST('1970' AS {kind}))",
        f"{name} IS NULL",
        "if({1}, NULL, {0})",
    )


def repartition_packed(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by ``key`` using a compact encoding, so that aggregates within a key need no further shuffle.

    Each task packs its rows for a key into two arrays per column. The key is then shuffled once per
    task, and similar values are adjacent and compress well. Column pruning still applies. All rows for
    one key must fit in memory, and non-key columns must be numeric, string, date or timestamp.
    """
    collect_exprs, decode_exprs = [], {}
    for name, kind in df.dtypes:
        if name not in key:
            # collect_list drops nulls, so both parts must be non-null.
            main_sql, rest_sql, decode_template = _split_column_encoding(name, kind)
            collect_exprs += [
                expr(f"collect_list({main_sql}) AS {name}"),
                expr(f"collect_list({rest_sql}) AS {name}_rest"),
            ]
            decode_exprs[name] = (
                f"{decode_template.format(f'{name}[place]', f'{name}_rest[place]')} AS {name}"
            )
    packed = df.groupBy(*key).agg(
        expr("sequence(0, int(count(*)) - 1) AS places"), *collect_exprs
    )
    return packed.withColumn("place", explode("places")).selectExpr(
        *[decode_exprs.get(name, name) for name in df.columns]
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Measure a materialized table and return whether it is small enough to broadcast."""
    return (
        table.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[
            0
        ]
        <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Measure a materialized table and add a broadcast hint if it is small enough."""
    return broadcast(table) if is_broadcastable(table) else table


class LookupTable:
    """A lookup table for joining with raw lines, which may be streaming or heavily skewed.

    The table's size is measured once. A small table is broadcast, so the lines are not shuffled.
    Otherwise the join is salted. A table that grows with the lines must have one row per key, with
    that key's line count in the ``counted_in`` column, so that only hot keys are replicated.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], counted_in: str | None = None
    ) -> None:
        self._table = table.drop(counted_in) if counted_in else table
        self._keys = list(keys)
        self._is_small = is_broadcastable(self._table)
        self._hot = None
        if counted_in and not self._is_small:
            self._hot = checkpoint(
                find_hot_keys(table, keys, LINES_PER_SALT, counted_in)
            )

    def join(
        self, lines: DataFrame, how: str = "inner", spread_by: str = "line_id"
    ) -> DataFrame:
        """Join ``lines`` with the lookup table. ``how`` must be a join type that drops unmatched lookup rows."""
        if self._is_small:
            return lines.join(broadcast(self._table), self._keys, how)
        if self._hot is not None:
            candidate_lines, unmatched_lines = split_by_bloom_filter(
                lines, self._table, self._keys
            )
            joined = salted_join(
                candidate_lines, self._table, self._hot, [spread_by], how, hint="merge"
            )
            return (
                union_all([joined, unmatched_lines])
                if how in ("left", "left_anti")
                else joined
            )
        salted = lines.withColumn("salt", pmod(F.hash(spread_by), lit(_LOOKUP_SALTS)))
        replicated = self._table.withColumn(
            "salt", explode(sequence(lit(0), lit(_LOOKUP_SALTS - 1)))
        )
        return salted.join(replicated.hint("merge"), [*self._keys, "salt"], how).drop(
            "salt"
        )


def split_by_bloom_filter(
    lines: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``lines`` into those that may match ``table`` and those that cannot, which need no shuffle.

    Uses a fixed-size Bloom filter with a single hash function.
    """
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod({hash_sql} >> 6, {_BLOOM_FILTER_WORDS})")
    bit_mask = expr(f"1L << int({hash_sql} & 63)")
    bloom_filter = broadcast(
        table.groupBy(word_index.alias("sieve_word")).agg(
            bit_or(bit_mask).alias("sieve_bits")
        )
    )
    might_match = (word_index == col("sieve_word")) & (
        col("sieve_bits").bitwiseAND(bit_mask) != 0
    )
    return lines.join(bloom_filter, might_match, "left_semi"), lines.join(
        bloom_filter, might_match, "left_anti"
    )


def semi_join_lines(
    lines: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    counted_in: str | None = None,
) -> DataFrame:
    """Return the ``lines`` whose ``keys`` appear in ``wanted``. See ``LookupTable`` for ``counted_in``."""
    count_columns = [counted_in] if counted_in else []
    return LookupTable(wanted.select(*keys, *count_columns), keys, counted_in).join(
        lines, "left_semi"
    )


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int,
    counted_in: str | None = None,
) -> DataFrame:
    """Return the keys with more than ``rows_per_salt`` rows, with the number of ``salts`` for each.

    If ``counted_in`` is given, ``df`` must have one row per key, with the key's row count in that column.
    """
    key_counts = (
        df.select(*keys, col(counted_in).alias("count"))
        if counted_in
        else df.groupBy(*keys).count()
    )
    hot_key_counts = key_counts.filter(col("count") > rows_per_salt)
    num_salts = least(ceil(col("count") / rows_per_salt), lit(_MAX_SALTS)).cast("int")
    top_keys = hot_key_counts.orderBy(desc("count"), *keys).limit(_MAX_SALTED_KEYS)
    return top_keys.select(*keys, num_salts.alias("salts"))


def _add_salt(
    df: DataFrame, hot_keys: DataFrame, salt_fn: Callable[[Column], Column]
) -> DataFrame:
    keys = [name for name in hot_keys.columns if name != "salts"]
    salt = salt_fn(coalesce("salts", lit(1))).alias("salt")
    return df.join(broadcast(hot_keys), keys, "left").select(*df.columns, salt)


def assign_salt(
    df: DataFrame, hot_keys: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Add a ``salt`` column: the hash of ``spread_by`` modulo the key's salt count from ``find_hot_keys``."""
    return _add_salt(
        df, hot_keys, lambda num_salts: pmod(F.hash(*spread_by), num_salts)
    )


def replicate_across_salts(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Replicate each row once per ``salt``, using the key's salt count from ``find_hot_keys``."""
    return _add_salt(
        df, hot_keys, lambda num_salts: explode(sequence(lit(0), num_salts - 1))
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    hot_keys: DataFrame,
    spread_by: Sequence[str],
    how: str = "inner",
    hint: str | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join on the key columns of ``hot_keys`` plus ``also_on``, salting each hot key across several tasks.

    Rows of ``skewed_df`` are salted by the hash of ``spread_by``, and rows of ``lookup_df`` are replicated
    to every salt of their key. Other keys have a single salt, and the result equals the unsalted join.
    ``how`` must be a join type that drops unmatched ``lookup_df`` rows. ``hint`` is a join hint for that side.
    """
    keys = [name for name in hot_keys.columns if name != "salts"]
    salted = assign_salt(skewed_df, hot_keys, spread_by)
    replicated = replicate_across_salts(lookup_df, hot_keys)
    return salted.join(
        replicated.hint(hint) if hint else replicated, [*keys, *also_on, "salt"], how
    ).drop("salt")


class RangePartitionedWindow:
    """Window functions over groups that may be too large for one task.

    A regular window sorts an entire group in one task. This class range-partitions the rows by ``order``
    and windows each range independently, so only one summary row per range goes through a window over
    its ``within`` group. Methods accept ``self.rows``, or a DataFrame derived from it by filtering or
    adding columns.
    """

    def __init__(
        self, df: DataFrame, order: Sequence[str], within: Sequence[str] = ()
    ) -> None:
        # Range boundaries are sampled, so checkpoint to keep them stable when the rows are read twice.
        partitioned = df.repartitionByRange(*within, *order)
        self.rows = checkpoint(
            partitioned.withColumns(
                {"everything": lit(True), "range_no": spark_partition_id()}
            )
        )
        group_columns = list(within) or ["everything"]
        self._range = [*group_columns, "range_no"]
        self._in_range = Window.partitionBy(*self._range).orderBy(*order)
        self._across_ranges = Window.partitionBy(*group_columns).orderBy("range_no")

    def with_running_total(self, df: DataFrame, name: str, amount: Column) -> DataFrame:
        """Add the cumulative sum of ``amount``, including the current row. An amount of 1 gives row numbers."""

        def cumulative_sum(value: Column, window: WindowSpec) -> Column:
            return F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )

        range_offset = cumulative_sum(col("summary"), self._across_ranges) - col(
            "summary"
        )
        return self._extend(
            df,
            name,
            F.sum(amount),
            range_offset,
            col("carried") + cumulative_sum(amount, self._in_range),
        )

    def with_neighbour(
        self, df: DataFrame, name: str, value: Column, after: bool = False
    ) -> DataFrame:
        """Add the previous row's ``value``, or the next row's if ``after`` is set.

        ``value`` must be non-null and increase monotonically with the sort order.
        """
        boundary_fn, offset_fn = (F.min, lead) if after else (F.max, lag)
        neighbour = coalesce(offset_fn(value).over(self._in_range), col("carried"))
        return self._extend(
            df,
            name,
            boundary_fn(value),
            offset_fn("summary").over(self._across_ranges),
            neighbour,
        )

    def _extend(
        self, df: DataFrame, name: str, summary: Column, carried: Column, result: Column
    ) -> DataFrame:
        range_summaries = (
            df.groupBy(*self._range)
            .agg(summary.alias("summary"))
            .withColumn("carried", carried)
        )
        return df.join(range_summaries, self._range).select(
            *df.columns, result.alias(name)
        )


def running_total(
    df: DataFrame,
    name: str,
    amount: Column,
    order: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of ``amount``, sorted by ``order``, for each ``within`` group of any size."""
    window = RangePartitionedWindow(df, order, within)
    return window.with_running_total(window.rows, name, amount).select(
        *df.columns, name
    )


def renumber_consecutively(df: DataFrame, name: str) -> DataFrame:
    """Renumber the integer column ``name`` of a materialized table consecutively from 1, preserving its order.

    The values must be unique and have few gaps. Integer division then yields evenly sized buckets, so
    the rows need no sampling or checkpoint.
    """
    bucketed = df.withColumn("stretch", expr(f"{name} div {_ROWS_PER_RANGE}"))
    bucket_counts = checkpoint(bucketed.groupBy("stretch").count())
    scale_partitions(df.sparkSession, bucket_counts.count() * _ROWS_PER_RANGE)
    cumulative_counts = running_total(
        bucket_counts, "through", col("count"), ["stretch"]
    )
    bucket_offsets = cumulative_counts.selectExpr(
        "stretch", "through - count AS earlier"
    )
    row_number = F.row_number().over(Window.partitionBy("stretch").orderBy(name))
    return (
        bucketed.join(bucket_offsets, "stretch")
        .withColumn(name, col("earlier") + row_number)
        .select(*df.columns)
    )
