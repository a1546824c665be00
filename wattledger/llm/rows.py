"""Row keys, plus joins and cumulative offsets that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    shiftright,
    struct,
    xxhash64,
)

from wattledger.operators.scaling import find_hot_keys, salted_join
from wattledger.session import written

# Composite key that identifies and orders document rows. Only identical rows have the same key.
ROW_KEY = ["row_id", "row_hash"]

# Sentinel for null ids, so that they sort last.
MAX_ID = 2**63 - 1

# Join keys with more rows than this are salted across multiple tasks.
ROWS_PER_SALT = 2000

# Maximum number of 64-bit keys to broadcast (up to about 250 MB).
MAX_SIEVE_KEYS = 2**22


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row, regardless of their names and types."""
    columns = [col("`" + name.replace("`", "``") + "`") for name in df.columns]
    return xxhash64(
        *[
            expr
            for column in columns
            for expr in (column.isNull(), column.cast("string"))
        ]
    )


def id_sort_key(name: str) -> Column:
    """Cast the id column ``name`` to long, replacing nulls with ``MAX_ID``."""
    return coalesce(col(name).cast("long"), lit(MAX_ID))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return ``ROW_KEY`` and the original columns, nested in a ``row`` struct to avoid name collisions."""
    return docs.select(
        id_sort_key("doc_id").alias("row_id"),
        row_hash(docs).alias("row_hash"),
        struct("*").alias("row"),
    )


def sanitize_text(text: Column | str) -> Column:
    """Replace null ``text`` with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and the sanitized ``text`` of every row."""
    return with_row_key(docs).select(*ROW_KEY, sanitize_text("row.text").alias("text"))


def replace_row_text(docs: DataFrame, text: Column) -> Column:
    """Replace the text in the ``row`` struct of ``with_row_key(docs)``, updating ``n_chars`` if present."""
    row = col("row").withField("text", text)
    return (
        row.withField("n_chars", length(text).cast("long"))
        if "n_chars" in docs.columns
        else row
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def skew_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on ``key``, salting the hot keys of ``skewed_df``. ``skewed_df`` is scanned twice."""
    return salted_join(
        skewed_df,
        lookup_df,
        find_hot_keys(skewed_df, [key], ROWS_PER_SALT),
        spread_by,
        how,
    )


def skew_join_with_counts(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    count: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Like ``skew_join``, but use the precomputed row count per key in the ``count`` column of ``lookup_df``."""
    return salted_join(
        skewed_df,
        lookup_df,
        find_hot_keys(lookup_df, [key], ROWS_PER_SALT, counted_in=count),
        spread_by,
        how,
    )


def prefilter_for_join(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Prefilter ``df`` for an inner join with the materialized table ``wanted`` on a 64-bit ``key``.

    If ``wanted`` is small enough, a broadcast semi join drops unmatched rows before the shuffle.
    """
    if wanted.count() > MAX_SIEVE_KEYS:
        return df
    return df.join(broadcast(wanted.select(key)), key, "left_semi")


def filter_duplicate_keys(
    df: DataFrame, key: str, spread_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once, with the per-key ``aggregates`` added.

    ``df`` is scanned twice, and the rows of a key never have to fit in a single task.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    duplicate_keys = written(
        df.groupBy(key)
        .agg(F.count("*").alias("sharers"), *agg_exprs)
        .filter("sharers > 1")
    )
    hot_keys = find_hot_keys(duplicate_keys, [key], ROWS_PER_SALT, counted_in="sharers")
    # Duplicate keys are rare, so use a shuffle hash join to avoid sorting all the rows.
    return salted_join(
        df, duplicate_keys.drop("sharers"), hot_keys, spread_by, hint="shuffle_hash"
    )


def with_cumulative_offset(
    df: DataFrame, name: str, amount: Column, within: str, order_hash: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` per ``within`` group, ordered by a 64-bit hash.

    The hash's leading bits split each group into evenly sized buckets, so no sampling is needed and
    the rows are shuffled once. The number of buckets does not affect the result.
    """
    bucket_bits = (4 * get_shuffle_partitions(df)).bit_length()
    bucketed_df = df.withColumn("slice", shiftright(order_hash, 64 - bucket_bits))
    bucket_totals = bucketed_df.groupBy(within, "slice").agg(
        F.sum(amount).alias("total")
    )
    preceding_total = F.sum("total").over(
        Window.partitionBy(within).orderBy("slice")
    ) - col("total")
    bucket_offsets = bucket_totals.select(
        within, "slice", preceding_total.alias("base")
    )
    bucket_window = (
        Window.partitionBy(within, "slice")
        .orderBy(order_hash)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("base") + F.sum(amount).over(bucket_window) - amount
    return bucketed_df.join(bucket_offsets.hint("merge"), [within, "slice"]).select(
        *df.columns, offset.alias(name)
    )
