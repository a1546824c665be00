"""Expressions for array columns that hold a month of half-hourly values.

Any array referenced inside a lambda must be a materialised column (see ``evaluate_once``),
otherwise Spark recomputes it for every element.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_repeat,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)


def count_where(values: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy ``predicate``."""
    return size(F.filter(values, predicate)).cast("long")


def total(values: Column | str) -> Column:
    """Sum the non-null elements, returning 0 if there are none."""
    return aggregate(values, lit(0.0), lambda acc, value: coalesce(acc + value, acc))


def mean(values: Column) -> Column:
    """Average the non-null elements of a short array, returning null if there are none."""
    return aggregate(
        array_compact(values),
        array(lit(0.0), lit(0.0)),
        lambda acc, value: array(acc[0] + value, acc[1] + 1),
        lambda acc: try_divide(acc[0], acc[1]),
    )


def positions_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based indices of a non-empty array for which ``predicate(index)`` holds, in ascending order."""
    return F.filter(sequence(lit(0), size(values) - 1), predicate)


def consecutive_runs(positions: Column) -> Column:
    """Group ascending positions into maximal consecutive runs, as ``(first, length)`` structs."""
    run_starts = array_except(
        positions, transform(positions, lambda position: position + 1)
    )
    run_ends = array_except(
        positions, transform(positions, lambda position: position - 1)
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(
            first.alias("first"), (last - first + 1).alias("length")
        ),
    )


def overlay_spans(
    base: Column, spans: Column, patch_fn: Callable[[Column], Column]
) -> Column:
    """Overwrite ``base`` with ``patch_fn(span)`` in each of the ascending ``(first, length)`` spans.

    The patches are concatenated into one null-padded array, so the cost is linear in the length
    of ``base`` regardless of the number of spans.
    """

    def pad_patch(span: Column, index: Column) -> Column:
        previous_span = get(spans, index - 1)
        previous_end = coalesce(
            previous_span["first"] + previous_span["length"], lit(0)
        )
        return concat(
            array_repeat(lit(None), span["first"] - previous_end), patch_fn(span)
        )

    overlay = flatten(transform(spans, pad_patch))
    patched = zip_with(overlay, base, lambda new, old: coalesce(new, old))
    return when(size(spans) == 0, base).otherwise(patched)
