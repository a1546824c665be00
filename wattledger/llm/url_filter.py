"""Allow or block URLs by host and path, without joining the pages to the rules.

A URL has one lookup key per rule shape, where a shape is a number of host labels and a path prefix
length. Two Bloom filter cascades, built over all keys in the corpus, identify exactly which keys
are allow rules and which are block rules. Pages are only scanned, so a hot host causes no skew.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    from_json,
    greatest,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    translate,
    xxhash64,
)

from wattledger.errors import ConfigurationError
from wattledger.llm.bloom import BloomCascade
from wattledger.operators.scaling import evaluate_once
from wattledger.session import written

VERDICTS = ("allow", "block")

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MATCH_SCHEMA = "struct<length: int, host_length: int, verdict: string, rule: string>"


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = "allow",
    rules_per_pass: int = 2**21,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule`` and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased, and the path runs from there to ``?`` or ``#``. Both are empty if the URL is null or
    has no ``://``.

    ``rules_df`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path; a null or empty path matches every path. The longest
    rule takes precedence, then the longer host, then ``block``. If no rule matches, ``rule`` is null
    and the verdict is ``default``. A rule with no host, an unknown verdict or a path without a
    leading ``/`` raises ``ConfigurationError``.

    Each row is evaluated independently, regardless of URL length, so duplicate rows are preserved.
    Either input may be empty. The filters sent to a task take under 12 bytes per rule; more than
    ``rules_per_pass`` rules are applied in multiple passes, with the same result.
    """
    rules_df = written(_validate_rules(rules_df, default))
    shapes_json = to_json(collect_set(struct("labels", "path_length")))
    num_rules, shapes_json = rules_df.agg(count("*"), shapes_json).first()
    keys = _keys(
        from_json(lit(shapes_json), "array<struct<labels: int, path_length: int>>")
    )

    host, path = (
        coalesce(regexp_extract("url", _HOST_PATH_PATTERN, group_idx), lit(""))
        for group_idx in (1, 2)
    )
    parsed_df = pages_df.select(
        struct("*").alias("row"), _lower_ascii(host).alias("host"), path.alias("path")
    )
    all_keys_df = parsed_df.select(explode(keys).alias("key"))

    matched_df = parsed_df.withColumn("best", lit(None).cast(_MATCH_SCHEMA))
    num_passes = math.ceil(num_rules / rules_per_pass)
    for pass_idx in range(num_passes):
        pass_rules_df = rules_df.filter(
            pmod(xxhash64("key"), lit(num_passes)) == pass_idx
        )
        matches = [
            _best_match(
                keys,
                BloomCascade.of(
                    pass_rules_df.filter(col("verdict") == verdict), all_keys_df
                ),
                verdict,
            )
            for verdict in VERDICTS
        ]
        matched_df = evaluate_once(
            written(matched_df) if pass_idx else matched_df,
            best=greatest("best", *matches),
        )

    row = col("row").withField("host", col("host")).withField("path", col("path"))
    row = row.withField("rule", col("best.rule")).withField(
        "verdict", coalesce("best.verdict", lit(default))
    )
    return matched_df.select(row.alias("row")).select("row.*")


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _validate_rules(rules_df: DataFrame, default: str) -> DataFrame:
    """Validate the rules and return their ``key``, ``verdict`` and shape (``labels``, ``path_length``)."""
    if default not in VERDICTS:
        raise ConfigurationError(f"the default verdict must be one of {VERDICTS}")
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (
        host.rlike(r"\A[^/?#]+\z")
        & path.rlike(r"\A(/|\z)")
        & col("verdict").isin(*VERDICTS)
    )
    if invalid_rules := rules_df.filter(~coalesce(is_valid, lit(False))).take(3):
        raise ConfigurationError(
            f"unusable URL rules: {[rule.asDict() for rule in invalid_rules]}"
        )
    label_count = size(split(host, r"\.")).alias("labels")
    return rules_df.select(
        concat(host, path).alias("key"),
        "verdict",
        label_count,
        length(path).alias("path_length"),
    )


def _keys(shapes: Column) -> Column:
    """Return the distinct rule keys of the given shapes that would match the row's ``host`` and ``path``."""

    def build_key(shape: Column) -> Column:
        domain = call_function(
            "substring_index", col("host"), lit("."), -shape["labels"]
        )
        return concat(domain, left(col("path"), shape["path_length"]))

    return array_distinct(transform(shapes, build_key))


def _best_match(keys: Column, cascade: BloomCascade, verdict: str) -> Column:
    """Return the highest-precedence key in ``cascade`` as a struct that sorts by precedence, or null if none matches."""

    def to_match_struct(key: Column) -> Column:
        return struct(
            length(key), length(substring_index(key, "/", 1)), lit(verdict), key
        ).cast(_MATCH_SCHEMA)

    return array_max(transform(F.filter(keys, cascade.contains), to_match_struct))
