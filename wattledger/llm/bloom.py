"""Exact membership test without a join, using a Bloom filter cascade over a known universe of keys.

The first level stores the member keys. The second stores the first level's false positives from the
universe, the third stores the member keys that are false positives of the second, and so on until
no false positives remain. See Larisch et al., "CRLite" (2017).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    expr,
    forall,
    getbit,
    lit,
    lpad,
    pmod,
    sequence,
    shiftright,
    struct,
    substr,
    unhex,
    xxhash64,
)

from wattledger.session import written

# Caps the false positive rate of every level at 1 / 2 ** _MIN_PROBES.
_MIN_PROBES = 6


@dataclass(frozen=True)
class BloomFilter:
    """A single level of a cascade. The bit array is sent to tasks as a literal."""

    seed: int
    probes: int
    bits: bytes

    @classmethod
    def of(cls, keys: DataFrame, num_keys: int, seed: int, probes: int) -> BloomFilter:
        """Build a filter from ``num_keys`` distinct ``keys`` with a false positive rate of about ``2 ** -probes``."""
        num_words = math.ceil(num_keys * probes / math.log(2) / 64)
        positions = array(
            *[
                _bit_position(col("key"), seed, lit(probe), 64 * num_words)
                for probe in range(probes)
            ]
        )
        words_df = (
            keys.select(explode(positions).alias("position"))
            .groupBy(shiftright("position", 6).alias("id"))
            .agg(expr("bit_or(shiftleft(1L, int(63 - position % 64)))").alias("word"))
        )
        hex_word = lpad(F.hex(coalesce("word", lit(0))), 16, "0").alias("digits")
        hex_words = array_sort(collect_list(struct("id", hex_word)))["digits"]
        bits_df = (
            keys.sparkSession.range(num_words)
            .join(words_df, "id", "left")
            .agg(unhex(array_join(hex_words, "")))
        )
        return cls(seed, probes, bytes(bits_df.first()[0]))

    def might_contain(self, key: Column) -> Column:
        """Test whether ``key`` may be in the filter. False positives are possible, false negatives are not."""

        def is_bit_set(probe: Column) -> Column:
            position = _bit_position(key, self.seed, probe, 8 * len(self.bits))
            byte = substr(
                lit(self.bits), shiftright(position, 3).cast("int") + 1, lit(1)
            )
            return (
                getbit(
                    conv(F.hex(byte), 16, 10).cast("int"),
                    (7 - position % 8).cast("int"),
                )
                == 1
            )

        return forall(sequence(lit(0), lit(self.probes - 1)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A membership test that is exact for keys in the universe it was built from."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(cls, members: DataFrame, universe: DataFrame) -> BloomCascade:
        """Build the cascade from two DataFrames with a non-null ``key`` column, which may contain duplicates.

        The first level is sized to produce fewer false positives than there are member keys. A cascade
        therefore takes under 12 bytes per member key for any universe, and although the universe
        is scanned twice, only the false positives are shuffled.
        """
        include_df = written(members.select("key").distinct())
        num_keys = include_df.count()
        exclude_df = universe.select("key")
        probes = max(_MIN_PROBES, (universe.count() // max(num_keys, 1)).bit_length())
        levels: list[BloomFilter] = []
        while num_keys:
            levels.append(
                BloomFilter.of(include_df, num_keys, seed=len(levels), probes=probes)
            )
            positives_df = exclude_df.filter(
                levels[-1].might_contain(col("key"))
            ).distinct()
            include_df, exclude_df = (
                written(positives_df.join(include_df, "key", "left_anti")),
                include_df,
            )
            num_keys, probes = include_df.count(), _MIN_PROBES
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test whether ``key`` is a member: it matches a level, and later levels do not mark it a false positive."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member


def _bit_position(key: Column, seed: int, probe: Column, num_bits: int) -> Column:
    return pmod(xxhash64(lit(seed), probe, key), lit(num_bits))
