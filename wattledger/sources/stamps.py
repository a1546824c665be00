"""Input fingerprints for detecting table changes between runs without storing a copy of the data."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, xxhash64

from wattledger.operators.scaling import union_all
from wattledger.sources import files
from wattledger.sources.sinks import OutputFolder


def checksum(*columns: str) -> Column:
    """Return an aggregate checksum over ``columns`` that is independent of row order."""
    return F.sum(
        xxhash64(*[expr for name in columns for expr in (isnull(name), name)]).cast(
            "decimal(20)"
        )
    )


def compute_fingerprint(tables: Mapping[str, DataFrame], settings: str) -> str:
    """Return a SHA-256 digest of the rows in ``tables`` and the ``settings`` used to read them."""
    checksums_df = union_all(
        df.select(lit(name).alias("name"), checksum(*df.columns).alias("sum"))
        for name, df in tables.items()
    )
    return hashlib.sha256(
        repr([settings, sorted(map(tuple, checksums_df.collect()))]).encode()
    ).hexdigest()


class FingerprintStore:
    """Append-only log of the input fingerprints used to write the output ``name`` in ``out``."""

    def __init__(self, out: OutputFolder, name: str) -> None:
        self._spark = out.spark
        self._folder = out.table_path(f"_inputs/{name}")

    def last(self) -> str | None:
        """Return the latest fingerprint, or None if none has been recorded."""
        file_names = self._names()
        return (
            files.read_text(self._spark, f"{self._folder}/{file_names[-1]}")
            if file_names
            else None
        )

    def add(self, digest: str) -> None:
        """Record ``digest`` as the output's current input fingerprint, unless it is already the latest."""
        if digest != self.last():
            next_version = (
                max(
                    (int(name.removesuffix(".txt")) for name in self._names()),
                    default=0,
                )
                + 1
            )
            files.create_text_file(
                self._spark, f"{self._folder}/{next_version:09d}.txt", digest
            )

    def _names(self) -> list[str]:
        return [
            name
            for name in files.list_names(self._spark, self._folder)
            if name.endswith(".txt")
        ]
