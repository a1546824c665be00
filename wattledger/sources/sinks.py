"""Idempotent writers for result tables, so that jobs can be safely rerun."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    struct,
)
from pyspark.sql.types import StructType

from wattledger.session import COMPRESSION, run_concurrently, new_work_dir, written
from wattledger.sources import files

log = logging.getLogger(__name__)

# Partition value for rows without a billing month.
NO_MONTH = "none"

# Rows within each file are sorted by whichever of these columns the table has.
_FILE_SORT_COLUMNS = ("billing_month", "position", "portfolio_id", "line_no")

# RFC 4180 CSV. Whitespace is preserved, and empty strings stay distinct from nulls.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_WRITE_OPTIONS = {"parquet": {"compression": COMPRESSION}, "csv": _CSV_OPTIONS}
_READ_OPTIONS = {
    "parquet": {},
    "csv": _CSV_OPTIONS | {"multiLine": "true", "nullValue": "\0"},
}


class OutputFolder:
    """An output directory with one subdirectory per result table.

    ``path`` defaults to a new directory under the cluster's shared directory.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.path = path or new_work_dir(spark, "output")
        self.file_format = file_format

    def table_path(self, name: str) -> str:
        """Return the path of table ``name``."""
        return f"{self.path}/{name}"

    def months_of(self, name: str) -> set[str]:
        """Return a table's existing ``billing_month`` partition values, including ``NO_MONTH``."""
        entries = files.list_names(self.spark, self.table_path(name))
        return {
            entry.removeprefix("billing_month=")
            for entry in entries
            if entry.startswith("billing_month=")
        }

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        self._writer(df).mode("overwrite").save(self.table_path(name))
        return self.read(name, df.schema)

    def write_months(
        self, name: str, df: DataFrame, months: Sequence[str]
    ) -> DataFrame:
        """Overwrite the ``months`` partitions of a table with ``df``, preserving other partitions.

        Returns those partitions as read back. Rows without a month go to the ``NO_MONTH`` partition
        if ``months`` includes it, and are dropped otherwise.
        """
        if "billing_month" not in df.columns:
            df = df.withColumn("billing_month", lit(NO_MONTH))
        df = df.fillna(NO_MONTH, ["billing_month"])
        if NO_MONTH not in months:
            df = df.filter(col("billing_month") != NO_MONTH)
        path = self.table_path(name)
        existing_months = self.months_of(name).intersection(months)

        sort_columns = [column for column in _FILE_SORT_COLUMNS if column in df.columns]
        writer = self._writer(df.sortWithinPartitions(*sort_columns)).partitionBy(
            "billing_month"
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").save(path)

        # Dynamic overwrite only replaces partitions that have new rows. Clear stale data from months
        # that are now empty, such as one whose invoices have all been withheld.
        if existing_months:
            written_months = {
                row[0] for row in df.select("billing_month").distinct().collect()
            }
            for month in existing_months - written_months:
                self.write(
                    f"{name}/billing_month={month}", df.drop("billing_month").limit(0)
                )
        return self.read_months(name, df.schema, months)

    def write_text(self, name: str, text: str) -> None:
        """Overwrite directory ``name`` with a single text file containing ``text``."""
        self.spark.range(1, numPartitions=1).select(lit(text)).write.mode(
            "overwrite"
        ).text(self.table_path(name))

    def write_documents(self, documents: DataFrame, kinds: Sequence[str]) -> None:
        """Write each document as a text file, partitioned by month, portfolio and ``kind``.

        If a portfolio-month is missing a kind, a placeholder notice is written instead. This
        overwrites the stale statement of a month that has since been withheld.
        """
        key_columns = ["billing_month", "portfolio_id"]
        documents_by_kind = map_from_entries(collect_list(struct("kind", "document")))
        texts = (
            documents.groupBy(*key_columns)
            .agg(documents_by_kind.alias("by_kind"))
            .withColumn("kind", explode(lit(list(kinds))))
            .selectExpr(
                *key_columns,
                "kind",
                "coalesce(by_kind[kind], 'Withheld: see the quality report.') AS text",
            )
        )
        writer = texts.write.partitionBy(*key_columns, "kind").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").text(self.table_path("documents"))

    def publish(
        self,
        months: Sequence[str] | None = None,
        **tables: DataFrame | Callable[[], DataFrame],
    ) -> None:
        """Write tables concurrently, overwriting the ``months`` partitions if given and whole tables otherwise.

        A table may be passed as a callable so that it is also built concurrently.
        """

        def publish_table(name: str) -> None:
            df = tables[name]() if callable(tables[name]) else tables[name]
            if months is None:
                self.write(name, df)
            else:
                self.write_months(name, df, months)
            log.info("published %s", self.table_path(name))

        run_concurrently(self.spark, *[partial(publish_table, name) for name in tables])

    def append_new(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        range_column: str | None = None,
    ) -> DataFrame:
        """Insert rows whose key is not yet in an append-only table, and return the full table.

        ``range_column`` optionally names a key column that mostly increases over time, so that files
        outside its min/max range in ``df`` can be skipped.
        """
        existing_keys = self.read(name, df.schema).select(*key_columns)
        if range_column:
            df = written(df)
            existing_keys = existing_keys.filter(
                col(range_column).between(
                    *df.agg(F.min(range_column), F.max(range_column)).first()
                )
            )
        new_rows = df.join(existing_keys, list(key_columns), "left_anti").select(
            *df.columns
        )
        self._writer(new_rows).mode("append").save(self.table_path(name))
        return self.read(name, df.schema)

    def append_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch atomically and exactly once, without reading the existing table."""
        target_path = f"{self.table_path(name)}/batch={batch_id}"
        staging_path = f"{self.table_path(name)}/_{uuid.uuid4().hex}"
        if not files.exists(self.spark, target_path):
            self._writer(df).save(staging_path)
            files.rename(self.spark, staging_path, target_path)

    def read_months(
        self, name: str, schema: StructType, months: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table partitioned by month, optionally filtered to ``months``."""
        if "billing_month" not in schema.names:
            schema = StructType(list(schema)).add("billing_month", "string")
        df = self.read(name, schema)
        return (
            df if months is None else df.filter(col("billing_month").isin(list(months)))
        )

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table's current contents with ``schema``, or return an empty DataFrame if it does not exist."""
        path = self.table_path(name)
        if not files.exists(self.spark, path):
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.format(self.file_format).options(
            **_READ_OPTIONS[self.file_format]
        )
        return reader.schema(schema).load(path).select(*schema.names)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.file_format).options(
            **_WRITE_OPTIONS[self.file_format]
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)
