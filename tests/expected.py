"""Run the cross-check SQL in DuckDB and compare results against its output."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from wattledger import crosscheck
from wattledger.sources.tables import SCHEMAS


class SqlOracle:
    """Reference SQL relations over a directory of tables. Each is materialised once, on first use."""

    def __init__(self, data_dir: str) -> None:
        self._db = duckdb.connect(config={"temp_directory": ""})
        self._made: set[str] = set()
        for name in SCHEMAS:
            self._db.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")

    def __getitem__(self, name: str) -> pa.Table:
        return self.query(f"-- uses: {name}\nFROM {name}")

    def query(self, sql: str) -> pa.Table:
        """Run a statement after materialising any dependencies declared in a ``-- uses:`` line."""
        self._make(crosscheck.direct_dependencies(sql))
        return self.run(sql)

    def run(self, sql: str) -> pa.Table:
        """Run a statement without resolving its dependencies."""
        return pa.table(self._db.sql(sql))

    def _make(self, names: list[str]) -> None:
        for name in names:
            if name not in self._made:
                sql = crosscheck.statements()[name]
                self._make(crosscheck.direct_dependencies(sql))
                self._db.execute(
                    f"CREATE TABLE {name} AS\n{crosscheck.expand_variants(sql)}"
                )
                self._made.add(name)


def to_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert to pandas with naive UTC timestamps, using nullable integers to avoid precision loss."""
    naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(naive_fields)).to_pandas(
        types_mapper={pa.int64(): pd.Int64Dtype()}.get
    )


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    sort_columns = [
        field.name
        for field in table.schema
        if not pa.types.is_floating(field.type) and not field.type.num_fields
    ]
    return to_pandas(table.sort_by([(name, "ascending") for name in sort_columns]))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and tolerating floating-point summation error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual_pdf = _to_sorted_pandas(actual)
    expected_pdf = _to_sorted_pandas(expected)
    for name in actual_pdf.columns:
        if actual_pdf[name].dtype == expected_pdf[name].dtype == np.float64:
            np.testing.assert_allclose(
                actual_pdf[name],
                expected_pdf[name],
                rtol=1e-11,
                atol=1e-6,
                err_msg=name,
            )
        elif not actual_pdf[name].equals(expected_pdf[name]):
            pd.testing.assert_series_equal(
                actual_pdf[name], expected_pdf[name], check_exact=True
            )
