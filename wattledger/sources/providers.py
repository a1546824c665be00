"""Provider contracts as a lookup table of any size, joined to files and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    least,
    length,
    lit,
    sequence,
    struct,
)

from wattledger.errors import ConfigurationError
from wattledger.operators.scaling import LookupTable
from wattledger.policy import DEFAULT_POLICY, LOCAL_ZONE
from wattledger.sources.contracts import ALLOWED_VALUES

# Maximum length of the prefix used as a join key. A file name is only matched against globs that share its prefix.
_STEM_LENGTH = 24

# Columns derived from the contract fields, corresponding to the ``FeedContract`` properties.
_DERIVED_COLUMN_EXPRS = {
    "zone_name": f"if(zone_name = '{LOCAL_ZONE}', '{DEFAULT_POLICY.zone}', zone_name)",
    "columns": "array_compact(array(meter_column, label_column, clock_column, value_column))",
    "is_plant": "meter_column IS NULL",
    "seconds_to_end": "if(convention = 'beginning', interval_minutes * 60, 0)",
    "kwh_per_unit": "if(unit = 'kw', interval_minutes / 60, 1D) * if(sign_rule = 'negative', -1, 1)",
    "is_cumulative": "register_kind = 'cumulative'",
    "overridden": "coalesce(documented_convention != convention, false)",
}


class ProviderContracts:
    """A lookup over the ``provider_contracts`` table, broadcast only if its measured size is small enough."""

    def __init__(self, contracts: DataFrame) -> None:
        checks = [
            col(name).isin(*ALLOWED_VALUES[name])
            for name in ("register_kind", "sign_rule")
        ]
        if invalid_row := contracts.filter(
            ~coalesce(checks[0] & checks[1], lit(False))
        ).first():
            raise ConfigurationError(
                f"{invalid_row.provider}: unknown register_kind or sign_rule in {invalid_row.asDict()}"
            )
        self.table = contracts.withColumns(
            {name: F.expr(expr) for name, expr in _DERIVED_COLUMN_EXPRS.items()}
        )
        self._terms = LookupTable(
            self.table.select("provider", struct("*").alias("terms")), ["provider"]
        )

    def with_terms(self, df: DataFrame, *field_names: str) -> DataFrame:
        """Add the given contract fields by joining on ``provider``, salting by ``df``'s first column to avoid skew."""
        joined = self._terms.join(df, "left", spread_by=df.columns[0])
        return joined.select(*df.columns, *[f"terms.{name}" for name in field_names])

    def fitting(self, uploads: DataFrame) -> DataFrame:
        """Return the ``upload_id`` of each file whose name matches a glob, with all matching providers in ``fitting``."""
        globs = self.table.selectExpr(
            "provider",
            f"left(substring_index(file_glob, '*', 1), {_STEM_LENGTH}) AS stem",
            "replace(regexp_replace(file_glob, '[!%_]', '!$0'), '*', '%') AS pattern",
        )
        prefix_lengths = explode(
            sequence(lit(0), least(length("file_name"), lit(_STEM_LENGTH)))
        )
        return (
            uploads.select("upload_id", "file_name", prefix_lengths.alias("length"))
            .withColumn("stem", F.expr("left(file_name, length)"))
            .join(globs, "stem")
            .filter("file_name LIKE pattern ESCAPE '!'")
            .groupBy("upload_id")
            .agg(collect_list("provider").alias("fitting"))
        )
