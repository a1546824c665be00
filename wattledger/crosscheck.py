"""DuckDB reference queries for validating job results independently.

Each ``.sql`` file alongside the jobs defines the relation it is named after, in plain SQL with
one row per reading. A ``-- uses:`` line declares the relations it depends on, and the placeholder
``{{relation: old = new}}`` expands to ``relation`` computed with ``new`` substituted for ``old``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cache
from importlib import resources

_PACKAGES = ("wattledger.plans", "wattledger.streaming")


@cache
def statements() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by relation name."""
    sql_files = (
        file
        for package in _PACKAGES
        for file in resources.files(package).joinpath("sql").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def direct_dependencies(sql: str) -> list[str]:
    """Return the relations declared in the ``-- uses:`` line of ``sql``."""
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    return uses_match[1].split(", ") if uses_match else []


def expand_variants(sql: str, definitions: Mapping[str, str] | None = None) -> str:
    """Replace each ``{{...}}`` placeholder in ``sql`` with its subquery."""
    definitions = dict(definitions or statements())

    def build_subquery(variant: re.Match) -> str:
        overrides = {
            old: definitions[new]
            for old, new in re.findall(r"(\w+) = (\w+)", variant[2])
        }
        return (
            f"({inline_dependencies(definitions[variant[1]], definitions | overrides)})"
        )

    return re.sub(r"\{\{(\w+):([^}]+)\}\}", build_subquery, sql)


def inline_dependencies(sql: str, definitions: Mapping[str, str] | None = None) -> str:
    """Inline the dependencies of ``sql`` as CTEs, so that it reads only the input tables."""
    definitions = definitions or statements()
    ctes: dict[str, str] = {}

    def add_cte(name: str, query: str) -> None:
        for dependency in direct_dependencies(query):
            if dependency not in ctes:
                add_cte(dependency, definitions[dependency])
        ctes[name] = f"{name} AS MATERIALIZED (\n{expand_variants(query, definitions)})"

    add_cte("result", sql)
    return "WITH " + ",\n".join(ctes.values()) + "\nSELECT * FROM result"


def build_sql(name: str) -> str:
    """Build the self-contained query for the job or relation ``name``."""
    return inline_dependencies(statements()[name])
