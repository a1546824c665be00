"""Test URL rules against hand-computed cases and a brute-force scan of the rules. All URLs are synthetic."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from tests.llm.corpus import with_conflicting_columns, has_python_operator, table
from wattledger.errors import ConfigurationError
from wattledger.llm import queries
from wattledger.llm.bloom import BloomCascade
from wattledger.llm.url_filter import apply_url_rules

PAGE_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "host": pa.int32()})
RULE_SCHEMA = pa.schema(
    {"verdict": pa.string(), "host": pa.string(), "path": pa.string()}
)


def run_url_filter(spark, urls, rules, **options) -> list[tuple]:
    pages = with_conflicting_columns(table(spark, list(enumerate(urls)), PAGE_SCHEMA))
    rows = apply_url_rules(pages, table(spark, rules, RULE_SCHEMA), **options).collect()
    return [(row.host, row.path, row.rule, row.verdict) for row in sorted(rows)]


def test_bloom_cascade_is_exact_on_its_universe(spark):
    universe = spark.range(200_000).select("id", col("id").cast("string").alias("key"))
    cascade = BloomCascade.of(universe.filter("id % 20 = 0"), universe)
    assert len(cascade.levels) >= 3
    assert sum(len(level.bits) for level in cascade.levels) < 3 * 10_000
    assert universe.filter(
        cascade.contains(col("key")) != expr("id % 20 = 0")
    ).isEmpty()


def test_parses_urls_and_applies_matching_rule(spark):
    long_path = "/es/" + "x" * 200_000
    cases = {
        "https://WWW.Example.ORG/es/1?a=/b#c": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://example.org?next=/es/": ("example.org", "", None, "allow"),
        "https://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://É.com/de/\n://y.org/": ("É.com", "/de/\n://y.org/", "com/de/", "block"),
        "://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
        "file:///de/": ("", "/de/", None, "allow"),
        f"http://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        run_url_filter(spark, [*cases, *cases], queries.URL_RULES)
        == [*cases.values()] * 2
    )


@pytest.mark.parametrize("rules_per_pass", [10_000, 250])
def test_large_rule_set_matches_brute_force_scan(spark, rules_per_pass):
    rng = random.Random(1)

    def random_location(min_labels: int, max_labels: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(
                ["a", "b", "c", "ab", "bc", "abc", "d"],
                k=rng.randint(min_labels, max_labels),
            )
        )
        return (
            host,
            ("/" + "".join(rng.choices("xy/", k=6)))[: rng.randint(0, 2 * max_labels)],
        )

    rules = [
        (rng.choice(["allow", "block"]), *random_location(2, 3)) for _ in range(400)
    ]
    locations = [random_location(1, 4) for _ in range(3000)]

    def scan_rules(host: str, path: str) -> tuple:
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        return host, path, rule, verdict

    urls = [f"https://{host}{path}" for host, path in locations]
    result = run_url_filter(
        spark, urls, rules, default="block", rules_per_pass=rules_per_pass
    )
    assert result == [scan_rules(*location) for location in locations]


def test_handles_empty_tables_and_rejects_invalid_rules(spark):
    assert run_url_filter(spark, [], [("block", "org", None)]) == []
    assert run_url_filter(spark, ["http://a.org/"], []) == [
        ("a.org", "/", None, "allow")
    ]
    for rule in [("deny", "org", "/"), ("block", None, "/"), ("block", "org", "es")]:
        with pytest.raises(ConfigurationError):
            run_url_filter(spark, [], [rule])


def test_sample_page_verdicts_match_sql_without_shuffle(spark, data_dir):
    verdicts = queries.url_verdicts(spark, data_dir)
    assert not has_python_operator(verdicts)
    assert "Exchange" not in verdicts._jdf.queryExecution().executedPlan().toString()
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW pages AS FROM '{data_dir}/pages.parquet'")
        assert sorted(map(tuple, verdicts.collect())) == sorted(
            conn.execute(queries.URL_VERDICTS_SQL).fetchall()
        )
