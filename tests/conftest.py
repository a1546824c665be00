"""Fixtures shared by all tests."""

from __future__ import annotations

import os

import pytest

from tests.builders import Inputs
from tests.expected import SqlOracle
from wattledger.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "6g",
        # Tests run many short jobs, so the optimising JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so use an unusual one to expose any dependency.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the sample data directory. ``TEST_DATA_SCALE`` selects the subdirectory of ``TEST_DATA_DIR``."""
    return (
        f"{os.environ['TEST_DATA_DIR']}/{os.environ.get('TEST_DATA_SCALE', 'sf0.01')}"
    )


@pytest.fixture(scope="session")
def expected(data_dir) -> SqlOracle:
    return SqlOracle(data_dir)


@pytest.fixture
def inputs() -> Inputs:
    """Return an input builder seeded with the default tariff."""
    builder = Inputs()
    builder.tariff()
    return builder


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(conf: dict[str, str]) -> None:
        for key, value in conf.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
