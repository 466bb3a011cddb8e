from __future__ import annotations

import os
from contextlib import contextmanager

import pytest

from hearthmart.session import start_session
from tests.made_up import MessyDataGenerator, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides session settings."""

    @contextmanager
    def override_settings(settings: dict):
        original_settings = {name: spark.conf.get(name) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)

    return override_settings


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def mess() -> dict[str, list[dict]]:
    return MessyDataGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory, mess) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **mess)


@pytest.fixture(scope="session")
def tables_of(tmp_path_factory):
    """Return a function that writes the given rows as input tables and returns their folder."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)
