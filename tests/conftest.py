"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest

from airtally.session import build_session
from airtally.sources.tables import Tables
from tests.builders import table
from tests.rough_tables import write_edge_case_tables
from tests.streams import FakeTopic


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Allow one retry per task, since failed tasks are retried on a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark, data_dir) -> Tables:
    return Tables(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="session")
def rough(spark, tmp_path_factory) -> Tables:
    tables_dir = tmp_path_factory.mktemp("rough")
    write_edge_case_tables(tables_dir)
    return Tables(spark, str(tables_dir))


@pytest.fixture(scope="session")
def provinces(spark):
    rows = [("100", "北京"), ("200", "广东"), ("210", "上海"), ("220", "天津")]
    return table(spark, "province_code string, province string", rows)


@pytest.fixture
def topic(spark, tmp_path):
    return FakeTopic(spark, tmp_path / "log")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
