import os
from pathlib import Path

import pytest

from riskloom.runtime import build_session
from tests import sample_tables, support


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("riskloom-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    return sample_tables.write_variant(
        small_dir, tmp_path_factory.mktemp("awkward"), sample_tables.awkward
    )


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    return sample_tables.write_variant(
        small_dir, tmp_path_factory.mktemp("empty"), sample_tables.empty
    )


@pytest.fixture
def as_if_huge(spark):
    with support.large_table_paths(spark):
        yield
