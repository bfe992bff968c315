import os
from pathlib import Path

import pytest

from tests.odd_rows import generate_dirty_rows
from tests.support import LARGE_DATA_CONF, write_source
from tillhouse.plans.load import load_warehouse
from tillhouse.session import session_builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("tillhouse-tests")
        .master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def as_if_large(spark):
    """Return a session configured to use the large-table code paths on small tables."""
    session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_source(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("odd"), **generate_dirty_rows())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample_warehouse(spark, sample_source, tmp_path_factory) -> str:
    """Load the sample tables once and return the warehouse path. Tests must treat it as read-only."""
    return load_warehouse(
        spark, sample_source, str(tmp_path_factory.mktemp("warehouse"))
    ).root.path
