"""Shared pytest fixtures: a local SparkSession and input data directories for the jobs."""

import pytest

from gridtriage.session import session_builder
from gridtriage.sources.workspace import create_scratch_database
from tests.awkward_data import generate_edge_case_tables
from tests.support import get_sample_dir, write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("gridtriage-tests")
        # Allow one retry per task so tests can inject a failure and verify that the job recovers.
        .master("local[4,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        # Use a time zone with DST; results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def database(spark) -> str:
    return create_scratch_database(spark, "test")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_exports(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir) -> str:
    """Parametrize a test over the smallest sample dataset and the edge-case dataset."""
    return get_sample_dir("sf0.001") if request.param == "sample" else awkward_dir


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark configs, and restore the originals on teardown."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(dict(original_conf))


@pytest.fixture
def as_if_large(configure):
    """Simulate large-table plans by disabling auto-broadcast joins and AQE partition coalescing."""
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
