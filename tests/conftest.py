import os

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from tests import awkward
from tests.records import write_datasets

JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
)

# Each example runs a Spark job over many rows, so limit the number of examples and skip shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=HealthCheck,
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{JVM_OPTIONS} -Dderby.stream.error.file={tmp_dir}/derby.log",
        )
        .config("spark.checkpoint.dir", f"{tmp_dir}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{tmp_dir}/catalog")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Results must not depend on the session time zone, so use one with DST and a half-hour offset.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(**overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that small inputs span all partitions, as large ones would."""
    configure(**{"spark.sql.adaptive.coalescePartitions.enabled": False})


def sample(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return sample("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory containing the smallest sample plus handwritten edge-case records."""
    return write_datasets(
        tmp_path_factory.mktemp("awkward"),
        on_top_of=sample("sf0.001"),
        **awkward.DATASETS,
    )
