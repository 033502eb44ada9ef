import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakeferry.plans.mirror import Mirror
from lakeferry.plans.sandbox import RestrictedStore
from lakeferry.runtime import create_scratch_folder, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone with DST. Results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "1")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.lakeferry.transferTasks", "3")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of snapshots")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def scratch(spark):
    """Create a scratch folder owned by this run, so jobs are allowed to delete files in it."""
    return create_scratch_folder(spark, "test")


@pytest.fixture
def mirror(spark, scratch):
    return Mirror(spark, scratch / "landing")


@pytest.fixture
def store(scratch):
    return RestrictedStore(scratch / "store")


@pytest.fixture
def large_tables(spark):
    """Disable automatic broadcast joins so Spark plans as if every table were large."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
