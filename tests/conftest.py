import os
from pathlib import Path

import pytest

from tests.support import LandingFixture
from velotide import Warehouse, build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "velotide tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            # Checksum files double the cost of the many small writes.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "tables")


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFixture(spark, tmp_path / "landing")


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that even small inputs are spread across multiple tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
