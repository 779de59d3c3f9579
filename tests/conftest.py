import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_feeds
from tests.helpers import TINY_LIMITS, configured
from tidewatch.session import build_session
from tidewatch.storage import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "tidewatch-tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "3g",
            # Tests plan many small queries, for which the JVM's optimizing compiler never pays off.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
                "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
            ),
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so use one with an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def tiny_limits(spark: SparkSession) -> Iterator[None]:
    with configured(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=["whole keys", "sliced keys"])
def any_limits(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with the default limits, and with limits that force the hot-key code paths."""
    if request.param == "sliced keys":
        request.getfixturevalue("tiny_limits")


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample feeds for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """All awkward feeds, each in one file with its rows shuffled."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_feeds.write_shuffled_feeds(data_dir)
    return data_dir


@pytest.fixture(params=["sample feeds", "awkward feeds"])
def any_feeds(request: pytest.FixtureRequest) -> Path:
    if request.param == "sample feeds":
        return request.getfixturevalue("samples") / "sf0.01"
    return request.getfixturevalue("awkward_dir")
