import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_dataset
from tests.support import LandingZone, feed_row, message_row, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session with cross joins disabled and a time zone where DST ends partway through the logs."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(tmp_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root):
    """Path to a dataset of realistic logs."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Path to a dataset of edge cases."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(folder)
    return str(folder)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Dataset path, parametrized over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def landing(tmp_path):
    return LandingZone(tmp_path)


@pytest.fixture(scope="session")
def four_users(tmp_path_factory):
    """A one-day dataset small enough to verify by hand.

    User 2 only views the feed and receives messages, and user 4 only receives messages.
    """
    female_profile = {"gender": 0, "age": 30}
    male_profile = {"gender": 1, "age": 20}
    feed = [feed_row(0, **female_profile), feed_row(2, os="Android", **female_profile)]
    feed += [feed_row(1, action, **male_profile) for action in ("view", "view", "like")]
    messages = [message_row(1, receiver, **male_profile) for receiver in (2, 2, 3)]
    messages += [
        message_row(3, receiver, os="Android", **male_profile) for receiver in (1, 4)
    ]
    return write_dataset(
        tmp_path_factory.mktemp("four-users"),
        feed_actions=feed,
        message_actions=messages,
    )
