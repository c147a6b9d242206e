import os

import pytest

from nextpick.session import build_session
from nextpick.settings import Limit
from tests.datasets import write_empty_tables, write_edge_case_tables

# Low enough that the small test tables exercise every scale-out code path.
TINY_LIMITS = {
    Limit.SLICE_ROWS: 24,
    Limit.BROADCAST_BYTES: 200 << 10,
    Limit.BLOCK_BYTES: 200 << 10,
    Limit.TILE_ITEMS: 200,
    Limit.HEAVY_USER_ITEMS: 20,
    Limit.STRETCH_EVENTS: 7,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "nextpick tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one with an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    return write_edge_case_tables(small_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    return write_empty_tables(small_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def set_conf(spark):
    """Set Spark session configs for one test and unset them on teardown."""
    changed_keys = set()

    def apply_settings(settings):
        changed_keys.update(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield apply_settings
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def set_limits(set_conf):
    return lambda limits: set_conf(
        {limit.key: value for limit, value in limits.items()}
    )


@pytest.fixture
def tiny_limits(set_limits):
    set_limits(TINY_LIMITS)


@pytest.fixture(params=["usual_limits", "tiny_limits"])
def any_limits(request, set_limits):
    set_limits(TINY_LIMITS if request.param == "tiny_limits" else {})
