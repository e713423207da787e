"""Shared Spark session and data fixtures. ``TEST_DATA_DIR`` points to the parent directory of the sample datasets."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

import pytest

from tests.awkward import write_tables
from tickmood.session import build_session
from tickmood.workspace import override_setting

MAX_CONCURRENT_QUERIES = 4


@pytest.fixture(scope="session", autouse=True)
def spark():
    """Create the shared Spark session, using a time zone with daylight saving to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Map each test dataset name to its directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return {
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "awkward": write_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), most_rows=0),
    }


@pytest.fixture
def data_dir(data_dirs, data):
    """Return the directory of the dataset selected by the test's ``data`` parameter."""
    return data_dirs[data]


@pytest.fixture(scope="module")
def pending_results(request, spark, data_dirs):
    """Submit the queries needed by the module's selected tests and yield their futures.

    Small queries spend most of their time waiting, so several run concurrently.
    """
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    query_keys = dict.fromkeys(
        (item.callspec.params["query"], item.callspec.params["data"]) for item in tests
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        key: pool.submit(
            lambda query, data: query(spark, data_dirs[data]).toArrow(), *key
        )
        for key in query_keys
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(pending_results, query, data):
    """Return the result of the test's ``query`` on its ``data`` as an Arrow table."""
    return pending_results[query, data].result()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings until the test ends."""
    with ExitStack() as stack:
        yield lambda settings: [
            stack.enter_context(override_setting(spark, *setting))
            for setting in settings.items()
        ]


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that even small shuffles span multiple tasks."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "24",
        }
    )


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, configure):
    """Run the test twice: with the default settings and with broadcast joins disabled."""
    if request.param == "salted":
        configure(
            {
                "spark.tickmood.broadcastLimitBytes": "-1",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            }
        )


@pytest.fixture
def work(tmp_path):
    """Return a temporary directory for test output."""
    return str(tmp_path)
