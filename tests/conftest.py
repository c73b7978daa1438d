"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from shopsift.operators.sequences import HOT_KEY_SETTING
from shopsift.session import build_session
from tests.helpers import collect_dicts, settings
from tests.oddities import write_fuzzed_tables

# Lower the hot-key threshold so that small tables exercise the skew-handling code path.
SPLIT_HOT_KEYS_CONF = {
    HOT_KEY_SETTING: "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR on which queries are compared",
    )


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with a DST transition in the data's date range to expose any dependence on the session time zone.
    timezone_conf = {"spark.sql.session.timeZone": "America/Los_Angeles"}
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            **timezone_conf,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def given_tables(request, data_root):
    return os.path.join(data_root, request.config.getoption("--tables", "sf0.01"))


@pytest.fixture(scope="session")
def small_tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def large_tables(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="session")
def odd_tables(data_root, tmp_path_factory):
    return write_fuzzed_tables(
        os.path.join(data_root, "sf0.01"), tmp_path_factory.mktemp("odd-tables")
    )


@pytest.fixture
def split_hot_keys(spark):
    with settings(spark, SPLIT_HOT_KEYS_CONF):
        yield


@pytest.fixture(scope="module", params=["given_tables", "odd_tables"])
def data_dir(request, spark):
    with settings(spark, SPLIT_HOT_KEYS_CONF if request.param == "odd_tables" else {}):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows_of(request, spark, data_dir):
    """Yield a result lookup for the module's ``QUERIES``. Queries run concurrently because small ones leave cores idle."""

    def run_query(name):
        return collect_dicts(request.module.QUERIES[name](spark, data_dir))

    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "name" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    futures = {
        name: pool.submit(run_query, name)
        for name in dict.fromkeys(test.callspec.params["name"] for test in tests)
    }
    yield lambda name: futures[name].result() if name in futures else run_query(name)
    pool.shutdown(cancel_futures=True)
