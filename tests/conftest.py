import os
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rillwork import Run
from rillwork.session import configure_session

# Query planning and compilation dominate runtime on small inputs; these settings reduce that cost.
FAST_PLANNING_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(map=FAST_PLANNING_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return configure_session(session)


@pytest.fixture(scope="session")
def data() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


def pytest_collection_modifyitems(items) -> None:
    """Start background cases first and collect their results last, with other tests in between."""
    background_items = [item for item in items if "together" in item.fixturenames]
    first_cases = {item.function: item for item in reversed(background_items)}.values()
    items.sort(
        key=lambda item: (
            0 if item in first_cases else 2 if item in background_items else 1
        )
    )


@pytest.fixture(scope="session")
def background(spark):
    """Yield a thread pool, a session with isolated config and streams, and a dict for futures."""
    pool = ThreadPoolExecutor(4)
    yield pool, configure_session(spark.newSession()), {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def together(request, background, tmp_path_factory):
    """Run ``check(spark, folder, **parameters)`` concurrently for all selected cases of a test.

    Small jobs are dominated by single-threaded query planning. Each case still passes or fails
    independently.
    """
    pool, spark, futures = background

    def run_case(check) -> None:
        def bind_check(case):
            return partial(
                check, spark, tmp_path_factory.mktemp("case"), **case.callspec.params
            )

        if request.node in futures:
            return futures[request.node].result()
        for case in request.session.items:
            if case.function is request.function and case is not request.node:
                futures[case] = pool.submit(bind_check(case))
        return bind_check(request.node)()

    return run_case


@pytest.fixture
def source(tmp_path) -> Path:
    """Return a directory path for input tables written by the test itself."""
    return tmp_path / "source"


@pytest.fixture
def run(tmp_path) -> Run:
    return Run(str(tmp_path / "output"), str(tmp_path / "checkpoint"))


@pytest.fixture
def setting(spark):
    """Override Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
