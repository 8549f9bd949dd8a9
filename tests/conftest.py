import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from tests.market import generate_market_data, write_tables
from tests.support import Run
from tidemark.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A zone with daylight saving shows up any calculation that wrongly depends on the session's zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR does not name the sample tables."
    )


@pytest.fixture(scope="session")
def small_tables(sample_folder) -> str:
    return f"{sample_folder}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables(sample_folder) -> str:
    return f"{sample_folder}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    """A small made-up market with every kind of faulty row."""
    return write_tables(tmp_path_factory.mktemp("odd_tables"), **generate_market_data())


@pytest.fixture(scope="session")
def short_tables(tmp_path_factory) -> str:
    """That market with only its shortest daily series, which give six feature rows and one training row."""
    tables = generate_market_data()
    tables["daily_bars"] = [
        row for row in tables["daily_bars"] if row[0] in ("EDGE", "FLAT", "ONE", "NONE")
    ]
    return write_tables(tmp_path_factory.mktemp("short_tables"), **tables)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty_tables"))


@pytest.fixture(scope="module")
def started_runs(spark, request, tmp_path_factory):
    """Start the jobs of a module's selected ``running`` tests side by side, as one small job leaves most cores idle."""

    def execute(job, data_dir: str, settings: dict, out_dir) -> Run:
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        folder = (
            {"out_dir": str(out_dir)}
            if "out_dir" in inspect.signature(job).parameters
            else {}
        )
        return Run(
            job.__name__, data_dir, out_dir, job(session, data_dir, **folder).toArrow()
        )

    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "run" in test.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(5), {}
    for test in tests:
        job, tables, settings = test.callspec.params["run"]
        out_dir = tmp_path_factory.mktemp(job.__name__)
        with suppress(pytest.skip.Exception):
            futures[test.nodeid] = pool.submit(
                execute, job, request.getfixturevalue(tables), settings, out_dir
            )
    pool.shutdown()
    return futures


@pytest.fixture
def run(started_runs, request) -> Run:
    request.getfixturevalue(request.param[1])
    return started_runs[request.node.nodeid].result()
