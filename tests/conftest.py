import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from adloom.queries.catalogue import discover_queries
from adloom.session import build_session
from adloom.sinks.warehouse import Warehouse
from adloom.sources.landing import Landing
from adloom.sources.schemas import SCHEMAS
from tests.support import collect_rows, write_parquet


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        # A time zone far from UTC with daylight saving exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Tests run many short jobs, for which the JVM's optimising compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(values: dict[str, str]) -> None:
        for key, value in values.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    apply_settings(original_settings)


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def land(spark, tmp_path_factory) -> Callable[..., Landing]:
    """Return a factory that builds a landing area from rows per table. Unspecified tables are empty."""

    def build_landing(**tables: list[dict]) -> Landing:
        root = tmp_path_factory.mktemp("landing")
        for table, schema in SCHEMAS.items():
            write_parquet(root / f"{table}.parquet", schema, tables.pop(table, []))
        assert not tables, f"unknown tables {list(tables)}"
        return Landing(spark, str(root))

    return build_landing


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Yield futures for the rows of each query selected by the `name` parameter of the module's tests.

    Queries run concurrently to improve CPU utilisation.
    """
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: collect_rows(query(spark, data_dir)),
                discover_queries()[name],
            )
            for name in dict.fromkeys(test.callspec.params["name"] for test in tests)
        }
        pool.shutdown(cancel_futures=True)
