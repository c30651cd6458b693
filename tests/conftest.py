"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from clinicmart.defaults import AS_OF_ENV_VAR
from clinicmart.operators.joins import BROADCAST_BYTES_SETTING, ROWS_PER_KEY_SETTING
from clinicmart.session import build_session
from tests.builders import (
    session_settings,
    write_edge_case_warehouse,
    write_empty_warehouse,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={base_dir}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """The directory containing the sample warehouses ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", autouse=True)
def sample_today() -> Iterator[None]:
    """Pin the as-of date to the last day of the sample warehouses."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(AS_OF_ENV_VAR, "2025-06-15")
        yield


@pytest.fixture(scope="session")
def tiny(data_folder) -> str:
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def small(data_folder) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def medium(data_folder) -> str:
    return str(data_folder / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """A generated edge-case warehouse with many nulls, duplicates and orphaned keys, skewed towards one customer."""
    return write_edge_case_warehouse(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """A warehouse whose tables have no rows."""
    return write_empty_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Force large-table code paths on small tables by disabling broadcast joins and salting hot keys."""
    settings = {
        BROADCAST_BYTES_SETTING: "0",
        ROWS_PER_KEY_SETTING: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def many_customers(spark, awkward) -> Iterator[dict[str, DataFrame]]:
    """The edge-case warehouse without size statistics for customers and patients, so neither is broadcast."""
    tables = {
        path.stem: spark.read.parquet(str(path))
        for path in Path(awkward).glob("[df]_*.parquet")
    }
    for name in ("d_customer", "d_patient"):
        java_df = tables[name]._jdf
        tables[name] = DataFrame(
            spark._jsparkSession.createDataFrame(java_df.rdd(), java_df.schema()), spark
        )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield tables


@pytest.fixture(scope="session")
def outcomes() -> dict[str, Future]:
    return {}


@pytest.fixture
def side_by_side(request, outcomes) -> Callable:
    """Call a function with this test's parameters, and return its result or raise its error.

    Small Spark jobs are mostly idle, so the first case of a parametrized test runs all its selected cases concurrently.
    """

    def get_result(func: Callable):
        if request.node.nodeid not in outcomes:
            cases = [
                case
                for case in request.session.items
                if case.function is request.function
            ]
            with ThreadPoolExecutor(6) as pool:
                outcomes.update(
                    {
                        case.nodeid: pool.submit(func, **case.callspec.params)
                        for case in cases
                    }
                )
        return outcomes[request.node.nodeid].result()

    return get_result
