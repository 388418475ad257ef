import os
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from nadirkit.session import build_session
from nadirkit.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support.brute_force", "tests.support.compare")


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="the subfolder of TEST_DATA_DIR to run the queries on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data(data_root, pytestconfig) -> str:
    """Path to realistic tables; by default the mid-sized set with the most nulls and duplicates."""
    default = "odd" if (data_root / "odd").exists() else "sf0.01"
    return str(data_root / (pytestconfig.getoption("tables") or default))


@pytest.fixture(scope="module")
def pool():
    """Thread pool for concurrent queries, as single-threaded planning dominates on small tables."""
    executor = ThreadPoolExecutor(5)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def run_ahead(spark, pool, request):
    """Run all selected cases of a parametrized test concurrently, each in its own Spark session."""
    futures = {}

    def get_result(node, run_case):
        if node.nodeid not in futures:
            for item in request.session.items:
                if item.function is node.function:
                    params = item.callspec.params
                    futures[item.nodeid] = pool.submit(
                        run_case, spark.newSession(), **params
                    )
        return futures.pop(node.nodeid).result()

    return get_result


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def moved(monkeypatch, capsys) -> dict[str, list[set[str]]]:
    """Capture the columns of each ``Exchange`` and ``BroadcastExchange`` in Parquet write plans."""
    exchange_columns = {"Exchange": [], "BroadcastExchange": []}
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        writer._df.explain("formatted")
        nodes = re.findall(r"\) (\w+)\nInput \[\d+\]: (.*)", capsys.readouterr().out)
        for node_type, columns in nodes:
            exchange_columns.get(node_type, []).append(
                set(re.findall(r"(\w+)#\d", columns))
            )
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return exchange_columns
