import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from junctionflow.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    # Tests are too short to benefit from the optimizing JIT compiler. Tasks get two attempts.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        "local[8,2]",
        {
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={base_dir}",
            "spark.driver.memory": "6g",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(
    tmp_path_factory: pytest.TempPathFactory, awkward: dict[str, list[dict]]
) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))
