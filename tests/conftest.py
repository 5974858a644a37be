import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from obsync.session import build_session
from obsync.sinks.workspace import Workspace
from tests.awkward_tables import write_edge_case_tables
from tests.support import write_tables

REPO_ROOT = Path(__file__).parent.parent


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [str(REPO_ROOT), os.environ.get("PYTHONPATH")])
    )
    tmp_dir = tmp_path_factory.mktemp("spark")
    # Most generated code processes only a few rows, so the optimizing JIT compiler is not worth its overhead.
    compiler_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    java_options = f"{compiler_options} -Dderby.stream.error.file={tmp_dir}/derby.log"
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": java_options,
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with a DST transition within the test data to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Vancouver",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "out"))
