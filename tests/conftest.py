import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfwatch.session import build_session
from shelfwatch.sources.store import Store
from tests.made_up import write_edge_case_tables
from tests.scale import treated_as_large


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session(
        local_cores=8,
        settings={
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[8,2]",
            "spark.driver.memory": "4g",
            # Tests run many short jobs, which start faster without the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # A time zone with daylight saving exposes any step that treats wall-clock times as instants.
            "spark.sql.session.timeZone": "Europe/Paris",
        },
    )


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    """Return an empty store."""
    return Store(spark, tmp_path / "store")


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with treated_as_large(spark):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Provide the sample tables with default settings and the edge-case tables with large-table settings."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set the environment variable TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))
