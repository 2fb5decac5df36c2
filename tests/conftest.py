import pytest
from pyspark.sql import SparkSession

from shelfcensus.expected import load_statements
from shelfcensus.session import build_session
from shelfcensus.sources.schemas import TABLES
from tests.awkward import generate_edge_case_tables, write_data_folder
from tests.support import NO_BROADCAST, create_session_with


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
    }
    session = build_session("shelfcensus tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling(spark: SparkSession) -> SparkSession:
    """Return a session with automatic broadcast joins disabled, simulating a catalogue too large to broadcast."""
    return create_session_with(spark, NO_BROADCAST)


@pytest.fixture(scope="session")
def tables() -> dict[str, list[tuple]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(
    tmp_path_factory: pytest.TempPathFactory, tables: dict[str, list[tuple]]
) -> str:
    return write_data_folder(tmp_path_factory.mktemp("awkward"), tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("empty"), {name: [] for name in TABLES}
    )


@pytest.fixture(scope="session")
def statements() -> dict[str, str]:
    return load_statements()
