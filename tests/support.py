"""Test helpers for building small tables and comparing results with DuckDB."""

import csv
import io
import math
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcensus.sources.delimited import INPUT_LAYOUTS
from shelfcensus.sources.schemas import TABLES

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def create_session_with(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session in the same Spark application with the given config overrides."""
    session = spark.newSession()
    for key, value in conf_overrides.items():
        session.conf.set(key, value)
    return session


@contextmanager
def running_ahead(
    request: pytest.FixtureRequest, test: Callable, check: Callable
) -> Iterator[dict[tuple, Future]]:
    """Run ``check`` concurrently for each selected case of ``test``, since tiny Spark jobs are mostly idle."""
    cases = [
        item.callspec.params for item in request.session.items if item.function is test
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {tuple(case.values()): pool.submit(check, **case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def get_generated_data_dir(scale_factor: str) -> str:
    """Return the directory of the generated tables for the given scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(TABLES[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the given input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows), TABLES[table_name])


def write_parquet(path: Path, table_name: str, rows: Iterable[Sequence]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)
    return str(path)


def write_text(path: Path, table_name: str, rows: Iterable[Sequence]) -> str:
    """Write ``rows`` as a headerless text file using the given input table's delimiter."""
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(
            file, delimiter=INPUT_LAYOUTS[table_name].sep, lineterminator="\n"
        )
        writer.writerows(
            ["NaN" if value != value else value for value in row] for row in rows
        )
    return str(path)


def list_part_files(directory: Path) -> list[Path]:
    return sorted(directory.glob("part-*"))


def read_file_fields(path: Path) -> list[list[str]]:
    """Read the fields of each row in a semicolon-delimited file, including the header."""
    with path.open(encoding="utf-8", newline="") as file:
        return list(csv.reader(file, delimiter=";"))


def fingerprint(directory: Path) -> dict[Path, int]:
    """Map each file under ``directory`` to its mtime, to detect added, removed or modified files."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def simulate_incomplete_write(output_dir: Path) -> None:
    """Delete the ``_SUCCESS`` marker to simulate a job interrupted just before completion."""
    (output_dir / "_SUCCESS").unlink()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def find_ancestor_nodes(plan: str, marker: str) -> list[list[str]]:
    """For each plan line containing ``marker``, return the node names from that node up to the root."""
    path: list[tuple[int, str]] = []
    ancestor_paths = []
    for line in plan.splitlines():
        if node := re.match(r"([ :+-]*)(?:\*\(\d+\) )?(\w+)", line):
            path = [
                *(entry for entry in path if entry[0] < len(node[1])),
                (len(node[1]), node[2]),
            ]
            ancestor_paths += [[name for _, name in reversed(path)]] * (marker in line)
    return ancestor_paths


@contextmanager
def watching(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Capture execution metrics for the Spark actions run inside the block.

    The yielded namespace is populated on exit with ``plans`` (physical plans), ``jobs`` (job count)
    and ``rows_read`` (records read from files).
    """
    context = spark.sparkContext._jsc.sc()
    sql_status_store = spark._jsparkSession.sharedState().statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def run_marker_job() -> tuple[int, int]:
        """Run a trivial action and return its SQL execution ID and job ID."""
        spark.sparkContext.setJobGroup(group_id := uuid.uuid4().hex, "mark")
        spark.range(1).collect()
        context.clearJobGroup()
        context.listenerBus().waitUntilEmpty()
        execution = sql_status_store.executionsList(
            sql_status_store.executionsCount() - 1, 1
        ).last()
        return (
            execution.executionId(),
            spark.sparkContext.statusTracker().getJobIdsForGroup(group_id)[0],
        )

    metrics = SimpleNamespace()
    start_ids = run_marker_job()
    yield metrics
    execution_ids, job_ids = (
        range(start + 1, stop) for start, stop in zip(start_ids, run_marker_job())
    )
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in as_list(context.statusStore().job(job_id).stageIds())
    }
    metrics.plans = [
        sql_status_store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in execution_ids
    ]
    metrics.jobs = len(job_ids)
    # Spark may evict a skipped stage from the status store immediately.
    retained_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    metrics.rows_read = sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in retained_stage_ids
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in TABLES:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    return collect_tuples(connect_duckdb(data_dir).sql(statement).to_arrow_table())


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so floating-point error can't change the row order."""
    exact = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    floats = [
        (
            float(f"{value:.9g}")
            if isinstance(value, float) and value == value
            else math.inf
        )
        for value in row
    ]
    return exact, floats, [value is None for value in row]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)
    return actual == expected


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            collect_tuples(data) if isinstance(data, DataFrame) else map(tuple, data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            _values_match(*pair) for pair in zip(row, expected_row, strict=True)
        ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :][:5],
        expected_rows[len(actual_rows) :][:5],
    )


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``statement``."""
    actual = result_df.toArrow()
    expected = connect_duckdb(data_dir).sql(statement).to_arrow_table()

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected), (
        actual.schema,
        expected.schema,
    )
    assert_rows(collect_tuples(actual), collect_tuples(expected))
