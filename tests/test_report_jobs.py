"""End-to-end tests for report jobs on text files: standalone, combined, resumed and backfill runs."""

from dataclasses import asdict, replace
from datetime import date
from pathlib import Path

import pytest

from shelfcensus.functions.dates import REPORT_DAY
from shelfcensus.jobs import workflow
from shelfcensus.jobs.reports import (
    REPORT_LAYOUTS,
    InputPaths,
    read_report,
    run_all_reports,
    run_price_stat,
)
from shelfcensus.plans.reports.recipes import REPORT_INPUTS
from shelfcensus.sources.schemas import PRICE_STAT
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_file_fields,
    fingerprint,
    simulate_incomplete_write,
    list_part_files,
    create_session_with,
    write_text,
)

STATEMENT_BY_REPORT = {
    "price_stat": "recipe_price_report",
    "city_demography": "recipe_city_demography",
    "product_stat": "recipe_city_price_spread",
}


@pytest.fixture(scope="module")
def inputs(tmp_path_factory, tables) -> InputPaths:
    input_dir = tmp_path_factory.mktemp("text")
    return InputPaths(
        *[
            write_text(input_dir / f"{name}.csv", name, tables[name])
            for name in REPORT_INPUTS
        ]
    )


@pytest.fixture
def assert_reports(spark, statements, awkward_dir):
    def check_reports(output_dir: Path) -> None:
        for report, statement_name in STATEMENT_BY_REPORT.items():
            (file,) = list_part_files(output_dir / report)
            assert read_file_fields(file)[0] == REPORT_LAYOUTS[report].schema.names
            assert_matches_sql(
                read_report(spark, report, str(output_dir / report)),
                statements[statement_name],
                awkward_dir,
            )
        assert_counts_descending(output_dir / "city_demography")

    return check_reports


def assert_counts_descending(report_dir: Path) -> None:
    (file,) = list_part_files(report_dir)
    counts = [int(line[1]) for line in read_file_fields(file)[1:]]
    assert counts == sorted(counts, reverse=True) and len(set(counts)) > 1


def test_run_all_reports_writes_three_files_and_overwrites_on_rerun(
    spark, inputs, assert_reports, tmp_path
):
    inputs_without_prices = replace(
        inputs, prices=write_text(tmp_path / "none.csv", "prices", [])
    )
    run_all_reports(spark, REPORT_DAY, inputs_without_prices, str(tmp_path))
    for report in ("city_demography", "product_stat"):
        assert [
            read_file_fields(file) for file in list_part_files(tmp_path / report)
        ] == [[REPORT_LAYOUTS[report].schema.names]]

    scratch_root = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(scratch_root.iterdir())
    run_all_reports(spark, REPORT_DAY, inputs, str(tmp_path))
    assert set(scratch_root.iterdir()) == existing_dirs
    assert_reports(tmp_path)


def test_report_can_be_written_as_multiple_part_files(
    spark, inputs, statements, awkward_dir, tmp_path
):
    session = create_session_with(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    report = run_price_stat(
        session, inputs.watchlist, inputs.prices, str(tmp_path), single_file=False
    )
    assert len(list_part_files(tmp_path)) > 1
    assert_matches_sql(report, statements["recipe_price_report"], awkward_dir)


def test_workflow_skips_completed_steps(spark, inputs, assert_reports, tmp_path):
    def run_steps(target_report: str, **options: bool) -> list[str]:
        step_statuses = {}
        workflow.run_workflow(
            spark,
            target_report,
            REPORT_DAY,
            inputs,
            str(tmp_path),
            on_step=step_statuses.__setitem__,
            **options,
        )
        return list(step_statuses.values())

    assert run_steps("city_demography") == ["ran", "ran"]
    partial_fingerprint = fingerprint(tmp_path)
    (tmp_path / "product_stat").mkdir()
    # Simulate a truncated file left by an interrupted job.
    (tmp_path / "product_stat" / "part-00000.csv").write_text("city_name;cheap")
    assert run_steps("product_stat") == ["skipped", "skipped", "ran"]
    complete_fingerprint = fingerprint(tmp_path)
    assert partial_fingerprint.items() <= complete_fingerprint.items()
    assert run_steps("product_stat") == ["skipped"] * 3
    assert fingerprint(tmp_path) == complete_fingerprint
    assert run_steps("price_stat", rebuild=True) == ["ran"]
    assert_reports(tmp_path)


def test_unknown_report_error_lists_valid_reports(spark, inputs, tmp_path):
    with pytest.raises(ValueError, match="price_stat, city_demography, product_stat"):
        workflow.run_workflow(spark, "weather", REPORT_DAY, inputs, str(tmp_path))


def test_materialized_report_is_written_by_multiple_tasks(spark, tmp_path):
    report = (
        spark.range(9, numPartitions=3)
        .selectExpr("id", "1D", "3D", "2D")
        .toDF(*PRICE_STAT.names)
    )
    assert_rows(
        workflow.get_or_compute_report(
            spark, "price_stat", str(tmp_path), lambda: report
        ),
        report,
    )
    assert len(list_part_files(tmp_path)) == 3


def test_materialized_report_is_reused_until_rebuild_even_if_empty(spark, tmp_path):
    def get_report(rows: list, rebuild: bool = False):
        report = spark.createDataFrame(rows, PRICE_STAT)
        return workflow.get_or_compute_report(
            spark, "price_stat", str(tmp_path), lambda: report, rebuild
        )

    new_rows = [(1, 1.0, 3.0, 2.0), (None,) * 4]
    assert_rows(get_report([]), [])
    assert_rows(get_report(new_rows), [])
    assert_rows(get_report(new_rows, rebuild=True), new_rows)
    assert_rows(
        workflow.get_or_compute_report(spark, "price_stat", str(tmp_path), pytest.fail),
        new_rows,
    )


def test_backfill_writes_one_partition_per_day(
    spark, inputs, statements, awkward_dir, tmp_path
):
    paths = {name: path for name, path in asdict(inputs).items() if name != "products"}
    first_day = date(2022, 1, 26)
    second_day = date(2022, 6, 26)

    def run_backfill(*days: date, rebuild: bool = False) -> list[date]:
        return workflow.backfill_city_demography(
            spark, days, **paths, output_dir=str(tmp_path), rebuild=rebuild
        )

    assert workflow.read_backfill(spark, str(tmp_path)).isEmpty()
    assert run_backfill(first_day, second_day) == [first_day, second_day]
    first_day_fingerprint = fingerprint(tmp_path / f"report_day={first_day}")
    simulate_incomplete_write(tmp_path / f"report_day={second_day}")
    assert_rows(
        workflow.read_backfill(spark, str(tmp_path)).select("report_day").distinct(),
        [(first_day,)],
    )
    assert run_backfill(first_day, second_day, REPORT_DAY) == [second_day, REPORT_DAY]
    assert run_backfill(first_day, second_day, REPORT_DAY) == []
    assert run_backfill(second_day, rebuild=True) == [second_day]
    assert fingerprint(tmp_path / f"report_day={first_day}") == first_day_fingerprint

    reports = workflow.read_backfill(spark, str(tmp_path))
    for day in (first_day, second_day, REPORT_DAY):
        statement = statements["recipe_city_demography"].replace(
            "19291", str((day - date(1970, 1, 1)).days)
        )
        assert_matches_sql(
            reports.where(reports.report_day == day).drop("report_day"),
            statement,
            awkward_dir,
        )
        assert_counts_descending(tmp_path / f"report_day={day}")
