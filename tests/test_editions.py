"""Test that the three reports are published atomically and that applying the changelog yields the next edition."""

from collections import Counter
from unittest.mock import patch

import pytest

from shelfcensus.functions.dates import REPORT_DAY
from shelfcensus.jobs import editions
from shelfcensus.plans.reports.recipes import union_reports
from shelfcensus.storage import write_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_file_fields,
    fingerprint,
    list_part_files,
    collect_tuples,
)


def test_interrupted_refresh_keeps_previous_edition_and_rerun_is_idempotent(
    spark, statements, awkward_dir, tmp_path
):
    def refresh():
        return editions.refresh_reports(spark, REPORT_DAY, awkward_dir, str(tmp_path))

    def read_published_reports():
        return union_reports(
            editions.read_edition(
                spark,
                str(tmp_path),
                editions.get_published_edition(spark, str(tmp_path)),
            )
        )

    def interrupt_changelog_write(df, path):
        if path.endswith("changes/000001"):
            raise InterruptedError
        return write_table(df, path)

    with patch.object(
        editions, "write_table", interrupt_changelog_write
    ), pytest.raises(InterruptedError):
        refresh()
    assert_matches_sql(read_published_reports(), statements["recipe_all"], awkward_dir)

    row_counts = Counter(collect_tuples(read_published_reports()))
    changes = collect_tuples(refresh())
    row_counts.update(
        {tuple(row): new_cnt - old_cnt for *row, old_cnt, new_cnt in changes}
    )
    assert changes
    assert_rows(read_published_reports(), row_counts.elements())

    (city_file,) = list_part_files(tmp_path / "reports" / "000001" / "city_demography")
    user_counts = [int(fields[1]) for fields in read_file_fields(city_file)[1:]]
    assert user_counts == sorted(user_counts, reverse=True)

    fingerprint_before_rerun = fingerprint(tmp_path)
    assert_rows(refresh(), changes)
    assert fingerprint(tmp_path) == fingerprint_before_rerun
