"""Test that every query with reference SQL returns exactly the same result as DuckDB.

Also check that no query leaves behind scratch tables that its result doesn't read.
"""

import pytest

from shelfcensus.catalog import QUERIES
from shelfcensus.expected import load_statements
from shelfcensus.storage import scratch_scope, find_unreferenced_folders
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    get_generated_data_dir,
    running_ahead,
    create_session_with,
)

QUERIES_WITH_SQL = sorted(QUERIES.keys() & load_statements().keys())
SCENARIOS = ("generated", "awkward", "awkward-shuffled", "empty")

# Results must not depend on the join strategy, the session time zone or ANSI mode.
NON_DEFAULT_SETTINGS = {
    **NO_BROADCAST,
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
    "spark.sql.ansi.enabled": "false",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, statements, awkward_dir, empty_dir):
    scenario_inputs = {
        "generated": (spark, get_generated_data_dir("sf0.001")),
        "awkward": (spark, awkward_dir),
        "awkward-shuffled": (
            create_session_with(spark, NON_DEFAULT_SETTINGS),
            awkward_dir,
        ),
        "empty": (spark, empty_dir),
    }

    def check_query(situation: str, name: str) -> None:
        session, data_dir = scenario_inputs[situation]
        with scratch_scope(session) as scratch_folders:
            result_df = QUERIES[name](session, data_dir)
            assert_matches_sql(result_df, statements[name], data_dir)
            assert not find_unreferenced_folders(result_df, scratch_folders)

    with running_ahead(
        request, test_query_matches_its_statement, check_query
    ) as futures:
        yield futures


@pytest.mark.parametrize(
    ("situation", "name"),
    [(situation, name) for situation in SCENARIOS for name in QUERIES_WITH_SQL],
)
def test_query_matches_its_statement(comparisons, situation, name):
    comparisons[situation, name].result()
