"""Check that each stream's final output matches its batch query after restarts and a replayed micro-batch."""

from collections import defaultdict
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfcensus.functions.dates import REPORT_DAY
from shelfcensus.sources.tables import table_path
from shelfcensus.streaming import alerts, cities, ingest, price_stats
from shelfcensus.streaming.runner import (
    TriggerConfig,
    read_landing_stream,
    create_foreach_batch_sink,
    run_streams,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    simulate_incomplete_write,
    create_session_with,
    watching,
    write_parquet,
)


def remove_last_commit(output_dir: Path) -> None:
    """Simulate each stream stopping after writing a micro-batch but before committing it to the checkpoint."""
    for commits_dir in output_dir.rglob("commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        for file in commits_dir.glob(f"*{last_commit.name}*"):
            file.unlink()


@pytest.fixture
def replay(tables, tmp_path):
    """Stream a table in three interleaved parts, restarting for each and simulating a crash in the second."""

    def replay_table(
        table_name: str,
        run_stream: Callable[[str, str], None],
        incomplete_table: str = "",
    ) -> str:
        landing_dir = tmp_path / "landing"
        output_dir = tmp_path / "output"
        for part in range(3):
            write_parquet(
                landing_dir / f"{part}.parquet", table_name, tables[table_name][part::3]
            )
            run_stream(str(landing_dir), str(output_dir))
            if part == 1:
                remove_last_commit(output_dir)
                for version_dir in (
                    output_dir.glob(f"{incomplete_table}/*-1")
                    if incomplete_table
                    else ()
                ):
                    simulate_incomplete_write(version_dir)
        return str(output_dir)

    return replay_table


def test_running_price_stat(spark, replay, statements, awkward_dir):
    output_dir = replay(
        "prices",
        partial(
            price_stats.track_price_stat, spark, table_path(awkward_dir, "watchlist")
        ),
    )
    assert_matches_sql(
        price_stats.read_price_stat(spark, output_dir),
        statements["running_price_stat"],
        awkward_dir,
    )


def test_weekly_price_stat_and_late_updates(spark, replay, statements, awkward_dir):
    output_dir = replay(
        "price_updates", partial(price_stats.track_weekly_price_stat, spark)
    )
    assert_matches_sql(
        price_stats.read_weekly_price_stat(spark, output_dir),
        statements["weekly_price_stat"],
        awkward_dir,
    )
    late_updates_sql = """
        SELECT DISTINCT * FROM price_updates
        WHERE NOT is_deleted AND product_id IS NOT NULL AND isfinite(price)
            AND received_at > observed_at + INTERVAL 168 HOUR
    """
    assert_matches_sql(
        price_stats.read_late_updates(spark, output_dir), late_updates_sql, awkward_dir
    )


def test_handles_duplicates_and_late_updates_across_batches_in_one_run(
    spark, tables, statements, awkward_dir, tmp_path
):
    for part in range(2):
        write_parquet(
            tmp_path / "in" / f"{part}.parquet",
            "price_updates",
            tables["price_updates"][part::2],
        )
    stream_dirs = str(tmp_path / "in"), str(tmp_path / "out")
    price_stats.track_weekly_price_stat(
        spark, *stream_dirs, pace=TriggerConfig(files_per_batch=1)
    )
    stats = price_stats.read_weekly_price_stat(spark, stream_dirs[1])
    assert_matches_sql(stats, statements["weekly_price_stat"], awkward_dir)


def test_alerts(spark, replay, statements, awkward_dir):
    static_paths = table_path(awkward_dir, "watchlist"), table_path(
        awkward_dir, "prices"
    )
    output_dir = replay(
        "price_updates", partial(alerts.raise_alerts, spark, *static_paths)
    )
    assert_matches_sql(
        alerts.read_alerts(spark, output_dir), statements["price_alerts"], awkward_dir
    )


def test_city_profile_recovers_from_crash_between_writes(
    spark, replay, statements, awkward_dir
):
    static_paths = table_path(awkward_dir, "demography"), table_path(
        awkward_dir, "city_codes"
    )
    output_dir = replay(
        "demography_updates",
        partial(cities.track_city_profile, spark, REPORT_DAY, *static_paths),
        "users",
    )
    assert_matches_sql(
        cities.read_city_profile(spark, output_dir),
        statements["current_city_profile"],
        awkward_dir,
    )


def test_city_price_spread_recovers_from_crash_between_writes(
    spark, replay, statements, awkward_dir
):
    output_dir = replay(
        "price_updates", partial(cities.track_city_price_spread, spark), "shelves"
    )
    assert_matches_sql(
        cities.read_city_price_spread(spark, output_dir),
        statements["current_price_spread"],
        awkward_dir,
    )


def test_load_summary_counts_every_line_of_every_ingested_file(
    spark, tables, statements, awkward_dir, tmp_path
):
    landing_dir = tmp_path / "landing é"
    output_dir = tmp_path / "output"
    lines_by_file = defaultdict(list)
    for _, name, text in tables["price_lines"]:
        lines_by_file[name.replace("_d/é:.csv", "é.csv/part-0")].append(text)
    for index, (name, lines) in enumerate(lines_by_file.items()):
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text("".join(f"{line}\n" for line in lines))
        ingest.ingest_price_files(
            spark, str(landing_dir), str(output_dir), folders_are_files=True
        )
        if index == 1:
            remove_last_commit(output_dir)
    expected_sql = f"SELECT * REPLACE (replace(file_name, '_d/é:', 'é') AS file_name) FROM ({statements['file_accounts']})"
    assert_matches_sql(
        ingest.file_accounts(ingest.read_ingested(spark, str(output_dir))),
        expected_sql,
        awkward_dir,
    )


def test_files_in_same_date_directory_are_summarized_separately(spark, tmp_path):
    (date_dir := tmp_path / "landing" / "2022-10-01").mkdir(parents=True)
    (date_dir / "a.csv").write_text("1;1;2.5\n")
    (date_dir / "b é.csv").write_text("1;1;4\nnot a price\n")
    ingest.ingest_price_files(spark, str(date_dir.parent), f"{tmp_path}/output")
    load_summary = ingest.file_accounts(
        ingest.read_ingested(spark, f"{tmp_path}/output")
    )
    assert_rows(
        load_summary,
        [("2022-10-01/a.csv", 1, 0, 2.5), ("2022-10-01/b é.csv", 1, 1, 4.0)],
    )


STATE_ROWS = 20_000
TIMES = (datetime(2022, 8, 1, tzinfo=UTC),) * 2


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE partition coalescing disabled, so small buckets stay separate like large ones."""
    return create_session_with(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


def test_single_row_batch_reads_small_fraction_of_user_state(uncoalesced, tmp_path):
    users_path = write_parquet(
        tmp_path / "users",
        "demography",
        [(n, 0, 0, 1, 0, 10, 0) for n in range(STATE_ROWS)],
    )
    codes_path = write_parquet(tmp_path / "codes", "city_codes", [(10, 1), (20, 2)])
    for n in range(2):
        write_parquet(
            tmp_path / "in" / str(n),
            "demography_updates",
            [(n, n, 0, 0, 1, 0, 20, 0, False, *TIMES)],
        )
        with watching(uncoalesced) as captured:
            cities.track_city_profile(
                uncoalesced,
                REPORT_DAY,
                users_path,
                codes_path,
                f"{tmp_path}/in",
                f"{tmp_path}/out",
            )
    assert captured.rows_read < STATE_ROWS / 4
    profiles = cities.read_city_profile(uncoalesced, f"{tmp_path}/out")
    assert_rows(profiles.select("city_id", "user_cnt"), [(1, STATE_ROWS - 2), (2, 2)])


def test_city_offers_are_rescanned_only_when_extreme_price_is_removed(
    uncoalesced, tmp_path
):
    def apply_updates(*updates: tuple) -> tuple:
        write_parquet(
            tmp_path / "in" / str(updates[0][0]),
            "price_updates",
            [(*row, *TIMES) for row in updates],
        )
        with watching(uncoalesced) as captured:
            cities.track_city_price_spread(
                uncoalesced, f"{tmp_path}/in", f"{tmp_path}/out"
            )
        spread = cities.read_city_price_spread(uncoalesced, f"{tmp_path}/out").first()
        return (
            STATE_ROWS - spread.product_cnt,
            spread.cheapest_product_ids,
            captured.rows_read < STATE_ROWS / 4,
        )

    apply_updates(*[(n, 1, n, float(n), False) for n in range(STATE_ROWS)])
    assert apply_updates((STATE_ROWS, 1, 7, 0.0, False)) == (0, [0, 7], True)
    assert apply_updates((STATE_ROWS + 1, 1, 0, 0.0, True)) == (1, [7], True)
    assert apply_updates((STATE_ROWS + 2, 1, 7, 5.0, False)) == (1, [1], False)


def test_sink_failure_stops_all_streams(spark, tmp_path):
    def fail_batch(batch_df, batch_id):
        raise RuntimeError("on purpose")

    write_parquet(tmp_path / "in" / "0.parquet", "watchlist", [(1,)])
    trigger = TriggerConfig(every="1 second")
    stream_df = read_landing_stream(spark, str(tmp_path / "in"), "watchlist", trigger)
    sinks = create_foreach_batch_sink(
        stream_df, lambda batch_df, batch_id: None, f"{tmp_path}/a"
    ), create_foreach_batch_sink(stream_df, fail_batch, f"{tmp_path}/b")
    with pytest.raises(StreamingQueryException, match="on purpose"):
        run_streams(trigger, *sinks)
    assert not spark.streams.active
