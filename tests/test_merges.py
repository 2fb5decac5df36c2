"""Tests that stored tables stay consistent with their feeds after late data, replays and interrupted writes."""

from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcensus.jobs import merges, refreshes
from shelfcensus.sources.merged import PRICE_FEED, MergedTable
from shelfcensus.sources.schemas import PRICES
from shelfcensus.sources.tables import table_path
from shelfcensus.sources.versioned import VersionedTable
from tests.support import (
    assert_matches_sql,
    assert_rows,
    fingerprint,
    make_input_df,
    simulate_incomplete_write,
    find_ancestor_nodes,
    get_physical_plan,
    write_parquet,
)


def test_patches_replace_all_rows_per_key_and_are_compacted(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), PRICES, ("city_id",), unique=False, max_patches=2
    )
    assert table.read().isEmpty()
    null_key_row = (None, 1, 0.0)
    table.replace(
        "a",
        make_input_df(
            spark, "prices", [(1, 1, 1.0), (1, 2, 1.0), (2, 1, 1.0), null_key_row]
        ),
    )
    table.upsert("b", make_input_df(spark, "prices", [(1, 3, 2.0), (3, 1, 2.0)]))
    table.upsert("c", make_input_df(spark, "prices", [(3, 2, 3.0), (3, 3, 3.0)]))
    table.upsert("b", make_input_df(spark, "prices", [(2, 9, 9.0)]))
    table.upsert("d", make_input_df(spark, "prices", [(1, 4, 4.0)]))

    version_names = sorted(
        version_dir.name.split("-", 1)[1] for version_dir in tmp_path.glob("0*")
    )
    assert version_names == [
        "fold-8-d",
        "full-8-a",
        "patch-8-b",
        "patch-8-c",
        "patch-8-d",
    ]
    assert_rows(
        table.read(), [(1, 4, 4.0), (2, 1, 1.0), (3, 2, 3.0), (3, 3, 3.0), null_key_row]
    )
    assert_rows(
        table.read(as_of="b"), [(1, 3, 2.0), (2, 1, 1.0), (3, 1, 2.0), null_key_row]
    )
    assert_rows(
        table.read_keys(spark.range(1, 3).toDF("city_id")), [(1, 4, 4.0), (2, 1, 1.0)]
    )
    with pytest.raises(LookupError):
        table.read(as_of="z")
    with pytest.raises(ValueError, match="label"):
        table.replace("../up", table.read())


def test_read_keys_uses_one_join_across_all_patches(shuffling, tmp_path):
    table = VersionedTable(shuffling, str(tmp_path), PRICES, ("city_id",))
    table.replace(
        "a",
        make_input_df(
            shuffling, "prices", [(1, 0, 0.0), (2, 0, 0.0), (2, 0, 0.0), (None, 0, 0.0)]
        ),
    )
    for n in (3, 4, 5):
        table.upsert(
            str(n), make_input_df(shuffling, "prices", [(1, n, None), (n, n, 1.0)])
        )
    keys_df = make_input_df(
        shuffling, "prices", [(city, None, None) for city in (1, 1, 2, 3, 3, 9, None)]
    )
    assert (
        get_physical_plan(table.read_keys(keys_df, patched_only=True)).count(
            "SortMergeJoin"
        )
        == 1
    )
    assert_rows(
        table.read_keys(keys_df), [(1, 5, None), (2, 0, 0.0), (2, 0, 0.0), (3, 3, 1.0)]
    )
    assert table.read_keys(keys_df.limit(0)).isEmpty()


def test_late_update_does_not_overwrite_newer_rows_or_undo_deletes(spark, tmp_path):
    def make_batch(*changes: tuple):
        timestamps = [datetime(2022, 8, day, tzinfo=UTC) for *_, day in changes]
        return make_input_df(
            spark,
            "price_updates",
            [(*change[:-1], ts, ts) for change, ts in zip(changes, timestamps)],
        )

    table = MergedTable(spark, str(tmp_path), PRICE_FEED)
    table.start_from(
        make_input_df(
            spark,
            "prices",
            [(1, 1, 1.0), (1, 1, 1.5), (1, 2, 2.0), (1, 3, 3.0), (1, 3, 3.0)],
        )
    )
    table.apply(
        "first", make_batch((10, 1, 1, None, False, 5), (11, 1, 2, 2.0, True, 5))
    )
    table.apply(
        "second",
        make_batch(
            (20, 1, 1, 7.0, False, 4),
            (21, 1, 2, 7.0, False, 4),
            (22, 1, 4, 4.0, False, 4),
        ),
    )
    assert_rows(
        table.read(),
        [(1, 1, None, 10), (1, 3, 3.0, None), (1, 3, 3.0, None), (1, 4, 4.0, 22)],
    )


def write_updates_for_months(
    output_dir: Path, tables: dict, table_name: str, months: range
) -> str:
    rows = [row for row in tables[table_name] if row[-1].month in months]
    return write_parquet(
        output_dir / f"{table_name}-{months.start}.parquet", table_name, rows
    )


def test_price_merge_recovers_from_incomplete_write_and_is_idempotent(
    spark, tables, statements, awkward_dir, tmp_path
):
    output_dir = tmp_path / "out"

    def merge(feed_path: str):
        return merges.merge_prices(
            spark,
            table_path(awkward_dir, "prices"),
            feed_path,
            f"{output_dir}/table",
            f"{output_dir}/bad",
        )

    merge(write_updates_for_months(tmp_path, tables, "price_updates", range(1, 10)))
    table = MergedTable(spark, f"{output_dir}/table", PRICE_FEED)
    august_snapshot = table.read(as_of=table.versions.labels()[1]).collect()
    simulate_incomplete_write(max((output_dir / "table").glob("0*")))
    assert_rows(
        MergedTable(spark, f"{output_dir}/table", PRICE_FEED).read(), august_snapshot
    )

    merge(table_path(awkward_dir, "price_updates"))
    fingerprint_before_replay = fingerprint(output_dir)
    assert_matches_sql(
        merge(table_path(awkward_dir, "price_updates")),
        statements["price_upsert"],
        awkward_dir,
    )
    assert fingerprint(output_dir) == fingerprint_before_replay
    null_key_updates = {
        row[0]: row for row in tables["price_updates"] if None in row[1:3]
    }
    assert_rows(
        spark.read.parquet(f"{output_dir}/bad").drop("delivery"),
        null_key_updates.values(),
    )


def test_price_report_refreshes_incrementally(
    spark, tables, statements, awkward_dir, tmp_path
):
    def refresh(months: range):
        static_paths = table_path(awkward_dir, "watchlist"), table_path(
            awkward_dir, "prices"
        )
        feed_path = write_updates_for_months(tmp_path, tables, "price_updates", months)
        return refreshes.refresh_price_stat(
            spark, *static_paths, feed_path, f"{tmp_path}/table", f"{tmp_path}/reports"
        )

    refresh(range(1, 10))
    simulate_incomplete_write(max((tmp_path / "reports").iterdir()))
    refresh(range(9, 13))
    fingerprint_before_replay = fingerprint(tmp_path / "reports")
    assert_matches_sql(
        refresh(range(8, 13)), statements["price_stat_incremental"], awkward_dir
    )
    assert fingerprint(tmp_path / "reports") == fingerprint_before_replay


def test_includes_late_rows_for_already_merged_month(
    spark, tables, statements, awkward_dir, tmp_path
):
    early_updates = [
        row
        for row in tables["price_updates"]
        if row[-1] < datetime(2022, 9, 7, tzinfo=UTC)
    ]
    static_paths = table_path(awkward_dir, "watchlist"), table_path(
        awkward_dir, "prices"
    )
    for feed_path in (
        write_parquet(tmp_path / "feed", "price_updates", early_updates),
        table_path(awkward_dir, "price_updates"),
    ):
        reports_df = refreshes.refresh_price_stat(
            spark, *static_paths, feed_path, f"{tmp_path}/table", f"{tmp_path}/reports"
        )
    assert_matches_sql(reports_df, statements["price_stat_incremental"], awkward_dir)


def test_price_report_reads_initial_prices_only_on_first_update_of_key(spark, tmp_path):
    watchlist_path = write_parquet(tmp_path / "watchlist", "watchlist", [(1,)])
    prices_path = write_parquet(
        tmp_path / "prices",
        "prices",
        [(1, 1, 1.0), (2, 1, 4.0), (3, 1, 9.0), (3, 1, 9.0)],
    )

    def refresh(month: int, city: int, price: float | None) -> tuple:
        ts = datetime(2022, month, 5, tzinfo=UTC)
        feed_path = write_parquet(
            tmp_path / f"feed{month}",
            "price_updates",
            [(month, city, 1, price, not price, ts, ts)],
        )
        reports_df = refreshes.refresh_price_stat(
            spark,
            watchlist_path,
            prices_path,
            feed_path,
            f"{tmp_path}/table",
            f"{tmp_path}/out",
        )
        return max(reports_df.collect())[2:]

    assert refresh(8, city=3, price=None) == (2, 1.0, 4.0, 2.5)
    with patch(
        "shelfcensus.sources.versioned.read_bucketed", side_effect=AssertionError
    ):
        assert refresh(9, city=3, price=0.4) == (3, 0.4, 4.0, 1.8)
    assert refresh(10, city=2, price=1.6) == (3, 0.4, 1.6, 1.0)


def test_city_history_refreshes_incrementally(
    spark, tables, statements, awkward_dir, tmp_path
):
    def refresh(months: range):
        feed_path = write_updates_for_months(
            tmp_path, tables, "demography_updates", months
        )
        return refreshes.refresh_city_history(spark, feed_path, f"{tmp_path}/history")

    refresh(range(1, 10))
    simulate_incomplete_write(max((tmp_path / "history" / "periods").iterdir()))
    refresh(range(9, 13))
    fingerprint_before_replay = fingerprint(tmp_path / "history")
    assert_matches_sql(
        refresh(range(8, 13)), statements["user_city_history"], awkward_dir
    )
    assert fingerprint(tmp_path / "history") == fingerprint_before_replay


def utc_day(month: int, day: int) -> datetime:
    return datetime(2022, month, day, tzinfo=UTC)


def make_price_update(
    update_id: int,
    price: float,
    observed_at: datetime,
    received_at: datetime,
    city: int | None = 1,
) -> tuple:
    return update_id, city, 1, price, False, observed_at, received_at


def make_place_update(update_id: int, place: int) -> tuple:
    return (
        update_id,
        1,
        None,
        None,
        1,
        None,
        place,
        None,
        False,
        utc_day(8, update_id),
        utc_day(8, update_id),
    )


@pytest.fixture
def feed_file(tmp_path):
    return lambda table_name, rows: write_parquet(
        tmp_path / "in" / str(len([*tmp_path.glob("in/*")])), table_name, rows
    )


def test_merges_price_batches_with_same_month_and_size_and_appends_to_quarantine(
    spark, feed_file, tmp_path
):
    prices_path = feed_file("prices", [(1, 1, 1.0)])
    updates = [
        make_price_update(n, 10.0 * n, utc_day(8, n), utc_day(8, n), city=n % 2 or None)
        for n in (1, 2, 3, 4)
    ]
    for batch in (updates[:2], updates[2:], updates[1:3]):
        feed_path = feed_file("price_updates", batch)
        merged_df = merges.merge_prices(
            spark, prices_path, feed_path, f"{tmp_path}/table", f"{tmp_path}/bad"
        )
    assert_rows(merged_df, [(1, 1, 30.0, 3)])
    assert_rows(spark.read.parquet(f"{tmp_path}/bad").drop("delivery"), updates[1::2])


def test_merges_demography_batches_with_same_month_and_size(spark, feed_file, tmp_path):
    users_path = feed_file("demography", [])
    for update in (make_place_update(1, place=10), make_place_update(2, place=20)):
        merged_df = merges.merge_demography(
            spark,
            users_path,
            feed_file("demography_updates", [update]),
            f"{tmp_path}/table",
        )
    assert_rows(merged_df.select("city_id"), [(20,)])


def test_recomputes_affected_and_later_months_only_for_new_updates(
    spark, feed_file, tmp_path
):
    static_paths = feed_file("watchlist", [(1,)]), feed_file(
        "prices", [(1, 1, 1.0), (2, 1, 100.0)]
    )

    def refresh(*updates: tuple) -> list[tuple]:
        output_dirs = f"{tmp_path}/out/table", f"{tmp_path}/out/reports"
        reports_df = refreshes.refresh_price_stat(
            spark, *static_paths, feed_file("price_updates", updates), *output_dirs
        )
        return [
            (row.delivery_month.month, row.min_price, row.max_price)
            for row in sorted(reports_df.collect())
        ]

    august = make_price_update(1, 10.0, utc_day(8, 1), utc_day(8, 1))
    september = make_price_update(2, 20.0, utc_day(9, 1), utc_day(9, 1))
    initial_report = refresh(august, september)
    fingerprint_before_replay = fingerprint(tmp_path / "out")
    assert (
        refresh(august, september, august)
        == initial_report
        == [(8, 10.0, 100.0), (9, 20.0, 100.0)]
    )
    assert fingerprint(tmp_path / "out") == fingerprint_before_replay

    late_updates = make_price_update(
        3, 15.0, utc_day(8, 9), utc_day(8, 9)
    ), make_price_update(4, 50.0, utc_day(8, 9), utc_day(8, 9), city=2)
    assert refresh(*late_updates) == [(8, 15.0, 50.0), (9, 20.0, 50.0)]
    assert refresh(make_price_update(5, 7.0, utc_day(7, 1), utc_day(7, 1), city=2)) == [
        (7, 1.0, 7.0),
        (8, 15.0, 50.0),
        (9, 20.0, 50.0),
    ]


def test_city_history_preserves_periods_after_replay_and_late_update(
    spark, feed_file, tmp_path
):
    def refresh(*updates: tuple) -> list[int]:
        periods_df = refreshes.refresh_city_history(
            spark, feed_file("demography_updates", updates), f"{tmp_path}/history"
        )
        return [period.city_id for period in sorted(periods_df.collect())]

    assert (
        refresh(
            make_place_update(1, 10), make_place_update(3, 30), make_place_update(5, 50)
        )
        == refresh(make_place_update(3, 30))
        == [10, 30, 50]
    )
    assert refresh(make_place_update(2, 20)) == [10, 20, 30, 50]


def test_merge_deduplicates_millions_of_repeated_updates(spark, feed_file, tmp_path):
    updates_df = make_input_df(
        spark,
        "price_updates",
        [make_price_update(n, 10.0 * n, utc_day(n, 1), utc_day(n, 1)) for n in (8, 9)],
    )
    updates_df.join(spark.range(3_000_000)).drop("id").write.parquet(
        feed_path := f"{tmp_path}/feed"
    )
    merged_df = merges.merge_prices(
        spark,
        feed_file("prices", []),
        feed_path,
        f"{tmp_path}/table",
        f"{tmp_path}/bad",
    )
    assert_rows(merged_df, [(1, 1, 90.0, 9)])


def test_initial_snapshot_is_evenly_distributed_and_not_shuffled_on_read(
    shuffling, tmp_path
):
    product = F.when(F.col("id") % 3 == 0, 1).when(
        F.col("id") % 3 == 1, F.col("id") + 1
    )
    initial_df = (
        shuffling.range(9_000, numPartitions=16)
        .select(F.lit(1), product, F.lit(1.0))
        .toDF(*PRICES.names)
    )
    table_dir = tmp_path / "it's é %20"
    MergedTable(shuffling, str(table_dir), PRICE_FEED).start_from(initial_df)
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in table_dir.glob("*-initial/part-*")
        )
        < 2_500
    )

    table = MergedTable(shuffling, str(table_dir), PRICE_FEED)
    for n in (1, 2):
        table.apply(
            str(n),
            make_input_df(
                shuffling,
                "price_updates",
                [make_price_update(n, 10.0 * n, utc_day(8, n), utc_day(8, n))],
            ),
        )
    assert_rows(table.read().groupBy("price").count(), [(1.0, 6_000), (20.0, 1)])
    (scan_ancestors,) = find_ancestor_nodes(
        get_physical_plan(table.read()), "Bucketed: true"
    )
    assert "SortMergeJoin" in scan_ancestors and "Exchange" not in scan_ancestors
