"""Reading, loading and exporting delimited text. The faulty lines are made up for these tests."""

import gzip
import math
import random
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from shelfcensus.functions.dates import REPORT_DAY
from shelfcensus.jobs import exports, loads
from shelfcensus.sources.delimited import INPUT_LAYOUTS, read_input, write_delimited
from shelfcensus.sources.schemas import TABLES
from shelfcensus.sources.tables import read_table, table_path
from tests.awkward import write_data_folder
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_file_fields,
    fingerprint,
    list_part_files,
    create_session_with,
    fetch_sql_rows,
    write_parquet,
)

NULL_ROW = (None, None, None)

# Each line with what lenient reading makes of it, and its status in a validated load.
PRICE_LINES = {
    "1;2;3.5": ((1, 2, 3.5), "ok"),
    '"+01";"-2";" 1e2 "': ((1, -2, 100.0), "ok"),
    "1;2;.5": ((1, 2, 0.5), "ok"),
    "": (None, "blank"),
    " \t": (None, "blank"),
    "1;2": ((1, 2, None), "field_count"),
    "1;2;3;4": ((1, 2, 3.0), "field_count"),
    "1;2;3" + ";" * 30_000: ((1, 2, 3.0), "field_count"),
    "1,2,3": (NULL_ROW, "field_count"),
    "\x00\x01": (NULL_ROW, "field_count"),
    ";;": (NULL_ROW, "bad_city"),
    "city_id;product_id;price": (NULL_ROW, "bad_city"),
    "#1;2;3": ((None, 2, 3.0), "bad_city"),
    " 1;2;3": ((None, 2, 3.0), "bad_city"),
    "1;12.0;3": ((1, None, 3.0), "bad_product"),
    "1;9223372036854775808;3": ((1, None, 3.0), "bad_product"),
    "1;2;3,5": ((1, 2, None), "bad_price"),
    "1;2;1 000": ((1, 2, None), "bad_price"),
    "1;2;NaN": ((1, 2, math.nan), "bad_price"),
    "1;2;0": ((1, 2, 0.0), "bad_price"),
}

PROFILE_LINES = {
    "7\t1\t19291\t3\t2\t3\t4": ((7, 1, 19_291, 3, 2, 3, 4), "ok"),
    '"7"\t""\t\t\t\t\t': ((7, *[None] * 6), "ok"),
    "\t\t\t\t\t\t": (None, "blank"),
    "7\t1": ((7, 1, *[None] * 5), "field_count"),
    "7\t1\t2\t300\t2\t3\t4": ((7, 1, 2, None, 2, 3, 4), "bad_value"),
    "7\t\\N\t2001-02-03\t1\t2\t3\t32768": ((7, None, None, 1, 2, 3, None), "bad_value"),
    "\t\t5\t1\t2\t3\t4": ((None, None, 5, 1, 2, 3, 4), "no_user"),
    "7\t1\t19292\t1\t2\t3\t4": ((7, 1, 19_292, 1, 2, 3, 4), "future_birth"),
}


def write_input_files(folder: Path, lines: dict) -> str:
    """All lines twice: in a plain file, and in a compressed one with other line ends."""
    folder.mkdir()
    (folder / "a.txt").write_text("\n".join(lines))
    (folder / "b.txt.gz").write_bytes(
        gzip.compress("".join(f"{line}\r\n" for line in lines).encode())
    )
    return str(folder)


@pytest.mark.parametrize(
    ("name", "lines"), [("prices", PRICE_LINES), ("demography", PROFILE_LINES)]
)
def test_a_malformed_field_is_null_and_the_rest_of_its_line_counts(
    spark, tmp_path, name, lines
):
    assert_rows(
        read_input(spark, name, write_input_files(tmp_path / "in", lines)),
        [row for row, _ in lines.values() if row] * 2,
    )


@pytest.mark.parametrize(
    ("job", "arguments", "lines"),
    [
        (loads.run_price_load, [], PRICE_LINES),
        (loads.run_demography_load, [REPORT_DAY], PROFILE_LINES),
    ],
)
def test_each_line_is_loaded_or_quarantined_once_also_on_a_rerun(
    spark, tmp_path, job, arguments, lines
):
    files = write_input_files(tmp_path / "in", lines)
    names = ("a.txt", "b.txt.gz")
    good = [row for row, status in lines.values() if status == "ok"]
    faulty = [(line, status) for line, (_, status) in lines.items() if status != "ok"]
    for _ in range(2):
        table, quarantine = job(spark, *arguments, files, str(tmp_path / "out"))
        assert_rows(table, [(name, *row) for name in names for row in good])
        assert_rows(quarantine, [(name, *row) for name in names for row in faulty])


@pytest.mark.parametrize(
    "alphabet", ["00123899-.", '0012399+-.eE ,x"'], ids=["plain", "mixed"]
)
def test_random_lines_get_the_status_that_sql_gives_them(
    spark, statements, tmp_path, alphabet
):
    draw = random.Random(1)

    def field() -> str:
        return "".join(
            draw.choices(
                alphabet if draw.random() < 0.4 else "129",
                k=draw.choice([0, 1, 1, 2, 2, 3, 19]),
            )
        )

    def lines(sep: str, width: int) -> list[tuple]:
        return [
            (line_id, "random.txt", sep.join(field() for _ in range(width)))
            for line_id in range(10_000)
        ]

    raw = {"price_lines": lines(";", 3), "demography_lines": lines("\t", 7)}
    data_dir = write_data_folder(tmp_path, dict.fromkeys(TABLES, []) | raw)
    for query in (loads.price_load_validated, loads.demography_load_validated):
        assert_matches_sql(query(spark, data_dir), statements[query.__name__], data_dir)


@pytest.mark.parametrize("name", INPUT_LAYOUTS)
def test_every_input_survives_its_text_form(spark, tables, awkward_dir, tmp_path, name):
    write_delimited(
        read_table(spark, awkward_dir, name),
        str(tmp_path / "text"),
        INPUT_LAYOUTS[name],
    )
    loads.import_table(spark, name, str(tmp_path / "text"), str(tmp_path))
    expected = [
        [None if value == "" else value for value in row] for row in tables[name]
    ]
    if name == "demography":
        # Seven empty fields are a line of tabs, which counts as blank.
        expected.remove([None] * 7)
    assert_rows(read_table(spark, str(tmp_path), name), expected)


def test_catalogue_export_keeps_names_that_look_like_syntax(spark, tmp_path):
    names = [
        "product_name",
        "product_name;product_id",
        '"',
        "\\",
        '\\"',
        "#",
        "null",
        "\ufeffmark",
        " ",
        "a\x00b",
    ]
    rows = [(name, key) for name in names for key in (1, None)]
    for part in range(3):
        write_parquet(tmp_path / "products" / f"{part}.parquet", "products", rows)
    assert_rows(
        exports.export_products(
            spark, str(tmp_path / "products"), str(tmp_path / "out")
        ),
        rows * 3,
    )
    assert len(list_part_files(tmp_path / "out")) > 1


def test_a_long_price_list_continues_from_file_to_file(
    spark, statements, awkward_dir, tmp_path
):
    small_pieces = {
        "spark.sql.files.maxRecordsPerFile": "200",
        "spark.sql.files.maxPartitionBytes": "999",
    }
    session = create_session_with(spark, small_pieces)
    exports.export_price_lists(
        session, table_path(awkward_dir, "prices"), str(tmp_path)
    )
    statement = statements["city_price_lists_export"]
    assert_matches_sql(
        exports.read_price_lists(session, str(tmp_path)), statement, awkward_dir
    )

    lists = defaultdict(list)
    for city, *entry in sorted(fetch_sql_rows(statement, awkward_dir)):
        lists[city].append(entry)
    assert len(list_part_files(tmp_path / "city_id=1")) > 2
    for city, entries in lists.items():
        files = [
            read_file_fields(file)
            for file in list_part_files(tmp_path / f"city_id={city}")
        ]
        assert all(lines[0] == ["line_no", "product_id", "price"] for lines in files)
        assert [
            list(map(float, line)) for lines in files for line in lines[1:]
        ] == entries


def test_one_week_of_snapshots_is_replaced_alone(
    spark, statements, awkward_dir, tmp_path
):
    feed = table_path(awkward_dir, "price_updates")
    monday = date(2022, 9, 5)
    exports.export_weekly_snapshots(spark, feed, str(tmp_path))
    before = fingerprint(tmp_path)
    snapshots = exports.export_weekly_snapshots(spark, feed, str(tmp_path), [monday])
    changed = before.items() ^ fingerprint(tmp_path).items()
    assert {path.parent.name for path, _ in changed} == {f"week_start={monday}"}
    assert_matches_sql(snapshots, statements["weekly_price_snapshots"], awkward_dir)
