"""A small dataset covering the edge cases that the table schemas allow.

All data is synthetic, and the raw lines are deliberately corrupted. Keys are skewed: a single city,
product, location and account each make up about a third of their table.
"""

import math
import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.support import write_parquet

CITIES = [
    ("Alder", 1),
    ("Birch", 2),
    ("Birch", 3),
    ("birch", 4),
    ('Cedar; "North", old\\', 5),
    ("", 6),
    (None, 7),
    (" Ёлкино ", 8),
    ("Fir", 9),
    ("Gum", 10),
    ("Gum", 11),
    ("Hazel", 20),
]
CITY_CODES = [
    (101, 1),
    (111, 1),
    (102, 2),
    (103, 3),
    (104, 4),
    (105, 5),
    (106, 6),
    (107, 7),
    (108, 8),
]
CITY_CODES += [(109, 9), (119, 9), (110, 10), (112, 12)]
COUNTRIES = [
    (70_000_000_001, "Unknown"),
    (70_000_000_002, "Unknown"),
    (70_000_000_003, None),
    (4, "A, B"),
]
NAMES = [
    "milk",
    "",
    None,
    ' "tea"; 1\\',
    "MILK",
    "éclair\t ",
    "#1 \U0001f34b",
    "x" * 5_000,
    '""',
    "  ",
]
NAMES += [
    "Чай Утро, 250 г",
    "СОК, 0,9\u00a0Л; сорт 2",
    "Ковёр, м²",
    "Мыло, 0 шт.",
    "Лампа, латунь",
]

EDGE_CASE_PRICES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -1.0,
    -2.005,
    1.005,
    0.001,
    12.34567,
    9_999.995,
]
EDGE_CASE_BIRTHDAYS = [
    None,
    0,
    -25_567,
    19_109,
    19_108,
    19_291,
    19_292,
    19_474,
    30_000,
    -(10**12),
    10**9,
]
EDGE_CASE_SIGNUPS = [
    None,
    -1,
    0,
    1_666_828_799_999,
    1_666_828_800_000,
    2**63 - 1,
    1_643_673_599_999,
    1_643_673_600_000,
]
EDGE_CASE_FIELDS = [
    "",
    " 7",
    "7 ",
    '"7"',
    '""',
    "+07",
    "-7",
    "7.0",
    "7e0",
    "7,5",
    ".5",
    "5.",
    "NaN",
    "x",
    "\\N",
    "1 000",
]
EDGE_CASE_FIELDS += [
    "127",
    "128",
    "32768",
    "9223372036854775808",
    "2001-02-03",
    '" 2.5 "',
    "0",
    "-",
    "#7",
]

MONDAY = datetime(2022, 8, 22, tzinfo=UTC)


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def hot(self, values: Sequence):
        return values[0] if self.random.random() < 1 / 3 else self.random.choice(values)

    def sometimes(self, edge_cases: Sequence, default, probability: float = 0.15):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def repeated(self, rows: list) -> list:
        rows = rows + self.random.sample(rows, len(rows) // 6)
        self.random.shuffle(rows)
        return rows

    def price(self) -> tuple:
        city_id = self.hot([*range(1, 14), None])
        product_id = self.hot([*range(1, 31), None])
        base_price = round(
            (product_id or 1)
            * self.random.choice([10.0, 10.5, 11.0, 11.0])
            * (1 + (city_id or 0) // 5),
            3,
        )
        return (
            city_id,
            product_id,
            (
                7.5
                if product_id == 30
                else self.sometimes(EDGE_CASE_PRICES, base_price, 0.04)
            ),
        )

    def profile(self) -> tuple:
        return (
            self.hot([*range(2**33, 2**33 + 200), None]),
            self.sometimes(
                EDGE_CASE_SIGNUPS,
                self.random.randrange(1_600_000_000_000, 1_660_000_000_000),
            ),
            self.sometimes(
                EDGE_CASE_BIRTHDAYS, self.random.randrange(-5_000, 14_000), 0.1
            ),
            self.random.choice([1, 1, 2, 2, 2, 0, 3, None]),
            self.hot([70_000_000_001, 70_000_000_002, 70_000_000_003, 9, None]),
            self.hot([*range(101, 109), 111, 112, 900, 901, None]),
            self.random.choice([1, 2, None]),
        )

    def feed(self, changes: list[tuple]) -> list[tuple]:
        rows = []
        for update_id, change in enumerate(changes):
            jitter = timedelta(
                microseconds=self.random.choice([0, 0, -1, 10**6, 600 * 10**6])
            )
            observed_at = (
                MONDAY
                + timedelta(days=self.random.choice([0, 1, 7, 10, 14, 16, 35, 40]))
                + jitter
            )
            delay = timedelta(hours=self.random.choice([0, 1, 168, 168.001, 700]))
            rows.append(
                (
                    update_id,
                    *change,
                    self.random.random() < 0.15,
                    observed_at,
                    observed_at + delay,
                )
            )
        return self.repeated(rows)

    def lines(self, rows: list[tuple], sep: str) -> list[tuple]:
        raw_lines = [
            "",
            " \t ",
            sep * (len(rows[0]) - 1),
            sep.join("name" for _ in rows[0]),
            "1|2|3",
            "1" + sep * 30_000,
        ]
        for row in rows:
            fields = [
                self.sometimes(
                    EDGE_CASE_FIELDS, "" if value is None else str(value), 0.08
                )
                for value in row
            ]
            raw_lines.append(
                sep.join(
                    self.sometimes([fields[:-1], [*fields, "remark"]], fields, 0.05)
                ).replace("inf", "?")
            )
        file_names = ["a.csv", "b c+%41.csv", "_d/é:.csv", "e.csv"]
        return [
            (line_id, self.hot(file_names), line)
            for line_id, line in enumerate(self.repeated(raw_lines))
        ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    profile_changes = [
        profile
        for profile in (generator.profile() for _ in range(500))
        if profile[0] is not None
    ]
    return {
        "cities": CITIES,
        "city_codes": CITY_CODES,
        "countries": COUNTRIES,
        "products": generator.repeated(
            [
                (generator.random.choice(NAMES), key)
                for key in [*range(1, 27), 1, 2, None, None]
            ]
        ),
        "watchlist": generator.repeated(
            [(key,) for key in [*range(1, 24), 30, 31, 32, None, None]]
        ),
        "prices": generator.repeated([generator.price() for _ in range(2_000)])
        + [(14, 31, math.nan), (15, 40, 3.0)],
        "demography": generator.repeated([generator.profile() for _ in range(600)])
        + [(None,) * 7],
        "price_lines": generator.lines([generator.price() for _ in range(400)], ";"),
        "demography_lines": generator.lines(
            [generator.profile() for _ in range(400)], "\t"
        ),
        "price_updates": generator.feed([generator.price() for _ in range(900)]),
        "demography_updates": generator.feed(profile_changes),
    }


def write_data_folder(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        write_parquet(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)
