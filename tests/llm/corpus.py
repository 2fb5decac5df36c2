"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Null, empty and blank strings, plus characters that expose splitting, counting and lowercasing bugs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "\n\n",
    "x",
    "Ünï çödé\u00a0ΣΑΣ İ K 漢字 😀\u2028e\u0301 \x00\x1c end\u0085",
    "it's  don't\n\n  <|endoftext|> <|ENDOFTEXT|>a.b,c... 'll \u3000 \r\n",
]

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = [
    "key",
    "_key",
    "_value",
    "_own_key",
    "_finding",
    "_number",
    "words",
    "line",
    "count",
    "others",
    "a.b",
]


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def add_colliding_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*INTERNAL_COLUMN_NAMES, *result_columns))
    )


def assert_colliding_columns_preserved(result_df: DataFrame) -> None:
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert all(
        row[name] == name
        for row in result_df.collect()
        for name in INTERNAL_COLUMN_NAMES
    )


def generate_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        str(rng.randrange(vocabulary)).translate(_SYLLABLES) for _ in range(num_words)
    )


_SYLLABLES = str.maketrans(
    dict(
        zip("0123456789", ["ba", "ke", "li", "mo", "nu", "ré", "si", "to", "vü", "za"])
    )
)


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, insertions or deletions to ``text``."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for edit_index in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = generate_text(
            (seed, edit_index), rng.randrange(2)
        ).split()
    return " ".join(words)
