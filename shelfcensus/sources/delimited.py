"""Readers and writers for delimited UTF-8 text, the format of raw inputs and exported reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from shelfcensus.functions.fields import is_blank
from shelfcensus.sources import schemas
from shelfcensus.storage import create_overwrite_writer

# Even in permissive mode, Spark's CSV parser fails the job on a line with more fields than this.
_MAX_FIELDS = 20_480


@dataclass(frozen=True)
class TextLayout:
    """Schema and CSV format of a table. Empty fields are null, and quotes are escaped by doubling."""

    schema: StructType
    sep: str
    header: bool = False

    @property
    def options(self) -> dict[str, str]:
        """The CSV options shared by readers and writers."""
        return {
            "sep": self.sep,
            "header": str(self.header).lower(),
            "quote": '"',
            "escape": '"',
        }


INPUT_LAYOUTS = {
    "watchlist": TextLayout(schemas.WATCHLIST, "\t"),
    "prices": TextLayout(schemas.PRICES, ";"),
    "city_codes": TextLayout(schemas.CITY_CODES, "\t"),
    "cities": TextLayout(schemas.CITIES, ";"),
    "demography": TextLayout(schemas.DEMOGRAPHY, "\t"),
    "products": TextLayout(schemas.PRODUCTS, ";"),
    "countries": TextLayout(schemas.COUNTRIES, ","),
}


def read_delimited(spark: SparkSession, path: str, layout: TextLayout) -> DataFrame:
    """Read a delimited file or folder in permissive mode.

    Blank lines are skipped and extra fields are ignored. A missing or malformed field becomes null,
    and the rest of the row is kept.
    """
    if not layout.header and all(
        isinstance(field.dataType, NumericType) for field in layout.schema
    ):
        return parse_numbers(spark.read.text(path), "value", layout)
    return spark.read.options(**layout.options).csv(
        path, schema=layout.schema, mode="PERMISSIVE"
    )


def read_input(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the input table ``name`` from headerless delimited text."""
    if name not in INPUT_LAYOUTS:
        raise ValueError(
            f"unknown input {name!r}; choose from {', '.join(INPUT_LAYOUTS)}"
        )
    return read_delimited(spark, path, INPUT_LAYOUTS[name])


def parse_numbers(lines_df: DataFrame, text_col: str, layout: TextLayout) -> DataFrame:
    """Parse lines of numeric fields into typed rows without failing on malformed input."""
    truncated_line = F.substring_index(text_col, layout.sep, len(layout.schema))
    safe_line = F.when(
        F.octet_length(text_col) < _MAX_FIELDS - 1, F.col(text_col)
    ).otherwise(truncated_line)
    parsed_row = F.from_csv(safe_line, layout.schema.simpleString(), layout.options)
    # Wrap the parser in a generator so it runs once per line, not again for each filter on its fields.
    return lines_df.where(~is_blank(text_col)).select(F.inline(F.array(parsed_row)))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of a file or folder as file_name and line_text columns."""
    return spark.read.text(path).select(
        "_metadata.file_name", F.col("value").alias("line_text")
    )


def write_delimited(
    df: DataFrame,
    path: str,
    layout: TextLayout,
    *,
    order_by: Sequence[Column] = (),
    single_file: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite ``path`` with delimited text files, preserving leading and trailing whitespace.

    With ``order_by``, the output is sorted when its files are read in name order. With ``single_file``,
    only the write runs in a single task; the rows are still computed in parallel.
    """
    if single_file:
        df = df.repartition(1)
    if order_by:
        df = (
            df.sortWithinPartitions(*order_by) if single_file else df.orderBy(*order_by)
        )
    writer = create_overwrite_writer(
        df.select(*partition_by, *layout.schema.names), path, partition_by
    )
    if len(layout.schema) == 1:
        # Without quotes, a single empty field would be a blank line, which readers skip.
        writer = writer.option("quoteAll", "true")
    writer.options(**layout.options).csv(
        path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
