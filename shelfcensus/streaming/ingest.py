"""Streaming ingestion of raw price files, recording the outcome of every line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.jobs.loads import LoadResult, split_by_outcome, with_outcome
from shelfcensus.plans.quality.validation import validate_price_lines
from shelfcensus.sources import schemas
from shelfcensus.storage import to_url_path
from shelfcensus.streaming.runner import (
    TriggerConfig,
    create_append_sink,
    create_stream_reader,
    run_streams,
)


def ingest_price_files(
    spark: SparkSession,
    landing: str,
    output: str,
    folders_are_files: bool = False,
    pace: TriggerConfig = TriggerConfig(),
) -> None:
    """Append valid lines from incoming price files to a typed table and quarantine the rest.

    file_name is the file's path relative to ``landing``. If large files arrive as folders of part files,
    set ``folders_are_files`` to use the top-level folder name instead.
    """
    file_url = F.col("_metadata.file_path")
    landing_prefix = f"{to_url_path(spark, landing)}/"
    relative_path = F.substr(
        file_url, F.instr(file_url, landing_prefix) + len(landing_prefix)
    )
    encoded_name = (
        F.substring_index(relative_path, "/", 1) if folders_are_files else relative_path
    )
    decoded_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    file_name = F.when(encoded_name.contains("%"), decoded_name).otherwise(encoded_name)
    raw_df = create_stream_reader(spark, pace).text(landing, recursiveFileLookup=True)
    lines_df = with_outcome(
        validate_price_lines(
            raw_df.select(file_name.alias("file_name"), raw_df.value.alias("line_text"))
        )
    )
    run_streams(
        pace,
        create_append_sink(
            lines_df, f"{output}/lines", f"{output}/checkpoint"
        ).partitionBy("outcome"),
    )


def read_ingested(spark: SparkSession, output: str) -> LoadResult:
    """Read the prices loaded and the lines quarantined so far."""
    return split_by_outcome(
        spark.read.schema(schemas.INGESTED_LINES).parquet(f"{output}/lines")
    )


def file_accounts(load_result: LoadResult) -> DataFrame:
    """Return the loaded and rejected line counts and the sum of loaded prices for each file_name."""
    lines_df = load_result.table.unionByName(
        load_result.quarantine, allowMissingColumns=True
    )
    return lines_df.groupBy("file_name").agg(
        F.count("price").alias("loaded_cnt"),
        F.count_if(F.col("price").isNull()).alias("rejected_cnt"),
        F.zeroifnull(F.sum("price")).alias("price_sum"),
    )
