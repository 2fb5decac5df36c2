"""Shared streaming utilities for sources, triggers and micro-batch processing."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from shelfcensus.operators.kernels import first_of_each
from shelfcensus.sources.schemas import TABLES
from shelfcensus.storage import scratch_scope, checkpoint_to_scratch


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a streaming query.

    If ``every`` is empty, the query processes all available data and stops; with an interval such as
    ``"5 minutes"`` it keeps running. Each micro-batch reads at most ``files_per_batch`` files and
    leaves the rest for later batches.
    """

    every: str = ""
    files_per_batch: int = 10_000


def create_stream_reader(
    spark: SparkSession, trigger_config: TriggerConfig
) -> DataStreamReader:
    """Create a stream reader for landing directories that includes files with old modification times."""
    return spark.readStream.options(
        maxFilesPerTrigger=trigger_config.files_per_batch, maxFileAge="36500d"
    )


def read_landing_stream(
    spark: SparkSession,
    landing_path: str,
    table_name: str,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Stream Parquet files from ``landing_path`` using the predefined schema for ``table_name``."""
    return (
        create_stream_reader(spark, trigger_config)
        .schema(TABLES[table_name])
        .parquet(landing_path)
    )


def deduplicate_updates(updates_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by update_id. State never expires, so arbitrarily late duplicates are dropped."""
    # Drop most duplicates map-side; otherwise Spark would shuffle every copy of an update to one task.
    return updates_df.mapInArrow(
        partial(first_of_each, key="update_id"), updates_df.schema
    ).dropDuplicates(["update_id"])


def create_append_sink(
    df: DataFrame, table_path: str, checkpoint_path: str
) -> DataStreamWriter:
    """Create a sink that appends each row exactly once to a Parquet table."""
    return df.writeStream.format("parquet").options(
        path=table_path, checkpointLocation=checkpoint_path
    )


def create_foreach_batch_sink(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Create a sink that passes each micro-batch and its ID to ``write_batch``. A restart may replay a batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            # The batch must be fully consumed to commit the streaming state, even if there is nothing to write.
            write_batch(checkpoint_to_scratch(batch_df), batch_id)

    return (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(process_batch)
    )


def run_streams(trigger_config: TriggerConfig, *sinks: DataStreamWriter) -> None:
    """Run the streaming queries concurrently, each from its checkpoint, until all finish or one fails."""
    trigger_options = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    queries: list[StreamingQuery] = []
    try:
        queries.extend(sink.trigger(**trigger_options).start() for sink in sinks)
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
