"""Append-only journal of the updates received from a change feed."""

import logging
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcensus.functions.dates import month_start, utc_midnight
from shelfcensus.session import run_concurrently
from shelfcensus.sources.schemas import STRING
from shelfcensus.sources.versioned import PartitionedTable

_log = logging.getLogger(__name__)


def month_of(label: str) -> date:
    """Parse the month's start date from a delivery label."""
    return date.fromisoformat(label.partition("_")[0])


class Journal:
    """A deduplicated log of all received updates, stored in immutable partitions called *deliveries*.

    A delivery holds the updates with a new update_id for one UTC month of received_at. Ingestion is therefore
    idempotent and independent of how the feed is split into files, and a job can run mid-month.
    Downstream tables track the labels they have processed and catch up after a restart.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._deliveries = PartitionedTable(spark, path, schema, "delivery", STRING)

    def record(self, feed_df: DataFrame) -> list[str]:
        """Append the new updates in ``feed_df`` and return all delivery labels, sorted by month and write order."""
        labels = self._deliveries.labels()

        def record_month(month: date) -> None:
            start = utc_midnight(month)
            end = utc_midnight((month + timedelta(days=31)).replace(day=1))
            month_df = feed_df.where(
                (F.col("received_at") >= start) & (F.col("received_at") < end)
            )
            # Duplicates share the same received_at, so only this month's deliveries need to be checked.
            month_labels = [label for label in labels if month_of(label) == month]
            new_df = (
                month_df.select(self._deliveries.schema.names)
                .distinct()
                .join(self.read(month_labels), "update_id", "anti")
            )
            if not month_labels or not new_df.isEmpty():
                _log.info("taking new updates of %s", f"{month:%B %Y}")
                self._deliveries.write_part(f"{month}_{len(month_labels):05d}", new_df)

        months = feed_df.select(month_start("received_at")).distinct().collect()
        run_concurrently(
            feed_df.sparkSession, [partial(record_month, month) for (month,) in months]
        )
        return self._deliveries.labels()

    def read(self, labels: list[str]) -> DataFrame:
        """Read the updates in the deliveries with the given ``labels``."""
        return self._deliveries.read(labels).drop("delivery")
