"""Tables maintained by merging a change data capture (CDC) feed that may contain late or duplicate rows.

Each stored row records the update that wrote it, and deletes are kept as is_deleted tombstones. An update
is applied only if it is newer than the stored row, so the result is independent of delivery order and batching.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcensus.operators.changes import get_latest_records
from shelfcensus.sources import schemas
from shelfcensus.sources.versioned import VersionedTable

INITIAL = "initial"


@dataclass(frozen=True)
class ChangeFeed:
    """Definition of a change feed: its target schema, key columns and event-time column."""

    schema: StructType
    keys: tuple[str, ...]
    time: str

    def has_key(self) -> Column:
        """Return a predicate that is true when all key columns are non-null."""
        return F.least(F.lit(True), *[F.col(key).isNotNull() for key in self.keys])


PRICE_FEED = ChangeFeed(schemas.PRICES, ("city_id", "product_id"), "observed_at")
PROFILE_FEED = ChangeFeed(schemas.DEMOGRAPHY, ("user_id",), "changed_at")


class MergedTable:
    """A table at ``path`` maintained by upserting updates from ``feed``."""

    def __init__(self, spark: SparkSession, path: str, feed: ChangeFeed):
        cdc_fields = {
            "update_id": schemas.LONG,
            "is_deleted": schemas.BOOLEAN,
            feed.time: schemas.TIMESTAMP,
        }
        self.feed = feed
        self.versions = VersionedTable(
            spark, path, schemas.struct(feed.schema, **cdc_fields), feed.keys
        )

    def start_from(self, initial_df: DataFrame) -> None:
        """Write the initial snapshot unless the table exists. Its rows are treated as older than any update."""
        if not self.versions.labels():
            cdc_defaults = {
                "update_id": F.lit(None),
                "is_deleted": F.lit(False),
                self.feed.time: F.lit(None),
            }
            self.versions.replace(INITIAL, initial_df.withColumns(cdc_defaults))

    def winners(self, updates_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Return the latest record per key across both inputs. ``is_stored`` flags those from ``stored_df``."""
        incoming_df = updates_df.where(self.feed.has_key()).select(
            self.versions.schema.names
        )
        combined_df = incoming_df.withColumn("is_stored", F.lit(False)).unionByName(
            stored_df.withColumn("is_stored", F.lit(True))
        )
        return get_latest_records(
            combined_df, self.feed.keys, [self.feed.time, "update_id", "is_stored"]
        )

    def apply(self, label: str, updates_df: DataFrame) -> None:
        """Merge a delivery unless its label was already applied. Only changed keys are written."""
        if label not in self.versions.labels():
            # Any update supersedes an initial row, so the initial snapshot doesn't need to be read.
            stored_df = self.versions.read_keys(updates_df, patched_only=True)
            self.versions.upsert(
                label, self.winners(updates_df, stored_df).where(~F.col("is_stored"))
            )

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read non-deleted rows as of delivery ``as_of`` (default: latest). Initial rows have a null update_id."""
        return (
            self.versions.read(as_of)
            .where(~F.col("is_deleted"))
            .select(*self.feed.schema.names, "update_id")
        )
