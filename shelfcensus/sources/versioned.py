"""Partitioned and versioned Parquet tables, written one folder at a time. Readers see only committed folders."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from shelfcensus.operators.changes import get_latest_records
from shelfcensus.operators.joins import Salts, lookup_join, materialise_for_size_stats
from shelfcensus.session import get_shuffle_partitions
from shelfcensus.sources.schemas import LONG, struct
from shelfcensus.storage import (
    list_complete_folders,
    read_bucketed,
    create_overwrite_writer,
    write_bucketed,
)

_VERSION_FOLDER_PATTERN = re.compile(r"(\d{10})-(full|fold|patch)-(\d+)-([\w.-]+)")
_SALTS_SCHEMA = struct(_bucket=LONG, _salts=LONG)


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select([F.col(field.name).cast(field.dataType) for field in schema])


def _write_folder(df: DataFrame, schema: StructType, path: str) -> None:
    create_overwrite_writer(_cast_to_schema(df, schema), path).parquet(path)


@dataclass(frozen=True)
class PartitionedTable:
    """A table with one ``column=label`` partition per delivery or batch.

    Writing an existing partition overwrites it, so replays never create duplicates.
    """

    spark: SparkSession
    path: str
    schema: StructType
    column: str
    column_type: DataType

    def labels(self) -> list[str]:
        """Return the labels of the committed partitions."""
        names = list_complete_folders(self.spark, self.path)
        prefix = f"{self.column}="
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def write_part(self, label: str | int, df: DataFrame) -> None:
        """Add or overwrite one partition."""
        _write_folder(df, self.schema, self._folder(label))

    def read(self, labels: list[str] | None = None) -> DataFrame:
        """Read the partitions with the given ``labels`` (default: all), with the partition column first."""
        labels = self.labels() if labels is None else labels
        schema = struct(struct(**{self.column: self.column_type}), self.schema)
        if not labels:
            return _create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, labels)).select(schema.names)

    def _folder(self, label: str | int) -> str:
        return f"{self.path}/{self.column}={label}"


class _Version(NamedTuple):
    number: int
    kind: str
    buckets: int
    label: str

    @property
    def folder(self) -> str:
        return f"{self.number:010d}-{self.kind}-{self.buckets}-{self.label}"


class VersionedTable:
    """A merge-on-read Parquet table of numbered versions: *full* snapshots and *patches* that upsert by ``keys``.

    A version is visible only once committed and is then immutable, so an interrupted job leaves the previous state
    readable. Each has a label, such as a delivery's; rewriting a label is a no-op, so replays are idempotent.
    Patches are compacted into one *fold* once they exceed ``max_patches``. A patch has one row per key if ``unique``.

    Rows are hash-bucketed by key, with hot keys salted across several buckets. Reads therefore shuffle only the
    patches, and key lookups scan only the matching buckets. The caller is responsible for expiring superseded
    folders. Versions are listed once, when the table is opened, and only a single writer is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: tuple[str, ...] = (),
        unique: bool = True,
        max_patches: int = 12,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.unique = unique
        self.max_patches = max_patches
        self._key_schema = StructType([schema[key] for key in keys])
        matches = filter(
            None,
            map(_VERSION_FOLDER_PATTERN.fullmatch, list_complete_folders(spark, path)),
        )
        self._versions = [
            _Version(int(match[1]), match[2], int(match[3]), match[4])
            for match in matches
        ]

    def labels(self) -> list[str]:
        """Return the labels of the committed versions, oldest first."""
        return list(dict.fromkeys(version.label for version in self._versions))

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the version labelled ``as_of`` (default: latest). The table is empty before the first commit."""
        patches = self._patches(as_of)
        if not patches:
            return self.read_full(as_of)
        return self.read_full(as_of, without=self._scan(patches)).union(
            self.read_patched(as_of)
        )

    def read_full(
        self, as_of: str | None = None, without: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest full snapshot, excluding the keys in ``without``. The snapshot is not shuffled."""
        snapshots = self._full(as_of)
        df = self._scan(snapshots)
        if snapshots and without is not None:
            df = self._matched(snapshots[0], df, without, "anti")
        return df.select(self.schema.names)

    def read_patched(
        self,
        as_of: str | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current rows of patched keys. ``narrow`` is a pre-filter that must keep or drop whole keys."""
        patches = self._patches(as_of)
        df = narrow(self._scan(patches)) if narrow else self._scan(patches)
        if len(patches) > 1 and self.unique:
            df = get_latest_records(df, self.keys, ["_version"])
        elif len(patches) > 1:
            latest_versions_df = materialise_for_size_stats(
                df.groupBy(self.keys).agg(F.max("_version").alias("_version"))
            )
            df = lookup_join(df, latest_versions_df, latest_versions_df.columns, "semi")
        return df.select(self.schema.names)

    def read_keys(self, keys_df: DataFrame, patched_only: bool = False) -> DataFrame:
        """Read the current rows for the keys in ``keys_df``, scanning only their buckets."""
        if not self._versions or patched_only and not self._patches():
            return _create_empty_df(self.spark, self.schema)
        keys_df = _cast_to_schema(keys_df, self._key_schema)
        in_buckets = F.col("_home").isin(
            [bucket for (bucket,) in keys_df.select(self._home()).distinct().collect()]
        )
        # An inner join runs once across all patches; Spark would repeat a semi join for each patch.
        df = self.read_patched(
            narrow=lambda patches_df: patches_df.where(in_buckets).join(
                keys_df.distinct(), self.keys
            )
        )
        for snapshot in [] if patched_only else self._full():
            matched_df = self._matched(
                snapshot, self._scan([snapshot]).where(in_buckets), keys_df, "semi"
            )
            df = df.union(
                self._matched(snapshot, matched_df, df, "anti").select(
                    self.schema.names
                )
            )
        return df

    def replace(self, label: str, df: DataFrame) -> None:
        """Replace the table's contents by committing ``df`` as a full snapshot."""
        if label not in self.labels():
            self._commit("full", label, df)

    def upsert(self, label: str, df: DataFrame) -> None:
        """Upsert ``df``, replacing all stored rows with matching keys. Keys must be non-null."""
        if label not in self.labels():
            self._commit("patch", label, df)
        if len(self._patches()) > self.max_patches:
            self._commit("fold", self._versions[-1].label, self.read_patched())

    def _commit(self, kind: str, label: str, df: DataFrame) -> None:
        version = _Version(
            self._versions[-1].number + 1 if self._versions else 0,
            kind,
            self._buckets(),
            label,
        )
        if not _VERSION_FOLDER_PATTERN.fullmatch(version.folder):
            raise ValueError(
                f"a label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        df = _cast_to_schema(df, self.schema)
        folder = f"{self.path}/{version.folder}"
        if not self.keys:
            _write_folder(df, self.schema, folder)
        elif kind == "full":
            salt_counts_df = Salts.weighing(
                df, F.lit(1), self._key_schema, 4 * version.buckets
            ).heavy
            _write_folder(
                salt_counts_df, _SALTS_SCHEMA, f"{self.path}/_salts/{version.number}"
            )
            salted_df = self._salts(version).spread(
                df.withColumn("_home", self._home())
            )
            write_bucketed(salted_df, folder, version.buckets, [*self.keys, "_salt"])
        else:
            unsalted_df = df.withColumns(
                {"_home": self._home(), "_salt": F.lit(0).cast(LONG)}
            )
            rebalanced_df = unsalted_df.hint(
                "rebalance", version.buckets, *self.keys, "_salt"
            )
            create_overwrite_writer(
                rebalanced_df.sortWithinPartitions("_home", *self.keys), folder
            ).parquet(folder)
        self._versions.append(version)

    def _buckets(self) -> int:
        return (
            self._versions[0].buckets
            if self._versions
            else get_shuffle_partitions(self.spark)
        )

    def _home(self) -> Column:
        """Return the key's unsalted bucket ID, which is stored with each row to enable Parquet data skipping."""
        return F.pmod(
            F.hash(*self.keys, F.lit(0).cast(LONG)), F.lit(self._buckets())
        ).cast(LONG)

    def _salts(self, snapshot: _Version) -> Salts:
        salt_counts_df = self.spark.read.schema(_SALTS_SCHEMA).parquet(
            f"{self.path}/_salts/{snapshot.number}"
        )
        return Salts(salt_counts_df, self._key_schema)

    def _matched(
        self, snapshot: _Version, df: DataFrame, keys_df: DataFrame, how: str
    ) -> DataFrame:
        """Semi or anti join the snapshot rows in ``df`` with ``keys_df``, shuffling only the keys of ``keys_df``."""
        salts = self._salts(snapshot)
        return df.join(
            salts.copied(_cast_to_schema(keys_df, salts.keys)).distinct(),
            [*self.keys, "_salt"],
            how,
        )

    def _chain(self, as_of: str | None) -> list[_Version]:
        """Return the latest full snapshot up to ``as_of``, if any, followed by the active patches."""
        chain: list[_Version] = []
        for version in self._versions:
            retained_by_kind = {
                "full": [],
                "fold": [prior for prior in chain if prior.kind == "full"],
                "patch": chain,
            }
            chain = [*retained_by_kind[version.kind], version]
            if version.label == as_of:
                return chain
        if as_of is not None:
            raise LookupError(f"{self.path} has no version {as_of!r}")
        return chain

    def _full(self, as_of: str | None = None) -> list[_Version]:
        return [version for version in self._chain(as_of) if version.kind == "full"]

    def _patches(self, as_of: str | None = None) -> list[_Version]:
        return [version for version in self._chain(as_of) if version.kind != "full"]

    def _scan(self, versions: list[_Version]) -> DataFrame:
        schema = struct(self.schema, _home=LONG, _salt=LONG)

        def read_version(version: _Version) -> DataFrame:
            folder = f"{self.path}/{version.folder}"
            if version.kind == "full" and self.keys:
                return read_bucketed(
                    self.spark, folder, schema, version.buckets, [*self.keys, "_salt"]
                )
            return (
                self.spark.read.schema(schema)
                .parquet(folder)
                .withColumn("_version", F.lit(version.number))
            )

        return (
            reduce(DataFrame.union, map(read_version, versions))
            if versions
            else _create_empty_df(self.spark, schema)
        )
