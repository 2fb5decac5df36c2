"""Utilities for the cluster's shared file system: output folders, success markers and scratch space."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import partial, wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"

# Matches everything Spark writes to an output folder, whether or not the write completed.
_SPARK_OUTPUT_GLOB = (
    "{part-*,.part-*,*=*,_SUCCESS,._SUCCESS*,_temporary,.spark-staging-*}"
)

_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")

Arguments = ParamSpec("Arguments")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, pattern: str):
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or []


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a success marker. Part files alone may come from an interrupted job."""
    file_system, marker = _resolve_hadoop_path(spark, f"{path}/{SUCCESS_MARKER}")
    return file_system.exists(marker)


def list_complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the direct subfolders of ``path`` that have a success marker."""
    markers = _glob(spark, f"{path}/*/{SUCCESS_MARKER}")
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def to_url_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as it appears in file URLs: absolute and URL-encoded, without scheme or host."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getRawPath()


def create_overwrite_writer(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Create a writer that overwrites the output at ``path`` and adds a success marker.

    Raises FileExistsError if ``path`` contains anything but Spark output, so a typo can't delete unrelated files.
    """
    spark = df.sparkSession
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        if len(file_system.listStatus(hadoop_path)) > len(
            _glob(spark, f"{path}/{_SPARK_OUTPUT_GLOB}")
        ):
            raise FileExistsError(f"{path} holds files that are not an earlier output")
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )
    return writer.partitionBy(*partition_by) if partition_by else writer


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    create_overwrite_writer(df, path, partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


@contextmanager
def _temporary_table(spark: SparkSession, path: str) -> Iterator[tuple[str, str]]:
    """Yield a unique table name and the fully qualified ``path``, then drop the table on exit.

    Spark supports bucketing only through its catalog. Dropping the table leaves its files in place.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    name = f"shelfcensus_{uuid.uuid4().hex}"
    try:
        yield name, file_system.makeQualified(hadoop_path).toString()
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_bucketed(
    df: DataFrame, path: str, num_buckets: int, keys: Sequence[str]
) -> None:
    """Overwrite ``path`` with a Parquet table bucketed by ``keys``, with one sorted file per bucket."""
    with _temporary_table(df.sparkSession, path) as (name, location):
        writer = create_overwrite_writer(df.repartition(num_buckets, *keys), path)
        writer.bucketBy(num_buckets, *keys).sortBy(*keys).saveAsTable(
            name, "parquet", path=location
        )


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    num_buckets: int,
    keys: Sequence[str],
) -> DataFrame:
    """Read a table written by :func:`write_bucketed`, so that joins on ``keys`` don't shuffle it."""
    with _temporary_table(spark, path) as (name, location):
        bucket_spec = f"CLUSTERED BY ({', '.join(keys)}) INTO {num_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION :path",
            {"path": location},
        )
        return spark.table(name).select(schema.names)


def materialize(
    spark: SparkSession,
    path: str,
    compute: Callable[[], DataFrame],
    rebuild: bool = False,
) -> DataFrame:
    """Read the Parquet table at ``path``, computing it first if it is missing, incomplete or ``rebuild`` is set."""
    if rebuild or not is_complete(spark, path):
        return write_table(compute(), path)
    return spark.read.parquet(path)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder below ``spark.checkpoint.dir`` that lasts until the application ends.

    Without that setting, only an application on a single machine may use a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcensus-"))
        root = sc.getCheckpointDir()
    path = f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _scoped_folders.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Sequence[str]]:
    """Track the scratch folders created in the block, and delete them on block exit instead of application exit."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield created_folders
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            _release_scratch_folder(spark, folder)


def _release_scratch_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def _get_file_scans(df: DataFrame) -> list:
    """Return the HadoopFsRelation of each file scan in the plan of ``df``, including subqueries."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    plan = df._jdf.queryExecution().analyzed()
    leaves = [
        leaf
        for subplan in [plan, *to_list(plan.subqueriesAll())]
        for leaf in to_list(subplan.collectLeaves())
    ]
    relations = [
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    ]
    return [
        relation
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    ]


def estimate_max_scanned_rows(df: DataFrame) -> float:
    """Return an upper bound on the row count of the files that ``df`` scans.

    Runs no Spark job but reads every Parquet footer, so it is intended for a small number of files.
    """
    jvm_class = partial(getattr, df.sparkSession._jvm)
    hadoop_conf = df.sparkSession._jsc.hadoopConfiguration()
    options = (
        jvm_class("org.apache.parquet.HadoopReadOptions").builder(hadoop_conf).build()
    )

    def read_footer_row_count(path) -> int:
        file = jvm_class("org.apache.parquet.hadoop.util.HadoopInputFile").fromPath(
            path, hadoop_conf
        )
        with closing(
            jvm_class("org.apache.parquet.hadoop.ParquetFileReader")(file, options)
        ) as reader:
            return reader.getRecordCount()

    def estimate_max_rows(scan) -> float:
        paths = [
            jvm_class("org.apache.hadoop.fs.Path")(jvm_class("java.net.URI")(file))
            for file in scan.inputFiles()
        ]
        if scan.fileFormat().toString() == "Parquet":
            return sum(map(read_footer_row_count, paths))
        codec_factory = jvm_class(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(hadoop_conf)
        is_uncompressed_csv = scan.fileFormat().toString() == "CSV" and not any(
            map(codec_factory.getCodec, paths)
        )
        return scan.sizeInBytes() // 2 + len(paths) if is_uncompressed_csv else math.inf

    return sum(map(estimate_max_rows, _get_file_scans(df)))


def find_unreferenced_folders(
    df: DataFrame, scratch_folders: Sequence[str]
) -> list[str]:
    """Return the ``scratch_folders`` that ``df`` doesn't read from."""
    scanned_paths = scratch_folders and " ".join(
        scan.location().rootPaths().mkString(" ") for scan in _get_file_scans(df)
    )
    return [
        folder
        for folder in scratch_folders
        if folder.rpartition("/")[2] not in scanned_paths
    ]


def releases_scratch(
    build: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate ``build`` so the scratch folders it creates are deleted on return, unless its result reads them."""

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        created_folders: list[str] = []
        token = _scoped_folders.set(created_folders)
        try:
            result_df = build(*args, **kwargs)
            for folder in find_unreferenced_folders(result_df, created_folders):
                _release_scratch_folder(result_df.sparkSession, folder)
                created_folders.remove(folder)
            return result_df
        finally:
            _scoped_folders.reset(token)
            _scoped_folders.get([]).extend(created_folders)

    return wrapper


def checkpoint_to_scratch(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a scratch Parquet table and read it back.

    Unlike caching, this survives executor loss, truncates the lineage and gives the
    optimizer accurate size statistics.
    """
    folder = create_scratch_folder(df.sparkSession, "table")
    df.write.parquet(folder, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(folder)
