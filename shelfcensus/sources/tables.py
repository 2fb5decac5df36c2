"""Readers for the Parquet input tables. A data directory stores each as a NAME.parquet file or folder."""

from pyspark.sql import DataFrame, SparkSession

from shelfcensus.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the schema of table ``name``."""
    return spark.read.schema(TABLES[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``, in the order of ``names``."""
    return [read_table(spark, data_dir, name) for name in names]
