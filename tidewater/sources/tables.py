"""Reading the raw Parquet tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of raw table ``name`` inside the input folder ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir``.

    The result is a lazy Parquet scan: Catalyst prunes the columns and pushes
    the filters of whatever the caller builds on top of it into the reader.
    """
    return spark.read.parquet(table_path(data_dir, name))


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching exactly the path of raw table ``name``, whether one file or a folder of parts.

    Streaming file sources take a folder or a glob, not a single file; the
    one-character class makes the path a glob without widening it.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"
