"""Tables kept in key order, so that a range of keys is read without the rest.

Every append writes sorted files that each hold one range of keys.  A small
index table beside the data lists the first and last key of every file; a
lookup opens only the files whose range it touches, however many appends came
before.  The index describes files, which never change, and is completed from
the table's own list of files whenever it is read.  So an append that failed
half-way, or files added by other means, cannot make a lookup miss rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX_SCHEMA = "file string, first string, last string, missing boolean"


@dataclass(frozen=True)
class KeyFile:
    """A data file with its smallest and largest key; ``missing`` if it also holds rows without a key."""

    path: str
    first: str | None
    last: str | None
    missing: bool

    def touches(self, other: KeyFile) -> bool:
        if self.missing and other.missing:
            return True
        return None not in (self.first, other.first) and self.first <= other.last and other.first <= self.last


def in_key_order(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` cut into ranges of ``keys``, each sorted.  Later keys split a first key that holds very many rows."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def describe_files(spark: SparkSession, paths: list[str], key: str, schema) -> list[KeyFile]:
    """The key range of every file; only the key column is read."""
    if not paths:
        return []
    by_name = {path.rsplit("/", 1)[-1]: path for path in paths}
    found = (
        spark.read.schema(schema).parquet(*paths)
        .groupBy(F.col("_metadata.file_name").alias("file"))
        .agg(F.min(key).alias("first"), F.max(key).alias("last"), F.bool_or(F.col(key).isNull()).alias("missing"))
        .collect()
    )
    ranges = {row["file"]: (row["first"], row["last"], row["missing"]) for row in found}
    return [KeyFile(path, *ranges.get(name, (None, None, False))) for name, path in by_name.items()]


def key_files(spark: SparkSession, table: str, key: str) -> list[KeyFile]:
    """The files of ``table`` with their key ranges; ranges of new files are added to the index."""
    index = f"{table}_key_ranges"
    spark.catalog.refreshTable(table)
    stored = spark.table(table)
    paths = {path.rsplit("/", 1)[-1]: path for path in stored.inputFiles()}
    known = {row["file"]: row for row in spark.table(index).collect()} if spark.catalog.tableExists(index) else {}
    added = describe_files(spark, [path for name, path in paths.items() if name not in known], key, stored.schema)
    if added:
        rows = [(f.path.rsplit("/", 1)[-1], f.first, f.last, f.missing) for f in added]
        spark.createDataFrame(rows, INDEX_SCHEMA).coalesce(1).write.mode("append").format("parquet").saveAsTable(index)
    return added + [
        KeyFile(path, known[name]["first"], known[name]["last"], known[name]["missing"])
        for name, path in paths.items() if name in known
    ]


def read_files(spark: SparkSession, table: str, files: list[KeyFile]) -> DataFrame:
    """The rows of ``table`` in the given files."""
    schema = spark.table(table).schema
    return spark.read.schema(schema).parquet(*(f.path for f in files)) if files else spark.createDataFrame([], schema)


def read_between(spark: SparkSession, table: str, key: str, start: str, end: str) -> DataFrame:
    """The rows of ``table`` whose key is at or after ``start`` and before ``end``, in code point order."""
    files = [f for f in key_files(spark, table, key) if f.first is not None and f.first < end and f.last >= start and start < end]
    return read_files(spark, table, files).filter((F.col(key) >= start) & (F.col(key) < end))
