"""Computing an intermediate result once and cutting its lineage.

The result is written once, to the folder the cluster names in
``spark.checkpoint.dir``, which is shared storage, so a lost executor costs
a re-read, not a recomputation from the start.  Without that setting it is
written as a table of the job's workspace instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.workspace import Workspace


def checkpoint_dir(spark) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame, ws: Workspace, name: str) -> DataFrame:
    """``df`` computed once: a folder under the checkpoint folder if one is set, else a workspace table."""
    spark = df.sparkSession
    directory = checkpoint_dir(spark)
    if directory:
        folder = f"{directory.rstrip('/')}/{name}-{uuid.uuid4().hex}"
        df.write.parquet(folder)
        return spark.read.schema(df.schema).parquet(folder)
    df.write.mode("overwrite").format("parquet").saveAsTable(ws.table(name))
    return ws.read(name)


@contextmanager
def written_once(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` computed once and read back from shared storage; the files go when the block ends."""
    spark = df.sparkSession
    shared = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{shared.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    try:
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class WrittenTables:
    """Results of the steps of a loop, each computed once and read back from shared storage.

    Used as a context: when it ends, every table that it still holds is removed.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        shared = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
        self.folder = f"{shared.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
        self.paths: dict[int, str] = {}
        self.written = 0

    def __enter__(self) -> "WrittenTables":
        return self

    def __exit__(self, *_) -> None:
        if self.written:
            self._delete(self.folder)

    def _delete(self, folder: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def keep(self, df: DataFrame) -> DataFrame:
        """``df``, written and read back."""
        self.written += 1
        path = f"{self.folder}/{self.written}"
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(kept)] = path
        return kept

    def drop(self, kept: DataFrame) -> None:
        """Remove a table that nothing reads any more."""
        self._delete(self.paths.pop(id(kept)))
