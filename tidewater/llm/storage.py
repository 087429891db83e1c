"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor and the driver see: ``spark.checkpoint.dir``, else the warehouse."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")


class Scratch:
    """Tables that an operator writes once and reads several times.

    A written table cuts the lineage: if an executor is lost, a later read
    starts from the files, not from the beginning.  ``drop`` removes a table
    that this object wrote and that no later result reads.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = f"{shared_folder(spark).rstrip('/')}/tidewater-{purpose}-{uuid.uuid4().hex}"
        self.written = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` computed once and read back from shared storage."""
        self.written += 1
        path = f"{self.folder}/{self.written}"
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        kept._scratch_path = path
        return kept

    def drop(self, kept: DataFrame) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(kept._scratch_path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
