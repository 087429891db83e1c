"""Loading folders of binary objects and key/value files into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_objects(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Every file under ``folder`` (recursively) as path, modification time, length and bytes.

    Spark lists the folder once and reads each file in whichever task it
    lands in, so a folder of many objects loads in parallel; no object passes
    through the driver.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content"
    )


def read_sequence_cells(spark: SparkSession, pattern: str) -> DataFrame:
    """Hadoop SequenceFiles of (row key, payload) byte records as a DataFrame.

    SequenceFiles have no DataFrame reader, so this is the one RDD step: it
    turns the key/value pairs into rows and hands back a DataFrame at once.
    """
    rdd = spark.sparkContext.sequenceFile(
        pattern, "org.apache.hadoop.io.BytesWritable", "org.apache.hadoop.io.BytesWritable"
    )
    return spark.createDataFrame(rdd.map(lambda kv: (bytes(kv[0]), bytes(kv[1]))), "row_key binary, payload binary")
