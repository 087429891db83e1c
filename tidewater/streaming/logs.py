"""The filtered log branch run continuously over event lines arriving as Parquet files.

Two queries share the line source: one appends every raw line as text to the
archive folder, the other parses, filters and appends events to
``logs_filtered``.  File sinks commit each micro-batch exactly once, so a
restart resumes from the checkpoints without losing or repeating lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.workspace import Workspace
from tidewater.plans.logs.jobs import MIN_BYTES, bad_lines, filtered_events, parse_events
from tidewater.streaming import ANY_AGE

#: Names of the folders that hold what :func:`load_event_files` has loaded and refused.
EVENTS, REFUSED = "event_file_logs", "event_file_refused"
LINE_SCHEMA = "source_file string, line_no long, line string"
FILTERED_SCHEMA = (
    "ip string, user_id string, lat double, lng double, timestamp timestamp, http_request string, "
    "http_response bigint, num_bytes bigint"
)


@dataclass
class LogSinks:
    archive_path: str
    filtered_path: str
    archive_checkpoint: str
    filtered_checkpoint: str

    @classmethod
    def in_workspace(cls, ws: Workspace) -> "LogSinks":
        return cls(
            archive_path=ws.path("streams", "web_logs_archive"),
            filtered_path=ws.path("streams", "logs_filtered"),
            archive_checkpoint=ws.checkpoint_path("web_logs_archive"),
            filtered_checkpoint=ws.checkpoint_path("logs_filtered"),
        )


def read_event_files(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of the text files arriving in ``folder``, one row per line; a file name is read once."""
    return (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("fileNameOnly", "true")
        .option("maxFileAge", ANY_AGE)
        .load(folder)
        .select(F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("line"))
    )


def load_event_files(ws: Workspace, folder: str) -> DataFrame:
    """Append the events of files that are new in ``folder`` to the stored events, which are returned.

    The checkpoints record which files were loaded.  Lines that hold no event
    are kept aside with their file name (:func:`refused_lines`).
    """
    lines = read_event_files(ws.spark, folder)
    loads = {EVENTS: parse_events(lines, ("source_file",)), REFUSED: bad_lines(lines)}
    running = [
        rows.writeStream.format("parquet")
        .option("path", ws.path("streams", name))
        .option("checkpointLocation", ws.checkpoint_path(name))
        .trigger(availableNow=True)
        .start()
        for name, rows in loads.items()
    ]
    for query in running:
        query.awaitTermination()
    return ws.spark.read.schema(loads[EVENTS].schema).parquet(ws.path("streams", EVENTS))


def refused_lines(ws: Workspace) -> DataFrame:
    return ws.spark.read.schema("source_file string, line string").parquet(ws.path("streams", REFUSED))


def read_lines(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def start_branches(
    spark: SparkSession,
    source: str,
    sinks: LogSinks,
    min_bytes: int = MIN_BYTES,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    lines = read_lines(spark, source, max_files_per_trigger)
    archive = (
        lines.select("line")
        .writeStream.format("text")
        .option("lineSep", "\n")
        .option("path", sinks.archive_path)
        .option("checkpointLocation", sinks.archive_checkpoint)
    )
    filtered = (
        filtered_events(parse_events(lines), min_bytes)
        .writeStream.format("parquet")
        .option("path", sinks.filtered_path)
        .option("checkpointLocation", sinks.filtered_checkpoint)
    )
    queries = []
    for writer in (archive, filtered):
        writer = writer.outputMode("append")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        queries.append(writer.start())
    return queries


def run_branches(spark: SparkSession, source: str, sinks: LogSinks, **kwargs) -> None:
    for q in start_branches(spark, source, sinks, available_now=True, **kwargs):
        q.awaitTermination()


def filtered_rows(spark: SparkSession, sinks: LogSinks) -> DataFrame:
    return spark.read.schema(FILTERED_SCHEMA).parquet(sinks.filtered_path)


def archived_lines(spark: SparkSession, sinks: LogSinks) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(sinks.archive_path).withColumnRenamed("value", "line")
