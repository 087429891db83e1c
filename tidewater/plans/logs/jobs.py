"""Web event logs: loading JSON lines into tables, archiving raw lines, and traffic summaries.

Input is ``web_logs``: the lines of JSON event files as read from storage,
with the file name and line number.  A good line is exactly one JSON object;
anything else (empty, truncated, an array) is quarantined with its file and
line number.  Each column of the ``logs`` table takes the member of the same
name only when its JSON kind is right, so one malformed member never voids
the rest of the event.

Summaries count distinct events: good lines whose nine parsed values are all
equal are one event, however often the files repeat it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import utc_hour
from tidewater.functions.rows import distinct_rows
from tidewater.operators.tables import replace_table
from tidewater.operators.workspace import Workspace
from tidewater.sources.json_lines import (
    is_json_object,
    member_integer,
    member_number,
    member_text,
    member_utc_instant,
    parse_variant,
)
from tidewater.sources.tables import read_table

EVENT_COLUMNS = [
    "ip", "user_id", "lat", "lng", "timestamp", "http_request", "http_response", "num_bytes", "user_agent",
]
# Smallest response size kept by the filtered branch.
MIN_BYTES = 120


def lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_logs")


def _with_parsed(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_v", parse_variant("line")).withColumn(
        "_good", is_json_object(F.col("line"), F.col("_v"))
    )


def _event_columns(v: F.Column) -> list[F.Column]:
    return [
        member_text(v, "ip").alias("ip"),
        member_text(v, "user_id").alias("user_id"),
        member_number(v, "lat").alias("lat"),
        member_number(v, "lng").alias("lng"),
        member_utc_instant(v, "timestamp").alias("timestamp"),
        member_text(v, "http_request").alias("http_request"),
        member_integer(v, "http_response").alias("http_response"),
        member_integer(v, "num_bytes").alias("num_bytes"),
        member_text(v, "user_agent").alias("user_agent"),
    ]


def parse_events(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed event row per good line, repeated events kept, after the columns ``keep`` of its line."""
    parsed = _with_parsed(lines)
    return parsed.filter(F.col("_good")).select(*keep, *_event_columns(F.col("_v")))


def bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not exactly one JSON object, with where they came from."""
    return _with_parsed(lines).filter(~F.col("_good")).select(*lines.columns)


def quarantine_summary(lines: DataFrame) -> DataFrame:
    """Bad lines per source file and kind of defect: empty, not JSON, or JSON that is not an object."""
    parsed = _with_parsed(lines).filter(~F.col("_good"))
    defect = (
        F.when(F.trim("line") == "", F.lit("empty"))
        .when(F.col("_v").isNull() | ~F.rtrim("line").endswith("}") & F.col("_v").isNotNull()
              & F.schema_of_variant("_v").startswith("OBJECT<"), F.lit("not_json"))
        .otherwise(F.lit("not_object"))
    )
    return parsed.groupBy("source_file", defect.alias("defect")).agg(F.count(F.lit(1)).alias("lines"))


def filtered_events(events: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Events of at least ``min_bytes`` response bytes, without the user agent."""
    return events.filter(F.col("num_bytes") >= min_bytes).drop("user_agent")


def distinct_events(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Good lines with equal parsed values counted once (NULL equal to NULL), carrying ``keep``.

    Events are compared by a fingerprint of all nine values, so the shuffle
    carries the fingerprint and the kept columns, not multi-kilobyte user agents.
    """
    return distinct_rows(parse_events(lines), keep)


def log_status_summary(lines: DataFrame) -> DataFrame:
    """Distinct events and their bytes per HTTP status, NULL status as its own group."""
    return distinct_events(lines, ["http_response", "num_bytes"]).groupBy("http_response").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("num_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
    )


def top_users_by_requests(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most distinct events; ties broken by the smaller user id."""
    per_user = (
        distinct_events(lines, ["user_id", "num_bytes"])
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.coalesce(F.sum("num_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
        )
    )
    return per_user.orderBy(F.col("requests").desc(), F.col("user_id").asc()).limit(k)


def log_hourly_traffic(lines: DataFrame) -> DataFrame:
    """Distinct events, distinct users and bytes per UTC hour of the event's own timestamp."""
    return (
        distinct_events(lines, ["timestamp", "user_id", "num_bytes"])
        .filter(F.col("timestamp").isNotNull())
        .groupBy(utc_hour("timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("user_id").alias("users"),
            F.coalesce(F.sum("num_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
        )
    )


def log_visits(lines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's distinct events grouped into visits that end after ``gap_minutes`` without an event.

    Events in one slot of that length always share a visit, so they are
    summed first; a user with very many events then has at most one row per
    slot of time, however busy they are.
    """
    gap = gap_minutes * 60_000_000
    slots = (
        distinct_events(lines, ["user_id", "timestamp", "num_bytes"])
        .filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("user_id", F.floor(F.unix_micros("timestamp") / gap).alias("_slot"))
        .agg(
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            F.count(F.lit(1)).alias("requests"),
            F.sum("num_bytes").alias("bytes"),
        )
    )
    in_time = Window.partitionBy("user_id").orderBy("_slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time))
    return (
        slots.withColumn("_new", F.coalesce(pause > gap, F.lit(True)).cast("int"))
        .withColumn("_visit", F.sum("_new").over(in_time))
        .groupBy("user_id", "_visit")
        .agg(
            F.min("first").alias("visit_start"),
            F.max("last").alias("visit_end"),
            F.sum("requests").alias("requests"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("total_bytes"),
        )
        .drop("_visit")
    )


def archive_lines(lines: DataFrame, folder: str) -> None:
    """Write every raw line unchanged, as gzip-compressed text, to ``folder``.

    Lines are separated by a line feed only, so reading the folder back with
    the same separator returns the same multiset of lines.
    """
    (
        lines.select("line")
        .write.mode("overwrite")
        .option("compression", "gzip")
        .option("lineSep", "\n")
        .text(folder)
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(folder).withColumnRenamed("value", "line")


# ---------------------------------------------------------------- jobs of (spark, data_dir)


def log_batch_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load good lines into ``logs`` and quarantine the rest in ``logs_quarantine``."""
    ws = Workspace.for_inputs(spark, data_dir)
    lines = lines_table(spark, data_dir)
    replace_table(bad_lines(lines), ws.table("logs_quarantine"))
    return replace_table(parse_events(lines), ws.table("logs"))


def log_branch_archive_job(spark: SparkSession, data_dir: str, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Archive every raw line, then load the filtered, narrower events into ``logs_filtered``."""
    ws = Workspace.for_inputs(spark, data_dir)
    lines = lines_table(spark, data_dir)
    archive_lines(lines, ws.path("archive", "web_logs"))
    return replace_table(filtered_events(parse_events(lines), min_bytes), ws.table("logs_filtered"))


def log_status_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_status_summary(lines_table(spark, data_dir))


def top_users_by_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_users_by_requests(lines_table(spark, data_dir))


def log_hourly_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_hourly_traffic(lines_table(spark, data_dir))


def log_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_visits(lines_table(spark, data_dir))


def log_stream_filtered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filtered branch as a stream over the stored lines; a rerun resumes from the checkpoints."""
    from tidewater.sources.tables import table_glob
    from tidewater.streaming import logs as log_stream

    ws = Workspace.for_inputs(spark, data_dir)
    sinks = log_stream.LogSinks.in_workspace(ws)
    log_stream.run_branches(spark, table_glob(data_dir, "web_logs"), sinks)
    return log_stream.filtered_rows(spark, sinks)


def log_quarantine_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_summary(lines_table(spark, data_dir))
