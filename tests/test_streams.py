"""Streaming ingestion: equal to the batch result, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from tidewater.plans.logs import jobs as log_jobs
from tidewater.sources.tables import read_table
from tidewater.streaming import logs as log_stream


def _classify_py(payload: bytes | None):
    if payload is None:
        return "not_utf8", None
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        value = json.loads(text)
    except ValueError:
        return "not_json", None
    if not isinstance(value, dict):
        return "not_object", None
    if list(value) != ["data"]:
        return "bad_members", None
    if value["data"] is not None and not isinstance(value["data"], str):
        return "data_not_string", None
    return None, value["data"]


def _split_files(table_file: str, folder: str, parts: int, order: str) -> list[str]:
    table = pq.read_table(table_file).sort_by(order)
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def test_log_stream_restart(spark, medium_dir):
    root = tempfile.mkdtemp(prefix="log-stream-")
    staged = os.path.join(root, "staged")
    source = os.path.join(root, "source")
    os.makedirs(staged)
    os.makedirs(source)
    files = _split_files(f"{medium_dir}/web_logs.parquet", staged, 4, "line_no")
    sinks = log_stream.LogSinks(
        archive_path=os.path.join(root, "archive"), filtered_path=os.path.join(root, "filtered"),
        archive_checkpoint=os.path.join(root, "cp-archive"), filtered_checkpoint=os.path.join(root, "cp-filtered"),
    )
    for f in files[:2]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    log_stream.run_branches(spark, source, sinks, max_files_per_trigger=1)
    for f in files[2:]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    log_stream.run_branches(spark, source, sinks)
    log_stream.run_branches(spark, source, sinks)
    lines = log_jobs.lines_table(spark, medium_dir)
    want = log_jobs.filtered_events(log_jobs.parse_events(lines))
    got = log_stream.filtered_rows(spark, sinks)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    archived = log_stream.archived_lines(spark, sinks)
    raw = lines.select("line")
    assert archived.exceptAll(raw).count() == 0 and raw.exceptAll(archived).count() == 0
