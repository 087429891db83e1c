"""Log jobs: SQL checks, quarantine, archive round trip and per-member typing."""

from __future__ import annotations

import os

import pytest
from tidewater.operators.workspace import Workspace
from tidewater.plans.logs import jobs
from tidewater.streaming.logs import load_event_files, refused_lines

JOBS = {
    "log_batch_load": jobs.log_batch_load_job,
    "log_branch_archive": jobs.log_branch_archive_job,
    "log_status_summary": jobs.log_status_summary_job,
    "top_users_by_requests": jobs.top_users_by_requests_job,
    "log_hourly_traffic": jobs.log_hourly_traffic_job,
    "log_quarantine_summary": jobs.log_quarantine_summary_job,
    "log_visits": jobs.log_visits_job,
}


def test_quarantine_and_archive(spark, small_dir):
    ws = Workspace.for_inputs(spark, small_dir)
    lines = jobs.lines_table(spark, small_dir)
    good = jobs.log_batch_load_job(spark, small_dir).count()
    bad = ws.read("logs_quarantine")
    assert good + bad.count() == lines.count()
    assert set(bad.columns) == {"source_file", "line_no", "line"}
    jobs.log_branch_archive_job(spark, small_dir)
    archived = jobs.read_archive(spark, ws.path("archive", "web_logs"))
    raw = lines.select("line")
    assert archived.exceptAll(raw).count() == 0 and raw.exceptAll(archived).count() == 0


def test_member_kinds(spark):
    # made-up log lines for the test, one per parsing case
    rows = [
        ("f", 1, '{"ip": "1.2.3.4", "http_response": "200", "num_bytes": 500, "lat": 1, "timestamp": "2019-06-19T10:00:00Z"}'),
        ("f", 2, '{"ip": 5, "http_response": 200.0, "num_bytes": 121, "lat": "1.5", "timestamp": "2019-06-19 10:00:00"}'),
        ("f", 3, '{"ip": "x"'),
        ("f", 4, "[{\"ip\": \"x\"}]"),
        ("f", 5, ""),
        ("f", 6, '{"IP": "x", "num_bytes": 119}'),
        ("f", 7, '{"ip": "a"} {"ip": "b"}'),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    got = {r["num_bytes"]: r for r in jobs.parse_events(lines).collect()}
    assert set(got) == {500, 121, 119}
    assert got[500]["ip"] == "1.2.3.4" and got[500]["http_response"] is None and got[500]["lat"] == 1.0
    assert got[500]["timestamp"] is not None
    assert got[121]["ip"] is None and got[121]["http_response"] is None and got[121]["lat"] is None
    assert got[121]["timestamp"] is None
    assert got[119]["ip"] is None
    assert sorted(r["line_no"] for r in jobs.bad_lines(lines).collect()) == [3, 4, 5, 7]
    assert sorted(r["num_bytes"] for r in jobs.filtered_events(jobs.parse_events(lines)).collect()) == [121, 500]


def test_a_visit_ends_after_more_than_thirty_minutes(spark):
    # made-up requests of one user
    times = ["10:00:00", "10:29:59.5", "10:59:59.5", "11:30:00", "11:30:00", "12:00:00.000001"]
    lines = [
        ("f", i, f'{{"user_id": "u", "num_bytes": {i}, "timestamp": "2019-06-19T{time}Z"}}') for i, time in enumerate(times)
    ]
    visits = jobs.log_visits(spark.createDataFrame(lines, "source_file string, line_no long, line string"))
    assert sorted((r["visit_start"].strftime("%H:%M"), r["requests"], r["total_bytes"]) for r in visits.collect()) == [
        ("10:00", 3, 3), ("11:30", 2, 7), ("12:00", 1, 5),
    ]


def test_event_files_load_once(spark, scratch):
    ws, folder = Workspace.for_inputs(spark, os.path.join(scratch, "event-files")), os.path.join(scratch, "landing")
    os.makedirs(folder)
    good = '{"ip": "1.2.3.4", "user_agent": "naïve"}'  # made up
    # the second file is years older than the first
    for name, content, age in [("new.json", f"{good}\n\n{good}\n", 0), ("old.json", f"{good}\n[1]", 10**8)]:
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as file:
            file.write(content)
        os.utime(path, (os.path.getmtime(path) - age,) * 2)
        events = load_event_files(ws, folder)
    assert sorted(tuple(r) for r in load_event_files(ws, folder).select("source_file", "user_agent").collect()) == [
        ("new.json", "naïve"), ("new.json", "naïve"), ("old.json", "naïve"),
    ]
    assert events.count() == 3
    assert sorted(map(tuple, refused_lines(ws).collect())) == [("new.json", ""), ("old.json", "[1]")]
