"""Cell imports: SQL checks, declared families, rejects, re-imports and backup restores."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tidewater.operators.key_ranges import key_files
from tidewater.operators.tables import drop_expired_snapshots, snapshot_table, table_properties
from tidewater.operators.workspace import Workspace
from tidewater.plans.cells import jobs

JOBS = {
    "session_history_import": jobs.session_history_import_job,
    "recommendations_import_backup": jobs.recommendations_import_backup_job,
    "user_cells": jobs.user_cells_job,
    "session_cells_per_user": jobs.session_cells_per_user_job,
    "product_recommendations": jobs.product_recommendations_job,
    "cell_import_rejects": jobs.cell_import_rejects_job,
}


def test_reimport_changes_nothing(spark, medium_dir):
    ws = Workspace.for_inputs(spark, medium_dir)
    first = jobs.session_history_import_job(spark, medium_dir)
    n = first.count()
    again = jobs.session_history_import_job(spark, medium_dir)
    assert again.count() == n
    assert again.groupBy(*jobs.CELL_KEY).count().filter(F.col("count") > 1).count() == 0
    props = table_properties(spark, ws.table("session_history"))
    assert props["column_families"] == "Engagements,Sales"
    rejected = ws.read("session_history_rejected_cells")
    assert rejected.filter(F.col("family").isin("Engagements", "Sales")).count() == 0


def test_backup_restore(spark, medium_dir):
    ws = Workspace.for_inputs(spark, medium_dir)
    restored = jobs.recommendations_import_backup_job(spark, medium_dir)
    stored = ws.read("recommendations")
    assert restored.exceptAll(stored).count() == 0 and stored.exceptAll(restored).count() == 0
    backups = [t.name for t in spark.catalog.listTables(ws.database) if t.name.startswith("recommendations_backup_")]
    props = table_properties(spark, ws.table(backups[0]))
    assert props["snapshot.retention_days"] == "7"
    with pytest.raises(ValueError):
        from tidewater.operators.tables import restore_table

        restore_table(spark, ws.table(backups[0]), ws.table("recommendations"))


def test_partial_import_then_full(spark, small_dir, scratch):
    from tidewater.operators.workspace import Workspace as W

    ws = W(spark, "default", scratch)
    records = jobs.records_table(spark, small_dir, jobs.SESSION_PREFIX)
    half = records.filter(F.xxhash64("row_key") % 2 == 0)
    table = "default.partial_cells"
    jobs.import_cells(spark, half, table, jobs.SESSION_FAMILIES, "default.pc_rej_cells", "default.pc_rej_records")
    full = jobs.import_cells(spark, records, table, jobs.SESSION_FAMILIES, "default.pc_rej_cells", "default.pc_rej_records")
    direct = jobs.session_history_import_job(spark, small_dir)
    assert full.select(*jobs.CELL_KEY).exceptAll(direct.select(*jobs.CELL_KEY)).count() == 0
    assert direct.select(*jobs.CELL_KEY).exceptAll(full.select(*jobs.CELL_KEY)).count() == 0
    assert ws.database == "default"


def test_import_from_sequence_files(spark, small_dir, scratch):
    ws, folder = Workspace.for_inputs(spark, os.path.join(scratch, "cell-files")), os.path.join(scratch, "exports")
    # made-up records; the last export matches no import
    cells = '[{"family": "Sales", "qualifier": "q", "ts": 1, "value": "v"}, {"family": "Other", "qualifier": "q", "ts": 1, "value": "v"}]'
    picks = '[{"family": "Recommendations", "qualifier": "1", "ts": 0, "value": "p"}]'
    exports = {"session-export-0": ["a", cells, "a", cells, "b", "[{"], "recommendation-export-0": ["a", picks], "other-0": ["c", cells]}
    for name, items in exports.items():
        pairs = [(bytearray(k.encode()), bytearray(v.encode())) for k, v in zip(items[::2], items[1::2])]
        spark.sparkContext.parallelize(pairs, 2).saveAsSequenceFile(f"{folder}/{name}")
    want = [("PersonalizedProducts", "a", "Recommendations", "1", 0, "p"), ("SessionHistory", "a", "Sales", "q", 1, "v")]
    for _ in range(2):
        assert sorted(map(tuple, jobs.import_cell_files(ws, folder).collect())) == want
    assert ws.read("SessionHistory_rejected_records").count() == 1
    assert ws.read("SessionHistory_rejected_cells").count() == 2


def test_missing_qualifiers_are_not_imported_twice(spark, scratch):
    payload = bytearray(b'[{"family": "Sales", "ts": 1, "value": "v"}]')  # made up
    records = spark.createDataFrame([("f", bytearray(b"k"), payload)], "source_file string, row_key binary, payload binary")
    for _ in range(2):
        cells = jobs.import_cells(spark, records, "default.no_qualifier", ["Sales"], "default.nq_cells", "default.nq_records")
    assert cells.count() == 1


def test_only_expired_backups_are_dropped(spark, scratch):
    ws = Workspace.for_inputs(spark, os.path.join(scratch, "backups"))
    spark.range(3).write.saveAsTable(ws.table("kept"))
    now = dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc)
    for days in (8, 7, 6):
        snapshot_table(spark, ws.table("kept"), ws.table(f"backup_{days}"), 7, now=now - dt.timedelta(days=days))
    dropped = drop_expired_snapshots(spark, ws.database, now).collect()
    assert sorted((r["backup_name"], r["rows"]) for r in dropped) == [("backup_7", 3), ("backup_8", 3)]
    assert drop_expired_snapshots(spark, ws.database, now).count() == 0
    assert ws.read("kept").count() == 3 and ws.read("backup_6").count() == 3


def test_recommendations_do_not_depend_on_slices(spark, small_dir):
    whole = jobs.product_recommendations_job(spark, small_dir)
    sliced = jobs.recommend_products(Workspace.for_inputs(spark, small_dir).read("products_held"), slice_rows=3)
    assert whole.count() > 0 and sorted(sliced.collect()) == sorted(whole.collect())


@pytest.mark.parametrize("block_rows, part_links", [(40, 500), (10_000, 1_000_000)])
def test_recommendations_shuffle_no_row_for_every_user_and_product(spark, small_dir, block_rows, part_links):
    whole = jobs.product_recommendations_job(spark, small_dir)
    held = Workspace.for_inputs(spark, small_dir).read("products_held")
    cut = jobs.recommend_products(held, block_rows=block_rows, part_links=part_links)
    assert whole.count() > 0 and sorted(cut.collect()) == sorted(whole.collect())
    # Users and products only meet inside tasks: no later step joins or adds up their scores.
    plan = cut._jdf.queryExecution().optimizedPlan().toString()
    assert "sum(" not in plan and "score" not in plan.split("FlatMapCoGroupsInPandas", 1)[1].split("\n", 1)[1]


def test_a_lookup_opens_only_files_that_can_hold_the_user(spark, scratch):
    def records(users, value):
        """One made-up record per user."""
        rows = [("f", bytearray(f"u{u:05}#1".encode()), bytearray(f'[{{"family": "Sales", "qualifier": "q", "ts": {value}, "value": "v"}}]'.encode())) for u in users]
        return spark.createDataFrame(rows, "source_file string, row_key binary, payload binary")

    def load(df):
        jobs.import_cells(spark, df, "default.many_users", ["Sales"], "default.mu_cells", "default.mu_records")

    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        for value in range(3):
            load(records(range(800), value))
        load(records(range(900, 1000), 0))
        stored = key_files(spark, "default.many_users", "row_key")
        load(records(range(800), 1))
    finally:
        spark.conf.unset(coalesce)
    assert {f.path for f in stored} == set(spark.table("default.many_users").inputFiles()), "a repeated import adds no files"
    assert len(stored) == 32
    one = jobs.user_cells(spark, "default.many_users", "u00123#", "u00123$")
    assert sorted(row["ts"] for row in one.collect()) == [0, 1, 2]
    assert 3 <= len(one.inputFiles()) <= 4
    assert len(jobs.user_cells(spark, "default.many_users", "u00950#", "u00950$").inputFiles()) == 1

    def count(start, end):
        return jobs.user_cells(spark, "default.many_users", start, end).count()

    assert count("", "v") == 2500 == count("", "u00555") + count("u00555", "v")
    assert count("u00555", "u00555") == count("v", "u") == count("x", "y") == 0
