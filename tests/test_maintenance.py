"""Table maintenance jobs: SQL checks, read-backs, reruns and update semantics."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tidewater.functions.text import fold_name_py
from tidewater.operators.tables import expired_partition_dates
from tidewater.operators.workspace import Workspace
from tidewater.plans import statement_sql
from tidewater.plans.maintenance import jobs
from tidewater.sources.tables import read_table

JOBS = {
    "policy_partitioned": jobs.policy_partitioned_job,
    "partition_expiry": jobs.partition_expiry_job,
    "mobility_daily_country": jobs.mobility_daily_country_job,
    "mobility_backfill": jobs.mobility_backfill_job,
    "missing_data_audit": jobs.missing_data_audit_job,
    "population_extract": jobs.population_extract_job,
    "population_backfill": jobs.population_backfill_job,
    "tracker_corrections": jobs.tracker_corrections_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(JOBS[name](spark, data_dir), statement_sql("maintenance", name), data_dir)


def test_reruns_give_the_same_tables(spark, small_dir):
    for name in ["mobility_backfill", "partition_expiry", "policy_partitioned"]:
        first = sorted(map(tuple, JOBS[name](spark, small_dir).collect()), key=repr)
        second = sorted(map(tuple, JOBS[name](spark, small_dir).collect()), key=repr)
        assert first == second


def test_partitioned_table_expires_later(spark, small_dir):
    ws = Workspace.for_inputs(spark, small_dir)
    kept = jobs.policy_partitioned_job(spark, small_dir)
    table = ws.table("policy_partitioned")
    stored = spark.table(table).select(*kept.columns)
    assert stored.exceptAll(kept).count() == 0 and kept.exceptAll(stored).count() == 0
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    assert props["partition_expiration_days"] == "1080"
    later = jobs.DEFAULT_AS_OF + dt.timedelta(days=30)
    remaining = jobs.partition_expiry(ws, as_of=later)
    cutoff = later - dt.timedelta(days=1080)
    assert remaining.filter(F.col("date") <= F.lit(cutoff)).count() == 0
    assert expired_partition_dates(spark, table, "date", cutoff) == []
    # a partition exactly N days old is expired
    assert remaining.agg(F.min("date")).first()[0] == cutoff + dt.timedelta(days=1)
    # the dropped partitions' folders are gone from storage
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'").first()["data_type"]
    folders = [p for p in os.listdir(location.replace("file:", "")) if p.startswith("date=")]
    assert all(dt.date.fromisoformat(p[5:]) > cutoff for p in folders)


def test_backfill_update_semantics(spark):
    # made-up tracker and mobility rows for the test
    tracker = spark.createDataFrame(
        [
            ("A", dt.date(2020, 3, 1), (1.0, 1.0, 1.0, 1.0, 1.0, 1.0)),  # matched: all fields replaced
            ("A", dt.date(2020, 3, 2), None),  # unmatched NULL struct stays NULL
            ("B", dt.date(2020, 3, 1), None),  # matched NULL struct becomes a struct
        ],
        "country_name string, date date, mobility struct<avg_retail:double,avg_grocery:double,avg_parks:double,"
        "avg_transit:double,avg_workplace:double,avg_residential:double>",
    )
    cols = [f"{m}{jobs.MEASURE_SUFFIX}" for m in jobs.MOBILITY_FIELDS]
    mobility = spark.createDataFrame(
        [("A", dt.date(2020, 3, 1), 10.0, None, 2.0, 3.0, 4.0, 5.0), ("A", dt.date(2020, 3, 1), 20.0, None, 2.0, 3.0, 4.0, 5.0),
         ("B", dt.date(2020, 3, 1), 1.0, 2.0, 3.0, 4.0, 5.0, 6.0)],
        ["country_region", "date", *cols],
    )
    got = {(r[0], r[1]): r[2] for r in jobs.mobility_backfill(tracker, mobility).collect()}
    assert got[("A", dt.date(2020, 3, 1))].asDict() == {
        "avg_retail": 15.0, "avg_grocery": None, "avg_parks": 2.0, "avg_transit": 3.0,
        "avg_workplace": 4.0, "avg_residential": 5.0,
    }
    assert got[("A", dt.date(2020, 3, 2))] is None
    assert got[("B", dt.date(2020, 3, 1))]["avg_residential"] == 6.0


def test_name_mismatch_against_python(spark, medium_dir):
    mobility = spark.read.parquet(f"{medium_dir}/mobility_reports.parquet")
    tracker = spark.read.parquet(f"{medium_dir}/covid_tracker.parquet")
    got = {r[0]: (r[1], r[2]) for r in jobs.mobility_name_mismatch(mobility, tracker).collect()}
    counts = {}
    for r in mobility.select("country_region").collect():
        counts[r[0]] = counts.get(r[0], 0) + 1
    names = {r[0] for r in tracker.select("country_name").distinct().collect()}
    by_key = {}
    for n in names:
        by_key.setdefault(fold_name_py(n), set()).add(n)
    want = {}
    for name, n in counts.items():
        if name not in names:
            cands = by_key.get(fold_name_py(name), set())
            want[name] = (n, next(iter(cands)) if len(cands) == 1 else None)
    assert got == want


def test_fold_name():
    assert fold_name_py("Côte d’Ivoire") == fold_name_py("cote d'ivoire")


def test_copy_listed_tables(spark, small_dir, scratch):
    manifest = os.path.join(scratch, "manifest.csv")
    dest = os.path.join(scratch, "copies")
    with open(manifest, "w") as f:
        f.write("source,destination\n")
        for t in ["covid_tracker", "policy_tracker", "case_distribution"]:
            f.write(f"{small_dir}/{t}.parquet,{dest}/{t}\n")
    for _ in range(2):
        got = {r[0].split("/")[-1]: r[2] for r in jobs.copy_listed_tables(spark, manifest).collect()}
    for t in ["covid_tracker", "policy_tracker", "case_distribution"]:
        src = spark.read.parquet(f"{small_dir}/{t}.parquet")
        assert got[f"{t}.parquet"] == src.count()
        copy = spark.read.parquet(f"{dest}/{t}")
        assert copy.schema == src.schema
        assert copy.exceptAll(src).count() == 0 and src.exceptAll(copy).count() == 0


def test_corrections_rewrite_only_their_dates(spark, scratch):
    schema = "country_name string, alpha_3_code string, date date, confirmed_cases long, deaths long, mobility struct<avg_retail: double>"
    days = [dt.date(2020, 5, d) for d in range(1, 7)]
    tracker = spark.createDataFrame([(c, c, day, 10, None, None) for day in days for c in ("AAA", "BBB", None)][:-1], schema)
    table = "default.tracker_by_date"
    jobs.store_by_date(tracker, table)
    # The second day is corrected, the third to what it already says, the last day has no such country.
    source = spark.createDataFrame(
        [("AAA", days[1], 7, 2), ("BBB", days[2], 10, None), ("CCC", days[5], 1, 1)], "code string, date date, confirmed_cases long, deaths long"
    )
    before = set(spark.table(table).inputFiles())
    assert jobs.apply_corrections(spark, table, source) == [days[1]]
    after = set(spark.table(table).inputFiles())
    assert before - after and all("date=2020-05-02" in path for path in before ^ after)
    want = jobs.corrected(tracker, source)
    stored = spark.table(table).select(*tracker.columns)
    assert stored.exceptAll(want).count() == 0 == want.exceptAll(stored).count()
    assert jobs.apply_corrections(spark, table, source) == []
    jobs.store_by_date(tracker, table)
    assert set(spark.table(table).inputFiles()) == after


def test_corrected_source_values_arrive(spark, small_dir, scratch):
    folder = f"{scratch}/corrected-source"
    for name in ("covid_tracker", "mobility_reports", "case_distribution"):
        read_table(spark, small_dir, name).write.parquet(f"{folder}/{name}.parquet")
    backfills = [jobs.mobility_backfill_job, jobs.population_backfill_job, jobs.tracker_corrections_job]
    for job in backfills:
        job(spark, folder).count()
    changed = read_table(spark, small_dir, "covid_tracker").withColumn("stringency_index", F.lit(-1.0))
    changed.write.mode("overwrite").parquet(f"{folder}/covid_tracker.parquet")
    spark.catalog.refreshByPath(folder)
    for job in backfills:
        assert job(spark, folder).filter("stringency_index = -1").count() == changed.count()
