"""Generic operators: updates, row fingerprints, file readers and lineage cutting."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidewater.functions.rows import distinct_rows, row_fingerprint
from tidewater.operators.lineage import materialize
from tidewater.operators.updates import AmbiguousUpdate, update_from
from tidewater.operators.workspace import Workspace
from tidewater.sources.files import read_objects, read_sequence_cells


def test_update_from_semantics(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", None)], "k long, name string, v long")
    source = spark.createDataFrame([(1, None), (3, 33)], "key long, nv long")
    out = update_from(target, source, {"k": "key"}, {"v": F.col("nv")})
    assert sorted(map(tuple, out.collect())) == [(1, "a", None), (2, "b", 20), (3, "c", 33)]
    dup = spark.createDataFrame([(1, 1), (1, 2)], "key long, nv long")
    with pytest.raises(AmbiguousUpdate):
        update_from(target, dup, {"k": "key"}, {"v": F.col("nv")})


def test_fingerprint_dedupe_matches_distinct(spark, odd_dir):
    sessions = spark.read.parquet(f"{odd_dir}/web_sessions.parquet")
    assert distinct_rows(sessions, ["fullVisitorId"]).count() == sessions.distinct().count()
    fp = sessions.select(row_fingerprint(sessions).alias("fp"))
    assert fp.distinct().count() == sessions.distinct().count()


def test_sequence_file_round_trip(spark, small_dir, scratch):
    records = spark.read.parquet(f"{small_dir}/cell_records.parquet").select("row_key", "payload")
    path = os.path.join(scratch, "seqfiles")
    records.rdd.map(lambda r: (bytearray(r[0]), bytearray(r[1]))).saveAsSequenceFile(path)
    back = read_sequence_cells(spark, path + "/part-*")
    assert back.exceptAll(records).count() == 0 and records.exceptAll(back).count() == 0


def test_read_objects(spark, scratch):
    folder = os.path.join(scratch, "objects")
    os.makedirs(os.path.join(folder, "nested"))
    blobs = {"a.bin": b"\x00\x01\x02", "nested/b.bin": b"hello" * 100}
    for name, data in blobs.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    got = {r["path"].split("objects/")[-1]: (r["length"], bytes(r["content"])) for r in read_objects(spark, folder).collect()}
    assert got == {k: (len(v), v) for k, v in blobs.items()}


def test_materialize_cuts_lineage(spark, small_dir):
    ws = Workspace.for_inputs(spark, small_dir)
    df = spark.range(100).withColumn("x", F.col("id") * 2)
    m = materialize(df, ws, "materialized_probe")
    assert m.count() == 100
    assert "Range" not in m._jdf.queryExecution().optimizedPlan().toString()


def test_duplicates_with_a_hot_group(spark, scratch):
    from tidewater.plans.text import jobs as text

    # made-up articles, most of them copies of one; small skew limits make their join tasks split
    bodies = spark.range(40_000).select(
        F.col("id").alias("article_id"), F.when(F.col("id") % 50 > 0, F.lit("copy")).otherwise(F.col("id").cast("string")).alias("body")
    )
    limits = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {name: spark.conf.get(name, None) for name in limits}
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        found = text.article_duplicates(bodies, ws=Workspace.for_inputs(spark, os.path.join(scratch, "hot-copies")))
        rows = found.collect()
        assert len(rows) == 39_199 and {r["duplicate_of"] for r in rows} == {1}
        assert "SortMergeJoin(skew=true)" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
