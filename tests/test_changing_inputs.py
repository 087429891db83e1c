"""Inputs that grow, arrive late, tie or hold NULLs. All rows are made up unless read from the test tables."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from tidewater.functions.rows import distinct_rows
from tidewater.operators import ml
from tidewater.plans.clickstream import jobs as clickstream
from tidewater.plans.maintenance import jobs as maintenance
from tidewater.sources.tables import read_table


def test_values_that_change_places_with_null_are_different_rows(spark):
    schema = "a string, b string, t struct<x: long, y: long>, h array<struct<p: string, q: string>>"
    rows = [
        ("v", None, (1, 2), None), (None, "v", (1, 2), None),
        ("v", "v", (1, None), None), ("v", "v", (None, 1), None),
        ("v", "v", None, [("z", None)]), ("v", "v", None, [(None, "z")]), ("v", "v", None, [("z", None)]),
    ]
    assert distinct_rows(spark.createDataFrame(rows, schema), ["a"]).count() == 6


def test_new_sessions_and_tracker_rows_appear(spark, small_dir, scratch):
    folder = os.path.join(scratch, "growing")
    sessions, tracker = read_table(spark, small_dir, "web_sessions"), read_table(spark, small_dir, "covid_tracker")
    half = F.xxhash64("fullVisitorId") % 2 == 0
    sessions.filter(half).write.parquet(f"{folder}/web_sessions.parquet")
    tracker.filter("date < '2021-01-01'").write.parquet(f"{folder}/covid_tracker.parquet")
    read_table(spark, small_dir, "mobility_reports").write.parquet(f"{folder}/mobility_reports.parquet")
    clickstream.visitor_labels_job(spark, folder)
    before = clickstream.session_features_job(spark, folder).count()
    maintenance.mobility_backfill_job(spark, folder).count()
    sessions.filter(~half).write.mode("append").parquet(f"{folder}/web_sessions.parquet")
    tracker.filter("date >= '2021-01-01'").write.mode("append").parquet(f"{folder}/covid_tracker.parquet")
    spark.catalog.refreshByPath(folder)
    after = clickstream.session_features_job(spark, folder).count()
    assert before < after == clickstream.session_features_job(spark, small_dir).count()
    assert maintenance.mobility_backfill_job(spark, folder).count() == tracker.count()


def test_models_take_null_numbers_and_labels(spark):
    rows = [(float(i), None if i % 5 == 0 else 2.0 * i, None if i % 7 == 0 else i % 2) for i in range(60)]
    df = spark.createDataFrame(rows, "x double, y double, label long")
    scored = ml.predict_class(ml.fit_logistic(df, "label", numeric=["x", "y"], reg_param=0.1), df, "guess")
    assert scored.count() == 60 and scored.filter("guess is null").count() == 0
    assert scored.filter("y is null").count() == 12
    assert ml.predict_value(ml.fit_linear(df, "label", numeric=["x", "y"]), df, "value").filter("value is null").count() == 0


def test_tied_first_visits_keep_their_own_label(spark, small_dir):
    sessions = read_table(spark, small_dir, "web_sessions").filter("totals.newVisits = 1").limit(60)
    bought = F.col("n") % 2 == 0
    totals = F.col("totals").withField("timeOnSite", F.lit(500)).withField("transactions", F.lit(None).cast("long"))
    first = sessions.withColumn("n", F.monotonically_increasing_id()).withColumn("fullVisitorId", F.lpad("n", 12, "0")).withColumn(
        "totals", totals.withField("bounces", F.when(bought, F.lit(1)))
    )
    again = first.filter(bought).withColumn(
        "totals", F.col("totals").withField("newVisits", F.lit(None).cast("long")).withField("transactions", F.lit(1).cast("long"))
    )
    both = first.union(again).drop("n").repartition(23)
    rows = clickstream.first_visit_top(both).collect()
    assert len(rows) == 10 and all(row["bounces"] == row["will_buy_on_return_visit"] for row in rows)
