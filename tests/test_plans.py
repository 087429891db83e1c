"""Physical plans: pruned scans, pushed filters, shuffle counts and no Python where none is needed."""

from __future__ import annotations

import re

from tidewater.operators.workspace import Workspace
from tidewater.plans.clickstream import jobs as clickstream
from tidewater.plans.logs import jobs as logs
from tidewater.plans.series import jobs as series
from tidewater.plans.trips import jobs as trips


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (.*)", plan)


def count_nodes(plan: str, node: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node}\b", plan, re.M))


def test_labels_read_two_nested_fields(spark, small_dir):
    plan = formatted(clickstream.return_buyer_counts_job(spark, small_dir))
    assert read_schemas(plan) == ["struct<fullVisitorId:string,totals:struct<transactions:bigint,newVisits:bigint>>"]


def test_hits_pruned_to_action_type(spark, small_dir):
    plan = formatted(clickstream.funnel_progress_job(spark, small_dir))
    (schema,) = read_schemas(plan)
    assert "hits:array<struct<eCommerceAction:struct<action_type:string>>>" in schema
    assert "pagePath" not in schema and "totals" not in schema


def test_feature_filters_reach_the_scan(spark, small_dir):
    sessions = clickstream.sessions_table(spark, small_dir)
    plan = formatted(clickstream.session_features(sessions, "20160801", "20170430"))
    pushed = " ".join(re.findall(r"PushedFilters: (.*)", plan))
    assert "EqualTo(totals.newVisits,1)" in pushed
    assert "GreaterThanOrEqual(date,20160801)" in pushed and "LessThanOrEqual(date,20170430)" in pushed


def test_per_place_series_shuffle_once(spark, small_dir):
    s = series.series_table(spark, small_dir)
    for df in [series.daily_new_cases(s), series.series_corrections_audit(s), series.series_gap_audit(s)]:
        plan = formatted(df)
        assert count_nodes(plan, "Exchange") == 1, plan


def test_log_parsing_stays_on_the_jvm(spark, small_dir):
    plan = formatted(logs.log_status_summary(logs.lines_table(spark, small_dir)))
    assert read_schemas(plan) == ["struct<line:string>"]
    assert count_nodes(plan, "ArrowEvalPython") == 0 and count_nodes(plan, "BatchEvalPython") == 0


def test_trip_filters_pushed(spark, small_dir):
    plan = formatted(trips.trips_clean_sample(trips.trips_table(spark, small_dir)))
    pushed = " ".join(re.findall(r"PushedFilters: (.*)", plan))
    for f in ["GreaterThan(trip_distance,1.0)", "GreaterThanOrEqual(fare_amount,2.0)", "GreaterThan(pickup_longitude,-75.0)"]:
        assert f in pushed


def test_label_join_uses_the_session_partitions(spark, small_dir):
    sessions = clickstream.sessions_table(spark, small_dir)
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "37"}
    previous = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        plan = formatted(clickstream.session_features(sessions, "20160801", "20170430", clickstream.visitor_labels(sessions)))
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    assert count_nodes(plan, "SortMergeJoin") == 1
    assert ", 37)" in plan and ", 16)" not in plan
