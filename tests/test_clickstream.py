"""Clickstream jobs against their SQL statements, on the small and the odd table sets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tidewater.operators.workspace import Workspace
from tidewater.plans import statement_sql
from tidewater.plans.clickstream import jobs

JOBS = {
    "return_buyer_counts": jobs.return_buyer_counts_job,
    "visitor_labels": jobs.visitor_labels_job,
    "session_features": jobs.session_features_job,
    "funnel_progress": jobs.funnel_progress_job,
    "channel_conversion": jobs.channel_conversion_job,
    "daily_sessions": jobs.daily_sessions_job,
    "session_quality_audit": jobs.session_quality_audit_job,
    "channel_attribution": jobs.channel_attribution_job,
    "visitor_retention": jobs.visitor_retention_job,
    "page_transitions": jobs.page_transitions_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(JOBS[name](spark, data_dir), statement_sql("clickstream", name), data_dir)


def _sessions(spark, rows):
    schema = (
        "fullVisitorId string, visitId long, date string, "
        "totals struct<transactions:long, newVisits:long, bounces:long, timeOnSite:long, pageviews:long>, "
        "hits array<struct<eCommerceAction:struct<action_type:string>>>"
    )
    return spark.createDataFrame(rows, schema)


def test_labels_edge_cases(spark):
    # made-up visitors for the test
    rows = [
        ("a", 1, "20170101", (1, 1, None, 10, 3), [({"action_type": "6"},)]),  # bought on the first visit only
        ("b", 2, "20170101", (None, None, None, 5, 1), []),  # NULL transactions never count
        ("c", 3, "20170101", (2, None, None, 5, 1), None),  # bought on a return visit
        ("c", 4, "20170102", (0, 1, 1, None, None), [({"action_type": "10"},), ({"action_type": "x"},)]),
    ]
    labels = {r[0]: r[1] for r in jobs.visitor_labels(_sessions(spark, rows)).collect()}
    assert labels == {"a": 0, "b": 0, "c": 1}


def test_progress_compares_numerically(spark):
    # made-up sessions for the test
    rows = [
        ("c", 4, "20170102", (0, 1, 1, None, None), [({"action_type": "6"},), ({"action_type": "10"},), ({"action_type": "x"},)]),
        ("d", 5, "20170102", (0, 1, 1, None, None), [({"action_type": None},)]),
    ]
    got = {r[0]: r[1] for r in jobs.funnel_progress(_sessions(spark, rows)).collect()}
    assert got == {10: 1, None: 1}


def test_session_ids_do_not_collide(spark):
    # made-up visitor and visit ids for the test
    rows = [
        ("1", 23, "20170102", (None, 1, None, 1, 1), [({"action_type": "1"},)]),
        ("12", 3, "20170102", (None, 1, None, 1, 1), [({"action_type": "1"},)]),
    ]
    feats = jobs.session_features(_sessions(spark, rows).withColumn("trafficSource", F.struct(F.lit("s").alias("source"), F.lit("m").alias("medium")))
                                  .withColumn("channelGrouping", F.lit("ch"))
                                  .withColumn("device", F.struct(F.lit("desktop").alias("deviceCategory")))
                                  .withColumn("geoNetwork", F.struct(F.lit(None).cast("string").alias("country"))),
                                  "20170101", "20170131")
    ids = sorted(r[0] for r in feats.select("unique_session_id").collect())
    assert ids == ["1-23", "12-3"]
    assert feats.select("country").first()[0] == ""


def test_first_visit_top(spark, small_dir):
    got = jobs.first_visit_top_job(spark, small_dir).collect()
    assert len(got) == 10
    times = [r["time_on_site"] for r in got]
    assert times == sorted(times, reverse=True)


def test_visitor_count_approx_within_error(spark, medium_dir):
    sessions = jobs.sessions_table(spark, medium_dir)
    exact = {r[0]: r[1] for r in sessions.groupBy(F.substring("date", 1, 6)).agg(F.count_distinct("fullVisitorId")).collect()}
    approx = {r[0]: r[1] for r in jobs.visitor_count_approx(sessions).collect()}
    assert set(exact) == set(approx)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_visitors_of_ranges_from_daily_sketches(spark, medium_dir):
    found = {(r["range_a"], r["range_b"]): r for r in jobs.visitors_between_job(spark, medium_dir).collect()}
    assert list(found) == [("train", "evaluate"), ("train", "test"), ("evaluate", "test")]
    own = {
        name: {r[0] for r in jobs.sessions_table(spark, medium_dir).filter(F.col("date").between(*days)).select("fullVisitorId").distinct().collect()}
        for name, days in jobs.MODEL_RANGES.items()
    }
    for (a, b), row in found.items():
        assert row["visitors_a"] == pytest.approx(len(own[a]), rel=0.05)
        assert row["visitors_b"] == pytest.approx(len(own[b]), rel=0.05)
        assert abs(row["visitors_common"] - len(own[a] & own[b])) <= 0.05 * len(own[a] | own[b])
    stored = Workspace.for_inputs(spark, medium_dir).read("daily_visitors")
    assert stored.count() == stored.select("date").distinct().count()
    other = jobs.visitors_between(stored, {"none": ("19990101", "19991231"), "day": ("20170101", "20170101")}).collect()
    assert [tuple(r)[2::2] for r in other] == [(0, 0)] and other[0]["visitors_b"] > 0
