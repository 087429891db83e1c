"""Taxi jobs: SQL checks, distance laws, sampling, quantile error bounds and fare models."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tidewater.functions.geo import haversine_m
from tidewater.operators import ml
from tidewater.operators.workspace import Workspace
from tidewater.plans import statement_sql
from tidewater.plans.trips import jobs

JOBS = {
    "trips_capped": jobs.trips_capped_job,
    "trip_features": jobs.trip_features_job,
    "fare_by_hour": jobs.fare_by_hour_job,
    "trip_quality_audit": jobs.trip_quality_audit_job,
    "trip_flows": jobs.trip_flows_job,
    "trips_clean_sample": jobs.trips_clean_sample_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_matches_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(JOBS[name](spark, data_dir), statement_sql("trips", name), data_dir)


def test_distance_laws(spark):
    pts = spark.createDataFrame(
        [(0.0, 0.0, 1.0, 0.0), (1.0, 0.0, 0.0, 0.0), (10.0, 20.0, 10.0, 20.0), (0.0, 0.0, 180.0, 0.0), (None, 1.0, 2.0, 3.0)],
        "a double, b double, c double, d double",
    )
    got = [r[0] for r in pts.select(haversine_m("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(111195.08, abs=0.01)
    assert got[0] == got[1]
    assert got[2] == 0.0
    assert got[3] == pytest.approx(20015114.44, abs=0.01)
    assert got[4] is None


def test_clean_sample_bounds(spark, medium_dir):
    trips = jobs.trips_table(spark, medium_dir)
    clean = jobs.training_columns(jobs.clean_trips(trips))
    full = jobs.trips_clean_sample(trips, rate=1.0)
    assert full.exceptAll(clean).count() == 0 and clean.exceptAll(full).count() == 0
    # longitude exactly on the bound fails; a fare of exactly 2 passes
    edge = spark.createDataFrame(
        [(2.0, 2, -75.0, 40.5, -74.0, 40.5, 2.0), (2.0, 2, -74.5, 40.5, -74.0, 40.5, 2.0)],
        "trip_distance double, passenger_count long, pickup_longitude double, pickup_latitude double, "
        "dropoff_longitude double, dropoff_latitude double, fare_amount double",
    )
    assert [r["pickup_longitude"] for r in jobs.clean_trips(edge).collect()] == [-74.5]
    n_clean = clean.count()
    rate = 0.3
    sample = jobs.trips_clean_sample(trips, rate=rate)
    n = sample.count()
    assert abs(n - rate * n_clean) <= 4 * math.sqrt(n_clean * rate * (1 - rate))
    assert sample.exceptAll(clean).count() == 0


def test_quantiles_within_rank_error(spark, medium_dir):
    trips = jobs.trips_table(spark, medium_dir)
    got = {r["year"]: r for r in jobs.fare_quantiles_approx(trips).collect()}
    rows = trips.filter(F.col("fare_amount").isNotNull() & F.col("pickup_datetime").isNotNull()).select(
        F.year("pickup_datetime").alias("y"), "fare_amount").collect()
    by_year = {}
    for r in rows:
        by_year.setdefault(r["y"], []).append(r["fare_amount"])
    assert set(got) == set(by_year)
    for y, fares in by_year.items():
        fares.sort()
        n = len(fares)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[y][col]
            lo = next(i for i, f in enumerate(fares) if f == v)
            hi = max(i for i, f in enumerate(fares) if f == v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_fare_models_fit_planted_signal(spark, medium_dir):
    trips = jobs.trips_table(spark, medium_dir)
    train = jobs.trips_clean_sample(trips, rate=1.0).cache()
    model = jobs.fit_transform_model(train)
    err = ml.rmse(model, train, jobs.LABEL)
    spread = train.agg(F.stddev_pop(jobs.LABEL)).first()[0]
    assert 0 <= err < spread
    report = jobs.report_trips(trips)
    scored = ml.predict_value(model, report, "p")
    assert scored.count() == report.count()
    assert scored.filter(F.col("p").isNull()).count() == 0
    model2 = jobs.fit_distance_model(train)
    err2 = ml.rmse(model2, jobs.with_distance(train), jobs.LABEL)
    assert err2 == pytest.approx(err, rel=1e-6)


def test_one_feature_fit_matches_least_squares(spark):
    df = spark.createDataFrame([(float(x), 3.0 + 2.0 * x + (0.5 if x % 2 else -0.5)) for x in range(20)], "x double, y double")
    model = ml.fit_linear(df, "y", numeric=["x"])
    lr = model.stages[-1]
    xs = [float(x) for x in range(20)]
    ys = [3.0 + 2.0 * x + (0.5 if x % 2 else -0.5) for x in range(20)]
    mx, my = sum(xs) / 20, sum(ys) / 20
    slope = sum((a - mx) * (b - my) for a, b in zip(xs, ys)) / sum((a - mx) ** 2 for a in xs)
    assert lr.coefficients[0] == pytest.approx(slope, rel=1e-9)
    assert lr.intercept == pytest.approx(my - slope * mx, rel=1e-9)


def test_tip_model_takes_new_columns_nulls_and_unseen_values(spark, medium_dir, scratch):
    folder = os.path.join(scratch, "trips-with-hint")
    trips = jobs.trips_table(spark, medium_dir)
    # made-up column that almost tells the tip, missing on some rows
    hint = F.when(F.col("passenger_count") != 2, F.col("tip_amount") * 2)
    trips.withColumn("hint", hint).write.mode("overwrite").parquet(f"{folder}/taxi_trips.parquet")
    plain, hinted = jobs.tip_train_job(spark, medium_dir).first(), jobs.tip_train_job(spark, folder).first()
    assert hinted["feature_columns"] == plain["feature_columns"] + 1 == len(trips.columns) - 1
    assert hinted["training_rows"] == trips.filter("tip_amount is not null").count()
    assert hinted["rmse"] < plain["rmse"] <= plain["baseline_rmse"]
    model = ml.load_model(Workspace.for_inputs(spark, medium_dir).model_path(jobs.TIP_MODEL))
    odd = trips.limit(5).withColumn("payment_type", F.lit("barter")).withColumn("trip_distance", F.lit(None).cast("double"))
    odd = odd.withColumn("pickup_datetime", F.lit(None).cast("timestamp_ntz")).withColumn("vendor_id", F.lit(None).cast("string"))
    assert ml.predict_value(model, odd, "tip").filter("tip is not null").count() == 5


def test_stable_sample(spark, medium_dir):
    trips = jobs.trips_table(spark, medium_dir)
    found = jobs.trips_stable_sample(trips)
    again = jobs.trips_stable_sample(trips.repartition(7).sortWithinPartitions("fare_amount"))
    assert found.exceptAll(again).count() == 0 == again.exceptAll(found).count()
    small = jobs.trips_stable_sample(trips, 0.002, jobs.SMALL_RATE).drop("in_small")
    inner = found.filter("in_small").drop("in_small")
    assert small.exceptAll(inner).count() == 0 == inner.exceptAll(small).count()
    # Copies stay together: a distinct row appears as often as in the table.
    copies = found.drop("in_small").groupBy(*trips.columns).count()
    assert copies.exceptAll(trips.groupBy(*trips.columns).count()).count() == 0
    n = trips.distinct().count()
    for rate, rows in ((jobs.LARGE_RATE, found), (jobs.SMALL_RATE, found.filter("in_small"))):
        assert abs(rows.distinct().count() - n * rate) <= 4 * math.sqrt(n * rate * (1 - rate))
    assert jobs.trips_stable_sample(trips, 0.0, 1.0).count() == trips.count()
