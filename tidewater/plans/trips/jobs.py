"""Taxi trip jobs: training tables, distance and time features, fare regressors, summaries and audits.

Input is the raw trip table (``taxi_trips``): no trip id, coordinates in
degrees, fares in dollars.  Two regressors predict fare plus tolls
(``fare_amount_873``):

* the *transform* model derives distance, weekday and hour inside the saved
  pipeline, so scoring callers pass raw columns only;
* the *distance-fed* model takes a distance the caller computed and derives
  only weekday and hour.

Both train on the clean random sample written by ``trips_clean_sample``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.geo import haversine_m, haversine_sql
from tidewater.functions.rows import distinct_rows, row_fingerprint, stable_draw
from tidewater.operators import ml
from tidewater.operators.density import dense_groups
from tidewater.operators.lineage import WrittenTables
from tidewater.operators.tables import count_rows, replace_table
from tidewater.operators.workspace import Workspace
from tidewater.sources.tables import read_table

LABEL = "fare_amount_873"
# The default sampling rate would keep this many of all raw trips, were they all clean.
SAMPLE_ROWS = 999_999
SAMPLE_SEED = 873
CAPPED_ROWS = 1_000_000
# Rates of the two samples that reports compare over time.
SMALL_RATE, LARGE_RATE = 0.01, 0.05

# The region that trips are taken from: west, south, east, north.
REGION = (-75.0, 40.0, -73.0, 42.0)

TRANSFORM_MODEL = "fare_model"
DISTANCE_MODEL = "fare_model_2"
TIP = "tip_amount"
TIP_MODEL = "tip_model"

RAW_FEATURES = ["pickuplon", "pickuplat", "dropofflon", "dropofflat", "passengers"]
TIME_CATEGORIES = ["dayOfWeek", "hourOfDay"]

# Features derived inside the transform model from the raw training columns.
TRANSFORM_SQL = (
    "SELECT *, "
    + haversine_sql("pickuplon", "pickuplat", "dropofflon", "dropofflat")
    + " AS euclidean, dayofweek(pickup_datetime) AS dayOfWeek, hour(pickup_datetime) AS hourOfDay FROM __THIS__"
)
# Features derived inside the distance-fed model (distance comes from the caller).
TIME_SQL = "SELECT *, dayofweek(pickup_datetime) AS dayOfWeek, hour(pickup_datetime) AS hourOfDay FROM __THIS__"


def trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def _fare_label() -> F.Column:
    return (F.col("fare_amount") + F.col("tolls_amount")).alias(LABEL)


def trips_capped(trips: DataFrame, cap: int = CAPPED_ROWS) -> DataFrame:
    """Up to ``cap`` trips longer than 4 miles, cheaper than 3 dollars, with more than 4 passengers."""
    return (
        trips.filter((F.col("trip_distance") > 4) & (F.col("fare_amount") < 3) & (F.col("passenger_count") > 4))
        .select(
            "pickup_datetime", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
            "dropoff_datetime", "passenger_count", _fare_label(),
        )
        .limit(cap)
    )


def _inside(lon: str, lat: str) -> F.Column:
    west, south, east, north = REGION
    return (F.col(lon) > west) & (F.col(lon) < east) & (F.col(lat) > south) & (F.col(lat) < north)


def clean_trips(trips: DataFrame) -> DataFrame:
    """Trips with plausible distance, fare and passengers and both ends strictly inside the region box."""
    return trips.filter(
        (F.col("trip_distance") > 1)
        & (F.col("fare_amount") >= 2)
        & (F.col("passenger_count") > 1)
        & _inside("pickup_longitude", "pickup_latitude")
        & _inside("dropoff_longitude", "dropoff_latitude")
    )


def training_columns(trips: DataFrame) -> DataFrame:
    """Raw trips mapped to the training column names."""
    return trips.select(
        "pickup_datetime",
        F.col("pickup_longitude").alias("pickuplon"),
        F.col("pickup_latitude").alias("pickuplat"),
        F.col("dropoff_longitude").alias("dropofflon"),
        F.col("dropoff_latitude").alias("dropofflat"),
        F.col("passenger_count").alias("passengers"),
        _fare_label(),
    )


def trips_clean_sample(trips: DataFrame, rate: float | None = None, seed: int = SAMPLE_SEED) -> DataFrame:
    """Each clean trip kept independently with probability ``rate`` (Bernoulli sampling in every task).

    By default the rate is ``SAMPLE_ROWS`` over the number of raw trips, so
    the training table stays at a size one model needs while the input grows.
    """
    if rate is None:
        rate = SAMPLE_ROWS / max(count_rows(trips), 1)
    clean = training_columns(clean_trips(trips))
    return clean if rate >= 1.0 else clean.sample(withReplacement=False, fraction=rate, seed=seed)


def trips_stable_sample(trips: DataFrame, small: float = SMALL_RATE, large: float = LARGE_RATE, seed: int = SAMPLE_SEED) -> DataFrame:
    """The raw trips in a sample of rate ``large``, with ``in_small`` set for those also in the sample of rate ``small``.

    Trips are drawn by their own values, so every run gives the same samples.
    """
    drawn = trips.withColumn("_draw", stable_draw(trips, seed)).filter(F.col("_draw") < large)
    return drawn.select(*trips.columns, (F.col("_draw") < small).alias("in_small"))


def trip_features(trips: DataFrame) -> DataFrame:
    """Every trip with great-circle distance, weekday (Sunday 1) and hour of pickup."""
    return trips.select(
        "pickup_datetime", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
        haversine_m("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude").alias("euclidean"),
        F.dayofweek("pickup_datetime").alias("dayOfWeek"),
        F.hour("pickup_datetime").alias("hourOfDay"),
    )


def with_distance(df: DataFrame) -> DataFrame:
    return df.withColumn("euclidean", haversine_m("pickuplon", "pickuplat", "dropofflon", "dropofflat"))


def report_trips(trips: DataFrame, year: int = 2015) -> DataFrame:
    """Trips picked up in ``year`` with all four coordinates, in the training column names."""
    rows = trips.filter(
        (F.col("pickup_datetime") >= F.lit(f"{year}-01-01").cast("timestamp_ntz"))
        & (F.col("pickup_datetime") < F.lit(f"{year + 1}-01-01").cast("timestamp_ntz"))
        & F.col("pickup_longitude").isNotNull()
        & F.col("pickup_latitude").isNotNull()
        & F.col("dropoff_longitude").isNotNull()
        & F.col("dropoff_latitude").isNotNull()
    )
    return training_columns(rows).drop(LABEL)


def fit_transform_model(train: DataFrame):
    return ml.fit_linear(train, LABEL, numeric=RAW_FEATURES + ["euclidean"], categorical=TIME_CATEGORIES,
                         derive_sql=TRANSFORM_SQL)


def fit_distance_model(train: DataFrame):
    return ml.fit_linear(with_distance(train), LABEL, numeric=RAW_FEATURES + ["euclidean"],
                         categorical=TIME_CATEGORIES, derive_sql=TIME_SQL)


def fare_by_hour(trips: DataFrame) -> DataFrame:
    """Trips, mean fare and mean distance by pickup weekday (Sunday 1) and hour."""
    return (
        trips.filter((F.col("fare_amount") > 0) & F.col("pickup_datetime").isNotNull())
        .groupBy(F.dayofweek("pickup_datetime").alias("dayOfWeek"), F.hour("pickup_datetime").alias("hourOfDay"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("fare_amount").alias("avg_fare"),
            F.avg("trip_distance").alias("avg_distance"),
        )
    )


def pickup_hotspots(trips: DataFrame, tables: WrittenTables, radius_m: float = 100.0, share: int = 1500, fewest: int = 3) -> DataFrame:
    """Places where pickups crowd together, over distinct trips inside the region.

    A pickup is busy if a ``share``-th of all pickups, but at least ``fewest``,
    lie within ``radius_m`` of it.  Busy pickups linked by steps of at most
    ``radius_m`` form one hotspot, named by its westernmost pickup.
    """
    pickups = distinct_rows(
        trips.filter(_inside("pickup_longitude", "pickup_latitude")),
        [F.col("pickup_longitude").alias("lon"), F.col("pickup_latitude").alias("lat")],
    )
    points = tables.keep(pickups.groupBy("lon", "lat").agg(F.count("*").alias("n")))
    total = points.agg(F.sum("n")).first()[0] or 0
    busy = dense_groups(points, REGION, radius_m, max(fewest, total / share), tables)
    mean = lambda c: F.sum(F.col(c) * F.col("n")) / F.sum("n")
    return (
        busy.groupBy("place")
        .agg(
            F.min(F.struct("lon", "lat")).alias("west"), F.sum("n").alias("pickups"),
            mean("lon").alias("mean_longitude"), mean("lat").alias("mean_latitude"),
        )
        .select(
            F.col("west.lon").alias("west_longitude"), F.col("west.lat").alias("west_latitude"),
            "pickups", "mean_longitude", "mean_latitude",
        )
    )


def trip_flows(trips: DataFrame, squares_per_degree: int = 64) -> DataFrame:
    """Trips, mean fare and mean duration between pickup and dropoff areas, over distinct trips inside the region.

    An area is a square named by its south-west corner.  The duration only
    averages trips that end after they begin.
    """
    inside = trips.filter(
        _inside("pickup_longitude", "pickup_latitude") & _inside("dropoff_longitude", "dropoff_latitude")
    )

    def corner(coordinate: str) -> F.Column:
        return F.floor(F.col(coordinate) * squares_per_degree) / F.lit(float(squares_per_degree))

    seconds = (F.col("dropoff_datetime") - F.col("pickup_datetime")).cast("interval second").cast("decimal(20,6)")
    areas = {
        "pickup_lon": "pickup_longitude", "pickup_lat": "pickup_latitude",
        "dropoff_lon": "dropoff_longitude", "dropoff_lat": "dropoff_latitude",
    }
    rows = distinct_rows(
        inside,
        [corner(c).alias(name) for name, c in areas.items()]
        + [F.col("fare_amount"), (seconds.cast("double") / 60).alias("minutes")],
    )
    return rows.groupBy(*areas).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg(F.when(F.col("minutes") > 0, F.col("minutes"))).alias("avg_minutes"),
    )


def trip_quality_audit(trips: DataFrame) -> DataFrame:
    """One row counting raw trips with each kind of defect; a trip may count under several."""
    def zero(lon: str, lat: str) -> F.Column:
        return (F.col(lon) == 0) & (F.col(lat) == 0)

    coords = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
    return trips.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(zero("pickup_longitude", "pickup_latitude") | zero("dropoff_longitude", "dropoff_latitude"))
        .alias("zero_point"),
        F.count_if(F.greatest(*[F.col(c).isNull() for c in coords])).alias("null_point"),
        F.count_if(F.col("fare_amount") <= 0).alias("bad_fare"),
        F.count_if((F.col("passenger_count") < 1) | (F.col("passenger_count") > 9)).alias("bad_passengers"),
        F.count_if(F.col("dropoff_datetime") < F.col("pickup_datetime")).alias("time_reversed"),
        (F.count(F.lit(1)) - F.count_distinct(row_fingerprint(trips))).alias("repeated"),
    )


def fare_quantiles_approx(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile fare per pickup year.

    Greenwald-Khanna sketches merge across tasks; the rank error is at most
    1 / ``accuracy`` of each year's rows, and every returned value is a fare
    that occurs in that year.
    """
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    per_year = (
        trips.filter(F.col("fare_amount").isNotNull() & F.col("pickup_datetime").isNotNull())
        .groupBy(F.year("pickup_datetime").alias("year"))
        .agg(q.alias("q"))
    )
    return per_year.select("year", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


# ---------------------------------------------------------------- stored tables and models


def store_training(ws: Workspace, data_dir: str) -> DataFrame:
    """Write the clean training sample anew, so that it follows the raw trips."""
    return replace_table(trips_clean_sample(trips_table(ws.spark, data_dir)), ws.table("trips_clean_sample"))


def _train_and_save(ws: Workspace, data_dir: str, name: str):
    with ml.cached(store_training(ws, data_dir)) as train:
        n = count_rows(train)
        if train.filter(F.col(LABEL).isNotNull()).isEmpty():
            return n, None
        model = fit_transform_model(train) if name == TRANSFORM_MODEL else fit_distance_model(train)
        ml.save_model(model, ws.model_path(name))
        scored = train if name == TRANSFORM_MODEL else with_distance(train)
        return n, ml.rmse(model, scored, LABEL)


def _model(ws: Workspace, data_dir: str, name: str):
    path = ws.model_path(name)
    if not ml.model_exists(ws.spark, path):
        _train_and_save(ws, data_dir, name)
    if not ml.model_exists(ws.spark, path):
        raise ValueError("the clean training sample has no labelled trip; raise the sampling rate")
    return ml.load_model(path)


def _metrics(spark: SparkSession, name: str, n: int, value: float | None) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("model_name", T.StringType()),
            T.StructField("training_rows", T.LongType()),
            T.StructField("rmse", T.DoubleType()),
        ]
    )
    return spark.createDataFrame([(name, n, value)], schema)


def _rmse_row(spark: SparkSession, value: float | None) -> DataFrame:
    return spark.createDataFrame([(value,)], "rmse double")


# ---------------------------------------------------------------- jobs of (spark, data_dir)


def trips_capped_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.for_inputs(spark, data_dir)
    return replace_table(trips_capped(trips_table(spark, data_dir)), ws.table("trips_capped"))


def trips_clean_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_training(Workspace.for_inputs(spark, data_dir), data_dir)


def trips_stable_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_stable_sample(trips_table(spark, data_dir))


def trip_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_features(trips_table(spark, data_dir))


def fare_train_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.for_inputs(spark, data_dir)
    n, value = _train_and_save(ws, data_dir, TRANSFORM_MODEL)
    return _metrics(spark, TRANSFORM_MODEL, n, value)


def fare_rmse_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.for_inputs(spark, data_dir)
    model = _model(ws, data_dir, TRANSFORM_MODEL)
    return _rmse_row(spark, ml.rmse(model, ws.read("trips_clean_sample"), LABEL))


def fare_predict_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.for_inputs(spark, data_dir)
    model = _model(ws, data_dir, TRANSFORM_MODEL)
    report = report_trips(trips_table(spark, data_dir))
    scored = ml.predict_value(model, report, "predicted_" + LABEL).select(*report.columns, "predicted_" + LABEL)
    return replace_table(scored, ws.table("fare_predictions_transform"))


def fare_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.for_inputs(spark, data_dir)
    n, value = _train_and_save(ws, data_dir, DISTANCE_MODEL)
    return _metrics(spark, DISTANCE_MODEL, n, value)


def fare_rmse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.for_inputs(spark, data_dir)
    model = _model(ws, data_dir, DISTANCE_MODEL)
    return _rmse_row(spark, ml.rmse(model, with_distance(ws.read("trips_clean_sample")), LABEL))


def fare_predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.for_inputs(spark, data_dir)
    model = _model(ws, data_dir, DISTANCE_MODEL)
    report = with_distance(report_trips(trips_table(spark, data_dir)))
    scored = ml.predict_value(model, report, "predicted_" + LABEL).select(*report.columns, "predicted_" + LABEL)
    return replace_table(scored, ws.table("fare_predictions"))


def fare_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_by_hour(trips_table(spark, data_dir))


def tip_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and grade a tip regressor on every column of the trips table but the total, which holds the tip."""
    ws = Workspace.for_inputs(spark, data_dir)
    trips = trips_table(spark, data_dir)
    columns = ml.columns_by_role(trips, exclude=[TIP, "total_amount"])
    with ml.cached(trips.filter(F.col(TIP).isNotNull())) as train:
        n, spread = train.agg(F.count(F.lit(1)), F.stddev_pop(TIP)).first()
        value = None
        if n:
            model = ml.fit_linear(train, TIP, **ml.table_features(train, columns))
            ml.save_model(model, ws.model_path(TIP_MODEL))
            value = ml.rmse(model, train, TIP)
    return spark.createDataFrame(
        [(TIP_MODEL, n, sum(map(len, columns.values())), spread, value)],
        "model_name string, training_rows long, feature_columns int, baseline_rmse double, rmse double",
    )


def pickup_hotspots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the pickup hotspots."""
    ws = Workspace.for_inputs(spark, data_dir)
    with WrittenTables(spark, "pickup-hotspots") as tables:
        return replace_table(pickup_hotspots(trips_table(spark, data_dir), tables), ws.table("pickup_hotspots"))


def trip_flows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_flows(trips_table(spark, data_dir))


def trip_quality_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_quality_audit(trips_table(spark, data_dir))


def fare_quantiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_quantiles_approx(trips_table(spark, data_dir))
