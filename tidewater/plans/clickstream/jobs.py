"""Clickstream jobs: return-purchase labels, session features, traffic summaries and propensity models.

Input is the raw session export (``web_sessions``): one row per visit with
``totals``, ``trafficSource``, ``device`` and ``geoNetwork`` structs and a
repeated ``hits`` record.  Neither ``visitId`` nor ``(fullVisitorId,
visitId)`` is unique and the export repeats some rows, so every job states
how it treats copies.

A visitor "buys on a return visit" when any of their rows, on any date, has
``totals.transactions > 0`` while ``totals.newVisits`` is NULL (a return
visit).  The label is computed once per visitor with a partial aggregation,
so a crawler holding a tenth of all rows costs one pre-aggregated row per
task, not a hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.dates import yyyymm
from tidewater.functions.rows import distinct_rows, row_fingerprint
from tidewater.operators import ml
from tidewater.operators.resampling import auc_interval
from tidewater.operators.tables import count_rows, replace_table
from tidewater.operators.workspace import Workspace
from tidewater.sources.tables import read_table

LABEL = "will_buy_on_return_visit"

# Date ranges (yyyyMMdd text, inclusive) of the propensity models.
TRAIN_RANGE = ("20160801", "20170430")
EVAL_RANGE = ("20170501", "20170630")
TEST_RANGE = ("20170701", "20170801")
MODEL_RANGES = {"train": TRAIN_RANGE, "evaluate": EVAL_RANGE, "test": TEST_RANGE}
# Base-2 logarithm of the hashes a daily visitor sketch keeps: a standard error of about 0.6 %.
SKETCH_SIZE = 15

BASIC_MODEL = "classification_model"
RICH_MODEL = "classification_model_2"

RICH_NUMERIC = ["latest_ecommerce_progress", "bounces", "time_on_site", "pageviews"]
RICH_CATEGORICAL = ["source", "medium", "channelGrouping", "deviceCategory", "country"]


def sessions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_sessions")


def _bought_on_return() -> F.Column:
    return (F.col("totals.transactions") > 0) & F.col("totals.newVisits").isNull()


def _label_inputs(sessions: DataFrame) -> DataFrame:
    """Only the fields a label needs, selected before any join so nested-field pruning reaches the scan."""
    return sessions.select("fullVisitorId", _bought_on_return().alias("_bought"))


def _labels_from(inputs: DataFrame) -> DataFrame:
    flag = F.when(F.col("_bought"), 1).otherwise(0)
    return inputs.groupBy("fullVisitorId").agg(F.max(flag).cast("int").alias(LABEL))


def visitor_labels(sessions: DataFrame) -> DataFrame:
    """One row per distinct ``fullVisitorId`` with its 0/1 return-purchase label."""
    return _labels_from(_label_inputs(sessions))


def return_buyer_counts(sessions: DataFrame) -> DataFrame:
    """Distinct visitors per label value."""
    return (
        visitor_labels(sessions)
        .groupBy(LABEL)
        .agg(F.count(F.lit(1)).alias("total_visitors"))
        .select("total_visitors", LABEL)
    )


def first_visit_top(sessions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` first visits with the longest time on site, with the visitor's label.

    The top-k is taken first (a per-task top-k, then a merge of k rows per
    task), so labels are aggregated only for the at most ``k`` visitors that
    made the list; that visitor list is the only broadcast side, and its size
    is bounded by ``k``.
    """
    top = (
        sessions.filter(F.col("totals.newVisits") == 1)
        .select(
            "fullVisitorId",
            F.coalesce(F.col("totals.bounces"), F.lit(0)).alias("bounces"),
            F.coalesce(F.col("totals.timeOnSite"), F.lit(0)).alias("time_on_site"),
        )
        # A full order: evaluating the list twice must give the same visitors.
        .orderBy(F.col("time_on_site").desc(), "fullVisitorId", "bounces")
        .limit(k)
    )
    visitors = F.broadcast(top.select("fullVisitorId").distinct())
    labels = _labels_from(_label_inputs(sessions).join(visitors, "fullVisitorId", "left_semi"))
    return (
        top.join(labels, "fullVisitorId", "left")
        .select("bounces", "time_on_site", F.coalesce(F.col(LABEL), F.lit(0)).cast("int").alias(LABEL))
        .orderBy(F.col("time_on_site").desc())
    )


def has_hits() -> F.Column:
    """At least one hit, counted through a leaf field so the scan still reads only that field of ``hits``.

    ``size(hits)`` would reference the whole array and defeat nested-column
    pruning; the field array has one element per hit, and is NULL when
    ``hits`` is, just the same.
    """
    return F.size(F.col("hits.eCommerceAction.action_type")) > 0


def ecommerce_progress() -> F.Column:
    """Furthest shopping step of a session: the largest numeric hit action type.

    The field path reads only ``action_type`` out of the hits array (nested
    column pruning reaches the Parquet scan); values that are not integers
    are ignored, and '10' ranks above '6'.
    """
    steps = F.transform(F.col("hits.eCommerceAction.action_type"), lambda x: x.try_cast("bigint"))
    return F.array_max(steps)


def session_features(sessions: DataFrame, start: str, end: str, labels: DataFrame | None = None) -> DataFrame:
    """Nine-feature first-visit rows with labels, for dates ``start``..``end`` (yyyyMMdd, inclusive).

    Rows are first visits with at least one hit.  Exact copies of a session
    collapse because the result is distinct over all output columns.
    """
    labels = labels if labels is not None else visitor_labels(sessions)
    rows = sessions.filter(
        (F.col("totals.newVisits") == 1) & F.col("date").between(start, end) & has_hits()
    ).select(
        F.concat(F.col("fullVisitorId"), F.lit("-"), F.col("visitId").cast("string")).alias("unique_session_id"),
        "fullVisitorId",
        "visitId",
        ecommerce_progress().alias("latest_ecommerce_progress"),
        F.coalesce(F.col("totals.bounces"), F.lit(0)).alias("bounces"),
        F.coalesce(F.col("totals.timeOnSite"), F.lit(0)).alias("time_on_site"),
        F.coalesce(F.col("totals.pageviews"), F.lit(0)).alias("pageviews"),
        F.col("trafficSource.source").alias("source"),
        F.col("trafficSource.medium").alias("medium"),
        "channelGrouping",
        F.col("device.deviceCategory").alias("deviceCategory"),
        F.coalesce(F.col("geoNetwork.country"), F.lit("")).alias("country"),
    )
    return (
        rows.join(labels, "fullVisitorId", "inner")
        .select(
            "unique_session_id", "fullVisitorId", "visitId", LABEL, "latest_ecommerce_progress",
            "bounces", "time_on_site", "pageviews", "source", "medium", "channelGrouping",
            "deviceCategory", "country",
        )
        .distinct()
    )


def funnel_progress(sessions: DataFrame) -> DataFrame:
    """Sessions per furthest shopping step; a session is a distinct (visitor, visit) pair with hits."""
    per_session = (
        sessions.filter(has_hits())
        .select("fullVisitorId", "visitId", ecommerce_progress().alias("progress"))
        .groupBy("fullVisitorId", "visitId")
        .agg(F.max("progress").alias("latest_ecommerce_progress"))
    )
    return per_session.groupBy("latest_ecommerce_progress").agg(F.count(F.lit(1)).alias("sessions"))


def channel_conversion(sessions: DataFrame) -> DataFrame:
    """Sessions, buying sessions, revenue and conversion rate per channel, over distinct rows."""
    rows = distinct_rows(
        sessions,
        [
            "channelGrouping",
            F.col("totals.transactions").alias("transactions"),
            F.col("totals.transactionRevenue").alias("revenue_micros"),
        ],
    )
    agg = rows.groupBy("channelGrouping").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("transactions") > 0).alias("buying_sessions"),
        F.coalesce(F.sum("revenue_micros"), F.lit(0)).alias("_rev"),
    )
    return agg.select(
        "channelGrouping",
        "sessions",
        "buying_sessions",
        (F.col("_rev") / F.lit(1_000_000.0)).alias("revenue"),
        (F.col("buying_sessions") / F.col("sessions")).alias("conversion_rate"),
    )


def daily_sessions(sessions: DataFrame) -> DataFrame:
    """Per date: sessions, distinct visitors, new visitors and bounce rate, over distinct rows."""
    rows = distinct_rows(
        sessions,
        [
            "date",
            "fullVisitorId",
            F.col("totals.newVisits").alias("new_visits"),
            F.col("totals.bounces").alias("bounces"),
        ],
    )
    agg = rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("fullVisitorId").alias("visitors"),
        F.count_if(F.col("new_visits") == 1).alias("new_visitors"),
        F.count_if(F.col("bounces") == 1).alias("_bounced"),
    )
    return agg.select(
        "date", "sessions", "visitors", "new_visitors",
        (F.col("_bounced") / F.col("sessions")).alias("bounce_rate"),
    )


def visitor_count_approx(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct visitors per yyyyMM month with HyperLogLog++.

    Each task keeps one fixed-size sketch per month, so the cost stays flat
    however many visitors there are; ``rsd`` is the relative standard error.
    """
    return sessions.groupBy(yyyymm("date").alias("month")).agg(
        F.approx_count_distinct("fullVisitorId", rsd).alias("approx_visitors")
    )


def daily_visitor_sketches(sessions: DataFrame) -> DataFrame:
    """One theta sketch of the distinct visitors per day.

    A sketch has a fixed largest size (at most 256 KB) whatever the number of
    visitors, and sketches of several days combine into that of all of them.
    """
    return sessions.groupBy("date").agg(F.theta_sketch_agg("fullVisitorId", SKETCH_SIZE).alias("visitors"))


def visitors_between(sketches: DataFrame, ranges: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Estimated distinct visitors of named date ranges (both ends included), and those common to every two of them.

    Reads daily sketches only, in one pass for all ranges.  Ranges may
    overlap.  A range without sessions has no visitors.
    """
    ranges = ranges or MODEL_RANGES
    names = list(ranges)
    whole = sketches.agg(
        *(F.theta_union_agg(F.when(F.col("date").between(*ranges[n]), F.col("visitors")), SKETCH_SIZE).alias(f"_{i}") for i, n in enumerate(names))
    )

    def visitors(sketch: F.Column) -> F.Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")

    pairs = [
        F.struct(
            F.lit(names[a]).alias("range_a"), F.lit(names[b]).alias("range_b"),
            visitors(F.col(f"_{a}")).alias("visitors_a"), visitors(F.col(f"_{b}")).alias("visitors_b"),
            visitors(F.theta_intersection(f"_{a}", f"_{b}")).alias("visitors_common"),
        )
        for a in range(len(names)) for b in range(a + 1, len(names))
    ]
    return whole.select(F.inline(F.array(*pairs)))


def session_quality_audit(sessions: DataFrame) -> DataFrame:
    """One row counting export defects over the whole table.

    Copies are exact, so they share a visitor; counting distinct rows per
    visitor and then summing gives the table-wide distinct count in the same
    pass that finds the visitor with the most rows.
    """
    hits_size = F.size("hits")
    per_row = sessions.select(
        "fullVisitorId",
        row_fingerprint(sessions).alias("_fp"),
        F.col("hits").isNull().cast("long").alias("null_hits"),
        (hits_size == 0).cast("long").alias("empty_hits"),
        (F.col("hits").isNotNull() & F.col("totals.hits").isNotNull() & (hits_size != F.col("totals.hits")))
        .cast("long").alias("hits_mismatch"),
        (F.col("geoNetwork.country").isNull() | (F.col("geoNetwork.country") == "(not set)"))
        .cast("long").alias("no_country"),
    )
    metrics = ["null_hits", "empty_hits", "hits_mismatch", "no_country"]
    per_copy = per_row.groupBy("fullVisitorId", "_fp").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(m).alias(m) for m in metrics]
    )
    per_visitor = per_copy.groupBy("fullVisitorId").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct_n"), *[F.sum(m).alias(m) for m in metrics]
    )
    total = per_visitor.agg(
        F.sum("n").alias("rows"),
        (F.sum("n") - F.sum("distinct_n")).alias("repeated"),
        *[F.sum(m).alias(m) for m in metrics],
        F.max("n").alias("_top"),
    )
    return total.select(
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("repeated", F.lit(0)).cast("long").alias("repeated"),
        *[F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in metrics],
        (F.col("_top") / F.col("rows")).alias("top_visitor_share"),
    )


def channel_attribution(sessions: DataFrame) -> DataFrame:
    """Purchases by the channel that first brought the visitor and the channel of the purchase.

    Purchases are summed per visitor and channel before the visitor's first
    channel is joined to them, so one visitor with very many sessions is a
    few rows in the join.
    """
    first = sessions.groupBy("fullVisitorId").agg(
        F.min(F.struct("visitStartTime", "visitNumber", "visitId", "channelGrouping")).alias("_first")
    )
    purchases = distinct_rows(
        sessions.filter(F.col("totals.transactions") > 0),
        [
            "fullVisitorId",
            F.col("channelGrouping").alias("purchase_channel"),
            F.col("totals.transactionRevenue").alias("revenue_micros"),
        ],
    )
    per_buyer = purchases.groupBy("fullVisitorId", "purchase_channel").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("revenue_micros").alias("revenue_micros")
    )
    return (
        per_buyer.join(first, "fullVisitorId")
        .groupBy(F.col("_first.channelGrouping").alias("first_channel"), "purchase_channel")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.count(F.lit(1)).alias("buyers"),
            (F.coalesce(F.sum("revenue_micros"), F.lit(0)) / F.lit(1_000_000.0)).alias("revenue"),
        )
    )


def visitor_retention(sessions: DataFrame) -> DataFrame:
    """Share of each month's new visitors with a session in each later month.

    A visitor shrinks to the set of their months, which is never longer than
    the calendar, before anything is compared.
    """
    months = sessions.groupBy("fullVisitorId").agg(F.collect_set(yyyymm("date")).alias("months"))
    active = (
        months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("_month"))
        .groupBy("cohort_month", "_month")
        .agg(F.count(F.lit(1)).alias("returning_visitors"))
    )

    def month_number(month: str) -> F.Column:
        return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 5, 2).cast("int")

    # Everyone of a cohort is there in its own month, so that month's count is the cohort's size.
    cohort = Window.partitionBy("cohort_month").orderBy("_month")
    return active.withColumn("cohort_visitors", F.first("returning_visitors").over(cohort)).select(
        "cohort_month",
        (month_number("_month") - month_number("cohort_month")).alias("months_later"),
        "cohort_visitors",
        "returning_visitors",
        (F.col("returning_visitors") / F.col("cohort_visitors")).alias("retention"),
    )


def page_transitions(sessions: DataFrame) -> DataFrame:
    """How often one page view follows another; NULL stands for arriving on and leaving the site."""
    views = F.transform(
        F.filter("hits", lambda h: (h["type"] == "PAGE") & h["page"]["pagePath"].isNotNull()),
        lambda h: F.struct(h["hitNumber"], h["time"], h["page"]["pagePath"].alias("path")),
    )
    outside = F.array(F.lit(None).cast("string"))
    paths = F.col("_views.path")
    steps = F.arrays_zip(
        F.concat(outside, paths).alias("from_page"), F.concat(paths, outside).alias("to_page")
    )
    return (
        distinct_rows(sessions, [F.sort_array(views).alias("_views")])
        .filter(F.size("_views") > 0)
        .select(F.inline(steps).alias("from_page", "to_page"))
        .groupBy("from_page", "to_page")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


# ---------------------------------------------------------------- stored tables


def _store_labels(ws: Workspace, sessions: DataFrame) -> DataFrame:
    """Store the labels of all visitors for use outside these jobs, which derive them from the sessions they read."""
    return replace_table(visitor_labels(sessions), ws.table("visitor_labels"))


def first_visit_rows(sessions: DataFrame, start: str, end: str, labels: DataFrame) -> DataFrame:
    """First visits in a date range with the two basic features; copies each count."""
    rows = sessions.filter((F.col("totals.newVisits") == 1) & F.col("date").between(start, end)).select(
        "fullVisitorId",
        F.coalesce(F.col("totals.bounces"), F.lit(0)).alias("bounces"),
        F.coalesce(F.col("totals.timeOnSite"), F.lit(0)).alias("time_on_site"),
    )
    return rows.join(labels, "fullVisitorId", "inner")


def _metrics_row(spark: SparkSession, name: str, n: int, metric: str, value: float | None) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("model_name", T.StringType()),
            T.StructField("training_rows", T.LongType()),
            T.StructField(metric, T.DoubleType()),
        ]
    )
    return spark.createDataFrame([(name, n, value)], schema)


def _grade_row(spark: SparkSession, auc: float | None) -> DataFrame:
    schema = "roc_auc double, model_quality string"
    return spark.createDataFrame([(auc, ml.auc_grade(auc))], schema)


def train_basic_model(ws: Workspace, sessions: DataFrame, start: str = TRAIN_RANGE[0], end: str = TRAIN_RANGE[1]):
    """Fit, save and self-evaluate the two-feature return-purchase classifier."""
    with ml.training_frame(first_visit_rows(sessions, start, end, visitor_labels(sessions))) as train:
        model = ml.fit_logistic(train, LABEL, numeric=["bounces", "time_on_site"])
        ml.save_model(model, ws.model_path(BASIC_MODEL))
        return count_rows(train), ml.roc_auc(model, train, LABEL)


def train_rich_model(ws: Workspace, sessions: DataFrame, start: str = TRAIN_RANGE[0], end: str = TRAIN_RANGE[1]):
    """Fit, save and self-evaluate the nine-feature return-purchase classifier."""
    with ml.training_frame(session_features(sessions, start, end, visitor_labels(sessions))) as train:
        model = ml.fit_logistic(train, LABEL, numeric=RICH_NUMERIC, text=RICH_CATEGORICAL)
        ml.save_model(model, ws.model_path(RICH_MODEL))
        return count_rows(train), ml.roc_auc(model, train, LABEL)


def _model(ws: Workspace, sessions: DataFrame, name: str):
    path = ws.model_path(name)
    if not ml.model_exists(ws.spark, path):
        (train_basic_model if name == BASIC_MODEL else train_rich_model)(ws, sessions)
    return ml.load_model(path)


# ---------------------------------------------------------------- jobs of (spark, data_dir)


def return_buyer_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_buyer_counts(sessions_table(spark, data_dir))


def visitor_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.for_inputs(spark, data_dir)
    return _store_labels(ws, sessions_table(spark, data_dir))


def first_visit_top_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_visit_top(sessions_table(spark, data_dir))


def session_features_job(
    spark: SparkSession, data_dir: str, start: str = TRAIN_RANGE[0], end: str = TEST_RANGE[1]
) -> DataFrame:
    ws = Workspace.for_inputs(spark, data_dir)
    sessions = sessions_table(spark, data_dir)
    features = session_features(sessions, start, end, visitor_labels(sessions))
    return replace_table(features, ws.table("session_features"))


def funnel_progress_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel_progress(sessions_table(spark, data_dir))


def channel_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_conversion(sessions_table(spark, data_dir))


def daily_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_sessions(sessions_table(spark, data_dir))


def visitor_count_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_count_approx(sessions_table(spark, data_dir))


def visitors_between_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily visitor sketches and compare the ranges that models train on, are graded on and score."""
    ws = Workspace.for_inputs(spark, data_dir)
    return visitors_between(replace_table(daily_visitor_sketches(sessions_table(spark, data_dir)), ws.table("daily_visitors")))


def session_quality_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_quality_audit(sessions_table(spark, data_dir))


def channel_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_attribution(sessions_table(spark, data_dir))


def visitor_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_retention(sessions_table(spark, data_dir))


def page_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_transitions(sessions_table(spark, data_dir))


def propensity_train_basic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.for_inputs(spark, data_dir)
    n, auc = train_basic_model(ws, sessions_table(spark, data_dir))
    return _metrics_row(spark, BASIC_MODEL, n, "roc_auc", auc)


def propensity_evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.for_inputs(spark, data_dir)
    sessions = sessions_table(spark, data_dir)
    model = _model(ws, sessions, BASIC_MODEL)
    rows = first_visit_rows(sessions, *EVAL_RANGE, visitor_labels(sessions))
    return _grade_row(spark, ml.roc_auc(model, rows, LABEL))


def propensity_train_rich_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.for_inputs(spark, data_dir)
    n, auc = train_rich_model(ws, sessions_table(spark, data_dir))
    return _metrics_row(spark, RICH_MODEL, n, "roc_auc", auc)


def propensity_evaluate_rich_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.for_inputs(spark, data_dir)
    sessions = sessions_table(spark, data_dir)
    model = _model(ws, sessions, RICH_MODEL)
    rows = session_features(sessions, *EVAL_RANGE, visitor_labels(sessions))
    return _grade_row(spark, ml.roc_auc(model, rows, LABEL))


def propensity_auc_interval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ROC AUC of both return-purchase classifiers with the range that chance leaves it."""
    ws = Workspace.for_inputs(spark, data_dir)
    sessions = sessions_table(spark, data_dir)
    labels = visitor_labels(sessions)
    rows = {BASIC_MODEL: first_visit_rows(sessions, *EVAL_RANGE, labels), RICH_MODEL: session_features(sessions, *EVAL_RANGE, labels)}
    intervals = []
    for name, frame in rows.items():
        scored = _model(ws, sessions, name).transform(frame).select(ml.positive_probability().alias("score"), F.col(LABEL).alias("label"))
        intervals.append(auc_interval(scored).select(
            F.lit(name).alias("model_name"), F.col("rows").alias("evaluation_rows"),
            F.col("auc").alias("roc_auc"), F.col("low").alias("auc_low"), F.col("high").alias("auc_high"),
        ))
    return intervals[0].union(intervals[1])


def propensity_predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test month's first visits, predicted buyers first."""
    ws = Workspace.for_inputs(spark, data_dir)
    sessions = sessions_table(spark, data_dir)
    model = _model(ws, sessions, RICH_MODEL)
    rows = session_features(sessions, *TEST_RANGE, visitor_labels(sessions)).drop("fullVisitorId", "visitId")
    scored = ml.predict_class(model, rows, "predicted_" + LABEL)
    return scored.select(
        "unique_session_id", LABEL, *RICH_NUMERIC, *RICH_CATEGORICAL,
        "predicted_" + LABEL, "predicted_probability",
    ).orderBy(F.col("predicted_" + LABEL).desc(), "unique_session_id")
