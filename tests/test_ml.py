"""Model operators: exact AUC, save and reload, scoring odd categories, and the propensity jobs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators import ml
from tidewater.operators.workspace import Workspace
from tidewater.plans.clickstream import jobs as clickstream


def rank_sum_auc(scores, labels):
    """Mann-Whitney AUC with tied scores counting one half."""
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = 0.0
    for p in pos:
        for n in neg:
            wins += 1.0 if p > n else 0.5 if p == n else 0.0
    return wins / (len(pos) * len(neg))


def _planted(spark, n=400, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        x = rng.random() * 4 - 2
        cat = rng.choice(["a", "b", "", None])
        y = 1 if x + (0.8 if cat == "a" else 0.0) + rng.gauss(0, 0.7) > 0 else 0
        rows.append((i, x, float(rng.randint(0, 3)), cat, y))
    return spark.createDataFrame(rows, "id long, x double, tie double, cat string, y int")


def test_auc_is_exact_rank_sum(spark):
    df = _planted(spark)
    model = ml.fit_logistic(df, "y", numeric=["tie"])  # few distinct scores, many ties
    scored = model.transform(df.withColumn("__label", F.col("y").cast("double"))).select(
        ml.positive_probability().alias("p"), "y"
    ).collect()
    want = rank_sum_auc([r["p"] for r in scored], [r["y"] for r in scored])
    assert ml.roc_auc(model, df, "y") == pytest.approx(want, abs=1e-12)


def test_planted_signal_and_reload(spark, scratch):
    df = _planted(spark)
    model = ml.fit_logistic(df, "y", numeric=["x"], categorical=["cat"])
    assert ml.roc_auc(model, df, "y") > 0.8
    path = f"{scratch}/models/planted"
    ml.save_model(model, path)
    ml.save_model(model, path)  # replacing a saved model works
    again = ml.load_model(path)
    a = ml.predict_class(model, df, "pred").orderBy("id").collect()
    b = ml.predict_class(again, df, "pred").orderBy("id").collect()
    assert [r["predicted_probability"] for r in a] == [r["predicted_probability"] for r in b]


def test_unseen_null_and_empty_categories_score(spark):
    df = _planted(spark)
    model = ml.fit_logistic(df.filter(F.col("cat") == "a"), "y", numeric=["x"], categorical=["cat"])
    fresh = spark.createDataFrame([(1, 0.5, None), (2, 0.5, ""), (3, 0.5, "never-seen")], "id long, x double, cat string")
    out = ml.predict_class(model, fresh, "pred").collect()
    assert len(out) == 3
    assert all(0.0 <= r["predicted_probability"] <= 1.0 and r["pred"] in (0, 1) for r in out)


def test_propensity_jobs(spark, medium_dir):
    basic = clickstream.propensity_train_basic_job(spark, medium_dir).first()
    assert basic["model_name"] == "classification_model" and 0.0 <= basic["roc_auc"] <= 1.0
    sessions = clickstream.sessions_table(spark, medium_dir)
    n = sessions.filter((F.col("totals.newVisits") == 1) & F.col("date").between("20160801", "20170430")).count()
    assert basic["training_rows"] == n
    graded = clickstream.propensity_evaluate_job(spark, medium_dir).first()
    assert graded["model_quality"] == ml.auc_grade(graded["roc_auc"])
    rich = clickstream.propensity_train_rich_job(spark, medium_dir).first()
    assert rich["model_name"] == "classification_model_2" and 0.0 <= rich["roc_auc"] <= 1.0
    predicted = clickstream.propensity_predict_job(spark, medium_dir)
    ws = Workspace.for_inputs(spark, medium_dir)
    inputs = clickstream.session_features(sessions, *clickstream.TEST_RANGE, clickstream.visitor_labels(sessions))
    assert predicted.count() == inputs.count()
    rows = predicted.collect()
    flags = [r["predicted_will_buy_on_return_visit"] for r in rows]
    assert flags == sorted(flags, reverse=True)
    assert all((r["predicted_probability"] >= 0.5) == (r["predicted_will_buy_on_return_visit"] == 1) for r in rows)


def test_auc_grades():
    assert [ml.auc_grade(v) for v in (0.95, 0.85, 0.75, 0.65, 0.6, None)] == [
        "good", "fair", "decent", "not great", "poor", "poor",
    ]
