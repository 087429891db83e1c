"""The range that chance leaves a ROC AUC, against plain resampling of the rows."""

from __future__ import annotations

import numpy as np
import pytest

from tests.test_ml import rank_sum_auc
from tidewater.operators.resampling import auc_interval
from tidewater.plans.clickstream import jobs as clickstream


def resampled(scores: np.ndarray, labels: np.ndarray, times: int) -> np.ndarray:
    draw = np.random.default_rng(11)
    areas = []
    for _ in range(times):
        picked = draw.integers(0, len(scores), len(scores))
        pos, neg = (np.sort(scores[picked][labels[picked] == label]) for label in (1, 0))
        if len(pos) and len(neg):
            areas.append((np.searchsorted(neg, pos).sum() + np.searchsorted(neg, pos, "right").sum()) / 2 / len(pos) / len(neg))
    return np.percentile(areas, [2.5, 97.5])


@pytest.mark.parametrize("digits", [1, 6])
def test_interval_matches_plain_resampling(spark, digits):
    draw = np.random.default_rng(3)
    labels = (draw.random(900) < 0.15).astype(int)
    scores = np.round(draw.normal(labels * 0.8, 1), digits)
    rows = spark.createDataFrame(list(zip(scores.tolist(), labels.tolist())), "score double, label int")
    found = auc_interval(rows).first()
    low, high = resampled(scores, labels, 6000)
    assert found["rows"] == 900
    assert found["auc"] == pytest.approx(rank_sum_auc(scores, labels), abs=1e-12)
    assert abs(found["low"] - low) < (high - low) / 10 and abs(found["high"] - high) < (high - low) / 10
    assert auc_interval(rows.repartition(5)).first() == found


def test_a_missing_label_gives_no_area(spark):
    one = spark.createDataFrame([(0.2, 1), (0.4, 1)], "score double, label int")
    assert tuple(auc_interval(one).first()) == (2, None, None, None)
    assert tuple(auc_interval(one.limit(0)).first()) == (0, None, None, None)


def test_both_classifiers(spark, medium_dir):
    grades = [clickstream.propensity_evaluate_job(spark, medium_dir), clickstream.propensity_evaluate_rich_job(spark, medium_dir)]
    found = clickstream.propensity_auc_interval_job(spark, medium_dir).collect()
    assert [row["model_name"] for row in found] == ["classification_model", "classification_model_2"]
    for row, grade in zip(found, grades):
        assert row["roc_auc"] == pytest.approx(grade.first()["roc_auc"], abs=1e-9)
        assert 0 <= row["auc_low"] <= row["roc_auc"] <= row["auc_high"] <= 1
