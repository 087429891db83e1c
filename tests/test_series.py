"""Daily series jobs against their SQL statements, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tests.oracle import assert_matches_sql
from tidewater.plans import statement_sql
from tidewater.plans.series import jobs

JOBS = {
    "total_on_date": jobs.total_on_date_job,
    "regions_over_threshold": jobs.regions_over_threshold_job,
    "regions_ranked": jobs.regions_ranked_job,
    "fatality_ratio": jobs.fatality_ratio_job,
    "first_crossing": jobs.first_crossing_job,
    "daily_growth": jobs.daily_growth_job,
    "growth_spikes": jobs.growth_spikes_job,
    "recovery_rate_top": jobs.recovery_rate_top_job,
    "compound_growth": jobs.compound_growth_job,
    "daily_new_cases": jobs.daily_new_cases_job,
    "series_corrections_audit": jobs.series_corrections_audit_job,
    "series_gap_audit": jobs.series_gap_audit_job,
    "policy_vs_growth": jobs.policy_vs_growth_job,
    "seven_day_incidence": jobs.seven_day_incidence_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_matches_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(JOBS[name](spark, data_dir), statement_sql("series", name), data_dir)


SCHEMA = (
    "location_key string, date date, country_name string, subregion1_name string, "
    "cumulative_confirmed long, cumulative_deceased long, cumulative_recovered long, new_confirmed long"
)


def _series(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def d(s):
    return dt.date.fromisoformat(s)


def test_growth_uses_previous_present_date(spark):
    # made-up daily totals for the test
    rows = [
        ("US", d("2020-03-22"), "X", None, 100, 0, None, None),
        ("US", d("2020-03-23"), "X", None, 110, 0, None, None),
        # 2020-03-24 is missing; the next row compares with 03-23
        ("US", d("2020-03-25"), "X", None, 132, 0, None, None),
    ]
    got = jobs.daily_growth(_series(spark, rows), country="X").collect()
    assert [r[3] for r in got] == [None, pytest.approx(0.1), pytest.approx(0.2)]
    spikes = jobs.growth_spikes(_series(spark, rows), country="X").collect()
    assert [r[0] for r in spikes] == [d("2020-03-25")]


def test_compound_growth_example(spark):
    rows = [
        ("FR", d("2020-01-24"), "F", None, 100, 0, None, None),
        ("FR", d("2020-01-26"), "F", None, 400, 0, None, None),
    ]
    r = jobs.compound_growth(_series(spark, rows), "F", "2020-01-24", "2020-01-26").first()
    assert r["days_diff"] == 2 and r["cdgr"] == pytest.approx(1.0)


def test_compound_growth_zero_start_is_null(spark):
    rows = [
        ("FR", d("2020-01-24"), "F", None, 0, 0, None, None),
        ("FR", d("2020-01-26"), "F", None, 400, 0, None, None),
    ]
    assert jobs.compound_growth(_series(spark, rows), "F", "2020-01-24", "2020-01-26").first()["cdgr"] is None


def test_first_crossing_never(spark):
    rows = [("IT", d("2020-03-01"), "Italy", None, 5, 5, None, None)]
    assert jobs.first_crossing(_series(spark, rows)).collect() == []


def test_corrections_and_new_cases(spark):
    # made-up counters for the test
    rows = [
        ("A", d("2020-01-01"), "C", None, 10, 1, None, None),
        ("A", d("2020-01-01"), "C", None, 10, 1, None, None),  # exact copy
        ("A", d("2020-01-03"), "C", None, 8, 2, None, None),  # downward correction after a gap
        ("A", d("2020-01-04"), "C", None, None, 2, None, None),
    ]
    s = _series(spark, rows)
    new = [(r["date"], r["new_cases"], r["days_since_previous"]) for r in jobs.daily_new_cases(s).orderBy("date").collect()]
    assert new == [(d("2020-01-01"), None, None), (d("2020-01-03"), -2, 2)]
    fixes = [(r["measure"], r["previous_value"], r["value"]) for r in jobs.series_corrections_audit(s).collect()]
    assert fixes == [("confirmed", 10, 8)]
    gaps = jobs.series_gap_audit(s).first()
    assert (gaps["present_days"], gaps["missing_days"], gaps["duplicate_rows"]) == (3, 1, 1)


def test_closest_rising_series(spark, small_dir):
    rows = jobs.series_monotone(jobs.series_table(spark, small_dir)).collect()
    raw = jobs.series_table(spark, small_dir).distinct().collect()
    assert len(rows) == sum(r[f"cumulative_{m}"] is not None for r in raw for m in jobs.COUNTERS)
    series = {}
    for r in sorted(rows, key=lambda r: r["date"]):
        series.setdefault((r["location_key"], r["measure"]), []).append((r["value"], r["fitted"]))
    falling = 0
    for pairs in series.values():
        value, fitted = np.array(pairs, float).T
        if (np.diff(value) >= 0).all():
            assert (fitted == value).all()
            continue
        falling += 1
        # The fit at a date is the largest, over all starts before it, of the least mean of a span from there past the date.
        sums, best = np.r_[0, np.cumsum(value)], np.full(len(value), -np.inf)
        for start in range(len(value)):
            means = (sums[start + 1 :] - sums[start]) / np.arange(1, len(value) - start + 1)
            best[start:] = np.maximum(best[start:], np.minimum.accumulate(means[::-1])[::-1])
        assert np.allclose(fitted, best, rtol=1e-12)
    assert falling > 3
